"""Running every reservoir model over every sequence of its subject, in tasks of bounded size.

A reservoir's state depends on the one before, which no window can express, so the recurrence runs in numpy and
Spark divides the work. A subject's sequences are dealt into packs and their models into bands. One tile, a pack
with a band, is one group of a cogroup, so a subject with a third of all rows or models just has more tiles. States
never leave a tile unless they are asked for: it returns predictions, sums or scores instead.

A sequence longer than a chunk is cut into pieces that run in parallel. Each piece needs the state in which the
one before it ends, and `Encoding.prepare` finds these states first.

A dataset may have any inputs, each in a column `z_<name>`. A model takes those for which its units have a weight
`w_<name>`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.functions.columns import is_finite
from sensorframe.operators.skew import chunk_rows, skew_join
from sensorframe.storage import enable_checkpoints, create_scratch_folder
from sensorframe.study import DRIVE

MODEL_KEYS = ["subject_id", "model_id"]
LINK_FIELDS = ["src", "dst", "weight"]

PIECE_KEYS = ["session_id", "scenario_no", "piece_no"]
PIECE_ROWS = 4096
TILE_KEYS = ["subject_id", "pack", "band"]
MODELS_PER_BAND = 32
# While packs are too few to keep the cluster busy, few models get up to this many bands. Each band copies the pack.
MIN_BANDS = 4
UNIT_STEPS_PER_TASK = 2e7
STATE_TOLERANCE = 1e-12

# States are handed on in slabs of about this many rows, so that a long sequence never has all of its in memory.
SLAB_ROWS = 2048
# Work that goes over a slab value by value asks for slabs of this many states, which stay in the processor's cache.
CACHED_VALUES = 2**15
# Sequences run side by side as long as their states together stay this small, for the same reason.
STATE_VALUES = 12288
# Fetching a value by its index costs about as much as this many entries of a dense matrix product.
GATHER_COST = 15
# From this many sequences on, small matrix products weigh the fetched values faster than one long sum does.
MIN_SEQUENCES_FOR_MATMUL = 5


def flatten_models(saved: DataFrame) -> DataFrame:
    """The saved models that have units, with one plain array per field of their `units` and `links`.

    Unknown weights count as 0, and links that lead nowhere are dropped.
    """
    last_unit = F.array_size("units") - 1
    links = F.filter(
        F.coalesce("links", F.array()),
        lambda link: link.src.between(0, last_unit)
        & link.dst.between(0, last_unit)
        & is_finite(link.weight),
    )
    unit_arrays = {
        name: F.transform(
            f"units.{name}",
            lambda weight: F.when(is_finite(weight), weight).otherwise(0.0),
        )
        for name in saved.schema["units"].dataType.elementType.names
    }
    return (
        saved.where(last_unit >= 0)
        .withColumns({**unit_arrays, "links": links})
        .withColumns({name: F.col(f"links.{name}") for name in LINK_FIELDS})
        .drop("units", "links")
    )


def nest_models(models: DataFrame) -> DataFrame:
    """Flat models in the form in which they are saved, with `units` and `links`. Unused inputs have null weights."""
    weights = [name for name in models.columns if name.startswith("w_")]
    unit_fields = [*weights, "bias", "readout"]
    return (
        models.withColumns({name: F.coalesce(name, F.array()) for name in weights})
        .withColumns(
            {"units": F.arrays_zip(*unit_fields), "links": F.arrays_zip(*LINK_FIELDS)}
        )
        .drop(*unit_fields, *LINK_FIELDS)
    )


def pack_sequences(dataset: DataFrame) -> DataFrame:
    """Store a sequence dataset for repeated passes, with one row per piece and the piece's values as arrays."""
    spark = dataset.sparkSession
    values = [
        name
        for name in dataset.columns
        if name not in (*DRIVE, "split", "step", "steps")
    ]
    longest = chunk_rows(dataset.sparkSession)
    piece_no = F.when(
        F.col("steps") > longest, F.floor(F.col("step") / min(PIECE_ROWS, longest))
    ).otherwise(0)
    pieces = (
        dataset.groupBy(*DRIVE, "split", piece_no.alias("piece_no"))
        .agg(
            F.min("step").alias("first_step"),
            (F.max("step") + 1 < F.max("steps")).alias("continues"),
            F.count("*").alias("steps"),
            F.sort_array(F.collect_list(F.struct("step", *values))).alias("entries"),
        )
        .withColumns({name: F.col(f"entries.{name}") for name in values})
        .drop("entries")
    )
    path = f"{create_scratch_folder(spark)}/pieces"
    pieces.write.parquet(path)
    return spark.read.schema(pieces.schema).parquet(path)


@dataclass(frozen=True)
class TiledEncoding:
    """Flat models and packed sequences, laid out in tiles, with the states in which cut sequences go on."""

    models: DataFrame
    pieces: DataFrame
    most_packs: int
    most_cuts: int
    tasks: int
    cut_states: DataFrame | None = None
    least_packs: int = 1

    @classmethod
    def prepare(cls, models: DataFrame, pieces: DataFrame) -> TiledEncoding:
        """Decide each subject's number of `packs` and `bands`, and find the states at the cuts of long sequences."""
        spark = pieces.sparkSession
        enable_checkpoints(spark)
        # Models may derive from the pieces. `toDF` makes their columns new ones, so a tile can tell its sides apart.
        models = models.toDF(*models.columns)
        sequences = pieces.groupBy("subject_id").agg(
            F.sum("steps").alias("steps"), F.max("piece_no").alias("cuts")
        )
        reservoirs = models.groupBy("subject_id").agg(
            F.count("*").alias("count"), F.sum(F.size("bias")).alias("units")
        )
        packs = F.ceil(F.col("steps") / chunk_rows(spark))
        subjects = (
            sequences.join(reservoirs, "subject_id")
            .withColumn("packs", packs)
            .checkpoint()
        )
        arithmetic = F.sum(F.col("steps").cast("double") * F.col("units"))
        extent = subjects.agg(
            F.min("packs"), F.max("packs"), F.sum("packs"), F.max("cuts"), arithmetic
        )
        least_packs, most_packs, all_packs, most_cuts, unit_steps = (
            value or 0 for value in extent.first()
        )

        # Tiles are few bytes and much arithmetic, so the number of tasks follows the arithmetic.
        usual_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tasks = int(
            np.clip(unit_steps / UNIT_STEPS_PER_TASK, usual_tasks, 16 * usual_tasks)
        )
        least_bands = min(ceil(MIN_BANDS * usual_tasks / max(all_packs, 1)), MIN_BANDS)
        bands = F.greatest(
            F.ceil(F.col("count") / MODELS_PER_BAND),
            F.least("count", F.lit(least_bands)),
        )
        layout = subjects.select("subject_id", "packs", bands.alias("bands"))
        pack = F.pmod(F.hash("session_id", "scenario_no") + F.col("piece_no"), "packs")
        packed = skew_join(
            pieces, layout, ["subject_id"], weight=F.col("steps")
        ).withColumn("pack", pack)
        laid_out = skew_join(models, layout, ["subject_id"])
        return cls(
            laid_out, packed, most_packs, most_cuts, tasks, least_packs=least_packs
        ).settle_cuts()

    def by_packs(self) -> list[TiledEncoding]:
        """This encoding, with the subjects who have a single pack apart from those who have several."""
        if self.most_packs <= 1 or self.least_packs > 1:
            return [self]
        single, several = (
            replace(
                self, models=self.models.where(chosen), pieces=self.pieces.where(chosen)
            )
            for chosen in (F.col("packs") == 1, F.col("packs") > 1)
        )
        tiles = several.pieces.select("subject_id", "packs", "bands").distinct()
        n_tiles = tiles.agg(F.sum(F.col("packs") * F.col("bands"))).first()[0]
        return [
            replace(single, most_packs=1, most_cuts=0, cut_states=None),
            replace(several, least_packs=2, tasks=min(self.tasks, 2 * n_tiles)),
        ]

    def revise(
        self,
        work: Callable[[ModelRun], Mapping[str, Any]],
        added: str | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """The models of subjects with a single pack, with the values that `work` returns in place of their own.

        A tile then has all that its models learn from, so any number of passes costs one shuffle. `added` is the
        schema of new columns. Models without any of the pieces chosen by `where` are left out.
        """
        if self.most_packs > 1:
            raise ValueError(
                "Only models whose subject has a single pack can be revised within their tile."
            )
        fields = StructType(
            [*self.models.schema, *(StructType.fromDDL(added) if added else ())]
        ).toNullable()
        arrow_fields = to_arrow_schema(fields)

        def revised(run: ModelRun) -> pa.Table:
            return pa.Table.from_pylist([run.model | work(run)], arrow_fields)

        return self._on_tiles(revised, fields, where)

    def run(
        self,
        work: Callable[[ModelRun], Mapping[str, Any]],
        schema: str,
        where: Column | None = None,
    ) -> DataFrame:
        """Call `work` for each model and pack, and return its columns behind the model's key.

        Of these columns, a matrix gives one array per row, and a single value is repeated. `where` chooses the
        pieces, for example by their split.
        """
        fields = StructType.fromDDL(f"subject_id BIGINT, model_id BIGINT, {schema}")
        arrow_fields = to_arrow_schema(fields)

        def keyed(run: ModelRun) -> pa.Table:
            return _to_arrow(
                {name: run.model[name] for name in MODEL_KEYS} | work(run), arrow_fields
            )

        return self._on_tiles(keyed, fields, where)

    def _on_tiles(
        self,
        work: Callable[[ModelRun], pa.Table],
        fields: StructType,
        where: Column | None,
    ) -> DataFrame:
        arrow_fields = to_arrow_schema(fields)

        def run_tile(pack: pa.Table, band: pa.Table) -> pa.Table:
            pack = pack.sort_by([(name, "ascending") for name in PIECE_KEYS])
            results = [arrow_fields.empty_table()]
            for row in range(band.num_rows if pack.num_rows else 0):
                model = {
                    name: _from_arrow(band[name][row]) for name in band.column_names
                }
                results.append(work(ModelRun(model, pack)))
            return pa.concat_tables(results)

        pieces = self.pieces if where is None else self.pieces.where(where)
        packs = pieces.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
        )
        bands = self.models.withColumn("band", F.pmod(F.xxhash64("model_id"), "bands"))
        bands = bands.withColumn(
            "pack", F.explode(F.sequence(F.lit(0), F.col("packs") - 1))
        )
        if self.cut_states is not None:
            states = F.collect_list(F.struct(*PIECE_KEYS, "state"))
            starts = self.cut_states.groupBy(*MODEL_KEYS, "pack").agg(
                states.alias("starts")
            )
            bands = bands.join(starts.hint("merge"), [*MODEL_KEYS, "pack"], "left")
        packs, bands = (
            rows.repartition(self.tasks, *TILE_KEYS).groupBy(*TILE_KEYS)
            for rows in (packs, bands)
        )
        return packs.cogroup(bands).applyInArrow(run_tile, fields)

    def settle_cuts(self) -> TiledEncoding:
        """Find the state in which every piece of a long sequence begins.

        Each pass starts every piece where its predecessor ended in the pass before, so after n passes the first
        n cuts are exact. Most reservoirs forget their start within one piece, and the second pass confirms all
        their cuts. Only the others go on to further passes, and are exact all the same.
        """
        schema = "session_id BIGINT, scenario_no BIGINT, piece_no BIGINT, pack BIGINT, state ARRAY<DOUBLE>"

        def hand_on(run: ModelRun) -> dict[str, Any]:
            return {
                "session_id": run.per_piece("session_id"),
                "scenario_no": run.per_piece("scenario_no"),
                "piece_no": run.per_piece("piece_no") + 1,
                "pack": (run.model["pack"] + 1) % run.model["packs"],
                "state": run.pooled()[1],
            }

        unsettled = replace(self, cut_states=None)
        settled = []
        for pass_no in range(1, self.most_cuts + 1):
            earlier = unsettled.cut_states
            states = unsettled.run(hand_on, schema, F.col("continues")).checkpoint()
            unsettled = replace(unsettled, cut_states=states)
            if earlier is None or pass_no == self.most_cuts:
                continue
            changed = F.zip_with(
                "before",
                "state",
                lambda a, b: (a != b) & (F.abs(a - b) > STATE_TOLERANCE),
            )
            compared = earlier.withColumnRenamed("state", "before").join(
                states.hint("merge"), [*MODEL_KEYS, *PIECE_KEYS]
            )
            moved = (
                compared.where(F.array_contains(changed, True))
                .select(*MODEL_KEYS)
                .distinct()
                .checkpoint()
            )
            if moved.isEmpty():
                break
            settled.append(skew_join(states, moved, MODEL_KEYS, "left_anti"))
            models = self.models.join(moved, MODEL_KEYS, "left_semi")
            states = skew_join(states, moved, MODEL_KEYS, "left_semi")
            unsettled = replace(self, models=models, cut_states=states)
        return replace(
            self,
            cut_states=reduce(DataFrame.unionByName, settled, unsettled.cut_states),
        )


@dataclass(frozen=True)
class ModelRun:
    """One model about to run over the pieces of one pack, inside a task."""

    model: dict[str, Any]
    pieces: pa.Table

    @property
    def units(self) -> int:
        """The size of the model's state."""
        return len(self.model["bias"])

    @property
    def lengths(self) -> np.ndarray:
        """The number of rows in each piece."""
        return self.per_piece("steps")

    @property
    def targets(self) -> np.ndarray:
        """What the model should predict at each row."""
        return self.per_row(
            "stressed" if self.model["task"] == "classification" else "slider"
        ).astype(float)

    def per_piece(self, column: str) -> np.ndarray:
        """A column that describes the pieces."""
        return self.pieces[column].to_numpy()

    def per_row(self, column: str) -> np.ndarray:
        """A column's value for every row, piece after piece."""
        if pa.types.is_list(self.pieces[column].type):
            return self.pieces[column].combine_chunks().flatten().to_numpy()
        return np.repeat(self.per_piece(column), self.lengths)

    def start_states(self) -> np.ndarray:
        """The state before each piece. A sequence begins with zeros, unless its piece names a `start`."""
        known = {
            tuple(start[name] for name in PIECE_KEYS): start["state"]
            for start in self.model.get("starts") or ()
        }
        keys = list(
            zip(*(self.per_piece(name).tolist() for name in PIECE_KEYS), strict=True)
        )
        if "start" in self.pieces.column_names:
            starts = zip(keys, self.pieces["start"].to_pylist(), strict=True)
            known |= {
                key: start
                for key, start in starts
                if start and len(start) == self.units
            }
        return np.array([known.get(key, np.zeros(self.units)) for key in keys])

    def slabs(self, slab_rows: int = SLAB_ROWS) -> Iterator[StateSlab]:
        """The model's way through all pieces, some steps at a time."""
        inputs = np.column_stack(
            [self.per_row(name) for name in get_input_weights(self.model)]
        )
        return run_recurrence(
            self.model, inputs, self.lengths, self.start_states(), slab_rows
        )

    def states(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and a matrix with the state of each, a slab at a time."""
        return (
            (slab.rows.ravel(), slab.states.reshape(-1, self.units))
            for slab in self.slabs()
        )

    def outputs(self) -> np.ndarray:
        """Per row, the output of each readout; a model may hold several, one after another."""
        readouts = self.model["readout"].reshape(-1, self.units).T
        outputs = np.empty((self.lengths.sum(), readouts.shape[1]))
        for rows, states in self.states():
            outputs[rows] = states @ readouts
        return outputs

    def pooled(self) -> tuple[np.ndarray, np.ndarray]:
        """Per piece, the sum of its states and its last state."""
        ends = np.cumsum(self.lengths)
        sums, lasts = np.zeros((2, len(ends), self.units))
        for slab in self.slabs():
            pieces = np.searchsorted(ends, slab.rows[0], side="right")
            sums[pieces] += slab.states.sum(axis=0)
            lasts[pieces] = slab.states[-1]
        return sums, lasts


class StateSlab(NamedTuple):
    """Some consecutive steps, by step and sequence: the input's row, and every unit's net input and new state."""

    rows: np.ndarray
    net_inputs: np.ndarray
    states: np.ndarray


def run_recurrence(
    model: Mapping[str, Any],
    inputs: np.ndarray,
    lengths: np.ndarray,
    start: np.ndarray,
    slab_rows: int = SLAB_ROWS,
) -> Iterator[StateSlab]:
    """The leaky recurrence: each step moves the state by `leakage` towards tanh(input + bias + feedback).

    `inputs` holds several sequences one below another, which run side by side, each from its own `start` state.
    """
    input_kernel = np.column_stack([*get_input_weights(model).values(), model["bias"]])
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    feedback_for = _make_feedback_factory(model)
    leakage = model["leakage"]
    for step, sequences, rows in plan_slabs(lengths, len(model["bias"]), slab_rows):
        # A unit's states in all sequences lie together, so that one fetch serves them all.
        if step == 0:
            state = start[sequences].T
        if step == 0 or len(sequences) < state.shape[1]:
            state = np.ascontiguousarray(state[:, : len(sequences)], float)
            feedback = feedback_for(len(sequences))
        net_inputs = input_kernel @ np.ascontiguousarray(inputs[rows].mT)
        states = np.empty_like(net_inputs)
        for net, current in zip(net_inputs, states, strict=True):
            net += feedback(state)
            np.tanh(net, out=current)
            current -= state
            current *= leakage
            current += state
            state = current
        yield StateSlab(rows, net_inputs.mT, states.mT)


def plan_slabs(
    lengths: np.ndarray, units: int, slab_rows: int = SLAB_ROWS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slab: its first step, the sequences that run side by side in it, and its rows by step and sequence."""
    firsts = np.cumsum(lengths) - lengths
    longest_first = np.argsort(-lengths, kind="stable")
    abreast = max(STATE_VALUES // units, 1)
    for group in np.split(longest_first, range(abreast, len(lengths), abreast)):
        step = 0
        while running := np.count_nonzero(lengths[group] > step):
            stop = min(lengths[group[running - 1]], step + max(slab_rows // running, 2))
            yield step, group[:running], np.arange(step, stop)[:, None] + firsts[
                group[:running]
            ]
            step = stop


def get_input_weights(model: Mapping[str, Any]) -> dict[str, np.ndarray]:
    """The dataset's columns that a flat model takes, each with its weight for every unit."""
    return {
        f"z_{name[2:]}": values
        for name, values in model.items()
        if name.startswith("w_") and values is not None
    }


def build_recurrent_matrix(model: Mapping[str, Any]) -> np.ndarray:
    """A flat model's recurrent weights with a row per source and a column per destination; repeated links add up."""
    matrix = np.zeros((len(model["bias"]), len(model["bias"])))
    np.add.at(matrix, (model["src"], model["dst"]), model["weight"])
    return matrix


def _make_feedback_factory(
    model: Mapping[str, Any],
) -> Callable[[int], Callable[[np.ndarray], np.ndarray]]:
    """For a number of sequences, the function that tells what the units receive from states with a row per unit.

    Where each unit has only a few sources, the zeros are skipped.
    """
    units = len(model["bias"])
    counts = np.bincount(model["dst"].astype(int), minlength=units)
    most = max(counts.max(), 1)
    if units < GATHER_COST * most:
        matrix = build_recurrent_matrix(model).T.copy()
        return lambda _: matrix.dot

    # Units are weighed in pairs, which halves the number of products. An odd one gets a partner without links.
    order = np.lexsort((model["src"], model["dst"]))
    slots = np.arange(most) < np.pad(counts, (0, units % 2))[:, None]
    sources = np.zeros(slots.shape, np.intp)
    weights = np.zeros(slots.shape)
    sources[slots], weights[slots] = model["src"][order], model["weight"][order]
    pairs = (weights.reshape(-1, 2, 1, most) * np.eye(2)[:, :, None]).reshape(
        -1, 2, 2 * most
    )

    def for_sequences(count: int) -> Callable[[np.ndarray], np.ndarray]:
        # Every step reuses the same room, since asking for new memory costs more than the arithmetic.
        received = np.empty((len(slots), count))
        result = received[:units]
        by_pair = received.reshape(-1, 2, count)
        in_pairs = most > 1 and count >= MIN_SEQUENCES_FOR_MATMUL
        places = sources.reshape(-1, 2 * most) if in_pairs else sources[:units].T.copy()
        fetched = np.empty((*places.shape, count))
        spread = (
            None if in_pairs else weights[:units].T[:, :, None].repeat(count, axis=2)
        )

        def feedback(state: np.ndarray) -> np.ndarray:
            state.take(places, axis=0, out=fetched, mode="clip")
            if in_pairs:
                np.matmul(pairs, fetched, out=by_pair)
            elif most > 1:
                np.einsum("dus,dus->us", fetched, spread, out=result)
            else:
                np.multiply(fetched[0], spread[0], out=result)
            return result

        return feedback

    return for_sequences


def _from_arrow(cell: pa.Scalar) -> Any:
    if (
        cell.is_valid
        and pa.types.is_list(cell.type)
        and pa.types.is_primitive(cell.type.value_type)
    ):
        return cell.values.to_numpy(zero_copy_only=False)
    return cell.as_py()


def _to_arrow(columns: Mapping[str, Any], schema: pa.Schema) -> pa.Table:
    rows = max(
        (len(values) for values in columns.values() if not np.isscalar(values)),
        default=1,
    )
    arrays = []
    for field in schema:
        values = columns[field.name]
        if np.isscalar(values):
            arrays.append(pa.repeat(pa.scalar(values, field.type), rows))
        elif isinstance(values, pa.Array):
            arrays.append(values.cast(field.type))
        elif values.ndim == 2:
            arrays.append(
                pa.ListArray.from_arrays(
                    np.arange(rows + 1) * values.shape[1], values.ravel(), field.type
                )
            )
        else:
            arrays.append(pa.array(values, field.type))
    return pa.table(arrays, schema=schema)
