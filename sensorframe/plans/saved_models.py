"""Spark jobs for saved reservoir models: per-subject inference, evaluation and readout refitting.

A model consists of a fixed recurrent network (the reservoir) and a linear readout of its state. Classification
models predict the `stressed` label; all others predict the slider value.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.operators.reservoir import (
    CACHED_VALUES,
    LINK_FIELDS,
    MODEL_KEYS,
    PIECE_KEYS,
    TiledEncoding,
    ModelRun,
    flatten_models,
    build_recurrent_matrix,
    nest_models,
    pack_sequences,
    plan_slabs,
)
from sensorframe.operators.series import split_series
from sensorframe.plans.sequences import scale_by_baseline
from sensorframe.storage import (
    overwrite_report_partitions,
    create_scratch_folder,
    materialize_to_parquet,
)
from sensorframe.study import (
    DECISION_THRESHOLD,
    DRIVE,
    FEATURE_SAMPLES,
    MODEL_CHECKPOINTS,
    PENALTIES,
    SPLITS,
)

# Maximum number of partial sums per model that one task aggregates; larger counts use a tree reduction.
FAN_IN = 32
# Models are large, so tasks emit them in small batches.
MODELS_PER_BATCH = 16
# Maximum state values (200 MB) a tile caches between fitting and scoring. Above this, states are recomputed.
MOST_KEPT_STATES = 25_000_000
ERROR_SUMS = """
    split STRING, candidate INT, samples BIGINT, hits BIGINT, misses BIGINT, false_alarms BIGINT,
    squared_error DOUBLE, log_loss DOUBLE"""


# States and predictions


def reservoir_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training sequence with its subject's latest model and return the state after each sample."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    def collect_states(run: ModelRun) -> dict[str, Any]:
        states = np.empty((run.lengths.sum(), run.units))
        for row_indices, slab_states in run.states():
            states[row_indices] = slab_states
        return {
            "sample_id": run.per_row("sample_id"),
            "session_id": run.per_row("session_id"),
            "step": run.per_row("first_step")
            + np.concatenate([np.arange(length) for length in run.lengths]),
            "state": states,
        }

    encoding = TiledEncoding.prepare(
        get_latest_models(saved), pack_sequences(scale_by_baseline(features))
    )
    states = encoding.run(
        collect_states,
        "sample_id BIGINT, session_id BIGINT, step BIGINT, state ARRAY<DOUBLE>",
    )
    return states.select("sample_id", "model_id", "session_id", "step", "state")


def pooled_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each drive into fixed-size features for every saved model: the mean, sum and last state of each unit."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    def pool_pieces(run: ModelRun) -> dict[str, Any]:
        sums, last_states = run.pooled()
        return {
            **{name: run.per_piece(name) for name in (*PIECE_KEYS, "steps")},
            "sums": sums,
            "lasts": last_states,
        }

    schema = """
        session_id BIGINT, scenario_no BIGINT, piece_no BIGINT, steps BIGINT, sums ARRAY<DOUBLE>, lasts ARRAY<DOUBLE>"""
    return (
        TiledEncoding.prepare(
            flatten_models(saved), pack_sequences(scale_by_baseline(features))
        )
        .run(pool_pieces, schema)
        .select(
            "model_id",
            *PIECE_KEYS,
            "steps",
            F.posexplode(F.arrays_zip("sums", "lasts")).alias("unit", "pooled"),
        )
        .groupBy("model_id", "session_id", "scenario_no", "unit")
        .agg(
            F.sum("steps").alias("steps"),
            (F.sum("pooled.sums") / F.sum("steps")).alias("state_mean"),
            F.sum("pooled.sums").alias("state_sum"),
            F.max_by("pooled.lasts", "piece_no").alias("state_last"),
        )
    )


def readout_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each sample with its subject's latest model and write to `predictions`, partitioned by subject."""
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    predictions = predict(
        TiledEncoding.prepare(
            get_latest_models(saved), pack_sequences(scale_by_baseline(features))
        )
    )

    path = f"{output_dir}/predictions"
    predictions.hint("rebalance", "subject_id").write.mode("overwrite").partitionBy(
        "subject_id"
    ).parquet(path)
    return spark.read.schema(predictions.schema).parquet(path).drop("subject_id")


def get_latest_models(saved: DataFrame) -> DataFrame:
    """Return each subject's latest model with at least one unit, in flattened form."""
    latest = (
        saved.where(F.array_size("units") > 0)
        .groupBy("subject_id")
        .agg(F.max("model_id").alias("model_id"))
    )
    return flatten_models(saved.join(latest, MODEL_KEYS, "left_semi"))


def predict(encoding: TiledEncoding) -> DataFrame:
    """Apply each model's readout and return the prediction, predicted class and target for every sample."""

    def apply_readout(run: ModelRun) -> dict[str, Any]:
        sample_columns = {
            "sample_id": run.per_row("sample_id"),
            "split": run.per_row("split"),
        }
        return {
            **sample_columns,
            "prediction": run.outputs()[:, 0],
            "target": run.targets,
        }

    predictions = encoding.run(
        apply_readout,
        "sample_id BIGINT, split STRING, prediction DOUBLE, target DOUBLE",
    )
    predicted_class = (
        (F.col("prediction") > DECISION_THRESHOLD).cast("int").alias("predicted_class")
    )
    return predictions.select(
        "subject_id",
        "sample_id",
        "model_id",
        "split",
        "prediction",
        predicted_class,
        "target",
    )


def predict_incremental(
    models: DataFrame, steps: DataFrame, previous_states: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Predict the next steps of each drive, resuming from its previous `state` if there is one.

    Expects one model per subject. Steps are processed in `sample_id` order. Returns the steps with `model_id` and
    `prediction` added, and the updated state of each drive.
    """
    value_fields = [field for field in steps.schema if field.name not in DRIVE]

    def apply_readout(run: ModelRun) -> dict[str, Any]:
        offsets = np.r_[0, np.cumsum(run.lengths)]
        predictions = np.empty(offsets[-1])
        last_states = np.empty((len(run.lengths), run.units))
        for slab in run.slabs():
            predictions[slab.rows] = slab.states @ run.model["readout"]
            last_states[np.searchsorted(offsets, slab.rows[0], side="right") - 1] = (
                slab.states[-1]
            )
        passthrough = {
            name: run.pieces[name].combine_chunks()
            for name in (*PIECE_KEYS, *(field.name for field in value_fields))
        }
        return passthrough | {
            "prediction": pa.ListArray.from_arrays(offsets, predictions),
            "state": last_states,
        }

    indexed_steps = split_series(steps.checkpoint(), DRIVE, ["sample_id"])
    dataset = indexed_steps.select(
        *steps.columns, F.col("pos").alias("step"), F.col("length").alias("steps")
    )
    initial_states = previous_states.select(
        *DRIVE, F.lit(0).alias("piece_no"), F.col("state").alias("start")
    )
    pieces = pack_sequences(dataset.withColumn("split", F.lit("live"))).join(
        initial_states, [*DRIVE, "piece_no"], "left"
    )

    array_fields_ddl = ", ".join(
        f"{field.name} ARRAY<{field.dataType.simpleString()}>" for field in value_fields
    )
    schema = f"""
        session_id BIGINT, scenario_no BIGINT, piece_no BIGINT, {array_fields_ddl}, prediction ARRAY<DOUBLE>,
        state ARRAY<DOUBLE>"""
    results = (
        TiledEncoding.prepare(models, pieces).run(apply_readout, schema).checkpoint()
    )
    exploded_steps = F.inline(
        F.arrays_zip(*(field.name for field in value_fields), "prediction")
    )
    last_states = results.groupBy(*DRIVE).agg(
        F.max_by("state", "piece_no").alias("state")
    )
    return results.select(*DRIVE, "model_id", exploded_steps), last_states


# Evaluation


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, MSE, cross-entropy and F1 for every saved model on the train, eval and test splits."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    encoding = TiledEncoding.prepare(
        flatten_models(saved), pack_sequences(scale_by_baseline(features))
    )
    return _score_models(encoding, SPLITS).select(
        "model_id", "split", "samples", "accuracy", "mse", "bce", "f1"
    )


def evaluate_stored_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved model on its subject's test drives; see `evaluate_models`."""
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    test_drives = scale_by_baseline(features).where(F.col("split") == "test")
    return evaluate_models(saved, pack_sequences(test_drives), output_dir)


def evaluate_models(saved: DataFrame, pieces: DataFrame, output_dir: str) -> DataFrame:
    """Compute each model's accuracy and F1 over all test rows of its subject.

    Writes one JSON document per subject and task to `test_results`, with the metrics sorted by `model_id`. Models
    that are broken or have no test data are written to `untested_models`. Other subjects' partitions are preserved
    in both outputs.
    """
    scores = _score_models(
        TiledEncoding.prepare(flatten_models(saved), pieces), ["test"]
    )
    results = scores.select(
        "model_id", "subject_id", "task", "samples", "accuracy", "f1"
    ).checkpoint()

    reason = (
        F.when(F.array_size("units") > 0, "no_test_data")
        .otherwise("broken")
        .alias("reason")
    )
    untested = saved.select(*MODEL_KEYS, reason).join(results, MODEL_KEYS, "left_anti")
    overwrite_report_partitions(untested, saved, f"{output_dir}/untested_models")
    (
        results.groupBy("subject_id", "task")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_id", "accuracy", "f1"))).alias(
                "tested"
            )
        )
        .select(
            "subject_id",
            "task",
            "tested.model_id",
            F.col("tested.accuracy").alias("acc"),
            "tested.f1",
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("subject_id", "task")
        .json(f"{output_dir}/test_results")
    )
    return results


def _score_models(encoding: TiledEncoding, splits: list[str]) -> DataFrame:
    """Compute metrics per model, split and `candidate` (the readout index) from per-tile error sums."""
    return _aggregate_metrics(_compute_tile_errors(encoding, splits))


def _compute_tile_errors(encoding: TiledEncoding, splits: list[str]) -> DataFrame:
    def sum_errors(run: ModelRun) -> dict[str, Any]:
        return {"task": run.model["task"], **_compute_error_sums(run, run.outputs())}

    return encoding.run(
        sum_errors, f"task STRING, {ERROR_SUMS}", F.col("split").isin(splits)
    )


def _compute_error_sums(run: ModelRun, output: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the `ERROR_SUMS` columns per piece and readout from each readout's per-row output."""
    target = run.targets[:, None]
    predicted_positive = output > DECISION_THRESHOLD
    actual_positive = target > DECISION_THRESHOLD
    terms = {
        "samples": np.ones(output.shape, dtype=bool),
        "hits": predicted_positive & actual_positive,
        "misses": ~predicted_positive & actual_positive,
        "false_alarms": predicted_positive & ~actual_positive,
        "squared_error": (output - target) ** 2,
        "log_loss": np.logaddexp(0, output) - output * target,
    }
    piece_offsets = np.cumsum(run.lengths) - run.lengths
    num_candidates = output.shape[1]
    return {
        "split": np.repeat(run.per_piece("split"), num_candidates),
        "candidate": np.tile(np.arange(num_candidates), len(piece_offsets)),
        **{
            name: np.add.reduceat(term, piece_offsets).ravel()
            for name, term in terms.items()
        },
    }


def _aggregate_metrics(error_sums: DataFrame) -> DataFrame:
    sample_count = F.sum("samples")
    true_positives = F.sum("hits")
    error_count = F.sum("misses") + F.sum("false_alarms")
    return error_sums.groupBy(*MODEL_KEYS, "task", "split", "candidate").agg(
        *(
            F.sum(name).alias(name)
            for name in ("samples", "hits", "misses", "false_alarms")
        ),
        ((sample_count - error_count) / sample_count).alias("accuracy"),
        (F.sum("squared_error") / sample_count).alias("mse"),
        (F.sum("log_loss") / sample_count).alias("bce"),
        F.coalesce(
            F.try_divide(2 * true_positives, 2 * true_positives + error_count),
            F.lit(0.0),
        ).alias("f1"),
    )


# Ridge readouts


def ridge_normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal equations of each subject's latest model, from which any ridge penalty can be solved.

    `gram` is the sum of state products over the training rows for each pair of units. `moment` is the sum of state
    times target and is only set on the diagonal.
    """
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    def compute_normal_equations(run: ModelRun) -> dict[str, Any]:
        targets = run.targets
        gram = np.zeros((run.units, run.units))
        moment = np.zeros(run.units)
        for row_indices, states in run.states():
            gram += states.T @ states
            moment += targets[row_indices] @ states
        i, j = np.triu_indices(run.units)
        return {
            "unit_i": i,
            "unit_j": j,
            "samples": len(targets),
            "gram": gram[i, j],
            "moment": moment[i],
        }

    training_drives = scale_by_baseline(features).where(F.col("split") == "train")
    return (
        TiledEncoding.prepare(get_latest_models(saved), pack_sequences(training_drives))
        .run(
            compute_normal_equations,
            "unit_i INT, unit_j INT, samples BIGINT, gram DOUBLE, moment DOUBLE",
        )
        .groupBy("model_id", "unit_i", "unit_j")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("gram").alias("gram"),
            F.when(F.col("unit_i") == F.col("unit_j"), F.sum("moment")).alias("moment"),
        )
    )


def ridge_readout_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit every saved model's readout for each L2 penalty and select the one with the lowest eval loss.

    Writes the models with their selected readout and penalty to `refitted_models`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    splits = ["train", "eval"]
    drives = scale_by_baseline(features).where(F.col("split").isin(splits))
    trials, refitted = fit_and_select_readouts(
        TiledEncoding.prepare(flatten_models(saved), pack_sequences(drives)), splits
    )

    nest_models(refitted).select(*saved.columns, "l2").write.mode("overwrite").parquet(
        f"{output_dir}/refitted_models"
    )
    return trials.select(
        "model_id",
        "l2",
        F.col("train_loss").alias("train_mse"),
        F.col("criterion").alias("eval_loss"),
        "chosen",
    )


def weighted_stress_readout(
    spark: SparkSession,
    data_dir: str,
    stress_weights: Sequence[int] = (1, 2, 3, 4),
    l2: float = 1.0,
) -> DataFrame:
    """Refit the saved classifiers with stressed samples upweighted, trading false negatives for false positives."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    classifiers = flatten_models(saved.where(F.col("task") == "classification"))
    drives = scale_by_baseline(features).where(F.col("split") != "test")
    fitted = fit_readouts(
        TiledEncoding.prepare(classifiers, pack_sequences(drives)), [l2], stress_weights
    )
    stress_weight = F.lit(list(stress_weights))[F.col("candidate")].alias(
        "stress_weight"
    )
    return _score_models(fitted, ["eval"]).select(
        "model_id",
        stress_weight,
        F.col("mse").alias("eval_mse"),
        "hits",
        "misses",
        "false_alarms",
    )


def fit_and_select_readouts(
    encoding: TiledEncoding, splits: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Grid-search the L2 penalty and select the best readout for each model.

    Returns the metrics per model and `l2`, and the flattened models with their `chosen` readout. Selection minimises
    `criterion` on the eval split: cross-entropy for classification, otherwise MSE. Models without train or eval rows
    are excluded.
    """
    subset_results = [
        _fit_and_sum_errors(subset, splits) for subset in encoding.by_packs()
    ]
    fitted, error_sums = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*subset_results, strict=True)
    )

    criterion = F.when(F.col("task") == "classification", F.col("bce")).otherwise(
        F.col("mse")
    )
    split_metrics = [
        F.max(F.when(F.col("split") == split, F.col(metric))).alias(f"{split}_{name}")
        for name, metric in (("loss", "mse"), ("accuracy", "accuracy"), ("f1", "f1"))
        for split in splits
    ]
    trials = (
        _aggregate_metrics(error_sums)
        .groupBy(*MODEL_KEYS, "candidate")
        .agg(
            F.max(F.when(F.col("split") == "eval", criterion)).alias("criterion"),
            *split_metrics,
        )
        .where(F.col("criterion").isNotNull())
        .withColumn("l2", F.lit(PENALTIES)[F.col("candidate")])
        .withColumn(
            "chosen",
            F.row_number().over(
                Window.partitionBy(*MODEL_KEYS).orderBy("criterion", "candidate")
            )
            == 1,
        )
        .checkpoint()
    )
    selected = fitted.join(
        trials.where(F.col("chosen")).hint("shuffle_hash"), MODEL_KEYS
    )
    readout = F.slice(
        "readout", F.col("candidate") * F.size("bias") + 1, F.size("bias")
    )
    return trials, selected.withColumn("readout", readout).drop(
        "candidate", "criterion", "chosen"
    )


def _fit_and_sum_errors(
    encoding: TiledEncoding, splits: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Fit one readout per penalty and return the fitted models and their error sums on the given splits.

    Models without training rows are excluded. With a single pack per subject, one tile fits and scores from the same
    states, which avoids shuffling the Gram matrices.
    """
    if encoding.most_packs > 1:
        fitted = fit_readouts(encoding, PENALTIES)
        return fitted.models, _compute_tile_errors(fitted, splits)

    def fit_and_score(run: ModelRun) -> dict[str, Any]:
        is_train = run.per_piece("split") == "train"
        if not is_train.any():
            return {"errors": None}
        train_run = replace(run, pieces=run.pieces.filter(is_train))
        run = replace(
            run,
            pieces=pa.concat_tables([train_run.pieces, run.pieces.filter(~is_train)]),
        )
        targets, cached_states = train_run.targets, None
        if run.lengths.sum() * run.units <= MOST_KEPT_STATES:
            cached_states = np.empty((run.lengths.sum(), run.units))
            for slab in run.slabs(CACHED_VALUES // run.units):
                cached_states[slab.rows] = slab.states

        gram = np.zeros((run.units + 1, run.units + 1))
        # Small penalties amplify rounding error, so accumulate slab by slab in exactly the same order as `fit_readouts`.
        slab_rows = (
            rows.ravel() for *_, rows in plan_slabs(train_run.lengths, run.units)
        )
        for rows, states in (
            train_run.states()
            if cached_states is None
            else ((rows, cached_states[rows]) for rows in slab_rows)
        ):
            design = np.ascontiguousarray(np.column_stack([states, targets[rows]]))
            gram += design.T @ design
        readouts = solve_ridge_readouts(gram, PENALTIES)
        run = replace(run, model=run.model | {"readout": readouts.ravel()})
        sums = _compute_error_sums(
            run, run.outputs() if cached_states is None else cached_states @ readouts.T
        )
        return {"readout": readouts.ravel(), "errors": pa.table(sums).to_pylist()}

    split_filter = F.col("split").isin("train", *splits)
    fitted = materialize_to_parquet(
        encoding.revise(
            fit_and_score, f"errors ARRAY<STRUCT<{ERROR_SUMS}>>", split_filter
        )
    )
    error_sums = fitted.select(*MODEL_KEYS, "task", F.inline("errors")).where(
        F.col("split").isin(splits)
    )
    return fitted.dropna(subset="errors").drop("errors"), error_sums


def fit_readouts(
    encoding: TiledEncoding,
    penalties: Sequence[float],
    stress_weights: Sequence[float] = (1,),
) -> TiledEncoding:
    """Fit one readout per class weight and penalty, in that order, for each model that has training rows.

    All readouts are fitted in a single pass. Each tile returns the upper triangle of the Gram matrix of
    [states, target] over all its rows and, if classes are weighted, a second one over the stressed rows only. These
    partial sums are aggregated per model and solved.
    """
    num_grams = 2 if any(weight != 1 for weight in stress_weights) else 1

    def compute_partial_grams(run: ModelRun) -> dict[str, Any]:
        targets = run.targets
        is_stressed = run.per_row("stressed") == 1
        grams = np.zeros((num_grams, run.units + 1, run.units + 1))
        for row_indices, states in run.states():
            design = np.column_stack([states, targets[row_indices]])
            grams[0] += design.T @ design
            if num_grams > 1:
                design = design[is_stressed[row_indices]]
                grams[1] += design.T @ design
        sums = grams[:, *np.triu_indices(run.units + 1)].reshape(1, -1)
        return {"part": run.model["pack"], "units": run.units, "sums": sums}

    def solve_readouts(pdf: pd.DataFrame) -> pd.DataFrame:
        size = pdf["units"].iloc[0] + 1
        grams = np.zeros((num_grams, size, size))
        grams[:, *np.triu_indices(size)] = (
            pdf.sort_values("part")["sums"].sum().reshape(num_grams, -1)
        )
        readouts = [
            solve_ridge_readouts(grams[0] + (weight - 1) * grams[-1], penalties)
            for weight in stress_weights
        ]
        return pdf[MODEL_KEYS].head(1).assign(readout=[np.ravel(readouts)])

    partial_sums = encoding.run(
        compute_partial_grams,
        "part BIGINT, units INT, sums ARRAY<DOUBLE>",
        F.col("split") == "train",
    )
    partial_sums = tree_reduce_sums(partial_sums, encoding.most_packs)
    per_model = partial_sums.repartition(encoding.tasks, *MODEL_KEYS).groupBy(
        *MODEL_KEYS
    )
    readouts = per_model.applyInPandas(
        solve_readouts, "subject_id BIGINT, model_id BIGINT, readout ARRAY<DOUBLE>"
    )
    return replace(
        encoding,
        models=encoding.models.drop("readout")
        .join(readouts.hint("merge"), MODEL_KEYS)
        .checkpoint(),
    )


def tree_reduce_sums(partial_sums: DataFrame, max_parts: int) -> DataFrame:
    """Tree-reduce each model's `sums` by `part` until at most `FAN_IN` partial sums remain per model."""

    def sum_group(pdf: pd.DataFrame) -> pd.DataFrame:
        # Sum in a fixed order so that floating-point rounding, and therefore the readout, is deterministic.
        sums = pdf.sort_values("part")["sums"].sum()
        return pdf.head(1).assign(part=pdf["group"], sums=[sums]).drop(columns="group")

    while max_parts > FAN_IN:
        groups = partial_sums.withColumn(
            "group", F.floor(F.col("part") / FAN_IN)
        ).groupBy(*MODEL_KEYS, "group")
        partial_sums = groups.applyInPandas(sum_group, partial_sums.schema)
        max_parts = max_parts / FAN_IN
    return partial_sums


def solve_ridge_readouts(gram: np.ndarray, penalties: Sequence[float]) -> np.ndarray:
    """Solve for one ridge readout per penalty, using the upper triangle of the Gram matrix of [states, target]."""
    gram = np.nan_to_num(gram, posinf=0, neginf=0)
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1], UPLO="U")
    projected_moment = gram[:-1, -1] @ eigenvectors
    return np.array(
        [
            eigenvectors @ (projected_moment / (eigenvalues.clip(0) + l2))
            for l2 in penalties
        ]
    )


# Model conversion


def reservoir_rescale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_radius: float = 0.9,
) -> DataFrame:
    """Rescale every saved reservoir so that its leaky transition matrix has the target spectral radius.

    Writes the models to `rescaled_models` and returns their scaling statistics. A model with a spectral radius of 0
    cannot be rescaled and keeps its recurrent weights.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    def rescale_model(model: dict[str, Any]) -> dict[str, Any]:
        leakage = model["leakage"]
        weights = build_recurrent_matrix(model)
        retention = (1 - leakage) * np.eye(len(weights))
        transition = retention + leakage * weights
        radius = np.abs(np.linalg.eigvals(transition)).max()
        stats = {"radius": radius, "factor": np.nan, "rescaled_norm": np.nan}
        if radius > 0:
            weights = (target_radius / radius * transition - retention) / leakage
            stats |= {
                "factor": target_radius / radius,
                "rescaled_norm": np.linalg.norm(weights),
            }
        src, dst = np.nonzero(weights)
        return {**model, **stats, "src": src, "dst": dst, "weight": weights[src, dst]}

    def rescale_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for model_batch in batched(
            (model for batch in batches for model in batch.to_dict("records")),
            MODELS_PER_BATCH,
        ):
            yield pd.DataFrame(map(rescale_model, model_batch))

    models = flatten_models(
        saved.where((F.col("leakage") > 0) & (F.col("leakage") <= 1))
    )
    repartitioned = models.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "model_id"
    )
    stats_schema = StructType.fromDDL(
        "radius DOUBLE, factor DOUBLE, rescaled_norm DOUBLE"
    )
    rescaled_flat = repartitioned.mapInPandas(
        rescale_partition, StructType([*models.schema, *stats_schema])
    )
    rescaled = nest_models(rescaled_flat).select(*saved.columns, *stats_schema.names)

    rescaled.write.mode("overwrite").parquet(f"{output_dir}/rescaled_models")
    stored = spark.read.schema(rescaled.schema).parquet(f"{output_dir}/rescaled_models")
    return stored.select(
        "model_id", F.size("units").alias("unit_count"), *stats_schema.names
    )


def export_dense_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every saved model to `dense_models` as dense weight matrices for a neural-network framework's layer.

    The pre-activation at each step is `inputs @ input_kernel + state @ recurrent_kernel + bias`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    saved = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    models = flatten_models(saved)
    sparse_rows = (
        models.select(*MODEL_KEYS, F.inline(F.arrays_zip(*LINK_FIELDS)))
        .groupBy(*MODEL_KEYS, "src", "dst")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*MODEL_KEYS, "src")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("dst", "weight"))).alias(
                "targets"
            )
        )
        .groupBy(*MODEL_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("src", "targets"))).alias(
                "sources"
            )
        )
    )
    unit_indices = F.sequence(F.lit(0), F.size("bias") - 1)
    rows = F.transform(unit_indices, lambda src: F.col("sources")[src])
    kernel = F.transform(
        rows,
        lambda row: F.transform(
            unit_indices, lambda dst: F.coalesce(row[dst], F.lit(0.0))
        ),
    )
    dense = models.join(sparse_rows, MODEL_KEYS, "left").select(
        *(*MODEL_KEYS, "task", "leakage"),
        F.array("w_tonic", "w_phasic").alias("input_kernel"),
        kernel.alias("recurrent_kernel"),
        "bias",
        "readout",
    )

    dense.write.mode("overwrite").parquet(f"{output_dir}/dense_models")
    return spark.read.schema(dense.schema).parquet(f"{output_dir}/dense_models")
