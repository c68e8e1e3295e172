"""Recursive (IIR) filters over series of any length.

An IIR filter has an infinite impulse response, so no overlap makes the chunks of a long series independent. It is
linear, though: each chunk applies an affine transform to the filter state, and that transform can be computed locally.
A prefix scan over these small transforms gives each chunk its exact initial state, so all chunks can run in parallel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.skew import chunk_rows, skew_join

# Number of rows processed per matrix product within a task.
STRIDE = 128
# Maximum number of transforms composed by one task of the prefix scan.
MAX_SCAN_LINKS = 4096


@dataclass(frozen=True)
class RecursiveFilter:
    """A cascade of second-order sections, each with three feedforward and two feedback coefficients."""

    sections: tuple[tuple[float, float, float, float, float], ...]

    def __post_init__(self) -> None:
        if not self.sections or any(
            np.abs(np.roots([1, -f1, -f2])).max() >= 1 for *_, f1, f2 in self.sections
        ):
            raise ValueError(
                "A filter needs at least one section, and all of them must be stable."
            )

    @classmethod
    def butterworth(
        cls, cutoff_hz: float, order: int, rate_hz: float, high_pass: bool = False
    ) -> RecursiveFilter:
        """Design a Butterworth (maximally flat) low-pass or high-pass filter with its -3 dB point at the cutoff."""
        if not 0 < cutoff_hz < rate_hz / 2 or order < 1:
            raise ValueError(
                f"The cutoff must lie between 0 and {rate_hz / 2} Hz, and the order must be at least 1."
            )
        warped_cutoff = math.tan(math.pi * cutoff_hz / rate_hz)
        sign = -1 if high_pass else 1
        sections = []
        for pole_pair in range(order // 2):
            damping = (
                2
                * warped_cutoff
                * math.sin(math.pi * (2 * pole_pair + 1) / (2 * order))
            )
            a0 = 1 + damping + warped_cutoff**2
            f1 = 2 * (1 - warped_cutoff**2) / a0
            f2 = (2 * damping - a0) / a0
            b0 = (1 - sign * f1 - f2) / 4
            sections.append((b0, 2 * sign * b0, b0, f1, f2))
        if order % 2:
            f1 = (1 - warped_cutoff) / (1 + warped_cutoff)
            b0 = (1 - sign * f1) / 2
            sections.append((b0, sign * b0, 0.0, f1, 0.0))
        return cls(tuple(sections))

    def run(
        self, values: np.ndarray, state: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered values and the final state. `state` defaults to the steady state for the first value."""
        powers, input_to_output, input_to_state, state_to_output = self._stride_matrices
        steady_state = values[0] * self._resting_state
        state = np.zeros_like(steady_state) if state is None else state - steady_state
        strides = np.pad(values - values[0], (0, -len(values) % STRIDE)).reshape(
            -1, STRIDE
        )
        initial_states = np.empty((len(strides), len(state)))
        for i, inputs in enumerate(strides):
            n_rows = min(len(values) - i * STRIDE, STRIDE)
            initial_states[i], state = (
                state,
                powers[n_rows] @ state + inputs[:n_rows] @ input_to_state[-n_rows:],
            )

        dc_gain = round(
            math.prod(
                (b0 + b1 + b2) / (1 - f1 - f2) for b0, b1, b2, f1, f2 in self.sections
            ),
            12,
        )
        outputs = (
            strides @ input_to_output + initial_states @ state_to_output
        ).ravel()[: len(values)]
        return dc_gain * values[0] + outputs, state + steady_state

    def effect(self, values: np.ndarray, is_first: bool) -> np.ndarray:
        """Return a chunk's affine state transform in homogeneous coordinates. The first chunk initializes the state."""
        state_size = 2 * len(self.sections)
        matrix = np.eye(state_size + 1)
        matrix[:-1, :-1] = (
            0 if is_first else np.linalg.matrix_power(self._step[:-1, :-1], len(values))
        )
        matrix[:-1, -1] = self.run(values, None if is_first else np.zeros(state_size))[
            1
        ]
        return matrix

    @cached_property
    def _step(self) -> np.ndarray:
        """The state-space matrix that maps the current state and input to the next state and output."""
        identity = np.eye(2 * len(self.sections) + 1)
        signal, rows = identity[-1], []
        for i, (b0, b1, b2, f1, f2) in enumerate(self.sections):
            output = b0 * signal + identity[2 * i]
            rows += [
                b1 * signal + f1 * output + identity[2 * i + 1],
                b2 * signal + f2 * output,
            ]
            signal = output
        return np.array([*rows, signal])

    @cached_property
    def _resting_state(self) -> np.ndarray:
        """The steady state for a constant input of 1."""
        return np.linalg.solve(
            np.eye(len(self._step) - 1) - self._step[:-1, :-1], self._step[:-1, -1]
        )

    @cached_property
    def _stride_matrices(self) -> tuple[np.ndarray, ...]:
        """State matrix powers 0 to `STRIDE`, and a stride's input-to-output, input-to-state and state-to-output maps."""
        state_matrix = self._step[:-1, :-1]
        input_vector = self._step[:-1, -1]
        output_vector = self._step[-1, :-1]
        powers = np.array(
            list(
                accumulate(
                    [state_matrix] * STRIDE,
                    np.matmul,
                    initial=np.eye(len(state_matrix)),
                )
            )
        )
        impulse_response = np.r_[
            self._step[-1, -1], output_vector @ powers[:-2] @ input_vector
        ]
        lags = np.arange(STRIDE) - np.arange(STRIDE)[:, None]
        return (
            powers,
            np.triu(impulse_response[lags]),
            powers[-2::-1] @ input_vector,
            (output_vector @ powers[:-1]).T,
        )


def with_filtered(
    df: DataFrame,
    keys: list[str],
    signal_col: str,
    iir_filter: RecursiveFilter,
    forward_col: str,
    smooth_col: str,
) -> DataFrame:
    """Add the forward-filtered signal as `forward_col` and the zero-phase (forward-backward) result as `smooth_col`.

    `df` must hold chunked series without overlap rows. Within a series, the signal must have no nulls or only nulls.
    """
    chunk_metadata = df.schema["chunk"].metadata
    payload_cols = [name for name in df.columns if name not in (*keys, "chunk", "pos")]

    @F.arrow_udf("ARRAY<DOUBLE>")
    def compute_transforms(chunks: pa.Array, scan_indices: pa.Array) -> pa.Array:
        matrices = map(
            iir_filter.effect, map(_to_numpy, chunks), scan_indices.to_numpy() == 0
        )
        return pa.array([matrix.ravel() for matrix in matrices], pa.list_(pa.float64()))

    @F.arrow_udf("ARRAY<DOUBLE>")
    def filter_chunks(chunks: pa.Array, prefixes: pa.Array) -> pa.Array:
        states = (
            _to_matrix(transform)[:-1, -1] if transform.is_valid else None
            for transform in prefixes
        )
        outputs = [
            iir_filter.run(_to_numpy(values), state)[0]
            for values, state in zip(chunks, states, strict=True)
        ]
        return pa.array(outputs, pa.list_(pa.float64()), from_pandas=True)

    def apply_pass(
        chunks_df: DataFrame, output_col: str, values: Column, backwards: bool
    ) -> DataFrame:
        if not chunk_metadata["chunks"]:
            return chunks_df.withColumn(
                output_col, filter_chunks(values, F.lit(None).cast("array<double>"))
            )
        last_chunk = F.ceil(
            F.col("_rows")[0]["length"] / chunk_metadata["chunk_length"]
        )
        chunks_df = chunks_df.withColumn(
            "_link", last_chunk - F.col("chunk") if backwards else F.col("chunk") - 1
        )
        chunks_df = chunks_df.checkpoint()
        transforms_df = chunks_df.where(F.col("chunk") > 0).select(
            *keys, "_link", compute_transforms(values, "_link").alias("_effect")
        )
        prefixes_df = _prefix_scan(transforms_df, keys, chunk_metadata["chunks"]).where(
            F.col("_link") > 0
        )
        joined_df = skew_join(chunks_df, prefixes_df, [*keys, "_link"], "left")
        return joined_df.withColumn(output_col, filter_chunks(values, "_effect")).drop(
            "_link", "_effect"
        )

    chunks_df = df.groupBy(*keys, "chunk").agg(
        F.sort_array(F.collect_list(F.struct("pos", *payload_cols))).alias("_rows")
    )
    chunks_df = apply_pass(
        chunks_df, forward_col, F.col("_rows")[signal_col], backwards=False
    )
    chunks_df = apply_pass(
        chunks_df, smooth_col, F.reverse(forward_col), backwards=True
    ).withColumn(smooth_col, F.reverse(smooth_col))
    exploded_df = chunks_df.select(
        *keys, F.inline(F.arrays_zip("_rows", forward_col, smooth_col))
    )
    return exploded_df.select(*keys, "_rows.*", forward_col, smooth_col)


def _prefix_scan(
    transforms_df: DataFrame, keys: list[str], max_length: int
) -> DataFrame:
    """Replace each `_effect` with the composition of all preceding ones. Long sequences are scanned recursively in groups."""
    group_size = min(max(chunk_rows(transforms_df.sparkSession), 2), MAX_SCAN_LINKS)

    def compose_transforms(group: pa.Table) -> tuple[pa.Table, pa.Array]:
        group = group.sort_by("_link")
        matrices = list(map(_to_matrix, group["_effect"]))
        products = accumulate(
            matrices, lambda acc, matrix: matrix @ acc, initial=np.eye(len(matrices[0]))
        )
        return group, pa.array(
            [product.ravel() for product in products], pa.list_(pa.float64())
        )

    def reduce_group(group: pa.Table) -> pa.Table:
        group, products = compose_transforms(group)
        key_row = (
            group.slice(0, 1).select([*keys, "_group"]).rename_columns([*keys, "_link"])
        )
        return key_row.append_column("_effect", products[-1:])

    def scan_group(group: pa.Table) -> pa.Table:
        group, products = compose_transforms(group)
        return group.select([*keys, "_link"]).append_column("_effect", products[:-1])

    groups_df = transforms_df.withColumn("_group", F.floor(F.col("_link") / group_size))
    if max_length > group_size:
        groups_df = groups_df.checkpoint()
        totals_df = groups_df.groupBy(*keys, "_group").applyInArrow(
            reduce_group, transforms_df.schema
        )
        group_prefixes_df = _prefix_scan(
            totals_df, keys, math.ceil(max_length / group_size)
        ).withColumnRenamed("_link", "_group")
        groups_df = groups_df.unionByName(
            group_prefixes_df.withColumn("_link", F.lit(-1))
        )
    return (
        groups_df.groupBy(*keys, "_group")
        .applyInArrow(scan_group, transforms_df.schema)
        .where(F.col("_link") >= 0)
    )


def _to_numpy(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False)


def _to_matrix(values: pa.ListScalar) -> np.ndarray:
    return _to_numpy(values).reshape(math.isqrt(len(values)), -1)
