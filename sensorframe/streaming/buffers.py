"""Clean a live buffer and extract its features within one task, using the same rules as for a full recording."""

from typing import NamedTuple

import numpy as np

from sensorframe.plans.recordings import SIGNALS
from sensorframe.plans.signals import (
    PEAK_REACH,
    TONIC_REACH,
    scale_rows_to_rate,
    decompose_eda,
    find_r_peaks,
)
from sensorframe.study import RATE_HZ

BUFFER_ROWS = 3000
HOP_ROWS = 100
# Features computed for every tick of a hop, and therefore available as model inputs on the live feed.
LIVE_SIGNALS = ("eda_clean", "eda_tonic", "eda_phasic", "ecg_rate")


def extract_buffer_features(
    buffer: dict[str, np.ndarray], ticks: range, rate_hz: int = RATE_HZ
) -> dict[str, np.ndarray]:
    """Return the `tick` and `LIVE_SIGNALS` columns for the requested ticks of a buffer."""
    cleaned = clean_buffer(buffer, ticks, rate_hz)
    columns = {
        "tick": cleaned.tick,
        **decompose_eda(cleaned.gsr, rate_hz),
        "ecg_rate": compute_buffer_heart_rate(cleaned, rate_hz),
    }
    indices = np.searchsorted(cleaned.tick, np.arange(ticks.start, ticks.stop))
    return {name: values[indices] for name, values in columns.items()}


class CleanBuffer(NamedTuple):
    """The columns of a cleaned buffer."""

    pos: np.ndarray
    tick: np.ndarray
    ecg: np.ndarray
    gsr: np.ndarray


def clean_buffer(
    buffer: dict[str, np.ndarray], target_ticks: range, rate_hz: int = RATE_HZ
) -> CleanBuffer:
    """Deduplicate rows, fill gaps and interpolate missing values. A signal with no valid values stays NaN.

    Gaps are interpolated linearly. In a wide gap, only rows within a filter's window of either end or of
    `target_ticks` are materialized, so a clock jump does not inflate memory usage.
    """
    row_values = np.nan_to_num(
        np.column_stack([buffer[name] for name in ("time_s", *SIGNALS)]), nan=np.inf
    )
    sort_order = np.lexsort(row_values.T)
    unique_idx = np.sort(
        sort_order[
            np.r_[
                True,
                (row_values[sort_order[1:]] != row_values[sort_order[:-1]]).any(axis=1),
            ]
        ]
    )
    tick_order = unique_idx[np.argsort(buffer["tick"][unique_idx], kind="stable")]
    ticks, ecg, gsr = (buffer[name][tick_order] for name in ("tick", "ecg", "gsr"))

    # A span is a row plus the gap up to the next row. Materialize three segments per span: head, target and tail.
    spans = np.r_[np.diff(ticks).clip(min=1), 1]
    peak_margin = scale_rows_to_rate(PEAK_REACH, rate_hz)
    tonic_margin = scale_rows_to_rate(TONIC_REACH, rate_hz)
    head_end = np.minimum(spans, peak_margin)
    tail_start = np.maximum(spans - peak_margin, head_end)
    target_start = (target_ticks.start - tonic_margin - ticks).clip(
        head_end, tail_start
    )
    target_end = (target_ticks.stop + tonic_margin - ticks).clip(head_end, tail_start)
    starts = np.column_stack([0 * spans, target_start, tail_start]).ravel()
    sizes = np.column_stack([head_end, target_end, spans]).ravel() - starts
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    span_offset = (
        np.arange(len(segment_idx)) - (np.cumsum(sizes) - sizes - starts)[segment_idx]
    )

    sample_pos = np.cumsum(spans) - spans
    pos = sample_pos[segment_idx // 3] + span_offset
    return CleanBuffer(
        pos,
        ticks[segment_idx // 3] + span_offset,
        _interpolate(pos, sample_pos[~np.isnan(ecg)], ecg[~np.isnan(ecg)]),
        _interpolate(pos, sample_pos[gsr > 0], gsr[gsr > 0]),
    )


def compute_buffer_heart_rate(
    buffer: CleanBuffer, rate_hz: int = RATE_HZ
) -> np.ndarray:
    """Return the heart rate in beats per minute for each row, or NaN if there are fewer than two R peaks."""
    peaks = buffer.pos[find_r_peaks(buffer.ecg, rate_hz)]
    return _interpolate(buffer.pos, peaks[1:], 60 * rate_hz / np.diff(peaks))


def _interpolate(
    grid: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return (
        np.interp(grid, positions, values)
        if len(positions)
        else np.full(len(grid), np.nan)
    )
