"""Feature extraction for electrocardiogram (ECG) and electrodermal activity (EDA) signals.

Fixed-window operations, such as filtering and peak detection, run in NumPy on one session or chunk at a time.
Unbounded lookups, such as finding the next beat or a skin conductance response (SCR) recovery, use Spark window
functions. All filters are symmetric, so they add no phase delay. Window sizes are given in rows at 100 Hz and scaled
for other sampling rates. Analysis and training also use row-based windows, so their input is resampled to 100 Hz.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.functions.columns import finite, is_finite
from sensorframe.operators.filters import RecursiveFilter, with_filtered
from sensorframe.operators.resampling import convert_rate
from sensorframe.operators.series import (
    apply_across_chunks,
    apply_to_chunks,
    split_series,
    with_neighbours,
    with_running_aggregate,
    with_series_aggregates,
)
from sensorframe.operators.skew import skew_join
from sensorframe.operators.whole_series import add_series_columns, nearest_valid_indices
from sensorframe.plans.recordings import (
    CODES,
    clean_at_best_fit_rate,
    clean_recordings,
    cleaning_balance,
    fill_missing,
    interpolate,
    label_cleaned_samples,
    session_rates,
)
from sensorframe.storage import (
    COMPACT_PARQUET,
    enable_checkpoints,
    create_scratch_folder,
    materialize_to_parquet,
)
from sensorframe.study import (
    EVENT_SCHEDULE,
    FEATURE_SAMPLES,
    RATE_HZ,
    RIG_RATES_HZ,
    SCENARIOS,
    SENSOR_SAMPLES,
    SESSION,
)

ROW = ["session_id", "pos", "tick"]
# Shorter sessions have too few beats and too little tonic signal for feature extraction.
MIN_SESSION_SECONDS = 3

HUM_HZ = 50
DRIFT_REACH = 50
REFRACTORY_ROWS = 30
# An R peak must exceed the moving mean by this many mean absolute deviations, computed over a five-second window.
PEAK_DEVIATIONS = 3.75
DEVIATION_REACH = 250
PEAK_REACH = DEVIATION_REACH + 2 * REFRACTORY_ROWS
MIN_CLEAN_HEIGHT_MV = 0.5
# Peak search window per wave: (start offset, end offset, polarity), with offsets in rows from the R peak.
WAVE_SEARCH = {
    "p": (-25, -11, 1),
    "q": (-10, -1, -1),
    "r": (0, 0, 1),
    "s": (1, 10, -1),
    "t": (11, 40, 1),
}
# A wave's onset and offset are where it falls to a fraction of its height above the minimum of that flank.
FLANK_ROWS = {"p": 10, "r": 10, "t": 20}
FOOT_SHARE = 0.15
BEAT_REACH = 60
LANDMARKS = [
    *WAVE_SEARCH,
    *(f"{wave}_{side}" for wave in FLANK_ROWS for side in ("onset", "offset")),
]
# Window used to compare beats, as (start, end) row offsets from the R peak.
BEAT_SPAN = (-20, 40)
BEAT_SHAPES = "shape: ARRAY<DOUBLE>, template: ARRAY<DOUBLE>"
# Maps each indicator column to the landmark whose row it flags with a 1.
HEART_MARKS = {
    "ecg_r_peaks": "r",
    "ecg_p_peaks": "p",
    "ecg_p_onsets": "p_onset",
    "ecg_p_offsets": "p_offset",
    "ecg_q_peaks": "q",
    "ecg_r_onsets": "r_onset",
    "ecg_r_offsets": "r_offset",
    "ecg_s_peaks": "s",
    "ecg_t_peaks": "t",
    "ecg_t_onsets": "t_onset",
    "ecg_t_offsets": "t_offset",
}

# Smoothing windows of 0.15 s and 8 s act as low-pass filters with cutoffs of about 3 Hz and 0.07 Hz.
NOISE_REACH = 7
TONIC_REACH = 400
CREST_REACH = 50
MIN_AMPLITUDE_US = 0.05
PHASIC_DECIMALS = 9
# The study's second-order 3 Hz Butterworth low-pass filter, with coefficients rounded to five decimals.
STUDY_LOW_PASS = RecursiveFilter(((0.00782, 0.01564, 0.00782, 1.73473, -0.76601),))

DIFFERENCED = ["ecg_raw", "eda_raw", "ecg_clean", "eda_clean"]


# Feature tables


def session_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table: every cleaned row with all ECG and EDA features and the signals' first differences.

    The table is written to `session_features`, partitioned by subject. Sessions missing the features of either
    signal are written to `without_features`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")
    schedule = spark.read.schema(EVENT_SCHEDULE).parquet(
        f"{data_dir}/event_schedule.parquet"
    )

    features = extract_features(
        label_cleaned_samples(
            clean_recordings(samples, near="subject_id"), scenarios, schedule
        )
    )

    path = f"{output_dir}/session_features"
    features.write.mode("overwrite").partitionBy("subject_id").parquet(path)
    stored = spark.read.schema(features.schema).parquet(path)
    find_sessions_missing_features(stored).write.mode("overwrite").parquet(
        f"{output_dir}/without_features"
    )
    return stored.drop("subject_id", "rate_hz")


def native_rate_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rates_hz: Sequence[int] = RIG_RATES_HZ,
) -> DataFrame:
    """Clean each recording and extract features at its native sampling rate, on a grid starting at its first timestamp.

    `rates_hz` lists the candidate rates; a single rate applies to all sessions. Rows go to `native_rate_features`,
    partitioned by subject. `session_rates` reports each session's rate and its dropped and added row counts.
    """
    enable_checkpoints(spark)
    output_dir = output_dir or create_scratch_folder(spark)
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")
    schedule = spark.read.schema(EVENT_SCHEDULE).parquet(
        f"{data_dir}/event_schedule.parquet"
    )

    rates = session_rates(samples, rates_hz).checkpoint()
    samples_with_rate = skew_join(samples, rates, SESSION)
    cleaned = clean_recordings(
        samples_with_rate, CODES, F.col("rate_hz"), F.col("start_s"), near="subject_id"
    )
    passthrough_cols = [
        "session_id",
        "pos",
        "rate_hz",
        "tick",
        "sample_id",
        "stress_event",
        "subject_id",
    ]
    features = _extract_basic_features(
        label_cleaned_samples(cleaned, scenarios, schedule),
        passthrough_cols,
        max(rates_hz),
    )

    path = f"{output_dir}/native_rate_features"
    features.write.mode("overwrite").partitionBy("subject_id").parquet(path)
    stored = spark.read.schema(features.schema).parquet(path).drop("subject_id")
    report = rates.join(cleaning_balance(samples, stored), "session_id")
    report.write.mode("overwrite").parquet(f"{output_dir}/session_rates")
    return stored


def recordings_to_feature_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rates_hz: Sequence[int] = (RATE_HZ,),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Process raw recordings into `feature_samples.parquet`, the table that the analysis and training jobs read.

    Each recording is cleaned and measured at the one of `rates_hz` that fits it, and then brought to 100 Hz.
    Filtered signals hardly compress, so a job that reads only some of the `columns` can have just those stored.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    def compute_features(sessions: DataFrame) -> DataFrame:
        passthrough_cols = [*ROW, "rate_hz", *CODES, "slider_value"]
        return _extract_basic_features(sessions, passthrough_cols, max(rates_hz)).drop(
            "ecg_r_peaks", "eda_raw"
        )

    cleaned = clean_at_best_fit_rate(samples, rates_hz)
    features = compute_features(cleaned)
    count_source = cleaned
    if set(rates_hz) != {RATE_HZ}:
        # Materialize intermediate results only for sessions that need resampling.
        at_target_rate = cleaned.where(F.col("rate_hz") == RATE_HZ)
        to_resample = cleaned.where(F.col("rate_hz") != RATE_HZ)
        resampled = materialize_to_parquet(
            resample_to_common_rate(
                materialize_to_parquet(compute_features(to_resample)), rates_hz
            )
        )
        features = compute_features(at_target_rate).unionByName(resampled)
        count_source = at_target_rate.select("session_id").union(
            resampled.select("session_id")
        )
    features_with_ids = assign_sample_ids(features, count_source)

    path = f"{output_dir}/feature_samples.parquet"
    schema = StructType.fromDDL(FEATURE_SAMPLES)
    if columns is not None:
        schema = StructType([schema[name] for name in dict.fromkeys(columns)])
    features_with_ids.select(*schema.names).write.mode("overwrite").options(
        **COMPACT_PARQUET
    ).parquet(path)
    return spark.read.schema(schema).parquet(path)


def mixed_rig_feature_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process recordings from all rigs at their native rates into a single 100 Hz feature table."""
    return recordings_to_feature_samples(spark, data_dir, output_dir, RIG_RATES_HZ)


def _extract_basic_features(
    cleaned: DataFrame, passthrough_cols: list[str], max_rate_hz: int
) -> DataFrame:
    """Return `passthrough_cols` plus the raw and cleaned signals, R peaks, heart rate and EDA components."""

    def filter_signals(chunk: pa.Table) -> dict[str, np.ndarray]:
        ecg = chunk["ecg_raw"].to_numpy()
        rate_hz = chunk["rate_hz"][0].as_py()
        ecg_features = {
            "ecg_clean": _clean_ecg(ecg, rate_hz),
            "ecg_r_peaks": _mark_r_peaks(ecg, rate_hz),
        }
        return ecg_features | decompose_eda(chunk["eda_raw"].to_numpy(), rate_hz)

    raw = cleaned.select(
        *passthrough_cols,
        "chunk",
        "length",
        _mask_short_sessions("ecg", "ecg_raw"),
        _mask_short_sessions("gsr", "eda_raw"),
    )
    added_schema = "ecg_clean DOUBLE, ecg_r_peaks INT, eda_clean DOUBLE, eda_tonic DOUBLE, eda_phasic DOUBLE"
    return _with_sliding_window_and_heart_rate(
        raw, filter_signals, added_schema, scale_rows_to_rate(TONIC_REACH, max_rate_hz)
    ).select(
        *passthrough_cols,
        "ecg_raw",
        "ecg_clean",
        "ecg_r_peaks",
        "ecg_rate",
        "eda_raw",
        "eda_clean",
        "eda_tonic",
        "eda_phasic",
    )


def extract_features(labelled: DataFrame, max_rate_hz: int = RATE_HZ) -> DataFrame:
    """Extract all features from cleaned and labelled sessions, each at its own `rate_hz`.

    If a signal is unusable, its features are null and the rows are kept. Unsplit sessions are processed in the
    partitions produced by the cleaning step, so the input must come directly from that step.
    """
    passthrough_cols = [*CODES, "slider_value", "stress_event"]
    diff_cols = [f"{name}_diff" for name in DIFFERENCED]
    filtered_schema = f"""
        ecg_clean DOUBLE, eda_clean DOUBLE, eda_tonic DOUBLE, eda_phasic DOUBLE, heart_marks INT,
        {", ".join(f"{name} DOUBLE" for name in diff_cols)}"""
    landmark_schema = (
        f"is_crest BOOLEAN, beat STRUCT<p: INT, t: INT, t_offset: INT, {BEAT_SHAPES}>"
    )
    derived_schema = """
        ecg_rate DOUBLE, quality DOUBLE, atrial_phase INT, ventricular_phase INT, atrial_completion DOUBLE,
        ventricular_completion DOUBLE, is_onset BOOLEAN, is_response BOOLEAN, is_recovery BOOLEAN, amplitude DOUBLE,
        rise_time_s DOUBLE, recovery_time_s DOUBLE"""

    def filter_signals(chunk: pa.Table) -> dict[str, Any]:
        ecg = chunk["ecg_raw"].to_numpy()
        eda = chunk["eda_raw"].to_numpy()
        rate_hz = chunk["rate_hz"][0].as_py()
        signals = {
            "ecg_raw": ecg,
            "eda_raw": eda,
            "ecg_clean": _clean_ecg(ecg, rate_hz),
            **decompose_eda(eda, rate_hz),
        }
        # Floating-point error in the moving mean depends on the chunk start. Round so it cannot break ties between peaks.
        signals["eda_phasic"] = signals["eda_phasic"].round(PHASIC_DECIMALS)
        peaks = find_r_peaks(ecg, rate_hz)
        waves = _find_wave_offsets(signals["ecg_clean"], peaks, rate_hz)
        return {
            **signals,
            **{
                f"{name}_diff": np.diff(signals[name], prepend=signals[name][0])
                for name in DIFFERENCED
            },
            "is_crest": _is_phasic_peak(signals["eda_phasic"], rate_hz),
            "heart_marks": _encode_wave_bitmask(waves, peaks, len(ecg)),
            "peaks": peaks,
            "waves": waves,
        }

    def process_session(session: pa.Table) -> dict[str, Any]:
        filtered = filter_signals(session)
        rate_hz = session["rate_hz"][0].as_py()
        return {
            **filtered,
            "ecg_rate": _compute_session_heart_rate(
                filtered["peaks"], len(session), rate_hz
            ),
            "quality": _compute_session_ecg_quality(
                filtered["ecg_clean"], filtered["peaks"], rate_hz
            ),
            **_compute_session_cardiac_phases(
                filtered["waves"], filtered["peaks"], len(session)
            ),
            **_compute_session_scr_features(
                filtered["eda_phasic"], np.flatnonzero(filtered["is_crest"]), rate_hz
            ),
        }

    def extract_chunk_features(chunk: pa.Table) -> dict[str, Any]:
        filtered = filter_signals(chunk)
        beats = {
            name: pa.array(filtered["waves"][name], pa.int32(), from_pandas=True)
            for name in ("p", "t", "t_offset")
        }
        beats |= _extract_beat_shapes(
            filtered["ecg_clean"], filtered["peaks"], chunk["rate_hz"][0].as_py()
        )
        return filtered | {
            "beat": _align_beats_to_peak_rows(beats, filtered["peaks"], len(chunk))
        }

    def with_derived_features(rows: DataFrame) -> DataFrame:
        beat_rate = F.when(
            F.col("beat").isNotNull(),
            60 * F.col("rate_hz") / (F.col("pos") - F.col("last_peak")),
        )
        rows = _with_cardiac_phases(rows).withColumn("ecg_rate", beat_rate)
        return _with_scr_features(
            fill_missing(rows, signals=["ecg_rate"], codes=["quality"])
        )

    def process_chunks(chunks: DataFrame) -> DataFrame:
        reach = scale_rows_to_rate(TONIC_REACH, max_rate_hz) + scale_rows_to_rate(
            CREST_REACH, max_rate_hz
        )
        rows = apply_to_chunks(
            chunks,
            SESSION,
            extract_chunk_features,
            f"{filtered_schema}, {landmark_schema}",
            reach,
        )

        # Pack finalized columns into one struct, which Spark copies through the window operators as a single block.
        finalized_cols = [
            "tick",
            *passthrough_cols,
            "ecg_raw",
            "ecg_clean",
            "heart_marks",
            "eda_raw",
            "eda_tonic",
            *diff_cols,
        ]
        rows = (
            rows.where(F.col("chunk") > 0)
            .withColumn("finished", F.struct(*finalized_cols))
            .drop(*finalized_cols)
        )

        # A missing signal needs no cross-chunk lookup, so treat every row as a landmark for that signal.
        is_ecg_landmark = (
            F.col("likeness").isNotNull() | F.col("finished.ecg_raw").isNull()
        )
        is_eda_landmark = F.col("is_crest") | F.col("finished.eda_raw").isNull()
        rows = apply_across_chunks(
            _with_ecg_quality(rows),
            SESSION,
            [is_ecg_landmark, is_eda_landmark],
            with_derived_features,
        )
        return rows.select("*", "finished.*")

    masked_signals = [
        _mask_short_sessions("ecg", "ecg_raw"),
        _mask_short_sessions("gsr", "eda_raw"),
    ]
    raw = labelled.select(
        *ROW,
        "chunk",
        "length",
        "sample_id",
        "rate_hz",
        *passthrough_cols,
        *masked_signals,
    )
    rows = add_series_columns(
        raw, process_session, f"{filtered_schema}, {derived_schema}", process_chunks
    )

    has_ecg = F.col("ecg_raw").isNotNull()
    has_eda = F.col("eda_raw").isNotNull()
    is_response = F.col("is_response")
    scr_features = {
        "eda_scr_onsets": F.col("is_onset").cast("int"),
        "eda_scr_peaks": is_response.cast("int"),
        "eda_scr_recovery": F.col("is_recovery").cast("int"),
        "eda_scr_height": F.when(is_response, F.col("eda_clean")),
        "eda_scr_amplitude": F.when(is_response, F.col("amplitude")),
        "eda_scr_risetime": F.when(is_response, F.col("rise_time_s")),
        "eda_scr_recoverytime": F.when(is_response, F.col("recovery_time_s")),
    }
    return rows.select(
        *ROW,
        "rate_hz",
        *passthrough_cols,
        "ecg_raw",
        "ecg_clean",
        "ecg_rate",
        F.when(has_ecg, F.coalesce("quality", F.lit(0))).alias("ecg_quality"),
        *(
            F.when(has_ecg, F.shiftright("heart_marks", bit) % 2).alias(name)
            for bit, name in enumerate(HEART_MARKS)
        ),
        F.col("atrial_phase").alias("ecg_phase_atrial"),
        F.col("ventricular_phase").alias("ecg_phase_ventricular"),
        F.col("atrial_completion").alias("ecg_phase_completion_atrial"),
        F.col("ventricular_completion").alias("ecg_phase_completion_ventricular"),
        "eda_raw",
        "eda_clean",
        "eda_tonic",
        "eda_phasic",
        *(
            F.when(has_eda, F.coalesce(value, F.lit(0))).alias(name)
            for name, value in scr_features.items()
        ),
        *diff_cols,
    )


def find_sessions_missing_features(
    features: DataFrame, session_col: str = "session_id"
) -> DataFrame:
    """Return sessions that are too short or lack a signal, with flags for missing ECG and EDA features."""
    is_ecg_missing = F.col("ecg_raw").isNull()
    is_eda_missing = F.col("eda_raw").isNull()
    return features.where(
        (F.col("pos") == 0) & (is_ecg_missing | is_eda_missing)
    ).select(
        session_col,
        "subject_id",
        is_ecg_missing.alias("without_ecg"),
        is_eda_missing.alias("without_eda"),
    )


def resample_to_common_rate(features: DataFrame, rates_hz: Sequence[int]) -> DataFrame:
    """Resample a materialized feature table to 100 Hz. Its sessions may have any rate in `rates_hz`."""
    if set(rates_hz) == {RATE_HZ}:
        return features

    def existing_columns(names: Iterable[str]) -> list[str]:
        return [name for name in names if name in features.columns]

    return convert_rate(
        features,
        SESSION,
        RATE_HZ,
        waves=existing_columns([*DIFFERENCED, "eda_tonic", "eda_phasic"]),
        levels=existing_columns(["slider_value", "ecg_rate", "ecg_quality"]),
        events=[
            name
            for name in features.columns
            if name in HEART_MARKS or name.startswith("eda_scr_")
        ],
        differences={
            name: name.removesuffix("_diff")
            for name in existing_columns(f"{name}_diff" for name in DIFFERENCED)
        },
    )


def assign_sample_ids(
    features: DataFrame, count_source: DataFrame | None = None
) -> DataFrame:
    """Add `time_s` and a `sample_id` that increases monotonically across all sessions.

    If `features` is not materialized, pass a cheaper DataFrame with identical per-session row counts as `count_source`.
    """
    enable_checkpoints(features.sparkSession)
    count_source = features if count_source is None else count_source
    session_counts = (
        count_source.groupBy("session_id")
        .count()
        .withColumn("table", F.lit(0))
        .checkpoint()
    )
    session_counts = with_running_aggregate(
        split_series(session_counts, ["table"], SESSION),
        ["table"],
        "first_id",
        F.sum,
        F.col("count"),
    )
    first_ids = session_counts.select("session_id", "first_id").fillna(0)
    return skew_join(
        features, first_ids, SESSION, census=session_counts, weight=F.col("count")
    ).select(
        (F.col("first_id") + F.col("pos")).alias("sample_id"),
        (F.col("tick") / F.col("rate_hz")).alias("time_s"),
        *features.columns,
    )


def first_differences(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("ecg_raw", "ecg_clean", "eda_clean"),
) -> DataFrame:
    """Compute the first difference of each signal in `columns`, using 0 for the first row of each session."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    signals = features.select("sample_id", "session_id", *map(finite, columns))
    chunk_window = Window.partitionBy("session_id", "chunk").orderBy("sample_id")
    diff_exprs = {
        f"{name}_diff": F.when(F.col("pos") == 0, 0.0).otherwise(
            F.col(name) - F.lag(name).over(chunk_window)
        )
        for name in columns
    }
    rows = split_series(signals, SESSION, ["sample_id"], before=1)
    return (
        rows.withColumns(diff_exprs)
        .where(F.col("own"))
        .select("sample_id", "session_id", *diff_exprs)
    )


def _mask_short_sessions(signal_col: str, name: str) -> Column:
    """Return `signal_col` aliased as `name`, set to null in sessions too short for feature extraction."""
    return F.when(
        F.col("length") >= MIN_SESSION_SECONDS * F.col("rate_hz"), F.col(signal_col)
    ).alias(name)


def _with_sliding_window_columns(
    raw: DataFrame, func: Callable[[pa.Table], dict], added: str, reach: int
) -> DataFrame:
    """Add the columns in the `added` schema by applying `func`, which reads at most `reach` rows on either side."""
    return add_series_columns(
        raw,
        func,
        added,
        lambda chunks: apply_to_chunks(chunks, SESSION, func, added, reach),
    )


# ECG


def ecg_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove DC offset, baseline wander and powerline interference from the ECG of the cleaned recordings."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    def filter_signal(chunk: pa.Table) -> dict[str, np.ndarray]:
        return {"ecg_clean": _clean_ecg(chunk["ecg_raw"].to_numpy())}

    raw = clean_recordings(samples).select(
        *ROW, "chunk", "length", _mask_short_sessions("ecg", "ecg_raw")
    )
    return _with_sliding_window_columns(
        raw, filter_signal, "ecg_clean DOUBLE", DRIFT_REACH
    )


def heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect R peaks and compute a per-sample heart rate, linearly interpolated between beats."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    def mark_peaks(chunk: pa.Table) -> dict[str, np.ndarray]:
        return {"ecg_r_peaks": _mark_r_peaks(chunk["ecg_raw"].to_numpy())}

    raw = clean_recordings(samples).select(
        *ROW, "chunk", "length", "rate_hz", _mask_short_sessions("ecg", "ecg_raw")
    )
    return _with_sliding_window_and_heart_rate(
        raw, mark_peaks, "ecg_r_peaks INT", PEAK_REACH
    ).select(*ROW, "ecg_r_peaks", "ecg_rate")


def _with_sliding_window_and_heart_rate(
    raw: DataFrame, func: Callable[[pa.Table], dict], added: str, reach: int
) -> DataFrame:
    """Add the `added` columns from the sliding-window function `func`, and derive `ecg_rate` from its `ecg_r_peaks`."""

    def process_session(session: pa.Table) -> dict[str, np.ndarray]:
        columns = func(session)
        peaks = np.flatnonzero(columns["ecg_r_peaks"] == 1)
        return columns | {
            "ecg_rate": _compute_session_heart_rate(
                peaks, len(session), session["rate_hz"][0].as_py()
            )
        }

    def process_chunks(chunks: DataFrame) -> DataFrame:
        return _with_heart_rate(apply_to_chunks(chunks, SESSION, func, added, reach))

    return add_series_columns(
        raw, process_session, f"{added}, ecg_rate DOUBLE", process_chunks
    )


def _with_heart_rate(df: DataFrame) -> DataFrame:
    peak_pos = F.when(F.col("ecg_r_peaks") == 1, F.col("pos"))
    with_last_peak = with_neighbours(df, SESSION, previous={"last_peak": peak_pos})
    rates = with_last_peak.withColumn(
        "ecg_rate", 60 * F.col("rate_hz") / (peak_pos - F.col("last_peak"))
    )
    return fill_missing(rates, ["ecg_rate"])


def ecg_wave_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per heartbeat with the sample IDs of its P, Q, S and T peaks and the preceding RR interval.

    A peak is null if its search window extends past the start or end of the recording.
    """
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    beats = _with_beats(features).where(F.col("beat").isNotNull())
    beats = with_neighbours(beats, SESSION, previous={"last_peak": F.col("pos")})
    beats = with_running_aggregate(beats, SESSION, "earlier_beats", F.sum, F.lit(1))
    peak_id_cols = []
    for wave in "pqst":
        start, end, _ = WAVE_SEARCH[wave]
        in_bounds = (F.col("pos") + start >= 0) & (F.col("pos") + end < F.col("length"))
        peak_id_cols.append(
            F.when(in_bounds, F.col(f"beat.{wave}_sample_id")).alias(
                f"{wave}_sample_id"
            )
        )
    return beats.select(
        "beat.r_sample_id",
        "session_id",
        (F.coalesce("earlier_beats", F.lit(0)) + 1).alias("beat_no"),
        *peak_id_cols,
        ((F.col("pos") - F.col("last_peak")) / RATE_HZ).alias("rr_s"),
    )


def ecg_wave_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per heartbeat with the onset, peak and offset sample IDs and durations of its P, R and T waves."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    columns = ["beat.r_sample_id", "session_id"]
    for wave in FLANK_ROWS:
        columns += [
            f"beat.{name}_sample_id"
            for name in (f"{wave}_onset", wave, f"{wave}_offset")
            if name != "r"
        ]
        duration = (
            F.col(f"beat.{wave}_offset") - F.col(f"beat.{wave}_onset")
        ) / RATE_HZ
        columns.append(duration.alias(f"{wave}_duration_s"))
    return _with_beats(features).where(F.col("beat").isNotNull()).select(*columns)


def ecg_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete heartbeat by its correlation with the session's mean beat. Motion artifacts score low."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    complete_beats = _with_beats(features).where(F.col("beat.shape").isNotNull())
    return _with_ecg_quality(complete_beats).select(
        "beat.r_sample_id", "session_id", "likeness", "quality"
    )


def cardiac_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atrial and ventricular phases and their completion fractions for each sample between two R peaks."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    phases = _with_cardiac_phases(_with_beats(features)).where(
        F.col("atrial_phase").isNotNull()
    )
    return phases.select(
        "sample_id",
        "session_id",
        "atrial_phase",
        "atrial_completion",
        "ventricular_phase",
        "ventricular_completion",
    )


def _with_beats(features: DataFrame) -> DataFrame:
    """Split the finite `ecg_clean` samples into session chunks and add a `beat` struct on each R peak row.

    The struct holds each landmark's row offset and sample ID, and the waveform around the peak as `shape`.
    """
    landmark_fields = ", ".join(
        f"{name}: INT, {name}_sample_id: BIGINT" for name in LANDMARKS
    )

    def find_beats(chunk: pa.Table) -> dict[str, pa.Array]:
        ecg = chunk["ecg_clean"].to_numpy()
        beats = {}
        peaks = np.flatnonzero(
            _is_local_maximum(ecg, REFRACTORY_ROWS) & (ecg > MIN_CLEAN_HEIGHT_MV)
        )
        waves = _find_wave_offsets(ecg, peaks)
        sample_ids = chunk["sample_id"].combine_chunks()
        for name in LANDMARKS:
            beats[name] = pa.array(waves[name], pa.int32(), from_pandas=True)
            beats[f"{name}_sample_id"] = sample_ids.take(
                pa.array(peaks + waves[name], pa.int64(), from_pandas=True)
            )
        beats |= _extract_beat_shapes(ecg, peaks)
        return {"beat": _align_beats_to_peak_rows(beats, peaks, len(ecg))}

    signal = features.select("session_id", "sample_id", "ecg_clean").where(
        is_finite("ecg_clean")
    )
    rows = split_series(signal, SESSION, ["sample_id"])
    return apply_to_chunks(
        rows,
        SESSION,
        find_beats,
        f"beat STRUCT<{landmark_fields}, {BEAT_SHAPES}>",
        BEAT_REACH,
    )


def _with_cardiac_phases(rows: DataFrame) -> DataFrame:
    """Add atrial and ventricular phase (1 = systole, 0 = diastole) and completion; null unless between two R peaks.

    Atrial systole runs from the P peak to the R peak, and ventricular systole from the R peak to the T wave offset.
    Also adds `last_peak`, the position of the most recent R peak before the row.
    """
    pos, beat = F.col("pos"), F.col("beat")
    peak_pos = F.when(beat.isNotNull(), pos)
    t_end = pos + F.coalesce(beat.t_offset, beat.t + 1)
    rows = with_neighbours(
        rows,
        SESSION,
        previous={"last_peak": peak_pos, "last_t_end": t_end},
        following={"next_peak": peak_pos, "next_p": pos + beat.p},
    )

    start = F.coalesce(peak_pos, "last_peak")
    stop = F.col("next_peak")
    atrial_transition = F.col("next_p")
    ventricular_transition = F.least(F.coalesce(t_end, "last_t_end"), stop)
    phases = {}
    for chamber, transition, is_systole in (
        ("atrial", atrial_transition, pos >= atrial_transition),
        ("ventricular", ventricular_transition, pos < ventricular_transition),
    ):
        completion = F.when(
            pos < transition, (pos - start) / (transition - start)
        ).otherwise((pos - transition) / (stop - transition))
        phases[f"{chamber}_phase"] = F.when(start < stop, is_systole.cast("int"))
        phases[f"{chamber}_completion"] = F.when(start < stop, completion)
    return rows.withColumns(phases)


def _with_ecg_quality(rows: DataFrame) -> DataFrame:
    """Add `likeness`, the correlation of each complete beat with the session's mean beat.

    `quality` is that correlation min-max scaled per session, from 0 for the worst beat to 1 for the best.
    """
    # Correlation is scale-invariant, so the sum of the beats can replace their mean. Shapes are already mean-centred,
    # so correlation equals cosine similarity. Only sessions split into chunks still need their sum aggregated.
    shape = F.col("beat.shape")
    template = F.col("beat.template")
    if rows.schema["chunk"].metadata["chunks"]:
        session_templates = (
            rows.where(F.col("chunk") > 0)
            .select("session_id", F.posexplode(shape).alias("place", "value"))
            .groupBy("session_id", "place")
            .agg(F.sum("value").alias("value"))
            .groupBy("session_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                    "template"
                )
            )
        )
        rows = skew_join(rows, session_templates, SESSION, "left")
        template = F.coalesce("template", template)

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    cosine_similarity = F.try_divide(
        dot(shape, template), F.sqrt(dot(shape, shape) * dot(template, template))
    )
    rows = rows.withColumns(
        {
            "likeness": cosine_similarity,
            "beat": F.col("beat").dropFields("shape", "template"),
        }
    )
    rows = with_series_aggregates(
        rows, SESSION, {"worst": F.min("likeness"), "best": F.max("likeness")}
    )
    correlation = F.col("likeness")
    correlation_range = F.col("best") - F.col("worst")
    quality = F.when(correlation_range < 1e-9, 1.0).otherwise(
        (correlation - F.col("worst")) / correlation_range
    )
    return rows.withColumn("quality", F.when(correlation.isNotNull(), quality))


def _compute_session_heart_rate(
    peaks: np.ndarray, rows: int, rate_hz: int
) -> np.ndarray:
    """Compute the per-row heart rate of an unsplit session. NumPy equivalent of `_with_heart_rate`."""
    rates = np.full(rows, np.nan)
    rates[peaks[1:]] = 60 * rate_hz / np.diff(peaks)
    return interpolate(rates)


def _compute_session_cardiac_phases(
    waves: dict[str, np.ndarray], peaks: np.ndarray, rows: int
) -> dict[str, np.ndarray]:
    """Compute cardiac phases and their completion for an unsplit session. NumPy equivalent of `_with_cardiac_phases`."""
    beat_idx = np.arange(len(peaks) - 1).repeat(np.diff(peaks))
    pos = np.arange(len(beat_idx)) + peaks[:1]
    start, stop = peaks[beat_idx], peaks[beat_idx + 1]
    t_end = peaks + np.where(
        np.isnan(waves["t_offset"]), waves["t"] + 1, waves["t_offset"]
    )
    atrial_transition = stop + waves["p"][beat_idx + 1]
    ventricular_transition = np.fmin(t_end[beat_idx], stop)
    phases = {}
    for chamber, transition, is_systole in (
        ("atrial", atrial_transition, pos >= atrial_transition),
        ("ventricular", ventricular_transition, pos < ventricular_transition),
    ):
        phase_start = np.where(pos < transition, start, transition)
        phase_end = np.where(pos < transition, transition, stop)
        phase, completion = np.full((2, rows), np.nan)
        phase[pos], completion[pos] = is_systole, (pos - phase_start) / (
            phase_end - phase_start
        )
        phases |= {f"{chamber}_phase": phase, f"{chamber}_completion": completion}
    return phases


def _compute_session_ecg_quality(
    ecg: np.ndarray, peaks: np.ndarray, rate_hz: int
) -> np.ndarray:
    """Compute per-row `quality` for an unsplit session, scoring beats as `_with_ecg_quality` does.

    Scores are forward-filled, and rows before the first scored beat are back-filled.
    """
    quality = np.full(len(ecg), np.nan)
    shape_lists = _extract_beat_shapes(ecg, peaks, rate_hz)["shape"]
    peaks = peaks[shape_lists.is_valid().to_numpy(zero_copy_only=False)]
    if not len(peaks):
        return quality

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Sum sequentially to match the floating-point rounding of the chunked Spark implementation.
        return np.cumsum(left * right, axis=-1)[..., -1]

    shapes = shape_lists.flatten().to_numpy().reshape(len(peaks), -1)
    template = shapes.sum(axis=0)
    norms = np.sqrt(dot(shapes, shapes) * dot(template, template))
    if (is_scorable := norms > 0).any():
        correlation = dot(shapes[is_scorable], template) / norms[is_scorable]
        correlation_range = np.ptp(correlation)
        quality[peaks[is_scorable]] = (
            1.0
            if correlation_range < 1e-9
            else (correlation - correlation.min()) / correlation_range
        )
    return quality[nearest_valid_indices(~np.isnan(quality))[0]]


def _clean_ecg(raw: np.ndarray, rate_hz: int = RATE_HZ) -> np.ndarray:
    # Averaging over one powerline period cancels the hum. Adding back the smoothed residual keeps R peaks sharp.
    period = max(rate_hz / HUM_HZ, 1)
    reach = int(np.ceil((period - 1) / 2))
    mean_kernel = ((period + 1) / 2 - np.abs(np.arange(-reach, reach + 1))).clip(
        max=1
    ) / period
    kernel = 2 * np.pad(mean_kernel, reach) - np.convolve(mean_kernel, mean_kernel)
    denoised = np.convolve(np.pad(raw, 2 * reach, mode="edge"), kernel, "valid")
    return denoised - moving_mean(raw, scale_rows_to_rate(DRIFT_REACH, rate_hz))


def find_r_peaks(raw: np.ndarray, rate_hz: int = RATE_HZ) -> np.ndarray:
    """Return the R peak indices of a raw ECG: maxima within the refractory period that exceed an adaptive threshold.

    The threshold tracks the signal's local deviation, so it is robust to amplifier gain and degrading electrode contact.
    """
    refractory_rows = scale_rows_to_rate(REFRACTORY_ROWS, rate_hz)
    detrended = raw - moving_mean(raw, refractory_rows)
    deviation = moving_mean(
        np.abs(detrended), scale_rows_to_rate(DEVIATION_REACH, rate_hz)
    )
    # Floor the threshold relative to the signal level so rounding errors on a flat line are not detected as peaks.
    is_prominent = detrended > np.maximum(
        PEAK_DEVIATIONS * deviation, 1e-9 * np.abs(raw)
    )
    return np.flatnonzero(_is_local_maximum(raw, refractory_rows) & is_prominent)


def _mark_r_peaks(raw: np.ndarray, rate_hz: int = RATE_HZ) -> np.ndarray:
    flags = np.where(np.isnan(raw), np.nan, 0)
    flags[find_r_peaks(raw, rate_hz)] = 1
    return flags


def _find_wave_offsets(
    ecg: np.ndarray, peaks: np.ndarray, rate_hz: int = RATE_HZ
) -> dict[str, np.ndarray]:
    """Return each landmark's row offset from each R peak, or NaN if the landmark falls outside the recording."""
    pad_width = scale_rows_to_rate(BEAT_REACH, rate_hz) + 1
    padded = np.pad(ecg, pad_width, constant_values=np.nan)
    centres = peaks[:, None] + pad_width
    waves = {}
    for wave, (start, end, polarity) in WAVE_SEARCH.items():
        start = scale_rows_to_rate(start, rate_hz)
        end = scale_rows_to_rate(end, rate_hz)
        search_window = polarity * padded[centres + np.arange(start, end + 1)]
        peak_offset = start + np.nan_to_num(search_window, nan=-np.inf).argmax(
            axis=1, keepdims=True
        )
        height = padded[centres + peak_offset]
        waves[wave] = np.where(np.isnan(height), np.nan, peak_offset).ravel()
        if wave not in FLANK_ROWS:
            continue
        for side, direction in (("onset", -1), ("offset", 1)):
            flank_offsets = peak_offset + direction * np.arange(
                1, scale_rows_to_rate(FLANK_ROWS[wave], rate_hz) + 1
            )
            flank = padded[centres + flank_offsets]
            if wave == "t":
                # The T wave cannot start before the end of the S wave search window.
                flank[
                    flank_offsets < scale_rows_to_rate(WAVE_SEARCH["s"][1], rate_hz)
                ] = np.nan
            flank_min = np.fmin.reduce(flank, axis=1, keepdims=True)
            below_threshold = flank <= flank_min + FOOT_SHARE * (
                height - flank_min
            ).clip(min=0)
            boundary = flank_offsets[
                np.arange(len(peaks)), below_threshold.argmax(axis=1)
            ]
            waves[f"{wave}_{side}"] = np.where(
                below_threshold.any(axis=1), boundary, np.nan
            )
    return waves


def _encode_wave_bitmask(
    waves: dict[str, np.ndarray], peaks: np.ndarray, rows: int
) -> np.ndarray:
    """Return a per-row bitmask with one bit per `HEART_MARKS` entry, omitting P and T waves that overlap another beat."""
    positions = {name: peaks + offset for name, offset in waves.items()}
    valid_p = ~np.isnan(positions["p_onset"])
    valid_t = ~np.isnan(positions["t_offset"])
    valid_p[1:] &= (positions["p"][1:] > positions["s"][:-1]) & (
        positions["p_onset"][1:] > peaks[:-1]
    )
    next_wave = np.where(valid_p, positions["p"], positions["q"])[1:]
    valid_t[:-1] &= (positions["t"][:-1] < next_wave) & (
        positions["t_offset"][:-1] < peaks[1:]
    )

    bitmask = np.zeros(rows, np.int32)
    for bit, landmark in enumerate(HEART_MARKS.values()):
        is_valid = ~np.isnan(positions[landmark]) & {"p": valid_p, "t": valid_t}.get(
            landmark[0], True
        )
        bitmask[positions[landmark][is_valid].astype(int)] |= 1 << bit
    return bitmask


def _extract_beat_shapes(
    ecg: np.ndarray, peaks: np.ndarray, rate_hz: int = RATE_HZ
) -> dict[str, pa.ListArray]:
    """Return each beat's mean-centred `shape` and the `template` (sum of all shapes); both are null for truncated beats."""
    beat_offsets = np.arange(
        scale_rows_to_rate(BEAT_SPAN[0], rate_hz),
        scale_rows_to_rate(BEAT_SPAN[1], rate_hz) + 1,
    )
    is_complete = (peaks + beat_offsets[0] >= 0) & (peaks + beat_offsets[-1] < len(ecg))
    shapes = ecg[peaks[is_complete, None] + beat_offsets]
    shapes -= shapes.mean(axis=1, keepdims=True)
    list_offsets = (np.r_[0, np.cumsum(is_complete)] * len(beat_offsets)).astype(
        np.int32
    )
    values = {
        "shape": shapes.ravel(),
        "template": np.tile(shapes.sum(axis=0), len(shapes)),
    }
    return {
        name: pa.ListArray.from_arrays(
            list_offsets, values[name], mask=pa.array(~is_complete)
        )
        for name in values
    }


def _align_beats_to_peak_rows(
    beats: dict[str, pa.Array], peaks: np.ndarray, rows: int
) -> pa.StructArray:
    """Build a struct column with each beat's fields on its R peak row and null on all other rows."""
    beat_idx = np.full(rows, -1)
    beat_idx[peaks] = np.arange(len(peaks))
    beat_structs = pa.StructArray.from_arrays(list(beats.values()), list(beats))
    return beat_structs.take(pa.array(beat_idx, mask=beat_idx < 0))


# EDA (skin conductance)


def eda_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the EDA signal of the cleaned recordings and decompose it into tonic and phasic components."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    return decompose_recordings(samples)


def decompose_recordings(samples: DataFrame) -> DataFrame:
    """Clean raw recordings and return `eda_raw` with its smoothed signal and its tonic and phasic components."""

    def decompose_signal(chunk: pa.Table) -> dict[str, np.ndarray]:
        return decompose_eda(chunk["eda_raw"].to_numpy())

    raw = clean_recordings(samples).select(
        *ROW, "chunk", "length", _mask_short_sessions("gsr", "eda_raw")
    )
    added_schema = "eda_clean DOUBLE, eda_tonic DOUBLE, eda_phasic DOUBLE"
    return _with_sliding_window_columns(
        raw, decompose_signal, added_schema, TONIC_REACH
    )


def recursive_filter(
    spark: SparkSession,
    data_dir: str,
    cutoff_hz: float | None = None,
    order: int = 2,
    high_pass: bool = False,
    rate_hz: int = RATE_HZ,
) -> DataFrame:
    """Apply an IIR filter to the EDA signal, forwards and then backwards to cancel the phase delay.

    Uses the study's 3 Hz low-pass filter unless `cutoff_hz` is given. A 0.05 Hz low-pass yields the tonic component.
    """
    if cutoff_hz is None and (order, high_pass, rate_hz) != (2, False, RATE_HZ):
        raise ValueError("Any filter other than the study's own needs a cutoff.")
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    iir_filter = (
        STUDY_LOW_PASS
        if cutoff_hz is None
        else RecursiveFilter.butterworth(cutoff_hz, order, rate_hz, high_pass)
    )
    raw = clean_recordings(samples, rate_hz=rate_hz).select(
        *ROW, "chunk", "length", "gsr"
    )
    smoothed = with_filtered(
        raw, SESSION, "gsr", iir_filter, "gsr_forward", "gsr_smooth"
    )
    return smoothed.select(*ROW, "gsr_forward", "gsr_smooth")


def scr_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per SCR with its onset (the preceding trough), amplitude, rise time and half-recovery, if any."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    def mark_peaks(chunk: pa.Table) -> dict[str, np.ndarray]:
        return {"is_crest": _is_phasic_peak(chunk["eda_phasic"].to_numpy())}

    valid_samples = features.where(is_finite("eda_clean", "eda_phasic"))
    rows = split_series(
        valid_samples.select("session_id", "sample_id", "eda_clean", "eda_phasic"),
        SESSION,
        ["sample_id"],
    )
    rows = apply_to_chunks(rows, SESSION, mark_peaks, "is_crest BOOLEAN", CREST_REACH)
    scr_features = apply_across_chunks(
        rows.withColumn("rate_hz", F.lit(RATE_HZ)),
        SESSION,
        [F.col("is_crest")],
        _with_scr_features,
    )
    return scr_features.where(F.col("is_response")).select(
        F.col("sample_id").alias("peak_sample_id"),
        "session_id",
        F.col("trough.sample_id").alias("onset_sample_id"),
        F.col("eda_clean").alias("height"),
        "amplitude",
        "rise_time_s",
        F.col("recovery.sample_id").alias("recovery_sample_id"),
        "recovery_time_s",
    )


def _with_scr_features(rows: DataFrame) -> DataFrame:
    """Measure each phasic peak from its preceding `trough` to its `recovery`, and flag those rows if it is an SCR."""
    pos = F.col("pos")
    phasic = F.col("eda_phasic")
    is_peak = F.col("is_crest")
    last_peak = F.col("last_crest")
    rows = with_neighbours(rows, SESSION, previous={"last_crest": F.when(is_peak, pos)})

    # Ordering by the most recent peak first resets the running maximum after each peak.
    trough_key = F.struct(
        F.coalesce(last_peak, F.lit(-1)).alias("crest"),
        (-phasic).alias("depth"),
        "pos",
        "sample_id",
    )
    rows = (
        with_running_aggregate(
            rows, SESSION, "trough", F.max, F.when(~is_peak, trough_key)
        )
        .withColumn("amplitude", F.when(is_peak, phasic + F.col("trough.depth")))
        .withColumn("is_response", F.round("amplitude", 6) >= MIN_AMPLITUDE_US)
    )

    # A peak below the amplitude threshold still ends the recovery search for the previous SCR.
    recovery_threshold = F.when(
        F.col("is_response"), phasic - F.col("amplitude") / 2
    ).when(is_peak, -np.inf)
    onset = F.when(F.col("is_response"), F.col("trough.pos"))
    rows = with_neighbours(
        rows,
        SESSION,
        previous={"half_way": recovery_threshold},
        following={"next_onset": onset},
    )

    below_threshold = ~is_peak & (phasic <= F.col("half_way") + 1e-9)
    rows = with_neighbours(
        rows,
        SESSION,
        previous={"last_recovered": F.when(below_threshold, last_peak)},
        following={
            "next_down": F.when(
                below_threshold, F.struct("last_crest", "pos", "sample_id")
            )
        },
    )
    recovery = F.when(F.col("next_down.last_crest") == pos, F.col("next_down"))
    return rows.withColumns(
        {
            "is_onset": F.col("next_onset") == pos,
            "is_recovery": below_threshold
            & ~F.col("last_recovered").eqNullSafe(last_peak),
            "recovery": recovery,
            "rise_time_s": (pos - F.col("trough.pos")) / F.col("rate_hz"),
            "recovery_time_s": (recovery["pos"] - pos) / F.col("rate_hz"),
        }
    )


def _compute_session_scr_features(
    phasic: np.ndarray, peaks: np.ndarray, rate_hz: int
) -> dict[str, np.ndarray]:
    """Compute SCR flags and metrics for an unsplit session. NumPy equivalent of `_with_scr_features`."""
    is_onset, is_response, is_recovery = np.zeros((3, len(phasic)), bool)
    amplitude, rise_time, recovery_time = np.full((3, len(phasic)), np.nan)
    # Smallest amplitude that meets the threshold after rounding to six decimals.
    min_amplitude = round(MIN_AMPLITUDE_US - 5e-7, 7)
    boundaries = [-1, *peaks.tolist(), len(phasic)]
    for prev_peak, peak, next_peak in zip(boundaries, boundaries[1:], boundaries[2:]):
        trough = peak - 1 - phasic[prev_peak + 1 : peak][::-1].argmin()
        peak_amplitude = phasic[peak] - phasic[trough]
        if peak_amplitude >= min_amplitude:
            is_onset[trough] = is_response[peak] = True
            amplitude[peak], rise_time[peak] = peak_amplitude, (peak - trough) / rate_hz
            below_threshold = (
                phasic[peak + 1 : next_peak] <= phasic[peak] - peak_amplitude / 2 + 1e-9
            )
            if below_threshold.any():
                recovery_offset = below_threshold.argmax() + 1
                is_recovery[peak + recovery_offset], recovery_time[peak] = (
                    True,
                    recovery_offset / rate_hz,
                )
    flags = {
        "is_onset": is_onset,
        "is_response": is_response,
        "is_recovery": is_recovery,
    }
    return flags | {
        "amplitude": amplitude,
        "rise_time_s": rise_time,
        "recovery_time_s": recovery_time,
    }


def decompose_eda(raw: np.ndarray, rate_hz: int = RATE_HZ) -> dict[str, np.ndarray]:
    """Return the denoised EDA signal and its tonic (slow) and phasic (fast) components."""
    clean = moving_mean(raw, scale_rows_to_rate(NOISE_REACH, rate_hz))
    tonic = local_linear_regression(raw, scale_rows_to_rate(TONIC_REACH, rate_hz))
    return {"eda_clean": clean, "eda_tonic": tonic, "eda_phasic": clean - tonic}


def _is_phasic_peak(phasic: np.ndarray, rate_hz: int = RATE_HZ) -> np.ndarray:
    """Return a mask of phasic maxima within half a second on either side, excluding the first and last rows."""
    is_peak = _is_local_maximum(phasic, scale_rows_to_rate(CREST_REACH, rate_hz))
    is_peak[[0, -1]] = False
    return is_peak


# Sliding-window helpers shared by ECG and EDA


def scale_rows_to_rate(rows: int, rate_hz: int) -> int:
    """Convert a row offset at the default sampling rate to `rate_hz`, rounding away from zero."""
    return -(-rows * rate_hz // RATE_HZ) if rows > 0 else rows * rate_hz // RATE_HZ


def moving_mean(values: np.ndarray, reach: int) -> np.ndarray:
    """Compute the centred moving mean over `reach` rows on either side, truncating the window at the edges."""
    prefix_sums = np.r_[0, np.cumsum(values - values[0])]
    indices = np.arange(len(values))
    start = (indices - reach).clip(min=0)
    stop = (indices + reach + 1).clip(max=len(values))
    return values[0] + (prefix_sums[stop] - prefix_sums[start]) / (stop - start)


def local_linear_regression(values: np.ndarray, reach: int) -> np.ndarray:
    """Smooth `values` with a local linear fit over `reach` rows on either side, weighted by an Epanechnikov kernel.

    Away from the edges this equals a weighted mean. Near the edges a mean would lag behind a trend, and would flatten
    a short series, whereas the linear fit follows the trend.
    """
    if len(values) < 2:
        return values.copy()
    distance = np.arange(-reach, reach + 1) / (reach + 1)
    weights = 1 - distance**2
    indices = np.arange(len(values))
    start = (reach - indices).clip(min=0)
    stop = (reach + len(values) - indices).clip(max=len(weights))
    prefix_sums = np.pad(
        np.cumsum([weights, weights * distance, weights * distance**2], axis=1),
        ((0, 0), (1, 0)),
    )
    sum_w, sum_wx, sum_wxx = prefix_sums[:, stop] - prefix_sums[:, start]

    padded = np.pad(values - values[0], reach)
    sum_wy = np.correlate(padded, weights)
    sum_wxy = np.zeros(len(values))
    sum_wxy[:reach] = np.correlate(padded[: 3 * reach], weights * distance)
    sum_wxy[-reach:] = np.correlate(padded[-3 * reach :], weights * distance)
    return values[0] + (sum_wxx * sum_wy - sum_wx * sum_wxy) / (
        sum_w * sum_wxx - sum_wx**2
    )


def _is_local_maximum(values: np.ndarray, reach: int) -> np.ndarray:
    """Return a mask of rows that are the maximum within `reach` rows on either side. Ties go to the earliest row."""
    windows = sliding_window_view(
        np.pad(values, reach, constant_values=-np.inf), 2 * reach + 1
    )
    is_max = (values > windows[:, reach - 1]) & (values >= windows[:, reach + 1])
    is_max[is_max] = windows[is_max].argmax(axis=1) == reach
    return is_max
