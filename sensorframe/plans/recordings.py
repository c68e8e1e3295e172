"""Event labelling, cleaning and data quality audits for the main study's raw recordings.

A recording is the set of rows with one `session_id` in `sensor_samples`. Raw data contains duplicate, late and
missing rows as well as nulls, so downstream code cannot assume uniform sampling until `clean_recordings` has run.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sensorframe.functions.columns import (
    finite,
    first_non_null,
    valid_conductance_or_null,
    is_finite,
    map_code_to_name,
    to_tick,
)
from sensorframe.operators.series import (
    expand_series,
    split_series,
    with_neighbours,
    with_running_aggregate,
    with_series_aggregates,
)
from sensorframe.operators.skew import skew_join
from sensorframe.operators.whole_series import apply_per_series, nearest_valid_indices
from sensorframe.storage import enable_checkpoints, create_scratch_folder
from sensorframe.study import (
    EVENT_SCHEDULE,
    MODES,
    RATE_HZ,
    SCENARIOS,
    SENSOR_SAMPLES,
    SESSION,
    SLIDER_RANGE,
)

SIGNALS = ("ecg", "gsr", "slider_value")
CODES = ("subject_id", "scenario_no", "mode_no")
RATE_TOLERANCE_HZ = 10


# Labelling


def label_stress_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each raw sample with the scheduled event at its timestamp.

    Sessions with a missing or unknown scenario keep their rows with a null label, and are written to
    `unknown_scenarios`.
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

    sessions = get_session_families(samples, scenarios).checkpoint()
    unknown_sessions = sessions.where(F.col("family").isNull()).drop("family")
    unknown_sessions.write.mode("overwrite").parquet(f"{output_dir}/unknown_scenarios")

    samples_with_family = skew_join(
        samples.select("sample_id", "session_id", "time_s"), sessions, SESSION
    )
    return label_events(samples_with_family, schedule).select(
        "sample_id", "session_id", "family", "stress_event"
    )


def get_session_families(samples: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return each session's first non-null scenario code as `session_scenario`, with that scenario's `family`."""
    sessions = samples.groupBy("session_id").agg(
        first_non_null("scenario_no", "sample_id").alias("scenario_no")
    )
    joined = sessions.join(scenarios, "scenario_no", "left")
    return joined.select(
        "session_id", F.col("scenario_no").alias("session_scenario"), "family"
    )


def label_events(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Match each row to a schedule entry by `family` and `time_s`, using the lowest `entry_no` where entries overlap.

    Adds `winning_entry` and its `event`, which is 'normal' when no entry matches. `stress_event` equals `event`, but
    is null for baselines and rows without a family, which have no scheduled events.
    """
    # Resolve overlaps on the small schedule table so that the range join below cannot duplicate rows.
    start, time = F.col("from_s"), F.col("time_s")
    active_entries = F.filter(
        "entries", lambda entry: (entry.lo_s <= start) & (start < entry.hi_s)
    )
    intervals = (
        schedule.groupBy(F.col("family").alias("route"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("entry_no", "event", "lo_s", "hi_s"))
            ).alias("entries")
        )
        .withColumn(
            "edges", F.sort_array(F.array_union("entries.lo_s", "entries.hi_s"))
        )
        .select("*", F.posexplode("edges").alias("edge_no", "from_s"))
        .withColumns(
            {
                "until_s": F.get("edges", F.col("edge_no") + 1),
                "winner": F.get(active_entries, 0),
            }
        )
        .select(
            "route",
            "from_s",
            "until_s",
            F.col("winner.entry_no").alias("winning_entry"),
            "winner.event",
        )
    )
    in_interval = (
        (F.col("family") == F.col("route"))
        & (start <= time)
        & (time < F.col("until_s"))
        & is_finite(time)
    )
    return (
        df.join(F.broadcast(intervals), in_interval, "left")
        .drop("route", "from_s", "until_s")
        .withColumn("event", F.coalesce("event", F.lit("normal")))
        .withColumn(
            "stress_event", F.when(F.col("family") != "baseline", F.col("event"))
        )
    )


# Cleaning


def clean_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, gap-fill, impute and label the raw recordings to produce 100 Hz sessions.

    Writes the result to `clean_sessions`, partitioned by subject, and the recorded, dropped and added row counts
    per session to `cleaning_balance`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")
    schedule = spark.read.schema(EVENT_SCHEDULE).parquet(
        f"{data_dir}/event_schedule.parquet"
    )

    cleaned = label_cleaned_samples(
        clean_recordings(samples, near="subject_id"), scenarios, schedule
    ).select("session_id", "pos", "tick", "sample_id", *CODES, "stress_event", *SIGNALS)
    path = f"{output_dir}/clean_sessions"
    cleaned.write.mode("overwrite").partitionBy("subject_id").parquet(path)
    stored = spark.read.schema(cleaned.schema).parquet(path).select(*cleaned.columns)

    cleaning_balance(samples, stored).write.mode("overwrite").parquet(
        f"{output_dir}/cleaning_balance"
    )
    return stored


def cleaning_balance(samples: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count each session's raw rows and the rows that cleaning dropped and added."""
    raw_ids = samples.select("session_id", F.col("sample_id").alias("recorded_id"))
    cleaned_ids = cleaned.select("session_id", "sample_id", "pos")
    return (
        raw_ids.unionByName(cleaned_ids, allowMissingColumns=True)
        .groupBy("session_id")
        .agg(
            F.count("recorded_id").alias("recorded_rows"),
            (F.count("recorded_id") - F.count("sample_id")).alias("dropped_rows"),
            (F.count("pos") - F.count("sample_id")).alias("added_rows"),
        )
    )


def session_rates(samples: DataFrame, rates_hz: Sequence[int]) -> DataFrame:
    """Return each session's earliest timestamp, `start_s`, and best-fitting candidate sampling rate, `rate_hz`.

    Picks the rate closest to the inverse of the median gap between distinct timestamps. Uses the lower median for an
    even number of gaps, and breaks ties towards the lower rate. Sessions without gaps get the rate closest to `RATE_HZ`.
    """
    rates = sorted(set(rates_hz), reverse=True)
    if not rates or rates[-1] <= 0:
        raise ValueError(f"The sampling rates must be positive, not {list(rates_hz)}.")
    default_rate = F.lit(min(rates, key=lambda rate: (abs(rate - RATE_HZ), rate)))
    if len(rates) == 1:
        return samples.groupBy("session_id").agg(
            default_rate.alias("rate_hz"), F.min(finite("time_s")).alias("start_s")
        )

    # Counting avoids a sort: the median gap is below a threshold if at least half of the gaps are.
    def count_gaps_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("gaps")).otherwise(0))

    n_gaps = count_gaps_where(F.col("gap").isNotNull())
    rate_cases = [
        F.when(
            2 * count_gaps_where(1 / F.col("gap") > (higher_rate + lower_rate) / 2)
            >= n_gaps,
            higher_rate,
        )
        for higher_rate, lower_rate in pairwise(rates)
    ]
    return (
        _count_gaps(samples.select("session_id", finite("time_s"), "sample_id"))
        .groupBy("session_id")
        .agg(
            F.coalesce(
                F.when(n_gaps == 0, default_rate), *rate_cases, F.lit(rates[-1])
            ).alias("rate_hz"),
            F.min("time_s").alias("start_s"),
        )
    )


def _count_gaps(timestamps: DataFrame) -> DataFrame:
    """Return partial counts (`gaps`) per session and gap length (`gap`), preserving each session's minimum `time_s`."""

    def count_whole_session(session: pa.Table) -> dict[str, pa.Array | np.ndarray]:
        lengths, counts = np.unique(
            np.diff(np.unique(session["time_s"].drop_null().to_numpy())),
            return_counts=True,
        )
        # Emit an extra row with a null gap so that sessions without gaps are not dropped.
        return {
            "session_id": pa.repeat(session["session_id"][0], len(counts) + 1),
            "time_s": pa.repeat(pc.min(session["time_s"]), len(counts) + 1),
            "gap": pa.array(np.r_[np.nan, lengths], pa.float64(), from_pandas=True),
            "gaps": np.r_[0, counts],
        }

    def count_chunked_sessions(long_sessions: DataFrame) -> DataFrame:
        order_cols = ["time_s", "sample_id"]
        time_delta = F.col("time_s") - F.lag("time_s").over(
            Window.partitionBy("session_id", "chunk").orderBy(*order_cols)
        )
        chunked = split_series(long_sessions, SESSION, order_cols, before=1)
        return chunked.withColumns(
            {"gap": F.when(time_delta > 0, time_delta), "gaps": F.lit(1)}
        ).where(F.col("own"))

    schema = StructType(
        [
            *timestamps.drop("sample_id").schema,
            *StructType.fromDDL("gap DOUBLE, gaps BIGINT"),
        ]
    )
    return apply_per_series(
        timestamps, SESSION, count_whole_session, schema, count_chunked_sessions
    )


def clean_recordings(
    samples: DataFrame,
    codes: Sequence[str] = CODES,
    rate_hz: int | Column = RATE_HZ,
    origin_s: float | Column = 0.0,
    near: str | None = None,
) -> DataFrame:
    """Drop duplicates and rows without a timestamp, insert missing ticks, and impute missing values.

    Ticks are counted at `rate_hz` from `origin_s`; pass either as a column to vary it by session. Rows that share a
    tick but differ in any value are all kept. Inserted rows have a null `sample_id` and `time_s`. The result is
    chunked, numbered in tick order and ready for `add_series_columns`. Sessions with the same value in the code
    column `near` are co-located in a small number of partitions.
    """
    grid_cols = [
        to_tick(F.col("time_s") - origin_s, rate_hz),
        F.lit(rate_hz).alias("rate_hz"),
    ]
    df = _cast_signals_to_double(samples).select(
        "session_id",
        "sample_id",
        *grid_cols,
        *map(finite, ["time_s", *SIGNALS]),
        *codes,
    )
    scenario_field = StructField("session_scenario", df.schema["scenario_no"].dataType)
    return apply_per_series(
        df,
        SESSION,
        lambda session: _clean_whole_session(session, codes),
        StructType(
            [
                *df.schema,
                scenario_field,
                *StructType.fromDDL("chunk BIGINT, pos BIGINT, length BIGINT"),
            ]
        ),
        lambda long_sessions: _clean_chunked_sessions(long_sessions, codes),
        _estimate_grid_row_count(),
        near,
    )


def _clean_whole_session(
    session: pa.Table, codes: Sequence[str]
) -> dict[str, pa.Array | np.ndarray]:
    dedup_cols = ["time_s", *SIGNALS, *codes]
    timestamped = session.filter(session["tick"].is_valid())
    if not len(timestamped):
        return {}
    scenario_codes = session["scenario_no"].take(pc.sort_indices(session["sample_id"]))

    timestamped = timestamped.sort_by(
        [(name, "ascending") for name in ("tick", *dedup_cols, "sample_id")]
    )
    is_duplicate = np.arange(len(timestamped)) > 0
    for name in dedup_cols:
        curr = timestamped[name][1:]
        prev = timestamped[name][:-1]
        is_duplicate[1:] &= pc.coalesce(
            pc.equal(curr, prev), pc.and_(curr.is_null(), prev.is_null())
        ).to_numpy()
    deduplicated = timestamped.filter(~is_duplicate).sort_by(
        [("tick", "ascending"), ("sample_id", "ascending")]
    )

    # Expand each row into one null row per missing tick before it, followed by the row itself.
    ticks = deduplicated["tick"].to_numpy()
    repeats = np.diff(ticks, prepend=ticks[0]).clip(min=1)
    source_idx = np.arange(len(ticks)).repeat(repeats)
    pos = np.arange(len(source_idx))
    ticks_to_source = np.cumsum(repeats)[source_idx] - 1 - pos
    grid = deduplicated.select(["sample_id", *dedup_cols]).take(
        pa.array(source_idx, mask=ticks_to_source > 0)
    )
    gsr = pc.if_else(pc.greater(grid["gsr"], 0.0), grid["gsr"], None)
    return {
        **fill_missing_in_session(
            grid.drop_columns("gsr").append_column("gsr", gsr), SIGNALS, codes
        ),
        **{
            name: pa.repeat(session[name][0], len(pos))
            for name in ("session_id", "rate_hz")
        },
        "session_scenario": pa.repeat(
            scenario_codes[scenario_codes.is_valid().to_numpy().argmax()], len(pos)
        ),
        "tick": ticks[source_idx] - ticks_to_source,
        "chunk": np.zeros_like(pos),
        "pos": pos,
        "length": np.full(len(pos), len(pos)),
    }


def _clean_chunked_sessions(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    dedup_cols = ["time_s", *SIGNALS, *codes]
    # Sorting by the deduplication columns within a tick places duplicates directly after their first occurrence.
    order_cols = ["tick", *dedup_cols, "sample_id"]
    chunk_window = Window.partitionBy("session_id", "chunk").orderBy(*order_cols)
    is_duplicate = reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.lag(name).over(chunk_window)) for name in dedup_cols),
    )
    df = (
        split_series(df, SESSION, order_cols, before=1, size=_estimate_grid_row_count())
        .withColumns(
            {"last_tick": F.lag("tick").over(chunk_window), "copy": is_duplicate}
        )
        .where(F.col("own"))
    )
    df = with_series_aggregates(
        df, SESSION, {"session_scenario": first_non_null("scenario_no", "sample_id")}
    )
    deduplicated = df.where(F.col("tick").isNotNull() & ~F.col("copy")).drop("copy")

    gap_filled = _insert_missing_ticks(
        deduplicated.withColumn("gsr", valid_conductance_or_null("gsr")), dedup_cols
    )
    return fill_missing(gap_filled, SIGNALS, codes)


def clean_at_best_fit_rate(
    samples: DataFrame,
    rates_hz: Sequence[int],
    codes: Sequence[str] = CODES,
    near: str | None = None,
) -> DataFrame:
    """Clean each recording at the sampling rate in `rates_hz` that best fits its timestamps."""
    if len(rates_hz) == 1:
        return clean_recordings(samples, codes, rates_hz[0], near=near)
    samples_with_rate = skew_join(samples, session_rates(samples, rates_hz), SESSION)
    return clean_recordings(samples_with_rate, codes, F.col("rate_hz"), near=near)


def label_cleaned_samples(
    cleaned: DataFrame, scenarios: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Add `family` and `stress_event` to cleaned rows. Labels use the unrounded `time_s`, so inserted rows get nulls."""
    families = scenarios.select(F.col("scenario_no").alias("listed_scenario"), "family")
    join_condition = (F.col("session_scenario") == F.col("listed_scenario")) & F.col(
        "time_s"
    ).isNotNull()
    labelled = label_events(
        cleaned.join(F.broadcast(families), join_condition, "left"), schedule
    )
    return labelled.select(*cleaned.columns, "family", "stress_event")


def fill_missing(
    df: DataFrame, signals: Sequence[str], codes: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls in chunked sessions: interpolate signals linearly by position; forward-fill, then backfill codes.

    Leading and trailing nulls in a signal take the nearest non-null value.
    """
    source_cols = {name: F.col(name) for name in (*signals, *codes)}
    source_cols |= {
        f"{name}_pos": F.when(F.col(name).isNotNull(), F.col("pos")) for name in signals
    }
    previous = {f"left_{name}": value for name, value in source_cols.items()}
    following = {f"right_{name}": value for name, value in source_cols.items()}

    filled = {name: F.coalesce(name, f"left_{name}", f"right_{name}") for name in codes}
    for name in signals:
        left = F.col(f"left_{name}")
        left_pos = F.col(f"left_{name}_pos")
        right = F.col(f"right_{name}")
        right_pos = F.col(f"right_{name}_pos")
        interpolated = left + (right - left) / (right_pos - left_pos) * (
            F.col("pos") - left_pos
        )
        filled[name] = F.coalesce(name, interpolated, left, right)
    return (
        with_neighbours(df, SESSION, previous, following)
        .withColumns(filled)
        .drop(*previous, *following)
    )


def fill_missing_in_session(
    session: pa.Table, signals: Sequence[str], codes: Sequence[str] = ()
) -> dict[str, pa.Array]:
    """Return the columns of one complete, sorted session with nulls imputed as in `fill_missing`."""
    columns = dict(zip(session.column_names, session.columns, strict=True))
    for name in (*signals, *codes):
        values = columns[name]
        if values.null_count in (0, len(values)):
            continue
        if name in signals:
            columns[name] = pa.array(interpolate(values.to_numpy()))
        else:
            columns[name] = values.take(
                nearest_valid_indices(values.is_valid().to_numpy())[0]
            )
    return columns


def interpolate(values: np.ndarray) -> np.ndarray:
    """Linearly interpolate NaNs, filling leading and trailing NaNs with the nearest valid value."""
    left, right = nearest_valid_indices(~np.isnan(values))
    filled = values[left].astype(float)
    interior_idx = np.flatnonzero(left < right)
    left = left[interior_idx]
    right = right[interior_idx]
    filled[interior_idx] += (
        (filled[right] - filled[left]) / (right - left) * (interior_idx - left)
    )
    return filled


def _cast_signals_to_double(df: DataFrame) -> DataFrame:
    """Cast the signal columns to double to match the type of interpolated values."""
    return df.withColumns({name: F.col(name).cast("double") for name in SIGNALS})


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each recording, keeping the lowest `sample_id` and the number of occurrences as `copies`."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    dedup_cols = [
        "session_id",
        "subject_id",
        "time_s",
        *SIGNALS,
        "scenario_no",
        "mode_no",
    ]
    return (
        samples.withColumns({name: finite(name) for name in ("time_s", *SIGNALS)})
        .groupBy(*dedup_cols)
        .agg(F.min("sample_id").alias("sample_id"), F.count("*").alias("copies"))
        .select("sample_id", *dedup_cols, "copies")
    )


def validate_timestamps(
    spark: SparkSession, data_dir: str, rate_hz: int = RATE_HZ
) -> DataFrame:
    """Snap each session to the sampling grid and insert a row with null signals for every missing tick."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    df = samples.select(
        "session_id", "sample_id", to_tick("time_s", rate_hz), *map(finite, SIGNALS)
    )
    chunk_window = Window.partitionBy("session_id", "chunk").orderBy(
        "tick", "sample_id"
    )
    chunked = (
        split_series(
            df.dropna(subset="tick"),
            SESSION,
            ["tick", "sample_id"],
            before=1,
            size=_estimate_grid_row_count(),
        )
        .withColumn("last_tick", F.lag("tick").over(chunk_window))
        .where(F.col("own"))
    )
    return _insert_missing_ticks(chunked, SIGNALS).select(
        "session_id",
        "pos",
        "tick",
        (F.col("tick") / rate_hz).alias("grid_time_s"),
        F.col("sample_id").isNull().alias("inserted"),
        "sample_id",
        *SIGNALS,
    )


def impute_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing signals and codes from neighbouring rows in `sample_id` order, without adding or moving rows."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    codes = ["scenario_no", "mode_no"]
    df = samples.select(
        "sample_id",
        "session_id",
        finite("ecg"),
        valid_conductance_or_null("gsr"),
        finite("slider_value"),
        *codes,
    )
    return apply_per_series(
        df,
        SESSION,
        lambda session: fill_missing_in_session(
            session.sort_by("sample_id"), SIGNALS, codes
        ),
        df.schema,
        lambda long_sessions: fill_missing(
            split_series(long_sessions, SESSION, ["sample_id"]), SIGNALS, codes
        ),
    )


def mask_error_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set `ecg` and `gsr` to null unless `error_count` is 0, and mask `gsr` readings taken without skin contact."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    is_error_free = F.col("error_count").eqNullSafe(0)
    ecg = F.when(is_error_free, finite("ecg"))
    gsr = F.when(is_error_free, valid_conductance_or_null("gsr"))
    is_ecg_masked = ~ecg.eqNullSafe(finite("ecg"))
    is_gsr_masked = ~gsr.eqNullSafe(finite("gsr"))
    return samples.select(
        "sample_id",
        "session_id",
        (~is_error_free).alias("faulty"),
        ecg.alias("ecg"),
        gsr.alias("gsr"),
        finite("slider_value"),
        (is_ecg_masked.cast("int") + is_gsr_masked.cast("int")).alias("masked_values"),
    )


def event_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the recordings and average conductance, its absolute change and the slider value per family and event."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")
    schedule = spark.read.schema(EVENT_SCHEDULE).parquet(
        f"{data_dir}/event_schedule.parquet"
    )

    cleaned = with_neighbours(
        clean_recordings(samples), SESSION, previous={"last_gsr": F.col("gsr")}
    )
    metrics = {
        "gsr": F.col("gsr"),
        "abs_change": F.abs(F.col("gsr") - F.coalesce("last_gsr", "gsr")),
        "slider": F.col("slider_value") / SLIDER_RANGE,
    }
    # Pre-aggregate per session to reduce the input to the two distinct counts.
    session_totals = (
        label_cleaned_samples(cleaned, scenarios, schedule)
        .where(F.col("stress_event").isNotNull())
        .groupBy("session_id", "subject_id", "family", "stress_event")
        .agg(
            F.count("*").alias("samples"),
            *(F.sum(value).alias(f"{name}_sum") for name, value in metrics.items()),
            *(F.count(value).alias(f"{name}_count") for name, value in metrics.items()),
        )
    )
    return session_totals.groupBy("family", "stress_event").agg(
        F.sum("samples").alias("samples"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("subject_id").alias("subjects"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"mean_{name}"
            )
            for name in metrics
        ),
    )


def _estimate_grid_row_count() -> Column:
    """Return an aggregate estimating a session's row count after gap filling, which can far exceed its raw count."""
    return F.greatest(F.count("*"), F.max("tick") - F.min("tick") + 1)


def _insert_missing_ticks(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Insert a row with null `sample_id` and `values` for every tick between each row's `last_tick` and `tick`."""
    tick = F.col("tick")
    grid = expand_series(
        df, SESSION, ["sample_id"], F.least(F.col("last_tick") + 1, tick), tick
    )
    masked_cols = {
        name: F.when(F.col("slot") == tick, F.col(name))
        for name in ("sample_id", *values)
    }
    return grid.withColumns({**masked_cols, "tick": F.col("slot")}).drop(
        "slot", "last_tick", "own"
    )


# Audits


def session_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every recording with its subject, route, driving mode, sample count and tick range.

    Writes the result to `session_catalog`, and the sessions with an unknown scenario or mode to `unknown_sessions`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")

    sessions = samples.groupBy("session_id").agg(
        *(first_non_null(code, "sample_id").alias(code) for code in CODES),
        F.count_distinct("mode_no").alias("modes_seen"),
        F.count("*").alias("samples"),
        F.min(to_tick("time_s")).alias("first_tick"),
        F.max(to_tick("time_s")).alias("last_tick"),
    )
    enriched = sessions.join(scenarios, "scenario_no", "left").withColumn(
        "mode_name", map_code_to_name("mode_no", MODES)
    )
    is_known = (F.col("family").isNotNull() & F.col("mode_name").isNotNull()).alias(
        "known"
    )
    catalog = enriched.select(
        "session_id",
        *CODES,
        "family",
        "mode_name",
        is_known,
        "modes_seen",
        "samples",
        "first_tick",
        "last_tick",
    )

    catalog.write.mode("overwrite").parquet(f"{output_dir}/session_catalog")
    stored = spark.read.schema(catalog.schema).parquet(f"{output_dir}/session_catalog")
    stored.where(~F.col("known")).write.mode("overwrite").parquet(
        f"{output_dir}/unknown_sessions"
    )
    return stored


def sampling_rates(
    spark: SparkSession, data_dir: str, time_column: str = "time_s"
) -> DataFrame:
    """Estimate each recording's sampling rate from its mean time step, and flag rates not within tolerance of 100 Hz."""
    samples = spark.read.parquet(f"{data_dir}/sensor_samples.parquet")
    if time_column not in samples.columns:
        raise ValueError(
            f"Column '{time_column}' not found; the samples have: {', '.join(samples.columns)}."
        )

    timestamps = samples.select("session_id", "sample_id", finite(time_column))
    chunk_window = Window.partitionBy("session_id", "chunk").orderBy("sample_id")
    is_within_tolerance = F.col("rate_hz").between(
        RATE_HZ - RATE_TOLERANCE_HZ, RATE_HZ + RATE_TOLERANCE_HZ
    )
    return (
        split_series(timestamps, SESSION, ["sample_id"], before=1)
        .withColumn("step", F.col(time_column) - F.lag(time_column).over(chunk_window))
        .where(F.col("own"))
        .groupBy("session_id")
        .agg(F.count("step").alias("steps"), F.avg("step").alias("mean_step_s"))
        .withColumn(
            "rate_hz", F.when(F.abs("mean_step_s") >= 1e-9, 1 / F.col("mean_step_s"))
        )
        .withColumn("off_rate", F.col("rate_hz").isNull() | ~is_within_tolerance)
    )


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stretch of ticks for which a recording has no line, numbered in time order."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    ticks = samples.select("session_id", "sample_id", to_tick("time_s")).dropna(
        subset="tick"
    )
    chunk_window = Window.partitionBy("session_id", "chunk").orderBy(
        "tick", "sample_id"
    )
    gaps = (
        split_series(ticks, SESSION, ["tick", "sample_id"], before=1)
        .withColumn(
            "missing_ticks", F.col("tick") - F.lag("tick").over(chunk_window) - 1
        )
        .where(F.col("own") & (F.col("missing_ticks") > 0))
    )
    return with_running_aggregate(
        gaps, SESSION, "earlier_gaps", F.sum, F.lit(1)
    ).select(
        "session_id",
        (F.coalesce("earlier_gaps", F.lit(0)) + 1).alias("gap_no"),
        (F.col("tick") - F.col("missing_ticks")).alias("first_missing_tick"),
        (F.col("tick") - 1).alias("last_missing_tick"),
        "missing_ticks",
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or invalid values per subject and column, and the sessions with no valid value in that column."""
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    audited_cols = ["time_s", *SIGNALS, "error_count", "scenario_no", "mode_no"]
    return (
        samples.withColumns(
            {name: finite(name) for name in ("time_s", "ecg", "slider_value")}
        )
        .withColumn("gsr", valid_conductance_or_null("gsr"))
        .groupBy("subject_id", "session_id")
        .agg(
            F.count("*").alias("lines"),
            *(F.count(name).alias(name) for name in audited_cols),
        )
        .unpivot(["subject_id", "lines"], audited_cols, "column_name", "present")
        .groupBy("subject_id", "column_name")
        .agg(
            F.sum("lines").alias("samples"),
            F.sum(F.col("lines") - F.col("present")).alias("missing"),
            (F.sum(F.col("lines") - F.col("present")) / F.sum("lines")).alias(
                "missing_share"
            ),
            F.count_if(F.col("present") == 0).alias("empty_sessions"),
        )
    )


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recording's coverage of the scheduled events on its route.

    Per schedule entry, counts the samples in its interval (`samples`), the subset not assigned to an earlier
    overlapping entry (`won_samples`), and the distinct ticks sampled in the interval (`ticks`).
    """
    enable_checkpoints(spark)
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")
    schedule = spark.read.schema(EVENT_SCHEDULE).parquet(
        f"{data_dir}/event_schedule.parquet"
    )

    sessions = get_session_families(samples, scenarios).checkpoint()
    timestamped = samples.select("sample_id", "session_id", "time_s").where(
        is_finite("time_s")
    )
    entry_counts = (
        label_events(skew_join(timestamped, sessions, SESSION), schedule)
        .join(schedule.drop("event"), "family")
        .where((F.col("lo_s") <= F.col("time_s")) & (F.col("time_s") < F.col("hi_s")))
        .groupBy("session_id", "entry_no")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("winning_entry") == F.col("entry_no")).alias(
                "won_samples"
            ),
            F.count_distinct(to_tick("time_s")).alias("ticks"),
        )
    )
    expected_entries = sessions.join(schedule, "family").select(
        "session_id", "entry_no", "event"
    )
    return expected_entries.join(
        entry_counts, ["session_id", "entry_no"], "left"
    ).fillna(0)
