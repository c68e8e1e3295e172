"""Clean and join the first study's raw data: wearable readings and the manually recorded log of scenario runs.

The two sources share only the participant id and wall-clock time. Ids appear with and without leading zeros, and
timestamps are strings. No job here depends on the session time zone.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sensorframe.functions.columns import finite
from sensorframe.operators.series import (
    split_series,
    with_running_aggregate,
    with_series_aggregates,
)
from sensorframe.operators.skew import explode_range, skew_join
from sensorframe.storage import enable_checkpoints, create_scratch_folder
from sensorframe.study import SCENARIO_RUNS, WEARABLE_SIGNALS

SIGNALS = ["ecg_data", "gsr_data"]
TRACE = ["prob_id", "scenario"]
ID_WIDTH = 4
# The scenario assigned to readings taken before a participant's first run.
BEFORE_DRIVING = "0"

# Matches a full date and time without a time zone. The subsequent cast rejects dates that do not exist.
CLOCK_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?\z"
EARLIEST_TIME = "0001-01-01 00:00:00"
# The range join uses time bins of 2 ** 6 seconds, widened by a factor of 2 ** 4 for each longer class of run duration.
SMALLEST_BIN_BITS = 6
BITS_PER_CLASS = 4


def first_study_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge readings and runs into one trace per participant and scenario, written to `merged_traces`.

    A trace has one row per second with readings: the signal means, their first differences, and the offset from the
    trace's first second. Invalid records are quarantined in `unusable_readings` and `unusable_runs`.
    """
    enable_checkpoints(spark)
    output_dir = output_dir or create_scratch_folder(spark)
    readings = spark.read.parquet(f"{data_dir}/wearable_signals.parquet")
    runs = spark.read.parquet(f"{data_dir}/scenario_runs.parquet")

    matched = match_readings_to_runs(readings, runs)
    unusable_readings = readings.filter(
        F.col("prob_id").isNull() | _parse_timestamp("ts_corr").isNull()
    )
    unusable_readings.write.mode("overwrite").parquet(f"{output_dir}/unusable_readings")
    runs.filter(~_is_usable_run()).write.mode("overwrite").parquet(
        f"{output_dir}/unusable_runs"
    )

    # Deduplicate so that a run logged twice does not double-count its readings.
    per_second = (
        matched.filter(F.col("scenario") != BEFORE_DRIVING)
        .drop("run_id")
        .distinct()
        .groupBy(*TRACE, _to_epoch_second("ts").alias("second_no"))
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(name).alias(name) for name in SIGNALS),
        )
        .checkpoint()
    )
    window = Window.partitionBy(*TRACE, "chunk").orderBy("second_no")
    diffs = {
        f"{name}_diff": F.when(F.col("pos") == 0, 0.0).otherwise(
            F.col(name) - F.lag(name).over(window)
        )
        for name in SIGNALS
    }
    rows = (
        split_series(per_second, TRACE, ["second_no"], before=1)
        .withColumns(diffs)
        .filter(F.col("own"))
    )
    traces = with_series_aggregates(
        rows, TRACE, {"first_second": F.min("second_no")}
    ).select(
        *TRACE,
        (F.col("second_no") - F.col("first_second")).alias("offset_s"),
        "readings",
        *SIGNALS,
        *diffs,
    )

    traces.write.mode("overwrite").parquet(f"{output_dir}/merged_traces")
    return spark.read.schema(traces.schema).parquet(f"{output_dir}/merged_traces")


def assign_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each wearable reading with the scenario that its participant was driving at the time."""
    readings = spark.read.parquet(f"{data_dir}/wearable_signals.parquet")
    runs = spark.read.parquet(f"{data_dir}/scenario_runs.parquet")

    return match_readings_to_runs(readings, runs)


def match_readings_to_runs(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Range-join each reading to every run of the same participant that contains its timestamp, bounds inclusive.

    Readings before a participant's first run get scenario '0' and run 0. Readings between or after the runs, or
    without a participant id or a valid timestamp, are dropped.
    """
    reading_id_type, run_id_type = (
        df.schema["prob_id"].dataType.simpleString() for df in (readings, runs)
    )
    if reading_id_type != run_id_type:
        raise TypeError(
            f"prob_id is {reading_id_type} in the readings but {run_id_type} in the runs."
        )

    usable_runs = (
        pad_ids(runs)
        .filter(_is_usable_run())
        .select(
            "prob_id",
            "run_id",
            F.col("scenario_no").cast("string").alias("scenario"),
            "start_time",
            "end_time",
        )
    )
    pre_run_intervals = usable_runs.groupBy("prob_id").agg(
        F.lit(0).alias("run_id"),
        F.lit(BEFORE_DRIVING).alias("scenario"),
        F.lit(EARLIEST_TIME).cast("timestamp_ntz").alias("start_time"),
        (F.min("start_time") - F.make_dt_interval(secs=F.lit(0.000001))).alias(
            "end_time"
        ),
    )

    # Binned range join: each interval is exploded into the one or two time bins it overlaps, with a bin width scaled to
    # its duration. A reading probes one bin per width in use, so neither a participant with many runs nor a years-long
    # run blows up the join.
    start_second = _to_epoch_second("start_time")
    end_second = _to_epoch_second("end_time")
    width = F.col("bin_width")
    length_class = F.greatest(
        F.ceil(
            (F.log2(end_second - start_second + 1) - SMALLEST_BIN_BITS) / BITS_PER_CLASS
        ),
        F.lit(0),
    )
    intervals = (
        usable_runs.unionByName(pre_run_intervals)
        .filter(F.col("start_time") <= F.col("end_time"))
        .withColumn(
            "bin_width",
            F.pow(2, SMALLEST_BIN_BITS + BITS_PER_CLASS * length_class).cast("long"),
        )
    )
    binned_intervals = intervals.withColumn(
        "bin_no",
        F.explode(
            F.sequence(F.floor(start_second / width), F.floor(end_second / width))
        ),
    )
    binned_readings = (
        pad_ids(readings)
        .select(
            "reading_id",
            "prob_id",
            _parse_timestamp("ts_corr").alias("ts"),
            *map(finite, SIGNALS),
        )
        .withColumn("widths", intervals.agg(F.collect_set(width)).scalar())
        .withColumn("bin_width", F.explode("widths"))
        .withColumn("bin_no", F.floor(_to_epoch_second("ts") / width))
        .drop("widths")
    )
    return (
        skew_join(binned_readings, binned_intervals, ["prob_id", "bin_width", "bin_no"])
        .filter(F.col("ts").between(F.col("start_time"), F.col("end_time")))
        .select("reading_id", "run_id", *TRACE, "ts", *SIGNALS)
    )


def resample_signals(spark: SparkSession, data_dir: str, seconds: int = 1) -> DataFrame:
    """Average each participant's scenario-tagged readings in bins of `seconds`. Empty bins are kept, with nulls."""
    enable_checkpoints(spark)
    readings = spark.read.parquet(f"{data_dir}/wearable_signals.parquet")
    runs = spark.read.parquet(f"{data_dir}/scenario_runs.parquet")

    bins = (
        match_readings_to_runs(readings, runs)
        .groupBy("prob_id", F.floor(_to_epoch_second("ts") / seconds).alias("bin_no"))
        .agg(
            F.count("*").alias("readings"),
            F.min_by("scenario", F.struct("ts", "reading_id", "run_id")).alias(
                "scenario"
            ),
            *(F.avg(name).alias(name) for name in SIGNALS),
        )
        .checkpoint()
    )
    # Fill gaps by exploding each non-empty bin into itself and the empty bins directly before it.
    window = Window.partitionBy("prob_id", "chunk").orderBy("bin_no")
    bin_ranges = (
        split_series(bins, ["prob_id"], ["bin_no"], before=1)
        .withColumn(
            "first_slot", F.coalesce(F.lag("bin_no").over(window) + 1, "bin_no")
        )
        .filter(F.col("own"))
    )
    has_readings = F.col("slot") == F.col("bin_no")
    bin_start = F.lit(EARLIEST_TIME).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.lit(seconds)
    ) * F.col("slot")
    return explode_range(
        bin_ranges, "slot", F.col("first_slot"), F.col("bin_no")
    ).select(
        "prob_id",
        bin_start.alias("bin_start"),
        F.when(has_readings, F.col("readings")).otherwise(0).alias("readings"),
        *(
            F.when(has_readings, F.col(name)).alias(name)
            for name in ("scenario", *SIGNALS)
        ),
    )


def reset_scenario_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's offset in seconds from the first reading of its trace, so that traces can be compared."""
    enable_checkpoints(spark)
    readings = spark.read.parquet(f"{data_dir}/wearable_signals.parquet")
    runs = spark.read.parquet(f"{data_dir}/scenario_runs.parquet")

    matched = match_readings_to_runs(readings, runs).drop(*SIGNALS).checkpoint()
    trace_starts = matched.groupBy(*TRACE).agg(F.min("ts").alias("first_ts"))
    offset = (F.col("ts") - F.col("first_ts")).cast("decimal(18,6)").cast("double")
    return skew_join(matched, trace_starts, TRACE).select(
        "reading_id", "run_id", *TRACE, offset.alias("offset_s")
    )


def pad_participant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per zero-padded participant id, with its counts of distinct raw ids, readings and runs."""
    readings = spark.read.parquet(f"{data_dir}/wearable_signals.parquet")
    runs = spark.read.parquet(f"{data_dir}/scenario_runs.parquet")

    raw_id = F.col("prob_id").alias("spelling")
    return (
        pad_ids(readings.select("prob_id", raw_id, "reading_id"))
        .unionByName(
            pad_ids(runs.select("prob_id", raw_id, "run_id")), allowMissingColumns=True
        )
        .filter(F.col("spelling").isNotNull())
        .groupBy("prob_id")
        .agg(
            F.count_distinct("spelling").alias("spellings"),
            F.count("reading_id").alias("readings"),
            F.count("run_id").alias("runs"),
        )
    )


def pad_ids(df: DataFrame) -> DataFrame:
    """Left-pad `prob_id` with zeros to four characters, keeping any sign in front. Longer ids are unchanged."""
    id_type = df.schema["prob_id"].dataType
    raw_id = F.col("prob_id")
    if not isinstance(id_type, StringType):
        raise TypeError(
            f"Column 'prob_id' must be text, not {id_type.simpleString()}: a number has lost its zeros."
        )
    sign = raw_id.substr(1, 1)
    digits = raw_id.substr(2, ID_WIDTH)
    padded_id = (
        F.when(F.length(raw_id) >= ID_WIDTH, raw_id)
        .when(sign.isin("+", "-"), F.concat(sign, F.lpad(digits, ID_WIDTH - 1, "0")))
        .otherwise(F.lpad(raw_id, ID_WIDTH, "0"))
    )
    return df.withColumn("prob_id", padded_id)


def parse_signal_timestamps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each reading's timestamp and add a parse `status`. Invalid strings are written to `invalid_times`."""
    output_dir = output_dir or create_scratch_folder(spark)
    readings = spark.read.schema(WEARABLE_SIGNALS).parquet(
        f"{data_dir}/wearable_signals.parquet"
    )

    status = (
        F.when(F.col("ts").isNotNull(), "ok")
        .when(F.trim("ts_corr") != "", "invalid")
        .otherwise("missing")
    )
    parsed = readings.withColumn("ts", _parse_timestamp("ts_corr")).withColumn(
        "status", status
    )

    invalid = parsed.filter(F.col("status") == "invalid").select(
        "reading_id", "ts_corr"
    )
    invalid.write.mode("overwrite").parquet(f"{output_dir}/invalid_times")
    return parsed.select("reading_id", "ts", "status")


def scenario_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's wall-clock duration and the number of the participant's other runs that it overlaps."""
    runs = spark.read.schema(SCENARIO_RUNS).parquet(f"{data_dir}/scenario_runs.parquet")

    duration = (
        (F.col("end_time") - F.col("start_time")).cast("decimal(18,6)").cast("double")
    )
    runs_with_duration = pad_ids(runs).withColumn("duration_s", duration)

    # A sweep line avoids a self-join: a run overlaps those that started by its end, minus those that ended before it.
    series_keys = ["prob_id"]
    is_end = F.col("is_end")
    endpoints = (
        runs_with_duration.filter(
            F.col("prob_id").isNotNull() & (F.col("duration_s") >= 0)
        )
        .unpivot(["prob_id", "run_id"], ["start_time", "end_time"], "edge", "time")
        .withColumn("is_end", F.col("edge") == "end_time")
    )
    ordered = split_series(endpoints, series_keys, ["time", "is_end", "run_id"])
    ordered = with_running_aggregate(
        ordered, series_keys, "ended", F.sum, is_end.cast("int")
    ).fillna(0, "ended")
    other_runs_started = F.col("pos") - F.col("ended") - 1
    overlap_counts = ordered.groupBy("run_id").agg(
        F.sum(F.when(is_end, other_runs_started).otherwise(-F.col("ended"))).alias(
            "overlapping_runs"
        )
    )
    return (
        runs_with_duration.join(overlap_counts, "run_id", "left")
        .fillna(0, "overlapping_runs")
        .select("run_id", "prob_id", "scenario_no", "duration_s", "overlapping_runs")
    )


def _parse_timestamp(text: str) -> Column:
    """Parse a string column as a timestamp, returning null for invalid or partial values such as a date alone."""
    return F.when(
        F.trim(text).rlike(CLOCK_TIME), F.trim(text).try_cast("timestamp_ntz")
    )


def _to_epoch_second(time: str) -> Column:
    """Convert a timestamp column to whole seconds since `EARLIEST_TIME` (not the Unix epoch)."""
    return (F.col(time) - F.lit(EARLIEST_TIME).cast("timestamp_ntz")).cast("long")


def _is_usable_run() -> Column:
    has_valid_interval = F.coalesce(
        F.col("start_time") <= F.col("end_time"), F.lit(False)
    )
    return (
        F.col("prob_id").isNotNull()
        & F.col("scenario_no").isNotNull()
        & has_valid_interval
    )
