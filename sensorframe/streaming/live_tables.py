"""Incrementally maintained tables: uploaded samples, a signal overview, and an experiment progress board.

These are upsert tables on plain Parquet. Each micro-batch reduces its rows to partial aggregates that can be merged
with those of other batches in any order, so the streams are stateless. Arrival order does not affect the results,
and the replays deliver rows out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import finite, valid_conductance_or_null, is_finite
from sensorframe.operators.skew import skew_join
from sensorframe.plans.trials import EXPERIMENT
from sensorframe.sources.session_files import (
    SAMPLES,
    filter_session_files,
    get_latest_uploads,
    load_session_files,
    quarantine,
)
from sensorframe.storage import create_scratch_folder, temporary_folder
from sensorframe.streaming.incremental import (
    read_upserted,
    store_first_deliveries,
    upsert,
    upserted_batches,
)
from sensorframe.streaming.replay import BATCHES, hold_batches, release_batches
from sensorframe.study import LANDING_FILES, SCENARIOS, SENSOR_SAMPLES, TRIAL_REPORTS

# Cap the size of each micro-batch, regardless of the backlog.
FEED_OPTIONS = {"recursiveFileLookup": True, "maxBytesPerTrigger": 2**30}
# Number of lines a logger sends per burst.
BURST_LINES = 1000

NEWEST_UPLOADS = "path STRING, uploaded_at TIMESTAMP_NTZ, file_id BIGINT, status STRING, uploads BIGINT"
PARTIAL_SECONDS = """
    session_id BIGINT, second_no BIGINT, samples BIGINT, min_ecg DOUBLE, max_ecg DOUBLE, gsr_sum DOUBLE,
    gsr_samples BIGINT, slider STRUCT<sample_id: BIGINT, slider_value: DOUBLE>"""
PARTIAL_BOARD = """
    subject_id BIGINT, task STRING, phase STRING, reports BIGINT, trials BIGINT, failed_reports BIGINT,
    best STRUCT<eval_loss: DOUBLE, report_id: BIGINT, trial_id: BIGINT, iteration: INT>,
    last_reported_at TIMESTAMP_NTZ"""


def stream_file_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert session files into a sample table as they arrive, and return a final summary for each path.

    Each upload is either loaded once into `sample_versions` or copied to `upload_quarantine`. `newest_uploads`
    tracks the current upload for each path. Use `read_current_samples` to read the table.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    uploads = spark.read.schema(LANDING_FILES).parquet(
        f"{data_dir}/landing_files.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")

    feed_dir = f"{output_dir}/upload_feed"
    hold_batches(
        uploads.withColumn("batch", F.pmod(F.xxhash64("file_id"), BATCHES)), feed_dir
    )
    stream = (
        spark.readStream.schema(LANDING_FILES).options(**FEED_OPTIONS).parquet(feed_dir)
    )

    manifest_path = f"{output_dir}/newest_uploads"

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark):
            checked_files, samples = load_session_files(
                filter_session_files(batch_df.drop("content"), scenarios), batch_df
            )
            quarantine(checked_files, batch_df, output_dir, batch_id)

            # Versions superseded by a newer upload are dropped whenever levels are compacted.
            entries = get_latest_uploads(checked_files, "status")
            current_uploads = _merge_uploads(
                entries.unionByName(
                    read_upserted(spark, manifest_path, NEWEST_UPLOADS, batch_id)
                )
            )

            def filter_current_versions(versions: DataFrame) -> DataFrame:
                return skew_join(
                    versions,
                    current_uploads.select("file_id"),
                    ["file_id"],
                    "left_semi",
                )

            upsert(
                f"{output_dir}/sample_versions",
                batch_id,
                samples,
                filter_current_versions,
            )
            # Update the manifest last, so that an upload becomes visible only after its samples are written.
            upsert(manifest_path, batch_id, entries, _merge_uploads)

    writer = stream.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", f"{output_dir}/upload_progress"
    )
    for _ in release_batches(spark, feed_dir):
        writer.trigger(availableNow=True).start().awaitTermination()

    latest_uploads = _merge_uploads(read_upserted(spark, manifest_path, NEWEST_UPLOADS))
    current_samples = read_current_samples(spark, output_dir)
    file_stats = current_samples.groupBy("file_id").agg(
        F.count("*").alias("samples"),
        F.min("time_s").alias("first_time_s"),
        F.max("time_s").alias("last_time_s"),
    )
    summary = latest_uploads.join(file_stats, "file_id", "left").fillna(0, "samples")
    return summary.select(
        "path", "file_id", "status", "uploads", "samples", "first_time_s", "last_time_s"
    )


def read_current_samples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the samples that `stream_file_upsert` stored for each path's latest upload, or none if it was rejected."""
    batches = upserted_batches(spark, f"{output_dir}/newest_uploads")
    latest_uploads = _merge_uploads(
        read_upserted(spark, f"{output_dir}/newest_uploads", NEWEST_UPLOADS, batches)
    )
    versions = read_upserted(spark, f"{output_dir}/sample_versions", SAMPLES, batches)
    return skew_join(
        versions, latest_uploads.select("file_id"), ["file_id"], "left_semi"
    )


def _merge_uploads(entries: DataFrame) -> DataFrame:
    latest = F.max(F.struct("uploaded_at", "file_id", "status")).alias("newest")
    return (
        entries.groupBy("path")
        .agg(latest, F.sum("uploads").alias("uploads"))
        .select("path", "newest.*", "uploads")
    )


def stream_replay_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the recorded sessions as a stream and maintain per-second signal aggregates in `signal_overview`.

    There is no watermark, so late rows are always included.
    """
    table_path = f"{output_dir or create_scratch_folder(spark)}/signal_overview"
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )

    messages = samples.select(
        "sample_id", "session_id", "time_s", "ecg", "gsr", "slider_value"
    )
    burst_id = F.floor(F.col("sample_id") / BURST_LINES)
    hold_batches(
        messages.withColumn("batch", F.pmod(F.xxhash64(burst_id), BATCHES)),
        f"{table_path}_feed",
    )
    stream = (
        spark.readStream.schema(messages.schema)
        .options(**FEED_OPTIONS)
        .parquet(f"{table_path}_feed")
    )

    partial_aggregates = stream.filter(is_finite("time_s")).select(
        "session_id",
        F.floor("time_s").alias("second_no"),
        F.lit(1).cast("long").alias("samples"),
        finite("ecg").alias("min_ecg"),
        finite("ecg").alias("max_ecg"),
        valid_conductance_or_null("gsr").alias("gsr_sum"),
        valid_conductance_or_null("gsr").isNotNull().cast("long").alias("gsr_samples"),
        F.when(is_finite("slider_value"), F.struct("sample_id", "slider_value")).alias(
            "slider"
        ),
    )
    writer = (
        partial_aggregates.writeStream.foreachBatch(
            lambda df, batch_id: upsert(
                table_path, batch_id, df, _merge_second_aggregates
            )
        )
        .option("checkpointLocation", f"{table_path}_progress")
        .trigger(availableNow=True)
    )
    for _ in release_batches(spark, f"{table_path}_feed"):
        writer.start().awaitTermination()

    return _merge_second_aggregates(
        read_upserted(spark, table_path, PARTIAL_SECONDS)
    ).select(
        *("session_id", "second_no", "samples", "min_ecg", "max_ecg"),
        F.try_divide("gsr_sum", "gsr_samples").alias("mean_gsr"),
        F.col("slider.slider_value").alias("last_slider"),
    )


def _merge_second_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("session_id", "second_no").agg(
        *(F.sum(name).alias(name) for name in ("samples", "gsr_sum", "gsr_samples")),
        F.min("min_ecg").alias("min_ecg"),
        F.max("max_ecg").alias("max_ecg"),
        F.max("slider").alias("slider"),
    )


def stream_trial_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each tuning experiment's progress and best report so far in `trial_board` as reports arrive."""
    table_path = f"{output_dir or create_scratch_folder(spark)}/trial_board"
    reports = spark.read.schema(TRIAL_REPORTS).parquet(
        f"{data_dir}/trial_reports.parquet"
    )

    hold_batches(
        reports.withColumn("batch", F.pmod(F.xxhash64("report_id"), BATCHES)),
        f"{table_path}_feed",
    )
    stream = (
        spark.readStream.schema(TRIAL_REPORTS)
        .options(**FEED_OPTIONS)
        .parquet(f"{table_path}_feed")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Count each trial once, in the batch that contains its first report.
        trials = batch_df.select(*EXPERIMENT, "trial_id").distinct()
        known_trials = read_upserted(
            spark, f"{table_path}_trials", trials.schema, batch_id
        )
        new_trials = trials.join(known_trials, trials.columns, "left_anti")

        is_failed = finite("eval_loss").isNull()
        report_stats = batch_df.groupBy(*EXPERIMENT).agg(
            F.count("*").alias("reports"),
            F.count_if(is_failed).alias("failed_reports"),
            F.min(
                F.when(
                    ~is_failed,
                    F.struct("eval_loss", "report_id", "trial_id", "iteration"),
                )
            ).alias("best"),
            F.max("reported_at").alias("last_reported_at"),
        )
        trial_counts = new_trials.groupBy(*EXPERIMENT).agg(F.count("*").alias("trials"))
        upsert(
            table_path,
            batch_id,
            report_stats.unionByName(trial_counts, allowMissingColumns=True),
            _merge_experiments,
        )
        upsert(
            f"{table_path}_trials",
            batch_id,
            new_trials,
            lambda df: df.sortWithinPartitions(*trials.columns),
        )

    for _ in release_batches(spark, f"{table_path}_feed"):
        store_first_deliveries(stream, "report_id", table_path, upsert_batch)

    return _merge_experiments(read_upserted(spark, table_path, PARTIAL_BOARD)).select(
        *(*EXPERIMENT, "reports", "trials", "failed_reports"),
        *(
            F.col(f"best.{name}").alias(f"best_{name}")
            for name in ("eval_loss", "trial_id", "iteration")
        ),
        "last_reported_at",
    )


def _merge_experiments(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*EXPERIMENT).agg(
        *(F.sum(name).alias(name) for name in ("reports", "trials", "failed_reports")),
        F.min("best").alias("best"),
        F.max("last_reported_at").alias("last_reported_at"),
    )
