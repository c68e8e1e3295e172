"""Streaming jobs for stress during a drive: self-reported via the slider, and predicted by the subject's saved model.

The jobs keep fixed-size state per drive and match their batch equivalents regardless of micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators.series import split_series
from sensorframe.operators.skew import skew_join
from sensorframe.plans.analysis import DIRECTION_ROWS, DIRECTION_THRESHOLD
from sensorframe.plans.saved_models import get_latest_models, predict_incremental
from sensorframe.plans.sequences import (
    SKIN_INPUTS,
    TREND_ROWS,
    WARM_UP_ROWS,
    compute_baseline_scales,
    filter_usable_rows,
    with_stress_label,
    z_score_columns,
)
from sensorframe.storage import enable_checkpoints, create_scratch_folder
from sensorframe.streaming.buffers import HOP_ROWS
from sensorframe.streaming.incremental import advance_series, store_first_deliveries
from sensorframe.streaming.live_signals import take_in_records
from sensorframe.streaming.replay import hold_batches, in_session_order, release_batches
from sensorframe.study import (
    COLLECTION_SCENARIOS,
    DRIVE,
    FEATURE_SAMPLES,
    LIVE_RECORDS,
    MODEL_CHECKPOINTS,
    SESSION,
)

SLIDER_MEMORY = """
    session_id BIGINT, last_id BIGINT, recent ARRAY<STRUCT<record_id: BIGINT, slider_value: DOUBLE, label: INT>>"""
DRIVE_MEMORY = """
    subject_id BIGINT, session_id BIGINT, scenario_no BIGINT, last_id BIGINT, rows_seen BIGINT, open_sum DOUBLE,
    state ARRAY<DOUBLE>"""


def stream_slider_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the slider direction and the forward-filled stressed/calm label of live drives to `slider_trend`."""
    output_dir = output_dir or create_scratch_folder(spark)
    records = spark.read.schema(LIVE_RECORDS).parquet(
        f"{data_dir}/live_records.parquet"
    )

    feed_dir = f"{output_dir}/live_feed"
    table_path = f"{output_dir}/slider_trend"
    hold_batches(in_session_order(records, "record_id"), feed_dir)
    stream = (
        spark.readStream.schema(LIVE_RECORDS)
        .option("recursiveFileLookup", True)
        .parquet(feed_dir)
    )
    empty_state = spark.createDataFrame([], SLIDER_MEMORY).limit(0)
    for _ in release_batches(spark, feed_dir):
        sliders = take_in_records(stream, output_dir).dropna(subset="slider_value")
        advance_series(
            sliders, SESSION, "record_id", table_path, empty_state, label_sliders
        )
    return spark.read.parquet(table_path).drop("batch")


def label_sliders(new: DataFrame, memories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label new records using each session's `recent` rows as history, and return them with the updated state.

    A full history is one row longer than the trend window, so the start-of-session rule applies only to the actual
    first rows of a session.
    """
    history = memories.select("session_id", F.inline("recent"))
    series = history.unionByName(
        new.select("session_id", "record_id", "slider_value"), allowMissingColumns=True
    )
    labelled = with_stress_label(
        series, SESSION, "record_id", DIRECTION_ROWS, known=F.col("label")
    ).checkpoint()

    change = F.col("change")
    direction = (
        F.when(F.abs(change) > DIRECTION_THRESHOLD, F.signum(change))
        .otherwise(0)
        .cast("int")
    )
    results = labelled.filter(F.col("label").isNull()).select(
        "record_id", "session_id", "slider", direction.alias("direction"), "stressed"
    )
    history_row = F.struct(
        "record_id", "slider_value", F.col("stressed").alias("label")
    )
    updated_state = (
        labelled.filter(F.col("length") - F.col("pos") <= TREND_ROWS + 1)
        .groupBy("session_id")
        .agg(
            F.max("record_id").alias("last_id"),
            F.collect_list(history_row).alias("recent"),
        )
    )
    return results, updated_state


def stream_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of feature samples with each subject's latest model, emitting one row per 100-step hop.

    The models and the subjects' baseline statistics are computed up front. Results are written to `live_predictions`.
    """
    enable_checkpoints(spark)
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved_models = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )
    models = get_latest_models(saved_models).checkpoint()
    scales = compute_baseline_scales(features).checkpoint()

    def predict_hops(
        new: DataFrame, memories: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        rows_seen = F.coalesce("rows_seen", F.lit(0))
        steps = (
            split_series(skew_join(new, scales, ["subject_id"]), DRIVE, ["sample_id"])
            .withColumn(
                "hop_no",
                F.floor((rows_seen + F.col("pos") - WARM_UP_ROWS) / HOP_ROWS) + 1,
            )
            .filter(F.col("hop_no") > 0)
            .select(*DRIVE, "sample_id", "hop_no", *z_score_columns(SKIN_INPUTS))
        )
        predictions, reservoir_states = predict_incremental(models, steps, memories)

        # Carry over the partial sum and step count of the hop left open by the previous batch.
        prior_steps = F.greatest(rows_seen - WARM_UP_ROWS, F.lit(0))
        open_hops = memories.select(
            *DRIVE,
            "rows_seen",
            "open_sum",
            (F.floor(prior_steps / HOP_ROWS) + 1).alias("hop_no"),
        )
        hops = (
            predictions.groupBy(*DRIVE, "hop_no", "model_id")
            .agg(
                F.count("*").alias("steps"),
                F.sum("prediction").alias("total"),
                F.max("sample_id").alias("last_sample_id"),
                F.max_by("prediction", "sample_id").alias("last_prediction"),
            )
            .join(open_hops, [*DRIVE, "hop_no"], "left")
            .withColumn("is_open", F.col("steps") + prior_steps % HOP_ROWS < HOP_ROWS)
            .withColumn("total", F.col("total") + F.coalesce("open_sum", F.lit(0)))
            .checkpoint()
        )
        mean_prediction = (F.col("total") / HOP_ROWS).alias("mean_prediction")
        closed_hops = hops.filter(~F.col("is_open"))
        updated_state = (
            new.groupBy(*DRIVE)
            .agg(
                F.max("sample_id").alias("last_id"),
                (F.max(rows_seen) + F.count("*")).alias("rows_seen"),
            )
            .join(
                hops.filter(F.col("is_open")).select(
                    *DRIVE, F.col("total").alias("open_sum")
                ),
                DRIVE,
                "left",
            )
            .join(reservoir_states, DRIVE, "left")
        )
        return (
            closed_hops.select(
                *DRIVE,
                "hop_no",
                "model_id",
                "last_sample_id",
                "last_prediction",
                mean_prediction,
            ),
            updated_state,
        )

    messages = features.select("sample_id", *DRIVE, "slider_value", *SKIN_INPUTS)
    feed_dir = f"{output_dir}/feature_feed"
    staging_dir = f"{output_dir}/live_feature_samples"
    hold_batches(in_session_order(messages, "sample_id"), feed_dir)
    reader = spark.readStream.schema(messages.schema).option(
        "recursiveFileLookup", True
    )
    stream = filter_usable_rows(reader.parquet(feed_dir), COLLECTION_SCENARIOS)

    def stage_batch(samples: DataFrame, batch_id: int) -> None:
        samples.write.mode("overwrite").parquet(f"{staging_dir}/batch={batch_id}")

    table_path = f"{output_dir}/live_predictions"
    empty_state = spark.createDataFrame([], DRIVE_MEMORY).limit(0)
    for _ in release_batches(spark, feed_dir):
        store_first_deliveries(stream, "sample_id", staging_dir, stage_batch)
        advance_series(
            reader.parquet(staging_dir),
            DRIVE,
            "sample_id",
            table_path,
            empty_state,
            predict_hops,
        )
    return spark.read.parquet(table_path).drop("batch")
