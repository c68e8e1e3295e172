"""Training sequences for the main study: one per drive, with skin conductance inputs and the slider as target.

Skin conductance varies widely between subjects, so the inputs are standardised, either against the subject's resting
baseline or within each drive. In addition to the slider value there is a binary target, `stressed`, derived from
the slider's five-second trend.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sensorframe.functions.columns import finite, is_finite, map_code_to_name
from sensorframe.operators.series import (
    split_series,
    with_neighbours,
    with_series_aggregates,
)
from sensorframe.operators.skew import skew_join
from sensorframe.storage import enable_checkpoints, create_scratch_folder
from sensorframe.study import (
    BASELINE_SCENARIO,
    COLLECTION_SCENARIOS,
    DRIVE,
    FEATURE_SAMPLES,
    MAIN_STUDY_SPLITS,
    SLIDER_RANGE,
)

# Drop the first half second of each recording, while the signal filters settle.
WARM_UP_ROWS = 50
# Default model input features, and the short names used in their input and weight columns.
SKIN_INPUTS = ("eda_tonic", "eda_phasic")
SHORT_NAMES = {"eda_tonic": "tonic", "eda_phasic": "phasic"}
RESTING_SIGNALS = ["eda_tonic", "eda_phasic", "eda_clean", "ecg_clean", "ecg_rate"]
# The stress label switches when the slider rises or falls by more than the threshold over five seconds.
TREND_ROWS = 500
TREND_THRESHOLD = 0.05


def sequence_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training dataset, standardised against each subject's baseline and split by scenario.

    Writes the rows to `sequences`, partitioned by subject and split. Subjects with a missing or constant baseline
    are excluded and listed in `without_baseline`.
    """
    enable_checkpoints(spark)
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    scales = compute_baseline_scales(features).checkpoint()
    excluded_subjects = (
        features.select("subject_id").distinct().join(scales, "subject_id", "left_anti")
    )
    excluded_subjects.write.mode("overwrite").parquet(f"{output_dir}/without_baseline")

    dataset = scale_by_baseline(features, scales).drop("steps")
    partition_cols = ["subject_id", "split"]
    dataset.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(
        *partition_cols
    ).parquet(f"{output_dir}/sequences")
    return (
        spark.read.schema(dataset.schema)
        .parquet(f"{output_dir}/sequences")
        .select(*dataset.columns)
    )


def sequence_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training features within each drive, which also works for subjects without a baseline."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    return scale_by_drive(features).drop("steps", "split", "stressed")


def baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each signal in each subject's baseline recordings."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    baselines = features.filter(F.col("scenario_no") == BASELINE_SCENARIO)
    return (
        split_series(
            baselines.select("sample_id", *DRIVE, *map(finite, RESTING_SIGNALS)),
            DRIVE,
            ["sample_id"],
        )
        .filter(F.col("pos") >= WARM_UP_ROWS)
        .unpivot("subject_id", RESTING_SIGNALS, "signal", "value")
        .groupBy("subject_id", "signal")
        .agg(
            F.count("value").alias("samples"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
        )
    )


def hysteresis_stress_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample as stressed or calm by thresholding the slider's five-second trend with hysteresis."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    valid_samples = features.filter(
        F.col("scenario_no").isNotNull() & is_finite("slider_value")
    )
    labelled = with_stress_label(
        valid_samples.select("sample_id", *DRIVE, "slider_value"), DRIVE, "sample_id"
    )
    return labelled.select("sample_id", "session_id", "trend", "stressed")


def input_name(feature: str) -> str:
    """Return the name of a feature's standardised column in a sequence dataset."""
    return f"z_{SHORT_NAMES.get(feature, feature)}"


def feature_name(column: str) -> str:
    """Return the feature name for a standardised input column or weight field."""
    return {short: name for name, short in SHORT_NAMES.items()}.get(
        column[2:], column[2:]
    )


def weight_field_name(feature: str) -> str:
    """Return the name of the model unit field that stores a feature's input weight."""
    return f"w_{SHORT_NAMES.get(feature, feature)}"


def scale_column_names(inputs: Sequence[str]) -> list[str]:
    """Return the names of the mean and standard deviation columns used to standardise the inputs."""
    return [f"{name}_{statistic}" for name in inputs for statistic in ("mean", "std")]


def filter_usable_rows(
    features: DataFrame, scenarios: list[int], inputs: Sequence[str] = SKIN_INPUTS
) -> DataFrame:
    """Return the rows of the given scenarios where all inputs and the slider value are finite."""
    numeric_cols = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    signal_cols = [
        name
        for name in numeric_cols
        if name not in ("sample_id", *DRIVE, "slider_value")
    ]
    if not inputs or set(inputs) - set(signal_cols):
        raise ValueError(
            f"The inputs must be some of {', '.join(signal_cols)}, not {list(inputs)}."
        )
    required_cols = ["slider_value", *inputs]
    usable = features.filter(
        F.col("scenario_no").isin(scenarios) & is_finite(*required_cols)
    )
    return usable.select("sample_id", *DRIVE, *required_cols)


def compute_baseline_scales(
    features: DataFrame, inputs: Sequence[str] = SKIN_INPUTS
) -> DataFrame:
    """Compute each input's baseline mean and standard deviation per subject, excluding subjects with a constant input."""
    return (
        split_series(
            filter_usable_rows(features, [BASELINE_SCENARIO], inputs),
            DRIVE,
            ["sample_id"],
        )
        .filter(F.col("pos") >= WARM_UP_ROWS)
        .groupBy("subject_id")
        .agg(
            *(F.avg(name).alias(f"{name}_mean") for name in inputs),
            *(
                F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias(
                    f"{name}_std"
                )
                for name in inputs
            ),
        )
        .filter(
            F.forall(F.array(*(f"{name}_std" for name in inputs)), lambda std: std > 0)
        )
    )


def z_score_columns(inputs: Sequence[str]) -> list[Column]:
    """Return z-score expressions for the inputs. The rows must already be joined with their scales."""
    return [
        ((F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_std")).alias(
            input_name(name)
        )
        for name in inputs
    ]


def scale_by_baseline(
    features: DataFrame,
    scales: DataFrame | None = None,
    inputs: Sequence[str] = SKIN_INPUTS,
) -> DataFrame:
    """Build sequences with inputs standardised by `scales`, which defaults to the result of `compute_baseline_scales`."""
    scales = compute_baseline_scales(features, inputs) if scales is None else scales
    joined = skew_join(
        _build_sequences(features, inputs), scales, ["subject_id"], census=features
    )
    return joined.select(
        "sample_id",
        *DRIVE,
        "step",
        "steps",
        "split",
        *z_score_columns(inputs),
        "slider",
        "stressed",
    )


def scale_by_drive(
    features: DataFrame, inputs: Sequence[str] = SKIN_INPUTS
) -> DataFrame:
    """Build sequences with inputs standardised within each drive. Constant inputs become null."""
    source_cols = {input_name(name): name for name in inputs}
    scaled = standardise(
        _build_sequences(features, inputs), DRIVE, source_cols, F.stddev_pop
    )
    return scaled.select(
        "sample_id",
        *DRIVE,
        "step",
        "steps",
        "split",
        *source_cols,
        "slider",
        "stressed",
    )


def standardise(
    df: DataFrame,
    keys: list[str],
    source_cols: Mapping[str, str],
    stddev_fn: Callable[[str], Column],
) -> DataFrame:
    """Add per-series z-scores of the source columns to `split_series` output; null where a column is constant."""
    aggregates = {}
    z_scores = {}
    for name, source in source_cols.items():
        for statistic, agg_fn in (
            ("min", F.min),
            ("max", F.max),
            ("mean", F.avg),
            ("std", stddev_fn),
        ):
            aggregates[f"{source}_{statistic}"] = agg_fn(source)
        # Rounding error can give a constant column a tiny non-zero standard deviation, so compare min and max instead.
        has_variance = F.col(f"{source}_min") < F.col(f"{source}_max")
        z_scores[name] = F.when(
            has_variance,
            F.try_divide(F.col(source) - F.col(f"{source}_mean"), f"{source}_std"),
        )
    return (
        with_series_aggregates(df, keys, aggregates)
        .withColumns(z_scores)
        .drop(*aggregates)
    )


def _build_sequences(features: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return the collection drives with both targets and without their warm-up rows.

    `step` is the zero-based index within a sequence and `steps` is the sequence length.
    """
    return (
        with_stress_label(
            filter_usable_rows(features, COLLECTION_SCENARIOS, inputs),
            DRIVE,
            "sample_id",
        )
        .withColumns(
            {
                "step": F.col("pos") - WARM_UP_ROWS,
                "steps": F.col("length") - WARM_UP_ROWS,
            }
        )
        .filter(F.col("step") >= 0)
        .withColumn("split", map_code_to_name("scenario_no", MAIN_STUDY_SPLITS))
    )


def with_stress_label(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    change_rows: int = 1,
    known: Column | None = None,
) -> DataFrame:
    """Apply `split_series` and add the scaled `slider`, its `change` over `change_rows`, its `trend` and `stressed`.

    A non-null `known` label takes precedence and is forward-filled to subsequent rows until the next switch.
    """
    window = Window.partitionBy(*keys, "chunk").orderBy(order_col)
    before_window, first, second, third = (
        F.lag("slider", TREND_ROWS - offset).over(window) for offset in range(4)
    )

    # The sum of consecutive differences telescopes to the last value minus the value before the window. A drive's
    # first two differences are set to its third, which extrapolates linearly from its second and third values.
    trend_start = (
        F.when(F.col("pos") == TREND_ROWS - 1, 3 * second - 2 * third)
        .when(F.col("pos") == TREND_ROWS, 2 * first - second)
        .otherwise(before_window)
    )
    trends = (
        split_series(df, keys, [order_col], before=TREND_ROWS)
        .withColumn("slider", F.col("slider_value") / SLIDER_RANGE)
        .withColumn("trend", F.col("slider") - trend_start)
        .withColumn(
            "change", F.col("slider") - F.lag("slider", change_rows).over(window)
        )
        .filter(F.col("own"))
    )
    label_update = F.when(F.col("trend") > TREND_THRESHOLD, 1).when(
        F.col("trend") < -TREND_THRESHOLD, 0
    )
    label_update = label_update if known is None else F.coalesce(known, label_update)
    forward_filled = with_neighbours(trends, keys, previous={"held": label_update})
    return forward_filled.withColumn(
        "stressed", F.coalesce(label_update, "held", F.lit(0))
    )
