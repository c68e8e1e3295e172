"""Descriptive statistics of the processed drives, used to produce the study's figures.

Subjects report their stress by moving a slider. These jobs summarize its movement and distribution across events,
routes and driving modes. Quantiles and densities are computed from a histogram of distinct values. Sensor readings
have low cardinality, so this keeps shuffles small and evaluates each kernel once per value instead of once per row.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import finite, is_finite, map_code_to_name
from sensorframe.operators.series import (
    split_series,
    with_running_aggregate,
    with_series_aggregates,
)
from sensorframe.operators.skew import skew_join
from sensorframe.plans.recordings import label_events
from sensorframe.storage import enable_checkpoints, create_scratch_folder
from sensorframe.study import (
    DRIVE,
    EVENT_SCHEDULE,
    FEATURE_SAMPLES,
    MODES,
    ROUTES,
    SCENARIOS,
    SLIDER_RANGE,
    VALIDATION_SCENARIO,
)

MEASURED = [
    "time_s",
    "slider_value",
    "ecg_raw",
    "ecg_clean",
    "ecg_rate",
    "eda_clean",
    "eda_tonic",
    "eda_phasic",
]
# The slider counts as moving if it changed by more than the threshold over 0.1 seconds.
DIRECTION_ROWS = 10
DIRECTION_THRESHOLD = 0.005
# Rows at the start of the validation drive, before the car has adapted its mode.
VALIDATION_WARM_UP_ROWS = 500
# At or below this level the slider counts as untouched.
RESTING_SLIDER = 0.1

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Binning values at this resolution changes a density by less than 0.01% of its peak.
BINS_PER_BANDWIDTH = 64
# Polynomial for the upper tail of the normal distribution, error below 7.5e-8 (Abramowitz and Stegun, 26.2.17).
NORMAL_TAIL_SCALE = 0.2316419
NORMAL_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


# Sample preparation


def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete samples with scaled slider value, slider direction, mode, phase and a near-event flag."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")

    samples = _with_nearby_event_count(
        _filter_complete_drives(_with_slider_direction(features)), scenarios
    )
    near_event = (F.col("near_events") > 0).cast("int").alias("near_event")
    return samples.select(
        "sample_id",
        *DRIVE,
        "mode_name",
        "phase",
        "time_s",
        "slider",
        "direction",
        near_event,
    )


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples and finite signal values per subject, scenario and slider direction."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    count_columns = {
        "time": "time_s",
        "slider": "slider_value",
        "ecg_rate": "ecg_rate",
        "eda_clean": "eda_clean",
    }
    return (
        _with_slider_direction(
            features.select("sample_id", *DRIVE, *count_columns.values())
        )
        .groupBy("subject_id", "scenario_no", "direction")
        .agg(
            F.count("*").alias("samples"),
            *(
                F.count_if(is_finite(column)).alias(f"{name}_count")
                for name, column in count_columns.items()
            ),
        )
    )


def direction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of moving-slider samples that go up and down, per subject and study phase."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    phase_window = Window.partitionBy("subject_id", "phase")
    return (
        _filter_complete_drives(_with_slider_direction(features))
        .filter(F.col("direction") != 0)
        .groupBy(
            "subject_id",
            "phase",
            F.when(F.col("direction") > 0, "Up").otherwise("Down").alias("movement"),
        )
        .agg(F.count("*").alias("samples"))
        .withColumn(
            "share_pct", 100 * F.col("samples") / F.sum("samples").over(phase_window)
        )
    )


def event_masked_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split slider and ECG into two masked columns each: `_in` is populated near events and `_out` elsewhere."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")

    is_near_event = F.col("near_events") > 0
    return _with_nearby_event_count(
        _filter_complete_drives(features), scenarios
    ).select(
        "sample_id",
        "subject_id",
        "scenario_no",
        "time_s",
        "near_events",
        F.when(is_near_event, F.col("slider")).alias("slider_in"),
        F.when(~is_near_event, F.col("slider")).alias("slider_out"),
        F.when(is_near_event, F.col("ecg_raw")).alias("ecg_in"),
        F.when(~is_near_event, F.col("ecg_raw")).alias("ecg_out"),
    )


def _filter_complete_drives(features: DataFrame) -> DataFrame:
    """Keep collection and validation rows with no missing values, and add `slider`, `mode_name` and `phase`."""
    is_drive = F.col("scenario_no").between(1, VALIDATION_SCENARIO)
    return features.filter(
        is_drive & F.col("mode_no").isNotNull() & is_finite(*MEASURED)
    ).withColumns(
        {
            "slider": F.col("slider_value") / SLIDER_RANGE,
            "mode_name": F.coalesce(map_code_to_name("mode_no", MODES), F.lit("Sport")),
            "phase": F.when(
                F.col("scenario_no") == VALIDATION_SCENARIO, "Validation"
            ).otherwise("Collection"),
        }
    )


def _with_slider_direction(features: DataFrame) -> DataFrame:
    """Return all drive rows with the slider's `direction`: 1 rising, -1 falling, 0 stationary or unknown."""
    drives = features.filter(F.col("scenario_no").between(1, VALIDATION_SCENARIO))
    chunk_window = Window.partitionBy(*DRIVE, "chunk").orderBy("sample_id")
    slider = finite("slider_value") / SLIDER_RANGE
    change = F.col("change")
    direction = (
        F.when(change > DIRECTION_THRESHOLD, 1)
        .when(change < -DIRECTION_THRESHOLD, -1)
        .otherwise(0)
    )
    return (
        split_series(drives, DRIVE, ["sample_id"], before=DIRECTION_ROWS)
        .withColumn("change", slider - F.lag(slider, DIRECTION_ROWS).over(chunk_window))
        .filter(F.col("own"))
        .select(*features.columns, direction.alias("direction"))
    )


def _with_nearby_event_count(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Add `near_events`, the number of the scenario's point events less than `slack_s` seconds from each row."""
    time = F.col("time_s")
    tolerance = F.col("slack_s")
    nearby_events = F.filter(
        "event_times",
        lambda event: (time - tolerance < event) & (event < time + tolerance),
    )
    joined_df = df.join(scenarios, "scenario_no", "left")
    return joined_df.select(
        *df.columns,
        F.coalesce(F.array_size(nearby_events), F.lit(0)).alias("near_events"),
    )


# Comparisons between events, scenarios and driving modes


def event_physiology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's lift in heart rate, phasic EDA and slider value over normal driving on the same route.

    Each subject is compared with their own baseline, and subjects are weighted equally in the averages.
    """
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")
    schedule = spark.read.schema(EVENT_SCHEDULE).parquet(
        f"{data_dir}/event_schedule.parquet"
    )

    means = (
        label_events(
            _filter_complete_drives(features).join(scenarios, "scenario_no"), schedule
        )
        .groupBy("subject_id", "family", "event")
        .agg(
            F.avg("ecg_rate").alias("rate"),
            F.avg("eda_phasic").alias("phasic"),
            F.avg("slider").alias("slider"),
        )
    )
    is_normal = F.col("event") == "normal"
    route_window = Window.partitionBy("subject_id", "family")
    lifts = {
        name: F.col(name) - F.max(F.when(is_normal, F.col(name))).over(route_window)
        for name in ("rate", "phasic", "slider")
    }
    return (
        means.withColumns(lifts)
        .filter(~is_normal & F.col("rate").isNotNull())
        .groupBy("family", "event")
        .agg(
            F.count("*").alias("subjects"),
            F.avg("rate").alias("rate_lift"),
            F.stddev_samp("rate").alias("rate_lift_std"),
            F.avg("phasic").alias("phasic_lift"),
            F.avg("slider").alias("slider_lift"),
        )
    )


def subject_stats_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each subject's slider mean and standard deviation by scenario, by mode and for the validation drive.

    A group's `_higher` column flags whether its mean exceeds the validation mean. The report is also written to
    `subject_stats_csv` and, as LaTeX table rows, to `subject_stats_latex`.
    """
    enable_checkpoints(spark)
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    is_collection = F.col("phase") == "Collection"
    group_filters = {
        f"scenario_{code}": F.col("scenario_no") == code
        for codes in ROUTES.values()
        for code in codes
    }
    group_filters |= {
        mode.lower(): is_collection & (F.col("mode_name") == mode) for mode in MODES
    }
    group_filters["all"] = is_collection
    agg_exprs = []
    for group, is_member in {**group_filters, "validation": ~is_collection}.items():
        slider = F.when(is_member, F.col("slider"))
        agg_exprs += [
            F.avg(slider).alias(f"{group}_mean"),
            F.stddev_samp(slider).alias(f"{group}_std"),
        ]

    columns = []
    validation_mean = F.col("validation_mean")
    for group in group_filters:
        mean = F.col(f"{group}_mean")
        is_higher = F.when(validation_mean == 0, mean > 0).otherwise(
            F.try_divide(mean, validation_mean) > 1
        )
        columns += [
            mean,
            f"{group}_std",
            F.when(is_higher, 1).otherwise(0).alias(f"{group}_higher"),
        ]
    subject_stats = (
        _filter_complete_drives(features).groupBy("subject_id").agg(*agg_exprs)
    )
    report = subject_stats.select(
        "subject_id", *columns, "validation_mean", "validation_std"
    ).checkpoint()

    sorted_report = report.sortWithinPartitions("subject_id")
    sorted_report.write.mode("overwrite").csv(
        f"{output_dir}/subject_stats_csv", header=True
    )
    cells = [
        F.when(F.col(name).isNull(), "nan").otherwise(
            F.format_string("%.3f" if dtype == "double" else "%d", name)
        )
        for name, dtype in report.dtypes
    ]
    latex_rows = sorted_report.select(
        F.concat(F.concat_ws(" & ", *cells), F.lit(r" \\"))
    )
    latex_rows.write.mode("overwrite").text(f"{output_dir}/subject_stats_latex")
    return report


def cohort_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stress in each fixed mode with the adaptive validation drive, the study's primary analysis.

    A subject's gap is their mean slider value in a mode minus their validation mean. Subjects are weighted equally.
    """
    enable_checkpoints(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    slider = F.col("slider")
    is_collection = F.col("phase") == "Collection"
    groups = {
        **{mode: is_collection & (F.col("mode_name") == mode) for mode in MODES},
        "All": is_collection,
    }
    validation_mean = F.avg(F.when(~is_collection, slider))
    gaps = (
        _filter_complete_drives(features)
        .groupBy("subject_id")
        .agg(
            *(
                (F.avg(F.when(is_member, slider)) - validation_mean).alias(name)
                for name, is_member in groups.items()
            )
        )
        .unpivot([], list(groups), "mode_name", "value")
        .filter(F.col("value").isNotNull())
        .checkpoint()
    )
    summary = gaps.groupBy("mode_name").agg(
        F.count("*").alias("subjects"),
        F.count_if(F.col("value") > 0).alias("higher_subjects"),
        F.avg("value").alias("mean_gap"),
        F.stddev_samp("value").alias("std_gap"),
    )
    return summary.join(
        _compute_boxplot_stats(gaps, ["mode_name"]), "mode_name"
    ).select(
        "mode_name",
        "subjects",
        "higher_subjects",
        "mean_gap",
        F.col("median").alias("median_gap"),
        "std_gap",
    )


# Quantiles


def slider_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slider box plot statistics per subject and scenario: exact quartiles, whiskers and outlier count."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    slider_df = _filter_complete_drives(features).withColumnRenamed("slider", "value")
    return _compute_boxplot_stats(slider_df, ["subject_id", "scenario_no"])


def approx_signal_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate cohort quartiles and exact min and max of slider, heart rate and EDA per scenario."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    signal_stats = (
        features.filter(F.col("scenario_no").isNotNull())
        .unpivot(
            "scenario_no",
            ["slider_value", "ecg_rate", "eda_tonic", "eda_phasic"],
            "signal",
            "value",
        )
        .filter(is_finite("value"))
        .groupBy("scenario_no", "signal")
        .agg(
            F.count("*").alias("samples"),
            F.min("value").alias("lowest"),
            F.percentile_approx(
                "value", list(QUARTILES.values()), round(1 / rank_error)
            ).alias("quartiles"),
            F.max("value").alias("highest"),
        )
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return signal_stats.select(
        "scenario_no", "signal", "samples", "lowest", *quartiles, "highest"
    )


def _compute_boxplot_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact quartiles, Tukey whiskers and outlier count of `value` for each group.

    Spark's built-in exact percentile collects a group's distinct values in one task, so they are ranked in chunks here.
    """
    enable_checkpoints(df.sparkSession)
    value, weight = F.col("value"), F.col("weight")
    histogram = (
        df.groupBy(*keys, "value").agg(F.count("*").alias("weight")).checkpoint()
    )
    ranked = with_running_aggregate(
        split_series(histogram, keys, ["value"]), keys, "below", F.sum, weight
    ).fillna(0, "below")
    ranked = with_series_aggregates(ranked, keys, {"samples": F.sum(weight)})

    interpolation_bounds = {}
    quartiles = {}
    for name, quantile in QUARTILES.items():
        rank = quantile * (F.col("samples") - 1)
        interpolation_bounds[f"under_{name}"] = F.max(
            F.when(F.col("below") <= F.floor(rank), value)
        )
        interpolation_bounds[f"over_{name}"] = F.max(
            F.when(F.col("below") <= F.ceil(rank), value)
        )
        quartiles[name] = F.col(f"under_{name}") + (
            F.col(f"over_{name}") - F.col(f"under_{name}")
        ) * (rank % 1)

    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        with_series_aggregates(ranked, keys, interpolation_bounds)
        .withColumns(quartiles)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("samples"),
            F.min(value).alias("lowest"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.max(value).alias("highest"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(weight)).alias("outliers"),
        )
    )


# Gaussian kernel density estimation (KDE)


def slider_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subject's slider density per route and mode, and for the validation drive after warm-up.

    The density is evaluated at 66 points from -0.15 to 1.15.
    """
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    keys = ["subject_id", "panel", "mode_name"]
    drives = _filter_complete_drives(features).withColumnRenamed("slider", "value")
    routes = drives.withColumn("panel", map_code_to_name("scenario_no", ROUTES)).filter(
        F.col("panel").isNotNull()
    )
    validation = drives.filter(F.col("scenario_no") == VALIDATION_SCENARIO).select(
        "subject_id", "sample_id", "value"
    )
    post_warm_up = (
        split_series(validation, ["subject_id"], ["sample_id"])
        .filter(F.col("pos") >= VALIDATION_WARM_UP_ROWS)
        .withColumns({"panel": F.lit("Validation"), "mode_name": F.lit("Adaptive")})
    )
    kernels = _build_kde_kernels(
        routes.select(*keys, "value").unionByName(post_warm_up.select(*keys, "value")),
        keys,
    )
    return _evaluate_kde(
        kernels, keys, range(66), x=-0.15 + 0.02 * F.col("grid_no")
    ).drop("x")


def slider_violins(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Compute slider violin plot curves per subject and scenario, extending two bandwidths past the min and max."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    keys = ["subject_id", "scenario_no"]
    slider_df = _filter_complete_drives(features).withColumnRenamed("slider", "value")
    kernels = _build_kde_kernels(
        slider_df, keys, bandwidth=0.5 * F.stddev_samp("value")
    )
    start = F.col("lowest") - 2 * F.col("bandwidth")
    span = F.col("highest") - F.col("lowest") + 4 * F.col("bandwidth")
    densities = _evaluate_kde(
        kernels, keys, range(points), x=start + span * F.col("grid_no") / (points - 1)
    )
    width = F.try_divide("density", F.max("density").over(Window.partitionBy(*keys)))
    return densities.select(*keys, "grid_no", "x", "density", width.alias("width"))


def density_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KDE mass of non-resting slider values per subject, phase and 0.1-wide bin; bin 0 spans 0 to 1."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    keys = ["subject_id", "phase"]
    bin_no = F.col("bin_no")
    active_df = (
        _filter_complete_drives(features)
        .withColumnRenamed("slider", "value")
        .filter(F.col("value") > RESTING_SLIDER)
    )
    bin_edges = {
        "lower": bin_no / 10,
        "upper": F.when(bin_no == 0, 1).otherwise((bin_no + 1) / 10),
    }
    kernel_mass = _normal_cdf(F.col("upper")) - _normal_cdf(F.col("lower"))
    return (
        _build_kde_kernels(active_df, keys)
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(9))))
        .withColumns(
            {
                name: (edge - F.col("value")) / F.col("bandwidth")
                for name, edge in bin_edges.items()
            }
        )
        .groupBy(*keys, "bin_no", "samples")
        .agg((F.sum(F.col("weight") * kernel_mass) / F.col("samples")).alias("mass"))
    )


def density_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's validation density minus their collection density at slider values 0.1, 0.2, ..., 0.9."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    keys = ["subject_id", "phase"]
    active_df = (
        _filter_complete_drives(features)
        .withColumnRenamed("slider", "value")
        .filter(F.col("value") > RESTING_SLIDER)
    )
    return (
        _evaluate_kde(
            _build_kde_kernels(active_df, keys),
            keys,
            range(1, 10),
            x=F.col("grid_no") / 10,
        )
        .groupBy("subject_id", "grid_no")
        .agg(
            F.max(F.when(F.col("phase") == "Collection", F.col("density"))).alias(
                "collection_density"
            ),
            F.max(F.when(F.col("phase") == "Validation", F.col("density"))).alias(
                "validation_density"
            ),
        )
        .withColumn(
            "difference", F.col("validation_density") - F.col("collection_density")
        )
        .filter(F.col("difference").isNotNull())
    )


def approx_cohort_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the cohort's heart rate density per driving mode, from 40 to 180 bpm in steps of 0.25."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    mode = F.when(F.col("phase") == "Validation", "Adaptive").otherwise(
        F.col("mode_name")
    )
    heart_rates = _filter_complete_drives(features).select(
        mode.alias("mode_name"), F.col("ecg_rate").alias("value")
    )
    # Heart rate has high cardinality, so bin nearby kernels and replace each bin with one kernel at its centroid.
    fine_bin = F.rint(
        (F.col("value") - F.col("lowest")) / F.col("bandwidth") * BINS_PER_BANDWIDTH
    )
    centroid = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    binned_kernels = (
        _build_kde_kernels(heart_rates, ["mode_name"])
        .groupBy("mode_name", "samples", "bandwidth", fine_bin.alias("fine_bin"))
        .agg(centroid.alias("value"), F.sum("weight").alias("weight"))
    )
    return _evaluate_kde(
        binned_kernels, ["mode_name"], range(561), x=40 + 0.25 * F.col("grid_no")
    ).drop("x")


def _build_kde_kernels(
    df: DataFrame, keys: list[str], bandwidth: Column | None = None
) -> DataFrame:
    """Build one kernel with a `weight` per group and distinct `value`, skipping groups with a single distinct value.

    Each row also has its group's `samples`, `lowest`, `highest` and `bandwidth`, which defaults to Scott's rule.
    """
    scott_bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("samples"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        (scott_bandwidth if bandwidth is None else bandwidth).alias("bandwidth"),
    )
    non_constant_groups = group_stats.filter(
        (F.col("lowest") < F.col("highest")) & (F.col("bandwidth") > 0)
    )
    return skew_join(
        df.groupBy(*keys, "value").agg(F.count("*").alias("weight")),
        non_constant_groups,
        keys,
    )


def _evaluate_kde(
    kernels: DataFrame, keys: list[str], grid: range, x: Column
) -> DataFrame:
    """Evaluate each group's `density` at every `grid_no` in `grid`, where `x` gives the grid point's coordinate."""
    # Kernels are small but expensive to evaluate, so repartition to stop Spark from coalescing them into one task.
    num_partitions = int(kernels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted_pdf = F.col("weight") * _normal_pdf(
        (F.col("x") - F.col("value")) / F.col("bandwidth")
    )
    return (
        kernels.repartition(num_partitions, *keys, "value")
        .withColumn("grid_no", F.explode(F.sequence(F.lit(grid[0]), F.lit(grid[-1]))))
        .withColumn("x", x)
        .groupBy(*keys, "grid_no")
        .agg(
            *(F.min(name).alias(name) for name in ("samples", "bandwidth", "x")),
            (F.sum(weighted_pdf) / F.min(F.col("samples") * F.col("bandwidth"))).alias(
                "density"
            ),
        )
    )


def _normal_pdf(z: Column) -> Column:
    return F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with a polynomial, since Spark has no built-in `erf`."""
    t = 1 / (1 + NORMAL_TAIL_SCALE * F.abs(z))
    polynomial = F.lit(0.0)
    for coefficient in reversed(NORMAL_TAIL_TERMS):
        polynomial = t * (coefficient + polynomial)
    return 0.5 + F.signum(z) * (0.5 - _normal_pdf(z) * polynomial)
