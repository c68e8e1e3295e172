"""Reshape the first study's merged traces and questionnaires, and build training datasets from them.

A trace is the rows of one participant and scenario in `trace_id` order. After each of the six scenarios, the
participant rated their stress from 1 to 5.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import (
    finite,
    first_non_null,
    is_finite,
    map_code_to_name,
)
from sensorframe.operators.series import split_series, with_running_aggregate
from sensorframe.operators.skew import explode_range, skew_join
from sensorframe.plans.sequences import standardise
from sensorframe.storage import enable_checkpoints, create_scratch_folder
from sensorframe.study import (
    DECISION_THRESHOLD,
    FIRST_STUDY_SCENARIOS,
    FIRST_STUDY_SPLITS,
    MERGED_TRACES,
    PENALTIES,
    QUESTIONNAIRES,
)

TRACE = ["prob_id", "scenario_no"]
LENGTH_POLICIES = {"min": F.min, "max": F.max}

# The scenario used for event review, the row range in which the car accelerates, and the events' display names.
REVIEWED_SCENARIO = 6
ACCELERATION_ROWS = (29, 58)
EVENT_NAMES = {
    "s6_car_false_alarm_stop": "phantom break",
    "s6_car_amber_signal": "traffic light break",
    "s6_car_deer_on_road": "road crossing",
}

ANSWERS = {code: f"s{code}m1q8" for code in FIRST_STUDY_SCENARIOS}
TOP_ANSWER = 5

# Trace feature columns mapped to their short names in datasets, and the default model inputs.
TRACE_FEATURES = {
    "ecg_data": "ecg",
    "gsr_data": "gsr",
    "ecg_data_diff": "ecg_diff",
    "gsr_data_diff": "gsr_diff",
}
TRACE_INPUTS = ("ecg_data", "gsr_data_diff")
WARM_UP_ROWS = 10
# The car pulls away during these steps of every scenario, which counts as an event although none is logged.
PULL_AWAY_STEPS = (20, 49)
SUMMARY_FEATURES = ["ecg_mean", "gsr_diff_mean", "ecg_std", "gsr_diff_std"]
DEFAULT_PENALTY = 1.0


# Reshaping


def equalize_shortest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each participant's traces to the length of their shortest one."""
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{data_dir}/merged_traces.parquet"
    )

    kept_rows = F.col("common_length").alias("kept_rows")
    return equalize_lengths(traces, "min").select(
        "trace_id", *TRACE, "pos", kept_rows, "offset_s", "gsr_data"
    )


def pad_to_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each participant's traces to the length of their longest one."""
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{data_dir}/merged_traces.parquet"
    )

    return equalize_lengths(traces, "max").select(
        *TRACE, "pos", "padded", "offset_s", "gsr_data"
    )


def equalize_lengths(
    traces: DataFrame, policy: str, value: str = "gsr_data"
) -> DataFrame:
    """Resize a participant's traces to `common_length`: truncate to the shortest (min) or pad to the longest (max).

    Padding rows are flagged as `padded`, have the value 0 and repeat the trace's last offset.
    """
    if policy not in LENGTH_POLICIES:
        raise ValueError(f"The length policy must be min or max, not {policy!r}.")
    enable_checkpoints(traces.sparkSession)

    rows = traces.select("trace_id", *TRACE, finite("offset_s"), finite(value))
    last_offset = F.max_by("offset_s", "trace_id").alias("offset_s")
    trace_stats = (
        rows.groupBy(*TRACE).agg(F.count("*").alias("length"), last_offset).checkpoint()
    )
    target_lengths = trace_stats.groupBy("prob_id").agg(
        LENGTH_POLICIES[policy]("length").alias("common_length")
    )
    indexed = split_series(rows, TRACE, ["trace_id"]).select(
        *rows.columns, "pos", F.lit(False).alias("padded")
    )
    original_rows = skew_join(indexed, target_lengths, ["prob_id"], census=rows)
    if policy == "min":
        return original_rows.filter(F.col("pos") < F.col("common_length"))

    short_traces = trace_stats.join(target_lengths, "prob_id").filter(
        F.col("length") < F.col("common_length")
    )
    padding = explode_range(
        short_traces, "pos", F.col("length"), F.col("common_length") - 1
    ).drop("length")
    padding = padding.withColumns({value: F.lit(0.0), "padded": F.lit(True)})
    return original_rows.unionByName(padding, allowMissingColumns=True)


def align_scenarios_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot traces to wide format: one row per participant and offset, and one skin conductance column per scenario.

    Duplicate offsets keep their first value. The result is written to `aligned_wide`, and its non-null cells are
    unpivoted to `aligned_long`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{data_dir}/merged_traces.parquet"
    )

    valid_rows = traces.filter(
        F.col("scenario_no").isin(FIRST_STUDY_SCENARIOS)
        & is_finite("offset_s", "gsr_data")
    )
    pivot_columns = [
        first_non_null(
            F.when(F.col("scenario_no") == code, F.col("gsr_data")), "trace_id"
        ).alias(f"gsr_{code}")
        for code in FIRST_STUDY_SCENARIOS
    ]
    wide = valid_rows.groupBy("prob_id", "offset_s").agg(*pivot_columns)
    wide.write.mode("overwrite").parquet(f"{output_dir}/aligned_wide")
    saved_wide = spark.read.schema(wide.schema).parquet(f"{output_dir}/aligned_wide")

    long_form = (
        saved_wide.unpivot(["prob_id", "offset_s"], None, "scenario_no", "gsr_data")
        .filter(F.col("gsr_data").isNotNull())
        .withColumn(
            "scenario_no", F.substring_index("scenario_no", "_", -1).cast("long")
        )
    )
    long_form.write.mode("overwrite").parquet(f"{output_dir}/aligned_long")
    return saved_wide


def recode_trace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the events of each participant's last scenario to display labels, and number each run of equal labels.

    The first row of each trace is dropped, because it has no previous row to compute a difference from.
    """
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{data_dir}/merged_traces.parquet"
    )

    recoded = (
        traces.filter(F.col("scenario_no") == REVIEWED_SCENARIO)
        .select("trace_id", "prob_id", "event", finite("gsr_data"))
        .replace(EVENT_NAMES, subset="event")
    )
    window = Window.partitionBy("prob_id", "chunk").orderBy("trace_id")
    label = F.col("label")
    rows = (
        split_series(recoded, ["prob_id"], ["trace_id"], before=1)
        .withColumn("pos", F.col("pos") - 1)
        .withColumn(
            "label",
            F.when(F.col("pos").between(*ACCELERATION_ROWS), "acceleration").otherwise(
                F.col("event")
            ),
        )
        .withColumn(
            "begins",
            ((F.col("pos") == 0) | ~label.eqNullSafe(F.lag(label).over(window))).cast(
                "long"
            ),
        )
        .filter(F.col("own") & (F.col("pos") >= 0))
    )
    episode_no = F.coalesce("begun", F.lit(0)) + F.col("begins")
    return with_running_aggregate(
        rows, ["prob_id"], "begun", F.sum, F.col("begins")
    ).select(
        "trace_id",
        "prob_id",
        "pos",
        "label",
        episode_no.alias("episode_no"),
        "gsr_data",
    )


# Questionnaires


def questionnaire_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's stress answer per scenario, normalised as `score` (up to 1) and rounded as `label`.

    Responses are deduplicated to the first per participant; `forms` is the number they submitted.
    """
    responses = spark.read.schema(QUESTIONNAIRES).parquet(
        f"{data_dir}/questionnaires.parquet"
    )

    answer_structs = [
        F.struct(
            F.lit(code).cast("long").alias("scenario_no"), F.col(name).alias("answer")
        )
        for code, name in ANSWERS.items()
    ]
    score = F.col("answer") / TOP_ANSWER
    return (
        responses.filter(F.col("prob_id").isNotNull())
        .groupBy("prob_id")
        .agg(
            F.count("*").alias("forms"),
            *(F.min_by(name, "response_id").alias(name) for name in ANSWERS.values()),
        )
        .select("prob_id", "forms", F.inline(F.array(*answer_structs)))
        .select(
            *TRACE,
            "answer",
            score.alias("score"),
            F.rint(score).cast("int").alias("label"),
            "forms",
        )
    )


def stratified_split(
    spark: SparkSession, data_dir: str, one_in: int = 5, seed: int = 1
) -> DataFrame:
    """Assign 1/`one_in` of the participants to test and 1/`one_in` of the rest to eval, stratified by stress.

    Participants are sorted by `stratum`, their rounded mean score, and randomly within it. Systematic sampling over
    that order gives exact split sizes, and keeps every stratum proportional to within one participant.
    """
    enable_checkpoints(spark)
    answers = questionnaire_scores(spark, data_dir).filter(F.col("answer").isNotNull())

    participants = (
        answers.groupBy("prob_id")
        .agg(
            F.rint(F.sum("answer") / (TOP_ANSWER * F.count("answer")))
            .cast("int")
            .alias("stratum")
        )
        .withColumns({"cohort": F.lit(0), "lot": F.xxhash64(F.lit(seed), "prob_id")})
        .checkpoint()
    )
    ranked = split_series(participants, ["cohort"], ["stratum", "lot", "prob_id"])

    def count_sampled_before(position: Column, total: Column) -> Column:
        """Count the sampled participants before `position` out of `total` candidates, using exact arithmetic."""
        numerator = position.cast("decimal(18,0)") * F.ceil(total / one_in)
        return F.call_function(
            "div", numerator + total - 1, F.greatest(total, F.lit(1))
        )

    pos = F.col("pos")
    length = F.col("length")
    non_test_pos = F.col("place")
    non_test_count = F.col("others")
    non_test_columns = {
        "place": pos - count_sampled_before(pos, length),
        "others": length - F.ceil(length / one_in),
    }
    split = (
        F.when(
            count_sampled_before(pos + 1, length) > count_sampled_before(pos, length),
            "test",
        )
        .when(
            count_sampled_before(non_test_pos + 1, non_test_count)
            > count_sampled_before(non_test_pos, non_test_count),
            "eval",
        )
        .otherwise("train")
    )
    return ranked.withColumns(non_test_columns).select(
        "prob_id", "stratum", split.alias("split")
    )


# Training data


def trace_step_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inputs: Sequence[str] = TRACE_INPUTS,
) -> DataFrame:
    """Build the per-step event detection dataset, split by scenario and written to `trace_steps` partitioned by split."""
    output_dir = output_dir or create_scratch_folder(spark)
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{data_dir}/merged_traces.parquet"
    )
    responses = spark.read.schema(QUESTIONNAIRES).parquet(
        f"{data_dir}/questionnaires.parquet"
    )

    split = map_code_to_name("scenario_no", FIRST_STUDY_SPLITS).alias("split")
    steps = _build_event_detection_steps(
        traces, responses.select("prob_id").distinct(), inputs
    )
    scaled_columns = [f"z_{TRACE_FEATURES[name]}" for name in inputs]
    dataset = steps.select("trace_id", *TRACE, "step", split, *scaled_columns, "target")

    dataset.write.mode("overwrite").partitionBy("split").parquet(
        f"{output_dir}/trace_steps"
    )
    return (
        spark.read.schema(dataset.schema)
        .parquet(f"{output_dir}/trace_steps")
        .select(*dataset.columns)
    )


def held_out_participant_steps(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = TRACE_INPUTS
) -> DataFrame:
    """Split the per-step dataset by participant instead of by scenario, to evaluate a model on unseen participants."""
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{data_dir}/merged_traces.parquet"
    )
    participant_splits = stratified_split(spark, data_dir).select("prob_id", "split")

    steps = _build_event_detection_steps(traces, participant_splits, inputs)
    scaled_columns = [f"z_{TRACE_FEATURES[name]}" for name in inputs]
    return steps.select(
        "trace_id", *TRACE, "step", "steps", "split", *scaled_columns, "target"
    )


def trace_summary_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inputs: Sequence[str] = TRACE_INPUTS,
) -> DataFrame:
    """Aggregate each trace to its inputs' means and standard deviations, with the reported stress label as target.

    The dataset is split by scenario and written to `trace_summaries`, partitioned by split.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{data_dir}/merged_traces.parquet"
    )
    answers = questionnaire_scores(spark, data_dir)

    split = map_code_to_name("scenario_no", FIRST_STUDY_SPLITS).alias("split")
    steps = _get_steps_after_warmup(
        traces, answers.select("prob_id").distinct(), inputs
    )
    aggregates = {f"{TRACE_FEATURES[name]}_mean": F.avg(name) for name in inputs}
    aggregates |= {f"{TRACE_FEATURES[name]}_std": F.stddev_pop(name) for name in inputs}
    dataset = (
        steps.groupBy(*TRACE)
        .agg(
            F.count("*").alias("steps"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .join(answers, TRACE)
        .select(*TRACE, "steps", split, *aggregates, F.col("label").alias("target"))
    )

    dataset.write.mode("overwrite").partitionBy("split").parquet(
        f"{output_dir}/trace_summaries"
    )
    return (
        spark.read.schema(dataset.schema)
        .parquet(f"{output_dir}/trace_summaries")
        .select(*dataset.columns)
    )


def collate_sequences(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = TRACE_INPUTS
) -> DataFrame:
    """Collect each trace into arrays, zero-padded so that a participant's traces form one model batch.

    Each row holds a whole trace. If traces are too long for that, use `trace_step_dataset`, which has a row per step.
    """
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{data_dir}/merged_traces.parquet"
    )
    responses = spark.read.schema(QUESTIONNAIRES).parquet(
        f"{data_dir}/questionnaires.parquet"
    )

    # Compute batch lengths from row counts, so that a participant's arrays never have to be shuffled to one task.
    batch_lengths = (
        traces.filter(F.col("scenario_no").isin(FIRST_STUDY_SCENARIOS))
        .groupBy(*TRACE)
        .count()
        .groupBy("prob_id")
        .agg((F.max("count") - WARM_UP_ROWS).alias("batch_length"))
        .join(responses, "prob_id", "left_semi")
    )
    step_struct = F.struct("step", F.array(*inputs).alias("inputs"), "in_event")
    pad_length = (F.col("batch_length") - F.col("steps")).cast("int")
    return (
        _get_steps_after_warmup(traces, batch_lengths, inputs)
        .groupBy(*TRACE, "steps", "batch_length")
        .agg(F.sort_array(F.collect_list(step_struct)).alias("entries"))
        .withColumn(
            "features",
            F.concat(
                "entries.inputs", F.array_repeat(F.lit([0.0] * len(inputs)), pad_length)
            ),
        )
        .withColumn(
            "targets",
            F.concat("entries.in_event", F.array_repeat(F.lit(0), pad_length)),
        )
        .drop("entries")
    )


def _get_steps_after_warmup(
    traces: DataFrame, participants: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Return the given participants' traces as chunked series, without their warm-up rows.

    `step` is the zero-based index after the warm-up, and `steps` is the trace's remaining length.
    """
    if not inputs or set(inputs) - set(TRACE_FEATURES):
        raise ValueError(
            f"The inputs must be some of {', '.join(TRACE_FEATURES)}, not {list(inputs)}."
        )
    in_event = F.when(F.col("event") == "normal", 0).otherwise(1).alias("in_event")
    scenario_traces = traces.filter(F.col("scenario_no").isin(FIRST_STUDY_SCENARIOS))
    rows = scenario_traces.select("trace_id", *TRACE, *map(finite, inputs), in_event)
    return (
        split_series(skew_join(rows, participants, ["prob_id"]), TRACE, ["trace_id"])
        .withColumns(
            {
                "step": F.col("pos") - WARM_UP_ROWS,
                "steps": F.col("length") - WARM_UP_ROWS,
            }
        )
        .filter(F.col("step") >= 0)
    )


def _build_event_detection_steps(
    traces: DataFrame, participants: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Return steps with inputs standardised per trace and a binary `target` that is 1 during an event."""
    steps = _get_steps_after_warmup(traces, participants, inputs)
    source_columns = {f"z_{TRACE_FEATURES[name]}": name for name in inputs}
    target = F.when(F.col("step").between(*PULL_AWAY_STEPS), 1).otherwise(
        F.col("in_event")
    )
    return standardise(steps, TRACE, source_columns, F.stddev_samp).withColumn(
        "target", target
    )


# Trace-level classifier


class LinearModel(NamedTuple):
    """A linear model on unscaled features, with the L2 penalty used to fit it."""

    intercept: float
    weights: dict[str, float]
    l2: float

    def score(self) -> Column:
        """Return a column expression that computes the model's output from the feature columns."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def questionnaire_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from a trace's summary whether the drive is reported as stressful, using one global ridge model.

    The model is written to `questionnaire_model`, and its accuracy and F1 per split to `questionnaire_metrics`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    summaries = trace_summary_dataset(spark, data_dir, output_dir).dropna(
        subset=[*SUMMARY_FEATURES, "target"]
    )

    model = fit_ridge(summaries, SUMMARY_FEATURES)
    scored = summaries.select(*TRACE, "split", "target", model.score().alias("score"))
    predictions = scored.withColumn(
        "predicted", (F.col("score") > DECISION_THRESHOLD).cast("int")
    )

    model_df = spark.createDataFrame(
        [model], "intercept DOUBLE, weights MAP<STRING, DOUBLE>, l2 DOUBLE"
    )
    model_df.write.mode("overwrite").parquet(f"{output_dir}/questionnaire_model")
    predicted_positive = F.col("predicted") == 1
    actual_positive = F.col("target") > 0
    true_positives = F.count_if(predicted_positive & actual_positive)
    errors = F.count_if(predicted_positive != actual_positive)
    metrics = predictions.groupBy("split").agg(
        F.count("*").alias("drives"),
        (1 - errors / F.count("*")).alias("accuracy"),
        F.coalesce(
            F.try_divide(2 * true_positives, 2 * true_positives + errors), F.lit(0.0)
        ).alias("f1"),
    )
    metrics.write.mode("overwrite").parquet(f"{output_dir}/questionnaire_metrics")
    return predictions


def fit_ridge(dataset: DataFrame, features: list[str]) -> LinearModel:
    """Fit a ridge model of `target` on the train split for each penalty, and return the one with the lowest eval MSE.

    Means and covariances are aggregated in one pass, so each penalty only needs a small linear solve on the driver.
    """
    columns = [*features, "target"]
    moments = dataset.filter(F.col("split") == "train").agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(left, right) for left in columns for right in columns)),
    )
    count, means, covariances = moments.first()
    if count == 0:
        return LinearModel(0.0, dict.fromkeys(features, 0.0), DEFAULT_PENALTY)

    # Rounding to float32 masks differences in summation order across tasks, so reruns produce the same model.
    mean = np.float32(means).astype(float)
    covariance = (
        np.float32(covariances).astype(float).reshape(len(columns), len(columns))
    )
    variance = np.diag(covariance)[:-1]
    candidates = {}
    for l2 in PENALTIES:
        # Penalising each weight by its feature's variance is equivalent to ridge regression on standardised features.
        penalty = np.diag(np.where(variance > 0, variance, 1.0)) * l2 / count
        weights = np.linalg.lstsq(covariance[:-1, :-1] + penalty, covariance[:-1, -1])[
            0
        ]
        intercept = float(mean[-1] - weights @ mean[:-1])
        candidates[l2] = LinearModel(
            intercept, dict(zip(features, weights.tolist(), strict=True)), l2
        )

    mse_columns = [
        F.avg((model.score() - F.col("target")) ** 2).cast("float")
        for model in candidates.values()
    ]
    losses = (
        dataset.filter(F.col("split") == "eval").agg(F.array(*mse_columns)).first()[0]
    )
    return candidates[
        DEFAULT_PENALTY if None in losses else PENALTIES[int(np.argmin(losses))]
    ]
