"""Reservoir model selection: per-subject random search, retraining of the best config, and final test evaluation.

Each trial samples hyperparameters and random weights, optionally tunes the weights on the data, and fits a ridge
readout. Trials for all subjects run together as rows of one table, in batches recorded in `ledger`, so an interrupted
run resumes with the remaining trials. Results are written to `trials` and models to `models`, both partitioned by
subject, task and phase, and the best model of each search is published to the `catalogue`. Seeds are fixed and a
rerun overwrites those partitions, so reruns are idempotent.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched, groupby
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from sensorframe.operators.reservoir import (
    CACHED_VALUES,
    MODEL_KEYS,
    TiledEncoding,
    ModelRun,
    build_recurrent_matrix,
    nest_models,
    pack_sequences,
)
from sensorframe.operators.skew import skew_join
from sensorframe.plans.catalogue import publish
from sensorframe.plans.saved_models import (
    MODELS_PER_BATCH,
    evaluate_models,
    fit_and_select_readouts,
    predict,
)
from sensorframe.plans.sequences import (
    SKIN_INPUTS,
    compute_baseline_scales,
    feature_name,
    input_name,
    scale_by_baseline,
    scale_by_drive,
    weight_field_name,
)
from sensorframe.plans.traces import held_out_participant_steps
from sensorframe.plans.trial_ledger import run_trials_in_batches
from sensorframe.plans.trials import (
    ACCURACIES,
    EXPERIMENT,
    LOSSES,
    SETTINGS,
    best_config,
)
from sensorframe.storage import (
    enable_checkpoints,
    overwrite_partitions,
    create_scratch_folder,
    materialize_to_parquet,
)
from sensorframe.study import FEATURE_SAMPLES, MODEL_CHECKPOINTS, SPLITS

TASKS = ["regression", "classification"]
METHODS = ["ridge", "ip"]
PHASES = ("model_selection", "retraining", "test")
SCALINGS = ["baseline", "sequence"]
METRICS = LOSSES + ACCURACIES
# Trials and repeats per subject for a full experiment and for a pilot run.
SELECTION_TRIALS, RETRAINING_REPEATS = 700, 100
PILOT_TRIALS, PILOT_REPEATS = 4, 2

# Candidate hyperparameter values, and the range of the target standard deviation for intrinsic plasticity.
SEARCH_SPACE = {
    "hidden_size": [100, 200, 300, 400, 500, 700],
    "rho": [0.1, 0.3, 0.5, 0.7, 0.9],
    "input_scaling": [0.1, 0.3, 0.5, 0.7, 0.9],
    "leakage": [0.1, 0.3, 0.5, 0.7, 0.8, 0.9],
    "initializer": ["uniform", "ring"],
    "ip_epochs": [3, 5, 10, 12],
}
IP_SIGMA_RANGE = (0.1, 0.99)
SEED = 0
LINKS_PER_UNIT = 10
# For `spectral_radius`: the matrix power, the iterations that check for convergence, and the minimum links per unit.
ARNOLDI_POWER = 16
ARNOLDI_STEPS = (40, 60, 100)
ARNOLDI_LEAST_LINKS = 5
# Training data is quantized to 1 / DIGEST_STEPS before hashing, so rounding errors in sums do not alter fingerprints.
DIGEST_STEPS = 4096
# Default input sets for the input comparison.
INPUT_SETS = {
    "skin": ("eda_tonic", "eda_phasic"),
    "heart": ("ecg_rate",),
    "live": ("eda_clean", "ecg_rate"),
    "all": ("eda_tonic", "eda_phasic", "eda_clean", "ecg_rate"),
}

# A single epoch can at most halve or double a gain.
LARGEST_GAIN_STEP = 2.0
# Spark config key that caps `rho` times the gain, since above 1 a reservoir may lose the echo state property.
LARGEST_RADIUS = "spark.sensorframe.largestRadius"
DEFAULT_LARGEST_RADIUS = 0.99


# Jobs


def run_experiment(
    features: DataFrame,
    output_dir: str,
    subject_ids: Sequence[int] | None = None,
    method: str = "ridge",
    task: str = "regression",
    phases: Sequence[str] = PHASES,
    trials: int = SELECTION_TRIALS,
    repeats: int = RETRAINING_REPEATS,
    scaling: str = "baseline",
    inputs: Sequence[str] = SKIN_INPUTS,
) -> DataFrame:
    """Run the given phases for the given subjects (all by default) and return the results of the last phase.

    Each phase reads the previous phase's output from `output_dir`, whether written by this run or an earlier one.
    `inputs` can be any numeric columns of `features`.
    """
    options = [
        (method, METHODS),
        (task, TASKS),
        (scaling, SCALINGS),
        *((phase, PHASES) for phase in phases or [None]),
    ]
    for value, choices in options:
        if value not in choices:
            raise ValueError(
                f"The choice must be one of {', '.join(choices)}, not {value!r}."
            )
    spark = features.sparkSession
    subject_filter = (
        F.lit(True)
        if subject_ids is None
        else F.col("subject_id").isin(list(subject_ids))
    )

    pieces, scales = prepare_training_data(
        features.where(subject_filter), inputs, scaling
    )
    if "model_selection" in phases:
        results, _ = select_models(pieces, scales, output_dir, method, task, trials)
    if "retraining" in phases:
        best_configs = spark.read.parquet(f"{output_dir}/best_configs").where(
            subject_filter & (F.col("task") == task)
        )
        best_configs = best_configs.withColumn(
            "subject_id", F.col("subject_id").cast("long")
        )
        results = retrain(best_configs, pieces, scales, output_dir, method, repeats)
    if "test" in phases:
        weight_fields = ", ".join(
            f"{weight_field_name(name)}: DOUBLE" for name in inputs
        )
        schema = MODEL_CHECKPOINTS.replace(
            "w_tonic: DOUBLE, w_phasic: DOUBLE", weight_fields
        )
        saved_models = spark.read.schema(f"{schema}, phase STRING").parquet(
            f"{output_dir}/models"
        )
        retrained = saved_models.where(
            subject_filter & (F.col("task") == task) & (F.col("phase") == "retraining")
        )
        results = evaluate_models(retrained, pieces, output_dir)
    return results


def search_space_trials(
    spark: SparkSession, data_dir: str, trials: int = SELECTION_TRIALS
) -> DataFrame:
    """Sample the configurations that a full model selection run evaluates for each subject."""
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    return sample_trial_configs(features.select("subject_id").distinct(), trials)


def model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = SELECTION_TRIALS,
) -> DataFrame:
    """Search per subject for a reservoir that predicts the slider from skin conductance; `best` flags the top trial."""
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    results, _ = select_models(
        *prepare_training_data(features), output_dir, "ridge", "regression", trials
    )
    return results.select("subject_id", "trial_no", *SETTINGS, "l2", *METRICS, "best")


def intrinsic_plasticity_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = SELECTION_TRIALS,
) -> DataFrame:
    """Run the `model_selection` search, tuning each reservoir on its subject's signals before fitting the readout.

    `capped_units` counts the units whose gain was capped by `spark.sensorframe.largestRadius`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    results, _ = select_models(
        *prepare_training_data(features), output_dir, "ip", "regression", trials
    )
    plasticity_cols = ["ip_epochs", "ip_sigma", "capped_units"]
    return results.select(
        "subject_id", "trial_no", *SETTINGS, *plasticity_cols, "l2", *METRICS, "best"
    )


def stress_classifier_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = SELECTION_TRIALS,
) -> DataFrame:
    """Select the best stressed/calm reservoir classifier per subject and return its prediction for every sample."""
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    pieces, scales = prepare_training_data(features)
    _, best_models = select_models(
        pieces, scales, output_dir, "ridge", "classification", trials
    )
    predictions = predict(TiledEncoding.prepare(best_models, pieces))
    trial_numbers = best_models.select("subject_id", "trial_no")
    return skew_join(
        predictions, trial_numbers, ["subject_id"], census=pieces, weight=F.col("steps")
    ).select(
        "sample_id",
        "subject_id",
        "split",
        F.col("target").cast("int").alias("stressed"),
        "trial_no",
        F.col("prediction").alias("score"),
        F.col("predicted_class").alias("predicted"),
    )


def trace_event_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = SELECTION_TRIALS,
) -> DataFrame:
    """Search for one reservoir to detect scripted events in all first-study traces, scored on held-out participants."""
    output_dir = output_dir or create_scratch_folder(spark)
    steps = held_out_participant_steps(spark, data_dir).fillna(
        0, ["z_ecg", "z_gsr_diff"]
    )

    # Treat the whole cohort as a single subject, with each participant's trace as one drive.
    sequences = steps.withColumn("subject_id", F.lit(0).cast("long"))
    sequences = sequences.withColumnsRenamed(
        {"prob_id": "session_id", "target": "stressed"}
    )
    results, _ = select_models(
        pack_sequences(sequences), None, output_dir, "ridge", "classification", trials
    )
    return results.select("trial_no", *SETTINGS, "l2", *METRICS, "best")


def retrain_best_config(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repeats: int = RETRAINING_REPEATS,
) -> DataFrame:
    """Retrain the best configs from the logged model selection to measure sensitivity to weight initialization."""
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    best_configs = best_config(spark, data_dir).drop("eval_loss", "trials")

    results = retrain(
        best_configs, *prepare_training_data(features), output_dir, "ridge", repeats
    )
    repeat_no = F.col("trial_no").alias("repeat_no")
    return results.select(
        "subject_id", "task", repeat_no, "source_trial_id", *SETTINGS, "l2", *METRICS
    )


def model_input_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = SELECTION_TRIALS,
    input_sets: Mapping[str, Sequence[str]] = INPUT_SETS,
    links_per_unit: int = LINKS_PER_UNIT,
) -> DataFrame:
    """Run a search for each input set and rank the sets per subject, to show which sensors a stress model needs.

    All input sets use the same rows and trial hyperparameters. Trials are written to `input_trials` and the best
    model of each set to `input_models`, both partitioned by subject and `input_set`.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.parquet(f"{data_dir}/feature_samples.parquet")
    if not all(input_sets.values()) or links_per_unit < 1:
        raise ValueError("Every list needs an input, and every unit a link.")

    signals = list(
        dict.fromkeys(name for inputs in input_sets.values() for name in inputs)
    )
    pieces, scales = prepare_training_data(features, signals)
    input_set_structs = [
        F.struct(F.lit(name), F.lit(list(inputs)))
        for name, inputs in input_sets.items()
    ]
    planned_trials = (
        sample_trial_configs(_get_trainable_subjects(pieces), trials)
        .select(
            "*", F.inline(F.array(*input_set_structs)).alias("input_set", "signals")
        )
        .withColumn("task", F.lit("regression"))
    )
    search_keys = ["subject_id", "input_set"]
    trained_models = _train_in_batches(
        planned_trials, search_keys, pieces, output_dir, "ridge", links_per_unit
    )

    is_best = (
        F.row_number().over(
            Window.partitionBy(*search_keys).orderBy("eval_loss", "trial_no")
        )
        == 1
    )
    results = trained_models.select(
        *search_keys, "signals", "model_id", "trial_no", *SETTINGS, "l2", *METRICS
    )
    results = results.withColumn("best", is_best).checkpoint()
    best_trials = results.where(F.col("best"))
    checkpoints = _to_checkpoint_format(
        trained_models.join(best_trials, MODEL_KEYS, "left_semi"), scales, "input_set"
    )
    for name, df in (("input_models", checkpoints), ("input_trials", results)):
        overwrite_partitions(df, f"{output_dir}/{name}", *search_keys)

    return best_trials.join(count_rows_per_split(pieces), "subject_id").select(
        *search_keys,
        F.size("signals").alias("inputs"),
        *(f"{split}_rows" for split in SPLITS),
        *("trial_no", *SETTINGS, "l2", *METRICS),
        F.row_number()
        .over(Window.partitionBy("subject_id").orderBy("eval_loss", "input_set"))
        .alias("set_rank"),
    )


# Pilot runs, with few enough trials to finish in minutes


def pilot_model_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `model_selection` with four trials per subject."""
    return model_selection(spark, data_dir, output_dir, PILOT_TRIALS)


def pilot_plasticity_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `intrinsic_plasticity_selection` with four trials per subject."""
    return intrinsic_plasticity_selection(spark, data_dir, output_dir, PILOT_TRIALS)


def pilot_classifier_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `stress_classifier_selection` with four trials per subject."""
    return stress_classifier_selection(spark, data_dir, output_dir, PILOT_TRIALS)


def pilot_event_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `trace_event_selection` with four trials."""
    return trace_event_selection(spark, data_dir, output_dir, PILOT_TRIALS)


def pilot_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `retrain_best_config` with two repeats per best config."""
    return retrain_best_config(spark, data_dir, output_dir, PILOT_REPEATS)


def pilot_input_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `model_input_comparison` with four trials per subject and input set."""
    return model_input_comparison(spark, data_dir, output_dir, PILOT_TRIALS)


# Phases


def prepare_training_data(
    features: DataFrame, inputs: Sequence[str] = SKIN_INPUTS, scaling: str = "baseline"
) -> tuple[DataFrame, DataFrame | None]:
    """Return the packed sequences and the per-subject input scales (None if each drive is scaled independently)."""
    if scaling == "sequence":
        return (
            pack_sequences(
                scale_by_drive(features, inputs).fillna(
                    0, list(map(input_name, inputs))
                )
            ),
            None,
        )
    enable_checkpoints(features.sparkSession)
    scales = compute_baseline_scales(features, inputs).checkpoint()
    return pack_sequences(scale_by_baseline(features, scales, inputs)), scales


def select_models(
    pieces: DataFrame,
    scales: DataFrame | None,
    output_dir: str,
    method: str,
    task: str,
    trials: int = SELECTION_TRIALS,
) -> tuple[DataFrame, DataFrame]:
    """Run a random search per subject, and write the configuration with the lowest eval loss to `best_configs`.

    That trial's model is published to the `catalogue`. Returns all trials, with `best` flagging each subject's best
    trial, and the best models in flat format.
    """
    trial_configs = sample_trial_configs(_get_trainable_subjects(pieces), trials)
    planned_trials = trial_configs.withColumns(
        {"task": F.lit(task), "phase": F.lit("model_selection")}
    )
    results, trained_models = _run_trials(
        planned_trials, pieces, scales, output_dir, method
    )

    best_trials = results.where(F.col("best")).withColumn(
        "trial_id", F.col("trial_no").cast("long")
    )
    best_configs = best_trials.select(
        "subject_id", "task", "trial_id", *SEARCH_SPACE, "ip_sigma"
    )
    overwrite_partitions(
        best_configs, f"{output_dir}/best_configs", "subject_id", "task"
    )
    best_models = trained_models.join(best_trials, MODEL_KEYS, "left_semi")
    publish(_to_checkpoint_format(best_models, scales), f"{output_dir}/catalogue")
    return results, best_models


def retrain(
    configs: DataFrame,
    pieces: DataFrame,
    scales: DataFrame | None,
    output_dir: str,
    method: str,
    repeats: int = RETRAINING_REPEATS,
) -> DataFrame:
    """Train each complete configuration `repeats` times, with new random weights each time.

    Each metric's mean and standard deviation over the repeats are written to `retraining_summary`.
    """
    planned_trials = (
        configs.dropna(subset=SETTINGS)
        .where(F.col("task").isin(TASKS) & (F.col("hidden_size") > 0))
        .join(_get_trainable_subjects(pieces), "subject_id")
        .withColumnRenamed("trial_id", "source_trial_id")
        .withColumn("phase", F.lit("retraining"))
        .withColumn("trial_no", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    )
    results, _ = _run_trials(planned_trials, pieces, scales, output_dir, method)

    summary = results.groupBy("subject_id", "task").agg(
        F.count("*").alias("repeats"),
        *(F.avg(metric).alias(f"{metric}_mean") for metric in METRICS),
        *(F.stddev_samp(metric).alias(f"{metric}_std") for metric in METRICS),
    )
    overwrite_partitions(
        summary, f"{output_dir}/retraining_summary", "subject_id", "task"
    )
    return results


def count_rows_per_split(pieces: DataFrame) -> DataFrame:
    """Return the `train_rows`, `eval_rows` and `test_rows` counts for each subject."""
    steps = {
        split: F.when(F.col("split") == split, F.col("steps")).otherwise(0)
        for split in SPLITS
    }
    return pieces.groupBy("subject_id").agg(
        *(F.sum(steps[split]).alias(f"{split}_rows") for split in SPLITS)
    )


def _get_trainable_subjects(pieces: DataFrame) -> DataFrame:
    """Return the subjects that have both train and eval rows, each with a `data_digest` hash of all its sequences."""
    quantized = [
        F.transform(name, lambda value: F.rint(value * DIGEST_STEPS).try_cast("long"))
        for name in pieces.columns
        if name.startswith("z_") or name in ("slider", "stressed")
    ]
    digest = F.bit_xor(
        F.xxhash64("session_id", "scenario_no", "split", "first_step", *quantized)
    ).alias("data_digest")
    has_rows = [
        F.bool_or(F.col("split") == split).alias(split) for split in ("train", "eval")
    ]
    subjects = pieces.groupBy("subject_id").agg(digest, *has_rows)
    return subjects.where(F.col("train") & F.col("eval")).select(
        "subject_id", "data_digest"
    )


def train_models(
    trials: DataFrame,
    pieces: DataFrame,
    method: str,
    links_per_unit: int = LINKS_PER_UNIT,
) -> TiledEncoding:
    """Initialize and train one model per trial. Each trial needs hyperparameters, `model_id`, `seed` and `inputs`."""
    enable_checkpoints(trials.sparkSession)
    input_cols = [name for name in pieces.columns if name.startswith("z_")]
    encoding = TiledEncoding.prepare(
        initialize_weights(trials, input_cols, links_per_unit).checkpoint(), pieces
    )
    if method == "ip":
        encoding = tune_plasticity(encoding)
    return replace(encoding, models=fit_and_select_readouts(encoding, SPLITS)[1])


def _train_in_batches(
    trials: DataFrame,
    search_keys: list[str],
    pieces: DataFrame,
    output_dir: str,
    method: str,
    links_per_unit: int = LINKS_PER_UNIT,
) -> DataFrame:
    """Train each trial on its `signals` and return the flat models. The `search_keys` columns identify a search.

    Model IDs within a search are consecutive, starting from a hash of the search and its data. They therefore differ
    across subjects, tasks and phases, and change when the data changes, without a counter shared between runs.
    """
    spark = trials.sparkSession
    enable_checkpoints(spark)
    input_cols = [name for name in pieces.columns if name.startswith("z_")]
    signal_to_col = F.map_from_arrays(
        F.lit(list(map(feature_name, input_cols))), F.lit(input_cols)
    )
    params = [
        F.lit(method),
        F.lit(links_per_unit),
        F.lit(_get_max_spectral_radius(spark) if method == "ip" else None),
    ]
    base_id = F.shiftrightunsigned(
        F.xxhash64(*search_keys, "signals", "data_digest", *params), 2
    )
    hyperparam_cols = [
        name for name in trials.columns if name in (*SEARCH_SPACE, "ip_sigma")
    ]
    planned_trials = (
        trials.withColumn("model_id", base_id + F.col("trial_no"))
        .withColumn(
            "seed", F.xxhash64(F.lit(SEED).cast("long"), *search_keys, "trial_no")
        )
        .withColumn("fingerprint", F.xxhash64("model_id", "seed", *hyperparam_cols))
        .withColumn("inputs", F.transform("signals", lambda name: signal_to_col[name]))
        .checkpoint()
    )

    def train_batch(batch: DataFrame) -> DataFrame:
        return train_models(
            batch.withColumn("capped_units", F.lit(0)), pieces, method, links_per_unit
        ).models

    weight_cols = [
        *(f"w_{name[2:]}" for name in input_cols),
        "bias",
        "readout",
        "weight",
    ]
    fields = [f"{name} ARRAY<DOUBLE>" for name in weight_cols] + [
        "src ARRAY<INT>",
        "dst ARRAY<INT>",
        "capped_units INT",
    ]
    fields += [f"{name} DOUBLE" for name in ("l2", *METRICS, "test_f1")]
    return run_trials_in_batches(
        planned_trials, f"{output_dir}/ledger", train_batch, ", ".join(fields)
    ).checkpoint()


def _to_checkpoint_format(
    models: DataFrame, scales: DataFrame | None, *extra_cols: str
) -> DataFrame:
    """Convert trained flat models to the saved format, including their subject, input signals and input scales."""
    metadata_cols = [
        "subject_id",
        "task",
        *extra_cols,
        "model_id",
        "trial_no",
        "l2",
        "eval_loss",
        "signals",
    ]
    checkpoints = nest_models(models).select(
        *metadata_cols, "leakage", "units", "links"
    )
    return checkpoints if scales is None else checkpoints.join(scales, "subject_id")


def _run_trials(
    trials: DataFrame,
    pieces: DataFrame,
    scales: DataFrame | None,
    output_dir: str,
    method: str,
) -> tuple[DataFrame, DataFrame]:
    """Train and save one model per trial, using all inputs in `pieces`. Returns the results and the flat models."""
    signals = F.lit(
        [feature_name(name) for name in pieces.columns if name.startswith("z_")]
    )
    trained_models = _train_in_batches(
        trials.withColumn("signals", signals), EXPERIMENT, pieces, output_dir, method
    )

    is_best = (
        F.row_number().over(
            Window.partitionBy(*EXPERIMENT).orderBy("eval_loss", "trial_no")
        )
        == 1
    )
    result_cols = [
        "model_id",
        "capped_units",
        "l2",
        *METRICS,
        "test_f1",
        is_best.alias("best"),
    ]
    results = trained_models.select(*trials.columns, *result_cols).checkpoint()
    checkpoints = _to_checkpoint_format(trained_models, scales, "phase")
    for name, df in (("models", checkpoints), ("trials", results)):
        overwrite_partitions(df, f"{output_dir}/{name}", *EXPERIMENT)
    return results, trained_models


# Hyperparameter sampling and weight initialization


def sample_trial_configs(subjects: DataFrame, trials: int) -> DataFrame:
    """Sample `trials` configurations for each `subject_id`.

    Each value is derived from a hash of the seed, subject, trial and hyperparameter name, so it is independent of
    other subjects and of partitioning.
    """

    def sample_index(hyperparam: str, n_choices: int) -> Column:
        return F.pmod(
            F.xxhash64(
                F.lit(SEED).cast("long"), "subject_id", "trial_no", F.lit(hyperparam)
            ),
            n_choices,
        )

    min_sigma, max_sigma = IP_SIGMA_RANGE
    hyperparams = {
        name: F.lit(values)[sample_index(name, len(values))]
        for name, values in SEARCH_SPACE.items()
    }
    hyperparams["ip_sigma"] = (
        min_sigma + (max_sigma - min_sigma) * sample_index("ip_sigma", 2**30) / 2**30
    )
    return subjects.withColumn(
        "trial_no", F.explode(F.sequence(F.lit(1), F.lit(trials)))
    ).withColumns(hyperparams)


def initialize_weights(
    trials: DataFrame, input_cols: Sequence[str], links_per_unit: int = LINKS_PER_UNIT
) -> DataFrame:
    """Build a flat model from each trial's hyperparameters and `seed`, with recurrent weights of spectral radius `rho`.

    A model only has weights for the `input_cols` listed in its `inputs`. The 'ring' initializer links each unit to
    the next. Any other initializer samples `links_per_unit` distinct sources and their weights for each unit.
    """

    def init_model(trial: dict[str, Any]) -> dict[str, Any]:
        rng = np.random.default_rng(trial["seed"] % 2**64)
        n_units = trial["hidden_size"]
        *sampled_weights, bias = trial["input_scaling"] * rng.uniform(
            -1, 1, (len(trial["inputs"]) + 1, n_units)
        )
        weights_by_input = dict(zip(trial["inputs"], sampled_weights, strict=True))
        model = trial | {
            f"w_{name[2:]}": weights_by_input.get(name) for name in input_cols
        }
        model |= {"bias": bias, "readout": np.zeros(n_units)}
        if trial["initializer"] == "ring":
            model |= {
                "src": np.roll(np.arange(n_units), 1),
                "dst": np.arange(n_units),
                "weight": np.ones(n_units),
            }
        else:
            n_sources = min(links_per_unit, n_units)
            src = np.concatenate(
                [rng.choice(n_units, n_sources, replace=False) for _ in range(n_units)]
            )
            model |= {
                "src": src,
                "dst": np.arange(n_units).repeat(n_sources),
                "weight": rng.uniform(-1, 1, len(src)),
            }
            model["weight"] /= spectral_radius(model)
        model["weight"] *= trial["rho"]
        return model

    def init_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(
            (trial for batch in batches for trial in batch.to_dict("records")),
            MODELS_PER_BATCH,
        ):
            yield pd.DataFrame(map(init_model, chunk))

    input_weight_fields = [
        StructField(f"w_{name[2:]}", ArrayType(DoubleType())) for name in input_cols
    ]
    model_ddl = "bias ARRAY<DOUBLE>, readout ARRAY<DOUBLE>, src ARRAY<INT>, dst ARRAY<INT>, weight ARRAY<DOUBLE>"
    schema = StructType(
        [*trials.schema, *input_weight_fields, *StructType.fromDDL(model_ddl)]
    )
    n_partitions = int(trials.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return trials.repartition(n_partitions, *MODEL_KEYS).mapInPandas(
        init_partition, schema
    )


def spectral_radius(model: Mapping[str, Any]) -> float:
    """Return the largest absolute eigenvalue of a flat model's randomly initialized recurrent weight matrix.

    Uses Arnoldi iteration, which needs a few hundred sparse matrix-vector products. It runs on a power of the matrix,
    whose largest eigenvalues are better separated. Falls back to computing all eigenvalues if the iteration does not
    converge to rounding error, or if the model is small or so sparse that its eigenvalues are ill-conditioned.
    """
    n_units = len(model["bias"])
    src = model["src"]
    dst = model["dst"]
    weight = model["weight"]
    if n_units > ARNOLDI_STEPS[-1] and len(weight) >= ARNOLDI_LEAST_LINKS * n_units:
        basis = np.zeros((ARNOLDI_STEPS[-1] + 1, n_units))
        hessenberg = np.zeros((ARNOLDI_STEPS[-1] + 1,) * 2)
        initial_vector = np.random.default_rng(SEED).normal(size=n_units)
        basis[0] = initial_vector / np.linalg.norm(initial_vector)
        for size in range(1, len(basis)):
            vector = basis[size - 1]
            for _ in range(ARNOLDI_POWER):
                vector = np.bincount(src, weight * vector[dst], n_units)
            # Orthogonalize twice: the second pass removes components left over from rounding errors.
            for _ in range(2):
                projections = basis[:size] @ vector
                vector -= projections @ basis[:size]
                hessenberg[:size, size - 1] += projections
            residual_norm = np.linalg.norm(vector)
            if not residual_norm > 0:
                break
            basis[size], hessenberg[size, size - 1] = (
                vector / residual_norm,
                residual_norm,
            )
            if size in ARNOLDI_STEPS:
                eigenvalues, eigenvectors = np.linalg.eig(hessenberg[:size, :size])
                dominant_idx = np.abs(eigenvalues).argmax()
                if abs(residual_norm * eigenvectors[-1, dominant_idx]) < 1e-14 * abs(
                    eigenvalues[dominant_idx]
                ):
                    return abs(eigenvalues[dominant_idx]) ** (1 / ARNOLDI_POWER)
    return np.abs(np.linalg.eigvals(build_recurrent_matrix(model))).max()


# Intrinsic plasticity


def tune_plasticity(encoding: TiledEncoding) -> TiledEncoding:
    """Tune each unit's gain and bias for `ip_epochs` epochs, targeting output mean 0 and standard deviation `ip_sigma`.

    The rule of Schrauwen et al. (2008) updates both after every sample, which cannot be distributed. Instead, each
    epoch sums the rule's terms over all training rows in parallel and then steps towards the rule's fixed point.
    States at the chunk boundaries of long sequences are recomputed after every epoch, so the result does not depend
    on where they are split. Subjects whose rows fit in a single pack run all epochs in one pass.
    """
    if not encoding.models.agg(F.max("ip_epochs")).first()[0]:
        return encoding
    max_radius = _get_max_spectral_radius(encoding.models.sparkSession)
    tuned_dfs = [
        (
            _tune_multi_pack(group, max_radius)
            if group.most_packs > 1
            else _tune_single_pack(group, max_radius)
        )
        for group in encoding.by_packs()
    ]
    return replace(
        encoding, models=reduce(DataFrame.unionByName, tuned_dfs)
    ).settle_cuts()


def _tune_single_pack(encoding: TiledEncoding, max_radius: float) -> DataFrame:
    """Tune the models of subjects with a single pack, using the same update as `_run_plasticity_epoch`."""

    def tune_model(run: ModelRun) -> dict[str, Any]:
        untuned = model = run.model
        gain = np.ones(run.units)
        for _ in range(max(untuned["ip_epochs"], 1)):
            net, net_squared, grad, grad_net = (
                _compute_plasticity_sums(replace(run, model=model)) / run.lengths.sum()
            )
            covariance = np.maximum(grad_net - grad * net, 1e-9)
            with np.errstate(divide="ignore", invalid="ignore"):
                max_step = np.fmin(
                    LARGEST_GAIN_STEP, max_radius / (untuned["rho"] * gain)
                )
            step = np.fmin(
                np.maximum(1 / np.sqrt(covariance), 1 / LARGEST_GAIN_STEP), max_step
            )
            new_mean = net + np.maximum(
                np.fmin(-grad * (net_squared - net * net) / covariance, abs(net)),
                -abs(net),
            )
            gain = gain * step
            model = {
                **untuned,
                **{
                    name: w * gain
                    for name, w in untuned.items()
                    if name.startswith("w_") and w is not None
                },
                "weight": untuned["weight"] * gain[untuned["dst"]],
                "bias": new_mean + step * (model["bias"] - net),
            }
        return model | {
            "capped_units": np.count_nonzero(gain * untuned["rho"] > max_radius - 1e-9)
        }

    tunable = replace(
        encoding, models=encoding.models.dropna(subset="ip_epochs").drop("capped_units")
    )
    return materialize_to_parquet(
        tunable.revise(tune_model, "capped_units INT", F.col("split") == "train")
    )


def _tune_multi_pack(encoding: TiledEncoding, max_radius: float) -> DataFrame:
    """Tune the models of subjects with multiple packs, aggregating the per-pack sums after every epoch."""
    untuned = encoding.models
    finished_dfs = []
    gain = F.col("gain")
    # Fold the gains into each unit's incoming weights so a tuned model can be stored like any other.
    input_weight_cols = [name for name in untuned.columns if name.startswith("w_")]
    updates = {
        name: F.zip_with(name, gain, lambda weight, factor: weight * factor)
        for name in input_weight_cols
    }
    updates["weight"] = F.zip_with(
        "weight", "dst", lambda weight, unit: weight * gain[unit]
    )
    updates["capped_units"] = F.size(
        F.filter(gain, lambda factor: factor * F.col("rho") > max_radius - 1e-9)
    )
    for epoch in range(1, (untuned.agg(F.max("ip_epochs")).first()[0] or 1) + 1):
        ip_params = _run_plasticity_epoch(
            encoding.settle_cuts() if finished_dfs else encoding, max_radius
        )
        tuned = (
            untuned.drop("bias")
            .join(ip_params.hint("shuffle_hash"), MODEL_KEYS)
            .withColumns(updates)
            .checkpoint()
        )
        finished_dfs.append(tuned.where(F.col("ip_epochs") <= epoch).drop("gain"))
        encoding = replace(encoding, models=tuned.where(F.col("ip_epochs") > epoch))
    return materialize_to_parquet(
        reduce(DataFrame.unionByName, finished_dfs).repartition(*MODEL_KEYS)
    )


def _get_max_spectral_radius(spark: SparkSession) -> float:
    return float(spark.conf.get(LARGEST_RADIUS, str(DEFAULT_LARGEST_RADIUS)))


def _compute_plasticity_sums(run: ModelRun) -> np.ndarray:
    """Return per-unit sums over a pack's rows of net input, its square, bias gradient, and gradient times net input."""
    sums = np.zeros((4, run.units))
    precision = 1 / run.model["ip_sigma"] ** 2
    # Accumulate slabs with the same number of sequences in their existing layout, then reduce over the sequences.
    for n_sequences, slabs in groupby(
        run.slabs(CACHED_VALUES // run.units), lambda slab: slab.rows.shape[1]
    ):
        partial_sums = np.zeros((4, run.units * n_sequences))
        for slab in slabs:
            net = slab.net_inputs.mT.reshape(len(slab.rows), -1)
            output = np.tanh(net)
            grad = output * output
            grad *= -precision
            grad += 2 + precision
            grad *= output
            partial_sums[0] += net.sum(0)
            partial_sums[1] += np.einsum("ru,ru->u", net, net)
            partial_sums[2] += grad.sum(0)
            partial_sums[3] += np.einsum("ru,ru->u", grad, net)
        sums += partial_sums.reshape(4, run.units, n_sequences).sum(axis=2)
    return sums


def _run_plasticity_epoch(encoding: TiledEncoding, max_radius: float) -> DataFrame:
    """Run one intrinsic plasticity epoch and return each model's updated per-unit `gain` and `bias`.

    The `push` column is the rule's bias gradient. At the fixed point it has mean 0 and covariance 1 with the net input.
    """
    terms = ["net", "net_squared", "push", "push_net"]

    def sum_terms(run: ModelRun) -> dict[str, Any]:
        model = run.model
        sums = _compute_plasticity_sums(run)
        return {
            "unit": np.arange(run.units),
            "gain": model.get("gain", 1.0),
            "bias": model["bias"],
            "rho": model["rho"],
            "samples": int(run.lengths.sum()),
            **dict(zip(terms, sums, strict=True)),
        }

    schema = """
        unit INT, gain DOUBLE, bias DOUBLE, rho DOUBLE, samples BIGINT,
        net DOUBLE, net_squared DOUBLE, push DOUBLE, push_net DOUBLE"""
    net = F.col("net")
    grad = F.col("push")
    gain = F.col("gain")
    step = F.col("step")
    covariance = F.greatest(F.col("push_net") - grad * net, F.lit(1e-9))
    target_step = F.greatest(1 / F.sqrt(covariance), F.lit(1 / LARGEST_GAIN_STEP))
    max_step = F.least(
        F.lit(LARGEST_GAIN_STEP), F.try_divide(F.lit(max_radius), F.col("rho") * gain)
    )
    shift = -grad * (F.col("net_squared") - net * net) / covariance
    new_mean = net + F.greatest(F.least(shift, F.abs(net)), -F.abs(net))
    tuned_unit = F.struct(
        "unit",
        (gain * step).alias("gain"),
        (new_mean + step * (F.col("bias") - net)).alias("bias"),
    )
    return (
        encoding.run(sum_terms, schema, F.col("split") == "train")
        .groupBy(*MODEL_KEYS, "unit", "gain", "bias", "rho")
        .agg(*((F.sum(term) / F.sum("samples")).alias(term) for term in terms))
        .withColumn("step", F.least(target_step, max_step))
        .groupBy(*MODEL_KEYS)
        .agg(F.sort_array(F.collect_list(tuned_unit)).alias("units"))
        .select(*MODEL_KEYS, "units.gain", "units.bias")
    )
