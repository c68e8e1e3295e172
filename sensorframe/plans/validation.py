"""Single-pass leave-one-subject-out cross-validation, to check whether a new driver needs a personalised model.

A ridge readout and its squared error depend on the rows only through the Gram matrix of [state, target], which is
summed once per subject and split. Subtracting a subject's sums from the cohort totals gives the sums of all other
subjects, so holding out a subject costs one small linear solve instead of another pass over the samples.
"""

from collections.abc import Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators.reservoir import (
    MODEL_KEYS,
    TiledEncoding,
    ModelRun,
    flatten_models,
    pack_sequences,
)
from sensorframe.operators.skew import skew_join
from sensorframe.plans.saved_models import tree_reduce_sums, solve_ridge_readouts
from sensorframe.plans.sequences import scale_by_baseline
from sensorframe.storage import enable_checkpoints
from sensorframe.study import FEATURE_SAMPLES, MODEL_CHECKPOINTS, PENALTIES, SPLITS

HELD_OUT = """
    subject_id BIGINT, l2 DOUBLE, model_id BIGINT, train_rows BIGINT, test_rows BIGINT, eval_mse DOUBLE,
    test_mse DOUBLE, own_test_mse DOUBLE, chosen BOOLEAN"""


def unseen_driver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each subject in turn, fit the slider target on the others, and compare with a per-subject fit.

    All subjects share the latest saved reservoir; see `cross_validate_by_subject`.
    """
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )
    saved_models = spark.read.schema(MODEL_CHECKPOINTS).parquet(
        f"{data_dir}/model_checkpoints.parquet"
    )

    latest_model = (
        saved_models.where(F.array_size("units") > 0)
        .orderBy(F.desc("model_id"))
        .limit(1)
    )
    return cross_validate_by_subject(
        flatten_models(latest_model), pack_sequences(scale_by_baseline(features))
    )


def cross_validate_by_subject(
    reservoir: DataFrame, pieces: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Evaluate, per subject and penalty, a readout of one flattened `reservoir` fitted on all other subjects.

    `train_rows` and `eval_mse` come from the other subjects, and `chosen` flags the penalty with the lowest `eval_mse`.
    `test_mse` is measured on the held-out subject's `test_rows`. So is `own_test_mse`, which uses a readout fitted on
    the subject's own training rows, if there are any. A subject is skipped if they have no test rows, or if the other
    subjects have no train rows or no eval rows.
    """

    def compute_gram_sums(run: ModelRun) -> dict[str, Any]:
        targets = run.targets
        split_ids = np.repeat(
            [SPLITS.index(split) for split in run.per_piece("split")], run.lengths
        )
        grams = np.zeros((len(SPLITS), run.units + 1, run.units + 1))
        for rows, states in run.states():
            design = np.column_stack([states, targets[rows]])
            for split in np.unique(split_ids[rows]):
                split_design = design[split_ids[rows] == split]
                grams[split] += split_design.T @ split_design
        sums = np.r_[
            np.bincount(split_ids, minlength=len(SPLITS)),
            grams[:, *np.triu_indices(run.units + 1)].ravel(),
        ]
        return {"part": run.model["pack"], "units": run.units, "sums": sums[None]}

    enable_checkpoints(pieces.sparkSession)
    shared_model = reservoir.drop("subject_id").withColumns(
        {"task": F.lit("regression"), "cohort": F.lit(0)}
    )
    subjects = (
        pieces.select("subject_id", F.lit(0).alias("cohort")).distinct().checkpoint()
    )
    encoding = TiledEncoding.prepare(
        skew_join(subjects, shared_model, ["cohort"]).drop("cohort"), pieces
    )
    partial_sums = encoding.run(
        compute_gram_sums, "part BIGINT, units INT, sums ARRAY<DOUBLE>"
    )
    partial_sums = tree_reduce_sums(partial_sums, encoding.most_packs).checkpoint()

    # Safe to collect and broadcast: the totals are the size of three reservoir matrices, regardless of subject count.
    totals = (
        partial_sums.select(F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    broadcast_totals = pieces.sparkSession.sparkContext.broadcast(
        totals.sort_by("pos")["total"].to_numpy()
    )

    def evaluate_fold(subject_pdf: pd.DataFrame) -> pd.DataFrame:
        sums = subject_pdf.sort_values("part")["sums"].sum()
        units = subject_pdf["units"].iloc[0]
        (own_counts, own_grams), (other_counts, other_grams) = _unpack_sums_by_split(
            sums, units
        ), _unpack_sums_by_split(broadcast_totals.value - sums, units)
        if not (own_counts["test"] and other_counts["train"] and other_counts["eval"]):
            return pd.DataFrame()
        pooled_readouts, own_readouts = (
            solve_ridge_readouts(grams["train"], penalties)
            for grams in (other_grams, own_grams)
        )
        eval_mse = (
            _sum_squared_errors(pooled_readouts, other_grams["eval"])
            / other_counts["eval"]
        )
        own_test_mse = (
            _sum_squared_errors(own_readouts, own_grams["test"]) / own_counts["test"]
        )
        return pd.DataFrame(
            {
                **{name: subject_pdf[name].iloc[0] for name in MODEL_KEYS},
                "l2": penalties,
                "train_rows": other_counts["train"],
                "test_rows": own_counts["test"],
                "eval_mse": eval_mse,
                "test_mse": _sum_squared_errors(pooled_readouts, own_grams["test"])
                / own_counts["test"],
                "own_test_mse": own_test_mse if own_counts["train"] else np.nan,
                "chosen": np.arange(len(penalties)) == eval_mse.argmin(),
            }
        )

    return (
        partial_sums.repartition(encoding.tasks, *MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .applyInPandas(evaluate_fold, HELD_OUT)
    )


def _unpack_sums_by_split(
    sums: np.ndarray, units: int
) -> tuple[dict[str, int], dict[str, np.ndarray]]:
    """Unpack a flat array of sums into each split's row count and symmetric Gram matrix."""
    rows, columns = np.triu_indices(units + 1)
    grams = np.empty((len(SPLITS), units + 1, units + 1))
    grams[:, rows, columns] = grams[:, columns, rows] = sums[len(SPLITS) :].reshape(
        len(SPLITS), -1
    )
    return {split: round(count) for split, count in zip(SPLITS, sums)}, dict(
        zip(SPLITS, grams, strict=True)
    )


def _sum_squared_errors(readouts: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Return each readout's sum of squared errors over the rows that the Gram matrix was computed from."""
    residual_weights = np.column_stack([readouts, np.full(len(readouts), -1.0)])
    return ((residual_weights @ gram) * residual_weights).sum(axis=1).clip(min=0)
