"""Test statistics that have no SQL reference query: approximations, integrals, random sampling and fitted models."""

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorframe.plans import analysis, traces
from sensorframe.plans.traces import SUMMARY_FEATURES, LinearModel, fit_ridge
from sensorframe.study import PENALTIES
from tests.compare import ALL_DATASETS, assert_same_rows, run_sql


@pytest.mark.queries(of=[analysis.density_mass])
def test_density_mass_matches_exact_integral(outcome):
    cdf = np.vectorize(lambda z: (1 + math.erf(z / math.sqrt(2))) / 2)
    intervals = [(0, 1), *((n / 10, (n + 1) / 10) for n in range(1, 10))]
    expected = [
        (
            *key,
            n,
            len(rows),
            np.mean(
                cdf((b - rows.slider) / rows.bandwidth)
                - cdf((a - rows.slider) / rows.bandwidth)
            ),
        )
        for key, rows in outcome.stated_frame("raised_sliders").groupby(
            ["subject_id", "phase"]
        )
        for n, (a, b) in enumerate(intervals)
    ]
    assert_same_rows(
        outcome.table,
        pd.DataFrame(expected, columns=outcome.table.column_names),
        tolerance=2e-7,
    )


@pytest.mark.queries(of=[analysis.approx_cohort_density], on=ALL_DATASETS)
def test_approx_cohort_density_is_close_to_exact_kde(outcome):
    drives = outcome.stated_frame("complete_drives")
    result = outcome.frame("grid_no")
    rates_by_mode = drives.ecg_rate.groupby(
        drives.mode_name.where(drives.scenario_no != 12, "Adaptive")
    )
    assert set(result.mode_name) == set(rates_by_mode.groups)
    for mode, rates in rates_by_mode:
        rows = result[result.mode_name == mode]
        counts = rates.value_counts()
        bandwidth = rates.std() * len(rates) ** -0.2
        distances = (
            40 + 0.25 * np.arange(561)[:, None] - counts.index.to_numpy()
        ) / bandwidth
        exact = (
            np.exp(-(distances**2) / 2)
            @ counts.to_numpy()
            / (len(rates) * bandwidth * math.sqrt(2 * math.pi))
        )
        assert (rows.samples == len(rates)).all()
        np.testing.assert_allclose(rows.bandwidth, bandwidth)
        np.testing.assert_allclose(rows.density, exact, atol=1e-4 * exact.max())


@pytest.mark.queries(of=[analysis.approx_signal_quantiles], on=ALL_DATASETS)
def test_approx_quartiles_are_within_rank_error_bound(outcome):
    features = run_sql("SELECT * FROM feature_samples", outcome.data_dir).to_pandas()
    result = outcome.frame()
    unpivoted = features.melt(
        "scenario_no", ["slider_value", "ecg_rate", "eda_tonic", "eda_phasic"]
    )
    groups = (
        unpivoted[np.isfinite(unpivoted.value)]
        .groupby(["scenario_no", "variable"])
        .value
    )
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        values = groups.get_group((row.scenario_no, row.signal))
        assert (row.samples, row.lowest, row.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (values < quartile).sum() <= (probability + 0.002) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.002) * len(values) - 1


@pytest.mark.queries(of=[traces.stratified_split], on=ALL_DATASETS)
def test_stratified_split_has_exact_sizes_and_preserves_proportions(outcome):
    answers = (
        outcome.stated_frame("questionnaire_scores").dropna().groupby("prob_id").answer
    )
    strata = (
        (answers.sum() / (5 * answers.size()))
        .round()
        .astype(int)
        .rename("stratum")
        .reset_index()
    )
    assert_same_rows(outcome.table.drop_columns("split"), strata)
    remaining = outcome.frame("prob_id")
    for split in ("test", "eval"):
        in_split = remaining.split == split
        assert in_split.sum() == math.ceil(len(remaining) / 5)
        by_stratum = in_split.groupby(remaining.stratum)
        assert (by_stratum.sum() - by_stratum.size() * in_split.mean()).abs().max() <= 1
        assert (in_split != in_split.shift()).sum() > in_split.sum()
        remaining = remaining[~in_split]
    assert set(remaining.split) == {"train"}


@pytest.mark.queries(of=[traces.questionnaire_classifier], on=["sample"])
def test_classifier_predicts_held_out_drives(outcome):
    columns = ["prob_id", "scenario_no", "split", "target"]
    result = outcome.frame()
    complete_rows = outcome.stated_frame("trace_summary_dataset").dropna(
        subset=[*SUMMARY_FEATURES, "target"]
    )
    assert_same_rows(outcome.table.select(columns), complete_rows[columns])
    assert (result.predicted == (result.score > 0.5)).all()
    is_correct = result.predicted == result.target
    assert (
        is_correct[result.split != "train"].mean() >= 0.72
        and is_correct[result.split == "test"].mean() >= 0.72
    )

    (saved_model,) = outcome.written("questionnaire_model").itertuples()
    drives = result.merge(complete_rows)
    weights = dict(saved_model.weights)
    np.testing.assert_allclose(
        drives.score,
        saved_model.intercept + drives[list(weights)] @ list(weights.values()),
    )
    assert saved_model.l2 in PENALTIES


def test_fit_ridge_handles_missing_train_or_eval_rows(spark):
    drives = [("train", float(n), 5.0, int(n > 4)) for n in range(10)]
    df = spark.createDataFrame(
        drives, "split STRING, x DOUBLE, constant DOUBLE, target INT"
    )
    model = fit_ridge(df, ["x", "constant"])
    assert model.l2 == 1 and model.l2 in PENALTIES
    assert df.where((model.score() > 0.5) != (F.col("target") == 1)).isEmpty()
    assert fit_ridge(df.limit(0), ["x"]) == LinearModel(0.0, {"x": 0.0}, 1.0)
