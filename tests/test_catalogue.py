"""Test saving, validating and serving models, and resuming a search from the trial ledger. All data is synthetic."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sensorframe.plans import model_search
from sensorframe.plans.trial_ledger import TRIALS_PER_BATCH_KEY
from tests.awkward_tables import write_table
from tests.compare import assert_same_rows
from tests.plain_reservoir import encode

SAVED_MODEL_SCHEMA = """
    subject_id INT, model_id BIGINT, task STRING, eval_loss DOUBLE, signals ARRAY<STRING>, ecg_rate_mean DOUBLE,
    ecg_rate_std DOUBLE, leakage DOUBLE, links ARRAY<STRUCT<src: INT, dst: INT, weight: DOUBLE>>,
    units ARRAY<STRUCT<w_ecg_rate: DOUBLE, w_ecg_quality: DOUBLE, bias: DOUBLE, readout: DOUBLE>>"""
VALID_MODEL = {
    "subject_id": 1,
    "model_id": 5,
    "task": "regression",
    "eval_loss": 0.2,
    "leakage": 1.0,
}
VALID_MODEL |= {
    "signals": ["ecg_rate"],
    "ecg_rate_mean": 70.0,
    "ecg_rate_std": 4.0,
    "units": [(0.1, None, 0.0, 1.0)],
}


def reference_predictions(model: dict, ticks: pd.DataFrame) -> pd.Series:
    """Return a saved model's predictions for one session's ticks, with NaN where an input is missing."""
    valid_ticks = ticks.sort_values("tick").dropna(subset=model["signals"])
    for name in model["signals"]:
        short_name = {"eda_tonic": "tonic", "eda_phasic": "phasic"}.get(name, name)
        valid_ticks[f"z_{short_name}"] = (
            valid_ticks[name] - model[f"{name}_mean"]
        ) / model[f"{name}_std"]
    encoded = encode(
        model,
        valid_ticks.assign(
            subject_id=model["subject_id"],
            scenario_no=0,
            step=range(len(valid_ticks)),
            slider=0,
        ),
    )
    return pd.Series(
        encoded.states @ encoded.readout if len(valid_ticks) else [],
        valid_ticks.index,
        float,
    ).reindex(ticks.index)


@pytest.mark.usefixtures("alone")
def test_resumed_search_skips_completed_trials_and_matches_uninterrupted_run(
    session_with, folders, tmp_path, monkeypatch
):
    session = session_with({TRIALS_PER_BATCH_KEY: 2})
    trial_batches = []
    features = session.read.parquet(f"{folders['awkward']}/feature_samples.parquet")
    original_train_models = model_search.train_models

    def train_or_interrupt(trials, *args):
        trial_batches.append(
            sorted(map(tuple, trials.select("subject_id", "trial_no").collect()))
        )
        if len(trial_batches) == 2:
            raise InterruptedError
        return original_train_models(trials, *args)

    def run_search(features_df, name: str):
        return model_search.run_experiment(
            features_df, f"{tmp_path}/{name}", phases=["model_selection"], trials=3
        ).toArrow()

    monkeypatch.setattr(model_search, "train_models", train_or_interrupt)
    with pytest.raises(InterruptedError):
        run_search(features, "stopped")
    resumed = run_search(features, "stopped")
    assert trial_batches == [
        [(1, 1), (1, 2), (5, 1), (5, 2)],
        [(1, 3), (5, 3)],
        [(1, 3), (5, 3)],
    ]

    session.conf.set(TRIALS_PER_BATCH_KEY, "3")
    assert_same_rows(resumed, run_search(features, "unbroken"))
    catalogues = (
        pq.read_table(tmp_path / name / "catalogue").to_pylist()
        for name in ("stopped", "unbroken")
    )
    for actual, expected in zip(*catalogues, strict=True):
        assert (actual["model_id"], actual["links"]) == (
            expected["model_id"],
            expected["links"],
        )
        np.testing.assert_allclose(
            pd.DataFrame(actual["units"]), pd.DataFrame(expected["units"]), atol=1e-6
        )

    modified_slider = F.col("slider_value") + (F.col("subject_id") == 5).cast("int")
    run_search(features.withColumn("slider_value", modified_slider), "stopped")
    assert (
        trial_batches[-1] == [(5, 1), (5, 2), (5, 3)]
        and len(pd.read_parquet(tmp_path / "stopped/models")) == 6
    )
