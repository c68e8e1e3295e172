"""Test saved reservoir models against reference implementations of the state recurrence and least squares."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from sensorframe.plans import saved_models
from sensorframe.portable_sql import portable_sql
from sensorframe.streaming import live_stress
from sensorframe.study import PENALTIES
from tests.compare import ALL_DATASETS, assert_same_rows, run_sql
from tests.plain_reservoir import (
    EncodedModel,
    encode,
    build_recurrent_matrix,
    solve_ridge,
    compute_metrics,
)


def load_models_with_units(data_dir: str) -> list[dict]:
    return run_sql(
        "SELECT * FROM model_checkpoints WHERE len(units) > 0 ORDER BY model_id",
        data_dir,
    ).to_pylist()


@cache
def all_models(data_dir: str) -> list[EncodedModel]:
    dataset = run_sql(portable_sql("sequence_dataset"), data_dir).to_pandas()
    return [
        run
        for model in load_models_with_units(data_dir)
        if len((run := encode(model, dataset)).rows)
    ]


def get_latest_encoded_models(data_dir: str) -> list[EncodedModel]:
    return list({run.model["subject_id"]: run for run in all_models(data_dir)}.values())


def reference_predictions(data_dir: str) -> pd.DataFrame:
    return pd.concat(
        run.rows.assign(prediction=run.states @ run.readout)
        for run in get_latest_encoded_models(data_dir)
    )


@pytest.mark.queries(of=[saved_models.reservoir_states])
def test_reservoir_states_match_reference(outcome):
    expected = pd.concat(
        run.rows.assign(state=list(run.states))
        for run in get_latest_encoded_models(outcome.data_dir)
    )
    assert_same_rows(
        outcome.table.drop_columns("state"),
        expected[["sample_id", "model_id", "session_id", "step"]],
    )
    actual_states = outcome.frame("sample_id").state
    expected_states = expected.sort_values("sample_id").state
    np.testing.assert_allclose(
        np.concatenate(list(actual_states)),
        np.concatenate(list(expected_states)),
        atol=1e-10,
    )


@pytest.mark.queries(of=[saved_models.pooled_states])
def test_pooled_states_match_reference(outcome):
    expected = []
    for run in all_models(outcome.data_dir):
        for (session_id, scenario_no), rows in run.rows.groupby(
            ["session_id", "scenario_no"]
        ):
            for unit, values in enumerate(run.states[rows.index].T):
                pooled = (values.mean(), values.sum(), values[-1])
                expected.append(
                    (
                        run.model["model_id"],
                        session_id,
                        scenario_no,
                        unit,
                        len(rows),
                        *pooled,
                    )
                )
    assert_same_rows(
        outcome.table, pd.DataFrame(expected, columns=outcome.table.column_names)
    )


@pytest.mark.queries(of=[saved_models.readout_predictions])
def test_readout_predictions_match_reference(outcome):
    expected = reference_predictions(outcome.data_dir).assign(
        predicted_class=lambda df: (df.prediction > 0.5).astype(int)
    )
    assert_same_rows(outcome.table, expected[outcome.table.column_names])


@pytest.mark.queries(of=[live_stress.stream_predictions])
def test_streaming_predictions_match_batch(outcome):
    predictions = reference_predictions(outcome.data_dir).assign(
        hop_no=lambda df: df.step // 100 + 1
    )
    hops = predictions.groupby(
        ["subject_id", "session_id", "scenario_no", "hop_no", "model_id"],
        as_index=False,
    ).agg(
        last_sample_id=("sample_id", "last"),
        last_prediction=("prediction", "last"),
        mean_prediction=("prediction", "mean"),
        steps=("step", "size"),
    )
    assert_same_rows(outcome.table, hops[hops.steps == 100].drop(columns="steps"))


@pytest.mark.queries(
    of=[saved_models.split_scores, saved_models.evaluate_stored_models]
)
def test_evaluation_metrics_match_reference(outcome):
    expected = pd.DataFrame(
        {**run.model, "split": split, **compute_metrics(states @ run.readout, targets)}
        for run in all_models(outcome.data_dir)
        for split, (states, targets) in run.splits.items()
    )
    if "split" not in outcome.table.column_names:
        expected = expected[expected.split == "test"]
    assert_same_rows(outcome.table, expected[outcome.table.column_names])


@pytest.mark.queries(of=[saved_models.ridge_normal_equations])
def test_normal_equations_match_reference(outcome):
    expected = []
    for run in get_latest_encoded_models(outcome.data_dir):
        if "train" in run.splits:
            states, targets = run.splits["train"]
            for i, j in zip(*np.triu_indices(states.shape[1]), strict=True):
                moment = states[:, i] @ targets if i == j else None
                expected.append(
                    (
                        run.model["model_id"],
                        i,
                        j,
                        len(targets),
                        states[:, i] @ states[:, j],
                        moment,
                    )
                )
    assert_same_rows(
        outcome.table, pd.DataFrame(expected, columns=outcome.table.column_names)
    )


@pytest.mark.queries(of=[saved_models.ridge_readout_fit], on=ALL_DATASETS)
def test_ridge_readout_fit_matches_reference_and_selects_lowest_eval_loss(outcome):
    expected = []
    for run in all_models(outcome.data_dir):
        if {"train", "eval"} <= run.splits.keys():
            for l2 in PENALTIES:
                readout = solve_ridge(*run.splits["train"], l2)
                train, held_out = (
                    compute_metrics(run.splits[s][0] @ readout, run.splits[s][1])
                    for s in ("train", "eval")
                )
                criterion = "bce" if run.model["task"] == "classification" else "mse"
                expected.append(
                    (run.model["model_id"], l2, train["mse"], held_out[criterion])
                )
    losses = outcome.table.drop_columns("chosen")
    assert_same_rows(
        losses, pd.DataFrame(expected, columns=losses.column_names), tolerance=1e-7
    )
    for _, rows in outcome.frame().groupby("model_id"):
        assert rows.eval_loss[rows.chosen].tolist() == [rows.eval_loss.min()]


@pytest.mark.queries(of=[saved_models.weighted_stress_readout])
def test_class_weighted_readouts_match_reference(outcome):
    expected = []
    for run in all_models(outcome.data_dir):
        if (
            run.model["task"] == "classification"
            and {"train", "eval"} <= run.splits.keys()
        ):
            (states, targets), (eval_states, eval_targets) = (
                run.splits["train"],
                run.splits["eval"],
            )
            for weight in (1, 2, 3, 4):
                scale = np.sqrt(np.where(targets == 1, weight, 1))
                metrics = compute_metrics(
                    eval_states
                    @ solve_ridge(states * scale[:, None], targets * scale, 1),
                    eval_targets,
                )
                expected.append(
                    {
                        **run.model,
                        "stress_weight": weight,
                        "eval_mse": metrics["mse"],
                        **metrics,
                    }
                )
    assert_same_rows(outcome.table, pd.DataFrame(expected)[outcome.table.column_names])


@pytest.mark.queries(of=[saved_models.reservoir_rescale])
def test_spectral_radius_rescaling_matches_reference(outcome):
    expected = []
    for model in load_models_with_units(outcome.data_dir):
        if 0 < (leakage := model["leakage"]) <= 1:
            retention = (1 - leakage) * np.eye(len(model["units"]))
            transition = retention + leakage * build_recurrent_matrix(model)
            spectral_radius = max(abs(np.linalg.eigvals(transition)))
            factor = 0.9 / spectral_radius if spectral_radius else np.nan
            norm = np.linalg.norm((factor * transition - retention) / leakage)
            expected.append(
                (model["model_id"], len(retention), spectral_radius, factor, norm)
            )
    assert_same_rows(
        outcome.table, pd.DataFrame(expected, columns=outcome.table.column_names)
    )


@pytest.mark.queries(of=[saved_models.export_dense_models])
def test_exported_dense_models_reproduce_state_update(outcome):
    dense_models = outcome.frame().set_index("model_id")
    assert sorted(dense_models.index) == [
        model["model_id"] for model in load_models_with_units(outcome.data_dir)
    ]
    for run in all_models(outcome.data_dir):
        model, inputs = (
            dense_models.loc[run.model["model_id"]],
            run.rows[["z_tonic", "z_phasic"]].to_numpy(),
        )
        net_input = (
            inputs[1] @ np.stack(model.input_kernel)
            + run.states[0] @ np.stack(model.recurrent_kernel)
            + model.bias
        )
        state = (1 - model.leakage) * run.states[0] + model.leakage * np.tanh(net_input)
        np.testing.assert_allclose(
            state * model.readout, run.states[1] * run.readout, atol=1e-12
        )
