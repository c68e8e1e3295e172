"""Tests for model selection and retraining: model quality, persisted outputs and idempotent reruns."""

import inspect

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorframe.cli import QUERIES
from sensorframe.operators.reservoir import (
    TiledEncoding,
    flatten_models,
    nest_models,
    pack_sequences,
)
from sensorframe.operators.skew import CHUNK_ROWS_CONF_KEY
from sensorframe.plans import model_search, saved_models, traces
from sensorframe.portable_sql import portable_sql
from tests.awkward_tables import write_table
from tests.compare import assert_same_rows, run_sql
from tests.plain_reservoir import (
    encode,
    build_recurrent_matrix,
    solve_ridge,
    compute_metrics,
)


@pytest.fixture(scope="module")
def dataset(folders) -> pd.DataFrame:
    return run_sql(portable_sql("sequence_dataset"), folders["awkward"]).to_pandas()


def pack_dataset(session, dataset: pd.DataFrame):
    steps = dataset.groupby(["session_id", "scenario_no"]).step.transform("size")
    return pack_sequences(session.createDataFrame(dataset.assign(steps=steps)))


def filter_trainable_subjects(dataset: pd.DataFrame) -> pd.DataFrame:
    return dataset.groupby("subject_id").filter(
        lambda group: {"train", "eval"} <= set(group.split)
    )


@pytest.mark.queries(
    of=[model_search.pilot_model_selection, model_search.pilot_plasticity_selection],
    on=["sample"],
)
def test_selected_models_beat_mean_baseline(outcome):
    subjects = dict(
        list(
            filter_trainable_subjects(outcome.stated_frame("sequence_dataset")).groupby(
                "subject_id"
            )
        )
    )
    results = outcome.frame("trial_no")
    beats_baseline = []
    assert set(results.subject_id) == set(subjects)
    for subject, trials in results.groupby("subject_id"):
        train, held_out = (
            subjects[subject].query("split == @name").slider
            for name in ("train", "eval")
        )
        assert trials.trial_no.tolist() == [1, 2, 3, 4]
        assert trials.index[trials.best].tolist() == [trials.eval_loss.idxmin()]
        assert (trials.train_loss <= np.mean(train**2)).all()
        if len(train) >= 3000:
            beats_baseline.append(
                trials.eval_loss.min() < np.mean((held_out - train.mean()) ** 2)
            )
    assert np.mean(beats_baseline) >= 0.5


@pytest.mark.queries(of=[model_search.pilot_classifier_selection], on=["sample"])
def test_selected_classifiers_beat_majority_class_baseline(outcome):
    result = outcome.frame()
    columns = ["sample_id", "subject_id", "split", "stressed"]
    assert_same_rows(
        outcome.table.select(columns),
        filter_trainable_subjects(outcome.stated_frame("sequence_dataset"))[columns],
    )
    assert (
        result.groupby("subject_id").trial_no.nunique() == 1
    ).all() and result.trial_no.between(1, 4).all()
    assert (
        np.isfinite(result.score).all()
        and (result.predicted == (result.score > 0.5)).all()
    )
    train = result[result.split == "train"]
    assert (train.predicted == train.stressed).mean() > train.stressed.value_counts(
        normalize=True
    ).max()


@pytest.mark.queries(of=[model_search.pilot_retraining], on=["sample"])
def test_retrained_models_fit_training_targets(outcome):
    train = (
        outcome.stated_frame("sequence_dataset")
        .query("split == 'train'")
        .set_index("subject_id")
    )
    mean_squares = (train[["slider", "stressed"]] ** 2).groupby("subject_id").mean()
    results = outcome.frame().join(mean_squares, on="subject_id")
    is_regression = results.task == "regression"
    assert (
        results.train_loss <= results.slider.where(is_regression, results.stressed)
    ).all()
    assert (results.train_loss < results.slider / 2)[is_regression].mean() >= 0.5


def test_experiment_saves_loadable_models_and_ignores_test_split(
    spark, folders, dataset, tmp_path
):
    features_df = spark.read.parquet(f"{folders['awkward']}/feature_samples.parquet")
    options = {
        "output_dir": str(tmp_path),
        "subject_ids": [1],
        "trials": 2,
        "repeats": 2,
    }
    non_test_df = features_df.where(~F.col("scenario_no").isin(1, 2))
    first_run_df = model_search.run_experiment(
        non_test_df, phases=["model_selection"], **options
    )
    retrained = model_search.run_experiment(
        features_df, phases=["model_selection", "retraining"], **options
    ).toPandas()

    trials_df = spark.read.option("mergeSchema", True).parquet(f"{tmp_path}/trials")
    selection_df = trials_df.where(F.col("phase") == "model_selection")
    fit_columns = ["trial_no", "l2", "train_loss", "eval_loss", "best"]
    assert_same_rows(
        selection_df.select(fit_columns).toArrow(),
        first_run_df.select(fit_columns).toArrow(),
    )
    best_trial = selection_df.where(F.col("best")).first()
    assert retrained.source_trial_id.tolist() == [best_trial.trial_no] * 2
    assert retrained.hidden_size.tolist() == [best_trial.hidden_size] * 2

    models_df = spark.read.parquet(f"{tmp_path}/models").select(
        "phase", "model_id", "units", "links"
    )
    trained_models = (
        models_df.join(trials_df, ["phase", "model_id"]).toArrow().to_pylist()
    )
    assert len(trained_models) == 4
    for model in trained_models:
        assert max(
            abs(np.linalg.eigvals(build_recurrent_matrix(model)))
        ) == pytest.approx(model["rho"])
        reference = encode(model, dataset)
        for split, (states, targets) in reference.splits.items():
            expected = compute_metrics(states @ reference.readout, targets)
            assert model[f"{split}_loss"] == pytest.approx(expected["mse"])
            assert model[f"{split}_accuracy"] == pytest.approx(expected["accuracy"])
    summary = spark.read.parquet(f"{tmp_path}/retraining_summary").first()
    assert summary.eval_loss_std == pytest.approx(retrained.eval_loss.std())


@pytest.mark.parametrize(
    "options",
    [{"phases": ["testing"]}, {"phases": []}, {"method": "sgd"}, {"task": "ranking"}],
)
def test_experiment_rejects_invalid_options(spark, folders, tmp_path, options):
    features_df = spark.read.parquet(f"{folders['awkward']}/feature_samples.parquet")
    with pytest.raises(ValueError, match="must be"):
        model_search.run_experiment(features_df, str(tmp_path), **options)


def make_untuned_models(session, *trials: tuple):
    """Build one untuned 20-unit model for each (leakage, epochs) pair."""
    rows = [
        (1, epochs, "regression", 20, 0.3, leakage, 0.9, "uniform", 7, epochs, 0.2)
        for leakage, epochs in trials
    ]
    schema = """
        subject_id BIGINT, model_id BIGINT, task STRING, hidden_size INT, rho DOUBLE, leakage DOUBLE,
        input_scaling DOUBLE, initializer STRING, seed BIGINT, ip_epochs INT, ip_sigma DOUBLE"""
    inputs = ["z_tonic", "z_phasic"]
    return model_search.initialize_weights(
        session.createDataFrame(rows, schema).withColumn("inputs", F.lit(inputs)),
        inputs,
    )


def test_plasticity_is_independent_of_chunk_boundaries(session_with, dataset):
    train = dataset.query("subject_id == 1 and split == 'train' and step < 600")
    tuned_params = []
    for session in (session_with({}), session_with({CHUNK_ROWS_CONF_KEY: 200})):
        encoding = TiledEncoding.prepare(
            make_untuned_models(session, (0.02, 3)), pack_dataset(session, train)
        )
        model = model_search.tune_plasticity(encoding).models.first()
        tuned_params.append(
            np.r_[model.bias, model.w_tonic, model.weight, model.capped_units]
        )
    np.testing.assert_allclose(*tuned_params, atol=1e-9)


def test_plasticity_converges_to_target_distribution(spark, dataset):
    train = dataset.query("subject_id == 1 and split == 'train'")
    untuned_df = make_untuned_models(spark, (1.0, 1), (1.0, 4))
    tuned_df = model_search.tune_plasticity(
        TiledEncoding.prepare(untuned_df, pack_dataset(spark, train))
    ).models

    def compute_errors(df):
        outputs = [
            encode(model, train).states
            for model in nest_models(df).orderBy("model_id").toArrow().to_pylist()
        ]
        return [
            np.mean(abs(output.mean(axis=0)) + abs(output.std(axis=0) - 0.2))
            for output in outputs
        ]

    (before, _), (after_one_epoch, after_four_epochs) = compute_errors(
        untuned_df
    ), compute_errors(tuned_df)
    assert before > after_one_epoch > after_four_epochs
    assert after_four_epochs < 0.03


def test_tree_reduction_over_many_packs_matches_reference(
    session_with, folders, dataset
):
    session = session_with({CHUNK_ROWS_CONF_KEY: 20})
    rows = dataset.query("subject_id == 1 and session_id == 3")
    rows = rows.assign(session_id=rows.step // 10, step=rows.step % 10)
    model_df = session.read.parquet(
        f"{folders['awkward']}/model_checkpoints.parquet"
    ).where(F.col("model_id") == 1)
    encoding = TiledEncoding.prepare(
        flatten_models(model_df), pack_dataset(session, rows)
    )
    assert encoding.most_packs > saved_models.FAN_IN

    fitted = saved_models.fit_readouts(encoding, penalties=[1.0]).models.first()
    expected = solve_ridge(
        *encode(model_df.toArrow().to_pylist()[0], rows).splits["train"], 1.0
    )
    np.testing.assert_allclose(fitted.readout, expected, atol=1e-9)


@pytest.mark.queries(of=[traces.held_out_participant_steps], on=["sample"])
def test_participants_are_disjoint_across_splits(outcome):
    respondent_ids = outcome.stated_frame("questionnaire_scores").dropna().prob_id
    steps = outcome.stated_frame("trace_step_dataset").drop(columns="split")
    assert_same_rows(
        outcome.table.drop_columns(["steps", "split"]),
        steps[steps.prob_id.isin(respondent_ids)],
    )
    participants = outcome.frame()[["prob_id", "split"]].drop_duplicates()
    assert participants.prob_id.is_unique and set(participants.split) == {
        "train",
        "eval",
        "test",
    }


@pytest.mark.queries(of=[model_search.pilot_event_selection], on=["sample"])
def test_event_detector_generalizes_to_held_out_participants(outcome):
    (best,) = outcome.frame().query("best").itertuples()
    assert (
        best.test_accuracy
        > outcome.stated_frame("trace_step_dataset")
        .target.value_counts(normalize=True)
        .max()
    )


def test_searches_default_to_full_trial_and_repeat_counts():
    parameters = [
        parameter
        for job in QUERIES.values()
        for parameter in inspect.signature(job).parameters.values()
    ]
    defaults = {
        (param.name, param.default)
        for param in parameters
        if param.name in ("trials", "repeats")
    }
    assert defaults == {("trials", 700), ("repeats", 100)}


def test_models_with_custom_inputs_match_reference(spark, folders, dataset, tmp_path):
    input_sets = {
        "three": ["eda_tonic", "eda_phasic", "ecg_rate"],
        "heart": ["ecg_rate"],
    }
    options = {"trials": 2, "input_sets": input_sets, "links_per_unit": 3}
    ranked = model_search.model_input_comparison(
        spark, folders["awkward"], str(tmp_path), **options
    ).toPandas()

    is_valid = "isfinite(slider_value + eda_tonic + eda_phasic)"
    rates = run_sql(
        f"SELECT * FROM feature_samples WHERE {is_valid} ORDER BY sample_id",
        folders["awkward"],
    ).to_pandas()
    baseline = (
        rates.query("scenario_no == 0")
        .groupby("session_id")
        .tail(-50)
        .groupby("subject_id")
        .ecg_rate
    )
    z_ecg_rate = (
        rates.ecg_rate - rates.subject_id.map(baseline.mean())
    ) / rates.subject_id.map(baseline.std(ddof=0))
    dataset = dataset.merge(rates[["sample_id"]].assign(z_ecg_rate=z_ecg_rate))

    models = pq.read_table(tmp_path / "input_models").to_pylist()
    assert (
        len(models) == len(ranked) == 4
        and len(pd.read_parquet(tmp_path / "input_trials")) == 8
    )
    for model in models:
        result = ranked.set_index(["subject_id", "input_set"]).loc[
            model["subject_id"], model["input_set"]
        ]
        assert model["signals"] == input_sets[
            model["input_set"]
        ] and result.inputs == len(model["signals"])
        assert (model["units"][0]["w_tonic"] is None) == (model["input_set"] == "heart")
        assert set(np.count_nonzero(build_recurrent_matrix(model), axis=0)) == {
            3 if result.initializer == "uniform" else 1
        }
        reference = encode(model, dataset)
        for split, (states, targets) in reference.splits.items():
            assert result[f"{split}_rows"] == len(targets)
            assert result[f"{split}_loss"] == pytest.approx(
                compute_metrics(states @ reference.readout, targets)["mse"]
            )
    assert (ranked.groupby("subject_id").eval_loss.rank() == ranked.set_rank).all()
    with pytest.raises(ValueError, match="inputs must be some of .* not \\['pulse'\\]"):
        model_search.model_input_comparison(
            spark, folders["awkward"], input_sets={"wrist": ["pulse"]}
        )


@pytest.mark.queries(of=[model_search.pilot_input_comparison], on=["sample"])
def test_every_input_set_beats_mean_baseline(outcome):
    dataset = outcome.stated_frame("sequence_dataset")
    results = outcome.frame().query("train_rows >= 3000")
    means = dataset.query("split == 'train'").groupby("subject_id").slider.mean()
    held_out = dataset.query("split == 'eval'")
    baseline_mse = (
        ((held_out.slider - held_out.subject_id.map(means)) ** 2)
        .groupby(held_out.subject_id)
        .mean()
    )
    win_rate = (
        (results.eval_loss < results.subject_id.map(baseline_mse))
        .groupby(results.input_set)
        .mean()
    )
    assert set(win_rate.index) == set(model_search.INPUT_SETS) and win_rate.min() >= 0.5


def test_first_study_datasets_accept_custom_inputs(spark, tmp_path):
    rows = [
        {
            "trace_id": n,
            "prob_id": 1,
            "scenario_no": 1,
            "gsr_data": n,
            "ecg_data_diff": -n,
        }
        for n in range(13)
    ]
    write_table(tmp_path, "merged_traces", rows)
    write_table(tmp_path, "questionnaires", [{"response_id": 1, "prob_id": 1}])
    options = {"data_dir": str(tmp_path), "inputs": ["gsr_data", "ecg_data_diff"]}

    steps_df = traces.trace_step_dataset(spark, **options).select("z_gsr", "z_ecg_diff")
    assert sorted(steps_df.collect()) == [(-1, 1), (0, 0), (1, -1)]
    assert traces.trace_summary_dataset(spark, **options).select(
        "gsr_mean", "ecg_diff_mean"
    ).collect() == [(11, -11)]
    assert traces.collate_sequences(spark, **options).first().features == [
        [10, -10],
        [11, -11],
        [12, -12],
    ]


def test_evaluating_one_subject_preserves_untested_models_of_other_subjects(
    spark, folders, dataset, tmp_path
):
    models_df = spark.read.parquet(f"{folders['awkward']}/model_checkpoints.parquet")
    test_sequences = pack_dataset(spark, dataset.query("split == 'test'"))
    for subject in (2, 1):
        saved_models.evaluate_models(
            models_df.where(F.col("subject_id") == subject),
            test_sequences,
            str(tmp_path),
        )
    assert sorted(pd.read_parquet(tmp_path / "untested_models").model_id) == [4, 7]
