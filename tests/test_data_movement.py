"""Tests for how often jobs shuffle and write data, and that paths with fewer shuffles give the same results."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sensorframe.operators.reservoir import TiledEncoding, build_recurrent_matrix
from sensorframe.operators.series import ROWS_PER_WINDOW_TASK, split_series
from sensorframe.operators.skew import CHUNK_ROWS_CONF_KEY
from sensorframe.plans import model_search, recordings, saved_models, signals
from sensorframe.portable_sql import portable_sql
from sensorframe.storage import exists
from tests.awkward_tables import make_ecg_signal, write_table
from tests.compare import run_sql
from tests.test_experiments import pack_dataset, make_untuned_models


@pytest.fixture(scope="module")
def drives(folders):
    dataset = run_sql(portable_sql("sequence_dataset"), folders["awkward"]).to_pandas()
    return dataset.query("subject_id == 1 and step < 200")


@pytest.fixture
def passes(spark, alone, monkeypatch) -> list:
    """Record each cogroup call that combines sequences and models into tiles."""
    grouped_cls = type(spark.range(1).groupBy(F.col("id")))
    calls = []
    cogroup = grouped_cls.cogroup
    monkeypatch.setattr(
        grouped_cls, "cogroup", lambda *args: calls.append(args) or cogroup(*args)
    )
    return calls


def test_small_subject_runs_all_epochs_in_one_pass(session_with, drives, passes):
    def tune(session):
        encoding = TiledEncoding.prepare(
            make_untuned_models(session, (0.5, 2)), pack_dataset(session, drives)
        )
        model = model_search.tune_plasticity(encoding).models.first()
        return np.r_[model.bias, model.w_tonic, model.weight, model.capped_units]

    single_tile_params = tune(session_with({}))
    assert len(passes) == 1
    np.testing.assert_allclose(
        single_tile_params, tune(session_with({CHUNK_ROWS_CONF_KEY: 200})), atol=1e-10
    )
    assert len(passes) == 3


def test_small_subject_is_fitted_and_scored_in_one_pass(
    session_with, drives, passes, monkeypatch
):
    def compute_losses(session):
        encoding = TiledEncoding.prepare(
            make_untuned_models(session, (0.5, 1)), pack_dataset(session, drives)
        )
        candidates_df, _ = saved_models.fit_and_select_readouts(
            encoding, ["train", "eval"]
        )
        return np.array(
            candidates_df.orderBy("l2")
            .select("l2", "train_loss", "eval_loss")
            .collect()
        )

    one_pass_losses = compute_losses(session_with({}))
    assert len(passes) == 1 and len(one_pass_losses) == 8
    np.testing.assert_allclose(
        one_pass_losses,
        compute_losses(session_with({CHUNK_ROWS_CONF_KEY: 200})),
        rtol=1e-6,
    )
    monkeypatch.setattr(saved_models, "MOST_KEPT_STATES", 0)
    np.testing.assert_allclose(
        one_pass_losses, compute_losses(session_with({})), rtol=1e-6
    )


@pytest.mark.parametrize("units", [101, 200, 400])
def test_spectral_radius_avoids_full_eigendecomposition(units, monkeypatch):
    rng = np.random.default_rng(units)
    links = {
        "src": rng.integers(0, units, 10 * units),
        "dst": np.arange(units).repeat(10),
    }
    model = {**links, "weight": rng.uniform(-1, 1, 10 * units), "bias": np.zeros(units)}
    expected = np.abs(np.linalg.eigvals(build_recurrent_matrix(model))).max()
    monkeypatch.delattr(np.linalg, "eigvals")
    assert model_search.spectral_radius(model) == pytest.approx(expected, rel=1e-12)


@pytest.fixture(scope="module")
def small_study(tmp_path_factory) -> str:
    """Write synthetic recordings for one subject: a baseline and two drives at 100 Hz, and a drive at 50 Hz."""
    folder = tmp_path_factory.mktemp("small_study")
    ecg = make_ecg_signal(400)
    samples = [
        {
            "sample_id": 400 * scenario + row,
            "session_id": scenario,
            "subject_id": 1,
            "scenario_no": scenario,
        }
        | {
            "time_s": row / rate_hz,
            "ecg": ecg[row],
            "gsr": 2 + np.sin(row / 30),
            "slider_value": float(row),
        }
        for scenario, rate_hz in ((0, 100), (3, 100), (4, 100), (5, 50))
        for row in range(400)
    ]
    for name, rows in (
        ("sensor_samples", samples),
        ("scenarios", []),
        ("event_schedule", []),
    ):
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture
def written(alone, monkeypatch) -> dict:
    """Record each DataFrame written as Parquet, keyed by the last segment of its path."""
    tables = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        tables[path.rpartition("/")[2]] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return tables


def assert_samples_shuffled_once(df, capsys):
    df.explain()
    node_pairs = pairwise(capsys.readouterr().out.splitlines())
    shuffle_inputs = [
        child
        for node, child in node_pairs
        if "- Exchange" in node and "family" not in node
    ]
    assert len(shuffle_inputs) == 1 and "_parcels" in shuffle_inputs[0]


def test_session_features_shuffles_samples_once(spark, small_study, written, capsys):
    assert signals.session_features(spark, small_study).count() == 1999
    assert_samples_shuffled_once(written["session_features"], capsys)


def test_extract_features_rejects_sessions_split_across_partitions(spark, small_study):
    cleaned_df = recordings.clean_recordings(
        spark.read.parquet(f"{small_study}/sensor_samples.parquet")
    )
    with pytest.raises(PythonException, match="no longer together"):
        signals.extract_features(
            cleaned_df.withColumn("stress_event", F.lit("normal")).repartition(2)
        ).collect()


def test_retraining_summary_is_written_in_parallel(spark, drives, written, tmp_path):
    params = {
        "hidden_size": 10,
        "rho": 0.5,
        "leakage": 0.5,
        "input_scaling": 0.5,
        "initializer": "ring",
    }
    best_df = spark.range(1, 2).select(
        F.col("id").alias("subject_id"), F.col("id").alias("trial_id")
    )
    best_df = best_df.withColumns(
        {name: F.lit(value) for name, value in {"task": "regression", **params}.items()}
    )
    assert (
        model_search.retrain(
            best_df, pack_dataset(spark, drives), None, str(tmp_path), "ridge", 2
        ).count()
        == 2
    )
    assert written["retraining_summary"].rdd.getNumPartitions() == 3


def test_native_rate_features_shuffles_samples_once(
    spark, small_study, written, capsys
):
    rate_counts_df = (
        signals.native_rate_features(spark, small_study).groupBy("rate_hz").count()
    )
    assert dict(rate_counts_df.collect()) == {100: 1200, 50: 400}
    assert_samples_shuffled_once(written["native_rate_features"], capsys)


def test_feature_samples_are_written_once(spark, small_study, written):
    features_df = signals.recordings_to_feature_samples(spark, small_study)
    assert sorted(features_df.toArrow()["sample_id"].to_pylist()) == list(range(1999))
    assert list(written) == ["feature_samples.parquet"]


def test_only_resampled_sessions_are_materialized(spark, small_study, written):
    assert signals.mixed_rig_feature_samples(spark, small_study).count() == 1999
    assert list(written) == ["rows", "feature_samples.parquet"]
    assert written["rows"].select("session_id").distinct().collect() == [(5,)]


def test_best_configs_are_written_in_parallel(spark, drives, written, tmp_path):
    model_search.select_models(
        pack_dataset(spark, drives), None, str(tmp_path), "ridge", "classification", 1
    )
    assert written["best_configs"].rdd.getNumPartitions() == 3


def test_impute_signals_shuffles_samples_once(spark, small_study, capsys):
    assert_samples_shuffled_once(recordings.impute_signals(spark, small_study), capsys)


def test_heart_rate_shuffles_samples_once(spark, small_study, capsys):
    assert_samples_shuffled_once(signals.heart_rate(spark, small_study), capsys)


@pytest.mark.parametrize("query", [signals.eda_decomposition, signals.ecg_cleaning])
def test_sliding_filters_shuffle_samples_once(spark, small_study, capsys, query):
    assert_samples_shuffled_once(query(spark, small_study), capsys)


def test_clean_sessions_writes_without_extra_shuffle(
    spark, small_study, written, capsys
):
    assert recordings.clean_sessions(spark, small_study).count() == 1999
    assert_samples_shuffled_once(written["clean_sessions"], capsys)


def test_window_partition_count_scales_with_row_count(spark, capsys):
    df = spark.range(5 * ROWS_PER_WINDOW_TASK).withColumn("key", F.col("id") % 1000)
    split_series(df, ["key"], ["id"]).explain()
    assert ", 5), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_trials_and_models_are_written_in_parallel(spark, drives, written, tmp_path):
    model_search.select_models(
        pack_dataset(spark, drives), None, str(tmp_path), "ridge", "regression", 1
    )
    assert [
        written[name].rdd.getNumPartitions()
        for name in ("trials", "models", "catalogue")
    ] == [3, 3, 3]
