"""Tests for the side outputs that queries write in addition to their returned rows."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sensorframe.plans import (
    analysis,
    recordings,
    saved_models,
    sequences,
    signals,
    traces,
    wearables,
)
from sensorframe.sources import csv_exchange, session_files
from sensorframe.streaming import live_tables
from tests.compare import run_sql
from tests.plain_reservoir import encode, build_recurrent_matrix, compute_metrics


@pytest.mark.queries(of=[recordings.label_stress_events, recordings.session_catalog])
def test_sessions_with_unknown_codes_are_reported(outcome):
    report_name = (
        "unknown_sessions" if outcome.name == "session_catalog" else "unknown_scenarios"
    )
    assert set(outcome.written(report_name).session_id) == {9, 10}


@pytest.mark.queries(of=[recordings.clean_sessions])
def test_cleaning_row_counts_reconcile(outcome):
    row_counts = outcome.written("cleaning_balance").set_index("session_id")
    cleaned = outcome.frame()
    raw_samples = run_sql(
        "SELECT session_id FROM sensor_samples", outcome.data_dir
    ).to_pandas()
    assert (
        row_counts.recorded_rows.to_dict()
        == raw_samples.session_id.value_counts().to_dict()
    )
    expected_counts = (
        row_counts.recorded_rows - row_counts.dropped_rows + row_counts.added_rows
    )
    assert (
        expected_counts[expected_counts > 0].to_dict()
        == cleaned.session_id.value_counts().to_dict()
    )
    assert (
        row_counts.added_rows.sum() == cleaned.sample_id.isna().sum()
        and row_counts.dropped_rows[13] == 699
    )


@pytest.mark.queries(of=[signals.session_features])
def test_sessions_without_features_are_reported(outcome):
    reported = outcome.written("without_features").set_index("session_id")
    assert set(reported.index) == {4, 7, 9, 10, 13, 15}
    assert reported.index[~reported.without_ecg].tolist() == [7]


@pytest.mark.queries(
    of=[session_files.quarantine_session_files, live_tables.stream_file_upsert]
)
def test_rejected_files_are_quarantined_with_full_content(outcome):
    quarantined = outcome.written(
        "quarantine"
        if outcome.name == "quarantine_session_files"
        else "upload_quarantine"
    )
    uploads = run_sql(
        "SELECT file_id, content FROM landing_files", outcome.data_dir
    ).to_pandas()
    rejected = outcome.frame().query("status != 'ok'").merge(uploads)
    assert (
        len(rejected.merge(quarantined, on=["file_id", "path", "status", "content"]))
        == len(rejected)
        > 10
    )


@pytest.mark.queries(of=[csv_exchange.merge_source_files])
def test_merged_sources_are_exported_and_audited(outcome):
    exported = [
        pd.read_csv(file, sep=";") for file in outcome.output.glob("merged_csv/*/*.csv")
    ]
    assert {
        rows.folder[0]: len(rows) for rows in exported
    } == outcome.frame().folder.value_counts().to_dict()
    assert outcome.written("missing_values").set_index("folder").has_null.to_dict() == {
        "a/é": True,
        "b": False,
    }


@pytest.mark.queries(of=[wearables.first_study_merge])
def test_invalid_readings_and_runs_are_quarantined(outcome):
    readings = outcome.stated_frame("padded_readings").merge(
        outcome.stated_frame("parse_signal_timestamps")
    )
    invalid_readings = readings[(readings.status != "ok") | readings.prob_id.isna()]
    assert set(outcome.written("unusable_readings").reading_id) == set(
        invalid_readings.reading_id
    )
    assert set(outcome.written("unusable_runs").run_id) == {7, 8, 9, 10, 14}


@pytest.mark.queries(of=[traces.align_scenarios_wide])
def test_pivoted_long_output_matches_wide_result(outcome):
    wide = outcome.written("aligned_long").pivot(
        index=["prob_id", "offset_s"], columns="scenario_no"
    )
    np.testing.assert_array_equal(
        wide.reset_index(), outcome.frame("prob_id", "offset_s")
    )


@pytest.mark.queries(of=[analysis.subject_stats_report])
def test_subject_statistics_are_exported_as_csv_and_latex(outcome):
    stats = outcome.frame("subject_id").set_index("subject_id")
    exported = pd.concat(
        pd.read_csv(file, index_col=0)
        for file in outcome.output.glob("subject_stats_csv/*.csv")
    )
    pd.testing.assert_frame_equal(exported.sort_index(), stats, check_dtype=False)
    (latex_row,) = (
        line
        for line in outcome.lines("subject_stats_latex/*.txt")
        if line.startswith("1 & ")
    )
    assert (
        latex_row.startswith(f"1 & {stats.scenario_3_mean[1]:.3f} & ")
        and latex_row.endswith(r" \\")
        and latex_row.count("&") == 41
    )


@pytest.mark.queries(of=[sequences.sequence_dataset])
def test_subjects_with_missing_or_constant_baseline_are_reported(outcome):
    assert set(outcome.written("without_baseline").subject_id) == {2, 3}
    assert (outcome.output / "sequences/subject_id=1/split=eval").is_dir()


@pytest.mark.queries(of=[saved_models.evaluate_stored_models])
def test_evaluation_writes_json_and_reports_untested_models(outcome):
    results = outcome.frame().set_index("model_id")
    (json_line,) = outcome.lines("test_results/subject_id=1/task=regression/*.json")
    assert json.loads(json_line) == {
        "model_id": [3],
        "acc": [results.accuracy[3]],
        "f1": [results.f1[3]],
    }
    untested_by_reason = (
        outcome.written("untested_models").groupby("reason").model_id.agg(set)
    )
    assert untested_by_reason.to_dict() == {
        "broken": {4, 5},
        "no_test_data": {6, 7, 8, 9},
    }


@pytest.mark.queries(of=[saved_models.ridge_readout_fit])
def test_refitted_models_can_be_loaded_and_run(outcome):
    best_fits = outcome.frame().query("chosen").set_index("model_id")
    dataset = outcome.stated_frame("sequence_dataset")
    refitted_models = pq.read_table(outcome.output / "refitted_models").to_pylist()
    assert {
        model["model_id"]: model["l2"] for model in refitted_models
    } == best_fits.l2.to_dict()
    for model in refitted_models:
        run = encode(model, dataset)
        states, targets = run.splits["train"]
        assert compute_metrics(states @ run.readout, targets)["mse"] == pytest.approx(
            best_fits.train_mse[model["model_id"]]
        )


@pytest.mark.queries(of=[saved_models.reservoir_rescale])
def test_rescaled_models_have_target_spectral_radius(outcome):
    for model in pq.read_table(outcome.output / "rescaled_models").to_pylist():
        transition_matrix = (1 - model["leakage"]) * np.eye(
            len(model["units"])
        ) + model["leakage"] * build_recurrent_matrix(model)
        assert max(abs(np.linalg.eigvals(transition_matrix))) == pytest.approx(
            0.9 if model["radius"] else 0
        )
