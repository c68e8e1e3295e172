"""Tests for streaming features and their invariance to batch size, restarts and redelivery."""

import json

import numpy as np
import pandas as pd
import pytest
from sensorframe.plans.recordings import clean_recordings
from sensorframe.plans.signals import PEAK_REACH, TONIC_REACH, decompose_eda
from sensorframe.streaming import live_stress, live_tables
from sensorframe.streaming.buffers import compute_buffer_heart_rate, clean_buffer
from tests.awkward_tables import make_gsr_signal, make_ecg_signal, write_table
from tests.compare import assert_same_rows
from tests.plain_reservoir import encode

VALUE_COLUMNS = ["tick", "ecg", "gsr", "slider_value"]


def reference_clean_buffer(buffer: pd.DataFrame) -> pd.DataFrame:
    grid = pd.DataFrame({"tick": range(buffer.tick.min(), buffer.tick.max() + 1)})
    samples = grid.merge(buffer.drop_duplicates(), on="tick", how="left")
    return samples.assign(gsr=samples.gsr.where(samples.gsr > 0)).interpolate(
        limit_direction="both"
    )


def test_buffer_cleaning_matches_batch_cleaning(spark):
    samples = pd.DataFrame(
        {
            "tick": range(500),
            "ecg": make_ecg_signal(500),
            "gsr": make_gsr_signal(500),
            "slider_value": 1.0,
        }
    )
    samples.loc[[0, 1, 77, 499], ["ecg", "gsr"]] = [np.nan, 0.0]
    samples = pd.concat(
        [
            samples[:200],
            samples[230:],
            samples[70:80],
            samples[300:305].assign(ecg=0.5),
        ],
        ignore_index=True,
    )
    samples = samples.assign(time_s=samples.tick / 100)
    session_keys = {"session_id": 1, "subject_id": 1, "scenario_no": 0, "mode_no": 0}
    recording = samples.drop(columns="tick").assign(
        sample_id=samples.index, **session_keys
    )

    batch_df = clean_recordings(spark.createDataFrame(recording))
    cleaned = clean_buffer(
        {name: values.to_numpy() for name, values in samples.items()}, range(500)
    )
    expected = batch_df.toPandas().sort_values("pos")[list(cleaned._fields)]
    np.testing.assert_allclose(np.column_stack(cleaned), expected, atol=1e-12)


def test_clock_jump_keeps_memory_bounded_and_features_unchanged():
    def compute_features(resume_tick, tick_range):
        ticks = np.r_[:200, resume_tick : resume_tick + 100]
        buffer = {
            "tick": ticks,
            "time_s": ticks / 100,
            "ecg": make_ecg_signal(300),
            "gsr": make_gsr_signal(300),
        }
        cleaned = clean_buffer(buffer | {"slider_value": np.zeros(300)}, tick_range)
        return pd.DataFrame(
            decompose_eda(cleaned.gsr) | {"rate": compute_buffer_heart_rate(cleaned)},
            cleaned.tick,
        )

    expected = compute_features(9000, range(9100))
    for tick_range in (range(150, 260), range(4000, 4100), range(8950, 9100)):
        np.testing.assert_allclose(
            compute_features(9000, tick_range).loc[tick_range],
            expected.loc[tick_range],
            atol=1e-9,
        )
    assert (
        len(compute_features(10**12, range(10**11, 10**11 + 100)))
        == 299 + 2 * PEAK_REACH + 100 + 2 * TONIC_REACH
    )


def test_slider_labels_are_independent_of_batch_boundaries(spark):
    slider = (
        1024 * np.r_[0.9, 0.0, 0.02, np.full(600, 0.02), np.linspace(0.02, -0.2, 600)]
    )
    records = pd.DataFrame(
        {"session_id": 1, "record_id": range(len(slider)), "slider_value": slider}
    )
    boundaries = [1, 499, 500, 501, 502, 1003]
    labelled_batches = []
    empty_state_df = state_df = spark.createDataFrame([], live_stress.SLIDER_MEMORY)
    for start, stop in zip([0, *boundaries], [*boundaries, len(records)], strict=True):
        labelled_df, state_df = live_stress.label_sliders(
            spark.createDataFrame(records[start:stop]), state_df
        )
        labelled_batches.append(labelled_df.toPandas())
    single_batch = (
        live_stress.label_sliders(spark.createDataFrame(records), empty_state_df)[0]
        .orderBy("record_id")
        .toArrow()
    )
    assert_same_rows(single_batch, pd.concat(labelled_batches))
    assert single_batch["stressed"].take([498, 499, 500, 650, 1200]).to_pylist() == [
        0,
        1,
        1,
        1,
        0,
    ]


@pytest.mark.queries(of=[live_tables.stream_file_upsert])
def test_upserted_samples_match_batch_ingestion(spark, outcome):
    upserted_df = live_tables.read_current_samples(spark, str(outcome.output))
    assert_same_rows(upserted_df.toArrow(), outcome.stated("ingest_uploads"))
