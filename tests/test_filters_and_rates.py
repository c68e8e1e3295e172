"""Test recursive filters and resampling against reference loops and known signals, with and without chunking."""

import json

import numpy as np
import pandas as pd
import pytest

from sensorframe.operators.filters import RecursiveFilter, with_filtered
from sensorframe.operators.series import split_series
from sensorframe.operators.skew import CHUNK_ROWS_CONF_KEY
from sensorframe.plans import analysis, sequences, signals
from tests.awkward_tables import write_table


def reference_filter_pass(design: RecursiveFilter, values: np.ndarray) -> np.ndarray:
    for b0, b1, b2, f1, f2 in design.sections:
        x = [values[0]] * 2 + list(values)
        y = [values[0] * (b0 + b1 + b2) / (1 - f1 - f2)] * 2
        for n in range(2, len(x)):
            y.append(
                b0 * x[n] + b1 * x[n - 1] + b2 * x[n - 2] + f1 * y[-1] + f2 * y[-2]
            )
        values = np.array(y[2:])
    return values


@pytest.mark.parametrize("high_pass", [False, True])
@pytest.mark.parametrize(
    ("cutoff_hz", "order", "rate_hz"),
    [(3, 1, 50), (0.05, 2, 100), (0.5, 5, 250), (40, 8, 100)],
)
def test_designed_filters_match_butterworth_response(
    cutoff_hz, order, rate_hz, high_pass
):
    frequencies = np.r_[cutoff_hz, np.geomspace(0.01, 0.49 * rate_hz, 30)]
    delay = np.exp(-2j * np.pi * frequencies / rate_hz)
    response = 1
    for b0, b1, b2, f1, f2 in RecursiveFilter.butterworth(
        cutoff_hz, order, rate_hz, high_pass
    ).sections:
        response = (
            response
            * (b0 + b1 * delay + b2 * delay**2)
            / (1 - f1 * delay - f2 * delay**2)
        )
    ratio = np.tan(np.pi * frequencies / rate_hz) / np.tan(np.pi * cutoff_hz / rate_hz)
    np.testing.assert_allclose(
        abs(response) ** 2,
        1 / (1 + ratio ** (order * (-2 if high_pass else 2))),
        atol=1e-8,
    )


def test_study_filter_approximates_butterworth_and_invalid_filters_are_rejected():
    design = RecursiveFilter.butterworth(3, 2, 100)
    np.testing.assert_allclose(
        design.sections, signals.STUDY_LOW_PASS.sections, atol=5e-6
    )
    with pytest.raises(ValueError, match="cutoff"):
        RecursiveFilter.butterworth(50, 2, 100)
    with pytest.raises(ValueError, match="stable"):
        RecursiveFilter(((1, 0, 0, 1.1, 0),))


@pytest.mark.parametrize(
    ("chunk_rows", "order", "high_pass"),
    [(100_000, 4, False), (1000, 2, False), (24, 3, True)],
)
def test_low_cutoff_filter_matches_reference_with_and_without_chunking(
    session_with, chunk_rows, order, high_pass
):
    walk = 5 + np.cumsum(np.random.default_rng(0).normal(0, 0.02, 6001))
    series = {
        1: walk,
        2: walk[:1],
        3: walk[:130],
        4: np.full(1500, 4.1),
        5: np.full(1500, np.nan),
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "n": range(len(x)), "x": x})
        for key, x in series.items()
    )
    design = RecursiveFilter.butterworth(0.05, order, 100, high_pass)

    chunked = split_series(
        session_with({CHUNK_ROWS_CONF_KEY: chunk_rows}).createDataFrame(pdf),
        ["key"],
        ["n"],
    )
    filtered = (
        with_filtered(chunked, ["key"], "x", design, "forward", "smooth")
        .toPandas()
        .sort_values("n")
    )
    assert len(filtered) == len(pdf)
    for key, actual in filtered.groupby("key"):
        forward = reference_filter_pass(design, series[key])
        np.testing.assert_allclose(actual.forward, forward, rtol=0, atol=1e-8)
        np.testing.assert_allclose(
            actual.smooth,
            reference_filter_pass(design, forward[::-1])[::-1],
            rtol=0,
            atol=1e-8,
        )


def test_labels_are_consistent_across_sampling_rates(session_with, tmp_path):
    def slider_at(time: float) -> float:
        return np.interp(
            time,
            [0, 6.003, 8.003, 14.007, 15.007, 22, 22.001],
            [300, 300, 611, 611, 204, 204, 700],
        )

    samples = [
        {
            "sample_id": rate * 10**5 + n,
            "session_id": rate,
            "subject_id": 1,
            "scenario_no": 3,
            "mode_no": 1,
        }
        | {
            "time_s": n / rate,
            "slider_value": slider_at(n / rate),
            "gsr": 4 + np.sin(n / rate),
        }
        | {"ecg": np.exp(-((((n / rate) % 0.8 - 0.4) / 0.03) ** 2))}
        for rate in (50, 100, 250)
        for n in range(25 * rate + 1)
    ]
    write_table(tmp_path, "sensor_samples", samples)
    write_table(tmp_path, "scenarios", [])
    session = session_with({CHUNK_ROWS_CONF_KEY: 4000})
    features = signals.mixed_rig_feature_samples(
        session, str(tmp_path), str(tmp_path)
    ).toPandas()
    assert features.groupby("session_id").size().tolist() == [2501] * 3 and np.allclose(
        features.ecg_rate, 75
    )

    cases = (
        (sequences.hysteresis_stress_label, "stressed", 3),
        (analysis.analysis_frame, "direction", 6),
    )
    for job, column, expected_transitions in cases:
        labels = (
            job(session, str(tmp_path))
            .toPandas()
            .sort_values("sample_id")
            .groupby("session_id")[column]
        )
        transitions = {rate: np.flatnonzero(np.diff(values)) for rate, values in labels}
        assert len(transitions[100]) == expected_transitions
        np.testing.assert_allclose(
            [transitions[50], transitions[250]], [transitions[100]] * 2, atol=1
        )
