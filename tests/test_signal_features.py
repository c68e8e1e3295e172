"""Test ECG and EDA features against reference implementations and expected invariants."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.types import StructType

from sensorframe.operators.skew import CHUNK_ROWS_CONF_KEY
from sensorframe.plans import signals
from sensorframe.study import FEATURE_SAMPLES
from tests.awkward_tables import make_gsr_signal, make_ecg_signal, write_table
from tests.compare import ALL_DATASETS, assert_same_rows, run_sql

ROW_KEY_COLUMNS = ("session_id", "pos")


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def centred_mean(values: pd.Series, radius: int) -> np.ndarray:
    return values.rolling(2 * radius + 1, center=True, min_periods=1).mean().to_numpy()


def reference_local_linear_fit(values: pd.Series, radius: int = 400) -> np.ndarray:
    """Return the intercept of a weighted least-squares line fitted to the window centred on each row."""
    windows = sliding_window_view(
        np.pad(np.asarray(values), radius, constant_values=np.nan), 2 * radius + 1
    )
    distance = np.arange(-radius, radius + 1) / (radius + 1)
    design = np.column_stack([np.ones_like(distance), distance])
    weighted = design * (1 - distance[:, None] ** 2)
    if np.isnan(values).all():
        return np.asarray(values)
    gram = (
        ~np.isnan(windows) @ np.einsum("ti,tj->tij", weighted, design).reshape(-1, 4)
    ).reshape(-1, 2, 2)
    return (np.linalg.pinv(gram) @ (np.nan_to_num(windows) @ weighted)[:, :, None])[
        :, 0, 0
    ]


def reference_r_peaks(ecg: pd.Series, rate_hz: int = 100) -> np.ndarray:
    """Return indices of maxima within 0.3 s that exceed the moving average by 3.75 mean absolute deviations."""
    values = ecg.to_numpy()
    radius = 30 * rate_hz // 100
    detrended = ecg - centred_mean(ecg, radius)
    candidates = np.flatnonzero(
        detrended
        > np.maximum(3.75 * centred_mean(detrended.abs(), 250 * rate_hz // 100), 1e-9)
    )
    local_maxima = [
        max(i - radius, 0) + values[max(i - radius, 0) : i + radius + 1].argmax()
        for i in candidates
    ]
    return candidates[candidates == local_maxima]


def find_prominent_peaks(ecg: pd.Series, radius: int = 30) -> np.ndarray:
    values = ecg.to_numpy()
    candidates = np.flatnonzero(values > centred_mean(ecg, radius) + 0.4)
    local_maxima = [
        max(i - radius, 0) + values[max(i - radius, 0) : i + radius + 1].argmax()
        for i in candidates
    ]
    return candidates[candidates == local_maxima]


def iter_sessions_with_signal(outcome, signal: str, columns: list[str]):
    """Yield each usable session's cleaned signal and result rows; assert that `columns` are null for the others."""
    cleaned = outcome.stated_frame("clean_sessions", *ROW_KEY_COLUMNS)
    result = outcome.frame(*ROW_KEY_COLUMNS)
    assert result[[*ROW_KEY_COLUMNS, "tick"]].equals(
        cleaned[[*ROW_KEY_COLUMNS, "tick"]]
    )
    for _, rows in cleaned.groupby("session_id"):
        if len(rows) < 300 or rows[signal].isna().all():
            assert result.loc[rows.index, columns].isna().all(axis=None)
        else:
            yield rows[signal].reset_index(drop=True), result.loc[
                rows.index
            ].reset_index(drop=True)


@pytest.mark.queries(
    of=[signals.eda_decomposition, signals.session_features], on=ALL_DATASETS
)
def test_eda_decomposition_matches_moving_average_and_local_linear_fit(outcome):
    for gsr, rows in iter_sessions_with_signal(
        outcome, "gsr", ["eda_raw", "eda_clean", "eda_tonic", "eda_phasic"]
    ):
        np.testing.assert_allclose(rows.eda_raw, gsr, atol=1e-9)
        np.testing.assert_allclose(
            rows.eda_clean, centred_mean(gsr, 7), rtol=0, atol=1e-9
        )
        np.testing.assert_allclose(
            rows.eda_tonic, reference_local_linear_fit(gsr), rtol=0, atol=1e-9
        )
        np.testing.assert_allclose(
            rows.eda_phasic, rows.eda_clean - rows.eda_tonic, atol=1e-9
        )


@pytest.mark.queries(of=[signals.eda_decomposition], on=["sample"])
def test_eda_decomposition_removes_noise_and_preserves_signal(outcome):
    within_tolerance = [
        rms(rows.eda_clean - gsr) <= 0.005 + 0.1 * gsr.std(ddof=0)
        and rms(np.diff(rows.eda_clean, 2)) <= 0.5 * rms(np.diff(gsr, 2)) + 1e-9
        and rms(np.diff(rows.eda_tonic)) <= 0.75 * rms(np.diff(rows.eda_clean)) + 1e-9
        and rms(rows.eda_phasic) <= 1.1 * gsr.std(ddof=0) + 1e-9
        for gsr, rows in iter_sessions_with_signal(outcome, "gsr", [])
    ]
    assert np.mean(within_tolerance) >= 0.95


@pytest.mark.queries(
    of=[signals.ecg_cleaning, signals.session_features], on=ALL_DATASETS
)
def test_cleaned_ecg_approximates_detrended_signal(outcome):
    within_tolerance = []
    for ecg, rows in iter_sessions_with_signal(
        outcome, "ecg", ["ecg_raw", "ecg_clean"]
    ):
        np.testing.assert_allclose(rows.ecg_raw, ecg, atol=1e-9)
        detrended = ecg - centred_mean(ecg, 50)
        within_tolerance.append(
            rms(rows.ecg_clean.to_numpy() - detrended) <= 0.35 * rms(detrended) + 1e-9
        )
    assert np.mean(within_tolerance) >= 0.95


@pytest.mark.queries(of=[signals.heart_rate, signals.session_features], on=ALL_DATASETS)
def test_heart_rate_is_interpolated_from_reference_r_peaks(outcome):
    for ecg, rows in iter_sessions_with_signal(
        outcome, "ecg", ["ecg_r_peaks", "ecg_rate"]
    ):
        assert rows.ecg_r_peaks.isin([0, 1]).all()
        peaks = np.flatnonzero(rows.ecg_r_peaks)
        assert peaks.tolist() == reference_r_peaks(ecg).tolist()
        assert (np.diff(peaks) >= 30).all()
        if len(peaks) < 2:
            assert rows.ecg_rate.isna().all()
        else:
            np.testing.assert_allclose(
                rows.ecg_rate, np.interp(rows.pos, peaks[1:], 6000 / np.diff(peaks))
            )


@pytest.mark.queries(of=[signals.heart_rate, signals.session_features], on=["sample"])
def test_r_peaks_match_fixed_threshold_detector_and_are_gain_invariant(outcome):
    total = matched = 0
    for ecg, rows in iter_sessions_with_signal(outcome, "ecg", []):
        peaks = np.flatnonzero(rows.ecg_r_peaks)
        prominent = find_prominent_peaks(ecg)
        total = total + len(np.union1d(peaks, prominent))
        matched = matched + len(np.intersect1d(peaks, prominent))
        for gain, offset in ((0.25, 0), (4, 0), (1024, 2048)):
            assert (
                signals.find_r_peaks(gain * ecg.to_numpy() + offset).tolist()
                == peaks.tolist()
            )
    assert matched >= 0.999 * total > 0


@pytest.mark.parametrize("chunk_rows", [500, 100_000])
def test_r_peaks_are_detected_as_amplitude_decays(session_with, tmp_path, chunk_rows):
    noise = np.random.default_rng(0).normal(0, 0.001, 6000)
    ecg = make_ecg_signal(6000) * np.geomspace(4, 0.05, 6000) + noise
    samples = [
        {"session_id": 1, "sample_id": n, "time_s": n / 100, "ecg": value}
        for n, value in enumerate(ecg)
    ]
    write_table(tmp_path, "sensor_samples", samples)
    rows = signals.heart_rate(
        session_with({CHUNK_ROWS_CONF_KEY: chunk_rows}), str(tmp_path)
    ).toPandas()
    assert sorted(rows.pos[rows.ecg_r_peaks == 1]) == list(range(40, 6000, 80))


def test_noise_and_flat_signals_yield_few_or_no_r_peaks():
    assert (
        len(signals.find_r_peaks(np.random.default_rng(0).normal(0, 5, 60_000))) < 100
    )
    assert (
        len(
            signals.find_r_peaks(
                np.full(1000, 0.7) + 1e-16 * (np.arange(1000) % 97 == 0)
            )
        )
        == 0
    )


@pytest.mark.parametrize("rows", [1, 2, 300, 401, 802, 3000])
def test_tonic_component_tracks_linear_trend_without_edge_effects(rows):
    ramp = 4 + np.arange(rows) / 1000
    np.testing.assert_allclose(
        signals.decompose_eda(ramp)["eda_tonic"], ramp, atol=1e-9
    )
    assert (signals.decompose_eda(np.full(rows, 4.1))["eda_tonic"] == 4.1).all()


@pytest.mark.parametrize("rows", [300, 350, 420])
def test_short_baseline_yields_bounded_z_scores(rows):
    baseline = signals.decompose_eda(make_gsr_signal(rows))["eda_tonic"][50:]
    driving = signals.decompose_eda(make_gsr_signal(3000))["eda_tonic"]
    assert np.abs((driving - baseline.mean()) / baseline.std()).max() < 10


@pytest.mark.queries(of=[signals.native_rate_features], on=ALL_DATASETS)
def test_each_session_is_processed_at_its_native_sampling_rate(outcome):
    raw_samples = run_sql(
        "SELECT * FROM sensor_samples WHERE isfinite(time_s)", outcome.data_dir
    ).to_pandas()
    result = outcome.frame(*ROW_KEY_COLUMNS)
    report = outcome.written("session_rates").set_index("session_id")
    passed = []
    for session_id, samples in raw_samples.set_index("sample_id").groupby("session_id"):
        rows, gaps = result[result.session_id == session_id], np.sort(
            np.diff(np.unique(samples.time_s))
        )
        rate = (
            min(
                [50, 100, 250],
                key=lambda rate: abs(rate - 1 / gaps[(len(gaps) - 1) // 2]),
            )
            if len(gaps)
            else 100
        )
        assert set(rows.rate_hz) == {rate} == {report.rate_hz[session_id]}
        observed = rows.dropna(subset="sample_id")
        assert (
            observed.tick.tolist()
            == np.rint(
                (samples.time_s[observed.sample_id] - samples.time_s.min()) * rate
            ).tolist()
        )
        assert set(np.diff(rows.tick)) <= {0, 1} and report.added_rows[
            session_id
        ] == len(rows) - len(observed)
        if len(rows) < 3 * rate:
            assert rows.filter(regex="^(ecg|eda)_").isna().all(axis=None)
            continue
        peaks = reference_r_peaks(rows.ecg_raw, rate)
        heart_rate = (
            np.interp(rows.pos, peaks[1:], 60 * rate / np.diff(peaks))
            if len(peaks) > 1
            else np.nan
        )
        np.testing.assert_allclose(rows.ecg_rate, heart_rate)
        np.testing.assert_allclose(
            rows.eda_tonic,
            reference_local_linear_fit(rows.eda_raw, 4 * rate),
            atol=1e-9,
        )
        detrended = rows.ecg_raw - centred_mean(rows.ecg_raw, rate // 2)
        passed.append(
            not rms(rows.ecg_clean - detrended) > 0.35 * rms(detrended) + 1e-9
        )
    assert result.rate_hz.nunique() > 1 and np.mean(passed) >= 0.95


@pytest.mark.parametrize("rate_hz", [50, 100, 250])
def test_powerline_noise_is_removed_at_every_sampling_rate(rate_hz):
    powerline_noise = 0.1 * np.cos(2 * np.pi * 50 * np.arange(10 * rate_hz) / rate_hz)
    assert (
        np.abs(signals._clean_ecg(powerline_noise, rate_hz))[rate_hz:-rate_hz].max()
        < 0.002
    )


@pytest.mark.queries(of=[signals.recursive_filter])
def test_recursive_filter_matches_difference_equation(outcome):
    def apply_iir_filter(values):
        x = [values[0]] * 2 + list(values)
        y = [values[0]] * 2
        for n in range(2, len(x)):
            y.append(
                0.00782 * (x[n] + 2 * x[n - 1] + x[n - 2])
                + 1.73473 * y[-1]
                - 0.76601 * y[-2]
            )
        return y[2:]

    cleaned = outcome.stated_frame("clean_sessions", *ROW_KEY_COLUMNS)
    result = outcome.frame(*ROW_KEY_COLUMNS)
    assert outcome.table["gsr_smooth"].null_count == cleaned.gsr.isna().sum()
    for _, rows in cleaned.groupby("session_id"):
        forward = apply_iir_filter(rows.gsr.to_numpy())
        np.testing.assert_allclose(result.gsr_forward[rows.index], forward, rtol=1e-11)
        np.testing.assert_allclose(
            result.gsr_smooth[rows.index],
            apply_iir_filter(forward[::-1])[::-1],
            rtol=1e-11,
        )


def marks_to_string(rows: pd.DataFrame, **marker_columns: str) -> str:
    """Encode 0/1 marker columns as a string in row order, using each column's keyword as its letter."""
    assert rows[list(marker_columns.values())].isin([0, 1]).all(axis=None)
    assert rows[list(marker_columns.values())].sum(axis=1).max() <= 1
    markers = sorted(
        (i, letter)
        for letter, column in marker_columns.items()
        for i in np.flatnonzero(rows[column])
    )
    return "".join(letter for _, letter in markers)


@pytest.mark.queries(of=[signals.session_features], on=ALL_DATASETS)
def test_ecg_markers_are_in_order(outcome):
    columns = [name for name in outcome.table.column_names if name.startswith("ecg_")]
    total_beats = complete_beats = 0
    for _, rows in iter_sessions_with_signal(outcome, "ecg", columns):
        peaks = marks_to_string(rows, **{wave: f"ecg_{wave}_peaks" for wave in "pqrst"})
        assert re.fullmatch("(p?q?rs?t?)*", peaks)
        total_beats = total_beats + peaks.count("r")
        complete_beats = complete_beats + peaks.count("pqrst")
        for wave in "prt":
            bounds = marks_to_string(
                rows,
                a=f"ecg_{wave}_onsets",
                b=f"ecg_{wave}_peaks",
                c=f"ecg_{wave}_offsets",
            )
            assert re.fullmatch("(bc)?(abc)*(ab)?" if wave == "r" else "(abc)*", bounds)
        assert rows.ecg_quality.between(0, 1).all()
        for chamber in ("atrial", "ventricular"):
            assert rows[f"ecg_phase_{chamber}"].dropna().isin([0, 1]).all()
            assert (
                rows[f"ecg_phase_completion_{chamber}"]
                .dropna()
                .between(0, 1, inclusive="left")
                .all()
            )
        for name in ("ecg_raw", "ecg_clean"):
            np.testing.assert_allclose(
                rows[f"{name}_diff"], rows[name].diff().fillna(0), atol=1e-9
            )
    assert complete_beats >= 0.9 * total_beats


@pytest.mark.queries(of=[signals.session_features], on=ALL_DATASETS)
def test_ecg_quality_is_forward_filled_from_latest_complete_beat(outcome):
    for _, rows in iter_sessions_with_signal(outcome, "ecg", ["ecg_quality"]):
        peaks = [
            peak
            for peak in np.flatnonzero(rows.ecg_r_peaks)
            if 20 <= peak < len(rows) - 40
        ]
        if len(peaks) > 2:
            beats = np.array([rows.ecg_clean[peak - 20 : peak + 41] for peak in peaks])
            correlation = pd.Series(
                [np.corrcoef(beat, beats.mean(axis=0))[0, 1] for beat in beats], peaks
            )
            expected = (
                ((correlation - correlation.min()) / np.ptp(correlation))
                .reindex(rows.index)
                .ffill()
                .bfill()
            )
            np.testing.assert_allclose(rows.ecg_quality, expected, atol=1e-7)


@pytest.mark.queries(of=[signals.recordings_to_feature_samples], on=["sample"])
def test_feature_samples_match_cleaned_rows_with_sequential_ids(outcome):
    samples = outcome.frame("sample_id")
    cleaned = outcome.stated_frame("clean_sessions", *ROW_KEY_COLUMNS)
    assert outcome.table.column_names == StructType.fromDDL(FEATURE_SAMPLES).names
    expected = cleaned.assign(sample_id=cleaned.index, time_s=cleaned.tick / 100)
    pd.testing.assert_frame_equal(samples.iloc[:, :7], expected[samples.columns[:7]])
    assert samples.ecg_rate.between(50, 130).mean() > 0.8


@pytest.mark.queries(of=[signals.session_features], on=ALL_DATASETS)
def test_scr_features_are_consistent_with_markers(outcome):
    columns = [name for name in outcome.table.column_names if name.startswith("eda_")]
    scr_columns = [
        "eda_scr_height",
        "eda_scr_amplitude",
        "eda_scr_risetime",
        "eda_scr_recoverytime",
    ]
    for _, rows in iter_sessions_with_signal(outcome, "gsr", columns):
        assert re.fullmatch(
            "(abc?)*", marks_to_string(rows, a="eda_scr_onsets", b="eda_scr_peaks")
        )
        assert re.fullmatch(
            "(bc?)*", marks_to_string(rows, b="eda_scr_peaks", c="eda_scr_recovery")
        )
        peaks = rows[rows.eda_scr_peaks == 1]
        onsets = rows[rows.eda_scr_onsets == 1]
        assert (rows.drop(peaks.index)[scr_columns] == 0).all(axis=None)
        np.testing.assert_allclose(peaks.eda_scr_height, peaks.eda_clean)
        np.testing.assert_allclose(
            peaks.eda_scr_amplitude, peaks.eda_phasic - onsets.eda_phasic.to_numpy()
        )
        np.testing.assert_allclose(
            peaks.eda_scr_risetime, (peaks.index - onsets.index) / 100
        )
        recovered = peaks[peaks.eda_scr_recoverytime > 0]
        recovery_positions = recovered.index + 100 * recovered.eda_scr_recoverytime
        np.testing.assert_allclose(
            recovery_positions, np.flatnonzero(rows.eda_scr_recovery)
        )
        for name in ("eda_raw", "eda_clean"):
            np.testing.assert_allclose(
                rows[f"{name}_diff"], rows[name].diff().fillna(0), atol=1e-9
            )
    assert outcome.frame().eda_scr_recovery.sum() > 0


@pytest.mark.queries(of=[signals.session_features])
def test_chunked_session_features_match_unchunked(outcome, spark):
    assert_same_rows(
        outcome.table, signals.session_features(spark, outcome.data_dir).toArrow(), 1e-7
    )


@pytest.mark.queries(of=[signals.cardiac_phases], on=ALL_DATASETS)
def test_cardiac_phases_match_per_beat_reference(outcome):
    def compute_completion(first_length, second_length):
        return np.r_[
            np.arange(first_length) / first_length,
            np.arange(second_length) / max(second_length, 1),
        ]

    result = outcome.frame().set_index("sample_id")
    expected_count = 0
    for _, rows in outcome.stated_frame("heart_signal", "n").groupby("session_id"):
        values = rows.v.to_numpy()
        peaks = np.flatnonzero(rows.is_peak)
        for start, stop in zip(peaks, peaks[1:], strict=False):
            cycle = result.loc[rows.sample_id.iloc[start:stop]]
            size = stop - start
            p_index = size - 25 + values[stop - 25 : stop - 10].argmax()
            t_index = 11 + values[start + 11 : start + 41].argmax()
            systole = cycle.ventricular_phase.sum()
            assert cycle.atrial_phase.tolist() == [0] * p_index + [1] * (size - p_index)
            assert cycle.ventricular_phase.tolist() == [1] * systole + [0] * (
                size - systole
            )
            assert min(t_index + 1, size) <= systole <= min(t_index + 20, size)
            np.testing.assert_allclose(
                cycle.atrial_completion, compute_completion(p_index, size - p_index)
            )
            np.testing.assert_allclose(
                cycle.ventricular_completion,
                compute_completion(systole, size - systole),
            )
            expected_count += size
    assert len(result) == expected_count


@pytest.mark.queries(of=[signals.ecg_wave_bounds], on=ALL_DATASETS)
def test_wave_bounds_match_reference_threshold_search(outcome):
    def find_wave_bound(values, peak, indices):
        indices = [i for i in indices if 0 <= i < len(values)]
        baseline = min(values[indices], default=0)
        return next(
            (
                i
                for i in indices
                if values[i] <= baseline + 0.15 * max(values[peak] - baseline, 0)
            ),
            None,
        )

    expected = []
    for session_id, rows in outcome.stated_frame("heart_signal", "n").groupby(
        "session_id"
    ):
        values, sample_ids = rows.v.to_numpy(), dict(enumerate(rows.sample_id))
        for r in np.flatnonzero(rows.is_peak):
            beat = {"session_id": session_id}
            for wave, first, last, width in (
                ("p", -25, -11, 10),
                ("r", 0, 0, 10),
                ("t", 11, 40, 20),
            ):
                if candidates := [
                    i for i in range(r + first, r + last + 1) if i in sample_ids
                ]:
                    peak = candidates[values[candidates].argmax()]
                    rising = [
                        i
                        for i in range(peak - 1, peak - width - 1, -1)
                        if wave != "t" or i >= r + 10
                    ]
                    onset = find_wave_bound(values, peak, rising)
                    offset = find_wave_bound(
                        values, peak, range(peak + 1, peak + width + 1)
                    )
                    markers = {
                        f"{wave}_onset": onset,
                        wave: peak,
                        f"{wave}_offset": offset,
                    }
                    beat |= {
                        f"{name}_sample_id": sample_ids.get(i)
                        for name, i in markers.items()
                    }
                    beat[f"{wave}_duration_s"] = (
                        None if None in (onset, offset) else (offset - onset) / 100
                    )
            expected.append(beat)
    assert_same_rows(
        outcome.table, pa.Table.from_pylist(expected, outcome.table.schema)
    )


@pytest.mark.queries(of=[signals.ecg_wave_bounds], on=["sample"])
def test_wave_durations_are_in_physiological_range(outcome):
    for wave, typical_range_s in {
        "p": (0.05, 0.16),
        "r": (0.04, 0.1),
        "t": (0.1, 0.3),
    }.items():
        assert (
            outcome.frame()[f"{wave}_duration_s"].between(*typical_range_s).mean() > 0.9
        )


def test_ecg_filters_remove_powerline_noise_and_dc_offset_and_handle_flat_signal(
    spark, tmp_path
):
    idx = np.arange(960)
    variants = [
        make_ecg_signal(960),
        make_ecg_signal(960) + 0.1 * (-1) ** idx,
        make_ecg_signal(960) + 50,
        np.full(960, 0.7),
    ]
    recordings = (
        pd.DataFrame(
            {
                "session_id": n,
                "sample_id": idx,
                "time_s": idx / 100,
                "ecg": ecg,
                "gsr": make_gsr_signal(960),
            }
        )
        for n, ecg in enumerate(variants)
    )
    constant_columns = {
        "slider_value": 0.0,
        "subject_id": 1,
        "scenario_no": 3,
        "mode_no": 1,
    }
    write_table(
        tmp_path,
        "sensor_samples",
        pd.concat(recordings).assign(**constant_columns).to_dict("records"),
    )

    filtered = signals.ecg_cleaning(spark, str(tmp_path)).toPandas()
    cleaned = filtered.pivot(index="pos", columns="session_id", values="ecg_clean")
    assert (cleaned[1] - cleaned[0]).iloc[100:-100].abs().max() < 0.002
    np.testing.assert_allclose(cleaned[2], cleaned[0], atol=1e-9)
    np.testing.assert_allclose(cleaned[3], 0, atol=1e-9)
    assert cleaned[0].iloc[80:160].idxmax() == 120

    rates = signals.heart_rate(spark, str(tmp_path)).toPandas()
    normal = rates[rates.session_id == 0]
    flat = rates[rates.session_id == 3]
    assert sorted(normal.pos[normal.ecg_r_peaks == 1]) == list(range(40, 960, 80))
    assert (normal.ecg_rate == 75).all()
    assert (flat.ecg_r_peaks == 0).all() and flat.ecg_rate.isna().all()
