"""Small edge-case test tables. All data, including the corrupted files and messages, is synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe import study

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 30, 1, 59, 30)
HEADER = "Time,ECG,GSR,Slider_value,ScenarioID,Maneuvre_ID,Subject_ID"
FAMILIES = ["baseline", "X", "X", "1", "1", "1", "2", "2", "2", "3", "3", "3", "6"]


def write_tables(directory: Path) -> str:
    """Write every table to Parquet with its rows shuffled, and return the directory path."""
    random = np.random.default_rng(5)
    for name, build in TABLE_BUILDERS.items():
        rows = build(random)
        write_table(
            directory, name, [rows[index] for index in random.permutation(len(rows))]
        )
    return str(directory)


def write_table(directory: Path, name: str, rows: list[dict]) -> None:
    """Write one table to Parquet. Columns missing from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(getattr(study, name.upper())))
    pq.write_table(pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet")


def make_ecg_signal(num_samples: int, period: int = 80) -> np.ndarray:
    """Generate a noiseless ECG signal with an R peak in the middle of every period."""
    k = np.arange(num_samples) % period - period // 2
    waves = (
        (1.0, 0, 2.0),
        (-0.15, -4, 1.5),
        (-0.2, 4, 1.5),
        (0.15, -16, 3.0),
        (0.3, 24, 5.0),
    )
    return sum(
        amplitude * np.exp(-(((k - center) / width) ** 2))
        for amplitude, center, width in waves
    )


def make_gsr_signal(num_samples: int) -> np.ndarray:
    """Generate a GSR signal with a tonic level of 4 and a phasic response every four seconds."""
    since_onset = (np.arange(num_samples) + 250) % 400
    return 4 + np.exp(-since_onset / 80) - np.exp(-since_onset / 25)


def make_session_csv(num_rows: int, scenario: int, subject: int) -> str:
    """Return the contents of a valid session CSV file."""
    values = zip(make_ecg_signal(num_rows), make_gsr_signal(num_rows), strict=True)
    lines = (
        f"{n / 100},{ecg:.3f},{gsr:.3f},{100 + n},{scenario},1,{subject}"
        for n, (ecg, gsr) in enumerate(values)
    )
    return "\n".join(["preamble", HEADER, "s,mV,uS,-,-,-,-", *lines, ""])


def session_path(scenario: int, subject: object, root: str = "site/") -> str:
    """Return the session file path for a scenario and subject."""
    return f"{root}Route{scenario}.SUBJ_{subject}/log.csv"


def _inject_faults(
    random,
    rows: list[dict],
    columns: list[str],
    fault_rate: float,
    faults=(None, NAN, INF, -INF),
) -> list[dict]:
    for row in rows:
        for column in columns:
            if random.random() < fault_rate:
                row[column] = faults[random.integers(len(faults))]
    return rows


def _assign_interleaved_ids(
    random, groups: list[list[dict]], column: str
) -> list[dict]:
    """Assign IDs that increase within each group but are sparse, partly negative and interleaved across groups."""
    group_indices = random.permutation(
        np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    )
    ids = np.cumsum(random.integers(1, 10**9, len(group_indices))) - 10**11
    iterators = [iter(group) for group in groups]
    return [
        {**next(iterators[index]), column: int(row_id)}
        for index, row_id in zip(group_indices, ids, strict=True)
    ]


def _make_slider_signal(random, num_samples: int) -> np.ndarray:
    return (
        np.rint(450 + 400 * np.sin(np.arange(num_samples) / 170 + random.random() * 6))
        // 4
        * 4
    )


def _build_scenarios(random) -> list[dict]:
    event_times = {0: [], 1: None, 3: [1.0, 1.5, None, 9.0], 12: [2.0, 2.0]}
    return [
        {
            "scenario_no": scenario_no,
            "family": family,
            "path_template": session_path(scenario_no, "XX", root=""),
            "slack_s": None if scenario_no == 4 else 1.0,
            "event_times": event_times.get(scenario_no, [3.0]),
        }
        for scenario_no, family in enumerate(FAMILIES)
        if scenario_no != 9
    ]


def _build_event_schedule(random) -> list[dict]:
    entries = [
        ("1", "cut_in", 2.5, 4.0),
        ("1", "brake", 1.0, 6.0),
        ("1", "merge", 6.0, 7.0),
        ("1", "never", 9.0, 8.0),
    ]
    entries += [
        ("1", "cut_in", 500.0, 600.0),
        ("6", 'a "b",\nc', 0.5, 1.0),
        ("6", "", 2.0, 3.0),
    ]
    entries += [("x", "other", 0.0, 9.0)]
    columns = ("family", "event", "lo_s", "hi_s")
    return [
        {"entry_no": n, **dict(zip(columns, entry, strict=True))}
        for n, entry in enumerate(entries, start=1)
    ]


def _build_sensor_samples(random) -> list[dict]:
    def make_session(session_id, scenario, times, **overrides):
        count = len(times)
        signals = zip(
            (make_ecg_signal(count) + random.normal(0, 0.01, count)).round(3),
            (make_gsr_signal(count) + random.normal(0, 0.003, count)).round(3),
            _make_slider_signal(random, count),
            strict=True,
        )
        metadata = {
            "session_id": session_id,
            "subject_id": session_id % 3,
            "scenario_no": scenario,
            "error_count": 0,
        }
        rows = [
            {
                **metadata,
                "mode_no": 1 + n // 400,
                "time_s": time,
                "ecg": ecg,
                "gsr": gsr,
                "slider_value": slider,
            }
            for n, (time, (ecg, gsr, slider)) in enumerate(
                zip(times, signals, strict=True)
            )
        ]
        _inject_faults(random, rows, ["time_s", "ecg", "gsr", "slider_value"], 0.01)
        _inject_faults(random, rows, ["gsr"], 0.01, (0.0, -1.0))
        _inject_faults(random, rows, ["scenario_no", "mode_no"], 0.1, (None,))
        _inject_faults(random, rows, ["error_count"], 0.05, (None, 2, -1))
        return [{**row, **overrides} for row in rows]

    def make_times(count, step=0.01):
        return (np.arange(count) * step).round(4)

    samples = make_session(2, 3, make_times(1900))
    outage = [{**row, "ecg": None, "gsr": NAN} for row in samples[500:1300]]
    return _assign_interleaved_ids(
        random,
        [
            make_session(1, 0, make_times(3300)) + make_session(1, 0, [1.0]),
            samples[:200]
            + samples[230:500]
            + outage
            + samples[1300:]
            + samples[205:210]
            + samples[40:60],
            make_session(3, 12, make_times(450) - 0.505),
            make_session(4, 3, [2.496]),
            make_session(5, 4, make_times(200, 0.02)),
            make_session(6, 1, make_times(500, 0.004)),
            make_session(7, 5, make_times(350), gsr=None),
            make_session(8, 0, make_times(350), ecg=0.25, gsr=3.5),
            make_session(9, 99, make_times(40), mode_no=0),
            make_session(10, None, make_times(40), mode_no=None),
            make_session(11, 3, make_times(5), time_s=None),
            make_session(12, 3, [2.5] * 700),
            make_session(13, 3, [0.0]) * 700,
            make_session(14, 3, [0.0, 0.01, 20.0, 20.005, 20.015]),
            make_session(15, 12, [None], scenario_no=12)
            + make_session(15, 3, make_times(80))
            + make_session(15, 3, [0.7], subject_id=9),
        ],
        "sample_id",
    )


def _build_feature_samples(random) -> list[dict]:
    def make_session(session_id, subject, scenario, count, period=80, **overrides):
        slider = _make_slider_signal(random, count)
        phasic = (make_gsr_signal(count) - 4.1 + random.normal(0, 0.01, count)).round(2)
        ecg = (make_ecg_signal(count, period) + random.normal(0, 0.01, count)).round(2)
        tonic = (4 + slider / 1024 + random.normal(0, 0.01, count)).round(3)
        metadata = {
            "session_id": session_id,
            "subject_id": subject,
            "scenario_no": scenario,
            "mode_no": session_id % 4,
        }
        rows = [
            {
                **metadata,
                "time_s": n / 100,
                "slider_value": slider[n],
                "ecg_raw": ecg[n] + 0.1,
                "ecg_clean": ecg[n],
            }
            | {
                "ecg_rate": random.normal(75, 4),
                "eda_clean": tonic[n] + phasic[n],
                "eda_tonic": tonic[n],
            }
            | {"eda_phasic": phasic[n], **overrides}
            for n in range(count)
        ]
        _inject_faults(
            random,
            rows,
            [
                "time_s",
                "slider_value",
                "ecg_raw",
                "ecg_clean",
                "eda_clean",
                "eda_phasic",
            ],
            0.004,
        )
        return _inject_faults(random, rows, ["scenario_no", "mode_no"], 0.004, (None,))

    flatline = make_session(
        3, 1, 3, 1500, ecg_clean=0.0, eda_phasic=0.3, slider_value=512.0
    )
    return _assign_interleaved_ids(
        random,
        [
            make_session(1, 1, 0, 700),
            make_session(2, 1, 0, 90),
            make_session(3, 1, 3, 620) + flatline + make_session(3, 1, 3, 500),
            make_session(4, 1, 4, 560, period=33),
            make_session(5, 1, 1, 300, period=47) + make_session(5, 1, 9, 200),
            make_session(6, 1, 12, 900),
            make_session(7, 1, 5, 51),
            make_session(8, 1, 6, 1),
            make_session(9, 2, 3, 200, eda_tonic=4.0),
            make_session(10, 2, 12, 200, slider_value=0.0),
            make_session(11, 3, 0, 120, eda_phasic=0.0),
            make_session(12, 3, 7, 120, ecg_clean=None),
            make_session(13, 4, 0, 200) + make_session(13, 4, 10, 520),
            make_session(14, 5, 0, 200)
            + make_session(14, 5, 11, 550)
            + make_session(14, 5, 8, 300)
            + make_session(14, 5, 99, 60),
        ],
        "sample_id",
    )


def _build_model_checkpoints(random) -> list[dict]:
    def make_checkpoint(model_id, subject, task, leakage, num_units, fan_in):
        fields = ("w_tonic", "w_phasic", "bias", "readout")
        units = [
            dict(zip(fields, random.uniform(-0.5, 0.5, 4), strict=True))
            for _ in range(num_units)
        ]
        links = [
            {
                "src": int(random.integers(num_units)),
                "dst": dst,
                "weight": random.uniform(-0.8, 0.8) / fan_in,
            }
            for dst in range(num_units)
            for _ in range(fan_in)
        ]
        _inject_faults(random, units, list(fields), 0.05)
        _inject_faults(
            random,
            _inject_faults(random, links, ["weight"], 0.05),
            ["src", "dst"],
            0.05,
            (None, -1, num_units),
        )
        keys = {"model_id": model_id, "subject_id": subject, "task": task}
        return {
            **keys,
            "leakage": leakage,
            "units": units,
            "links": [*links, *links[:2], None],
        }

    return [
        make_checkpoint(1, 1, "classification", 0.7, 6, 3),
        make_checkpoint(2, 1, "Classification", 1.0, 120, 1),
        make_checkpoint(3, 1, "regression", 0.001, 4, 2),
        {**make_checkpoint(4, 1, "regression", 0.5, 3, 1), "units": []},
        {**make_checkpoint(5, 4, "regression", 0.5, 3, 1), "units": None},
        {**make_checkpoint(6, 4, "classification", 1.0, 3, 1), "links": None},
        make_checkpoint(7, 2, "regression", 0.5, 3, 1),
        make_checkpoint(8, 77, "regression", 0.0, 3, 1),
        make_checkpoint(9, 5, "classification", 0.3, 1, 1),
    ]


def _build_trial_reports(random) -> list[dict]:
    metrics = [
        f"{split}_{metric}"
        for split in ("train", "eval", "test")
        for metric in ("accuracy", "loss", "score")
    ]
    rows = []
    for trial in range(90):
        config = {
            "hidden_size": 5 + trial,
            "rho": 0.5,
            "leakage": 0.7,
            "input_scaling": 0.5,
            "initializer": "uniform",
        }
        config = _inject_faults(random, [config], list(config), 0.02, (None,))[0]
        for report in range(700 if trial == 0 else int(random.choice([1, 1, 3, 30]))):
            rows.append(
                {
                    "report_id": len(rows),
                    "trial_id": trial,
                    "subject_id": (1, 1, 5, 1, 2)[trial % 5],
                }
                | {
                    "task": ("regression", "classification", "Regression")[
                        trial % 7 % 3
                    ],
                    "iteration": 1 + report // 2,
                }
                | {
                    "phase": ("model_selection", "retraining")[trial % 2],
                    "config": config if trial % 11 else None,
                }
                | {
                    "reported_at": START_TIME
                    + timedelta(minutes=int(random.integers(999)))
                }
                | {
                    name: None if trial % 13 == 1 else random.integers(20) / 20
                    for name in metrics
                }
            )
    return _inject_faults(random, rows, metrics, 0.1) + rows[::7]


def _build_landing_files(random) -> list[dict]:
    def make_csv(*lines):
        return "\n".join([HEADER, "1,1,1,1,1,1,1", *lines])

    reordered_header = "\r\n\r\nnote\r\n GSR ,x,Time,Time,ECG,Subject_ID,Maneuvre_ID,ScenarioID,Slider_value\r\n-\r\n"
    files = [
        (session_path(0, 1), 0, make_session_csv(700, 0, 1)),
        (session_path(3, 1), 0, make_session_csv(20, 3, 1)),
        (session_path(3, 1), 30, make_session_csv(400, 3, 1)),
        (
            session_path(4, "01"),
            0,
            reordered_header
            + "2.5,é,0.01,x,-1e-1,1.0,+2,3e0, .5\r\n\r\n \r\n1.,,0.04\r\nNaN,,,,NaN",
        ),
        (
            session_path(5, 1, root=""),
            0,
            make_csv(
                "0,1,1,1,3,1,1", "0,1,1,1,3,1,1", "0,1,1,1,3,1,2", "0.05,1e999,0,,,,"
            ),
        ),
        (session_path(3, 2), 0, make_session_csv(10, 3, 2)),
        (session_path(3, 2), 30, make_csv("0,1,1,1,2.5,1,1")),
        (session_path(3, 3), 0, make_csv("0,lead off,1,1,3,1,1")),
        (session_path(3, 3), 0, make_csv("0,1,1,1,3,1,9223372036854775807")),
        (session_path(4, 3), 0, make_csv("0,1,1,1,3,1,9223372036854775808")),
        (session_path(5, 3), 0, make_csv("0,1f,1,1,3,1,1")),
        (session_path(6, 3), 0, make_csv("0,nan,1,1,3,1,1")),
        (session_path(7, 3), 0, make_csv("0,1,1,1,3,1,1\r")),
        (session_path(8, 3), 0, make_csv("0,1,\t1,1,3,1,1")),
        (session_path(10, 3), 0, make_csv("0,1,1,1,1e-40,1,1")),
        (session_path(11, 3), 0, make_csv("0,1,1,1,1e400,1,1")),
        (session_path(0, 4), 30, make_csv()),
        (session_path(1, 4), 30, HEADER),
        (session_path(2, 4), 30, None),
        (session_path(3, 4), 30, ""),
        (session_path(4, 4), 30, make_csv("0,1,1,1,3,1,1").lower()),
        (session_path(5, 4), 30, "a\nb\n" + make_csv("0,1,1,1,3,1,1")),
        (session_path(6, 4), 30, f"{HEADER}\n" + make_csv(",1,1,1,3,1,1")),
        (
            session_path(12, "9" * 18, root="_año 1//../"),
            30,
            make_session_csv(5, 12, 5),
        ),
    ]
    unmatched_paths = [
        session_path(3, subject) for subject in ("9" * 19, "", "1a", "XX", "٣")
    ]
    unmatched_paths += [session_path(3, 1) + "\n", "log.csv"]
    files += [(path, 0, make_session_csv(3, 3, 1)) for path in unmatched_paths]
    files += [
        (
            "a/é/sources/conditions.csv",
            0,
            "x\nsubID;Time;ScenarioID\n-\n1;0.1;3.0\n2;0.10;2.5\n3;;1\n4;-0.0;x\n5;2",
        ),
        ("a/é/sources/signals.csv", 0, "x\nTime;ECG;GSR\n-\n0.1;9;9"),
        (
            "a/é/sources/signals.csv",
            1,
            "x\r\nTime; ECG ;GSR\r\n\r\n-\r\n1e-1;1;2\r\n0.1;NaN;3\r\n0;1\r\n0.3;1;1",
        ),
        ("a/é/sources/errors.csv", 0, "x\nTime;ErrorCount\n-\n0.3;2\n0.4;1\n0.4;1"),
        (
            "b/sources/conditions.csv",
            0,
            "x\nTime;RepetitionID;ScenarioID;subID\n-\n1;1;1;1",
        ),
        ("b/sources/signals.csv", 0, "x\nTime;ECG;GSR\n-\n1;1;1"),
        ("b/sources/errors.csv", 0, "x\nTime;ErrorCount\n-\n1;0"),
        ("c/sources/errors.csv", 0, None),
        ("c/sources/Signals.csv", 0, "x\nTime;ECG;GSR\n-\n1;1;1"),
    ]
    return [
        {
            "file_id": n,
            "path": path,
            "uploaded_at": START_TIME + timedelta(days=day),
            "content": content,
        }
        for n, (path, day, content) in enumerate(files)
    ]


def _build_live_records(random) -> list[dict]:
    edge_cases = [None, "", " ", "[]", "null", "7", '"text"', "{}"]
    edge_cases += ['[{"Time": 1}]', '{"Time": 1', '{"Time": 1} x', "{'Time': 1}"]
    edge_cases += [
        '{"Time": 1}{"Time": 2}',
        '{"Time": 1},{"Time": 2}',
        '{"time": 1}',
        '{"Time": 1, "note": "cut',
        '{"a": [',
    ]
    edge_cases += [
        '{"timestamp": "x", "Time": "0.5", "ECG": [1], "GSR": {"a": 1}, "Slider_value": true}',
        '{"Time": 1}]',
    ]
    edge_cases += [
        ' {"Time": 1e999, "sensor_hr": "NaN", "ECG": "1e-2", "GSR": " 1"}\n',
        '{"x": {"Time": 1}, "mode_no": 3}',
    ]

    def make_session(session_id, count):
        values = zip(
            make_ecg_signal(count).round(3),
            make_gsr_signal(count).round(3),
            _make_slider_signal(random, count),
            strict=True,
        )
        payloads = [
            json.dumps(
                {
                    "timestamp": (n + 1) / 100,
                    "sensor_hr": ecg,
                    "sensor_gsr": gsr,
                    "sensor_value": slider,
                }
            )
            for n, (ecg, gsr, slider) in enumerate(values)
        ]
        payloads = (
            payloads[:150]
            + edge_cases
            + payloads[180:400]
            + payloads[20:250]
            + payloads[400:]
        )
        return [{"session_id": session_id, "payload": payload} for payload in payloads]

    time_only = [
        {"session_id": 8, "payload": json.dumps({"Time": str(n / 100)})}
        for n in range(120)
    ]
    unseeded_time_only = [{**row, "session_id": 51} for row in time_only]
    sessions = [
        make_session(1, 1300),
        make_session(50, 600),
        make_session(2, 30),
        time_only,
        unseeded_time_only,
    ]
    rows = _assign_interleaved_ids(random, sessions, "record_id")
    rows = [
        {**row, "received_at": START_TIME + timedelta(minutes=5 * n)}
        for n, row in enumerate(rows)
    ]
    return rows + rows[::9] + rows[:1] * 40


def _build_wearable_signals(random) -> list[dict]:
    edge_cases = [
        None,
        "",
        "  ",
        "2025-02-30 10:00:00",
        "2025-03-30",
        "2025-03-30 24:00:00",
        "2025-03-30 01:59:60",
    ]
    edge_cases += [
        "2025-03-30 02:00:00Z",
        "2025-03-30 02:00:00.",
        "2025-03-30 02:00:00.1234567",
        "2025-3-30 02:00:00",
    ]
    edge_cases += [
        "0000-01-01 00:00:00",
        "2025-03-30 02:00:00\n",
        " 2025-03-30T02:00:00.5 ",
        "2025-03-30 02:00:00",
    ]
    rows = []
    for participant, count in (
        ("14", 1500),
        ("0014", 30),
        ("-1", 60),
        ("", 60),
        ("12345", 60),
        ("é", 9),
        (None, 9),
    ):
        offsets = random.integers(0, 700 * count, count) // 250 * 250
        times = [
            str(START_TIME + timedelta(milliseconds=int(offset))) for offset in offsets
        ]
        rows += [
            {"prob_id": participant, "ts_corr": time} for time in times + edge_cases
        ]
    rows += [
        {"prob_id": "+7", "ts_corr": time}
        for time in ("0001-01-01 00:00:00", "9999-12-31 23:59:59.999999")
    ]
    rows = [
        {**row, "ecg_data": random.normal(70), "gsr_data": random.normal(4)}
        for row in rows
    ]
    return _assign_interleaved_ids(
        random,
        [_inject_faults(random, rows, ["ecg_data", "gsr_data"], 0.2) + rows[::50]],
        "reading_id",
    )


def _build_scenario_runs(random) -> list[dict]:
    runs = [
        ("0014", 1, 10, 30),
        ("14", 1, 10, 30),
        ("014", 2, 30, 30),
        ("0014", 3, 20.5, 200),
        ("0014", 0, 210, 220),
    ]
    runs += [
        ("0014", 4, 230, 10**9),
        ("0014", 5, 5, 1),
        ("0014", None, 2, 40),
        ("0014", 6, None, 9),
        (None, 1, 0, 50),
    ]
    runs += [
        ("-001", 1, 5, 9),
        ("-1", 1, 30, 35),
        ("0000", 2, 0, 12),
        ("12345", 2, 3, None),
        ("99", 1, 0, 50),
    ]
    runs += [
        ("busy", 1, int(start), int(start + random.integers(9)))
        for start in random.integers(0, 900, 400)
    ]

    def to_timestamp(seconds):
        return None if seconds is None else START_TIME + timedelta(seconds=seconds)

    return [
        {
            "run_id": n,
            "prob_id": participant,
            "scenario_no": scenario,
            "start_time": to_timestamp(start),
            "end_time": to_timestamp(end),
        }
        for n, (participant, scenario, start, end) in enumerate(runs, start=1)
    ]


def _build_merged_traces(random) -> list[dict]:
    events = ["normal"] * 4 + [
        "Normal",
        "normal ",
        None,
        None,
        "s6_car_deer_on_road",
        "s6_car_amber_signal",
    ]

    def make_trace(participant, scenario, count, **overrides):
        rows = [
            {
                "prob_id": participant,
                "scenario_no": scenario,
                "offset_s": float(n * 4 // 5),
                "event": events[n // 7 % 10],
            }
            | {
                name: random.normal()
                for name in ("ecg_data", "gsr_data", "gsr_data_diff")
            }
            for n in range(count)
        ]
        return [
            row | overrides
            for row in _inject_faults(
                random, rows, ["offset_s", "ecg_data", "gsr_data", "gsr_data_diff"], 0.1
            )
        ]

    traces = [
        make_trace(participant, scenario, 20 + 9 * scenario)
        for participant in (1, 2, 3, 900)
        for scenario in range(1, 6)
    ]
    traces += [
        make_trace(1, 6, 1400),
        make_trace(2, 6, 1),
        make_trace(3, 6, 70, ecg_data=1.5, gsr_data_diff=None),
        make_trace(3, 7, 30),
    ]
    return _assign_interleaved_ids(
        random,
        [*traces, make_trace(4, 1, 10, offset_s=None), make_trace(4, 2, 11)],
        "trace_id",
    )


def _build_questionnaires(random) -> list[dict]:
    questions = [f"s{scenario}m1q8" for scenario in range(1, 7)]
    participants = [*range(1, 800), 1, 1, 2, None]
    rows = [
        {"prob_id": participant}
        | {name: int(random.integers(1, 5)) for name in questions}
        for participant in participants
    ]
    _inject_faults(random, rows, questions, 0.1, (None, None, None, 0, 99))
    return [{**row, "response_id": n} for n, row in enumerate([{"prob_id": 4}, *rows])]


TABLE_BUILDERS = {
    "sensor_samples": _build_sensor_samples,
    "landing_files": _build_landing_files,
    "live_records": _build_live_records,
    "scenarios": _build_scenarios,
    "event_schedule": _build_event_schedule,
    "feature_samples": _build_feature_samples,
    "model_checkpoints": _build_model_checkpoints,
    "trial_reports": _build_trial_reports,
    "wearable_signals": _build_wearable_signals,
    "scenario_runs": _build_scenario_runs,
    "merged_traces": _build_merged_traces,
    "questionnaires": _build_questionnaires,
}
