"""End-to-end tests for the CLI commands, using synthetic session files and messages."""

import json
from pathlib import Path

import pandas as pd

from sensorframe.cli import main
from tests.awkward_tables import make_gsr_signal, make_ecg_signal, make_session_csv
from tests.compare import assert_same_rows
from tests.test_offline_jobs import write_file

EXAMPLE_STUDY = json.loads(
    (Path(__file__).parent.parent / "examples" / "study.json").read_text()
)


def test_preprocess_query_and_train_with_custom_headers(spark, tmp_path):
    write_file(
        tmp_path,
        "study.json",
        json.dumps({**EXAMPLE_STUDY, "headers": {"gsr": "Skin (it's µS)"}}),
    )
    for scenario in EXAMPLE_STUDY["scenarios"]:
        text = make_session_csv(320, scenario["scenario_no"], 5).replace(
            "GSR", "Skin (it's µS)"
        )
        write_file(tmp_path / "in", scenario["path_template"].replace("XX", "5"), text)

    def run_cli(command: str) -> None:
        main([*command.format(tmp_path).split(), "--output", f"{tmp_path}/out"], spark)

    run_cli("preprocess --study {0}/study.json --input {0}/in --csv family")
    samples = pd.read_parquet(tmp_path / "out/feature_samples.parquet").sort_values(
        ["session_id", "pos"]
    )
    assert samples.sample_id.tolist() == list(range(4 * 320))
    targets = {
        folder.name for folder in (tmp_path / "out/family_csv/subject=SUBJ_5").iterdir()
    }
    assert targets == {
        f"name=SUBJ_5_{group}"
        for group in ("SCEN_00_MODE_FreeDriving", "SCEN_X", "ALL_SCENARIOS")
    }

    run_cli("query slider_box_stats --data {0}/out")
    assert (
        pd.read_parquet(tmp_path / "out/results/slider_box_stats").samples.tolist()
        == [320] * 3
    )

    inputs = "--inputs eda_clean ecg_rate ecg_quality"
    run_cli(
        "train --features {0}/out/feature_samples.parquet --scaling sequence --trials 1 --repeats 2 "
        + inputs
    )
    (result_file,) = (tmp_path / "out/test_results/subject_id=5/task=regression").glob(
        "*.json"
    )
    assert json.loads(result_file.read_text())["acc"] == [1.0, 1.0]


def test_live_job_resumes_from_checkpoint(spark, folders, tmp_path):
    def write_records_and_run(start: int, stop: int) -> None:
        payloads = (
            json.dumps({"Time": (n + 1) / 100, "ECG": ecg[n], "GSR": gsr[n]})
            for n in range(stop)
        )
        lines = [
            json.dumps({"record_id": n, "session_id": 77, "payload": text})
            for n, text in enumerate(payloads)
        ]
        write_file(tmp_path, f"in/{start}.json", "\n".join(lines[start:]))
        baselines = f"{folders['awkward']}/sensor_samples.parquet"
        options = f"--format json --baselines {baselines} --buffer-rows 250 --once --output {tmp_path}/out"
        main(f"live --records {tmp_path}/in {options}".split(), spark)

    ecg = make_ecg_signal(420)
    gsr = make_gsr_signal(420)
    write_records_and_run(0, 150)
    write_records_and_run(90, 420)
    emitted = (
        spark.read.parquet(f"{tmp_path}/out/live_features")
        .toPandas()
        .sort_values("tick")
    )
    assert emitted.tick.tolist() == list(range(1, 401))
    assert (
        emitted.ecg_rate.iloc[:100].isna().all()
        and (emitted.ecg_rate.iloc[200:] == 75).all()
    )
    # The second hop ends one row before a beat, so its last row is the maximum so far and is detected as the peak.
    assert emitted.ecg_rate.iloc[[120, 199]].tolist() == [75, 6000 / 79]


def test_backlog_output_is_independent_of_record_order_and_batch_size(
    spark, folders, tmp_path
):
    records = pd.read_parquet(f"{folders['awkward']}/live_records.parquet").sort_values(
        "record_id", ascending=False
    )
    (tmp_path / "in").mkdir()
    for start in range(0, len(records), 1000):
        records[start : start + 1000].to_parquet(tmp_path / f"in/{start}.parquet")

    for batch_bytes in (1, 2**30):
        options = f"--baselines {folders['awkward']}/sensor_samples.parquet --once --batch-bytes {batch_bytes}"
        main(
            f"live --records {tmp_path}/in {options} --output {tmp_path}/{batch_bytes}".split(),
            spark,
        )
    per_file, one_batch = (
        spark.read.parquet(f"{tmp_path}/{size}/live_features").toArrow()
        for size in (1, 2**30)
    )
    assert (
        one_batch.num_rows > 1500
        and len(list(tmp_path.glob("1/live_samples/batch=*"))) > 2
    )
    assert_same_rows(per_file, one_batch)


def test_imports_and_scores_questionnaire_csv(spark, tmp_path):
    write_file(tmp_path, "forms.csv", "prob_id;S1M1Q8\n14;4\n")
    main(
        f"import-csv questionnaires --input {tmp_path}/forms.csv --separator ; --output {tmp_path}".split(),
        spark,
    )
    main(
        f"query questionnaire_scores --data {tmp_path} --output {tmp_path}".split(),
        spark,
    )
    assert pd.read_parquet(
        tmp_path / "results/questionnaire_scores"
    ).score.dropna().tolist() == [0.8]


def test_query_accepts_extra_arguments(spark, folders, tmp_path):
    arguments = [
        "--arguments",
        json.dumps({"metrics": {"test_score": "min"}, "patiences": [25]}),
    ]
    main(
        [
            *f"query stopping_rule_report --data {folders['awkward']} --output {tmp_path}".split(),
            *arguments,
        ],
        spark,
    )
    rules = pd.read_parquet(tmp_path / "results/stopping_rule_report")[
        ["metric", "mode", "patience"]
    ]
    assert rules.drop_duplicates().to_numpy().tolist() == [["test_score", "min", 25]]


def test_list_command_runs_without_spark_session(capsys):
    main(["list"])
    assert "gap_report: List every stretch of ticks" in capsys.readouterr().out
