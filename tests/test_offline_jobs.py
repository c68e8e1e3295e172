"""Tests for batch ingestion of files into tables, including reruns and failures. All input files are synthetic."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorframe.operators.skew import CHUNK_ROWS_CONF_KEY
from sensorframe.plans.recordings import label_events
from sensorframe.portable_sql import portable_sql
from sensorframe.sources import csv_exchange, session_files
from sensorframe.sources.session_files import WHOLE_FILE_BYTES, ingest, parse_study
from sensorframe.study import QUESTIONNAIRES
from tests.awkward_tables import (
    HEADER,
    START_TIME,
    make_session_csv,
    session_path,
    write_table,
)
from tests.compare import ALL_DATASETS, assert_same_rows, run_sql

STUDY = {
    "scenarios": [
        {
            "scenario_no": 0,
            "family": "baseline",
            "path_template": session_path(0, "XX", root=""),
        },
        {
            "scenario_no": 3,
            "family": 1,
            "path_template": session_path(3, "XX", root=""),
            "event_times": [2],
        },
    ],
    "events": {"1": {"cut_in": [[1, 2]], "brake": [[1.5, 3], [0.04, 0.05]]}},
}
DIRTY_SESSION_CSV = f"""{HEADER}
s,mV,uS,-,-,-,-
0.00,0.10,2.0,100,3,1,2
0.01,0.20,0.0,110,3,1,2
0.01,0.20,0.0,110,3,1,2
0.04,0.50,2.6,140,3,1,2
"""


def write_file(folder: Path, path: str, text: str) -> None:
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_text(text)


def list_parquet_files(folder: Path) -> set[str]:
    return {str(file.relative_to(folder)) for file in folder.rglob("*.parquet")}


@pytest.fixture
def study_file(tmp_path) -> str:
    write_file(tmp_path, "study.json", json.dumps(STUDY))
    return str(tmp_path / "study.json")


@pytest.fixture
def awkward(spark, folders) -> dict:
    names = ("landing_files", "sensor_samples", "scenarios", "event_schedule")
    return {
        name: spark.read.parquet(f"{folders['awkward']}/{name}.parquet")
        for name in names
    }


def test_parses_valid_files_into_typed_samples(awkward, folders):
    uploads_df = awkward["landing_files"]
    files_df = session_files.filter_session_files(
        session_files.get_latest_uploads(uploads_df), awkward["scenarios"]
    )
    _, samples_df = session_files.load_session_files(files_df, uploads_df)
    assert_same_rows(
        samples_df.toArrow(),
        run_sql(portable_sql("ingest_uploads"), folders["awkward"]),
    )


def test_split_reads_of_large_files_match_whole_file_reads(
    spark, session_with, study_file, tmp_path
):
    valid = make_session_csv(150, 3, 1)
    malformed = make_session_csv(150, 3, 1) + "9,lead off,1,1,3,1,1\n"
    texts = [
        valid,
        "\n\r\n" + valid.removeprefix("preamble\n").replace("\n", "\r\n\r\n"),
        malformed,
        DIRTY_SESSION_CSV,
    ]
    bom_texts = [
        "\ufeff" + valid.removeprefix("preamble\n"),
        "\ufeff" + valid.removeprefix("preamble").rstrip(),
    ]
    for subject, text in enumerate(
        [*texts, "\n" * 2000, "no header\n" * 200, *bom_texts]
    ):
        write_file(tmp_path / "in 100%", session_path(3, subject, root="a b+c/"), text)
    split_conf = {
        WHOLE_FILE_BYTES: 1000,
        CHUNK_ROWS_CONF_KEY: 40,
        "spark.sql.files.maxPartitionBytes": 1500,
    }

    whole_df, split_df = (
        ingest(
            session,
            parse_study(session, study_file),
            f"{tmp_path}/in 100%",
            f"{tmp_path}/{name}",
        )
        for name, session in (("whole", spark), ("split", session_with(split_conf)))
    )
    assert whole_df.count() == 454
    assert_same_rows(split_df.toArrow(), whole_df.toArrow())
    rejected = (
        pd.read_parquet(tmp_path / "split/quarantine")
        .sort_values("lines_before")
        .groupby(["path", "status"])
    )
    assert [status for _, status in rejected.groups] == [
        "bad_cell",
        "no_header",
        "no_header",
        "no_header",
    ]
    assert rejected.content.sum().iloc[0] == malformed and rejected.size().iloc[0] == 4


def test_export_round_trips_exactly_in_recording_order(spark, awkward, tmp_path):
    samples = awkward["sensor_samples"]
    labelled = label_events(
        csv_exchange.with_family_target(samples, awkward["scenarios"]),
        awkward["event_schedule"],
    )
    csv_exchange.export_targets(
        labelled.where(F.col("session_id") == 2), f"{tmp_path}/labelled_csv"
    )
    exported_df = csv_exchange.export_targets(labelled, f"{tmp_path}/labelled_csv")
    excluded_df = spark.read.parquet(f"{tmp_path}/labelled_csv_set_aside")

    combined_df = exported_df.select(samples.columns).union(
        excluded_df.select(samples.columns)
    )
    assert_same_rows(combined_df.toArrow(), samples.toArrow())
    assert {None, "", 'a "b",\nc'} <= set(exported_df.toPandas().stress_event)
    assert set(excluded_df.toPandas().session_id) == {9, 10}
    for file in (tmp_path / "labelled_csv").rglob("*.csv"):
        assert (
            pd.read_csv(file)
            .set_index(["session_id", "sample_id"])
            .index.is_monotonic_increasing
        )


@pytest.mark.queries(of=[csv_exchange.merge_source_files], on=ALL_DATASETS)
def test_source_files_are_joined_on_timestamp(outcome):
    assert_same_rows(
        outcome.table.drop_columns("stress"), outcome.stated("merged_sources")
    )


@pytest.mark.queries(of=[csv_exchange.merge_source_files], on=["sample"])
def test_placeholder_label_covers_full_range(outcome):
    stress = outcome.frame().stress
    assert set(stress) == set(range(101)) and abs(stress.mean() - 50) < 3


def test_skewed_join_on_duplicate_timestamps_is_spread_across_tasks(
    session_with, tmp_path
):
    logs = {
        "conditions": ("subID", 30),
        "signals": ("ECG", 40),
        "errors": ("ErrorCount", 25),
    }
    uploads = [
        {
            "file_id": len(folder) * 100 + count,
            "path": f"{folder}/sources/{kind}.csv",
            "uploaded_at": START_TIME,
        }
        | {
            "content": "\n".join(
                [
                    "x",
                    f"Time;{header}",
                    "-",
                    *(f"1;{n}" for n in range(count)),
                    f"{count};0",
                ]
            )
        }
        for kind, (header, count) in logs.items()
        for folder in (["all"] if kind == "conditions" else ["all", "some"])
    ]
    write_table(tmp_path, "landing_files", uploads)
    session = session_with(
        {
            CHUNK_ROWS_CONF_KEY: 27,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    merged_df = csv_exchange.merge_source_files(session, str(tmp_path))

    assert_same_rows(
        merged_df.drop("stress").toArrow(),
        run_sql(portable_sql("merged_sources"), str(tmp_path)),
    )
    assert (
        merged_df.groupBy("_metadata.file_name").count().agg(F.max("count")).first()[0]
        < 30 * 40 * 25 / 2
    )


def test_import_first_study_maps_columns_by_header(spark, tmp_path):
    header = "events,trace_id,prob_id,scenario_id,ts_corr_time_offset,ecg_data,gsr_data,ecg_data_diff,gsr_data_diff,x"
    lines = [
        header,
        '" é,""b""\nc ",1,14,2.0,0.5,70,4,inf,NaN,',
        ",2,14,7,,,,,1,",
        "x,3,15,1,,,,,,",
    ]
    write_file(tmp_path, "traces.csv", "\r\n".join(lines))
    answers = ";".join(f"S{scenario}M1Q8" for scenario in range(1, 7))
    write_file(
        tmp_path,
        "forms.csv",
        f'remark;response_id;prob_id;{answers}\n;9;14;1;1;1;1;1;1\n"a;\nb";8;14;;4;;;;',
    )
    traces_path, forms_path, output_dir = (
        str(tmp_path / name) for name in ("traces.csv", "forms.csv", "out")
    )

    rows = sorted(
        csv_exchange.import_first_study(
            spark, traces_path, forms_path, output_dir
        ).collect()
    )
    assert rows == [
        (1, 14, 2, 0.5, [70, None], ' é,"b"\nc ', 4),
        (2, 14, 7, None, [None, 1], None, None),
    ]
    forms_df = spark.read.parquet(f"{output_dir}/questionnaires.parquet")
    assert forms_df.dtypes == spark.createDataFrame([], QUESTIONNAIRES).dtypes
    with pytest.raises(FileNotFoundError, match="nowhere"):
        csv_exchange.import_first_study(
            spark, traces_path, f"{tmp_path}/nowhere.csv", output_dir
        )
    with pytest.raises(ValueError, match="lacks response_id"):
        csv_exchange.import_first_study(spark, traces_path, traces_path, output_dir)
    with pytest.raises(ValueError, match="Cannot drop pulse"):
        csv_exchange.import_first_study(
            spark, traces_path, forms_path, output_dir, ["pulse"]
        )


def test_import_csv_applies_schema_and_preserves_file_order(session_with, tmp_path):
    header = "Person;S1M1Q8;S2M1Q8;Age\n"
    write_file(
        tmp_path,
        "a.csv",
        header + "".join(f"{n};3.0;x;30\n" for n in range(200, 0, -1)),
    )
    write_file(tmp_path, "b.csv", header + "0007;; 5 ;31\n")
    session = session_with({"spark.sql.files.maxPartitionBytes": 700})
    column_mapping = {
        "prob_id": F.col("Person"),
        "remark": F.right("file_path", F.lit(5)),
    }
    forms_df = csv_exchange.import_csv(
        session, str(tmp_path), QUESTIONNAIRES, ";", **column_mapping
    )

    assert forms_df.dtypes == session.createDataFrame([], QUESTIONNAIRES).dtypes
    rows = forms_df.orderBy("response_id").drop("s4m1q8", "s5m1q8", "s6m1q8").collect()
    assert rows == [
        *((n, 200 - n, 3, None, None, "a.csv") for n in range(200)),
        (200, 7, None, 5, None, "b.csv"),
    ]
