"""Tests for recursive directory listing on the executors."""

import pytest
from sensorframe.sources.session_files import read_landing_folder

VISIBLE_PATHS = [
    "top.csv",
    "a b/100%/größe.csv",
    "_day=1/notes.txt",
    "deep/1/2/3/4/5/last.csv",
    *(f"wide/{number}/drive.csv" for number in range(30)),
]
HIDDEN_PATHS = [
    ".partial.csv",
    "_staging/drive.csv",
    "wide/1/.drive.csv.crc",
    "wide/2/drive.csv._COPYING_",
]


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tree") / "in 50% é"
    for i, path in enumerate([*VISIBLE_PATHS, *HIDDEN_PATHS]):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("x" * (i % 2))
    (root / "vacant").mkdir()
    return str(root)


def test_finds_empty_uploads_without_collecting_paths_on_driver(
    spark, tree, monkeypatch, alone
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        lambda df: pytest.fail("File names were collected."),
    )
    contents = dict(
        read_landing_folder(spark, tree).select("path", "content").collect()
    )
    assert contents == {
        path: "x" if i % 2 else None
        for i, path in enumerate(VISIBLE_PATHS)
        if path.endswith(".csv")
    }
