"""Test the splittable quoted CSV reader against Python's csv module. All files, including corrupt ones, are synthetic."""

import csv
import io
import random

import pytest

from sensorframe.operators.skew import BROADCAST_BYTES_CONF_KEY, CHUNK_ROWS_CONF_KEY
from sensorframe.sources.quoted_csv import read_quoted_csv


@pytest.mark.parametrize(
    ("sep", "split_bytes", "settings"),
    [
        (",", 2**20, {}),
        (";", 900, {}),
        ("|", 1500, {CHUNK_ROWS_CONF_KEY: 9, BROADCAST_BYTES_CONF_KEY: -1}),
    ],
)
def test_file_read_in_multiple_splits_matches_csv_reader(
    session_with, tmp_path, sep, split_bytes, settings
):
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    tokens = [
        "\n",
        "\r\n",
        '"',
        '""',
        sep,
        " ",
        "é",
        "word",
        "\\",
        "\n\n",
        f'"{sep}"',
        "\uffff",
    ]
    writer = csv.writer(buffer, delimiter=sep)
    writer.writerow(["id", "two\nlines", "a.b"])
    for row_id in range(400):
        writer.writerow(
            [
                row_id,
                *("".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(2)),
            ]
        )
        if row_id % 50 == 0:
            buffer.write(f'{row_id}{sep}a 5" disk{sep}"closed" late\n\n{row_id}\n')
    writer.writerow([-1, "a cell that spans whole splits\n" * 200, '"' * 20_000])
    (tmp_path / "one.csv").write_bytes(
        buffer.getvalue().removesuffix("\r\n").encode("utf-8-sig")
    )

    session = session_with(
        settings | {"spark.sql.files.maxPartitionBytes": split_bytes}
    )
    df = read_quoted_csv(session, str(tmp_path), sep)
    rows = sorted(df.collect())
    header, *expected = filter(
        None, csv.reader(io.StringIO(buffer.getvalue(), newline=""), delimiter=sep)
    )
    assert df.columns[1:] == header
    assert [list(row[1:]) for row in rows] == [
        [field or None for field in [*fields, "", ""][:3]] for fields in expected
    ]
    assert len({row["_place"].split_start for row in rows}) >= 15_000 // split_bytes


def test_headers_are_resolved_per_file_and_unclosed_quote_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("\ny,z,x\n4,0,3\n")
    assert sorted(read_quoted_csv(spark, str(tmp_path)).drop("_place").collect()) == [
        ("1", "2"),
        ("3", "4"),
    ]
    (tmp_path / "c.csv").write_text('x,y\n5,"cut\n6,7\n')
    with pytest.raises(ValueError, match="quote in .*c.csv is not closed"):
        read_quoted_csv(spark, str(tmp_path))
