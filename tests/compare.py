"""Helpers for comparing query results with DuckDB or plain Python reference results."""

from dataclasses import dataclass
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds

from sensorframe.portable_sql import portable_sql

ALL_DATASETS = ["awkward", "sample"]


@dataclass(frozen=True)
class Outcome:
    """A query's result table, along with its input and output directories."""

    name: str
    table: pa.Table
    data_dir: str
    output: Path

    def written(self, name: str) -> pd.DataFrame:
        """Read an output table written by the query."""
        return (
            ds.dataset(self.output / name, partitioning="hive").to_table().to_pandas()
        )

    def lines(self, pattern: str) -> list[str]:
        """Read the lines of all output text files that match the glob pattern."""
        return [
            line
            for file in self.output.glob(pattern)
            for line in file.read_text(encoding="utf-8").splitlines()
        ]

    def frame(self, *sort_columns: str) -> pd.DataFrame:
        """Return the result as a pandas DataFrame sorted by the given columns."""
        return self.table.to_pandas().sort_values(list(sort_columns), ignore_index=True)

    def stated(self, statement: str) -> pa.Table:
        """Run one of the library's SQL statements in DuckDB against the same input tables."""
        return run_sql(portable_sql(statement), self.data_dir)

    def stated_frame(self, statement: str, *sort_columns: str) -> pd.DataFrame:
        """Return the result of `stated` as a pandas DataFrame sorted by the given columns."""
        return (
            self.stated(statement)
            .to_pandas()
            .sort_values(list(sort_columns), ignore_index=True)
        )


@cache
def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: pa.Table, expected: pa.Table | pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats may differ by `tolerance`; null and NaN are distinct."""
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.cast(pa.float64()).to_numpy(),
                1e-9,
                tolerance,
                equal_nan=True,
            )
            is_equal &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ],
                dtype=bool,
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first: "
            f"{actual.slice(mismatches[0], 1).to_pylist()} instead of {expected.slice(mismatches[0], 1).to_pylist()}"
        )
