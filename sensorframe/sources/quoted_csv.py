"""Splittable reader for CSV files with multiline quoted fields.

Spark reads such a file in a single task, because a task that starts mid-file cannot know whether it is inside
quotes. Here each split computes its quote-state transition without knowing its initial state: every line preserves,
flips or sets the state. A prefix sum of the flips across splits then gives each split its initial state.

A quote opens a quoted field only at the start of a cell, and is escaped by doubling inside one. Anywhere else it is
a literal character.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.operators.series import (
    split_series,
    with_neighbours,
    with_running_aggregate,
)
from sensorframe.operators.skew import skew_join
from sensorframe.storage import enable_checkpoints

SPLIT_KEY_COLUMNS = ["file_path", "split_start"]
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
# A multiline record above this size is assumed to come from a stray opening quote.
MAX_RECORD_BYTES = 2**26


def read_quoted_csv(
    spark: SparkSession, path: str, sep: str = ",", headers: Sequence[str] | None = None
) -> DataFrame:
    """Read the columns named in `headers` (default: the first file's headers) as strings. Empty cells are null.

    Each file has its own header line, so column order may differ between files. The `_place` struct holds a record's
    `file_path` and sorts records in file order. Blank lines are skipped. Raises an error for a missing file, a
    missing header or an unclosed quote.
    """
    if len(sep) != 1 or sep in '"\r\n':
        raise ValueError(
            f"The separator must be one character, other than a quote or a line break, not {sep!r}."
        )
    enable_checkpoints(spark)
    try:
        raw_lines = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"There is no CSV file at {path}.") from error

    sep_pattern = rf"\x{{{ord(sep):X}}}"
    cell_pattern = (
        rf'((?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^{sep_pattern}]*+){sep_pattern}'
    )
    records = _merge_multiline_records(
        _mark_quoted_line_breaks(raw_lines, cell_pattern)
    )

    def extract_cells(record_col: str) -> Column:
        return F.regexp_extract_all(
            F.concat(record_col, F.lit(sep)), F.lit(cell_pattern), 1
        )

    file_headers = (
        records.groupBy("file_path")
        .agg(F.min(F.struct("_place", "record")).alias("first"))
        .select(
            "file_path",
            "first._place",
            F.transform(extract_cells("first.record"), _unquote),
        )
        .toDF("file_path", "header_place", "names")
        .checkpoint()
    )
    first_file = file_headers.orderBy("file_path").first()
    if first_file is None:
        raise FileNotFoundError(f"There is no CSV file at {path}.")
    headers = list(
        dict.fromkeys(filter(None, first_file.names)) if headers is None else headers
    )
    missing_headers = file_headers.select(
        "file_path", F.array_except(F.lit(headers), "names").alias("missing")
    )
    if (
        invalid_file := missing_headers.filter(F.size("missing") > 0)
        .orderBy("file_path")
        .first()
    ):
        raise ValueError(
            f"The header of {invalid_file.file_path} lacks {', '.join(invalid_file.missing)}."
        )

    col_indices = F.transform(
        F.lit(headers), lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    columns = (
        _unquote(F.get("cells", F.col("places")[i])).alias(name)
        for i, name in enumerate(headers)
    )
    return (
        skew_join(
            records,
            file_headers.select(
                "file_path", "header_place", col_indices.alias("places")
            ),
            ["file_path"],
        )
        .filter(F.col("_place") != F.col("header_place"))
        .withColumn("cells", extract_cells("record"))
        .select("_place", *columns)
    )


def _mark_quoted_line_breaks(raw_lines: DataFrame, cell: str) -> DataFrame:
    """Flag whether each line starts (`begins_quoted`) and ends (`ends_quoted`) inside a quoted field."""
    line = F.col("value")
    unclosed_pattern = rf'\A(?:{cell})*+"{QUOTED_TEXT_PATTERN}\z'
    state_from_outside = (line.contains('"') & line.rlike(unclosed_pattern)).cast("int")
    state_from_inside = (
        ~line.contains('"') | F.concat(F.lit('"'), line).rlike(unclosed_pattern)
    ).cast("int")

    # The quote state after a line is the parity of `flips` plus `anchor`. Until a line in the split sets the state,
    # the anchor is the split's initial state.
    split_window = Window.partitionBy(*SPLIT_KEY_COLUMNS).orderBy("seat")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    lines = (
        raw_lines.select(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("seat"),
            line,
            state_from_outside.alias("from_outside"),
            state_from_inside.alias("from_inside"),
        )
        .withColumn("flips", F.count_if(outside > inside).over(running_window))
        .withColumn(
            "anchor",
            F.last(F.when(outside == inside, outside - F.col("flips")), True).over(
                running_window
            ),
        )
        .select(
            *SPLIT_KEY_COLUMNS, "seat", line, F.struct("flips", "anchor").alias("after")
        )
        .withColumn("before", F.lag("after").over(split_window))
        .checkpoint()
    )

    splits = lines.groupBy(*SPLIT_KEY_COLUMNS).agg(
        F.max("after.flips"), F.max_by("after.anchor", "seat")
    )
    splits = split_series(
        splits.toDF(*SPLIT_KEY_COLUMNS, "flips", "anchor").checkpoint(),
        ["file_path"],
        ["split_start"],
    )
    splits = with_running_aggregate(
        splits, ["file_path"], "earlier", F.sum, F.col("flips")
    ).fillna(0, "earlier")
    splits = with_neighbours(
        splits,
        ["file_path"],
        previous={"last_anchor": F.col("anchor") - F.col("earlier")},
    )
    initial_states = splits.select(
        *SPLIT_KEY_COLUMNS,
        (F.col("earlier") + F.coalesce("last_anchor", F.lit(0))).alias("entry"),
    )

    def is_quoted(state: Column) -> Column:
        return (
            F.coalesce(state.flips, F.lit(0)) + F.coalesce(state.anchor, "entry")
        ) % 2 != 0

    return skew_join(lines, initial_states, SPLIT_KEY_COLUMNS).select(
        "file_path",
        F.struct(*SPLIT_KEY_COLUMNS, "seat").alias("_place"),
        line,
        is_quoted(F.col("before")).alias("begins_quoted"),
        is_quoted(F.col("after")).alias("ends_quoted"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline `record`. Single-line records are not shuffled."""
    is_multiline = F.col("begins_quoted") | F.col("ends_quoted")
    record_start = F.when(~F.col("begins_quoted"), F.col("_place"))
    fragments = split_series(lines.filter(is_multiline), ["file_path"], ["_place"])
    fragments = with_neighbours(
        fragments, ["file_path"], previous={"opening": record_start}
    )
    by_record = (
        fragments.withColumn("_place", F.coalesce(record_start, "opening"))
        .checkpoint()
        .groupBy("file_path", "_place")
    )

    is_unclosed = F.every("ends_quoted") | (
        F.sum(F.octet_length("value") + 1) > MAX_RECORD_BYTES
    )
    if (
        invalid_record := by_record.agg(is_unclosed.alias("is_endless"))
        .filter(F.col("is_endless"))
        .first()
    ):
        raise ValueError(
            f"A quote in {invalid_record.file_path} is not closed within {MAX_RECORD_BYTES} bytes."
        )

    merged = by_record.agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("pos", "value")))["value"], "\n"
        )
    )
    record = F.left(
        "value", F.length("value") - F.col("value").endswith("\r").cast("int")
    )
    return (
        lines.filter(~is_multiline & ~F.col("value").isin("", "\r"))
        .select("file_path", "_place", "value")
        .union(merged)
        .select("file_path", "_place", record.alias("record"))
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, rf'\A"({QUOTED_TEXT_PATTERN})"', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
