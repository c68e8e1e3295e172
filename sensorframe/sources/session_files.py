"""Landing zone ingestion: find session files among the uploads, validate them, and load them as typed samples.

An upload is a row with a `file_id`, a relative `path`, `uploaded_at` and its text `content`. Uploads are deduplicated
by path, keeping the latest. A session file is the comma-separated export of one drive: an optional preamble line, a
header line, a units line, and the data. Column order varies between files, so Spark's CSV reader cannot load them
as a single table.
"""

import json
import logging
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import DECIMAL_NUMBER_PATTERN
from sensorframe.operators.series import split_series, with_series_aggregates
from sensorframe.operators.skew import chunk_rows, skew_join
from sensorframe.sources.listing import list_files
from sensorframe.storage import (
    enable_checkpoints,
    overwrite_report_partitions,
    create_scratch_folder,
)
from sensorframe.study import EVENT_SCHEDULE, LANDING_FILES, RATE_HZ, SCENARIOS

log = logging.getLogger(__name__)

# Maps each column name to its header in the rig's CSV export.
HEADERS = {
    "time_s": "Time",
    "ecg": "ECG",
    "gsr": "GSR",
    "slider_value": "Slider_value",
    "scenario_no": "ScenarioID",
    "mode_no": "Maneuvre_ID",
    "logged_subject": "Subject_ID",
}
MEASUREMENTS = ["time_s", "ecg", "gsr", "slider_value"]
CODES = ["scenario_no", "mode_no", "logged_subject"]
SAMPLES = """
    file_id BIGINT, line_no BIGINT, subject_id BIGINT, family STRING, time_s DOUBLE, ecg DOUBLE, gsr DOUBLE,
    slider_value DOUBLE, scenario_no BIGINT, mode_no BIGINT, logged_subject BIGINT"""
# Placeholder for the subject ID in a scenario's path template.
PLACEHOLDER = "XX"

MANIFEST = "manifest.parquet"
MANIFEST_SCHEMA = (
    "file_id BIGINT, path STRING, uploaded_at TIMESTAMP_NTZ, stored_as STRING"
)
# Spark config key for the maximum size of a file that is read whole by a single task.
WHOLE_FILE_BYTES = "spark.sensorframe.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 * 2**20


class Study(NamedTuple):
    """Study configuration: scenarios, their event schedule, and the rigs' CSV headers and sampling rates."""

    scenarios: DataFrame
    schedule: DataFrame
    headers: Mapping[str, str] = HEADERS
    rates_hz: Sequence[int] = (RATE_HZ,)


def parse_study(spark: SparkSession, path: str) -> Study:
    """Load the configuration from JSON: `{"scenarios": [{...}], "events": {family: {event: [[from, until]]}}}`.

    If events overlap, the one listed first takes precedence. The optional `"headers": {column: header}` overrides
    the default CSV headers, and the optional `"rates_hz": [...]` lists the allowed sampling rates.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    scenarios = [
        (
            scenario["scenario_no"],
            str(scenario["family"]),
            scenario["path_template"],
            None if scenario.get("slack_s") is None else float(scenario["slack_s"]),
            [float(time) for time in scenario.get("event_times", [])],
        )
        for scenario in config["scenarios"]
    ]
    intervals = [
        (family, event, float(start), float(end))
        for family, events in config["events"].items()
        for event, spans in events.items()
        for start, end in spans
    ]
    schedule = [
        (entry_no, *interval) for entry_no, interval in enumerate(intervals, start=1)
    ]
    # Broadcast explicitly: Spark has no size estimate for DataFrames built from lists, and a hand-written config is small.
    return Study(
        F.broadcast(spark.createDataFrame(scenarios, SCENARIOS)),
        F.broadcast(spark.createDataFrame(schedule, EVENT_SCHEDULE)),
        {**HEADERS, **config.get("headers", {})},
        config.get("rates_hz", [RATE_HZ]),
    )


# Jobs


def ingest(
    spark: SparkSession, study: Study, input_dir: str, output_dir: str
) -> DataFrame:
    """Load the session files under `input_dir` into the `samples` table. Invalid files are quarantined in full."""
    uploads = read_landing_folder(spark, input_dir)

    files = filter_session_files(get_latest_uploads(uploads), study.scenarios)
    file_statuses, samples = load_session_files(files, uploads, study.headers)
    quarantine(file_statuses, uploads, output_dir)

    samples.write.mode("overwrite").parquet(f"{output_dir}/samples")
    return spark.read.schema(SAMPLES).parquet(f"{output_dir}/samples")


def quarantine_session_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each session file and copy the invalid ones to `quarantine` with the rejection reason."""
    output_dir = output_dir or create_scratch_folder(spark)
    uploads = spark.read.schema(LANDING_FILES).parquet(
        f"{data_dir}/landing_files.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")

    files = filter_session_files(get_latest_uploads(uploads), scenarios)
    file_statuses = _validate_files(files, _parse_lines(files, uploads, HEADERS))
    quarantine(file_statuses, uploads, output_dir)
    return file_statuses.select("file_id", "path", "status", "layout", "data_lines")


def expected_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected files for each subject's visit, showing which are missing or were re-uploaded."""
    uploads = spark.read.schema(LANDING_FILES).parquet(
        f"{data_dir}/landing_files.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")

    return list_expected_files(uploads, scenarios)


# Path matching


def get_latest_uploads(uploads: DataFrame, *columns: str) -> DataFrame:
    """Return the timestamp, ID and extra `columns` of each path's latest upload, with the path's `uploads` count."""
    latest = F.max(F.struct("uploaded_at", "file_id", *columns)).alias("newest")
    return (
        uploads.groupBy("path")
        .agg(latest, F.count("*").alias("uploads"))
        .select("path", "newest.*", "uploads")
    )


def filter_session_files(files: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Keep files that match a path template, adding the path's `subject_id` and the first matching scenario's `family`."""
    return (
        _match_templates(files, scenarios)
        .groupBy(*files.columns)
        .agg(
            F.min_by("subject", "scenario_no").cast("long").alias("subject_id"),
            F.min_by("family", "scenario_no").alias("family"),
        )
    )


def list_expected_files(uploads: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return each scenario's expected path and upload status per visit, keyed by root folder and raw subject string."""
    files = get_latest_uploads(uploads)
    all_scenarios = scenarios.agg(
        F.collect_list(F.struct("scenario_no", "family", "path_template"))
    ).scalar()
    return (
        _match_templates(files, scenarios)
        .select("root", "subject")
        .distinct()
        .withColumn("programme", all_scenarios)
        .select("root", "subject", F.inline("programme"))
        .withColumn(
            "path",
            F.concat("root", F.replace("path_template", F.lit(PLACEHOLDER), "subject")),
        )
        .join(files, "path", "left")
        .select(
            "root",
            "subject",
            "scenario_no",
            "family",
            F.col("path").alias("expected_path"),
            F.coalesce("uploads", F.lit(0)).alias("uploads"),
            F.col("file_id").isNull().alias("missing"),
            F.col("file_id").alias("latest_file_id"),
        )
    )


def _match_templates(files: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Join files to the scenarios whose template matches their path suffix, extracting the `root` prefix and `subject`.

    A suffix equals its template once digits and the placeholder are stripped, which allows an equi-join.
    """
    placeholder = F.lit(PLACEHOLDER)
    suffix = F.substring_index("path", "/", -2)
    stripped_template = F.replace("path_template", placeholder)
    join_condition = F.translate(suffix, "0123456789", "") == F.translate(
        stripped_template, "0123456789", ""
    )
    n_digits = F.try_divide(
        F.length(suffix) - F.length(stripped_template),
        F.regexp_count("path_template", placeholder),
    )
    return (
        files.join(
            scenarios.select("scenario_no", "family", "path_template"), join_condition
        )
        .withColumn(
            "subject",
            F.substr(
                suffix, F.instr("path_template", PLACEHOLDER), n_digits.cast("int")
            ),
        )
        .filter(F.col("subject").rlike(r"\A[0-9]{1,18}\z"))
        .filter(F.replace("path_template", placeholder, "subject") == suffix)
        .withColumn("root", F.left("path", F.length("path") - F.length(suffix)))
    )


# Parsing and validation


def load_session_files(
    files: DataFrame, uploads: DataFrame, headers: Mapping[str, str] = HEADERS
) -> tuple[DataFrame, DataFrame]:
    """Parse session files. Returns the files with their `status`, and the typed rows of those with status 'ok'.

    A single invalid cell rejects the whole file, so all lines are parsed and staged before any are accepted.
    """
    spark = files.sparkSession
    staging_path = f"{create_scratch_folder(spark)}/lines"
    lines = _parse_lines(files, uploads, headers)
    lines.write.parquet(staging_path)
    lines = spark.read.schema(lines.schema).parquet(staging_path)

    file_statuses = _validate_files(files, lines)
    rejected = file_statuses.filter(F.col("status") != "ok").select("file_id")
    return file_statuses, skew_join(lines, rejected, ["file_id"], "left_anti").drop(
        "layout", "has_bad_cell"
    )


def quarantine(
    file_statuses: DataFrame,
    uploads: DataFrame,
    output_dir: str,
    batch: int | None = None,
) -> None:
    """Write the files that failed validation, with their status and full content, and log a warning.

    Only the partitions of subjects in `file_statuses` are overwritten. A streaming job passes its `batch` ID instead,
    and each batch is written to its own partition.
    """
    rejected = file_statuses.filter(F.col("status") != "ok").select(
        "file_id", "subject_id", "path", "status"
    )
    contents = skew_join(uploads.drop("path", "uploaded_at"), rejected, ["file_id"])
    if batch is None:
        overwrite_report_partitions(contents, file_statuses, f"{output_dir}/quarantine")
    else:
        contents.write.mode("overwrite").parquet(
            f"{output_dir}/upload_quarantine/batch={batch}"
        )
    if example := rejected.first():
        log.warning(
            "Session files such as %s were rejected; see the quarantine in %s",
            example.path,
            output_dir,
        )


def _parse_lines(
    files: DataFrame, uploads: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Parse data lines into typed rows. `has_bad_cell` flags non-numeric measurements and non-integer codes."""
    codes = {name: parse_integer(F.col(name)) for name in CODES}
    bad_cell_conditions = [
        ~F.col(name).rlike(DECIMAL_NUMBER_PATTERN) for name in MEASUREMENTS
    ]
    bad_cell_conditions += [
        F.col(name).isNotNull() & code.isNull() for name, code in codes.items()
    ]
    return split_cells(
        files.select("file_id", "subject_id", "family"), uploads, headers
    ).select(
        "file_id",
        "line_no",
        "subject_id",
        "family",
        *(F.col(name).try_cast("double").alias(name) for name in MEASUREMENTS),
        *(code.alias(name) for name, code in codes.items()),
        "layout",
        reduce(operator.or_, bad_cell_conditions).alias("has_bad_cell"),
    )


def _validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's header line number (`layout`), `data_lines` count and validation `status`."""
    enable_checkpoints(files.sparkSession)
    status = (
        F.when(F.col("layout").isNull(), "no_header")
        .when(F.count("line_no") == 0, "no_data")
        .when(F.bool_or("has_bad_cell"), "bad_cell")
        .otherwise("ok")
    )
    validation_results = lines.groupBy("file_id", "layout").agg(
        F.when(F.col("layout").isNotNull(), F.count("line_no")).alias("data_lines"),
        status.alias("status"),
    )
    return files.join(validation_results.hint("shuffle_hash"), "file_id").checkpoint()


def split_cells(
    files: DataFrame,
    uploads: DataFrame,
    headers: Mapping[str, str],
    separator: str = ",",
    layout: int | None = None,
) -> DataFrame:
    """Split the given files into one row per data line, numbered by `line_no`, with a string column per header.

    `layout` is the header's line number. If omitted, it is detected by checking the second line and then the first
    for all required headers. Empty lines are skipped, and empty and NaN cells become null. A file without data yields
    one row with a null `line_no`.
    """
    spark = files.sparkSession
    if "head" not in uploads.columns:
        uploads = uploads.withColumns(
            {"head": F.lit(None), "lines_before": F.lit(0).cast("long")}
        )

    line1, line2 = (
        F.transform(F.split(F.get("head", n), separator), lambda name: F.trim(name))
        for n in (0, 1)
    )
    required = F.lit(list(headers.values()))
    detected = F.when(F.size(F.array_except(required, line2)) == 0, 2).when(
        F.size(F.array_except(required, line1)) == 0, 1
    )
    contents = (
        uploads.select("file_id", "content", "head", "lines_before")
        .join(files.hint("shuffle_hash"), "file_id")
        .withColumn(
            "lines",
            F.array_remove(
                F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n"), ""
            ),
        )
        .withColumn("head", F.coalesce("head", F.slice("lines", 1, 2)))
        .withColumn("layout", detected if layout is None else F.lit(layout))
        .withColumn("names", F.when(F.col("layout") == 2, line2).otherwise(line1))
    )

    # Parsing cells is the expensive step, so first split long files into chunks and repartition them across tasks.
    chunk_size = chunk_rows(spark)
    header_line = F.col("layout")
    lines_before = F.col("lines_before")
    data_start = F.greatest(header_line + 2 - lines_before, F.lit(1)).cast("int")
    has_data = header_line.isNotNull() & (F.size("lines") >= data_start)
    chunks = F.transform(
        F.when(has_data, F.sequence(data_start, F.size("lines"), F.lit(chunk_size))),
        lambda start: F.struct(
            (lines_before + start - header_line - 1).alias("first_line_no"),
            F.slice("lines", start, chunk_size).alias("share"),
        ),
    )
    col_indices = [
        (F.array_position("names", header) - 1).cast("int")
        for header in headers.values()
    ]
    file_cols = [*files.columns, "layout"]
    cells = {
        name: F.trim(F.get("cells", F.col("places")[i]))
        for i, name in enumerate(headers)
    }
    return (
        contents.select(
            *file_cols, F.array(*col_indices).alias("places"), F.inline_outer(chunks)
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            "file_id",
            "first_line_no",
        )
        .select(
            *file_cols,
            "places",
            "first_line_no",
            F.posexplode_outer("share").alias("index", "line"),
        )
        .withColumns(
            {
                "line_no": F.col("first_line_no") + F.col("index"),
                "cells": F.split("line", separator),
            }
        )
        .withColumns(cells)
        .select(
            *file_cols,
            "line_no",
            *(
                F.when(~F.col(name).isin("", "NaN"), F.col(name)).alias(name)
                for name in headers
            ),
        )
    )


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, accepting forms such as `3.0` and `3e2`. Returns null for anything else."""
    as_double = text.try_cast("double")
    as_decimal = text.try_cast("decimal(38,19)")
    return (
        F.when(
            text.rlike(r"\A[+-]?[0-9]{1,18}(?:\.0*)?\z"),
            F.substring_index(text, ".", 1).cast("long"),
        )
        .when(~text.rlike(DECIMAL_NUMBER_PATTERN), None)
        .when(text.rlike(r"\A[-+0.]+[eE]"), 0)
        .when(
            (as_double == F.rint(as_double)) & (as_decimal % 1 == 0),
            as_decimal.try_cast("long"),
        )
    )


# Reading the landing folder


def read_landing_folder(
    spark: SparkSession, folder: str, mentioning: Sequence[int] | None = None
) -> DataFrame:
    """Recursively read the CSV files under `folder` as uploads, optionally only paths containing a number in `mentioning`.

    A file's ID is a hash of its path and modification time. If the upload service keeps a manifest in the folder, the
    manifest defines the uploads instead: their IDs, paths, timestamps and relative storage paths (`stored_as`).

    A large file is split across several rows. Each holds a chunk of complete lines (`content`), its line offset
    (`lines_before`) and the file's first two lines (`head`). A zero-byte file has null content and a null timestamp.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(root):
        raise FileNotFoundError(f"The input folder {folder} does not exist.")
    has_manifest = file_system.exists(root.suffix(f"/{MANIFEST}"))
    prefix = file_system.makeQualified(root).toString().rstrip("/") + "/"
    staging_path = f"{create_scratch_folder(spark)}/uploads"

    # List files before the scan so that a file arriving in between is not mistaken for an empty one.
    existing_files = None if has_manifest else list_files(spark, folder)
    pattern = "|".join(map(str, mentioning or ()))
    uri = F.col("_metadata.file_path")
    path_filter = F.lit(True) if has_manifest else uri.rlike(pattern)
    is_small = F.col("_metadata.file_size") <= int(
        spark.conf.get(WHOLE_FILE_BYTES, str(DEFAULT_WHOLE_FILE_BYTES))
    )
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    files = spark.read.load(folder, "binaryFile", **read_options).filter(path_filter)
    listing = files.select(
        uri.alias("uri"),
        F.substr("path", F.lit(len(prefix) + 1)).alias("stored_as"),
        "modificationTime",
        is_small.alias("is_small"),
    ).checkpoint()

    contents = files.filter(is_small).select(
        uri.alias("uri"),
        F.col("content").cast("string"),
        F.lit(None).cast("array<string>").alias("head"),
        F.lit(0).cast("long").alias("lines_before"),
    )
    if listing.filter(~F.col("is_small")).count():
        lines = spark.read.text(folder, lineSep="\n", **read_options).filter(
            path_filter & ~is_small
        )
        contents = contents.unionByName(_group_lines_into_chunks(lines))

    if has_manifest:
        metadata = (
            spark.read.schema(MANIFEST_SCHEMA)
            .parquet(f"{folder}/{MANIFEST}")
            .join(listing, "stored_as", "left")
        )
    else:
        metadata = listing.select(
            "uri",
            F.xxhash64("stored_as", "modificationTime").alias("file_id"),
            F.col("stored_as").alias("path"),
            F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        )
        # File scans skip zero-byte files, so add them back.
        empty_files = existing_files.filter(F.col("path").endswith(".csv")).join(
            metadata, "path", "left_anti"
        )
        metadata = metadata.unionByName(
            empty_files.withColumn("file_id", F.xxhash64("path")),
            allowMissingColumns=True,
        )
    uploads = (
        metadata.filter(F.col("path").rlike(pattern))
        .join(contents.hint("merge"), "uri", "left")
        .select(
            "file_id",
            "path",
            "uploaded_at",
            F.make_valid_utf8("content").alias("content"),
            "head",
            "lines_before",
        )
        .fillna(0, "lines_before")
    )
    # Files may change while the job runs, so stage a snapshot to read them only once.
    uploads.write.parquet(staging_path)
    return spark.read.schema(uploads.schema).parquet(staging_path)


def _group_lines_into_chunks(text: DataFrame) -> DataFrame:
    """Number the lines read in parallel from the splits of large files and group them into ordered chunks."""
    raw_lines = text.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("seat"),
        "value",
    ).checkpoint()

    # The line reader strips the byte-order mark (BOM), while a whole-file read keeps it. Detect it by its three
    # missing bytes and restore it, so that the validation result does not depend on file size.
    boms = (
        raw_lines.groupBy("uri", "file_size")
        .agg(
            F.sum(F.octet_length("value") + 1).alias("bytes"),
            F.min(F.struct("split_start", "seat")).alias("first"),
        )
        .filter(F.col("bytes") < F.col("file_size"))
        .select("uri", "first.*", F.lit("\ufeff").alias("mark"))
    )
    lines = (
        skew_join(raw_lines, boms, ["uri", "split_start", "seat"], "left")
        .select(
            "uri",
            "split_start",
            "seat",
            F.concat_ws("", "mark", "value").alias("value"),
        )
        .filter(~F.col("value").isin("", "\r"))
    )
    numbered = split_series(lines, ["uri"], ["split_start", "seat"])

    pos = F.col("pos")
    line = F.regexp_replace("value", r"\r\z", "")
    head_aggs = {
        "first_line": F.max(F.when(pos == 0, line)),
        "second_line": F.max(F.when(pos == 1, line)),
    }
    sorted_lines = F.sort_array(F.collect_list(F.struct("pos", "value")))["value"]
    return (
        with_series_aggregates(numbered, ["uri"], head_aggs)
        .groupBy(
            "uri",
            F.array(*head_aggs).alias("head"),
            (pos - pos % chunk_rows(text.sparkSession)).alias("lines_before"),
        )
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("content"))
    )
