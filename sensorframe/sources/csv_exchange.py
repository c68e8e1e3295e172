"""CSV import and export jobs for external users and tools, including ingestion of the simulator's logs."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.functions.columns import (
    DECIMAL_NUMBER_PATTERN,
    finite,
    first_non_null,
    is_finite,
)
from sensorframe.operators.series import split_series
from sensorframe.operators.skew import chunk_rows, quote_identifier, skew_join
from sensorframe.plans.recordings import label_events, get_session_families
from sensorframe.plans.traces import ANSWERS, TRACE_FEATURES, TRACE_INPUTS
from sensorframe.sources.quoted_csv import read_quoted_csv
from sensorframe.sources.session_files import (
    get_latest_uploads,
    parse_integer,
    split_cells,
)
from sensorframe.storage import enable_checkpoints, create_scratch_folder
from sensorframe.study import (
    BASELINE_SCENARIO,
    EVENT_SCHEDULE,
    FEATURE_SAMPLES,
    LANDING_FILES,
    MERGED_TRACES,
    QUESTIONNAIRES,
    SCENARIOS,
    SENSOR_SAMPLES,
    SESSION,
    VALIDATION_SCENARIO,
)

# Export name for each scenario family.
FAMILY_GROUPS = {
    "baseline": "SCEN_00_MODE_FreeDriving",
    "6": "SCEN_06_AI",
    "X": "SCEN_X",
}
OTHER_FAMILIES = "ALL_SCENARIOS"
FAMILY_X_SCENARIOS = [1, 2]
# Limit file size: each exported file is read by a single task and should also open in a spreadsheet.
ROWS_PER_FILE = 250_000
# These options round-trip any string: nulls are written as empty cells and empty strings are quoted.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Column-to-header mapping for each of the simulator's three logs per drive, excluding the time column.
SOURCE_FILES = {
    "conditions": {
        "repetition_id": "RepetitionID",
        "scenario_no": "ScenarioID",
        "sub_id": "subID",
    },
    "signals": {"ecg": "ECG", "gsr": "GSR"},
    "errors": {"error_count": "ErrorCount"},
}
TOP_STRESS = 100
# Maximum number of salt buckets (slices) per log for a single timestamp.
MOST_SLICES = 1000

# First-study headers that differ from their column names, and the features dropped by default.
TRACE_HEADERS = {
    "scenario_no": "scenario_id",
    "offset_s": "ts_corr_time_offset",
    "event": "events",
}
FORM_HEADERS = {name: name.upper() for name in ANSWERS.values()}
DROPPED_FEATURES = tuple(name for name in TRACE_FEATURES if name not in TRACE_INPUTS)


# Exports


def export_labelled_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export event-labelled raw samples to `labelled_csv` and return per-target counts from the written files."""
    output_dir = output_dir or create_scratch_folder(spark)
    samples = spark.read.schema(SENSOR_SAMPLES).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )
    scenarios = spark.read.schema(SCENARIOS).parquet(f"{data_dir}/scenarios.parquet")
    schedule = spark.read.schema(EVENT_SCHEDULE).parquet(
        f"{data_dir}/event_schedule.parquet"
    )

    labelled = label_events(with_family_target(samples, scenarios), schedule)
    exported = export_targets(
        labelled.select(*samples.columns, "stress_event", "name"),
        f"{output_dir}/labelled_csv",
    )
    return exported.groupBy("target", "subject_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count("*").alias("samples"),
        F.count_if(F.col("stress_event") != "normal").alias("event_samples"),
        F.count_if(F.col("stress_event").isNull()).alias("unlabelled_samples"),
    )


def export_scenario_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export processed samples to `scenario_csv` and return per-target statistics from the written files."""
    output_dir = output_dir or create_scratch_folder(spark)
    features = spark.read.schema(FEATURE_SAMPLES).parquet(
        f"{data_dir}/feature_samples.parquet"
    )

    exported = export_targets(
        with_scenario_target(features), f"{output_dir}/scenario_csv"
    )
    return exported.groupBy("target", "subject_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count("*").alias("samples"),
        F.avg(finite("slider_value")).alias("mean_slider"),
        F.avg(finite("eda_tonic")).alias("mean_tonic"),
    )


def with_family_target(samples: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Add the session's `family` and a target `name` built from the subject and family group (null if no family)."""
    groups = F.create_map(
        *(F.lit(text) for entry in FAMILY_GROUPS.items() for text in entry)
    )
    name = F.format_string(
        "SUBJ_%d_%s",
        "subject_id",
        F.coalesce(groups[F.col("family")], F.lit(OTHER_FAMILIES)),
    )
    joined = skew_join(samples, get_session_families(samples, scenarios), SESSION)
    return joined.select(
        *samples.columns,
        "family",
        F.when(F.col("family").isNotNull(), name).alias("name"),
    )


def with_scenario_target(samples: DataFrame) -> DataFrame:
    """Add a target `name` from the subject and the session's first scenario and mode (null if either is missing)."""
    sessions = samples.groupBy("session_id").agg(
        first_non_null("scenario_no", "sample_id").alias("scenario"),
        first_non_null("mode_no", "sample_id").alias("mode"),
    )
    scenario = F.col("scenario")
    subject_prefix = F.concat(F.lit("SUBJ_"), "subject_id", F.lit("_"))
    name = (
        F.when(F.col("mode").isNull(), None)
        .when(
            scenario == BASELINE_SCENARIO,
            F.concat(subject_prefix, F.lit(FAMILY_GROUPS["baseline"])),
        )
        .when(
            scenario == VALIDATION_SCENARIO,
            F.concat(subject_prefix, F.lit(FAMILY_GROUPS["6"])),
        )
        .when(
            scenario.isin(FAMILY_X_SCENARIOS),
            F.concat(F.lit(FAMILY_GROUPS["X"]), F.lit("_MODE_"), "mode"),
        )
        .otherwise(F.concat(F.lit("SCEN_"), scenario, F.lit("_MODE_"), "mode"))
    )
    return skew_join(samples, sessions, SESSION).select(
        *samples.columns, name.alias("name")
    )


def export_targets(samples: DataFrame, path: str) -> DataFrame:
    """Write samples as CSV in recording order, partitioned by subject and target `name`, and read them back.

    Samples without a target are written to `<path>_set_aside`. A rerun overwrites only the partitions it has rows for.
    Rebalancing produces a single file for a small target and spreads a large one across many tasks.
    """
    samples.filter(F.col("name").isNull()).drop("name").write.mode("overwrite").parquet(
        f"{path}_set_aside"
    )

    partition_cols = ["subject", "name"]
    exportable = samples.filter(F.col("name").isNotNull()).withColumn(
        "subject", F.concat(F.lit("SUBJ_"), "subject_id")
    )
    (
        exportable.hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, "session_id", "sample_id")
        .write.mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=ROWS_PER_FILE,
            **CSV_OPTIONS,
        )
        .partitionBy(*partition_cols)
        .csv(path)
    )

    # Strings may span lines. A `nullValue` that never occurs prevents quoted empty strings from being read as null.
    has_text = any(
        dtype == "string" and name not in partition_cols
        for name, dtype in exportable.dtypes
    )
    reader = samples.sparkSession.read.schema(exportable.schema).options(
        nullValue="\0", multiLine=has_text, **CSV_OPTIONS
    )
    return reader.csv(path).withColumn("target", F.concat_ws("/", *partition_cols))


# Imports


def merge_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Full outer join each drive's three semicolon-delimited logs on time and add a placeholder stress label.

    The logs have different sampling rates, so most rows contain nulls; `missing_values` counts them per drive. Rows
    are written to `merged_csv`, partitioned by drive. The label is a hash of the folder and source line numbers, so
    it looks random but is deterministic.
    """
    enable_checkpoints(spark)
    output_dir = output_dir or create_scratch_folder(spark)
    uploads = spark.read.schema(LANDING_FILES).parquet(
        f"{data_dir}/landing_files.parquet"
    )

    join_keys = ["folder", "time_s"]
    logs = {
        kind: _parse_latest_logs(uploads, kind).checkpoint() for kind in SOURCE_FILES
    }

    # A stuck clock produces duplicate timestamps, which fan out in the join. Salt each log's rows for these skewed
    # keys into slices and join every combination of three slices separately. A log without the key has zero slices.
    counts = [F.col(kind) for kind in logs]
    n_logs_with_duplicates = sum((count > 1).cast("int") for count in counts)
    rows_per_slice = F.pow(
        F.lit(chunk_rows(spark)), 1 / F.greatest(n_logs_with_duplicates, F.lit(1))
    )
    slice_counts = F.array(
        *(
            F.least(F.ceil(count / rows_per_slice), F.lit(MOST_SLICES))
            for count in counts
        )
    )
    skewed_keys = (
        reduce(
            DataFrame.union,
            (
                log.select(*join_keys, F.lit(kind).alias("kind"))
                for kind, log in logs.items()
            ),
        )
        .groupBy(*join_keys)
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in logs))
        .filter(F.greatest(*counts) > rows_per_slice)
        .select(*join_keys, slice_counts.alias("slices"))
        .checkpoint()
    )

    def salt_log(log_kind: str) -> DataFrame:
        salted = skew_join(logs[log_kind], skewed_keys, join_keys, "left")
        salted = salted.withColumn(
            "slices", F.coalesce("slices", F.lit([0] * len(logs)))
        )
        for i, kind in enumerate(logs):
            n_slices = F.greatest(F.col("slices")[i], F.lit(1))
            salt = F.pmod(F.xxhash64(f"{kind}_line"), n_slices)
            all_salts = F.explode(F.sequence(F.lit(0), n_slices - 1))
            salted = salted.withColumn(
                f"{kind}_slice", salt if kind == log_kind else all_salts
            )
        return salted

    salted_keys = [*join_keys, "slices", *(f"{kind}_slice" for kind in logs)]
    # A slice can be empty even though its log has the timestamp, so drop the spurious unmatched rows this produces.
    match_checks = [
        F.col(f"{kind}_line").isNotNull() | (F.col("slices")[i] == 0)
        for i, kind in enumerate(logs)
    ]
    value_cols = [name for columns in SOURCE_FILES.values() for name in columns]
    line_numbers = [F.coalesce(f"{kind}_line", F.lit(0)) for kind in logs]
    merged = (
        salt_log("conditions")
        .join(salt_log("signals"), salted_keys, "full")
        .join(salt_log("errors"), salted_keys, "full")
        .filter(reduce(operator.and_, match_checks))
        .withColumn(
            "has_null",
            reduce(operator.or_, (F.col(name).isNull() for name in value_cols)),
        )
        .withColumn(
            "stress",
            F.pmod(F.xxhash64("folder", *line_numbers), TOP_STRESS + 1).cast("int"),
        )
        .select(*join_keys, *value_cols, "has_null", "stress")
    )
    merged.write.mode("overwrite").parquet(f"{output_dir}/merged_sources")
    stored = spark.read.schema(merged.schema).parquet(f"{output_dir}/merged_sources")

    # Give each drive a partition name that is valid on any file system but still recognisable and unique.
    sanitised_folder = F.regexp_replace(
        F.right("folder", F.lit(120)), "[^A-Za-z0-9._-]", "_"
    )
    (
        stored.withColumn("drive", F.concat_ws("-", sanitised_folder, F.md5("folder")))
        .hint("rebalance", "drive")
        .sortWithinPartitions("drive", "time_s")
        .write.mode("overwrite")
        .options(sep=";", **CSV_OPTIONS)
        .partitionBy("drive")
        .csv(f"{output_dir}/merged_csv")
    )
    null_counts = stored.groupBy("folder").agg(
        F.count("*").alias("merged_rows"),
        F.bool_or("has_null").alias("has_null"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"missing_{name}")
            for name in value_cols
        ),
    )
    null_counts.write.mode("overwrite").parquet(f"{output_dir}/missing_values")
    return stored


def _parse_latest_logs(uploads: DataFrame, kind: str) -> DataFrame:
    """Parse each drive's latest log of the given kind. Invalid numbers become null; rows without a time are dropped."""
    suffix = f"/sources/{kind}.csv"
    headers = {"time_s": "Time", **SOURCE_FILES[kind]}
    log_uploads = uploads.filter(F.col("path").endswith(suffix))
    files = get_latest_uploads(log_uploads).select(
        "file_id", F.left("path", F.length("path") - len(suffix)).alias("folder")
    )

    numeric_cols = []
    for name in headers:
        text = F.col(name)
        is_double = name == "time_s" or kind == "signals"
        number = (
            F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.cast("double"))
            if is_double
            else parse_integer(text)
        )
        numeric_cols.append(number.alias(name))
    lines = split_cells(files, log_uploads, headers, separator=";", layout=2)
    return lines.select(
        "folder", F.col("line_no").alias(f"{kind}_line"), *numeric_cols
    ).filter(F.col("time_s").isNotNull())


def import_first_study(
    spark: SparkSession,
    traces_path: str,
    forms_path: str,
    output_dir: str,
    drop_features: Sequence[str] = DROPPED_FEATURES,
) -> DataFrame:
    """Load the first study's comma-separated traces and semicolon-separated questionnaires.

    Both are written as typed tables, so `output_dir` can serve as the data directory for the first-study jobs.
    Returns the trace rows of participants who have a questionnaire, with the remaining `features` and the `answer`
    for the row's scenario from the participant's first questionnaire.
    """
    if unknown := sorted(set(drop_features) - set(TRACE_FEATURES)):
        raise ValueError(
            f"Cannot drop {', '.join(unknown)}: the features are {', '.join(TRACE_FEATURES)}."
        )
    tables = {
        "merged_traces": _read_csv_by_header(
            spark, traces_path, MERGED_TRACES, TRACE_HEADERS, ","
        ),
        "questionnaires": _read_csv_by_header(
            spark, forms_path, QUESTIONNAIRES, FORM_HEADERS, ";"
        ),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{output_dir}/{name}.parquet")
    traces = spark.read.schema(MERGED_TRACES).parquet(
        f"{output_dir}/merged_traces.parquet"
    )
    forms = spark.read.schema(QUESTIONNAIRES).parquet(
        f"{output_dir}/questionnaires.parquet"
    )

    first_forms = forms.groupBy("prob_id").agg(
        F.min_by(F.struct(*ANSWERS.values()), "response_id").alias("form")
    )
    features = F.array(
        *(name for name in TRACE_FEATURES if name not in drop_features)
    ).cast("array<double>")
    answer = F.coalesce(
        *(
            F.when(F.col("scenario_no") == code, F.col("form")[name])
            for code, name in ANSWERS.items()
        )
    )
    return skew_join(traces, first_forms, ["prob_id"]).select(
        "trace_id",
        "prob_id",
        "scenario_no",
        "offset_s",
        features.alias("features"),
        "event",
        answer.alias("answer"),
    )


def _read_csv_by_header(
    spark: SparkSession, path: str, schema: str, headers: Mapping[str, str], sep: str
) -> DataFrame:
    """Read the schema's columns by header name. Empty, unparseable and non-finite values become null."""
    fields = {
        headers.get(field.name, field.name): field
        for field in StructType.fromDDL(schema)
    }
    records = read_quoted_csv(spark, path, sep, list(fields))
    columns = []
    for header, field in fields.items():
        text = F.col(quote_identifier(header))
        dtype = field.dataType.simpleString()
        number = F.when(is_finite(text.try_cast("double")), text.try_cast("double"))
        value = {"string": text, "double": number}.get(
            dtype, parse_integer(F.trim(text)).try_cast(dtype)
        )
        columns.append(value.alias(field.name))
    return records.select(*columns)


def import_csv(
    spark: SparkSession, path: str, schema: str, sep: str = ",", **sources: Column
) -> DataFrame:
    """Read CSV files with a common header, such as questionnaires, and conform them to a study table's schema.

    Each column comes from its expression in `sources`, which may reference the headers and `file_path`, or else from
    the header of the same name (case-insensitive). Unmapped columns and values that cannot be cast are null. The
    schema's first column is a sequential ID assigned in file order.
    """
    records = read_quoted_csv(spark, path, sep).withColumn(
        "file_path", F.col("_place.file_path")
    )

    id_field, *fields = StructType.fromDDL(schema)
    sources = {
        header.lower(): F.col(quote_identifier(header)) for header in records.columns
    } | sources
    columns = []
    for field in fields:
        source = sources.get(field.name, F.lit(None))
        if field.dataType.simpleString() in ("int", "bigint"):
            source = parse_integer(F.trim(source.cast("string")))
        columns.append(source.try_cast(field.dataType).alias(field.name))
    typed = records.select(F.lit(0).alias("table"), "_place", *columns).checkpoint()
    numbered = split_series(typed, ["table"], ["_place"])
    return numbered.select(
        F.col("pos").alias(id_field.name), *(field.name for field in fields)
    )
