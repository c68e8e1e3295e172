"""Line deduplication: remove runs of lines that occur earlier in the corpus, such as footers and copied passages.

A run qualifies if it has at least three lines or at least 50 characters in total. A single short line, such as a
closing bracket or "Yes.", is therefore never treated as a duplicate on its own.

Runs are found by winnowing (Schleimer et al., 2003). Each window is the shortest qualifying run starting at a given
line, and its minimum line hash is a fingerprint. All copies of a run select the same fingerprint, so only the lines
around duplicate fingerprints need to be compared. The search shuffles hashes rather than text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators.skew import skew_join
from sensorframe.storage import enable_checkpoints

MIN_RUN_LINES = 3
MIN_RUN_CHARACTERS = 50
TRIM_CHARS = " \t\r"


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its repeated runs of lines removed, along with the removed line numbers."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return remove_repeated_runs(documents).withColumn(
        "n_removed", F.size("removed_lines").cast("long")
    )


def remove_repeated_runs(
    documents: DataFrame,
    min_run_lines: int = MIN_RUN_LINES,
    min_run_characters: int = MIN_RUN_CHARACTERS,
) -> DataFrame:
    """Remove repeated runs from `text` and list their zero-based line numbers in `removed_lines`.

    All rows and other columns are preserved; an existing `removed_lines` column is overwritten. A text becomes empty
    if all its lines are removed, and a null text stays null. See `find_repeated_lines` for the matching rules.
    """
    removals = (
        find_repeated_lines(documents, min_run_lines, min_run_characters)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("line_no")).alias("removed_lines"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per line.
    deduplicated_text = F.transform(
        F.array(F.split("text", "\n")), join_remaining_lines
    )[0]
    return (
        skew_join(documents.drop("removed_lines"), removals, ["doc_id"], "left")
        .withColumn(
            "text",
            F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
                deduplicated_text
            ),
        )
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
    )


def find_repeated_lines(
    documents: DataFrame,
    min_run_lines: int = MIN_RUN_LINES,
    min_run_characters: int = MIN_RUN_CHARACTERS,
) -> DataFrame:
    """Return the `doc_id` and `line_no` of every line in a qualifying run that also starts at an earlier position.

    Positions are ordered by `doc_id`, then by line number, so duplicates within a document are included and the
    first occurrence of a line is always kept. Leading and trailing spaces, tabs and carriage returns are ignored.
    Blank lines are skipped and do not break a run. A line may appear more than once in the result.

    Null and empty texts have no lines. Duplicate rows share a position, so they are not treated as copies of each
    other. Rows with a null `doc_id` are ignored. Empty input produces an empty result.
    """
    enable_checkpoints(documents.sparkSession)

    def meets_threshold(n_lines: Column, n_characters: Column) -> Column:
        return (n_lines >= min_run_lines) | (n_characters >= min_run_characters)

    def build_line_struct(line: Column, line_no: Column) -> Column:
        return F.struct(
            line_no.alias("no"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("size"),
        )

    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(TRIM_CHARS))
    )
    line_hashes = (
        documents.filter(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            F.filter(
                F.transform(trimmed_lines, build_line_struct),
                lambda line: line.size > 0,
            ).alias("lines"),
        )
        .checkpoint()
    )

    # Winnowing: find the index of the minimum hash in the window starting at each line. Ties go to the rightmost.
    def find_min_hash_index(_: Column, start: Column) -> Column:
        def extend_window(acc: Column, line: Column) -> Column:
            min_hash = F.least(acc.lowest, line.hash)
            min_index = F.when(line.hash == min_hash, start + acc.n_lines).otherwise(
                acc.at
            )
            extended = F.struct(
                acc.n_lines + 1, acc.size + line.size, min_hash, min_index
            ).cast(state_schema)
            return F.when(meets_threshold(acc.n_lines, acc.size), acc).otherwise(
                extended
            )

        state_schema = "STRUCT<n_lines: INT, size: INT, lowest: BIGINT, at: INT>"
        initial_state = F.struct(F.lit(0), F.lit(0), F.lit(None), F.lit(None)).cast(
            state_schema
        )
        lookahead = F.slice("lines", start + 1, min_run_lines)
        return F.aggregate(
            lookahead,
            initial_state,
            extend_window,
            lambda acc: F.when(meets_threshold(acc.n_lines, acc.size), acc.at),
        )

    # Attach enough context lines to each fingerprint to cover any minimal run that contains it.
    def build_fingerprint_struct(index: Column) -> Column:
        n_before = F.least(index, F.lit(min_run_lines - 1))
        context = F.slice("lines", index - n_before + 1, n_before + min_run_lines)
        return F.struct(
            F.col("lines")[index].hash.alias("fingerprint"),
            n_before.alias("before"),
            context.alias("around"),
        )

    fingerprint_indexes = F.array_distinct(
        F.array_compact(F.transform("lines", find_min_hash_index))
    )
    fingerprints = line_hashes.select(
        "doc_id", F.inline(F.transform(fingerprint_indexes, build_fingerprint_struct))
    )
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    matches = skew_join(
        fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )

    # Extend each match in both directions until the run qualifies. Longer repeats are covered by overlapping runs.
    candidate_spans = [
        F.struct(F.lit(lookback).alias("back"), F.lit(n_lines).alias("n_lines"))
        for n_lines in range(1, min_run_lines + 1)
        for lookback in range(n_lines)
    ]
    n_lines = F.col("n_lines")
    size = F.col("size")
    first_line = F.get("run", 0)
    last_line = F.try_element_at("run", F.lit(-1))
    runs = (
        matches.select(
            "doc_id", "before", "around", F.inline(F.array(*candidate_spans))
        )
        .filter(
            (F.col("back") <= F.col("before"))
            & (F.col("before") - F.col("back") + n_lines <= F.size("around"))
        )
        .withColumn(
            "run",
            F.slice(
                "around",
                F.greatest(F.col("before") - F.col("back"), F.lit(0)) + 1,
                n_lines,
            ),
        )
        .withColumn("size", F.aggregate("run.size", F.lit(0), lambda acc, x: acc + x))
        .filter(
            meets_threshold(n_lines, size)
            & ~meets_threshold(
                n_lines - 1, size - F.greatest(first_line.size, last_line.size)
            )
        )
        .select(
            F.xxhash64("run.hash").alias("hash"),
            "size",
            F.struct("doc_id", first_line.no.alias("line_no")).alias("place"),
            F.col("run.no").alias("line_nos"),
        )
        .checkpoint()
    )

    # Group identical runs to avoid pairwise comparison. Including `place` in the join key prevents skew on common runs.
    first_occurrences = runs.groupBy("hash", "size").agg(F.min("place").alias("place"))
    duplicate_runs = runs.join(
        first_occurrences, ["hash", "size", "place"], "left_anti"
    )
    return duplicate_runs.select("place.doc_id", F.explode("line_nos").alias("line_no"))
