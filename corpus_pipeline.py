"""Turn a raw corpus into training tokens: quality filtering, deduplication, decontamination and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the `documents`, `labels` and `benchmark` tables. Each stage writes Parquet output that the
next stage reads, so intermediate results can be inspected and an executor failure only recomputes part of one stage.

Document text is shuffled once, when it is bucketed by `doc_id`. After that, the two deduplication stages shuffle
only their deduplication results, however many there are.

Every stage except the last preserves its input columns. All stages handle duplicate rows consistently and return
empty output for empty input.
"""

import argparse
import os
import uuid
from contextlib import ExitStack
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.cli import SPARK_CONF
from sensorframe.llm import byte_bpe, decontamination, quality, repeated_lines, simhash
from sensorframe.operators.skew import skew_join
from sensorframe.storage import qualify_path, create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier. Null texts and texts with no words are dropped.

    If there are no labels, all other documents are kept. If every label is class 0, none are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~quality.is_held_out(F.col("doc_id"))
    )
    model = quality.fit_quality_model(docs, labels)
    return docs.filter(
        quality.quality_score(F.col("text"), model) >= quality.ACCEPTANCE_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank. Null texts are kept."""
    # Wrap the other columns in a struct to avoid name collisions with the operator's columns.
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = repeated_lines.remove_repeated_runs(
        docs.select("doc_id", "text", passthrough)
    )
    changed = F.size("removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))
        )
    return (
        deduplicated.filter(~changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each SimHash group. Null texts and texts with no words form a single group."""
    duplicates = (
        simhash.group_near_duplicates(docs)
        .filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
    )
    return skew_join(docs, duplicates, ["doc_id"], "left_anti").to(docs.schema)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null and empty texts are kept."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.filter(
        ~decontamination.detect_contamination(F.col("text"), benchmark)["contaminated"]
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each text, treating null as empty. SHA-256 checksums allow both steps to be verified."""
    model = byte_bpe.build_sentencepiece_model(
        Path(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    )
    return byte_bpe.encode_and_decode(docs, model).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]
# These outputs are bucketed because the next stage joins its deduplication results back to the documents.
BUCKETED_STAGES = ["quality", "line_dedup"]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each to a new numbered folder in `output_dir`, and return the tokens."""
    output_dir = output_dir or create_scratch_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with ExitStack() as cleanup:
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            result, path = (
                stage(spark, docs, sf_dir),
                f"{output_dir}/{stage_number}_{name}",
            )
            if name not in BUCKETED_STAGES:
                result.write.parquet(path)
                docs = spark.read.parquet(path)
                continue

            # Bucketing metadata requires a catalog table. It is external, so dropping it leaves the files in place.
            table = f"corpus_{name}_{uuid.uuid4().hex}"
            if name == BUCKETED_STAGES[0]:
                result = result.repartition(n_buckets, "doc_id")
            result.write.bucketBy(n_buckets, "doc_id").saveAsTable(
                table, "parquet", path=qualify_path(spark, path)
            )
            cleanup.callback(spark.sql, f"DROP TABLE {table}")
            docs = spark.table(table)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tables of the stages")
    options = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=SPARK_CONF)
        .getOrCreate()
    )
    run(session, options.data, options.output)
