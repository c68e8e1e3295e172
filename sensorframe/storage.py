"""Storage helpers. Intermediate results go to the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Table readers ignore files whose names start with an underscore.
REPAIR_MARKER = "_mended"
# Parquet v2 delta-encodes increasing ids, which makes their storage cost negligible.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_parent_folder: ContextVar[str | None] = ContextVar(
    "enclosing_folder", default=None
)


def enable_checkpoints(spark: SparkSession) -> str:
    """Point `DataFrame.checkpoint` at the folder named by `spark.checkpoint.dir`, and return that folder.

    Only a local session may leave the setting out, and gets a temporary folder instead.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sensorframe-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted on application exit or with the enclosing `temporary_folder`."""
    folder = f"{_scratch_parent_folder.get() or enable_checkpoints(spark)}/scratch-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    if not _scratch_parent_folder.get():
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit, along with any scratch folders created inside the block."""
    folder = create_scratch_folder(spark)
    token = _scratch_parent_folder.set(folder)
    try:
        yield folder
    finally:
        _scratch_parent_folder.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch folder and read it back. Samples are far smaller as Parquet than as a checkpoint."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A relative table location would resolve against the warehouse directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def read_if_present(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in `df`. Intended for tables with few rows per partition.

    Opening files dominates the cost, so repartition explicitly: Spark would otherwise write them all in one task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(num_partitions, *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partition_cols).parquet(path)


def overwrite_report_partitions(
    findings: DataFrame, checked_subjects: DataFrame, path: str
) -> bool:
    """Overwrite the report partitions of `checked_subjects` only, and return whether there are any findings.

    Dynamic partition overwrite replaces only partitions that receive rows. Subjects whose previous findings are all
    resolved therefore get a hidden, timestamped marker file instead, in a single write for all of them. Parquet
    readers then see only the unresolved findings.
    """

    def create_partitioned_writer(df: DataFrame) -> DataFrameWriter:
        return (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("subject_id")
        )

    spark = findings.sparkSession
    enable_checkpoints(spark)
    is_rerun = exists(spark, path)
    findings = findings.hint("rebalance", "subject_id").checkpoint()
    create_partitioned_writer(findings).parquet(path)
    has_findings = not findings.isEmpty()

    if is_rerun:
        reported_subjects = (
            spark.read.schema(findings.schema)
            .parquet(path)
            .select("subject_id")
            .distinct()
        )
        clean_subjects = checked_subjects.select("subject_id").subtract(
            findings.select("subject_id").distinct()
        )
        markers = (
            reported_subjects.intersect(clean_subjects)
            .checkpoint()
            .withColumn("mended_at", F.current_timestamp())
        )
        create_partitioned_writer(markers).option(
            "mapreduce.output.basename", REPAIR_MARKER
        ).json(path)
        # The report may now have no data files. Write an empty one so that readers can still infer the schema.
        if (
            not has_findings
            and (min_subject_id := markers.agg(F.min("subject_id")).first()[0])
            is not None
        ):
            findings.drop("subject_id").limit(0).write.mode("append").parquet(
                f"{path}/subject_id={min_subject_id}"
            )
    return has_findings
