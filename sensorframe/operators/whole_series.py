"""Process series that fit in a task with a single small shuffle, and split longer series into chunks.

A window shuffles and sorts individual rows, and repeats this after every Python stage, which inflates the samples to
many times their stored size on disk. `apply_per_series` instead shuffles them once, in a compressed columnar format,
and keeps the rows of each series contiguous. `add_series_columns` then adds columns without another shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.operators.series import MAX_BROADCAST_ROWS, get_split_threshold
from sensorframe.operators.skew import DEFAULT_CHUNK_ROWS, skew_join
from sensorframe.storage import enable_checkpoints, materialize_to_parquet

# Approximate maximum rows per task, so that even the widest rows can be sorted for a write without spilling.
ROWS_PER_TASK = 2**18
# Approximate size of the batches returned to Spark, and the minimum number of rows worth starting a task for.
ROWS_PER_BATCH = 2**14


def apply_per_series(
    df: DataFrame,
    keys: list[str],
    series_fn: Callable[[pa.Table], Mapping[str, Any]],
    schema: StructType,
    chunked_fn: Callable[[DataFrame], DataFrame],
    size_expr: Column | None = None,
    colocate_by: str | None = None,
) -> DataFrame:
    """Apply `series_fn` to each short series and `chunked_fn` to all long series, returning rows with `schema`.

    `series_fn` receives the rows of one series in arbitrary order and returns its output columns, or no columns to
    drop the series. `size_expr` and the threshold for long series work as in `split_series`. Series with the same
    `colocate_by` value go to a small number of tasks, so a write partitioned by that column needs no extra shuffle.
    """
    spark = df.sparkSession
    enable_checkpoints(spark)
    observation = Observation()
    series_size = F.col("_size")
    sizes_df = (
        df.groupBy(*keys)
        .agg(
            (F.count("*") if size_expr is None else size_expr)
            .cast("double")
            .alias("_size"),
            F.min(colocate_by or keys[0]),
        )
        .toDF(*keys, "_size", "_near")
        .observe(
            observation,
            F.sum(series_size).alias("total"),
            F.max(series_size).alias("longest"),
        )
        .checkpoint()
    )
    total_size, max_size = (observation.get[name] or 0 for name in ("total", "longest"))
    split_threshold = get_split_threshold(spark, total_size)
    default_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(total_size / ROWS_PER_BATCH),
    )
    num_partitions = max(default_partitions, ceil(total_size / ROWS_PER_TASK), 1)

    chunked_df = None
    if max_size > split_threshold:
        long_keys = sizes_df.where(series_size > split_threshold).select(*keys)
        long_keys = (
            F.broadcast(long_keys)
            if total_size / split_threshold <= MAX_BROADCAST_ROWS
            else long_keys
        )
        chunked_df = chunked_fn(
            materialize_to_parquet(df.join(long_keys, keys, "left_semi"))
        ).select(*schema.names)
        df = df.join(long_keys, keys, "left_anti")

    key_hash = F.xxhash64(*keys)
    if colocate_by is None or num_partitions == 1:
        hashed_df = df.withColumn("_place", key_hash)
    else:
        short_df = sizes_df.where(series_size <= split_threshold)
        salt_counts = short_df.groupBy("_near").agg(
            F.ceil(F.sum(series_size) / DEFAULT_CHUNK_ROWS).alias("_shares")
        )
        salted_hash = (F.hash("_near") + F.pmod(key_hash, "_shares")).alias("_place")
        hashed_df = skew_join(
            df,
            short_df.join(salt_counts, "_near").select(*keys, salted_hash),
            keys,
            "left",
        )
        hashed_df = hashed_df.withColumn("_place", F.coalesce("_place", key_hash))

    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = [
            pa.ipc.open_stream(blob.as_buffer()).read_all()
            for batch in batches
            for blob in batch["parcel"]
        ]
        if tables:
            results = (
                series_fn(series)
                for series in _iter_groups(pa.concat_tables(tables), keys)
            )
            yield from _to_record_batches(
                pa.table(columns, arrow_schema) for columns in results if columns
            )

    unsplit_df = (
        hashed_df.withColumn(
            "_place", F.pmod("_place", F.lit(num_partitions)).cast("int")
        )
        .mapInArrow(_parcels, "task INT, parcel BINARY")
        .repartitionById(num_partitions, "task")
        .mapInArrow(process_partition, schema.toNullable())
    )
    if "chunk" in schema.names:
        # Using a literal lets Spark prune the unsplit series from any step that only selects chunked rows.
        metadata = (
            {"chunks": 0} if chunked_df is None else chunked_df.schema["chunk"].metadata
        )
        unsplit_df = unsplit_df.withColumn("chunk", F.lit(0).cast("long")).withMetadata(
            "chunk", metadata
        )
    return unsplit_df if chunked_df is None else unsplit_df.unionByName(chunked_df)


def add_series_columns(
    df: DataFrame,
    series_fn: Callable[[pa.Table], Mapping[str, Any]],
    added_ddl: str,
    chunked_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the columns in `added_ddl`, using `series_fn` for each unsplit series and `chunked_fn` for chunked series.

    `df` must hold split series from `apply_per_series` that have not been shuffled or stored since; other input is
    rejected. NaN is converted to null. Of the indexing columns, only `pos` is kept in the result.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def append_columns(series: pa.Table) -> pa.Table:
        columns = series_fn(series)
        base_table = series.drop_columns("length")
        new_arrays = [
            pa.array(columns[field.name], field.type, from_pandas=True)
            for field in arrow_schema
        ]
        return pa.table(
            [*base_table.columns, *new_arrays],
            [*base_table.column_names, *arrow_schema.names],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(map(append_columns, _iter_series(batches)))

    unsplit_df = df.where(F.col("chunk") == 0).drop("chunk")
    unsplit_df = unsplit_df.mapInArrow(
        process_partition,
        StructType([*unsplit_df.drop("length").schema, *added_schema]),
    )
    if not df.schema["chunk"].metadata["chunks"]:
        return unsplit_df
    return unsplit_df.unionByName(
        chunked_fn(df.where(F.col("chunk") > 0).drop("length")).select(
            *unsplit_df.columns
        )
    )


def nearest_valid_indices(is_valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the nearest valid rows at or before, and at or after, each row.

    If one side has no valid row, the other side's index is used. If no row is valid, each row maps to itself.
    """
    valid_indices = np.flatnonzero(is_valid)
    if not len(valid_indices):
        return np.arange(len(is_valid)), np.arange(len(is_valid))
    valid_count = np.cumsum(is_valid)
    return valid_indices.take(valid_count - 1, mode="clip"), valid_indices.take(
        valid_count - is_valid, mode="clip"
    )


def _parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group rows by target partition and serialize each group as a compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for table in _coalesce_tables(
        (pa.table(batch) for batch in batches), ROWS_PER_TASK
    ):
        partition_ids, blobs = [], []
        for group in _iter_groups(table, ["_place"]):
            partition_ids.append(group["_place"][0].as_py())
            group = group.drop_columns("_place")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, group.schema, options=options) as writer:
                writer.write_table(group)
            blobs.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {
                "task": pa.array(partition_ids, pa.int32()),
                "parcel": pa.array(blobs, pa.binary()),
            }
        )


def _iter_groups(table: pa.Table, keys: list[str]) -> Iterator[pa.Table]:
    table = table.combine_chunks()
    indexed = table.select(keys).append_column("_row", pa.array(np.arange(len(table))))
    group_indices = indexed.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )["_row_list"]
    return (table.take(indices.values) for indices in group_indices)


def _iter_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each contiguous series in the batches, using the `length` column to find its end."""
    error_message = "The rows of a series are no longer together and in order; do not shuffle, store or filter them."
    slices, remaining = [], 0
    for batch in batches:
        while len(batch):
            remaining = remaining or batch["length"][0].as_py()
            slices.append(batch.slice(0, remaining))
            batch = batch.slice(len(slices[-1]))
            remaining = remaining - len(slices[-1])
            if not remaining:
                series, slices = pa.Table.from_batches(slices), []
                if not np.array_equal(series["pos"].to_numpy(), np.arange(len(series))):
                    raise ValueError(error_message)
                yield series
    if slices:
        raise ValueError(error_message)


def _coalesce_tables(tables: Iterable[pa.Table], min_rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into tables of at least `min_rows` rows. The last one may be smaller."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        if (row_count := row_count + len(table)) >= min_rows:
            yield pa.concat_tables(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_tables(buffer)


def _to_record_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_tables(tables, ROWS_PER_BATCH):
        yield from table.combine_chunks().to_batches(2 * ROWS_PER_BATCH)
