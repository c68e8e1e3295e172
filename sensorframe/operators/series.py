"""Skew-tolerant window calculations over ordered series of any length.

Spark processes each window partition in a single task, which fails once one recording is a third of the table.
`split_series` therefore splits long series into chunks, and jobs add `chunk` to their window partition keys:

    df = split_series(samples, ["session_id"], ["sample_id"], before=1)
    window = Window.partitionBy("session_id", "chunk").orderBy("sample_id")
    df.withColumn("change", F.col("gsr") - F.lag("gsr").over(window)).where(F.col("own"))

Bounded window frames read overlap rows copied from adjacent chunks. For unbounded frames, use `with_neighbours`,
`with_running_aggregate` and `with_series_aggregates`, which share aggregated values between the chunks of a series.
`apply_across_chunks` runs a chain of such steps without computing chunk summaries for each one. If no series is
long, all of this reduces to one shuffle and plain windows.
"""

from collections.abc import Callable, Mapping
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.functions.columns import first_non_null, last_non_null
from sensorframe.operators.skew import (
    CHUNK_ROWS_CONF_KEY,
    DEFAULT_CHUNK_ROWS,
    chunk_rows,
    explode_range,
    skew_join,
)
from sensorframe.storage import enable_checkpoints, create_scratch_folder

MAX_UNSPLIT_ROWS = 2**20
# Windows use more than the configured shuffle partitions if each task would otherwise sort more rows than this.
ROWS_PER_WINDOW_TASK = 2**18
# Chunks are much smaller than the split threshold, so even a series just above it is spread evenly across tasks.
CHUNKS_PER_LIMIT = 4
# Tables with one narrow row per long series or per chunk are broadcast up to this many rows, and shuffled otherwise.
MAX_BROADCAST_ROWS = 500_000


def split_series(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    before: int = 0,
    after: int = 0,
    size: Column | None = None,
    uncut_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Number the rows of each series and split long series into chunks.

    Adds the zero-based `pos`, the series `length`, and `chunk`, which is 0 for an unsplit series. Each chunk also
    gets copies of the `before` preceding rows and the `after` following rows; `own` is false on these overlap rows.

    A series is long if it exceeds `spark.sensorframe.chunkRows` or, if that is unset, half the average rows per
    shuffle partition, clamped between `uncut_rows` and `MAX_UNSPLIT_ROWS`. For series that will be expanded later,
    `size` is an aggregate that estimates the final row count. Measuring sizes takes one pass over the keys, so
    checkpoint `df` first if it is expensive to compute. Keys must not be null, and `order_by` must be unique within
    a series.
    """
    spark = df.sparkSession
    sizes = df.groupBy(*keys).agg(
        (F.count("*") if size is None else size).cast("double").alias("size")
    )
    total_rows, max_size = sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    threshold = get_split_threshold(spark, total_rows, uncut_rows)
    # Sensor data compresses so well that Spark's size-based partitioning would give the windows too few tasks.
    n_partitions = None
    if total_rows > DEFAULT_CHUNK_ROWS:
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            ceil(total_rows / ROWS_PER_WINDOW_TASK),
        )
    if max_size <= threshold:
        return _union_and_number_rows(
            df.repartition(n_partitions, *keys) if n_partitions else df,
            None,
            keys,
            order_by,
        )

    enable_checkpoints(spark)
    long_keys = sizes.where(F.col("size") > threshold).select(*keys).checkpoint()
    if (
        total_rows / threshold <= MAX_BROADCAST_ROWS
        or long_keys.count() <= MAX_BROADCAST_ROWS
    ):
        long_keys = F.broadcast(long_keys)
    chunks = _split_into_chunks(
        df.join(long_keys, keys, "left_semi"),
        keys,
        order_by,
        max(threshold // CHUNKS_PER_LIMIT, 2),
    )
    return _union_and_number_rows(
        df.join(long_keys, keys, "left_anti"),
        _with_overlap_rows(chunks, before, after),
        keys,
        order_by,
        n_partitions,
    )


def get_split_threshold(
    spark: SparkSession, total_rows: float, uncut_rows: int = DEFAULT_CHUNK_ROWS
) -> int:
    """Return the maximum length of an unsplit series, given `total_rows` across all series."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(
        spark.conf.get(CHUNK_ROWS_CONF_KEY, None)
        or min(max(total_rows / n_partitions / 2, uncut_rows), MAX_UNSPLIT_ROWS)
    )


def expand_series(
    df: DataFrame, keys: list[str], order_by: list[str], first: Column, last: Column
) -> DataFrame:
    """Explode each row of split series into one row per `slot` from `first` to `last`, numbered by slot and `order_by`.

    `last` must be non-decreasing within a series. If rows share a `last` value, only the first of them may span
    additional slots, and those must be greater than the `last` of all earlier rows. This holds when each row fills
    the gap that precedes it.
    """
    numbering_cols = ["pos", "length", "own"]
    unsplit = df.where(F.col("chunk") == 0).withColumn(
        "slot", F.explode(F.sequence(first, last))
    )
    chunks = None
    if df.schema["chunk"].metadata["chunks"]:
        spans = df.where(F.col("chunk") > 0).withColumns(
            {"_first": first, "_last": last}
        )
        chunks = _expand_and_rechunk(spans.drop(*numbering_cols), keys, order_by)
    return _union_and_number_rows(
        unsplit.drop("chunk", *numbering_cols), chunks, keys, ["slot", *order_by]
    )


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    previous: Mapping[str, Column],
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the nearest non-null values from earlier rows (`previous`) and later rows (`following`) of the series.

    `df` must be `split_series` output without overlap rows.
    """
    following = following or {}
    window = Window.partitionBy(*keys, "chunk").orderBy("pos")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns({**previous, **following})
    nearest = {
        name: F.last(name, ignorenulls=True).over(preceding_window) for name in previous
    }
    # PySpark's `lead` cannot ignore nulls, and `first` over an unbounded following frame takes quadratic time.
    nearest |= {
        name: F.expr(f"lead({name}) IGNORE NULLS").over(window) for name in following
    }
    if not df.schema["chunk"].metadata["chunks"]:
        return df.withColumns(nearest)

    boundary_aggs = [last_non_null(name, "pos").alias(name) for name in previous]
    boundary_aggs += [first_non_null(name, "pos").alias(name) for name in following]
    propagated = with_neighbours(
        _summarise_chunks(df, keys, boundary_aggs),
        keys,
        {name: F.col(name) for name in previous},
        {name: F.col(name) for name in following},
    )
    merged = {
        name: F.coalesce(within_chunk, F.col("_other_chunks")[name])
        for name, within_chunk in nearest.items()
    }
    return (
        _join_chunk_summaries(df, keys, propagated, list(nearest))
        .withColumns(merged)
        .drop("_other_chunks")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: list[str],
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add the `F.sum`, `F.min` or `F.max` of `value` over all earlier rows of the series, or null if there are none.

    `df` must be `split_series` output without overlap rows.
    """
    preceding_window = (
        Window.partitionBy(*keys, "chunk")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_chunk = agg_func(value).over(preceding_window)
    prior_chunks = F.col("_other_chunks")[name]
    if not df.schema["chunk"].metadata["chunks"]:
        return df.withColumn(name, within_chunk)

    summaries = _summarise_chunks(df, keys, [agg_func(value).alias(name)])
    propagated = with_running_aggregate(summaries, keys, name, agg_func, F.col(name))
    if agg_func is F.sum:
        merged = F.coalesce(within_chunk + prior_chunks, within_chunk, prior_chunks)
    else:
        merged = {F.min: F.least, F.max: F.greatest}[agg_func](
            within_chunk, prior_chunks
        )
    return (
        _join_chunk_summaries(df, keys, propagated, [name])
        .withColumn(name, merged)
        .drop("_other_chunks")
    )


def with_series_aggregates(
    df: DataFrame, keys: list[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add series-level aggregates to each row. `df` must be `split_series` output without overlap rows."""
    window = Window.partitionBy(*keys, "chunk")
    if not df.schema["chunk"].metadata["chunks"]:
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    is_split = F.col("chunk") > 0
    agg_struct = F.struct(*(agg.alias(name) for name, agg in aggregates.items()))
    long_series_aggs = (
        df.where(is_split).groupBy(*keys).agg(agg_struct.alias("_totals"))
    )
    merged = {
        name: F.when(is_split, F.col("_totals")[name]).otherwise(agg.over(window))
        for name, agg in aggregates.items()
    }
    return (
        skew_join(df, long_series_aggs, keys, "left")
        .withColumns(merged)
        .drop("_totals")
    )


def apply_across_chunks(
    df: DataFrame,
    keys: list[str],
    markers: list[Column],
    func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run any number of chained `with_neighbours` and `with_running_aggregate` steps in one pass over the chunks.

    `markers` holds one condition per type of marker row. For each type, the result of `func` for a row may depend on
    the rows from the second-to-last marker through the next one, or through the second one at the start of a series.
    Most rows have all of this context in their own chunk. The few near chunk boundaries are recomputed as much
    shorter series. A chunk with too few markers is recomputed entirely, and long boundary series are split again.

    `df` must be `split_series` output without overlap rows. Of its numbering columns, only `pos` is returned.
    """
    df, chunk_metadata = df.drop("length", "own"), df.schema["chunk"].metadata
    if not chunk_metadata["chunks"]:
        return func(df).drop("chunk")

    # `_inner` rows do not depend on other chunks. `_core` rows are also never read by a row that does.
    pos = F.col("pos")
    inner = F.col("_inner")
    core = F.col("_core")
    marker_cols = [f"_landmarks_{i}" for i in range(len(markers))]
    marker_positions = [
        F.sort_array(F.collect_list(F.when(marker, pos))).alias(name)
        for name, marker in zip(marker_cols, markers)
    ]

    def intersect_ranges(
        lower_bounds: list[Column], upper_bounds: list[Column]
    ) -> Column:
        start, end = F.col("_start"), F.col("_end")
        return F.struct(
            F.greatest(
                start, *(F.coalesce(bound, end) for bound in lower_bounds)
            ).alias("first"),
            F.least(end, *(F.coalesce(bound, start) for bound in upper_bounds)).alias(
                "end"
            ),
        )

    inner_starts = [F.get(name, 1) for name in marker_cols]
    inner_ends = [F.try_element_at(name, F.lit(-1)) for name in marker_cols]
    core_starts = [
        F.get(F.filter(name, lambda x: x >= inner["first"]), 0) + 1
        for name in marker_cols
    ]
    core_ends = [
        F.try_element_at(F.filter(name, lambda x: x <= inner["end"]), F.lit(-2))
        for name in marker_cols
    ]
    bounds = (
        df.where(F.col("chunk") > 0)
        .groupBy(*keys, "chunk")
        .agg(
            F.min(pos).alias("_start"),
            (F.max(pos) + 1).alias("_end"),
            *marker_positions,
        )
        .withColumn("_inner", intersect_ranges(inner_starts, inner_ends))
        .select(*keys, "chunk", "_inner", intersect_ranges(core_starts, core_ends))
        .checkpoint()
        .toDF(*keys, "chunk", "_inner", "_core")
    )
    if chunk_metadata["chunks"] <= MAX_BROADCAST_ROWS:
        bounds = F.broadcast(bounds)
    flagged = df.join(bounds, [*keys, "chunk"], "left").withColumns(
        {
            name: (F.col(name)["first"] <= pos) & (pos < F.col(name)["end"])
            for name in ("_inner", "_core")
        }
    )

    boundary_df = (
        flagged.where((F.col("chunk") > 0) & ~core)
        .drop("chunk")
        .withColumnRenamed("pos", "_pos")
        .checkpoint()
    )
    boundary_df = (
        split_series(boundary_df, keys, ["_pos"])
        .withColumn("pos", F.col("_pos"))
        .select(*flagged.columns)
    )
    inner_results = func(flagged.withMetadata("chunk", {"chunks": 0})).where(
        inner.isNull() | inner
    )
    return inner_results.unionByName(func(boundary_df).where(~inner)).drop(
        "chunk", "_inner", "_core"
    )


def apply_to_chunks(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Mapping[str, Any]],
    added_schema: str,
    reach: int,
) -> DataFrame:
    """Apply `func` to each sorted chunk and append the columns declared in `added_schema`. NaN becomes null.

    Intended for sliding-window filters, which numpy computes in one pass while Spark re-aggregates every frame. A
    result may depend on rows up to `reach` positions away. `df` must be `split_series` output without overlap rows.
    """
    spark = df.sparkSession
    chunk_metadata = df.schema["chunk"].metadata
    added_fields = StructType.fromDDL(added_schema)
    arrow_schema = to_arrow_schema(added_fields)

    def append_columns(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("pos")
        columns = func(chunk)
        for field in arrow_schema:
            chunk = chunk.append_column(
                field, pa.array(columns[field.name], field.type, from_pandas=True)
            )
        return chunk

    unsplit = df.where(F.col("chunk") == 0).drop("chunk", "own")
    unsplit = unsplit.groupBy(*keys).applyInArrow(
        append_columns, StructType([*unsplit.schema, *added_fields])
    )
    unsplit = unsplit.withColumn("chunk", F.lit(0).cast("long")).withMetadata(
        "chunk", chunk_metadata
    )
    if not chunk_metadata["chunks"]:
        return unsplit

    # Materialize the chunks so that downstream chunk summaries do not recompute them.
    path = f"{create_scratch_folder(spark)}/chunks"
    padded = _with_overlap_rows(df.where(F.col("chunk") > 0), reach, reach)
    chunks = padded.groupBy(*keys, "chunk").applyInArrow(
        append_columns, StructType([*padded.schema, *added_fields])
    )
    chunks.where(F.col("own")).write.parquet(path)
    return unsplit.unionByName(spark.read.schema(unsplit.schema).parquet(path))


def _split_into_chunks(
    df: DataFrame, keys: list[str], order_by: list[str], chunk_length: int
) -> DataFrame:
    """Number and chunk long series with a range sort, adding each row's local index to its partition's offset.

    The `chunk` column metadata records the chunk length and an upper bound on the chunk count for later steps.
    """
    spark = df.sparkSession
    # Every job resamples the range boundaries, so materialize the sorted rows before counting them.
    path = f"{create_scratch_folder(spark)}/sorted"
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = sorted_df.withColumns(
        {"_task": F.spark_partition_id(), "_seat": F.monotonically_increasing_id()}
    )
    indexed.write.parquet(path)
    indexed = spark.read.schema(indexed.schema).parquet(path)

    series_window = Window.partitionBy(*keys)
    observation = Observation()
    offsets = (
        indexed.groupBy(*keys, "_task")
        .agg(F.count("*").alias("_rows"), F.min("_seat").alias("_first_seat"))
        .withColumn(
            "_earlier",
            F.sum("_rows").over(series_window.orderBy("_task")) - F.col("_rows"),
        )
        .withColumn("length", F.sum("_rows").over(series_window))
        .observe(
            observation, F.sum(F.ceil(F.col("_rows") / chunk_length)).alias("chunks")
        )
        .checkpoint()
    )
    n_chunks = observation.get["chunks"] or 0
    pos = F.col("_earlier") + F.col("_seat") - F.col("_first_seat")
    return indexed.join(
        F.broadcast(offsets) if n_chunks <= MAX_BROADCAST_ROWS else offsets,
        [*keys, "_task"],
    ).select(
        *df.columns,
        pos.alias("pos"),
        "length",
        (F.floor(pos / chunk_length) + 1).alias(
            "chunk", metadata={"chunks": n_chunks, "chunk_length": chunk_length}
        ),
        F.lit(True).alias("own"),
    )


def _expand_and_rechunk(
    spans: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Expand long series and reassign their chunks without a second global sort.

    A row's position is its index in the chunk, plus the gap slots so far, plus the expanded sizes of earlier chunks.
    """
    spark = spans.sparkSession
    chunk_metadata = spans.schema["chunk"].metadata
    chunk_length = chunk_metadata["chunk_length"]
    first = F.col("_first")
    last = F.col("_last")
    size = F.col("_size")

    # `_start` is the position of the first row with the same last slot. Later summaries read the materialized rows.
    path = f"{create_scratch_folder(spark)}/seated"
    chunk_window = Window.partitionBy(*keys, "chunk")
    indexed = (
        spans.withColumn(
            "_place", F.row_number().over(chunk_window.orderBy(last, *order_by)) - 1
        )
        .withColumn("_start", F.rank().over(chunk_window.orderBy(last)) - 1)
        .withColumn("_gaps", F.sum(last - first).over(chunk_window.orderBy(last)))
        .withColumns(
            {name: F.col(name) + F.col("_gaps") for name in ("_place", "_start")}
        )
        .drop("_gaps")
    )
    indexed.write.parquet(path)
    indexed = (
        spark.read.schema(indexed.schema)
        .parquet(path)
        .withMetadata("chunk", chunk_metadata)
    )

    chunk_aggs = [
        (F.max("_place") + 1).alias("_size"),
        F.min(last).alias("_lowest"),
        F.max(last).alias("_highest"),
    ]
    summaries = with_running_aggregate(
        _summarise_chunks(indexed, keys, chunk_aggs), keys, "_offset", F.sum, size
    )
    summaries = with_neighbours(
        summaries, keys, {"_below": F.col("_highest")}, {"_above": F.col("_lowest")}
    )
    is_oversized = size > CHUNKS_PER_LIMIT * chunk_length
    observation = Observation()
    summaries = with_series_aggregates(
        summaries, keys, {"_length": F.sum(size)}
    ).observe(
        observation,
        F.sum(F.ceil(size / chunk_length)).alias("chunks"),
        F.count_if(F.col("_below") == F.col("_lowest")).alias("tied"),
        F.count_if(is_oversized).alias("swollen"),
    )
    positioned = (
        _join_chunk_summaries(
            indexed,
            keys,
            summaries,
            ["_size", "_offset", "_below", "_above", "_length"],
        )
        .select("*", "_other_chunks.*")
        .withColumns(
            {
                name: F.col(name) + F.coalesce("_offset", F.lit(0))
                for name in ("_place", "_start")
            }
        )
        .drop("chunk", "_other_chunks")
    )

    # Break ties between rows that share a slot across a chunk boundary by sorting them as a separate series.
    if observation.get["tied"]:
        is_tied = last.eqNullSafe(F.col("_below")) | last.eqNullSafe(F.col("_above"))
        slot_keys = [*keys, "_last"]
        ties = split_series(positioned.where(is_tied).checkpoint(), slot_keys, order_by)
        ties = with_series_aggregates(ties, slot_keys, {"_opening": F.min("_start")})
        ties = ties.withColumn("_place", F.col("_opening") + F.col("pos"))
        positioned = positioned.where(~is_tied).unionByName(
            ties.select(*positioned.columns)
        )

    # Fill gaps within their partition, unless they make the chunk oversized. Those are repartitioned to avoid skew.
    needs_repartition = is_oversized & (first < last)
    expanded = positioned.where(~needs_repartition).withColumn(
        "slot", F.explode(F.sequence(first, last))
    )
    if observation.get["swollen"]:
        expanded = expanded.unionByName(
            explode_range(positioned.where(needs_repartition), "slot", first, last)
        )

    chunk_metadata = {
        "chunks": observation.get["chunks"] or 0,
        "chunk_length": chunk_length,
    }
    pos = F.when(F.col("slot") == last, F.col("_place")).otherwise(
        F.col("_start") - (last - F.col("slot"))
    )
    return expanded.select(
        *spans.drop("chunk", "_first", "_last").columns,
        "slot",
        pos.alias("pos"),
        F.col("_length").alias("length"),
        (F.floor(pos / chunk_length) + 1).alias("chunk", metadata=chunk_metadata),
        F.lit(True).alias("own"),
    )


def _with_overlap_rows(chunks: DataFrame, before: int, after: int) -> DataFrame:
    """Copy each row into every chunk that begins at most `before` rows later or ends at most `after` rows earlier."""
    chunk_metadata = chunks.schema["chunk"].metadata
    pos = F.col("pos")
    first_chunk = (
        F.floor(F.greatest(pos - after, F.lit(0)) / chunk_metadata["chunk_length"]) + 1
    )
    last_chunk = F.floor((pos + before) / chunk_metadata["chunk_length"]) + 1
    return (
        chunks.withColumn("_copy_for", F.explode(F.sequence(first_chunk, last_chunk)))
        .withColumns(
            {"own": F.col("_copy_for") == F.col("chunk"), "chunk": F.col("_copy_for")}
        )
        .withMetadata("chunk", chunk_metadata)
        .drop("_copy_for")
    )


def _union_and_number_rows(
    unsplit: DataFrame,
    chunks: DataFrame | None,
    keys: list[str],
    order_by: list[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Union the unsplit series with the chunks before numbering their rows, so that later windows need no shuffle."""
    window = Window.partitionBy(*keys, "chunk").orderBy(*order_by)
    numbering = {
        "pos": F.row_number().over(window).cast("long") - 1,
        "length": F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    df = unsplit.withColumns({"chunk": F.lit(0).cast("long"), "own": F.lit(True)})
    if chunks is None:
        return df.withColumns(numbering).withMetadata("chunk", {"chunks": 0})
    df = df.unionByName(chunks, allowMissingColumns=True)
    return (
        (df.repartition(n_partitions, *keys, "chunk") if n_partitions else df)
        .withColumns({name: F.coalesce(name, expr) for name, expr in numbering.items()})
        .withMetadata("chunk", chunks.schema["chunk"].metadata)
    )


def _summarise_chunks(
    df: DataFrame, keys: list[str], aggregates: list[Column]
) -> DataFrame:
    """Aggregate to one row per chunk. The summaries form series themselves, and are split again if too long."""
    summaries = (
        df.where(F.col("chunk") > 0)
        .groupBy(*keys, F.col("chunk").alias("_summarised"))
        .agg(*aggregates)
    )
    if df.schema["chunk"].metadata["chunks"] <= chunk_rows(df.sparkSession):
        return _union_and_number_rows(summaries, None, keys, ["_summarised"])
    return split_series(summaries.checkpoint(), keys, ["_summarised"])


def _join_chunk_summaries(
    df: DataFrame, keys: list[str], summaries: DataFrame, columns: list[str]
) -> DataFrame:
    """Left-join the given summary columns to the rows of each chunk, as the struct `_other_chunks`."""
    checkpointed = summaries.select(
        *keys, "_summarised", F.struct(*columns)
    ).checkpoint()
    lookup = checkpointed.toDF(*keys, "chunk", "_other_chunks")
    if df.schema["chunk"].metadata["chunks"] <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    return df.join(lookup, [*keys, "chunk"], "left")
