"""Shared helpers for near-duplicate search: splitting skewed buckets into tiles, and finding connected components.

A group of near-duplicates may contain a large fraction of all rows, so its pairs are never materialised. Each tile
emits only enough links to keep its rows connected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sensorframe.operators.skew import skew_join
from sensorframe.storage import enable_checkpoints

LINKS_PER_TASK = 2**20
LINK_SCHEMA = "node BIGINT, parent BIGINT"


def group_into_tiles(
    df: DataFrame, keys: list[str], slice_rows: int, clique: Column | None = None
) -> GroupedData:
    """Group rows so that any two with equal keys share a group, keeping groups to about `2 * slice_rows` rows at most.

    A skewed bucket is split into slices by a hash of `node`, and each pair of slices `low <= high` forms a group.
    Callers should compare two rows if their `slice` differs or the group has only one slice. This holds in exactly
    one group per pair.

    Rows with the same positive `clique` are known to be linked and need no comparison. They get dedicated slices,
    which are paired only with slices outside the clique, so work is linear rather than quadratic in clique size.
    """
    df = df.withColumn("clique", F.lit(0) if clique is None else clique)
    bucket_window = Window.partitionBy(*keys)
    skewed_buckets = (
        df.groupBy(*keys, "clique")
        .count()
        .withColumns(
            {
                "n_slices": F.ceil(F.col("count") / slice_rows),
                "count": F.sum("count").over(bucket_window),
            }
        )
        .withColumn(
            "first",
            F.sum("n_slices").over(bucket_window.orderBy("clique")) - F.col("n_slices"),
        )
        .withColumn("total", F.sum("n_slices").over(bucket_window))
        .filter(F.col("count") > slice_rows)
        .drop("count")
    )
    first_slice = F.col("first")
    partner_idx = F.col("place")
    n_skipped = F.when(F.col("clique") > 0, F.col("n_slices")).otherwise(0)
    n_partners = F.col("total") - n_skipped
    return (
        skew_join(df, skewed_buckets, [*keys, "clique"], "left")
        .fillna({"first": 0, "n_slices": 0, "total": 1})
        .withColumn(
            "slice",
            first_slice + F.pmod(F.xxhash64("node"), F.greatest("n_slices", F.lit(1))),
        )
        .withColumn(
            "place",
            F.explode(F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))),
        )
        .withColumn(
            "partner",
            F.when(partner_idx < first_slice, partner_idx).otherwise(
                partner_idx + n_skipped
            ),
        )
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .drop("n_slices", "first", "total", "place", "partner")
        .groupBy(*keys, "low", "high")
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorised union-find in place. On entry and exit, `roots[i]` is the lowest index in the set containing i."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` with its `component_id`, the lowest id reachable over the `node`-`parent` links.

    The lowest node of each component is omitted. In each iteration, every task contracts about `links_per_task`
    links into star graphs, then pointer jumping moves each node to its grandparent. Links are partitioned by their
    higher endpoint, so the centre of a large star does not skew them into one task.
    """
    enable_checkpoints(links.sparkSession)
    pointers = links.select("node", "parent").checkpoint()
    partition_keys = ["node", "parent"]
    while True:
        n_tasks = max(1, math.ceil(pointers.count() / links_per_task))
        stars = (
            pointers.groupBy(F.pmod(F.xxhash64(*partition_keys), F.lit(n_tasks)))
            .applyInArrow(_contract_to_stars, LINK_SCHEMA)
            .checkpoint()
        )
        if n_tasks == 1:
            return stars.withColumnRenamed("parent", "component_id")

        grandparents = stars.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent"), F.count("*").alias("n_parents")
        )
        joined = skew_join(
            stars, grandparents.drop("n_parents"), ["parent"], "left"
        ).checkpoint()
        if (
            joined.filter(F.col("grandparent").isNotNull()).isEmpty()
            and grandparents.filter(F.col("n_parents") > 1).isEmpty()
        ):
            return stars.withColumnRenamed("parent", "component_id")
        pointers = joined.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        partition_keys = ["node"]


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_pairs(roots, *node_indices.reshape(endpoints.shape))
    is_leaf = nodes != nodes[roots]
    return pa.table({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})
