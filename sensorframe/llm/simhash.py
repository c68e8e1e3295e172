"""SimHash near-duplicate detection: link documents whose 64-bit fingerprints are within a small Hamming distance.

The search is exact. The bits are split into parts, and each hash table is keyed on a combination of parts. Two close
fingerprints differ in only a few parts, so they share a bucket in at least one table (Manku et al., 2007). Within a
bucket, fingerprints are stored as bit planes, so a single word operation compares one bit across 64 fingerprints.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.linking import (
    LINK_SCHEMA,
    connected_components,
    group_into_tiles,
    union_pairs,
)
from sensorframe.operators.skew import skew_join
from sensorframe.storage import enable_checkpoints

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# Keys grow, up to MAX_KEY_PARTS parts, until uniformly distributed fingerprints would give buckets of at most this size.
TARGET_BUCKET_ROWS = 2**11
MAX_KEY_PARTS = 4
SLICE_ROWS = 2**14
# Number of shingle hashes, or comparisons of one fingerprint against a block of 64, processed per batch to bound memory.
COMPARISON_BATCH_SIZE = 2**14

ALL_LANES_MASK = np.uint64(2**64 - 1)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum `doc_id` in its near-duplicate cluster."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(documents).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum `doc_id` in its connected component).

    Null texts and texts without words have fingerprint 0 and are linked like any other. Duplicate rows are preserved,
    and empty input produces an empty result. Fingerprints are deduplicated before the search, keeping the minimum id.
    """
    enable_checkpoints(documents.sparkSession)
    fingerprinted = documents.select(
        F.col("doc_id").cast("long"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
    ).checkpoint()
    distinct_fingerprints = (
        fingerprinted.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .filter(F.col("node").isNotNull())
        .checkpoint()
    )
    n_distinct = distinct_fingerprints.count()

    # Most buckets are small, so hash many of them into each bin and let the task sort the bin by key.
    masks = build_key_masks(n_distinct, max_distance)
    n_bins = max(1, math.ceil(4 * n_distinct / slice_rows))
    binned = distinct_fingerprints.select(
        "node", "fingerprint", F.explode(F.lit(masks.view(np.int64))).alias("mask")
    ).withColumn(
        "bin",
        F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), F.lit(n_bins)
        ),
    )
    edges = group_into_tiles(binned, ["mask", "bin"], slice_rows).applyInArrow(
        lambda tile: _link_tile(tile, max_distance), LINK_SCHEMA
    )

    duplicate_components = (
        distinct_fingerprints.join(connected_components(edges), "node", "left")
        .filter((F.col("copies") > 1) | F.col("component_id").isNotNull())
        .select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    )
    return skew_join(
        fingerprinted, duplicate_components, ["fingerprint"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed BIGINT.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, including duplicates. A text shorter than `shingle_words` forms a single shingle.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), COMPARISON_BATCH_SIZE):
            bit_counts += (
                np.unpackbits(
                    hashes[start : start + COMPARISON_BATCH_SIZE].view(np.uint8)
                )
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        )

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(value.as_py() or b"") for value in texts], pa.int64()
        )

    return fingerprints(text.cast("binary"))


def build_key_masks(n_fingerprints: int, max_distance: int) -> np.ndarray:
    """Build one bit mask per hash table. Any two fingerprints within `max_distance` match under at least one mask."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must lie between 0 and 63 bits.")
    for n_key_parts in range(1, MAX_KEY_PARTS + 1):
        n_parts = max_distance + n_key_parts
        if n_fingerprints <= TARGET_BUCKET_ROWS * 2 ** (n_key_parts * (64 // n_parts)):
            break
    part_masks = [
        sum(1 << bit for bit in range(part, 64, n_parts)) for part in range(n_parts)
    ]
    return np.array(
        [
            sum(combination)
            for combination in itertools.combinations(part_masks, n_key_parts)
        ],
        np.uint64,
    )


def _link_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare fingerprints that share a key within the tile and return a spanning forest of the near-duplicates."""
    mask = tile["mask"][0].as_py() % 2**64
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    keys = fingerprints & np.uint64(mask)
    sort_order = np.argsort(keys)
    slices = tile["slice"].to_numpy()[sort_order]
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    query_rows = sort_order[slices == low]
    target_rows = sort_order[slices == high]

    ends = np.searchsorted(keys[target_rows], keys[query_rows], "right")
    starts = (
        np.arange(1, len(query_rows) + 1)
        if low == high
        else np.searchsorted(keys[target_rows], keys[query_rows], "left")
    )
    roots = np.arange(len(tile))
    for query_idx, target_idx in iter_close_pairs(
        fingerprints[query_rows],
        fingerprints[target_rows],
        starts,
        ends,
        max_distance,
        mask,
    ):
        union_pairs(roots, query_rows[query_idx], target_rows[target_idx])

    nodes = tile["node"].to_numpy()
    has_parent = nodes != nodes[roots]
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def iter_close_pairs(
    queries: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_distance: int,
    mask: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (q, t), with t in `starts[q]:ends[q]`, whose fingerprints are within `max_distance`.

    `planes[bit, block]` holds one bit of 64 targets, one per lane. The per-lane distance counters are also bit-sliced,
    with one word per counter bit. They are biased so that a lane overflows exactly when it exceeds `max_distance`.
    The bits in `mask` are expected to match, so they are compared last.
    """
    padded = np.pad(targets, (0, -len(targets) % 64)).astype("<u8")
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )
    plane_order = sorted(range(64), key=lambda bit: mask >> bit & 1)
    counter_width = max(1, max_distance.bit_length())
    counter_bias = 2**counter_width - 1 - max_distance

    n_blocks = np.where(ends > starts, (ends - 1) // 64 - starts // 64 + 1, 0)
    comparison_ends = np.cumsum(n_blocks)
    for batch_start in range(0, n_blocks.sum(), COMPARISON_BATCH_SIZE):
        comparison_idx = np.arange(
            batch_start, min(batch_start + COMPARISON_BATCH_SIZE, comparison_ends[-1])
        )
        query_idx = np.searchsorted(comparison_ends, comparison_idx, "right")
        block_idx = (
            (ends[query_idx] - 1) // 64
            + 1
            - (comparison_ends[query_idx] - comparison_idx)
        )
        active_lanes = ALL_LANES_MASK << np.maximum(
            starts[query_idx] - 64 * block_idx, 0
        ).astype(np.uint64)
        active_lanes &= ALL_LANES_MASK >> np.maximum(
            64 * (block_idx + 1) - ends[query_idx], 0
        ).astype(np.uint64)
        counters = np.zeros((counter_width, len(query_idx)), np.uint64)
        counters[
            [
                counter_bit
                for counter_bit in range(counter_width)
                if counter_bias >> counter_bit & 1
            ]
        ] = ALL_LANES_MASK

        for plane_group in itertools.batched(plane_order, 8):
            query_values = queries[query_idx]
            for plane_pair in itertools.batched(plane_group, 2):
                # Carry-save adder: add both planes' mismatches to the lowest counter bit, producing a single carry.
                a, b = (
                    planes[bit, block_idx] ^ -(query_values >> bit & 1)
                    for bit in plane_pair
                )
                carry = (a & b) | ((a ^ b) & counters[0])
                counters[0] ^= a ^ b
                for counter_bit in counters[1:]:
                    counter_bit ^= carry
                    carry &= ~counter_bit
                active_lanes &= ~carry
            is_active = active_lanes != 0
            query_idx, block_idx, active_lanes, counters = (
                query_idx[is_active],
                block_idx[is_active],
                active_lanes[is_active],
                counters[:, is_active],
            )

        matched_lanes = np.flatnonzero(
            np.unpackbits(active_lanes.astype("<u8").view(np.uint8), bitorder="little")
        )
        yield query_idx[matched_lanes // 64], 64 * block_idx[
            matched_lanes // 64
        ] + matched_lanes % 64
