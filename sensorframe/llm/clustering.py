"""K-means clustering of embeddings using exact integer arithmetic on bit planes.

Components are quantised to integers and stored as two's complement bit planes: each 64-bit word holds the same bit
of 64 components. The dot product of two vectors is the sum, over all pairs of their planes, of both plane weights
times the popcount of the planes' bitwise AND. Unit vectors at the default scale take 11 words instead of 64.

With no floating-point rounding error, results are deterministic across row orders, partitionings and machines. The
planes are packed once and checkpointed. Each iteration scans them once and shuffles only per-cluster partial sums.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import is_finite
from sensorframe.storage import enable_checkpoints

DIMENSIONS = 64
QUANTISATION_SCALE = 1024
N_CLUSTERS = 8
N_ITERATIONS = 10
SEED = 3

WORD_BITS = 64
VECTORS_PER_BLOCK = 1024
# Compare vectors against this many centroids at a time, so the working set fits in the CPU cache.
CENTROID_BATCH_SIZE = 8
# Limit on total centroid components, since centroids are sent to every task and their sums are collected to the driver.
MAX_CENTROID_COMPONENTS = 2**22
# Quantised components are clipped to this magnitude so they always fit in 64 bit planes.
MAX_COMPONENT_VALUE = 2**62
INT64_MAX = 2**63 - 1

PACKED_SCHEMA = "vec_ids ARRAY<BIGINT>, n_planes INT, planes BINARY"


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's cluster and squared distance, with cluster and total inertia and a centroid hash.

    An inertia is null if it overflows BIGINT.
    """
    assignments, centroids = cluster_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    assignments = assignments.checkpoint()

    distance = F.coalesce(
        F.col("distance").cast("decimal(20, 0)"), F.lit(Decimal(INT64_MAX + 1))
    )
    inertias = (
        assignments.groupBy("cluster")
        .agg(F.sum(distance).alias("inertia"))
        .checkpoint()
    )
    total_inertia = inertias.agg(F.sum("inertia").try_cast("long")).first()[0]
    clusters = centroids.join(inertias, "cluster").select(
        "cluster",
        F.col("inertia").try_cast("long").alias("cluster_inertia"),
        F.lit(total_inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return assignments.join(F.broadcast(clusters), "cluster").select(
        *assignments.columns, *clusters.columns[1:]
    )


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int = N_CLUSTERS,
    n_iterations: int = N_ITERATIONS,
    dimensions: int = DIMENSIONS,
    scale: float = QUANTISATION_SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on `embedding`. Return each `vec_id`'s `cluster` and squared `distance`, and the `centroid` table.

    Each component x is quantised to floor(scale * x), clipped to a magnitude of 2^62. The initial centroids are the
    vectors with the lowest SHA-256 of `<seed>:<vec_id>`. Each iteration assigns every vector to its nearest centroid,
    breaking ties by lowest cluster id, and updates every centroid to the floor of its cluster's mean. Empty clusters
    keep their centroid.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. Rows are not
    deduplicated, and a null id is hashed as an empty string. Fewer vectors than `n_clusters` give fewer centroids,
    and no vectors give two empty DataFrames. A distance that overflows BIGINT is null. Other columns are ignored.
    """
    if not 0 < n_clusters * dimensions <= MAX_CENTROID_COMPONENTS or n_clusters < 1:
        raise ValueError(
            f"The centroids must have between 1 and {MAX_CENTROID_COMPONENTS} components in all."
        )
    spark = embeddings.sparkSession
    enable_checkpoints(spark)
    valid_df = embeddings.select(F.col("vec_id").cast("long"), "embedding").filter(
        _is_valid_embedding("embedding", dimensions)
    )

    sampling_key = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "vec_id"), 256)
    initial_vectors = [
        row.embedding
        for row in valid_df.orderBy(sampling_key, "embedding")
        .limit(n_clusters)
        .collect()
    ]
    centroids = quantise(np.array(initial_vectors).reshape(-1, dimensions), scale)

    packed = pack_embeddings(valid_df, dimensions, scale).checkpoint()
    for _ in range(n_iterations):
        previous_centroids = centroids
        centroids = _update_centroids(packed, centroids)
        if np.array_equal(previous_centroids, centroids):
            break

    centroid_columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(centroids.tolist(), pa.list_(pa.int64())),
    }
    return assign_clusters(packed, centroids), spark.createDataFrame(
        pa.table(centroid_columns)
    )


def pack_embeddings(
    valid_df: DataFrame, dimensions: int = DIMENSIONS, scale: float = QUANTISATION_SCALE
) -> DataFrame:
    """Pack vectors into blocks of `vec_ids` and bit `planes`, using only as many planes as each block needs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_PER_BLOCK):
                block = batch.slice(start, VECTORS_PER_BLOCK)
                planes = to_bit_planes(
                    quantise(
                        block["embedding"].flatten().to_numpy().reshape(-1, dimensions),
                        scale,
                    )
                )
                yield pa.record_batch(
                    {
                        "vec_ids": pa.ListArray.from_arrays(
                            [0, block.num_rows], block["vec_id"]
                        ),
                        "n_planes": pa.array([len(planes)], pa.int32()),
                        "planes": [planes.tobytes()],
                    }
                )

    return valid_df.select("vec_id", "embedding").mapInArrow(pack, PACKED_SCHEMA)


def assign_clusters(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each packed vector to its nearest centroid, returning `vec_id`, `cluster` and squared `distance`."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_planes = to_bit_planes(centroids)
        for vec_ids, planes in _blocks(batches):
            cluster, partial_distance = find_nearest_centroids(planes, centroid_planes)
            distance = partial_distance + bit_plane_dot_products(planes, planes)
            fits_int64 = distance <= INT64_MAX
            distance = pa.array(
                np.where(fits_int64, distance, 0).astype(np.int64), mask=~fits_int64
            )
            yield pa.record_batch(
                {
                    "vec_id": vec_ids,
                    "cluster": cluster.astype(np.int32),
                    "distance": distance,
                }
            )

    return packed.mapInArrow(assign, "vec_id BIGINT, cluster INT, distance BIGINT")


def _update_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Each task emits the count and vector sum of every cluster in its partition."""
    dimensions = centroids.shape[1]

    def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_planes = to_bit_planes(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, object)
        for _, planes in _blocks(batches):
            cluster, _ = find_nearest_centroids(planes, centroid_planes)
            sizes += np.bincount(cluster, minlength=len(sizes))
            for cluster_id in np.unique(cluster):
                sums[cluster_id] += sum_packed_vectors(
                    planes[:, cluster == cluster_id]
                )[:dimensions]
        non_empty_ids = np.flatnonzero(sizes)
        totals = pa.array(sums[non_empty_ids].tolist(), pa.list_(pa.decimal128(38)))
        yield pa.record_batch(
            {"cluster": non_empty_ids, "size": sizes[non_empty_ids], "totals": totals}
        )

    cluster_sums = (
        packed.mapInArrow(
            sum_clusters, "cluster BIGINT, size BIGINT, totals ARRAY<DECIMAL(38, 0)>"
        )
        .select("cluster", "size", F.posexplode("totals").alias("component", "total"))
        .groupBy("cluster", "component")
        .agg(F.sum("total"), F.sum("size"))
    )
    updated_centroids = centroids.copy()
    for cluster, component, total, size in cluster_sums.collect():
        updated_centroids[cluster, component] = int(total) // size
    return updated_centroids


def _is_valid_embedding(embedding: str, dimensions: int) -> Column:
    # Spark orders NaN above all numbers, so checking the min and max catches any non-finite component.
    is_complete = (F.array_size(embedding) == dimensions) & (
        F.array_size(F.array_compact(embedding)) == dimensions
    )
    return is_complete & is_finite(F.array_min(embedding), F.array_max(embedding))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for vec_ids, n_planes, planes in zip(*batch.columns, strict=True):
            words = np.frombuffer(planes.as_py(), "<u8")
            yield vec_ids.values, words.reshape(n_planes.as_py(), len(vec_ids), -1)


# Bit-plane arithmetic. The first axis is the bit (least significant to sign bit), and the last is the 64-bit word.


def quantise(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Quantise floating-point components to int64 by clipping, scaling and flooring."""
    limit = MAX_COMPONENT_VALUE / scale
    return np.floor(vectors.astype(np.float64).clip(-limit, limit) * scale).astype(
        np.int64
    )


def to_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Convert integer vectors to the minimum number of bit planes, zero-padding the last word."""
    vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % WORD_BITS)))
    n_planes = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    bits = (((vectors >> plane) & 1).astype(np.uint8) for plane in range(n_planes))
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little") for plane in bits]
    ).view("<u8")


def bit_plane_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact dot products of two bit-plane arrays, broadcasting over their middle axes.

    Uses arbitrary-precision Python integers when a squared distance derived from the products could overflow int64.
    """
    max_planes = max(len(left), len(right))
    dtype = (
        np.int64 if 4**max_planes * left.shape[-1] * WORD_BITS < INT64_MAX else object
    )
    right_weights = _bit_plane_weights(len(right), dtype)
    products = 0
    for plane, weight in zip(left, _bit_plane_weights(len(left), dtype), strict=True):
        popcounts = np.bitwise_count(plane & right).astype(dtype)
        products = products + weight * np.einsum(
            "p,p...w->...", right_weights, popcounts
        )
    return products


def find_nearest_centroids(
    planes: np.ndarray, centroid_planes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid (lowest id on ties) and squared distance minus the vector's squared norm."""
    cluster_ids, min_partial_distances = [], []
    for start in range(0, centroid_planes.shape[1], CENTROID_BATCH_SIZE):
        centroid_batch = centroid_planes[:, start : start + CENTROID_BATCH_SIZE, None]
        partial_distances = bit_plane_dot_products(
            centroid_batch, centroid_batch
        ) - 2 * bit_plane_dot_products(planes[:, None], centroid_batch)
        cluster_ids.append(start + partial_distances.argmin(axis=0))
        min_partial_distances.append(partial_distances.min(axis=0))
    nearest_index = np.argmin(min_partial_distances, axis=0), np.arange(planes.shape[1])
    return (
        np.array(cluster_ids)[nearest_index],
        np.array(min_partial_distances)[nearest_index],
    )


def sum_packed_vectors(planes: np.ndarray) -> np.ndarray:
    """Sum packed vectors element-wise, using the count of set bits per plane and component."""
    bits = np.unpackbits(
        np.ascontiguousarray(planes).view(np.uint8), axis=2, bitorder="little"
    )
    dtype = np.int64 if 2 ** len(planes) * planes.shape[1] < INT64_MAX else object
    return (
        _bit_plane_weights(len(planes), dtype)
        @ bits.sum(axis=1, dtype=np.int32).astype(dtype)
    ).astype(object)


def _bit_plane_weights(n_planes: int, dtype: type) -> np.ndarray:
    return np.array(
        [*(2**plane for plane in range(n_planes - 1)), -(2 ** (n_planes - 1))], dtype
    )
