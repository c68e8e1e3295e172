"""Near-duplicate detection for embeddings using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a pair of codes identifies a grid cell. A vector is indexed in its
nearest cell, its home cell, and probes other cells within a distance margin tuned to the target recall. Vectors near
a centroid therefore probe few cells, and those near a boundary probe many. Candidate pairs are verified by exact
cosine similarity, so there may be false negatives but no false positives.

Near-duplicates of one vector may make up a large part of the table. The codebooks do not split such a dense region,
so it does not force a wider search. Vectors within half the threshold angle of its centre form a clique, so their
links to each other are counted directly, and they are verified only against vectors outside the clique.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.linking import connected_components, group_into_tiles, union_pairs
from sensorframe.operators.skew import skew_join
from sensorframe.storage import enable_checkpoints

log = logging.getLogger(__name__)

MIN_COSINE = 0.95
TARGET_RECALL = 0.97
# Maximum sample size for fitting the codebooks, and the number of sampled vectors used as queries to measure recall.
SAMPLE_ROWS = 2**15
N_RECALL_QUERIES = 2**10
HOLDOUT_MODULUS = 16

# Codebook size scales with the table, so that an average cell holds about this many vectors.
TARGET_CELL_ROWS = 64
FEWEST_CODES, MOST_CODES = 8, 4096
K_MEANS_ITERATIONS = 10
# A vector near a cell boundary may probe this multiple of the fixed probe count that would reach the target recall.
BORDER_PROBES = 2
# Maximum vector components per tile slice, and maximum entries per distance or cosine similarity matrix.
VALUES_PER_SLICE = 2**21
VALUES_PER_BLOCK = 2**21


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its component, and whether deduplication keeps it."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return group_similar_vectors(embeddings).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    slice_values: int = VALUES_PER_SLICE,
) -> DataFrame:
    """Return `n_links` and `component_id`, the lowest id in the connected component, for each `vec_id`.

    Cosine similarity on `embedding` is computed in double precision. A vector that is null, empty or zero, or has a
    null or non-finite element, has no links, and vectors of different lengths never link. Duplicate rows count as
    one vector, and rows with a null id are dropped. Empty input gives an empty result.

    Identical vectors are deduplicated before indexing and weighted by their count.
    """
    enable_checkpoints(embeddings.sparkSession)
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    hashed = embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        vector,
        F.when(
            is_valid, F.array(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
        ).alias("digest"),
    )
    id_digests = hashed.select("vec_id", "digest").distinct().checkpoint()
    digest_groups = id_digests.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    unique_vectors = (
        hashed.select(F.col("digest").alias("own_digest"), vector)
        .dropDuplicates(["own_digest"])
        .join(digest_groups, F.col("own_digest") == F.col("digest"))
        .drop("own_digest")
        .checkpoint()
    )
    if unique_vectors.isEmpty():
        return id_digests.select(
            "vec_id",
            F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").alias("component_id"),
        )

    index = fit_index(
        unique_vectors, min_cosine, target_recall, sample_rows, slice_values
    )

    @F.arrow_udf("ARRAY<INT>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        cells = index.nearest_cells(to_unit_vectors(vectors, index.dimensions))
        probe_mask = _distinct_probe_mask(cells)
        return pa.ListArray.from_arrays(
            np.concatenate([[0], probe_mask.sum(axis=1).cumsum()]), cells[probe_mask]
        )

    # Consecutive cells in a grid row form a band. Each vector is replicated once per band that it probes.
    slice_rows = max(1, slice_values // index.dimensions)
    band_cells = max(1, int(slice_rows / (TARGET_CELL_ROWS * index.mean_probes)))
    bands = F.array_distinct(
        F.transform("cells", lambda cell: cell - cell % index.n_codes % band_cells)
    )
    clique = _assign_dense_region(vector, index.crowd_centres, min_cosine).alias(
        "clique"
    )
    probes = (
        unique_vectors.select(
            "node", "copies", vector, nearest_cells(vector).alias("cells"), clique
        )
        .withColumn("dimensions", F.size(vector))
        .withColumn("band", F.explode(bands))
    )
    verified_links = group_into_tiles(
        probes, ["dimensions", "band"], slice_rows, F.col("clique")
    ).applyInArrow(
        lambda tile: _verify_tile(tile, index.n_codes, band_cells, min_cosine),
        "node BIGINT, parent BIGINT, n_links BIGINT",
    )

    # There are at most N_RECALL_QUERIES cliques, so their aggregates are safe to broadcast.
    clique_members = unique_vectors.select("node", "copies", clique).filter(
        F.col("clique") > 0
    )
    cliques = clique_members.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("size")
    )
    clique_links = clique_members.join(F.broadcast(cliques), "clique").select(
        "node", "parent", F.col("size") - F.col("copies")
    )
    links = verified_links.union(clique_links).checkpoint()

    linked_digests = (
        unique_vectors.select("digest", "node", "copies")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links), "node", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    return skew_join(id_digests, linked_digests, ["digest"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: two codebooks, probe limits, measured search statistics and dense region centres.

    A vector probes at most `n_probes` cells, each with a squared distance within `margin` of its home cell's.
    `recall` is NaN if the queries had no true pairs to measure it on.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    n_probes: int = 1
    margin: float = math.inf
    mean_probes: float = math.nan
    recall: float = math.nan
    crowd_centres: tuple[np.ndarray, ...] = ()

    @property
    def n_codes(self) -> int:
        return len(self.codebooks[0])

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells that each vector probes, nearest first, using multi-sequence traversal.

        With both halves' codes sorted by distance, each grid row is ascending. The frontier holds every row's
        first unvisited cell, and each step takes the nearest one, for all vectors at once. Once a vector exceeds
        the margin, its result is padded to `n_probes` with its home cell.
        """
        cells = np.empty((len(vectors), self.n_probes), np.int32)
        for block in _blocks(len(vectors), self.n_codes):
            distances = [
                _ranking_distances(*pair)
                for pair in zip(
                    np.array_split(vectors[block], 2, axis=1), self.codebooks
                )
            ]
            row_codes, column_codes = (
                np.argsort(half, axis=1)[:, : self.n_probes] for half in distances
            )
            row_distances = np.take_along_axis(distances[0], row_codes, axis=1)
            column_distances = np.take_along_axis(distances[1], column_codes, axis=1)
            column_distances = np.pad(
                column_distances, [(0, 0), (0, 1)], constant_values=np.inf
            )

            vector_idx = np.arange(len(row_distances))
            frontier = row_distances + column_distances[:, :1]
            next_column = np.zeros(row_distances.shape, np.int64)
            max_distance = frontier[:, 0] + self.margin
            for step in range(self.n_probes):
                row = frontier.argmin(axis=1)
                column = next_column[vector_idx, row]
                within_margin = frontier[vector_idx, row] <= max_distance
                if not within_margin.any():
                    cells[block, step:] = cells[block, :1]
                    break
                cell = (
                    row_codes[vector_idx, row] * self.n_codes
                    + column_codes[vector_idx, column]
                )
                cells[block, step] = np.where(within_margin, cell, cells[block, 0])
                next_column[vector_idx, row] += 1
                frontier[vector_idx, row] = (
                    row_distances[vector_idx, row]
                    + column_distances[vector_idx, column + 1]
                )
        return cells

    def widened(self, factor: float) -> "MultiIndex":
        """Return a copy with a larger margin and more probes, capped at the grid size."""
        n_probes = min(math.ceil(self.n_probes * factor), self.n_codes**2)
        return replace(self, n_probes=n_probes, margin=self.margin * factor**0.25)


def fit_index(
    vectors: DataFrame,
    min_cosine: float,
    target_recall: float,
    sample_rows: int = SAMPLE_ROWS,
    slice_values: int = VALUES_PER_SLICE,
) -> MultiIndex:
    """Fit the codebooks on a sample of the distinct, valid `embedding` values, and tune the number of probes.

    Probes are added until the index reaches the target recall on worst-case pairs, generated by rotating sampled
    vectors to exactly `min_cosine`. The margin is the smallest that also reaches this recall. Recall is then measured
    on real pairs by brute force, and the search is widened until it meets the target. The index uses the most common
    vector length in the sample; other vectors are truncated or padded to it. Near-duplicates count as a dense region
    if the sample suggests that they would fill half a slice.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("The target recall must lie above 0 and be at most 1.")
    n_vectors = vectors.count()
    sample_key = F.pmod(F.xxhash64("node"), F.lit(n_vectors))
    sample = (
        vectors.filter(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "node")
        .limit(sample_rows)
        .toArrow()
    )
    lengths = pc.list_value_length(sample["embedding"]).to_numpy()
    dimensions = int(np.bincount(lengths).argmax())
    sample = sample.filter(lengths == dimensions)
    points = to_unit_vectors(sample["embedding"].combine_chunks(), dimensions)

    rng = np.random.default_rng(0)
    n_codes = min(
        max(round(math.sqrt(n_vectors / TARGET_CELL_ROWS)), FEWEST_CODES),
        MOST_CODES,
        len(points),
    )
    collapsed = _collapse_dense_regions(
        points, min_cosine, fewest_members=max(2, len(points) / n_codes)
    )
    # Hold out the first points for evaluation. Training on them would leave them unusually close to a centroid.
    halves = np.array_split(collapsed[len(points) // HOLDOUT_MODULUS :], 2, axis=1)
    index = MultiIndex(tuple(_fit_k_means(half, n_codes, rng) for half in halves))

    # Pairs in a dense region are easy to find. Count each region once, so that it cannot mask misses elsewhere.
    unique_points = collapsed[
        np.sort(np.unique(collapsed, axis=0, return_index=True)[1])
    ]
    anchors = np.resize(unique_points, (N_RECALL_QUERIES, dimensions))
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    rotated = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    while (
        _is_candidate_pair(
            index.nearest_cells(anchors), index.nearest_cells(rotated)
        ).mean()
        < target_recall
    ):
        index = index.widened(1.2)
    index = _tune_margin(index.widened(BORDER_PROBES), anchors, rotated, target_recall)

    comparable = vectors.filter(F.size("embedding") == dimensions).select(
        "node", "embedding"
    )
    query_nodes = sample["node"].to_numpy()[:N_RECALL_QUERIES]
    queries = points[:N_RECALL_QUERIES]
    while (
        recall := _measure_recall(comparable, index, query_nodes, queries, min_cosine)
    ) < target_recall:
        index = index.widened(1.5)
    mean_probes = float(
        _distinct_probe_mask(index.nearest_cells(anchors)).sum(axis=1).mean()
    )
    recall_text = (
        "unmeasured, for lack of true pairs" if math.isnan(recall) else f"{recall:.3f}"
    )
    log.info(
        "A vector visits %.1f of %d cells on average. The recall is %s.",
        mean_probes,
        n_codes**2,
        recall_text,
    )
    dense_centres = _find_dense_centres(
        points,
        min_cosine,
        max(2, slice_values / dimensions / 2 * len(points) / n_vectors),
    )
    return replace(
        index, mean_probes=mean_probes, recall=recall, crowd_centres=dense_centres
    )


def _tune_margin(
    index: MultiIndex, left: np.ndarray, right: np.ndarray, target_recall: float
) -> MultiIndex:
    """Binary search for the smallest margin that reaches the target recall. Squared cell distances never exceed 8."""
    low, high = 0.0, 8.0
    while high - low > 1e-3:
        trial = replace(index, margin=(low + high) / 2)
        if (
            _is_candidate_pair(
                trial.nearest_cells(left), trial.nearest_cells(right)
            ).mean()
            < target_recall
        ):
            low = trial.margin
        else:
            high = trial.margin
    return replace(index, margin=high)


def _collapse_dense_regions(
    points: np.ndarray, min_cosine: float, fewest_members: float
) -> np.ndarray:
    """Replace the points in each dense region with its centre, so that k-means assigns it only one centroid."""
    collapsed = points.copy()
    for centre in reversed(_find_dense_centres(points, min_cosine, fewest_members)):
        collapsed[points @ centre >= min_cosine] = centre
    return collapsed


def _find_dense_centres(
    points: np.ndarray, min_cosine: float, fewest_members: float
) -> tuple[np.ndarray, ...]:
    """Find dense region centres in a random sample. Seeding from its first points suffices for large regions."""
    centres = []
    is_unassigned = np.ones(len(points), bool)
    for seed, point in enumerate(points[:N_RECALL_QUERIES]):
        is_neighbour = (
            is_unassigned & (points @ point >= min_cosine)
            if is_unassigned[seed]
            else []
        )
        if np.count_nonzero(is_neighbour) >= fewest_members:
            centres.append(
                points[is_neighbour].sum(axis=0)
                / np.linalg.norm(points[is_neighbour].sum(axis=0))
            )
            is_unassigned &= ~is_neighbour
    return tuple(centres)


def _assign_dense_region(
    vector: Column, centres: tuple[np.ndarray, ...], min_cosine: float
) -> Column:
    """Return the 1-based index of the first centre within half the threshold angle of a vector, or 0 if none is."""
    if not centres:
        return F.lit(0)
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    @F.arrow_udf("long")
    def find_first_centre(vectors: pa.Array) -> pa.Array:
        in_region = (
            to_unit_vectors(vectors, len(centres[0])) @ np.transpose(centres)
            >= half_angle_cosine
        )
        return pa.array(
            np.where(in_region.any(axis=1), in_region.argmax(axis=1) + 1, 0)
        )

    return F.when(
        F.size(vector) == len(centres[0]), find_first_centre(vector)
    ).otherwise(0)


def _fit_k_means(
    points: np.ndarray, n_codes: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialisation, which avoids placing many centroids in one dense region."""
    centres = np.empty((n_codes, points.shape[1]))
    min_sq_distances = np.full(len(points), 4.0)
    for code in range(n_codes):
        centres[code] = points[
            rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
        ]
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centres[code]) ** 2).sum(axis=1) + 1e-12
        )
    for _ in range(K_MEANS_ITERATIONS):
        codes = np.concatenate(
            [
                _ranking_distances(points[block], centres).argmin(1)
                for block in _blocks(len(points), n_codes)
            ]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(codes, minlength=n_codes)[:, None]
        np.add.at(sums, codes, points)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _measure_recall(
    vectors: DataFrame,
    index: MultiIndex,
    query_nodes: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
) -> float:
    """Return the index's recall against a brute-force search for the queries, or NaN if there are no true pairs."""
    query_cells = index.nearest_cells(queries)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_true = n_found = 0
        for batch in batches:
            for block in _blocks(len(batch), len(queries) * index.n_probes):
                points = to_unit_vectors(batch["embedding"][block], index.dimensions)
                is_match = (points @ queries.T >= min_cosine) & (
                    batch["node"][block].to_numpy()[:, None] != query_nodes
                )
                has_match = is_match.any(axis=1)
                point_idx, query_idx = np.nonzero(is_match[has_match])
                n_true += len(point_idx)
                n_found += int(
                    _is_candidate_pair(
                        index.nearest_cells(points[has_match])[point_idx],
                        query_cells[query_idx],
                    ).sum()
                )
        yield pa.record_batch({"n_true": [n_true], "n_found": [n_found]})

    n_true, n_found = (
        vectors.mapInArrow(count_pairs, "n_true BIGINT, n_found BIGINT")
        .groupBy()
        .sum()
        .first()
    )
    return n_found / n_true if n_true else math.nan


def _distinct_probe_mask(cells: np.ndarray) -> np.ndarray:
    """Return a mask of each vector's probed cells, excluding the home cell repeats that pad its row."""
    return (cells != cells[:, :1]) | (np.arange(cells.shape[1]) == 0)


def _is_candidate_pair(left_cells: np.ndarray, right_cells: np.ndarray) -> np.ndarray:
    """Return, for each pair of vectors, whether either one probes the other's home cell."""
    return (left_cells == right_cells[:, :1]).any(axis=1) | (
        right_cells == left_cells[:, :1]
    ).any(axis=1)


def _verify_tile(
    tile: pa.Table, n_codes: int, band_cells: int, min_cosine: float
) -> pa.Table:
    """Compare each cell's members with the vectors probing it; return link counts and union-find roots for the tile."""
    nodes, copies, slices, cliques = (
        tile[name].to_numpy() for name in ("node", "copies", "slice", "clique")
    )
    vectors = to_unit_vectors(
        tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    probes = tile["cells"].combine_chunks()
    probes = pc.list_slice(
        probes,
        0,
        pc.max(pc.list_value_length(probes)).as_py(),
        return_fixed_size_list=True,
    )
    cells = probes.flatten().fill_null(-1).to_numpy().reshape(len(tile), -1)
    home_cells = cells[:, 0]
    in_band = home_cells - home_cells % n_codes % band_cells == tile["band"][0].as_py()
    is_single_slice = tile["low"][0] == tile["high"][0]

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for cell, slice_id, clique in np.unique(
        np.column_stack([home_cells, slices, cliques])[in_band], axis=0
    ):
        members = np.flatnonzero(
            (home_cells == cell) & (slices == slice_id) & (cliques == clique)
        )
        to_compare = (is_single_slice | (slices != slice_id)) & (
            (clique == 0) | (cliques != clique)
        )
        candidates = np.flatnonzero((cells == cell).any(axis=1) & to_compare)
        member_vectors = vectors[members]
        member_cells = cells[members]
        for block in _blocks(len(candidates), len(members)):
            is_match = vectors[candidates[block]] @ member_vectors.T >= min_cosine
            queries = candidates[block][is_match.any(axis=1)]
            is_match = is_match[is_match.any(axis=1)]
            # Vectors that probe each other's home cell match twice. Count the pair only when the lower id is the query.
            for home_cell in np.unique(home_cells[queries]):
                in_home_cell = home_cells[queries] == home_cell
                is_mutual = (member_cells == home_cell).any(axis=1)
                is_match[in_home_cell] &= ~is_mutual | (
                    nodes[queries[in_home_cell], None] < nodes[members]
                )
            n_links[queries] += is_match @ copies[members]
            n_links[members] += copies[queries] @ is_match
            query_idx, member_idx = np.nonzero(
                is_match & (roots[queries, None] != roots[members])
            )
            union_pairs(roots, queries[query_idx], members[member_idx])

    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "parent": nodes[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def to_unit_vectors(lists: pa.Array, dimensions: int) -> np.ndarray:
    """Convert numeric lists to L2-normalised rows of a float64 matrix, truncated or zero-padded to `dimensions`."""
    padded = pc.list_slice(lists, 0, dimensions, return_fixed_size_list=True).flatten()
    matrix = padded.cast(pa.float64()).fill_null(0).to_numpy().reshape(-1, dimensions)
    # Divide by the largest component first to avoid overflow or underflow when squaring.
    matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), math.ulp(0))
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _ranking_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _blocks(n_rows: int, n_columns: int) -> list[slice]:
    step = max(1, VALUES_PER_BLOCK // n_columns)
    return [slice(start, start + step) for start in range(0, n_rows, step)]
