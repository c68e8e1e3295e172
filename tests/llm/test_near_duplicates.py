"""Test SimHash and embedding near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import math
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorframe.llm import embeddings, simhash
from sensorframe.llm.linking import LINK_SCHEMA, connected_components, group_into_tiles
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_simhash_groups(texts: list[str | None]) -> tuple[list[int], list[int]]:
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    )
    return fingerprints.tolist(), reference_connected_components(
        len(texts), close_pairs
    )


@pytest.mark.parametrize("links_per_task", [2**20, 150])
def test_connected_components_on_chain_star_and_random_edges(spark, links_per_task):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((399, leaf) for leaf in range(200, 399)),
        (450, 450),
        (7, chain[0]),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    actual = connected_components(
        spark.createDataFrame(edges, LINK_SCHEMA), links_per_task
    ).collect()
    assert sorted(actual) == [
        pair
        for pair in enumerate(reference_connected_components(600, edges))
        if pair[0] != pair[1]
    ]


def test_tiles_are_bounded_and_skip_pairs_within_a_clique(spark):
    nodes_df = spark.range(5150).select(
        F.col("id").alias("node"), F.lit("one").alias("bucket")
    )
    sizes = (
        group_into_tiles(
            nodes_df, ["bucket"], 100, clique=(F.col("node") >= 150).cast("int")
        )
        .count()
        .toPandas()["count"]
    )
    assert len(sizes) == 3 + 2 * 50 and sizes.max() < 250


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_hamming_distance(max_distance):
    rng = np.random.default_rng(max_distance)
    centres = rng.integers(0, 2**64, 5, np.uint64)
    bit_flips = (
        np.packbits(rng.random((1700, 64)) < 0.03, axis=1).view(np.uint64).ravel()
    )
    fingerprints = rng.choice(centres, 1700) ^ bit_flips
    starts = rng.integers(0, 900, 1700)
    ends = rng.integers(600, 1701, 1700)

    actual = np.concatenate(
        list(
            simhash.iter_close_pairs(
                fingerprints, fingerprints, starts, ends, max_distance
            )
        ),
        axis=1,
    ).T
    in_range = (np.arange(1700) >= starts[:, None]) & (np.arange(1700) < ends[:, None])
    expected = np.argwhere(
        (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance)
        & in_range
    )
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize(
    ("n_fingerprints", "n_tables"),
    [(10**3, 5), (10**9, 15), (10**11, 35), (10**14, 70)],
)
def test_at_least_one_key_is_unchanged_by_any_four_bit_flips(n_fingerprints, n_tables):
    masks = simhash.build_key_masks(n_fingerprints, 4)
    bit_flips = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in itertools.combinations(range(44, 64), 4)
        ],
        np.uint64,
    )
    assert len(masks) == n_tables
    assert ((bit_flips[:, None] & masks) == 0).any(axis=1).all()


@pytest.mark.parametrize("slice_rows", [simhash.SLICE_ROWS, 16])
def test_simhash_groups_match_brute_force(corpus, slice_rows):
    words = generate_prose(1, 900).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        "ONE\ttwo",
        "a b c d e",
        generate_prose(2, 50_000),
        *(generate_prose(seed, 30) for seed in range(50)),
    ]
    texts += [" ".join(words[start : start + 400]) for start in range(0, 200, 2)]
    texts += [f"{generate_prose(3, 150)} ending{i % 80}" for i in range(120)]
    documents = corpus([*texts, texts[9]], [*range(len(texts)), 9])

    rows = simhash.group_near_duplicates(documents, slice_rows=slice_rows).collect()
    expected = list(zip(range(len(texts)), *reference_simhash_groups(texts)))
    unsigned_rows = [
        (doc_id, signed_hash % 2**64, component_id)
        for doc_id, signed_hash, component_id in rows
    ]
    assert sorted(unsigned_rows) == sorted([*expected, expected[9]])


def test_simhash_job_on_sample_corpus_and_empty_input(spark, corpus, sample_dir):
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    fingerprints, root_indices = reference_simhash_groups(documents.text.tolist())
    expected = zip(
        documents.doc_id,
        (f"{value:016x}" for value in fingerprints),
        documents.doc_id.iloc[root_indices],
    )
    assert sorted(simhash.simhash_components(spark, sample_dir).collect()) == list(
        expected
    )
    assert simhash.group_near_duplicates(corpus([])).collect() == []


def make_embeddings_df(spark, vectors: list, vec_ids: list | None = None):
    ids = pa.array(vec_ids or range(len(vectors)), pa.int64())
    embedding_array = pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": embedding_array, "n_links": ids, "digest": ids}
        )
    )


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(0)
    codebooks = (rng.normal(size=(6, 3)), rng.normal(size=(6, 2)))
    vectors = rng.normal(size=(50, 5))
    centroids = np.array(
        [np.r_[first, second] for first, second in itertools.product(*codebooks)]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for n_probes in (1, 4, 17, 36):
        probed_cells = embeddings.MultiIndex(codebooks, n_probes).nearest_cells(vectors)
        np.testing.assert_array_equal(probed_cells, cells_by_distance[:, :n_probes])


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(2500, 64))
    vectors = np.concatenate(
        [originals, 3 * (originals + 0.32 * rng.normal(size=originals.shape))]
    )
    actual = (
        embeddings.group_similar_vectors(make_embeddings_df(spark, list(vectors)))
        .toPandas()
        .sort_values("vec_id")
    )

    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert 1500 < expected.sum() < 4000
    assert (actual.n_links <= expected).all()
    assert actual.n_links.sum() >= 0.95 * expected.sum()


@pytest.mark.parametrize("slice_values", [embeddings.VALUES_PER_SLICE, 16 * 100])
def test_link_counts_are_exact_in_dense_clusters(spark, slice_values):
    rng = np.random.default_rng(2)
    # Two adjacent clusters, each with a dense core and sparser outer points.
    centres = rng.normal(size=16) + 0.3 * rng.normal(size=(2, 16))
    clustered = centres.repeat(200, axis=0) + rng.uniform(
        0.02, 0.25, (400, 1)
    ) * rng.normal(size=(400, 16))
    vectors = rng.permutation(
        np.concatenate(
            [clustered, clustered[:20], clustered[:5], rng.normal(size=(500, 16))]
        )
    )
    embeddings_df = make_embeddings_df(spark, list(vectors))
    actual = embeddings.group_similar_vectors(
        embeddings_df, target_recall=1, slice_values=slice_values
    )

    adjacency = reference_adjacency_matrix(vectors)
    expected = zip(
        range(len(vectors)),
        adjacency.sum(axis=1),
        reference_connected_components(len(vectors), np.argwhere(adjacency)),
    )
    assert sorted(actual.collect()) == list(expected)


def test_nearest_cells_excludes_cells_beyond_margin():
    rng = np.random.default_rng(0)
    codebooks = (rng.normal(size=(6, 3)), rng.normal(size=(6, 2)))
    vectors = rng.normal(size=(50, 5))
    centroids = np.array(
        [np.r_[first, second] for first, second in itertools.product(*codebooks)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    probed_cells = embeddings.MultiIndex(
        codebooks, n_probes=36, margin=1.5
    ).nearest_cells(vectors)
    assert [set(cells) for cells in probed_cells] == [
        set(np.flatnonzero(row <= row.min() + 1.5)) for row in distances
    ]


def test_loose_cluster_does_not_inflate_probes_or_reduce_recall(spark):
    def build_index(vectors: np.ndarray) -> embeddings.MultiIndex:
        return embeddings.fit_index(
            make_embeddings_df(spark, list(vectors)).withColumnRenamed(
                "vec_id", "node"
            ),
            0.95,
            0.97,
        )

    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    scattered = rng.normal(size=(3000, 64))
    clustered = 8 * centre / np.linalg.norm(centre) + 0.215 * rng.normal(
        size=(3000, 64)
    )
    baseline_index = build_index(scattered)
    clustered_index = build_index(np.concatenate([scattered, clustered]))
    assert math.isnan(baseline_index.recall) and clustered_index.recall >= 0.97
    assert clustered_index.mean_probes <= 1.5 * baseline_index.mean_probes

    vectors = np.concatenate(
        [clustered, scattered, scattered[:1000] + 0.3 * rng.normal(size=(1000, 64))]
    )
    actual = (
        embeddings.group_similar_vectors(make_embeddings_df(spark, list(vectors)))
        .toPandas()
        .sort_values("vec_id")
    )
    n_links = actual.n_links.to_numpy()
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (n_links <= expected).all()
    for subset in (slice(0, 3000), slice(3000, None), slice(0, None, 50)):
        assert n_links[subset].sum() >= 0.95 * expected[subset].sum() > 0


def test_cosine_threshold_is_inclusive(spark):
    vectors = [[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [1.0, -1.0, -1.0, -1.000001]]
    actual = embeddings.group_similar_vectors(
        make_embeddings_df(spark, vectors), min_cosine=0.5, target_recall=1
    )
    assert sorted(actual.collect()) == [(0, 1, 0), (1, 1, 0), (2, 0, 2)]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 1.0, 0.0],
    ] * 2
    same_direction = [
        [1.0, 2.0, 0.0],
        [1.0, 2.0, 0.0],
        [1e300, 2e300, 0.0],
        [1e-300, 2e-300, 0.0],
    ]
    others = [[-1.0, -2.0, 0.0], [1.0, 2.0], [2.0, 4.1], [1.0, 2.0, 0.0, 0.0]]
    vectors = [*invalid, *same_direction, *others]
    embeddings_df = make_embeddings_df(
        spark,
        [*vectors, same_direction[0], same_direction[0]],
        [*range(len(vectors)), 12, None],
    )

    singletons = [(vec_id, 0, vec_id) for vec_id in (*range(12), 16, 19)]
    linked = [*((vec_id, 3, 12) for vec_id in range(12, 16)), (17, 1, 17), (18, 1, 17)]
    assert sorted(embeddings.group_similar_vectors(embeddings_df).collect()) == sorted(
        [*singletons, *linked]
    )


@pytest.mark.parametrize("vectors", [[], [None], [[2.0]]])
def test_handles_at_most_one_vector(spark, vectors):
    assert embeddings.group_similar_vectors(
        make_embeddings_df(spark, vectors)
    ).collect() == [(0, 0, 0)] * len(vectors)


def test_embedding_job_on_sample_table(spark, sample_dir):
    table = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values("vec_id")
    actual = (
        embeddings.embedding_components(spark, sample_dir)
        .toPandas()
        .sort_values("vec_id")
    )
    assert (
        actual.n_links.tolist()
        == reference_adjacency_matrix(np.stack(table.embedding).astype(float))
        .sum(axis=1)
        .tolist()
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()
