"""Test source mixing against iterative target redistribution and sequential Sainte-Lague apportionment."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorframe.llm.mixing import mix_sources, mixed_corpus
from sensorframe.operators.skew import BROADCAST_BYTES_CONF_KEY, CHUNK_ROWS_CONF_KEY

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
CONFLICTING_COLUMN_NAMES = (
    "size",
    "source_key",
    "weight",
    "target",
    "taken",
    "block",
    "seat",
    "pos",
    "chunk",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_source_stats(rows: list[tuple]) -> tuple[dict, dict]:
    """Return the word count and weight of each source, ordered by source name with nulls last."""
    sources = sorted(
        {source for _, source, _ in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(
            len(split_words(text))
            for _, row_source, text in rows
            if row_source == source
        )
        for source in sources
    }
    return sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}


def reference_target_sizes(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def reference_seat_allocation(
    sizes: dict, weights: dict, block_words: int, n_seats: int
) -> list:
    """Return the source assigned to each seat (output block) by the Sainte-Lague method."""
    seat_counts, assignments = Counter(), []
    for _ in range(n_seats):
        eligible = [
            source
            for source in sizes
            if seat_counts[source] * block_words < 3 * sizes[source]
        ]
        assignments.append(
            max(
                eligible,
                key=lambda source: Fraction(
                    weights[source], 2 * seat_counts[source] + 1
                ),
            )
        )
        seat_counts[assignments[-1]] += 1
    return assignments


def make_edge_case_rows() -> list[tuple]:
    counts = {
        "a": 3,
        "b": 400,
        "c": 60,
        "é": 25,
        "\U0001f600": 90,
        "\uffff": 40,
        "": 1,
        None: 30,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, " ".join(f"{n}.{k}" for k in range(n * 37 % 90)))
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (900, "void", None),
        (901, "void", " \t\n"),
        (902, "c", "a\xa0b\x0bc\n"),
        (None, "c", "no id"),
    ]
    return [
        *rows,
        *edge_cases,
        (903, "b", "long " * 20_000),
        rows[5],
        rows[5],
        (5, "b", "same id"),
    ]


@pytest.mark.parametrize(
    "settings", [{}, {CHUNK_ROWS_CONF_KEY: 300, BROADCAST_BYTES_CONF_KEY: -1}]
)
def test_quotas_match_sequential_apportionment(session_with, settings):
    rows = make_edge_case_rows()
    documents = session_with(settings).createDataFrame(rows, DOCUMENTS_SCHEMA)
    mix = mix_sources(
        documents.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("junk"))),
        [5, 2, 1],
        shard_blocks=500,
    )
    sizes, weights = reference_source_stats(rows)
    targets = reference_target_sizes(sizes, weights)
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        targets
    )

    quotas = {(row.shard, row.source): row.quota for row in mix.quotas.collect()}
    assignments = reference_seat_allocation(
        sizes, weights, mix.block_words, sum(quotas.values())
    )
    assert mix.block_words > 1 and quotas == Counter(
        (seat // 500, source) for seat, source in enumerate(assignments)
    )

    usage = mix.usage().collect()
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, _, text in rows
    )
    for row in usage:
        sampled_words[row.source] += row.taken
        epochs = row.target / (row.source_size or 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 3 * row.size
        )
    assert sampled_words == pytest.approx(targets, abs=mix.block_words)


def test_passages_pack_document_words_into_fixed_size_blocks(spark):
    rows = [row for row in make_edge_case_rows() if row[1] in ("b", "c")]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    weights = spark.createDataFrame(
        [("b", 0.3), ("b", 0.4), ("c", 0.3), ("x", 9.0)], "source STRING, weight DOUBLE"
    )
    mix = mix_sources(documents, weights, share=0.5, block_words=16)

    blocks = defaultdict(list)
    for span in mix.passages(documents).orderBy("seat", "place").collect():
        source_spans = [
            split_words(text)[span.first_word :][: span.n_words]
            for doc_id, _, text in rows
            if doc_id == span.doc_id
        ]
        assert split_words(span.text) in source_spans and span.place == len(
            blocks[span.seat]
        )
        blocks[span.seat] += split_words(span.text)
    assert list(blocks) == list(
        range(round(sum(len(split_words(text)) for *_, text in rows) / 32))
    )
    assert {len(words) for words in blocks.values()} == {16}


def test_sampling_depends_on_seed_but_not_on_partitioning(spark, session_with):
    def collect_usage(session, n_partitions, seed):
        documents = session.createDataFrame(
            make_edge_case_rows(), DOCUMENTS_SCHEMA
        ).repartition(n_partitions)
        return Counter(
            mix_sources(documents, [5, 2, 1], seed=seed)
            .usage()
            .select("doc_id", "taken")
            .collect()
        )

    assert (
        collect_usage(session_with({"spark.sql.shuffle.partitions": 5}), 7, 0)
        == collect_usage(spark, 1, 0)
        != collect_usage(spark, 1, 1)
    )


def test_sample_corpus_meets_targets_without_python_udfs(spark, sample_dir, capsys):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "source", "text"]
    )
    targets = reference_target_sizes(
        *reference_source_stats([tuple(row.values()) for row in table.to_pylist()])
    )
    mixed_df = mixed_corpus(spark, sample_dir)
    source_totals = mixed_df.groupBy("source", "target").sum("taken").collect()
    assert {source: target for source, target, _ in source_totals} == pytest.approx(
        targets
    )
    assert {
        source: sampled_words for source, _, sampled_words in source_totals
    } == pytest.approx(targets, rel=0.004)
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("rows", "weights", "share", "taken"),
    [
        ([], [1], 1, []),
        ([(1, None, None), (2, "a", "")], [1], 1, [0, 0]),
        ([(1, "a", "x y"), (2, "b", "z")], [0, math.nan], 1, [0, 0]),
        ([(1, "a", "x y"), (2, "b", "z"), (3, "c", "z")], [1, 1, -1], 50, [6, 3, 0]),
    ],
)
def test_handles_empty_input_invalid_weights_and_insufficient_data(
    spark, rows, weights, share, taken
):
    usage = mix_sources(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), weights, share
    ).usage()
    assert [row.taken for row in usage.orderBy("doc_id").collect()] == taken
