"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorframe.llm.decontamination import contamination_report, mark_contamination
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination_hits(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("further_items", [0, 20_000])
def test_hits_match_brute_force_in_single_scan_at_any_benchmark_size(
    spark, corpus, capsys, further_items
):
    rng = random.Random(1)
    items = [
        (10, generate_prose(1, 40)),
        (9, generate_prose(2, 14)),
        (2, "a b"),
        (2, "B, a; a"),
        (None, "c c c"),
        (5, None),
        (6, "?!"),
    ]
    items += [(7, "漢字 😀"), (10, generate_prose(1, 40)), (11, "ünïcödé")]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(3, 100_000) + generate_prose(1, 40).upper(),
        generate_prose(1, 12),
        f"é {generate_prose(2, 14)} {generate_prose(1, 20)}",
    ]
    texts += [
        " ".join(rng.choices(["a", "B", "c", "ab", "-", "é"], k=30)) for _ in range(40)
    ]

    # Each filler item is about 430 bytes and matches no document.
    filler_words = F.transform(
        F.sequence(F.lit(1), F.lit(64)),
        lambda position: F.pmod(F.hash("id", position), 30_000),
    )
    filler_df = spark.range(100, 100 + further_items).select(
        "id", F.array_join(filler_words.cast("array<string>"), " x")
    )
    documents = corpus(
        [*texts, texts[-1], *texts[-3:]],
        [*range(len(texts)), len(texts) - 1, None, None, None],
    )
    marked_df = mark_contamination(
        documents, spark.createDataFrame(items, BENCHMARK_SCHEMA).union(filler_df)
    )
    marked_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

    rows = marked_df.collect()
    assert len(rows) == len(texts) + 4
    for row in rows:
        n_words, hit_positions, item_ids = reference_contamination_hits(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids, row.score) == (
            n_words,
            len(hit_positions),
            item_ids,
            "junk",
        )
        assert [span.first_word for span in row.spans] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        for span in row.spans:
            hit_words = reference_tokenize(row.text)[span.first_word : span.end_word]
            assert reference_tokenize(row.text[span.start : span.end]) == hit_words


def test_detects_every_excerpt_of_at_least_13_words(spark, corpus):
    words = [f"w{i}" for i in range(30)]
    items = [
        (1, " ".join(words)),
        (2, " ".join(words[7:14] + ["other"] * 9)),
        (3, " ".join(words[20:29])),
    ]
    excerpts = [
        " ".join(words[start:end])
        for start in range(30)
        for end in range(start + 1, 31)
    ]
    texts = [
        *excerpts,
        *(
            f"before {excerpt} other other other other other other"
            for excerpt in excerpts
        ),
    ]
    for row in mark_contamination(
        corpus(texts), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    ).collect():
        _, hit_positions, item_ids = reference_contamination_hits(row.text, items)
        assert {
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        } == hit_positions
        assert row.item_ids == item_ids


def test_spans_index_original_text_and_threshold_is_five_percent(spark, corpus):
    benchmark = spark.createDataFrame(
        [(1, "Which river?", "The Douro")],
        "item_id INT, question STRING, answer STRING",
    )
    texts = [
        "😀 Ça: THE -- douro!",
        "river the",
        "the douro" + " x" * 38,
        "the douro" + " x" * 39,
    ]
    rows = (
        mark_contamination(corpus(texts), benchmark, ["question", "answer"])
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(span) for span in rows[0].spans] == [(2, 4, 6, 18)]
    assert [row.contaminated for row in rows] == [True, False, True, False]


def test_rejects_benchmark_over_size_limit(spark, corpus):
    with pytest.raises(ValueError, match="has 6 bytes"):
        mark_contamination(
            corpus(["a"]),
            spark.createDataFrame([(1, "a b c")], BENCHMARK_SCHEMA),
            max_benchmark_bytes=5,
        )


def test_handles_empty_benchmark_or_corpus(spark, corpus):
    assert (
        not mark_contamination(
            corpus(["a b"]), spark.createDataFrame([], BENCHMARK_SCHEMA)
        )
        .first()
        .contaminated
    )
    assert (
        mark_contamination(
            corpus([]), spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    items = list(
        pd.read_parquet(f"{sample_dir}/benchmark.parquet").itertuples(index=False)
    )
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    rows = contamination_report(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        n_words, hit_positions, item_ids = reference_contamination_hits(
            texts[row.doc_id], items
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:6] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions) and 20 * len(hit_positions) >= n_words,
        )
