"""End-to-end classifier tests: quality scores against a reference, and all three jobs on empty tables."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorframe.llm import language, quality, toxicity
from tests.llm.texts import generate_prose

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def write_tables(data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def reference_text_statistics(text: str) -> list[float]:
    """Compute the quality features of an ASCII text by iterating over its words and characters."""
    words = text.split()
    non_whitespace = "".join(words)
    n_words = len(words) + 8
    n_characters = len(non_whitespace) + 48
    n_letters = sum(map(str.isalpha, non_whitespace))
    n_digits = sum(map(str.isdigit, non_whitespace))
    n_punctuation, n_exclamations = (
        sum(character in marks for character in non_whitespace)
        for marks in (".,;:'\"()-", "!?")
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    ratios = [
        sum(map(str.isupper, non_whitespace)) / (n_letters + 48),
        n_digits / n_characters,
        (len(non_whitespace) - n_letters - n_digits - n_punctuation - n_exclamations)
        / n_characters,
        n_punctuation / n_characters,
        n_exclamations / n_characters,
        (max(Counter(words).values()) - 1) / n_words,
        sum(word == next_word for word, next_word in zip(words, words[1:])) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
    ]
    size_features = [
        math.log(n_words),
        math.log(n_characters / n_words),
        math.log(len(set(words)) + 8, n_words),
    ]
    return [*size_features, *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


def reference_log_density(
    point: list[float], class_samples: np.ndarray, other_samples: np.ndarray
) -> float:
    pooled_covariance = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in (class_samples, other_samples)
    ) / (len(class_samples) + len(other_samples))
    covariance = 0.95 * (
        0.95 * np.cov(class_samples.T, bias=True) + 0.05 * pooled_covariance
    )
    covariance += np.diag(
        0.05 * np.concatenate([class_samples, other_samples]).var(axis=0) + 1e-4
    )
    centered = point - class_samples.mean(axis=0)
    squared_mahalanobis = centered @ np.linalg.solve(covariance, centered)
    return (
        math.log(len(class_samples) + 1)
        - (np.linalg.slogdet(covariance).logabsdet + squared_mahalanobis) / 2
    )


def test_quality_scores_match_reference_discriminant_analysis(spark, tmp_path):
    # Corrupt every third text, and add label noise so that the scores are not all 0 or 1.
    texts = [
        generate_prose(seed, 5 + seed).replace(
            " ", " $5! go go ", 0 if seed % 3 else seed % 7
        )
        for seed in range(150)
    ]
    documents = [*enumerate([*texts, None, "", " \n"]), (3, texts[3]), (4, texts[4])]
    labels = [
        (doc_id, int((doc_id % 3 > 0) != (doc_id % 11 == 0))) for doc_id in range(153)
    ]
    labels += [
        *labels[:9],
        *((doc_id, 1 - label) for doc_id, label in labels[20:24]),
        (30, None),
        (999, 1),
    ]
    actual = quality.quality_scores(
        spark, write_tables(tmp_path, documents, labels)
    ).collect()

    train_labels = {
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    }
    features = [
        (doc_id, reference_text_statistics(text))
        for doc_id, text in documents
        if text and text.split()
    ]
    negatives, positives = (
        np.array([row for doc_id, row in features if (doc_id, label) in train_labels])
        for label in (0, 1)
    )
    log_odds = {
        doc_id: reference_log_density(row, positives, negatives)
        - reference_log_density(row, negatives, positives)
        for doc_id, row in features
    }
    expected = [
        (1 + math.tanh(log_odds.get(row.doc_id, -math.inf) / 2)) / 2 for row in actual
    ]

    assert sorted(row.doc_id for row in actual) == sorted(
        doc_id for doc_id, _ in documents
    )
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-7)
    assert [row.predicted for row in actual] == [
        int(score >= 0.5) for score in expected
    ]
    assert sum(0.05 < score < 0.95 for score in expected) > 10


@pytest.mark.parametrize(
    "job",
    [quality.quality_scores, language.language_predictions, toxicity.toxicity_scores],
)
def test_empty_tables_return_no_scores(spark, tmp_path, job):
    scores = job(spark, write_tables(tmp_path, [], []))
    assert {"doc_id", "held_out", "score"} <= set(
        scores.columns
    ) and scores.collect() == []
