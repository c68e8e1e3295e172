"""Test the language and toxicity models against naive reference implementations. All texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.llm import language, toxicity


@pytest.mark.parametrize("text", ["Ça va, très bien!", "a", "Привет... мир 42 漢字"])
def test_ngram_features_match_substring_counts(text):
    def hash_ngram(ngram: str) -> int:
        value = 0
        for character in ngram:
            value = (value ^ value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        return value >> 32 - language.HASH_BITS

    normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
    bucket_counts = Counter(
        hash_ngram(normalized[start:][:n])
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    )
    (features,), _ = language.extract_ngram_features(pa.array([text]))
    frequencies = {
        bucket: features[bucket] ** 2 for bucket in np.flatnonzero(features[:-1])
    }
    assert frequencies == pytest.approx(
        {
            bucket: count / bucket_counts.total()
            for bucket, count in bucket_counts.items()
        },
        rel=1e-5,
    )


def test_svm_weights_match_gradient_descent():
    rng = np.random.default_rng(0)
    features = rng.normal(0, 0.4, (60, 5)).astype(np.float32)
    labels = np.sign(features @ [1, -2, 0, 1, 0.5] + rng.normal(0, 0.3, 60))
    columns = [np.arange(5, dtype=np.int32).tobytes()] * 60
    examples = {
        "machine": [0] * 60,
        "lang": ["xx"] * 60,
        "rank": range(60),
        "sign": labels,
        "columns": columns,
    }
    trained = language._train_svm(
        pa.table(examples | {"values": [row.tobytes() for row in features]})
    )

    weights = np.zeros(5)
    for _ in range(5000):
        hinge_loss = (1 - labels * (features @ weights)).clip(min=0)
        weights -= 0.005 * (
            weights - 2 * language.SVM_COST * (hinge_loss * labels) @ features
        )
    np.testing.assert_allclose(
        np.frombuffer(trained["weights"][0].as_py(), np.float32)[:5], weights, atol=0.02
    )


@pytest.mark.parametrize(
    ("duels", "winner"),
    [
        ([-1, 5, 1], "no"),
        ([0.9, -0.5, 0.1], "sv"),
        ([0.5, -0.5, 0.5], "da"),
        ([0, 0, 0], "da"),
    ],
)
def test_one_vs_one_voting_breaks_ties_by_margin_then_alphabetically(duels, winner):
    model = language.LanguageModel(
        [["da", "no", "sv"]], np.ones((1, 1)), [np.array(duels, float)[:, None]]
    )
    assert model.predict(np.ones((1, 1)))[0].tolist() == [winner]


def test_toxicity_features_match_hand_computed_values():
    lexicon = toxicity.Lexicon(
        pa.array(["dolt", "grum "]), np.array([[0.8], [0.5], [0.0]])
    )
    text = "YOU d0lt! a b c d grumbler"
    (features,) = toxicity.extract_dense_features(
        pa.array([text]), lexicon, np.zeros(1, np.int64)
    )
    hits = [2, 2, 1, 1]
    word_features = [
        7,
        *hits,
        *np.divide(hits, 7),
        0.8,
        0.5,
        0,
        0.8,
        1 / 7,
        1 / 7,
        1 / 7,
    ]
    np.testing.assert_allclose(features, [*word_features, 3 / 18, 1 / len(text), 0, 0])


def test_boosted_trees_match_exhaustive_split_search():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (400, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] + rng.normal(0, 6, 400) > 6).astype(int)

    def compute_margin_updates(node_mask: np.ndarray, depth: int) -> np.ndarray:
        def leaf_value(mask: np.ndarray) -> float:
            return gradients[mask].sum() / (
                hessians[mask].sum() + toxicity.LEAF_PENALTY
            )

        if depth == 0:
            return node_mask * toxicity.LEARNING_RATE * leaf_value(node_mask)
        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in features.T
            for threshold in range(6)
        ]
        best_split = max(
            splits,
            key=lambda split: sum(
                leaf_value(mask) * gradients[mask].sum() for mask in split
            ),
        )
        return sum(compute_margin_updates(mask, depth - 1) for mask in best_split)

    trees = toxicity.fit_boosted_trees(features, labels)
    margins = np.full(400, trees.base)
    for _ in range(toxicity.N_TREES):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        margins += compute_margin_updates(np.ones(400, bool), toxicity.TREE_DEPTH)
    np.testing.assert_allclose(trees.margins(features), margins, atol=1e-9)
