"""Document quality classifier: regularised quadratic discriminant analysis (QDA) on document-level features.

The high- and low-quality classes are each modelled as a Gaussian. Fitting needs only sufficient statistics (counts,
sums and cross-products), so it uses every labelled document. Scoring is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.batches import (
    DIGIT,
    EXCLAMATION,
    LOWER,
    PAUSE,
    SPACE,
    SYMBOL,
    UPPER,
    CharacterBatch,
    WordBatch,
    iter_bounded_slices,
)
from sensorframe.operators.skew import skew_join

ACCEPTANCE_THRESHOLD = 0.5
# Regularisation weights: each class covariance is shrunk towards the pooled covariance, then towards a diagonal one.
COVARIANCE_POOLING = 0.05
COVARIANCE_SHRINKAGE = 0.05

FEATURE_NAMES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "pauses",
    "exclamations",
    "vocabulary",
    "commonest_word",
    "stutter",
    "repeated_triples",
)
# Ratios are noisy for short texts, so smooth them with a pseudo-count of neutral six-character words.
SMOOTHING_WORDS = 8
SMOOTHING_CHARACTERS = 6 * SMOOTHING_WORDS


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on two thirds of the labels, holding out the rest, and score every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality_model(documents, labels.filter(~is_held_out(F.col("doc_id"))))
    return documents.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document belongs to the held-out evaluation split."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


@dataclass(frozen=True)
class QualityModel:
    """Gaussian parameters for labels 0 and 1, with the covariances factorised once and reused for scoring."""

    means: np.ndarray
    inverse_factors: np.ndarray
    log_weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, computed from the difference between the class log-densities."""
        whitened = (features - self.means[:, None]) @ self.inverse_factors.transpose(
            0, 2, 1
        )
        log_density_0, log_density_1 = (
            self.log_weights[:, None] - (whitened**2).sum(axis=2) / 2
        )
        return np.exp(-np.logaddexp(0, log_density_0 - log_density_1))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = COVARIANCE_POOLING,
    shrinkage: float = COVARIANCE_SHRINKAGE,
) -> QualityModel:
    """Fit the classifier on all documents whose `labels.quality` is 0 or 1.

    Null labels and texts without words are excluded, and labels are deduplicated. A duplicate document counts once
    per row, and a document with both labels is an example of both classes. If either class has no examples, the
    model predicts the smoothed prior of label 1 for all texts, which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    examples = skew_join(documents.select("doc_id", "text"), valid_labels, ["doc_id"])
    matrix_size = len(FEATURE_NAMES) + 1

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Prepend a column of ones so that a single Gram matrix holds the count, sums and cross-products.
        sums = np.zeros((2, matrix_size, matrix_size))
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"]):
                features, has_words = extract_quality_features(batch["text"][row_slice])
                design_matrix = np.column_stack([np.ones(len(features)), features])
                for label in (0, 1):
                    class_rows = design_matrix[
                        has_words & (batch["quality"][row_slice].to_numpy() == label)
                    ]
                    sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    totals = (
        examples.select(F.make_valid_utf8("text").alias("text"), "quality")
        .mapInArrow(compute_partial_moments, "cell BIGINT, total DOUBLE")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    moments = np.zeros((2, matrix_size, matrix_size))
    for cell, total in totals:
        moments.flat[cell] = total
    return fit_discriminant(moments, pooling, shrinkage)


def fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Estimate a regularised Gaussian for each class from its moments (Friedman, 1989)."""
    counts = moments[:, 0, 0]
    n_features = moments.shape[1] - 1
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            np.zeros((2, n_features)), np.zeros((2, n_features, n_features)), log_priors
        )

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    overall_variances = (
        np.diag(pooled_covariance)
        + np.prod(counts / counts.sum()) * (means[1] - means[0]) ** 2
    )
    covariances = (1 - pooling) * covariances + pooling * pooled_covariance
    covariances = (1 - shrinkage) * covariances + shrinkage * np.diag(overall_variances)

    # A small ridge term keeps the covariances positive definite when a feature is constant.
    cholesky_factors = np.linalg.cholesky(covariances + 1e-4 * np.eye(n_features))
    half_log_determinants = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
        axis=1
    )
    return QualityModel(
        means, np.linalg.inv(cholesky_factors), log_priors - half_log_determinants
    )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that a text is high quality, based only on its full content.

    Null texts and texts without words score 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice in iter_bounded_slices(texts):
            features, has_words = extract_quality_features(texts[row_slice])
            scores[row_slice] = np.where(has_words, model.score(features), 0)
        return pa.array(scores)

    return score(F.make_valid_utf8(text))


def extract_quality_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix (one row per text, in FEATURE_NAMES order) and a mask of the texts that have words.

    To stabilise variance, counts are log-transformed and ratios use the arcsine square root transform.
    """
    char_counts = CharacterBatch(texts).counts()
    words = WordBatch(texts)
    n_words = words.counts + SMOOTHING_WORDS
    n_characters = char_counts.sum(axis=0) - char_counts[SPACE] + SMOOTHING_CHARACTERS

    # Encode each (text, word) pair as an integer, so equal words share a key only within the same text.
    vocab_size = max(len(words.distinct), 1)
    word_keys = words.owners * vocab_size + words.codes
    unique_keys, frequencies = np.unique(word_keys, return_counts=True)
    n_unique_words = (
        np.bincount(unique_keys // vocab_size, minlength=len(texts)) + SMOOTHING_WORDS
    )
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, unique_keys // vocab_size, frequencies - 1)
    consecutive_repeats = words.sums(np.diff(word_keys, prepend=-1) == 0)

    # Pack each word trigram's hash into the low 48 bits and its text index into the high bits.
    hashes = (
        word_keys[:-2] * 0x2545F4914F6CDD1D + word_keys[1:-1]
    ) * 0x5851F42D4C957F2D + word_keys[2:]
    trigrams = np.sort(
        ((words.owners[2:] << 48) | (hashes & (2**48 - 1)))[
            words.owners[:-2] == words.owners[2:]
        ]
    )
    repeated_trigrams = np.bincount(
        trigrams[1:][np.diff(trigrams) == 0] >> 48, minlength=len(texts)
    )

    ratios = {
        "capitals": char_counts[UPPER]
        / (char_counts[UPPER] + char_counts[LOWER] + SMOOTHING_CHARACTERS),
        "digits": char_counts[DIGIT] / n_characters,
        "symbols": char_counts[SYMBOL] / n_characters,
        "pauses": char_counts[PAUSE] / n_characters,
        "exclamations": char_counts[EXCLAMATION] / n_characters,
        "commonest_word": top_word_repeats / n_words,
        "stutter": consecutive_repeats / n_words,
        "repeated_triples": repeated_trigrams / n_words,
    }
    features = {name: np.arcsin(np.sqrt(ratio)) for name, ratio in ratios.items()} | {
        "words": np.log(n_words),
        "word_length": np.log(n_characters / n_words),
        "vocabulary": np.log(n_unique_words) / np.log(n_words),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES]), words.counts > 0
