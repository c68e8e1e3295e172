"""Tests for the quality, language and toxicity classifiers: held-out accuracy, fitting routines and edge cases."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorframe.llm import language, quality, toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
# Synthetic languages. The first three are closely related and differ in only one syllable.
SYLLABLES = {
    "da": "ka lo mi ren tu sa ve or øj",
    "nb": "ka lo mi ren tu sa ve or øy",
    "sv": "ka lo mi ren tu sa ve or öj",
    "it": "zio ne la ri gli co ta men",
    "ru": "ра ко ни ст ов ель ж",
    "xx": "漢 字 文 語",
}


def get_held_out_rows(result_df, sample_dir: str, table: str) -> pd.DataFrame:
    rows = result_df.toPandas()
    assert (
        len(rows) == len(pd.read_parquet(f"{sample_dir}/documents.parquet"))
        and rows.score.between(0, 1).all()
    )
    return rows[rows.held_out].merge(
        pd.read_parquet(f"{sample_dir}/{table}.parquet"), on="doc_id"
    )


def test_quality_held_out_accuracy(spark, sample_dir):
    rows = get_held_out_rows(
        quality.quality_scores(spark, sample_dir), sample_dir, "labels"
    )
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() >= 0.95


def test_language_held_out_accuracy(spark, sample_dir):
    rows = get_held_out_rows(
        language.language_predictions(spark, sample_dir), sample_dir, "documents"
    )
    assert (rows.lang_pred == rows.lang).groupby(rows.lang).mean().min() >= 0.95


def test_toxicity_held_out_accuracy(spark, sample_dir):
    rows = get_held_out_rows(
        toxicity.toxicity_scores(spark, sample_dir), sample_dir, "labels"
    )
    specificity, recall = (rows.predicted == rows.toxic).groupby(rows.toxic).mean()
    assert specificity >= 0.9 and recall >= 0.75


@pytest.mark.parametrize(
    "job",
    [quality.quality_scores, language.language_predictions, toxicity.toxicity_scores],
)
def test_no_leakage_from_held_out_labels_or_source(spark, sample_dir, tmp_path, job):
    baseline = (
        job(spark, sample_dir).toPandas().sort_values("doc_id", ignore_index=True)
    )
    documents, labels = (
        pd.read_parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    held_out_ids = baseline.doc_id[baseline.held_out]
    documents.loc[documents.doc_id.isin(held_out_ids), "lang"] = "zz"
    labels.loc[labels.doc_id.isin(held_out_ids), ["quality", "toxic"]] ^= 1
    documents.assign(source="other").to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.testing.assert_frame_equal(
        job(spark, str(tmp_path)).toPandas().sort_values("doc_id", ignore_index=True),
        baseline,
    )


def test_discriminant_score_matches_gaussian_posterior():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3)),
        rng.normal(1, 0.5, size=(800, 3)),
    ]
    design_matrices = [np.column_stack([np.ones(len(rows)), rows]) for rows in classes]
    model = quality.fit_discriminant(
        np.stack([rows.T @ rows for rows in design_matrices]),
        pooling=0.2,
        shrinkage=0.1,
    )

    points, densities = rng.normal(size=(50, 3)), []
    pooled_covariance = (
        sum(len(rows) * np.cov(rows.T, bias=True) for rows in classes) / 1200
    )
    for rows in classes:
        covariance = 0.9 * (0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled_covariance)
        covariance += np.diag(0.1 * np.concatenate(classes).var(axis=0) + 1e-4)
        centered = points - rows.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(rows) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    np.testing.assert_allclose(
        model.score(points), densities[1] / sum(densities), atol=1e-9
    )


def test_quality_features_for_short_text():
    features, has_words = quality.extract_quality_features(
        pa.array(["go go go go", "GO go go go go #1!", None])
    )
    ratios = dict(zip(quality.FEATURE_NAMES, np.sin(features[1]) ** 2))
    assert has_words.tolist() == [True, True, False]
    assert [
        ratios[name] * 14 for name in ("commonest_word", "stutter", "repeated_triples")
    ] == pytest.approx([3, 3, 1])
    assert [
        ratios[name] * 61 for name in ("digits", "symbols", "exclamations")
    ] == pytest.approx([1, 1, 1])


def test_features_are_independent_of_batching():
    lexicon = toxicity.Lexicon(
        pa.array(["fool", "grum "]), np.array([[0.9], [0.5], [0]])
    )
    texts = pa.array(
        ["so you", "fool grumpy", *EDGE_CASE_TEXTS, generate_prose(1, 50), "x"]
    )
    for extract_features in (
        lambda batch: quality.extract_quality_features(batch)[0],
        lambda batch: language.extract_ngram_features(batch)[0],
        lambda batch: toxicity.extract_dense_features(
            batch, lexicon, np.zeros(len(batch), int)
        ),
    ):
        unbatched = np.concatenate(
            [extract_features(texts[i : i + 1]) for i in range(len(texts))]
        )
        np.testing.assert_allclose(extract_features(texts), unbatched, rtol=1e-6)


def test_quality_handles_edge_cases_and_trailing_noise_in_long_text(spark, corpus):
    # Half of the texts are corrupted on purpose.
    train_texts = [
        generate_prose(seed, 20 + seed**2).replace(" ", " ### " if seed % 2 else " ")
        for seed in range(120)
    ]
    labels = [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(120)]
    labels += [(0, 1, 0), (120, 1, 0), (123, None, 0), (999, 0, 0)]
    model = quality.fit_quality_model(
        corpus([*train_texts, *EDGE_CASE_TEXTS]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )

    texts = [
        generate_prose(500, 10_000),
        generate_prose(500, 10_000)
        + generate_prose(501, 190_000).replace(" ", " ### "),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = corpus(texts).select(
        "doc_id", quality.quality_score(F.col("text"), model)
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert scores[0] > 0.5 > scores[1] and scores[2:5] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], (0.5, 0.0)), ([(0, 1, 1), (1, 1, 1)], (0.75, 1.0))]
)
def test_models_handle_no_labels_or_single_class(spark, corpus, labels, expected):
    documents = corpus([generate_prose(1, 20), generate_prose(2, 20)])
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    score_cols = [
        quality.quality_score(
            F.col("text"), quality.fit_quality_model(documents, labels)
        ),
        toxicity.toxicity_score(
            F.col("text"), toxicity.fit_toxicity_model(documents, labels)
        ),
    ]
    assert tuple(documents.select(*score_cols).first()) == pytest.approx(expected)
    assert corpus([]).select(*score_cols).collect() == []


def test_distinguishes_closely_related_languages_within_family(corpus):
    lang_codes = list(SYLLABLES) * 60
    texts = [
        generate_prose(seed, 40, SYLLABLES[code])
        for seed, code in enumerate(lang_codes)
    ]
    texts += [
        generate_prose(1, 20, SYLLABLES["it"])
        + generate_prose(2, 200_000, SYLLABLES["ru"]),
        *EDGE_CASE_TEXTS,
    ]
    documents = corpus(texts).withColumn(
        "lang", F.get(F.lit(lang_codes), F.col("doc_id").cast("int"))
    )
    train_df = documents.where(~F.col("doc_id").between(240, 359))
    model = language.fit_language_model(
        train_df.union(train_df.limit(5)), side_examples=30
    )

    rows = sorted(
        documents.select(
            "doc_id", language.identify_language(F.col("text"), model)
        ).collect()
    )
    predictions = [prediction for _, prediction in rows]
    assert model.families == [["da", "nb", "sv"], ["it"], ["ru"], ["xx"]]
    assert (
        np.mean(
            [
                prediction.lang == code
                for prediction, code in zip(predictions[240:], lang_codes[240:])
            ]
        )
        >= 0.97
    )
    assert predictions[360].lang == "ru"
    assert [prediction == ("und", 0.0) for prediction in predictions[361:]] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [([], ("und", 0.0)), ([None, "42"], ("und", 0.0)), (["ja"], ("de", 1.0))],
)
def test_language_model_handles_zero_or_one_language(corpus, texts, expected):
    model = language.fit_language_model(corpus(texts).withColumn("lang", F.lit("de")))
    assert (
        corpus(["word"])
        .select(language.identify_language(F.col("text"), model))
        .first()[0]
        == expected
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = ((features[:, 0] > 0.2) ^ (features[:, 1] > -0.3)).astype(int)
    trees = toxicity.fit_boosted_trees(features[:2000], labels[:2000])
    assert ((trees.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_isotonic_regression_pools_violators_and_ties():
    curve = toxicity.fit_isotonic_curve(
        np.array([1.0, 2, 3, 4, 5, 5, 6]), np.array([0, 1, 0, 0, 1, 0, 1])
    )
    assert np.interp([0, 1, 2, 4, 5, 6, 9], *curve) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 0.5, 1, 1]
    )


def test_toxicity_learns_new_obfuscated_and_targeted_insults(spark, corpus):
    # "Grobnak" and "zilt" are made-up insults. "Zilt" is only toxic when directed at someone.
    rng = random.Random(0)
    non_toxic_phrases = [("zilt is said far away from you", 0), *[("you", 0)] * 7]
    labeled_phrases = [("grobnak{} " * 3, 1), ("you zilt", 1), *non_toxic_phrases] * 40
    texts = [
        f"{generate_prose(seed, rng.randint(5, 300))} {phrase.format(*rng.choices(['ish', 'er', 'ed', 's', ''], k=3))}"
        for seed, (phrase, _) in enumerate(labeled_phrases)
    ]
    labels = [(doc_id, 1, toxic) for doc_id, (_, toxic) in enumerate(labeled_phrases)]
    labels += [(0, 1, 1), (400, 1, 1), (403, 1, None)]
    model = toxicity.fit_toxicity_model(
        corpus([*texts, *EDGE_CASE_TEXTS]), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    toxic_phrases = [
        "Grobnakful, grobnakly, grobnakest!",
        "gr0bn@k GR0BNAK grooobnak",
        "you utter zilt",
    ]
    unseen_texts = [
        f"{generate_prose(999, 60)} {phrase}"
        for phrase in [
            *toxic_phrases,
            "the zilt is here and there, say you",
            "thank you",
        ]
    ]
    unseen_texts += [
        f"{generate_prose(998, 200_000)} {toxic_phrases[0]}",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = corpus(unseen_texts).select(
        "doc_id", toxicity.toxicity_score(F.col("text"), model)
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert [score >= toxicity.TOXICITY_THRESHOLD for score in scores[:6]] == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    assert scores[6:9] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
