"""Hierarchical language identification: predict the language family, then the language within it.

Texts are represented as hashed character n-gram vectors. A one-vs-rest linear SVM per family selects the family.
Within that family, one-vs-one SVMs vote on the language, so each classifier can focus on what separates two closely
related languages. All classifiers are trained in parallel, one per Spark group.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.llm.batches import MARK, UPPER, CharacterBatch, iter_bounded_slices

UNDETERMINED_LANGUAGE = "und"
# ISO 639-1 codes by family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Austronesian": ("id", "jv", "ms", "tl"),
}

# Maximum training documents per class of a binary classifier, and maximum languages per model.
MAX_EXAMPLES_PER_CLASS = 1000
MAX_LANGUAGES = 500

MAX_NGRAM_LENGTH = 4
HASH_BITS = 14
N_FEATURES = 2**HASH_BITS
CHARACTERS_PER_CHUNK = 2**21
# The SVM penalty parameter C and the solver's stopping criteria.
SVM_COST = 4.0
TOLERANCE = 0.01
MAX_EPOCHS = 100
# Scale for converting margins to confidence scores: a margin of 1 gives 0.98.
MARGIN_SCALE = 4.0


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all, flagging the held-out quarter."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prediction = identify_language(
        F.col("text"), fit_language_model(documents.filter(~held_out))
    )
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one-vs-rest weights per family and one-vs-one weights within each family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language and score: the family confidence times the lowest pairwise confidence."""
        languages = np.full(len(features), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(features))
        if not self.families:
            return languages, scores
        family_margins = (features @ self.family_weights.T).astype(np.float64)
        predicted_families = family_margins.argmax(axis=1)
        scores = 1 / np.exp(
            MARGIN_SCALE * (family_margins - family_margins.max(axis=1, keepdims=True))
        ).sum(axis=1)

        for family in np.unique(predicted_families):
            rows = np.flatnonzero(predicted_families == family)
            members = self.families[family]
            pair_margins = np.full((len(rows), len(members), len(members)), np.inf)
            first, second = np.triu_indices(len(members), 1)
            pair_margins[:, first, second] = (
                features[rows] @ self.pair_weights[family].T
            )
            pair_margins[:, second, first] = -pair_margins[:, first, second]
            confidence = np.exp(
                -np.logaddexp(0, -MARGIN_SCALE * pair_margins.min(axis=2))
            )
            best = ((pair_margins > 0).sum(axis=2) + confidence).argmax(axis=1)
            languages[rows] = np.array(members, object)[best]
            scores[rows] *= confidence[np.arange(len(rows)), best]
        return languages, scores


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the predicted `lang` of the whole text and a `score` from 0 to 1.

    Text that is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
    Tied votes are broken by the highest minimum pairwise margin, then alphabetically.
    """

    @F.arrow_udf("lang STRING, score DOUBLE")
    def identify(texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        for chunk in iter_bounded_slices(texts):
            features, has_letter = extract_ngram_features(texts[chunk])
            languages[chunk][has_letter], scores[chunk][has_letter] = model.predict(
                features[has_letter]
            )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    return identify(F.make_valid_utf8(text))


def fit_language_model(
    documents: DataFrame,
    side_examples: int = MAX_EXAMPLES_PER_CLASS,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on the `text` and `lang` columns of a deterministic sample, selected by a hash of `doc_id`.

    Each class of a binary classifier gets up to about `side_examples` documents, split evenly among its languages.
    Rows with a null `lang` or no letters are dropped, and sampled rows are not deduplicated.
    """
    spark = documents.sparkSession
    labelled = documents.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} different values."
        )
    if not lang_counts:
        return LanguageModel([], np.zeros((0, N_FEATURES + 1), np.float32), [])

    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family = defaultdict(list)
    for code in sorted(lang_counts):
        langs_by_family[family_by_lang.get(code, code)].append(code)
    groups = list(langs_by_family.values())
    classifiers = [
        (members, [code for code in lang_counts if code not in members])
        for members in groups
    ]
    classifiers += [
        ([first], [second])
        for members in groups
        for first, second in itertools.combinations(members, 2)
    ]
    class_assignments = pa.Table.from_pylist(
        [
            {
                "machine": classifier_id,
                "lang": code,
                "sign": sign,
                "quota": math.ceil(side_examples / len(class_langs)),
            }
            for classifier_id, classes in enumerate(classifiers)
            for sign, class_langs in zip((1.0, -1.0), classes)
            for code in class_langs
        ]
    )

    # Downsample each language to about twice its quota first, so that the ranking window shuffles only a few texts.
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    sample_key = F.pmod(F.xxhash64("doc_id"), lang_count)
    examples = (
        labelled.filter(sample_key < 2 * side_examples)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(sample_key, "doc_id")
            ),
        )
        .filter(F.col("rank") <= side_examples)
        .select("lang", "rank", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(
            _extract_sparse_features,
            "lang STRING, rank INT, columns BINARY, values BINARY",
        )
    )
    weight_rows = (
        examples.join(F.broadcast(spark.createDataFrame(class_assignments)), "lang")
        .filter(F.col("rank") <= F.col("quota"))
        .groupBy("machine")
        .applyInArrow(_train_svm, "machine BIGINT, weights BINARY")
        .collect()
    )

    weights = np.zeros((len(classifiers), N_FEATURES + 1), np.float32)
    for classifier_id, packed in weight_rows:
        weights[classifier_id] = np.frombuffer(packed, np.float32)
    bounds = np.cumsum(
        [len(groups), *(math.comb(len(members), 2) for members in groups)]
    )
    family_weights, *pair_weights = np.split(weights, bounds[:-1])
    return LanguageModel(groups, family_weights, pair_weights)


def _extract_sparse_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_bounded_slices(batch["text"]):
            features, _ = extract_ngram_features(batch["text"][chunk])
            indices = pa.array(
                [np.flatnonzero(row).astype(np.int32).tobytes() for row in features]
            )
            values = pa.array([row[row != 0].tobytes() for row in features])
            yield batch[chunk].select(["lang", "rank"]).append_column(
                "columns", indices
            ).append_column("values", values)


def _train_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    labels = examples["sign"].to_pylist()
    indices = [
        np.frombuffer(packed, np.int32) for packed in examples["columns"].to_pylist()
    ]
    values = [
        np.frombuffer(packed, np.float32) for packed in examples["values"].to_pylist()
    ]
    diagonal_term = 1 / (2 * SVM_COST)

    weights = np.zeros(N_FEATURES + 1)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * (weights[indices[row]] @ values[row])
                - 1
                + diagonal_term * duals[row]
            )
            step = max(
                -gradient / (values[row] @ values[row] + diagonal_term), -duals[row]
            )
            if step:
                duals[row] += step
                weights[indices[row]] += step * labels[row] * values[row]
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's square-rooted n-gram frequencies with a trailing bias term, and whether it has a letter.

    Texts are lowercased, and each run of characters other than letters and combining marks collapses to one space.
    """
    characters = CharacterBatch(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    in_word = characters.kinds <= MARK
    has_letter = (
        np.bincount(characters.owners[characters.kinds <= UPPER], minlength=len(texts))
        > 0
    )
    keep_mask = (
        in_word | np.roll(in_word, 1) | (np.diff(characters.owners, prepend=-1) > 0)
    )
    code_points = np.where(in_word, characters.points, ord(" "))[keep_mask]
    text_ids = characters.owners[keep_mask]

    features = np.zeros((len(texts), N_FEATURES + 1), np.float32)
    features[:, -1] = 1
    ngrams = features[:, :-1]
    # Count very long texts in chunks. Each chunk reads ahead far enough to complete its last n-grams.
    for start in range(0, len(code_points), CHARACTERS_PER_CHUNK):
        hashes = np.zeros(
            min(CHARACTERS_PER_CHUNK, len(code_points) - start), np.uint32
        )
        flat_indices = []
        for offset in range(MAX_NGRAM_LENGTH):
            last_code_points, last_text_ids = (
                values[start + offset :][: len(hashes)]
                for values in (code_points, text_ids)
            )
            hashes = hashes[: len(last_code_points)]
            hashes = (hashes ^ (hashes >> 15) ^ last_code_points) * np.uint32(
                0x9E3779B1
            )
            within_text = last_text_ids == text_ids[start:][: len(hashes)]
            flat_indices.append(
                (
                    last_text_ids * N_FEATURES
                    + (hashes >> (32 - HASH_BITS)).view(np.int32)
                )[within_text]
            )
        ngrams += (
            np.bincount(np.concatenate(flat_indices), minlength=ngrams.size)
            .reshape(ngrams.shape)
            .astype(np.float32)
        )
    ngrams /= np.maximum(ngrams.sum(axis=1, keepdims=True), 1)
    return np.sqrt(features, out=features), has_letter
