"""Toxicity scoring with gradient-boosted trees over a small set of dense, document-level features.

The features measure the density of lexicon insults, their proximity to second-person pronouns, and the rate of
all-caps words, exclamation marks and obfuscated words. The lexicon is seeded with a short English list and learns more
words and stems from the labels, so it adapts to the corpus's languages. Scores are calibrated by isotonic regression.

Training uses k-fold cross-fitting: each example's features come from a lexicon, and its calibration margin from trees,
fitted without its fold. This limits target leakage, so the model relies only on signal that generalizes to unseen text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.batches import (
    EXCLAMATION,
    LOWER,
    PAUSE,
    SYMBOL,
    UPPER,
    CharacterBatch,
    WordBatch,
    iter_bounded_slices,
)
from sensorframe.storage import enable_checkpoints

TOXICITY_THRESHOLD = 0.3
# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 20_000
N_FOLDS = 5

# Common English insults that seed the lexicon independently of the labels.
SEED_INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dumb",
        "dumbass",
        "fool",
        "fuck",
        "fucking",
        "idiot",
        "idiots",
    ),
    *(
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
        "morons",
        "pathetic",
        "scum",
        "shit",
        "stupid",
        "worthless",
    ),
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "vous", "votre"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)
PROXIMITY_WINDOW_WORDS = 4
# Leetspeak substitutions, and a pattern that detects obfuscated words by a substituted character or a tripled letter.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
OBFUSCATION_PATTERN = "|".join(
    [r"^[01345]\pL{3}|\pL[013457@$!*]+\pL", *(letter * 3 for letter in "aeiouyhmrstz")]
)

# Stems are word prefixes with a trailing space, so they cannot collide with whole words.
STEM_LENGTHS = (4, 5, 6, 7)
# A term's weight is a lower confidence bound on its toxic rate. Densities are computed at each minimum weight below.
CONFIDENCE_Z = 2.0
WEIGHT_THRESHOLDS = (0.3, 0.45, 0.6, 0.75)

N_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.15
LEAF_PENALTY = 1.0
N_BINS = 64


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels, holding out the rest, and score every document."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity_model(documents_df, labels_df.filter(~is_held_out))
    return documents_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, with one weight column per held-out fold and a final column fitted on all folds."""

    terms: pa.Array
    weights: np.ndarray


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row. Node i routes values above its threshold to 2i + 2, others to 2i + 1."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        row_indices = np.arange(len(features))[:, None]
        tree_indices = np.arange(len(self.leaves))
        nodes = np.zeros((len(features), len(tree_indices)), np.int64)
        for _ in range(TREE_DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (
                    features[row_indices, self.features[tree_indices, nodes]]
                    > self.thresholds[tree_indices, nodes]
                )
            )
        return self.base + self.leaves[
            tree_indices, nodes - self.features.shape[1]
        ].sum(axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, one tree ensemble per fold, and the calibration curve from their mean margin to a probability."""

    lexicon: Lexicon
    ensembles: list[TreeEnsemble]
    calibration: tuple[np.ndarray, np.ndarray]


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, based only on its full content. Null or wordless text scores 0."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice in iter_bounded_slices(texts):
            features = extract_dense_features(
                texts[row_slice], model.lexicon, np.full(len(texts[row_slice]), N_FOLDS)
            )
            margins = sum(
                ensemble.margins(features) for ensemble in model.ensembles
            ) / len(model.ensembles)
            scores[row_slice] = np.where(
                features[:, 0] > 0, np.interp(margins, *model.calibration), 0
            )
        return pa.array(scores)

    return score_texts(F.make_valid_utf8(text))


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed_terms: Sequence[str] = SEED_INSULTS,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents whose `toxic` label is 0 or 1, sampled by a hash of `doc_id`.

    The lexicon includes every term associated with the toxic examples, so their number also bounds its size.

    Null labels and null texts are dropped. Identical texts are deduplicated and count as toxic if any copy is.
    With no examples every score is 0. With a single class, every text that contains words is assigned that class.
    """
    spark = documents_df.sparkSession
    enable_checkpoints(spark)
    sampled_labels_df = (
        labels_df.filter(F.col("toxic").cast("int").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("int"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    examples_df = (
        documents_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .filter(F.col("text").isNotNull())
        .groupBy(F.make_valid_utf8("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", F.xxhash64("text"))
        .withColumn("fold", F.pmod("example", F.lit(N_FOLDS)))
        .checkpoint()
    )
    lexicon = _fit_lexicon(examples_df, seed_terms)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"]):
                features = extract_dense_features(
                    batch["text"][row_slice],
                    lexicon,
                    batch["fold"][row_slice].to_numpy(),
                )
                yield batch[row_slice].select(
                    ["example", "fold", "toxic"]
                ).append_column("features", list(features))

    features_df = examples_df.mapInArrow(
        featurize, "example BIGINT, fold BIGINT, toxic INT, features ARRAY<DOUBLE>"
    )
    table = features_df.toArrow().sort_by("example")
    n_features = extract_dense_features(
        pa.array([""]), lexicon, np.zeros(1, np.int64)
    ).shape[1]
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    folds = table["fold"].to_numpy()
    labels = table["toxic"].to_numpy()

    ensembles = []
    out_of_fold_margins = np.zeros(len(table))
    for fold in range(N_FOLDS):
        ensembles.append(
            fit_boosted_trees(features[folds != fold], labels[folds != fold])
        )
        out_of_fold_margins[folds == fold] = ensembles[fold].margins(
            features[folds == fold]
        )
    return ToxicityModel(
        lexicon, ensembles, fit_isotonic_curve(out_of_fold_margins, labels)
    )


def _fit_lexicon(examples_df: DataFrame, seed_terms: Sequence[str]) -> Lexicon:
    """Weight each word and stem by the fraction of its occurrences in toxic texts, counting a word once per text."""

    @F.arrow_udf("ARRAY<STRING>")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        word_lists = []
        for row_slice in iter_bounded_slices(texts):
            words = WordBatch(texts[row_slice])
            normalised = _normalise_words(words.distinct)[0].dictionary_encode()
            text_word_keys = np.sort(
                (words.owners << 32) | normalised.indices.to_numpy()[words.codes]
            )
            text_word_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) > 0]
            offsets = np.searchsorted(
                text_word_keys >> 32, np.arange(words.n_texts + 1)
            )
            word_lists.append(
                pa.ListArray.from_arrays(
                    offsets, normalised.dictionary.take(text_word_keys & 0xFFFFFFFF)
                )
            )
        return pa.concat_arrays(word_lists)

    count_conditions = {
        f"uses_{fold}": F.col("fold") == fold for fold in range(N_FOLDS)
    }
    count_conditions |= {
        f"toxic_{fold}": (F.col("fold") == fold) & (F.col("toxic") == 1)
        for fold in range(N_FOLDS)
    }
    word = F.col("word")
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit(" ")))
        for length in STEM_LENGTHS
    ]
    seed_df = examples_df.sparkSession.createDataFrame(
        pa.table({"word": pa.array(seed_terms, pa.string())})
    )
    term_counts_df = (
        examples_df.select(
            "fold", "toxic", F.explode(extract_distinct_words("text")).alias("word")
        )
        .unionByName(seed_df, allowMissingColumns=True)
        .filter(word != "")
        .groupBy("word")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("term", F.explode(F.array_compact(F.array(word, *stems))))
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )

    def compute_weight(held_out_fold: int) -> Column:
        """Compute the Wilson lower bound. Seed terms get enough toxic pseudocounts for a prior weight of 2/3."""
        pseudocount = F.when(
            F.col("term").isin(*seed_terms), 2 * CONFIDENCE_Z**2
        ).otherwise(0)
        n_total, n_toxic = (
            sum(
                (
                    F.col(f"{name}_{fold}")
                    for fold in range(N_FOLDS)
                    if fold != held_out_fold
                ),
                pseudocount,
            )
            for name in ("uses", "toxic")
        )
        half_width = CONFIDENCE_Z * F.sqrt(
            n_toxic * (n_total - n_toxic) / F.greatest(n_total, F.lit(1))
            + CONFIDENCE_Z**2 / 4
        )
        lower_bound = (n_toxic + CONFIDENCE_Z**2 / 2 - half_width) / (
            n_total + CONFIDENCE_Z**2
        )
        return F.when(lower_bound >= WEIGHT_THRESHOLDS[0], lower_bound).otherwise(0)

    table = (
        term_counts_df.select(
            "term",
            F.array(*(compute_weight(fold) for fold in range(N_FOLDS + 1))).alias(
                "weights"
            ),
        )
        .filter(F.array_max("weights") > 0)
        .toArrow()
        .sort_by("term")
    )
    weights = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, N_FOLDS + 1)
    )
    # Append a row of zeros for out-of-vocabulary words.
    return Lexicon(
        table["term"].combine_chunks(),
        np.pad(weights, [(0, 1), (0, 0)]).astype(np.float32),
    )


def _normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim surrounding punctuation and deobfuscate them. Also return a mask of obfuscated words."""
    trimmed = pc.utf8_trim(
        pc.utf8_lower(words), "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…"
    )
    is_obfuscated = pc.match_substring_regex(trimmed, OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(LEETSPEAK_TABLE))
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    normalised = pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    )
    return normalised, is_obfuscated.to_numpy(zero_copy_only=False)


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    """Return one feature row per text, with the word count first. `folds` selects each text's lexicon weight column."""
    words = WordBatch(texts)
    char_counts = CharacterBatch(texts).counts()
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(char_counts.sum(axis=0), 1)
    normalised, is_obfuscated = _normalise_words(words.distinct)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.distinct), pc.greater(pc.utf8_length(normalised), 2)
    )
    is_pronoun = pc.is_in(normalised, pa.array(SECOND_PERSON_PRONOUNS)).to_numpy(
        zero_copy_only=False
    )[words.codes]

    # A word's weight is the maximum over its own lexicon entry and those of its stems.
    weights = lexicon.weights[
        pc.index_in(normalised, lexicon.terms).fill_null(-1).to_numpy()
    ]
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(normalised, length, 2**31, " ")
        weights = np.maximum(
            weights,
            lexicon.weights[pc.index_in(stems, lexicon.terms).fill_null(-1).to_numpy()],
        )
    word_weights = weights[words.codes, folds[words.owners]]
    hits = np.flatnonzero(word_weights)
    hits = hits[np.lexsort((-word_weights[hits], words.owners[hits]))]
    text_indices = words.owners[hits]
    hit_weights = word_weights[hits]
    ranks = np.arange(len(hits)) - np.searchsorted(text_indices, text_indices)

    # Add a gap between texts so that proximity windows never cross a text boundary.
    positions = np.arange(len(words.codes)) + words.owners * (
        PROXIMITY_WINDOW_WORDS + 1
    )
    window_start, window_end = np.searchsorted(
        positions[is_pronoun],
        positions[hits] + [[-PROXIMITY_WINDOW_WORDS], [PROXIMITY_WINDOW_WORDS + 1]],
    )
    is_near_pronoun = window_end > window_start

    hit_counts = [
        np.bincount(text_indices, hit_weights >= threshold, len(texts))
        for threshold in WEIGHT_THRESHOLDS
    ]
    top_weights = [
        np.bincount(text_indices, hit_weights * (ranks == rank), len(texts))
        for rank in range(3)
    ]
    return np.column_stack(
        [
            words.counts,
            *hit_counts,
            *(n_hits / n_words for n_hits in hit_counts),
            *top_weights,
            np.bincount(text_indices, hit_weights * is_near_pronoun, len(texts)),
            words.sums(is_pronoun) / n_words,
            words.sums(is_all_caps.to_numpy(zero_copy_only=False)[words.codes])
            / n_words,
            words.sums(is_obfuscated[words.codes]) / n_words,
            char_counts[UPPER] / np.maximum(char_counts[UPPER] + char_counts[LOWER], 1),
            *(
                char_counts[kind] / n_characters
                for kind in (EXCLAMATION, PAUSE, SYMBOL)
            ),
        ]
    )


def fit_boosted_trees(features: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
    """Fit gradient-boosted trees on the logistic loss, with histogram-based splits and Newton-step leaf values."""
    n_rows, n_features = features.shape
    bin_edges = np.full((n_features, N_BINS), np.inf)
    for feature, column in enumerate(features.T):
        values = np.unique(column)
        midpoints = (values[1:] + values[:-1]) / 2
        edges = midpoints[
            np.linspace(0, len(midpoints) - 1, min(len(midpoints), N_BINS - 1)).astype(
                int
            )
        ]
        bin_edges[feature, : len(edges)] = edges
    bins = np.column_stack(
        [
            np.searchsorted(bin_edges[feature], column)
            for feature, column in enumerate(features.T)
        ]
    )
    flat_bins = bins + np.arange(n_features) * N_BINS

    base_margin = np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1))
    n_leaves = 2**TREE_DEPTH
    split_shape = (N_TREES, n_leaves - 1)
    ensemble = TreeEnsemble(
        base_margin,
        np.zeros(split_shape, np.int64),
        np.zeros(split_shape),
        np.zeros((N_TREES, n_leaves)),
    )
    margins = np.full(n_rows, base_margin)
    for tree in range(N_TREES):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(n_rows, np.int64)
        for level in range(TREE_DEPTH):
            hist_shape = (2**level, n_features, N_BINS)
            hist_indices = (nodes[:, None] * n_features * N_BINS + flat_bins).ravel()
            grad_sum, hess_sum = (
                np.bincount(
                    hist_indices, np.repeat(values, n_features), np.prod(hist_shape)
                )
                .reshape(hist_shape)
                .cumsum(axis=2)
                for values in (gradients, hessians)
            )
            # The last bin edge is infinite and routes all rows left, which handles nodes that no split improves.
            gains = grad_sum**2 / (hess_sum + LEAF_PENALTY)
            gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
                hess_sum[..., -1:] - hess_sum + LEAF_PENALTY
            )
            feature, split_bin = np.divmod(
                gains.reshape(2**level, -1).argmax(axis=1), N_BINS
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            (
                ensemble.features[tree, level_slice],
                ensemble.thresholds[tree, level_slice],
            ) = (feature, bin_edges[feature, split_bin])
            nodes = 2 * nodes + (
                bins[np.arange(n_rows), feature[nodes]] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, n_leaves) for values in (gradients, hessians)
        )
        ensemble.leaves[tree] = LEARNING_RATE * grad_sum / (hess_sum + LEAF_PENALTY)
        margins += ensemble.leaves[tree, nodes]
    return ensemble


def fit_isotonic_curve(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return the curve's breakpoints."""
    if not len(margins):
        return np.zeros(1), np.zeros(1)
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for high, positives, size in zip(
        unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, high, positives, size))
    breakpoints = [margin for low, high, _, _ in pools for margin in (low, high)]
    return np.array(breakpoints), np.repeat(
        [positives / size for _, _, positives, size in pools], 2
    )
