"""Executor-side helpers for the text operators: size-bounded batch slicing, and word and character arrays."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**20
MAX_SLICE_ROWS = 256

# Character classes. Caseless letters are classified as lowercase.
LOWER, UPPER, MARK, DIGIT, SPACE, PAUSE, EXCLAMATION, SYMBOL = KINDS = range(8)
PUNCTUATION_CHARS = ".,;:'\"()-‐–—‘’“”„«»…、。，；：،।"
EXCLAMATION_CHARS = "!?¡¿！？"


def iter_bounded_slices(
    values: pa.Array, max_rows: int = MAX_SLICE_ROWS, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield size-bounded slices of a string or binary array. An oversized value gets its own slice and is not split."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())]
    )
    start = 0
    while start < len(values):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


class CharacterBatch:
    """Flattened code points of a batch of texts, with each one's character class and text index. Null counts as empty."""

    def __init__(self, texts: pa.Array):
        strings = texts.fill_null("").to_pylist()
        self.n_texts = len(strings)
        self.points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        self.owners = np.repeat(
            np.arange(self.n_texts, dtype=np.int32), [len(string) for string in strings]
        )
        code_point_counts = np.bincount(self.points)
        class_lookup = np.zeros(len(code_point_counts), np.uint8)
        for code_point in np.flatnonzero(code_point_counts):
            class_lookup[code_point] = _classify_character(chr(code_point))
        self.kinds = class_lookup[self.points]

    def counts(self) -> np.ndarray:
        """Return a matrix of character counts with one row per character class and one column per text."""
        flat_counts = np.bincount(
            self.owners * len(KINDS) + self.kinds, minlength=self.n_texts * len(KINDS)
        )
        return flat_counts.reshape(self.n_texts, len(KINDS)).T


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isspace():
        return SPACE
    if character in PUNCTUATION_CHARS:
        return PAUSE
    if character in EXCLAMATION_CHARS:
        return EXCLAMATION
    return {"M": MARK, "N": DIGIT}.get(unicodedata.category(character)[0], SYMBOL)


class WordBatch:
    """Flattened, dictionary-encoded words of a batch of texts, split on whitespace. Null texts have no words.

    Word-level features then only need to be computed once per unique word, on `distinct`.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(non_empty).dictionary_encode()
        self.n_texts = len(texts)
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.owners = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        self.counts = np.bincount(self.owners, minlength=self.n_texts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, self.n_texts)
