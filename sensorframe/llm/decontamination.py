"""Benchmark decontamination: find passages of benchmark questions and answers that have leaked into a corpus.

Texts are tokenised into words, with A-Z lowercased and all non-alphanumeric ASCII treated as separators.
Every 13-word n-gram of a benchmark item is a window, and a shorter item is a single window.

Items and documents are dictionary-encoded, with a code of two to four characters per benchmark word.
Items are added to one Aho-Corasick automaton in consecutive blocks of 7 words, so it stores each word once instead of
13 times. Every window contains a whole block, so a single scan of a document locates every occurrence. The words
around a matched block determine which of its windows occur there. The corpus is read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, product, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20
# The benchmark is broadcast to every Python worker, where it takes about 50 bytes of memory per input byte.
MAX_BENCHMARK_BYTES = 2**24

# The first character of a code comes from a separate alphabet, so the automaton matches whole words only.
LEADING_DIGITS, FURTHER_DIGITS = (
    bytes(range(start, start + 63)).decode() for start in (1, 64)
)
UNKNOWN_WORD_MARKER = "\x7f"
# Translation table for UTF-8 bytes: lowercases ASCII letters and replaces separators with spaces.
BYTE_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

CONTAMINATION_SCHEMA = """
    n_words BIGINT, n_hit BIGINT, contaminated BOOLEAN, item_ids ARRAY<STRING>,
    spans ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT>>"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: word counts, a count and hash of the matched items, and spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return mark_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add or overwrite the `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` columns of `documents`.

    `benchmark` has an `item_id` and the `text_columns`, such as a question and an answer; windows never cross
    columns. A word is a hit if it lies in any occurrence of a window. Each span is a maximal run of hits, and
    `text[start:end]` is that run in the original text, with offsets in code points. Item ids are sorted as strings.

    Null text has no words in either input. An item with a null id still produces hits but is not listed, and
    duplicate items count once. Duplicate documents are preserved. An empty benchmark produces no hits.

    The benchmark size is checked before broadcasting; a ValueError is raised if it exceeds `max_benchmark_bytes`.
    """
    result = detect_contamination(
        F.col("text"), benchmark, text_columns, window_words, max_benchmark_bytes
    )
    return documents.withColumns(
        {name: result[name] for name in StructType.fromDDL(CONTAMINATION_SCHEMA).names}
    )


def detect_contamination(
    text: Column,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> Column:
    """Return the columns added by `mark_contamination` as a single struct, for use in a filter."""
    parts = F.array(*(F.col(name).cast("binary") for name in text_columns))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(parts).alias("part")
    ).dropna(subset="part")
    items = items.distinct()
    n_bytes = (
        items.agg(
            F.sum(F.octet_length("part") + F.octet_length(F.concat_ws("", "item_id")))
        ).first()[0]
        or 0
    )
    if n_bytes > max_benchmark_bytes:
        raise ValueError(
            f"The benchmark has {n_bytes} bytes. Raise max_benchmark_bytes if the executors have room."
        )
    benchmark_bc = benchmark.sparkSession.sparkContext.broadcast(
        _SerializedBenchmark(list(map(tuple, items.collect())), window_words)
    )
    result_type = to_arrow_type(StructType.fromDDL(CONTAMINATION_SCHEMA))

    @F.arrow_udf(CONTAMINATION_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = benchmark_bc.value.scanner
        for texts in batches:
            yield pa.array(
                [matcher.scan(value.as_py() or b"") for value in texts], result_type
            )

    return scan(text.cast("binary"))


class _BenchmarkMatcher:
    """An Aho-Corasick automaton over benchmark blocks, plus a sorted index from windows to their items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self.window_words = window_words
        self.block_words = (window_words + 1) // 2
        self.item_ids = [item_id for item_id, _ in items]
        texts = [bytes(text).translate(BYTE_NORMALISATION_TABLE) for _, text in items]
        vocabulary = dict.fromkeys(word for text in texts for word in text.split())
        self.width = next(
            width
            for width in count(2)
            if len(LEADING_DIGITS) ** width >= len(vocabulary)
        )
        digits = product(*[FURTHER_DIGITS] * (self.width - 1), LEADING_DIGITS)
        self.codes = {
            word: "".join(reversed(code)) for word, code in zip(vocabulary, digits)
        }

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        windows = [self._windows("", np.arange(0), np.arange(0))]
        for encoded in map(self._spell, texts):
            n_words = len(encoded) // self.width
            length = max(min(n_words, window_words), 1)
            block_chars = self.width * (
                self.block_words if length == window_words else length
            )
            for start in range(0, len(encoded) - block_chars + 1, block_chars):
                self.automaton.add_word(encoded[start : start + block_chars])
            starts = np.arange(n_words - length + 1)
            windows.append(self._windows(encoded, starts, np.full(len(starts), length)))
        self.automaton.make_automaton()

        item_indices = np.repeat(
            np.arange(len(items), dtype=np.int32), [len(part) for part in windows[1:]]
        )
        windows = np.concatenate(windows)
        order = np.argsort(windows)
        self.windows = windows[order]
        self.owners = item_indices[order]

    def scan(self, text: bytes) -> tuple[int, int, bool, list[str], list[tuple]]:
        """Match one text against the benchmark and return the fields of `CONTAMINATION_SCHEMA`."""
        normalised = text.translate(BYTE_NORMALISATION_TABLE)
        encoded = self._spell(normalised)
        n_words = len(encoded) // self.width
        matches = list(self.automaton.iter(encoded)) if len(self.automaton) else []
        if not matches:
            return n_words, 0, False, [], []

        # A match is either a whole short item or a block at one of the first `block_words` offsets of a window.
        last_words, lengths = np.array(matches).T // self.width
        starts = last_words + 1 - lengths
        window_starts = np.unique(
            (
                starts[lengths == self.block_words, None] - np.arange(self.block_words)
            ).clip(min=0)
        )
        window_starts = window_starts[window_starts <= n_words - self.window_words]
        starts, lengths = (
            np.r_[starts, window_starts],
            np.r_[lengths, np.full(len(window_starts), self.window_words)],
        )
        candidates = self._windows(encoded, starts, lengths)
        ranges = np.column_stack(
            [
                np.searchsorted(self.windows, candidates, side)
                for side in ("left", "right")
            ]
        )
        is_match = ranges[:, 0] < ranges[:, 1]
        items = {
            item
            for start, end in np.unique(ranges[is_match], axis=0)
            for item in self.owners[start:end].tolist()
        }

        start_counts, end_counts = (
            np.bincount(positions[is_match], minlength=n_words + 1)
            for positions in (starts, starts + lengths)
        )
        is_hit = np.cumsum(start_counts - end_counts) > 0
        n_hit = int(is_hit.sum())
        item_ids = sorted({self.item_ids[item] for item in items} - {None})
        return (
            n_words,
            n_hit,
            n_hit * WORDS_PER_HIT >= n_words,
            item_ids,
            _find_hit_spans(normalised, is_hit),
        )

    def _spell(self, normalised: bytes) -> str:
        return "".join(
            map(
                self.codes.get,
                normalised.split(),
                repeat(UNKNOWN_WORD_MARKER * self.width),
            )
        )

    def _windows(
        self, encoded: str, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return word n-grams as fixed-width byte strings, which NumPy can sort and search."""
        offsets = np.arange(self.window_words)
        ngrams = np.frombuffer(encoded.encode(), f"S{self.width}").take(
            starts[:, None] + offsets, mode="clip"
        )
        ngrams[offsets >= lengths[:, None]] = b""
        return ngrams.view(f"S{self.width * self.window_words}").ravel()


@dataclass
class _SerializedBenchmark:
    """Broadcast payload of benchmark items. Each worker lazily builds and caches its own matcher."""

    items: list[tuple[str | None, bytes]]
    window_words: int

    @cached_property
    def scanner(self) -> _BenchmarkMatcher:
        return _BenchmarkMatcher(self.items, self.window_words)


def _find_hit_spans(
    normalised: bytes, is_hit: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Return the word offsets and code point offsets of each run of hits in the original text."""
    first_words, end_words = (
        np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    )

    # Normalisation preserves byte offsets. Subtract the preceding UTF-8 continuation bytes to get code point offsets.
    text_bytes = np.frombuffer(normalised, np.uint8)
    word_starts, word_ends = (
        np.flatnonzero(np.diff(text_bytes != 0x20, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    offsets = np.stack([word_starts[first_words], word_ends[end_words - 1]])
    offsets -= np.searchsorted(np.flatnonzero(text_bytes & 0xC0 == 0x80), offsets)
    return list(zip(first_words.tolist(), end_words.tolist(), *offsets.tolist()))
