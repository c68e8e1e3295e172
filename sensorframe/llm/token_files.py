"""Token files: a corpus's token ids in `doc_id` order, compressed with a single canonical Huffman code.

A dataset is a directory with two Parquet tables, so Spark's commit protocol keeps it consistent on any storage.

- `code` has one row. `code_lengths[id]` is the code length of an id in bits, or 0 if the id does not occur. Codes
  are assigned in ascending order of length, then id. `block_tokens` is the number of tokens per block.
- `documents` has a `shard=N` partition for each `doc_id` range, with rows in ascending order. `start` is the number
  of tokens in all preceding documents. `payload` holds the document's codes, most significant bit first, padded to a
  byte boundary. `bit_offsets` holds the start offset of each block, so that blocks can be decoded independently.

In DataFrames, token ids are one binary value per document, packed as little-endian unsigned 32-bit integers.
"""

import math
import os
import string
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorframe.llm.batches import iter_bounded_slices
from sensorframe.storage import create_scratch_folder, temporary_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Maximum number of words cached per worker, and bytes of text per cache lookup.
WORD_CACHE_SIZE = 2**20
LOOKUP_BYTES = 2**24
# A new word starts at whitespace, or at punctuation (`STOP`) that follows a letter.
SMALL, CAPITAL, STOP, SPACE, OTHER = range(5)
CHARS_BY_KIND = {
    SMALL: string.ascii_lowercase,
    CAPITAL: string.ascii_uppercase,
    STOP: '.,;:!?)"#$%&*',
    SPACE: " \t\r\n",
}
BYTE_KINDS = bytes(
    next((kind for kind in CHARS_BY_KIND if chr(byte) in CHARS_BY_KIND[kind]), OTHER)
    for byte in range(256)
)

# The decoding table has 2**n entries for a longest code of n bits. A code and its padding must fit in 32 bits.
MAX_CODE_BITS = 18
CODE_BITS_LIMIT = 25
TOKENS_PER_BLOCK = 256
TOKENS_PER_SHARD = 2**26
# Approximate number of evenly spaced tokens sampled per shard to estimate the shard boundaries.
SAMPLES_PER_SHARD = 1024
DOCUMENTS_PER_SLICE = 4096

PACKED_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, bit_offsets ARRAY<BIGINT>, payload BINARY, shard INT"


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's offset, token count and checksum."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = f"{output_dir or create_scratch_folder(spark)}/token_files"
    write_token_files(
        tokenize_documents(
            documents_df, tokenizer_file, END_OF_DOCUMENT_ID, word_by_word=True
        ),
        path,
    )
    decoded_df = read_token_files(spark, path)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def tokenize_documents(
    documents_df: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize full texts with a `tokenizers` JSON file, returning `doc_id` and `token_ids` terminated by `eos_id`.

    No other special tokens are added, but one that appears literally in a text is mapped to its id. Null text is
    treated as empty, and every input row produces one output row.

    Set `word_by_word` for a tokenizer that lowercases its input, splits on whitespace and before punctuation, and
    uses an end-of-word suffix. Each distinct word is then encoded once, which produces the same ids much faster.
    """
    broadcast = documents_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    eos_bytes = struct.pack("<I", eos_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so store the encoder and its word cache there.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(broadcast.value["definition"])
        encode = (
            broadcast.value["encoder"].encode_by_words
            if word_by_word
            else broadcast.value["encoder"].encode
        )
        for batch in batches:
            for row_slice in iter_bounded_slices(
                batch["text"], len(batch), LOOKUP_BYTES
            ):
                packed_ids = pc.binary_join_element_wise(
                    encode(batch["text"][row_slice].fill_null(b"")), eos_bytes, b""
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "token_ids": packed_ids}
                )

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").cast("binary").alias("text"),
    )
    return texts_df.mapInArrow(tokenize, "doc_id BIGINT, token_ids BINARY")


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of previously seen words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = self.word_ids = pa.array([], pa.binary())
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array(
            [bool(suffix and token and token.endswith(suffix)) for token in tokens]
        )
        # Disable tokenizer threading because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, bypassing the word cache."""
        packed_ids = []
        for row_slice in iter_bounded_slices(texts):
            strings = texts[row_slice].cast(pa.string()).to_pylist()
            for encoding in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                packed_ids.append(struct.pack(f"<{len(encoding)}I", *encoding.ids))
        return pa.array(packed_ids, pa.binary())

    def encode_by_words(self, texts: pa.Array) -> pa.Array:
        """Return the same ids as `encode` by concatenating the cached ids of each text's words."""
        words, text_offsets = _split_words(texts)
        dict_array = words.dictionary_encode()
        # `cache_indices` maps each distinct word to its cache position. Hashing the shorter list is faster.
        dict_indices = (
            pc.index_in(self.words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        new_words = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self.word_ids, self._encode_new(new_words)])
        self.words, self.word_ids = (
            pa.concat_arrays([self.words, new_words])[:WORD_CACHE_SIZE],
            word_ids[:WORD_CACHE_SIZE],
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                text_offsets, word_ids.take(cache_indices).take(dict_array.indices)
            ),
            b"",
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Alphabetic words are joined for encoding, then split at end-of-word tokens."""
        trimmed = pc.ascii_ltrim_whitespace(words.cast(pa.string()))
        is_alpha = pc.utf8_is_alpha(trimmed)
        alpha_words = trimmed.filter(is_alpha)
        encoded = [words[:0]]
        for row_slice in iter_bounded_slices(alpha_words):
            joined_text = " ".join(alpha_words[row_slice].to_pylist())
            ids = np.array(
                self.tokenizer.encode_batch_fast(
                    [joined_text], add_special_tokens=False
                )[0].ids,
                "<u4",
            )
            offsets = 4 * np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1])
            word_count_matches = len(offsets) == len(alpha_words[row_slice]) + 1
            encoded.append(
                _to_binary_array(ids, offsets)
                if word_count_matches
                else self.encode(alpha_words[row_slice])
            )
        is_non_alpha = pc.invert(is_alpha)
        partially_encoded = pc.replace_with_mask(
            words, is_alpha, pa.concat_arrays(encoded)
        )
        return pc.replace_with_mask(
            partially_encoded, is_non_alpha, self.encode(words.filter(is_non_alpha))
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and each text's offset into them, normalizing spellings that produce the same ids."""
    joined = bytearray().join(texts.to_pylist())
    text_offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts))])
    kinds = np.frombuffer(joined.translate(BYTE_KINDS) + bytes([OTHER]), np.uint8)
    is_word_start = kinds == SPACE

    characters = np.frombuffer(joined, np.uint8)
    characters[np.flatnonzero(characters == ord("\n"))] = ord(" ")
    characters[
        np.flatnonzero(
            is_word_start[:-2] & (kinds[1:-1] == CAPITAL) & (kinds[2:] == SMALL)
        )
        + 1
    ] += ord("a") - ord("A")

    is_word_start[1:] |= (kinds[:-1] <= CAPITAL) & (kinds[1:] == STOP)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return _to_binary_array(characters, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def write_token_files(
    tokens_df: DataFrame,
    path: str,
    max_code_bits: int = MAX_CODE_BITS,
    block_tokens: int = TOKENS_PER_BLOCK,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Write `doc_id` and `token_ids` as token files to a new directory.

    The Huffman code is optimal for the corpus's token frequencies, subject to the `max_code_bits` length limit.
    Documents are compressed before they are shuffled into shards. Shards have roughly equal token counts, even if
    document length is skewed along `doc_id`, and hold at most `shard_tokens` on average.

    Null `token_ids` are stored as empty. Duplicate rows are kept and stored adjacently, and a null `doc_id` sorts first.
    Empty input produces a dataset with no documents.
    """
    if max_code_bits > CODE_BITS_LIMIT:
        raise ValueError(f"Codes may have at most {CODE_BITS_LIMIT} bits.")
    spark = tokens_df.sparkSession
    with temporary_folder(spark) as staging_dir:
        # The ids are read twice, for counting and compression, so stage them to avoid tokenizing twice.
        (
            tokens_df.select(
                F.col("doc_id").cast("long"),
                F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
            )
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
            .write.parquet(f"{staging_dir}/ids", compression="zstd")
        )
        staged_df = spark.read.parquet(f"{staging_dir}/ids")

        counts_df = (
            staged_df.select("token_ids")
            .mapInArrow(_count_token_ids, "id BIGINT, uses BIGINT")
            .groupBy("id")
            .sum("uses")
        )
        counts_by_id = dict(counts_df.collect())
        counts = np.array(
            [
                counts_by_id.get(token_id, 0)
                for token_id in range(max(counts_by_id, default=0) + 1)
            ]
        )
        code = HuffmanCode(compute_code_lengths(counts, max_code_bits), block_tokens)

        n_shards = max(
            spark.sparkContext.defaultParallelism * 2,
            math.ceil(counts.sum() / shard_tokens),
        )
        shard_bounds = _compute_shard_bounds(staged_df, int(counts.sum()), n_shards)

        def assign_shards(doc_ids: pa.Array) -> pa.Array:
            shard_ids = np.searchsorted(
                np.array(shard_bounds, np.int64), doc_ids.fill_null(-(2**63)).to_numpy()
            )
            return pa.array(shard_ids, pa.int32())

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_bounded_slices(
                    batch["token_ids"], DOCUMENTS_PER_SLICE
                ):
                    doc_ids = batch["doc_id"][row_slice]
                    n_tokens = batch["n_tokens"][row_slice]
                    ids = np.frombuffer(
                        b"".join(batch["token_ids"][row_slice].to_pylist()), "<u4"
                    )
                    columns = [
                        doc_ids,
                        n_tokens,
                        *code.encode(ids, n_tokens.to_numpy()),
                        assign_shards(doc_ids),
                    ]
                    yield pa.record_batch(
                        columns,
                        ["doc_id", "n_tokens", "bit_offsets", "payload", "shard"],
                    )

        # `start` is the shard's offset (from one collected row per shard) plus the preceding tokens within the shard.
        shard_col = F.arrow_udf(assign_shards, "int")("doc_id")
        shard_sizes = dict(
            staged_df.select(shard_col.alias("shard"), "n_tokens")
            .groupBy("shard")
            .sum("n_tokens")
            .collect()
        )
        shard_offsets = np.cumsum(
            [0, *(shard_sizes.get(shard_id, 0) for shard_id in range(n_shards))]
        )
        shard_window = (
            Window.partitionBy("shard")
            .orderBy("doc_id", "payload")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        start_col = (
            F.lit(shard_offsets)[F.col("shard")]
            + F.sum("n_tokens").over(shard_window)
            - F.col("n_tokens")
        )
        (
            staged_df.mapInArrow(compress, PACKED_SCHEMA)
            .repartitionById(n_shards, "shard")
            .select(
                "shard",
                "doc_id",
                start_col.alias("start"),
                "n_tokens",
                "bit_offsets",
                "payload",
            )
            .write.partitionBy("shard")
            .parquet(f"{path}/documents", compression="uncompressed")
        )

    # Write the code table last so that a partially written dataset cannot be read.
    header = pa.table(
        {
            "code_lengths": [code.lengths.astype(np.int32)],
            "block_tokens": [block_tokens],
        }
    )
    spark.createDataFrame(header).write.parquet(f"{path}/code")


def _compute_shard_bounds(
    documents_df: DataFrame, n_tokens: int, n_shards: int
) -> list[int]:
    """Return the inclusive upper `doc_id` bound of each shard but the last, as quantiles weighted by token count.

    Each document is sampled at a fixed token interval from a hashed offset, and the quantiles are those of the samples.
    """
    interval = max(1, n_tokens // (SAMPLES_PER_SHARD * n_shards))
    n_samples = F.floor(
        (F.col("n_tokens") + F.pmod(F.xxhash64("doc_id"), F.lit(interval))) / interval
    ).cast("int")
    samples_df = documents_df.select(
        F.explode(F.array_repeat("doc_id", n_samples)).alias("doc_id")
    )
    quantiles = [shard_id / n_shards for shard_id in range(1, n_shards)]
    return (
        samples_df.agg(
            F.percentile_approx("doc_id", quantiles, max(10_000, 10 * n_shards))
        ).first()[0]
        or []
    )


def _count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["token_ids"], DOCUMENTS_PER_SLICE):
            ids = np.frombuffer(
                b"".join(batch["token_ids"][row_slice].to_pylist()), "<u4"
            )
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files into `doc_id`, `start`, `n_tokens` and `token_ids`."""
    header = spark.read.parquet(f"{path}/code").first()
    code = HuffmanCode(np.array(header.code_lengths), header.block_tokens)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_table = code.decoding_table()
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["payload"], DOCUMENTS_PER_SLICE):
                rows = batch[row_slice]
                token_ids = code.decode(
                    lookup_table,
                    rows["bit_offsets"],
                    rows["payload"],
                    rows["n_tokens"].to_numpy(),
                )
                yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                    "token_ids", token_ids
                )

    compressed_df = spark.read.schema(f"start BIGINT, {PACKED_SCHEMA}").parquet(
        f"{path}/documents"
    )
    return compressed_df.mapInArrow(
        decompress, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
    )


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg, 1990)."""
    ids_by_frequency = np.argsort(counts, kind="stable")[
        np.count_nonzero(counts == 0) :
    ]
    if len(ids_by_frequency) > 2**max_bits:
        raise ValueError(
            f"{len(ids_by_frequency)} different ids do not fit in codes of {max_bits} bits."
        )
    if len(ids_by_frequency) < 2:
        return (counts > 0).astype(np.int64)

    # Each level merges the leaves with the packages (pairs) of the previous level, in ascending order of weight.
    leaves = counts[ids_by_frequency]
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    # Expand the top level's 2n - 2 lowest-weight items. An id's code length is the number of levels that select it.
    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_frequency[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths. Encodes and decodes documents in batches."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths.astype(np.uint8)
        self.block_tokens = block_tokens
        self.longest = max(int(lengths.max()), 1)
        self.ids_in_order = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ].astype(np.uint32)
        # Padded to the maximum length, each code covers a range of values, and the ranges are contiguous.
        range_sizes = 1 << (self.longest - lengths[self.ids_in_order])
        self.padded_codes = np.zeros(len(lengths), np.uint32)
        self.padded_codes[self.ids_in_order] = np.cumsum(range_sizes) - range_sizes

    def decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the lookup table from every possible lookahead bit pattern to the next token id and its code length."""
        ids = np.repeat(
            self.ids_in_order,
            1 << (self.longest - self.lengths[self.ids_in_order].astype(np.int64)),
        )
        return ids, self.lengths[ids]

    def encode(
        self, ids: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Encode the concatenated ids of a batch of documents into each document's block offsets and payload."""
        token_offsets = np.concatenate([[0], np.cumsum(n_tokens)])
        unpadded_offsets = np.concatenate(
            [[0], np.cumsum(self.lengths[ids], dtype=np.int64)]
        )
        byte_offsets = np.concatenate(
            [[0], np.cumsum((np.diff(unpadded_offsets[token_offsets]) + 7) // 8)]
        )
        bit_pos = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[token_offsets[:-1]], n_tokens
        )

        # A code starts in one 32-bit word and may spill into the next. Codes that start in the same word are ORed.
        shifted_codes = (
            self.padded_codes[ids].astype(np.uint64) << (64 - self.longest)
        ) >> (bit_pos & 31).astype(np.uint64)
        group_starts = np.flatnonzero(np.diff(bit_pos >> 5, prepend=-1))
        merged = np.bitwise_or.reduceat(shifted_codes, group_starts)
        word_indices = bit_pos[group_starts] >> 5
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices] = merged >> 32
        words[word_indices + 1] |= merged.astype(np.uint32)

        doc_indices, block_indices, block_offsets = self._blocks(n_tokens)
        bit_offsets = (
            bit_pos[token_offsets[doc_indices] + block_indices * self.block_tokens]
            - 8 * byte_offsets[doc_indices]
        )
        return pa.ListArray.from_arrays(block_offsets, bit_offsets), _to_binary_array(
            words.astype(">u4"), byte_offsets
        )

    def decode(
        self,
        lookup_table: tuple[np.ndarray, np.ndarray],
        bit_offsets: pa.Array,
        payloads: pa.Array,
        n_tokens: np.ndarray,
    ) -> pa.Array:
        """Decode each document's token ids. Decoding is vectorized across blocks, with one table lookup per token."""
        id_lookup, length_lookup = lookup_table
        doc_indices, block_indices, _ = self._blocks(n_tokens)
        payload_bytes = payloads.to_pylist()
        bit_pos = (
            8 * np.cumsum([0, *map(len, payload_bytes)])[doc_indices]
            + bit_offsets.flatten().to_numpy()
        )
        # A document's last block reads past its payload, so zero-pad the stream. The extra ids are dropped below.
        stream = b"".join(payload_bytes) + bytes(4 * self.block_tokens + 4)
        word_at_byte = np.ndarray(len(stream) - 3, ">u4", stream, strides=1).astype(
            np.int64
        )

        ids = np.empty((self.block_tokens, len(bit_pos)), "<u4")
        for step in range(self.block_tokens):
            lookahead = (
                word_at_byte[bit_pos >> 3] >> (32 - self.longest - (bit_pos & 7))
            ) & (len(id_lookup) - 1)
            ids[step] = id_lookup[lookahead]
            bit_pos += length_lookup[lookahead]

        is_valid = (
            np.arange(self.block_tokens)
            < (n_tokens[doc_indices] - block_indices * self.block_tokens)[:, None]
        )
        return _to_binary_array(
            ids.T[is_valid], 4 * np.concatenate([[0], np.cumsum(n_tokens)])
        )

    def _blocks(
        self, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's document index, its index within that document, and each document's block offset."""
        n_blocks = -(-n_tokens // self.block_tokens)
        block_offsets = np.concatenate([[0], np.cumsum(n_blocks)])
        doc_indices = np.repeat(np.arange(len(n_tokens)), n_blocks)
        return (
            doc_indices,
            np.arange(block_offsets[-1]) - block_offsets[doc_indices],
            block_offsets,
        )
