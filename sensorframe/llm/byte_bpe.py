"""Byte-level BPE encoding and decoding using a tiktoken rank file.

Merges are applied by sentencepiece, using a model built directly from the ranks without any training. Each byte is
mapped to one Unicode letter, a token's piece is its bytes under that mapping, and its score is its negated rank.
Merging the highest-scoring adjacent pair is therefore equivalent to merging the pair with the lowest rank.

Token ids are stored as one binary value per document, packed as little-endian unsigned 32-bit integers.
"""

import base64
import functools
import os
import struct
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from sensorframe.llm.batches import iter_bounded_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
# The GPT-2 pre-tokenization pattern. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKEN_REGEX = regex.compile(SPLIT_PATTERN)
PRE_TOKEN_CACHE_SIZE = 2**19

ENCODED_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, token_ids BINARY"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, decoded BINARY"

# Map bytes to U+0100 through U+01FF, all of which sentencepiece treats as ordinary letters.
BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(256)}
CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()
}

# Field numbers and enum values from sentencepiece's protobuf model schema.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TRAINER_MODEL_TYPE_FIELD = 3
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
UNKNOWN_PIECE, CONTROL_PIECE = 2, 3
BPE_MODEL_TYPE = 2


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of the ids and decoded bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = build_sentencepiece_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return encode_and_decode(documents, model).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_sentencepiece_model(rank_file: str | Path) -> bytes:
    """Serialise a rank file as a sentencepiece BPE model, with ranks as token ids and normalisation disabled."""
    lines = (
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sum(len(token) == 1 for token in tokens.values()) != 256:
        raise ValueError(
            f"{rank_file} does not have one token for each of the 256 bytes."
        )

    pieces = []
    for rank in range(max(tokens) + 1):
        if rank in tokens:
            piece_text = tokens[rank].decode("latin-1").translate(BYTE_TO_CODE_POINT)
            pieces.append(
                _encode_protobuf_field(PIECE_TEXT, piece_text.encode())
                + _encode_protobuf_field(PIECE_SCORE, float(-rank))
            )
        else:
            pieces.append(
                _encode_protobuf_field(PIECE_TEXT, f"<free{rank}>".encode())
                + _encode_protobuf_field(PIECE_TYPE, CONTROL_PIECE)
            )
    # The format requires an <unk> piece. It is never emitted because every byte has a token.
    pieces.append(
        _encode_protobuf_field(PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(PIECE_TYPE, UNKNOWN_PIECE)
    )

    disabled_options = (
        _encode_protobuf_field(option, 0)
        for option in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES)
    )
    return (
        b"".join(_encode_protobuf_field(MODEL_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            MODEL_TRAINER,
            _encode_protobuf_field(TRAINER_MODEL_TYPE_FIELD, BPE_MODEL_TYPE),
        )
        + _encode_protobuf_field(
            MODEL_NORMALIZER,
            _encode_protobuf_field(NORMALIZER_NAME, b"identity")
            + b"".join(disabled_options),
        )
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Tokenize each document in full, returning one row of `doc_id`, `n_tokens` and `token_ids` per input row.

    Null text is treated as empty and produces no tokens. Special-token strings are encoded as ordinary text.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        lambda batches: _encode_batches(batches, model), ENCODED_SCHEMA
    )


def decode_documents(tokens: DataFrame, model: bytes) -> DataFrame:
    """Decode the output of `encode_documents`, adding the resulting bytes as a `decoded` column.

    Null `token_ids` decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    return tokens.select("doc_id", "n_tokens", "token_ids").mapInArrow(
        lambda batches: _decode_batches(batches, model), DECODED_SCHEMA
    )


def encode_and_decode(documents: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode in a single pass, so each task needs one Python worker instead of two."""
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        lambda batches: _decode_batches(_encode_batches(batches, model), model),
        DECODED_SCHEMA,
    )


def pre_tokenize(text: str) -> list[str]:
    """Split text into pre-tokens, matching tiktoken's definition of letters and digits.

    The `regex` module supports a newer Unicode version than tiktoken. The tokenizers library has the same Unicode
    tables as tiktoken, so it classifies the code points that are unassigned in Python's tables. Those it considers
    neither letters nor digits are masked with a placeholder symbol before matching.
    """
    unassigned_chars = (
        ""
        if text.isascii()
        else "".join(char for char in set(text) if unicodedata.category(char) == "Cn")
    )
    if not unassigned_chars:
        return PRE_TOKEN_REGEX.findall(text)
    symbols = normalizers.Replace(Regex(r"[\p{L}\p{N}]"), "").normalize_str(
        unassigned_chars
    )
    masked = text.translate(dict.fromkeys(map(ord, symbols), "#"))
    return [
        text[match.start() : match.end()] for match in PRE_TOKEN_REGEX.finditer(masked)
    ]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    unk_id = processor.unk_id()

    @functools.lru_cache(PRE_TOKEN_CACHE_SIZE)
    def encode_pre_token(pre_token: str) -> bytes:
        piece_text = pre_token.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
        # A pre-token found in the vocabulary is emitted as one token, even if no merge sequence produces it.
        piece_id = processor.piece_to_id(piece_text)
        ids = processor.encode(piece_text) if piece_id == unk_id else [piece_id]
        return struct.pack(f"<{len(ids)}I", *ids)

    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            texts = batch["text"][row_slice].fill_null("").to_pylist()
            packed = [
                b"".join(map(encode_pre_token, pre_tokenize(text))) for text in texts
            ]
            n_tokens = [len(ids) // 4 for ids in packed]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": n_tokens,
                    "token_ids": packed,
                }
            )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    piece_bytes = [
        (
            None
            if piece.isascii()
            else piece.translate(CODE_POINT_TO_BYTE).encode("latin-1")
        )
        for piece in pieces
    ]
    id_to_bytes = pa.array(piece_bytes, pa.binary())

    for batch in batches:
        for row_slice in iter_bounded_slices(batch["token_ids"]):
            packed = batch["token_ids"][row_slice].fill_null(b"").to_pylist()
            token_bytes = id_to_bytes.take(np.frombuffer(b"".join(packed), "<u4"))
            if token_bytes.null_count:
                raise IndexError("A token id is not in the vocabulary.")
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
            yield batch[row_slice].append_column(
                "decoded",
                pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b""),
            )
