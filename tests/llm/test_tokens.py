"""Test byte-level BPE against tiktoken, and token files with write/read round trips."""

import base64
import hashlib
import heapq
import itertools
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorframe.llm import byte_bpe, token_files
from sensorframe.llm.__main__ import main
from sensorframe.llm.token_files import (
    HuffmanCode,
    compute_code_lengths,
    read_token_files,
    write_token_files,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

FRAGMENTS = [
    *"aAé漢😀9½ \n\t\r\x0b\x1c\x85\xa0　́▁'.-",
    "  ",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<unk>",
]
FRAGMENTS += [
    "<|ENDOFTEXT|>",
    " The",
    "\nJ",
    "\u030c",
    "İ",
    "Σ",
    ",",
    "!",
    "*",
    "\u1c89",
    "\U000323b0",
]
TOKENS_SCHEMA = "doc_id BIGINT, token_ids BINARY"


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_prose(1, 200_000),
        "a" * 20_001,
        " " * 5000 + "x",
        "=-" * 3000,
    ]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def load_tiktoken_encoding(rank_file) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [byte_bpe.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_decode_to_original_text(
    corpus, tokenizer_dir, name
):
    texts = make_edge_case_texts()
    encoding = load_tiktoken_encoding(tokenizer_dir / name)
    model = byte_bpe.build_sentencepiece_model(tokenizer_dir / name)
    documents = corpus([*texts, texts[3]], [*range(len(texts)), 3])
    rows = byte_bpe.decode_documents(
        byte_bpe.encode_documents(documents, model), model
    ).collect()

    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert (row.n_tokens, row.token_ids, row.decoded) == (
            len(ids),
            packed(ids),
            text.encode(),
        )


def test_pre_tokenizer_character_classes_match_tiktoken():
    characters = "".join(
        chr(code_point)
        for code_point in range(0x80, 0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, example in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        # An encoding drops text that its pattern does not match, and each pre-token contains a single character class.
        encoding = tiktoken.Encoding(
            "kind", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        pre_tokens = byte_bpe.pre_tokenize(
            "\n".join(example + character for character in characters)
        )
        matched_characters = "".join(
            pre_token[1:] for pre_token in pre_tokens if pre_token[0] == example
        )
        assert set(matched_characters) == set(
            encoding.decode(encoding.encode_ordinary(characters))
        )


def test_handles_token_unreachable_by_merges_and_gap_in_ranks(corpus, tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        b"yz": 258,
        b"xy": 259,
    }
    rank_file = tmp_path / "tiny.tiktoken"
    rank_file.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for token, rank in ranks.items()
        )
    )
    model = byte_bpe.build_sentencepiece_model(rank_file)

    rows = (
        byte_bpe.encode_documents(corpus(["abc", "abcd", "xyz"]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == [
        packed([256]),
        packed([97, 98, 99, 100]),
        packed([120, 258]),
    ]
    assert (
        byte_bpe.decode_documents(
            byte_bpe.encode_documents(corpus([]), model), model
        ).collect()
        == []
    )


def test_byte_bpe_job_on_sample_corpus(spark, sample_dir, tokenizer_dir):
    encoding = load_tiktoken_encoding(tokenizer_dir / byte_bpe.RANK_FILE)
    expected = []
    for document in pd.read_parquet(f"{sample_dir}/documents.parquet").itertuples():
        ids = encoding.encode_ordinary(document.text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), document.text.encode())
        )
        expected.append((document.doc_id, len(ids), *digests))
    assert sorted(byte_bpe.byte_bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7), st.integers(3, 4))
@settings(max_examples=50, deadline=None, database=None)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits)
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    min_total_bits = min(
        np.dot(bits, sorted(counts, reverse=True))
        for bits in candidates
        if sum(0.5**n for n in bits) <= 1
    )
    assert (lengths[0], lengths[1:] @ counts, (0.5 ** lengths[1:]).sum()) == (
        0,
        min_total_bits,
        1,
    )
    assert lengths.max() <= max_bits


def test_encoded_size_matches_huffman_when_length_limit_is_not_reached():
    counts = np.random.default_rng(0).integers(1, 500, 300)
    heap, total_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        total_bits += merged
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, 25) @ counts == total_bits


def test_codes_are_canonical_and_blocks_have_bit_offsets():
    # Canonical codes by token ID: 1 -> 0, 0 -> 10, 2 -> 110, 4 -> 111.
    code = HuffmanCode(np.array([2, 1, 3, 0, 3]), block_tokens=2)
    offsets, payloads = code.encode(np.array([4, 0, 1, 2, 0, 1]), np.array([5, 0, 1]))
    assert offsets.to_pylist() == [[0, 5, 9], [], [0]]
    assert payloads.to_pylist() == [bytes([0b11110011, 0b01000000]), b"", b"\x00"]


@given(
    st.lists(st.lists(st.integers(0, 39), max_size=60), min_size=1, max_size=6),
    st.sampled_from([6, 13, 25]),
)
@settings(max_examples=80, deadline=None, database=None)
def test_huffman_encode_decode_round_trip(documents, max_bits):
    code = HuffmanCode(
        compute_code_lengths(2 ** np.arange(40), max_bits), block_tokens=7
    )
    n_tokens = np.array([len(ids) for ids in documents])
    encoded = code.encode(np.array(sum(documents, []), np.uint32), n_tokens)
    assert code.decode(code.decoding_table(), *encoded, n_tokens).to_pylist() == list(
        map(packed, documents)
    )


@pytest.mark.parametrize("word_by_word", [True, False])
def test_token_files_store_tokenizer_ids_in_doc_id_order(
    spark, corpus, tokenizer_dir, tmp_path, word_by_word
):
    tokenizer_file, texts = (
        tokenizer_dir / token_files.TOKENIZER_FILE,
        make_edge_case_texts(),
    )
    doc_ids = [2**62 - 3 * i if i % 2 else -i for i in range(len(texts))]
    texts, doc_ids = [*texts, texts[9]], [*doc_ids, doc_ids[9]]
    tokens_df = token_files.tokenize_documents(
        corpus(texts, doc_ids), tokenizer_file, 1, word_by_word
    )
    write_token_files(tokens_df, str(tmp_path / "files"), max_code_bits=12)

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = []
    start = 0
    for doc_id, text in sorted(zip(doc_ids, texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), packed(ids)))
        start += len(ids)
    assert (
        sorted(read_token_files(spark, str(tmp_path / "files")).collect()) == expected
    )

    files = sorted(
        tmp_path.glob("files/documents/*/*.parquet"),
        key=lambda file: int(file.parent.name.split("=")[1]),
    )
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == sorted(doc_ids)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(4, None)], [(4, 0, 0, b"")]),
        (
            [(4, packed([7])), (None, packed([7, 7]))],
            [(None, 0, 2, packed([7, 7])), (4, 2, 1, packed([7]))],
        ),
    ],
)
def test_token_files_handle_empty_input_null_tokens_and_single_distinct_token(
    spark, tmp_path, rows, expected
):
    write_token_files(
        spark.createDataFrame(rows, TOKENS_SCHEMA), str(tmp_path / "files")
    )
    assert (
        read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
        == expected
    )


def test_shards_are_balanced_when_document_lengths_are_skewed(spark, tmp_path):
    rows = [
        (doc_id, packed([7, 8] * (500 if doc_id < 200 else 2)))
        for doc_id in range(4000)
    ]
    write_token_files(
        spark.createDataFrame(rows, TOKENS_SCHEMA), str(tmp_path / "files")
    )
    shard_sizes = (
        pq.read_table(tmp_path / "files/documents")
        .to_pandas()
        .groupby("shard", observed=True)
        .n_tokens.sum()
    )
    assert (
        shard_sizes.sum() == 215_200 and shard_sizes.max() < 1.25 * shard_sizes.mean()
    )


def test_token_files_command_on_sample_corpus(
    spark, sample_dir, tokenizer_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / token_files.TOKENIZER_FILE))
    expected, start = [], 0
    for document in (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .sort_values("doc_id")
        .itertuples()
    ):
        ids = [*tokenizer.encode(document.text, add_special_tokens=False).ids, 1]
        expected.append((document.doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    main(["token-files", "--data", sample_dir, "--output", str(tmp_path)])
    assert (
        sorted(spark.read.parquet(f"{tmp_path}/results/token-files").collect())
        == expected
    )
    assert read_token_files(spark, f"{tmp_path}/token_files").count() == len(expected)
