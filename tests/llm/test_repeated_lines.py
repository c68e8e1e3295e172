"""Test line deduplication against an in-memory reference that tracks every run of lines seen."""

import random

import pandas as pd
import pytest

from sensorframe.llm.repeated_lines import (
    line_deduplicated_documents,
    remove_repeated_runs,
)
from sensorframe.operators.skew import BROADCAST_BYTES_CONF_KEY, CHUNK_ROWS_CONF_KEY
from tests.llm.texts import EDGE_CASE_TEXTS


def reference_deduplicate_lines(
    texts: list[str | None], run_lines: int = 3, run_characters: int = 50
) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + 2 * run_lines, len(non_blank)) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                if run in seen and (
                    len(run) >= run_lines or len("".join(run)) >= run_characters
                ):
                    removed.update(line_numbers)
                seen.add(run)
        deduplicated = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((text and deduplicated, sorted(removed)))
    return results


def test_removes_repeated_runs_and_keeps_short_matches(corpus):
    notice = "This made-up notice is long enough to count as a run on its own."
    texts = [
        f"a\nb\nc\nd\n{notice}",
        "x\nb\n\n c\r\nd\ny",
        "a\nb\nz\nc\nd",
        f"own\n{notice}",
        notice,
        "q\nq\nq\nq\nq",
    ]
    rows = remove_repeated_runs(corpus(texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [texts[0], "x\n\ny", texts[2], "own", "", "q"]
    assert [row.removed_lines for row in rows] == [
        [],
        [1, 3, 4],
        [],
        [1],
        [0],
        [1, 2, 3, 4],
    ]
    assert {row.lines for row in rows} == {"junk"}


@pytest.mark.parametrize(
    ("run_lines", "run_characters", "settings"),
    [
        (3, 50, {}),
        (5, 12, {BROADCAST_BYTES_CONF_KEY: 0, CHUNK_ROWS_CONF_KEY: 50}),
        (1, 50, {}),
    ],
)
def test_removed_lines_match_reference(
    session_with, run_lines, run_characters, settings
):
    rng = random.Random(run_lines)
    lines = [*"abcdefg", "", " a ", "medium", "l" * 30, "é" * 49, "w" * 50]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(300)),
    ]
    documents = session_with(settings).createDataFrame(
        list(enumerate(texts)), "doc_id BIGINT, text STRING"
    )
    rows = (
        remove_repeated_runs(documents, run_lines, run_characters)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, row.removed_lines) for row in rows
    ] == reference_deduplicate_lines(texts, run_lines, run_characters)


def test_handles_long_text_duplicate_rows_and_null_id(corpus):
    long_text = "\n".join(f"line {line_no}" for line_no in range(60_000))
    documents = corpus(
        [long_text, long_text, f"new\n{long_text}\nend", "line 1\nline 2\nline 3"],
        [1, 1, 2, None],
    )
    rows = remove_repeated_runs(documents).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "line 1\nline 2\nline 3",
        long_text,
        long_text,
        "new\nend",
    ]


def test_line_deduplication_job_on_sample_corpus_and_empty_input(
    spark, corpus, sample_dir
):
    texts = (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    rows = line_deduplicated_documents(spark, sample_dir).orderBy("doc_id").collect()
    assert [
        (row.text, row.removed_lines) for row in rows
    ] == reference_deduplicate_lines(texts)
    assert remove_repeated_runs(corpus([])).collect() == []
