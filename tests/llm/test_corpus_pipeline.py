"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import hashlib
import re
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sensorframe.operators.skew import BROADCAST_BYTES_CONF_KEY
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

FOOTER = "This made-up footer stands below several documents of the corpus."
QUESTION = generate_prose(900, 45)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    # Every fourth text among the first 100 is corrupted on purpose.
    texts = [
        generate_prose(seed, 30 + 20 * seed).replace(" ", " " if seed % 4 else " $$$ ")
        for seed in range(100)
    ]
    texts += [
        f"{generate_prose(100, 90)}\n{FOOTER}",
        f"{generate_prose(101, 90)}\n{FOOTER}",
        texts[1],
        texts[99] + " Postscript.",
        f"{generate_prose(104, 200)} {QUESTION}",
        f"{generate_prose(105, 1800)} {QUESTION}",
        None,
        "",
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = pd.DataFrame(
        {"doc_id": range(len(texts)), "text": texts, "lang": "en", "source": "made up"}
    )
    documents.assign(n_chars=documents.text.fillna("").str.len()).to_parquet(
        corpus_dir / "documents.parquet"
    )
    labels = {
        "doc_id": range(100),
        "quality": [int(doc_id % 4 > 0) for doc_id in range(100)],
    }
    pd.DataFrame(labels).to_parquet(corpus_dir / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [QUESTION]}).to_parquet(
        corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, data_dir, tmp_path):
    tokens = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
    )
    paths = [f"{data_dir}/documents.parquet", *sorted(tmp_path.iterdir())[:-1]]
    tables = [pd.read_parquet(path).set_index("doc_id") for path in paths]

    dropped_ids = [
        set(before.index) - set(after.index)
        for before, after in zip(tables, tables[1:])
    ]
    assert dropped_ids == [{*range(0, 100, 4), 106, 107}, {102}, {103}, {104}]
    assert all(table.dtypes.equals(tables[0].dtypes) for table in tables)

    final = tables[-1]
    assert final.index[final.text != tables[0].text[final.index]].tolist() == [101]
    assert (
        final.text[101] == generate_prose(101, 90)
        and (final.n_chars == final.text.str.len()).all()
    )
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in final.text.items()
    }
    assert tokens.decoded_sha256.to_dict() == digests


def test_no_stage_shuffles_text_when_broadcast_is_disabled(
    session_with, data_dir, tmp_path, monkeypatch, capsys
):
    def with_explain(stage):
        def run_stage(*args):
            result_df = stage(*args)
            result_df.explain("formatted")
            return result_df

        return run_stage

    spark = session_with(
        {BROADCAST_BYTES_CONF_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_explain(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    }

    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if "text#" in columns
    ]
    assert retained_ids == {*range(102), 105} - {*range(0, 100, 4)}
    assert not spark.catalog.listTables(pattern="corpus_*")


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for file in Path(data_dir).iterdir():
        pq.write_table(pq.read_table(file).slice(0, 0), tmp_path / file.name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, data_dir, name, stage):
    docs = corpus(
        [
            *EDGE_CASE_TEXTS,
            generate_prose(1, 200_000),
            generate_prose(2, 99),
            generate_prose(2, 99),
        ],
        [*range(500, 508), 600, 600],
    )
    result_df = stage(spark, docs, data_dir)
    retained_ids = [row.doc_id for row in result_df.collect()]

    expected_blank_ids = {"quality": [], "simhash_dedup": [500]}.get(
        name, [500, 501, 502]
    )
    assert sorted(retained_ids) == [*expected_blank_ids, *range(503, 508), 600, 600]
    assert name == "byte_bpe" or result_df.dtypes == docs.dtypes
    assert stage(spark, corpus([]), data_dir).collect() == []
