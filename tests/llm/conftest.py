"""Fixtures for the training-data operators: small corpora and the sample data and tokenizer directories."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "quality",
        "toxic",
        "held_out",
        "n_words",
        "spans",
        "fingerprint",
        "component_id",
        "node",
        "count",
    ),
    *(
        "lines",
        "removed_lines",
        "entities",
        "kind",
        "value",
        "names",
        "token_ids",
        "n_tokens",
        "rank",
        "row",
    ),
)


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with a dummy column for each conflicting name."""

    def make_corpus(
        texts: Iterable[str | None], doc_ids: Iterable[int | None] | None = None
    ) -> DataFrame:
        texts = pa.array(texts, pa.string())
        table = pa.table(
            {
                "doc_id": pa.array(doc_ids or range(len(texts)), pa.int64()),
                "text": texts,
            }
        )
        return (
            spark.createDataFrame(table)
            .repartition(3)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("junk")))
        )

    return make_corpus


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
