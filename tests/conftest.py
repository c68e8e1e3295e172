"""One Spark session for all tests, and query results that are computed once and side by side.

Queries run on two sets of tables. `sample` is the study data with default settings. `awkward` is built by the
tests and runs with chunks so small that its longer groups are split while the others stay whole.
"""

import inspect
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensorframe.cli import LOCAL_SPARK_CONF, SPARK_CONF
from sensorframe.operators.skew import CHUNK_ROWS_CONF_KEY
from tests import awkward_tables
from tests.compare import Outcome

# A zone whose clocks jump during the awkward tables' times shows that no result depends on the session's zone.
EDGE_CASE_SPARK_CONF = {
    CHUNK_ROWS_CONF_KEY: 600,
    "spark.sql.session.timeZone": "Europe/Vienna",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="folder under TEST_DATA_DIR that holds the sample tables",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if marker := metafunc.definition.get_closest_marker("queries"):
        cases = [
            (query, tables)
            for query in marker.kwargs["of"]
            for tables in marker.kwargs.get("on", ["awkward"])
        ]
        metafunc.parametrize(
            "outcome",
            cases,
            indirect=True,
            ids=[f"{q.__name__}-{tables}" for q, tables in cases],
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[8]")
        .config(map=SPARK_CONF | LOCAL_SPARK_CONF)
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "3")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark: SparkSession) -> Callable[[dict], SparkSession]:
    """Makes sessions with their own settings."""

    def make(overrides: dict) -> SparkSession:
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, str(value))
        return session

    return make


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
    pytestconfig: pytest.Config,
) -> dict:
    """The folders of both sets of tables. Only the tests that ask for the sample need TEST_DATA_DIR."""
    known = defaultdict(
        lambda: str(
            Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("--sample")
        )
    )
    known["awkward"] = awkward_tables.write_tables(tmp_path_factory.mktemp("awkward"))
    return known


@pytest.fixture(scope="session", autouse=True)
def outcomes(
    request: pytest.FixtureRequest,
    session_with: Callable,
    folders: dict,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict]:
    """Starts every query that the selected tests ask for. Small jobs mostly wait, so several run at once."""
    sessions = {
        "sample": session_with({}),
        "awkward": session_with(EDGE_CASE_SPARK_CONF),
    }
    outputs = tmp_path_factory.mktemp("outputs")

    def run(query: Callable, tables: str) -> Outcome:
        output = outputs / tables / query.__name__
        options = (
            {"output_dir": str(output)}
            if "output_dir" in inspect.signature(query).parameters
            else {}
        )
        rows = query(sessions[tables], folders[tables], **options)
        return Outcome(query.__name__, rows.toArrow(), folders[tables], output)

    cases = (
        item.callspec.params["outcome"]
        for item in request.session.items
        if item.get_closest_marker("queries")
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request: pytest.FixtureRequest, outcomes: dict) -> Outcome:
    return outcomes[request.param].result()


@pytest.fixture
def alone(outcomes: dict) -> None:
    """Waits for those queries, for a test that patches or watches something that they use too."""
    wait(outcomes.values())
