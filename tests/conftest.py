from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from clickloom import session as limits
from clickloom.session import build_session
from clickloom.sources.output import Output
from tests.helpers import create_session_with_conf
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths on small inputs: multiple partitions and no broadcasts."""
    return create_session_with_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            limits.BROADCAST_BYTES.key: 0,
            limits.EXCHANGE_BYTES.key: 0,
            limits.LEXICON_BYTES.key: 0,
            limits.SEARCH_CHUNK_ROWS.key: 8,
        },
    )


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def output(spark: SparkSession, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def started_queries() -> dict:
    return {}


@pytest.fixture
def result_of(
    request: pytest.FixtureRequest, started_queries: dict
) -> Callable[[SparkSession, str], pa.Table]:
    """Return a function that fetches the result of this test's ``query`` parameter.

    Jobs on small tables are mostly idle, so a test's first case runs the queries of all selected cases concurrently.
    """

    def get_result(session: SparkSession, data_dir: str) -> pa.Table:
        if request.function not in started_queries:
            cases = [
                item
                for item in request.session.items
                if getattr(item, "function", None) is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                started_queries[request.function] = {
                    query: pool.submit(
                        lambda query=query: query(session, data_dir).toArrow()
                    )
                    for query in (case.callspec.params["query"] for case in cases)
                }
        return started_queries[request.function][
            request.getfixturevalue("query")
        ].result()

    return get_result
