"""One Spark session for all tests, and the folders of tables that they run on."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cohortree.session import TASK_ROWS_CONF, build_session, settings
from tests.awkward_tables import write_edge_case_tables
from tests.support import Query


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Far from UTC, so that a query that depends on the zone fails.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def sample_tables(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory, small_tables: str) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_tables, folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_tables", "awkward_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, tables: str
) -> dict[Query, Future[pa.Table]]:
    """Runs the queries of all selected tests side by side, since on small tables each leaves most cores idle."""
    wanted = [
        item.callspec.params["query"]
        for item in request.session.items
        if "result" in item.fixturenames
    ]

    def run(query: Query) -> pa.Table:
        return query(spark, tables).toArrow()

    with ThreadPoolExecutor(4) as batches, ThreadPoolExecutor(1) as streams:
        pools = {
            query: streams if query.__name__.startswith("stream_") else batches
            for query in wanted
        }
        return {query: pool.submit(run, query) for query, pool in pools.items()}


@pytest.fixture
def result(results: dict[Query, Future[pa.Table]], query: Query) -> pa.Table:
    """The result on `tables` of the query that the test names with `checks`."""
    return results[query].result()


@pytest.fixture
def cramped(spark: SparkSession) -> Iterator[SparkSession]:
    """A session in which a few hundred rows behave like a huge table: nothing fits a task, a batch or a broadcast."""
    tight = {
        TASK_ROWS_CONF: "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with settings(spark, tight):
        yield spark
