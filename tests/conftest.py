"""Shared fixtures for Spark sessions and test table directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import as_if_large
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which are faster with the C1 JIT compiler than with the optimizing C2.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
    }
    session = build_session("tallyhouse tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_spark(spark) -> Iterator[SparkSession]:
    """A session that forces the large-table code paths, regardless of table size."""
    with as_if_large(spark) as session:
        yield session


@pytest.fixture
def broadcasting_spark(large_spark) -> SparkSession:
    """A session that treats all tables as large, but allows broadcasting a batch's keys to prefilter them."""
    large_spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return large_spark


@pytest.fixture(params=["small", "large"])
def any_spark(request) -> SparkSession:
    """Parametrize a test over the small-table and large-table code paths."""
    return request.getfixturevalue(
        "spark" if request.param == "small" else f"{request.param}_spark"
    )


@pytest.fixture(scope="session")
def sample_location() -> str:
    """Path to a sample retail dataset with a few thousand sales."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_location(tmp_path_factory) -> str:
    """Path to small edge-case tables with ties, gaps, orphan keys and unusual strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_location(tmp_path_factory) -> str:
    """Path to a dataset in which every input table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), []),
    )
