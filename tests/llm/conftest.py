"""Spark session fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import joins


@pytest.fixture
def cluster(large_spark) -> SparkSession:
    """A session with broadcast joins disabled and small Arrow batches, so that groups span several batches."""
    large_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return large_spark


@pytest.fixture
def sieving_cluster(cluster, monkeypatch) -> SparkSession:
    """The ``cluster`` session, with enough broadcast budget for a single-bitmap prefilter."""
    monkeypatch.setattr(joins, "key_budget", lambda _: 4096)
    return cluster
