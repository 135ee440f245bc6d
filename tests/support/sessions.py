"""A Spark session that exercises the library's cluster-scale code paths on small tables."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import rewrite, sizing


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session that treats every table as large and disables automatic broadcast joins.

    The session also uses a different time zone and different shuffle partition settings.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "LARGE_TABLE_BYTES", 0)
        patch.setattr(rewrite, "MONTH_FOLDERS_FROM_BYTES", 0)
        yield session
