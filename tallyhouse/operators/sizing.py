"""Table size estimates, and the thresholds for choosing between small-table and large-table strategies.

``spark.sql.autoBroadcastJoinThreshold`` limits every broadcast; a negative value disables broadcasting.
"""

from pyspark.sql import DataFrame, SparkSession

# Below this size, an extra job or stage costs more than the shuffle it would avoid.
LARGE_TABLE_BYTES = 256 << 20

# Hash table overhead per row, excluding the key, and the memory limit for a table of broadcast keys.
BYTES_PER_HASHED_KEY = 48
MAX_BROADCAST_KEY_BYTES = 1 << 30
# Spark compares its threshold with compressed file sizes; the data is about this many times larger in memory.
_MEMORY_EXPANSION_FACTOR = 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate from ``explain("cost")``: close for a scan, too high after an aggregate or join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_large(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` exceeds ``LARGE_TABLE_BYTES``. Errs toward True."""
    return estimate_size_bytes(df) > LARGE_TABLE_BYTES


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated to fit within the session's broadcast threshold. Errs toward False."""
    return estimate_size_bytes(df) <= _broadcast_threshold(df.sparkSession)


def key_budget(spark: SparkSession) -> int:
    """Return the memory budget, in bytes, for broadcasting join keys whose size has been measured."""
    return min(
        _MEMORY_EXPANSION_FACTOR * _broadcast_threshold(spark), MAX_BROADCAST_KEY_BYTES
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    number = size.rstrip("kmgtp")
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(
        size.removeprefix(number)
    )
