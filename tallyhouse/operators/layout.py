"""Control partitioning and avoid repeated expression evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer

from tallyhouse.operators.sizing import estimate_size_bytes, is_large

# Compressed text per partition: the target that keeps a core busy parsing, and the minimum that justifies a task.
_TARGET_PARTITION_BYTES = 32 << 20
_MIN_PARTITION_BYTES = 32 << 10


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across cores before expensive parsing, since it may be a single row group.

    Input that is already large enough to use all cores is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_PARTITION_BYTES)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes < num_cores * _TARGET_PARTITION_BYTES
        else df
    )


def evaluate_once(df: DataFrame, output_col: str, expression: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Catalyst pushes a filter below a projection by inlining the projection's expressions.
    It does not do so through a generator, so a single-element ``explode`` acts as a pushdown barrier.
    """
    return df.withColumn(output_col, explode_outer(array(expression)))


def coalesce_summary(summary: DataFrame, source: DataFrame) -> DataFrame:
    """Reduce an aggregate of ``source`` to one partition, so that sorting or comparing its rows needs no shuffle.

    Use only for low-cardinality aggregates (by date, region or category) that do not grow with sales volume.
    The partial aggregates of a large source do grow, so they are merged in parallel first.
    """
    return summary.repartition(1) if is_large(source) else summary.coalesce(1)


def rebalance_for_write(df: DataFrame, *cluster_by: str) -> DataFrame:
    """Rebalance before writing, coalescing small partitions and splitting skewed ``cluster_by`` values."""
    return df.hint("rebalance", *cluster_by)
