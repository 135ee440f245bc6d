"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64


def with_offset(
    df: DataFrame,
    output_col: str,
    group_col: str,
    weight: Column,
    key_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight`` within each group, ordered by a hash of ``key_cols``.

    Each group is split into hash ranges, about a dozen per shuffle partition. Each range is summed by one task and
    offset by the total of the preceding ranges. The result does not depend on the number of ranges.
    ``df`` is read twice, and ``group_col`` must not contain nulls.
    """
    range_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
    )
    hashed = df.withColumn("_draw", xxhash64(*key_cols))
    bucketed = hashed.withColumn("_range", shiftright("_draw", 64 - range_bits))

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    totals = bucketed.groupBy(group_col, "_range").agg(F.sum(weight).alias("_base"))
    bases = totals.withColumn(
        "_base",
        sum_preceding(col("_base"), Window.partitionBy(group_col).orderBy("_range")),
    )
    local_offset = sum_preceding(
        weight, Window.partitionBy(group_col, "_range").orderBy("_draw", *key_cols)
    )
    return bucketed.join(bases, [group_col, "_range"]).select(
        *df.columns, (col("_base") + local_offset).alias(output_col)
    )
