"""Compute exact per-group medians without moving all of a group's values to one partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

# Log-scale buckets are about 0.1% wide, so a group has at most a few thousand.
_BUCKETS_PER_E_FOLD = 1024


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the ``median`` of ``value_col`` (averaging the two middle values) and the row ``count`` per ``key``.

    Rows are first counted by distinct value. Cumulative counts over coarse buckets then locate the one or
    two buckets that contain the median, and only the distinct values in those buckets are sorted.
    """
    counts = (
        df.filter(f"{key} IS NOT NULL AND {value_col} IS NOT NULL")
        .groupBy(key, value_col)
        .count()
    )
    # A non-nullable bucket avoids an inferred null filter in the join below, so both sides reuse one scan.
    bucket = f"coalesce(signum({value_col}) * rint(log1p(abs({value_col})) * {_BUCKETS_PER_E_FOLD}), 0)"
    counts = counts.selectExpr(
        key, f"{value_col} AS value", "count AS times", f"{bucket} AS bucket"
    )

    # The middle ranks are (count + 1) div 2 and count div 2 + 1; they coincide for an odd count.
    contains_median = "below < count div 2 + 1 AND below + times >= (count + 1) div 2"
    buckets = counts.groupBy(key, "bucket").agg(F.sum("times").alias("times"))
    middle_buckets = buckets.selectExpr(
        "*",
        f"sum(times) OVER (PARTITION BY {key} ORDER BY bucket) - times AS below",
        f"sum(times) OVER (PARTITION BY {key}) AS count",
    ).filter(contains_median)

    candidates = counts.join(middle_buckets.drop("times"), [key, "bucket"])
    preceding_count = expr(
        f"below + sum(times) OVER (PARTITION BY {key}, bucket ORDER BY value) - times"
    )
    middle_values = candidates.withColumn("below", preceding_count).filter(
        contains_median
    )
    return middle_values.groupBy(key).agg(
        avg("value").alias("median"), F.max("count").alias("count")
    )
