"""Deterministic, size-bounded sampling for model training."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays


def sampling_hash_threshold(sample_size: int, row_count: int) -> float:
    """Return a 64-bit hash threshold that selects at least ``sample_size`` rows, and few more, with high probability."""
    return (
        2 * (sample_size + 6 * math.sqrt(sample_size) + 20) / row_count - 1
    ) * 2.0**63


def sample_per_label(df: DataFrame, max_rows: int) -> tuple[DataFrame, dict]:
    """Return up to ``max_rows`` distinct rows, with an equal quota per ``label``, and each label's total row count.

    Rows with the lowest ``draw`` (a 64-bit hash) are selected, so the sample does not depend on partitioning.
    Rows are prefiltered with a conservative hash threshold to limit the shuffle.
    """
    counts = dict(df.groupBy("label").count().take(max_rows + 1))
    if len(counts) > max_rows:
        raise ValueError(
            f"There are more labels than the {max_rows} rows of the sample"
        )
    if not counts:
        return df, counts
    quota = max_rows // len(counts)
    thresholds = [sampling_hash_threshold(quota, count) for count in counts.values()]
    candidates = df.filter(
        col("draw") <= map_from_arrays(lit(list(counts)), lit(thresholds))[col("label")]
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", *df.columns)
    )
    return (
        candidates.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= quota)
        .drop("place"),
        counts,
    )
