"""Row numbering, permutation, top-k and sampling without sorting a whole table or group in one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, pmod

from tallyhouse.functions.hashing import seeded_hash, seeded_index
from tallyhouse.operators.joins import NUM_SALT_BUCKETS
from tallyhouse.operators.layout import evaluate_once
from tallyhouse.session import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_FEISTEL_ROUNDS = 4


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` by ``order_by``, which must have no ties, and return the result and its row count.

    Each range partition is sorted and numbered independently, then materialized so the numbering is
    stable across retries. The row counts, one per shuffle partition, determine each partition's offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("position", monotonically_increasing_id()), "ranges"
    )
    partition_id = f"int(shiftright(position, {_ROW_BITS}))"
    row_counts = dict(numbered.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return numbered.withColumn(
        "position", expr(f"{offset_expr} + position % {1 << _ROW_BITS}")
    ), sum(row_counts.values())


def with_permuted_index(
    df: DataFrame, index_col: str, output_col: str, radix: int, seed: int
) -> DataFrame:
    """Add ``output_col`` by mapping ``index_col`` through a seeded permutation of ``range(radix ** 2)``.

    The permutation is a Feistel network on the index's two digits in base ``radix``. It is computed
    independently for each row, so producing a random order requires no sort.
    """
    df = df.withColumn(output_col, col(index_col))
    high = f"{output_col} div {radix}"
    low = f"{output_col} % {radix}"
    for round_index in range(_FEISTEL_ROUNDS):
        mixed = (
            expr(high) + seeded_index(low, seed, f"shuffle {round_index}", radix)
        ) % radix
        df = evaluate_once(df, output_col, expr(f"{low} * {radix}") + mixed)
    return df


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``position``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def sample_per_group(
    df: DataFrame, group_col: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows per group, keeping all rows of smaller groups.

    Selects the rows with the lowest seeded hash of their unique ``key``, first within each of the
    group's salt buckets and then across the per-bucket results.
    """
    sampled = df.withColumn("_draw", seeded_hash(key, seed, "sample"))
    for partition_cols in (
        [group_col, pmod("_draw", lit(NUM_SALT_BUCKETS))],
        [group_col],
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("_draw", key)
        )
        sampled = sampled.withColumn("_place", row_number).filter(
            f"_place <= {sample_size}"
        )
    return sampled.drop("_draw", "_place")


def sample_exactly(
    df: DataFrame, key: str, sample_size: int, total_rows: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` rows out of ``total_rows``, adding a 1-based ``position``.

    Sorts only the rows whose seeded hash is below a conservative threshold, falling back to
    a full sort if too few qualify.
    """
    hashed = df.withColumn("_draw", seeded_hash(key, seed, "sample"))
    fraction = (sample_size + 6 * math.sqrt(sample_size) + 20) / max(total_rows, 1)
    numbered, num_candidates = with_global_row_number(
        hashed.filter(col("_draw") <= (2 * fraction - 1) * 2.0**63), ["_draw", key]
    )
    if num_candidates < min(sample_size, total_rows):
        numbered, _ = with_global_row_number(hashed, ["_draw", key])
    return numbered.filter(f"position <= {sample_size}").drop("_draw")
