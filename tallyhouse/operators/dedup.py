"""Deduplicate rows by key.

These operators use aggregates rather than window functions. Partial aggregation reduces each key to
one row per task before the shuffle, so even very hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the ``order_by`` expressions ascending with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the ``order_by`` expressions ascending with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns = ", ".join(
        f"`{column}`" for column in df.columns if column not in keys
    )
    selected_row = expr(
        f"{agg_function}(struct({value_columns}), struct({', '.join(order_by)})) AS picked"
    )
    return df.groupBy(*keys).agg(selected_row).select(*keys, "picked.*")
