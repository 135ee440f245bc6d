"""Join and upsert DataFrames by a unique key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def join_old_and_new(
    stored: DataFrame, incoming: DataFrame, key: str, how: str = "full"
) -> DataFrame:
    """Join stored and incoming rows on ``key``, nesting their non-key columns in ``old`` and ``new`` structs.

    A struct is null when the key is missing from its side. Keys must be unique within each side.
    The default is a full outer join; an inner join keeps only keys present on both sides.
    """

    def nest_columns(df: DataFrame, struct_name: str) -> DataFrame:
        value_columns = ", ".join(
            f"`{column}`" for column in df.columns if column != key
        )
        return df.selectExpr(key, f"struct({value_columns}) AS {struct_name}")

    return nest_columns(stored, "old").join(nest_columns(incoming, "new"), key, how)


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    *,
    keep: Sequence[str] = (),
    on_match: str = "'updated'",
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``key``. Incoming nulls overwrite stored values.

    Columns in ``keep`` retain their stored value on update. The added ``action`` column records
    each row's outcome: ``inserted``, ``kept``, or, for a matched key, the value of ``on_match``, a SQL
    expression over ``old`` and ``new`` (see :func:`join_old_and_new`).
    """
    columns = [column for column in stored.columns if column != key]
    value_exprs = (
        (
            f"IF(old IS NULL, new.{column}, old.{column}) AS {column}"
            if column in keep
            else f"IF(new IS NULL, old.{column}, new.{column}) AS {column}"
        )
        for column in columns
    )
    action_expr = f"CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE {on_match} END AS action"
    return join_old_and_new(stored, incoming.select(key, *columns), key).selectExpr(
        key, *value_exprs, action_expr
    )


def with_stored_columns(
    incoming: DataFrame, stored: DataFrame, key: str, columns: Iterable[str]
) -> DataFrame:
    """Left join the stored ``columns`` onto incoming rows as ``stored_<column>``, which is null for new keys."""
    return incoming.join(
        stored.selectExpr(key, *(f"{column} AS stored_{column}" for column in columns)),
        key,
        "left",
    )
