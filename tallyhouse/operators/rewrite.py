"""Upserts, deletes and compaction for a store's large tables, rewriting as few files as possible."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length

from tallyhouse.functions.dates import month_label
from tallyhouse.operators.joins import prefilter_by_join_key
from tallyhouse.operators.layout import rebalance_for_write
from tallyhouse.operators.sizing import (
    BYTES_PER_HASHED_KEY,
    estimate_size_bytes,
    is_large,
    key_budget,
)
from tallyhouse.session import materialize
from tallyhouse.sources.store import MONTH_COLUMN, Part, Transaction

# Partition a fact table by month once it reaches this size; doing so earlier would create tiny files.
MONTH_FOLDERS_FROM_BYTES = 1 << 30
# Compaction skips folders of at least this size.
FULL_PART_BYTES = 1 << 30

_FACT_KEY = "transaction_id"


def merge_facts(
    transaction: Transaction, table: str, upserts_df: DataFrame
) -> tuple[int, int]:
    """Upsert facts, rewriting only files that contain replaced rows. Return the (inserted, updated) counts.

    ``upserts_df`` holds complete rows, one per ``transaction_id``, plus the ``stored_transaction_date``
    of the row each one replaces (null for an insert). It is read several times. Inserted and moved rows
    are appended to their month partition as new files, range-partitioned by id, regardless of existing data.

    Existing rows are anti-joined against a broadcast of the replaced keys to avoid a shuffle. If the keys exceed
    the broadcast budget, months are processed one at a time, and only a month that exceeds it alone is shuffled.
    """
    key_bytes = F.sum(octet_length(_FACT_KEY) + BYTES_PER_HASHED_KEY).alias("key_bytes")
    month_stats = upserts_df.groupBy(
        month_label("stored_transaction_date").alias("month")
    ).agg(
        count("*").alias("rows"),
        key_bytes,
        F.min(_FACT_KEY).alias("lowest"),
        F.max(_FACT_KEY).alias("highest"),
    )
    month_stats = sorted(month_stats.collect(), key=lambda row: row.key_bytes)
    if not month_stats:
        transaction.declare(table)
        return 0, 0
    update_stats = [row for row in month_stats if row.month]
    updated_count = sum(row.rows for row in update_stats)

    layout = transaction.base.table(table)
    by_month = layout.by_month or _needs_month_partitioning(
        transaction.read(table), upserts_df
    )
    is_partitioned = all(part.month for part in layout.parts)
    while (
        is_partitioned
        and sum(row.key_bytes for row in update_stats)
        > key_budget(upserts_df.sparkSession)
        >= 0
    ):
        parts, retained_df = _exclude_replaced_rows(
            transaction, table, upserts_df, [update_stats.pop()]
        )
        transaction.replace_parts(
            table,
            parts,
            _sort_partitions_by_key(_with_month(retained_df)),
            by_month=True,
        )

    parts, retained_df = _exclude_replaced_rows(
        transaction, table, upserts_df, update_stats
    )
    incoming_df = upserts_df.select(*layout.columns)
    if not by_month:
        output_df = retained_df.unionByName(incoming_df)
    elif is_partitioned:
        output_df = _sort_partitions_by_key(
            _with_month(retained_df).unionByName(_repartition_by_key_range(incoming_df))
        )
    else:
        output_df = _sort_partitions_by_key(
            _repartition_by_key_range(retained_df.unionByName(incoming_df))
        )
    transaction.replace_parts(table, parts, output_df, by_month=by_month)
    return sum(row.rows for row in month_stats) - updated_count, updated_count


def merge_rows(
    transaction: Transaction,
    table: str,
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge into a table keyed by its first column, and return the full table with each row's ``action``.

    ``merge_fn`` combines the target rows with ``source_df`` and sets the action to 'inserted', 'kept' or a change
    type. For a large table, it receives only candidate matches, and only files with changed rows are rewritten.
    """
    target_df = transaction.read(table)
    if not is_large(target_df):
        return transaction.overwrite(
            table, merge_fn(target_df, source_df), notes=["action"]
        )
    key = target_df.columns[0]
    changes_df = materialize(
        merge_fn(prefilter_by_join_key(target_df, source_df, key), source_df).filter(
            "action <> 'kept'"
        ),
        "changes",
    )
    replaced_keys_df = changes_df.filter("action <> 'inserted'").select(key)
    parts = transaction.base.table(table).parts
    parts = _find_matching_files(
        transaction,
        table,
        parts,
        lambda df: df.join(replaced_keys_df, key, "left_semi"),
    )
    retained_df = transaction.base.read_parts(table, parts).join(
        replaced_keys_df, key, "left_anti"
    )
    transaction.replace_parts(
        table,
        parts,
        retained_df.unionByName(changes_df.select(*target_df.columns).orderBy(key)),
    )
    return (
        transaction.staged()
        .read(table)
        .join(changes_df.select(key, "action"), key, "left")
        .fillna({"action": "kept"})
    )


def _find_matching_files(
    transaction: Transaction,
    table: str,
    parts: Sequence[Part],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> list[Part]:
    return (
        transaction.single_out(
            table, parts, transaction.base.files_with(table, parts, filter_fn)
        )
        if parts
        else []
    )


def _exclude_replaced_rows(
    transaction: Transaction,
    table: str,
    upserts_df: DataFrame,
    month_stats: Sequence[Row],
) -> tuple[list[Part], DataFrame]:
    """Return the parts to rewrite for the given months, and their rows that are not being replaced."""
    snapshot = transaction.base
    months = [row.month for row in month_stats]
    replaced_keys_df = upserts_df.filter(
        month_label("stored_transaction_date").isin(months)
    ).select(_FACT_KEY)
    if sum(row.key_bytes for row in month_stats) <= key_budget(upserts_df.sparkSession):
        replaced_keys_df = broadcast(replaced_keys_df)
    parts = snapshot.table(table).parts_of(months)
    if parts and is_large(snapshot.read_parts(table, parts)):
        # Scanning the key range is much cheaper than rewriting unaffected files.
        in_range = col(_FACT_KEY).between(
            min(row.lowest for row in month_stats),
            max(row.highest for row in month_stats),
        )
        parts = _find_matching_files(
            transaction,
            table,
            parts,
            lambda df: df.filter(in_range).join(
                replaced_keys_df, _FACT_KEY, "left_semi"
            ),
        )
    return parts, snapshot.read_parts(table, parts).join(
        replaced_keys_df, _FACT_KEY, "left_anti"
    )


def _needs_month_partitioning(target_df: DataFrame, upserts_df: DataFrame) -> bool:
    return (
        estimate_size_bytes(target_df) + estimate_size_bytes(upserts_df)
        >= MONTH_FOLDERS_FROM_BYTES
    )


def _with_month(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn(MONTH_COLUMN, month_label("transaction_date"))


def _repartition_by_key_range(facts_df: DataFrame) -> DataFrame:
    return _with_month(facts_df).repartitionByRange(MONTH_COLUMN, _FACT_KEY)


def _sort_partitions_by_key(facts_df: DataFrame) -> DataFrame:
    return facts_df.sortWithinPartitions(MONTH_COLUMN, _FACT_KEY)


def partition_by_month(transaction: Transaction, table: str) -> None:
    """Rewrite a fact table partitioned by month, which also compacts its small files."""
    _rewrite_parts(
        transaction, table, transaction.base.table(table).parts, by_month=True
    )


def delete_where(transaction: Transaction, table: str, condition: Column) -> None:
    """Delete rows where ``condition`` is true, rewriting only the files that contain them."""
    snapshot = transaction.base
    parts = _find_matching_files(
        transaction, table, snapshot.table(table).parts, lambda df: df.filter(condition)
    )
    if parts:
        retained_df = snapshot.read_parts(table, parts).filter(
            ~condition.eqNullSafe(True)
        )
        transaction.replace_parts(table, parts, retained_df)


def compact_small_parts(transaction: Transaction, table: str) -> None:
    """Compact the small folders left by appends into one, or one per month. Large folders are not read."""
    snapshot = transaction.base
    small_parts_by_month = defaultdict(list)
    get_size = cache(transaction.store.files.size)
    for part in snapshot.table(table).parts:
        # Skip labeled parts, such as those of an in-progress run, because they must stay replaceable.
        if not part.label and get_size(part.folder) < FULL_PART_BYTES:
            small_parts_by_month[part.month].append(part)
    parts = [
        part
        for month_parts in small_parts_by_month.values()
        if len(month_parts) > 1
        for part in month_parts
    ]
    if parts:
        _rewrite_parts(
            transaction, table, parts, by_month=snapshot.table(table).by_month
        )


def _rewrite_parts(
    transaction: Transaction, table: str, parts: Sequence[Part], *, by_month: bool
) -> None:
    df = transaction.base.read_parts(table, parts)
    repartitioned_df = (
        _sort_partitions_by_key(_repartition_by_key_range(df))
        if by_month
        else rebalance_for_write(df)
    )
    transaction.replace_parts(table, parts, repartitioned_df, by_month=by_month)
