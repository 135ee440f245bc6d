"""Table maintenance: retention, schema upgrades, the report rollup and compaction."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import timestamp_literal, utc_now
from tallyhouse.operators.rewrite import delete_where, compact_small_parts
from tallyhouse.plans.sales_load import STREAM_BASELINE
from tallyhouse.reports.rollup import (
    ROLLUP_TABLE,
    ROLLUP_VERSION,
    roll_up_metrics,
    read_sales_metrics,
)
from tallyhouse.schemas import TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import branch, row_count

# Maps each audit table to its timestamp column and retention period.
RETENTION = {
    "customer_errors": ("logged_at", timedelta(days=90)),
    "customer_staging": ("etl_load_date", timedelta(days=7)),
}
DRY_RUN_AS_OF = datetime(2025, 1, 1)


def purge_audit_tables(
    spark: SparkSession, store_location: str, as_of: datetime | None = None
) -> DataFrame:
    """Delete error log and staging rows past their retention period, and return a summary for each table.

    Rows with a null timestamp are retained. Each load writes its own folder, so a daily purge drops
    the oldest folders without rewriting data.
    """
    as_of = as_of or utc_now()
    with Store(spark, store_location).begin() as transaction:
        purge_tasks = (
            partial(
                delete_where,
                transaction,
                table,
                col(time_column) < timestamp_literal(as_of - retention),
            )
            for table, (time_column, retention) in RETENTION.items()
        )
        run_concurrently(spark, *purge_tasks)
        before = transaction.base
        after = transaction.staged()
    return reduce(
        DataFrame.union,
        (_build_purge_report(table, before, after) for table in RETENTION),
    )


def _build_purge_report(table: str, before: Snapshot, after: Snapshot) -> DataFrame:
    time_column, _ = RETENTION[table]
    retained_stats_df = after.read(table).selectExpr(
        "count(*) AS rows_kept", f"min({time_column}) AS oldest_kept"
    )
    return retained_stats_df.withColumn(
        "rows_before", row_count(before.read(table))
    ).selectExpr(
        f"'{table}' AS table_name",
        "rows_before",
        "rows_before - rows_kept AS rows_deleted",
        "rows_kept",
        "oldest_kept",
    )


def audit_retention_purge(
    spark: SparkSession, location: str, as_of: datetime = DRY_RUN_AS_OF
) -> DataFrame:
    """Dry-run the daily purge on a branch, and report how many rows it would delete and retain."""
    return purge_audit_tables(spark, branch(spark, location, *RETENTION).root, as_of)


def upgrade_schema(spark: SparkSession, store_location: str, table: str) -> list[str]:
    """Add declared columns missing from a stored table, and return their names. No data is rewritten."""
    with Store(spark, store_location).begin() as transaction:
        return [
            column
            for column, dtype in TABLES[table].items()
            if transaction.add_column(table, column, dtype)
        ]


def refresh_rollup(spark: SparkSession, store_location: str) -> None:
    """Refresh the rollup used by the standard reports, reading only months changed since the last refresh."""
    with Store(spark, store_location).begin() as transaction:
        transaction.overwrite(
            ROLLUP_TABLE, roll_up_metrics(read_sales_metrics(transaction.base))
        )
        transaction.set_property(ROLLUP_VERSION, transaction.base.version)


def compact(spark: SparkSession, store_location: str, *tables: str) -> None:
    """Compact the small folders left by repeated loads in the given tables, or in all tables by default."""
    with Store(spark, store_location).begin() as transaction:
        for table in tables or transaction.base.tables:
            compact_small_parts(transaction, table)


def find_obsolete_paths(
    spark: SparkSession, store_location: str, keep_versions: int
) -> list[str]:
    """Return the store's files and folders not referenced by its latest ``keep_versions`` versions.

    Deleting them is left to the operator, since a long-running report or a branch may still read them.
    """
    if keep_versions < 1:
        raise ValueError("The newest version must be kept")
    store = Store(spark, store_location)
    latest_snapshot = store.snapshot()
    # A stream may still need to restore facts from its baseline version.
    pinned_version = latest_snapshot.properties.get(STREAM_BASELINE)
    expired_parts, live_parts = set(), set()
    for version in range(1, latest_snapshot.version + 1):
        parts = (
            live_parts
            if version > latest_snapshot.version - keep_versions
            or version == pinned_version
            else expired_parts
        )
        parts.update(
            part
            for table in store.snapshot(version).tables.values()
            for part in table.parts
        )

    live_paths = {part.path for part in live_parts}
    live_folders = {part.folder for part in live_parts}
    candidate_paths = set()
    for folder in {
        part.folder for part in expired_parts if part.path.startswith(f"{store.root}/")
    } - live_paths:
        # An update may replace only some of a folder's files, leaving the rest in use.
        candidate_paths.update(
            store.files.data_files(folder) if folder in live_folders else [folder]
        )
    return sorted(candidate_paths - live_paths)
