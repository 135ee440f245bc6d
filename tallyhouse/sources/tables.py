"""Read tables from a location, which is either a store or a plain directory of ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.schemas import TABLES
from tallyhouse.session import scratch_path
from tallyhouse.sources.store import Snapshot, Store


def open_snapshot(spark: SparkSession, location: str, *table_names: str) -> Snapshot:
    """Return the latest snapshot of a location, raising if any of the named tables is missing."""
    snapshot = Store(spark, location).snapshot()
    missing = [name for name in table_names if not snapshot.has(name)]
    if missing:
        raise FileNotFoundError(f"{location} has no table {', '.join(missing)}")
    return snapshot


def read_tables(
    spark: SparkSession, location: str, *table_names: str
) -> tuple[DataFrame, ...]:
    """Read several tables from the same snapshot."""
    snapshot = open_snapshot(spark, location, *table_names)
    return tuple(snapshot.read(name) for name in table_names)


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read one table from the latest snapshot."""
    return read_tables(spark, location, table_name)[0]


def row_count(table: DataFrame) -> Column:
    """Return a table's row count as a scalar subquery, for use in a report on another table."""
    return table.selectExpr("count(*)").scalar()


def branch(spark: SparkSession, location: str, *table_names: str) -> Store:
    """Shallow-clone the named tables of ``location`` into a new store in the shared scratch directory.

    No data is copied, and writes to the branch do not affect the source. This allows a full
    dry run of a job against live data.
    """
    source_snapshot = open_snapshot(spark, location, *table_names)
    store = Store(spark, scratch_path(spark, "branch"))
    with store.begin() as transaction:
        for name in table_names:
            transaction.define(name, source_snapshot.table(name))
    return store


def combine_locations(
    spark: SparkSession, locations: Sequence[str], **extra_tables: DataFrame
) -> Store:
    """Create a branch with the tables of several locations, for queries that span a store, a warehouse and a feed.

    If several locations have a table of the same name, the first takes precedence.
    """
    snapshots = [Store(spark, location).snapshot() for location in locations]
    store = Store(spark, scratch_path(spark, "branch"))
    with store.begin() as transaction:
        for snapshot in reversed(snapshots):
            for name in filter(snapshot.has, TABLES):
                transaction.define(name, snapshot.table(name))
        for name, df in extra_tables.items():
            transaction.overwrite(name, df)
    return store


def warehouse_product_table(snapshot: Snapshot) -> str:
    """Return the name of the warehouse's product dimension, falling back to the store's until it is first published."""
    return "wh_dim_product" if snapshot.has("wh_dim_product") else "dim_product"


def read_warehouse_sales(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Read the warehouse's fact table and product dimension from the same snapshot."""
    snapshot = open_snapshot(spark, location, "wh_fact_sales")
    return snapshot.read("wh_fact_sales"), snapshot.read(
        warehouse_product_table(snapshot)
    )
