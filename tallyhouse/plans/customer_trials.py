"""Dry runs of the customer load and its steps. Each runs on a branch and leaves ``location`` unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.records import FALLBACK
from tallyhouse.plans.customer_load import (
    conform_customers,
    load_customers,
    merge_staged_customers,
    stage_customers,
)
from tallyhouse.plans.runs import DRY_RUN_TIME
from tallyhouse.schemas import CUSTOMER_COLUMNS
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import branch, read_table


def customer_load(
    spark: SparkSession, location: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the customer master after loading the pending files."""
    store = branch(spark, location, "customer_master", "wh_dim_customer")
    load_customers(
        spark,
        read_table(spark, location, "customer_files"),
        store.root,
        store.root,
        run_time=run_time,
    )
    return store.read("customer_master")


def customer_load_fallback(spark: SparkSession, location: str) -> DataFrame:
    """Load with the lenient fallback rules, and return the master with each customer's merge ``action``."""
    store = branch(spark, location, "customer_master", "wh_dim_customer")
    files_df = read_table(spark, location, "customer_files")
    run = stage_customers(
        spark, files_df, store.root, rule_set=FALLBACK, run_time=DRY_RUN_TIME
    )
    master_df = merge_staged_customers(
        spark, store.root, store.root, run_id=run.run_id, run_time=DRY_RUN_TIME
    )
    return master_df.select(*CUSTOMER_COLUMNS, "action")


def customer_load_restart(
    spark: SparkSession, location: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the master after resuming an interrupted load from the staging table."""
    store = branch(
        spark, location, "customer_staging", "customer_master", "wh_dim_customer"
    )
    merge_staged_customers(spark, store.root, store.root, run_time=run_time)
    return store.read("customer_master")


def _create_staged_branch(spark: SparkSession, location: str) -> Store:
    store = branch(spark, location)
    stage_customers(
        spark,
        read_table(spark, location, "customer_files"),
        store.root,
        run_time=DRY_RUN_TIME,
    )
    return store


def customer_staging_load(spark: SparkSession, location: str) -> DataFrame:
    """Return the staging table for the pending files: all valid records, cleaned and with defaults applied."""
    return (
        _create_staged_branch(spark, location)
        .read("customer_staging")
        .select("file_id", "source_row_num", *CUSTOMER_COLUMNS)
    )


def customer_error_log(spark: SparkSession, location: str) -> DataFrame:
    """Return the error log entries for the pending files: each invalid record with its first failure reason."""
    errors_df = _create_staged_branch(spark, location).read("customer_errors")
    return errors_df.select(
        "file_id", "source_row_num", "customer_id", "error_reason", "raw_record"
    )


def conformed_customer_refresh(
    spark: SparkSession, location: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the warehouse's customer dimension after a refresh from the master, with each row's ``action``."""
    warehouse = branch(spark, location, "wh_dim_customer")
    return conform_customers(
        read_table(spark, location, "customer_master"), warehouse.root, run_time
    )
