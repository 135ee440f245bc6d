"""Publish dry runs and failure simulations. Each writes to a branch and leaves ``location`` unchanged."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tallyhouse.plans.publish import (
    UnfitStoreError,
    add_placeholders,
    publish,
    publish_changes,
)
from tallyhouse.plans.runs import DRY_RUN_TIME, SimulatedFailure, fail_before_commit
from tallyhouse.schemas import CUSTOMER_COLUMNS
from tallyhouse.sources.tables import branch, read_table, row_count

WAREHOUSE_TABLE_NAMES = ("wh_fact_sales", "wh_dim_customer")


def warehouse_publish(
    spark: SparkSession, location: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the warehouse facts after a full publish. They are unchanged if the store fails validation."""
    warehouse = branch(spark, location, *WAREHOUSE_TABLE_NAMES)
    with suppress(UnfitStoreError):
        publish(spark, location, warehouse.root, run_time=run_time)
    return warehouse.read("wh_fact_sales").drop("warehouse_run_id")


def warehouse_publish_retry(spark: SparkSession, location: str) -> DataFrame:
    """Simulate a publish that fails between writing its files and committing, then retry it and run it once more.

    Returns each run's log entry and the warehouse row counts visible to readers after that run.
    """
    warehouse = branch(spark, location, *WAREHOUSE_TABLE_NAMES)
    run_summaries = []
    for run_no, pre_commit_check in enumerate(
        (fail_before_commit, None, None), start=1
    ):
        with suppress(SimulatedFailure, UnfitStoreError):
            publish(
                spark,
                location,
                warehouse.root,
                run_time=DRY_RUN_TIME,
                check=pre_commit_check,
            )
        snapshot = warehouse.snapshot()
        latest_run_df = snapshot.read("wh_load_run").orderBy(desc("run_id")).limit(1)
        run_summaries.append(
            latest_run_df.select(
                lit(run_no).alias("run_no"),
                *(
                    "status",
                    "products_read",
                    "customers_read",
                    "sales_read",
                    "sales_inserted",
                    "sales_updated",
                ),
                row_count(snapshot.read("wh_fact_sales")).alias("fact_rows"),
                row_count(snapshot.read("wh_dim_customer")).alias("customer_rows"),
            )
        )
    return reduce(DataFrame.union, run_summaries)


def warehouse_incremental_publish(spark: SparkSession, location: str) -> DataFrame:
    """Return the facts inserted or updated by an incremental publish of the store's recent changes."""
    warehouse = branch(spark, location, "wh_fact_sales")
    publish_changes(spark, location, warehouse.root, run_time=DRY_RUN_TIME)
    return warehouse.read("wh_fact_changes").drop("warehouse_run_id")


def warehouse_customer_placeholders(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer dimension with placeholders, flagged as ``added``, for customers seen only in sales."""
    warehouse = branch(spark, location, "wh_dim_customer")
    existing_df = warehouse.read("wh_dim_customer").selectExpr(
        "customer_id", "true AS known"
    )
    with warehouse.begin() as transaction:
        add_placeholders(
            transaction, read_table(spark, location, "dim_customer"), DRY_RUN_TIME
        )
    dimension_df = warehouse.read("wh_dim_customer").join(
        existing_df, "customer_id", "left"
    )
    return dimension_df.selectExpr(*CUSTOMER_COLUMNS, "known IS NULL AS added")
