"""The daily pipeline: load the sales and customer feeds, then publish the sales store to the warehouse."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_now
from tallyhouse.plans.customer_load import CustomerRun, load_customers
from tallyhouse.plans.publish import PublishRun, UnfitStoreError, publish
from tallyhouse.plans.runs import DRY_RUN_TIME
from tallyhouse.plans.sales_load import SalesRun, load_sales
from tallyhouse.reports.customers import sales_by_customer_region
from tallyhouse.schemas import STAR_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import branch, read_tables, read_warehouse_sales


@dataclass(frozen=True)
class DailyCycle:
    """Results of the daily runs. ``publish`` is None if the store failed validation; see the warehouse run log."""

    sales: list[SalesRun]
    customers: CustomerRun | None
    publish: PublishRun | None

    @property
    def complete(self) -> bool:
        """Whether every file was read and the publish succeeded."""
        has_failed_files = any(run.failed for run in self.sales) or (
            self.customers and self.customers.files_failed
        )
        return bool(self.publish) and not has_failed_files


def run_daily_cycle(
    spark: SparkSession,
    sales_source: DataFrame | str,
    customer_source: DataFrame | str | None,
    store_location: str,
    warehouse_location: str,
    *,
    new_only: bool = False,
    json_lines: bool = False,
    run_time: datetime | None = None,
) -> DailyCycle:
    """Load sales and customers concurrently (they share no tables), then publish once both have committed.

    ``new_only`` and ``json_lines`` are passed to the sales load. If ``customer_source`` is None, only sales are loaded.
    """
    run_time = run_time or utc_now()

    def run_sales_load() -> list[SalesRun]:
        return load_sales(
            spark,
            sales_source,
            store_location,
            new_only=new_only,
            json_lines=json_lines,
            run_time=run_time,
        )

    def run_customer_load() -> CustomerRun | None:
        if customer_source is None:
            return None
        return load_customers(
            spark,
            customer_source,
            store_location,
            warehouse_location,
            run_time=run_time,
        )

    sales_runs, customer_run = run_concurrently(
        spark, run_sales_load, run_customer_load
    )
    try:
        return DailyCycle(
            sales_runs,
            customer_run,
            publish(spark, store_location, warehouse_location, run_time=run_time),
        )
    except UnfitStoreError:
        return DailyCycle(sales_runs, customer_run, None)


def daily_warehouse_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the daily pipeline on branches, and return warehouse sales by customer region and category."""
    store = branch(spark, location, *STAR_SCHEMA, "customer_master")
    warehouse = branch(
        spark, location, "wh_fact_sales", "wh_dim_customer", "dim_product"
    )
    feeds = read_tables(spark, location, "sales_feed", "customer_files")
    run_daily_cycle(spark, *feeds, store.root, warehouse.root, run_time=DRY_RUN_TIME)
    facts_df, products_df = read_warehouse_sales(spark, warehouse.root)
    return sales_by_customer_region(
        facts_df, products_df, warehouse.read("wh_dim_customer")
    )
