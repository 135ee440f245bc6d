"""Jobs that write the six standard reports and the dashboard tables.

Each job builds its reports from one snapshot and writes them to the output store in a single commit.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sizing import is_large
from tallyhouse.reports import dashboard, sales
from tallyhouse.reports.rollup import (
    roll_up_metrics,
    read_sales_metrics,
    to_sales_metrics,
)
from tallyhouse.session import run_concurrently, scratch_path, workspace
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import (
    open_snapshot,
    read_table,
    read_warehouse_sales,
    warehouse_product_table,
)

DRY_RUN_SELECTED_DATE = date(2024, 9, 30)

# Maps each standard report to its short name, row label expression and primary metric column.
STANDARD_REPORTS = {
    "sales_by_region_category": (
        "region_category",
        "region || '/' || category",
        "total_sales",
    ),
    "top_products_by_revenue": ("top_products", "product_id", "total_revenue"),
    "monthly_sales_trend": ("monthly", "sales_month", "total_sales"),
    "discount_by_region": ("discount", "region", "avg_discount_pct"),
    "high_value_transaction_count": ("high_value", "'all'", "transactions_over_1000"),
    "high_value_by_region": ("high_value_region", "region", "transactions_over_1000"),
}


def run_standard_reports(
    spark: SparkSession,
    store_location: str,
    output_location: str,
    *,
    from_warehouse: bool = False,
) -> Snapshot:
    """Write the six standard reports from the sales store or the warehouse, each to a table named after it.

    A large fact table is scanned once for all six. Also registers the sales detail view on the same snapshot.
    """
    prefix, view_name = (
        ("wh_", sales.WAREHOUSE_DETAIL_VIEW)
        if from_warehouse
        else ("", sales.DETAIL_VIEW)
    )
    snapshot = open_snapshot(spark, store_location, f"{prefix}fact_sales")
    facts_df = snapshot.read(f"{prefix}fact_sales")
    products_df = snapshot.read(
        warehouse_product_table(snapshot) if from_warehouse else "dim_product"
    )
    sales.sales_detail(
        facts_df, products_df, snapshot.read(f"{prefix}dim_customer")
    ).createOrReplaceTempView(view_name)

    metrics_df = (
        to_sales_metrics(facts_df) if from_warehouse else read_sales_metrics(snapshot)
    )
    with workspace(spark, "reports") as persist:
        if is_large(metrics_df):
            metrics_df = persist(roll_up_metrics(metrics_df))
        reports = {
            "sales_by_region_category": sales.region_category_sales(
                metrics_df, products_df
            ),
            "top_products_by_revenue": sales.top_products(metrics_df, products_df),
            "monthly_sales_trend": sales.monthly_trend(metrics_df),
            "discount_by_region": sales.region_discounts(metrics_df),
            "high_value_transaction_count": sales.high_value_count(metrics_df),
            "high_value_by_region": sales.high_value_count_by_region(metrics_df),
        }
        return _write_tables(spark, output_location, reports)


def refresh_dashboard(
    spark: SparkSession,
    warehouse_location: str,
    customer_location: str,
    output_location: str,
    selected_date: date,
) -> Snapshot:
    """Write the dashboard's KPIs and the source table for each of its visuals.

    A large fact table is scanned once for all of them.
    """
    facts_df, products_df = read_warehouse_sales(spark, warehouse_location)
    master_df = read_table(spark, customer_location, "customer_master")
    metrics_df = dashboard.dashboard_metrics(facts_df, selected_date)
    with workspace(spark, "dashboard") as persist:
        if is_large(metrics_df):
            metrics_df = persist(dashboard.aggregate_dashboard_metrics(metrics_df))
        dashboard_tables = {
            "dashboard_measures": dashboard.dashboard_kpis(metrics_df, master_df),
            "dashboard_region_sales": dashboard.region_revenue(metrics_df),
            "dashboard_monthly_trend": sales.monthly_trend(metrics_df),
            "dashboard_top_products": dashboard.product_shares(metrics_df, products_df),
            "dashboard_region_loyalty": dashboard.region_loyalty(master_df),
        }
        return _write_tables(spark, output_location, dashboard_tables)


def _write_tables(
    spark: SparkSession, location: str, tables: Mapping[str, DataFrame]
) -> Snapshot:
    transaction = Store(spark, location).begin()
    run_concurrently(
        spark,
        *(partial(transaction.overwrite, name, df) for name, df in tables.items()),
    )
    return transaction.commit()


def _summarize_reports(snapshot: Snapshot) -> DataFrame:
    summaries = (
        snapshot.read(table).selectExpr(
            f"'{name}' AS report", f"{label} AS label", f"double({metric}) AS value"
        )
        for table, (name, label, metric) in STANDARD_REPORTS.items()
    )
    return reduce(DataFrame.union, summaries)


def analytics_report_run(spark: SparkSession, location: str) -> DataFrame:
    """Write the store's standard reports to the scratch folder, and return each row's primary metric."""
    return _summarize_reports(
        run_standard_reports(spark, location, scratch_path(spark, "reports"))
    )


def warehouse_report_run(spark: SparkSession, location: str) -> DataFrame:
    """Run the six standard reports on the warehouse tables, for comparison with the store's reports."""
    return _summarize_reports(
        run_standard_reports(
            spark, location, scratch_path(spark, "reports"), from_warehouse=True
        )
    )


def dashboard_refresh(
    spark: SparkSession, location: str, selected_date: date = DRY_RUN_SELECTED_DATE
) -> DataFrame:
    """Write the dashboard's tables to the scratch folder, and return its KPIs."""
    snapshot = refresh_dashboard(
        spark, location, location, scratch_path(spark, "dashboard"), selected_date
    )
    return snapshot.read("dashboard_measures")
