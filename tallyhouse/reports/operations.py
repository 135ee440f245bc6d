"""Operational reports for monitoring loads."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numbers import money_total
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import with_global_row_number
from tallyhouse.sales.watermark import PIPELINE_NAME
from tallyhouse.schemas import STAR_SCHEMA
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import open_snapshot, read_table

TOP_REJECT_REASONS = 10
_COUNTED_TABLES = (*STAR_SCHEMA, "rejected_records")
_LAG_DAYS = (2, 7, 30)
_RUN_COUNTS = (
    "rows_extracted",
    "rows_rejected",
    "rows_inserted",
    "rows_updated",
    "rows_skipped",
)


def _build_report_section(
    name: str, df: DataFrame, label: str, value: str = "NULL", at_time: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS section",
        f"{label} AS label",
        f"double({value}) AS value",
        f"CAST({at_time} AS timestamp_ntz) AS at_time",
    )


def status_report(snapshot: Snapshot) -> DataFrame:
    """Report table row counts, runs by status, the watermark, top reject reasons and revenue by region."""
    by_status = snapshot.read("etl_run_log").groupBy("status")
    run_counts = by_status.agg(
        expr("count(*) AS runs"), expr("max(started_at) AS latest")
    )
    reason_counts = snapshot.read("rejected_records").groupBy("reject_reason").count()
    top_reasons = reason_counts.orderBy(desc("count"), "reject_reason").limit(
        TOP_REJECT_REASONS
    )
    revenue = (
        snapshot.read("fact_sales")
        .groupBy("region")
        .agg(money_total("net_amount").alias("net"))
    )
    sections = [
        *(
            _build_report_section(
                "rows", snapshot.read(table), f"'{table}'", "count(*)"
            )
            for table in _COUNTED_TABLES
        ),
        _build_report_section("runs", run_counts, "status", "runs", "latest"),
        _build_report_section(
            "watermark",
            snapshot.read("fact_sales"),
            f"'{PIPELINE_NAME}'",
            at_time="max(transaction_date)",
        ),
        _build_report_section("rejects", top_reasons, "reject_reason", "count"),
        _build_report_section("revenue", revenue, "region", "net"),
    ]
    return reduce(DataFrame.union, sections)


def run_history(runs: DataFrame) -> DataFrame:
    """Number runs chronologically, add durations, and flag unsuccessful runs for retry unless their file loaded later."""
    sort_key = "struct(started_at, run_id)"
    last_successes = (
        runs.filter("status = 'SUCCESS'")
        .groupBy("source_file")
        .agg(expr(f"max({sort_key}) AS last_success"))
    )
    numbered, _ = with_global_row_number(runs, ["started_at", "run_id"])
    return join_dimension(
        numbered, last_successes, "source_file", spread_by="run_id"
    ).selectExpr(
        *("run_id", "source_file", "status", "started_at", "position"),
        "(finished_at - started_at) div INTERVAL '1' SECOND AS seconds",
        *_RUN_COUNTS,
        f"(status = 'SUCCESS' OR last_success > {sort_key}) IS NOT TRUE AS needs_retry",
    )


def arrival_lag(facts: DataFrame) -> DataFrame:
    """Summarize load lag in days per sales month, with the net amount loaded or updated after month end."""
    lag_days = "datediff(date(loaded_at), date(transaction_date))"
    after_month_end = (
        "date(greatest(loaded_at, updated_at)) > last_day(date(transaction_date))"
    )
    monthly_lag = facts.groupBy(month_start("transaction_date").alias("month")).agg(
        expr("count(*) AS transactions"),
        *(
            expr(f"count_if({lag_days} > {threshold}) AS over_{threshold}_days")
            for threshold in _LAG_DAYS
        ),
        expr(f"max({lag_days}) AS longest_days"),
        money_total(f"IF({after_month_end}, net_amount, 0)").alias(
            "net_after_month_end"
        ),
    )
    return monthly_lag.select(
        month_label("month").alias("sales_month"), *monthly_lag.columns[1:]
    )


def sales_arrival_lag(spark: SparkSession, location: str) -> DataFrame:
    """Report late-arriving sales by month, to help decide how long to wait before closing a month."""
    return arrival_lag(read_table(spark, location, "fact_sales"))


def store_status_report(spark: SparkSession, location: str) -> DataFrame:
    """Build a read-only status report from a single snapshot of the sales store."""
    return status_report(
        open_snapshot(spark, location, *_COUNTED_TABLES, "etl_run_log")
    )


def load_run_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales store's load runs, flagging failed or interrupted runs that still need a retry."""
    return run_history(read_table(spark, location, "etl_run_log"))
