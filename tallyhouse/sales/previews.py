"""Dry-run previews of the changes that loading the pending sales feed would make."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, row_number, struct

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numbers import money_total
from tallyhouse.operators.dedup import get_first_per_key
from tallyhouse.operators.joins import join_dimension, prefilter_by_join_key
from tallyhouse.sales import records
from tallyhouse.sales.changes import (
    IS_WRITTEN,
    classify_feed,
    compute_file_watermarks,
    transaction_version_window,
)
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_tables

# Fields tracked by the change history, in output order.
TRACKED_FIELDS = (
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
    "transaction_date",
    "region",
)


def _read_feed_and_facts(spark: SparkSession, location: str) -> tuple[DataFrame, ...]:
    return read_tables(spark, location, "sales_feed", "fact_sales")


def sales_change_classification(spark: SparkSession, location: str) -> DataFrame:
    """Classify each accepted record as new, changed or unchanged based on its row hash."""
    changes = classify_feed(*_read_feed_and_facts(spark, location))
    return changes.select(
        "record_id",
        "source_file",
        "transaction_id",
        "row_hash",
        "previous_hash",
        "change_type",
    )


def find_late_arrivals(accepted: DataFrame, facts: DataFrame) -> DataFrame:
    """Find new sales dated at or before the watermark in effect for their file. Scans ``accepted`` repeatedly."""
    first_versions = get_first_per_key(accepted, ["transaction_id"], ["source_file"])
    new_sales = first_versions.join(
        prefilter_by_join_key(facts, accepted, "transaction_id"),
        "transaction_id",
        "left_anti",
    )
    watermarks = materialize(compute_file_watermarks(accepted, facts), "watermarks")
    with_watermark = join_dimension(
        new_sales, watermarks, "source_file", spread_by="transaction_id"
    )
    return with_watermark.filter("transaction_date <= watermark").selectExpr(
        "transaction_id",
        "source_file",
        "transaction_date",
        "watermark",
        "datediff(date(watermark), date(transaction_date)) AS days_late",
    )


def sales_late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Report late-arriving new sales and how many days each is behind the watermark."""
    feed, facts = _read_feed_and_facts(spark, location)
    valid = records.select_valid_sales(records.validate(feed))
    sale_dates = records.deduplicate_within_file(
        valid.select(*records.RECORD_KEY, "transaction_id", "transaction_date")
    )
    return find_late_arrivals(
        materialize(sale_dates.drop("record_id"), "accepted"), facts
    )


def compute_restatement(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the months and regions whose transaction count or net sales would change, up to the last stored month.

    Uses signed deltas to avoid building the post-load table: each upsert subtracts the old version
    from its group and adds the new version to the group it now belongs to.
    """
    upserts = classify_feed(
        feed, facts, "transaction_date", "region", "net_amount"
    ).filter("is_final")
    deltas = upserts.selectExpr("""stack(2, transaction_date, region, net_amount, 0, 1,
                    stored_transaction_date, stored_region, stored_net_amount, 0, -1)
           AS (transaction_date, region, net_amount, before, after)""").filter(
        "transaction_date IS NOT NULL"
    )
    combined = deltas.union(
        facts.selectExpr(
            "transaction_date", "region", "net_amount", "1 AS before", "1 AS after"
        )
    )
    totals = combined.groupBy(
        month_start("transaction_date").alias("month"), "region"
    ).agg(
        F.sum("before").alias("transactions_before"),
        F.sum("after").alias("transactions_after"),
        money_total("before * net_amount").alias("sales_before"),
        money_total("after * net_amount").alias("sales_after"),
    )
    last_reported_month = F.max(expr("IF(transactions_before > 0, month, NULL)")).over(
        Window.partitionBy()
    )
    reported = totals.withColumn("last_reported", last_reported_month).filter(
        "month <= last_reported"
    )
    return reported.filter(
        "transactions_before <> transactions_after OR sales_before <> sales_after"
    ).select(
        month_label("month").alias("sales_month"),
        *totals.columns[1:],
        expr("round(sales_after - sales_before, 2) AS sales_change"),
    )


def monthly_sales_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Preview how late-arriving sales and corrections would restate previously reported figures."""
    return compute_restatement(*_read_feed_and_facts(spark, location))


def build_change_history(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per fact update, with the changed fields and the net amount before and after."""
    compared_fields = (*TRACKED_FIELDS, "net_amount")
    upserts = classify_feed(feed, facts, *compared_fields).filter(IS_WRITTEN)
    stored_version = expr(
        f"struct({', '.join(f'stored_{field} AS {field}' for field in compared_fields)})"
    )
    previous_version = coalesce(
        lag(struct(*compared_fields)).over(transaction_version_window()), stored_version
    )
    updates = upserts.withColumn("before", previous_version).filter(
        "change_type = 'changed'"
    )
    changed_fields_sql = ", ".join(
        f"IF({field} <=> before.{field}, NULL, '{field}')" for field in TRACKED_FIELDS
    )
    return updates.withColumn(
        "change_no", row_number().over(transaction_version_window())
    ).selectExpr(
        "transaction_id",
        "change_no",
        "source_file",
        # Product name and category are hashed but not stored on the fact, so they explain any other change.
        f"coalesce(nullif(concat_ws(',', {changed_fields_sql}), ''), 'product_details') AS changed_fields",
        "before.net_amount AS net_before",
        "net_amount AS net_after",
    )


def transaction_change_history(spark: SparkSession, location: str) -> DataFrame:
    """Return an audit trail of the corrections in the pending batches."""
    return build_change_history(*_read_feed_and_facts(spark, location))
