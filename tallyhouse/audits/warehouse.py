"""Audits of the store against the warehouse: column length limits and fact reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numbers import money_total
from tallyhouse.operators.merge import join_old_and_new
from tallyhouse.schemas import (
    MONEY_TOTAL_TYPE,
    SALE_COLUMNS,
    STAR_SCHEMA,
    WAREHOUSE_NUMERIC_COLUMNS,
)
from tallyhouse.sources.tables import read_tables
from tallyhouse.warehouse.limits import length_report


def reconcile(facts: DataFrame, wh_facts: DataFrame) -> DataFrame:
    """Reconcile store and warehouse facts by month; the store's transaction date takes precedence."""

    def select_columns(df: DataFrame) -> DataFrame:
        return df.select(
            "transaction_id",
            "row_hash",
            "net_amount",
            month_start("transaction_date").alias("month"),
        )

    joined = join_old_and_new(
        select_columns(wh_facts), select_columns(facts), "transaction_id"
    )
    monthly_totals = joined.groupBy(
        expr("coalesce(new.month, old.month) AS month")
    ).agg(
        expr("count_if(new.row_hash = old.row_hash) AS matching"),
        expr("count_if(new.row_hash <> old.row_hash) AS differing"),
        expr("count_if(old IS NULL) AS store_only"),
        expr("count_if(new IS NULL) AS warehouse_only"),
        money_total("new.net_amount").alias("store_net"),
        money_total("old.net_amount").alias("warehouse_net"),
    )
    return monthly_totals.select(
        month_label("month").alias("sales_month"), *monthly_totals.columns[1:]
    )


def find_stale_facts(facts: DataFrame, wh_facts: DataFrame) -> DataFrame:
    """Find facts present on both sides with different values or hashes, and list the differing columns.

    Publishing detects changes by hash only, so it never fixes a row flagged ``needs_repair``: one that
    was modified on either side without its hash being updated.
    """
    columns = SALE_COLUMNS | WAREHOUSE_NUMERIC_COLUMNS
    typed = facts.selectExpr(
        *(
            f"try_cast({column} AS {dtype}) AS {column}"
            for column, dtype in columns.items()
        )
    )
    diff_sql = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in list(columns)[1:]
    )
    joined = join_old_and_new(
        wh_facts.select(*columns), typed, "transaction_id", how="inner"
    )
    return joined.filter("old <> new").selectExpr(
        "transaction_id",
        f"concat_ws(',', {diff_sql}) AS differing_columns",
        f"CAST(new.net_amount - old.net_amount AS {MONEY_TOTAL_TYPE}) AS net_difference",
        "old.row_hash = new.row_hash AS needs_repair",
    )


def warehouse_stale_facts(spark: SparkSession, location: str) -> DataFrame:
    """Find warehouse facts that differ from the store, and flag those the next publish will not fix."""
    return find_stale_facts(
        *read_tables(spark, location, "fact_sales", "wh_fact_sales")
    )


def warehouse_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count matching, stale, unpublished and warehouse-only facts per month, with net sales for both sides."""
    return reconcile(*read_tables(spark, location, "fact_sales", "wh_fact_sales"))


def warehouse_length_check(spark: SparkSession, location: str) -> DataFrame:
    """Check the store's string lengths against warehouse column limits; violations are reported, not raised."""
    return length_report(
        dict(zip(STAR_SCHEMA, read_tables(spark, location, *STAR_SCHEMA), strict=True))
    )
