"""Standard sales reports and the sales detail view for analysts.

The reports take sales ``metrics`` (see :mod:`tallyhouse.reports.rollup`), so they work on store
facts, warehouse facts and the rollup. Metrics are aggregated before being joined to a
dimension, so a best-selling product cannot skew the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import (
    money_subtotal,
    money_total,
    percent,
    round_half_away,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.layout import coalesce_summary
from tallyhouse.operators.ranking import top_k
from tallyhouse.reports.rollup import read_sales_metrics
from tallyhouse.schemas import STAR_SCHEMA
from tallyhouse.sources.tables import open_snapshot, read_tables

DETAIL_VIEW = "vw_sales_detail"
WAREHOUSE_DETAIL_VIEW = "vw_warehouse_sales_detail"
TOP_PRODUCTS = 5

_HIGH_VALUE_COUNT = "coalesce(sum(transactions), 0) AS transactions_over_1000"


def region_category_sales(metrics: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate transactions, units and net sales by region and current product category."""
    per_product = metrics.groupBy("region", "product_id").agg(
        expr("sum(transactions) AS transactions"),
        expr("sum(quantity) AS units"),
        money_subtotal("net_amount").alias("net"),
    )
    totals = (
        per_product.join(products, "product_id")
        .groupBy("region", "category")
        .agg(
            expr("sum(transactions) AS transactions"),
            expr("sum(units) AS units_sold"),
            money_total("net").alias("total_sales"),
        )
    )
    return coalesce_summary(totals, metrics).orderBy(
        "region", "total_sales", "category", ascending=[True, False, True]
    )


def top_products(
    metrics: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` known products by net revenue, breaking ties by lowest product ID."""
    per_product = metrics.groupBy("product_id").agg(
        expr("sum(quantity) AS units_sold"),
        money_total("net_amount").alias("total_revenue"),
    )
    enriched = products.select("product_id", "product_name", "category").join(
        per_product, "product_id"
    )
    return top_k(enriched, [desc("total_revenue"), "product_id"], k)


def monthly_trend(metrics: DataFrame) -> DataFrame:
    """Compute monthly transactions and net sales, with the percent change from the previous month with sales."""
    monthly_totals = metrics.groupBy("month").agg(
        expr("sum(transactions) AS transactions"),
        money_total("net_amount").alias("total_sales"),
    )
    previous_sales = "lag(total_sales) OVER (ORDER BY month)"
    trend = coalesce_summary(monthly_totals, metrics).select(
        month_label("month").alias("sales_month"),
        "transactions",
        "total_sales",
        round_half_away(
            percent(f"total_sales - {previous_sales}", previous_sales), 1
        ).alias("mom_change_pct"),
    )
    return trend.orderBy("sales_month")


def region_discounts(metrics: DataFrame) -> DataFrame:
    """Compute the simple and value-weighted average discount per region."""
    discounts = metrics.groupBy("region").agg(
        round_half_away(percent("sum(discounts)", "sum(transactions)"), 2).alias(
            "avg_discount_pct"
        ),
        round_half_away(percent("sum(discount_amount)", "sum(gross_amount)"), 2).alias(
            "value_weighted_discount_pct"
        ),
    )
    return coalesce_summary(discounts, metrics).orderBy(
        "avg_discount_pct", "region", ascending=[False, True]
    )


def high_value_count(metrics: DataFrame) -> DataFrame:
    """Count sales worth more than 1000 after discount."""
    return metrics.filter("is_high_value").selectExpr(_HIGH_VALUE_COUNT)


def high_value_count_by_region(metrics: DataFrame) -> DataFrame:
    """Count sales worth more than 1000 after discount per region, omitting regions with none."""
    counts = (
        metrics.filter("is_high_value").groupBy("region").agg(expr(_HIGH_VALUE_COUNT))
    )
    return coalesce_summary(counts, metrics).orderBy(
        "transactions_over_1000", "region", ascending=[False, True]
    )


def sales_detail(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one denormalized row per sale that matches both the product and customer dimensions."""
    for dimension, join_key in (
        (customers.select("customer_id"), "customer_id"),
        (products.select("product_id", "product_name", "category"), "product_id"),
    ):
        facts = join_dimension(
            facts, dimension, join_key, spread_by="transaction_id", how="inner"
        )
    return facts.selectExpr(
        *(
            "transaction_id",
            "transaction_date",
            "region",
            "customer_id",
            "product_id",
            "product_name",
            "category",
        ),
        *(
            "quantity",
            "unit_price",
            "discount",
            "gross_amount",
            "net_amount AS total_value",
        ),
    )


def _read_metrics_and_dimensions(
    spark: SparkSession, location: str, *dimensions: str
) -> tuple[DataFrame, ...]:
    snapshot = open_snapshot(spark, location, "fact_sales", *dimensions)
    return read_sales_metrics(snapshot), *map(snapshot.read, dimensions)


def sales_by_region_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the store's sales by region and category."""
    return region_category_sales(
        *_read_metrics_and_dimensions(spark, location, "dim_product")
    )


def top_products_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return the store's top five products by revenue."""
    return top_products(*_read_metrics_and_dimensions(spark, location, "dim_product"))


def monthly_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the store's monthly sales trend."""
    return monthly_trend(*_read_metrics_and_dimensions(spark, location))


def discount_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Return the store's average discounts by region."""
    return region_discounts(*_read_metrics_and_dimensions(spark, location))


def high_value_transaction_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the store's high-value sales."""
    return high_value_count(*_read_metrics_and_dimensions(spark, location))


def high_value_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Count the store's high-value sales by region."""
    return high_value_count_by_region(*_read_metrics_and_dimensions(spark, location))


def sales_detail_view(spark: SparkSession, location: str) -> DataFrame:
    """Return the store's sales detail and register it as the temp view ``vw_sales_detail`` for SQL users."""
    detail = sales_detail(*read_tables(spark, location, *STAR_SCHEMA))
    detail.createOrReplaceTempView(DETAIL_VIEW)
    return detail
