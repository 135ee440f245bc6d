"""Patterns in loaded sales over time: demand spikes, price history and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.numbers import money_total, percent
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.layout import coalesce_summary
from tallyhouse.operators.median import exact_median
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table

SALES_DATE = "date(transaction_date) AS sales_date"


def detect_sales_spikes(
    facts: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Find days when a region's sales exceed ``factor`` times its average over the preceding ``baseline_days``.

    Days without sales count as 0. Amounts are compared in whole cents to avoid floating-point error.
    """
    daily_totals = facts.groupBy("region", expr(SALES_DATE)).agg(
        expr("count(*) AS transactions"),
        money_total("net_amount").alias("daily_sales"),
        percent("count_if(discount > 0)", "count(*)").alias("discounted_pct"),
    )
    window = f"""PARTITION BY region ORDER BY unix_date(sales_date)
                 RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"""
    with_history = coalesce_summary(daily_totals, facts).selectExpr(
        "*",
        f"sum(rint(daily_sales * 100)) OVER ({window}) AS cents_before",
        "datediff(sales_date, min(sales_date) OVER ()) AS days_of_history",
    )
    spikes = with_history.filter(
        f"""days_of_history >= {baseline_days} AND cents_before > 0
            AND rint(daily_sales * 100) * {baseline_days} > {factor} * cents_before"""
    )
    return spikes.withColumn(
        "baseline", expr(f"cents_before / {100 * baseline_days}")
    ).selectExpr(
        "region",
        "sales_date",
        "transactions",
        "daily_sales",
        "baseline",
        "daily_sales / baseline AS lift",
        "discounted_pct",
    )


def price_periods(facts: DataFrame) -> DataFrame:
    """Group each product's consecutive sales dates into price periods, using each day's most frequent price.

    The window functions run over one row per product and day, regardless of sales volume.
    """
    price_counts = facts.groupBy("product_id", expr(SALES_DATE), "unit_price").count()
    daily_prices = price_counts.groupBy("product_id", "sales_date").agg(
        expr("min_by(unit_price, struct(-count, unit_price)) AS price"),
        expr("sum(count) AS transactions"),
    )
    window = "OVER (PARTITION BY product_id ORDER BY sales_date)"
    flagged = daily_prices.selectExpr(
        "*", f"NOT price <=> lag(price) {window} AS is_start"
    )
    numbered = flagged.selectExpr("*", f"int(count_if(is_start) {window}) AS period_no")
    periods = numbered.groupBy("product_id", "period_no", "price").agg(
        expr("min(sales_date) AS valid_from"), expr("sum(transactions) AS transactions")
    )
    valid_to = (
        "lead(valid_from) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to"
    )
    return periods.selectExpr(
        "product_id", "period_no", "valid_from", valid_to, "price", "transactions"
    )


def detect_price_outliers(
    facts: DataFrame, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below their product's exact median price."""
    medians = exact_median(facts, "product_id", "unit_price").filter(
        f"count >= {min_sales} AND median > 0"
    )
    medians = materialize(
        medians.selectExpr("product_id", "median AS median_price"), "median_prices"
    )
    with_median = join_dimension(
        facts, medians, "product_id", spread_by="transaction_id", how="inner"
    )
    return with_median.filter(
        f"unit_price > {factor} * median_price OR {factor} * unit_price < median_price"
    ).selectExpr(
        "transaction_id",
        "product_id",
        "unit_price",
        "median_price",
        "unit_price / median_price AS price_ratio",
        "net_amount",
    )


def sales_spike_days(spark: SparkSession, location: str) -> DataFrame:
    """Return days when a region's sales exceed twice its baseline, which may indicate seasonality or promotions."""
    return detect_sales_spikes(read_table(spark, location, "fact_sales"))


def product_price_history(spark: SparkSession, location: str) -> DataFrame:
    """Reconstruct each product's price history from its sales, since the dimension stores only the latest price."""
    return price_periods(read_table(spark, location, "fact_sales"))


def sale_price_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return loaded sales whose price passed validation but is far from the product's median price."""
    return detect_price_outliers(read_table(spark, location, "fact_sales"))
