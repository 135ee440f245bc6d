"""Approximate aggregations using mergeable sketches, which scan once and shuffle sketches instead of keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.reports.dashboard import with_category
from tallyhouse.schemas import ROLLUP_LABEL
from tallyhouse.sources.tables import read_table, read_tables

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# This many counters bound a key's count error to about 0.02% of the rows.
_TRACKED_KEYS = 10_000
# Number of intermediate tasks that merge the scan's sketches, so the final task receives only their output.
_SKETCH_MERGE_TASKS = 256


def active_customers(facts: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and region, merging the HLL sketches for rollups.

    ``level`` is the grouping ID: 2 if month is rolled up, plus 1 if region is.
    """
    sketches = facts.groupBy(
        month_start("transaction_date").alias("month"), "region"
    ).agg(
        count("*").alias("sales"),
        hll_sketch_agg("customer_id", _HLL_BITS).alias("buyers"),
    )
    cubed = sketches.cube("month", "region").agg(
        expr("int(grouping_id()) AS level"),
        F.sum("sales").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
    )
    rollup_label = lit(ROLLUP_LABEL)
    return cubed.select(
        "level",
        coalesce(month_label("month"), rollup_label).alias("sales_month"),
        coalesce("region", rollup_label).alias("region"),
        "transactions",
        "customers",
    )


def sale_value_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of net amount per region and category."""
    grouped = with_category(facts, products).groupBy("region", "category")
    quantiles = grouped.agg(
        count("*").alias("transactions"),
        percentile_approx("net_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "at"
        ),
    )
    return quantiles.selectExpr(
        "region",
        "category",
        "transactions",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
    )


def find_heavy_hitters(facts: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find customers and products with at least ``min_share`` of all transactions, using a frequent-items sketch."""
    max_keys = int(1 / min_share) + 1
    key_columns = {"customers": "customer_id", "products": "product_id"}
    partial_sketches = facts.groupBy(spark_partition_id() % _SKETCH_MERGE_TASKS).agg(
        count("*").alias("sales"),
        *(
            expr(f"approx_top_k_accumulate({key}, {_TRACKED_KEYS}) AS {name}")
            for name, key in key_columns.items()
        ),
    )
    top_k_template = "approx_top_k_estimate(approx_top_k_combine({0}, {1}), {2}) AS {0}"
    # Spark cannot combine zero sketches. Grouping by a constant makes empty tasks emit no rows.
    estimates = partial_sketches.groupBy(lit(True)).agg(
        F.sum("sales").alias("total_transactions"),
        *(
            expr(top_k_template.format(name, _TRACKED_KEYS, max_keys))
            for name in key_columns
        ),
    )
    unpivoted = estimates.selectExpr(
        "total_transactions",
        "stack(2, 'customer', customers, 'product', products) AS (key_type, keys)",
    )
    key_counts = unpivoted.selectExpr(
        "key_type", "inline(keys) AS (key_value, transactions)", "total_transactions"
    )
    return key_counts.filter(f"transactions >= {min_share} * total_transactions")


def approx_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct customers in the warehouse, cheaply enough for an interactive dashboard."""
    return active_customers(read_table(spark, location, "wh_fact_sales"))


def approx_sale_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate sale value quantiles, which put the average and the high-value threshold in context."""
    return sale_value_quantiles(
        *read_tables(spark, location, "fact_sales", "dim_product")
    )


def approx_dominant_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find IDs in roughly 0.5% or more of transactions, to identify large accounts and skewed join keys."""
    return find_heavy_hitters(read_table(spark, location, "fact_sales"))
