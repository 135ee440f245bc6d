"""Reports that join sales with customer attributes.

A single walk-in account can hold a large share of all sales, so facts are always aggregated per
customer before joining on the customer key to avoid skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numbers import money_subtotal, money_total, percent
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.merge import join_old_and_new
from tallyhouse.reports.dashboard import exact_sum_sql, with_category
from tallyhouse.schemas import UNMATCHED_LABEL
from tallyhouse.sources.tables import read_tables


def sales_profile(
    facts: DataFrame, customer_master: DataFrame, products: DataFrame
) -> DataFrame:
    """Return master attributes, purchase totals, recency and top category per customer in the master or the facts."""
    categorized = join_dimension(
        facts,
        products.select("product_id", "category"),
        "product_id",
        spread_by="transaction_id",
    )
    per_category = categorized.groupBy("customer_id", "category").agg(
        expr("count(*) AS sales"),
        money_subtotal("net_amount").alias("net"),
        expr("max(transaction_date) AS last_sale"),
    )
    per_customer = per_category.groupBy("customer_id").agg(
        expr("sum(sales) AS transactions"),
        money_total("net").alias("net_total"),
        expr("max(last_sale) AS last_sale"),
        expr(
            "min_by(category, struct(-sales, category)) FILTER (WHERE category IS NOT NULL) AS top_category"
        ),
    )
    joined = join_old_and_new(
        customer_master.select("customer_id", "region", "loyalty_points"),
        per_customer,
        "customer_id",
    )
    return joined.withColumn(
        "today", facts.selectExpr("date(max(transaction_date))").scalar()
    ).selectExpr(
        "customer_id",
        "CASE WHEN new IS NULL THEN 'master_only' WHEN old IS NULL THEN 'sales_only' ELSE 'both' END AS coverage",
        "old.region",
        "old.loyalty_points",
        "coalesce(new.transactions, 0) AS transactions",
        "coalesce(new.net_total, 0) AS net_total",
        "new.last_sale",
        "datediff(today, date(new.last_sale)) AS days_since_last",
        "new.top_category",
    )


def _aggregate_by_home_region(
    sales: DataFrame, customers: DataFrame, group_column: str, region_alias: str
) -> DataFrame:
    per_customer = sales.groupBy(group_column, "customer_id").agg(
        expr("count(*) AS sales"), expr("sum(net_amount) AS net")
    )
    with_home_region = per_customer.join(
        customers.selectExpr("customer_id", "region AS home"), "customer_id", "left"
    )
    return with_home_region.groupBy(
        group_column, expr(f"coalesce(home, '{UNMATCHED_LABEL}') AS {region_alias}")
    ).agg(
        expr("sum(sales) AS transactions"),
        expr("count(*) AS customers"),
        expr(f"{exact_sum_sql('net')} AS total_sales"),
    )


def home_region_sales(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by sale region and customer home region, with each row's share of its sale region."""
    totals = _aggregate_by_home_region(
        facts.withColumnRenamed("region", "sale_region"),
        customers,
        "sale_region",
        "home_region",
    )
    return totals.withColumn(
        "share_pct",
        percent("total_sales", "sum(total_sales) OVER (PARTITION BY sale_region)"),
    )


def sales_by_customer_region(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate all warehouse sales by customer region and product category."""
    totals = _aggregate_by_home_region(
        with_category(facts, products), customers, "category", "customer_region"
    )
    return totals.select(
        "customer_region", "category", "transactions", "customers", "total_sales"
    )


def cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-seen month."""
    cohorts = customers.select(
        "customer_id", month_start("first_seen_date").alias("cohort")
    )
    monthly_activity = facts.groupBy(
        "customer_id", month_start("transaction_date").alias("month")
    ).agg(money_subtotal("net_amount").alias("net"))
    cohort_activity = (
        monthly_activity.join(cohorts, "customer_id")
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(
            expr("count(*) AS active_customers"), money_total("net").alias("net_total")
        )
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(expr("count(*) AS cohort_size"))
    return cohort_activity.join(cohort_sizes, "cohort").select(
        month_label("cohort").alias("cohort_month"),
        expr(
            "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since"
        ),
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("retention_pct"),
        "net_total",
    )


def customer_sales_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales profile of every customer in the customer master or the sales store."""
    return sales_profile(
        *read_tables(spark, location, "fact_sales", "customer_master", "dim_product")
    )


def sales_by_home_region(spark: SparkSession, location: str) -> DataFrame:
    """Return warehouse sales by sale region and home region, including revenue from unmatched customers."""
    return home_region_sales(
        *read_tables(spark, location, "wh_fact_sales", "wh_dim_customer")
    )


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return retention for the store's monthly customer cohorts."""
    return cohort_retention(*read_tables(spark, location, "fact_sales", "dim_customer"))
