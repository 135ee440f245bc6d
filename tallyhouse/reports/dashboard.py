"""Dashboard metrics and chart datasets, computed from the warehouse's exact decimal amounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.layout import coalesce_summary
from tallyhouse.operators.ranking import top_k
from tallyhouse.reports.sales import TOP_PRODUCTS
from tallyhouse.schemas import (
    IS_HIGH_VALUE,
    MONEY_TOTAL_TYPE,
    ROLLUP_LABEL,
    UNMATCHED_LABEL,
)
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table, read_warehouse_sales

_METRIC_KEYS = ("month", "region", "product_id")
# Dashboard filter columns, and the grouping ID bit each sets in a summary row's level when unfiltered.
_FILTER_BITS = {"month": 4, "region": 2, "category": 1}
# Every combination of filters is a prefix of one of these sort orders.
_FILTER_ORDERS = (
    ("month", "region", "category"),
    ("region", "category"),
    ("category", "month"),
)


def exact_sum_sql(amount: str) -> str:
    """Build a SQL expression for the exact sum of a decimal amount, defaulting to 0 for empty input."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL_TYPE})"


def dashboard_metrics(facts: DataFrame, selected_date: date) -> DataFrame:
    """Project each fact to its dashboard metrics. Only ``ytd_amount`` depends on ``selected_date``."""
    in_year_to_date = f"date(transaction_date) BETWEEN DATE '{selected_date.year:04}-01-01' AND DATE '{selected_date}'"
    return facts.withColumn("month", month_start("transaction_date")).selectExpr(
        *_METRIC_KEYS,
        # transaction_id is the primary key, so a row count gives distinct transactions without a shuffle.
        "1L AS transactions",
        f"bigint({IS_HIGH_VALUE}) AS high_value_transactions",
        "net_amount",
        f"IF({in_year_to_date}, net_amount, NULL) AS ytd_amount",
    )


def aggregate_dashboard_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate :func:`dashboard_metrics` to one row per month, region and product."""
    aggregations = (
        F.sum(column).alias(column)
        for column in metrics.columns
        if column not in _METRIC_KEYS
    )
    return metrics.groupBy(*_METRIC_KEYS).agg(*aggregations)


def dashboard_kpis(metrics: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Compute a single row of KPI card values from :func:`dashboard_metrics` and the customer master."""
    return metrics.select(
        expr(f"{exact_sum_sql('net_amount')} AS total_sales"),
        expr("coalesce(sum(transactions), 0) AS transactions"),
        expr("double(sum(net_amount)) / sum(transactions) AS average_sale"),
        expr("coalesce(sum(high_value_transactions), 0) AS high_value_transactions"),
        expr(f"{exact_sum_sql('ytd_amount')} AS sales_ytd"),
        customer_master.selectExpr("count(*)").scalar().alias("total_customers"),
        customer_master.selectExpr("coalesce(sum(loyalty_points), 0)")
        .scalar()
        .alias("total_loyalty_points"),
    )


def region_revenue(facts: DataFrame) -> DataFrame:
    """Rank regions by net revenue and compute each region's share of the total."""
    per_region = facts.groupBy("region").agg(
        expr(f"{exact_sum_sql('net_amount')} AS net_revenue")
    )
    return coalesce_summary(per_region, facts).select(
        "*",
        percent("net_revenue", "sum(net_revenue) OVER ()").alias("share_pct"),
        expr("row_number() OVER (ORDER BY net_revenue DESC, region) AS position"),
    )


def year_to_date(facts: DataFrame) -> DataFrame:
    """Compute daily and year-to-date net sales for every date from the first sale to the last."""
    daily_totals = facts.groupBy(expr("date(transaction_date) AS day")).agg(
        expr("sum(net_amount) AS net")
    )
    # Fill date gaps by expanding each sales date into a range that ends the day before the next one.
    date_ranges = coalesce_summary(daily_totals, facts).selectExpr(
        "*", "coalesce(lead(day) OVER (ORDER BY day) - 1, day) AS last_day"
    )
    calendar = date_ranges.selectExpr(
        "day", "net", "explode(sequence(day, last_day)) AS sales_date"
    )
    running_total = (
        "sum(daily_sales) OVER (PARTITION BY year(sales_date) ORDER BY sales_date)"
    )
    gap_filled = calendar.selectExpr(
        "sales_date",
        f"CAST(IF(sales_date = day, net, 0) AS {MONEY_TOTAL_TYPE}) AS daily_sales",
    )
    return gap_filled.selectExpr(
        "*", f"CAST({running_total} AS {MONEY_TOTAL_TYPE}) AS sales_ytd"
    )


def region_loyalty(customer_master: DataFrame) -> DataFrame:
    """Aggregate customers and loyalty points by region. A large Unknown share indicates missing source data."""
    per_region = customer_master.groupBy("region").agg(
        expr("count(*) AS customers"), expr("sum(loyalty_points) AS total_points")
    )
    # Region is free text, so its cardinality may be too high for a single-partition window.
    all_points = customer_master.selectExpr(
        "sum(CAST(loyalty_points AS decimal(19,0)))"
    ).scalar()
    with_total = per_region.withColumn("all_points", all_points)
    return with_total.withColumn(
        "points_share_pct", percent("total_points", "all_points")
    ).drop("all_points")


def product_shares(
    facts: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` known products by revenue, with their share of the top ``k`` and of all sales."""
    revenue = facts.groupBy("product_id").agg(
        expr(f"{exact_sum_sql('net_amount')} AS revenue")
    )
    top_products = top_k(
        revenue.join(products, "product_id"), [desc("revenue"), "product_id"], k
    )
    return top_products.withColumn(
        "all_sales", facts.selectExpr("sum(net_amount)").scalar()
    ).select(
        "product_id",
        "product_name",
        "position",
        "revenue",
        percent("revenue", "sum(revenue) OVER ()").alias("share_of_top_pct"),
        percent("revenue", "all_sales").alias("share_of_all_pct"),
    )


def with_category(
    sales: DataFrame, products: DataFrame, spread_by: str = "transaction_id"
) -> DataFrame:
    """Add the product's current ``category`` to each sale, using ``UNMATCHED_LABEL`` for unknown products."""
    joined = join_dimension(
        sales,
        products.select("product_id", "category"),
        "product_id",
        spread_by=spread_by,
    )
    return joined.withColumn(
        "category", expr(f"coalesce(category, '{UNMATCHED_LABEL}')")
    )


def filter_summary(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the metrics for every combination of month, region and category filters.

    ``level`` is the grouping ID: 4 if month is unfiltered, plus 2 for region and 1 for category.

    A distinct count in a plain cube would shuffle every customer eight times. Instead, at each level,
    only a customer's first row in each group is flagged. The flags are additive, so the cube runs
    over a small pre-aggregated table rather than the facts.
    """
    enriched = with_category(facts, products).withColumn(
        "month", month_start("transaction_date")
    )
    per_customer = enriched.groupBy("customer_id", *_FILTER_BITS).agg(
        expr("count(*) AS sales"),
        expr("sum(net_amount) AS net"),
        expr(f"count_if({IS_HIGH_VALUE}) AS high"),
    )
    conditions = _first_cell_conditions()
    levels = sorted(conditions)
    flagged = per_customer.selectExpr(
        "*", *(f"int({conditions[level]}) AS first_{level}" for level in levels)
    )
    measures = ("sales", "net", "high", *(f"first_{level}" for level in levels))
    pre_aggregated = flagged.groupBy(*_FILTER_BITS).agg(
        *(expr(f"sum({measure}) AS {measure}") for measure in measures)
    )
    cubed = pre_aggregated.cube(*_FILTER_BITS).agg(
        expr("int(grouping_id()) AS level"),
        expr("sum(sales) AS transactions"),
        expr(
            f"array({', '.join(f'sum(first_{level})' for level in levels)})[int(grouping_id())] AS customers"
        ),
        expr(f"{exact_sum_sql('net')} AS total_sales"),
        expr("sum(high) AS high_value_transactions"),
    )
    filter_columns = {
        "sales_month": month_label("month"),
        "region": col("region"),
        "category": col("category"),
    }
    labels = (
        coalesce(column, lit(ROLLUP_LABEL)).alias(name)
        for name, column in filter_columns.items()
    )
    return cubed.select(
        "level",
        *labels,
        "transactions",
        "customers",
        "total_sales",
        "high_value_transactions",
    )


def _first_cell_conditions() -> dict[int, str]:
    """Build a SQL predicate per level that matches a customer's first row in each group at that level."""
    conditions = {}
    for sort_columns in _FILTER_ORDERS:
        window = f"OVER (PARTITION BY customer_id ORDER BY {', '.join(sort_columns)})"
        level = sum(_FILTER_BITS.values())
        is_first = f"lag({sort_columns[0]}) {window} IS NULL"
        conditions.setdefault(level, is_first)
        for column in sort_columns:
            level -= _FILTER_BITS[column]
            is_first += f" OR lag({column}) {window} <> {column}"
            conditions[level] = is_first
    return conditions


def revenue_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Return warehouse revenue by region."""
    return region_revenue(read_table(spark, location, "wh_fact_sales"))


def sales_year_to_date(spark: SparkSession, location: str) -> DataFrame:
    """Return daily and year-to-date warehouse sales, so that the dashboard can select any date."""
    return year_to_date(read_table(spark, location, "wh_fact_sales"))


def loyalty_points_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Return loyalty points by region from the customer master."""
    return region_loyalty(read_table(spark, location, "customer_master"))


def top_product_share(spark: SparkSession, location: str) -> DataFrame:
    """Return the revenue share of the warehouse's top five products."""
    return product_shares(*read_warehouse_sales(spark, location))


def dashboard_sales_summary(spark: SparkSession, location: str) -> DataFrame:
    """Materialize the summary table so that charts can be filtered without scanning the facts."""
    return materialize(
        filter_summary(*read_warehouse_sales(spark, location)),
        "dashboard_sales_summary",
    )
