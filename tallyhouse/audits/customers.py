"""Customer data audits: master completeness, recurring load errors and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.text import trim_spaces
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.schemas import UNKNOWN
from tallyhouse.session import workspace
from tallyhouse.sources.tables import read_table, read_tables

_INCOMPLETE = f"customer_name = '{UNKNOWN}' OR region = '{UNKNOWN}' OR email IS NULL OR join_date IS NULL"
_MISSING_VALUE_COUNTS = {
    "unknown_name": f"count_if(customer_name = '{UNKNOWN}')",
    "no_email": "count_if(email IS NULL)",
    "no_join_date": "count_if(join_date IS NULL)",
}
_INCOMPLETE_TOTALS = {
    "incomplete": f"count_if({_INCOMPLETE})",
    "incomplete_points": f"sum(IF({_INCOMPLETE}, loyalty_points, 0))",
}


def summarize_completeness(master: DataFrame) -> DataFrame:
    """Count customers with missing values or a shared email, and sum incomplete customers' points, per region.

    Pre-aggregates by email and region, so a heavily skewed email is reduced to a few rows.
    """
    measures = {"customers": "count(*)", **_MISSING_VALUE_COUNTS, **_INCOMPLETE_TOTALS}
    email_stats = master.groupBy(lower("email").alias("address"), "region").agg(
        *(expr(f"{measure} AS {name}") for name, measure in measures.items())
    )
    is_shared = "address IS NOT NULL AND sum(customers) OVER (PARTITION BY address) > 1"
    flagged = email_stats.selectExpr(
        "*", f"IF({is_shared}, customers, 0) AS shared_email"
    )
    sum_columns = (
        "customers",
        *_MISSING_VALUE_COUNTS,
        "shared_email",
        *_INCOMPLETE_TOTALS,
    )
    return flagged.groupBy("region").agg(
        *(expr(f"sum({name}) AS {name}") for name in sum_columns)
    )


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Count errors per run and reason, with their percentage of the run's total; null run ids count as one run."""
    counts = errors.groupBy("run_id", "error_reason").agg(
        expr("count(*) AS errors"), expr("max(logged_at) AS last_logged")
    )
    return counts.withColumn(
        "share_pct", percent("errors", "sum(errors) OVER (PARTITION BY run_id)")
    )


def find_recurring_errors(errors: DataFrame, master: DataFrame) -> DataFrame:
    """Find customers rejected for the same reason in two or more runs, and flag whether they exist in the master."""
    cleaned = errors.withColumn("customer_id", trim_spaces("customer_id")).dropna(
        subset=["customer_id", "error_reason"]
    )
    history = cleaned.groupBy("customer_id", "error_reason").agg(
        expr("count(DISTINCT run_id) AS runs"),
        expr("count(*) AS errors"),
        expr("min(logged_at) AS first_logged"),
        expr("max(logged_at) AS last_logged"),
    )
    master_ids = master.selectExpr("customer_id", "true AS in_master")
    return (
        history.filter("runs > 1")
        .join(master_ids, "customer_id", "left")
        .fillna(False, "in_master")
    )


def group_customers_by_email(contacts: DataFrame) -> DataFrame:
    """Group the ``customer_id``s in ``contacts`` that share an ``email``, directly or transitively.

    Each id is linked to the minimum id for its email, which needs one edge per id rather than one per pair.
    """
    emails = contacts.select(
        "customer_id", lower(trim_spaces("email")).alias("address")
    ).dropna()
    min_ids = emails.groupBy("address").agg(
        expr("min(customer_id) AS lowest"), expr("count(*) AS uses")
    )
    with workspace(contacts.sparkSession, "identities") as checkpoint:
        shared_emails = checkpoint(min_ids.filter("uses > 1").drop("uses"))
        edges = join_dimension(
            emails, shared_emails, "address", spread_by="customer_id", how="inner"
        )
        components = connected_components(
            edges.selectExpr("customer_id AS a", "lowest AS b")
        )

    customer_ids = contacts.select("customer_id").distinct()
    grouped = customer_ids.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    )
    grouped = grouped.selectExpr(
        "customer_id", "coalesce(root, customer_id) AS group_id"
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        expr("count(*) + 1 AS group_size")
    )
    with_sizes = join_dimension(
        grouped, group_sizes, "group_id", spread_by="customer_id"
    )
    return with_sizes.selectExpr(
        "customer_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def customer_data_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Summarize missing values in the customer master by region."""
    return summarize_completeness(read_table(spark, location, "customer_master"))


def customer_error_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count each past customer load's rejects by reason, to show when a source's data quality degraded."""
    return summarize_errors(read_table(spark, location, "customer_errors"))


def customer_recurring_errors(spark: SparkSession, location: str) -> DataFrame:
    """Find uncorrected records that the customer load has rejected in multiple runs."""
    return find_recurring_errors(
        *read_tables(spark, location, "customer_errors", "customer_master")
    )


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group master and staging ids that likely belong to one person, using the lowest as the group id."""
    master, staging = read_tables(
        spark, location, "customer_master", "customer_staging"
    )
    return group_customers_by_email(
        master.select("customer_id", "email").union(
            staging.select("customer_id", "email")
        )
    )
