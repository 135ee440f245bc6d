"""Uniqueness, range and referential integrity checks that a database would normally enforce.

Parquet has no keys or constraints, so these run as queries, or as a load's final step via
:func:`enforce_constraints`. Foreign keys are checked per distinct id, never per fact row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.numbers import money_total
from tallyhouse.operators.rules import ValidationRule
from tallyhouse.schemas import REGIONS, STAR_SCHEMA
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import open_snapshot, warehouse_product_table

ROW_RULES = (
    ValidationRule("quantity", "quantity <= 0"),
    ValidationRule("unit_price", "unit_price <= 0"),
    ValidationRule("discount", "discount NOT BETWEEN 0 AND 1"),
    ValidationRule("region", f"region NOT IN {REGIONS}"),
    ValidationRule("gross_amount", "abs(gross_amount - quantity * unit_price) > 0.005"),
    ValidationRule(
        "net_amount", "abs(net_amount - (gross_amount - discount_amount)) > 0.005"
    ),
)

# Validation rules for the other keyed tables; the first column of each must also be unique.
DIMENSION_RULES = {
    "dim_product": (ValidationRule("list_price", "list_price <= 0"),),
    "dim_customer": (),
    "customer_master": (ValidationRule("loyalty_points", "loyalty_points < 0"),),
    "etl_run_log": (
        ValidationRule("status", "status NOT IN ('RUNNING', 'SUCCESS', 'FAILED')"),
    ),
}


class ConstraintError(ValueError):
    """Raised when fact rows violate a uniqueness, range, amount or foreign key constraint."""


def count_table_violations(
    table: DataFrame, rules: Sequence[ValidationRule], **parents: DataFrame
) -> DataFrame:
    """Count the rows that violate each rule; a row may violate several.

    In addition to ``rules``, checks that the table's first column is unique and that its foreign keys
    exist in ``parents``. The first column of each parent is the join key.
    """

    def count_orphans(rule_name: str, parent: DataFrame) -> DataFrame:
        key = parent.columns[0]
        return (
            table.groupBy(key)
            .count()
            .join(parent, key, "left_anti")
            .selectExpr(f"sum(count) AS {rule_name}")
        )

    violation_exprs = (
        f"count_if({rule.broken_when}) AS {rule.reason}" for rule in rules
    )
    counts = (
        table.selectExpr("count(*) AS rows_checked", *violation_exprs),
        table.groupBy(table.columns[0])
        .count()
        .filter("count > 1")
        .selectExpr("sum(count) AS unique_key"),
        *(count_orphans(rule_name, parent) for rule_name, parent in parents.items()),
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    totals = combined.selectExpr(
        *(f"coalesce(sum({column}), 0) AS {column}" for column in combined.columns)
    )
    return totals.unpivot("rows_checked", None, "rule", "violations").select(
        "rule", "rows_checked", "violations"
    )


def count_fact_violations(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Run :func:`count_table_violations` on a star schema's fact table."""
    return count_table_violations(
        facts, ROW_RULES, product=products, customer=customers
    )


def enforce_constraints(store: Snapshot) -> None:
    """Abort the commit if a fact in the newly written files violates a rule; used as the sales load's ``check``."""
    committed_folders = {
        part.folder
        for part in store.store.snapshot(store.version).table("fact_sales").parts
    }
    new_parts = [
        part
        for part in store.table("fact_sales").parts
        if part.folder not in committed_folders
    ]
    tables = (
        store.read_parts("fact_sales", new_parts),
        store.read("dim_product"),
        store.read("dim_customer"),
    )
    violations = count_fact_violations(*tables).filter("violations > 0").collect()
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{row.violations} facts break the {row.rule} rule"
                for row in violations
            )
        )


def fact_constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of the nine fact constraints in both the store and the warehouse."""
    snapshot = open_snapshot(
        spark, location, *STAR_SCHEMA, "wh_fact_sales", "wh_dim_customer"
    )
    stars = (
        STAR_SCHEMA,
        ("wh_fact_sales", warehouse_product_table(snapshot), "wh_dim_customer"),
    )
    audits = (
        count_fact_violations(*map(snapshot.read, star)).selectExpr(
            f"'{star[0]}' AS table_name", "*"
        )
        for star in stars
    )
    return reduce(DataFrame.union, audits)


def dimension_constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicate keys and out-of-range values in the store's dimensions, customer master and run log."""
    snapshot = open_snapshot(spark, location, *DIMENSION_RULES)
    audits = (
        count_table_violations(snapshot.read(name), rules).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, rules in DIMENSION_RULES.items()
    )
    return reduce(DataFrame.union, audits)


def find_orphan_keys(
    facts: DataFrame, key: str, parents: dict[str, DataFrame]
) -> DataFrame:
    """Return the ``key`` values in ``facts`` that are missing from each parent table, with their sales totals."""
    key_stats = facts.groupBy(key).agg(
        expr("count(*) AS fact_rows"),
        money_total("net_amount").alias("net_total"),
        expr("max(transaction_date) AS last_sale"),
    )
    for relation, parent in parents.items():
        key_stats = key_stats.join(
            parent.selectExpr(key, f"true AS {relation}"), key, "left"
        )
    missing_relations_sql = ", ".join(
        f"IF({relation}, NULL, '{relation}')" for relation in parents
    )
    return key_stats.selectExpr(
        f"explode(array_compact(array({missing_relations_sql}))) AS relation",
        f"{key} AS missing_id",
        "fact_rows",
        "net_total",
        "last_sale",
    )


def fact_orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find customer and product ids referenced by facts but missing from a dimension or the customer master."""
    snapshot = open_snapshot(
        spark,
        location,
        *STAR_SCHEMA,
        "wh_fact_sales",
        "wh_dim_customer",
        "customer_master",
    )
    store_facts, wh_facts, wh_customers = map(
        snapshot.read, ("fact_sales", "wh_fact_sales", "wh_dim_customer")
    )
    customer_tables = {
        "store_customer": snapshot.read("dim_customer"),
        "unpublished_customer": wh_customers,
        "undescribed_customer": snapshot.read("customer_master"),
    }
    orphans = (
        find_orphan_keys(
            store_facts, "product_id", {"store_product": snapshot.read("dim_product")}
        ),
        find_orphan_keys(store_facts, "customer_id", customer_tables),
        find_orphan_keys(
            wh_facts,
            "product_id",
            {"warehouse_product": snapshot.read(warehouse_product_table(snapshot))},
        ),
        find_orphan_keys(wh_facts, "customer_id", {"warehouse_customer": wh_customers}),
    )
    return reduce(DataFrame.union, orphans)
