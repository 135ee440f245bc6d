"""Tests that the audits detect data quality violations not present in the sample tables."""

from decimal import Decimal

from tallyhouse.audits.integrity import (
    count_fact_violations,
    dimension_constraint_audit,
)
from tallyhouse.audits.warehouse import find_stale_facts, warehouse_length_check
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    make_dim_customer,
    make_fact,
    create_table_df,
    member,
    product,
    to_warehouse_fact,
    write_tables,
)


def test_counts_every_row_with_duplicate_fact_key_as_violation(spark):
    facts_df = create_table_df(
        spark,
        "fact_sales",
        [make_fact("T1"), make_fact("T1", customer_id="C2"), make_fact("t1")],
    )
    report_df = count_fact_violations(
        facts_df,
        create_table_df(spark, "dim_product", [product()]),
        create_table_df(spark, "dim_customer", []),
    )
    assert collect_sorted_rows(report_df.filter("violations > 0")) == [
        ("customer", 3, 3),
        ("unique_key", 3, 2),
    ]


def test_counts_dimension_violations_per_table_and_rule(spark, tmp_path):
    location = write_tables(
        tmp_path,
        dim_product=[product("P1"), product("P2", list_price=0.0)],
        dim_customer=[
            make_dim_customer("C1"),
            make_dim_customer("C1"),
            make_dim_customer("c1"),
        ],
        customer_master=[member(loyalty_points=-1)],
        etl_run_log=[{"run_id": "r1", "status": "success"}],
    )
    assert collect_sorted_rows(
        dimension_constraint_audit(spark, location).filter("violations > 0")
    ) == [
        ("customer_master", "loyalty_points", 1, 1),
        ("dim_customer", "unique_key", 3, 2),
        ("dim_product", "list_price", 2, 1),
        ("etl_run_log", "status", 1, 1),
    ]


def test_length_check_counts_characters_and_allows_max_length(spark, tmp_path):
    location = write_tables(
        tmp_path,
        fact_sales=[make_fact("🧀" * 50), make_fact("T" * 51)],
        dim_product=[],
        dim_customer=[],
    )
    violations_df = warehouse_length_check(spark, location).filter("violations > 0")
    assert collect_sorted_rows(violations_df) == [
        ("fact_sales", "transaction_id", 50, 51, 2, 1)
    ]


def test_detects_stale_fact_even_when_row_hash_is_unchanged(spark):
    source_rows = [
        make_fact("T1"),
        make_fact("T2"),
        make_fact("T3", region="West"),
        make_fact("T4"),
    ]
    warehouse_rows = [
        to_warehouse_fact(make_fact("T1")),
        to_warehouse_fact(make_fact("T2"), net_amount=1),
        to_warehouse_fact(make_fact("T3")),
    ]
    assert collect_sorted_rows(
        find_stale_facts(
            create_table_df(spark, "fact_sales", source_rows),
            create_table_df(spark, "wh_fact_sales", warehouse_rows),
        )
    ) == [
        ("T2", "net_amount", Decimal("35.9"), True),
        ("T3", "region,row_hash", 0, False),
    ]
