"""Tests for publishing to the warehouse store and to a relational database."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from tallyhouse.plans.database_publish import (
    get_configured_database,
    publish_customers_to_database,
    publish_to_database,
    warehouse_database_publish,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    make_dim_customer,
    make_fact,
    make_sales_feed,
    create_table_df,
    member,
    product,
    make_sale,
    write_tables,
)

MONDAY = datetime(2025, 6, 2)
TUESDAY = datetime(2025, 6, 3)


def write_star_schema(directory, *facts, **tables) -> str:
    dimensions = {
        "dim_product": [product()],
        "dim_customer": [make_dim_customer("C1"), make_dim_customer("C2")],
    }
    return write_tables(directory, fact_sales=facts, **dimensions | tables)


def test_database_publish_is_atomic(spark, tmp_path):
    database = get_configured_database(spark)
    unchanged_fact = make_fact("T1", date="2024-03-10 02:30:00") | {"source_file": None}
    first_run = publish_to_database(
        write_star_schema(tmp_path / "1", unchanged_fact, make_fact("T2")), database
    )
    renamed_products = [product(product_name="Käse 🧀")]
    second_run = publish_to_database(
        write_star_schema(
            tmp_path / "2",
            unchanged_fact,
            make_fact("T2", quantity=3),
            dim_product=renamed_products,
        ),
        database,
    )
    with pytest.raises(Py4JJavaError, match="foreign key"):
        publish_to_database(
            write_star_schema(
                tmp_path / "3", make_fact("T2"), make_fact("T3", customer_id="C-GONE")
            ),
            database,
        )

    assert (
        first_run.sales_inserted,
        second_run.sales_inserted,
        second_run.sales_updated,
    ) == (2, 0, 1)
    assert collect_sorted_rows(
        database.read("wh_fact_sales", "row_hash"),
        "transaction_id",
        "net_amount",
        "transaction_date",
    ) == [
        ("T1", Decimal("36.9"), datetime(2024, 3, 10, 2, 30)),
        ("T2", Decimal("55.35"), datetime(2024, 3, 5, 10)),
    ]
    assert collect_sorted_rows(database.read("wh_dim_product"), "product_name") == [
        ("Käse 🧀",)
    ]
    assert collect_sorted_rows(database.read("wh_load_run"), "status") == [
        ("FAILED",),
        ("SUCCEEDED",),
        ("SUCCEEDED",),
    ]


def test_customer_publish_backfills_placeholders_and_sales_publish_preserves_values(
    spark, tmp_path
):
    database = get_configured_database(spark)
    location = write_star_schema(
        tmp_path,
        make_fact(),
        customer_master=[member("C1", email=None), member("c1", region="West")],
    )
    for job in (
        publish_to_database,
        publish_customers_to_database,
        publish_to_database,
    ):
        job(location, database)
    customers = collect_sorted_rows(
        database.read("wh_dim_customer"), "customer_id", "region"
    )
    assert customers == [("C1", "North"), ("C2", None), ("c1", "West")]


def test_staging_table_is_rewritten_when_task_retry_duplicates_rows(spark, monkeypatch):
    database = get_configured_database(spark)
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.stage(spark.range(5), "numbers")
    assert collect_sorted_rows(database.read("numbers")) == [
        (number,) for number in range(5)
    ]


def test_database_publish_returns_run_summary(spark, tmp_path):
    run = warehouse_database_publish(
        spark, write_star_schema(tmp_path, make_fact())
    ).first()
    assert (run.status, run.products_read, run.customers_read, run.sales_inserted) == (
        "SUCCEEDED",
        1,
        2,
        1,
    )
