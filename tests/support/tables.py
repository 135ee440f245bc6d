"""Factories for test rows and tables. All people, addresses and sales are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TABLES, WAREHOUSE_NUMERIC_COLUMNS, to_ddl
from tests.support import model

LOADED_AT = datetime(2024, 12, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
    "decimal(9,6)": pa.decimal128(9, 6),
}
_PRODUCT_KEYS = {
    "product_id": "id",
    "name": "name",
    "category": "category",
    "price": "price",
}


def create_arrow_table(schema: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame using the schema declared for ``table``."""
    return spark.createDataFrame(
        create_arrow_table(TABLES[table], rows), to_ddl(TABLES[table])
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], **schema: str) -> DataFrame:
    """Create a DataFrame from tuples with the given column names and types."""
    return spark.createDataFrame(
        create_arrow_table(schema, (dict(zip(schema, row)) for row in rows)),
        to_ddl(schema),
    )


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table as a Parquet file using its declared schema, and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_sale(transaction_id: object = "T1", **changes: object) -> dict:
    """Build a raw sale record with valid defaults.

    ``changes`` overrides fields, including the nested product's ``product_id``, ``name``, ``category`` and ``price``.
    """
    product = {"id": "P1", "name": "Kettle", "category": "Kitchen", "price": 20.5}
    product |= {
        key: changes.pop(name) for name, key in _PRODUCT_KEYS.items() if name in changes
    }
    record = {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "product": product,
        "quantity": 2,
    }
    return (
        record
        | {"discount": 0.1, "date": "2024-03-05 10:00:00", "region": "North"}
        | changes
    )


def make_sales_feed(**files: Iterable[dict | str | None]) -> list[dict]:
    """Build ``sales_feed`` rows from each file's records or raw payload strings."""
    file_records = [
        (name, record) for name, records in files.items() for record in records
    ]
    return [
        {"record_id": 3 * i, "source_file": name, "payload": _as_json(record)}
        for i, (name, record) in enumerate(file_records)
    ]


def make_fact(transaction_id: str = "T1", **changes: object) -> dict:
    """Build the ``fact_sales`` row corresponding to :func:`make_sale` with the same arguments."""
    cleaned = model.clean_sale(json.dumps(make_sale(transaction_id, **changes)))
    assert not cleaned["reject_reason"]
    return model.add_amounts_and_hash(cleaned) | {
        "source_file": "old",
        "load_run_id": "r0",
        "loaded_at": LOADED_AT,
    }


def to_warehouse_fact(source_fact: dict, **changes: object) -> dict:
    """Convert a ``fact_sales`` row to its warehouse representation."""
    row = (
        source_fact
        | {"source_load_run_id": source_fact["load_run_id"], "warehouse_run_id": "w0"}
        | changes
    )
    return row | {
        column: Decimal(str(row[column]))
        for column in WAREHOUSE_NUMERIC_COLUMNS
        if column != "quantity"
    }


def product(product_id: str = "P1", **changes: object) -> dict:
    """Build a ``dim_product`` row."""
    row = {
        "product_id": product_id,
        "product_name": "Kettle",
        "category": "Kitchen",
        "list_price": 20.5,
    }
    return row | {"updated_at": LOADED_AT} | changes


def make_dim_customer(
    customer_id: str = "C1", first_seen_date: datetime = datetime(2024, 3, 1)
) -> dict:
    """Build a ``dim_customer`` row."""
    return {
        "customer_id": customer_id,
        "first_seen_date": first_seen_date,
        "created_at": LOADED_AT,
    }


def customer(customer_id: object = "C1", **changes: object) -> dict:
    """Build a raw customer record with valid defaults."""
    record = {
        "customer_id": customer_id,
        "customer_name": "Ada Example",
        "email": "ada@shop.example",
    }
    return (
        record
        | {"region": "North", "join_date": "2023-04-05", "loyalty_points": 10}
        | changes
    )


def member(customer_id: str = "C1", **changes: object) -> dict:
    """Build a ``customer_master``, ``customer_staging`` or ``wh_dim_customer`` row."""
    audit_timestamps = dict.fromkeys(
        ("loaded_at", "updated_at", "etl_load_date"), LOADED_AT
    )
    return (
        customer(customer_id, join_date=date(2023, 4, 5)) | audit_timestamps | changes
    )


def customer_files(*files: list | str | None) -> list[dict]:
    """Build ``customer_files`` rows from each file's records or raw text, given in load order."""
    return [
        {
            "file_id": file_id,
            "file_name": f"members_{file_id}.json",
            "file_text": _as_json(records),
        }
        for file_id, records in enumerate(files, start=1)
    ]


def _as_json(value: dict | list | str | None) -> str | None:
    return json.dumps(value) if isinstance(value, dict | list) else value
