"""Table schemas and shared business constants.

Tables are always read with these schemas, so no job pays for schema inference and a column
missing from older files reads as null. Timestamps have no time zone.
"""

Columns = dict[str, str]

REGIONS = ("North", "South", "East", "West")
IS_HIGH_VALUE = "net_amount > 1000"
UNKNOWN = "Unknown"
UNMATCHED_LABEL = "(none)"
ROLLUP_LABEL = "(all)"

STAR_SCHEMA = ("fact_sales", "dim_product", "dim_customer")

MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(29,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Fact columns shared by the sales store and the warehouse.
SALE_COLUMNS: Columns = {
    "transaction_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "quantity": "bigint",
    "unit_price": "double",
    "discount": "double",
    "gross_amount": "double",
    "discount_amount": "double",
    "net_amount": "double",
    "transaction_date": TIMESTAMP_TYPE,
    "region": "string",
    "row_hash": "string",
}
WAREHOUSE_NUMERIC_COLUMNS: Columns = {
    "quantity": "int",
    "unit_price": MONEY_TYPE,
    "discount": "decimal(9,6)",
    "gross_amount": MONEY_TYPE,
    "discount_amount": MONEY_TYPE,
    "net_amount": MONEY_TYPE,
}

CUSTOMER_ATTRIBUTES: Columns = {
    "customer_name": "string",
    "email": "string",
    "region": "string",
    "join_date": "date",
    "loyalty_points": "bigint",
}
CUSTOMER_COLUMNS: Columns = {"customer_id": "string", **CUSTOMER_ATTRIBUTES}

_RUN_COLUMNS: Columns = {
    "run_id": "string",
    "started_at": TIMESTAMP_TYPE,
    "finished_at": TIMESTAMP_TYPE,
    "status": "string",
}

TABLES: dict[str, Columns] = {
    # Raw feeds
    "sales_feed": {"record_id": "bigint", "source_file": "string", "payload": "string"},
    "customer_files": {
        "file_id": "bigint",
        "file_name": "string",
        "file_text": "string",
    },
    # Sales store
    "fact_sales": {
        **SALE_COLUMNS,
        "source_file": "string",
        "load_run_id": "string",
        "loaded_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    "dim_product": {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "list_price": "double",
        "updated_at": TIMESTAMP_TYPE,
    },
    "dim_customer": {
        "customer_id": "string",
        "first_seen_date": TIMESTAMP_TYPE,
        "created_at": TIMESTAMP_TYPE,
    },
    "rejected_records": {
        "reject_id": "bigint",
        "load_run_id": "string",
        "transaction_id": "string",
        "reject_reason": "string",
        "raw_payload": "string",
        "rejected_at": TIMESTAMP_TYPE,
        "source_file": "string",
        "record_id": "bigint",
    },
    "etl_watermark": {
        "pipeline_name": "string",
        "last_transaction_date": TIMESTAMP_TYPE,
        "last_run_at": TIMESTAMP_TYPE,
        "load_run_id": "string",
    },
    "etl_run_log": {
        **_RUN_COLUMNS,
        "source_file": "string",
        "rows_extracted": "bigint",
        "rows_rejected": "bigint",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "rows_skipped": "bigint",
        "rows_late": "bigint",
        "discounts_defaulted": "bigint",
        "watermark_after": TIMESTAMP_TYPE,
        "error_message": "string",
    },
    "sales_rollup": {
        "month": "date",
        "region": "string",
        "product_id": "string",
        "is_high_value": "boolean",
        "transactions": "bigint",
        "quantity": "bigint",
        "discounts": "double",
        "gross_amount": "double",
        "discount_amount": "double",
        "net_amount": "double",
    },
    # Customer store
    "customer_master": {**CUSTOMER_COLUMNS, "loaded_at": TIMESTAMP_TYPE},
    "customer_staging": {
        "file_id": "bigint",
        "file_name": "string",
        "source_row_num": "bigint",
        **CUSTOMER_COLUMNS,
        "etl_load_date": TIMESTAMP_TYPE,
        "run_id": "string",
    },
    "customer_errors": {
        "error_id": "bigint",
        "package_name": "string",
        "file_id": "bigint",
        "file_name": "string",
        "source_row_num": "bigint",
        "customer_id": "string",
        "error_reason": "string",
        "raw_record": "string",
        "logged_at": TIMESTAMP_TYPE,
        "run_id": "string",
    },
    "customer_file_log": {
        "file_id": "bigint",
        "file_name": "string",
        "status": "string",
        "rows_read": "bigint",
        "logged_at": TIMESTAMP_TYPE,
        "run_id": "string",
    },
    # Reporting warehouse
    "wh_fact_sales": {
        **SALE_COLUMNS,
        **WAREHOUSE_NUMERIC_COLUMNS,
        "source_file": "string",
        "source_load_run_id": "string",
        "warehouse_run_id": "string",
        "loaded_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    "wh_dim_product": {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "list_price": MONEY_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    "wh_dim_customer": {**CUSTOMER_COLUMNS, "updated_at": TIMESTAMP_TYPE},
    "wh_fact_changes": {
        "transaction_id": "string",
        "action": "string",
        "transaction_date": TIMESTAMP_TYPE,
        "row_hash": "string",
        "net_amount": MONEY_TYPE,
        "previous_net_amount": MONEY_TYPE,
        "changed_at": TIMESTAMP_TYPE,
        "warehouse_run_id": "string",
    },
    "wh_load_run": {
        **_RUN_COLUMNS,
        "products_read": "bigint",
        "customers_read": "bigint",
        "sales_read": "bigint",
        "sales_inserted": "bigint",
        "sales_updated": "bigint",
        "error_message": "string",
    },
    # Maintained by the streaming jobs
    "stream_sale_sources": {
        "transaction_id": "string",
        "source_file": "string",
        "record_id": "bigint",
    },
    "stream_product_sources": {
        "product_id": "string",
        "source_file": "string",
        "transaction_date": TIMESTAMP_TYPE,
        "transaction_id": "string",
        "record_id": "bigint",
    },
    "stream_fact_versions": {
        "transaction_id": "string",
        "loaded_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
        "row_hash": "string",
    },
    "stream_customer_sources": {
        "customer_id": "string",
        "file_id": "bigint",
        "file_name": "string",
        "source_row_num": "bigint",
    },
    "stream_seen_ids": {"source_file": "string", "transaction_id": "string"},
    "feed_quality": {
        "source_file": "string",
        "records": "bigint",
        "invalid": "bigint",
        "duplicates": "bigint",
        "accepted": "bigint",
        "latest_date": TIMESTAMP_TYPE,
        "reject_pct": "double",
    },
    "daily_region_sales": {
        "sales_date": "date",
        "region": "string",
        "transactions": "bigint",
        "units_sold": "bigint",
        "total_sales": "double",
        "high_value_transactions": "bigint",
    },
    "high_value_sales": {
        "transaction_id": "string",
        "transaction_date": TIMESTAMP_TYPE,
        "region": "string",
        "net_amount": "double",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "customer_id": "string",
        "customer_name": "string",
        "loyalty_points": "bigint",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
