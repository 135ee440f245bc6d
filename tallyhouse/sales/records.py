"""Transform raw sales JSON into load-ready rows: flatten, standardize, validate, deduplicate and derive amounts.

A feed has a ``source_file`` (the batch name), a ``record_id`` that increases within the batch, and a JSON
``payload``. All steps up to :func:`validate` are stateless, so they also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    to_json,
    upper,
    xxhash64,
)

from tallyhouse.functions.dates import match_format_index, parse_timestamp
from tallyhouse.functions.hashing import json_hash
from tallyhouse.functions.json import parse_strict
from tallyhouse.functions.numbers import to_cents, format_fixed_point, parse_number
from tallyhouse.functions.text import normalize_choice, clean_text
from tallyhouse.operators.dedup import get_first_per_key
from tallyhouse.operators.joins import split_by_key_hash
from tallyhouse.operators.layout import (
    evaluate_once,
    repartition_small_input,
    rebalance_for_write,
)
from tallyhouse.operators.rules import ValidationRule, all_failure_reasons
from tallyhouse.operators.sizing import can_broadcast
from tallyhouse.schemas import REGIONS
from tallyhouse.session import Materializer

# Fields are declared as strings so that a type mismatch in one does not corrupt the whole record.
_FLAT_KEYS = ("transaction_id", "customer_id", "quantity", "discount", "date", "region")
_FLAT_FIELDS = ", ".join(f"{key}: string" for key in _FLAT_KEYS)
PRODUCT_SCHEMA = "struct<id: string, name: string, category: string, price: string>"
RECORD_SCHEMA = f"struct<{_FLAT_FIELDS}, product: {PRODUCT_SCHEMA}>"

# Accepted date formats. T and Z are literals; 03-05-2024 is March 5.
DATE_LAYOUTS = (
    "yyyy/MM/dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ssZ",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "MM-dd-yyyy",
    "yyyy-MM-dd",
)

# Validation rules, in the order their reasons appear on quarantined records. Prices and quantities
# that would overflow the fact table's column types are treated as invalid.
RULES = (
    ValidationRule("missing transaction_id", "transaction_id IS NULL"),
    ValidationRule("missing customer_id", "customer_id IS NULL"),
    ValidationRule("missing product_id", "product_id IS NULL"),
    ValidationRule("missing product_name", "product_name IS NULL"),
    ValidationRule("missing product_category", "product_category IS NULL"),
    ValidationRule(
        "invalid price (null or <= 0)",
        "(unit_price > 0 AND unit_price < double('inf')) IS NOT TRUE",
    ),
    ValidationRule(
        "invalid quantity (null or <= 0)",
        "(quantity > 0 AND quantity < pow(2, 63)) IS NOT TRUE",
    ),
    ValidationRule("non-integer quantity", "quantity <> rint(quantity)"),
    ValidationRule(
        "invalid discount (not 0-1)", "(discount BETWEEN 0 AND 1) IS NOT TRUE"
    ),
    ValidationRule("unparseable date", "transaction_date IS NULL"),
    ValidationRule("invalid region", "region IS NULL"),
)
DUPLICATE_REASON = "duplicate transaction_id within file"

RECORD_KEY = ["record_id", "source_file"]
_CLEANED_FIELDS = (
    *(
        "transaction_id",
        "customer_id",
        "product_id",
        "product_name",
        "product_category",
    ),
    *("quantity", "unit_price", "discount", "transaction_date", "region"),
)
_IDS_PER_RANGE = 4096


def flatten(feed: DataFrame) -> DataFrame:
    """Extract the ten expected fields from each payload without cleaning; unparseable numbers become null.

    If the payload is not a single JSON object, ``well_formed`` is false and all fields are null.
    Other feed columns are passed through.
    """
    passthrough_cols = [column for column in feed.columns if column != "payload"]
    # A non-object product fails the full schema, so fall back to parsing the record without it.
    with_null_product = f"struct({', '.join(f'value.{key} AS {key}' for key in _FLAT_KEYS)}, NULL AS product)"
    record = coalesce(
        parse_strict("payload", RECORD_SCHEMA),
        parse_strict("payload", f"struct<{_FLAT_FIELDS}>", with_null_product),
    )
    parsed = evaluate_once(repartition_small_input(feed, "record_id"), "record", record)
    numeric_cols = {
        "product_price": parse_number("record.product.price"),
        "quantity": parse_number("record.quantity"),
        "discount": parse_number("record.discount"),
    }
    return parsed.withColumns(numeric_cols).selectExpr(
        *passthrough_cols,
        "record IS NOT NULL AS well_formed",
        "record.transaction_id",
        "record.customer_id",
        "record.product.id AS product_id",
        "record.product.name AS product_name",
        "record.product.category AS product_category",
        *numeric_cols,
        "record.discount IS NOT NULL AS discount_sent",
        "record.date AS date_text",
        "record.region",
        "payload AS raw_payload",
    )


def standardize(records: DataFrame) -> DataFrame:
    """Trim flattened text fields, uppercase customer and product IDs, normalize the region and parse the date."""
    text_cols = (
        "transaction_id",
        "customer_id",
        "product_id",
        "product_name",
        "product_category",
        "date_text",
        "region",
    )
    trimmed = records.withColumns({column: clean_text(column) for column in text_cols})
    normalized = trimmed.withColumns(
        {
            "customer_id": upper("customer_id"),
            "product_id": upper("product_id"),
            "region": normalize_choice("region", REGIONS),
            "date_layout": match_format_index("date_text", DATE_LAYOUTS),
        }
    )
    return normalized.withColumn(
        "transaction_date", parse_timestamp("date_text", "date_layout", DATE_LAYOUTS)
    )


def validate(feed: DataFrame) -> DataFrame:
    """Clean each record and list all failed rules in ``reject_reason``, which is null for valid records.

    The price is validated after rounding, so 0.004 is rejected instead of being loaded as 0. A
    missing discount defaults to 0.
    """
    # Adding zero normalizes a discount of -0 to 0.
    pricing_cols = {
        "unit_price": to_cents("product_price"),
        "discount": expr("IF(discount_sent, discount + 0, 0)"),
    }
    cleaned = standardize(flatten(feed)).withColumns(pricing_cols)
    return evaluate_once(cleaned, "reject_reason", all_failure_reasons(RULES))


def select_valid_sales(validated: DataFrame) -> DataFrame:
    """Return the valid records, cast to their target types."""
    valid = validated.filter("reject_reason IS NULL").select(
        *RECORD_KEY, *_CLEANED_FIELDS
    )
    return valid.withColumn("quantity", col("quantity").cast("bigint"))


def hashed_fields() -> dict[str, Column | str]:
    """Return the row hash inputs in their canonical order and string format."""
    return {
        "customer_id": "customer_id",
        "product_id": "product_id",
        "product_name": "product_name",
        "product_category": "product_category",
        "quantity": expr("string(quantity)"),
        "unit_price": format_fixed_point("unit_price", 2),
        "discount": format_fixed_point("discount", 4),
        "transaction_date": expr("string(transaction_date)"),
        "region": "region",
    }


def with_row_hash(sales: DataFrame) -> DataFrame:
    """Add the ``row_hash`` used for change detection to valid sales."""
    # Serialize as a JSON array so that field values cannot be confused with delimiters.
    serialized = sales.withColumn("row_hash", to_json(array(*hashed_fields().values())))
    return serialized.withColumn("row_hash", json_hash("row_hash"))


def with_amounts(sales: DataFrame) -> DataFrame:
    """Add the gross, discount and net amounts, each rounded to cents before the next one uses it."""
    return (
        sales.withColumn("gross_amount", to_cents("quantity * unit_price"))
        .withColumn("discount_amount", to_cents("gross_amount * discount"))
        .withColumn("net_amount", to_cents("gross_amount - discount_amount"))
    )


def with_amounts_and_hash(sales: DataFrame) -> DataFrame:
    """Add the derived fact columns (amounts and row hash) to valid sales."""
    return with_row_hash(with_amounts(sales))


def deduplicate_within_file(valid: DataFrame) -> DataFrame:
    """Keep the first valid record for each transaction ID within each file."""
    return get_first_per_key(valid, ["transaction_id", "source_file"], ["record_id"])


def get_accepted_sales(feed: DataFrame) -> DataFrame:
    """Return the valid records to load, deduplicated within each file, with amounts and row hash."""
    return with_amounts_and_hash(
        deduplicate_within_file(select_valid_sales(validate(feed)))
    )


def validate_and_prune(feed: DataFrame) -> DataFrame:
    """Run :func:`validate` and prune for storage: keep the columns a load needs, and only invalid payloads."""
    validated = validate(feed).withColumn(
        "raw_payload", expr("IF(reject_reason IS NULL, NULL, raw_payload)")
    )
    return validated.select(
        *RECORD_KEY, *_CLEANED_FIELDS, "discount_sent", "reject_reason", "raw_payload"
    )


def get_rejected_sales(
    feed: DataFrame, validated: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the feed's invalid and duplicate records, with reject reasons and raw payloads.

    ``validated`` is the materialized output of :func:`validate_and_prune`. Duplicates are found with a
    key-only anti join, which avoids skew from heavily repeated transactions. Their payloads are fetched
    from the feed with a broadcast join or, above the broadcast threshold, a key hash prefilter and a join.
    The result is rebalanced for writing: a small file's rejects are colocated, and a large file's are
    spread across partitions.
    """
    valid_keys = select_valid_sales(validated).select(*RECORD_KEY, "transaction_id")
    first_records = valid_keys.groupBy("transaction_id", "source_file").agg(
        F.min("record_id").alias("record_id")
    )
    # Force a sort-merge join: nearly every record is a first occurrence, and Spark estimates size from
    # the compressed files, so it would otherwise broadcast millions of rows.
    duplicate_keys = materialize(
        valid_keys.join(first_records.hint("merge"), RECORD_KEY, "left_anti")
    )
    if can_broadcast(duplicate_keys):
        matched = feed.join(broadcast(duplicate_keys), RECORD_KEY)
    else:
        candidates, _ = split_by_key_hash(
            feed, xxhash64(*RECORD_KEY), duplicate_keys.select(xxhash64(*RECORD_KEY))
        )
        matched = candidates.join(duplicate_keys, RECORD_KEY)
    duplicates = matched.selectExpr(
        *valid_keys.columns,
        f"'{DUPLICATE_REASON}' AS reject_reason",
        "payload AS raw_payload",
    )
    rejects = (
        validated.filter("reject_reason IS NOT NULL")
        .select(*duplicates.columns)
        .union(duplicates)
    )
    with_id_range = rejects.withColumn(
        "stretch", expr(f"record_id div {_IDS_PER_RANGE}")
    )
    return rebalance_for_write(with_id_range, "source_file", "stretch").drop("stretch")
