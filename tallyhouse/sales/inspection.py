"""Profile and inspect the pending sales feed without loading it."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, struct, when

from tallyhouse.functions.json import json_type, parse_strict
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.layout import evaluate_once, repartition_small_input
from tallyhouse.operators.rules import split_reasons
from tallyhouse.sales import records
from tallyhouse.schemas import SALE_COLUMNS
from tallyhouse.sources.tables import read_table

# JSON paths covered by the declared record schema.
EXPECTED_PATHS = (
    "transaction_id",
    "customer_id",
    "product",
    "product.id",
    "product.name",
    "product.category",
    "product.price",
    "quantity",
    "discount",
    "date",
    "region",
)
_TEXT_FIELDS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "product_name",
    "product_category",
)


def sales_feed_flatten(spark: SparkSession, location: str) -> DataFrame:
    """Return each record as ten flat columns plus its raw payload, without cleaning or validation."""
    flattened = records.flatten(read_table(spark, location, "sales_feed"))
    numeric_cols = ("product_price", "quantity", "discount")
    return flattened.select(
        "record_id",
        "well_formed",
        *_TEXT_FIELDS,
        *numeric_cols,
        "date_text",
        "region",
        "raw_payload",
    )


def sales_feed_standardize(spark: SparkSession, location: str) -> DataFrame:
    """Return each record's standardized text fields, parsed date and matched date format."""
    cleaned = records.standardize(
        records.flatten(read_table(spark, location, "sales_feed"))
    )
    date_layout_expr = "IF(transaction_date IS NULL, NULL, date_layout) AS date_layout"
    return cleaned.selectExpr(
        "record_id", *_TEXT_FIELDS, "region", "transaction_date", date_layout_expr
    )


def sales_accepted_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the records a load would accept, with their amounts and row hash."""
    accepted = records.get_accepted_sales(read_table(spark, location, "sales_feed"))
    return accepted.select(
        "record_id", "source_file", "product_name", "product_category", *SALE_COLUMNS
    )


def profile_rejects(validated: DataFrame) -> DataFrame:
    """Count rejects per file and reason: in total, with no other reason, and as a percentage of the file."""
    valid_id = F.expr("IF(reject_reason IS NULL, transaction_id, NULL) AS valid_id")
    group_counts = validated.groupBy("source_file", "reject_reason", valid_id).count()
    # Among valid records sharing a transaction ID, all but one are duplicates.
    reason_counts = group_counts.groupBy("source_file", "reject_reason").agg(
        F.expr("sum(count) AS records"),
        F.expr("sum(count) - count(valid_id) AS rejected"),
    )
    with_file_totals = reason_counts.selectExpr(
        "source_file",
        f"coalesce(reject_reason, '{records.DUPLICATE_REASON}') AS reasons",
        "rejected",
        "sum(records) OVER (PARTITION BY source_file) AS file_records",
    )
    exploded = with_file_totals.filter("rejected > 0").withColumn(
        "reason", explode(split_reasons("reasons"))
    )
    return exploded.groupBy("source_file", "reason").agg(
        F.expr("sum(rejected) AS records"),
        F.expr("sum(IF(reason = reasons, rejected, 0)) AS only_reason"),
        percent("sum(rejected)", "max(file_records)").alias("share_pct"),
    )


def sales_reject_profile(spark: SparkSession, location: str) -> DataFrame:
    """Report failures per validation rule and batch, to help locate upstream data quality issues."""
    return profile_rejects(records.validate(read_table(spark, location, "sales_feed")))


def find_duplicate_keys(validated: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs within each file; ``versions`` above 1 means the duplicates conflict."""
    # Compare the hash inputs directly to avoid hashing. Only the discount loses precision when formatted.
    hash_inputs = records.hashed_fields()
    content = struct(
        *(hash_inputs[field] if field == "discount" else field for field in hash_inputs)
    )
    key_stats = validated.groupBy("source_file", "transaction_id").agg(
        # Null IDs get a count of 0, so the filter below drops them.
        F.expr("count(transaction_id) AS records"),
        F.expr("count_if(reject_reason IS NULL) AS valid_records"),
        count_distinct(when(col("reject_reason").isNull(), content)).alias("versions"),
        F.expr("min(IF(reject_reason IS NULL, record_id, NULL)) AS kept_record_id"),
        F.expr("max(record_id) AS last_record_id"),
    )
    return key_stats.filter("records > 1")


def sales_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Report duplicate transaction IDs per batch, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_keys(
        records.validate(read_table(spark, location, "sales_feed"))
    )


def detect_schema_drift(feed: DataFrame) -> DataFrame:
    """Return the JSON paths and types found in each file, and the first file in which each pair appears."""
    object_schema = "map<string, variant>"
    parsed = evaluate_once(
        _deduplicate_by_schema(feed), "fields", parse_strict("payload", object_schema)
    )
    product_fields = f"""transform(map_entries(try_cast(fields['product'] AS {object_schema})),
                                   field -> struct('product.' || field.key AS key, field.value AS value))"""
    fields = parsed.selectExpr(
        "source_file",
        "shape",
        "records",
        f"inline(concat(map_entries(fields), coalesce({product_fields}, array())))",
    )
    # Deduplicate, since a top-level key containing a dot can collide with a nested product path.
    field_types = (
        fields.withColumn("json_type", json_type("value")).drop("value").distinct()
    )
    by_path = field_types.groupBy("source_file", col("key").alias("path"), "json_type")
    return by_path.agg(F.sum("records").alias("records")).withColumns(
        {
            "expected": col("path").isin(*EXPECTED_PATHS),
            "first_file": F.min("source_file").over(
                Window.partitionBy("path", "json_type")
            ),
        }
    )


def _deduplicate_by_schema(feed: DataFrame) -> DataFrame:
    """Keep one sample ``payload`` and a ``records`` count per file and schema, so fewer payloads are exploded."""
    # The parser stops after one value, so only a complete payload has the trailing sentinel key in its schema.
    variant_expr = (
        f"""try_parse_json('{{"record":' || payload || ',"{uuid.uuid4().hex}":0}}')"""
    )
    with_schema = repartition_small_input(feed, "record_id").withColumn(
        "shape", F.expr(f"coalesce(schema_of_variant({variant_expr}), payload)")
    )
    return with_schema.groupBy("shape", "source_file").agg(
        F.expr("count(*) AS records"), F.expr("any_value(payload) AS payload")
    )


def sales_feed_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report new keys and type changes in the feed that the declared schema would hide."""
    return detect_schema_drift(read_table(spark, location, "sales_feed"))


def summarize_scan(feed: DataFrame) -> DataFrame:
    """Summarize each ``read_sales`` batch: status and counts of records, distinct IDs and supplied discounts.

    A batch with any unreadable file is marked as failed and its counts are set to 0.
    """
    cleaned = records.standardize(records.flatten(feed))
    count_exprs = {
        "records": "count(record_id)",
        "transactions": "count(DISTINCT transaction_id)",
        "products": "count(DISTINCT product_id)",
        "with_discount": "count_if(discount_sent)",
    }
    return cleaned.groupBy("source_file").agg(
        F.expr("IF(bool_and(readable), 'SUCCESS', 'FAILED') AS status"),
        *(
            F.expr(f"IF(bool_and(readable), {expr}, 0) AS {name}")
            for name, expr in count_exprs.items()
        ),
    )
