"""Parse and validate customer JSON files, and merge the records into the customer master.

Each input row represents one file, with ``file_id``, ``file_name`` and ``file_text`` columns. Files are
applied in ``file_id`` order, with ties broken by ``file_name``.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, substring, when

from tallyhouse.functions.dates import (
    match_format_index,
    parse_timestamp,
    timestamp_literal,
)
from tallyhouse.functions.json import parse_strict
from tallyhouse.functions.text import trim_spaces
from tallyhouse.operators.dedup import get_last_per_key
from tallyhouse.operators.layout import evaluate_once, repartition_small_input
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.rules import ValidationRule, first_failure_reason
from tallyhouse.schemas import CUSTOMER_COLUMNS, CUSTOMER_ATTRIBUTES, UNKNOWN

# Read loyalty_points as a variant, because a typed read would silently coerce "5" or 1.0 to an integer.
FILE_SCHEMA = (
    "array<struct<customer_id: string, customer_name: string, email: string,"
    " region: string, join_date: string, loyalty_points: variant>>"
)

# Maximum column lengths in the customer master and error log, in characters.
ID_LENGTH = 20
NAME_LENGTH = 100
EMAIL_LENGTH = 254
RAW_RECORD_LENGTH = 4000

# Validation rules. Records that fail one are written to the error log.
INVALID_POINTS = ValidationRule("Invalid loyalty_points type/value", "points_invalid")
MISSING_ID = ValidationRule("Missing customer_id", "customer_id IS NULL")
NEGATIVE_POINTS = ValidationRule("Negative loyalty points", "loyalty_points < 0")
INVALID_EMAIL = ValidationRule(
    "Invalid email",
    f"length(email) > {EMAIL_LENGTH} OR instr(email, '@') < 2 OR email NOT LIKE '%.%'",
)
ID_TOO_LONG = ValidationRule(
    "Overlong customer_id", f"length(customer_id) > {ID_LENGTH}"
)

RECORD_KEY = ["file_id", "file_name", "source_row_num"]


@dataclass(frozen=True)
class RuleSet:
    """Parsing and validation settings. The first of ``rules`` that a record fails sets its error reason."""

    package_name: str
    rules: tuple[ValidationRule, ...]
    join_date_text: str
    join_date_layouts: tuple[str, ...]


STANDARD = RuleSet(
    package_name="package_load",
    rules=(INVALID_POINTS, MISSING_ID, NEGATIVE_POINTS, INVALID_EMAIL, ID_TOO_LONG),
    join_date_text="join_date",
    join_date_layouts=("yyyy-MM-dd", "yyyy/MM/dd", "yyyy-MM-ddTHH:mm:ssZ"),
)
# Truncates long ids instead of rejecting them, and parses only the first 10 characters of join_date.
FALLBACK = RuleSet(
    package_name="fallback_load",
    rules=(MISSING_ID, INVALID_POINTS, NEGATIVE_POINTS, INVALID_EMAIL),
    join_date_text="left(join_date, 10)",
    join_date_layouts=("yyyy-MM-dd", "yyyy/MM/dd"),
)


def parse_records(
    files_df: DataFrame, rule_set: RuleSet = STANDARD, *, with_raw: bool = False
) -> DataFrame:
    """Parse files into one typed, uncleaned row per record, with a 1-based ``source_row_num``.

    A file is ``readable`` if it is a JSON array containing only objects. An unreadable or empty file
    produces one row with a null ``source_row_num``, so no file is silently dropped. ``with_raw`` adds each
    record's raw JSON, at the cost of a second parse.
    """
    parsed_df = evaluate_once(
        repartition_small_input(files_df, "file_id", "file_name"),
        "record",
        parse_strict("file_text", FILE_SCHEMA),
    )
    raw_expr = (
        "from_json(file_text, 'array<string>')"
        if with_raw
        else "CAST(array() AS array<string>)"
    )
    arrays_df = parsed_df.selectExpr(
        "file_id",
        "file_name",
        "record",
        "coalesce(forall(record, item -> item IS NOT NULL), false) AS readable",
        f"{raw_expr} AS raw",
    )
    exploded_df = arrays_df.selectExpr(
        "*",
        "posexplode_outer(IF(readable, arrays_zip(record, raw), NULL)) AS (place, item)",
    )
    flattened_df = exploded_df.selectExpr(
        "file_id",
        "file_name",
        "readable",
        "place + 1L AS source_row_num",
        "item.record.*",
        "item.raw AS raw_record",
        "coalesce(schema_of_variant(item.record.loyalty_points), 'VOID') AS points_type",
    )
    date_expr = rule_set.join_date_text
    date_formats = rule_set.join_date_layouts
    with_format_df = flattened_df.withColumn(
        "layout", match_format_index(date_expr, date_formats, full_width=True)
    )
    return with_format_df.withColumns(
        {
            "join_date": parse_timestamp(date_expr, "layout", date_formats).cast(
                "date"
            ),
            "loyalty_points": expr(
                "IF(points_type = 'BIGINT', bigint(loyalty_points), NULL)"
            ),
            "points_invalid": expr("points_type NOT IN ('BIGINT', 'VOID')"),
        }
    ).drop("layout", "points_type")


def validate(parsed_df: DataFrame, rule_set: RuleSet = STANDARD) -> DataFrame:
    """Clean parsed records, fill in defaults and add ``error_reason``, which is null for valid records."""
    unknown = lit(UNKNOWN)
    cleaned_df = parsed_df.withColumns(
        {
            "sent_id": expr(f"left(customer_id, {ID_LENGTH})"),
            "customer_id": trim_spaces("customer_id"),
            "customer_name": coalesce(
                substring(trim_spaces("customer_name"), 1, NAME_LENGTH), unknown
            ),
            "email": trim_spaces("email"),
            "region": coalesce(trim_spaces("region"), unknown),
            "loyalty_points": expr("coalesce(loyalty_points, 0)"),
        }
    )
    error_reason = when(
        expr("source_row_num IS NOT NULL"), first_failure_reason(rule_set.rules)
    )
    return evaluate_once(cleaned_df, "error_reason", error_reason).withColumns(
        {
            "customer_id": expr(f"left(customer_id, {ID_LENGTH})"),
            "raw_record": expr(
                f"IF(error_reason IS NULL, NULL, left(raw_record, {RAW_RECORD_LENGTH}))"
            ),
        }
    )


def valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records for staging, including duplicate customer ids."""
    return validated_df.filter(
        "source_row_num IS NOT NULL AND error_reason IS NULL"
    ).select(*RECORD_KEY, *CUSTOMER_COLUMNS)


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records for the error log, with their untrimmed source customer ids."""
    return validated_df.filter("error_reason IS NOT NULL").selectExpr(
        *RECORD_KEY, "sent_id AS customer_id", "error_reason", "raw_record"
    )


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return the parse status and record count for each file."""
    return parsed_df.groupBy(
        "file_id", "file_name", expr("IF(readable, 'SUCCESS', 'FAILED') AS status")
    ).agg(expr("count(source_row_num) AS rows_read"))


def get_latest_records(staged_df: DataFrame) -> DataFrame:
    """Return the latest record for each customer, breaking ties by attribute values."""
    return get_last_per_key(
        staged_df.select(*RECORD_KEY, *CUSTOMER_COLUMNS),
        ["customer_id"],
        [*RECORD_KEY, *CUSTOMER_ATTRIBUTES],
    )


def merge_master(
    master: DataFrame, winners: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert ``winners`` into the master and add each row's ``action``. Nulls overwrite existing values."""
    return upsert(
        master,
        winners.withColumn("loaded_at", timestamp_literal(run_time)),
        "customer_id",
        keep=["loaded_at"],
    )
