"""Change detection for accepted sales, and the resulting fact, dimension and watermark updates.

Files are applied in filename order. All files are compared with the store in a single join, which
is equivalent to loading them sequentially but reads the fact table only once.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, when

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.dedup import get_last_per_key
from tallyhouse.operators.joins import prefilter_by_join_key
from tallyhouse.operators.merge import join_old_and_new, upsert, with_stored_columns
from tallyhouse.operators.sizing import is_large
from tallyhouse.sales.records import (
    deduplicate_within_file,
    with_amounts_and_hash,
    select_valid_sales,
    validate,
)
from tallyhouse.session import Materializer, materialize

IS_WRITTEN = "change_type <> 'unchanged'"


def transaction_version_window() -> Window:
    """Return a window over a transaction's accepted records, which are deduplicated to at most one per file."""
    return Window.partitionBy("transaction_id").orderBy("source_file")


def classify_feed(feed: DataFrame, facts: DataFrame, *stored_columns: str) -> DataFrame:
    """Validate a raw feed and apply :func:`classify_changes` to the accepted records."""
    return classify_validated(validate(feed), facts, *stored_columns)


def classify_validated(
    records: DataFrame,
    facts: DataFrame,
    *stored_columns: str,
    materializer: Materializer | None = None,
) -> DataFrame:
    """Apply :func:`classify_changes` to validated records, prefiltering a large fact table to reduce the shuffle."""
    accepted = deduplicate_within_file(select_valid_sales(records))
    if is_large(facts):
        accepted = (
            materializer(accepted)
            if materializer
            else materialize(accepted, "accepted")
        )
        facts = prefilter_by_join_key(facts, accepted, "transaction_id")
    return classify_changes(accepted, facts, *stored_columns)


def classify_changes(
    accepted: DataFrame, facts: DataFrame, *stored_columns: str
) -> DataFrame:
    """Classify each accepted sale as new, changed or unchanged relative to its previous version.

    Adds the amounts, ``row_hash``, ``previous_hash``, ``change_type``, ``is_final`` (the transaction's last
    new or changed record) and the stored fact's ``stored_columns`` as ``stored_<column>``.
    """
    # Hash after the join: hashes do not compress and would nearly double the batch's shuffle size.
    joined = with_amounts_and_hash(
        with_stored_columns(
            accepted, facts, "transaction_id", ["row_hash", *stored_columns]
        )
    )
    previous_hash = coalesce(
        lag("row_hash").over(transaction_version_window()), "stored_row_hash"
    )
    classified = joined.withColumn("previous_hash", previous_hash).selectExpr(
        "*",
        """CASE WHEN previous_hash IS NULL THEN 'new'
                WHEN previous_hash = row_hash THEN 'unchanged'
                ELSE 'changed' END AS change_type""",
    )
    last_change_file = (
        f"max(IF({IS_WRITTEN}, source_file, NULL)) OVER (PARTITION BY transaction_id)"
    )
    return classified.selectExpr("*", f"source_file <=> {last_change_file} AS is_final")


def build_fact_upserts(changes: DataFrame, run_time: datetime) -> DataFrame:
    """Return the final version of each new or changed fact. ``changes`` must include ``stored_loaded_at``."""
    run_timestamp = timestamp_literal(run_time)
    return changes.filter("is_final").withColumns(
        {
            "loaded_at": coalesce("stored_loaded_at", run_timestamp),
            "updated_at": when(expr("change_type = 'changed'"), run_timestamp),
        }
    )


def upsert_products(
    products: DataFrame, changed_sales: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the product dimension from new and changed sales, labelling each row with its ``action``.

    A product's name, category and list price come from its latest sale in the last file that
    contains one, even if the store already has a later sale.
    """
    sort_columns = ["source_file", "transaction_date", "transaction_id"]
    attributes = changed_sales.selectExpr(
        "product_id",
        "product_name",
        "product_category AS category",
        "unit_price AS list_price",
        *sort_columns,
    )
    latest = get_last_per_key(attributes, ["product_id"], sort_columns).withColumn(
        "updated_at", timestamp_literal(run_time)
    )
    return upsert(products, latest, "product_id")


def upsert_customers(
    customers: DataFrame, changed_sales: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the customer dimension from new and changed sales, keeping the earliest first-seen date."""
    first_seen = changed_sales.groupBy("customer_id").agg(
        expr("min(transaction_date) AS first_seen_date")
    )
    return join_old_and_new(
        customers,
        first_seen.withColumn("created_at", timestamp_literal(run_time)),
        "customer_id",
    ).selectExpr(
        "customer_id",
        "least(old.first_seen_date, new.first_seen_date) AS first_seen_date",
        "coalesce(old.created_at, new.created_at) AS created_at",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new.first_seen_date < old.first_seen_date THEN 'moved'
                ELSE 'kept' END AS action""",
    )


def compute_file_watermarks(accepted: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each file's starting ``watermark``: the latest transaction date in the store or any earlier file."""
    max_date = expr("max(transaction_date) AS latest")
    # The store's row has a null source_file, so it sorts before every file.
    max_dates = (
        accepted.groupBy("source_file")
        .agg(max_date)
        .unionByName(facts.agg(max_date), allowMissingColumns=True)
    )
    preceding_window = Window.orderBy("source_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return max_dates.select(
        "source_file", F.max("latest").over(preceding_window).alias("watermark")
    )
