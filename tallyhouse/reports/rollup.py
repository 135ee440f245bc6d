"""Pre-aggregated metrics for the standard reports.

The rollup serves the same purpose in a column store as a covering index in a database. It has a few
rows per month, region and product, regardless of sales volume. Reports never read stale metrics:
months modified by a load since the last refresh are read from the fact table instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numbers import money_subtotal
from tallyhouse.operators.sizing import estimate_size_bytes
from tallyhouse.schemas import IS_HIGH_VALUE
from tallyhouse.sources.store import Snapshot

ROLLUP_TABLE = "sales_rollup"
# Store property that records the snapshot version the rollup was built from.
ROLLUP_VERSION = "sales_rollup.version"

# Up to this size, aggregating the rollup in a single task is faster than setting up a shuffle.
_SINGLE_TASK_MAX_BYTES = 4 << 20
_AMOUNT_COLUMNS = ("gross_amount", "discount_amount", "net_amount")


def to_sales_metrics(facts: DataFrame) -> DataFrame:
    """Project store or warehouse facts to sales metrics, with one row per transaction."""
    return facts.withColumn("month", month_start("transaction_date")).selectExpr(
        *("month", "region", "product_id", f"{IS_HIGH_VALUE} AS is_high_value"),
        *(
            "1L AS transactions",
            "quantity",
            "double(discount) AS discounts",
            *_AMOUNT_COLUMNS,
        ),
    )


def roll_up_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate sales metrics to the coarsest grain that supports the reports."""
    return metrics.groupBy("month", "region", "product_id", "is_high_value").agg(
        *(
            F.sum(measure).alias(measure)
            for measure in ("transactions", "quantity", "discounts")
        ),
        *(money_subtotal(amount).alias(amount) for amount in _AMOUNT_COLUMNS),
    )


def read_sales_metrics(snapshot: Snapshot) -> DataFrame:
    """Read the store's sales metrics from the rollup, falling back to the fact table for stale months."""
    stale_months = _find_stale_months(snapshot)
    if stale_months is None:
        return to_sales_metrics(snapshot.read("fact_sales"))
    if not stale_months:
        rollup = snapshot.read(ROLLUP_TABLE)
        return (
            rollup.coalesce(1)
            if estimate_size_bytes(rollup) <= _SINGLE_TASK_MAX_BYTES
            else rollup
        )
    is_stale = month_label("month").isin(sorted(stale_months))
    fresh_metrics = to_sales_metrics(snapshot.read("fact_sales", stale_months))
    return (
        snapshot.read(ROLLUP_TABLE)
        .filter(~is_stale)
        .unionByName(fresh_metrics.filter(is_stale))
    )


def _find_stale_months(snapshot: Snapshot) -> set[str] | None:
    """Return the months whose partitions changed since the rollup was built, or None if any month could be stale."""
    if ROLLUP_VERSION not in snapshot.properties:
        return None
    rollup_source = snapshot.store.snapshot(snapshot.properties[ROLLUP_VERSION]).table(
        "fact_sales"
    )
    months = {
        part.month
        for part in set(rollup_source.parts) ^ set(snapshot.table("fact_sales").parts)
    }
    return None if None in months else months
