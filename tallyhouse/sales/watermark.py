"""Track the load's high watermark: the latest accepted transaction date. It never decreases.

The watermark is not used as a filter. Sales dated at or before it are counted as late but still loaded.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.sources.store import Snapshot, Transaction

PIPELINE_NAME = "sales"


def read_watermark(snapshot: Snapshot) -> DataFrame:
    """Return a single-row DataFrame with the ``watermark``, which is null for an empty store.

    Falls back to the latest transaction date in ``fact_sales`` if no load has written a watermark yet.
    """
    if snapshot.table("etl_watermark").parts:
        watermarks = snapshot.read("etl_watermark").filter(
            f"pipeline_name = '{PIPELINE_NAME}'"
        )
        return watermarks.selectExpr("max(last_transaction_date) AS watermark")
    return snapshot.read("fact_sales").selectExpr("max(transaction_date) AS watermark")


def advance_watermark(
    watermark: datetime | None, transaction_date: datetime | None
) -> datetime | None:
    """Return the later of the watermark and the transaction date; either may be ``None``."""
    return max(filter(None, (watermark, transaction_date)), default=None)


def write_watermarks(
    transaction: Transaction,
    run_watermarks: Mapping[str, datetime | None],
    run_time: datetime,
) -> None:
    """Record each run's resulting watermark in the same transaction that commits the runs."""
    rows = [
        {
            "pipeline_name": PIPELINE_NAME,
            "last_transaction_date": watermark,
            "last_run_at": run_time,
            "load_run_id": run_id,
        }
        for run_id, watermark in run_watermarks.items()
    ]
    transaction.put_rows("etl_watermark", PIPELINE_NAME, rows, final=True)
