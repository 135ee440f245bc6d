"""Looking into waiting customer files without loading them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.customers import records
from tallyhouse.schemas import CUSTOMER_COLUMNS
from tallyhouse.session import materialize, scratch_path, write_and_reopen
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)

_SUMMARY_COLUMNS = {
    "mistyped_points": records.INVALID_POINTS,
    "missing_id": records.MISSING_ID,
    "negative_points": records.NEGATIVE_POINTS,
    "invalid_email": records.INVALID_EMAIL,
    "overlong_id": records.ID_TOO_LONG,
}


def write_file_report(parsed: DataFrame, path: str) -> None:
    """Write per-file results to a new Parquet table, and log a warning with its path if any file was unreadable."""
    failures = (
        write_and_reopen(records.summarize_files(parsed), path)
        .filter("status = 'FAILED'")
        .count()
    )
    if failures:
        log.warning(
            "%d customer files are no JSON array of objects and give no records; %s names them",
            failures,
            path,
        )


def customer_file_scan(
    spark: SparkSession, location: str, file_report: str | None = None
) -> DataFrame:
    """Return the raw records of all readable files, flagging loyalty points that are not JSON integers.

    Every file, readable or not, is listed in a table at ``file_report``, by default in the scratch directory.
    """
    parsed = materialize(
        records.parse_records(read_table(spark, location, "customer_files")),
        "customer_scan",
    )
    write_file_report(parsed, file_report or scratch_path(spark, "customer_file_log"))
    return parsed.filter("source_row_num IS NOT NULL").select(
        "file_id", "source_row_num", *CUSTOMER_COLUMNS, "points_invalid"
    )


def summarize_load(validated: DataFrame) -> DataFrame:
    """Return each file's status and its counts of records read, staged and rejected by reason."""
    return (
        validated.groupBy(
            "file_id", "file_name", expr("IF(readable, 'SUCCESS', 'FAILED') AS status")
        )
        .agg(
            expr("count(source_row_num) AS rows_read"),
            expr("count(source_row_num) - count(error_reason) AS rows_staged"),
            expr(
                "count(DISTINCT IF(error_reason IS NULL, customer_id, NULL)) AS customers"
            ),
            *(
                expr(f"count_if(error_reason = '{rule.reason}') AS {name}")
                for name, rule in _SUMMARY_COLUMNS.items()
            ),
        )
        .drop("file_name")
    )


def customer_load_summary(spark: SparkSession, location: str) -> DataFrame:
    """Preview the load results for each pending customer file."""
    return summarize_load(
        records.validate(
            records.parse_records(read_table(spark, location, "customer_files"))
        )
    )
