"""The customer load: stage valid records, merge them into the master, and refresh the conformed dimension.

Each of the three steps commits separately, so an interrupted run can resume at the merge
without rereading its source files.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from tallyhouse.customers import records
from tallyhouse.functions.dates import timestamp_literal, utc_now
from tallyhouse.operators.rewrite import merge_rows
from tallyhouse.plans.runs import new_run_id
from tallyhouse.session import run_concurrently, workspace
from tallyhouse.sources.json_files import read_customer_files
from tallyhouse.sources.store import Store, Transaction
from tallyhouse.warehouse.conform import refresh_customers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CustomerRun:
    """Staged and rejected record counts for a run. The ``customer_file_log`` table lists the failed files."""

    run_id: str
    rows_staged: int
    rejects: dict[str, int]
    files_failed: int

    @property
    def rows_read(self) -> int:
        """The total number of records in the readable files."""
        return self.rows_staged + sum(self.rejects.values())


def load_customers(
    spark: SparkSession,
    source: DataFrame | str,
    store_location: str,
    warehouse_location: str,
    *,
    rule_set: records.RuleSet = records.STANDARD,
    run_time: datetime | None = None,
) -> CustomerRun:
    """Load customer files; per id, the last valid record wins. An unreadable file stops no other.

    ``source`` is a ``customer_files`` table or the path of JSON array files.
    """
    run_time = run_time or utc_now()
    run = stage_customers(
        spark, source, store_location, rule_set=rule_set, run_time=run_time
    )
    merge_staged_customers(
        spark, store_location, warehouse_location, run_id=run.run_id, run_time=run_time
    )
    return run


def stage_customers(
    spark: SparkSession,
    source: DataFrame | str,
    store_location: str,
    *,
    rule_set: records.RuleSet = records.STANDARD,
    run_time: datetime | None = None,
) -> CustomerRun:
    """Overwrite the staging table with valid records, and log invalid records and each file's outcome."""
    run_id, run_time = new_run_id(), run_time or utc_now()
    with workspace(spark, "customer-load") as persist, Store(
        spark, store_location
    ).begin() as transaction:
        files_df = (
            read_customer_files(spark, source) if isinstance(source, str) else source
        )
        validated = persist(
            records.validate(
                records.parse_records(files_df, rule_set, with_raw=True), rule_set
            )
        )
        audit_columns = {
            "run_id": lit(run_id),
            "etl_load_date": timestamp_literal(run_time),
        }
        staging_df = records.valid_records(validated).withColumns(audit_columns)
        run, *_ = run_concurrently(
            spark,
            lambda: _summarize_run(validated, run_id),
            lambda: transaction.overwrite("customer_staging", staging_df),
            lambda: log_problems(transaction, validated, rule_set, run_id, run_time),
        )
    log.log(logging.WARNING if run.files_failed else logging.INFO, "%s", run)
    return run


def log_problems(
    transaction: Transaction,
    validated: DataFrame,
    rule_set: records.RuleSet,
    run_id: str,
    run_time: datetime,
) -> None:
    """Append invalid records to the error log, and each file's outcome to the file log."""
    audit_columns = {"run_id": lit(run_id), "logged_at": timestamp_literal(run_time)}
    errors_df = records.get_invalid_records(validated).withColumns(
        {**audit_columns, "package_name": lit(rule_set.package_name)}
    )
    errors_df = errors_df.withColumn(
        "error_id", xxhash64("run_id", *records.RECORD_KEY)
    )
    file_log_df = records.summarize_files(validated).withColumns(audit_columns)
    run_concurrently(
        validated.sparkSession,
        lambda: transaction.append("customer_errors", errors_df),
        lambda: transaction.append("customer_file_log", file_log_df),
    )


def merge_staged_customers(
    spark: SparkSession,
    store_location: str,
    warehouse_location: str,
    *,
    run_id: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge one staged run into the master, then refresh the warehouse's customer dimension.

    Without a ``run_id``, this resumes the latest run and ignores rows staged by earlier attempts.
    For a large master, only files containing a staged customer are rewritten. Returns the master with
    each row's ``action``.
    """
    run_time = run_time or utc_now()
    with Store(spark, store_location).begin() as transaction:
        staging_df = transaction.read("customer_staging")
        target_run_id = (
            lit(run_id) if run_id else staging_df.selectExpr("max(run_id)").scalar()
        )
        latest_df = records.get_latest_records(
            staging_df.filter(col("run_id") == target_run_id)
        )
        merged_df = merge_rows(
            transaction,
            "customer_master",
            latest_df,
            partial(records.merge_master, run_time=run_time),
        )
    conform_customers(
        transaction.staged().read("customer_master"), warehouse_location, run_time
    )
    return merged_df


def conform_customers(
    master_df: DataFrame, warehouse_location: str, run_time: datetime
) -> DataFrame:
    """Refresh the warehouse's customer dimension from the master, and return it with each row's ``action``."""
    with Store(master_df.sparkSession, warehouse_location).begin() as transaction:
        refreshed_df = refresh_customers(
            transaction.read("wh_dim_customer"), master_df, run_time
        )
        return transaction.overwrite("wh_dim_customer", refreshed_df, notes=["action"])


def _summarize_run(validated: DataFrame, run_id: str) -> CustomerRun:
    counts_by_reason = (
        validated.groupBy("error_reason")
        .agg(
            expr("count(source_row_num) AS records"),
            expr("count_if(NOT readable) AS files_failed"),
        )
        .collect()
    )
    reject_counts = {row.error_reason: row.records for row in counts_by_reason}
    staged_count = reject_counts.pop(None, 0)
    return CustomerRun(
        run_id,
        staged_count,
        reject_counts,
        sum(row.files_failed for row in counts_by_reason),
    )
