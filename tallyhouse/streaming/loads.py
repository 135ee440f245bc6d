"""Streaming versions of the sales load, the customer load and the warehouse publish.

None of them uses a watermark that drops rows, and their results do not depend on arrival order
or micro-batch boundaries. Their state is kept in store tables and committed atomically with
the data, so it can scale with the data.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.customers import records as customers
from tallyhouse.functions.dates import timestamp_literal, utc_now
from tallyhouse.operators.dedup import get_last_per_key
from tallyhouse.operators.joins import prefilter_by_join_key
from tallyhouse.operators.merge import with_stored_columns
from tallyhouse.operators.rewrite import merge_facts, merge_rows
from tallyhouse.plans import sales_load
from tallyhouse.plans.customer_load import log_problems
from tallyhouse.plans.publish import PUBLISH_LOG, PublishRun, add_placeholders
from tallyhouse.sales import records as sales
from tallyhouse.sales.watermark import (
    advance_watermark,
    write_watermarks,
    read_watermark,
)
from tallyhouse.schemas import CUSTOMER_COLUMNS, SALE_COLUMNS, STAR_SCHEMA, TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.json_files import assign_line_ids
from tallyhouse.sources.store import Snapshot, Store, Transaction
from tallyhouse.sources.tables import branch
from tallyhouse.streaming.runner import (
    MicroBatch,
    filter_superseding_rows,
    start,
    read_table_as_stream,
)
from tallyhouse.warehouse import conform

# The last file takes precedence, then the first record within that file.
_SALE_RANK = ("source_file", "~record_id")
# Product attributes come from the latest sale in the last file.
_PRODUCT_RANK = ("source_file", "transaction_date", "transaction_id", "~record_id")
_VERSION_RANK = (conform.CHANGE_TIME, "row_hash")
# A lease would block a killed stream from resuming. With a concurrent publish, one of the two commits fails instead.
_STREAM_PUBLISH_LOG = replace(PUBLISH_LOG, lease=None)


def start_sales_load(
    feed: DataFrame, store_location: str, interval: str | None = None
) -> StreamingQuery:
    """Validate a ``sales_feed`` stream, quarantine its invalid records and upsert the rest.

    Each micro-batch is logged as a run in ``etl_run_log`` and has its own reject files. Dimensions are updated from
    every valid record that does not duplicate a pre-stream fact, since any of them would be written if it arrived first.
    """

    def new_run(batch_id: int) -> sales_load.SalesRun:
        return sales_load.SalesRun(source_file=f"stream batch {batch_id}")

    store = Store(feed.sparkSession, store_location)
    run_log = sales_load.SALES_LOG
    return start(
        feed,
        store,
        "sales_load",
        _load_sales_batch,
        interval=interval,
        run_log=run_log,
        new_run=new_run,
    )


def _load_sales_batch(batch: MicroBatch) -> None:
    transaction = batch.transaction
    run = batch.run
    now = utc_now()
    transaction.declare(*STAR_SCHEMA)
    feed = (
        batch.rows
        if "record_id" in batch.rows.columns
        else assign_line_ids(batch.rows, batch.keep)
    )
    validated = batch.keep(sales.validate_and_prune(feed))
    rejects = sales_load.quarantine_rows(
        validated.filter("reject_reason IS NOT NULL"), lit(run.run_id), now
    )
    watermark = read_watermark(transaction.base).first().watermark

    def write_star_schema() -> None:
        versions = batch.keep(
            _deduplicate_sale_versions(
                sales.select_valid_sales(validated), _get_baseline_snapshot(transaction)
            )
        )
        new_versions = versions.filter("original IS NULL")
        run_concurrently(
            feed.sparkSession,
            lambda: _upsert_latest_sales(batch, versions, watermark, now),
            lambda: sales_load.write_products(
                transaction, _update_product_ranks(batch, new_versions), now
            ),
            lambda: sales_load.write_customers(transaction, new_versions, now),
        )

    max_valid_date_sql = "max(transaction_date) FILTER (WHERE reject_reason IS NULL)"
    metrics = validated.selectExpr(
        "count(*)",
        "count(reject_reason)",
        "count_if(NOT discount_sent)",
        max_valid_date_sql,
    )
    (
        run.rows_extracted,
        run.rows_rejected,
        run.discounts_defaulted,
        max_valid_date,
    ), *_ = run_concurrently(
        feed.sparkSession,
        metrics.first,
        write_star_schema,
        lambda: sales_load.write_quarantine(transaction, rejects),
    )
    run.rows_skipped = (
        run.rows_extracted - run.rows_rejected - run.rows_inserted - run.rows_updated
    )
    run.watermark_after = advance_watermark(watermark, max_valid_date)
    write_watermarks(transaction, {run.run_id: run.watermark_after}, now)


def _get_baseline_snapshot(transaction: Transaction) -> Snapshot:
    """Return the store snapshot from before the stream's first batch, or its first batch since a reset."""
    version = transaction.base.properties.get(sales_load.STREAM_BASELINE)
    if version is None:
        transaction.set_property(sales_load.STREAM_BASELINE, transaction.base.version)
        return transaction.base
    return transaction.store.snapshot(version)


def _deduplicate_sale_versions(valid_sales: DataFrame, baseline: Snapshot) -> DataFrame:
    """Keep the top-ranked record per sale version, attaching any matching baseline fact as ``original``.

    If a matching record takes precedence, the original fact must be preserved, even if a lower-ranked
    record arrived first and overwrote it.
    """
    version_key = ["transaction_id", "row_hash"]
    baseline_facts = prefilter_by_join_key(
        baseline.read("fact_sales"), valid_sales, "transaction_id"
    )
    deduplicated = get_last_per_key(
        sales.with_amounts_and_hash(valid_sales), version_key, _SALE_RANK
    )
    return deduplicated.join(
        baseline_facts.selectExpr(*version_key, "struct(*) AS original"),
        version_key,
        "left",
    )


def _upsert_latest_sales(
    batch: MicroBatch, versions: DataFrame, watermark: datetime | None, now: datetime
) -> None:
    """Upsert sales that supersede all earlier records with their id, persist their ranks and update the run metrics."""
    transaction = batch.transaction
    run = batch.run
    key = "transaction_id"
    latest = get_last_per_key(versions, [key], _SALE_RANK)
    superseding = filter_superseding_rows(
        latest, transaction.read("stream_sale_sources"), key, _SALE_RANK
    )
    stored_facts = prefilter_by_join_key(transaction.read("fact_sales"), versions, key)
    superseding = batch.keep(
        with_stored_columns(
            superseding,
            stored_facts,
            key,
            ["row_hash", "transaction_date", "loaded_at"],
        )
    )
    changes = superseding.filter("NOT row_hash <=> stored_row_hash").withColumn(
        "load_run_id", lit(run.run_id)
    )
    late_sales = changes.filter(
        col("stored_row_hash").isNull()
        & (col("transaction_date") <= timestamp_literal(watermark))
    )
    (run.rows_inserted, run.rows_updated), run.rows_late, _ = run_concurrently(
        superseding.sparkSession,
        lambda: merge_facts(
            transaction, "fact_sales", _build_sale_upserts(changes, now)
        ),
        late_sales.count,
        lambda: transaction.append("stream_sale_sources", superseding),
    )


def _update_product_ranks(batch: MicroBatch, new_versions: DataFrame) -> DataFrame:
    """Return the sales that supersede all earlier sales of their product, and persist their ranks."""
    state_table = "stream_product_sources"
    latest = get_last_per_key(
        new_versions.drop("original"), ["product_id"], _PRODUCT_RANK
    )
    superseding = batch.keep(
        filter_superseding_rows(
            latest, batch.transaction.read(state_table), "product_id", _PRODUCT_RANK
        )
    )
    batch.transaction.append(state_table, superseding)
    return superseding


def _build_sale_upserts(changes: DataFrame, now: datetime) -> DataFrame:
    load_timestamp = timestamp_literal(now)
    timestamped = changes.withColumns(
        {
            "loaded_at": coalesce("stored_loaded_at", load_timestamp),
            "updated_at": when(col("stored_row_hash").isNotNull(), load_timestamp),
        }
    )
    restored_columns = (
        column for column in TABLES["fact_sales"] if column != "updated_at"
    )
    return timestamped.selectExpr(
        *(
            f"IF(original IS NULL, {column}, original.{column}) AS {column}"
            for column in restored_columns
        ),
        "updated_at",
        "stored_transaction_date",
    )


def start_customer_load(
    files: DataFrame, store_location: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a ``customer_files`` stream into the customer master, logging invalid records and unreadable files."""
    return start(
        files,
        Store(files.sparkSession, store_location),
        "customer_load",
        _load_customer_batch,
        interval=interval,
    )


def _load_customer_batch(batch: MicroBatch) -> None:
    transaction, now = batch.transaction, utc_now()
    validated = batch.keep(
        customers.validate(customers.parse_records(batch.rows, with_raw=True))
    )

    def upsert_latest_customers() -> None:
        latest = customers.get_latest_records(customers.valid_records(validated))
        superseding = filter_superseding_rows(
            latest,
            transaction.read("stream_customer_sources"),
            "customer_id",
            customers.RECORD_KEY,
        )
        superseding = batch.keep(superseding)
        run_concurrently(
            superseding.sparkSession,
            lambda: transaction.append("stream_customer_sources", superseding),
            lambda: merge_rows(
                transaction,
                "customer_master",
                superseding,
                partial(customers.merge_master, run_time=now),
            ),
        )

    log_batch_errors = partial(
        log_problems, transaction, validated, customers.STANDARD, batch.run.run_id, now
    )
    run_concurrently(validated.sparkSession, upsert_latest_customers, log_batch_errors)


def start_publish(
    facts: DataFrame, warehouse_location: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of store facts into the warehouse, adding placeholders for new customers in the same commit.

    For each fact, the version most recently changed in the store takes precedence. Each micro-batch
    is logged as a run in ``wh_load_run``.
    """
    warehouse = Store(facts.sparkSession, warehouse_location)
    run_log = _STREAM_PUBLISH_LOG
    return start(
        facts,
        warehouse,
        "publish",
        _publish_batch,
        interval=interval,
        run_log=run_log,
        new_run=lambda _: PublishRun(),
    )


def _publish_batch(batch: MicroBatch) -> None:
    transaction = batch.transaction
    run = batch.run
    now = utc_now()
    key = "transaction_id"
    latest = get_last_per_key(batch.rows, [key], _VERSION_RANK)
    latest = batch.keep(
        filter_superseding_rows(
            latest, transaction.read("stream_fact_versions"), key, _VERSION_RANK
        )
    )
    published = prefilter_by_join_key(transaction.read("wh_fact_sales"), latest, key)
    changes = conform.fact_changes(latest, published, run.run_id, now, batch.keep)
    (run.sales_inserted, run.sales_updated), run.sales_read, *_ = run_concurrently(
        changes.sparkSession,
        lambda: merge_facts(transaction, "wh_fact_sales", batch.keep(changes)),
        batch.rows.count,
        lambda: transaction.append("stream_fact_versions", latest),
        lambda: add_placeholders(
            transaction, batch.rows.select("customer_id").distinct(), now
        ),
    )


def _with_action(facts_after: DataFrame, facts_before: DataFrame) -> DataFrame:
    return with_stored_columns(
        facts_after, facts_before, "transaction_id", ["row_hash"]
    ).selectExpr(
        *SALE_COLUMNS,
        """CASE WHEN stored_row_hash IS NULL THEN 'inserted'
                WHEN stored_row_hash = row_hash THEN 'kept' ELSE 'updated' END AS action""",
    )


def stream_sales_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream the pending feed into a branch and return its facts, each with its merge action."""
    store = branch(spark, location, "fact_sales")
    facts_before = store.read("fact_sales")
    start_sales_load(
        read_table_as_stream(spark, location, "sales_feed"), store.root
    ).awaitTermination()
    return _with_action(store.read("fact_sales"), facts_before)


def stream_customer_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream the pending files into a branch and return its customer master, with each row's source record."""
    store = branch(spark, location, "customer_master")
    start_customer_load(
        read_table_as_stream(spark, location, "customer_files"), store.root
    ).awaitTermination()
    snapshot = store.snapshot()
    sources = get_last_per_key(
        snapshot.read("stream_customer_sources"), ["customer_id"], customers.RECORD_KEY
    )
    return (
        snapshot.read("customer_master")
        .select(*CUSTOMER_COLUMNS)
        .join(sources.drop("file_name"), "customer_id", "left")
    )


def stream_warehouse_publish(spark: SparkSession, location: str) -> DataFrame:
    """Stream the store's facts into a branch and return its warehouse facts, each with its merge action."""
    warehouse = branch(spark, location, "wh_fact_sales", "wh_dim_customer")
    facts_before = warehouse.read("wh_fact_sales")
    start_publish(
        read_table_as_stream(spark, location, "fact_sales"), warehouse.root
    ).awaitTermination()
    return _with_action(warehouse.read("wh_fact_sales"), facts_before)
