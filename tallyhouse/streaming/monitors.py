"""Streaming monitors for feed quality, daily sales and high-value sales. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import money_total, percent
from tallyhouse.operators.joins import join_dimension, prefilter_by_join_key
from tallyhouse.sales.records import validate
from tallyhouse.schemas import IS_HIGH_VALUE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import branch, read_tables
from tallyhouse.streaming.runner import MicroBatch, start, read_table_as_stream


def start_feed_quality(
    feed: DataFrame, store_location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of invalid, duplicate and accepted records per source file in ``feed_quality``.

    Seen ids are tracked in a table rather than in ``dropDuplicates`` state, which does no partial aggregation
    before its shuffle: a retry storm for one id would send every record to a single task.
    """
    return start(
        feed,
        Store(feed.sparkSession, store_location),
        "feed_quality",
        _update_quality_counts,
        interval=interval,
    )


def _update_quality_counts(batch: MicroBatch) -> None:
    transaction = batch.transaction
    # Invalid records are counted under a null id.
    valid_id = expr("IF(reject_reason IS NULL, transaction_id, NULL) AS transaction_id")
    latest_date = expr(
        "max(IF(reject_reason IS NULL, transaction_date, NULL)) AS latest_date"
    )
    grouped = validate(batch.rows).groupBy("source_file", valid_id)
    counts_per_id = batch.keep(grouped.agg(expr("count(*) AS records"), latest_date))

    seen_ids = prefilter_by_join_key(
        transaction.read("stream_seen_ids"), counts_per_id, "transaction_id"
    ).withColumn("seen", lit(True))
    joined = counts_per_id.join(seen_ids, ["transaction_id", "source_file"], "left")
    flagged = joined.withColumn(
        "is_first", expr("transaction_id IS NOT NULL AND seen IS NULL")
    )
    increments = flagged.selectExpr(
        "source_file",
        "records",
        "IF(transaction_id IS NULL, records, 0) AS invalid",
        "bigint(is_first) AS accepted",
        "latest_date",
    )
    totals = (
        increments.unionByName(
            transaction.read("feed_quality").select(*increments.columns)
        )
        .groupBy("source_file")
        .agg(
            *(
                expr(f"sum({column}) AS {column}")
                for column in ("records", "invalid", "accepted")
            ),
            expr("sum(records - invalid - accepted) AS duplicates"),
            expr("max(latest_date) AS latest_date"),
            percent("sum(records - accepted)", "sum(records)").alias("reject_pct"),
        )
    )
    run_concurrently(
        counts_per_id.sparkSession,
        lambda: transaction.append("stream_seen_ids", flagged.filter("is_first")),
        lambda: transaction.overwrite("feed_quality", totals),
    )


def start_daily_sales(
    facts: DataFrame, store_location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_region_sales`` from a stream of facts, aggregating by event time.

    The state is one row per day and region, small enough not to need a watermark, which would drop late sales.
    """
    totals = facts.groupBy(expr("date(transaction_date) AS sales_date"), "region").agg(
        expr("count(*) AS transactions"),
        expr("sum(quantity) AS units_sold"),
        money_total("net_amount").alias("total_sales"),
        expr(f"count_if({IS_HIGH_VALUE}) AS high_value_transactions"),
    )

    def overwrite_totals(batch: MicroBatch) -> None:
        batch.transaction.overwrite("daily_region_sales", batch.rows)

    store = Store(facts.sparkSession, store_location)
    return start(
        totals,
        store,
        "daily_sales",
        overwrite_totals,
        interval=interval,
        output_mode="complete",
    )


def start_high_value_sales(
    facts: DataFrame,
    products: DataFrame,
    customer_master: DataFrame,
    store_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each high-value sale to ``high_value_sales``, enriched with any available product and customer attributes."""
    dimensions = {
        "customer_id": customer_master.select(
            "customer_id", "customer_name", "loyalty_points"
        ),
        "product_id": products.select("product_id", "product_name", "category"),
    }

    def append_enriched(batch: MicroBatch) -> None:
        sales = batch.rows
        for join_key, dimension in dimensions.items():
            sales = join_dimension(
                sales, dimension, join_key, spread_by="transaction_id"
            )
        batch.transaction.append("high_value_sales", sales)

    store = Store(facts.sparkSession, store_location)
    return start(
        facts.filter(IS_HIGH_VALUE),
        store,
        "high_value_sales",
        append_enriched,
        interval=interval,
    )


def stream_sales_quality(spark: SparkSession, location: str) -> DataFrame:
    """Stream the entire pending feed and return the quality counts."""
    store = branch(spark, location)
    start_feed_quality(
        read_table_as_stream(spark, location, "sales_feed"), store.root
    ).awaitTermination()
    return store.read("feed_quality")


def stream_daily_region_sales(spark: SparkSession, location: str) -> DataFrame:
    """Stream all of the store's facts and return the daily totals per region."""
    store = branch(spark, location)
    start_daily_sales(
        read_table_as_stream(spark, location, "fact_sales"), store.root
    ).awaitTermination()
    return store.read("daily_region_sales")


def stream_high_value_sales(spark: SparkSession, location: str) -> DataFrame:
    """Stream all of the store's facts and return the high-value sales emitted."""
    store = branch(spark, location)
    dimensions = read_tables(spark, location, "dim_product", "customer_master")
    start_high_value_sales(
        read_table_as_stream(spark, location, "fact_sales"), *dimensions, store.root
    ).awaitTermination()
    return store.read("high_value_sales")
