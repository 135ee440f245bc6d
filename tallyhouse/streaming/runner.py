"""Write a stream to a store, applying each micro-batch exactly once.

Spark's checkpoint tracks which files were read, but an interrupted batch is replayed. The batch
id is therefore committed atomically with its writes, and already committed batches are skipped.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dedup import get_last_per_key
from tallyhouse.operators.joins import prefilter_by_join_key
from tallyhouse.operators.merge import with_stored_columns
from tallyhouse.operators.rewrite import compact_small_parts
from tallyhouse.plans.runs import Run, RunLogConfig
from tallyhouse.schemas import TABLES, to_ddl
from tallyhouse.session import Materializer, workspace
from tallyhouse.sources.store import ConflictError, Store, Transaction
from tallyhouse.sources.streams import build_stream_reader
from tallyhouse.sources.tables import open_snapshot

# Every micro-batch adds directories to its tables, so the small ones are compacted after this many batches.
BATCHES_PER_COMPACTION = 50


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, write transaction, materializer for intermediate results, and run record."""

    rows: DataFrame
    transaction: Transaction
    keep: Materializer
    run: Run


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under ``path``, using the declared schema of ``table``."""
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(to_ddl(TABLES[table]))
        .parquet(path)
    )


def read_table_as_stream(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the current snapshot of a table at ``location`` as a stream."""
    paths = [
        part.path for part in open_snapshot(spark, location, table).table(table).parts
    ]
    if not paths:
        raise FileNotFoundError(f"{location} has no files of {table}")
    # The file source takes one directory or one glob; only a glob can select individual files or several directories.
    base_dir = commonprefix(paths).rpartition("/")[0]
    relative_paths = ",".join(path.removeprefix(f"{base_dir}/") for path in paths)
    return read_stream(spark, f"{base_dir}/{{{relative_paths}}}", table)


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    *,
    interval: str | None = None,
    output_mode: str = "append",
    run_log: RunLogConfig | None = None,
    new_run: Callable[[int], Run] = lambda batch_id: Run(),
) -> StreamingQuery:
    """Start ``stream``, resuming from the checkpoint for ``name`` if there is one.

    With a trigger ``interval`` such as "1 minute" the query keeps running; otherwise it stops once all
    available data is processed.
    With a ``run_log``, each micro-batch is logged there as the run that ``new_run`` creates from its batch id.
    """
    last_batch_key = f"stream.{name}.last_batch"

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().properties.get(last_batch_key, -1):
            # Spark only saves aggregation state for a batch that was fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        run = new_run(batch_id)
        transaction_context = (
            run_log.transaction(store, [run]) if run_log else store.begin()
        )
        with workspace(
            store.spark, name
        ) as materializer, transaction_context as transaction:
            process_batch(MicroBatch(batch_df, transaction, materializer, run))
            transaction.set_property(last_batch_key, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            _compact_written_tables(transaction)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_once).start()


def _compact_written_tables(batch_transaction: Transaction) -> None:
    """Compact the tables that a batch wrote. On a commit conflict, leave the work to the next compaction."""
    with suppress(ConflictError), batch_transaction.store.begin() as transaction:
        for name, table in batch_transaction.staged().tables.items():
            if table != batch_transaction.base.table(name):
                compact_small_parts(transaction, name)


def filter_superseding_rows(
    candidates: DataFrame, history: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the candidates (one per key) that rank above every ``history`` row for their key, by ``order_by``.

    Tracking each row's source in ``history`` makes the result independent of arrival order.
    """
    rank_sql = f"struct({', '.join(f'{expression} AS rank_{i}' for i, expression in enumerate(order_by))})"
    max_ranks = get_last_per_key(
        prefilter_by_join_key(history, candidates, key).selectExpr(
            key, f"{rank_sql} AS place"
        ),
        [key],
        ["place"],
    )
    joined = with_stored_columns(candidates, max_ranks, key, ["place"])
    return joined.filter(f"({rank_sql} <= stored_place) IS NOT TRUE").drop(
        "stored_place"
    )
