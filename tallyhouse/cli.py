"""Load, publish and report on sales and customer data. Commands exit with status 1 on full or partial failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.audits.integrity import ConstraintError, enforce_constraints
from tallyhouse.customers.records import FALLBACK, STANDARD
from tallyhouse.operators.ranking import with_global_row_number
from tallyhouse.plans import maintenance, reporting
from tallyhouse.plans.customer_load import load_customers, merge_staged_customers
from tallyhouse.plans.daily_cycle import run_daily_cycle
from tallyhouse.plans.database_publish import (
    URL_SETTING,
    publish_customers_to_database,
    publish_to_database,
)
from tallyhouse.plans.publish import UnfitStoreError, publish, publish_changes
from tallyhouse.plans.runs import ConcurrentRunError
from tallyhouse.plans.sales_load import load_sales
from tallyhouse.schemas import TABLES
from tallyhouse.session import build_session, workspace
from tallyhouse.sources.database import Database
from tallyhouse.sources.json_files import (
    read_customer_files,
    read_sales,
    watch_customer_files,
    watch_sales,
)
from tallyhouse.sources.store import ConflictError, Store
from tallyhouse.sources.tables import combine_locations
from tallyhouse.streaming.loads import (
    start_customer_load,
    start_publish,
    start_sales_load,
)
from tallyhouse.streaming.runner import read_stream
from tallyhouse.synthetic import batches

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 50
# Errors with self-explanatory messages; any other error is unexpected and keeps its traceback.
_EXPECTED_ERRORS = (
    ConcurrentRunError,
    ConflictError,
    ConstraintError,
    FileNotFoundError,
    UnfitStoreError,
)
_FLAGS = {
    "reset": "start from empty tables",
    "new-only": "pass over sales batches whose path in the landing folder has loaded before",
    "json-lines": "sales files hold a record per line, not an array",
    "check-constraints": "audit the written facts before each commit",
    "commit-each": "commit each batch by itself instead of all or none",
    "take-over": "do not wait for the lease of a publish that was killed",
    "fallback-rules": "cut long ids and join dates instead of refusing them",
    "changes-only": "only the facts that changed since the last publish",
    "customer-master": "the customers' details instead of the sales",
    "from-warehouse": "the store is a warehouse",
}
# Maps each streaming job to its source reader and start function.
_STREAMS = {
    "sales-json": (watch_sales, start_sales_load),
    "sales-json-lines": (partial(watch_sales, json_lines=True), start_sales_load),
    "sales": (partial(read_stream, table="sales_feed"), start_sales_load),
    "customers-json": (watch_customer_files, start_customer_load),
    "customers": (partial(read_stream, table="customer_files"), start_customer_load),
    "publish": (partial(read_stream, table="fact_sales"), start_publish),
}


class PartialFailureError(RuntimeError):
    """Raised when a job finishes but some of its input was rejected."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("tallyhouse")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(f"tallyhouse {options.command}"), options)
    except (PartialFailureError, *_EXPECTED_ERRORS) as error:
        log.error("%s", error)
        return 1
    return 0


def _load_sales(spark: SparkSession, options: Options) -> None:
    """Load sales batches into the store."""
    runs = load_sales(
        spark,
        options.input,
        options.store,
        reset=options.reset,
        new_only=options.new_only,
        json_lines=options.json_lines,
        commit_each=options.commit_each,
        check=enforce_constraints if options.check_constraints else None,
    )
    if any(run.failed for run in runs):
        raise PartialFailureError("Some batches could not be read; see etl_run_log")


def _load_customers(spark: SparkSession, options: Options) -> None:
    """Load customer files into the master and the warehouse's customer dimension."""
    rule_set = FALLBACK if options.fallback_rules else STANDARD
    if load_customers(
        spark, options.input, options.store, options.warehouse, rule_set=rule_set
    ).files_failed:
        raise PartialFailureError("Some files could not be read; see customer_file_log")


def _resume_customers(spark: SparkSession, options: Options) -> None:
    """Resume an interrupted customer load from its staged records."""
    merge_staged_customers(spark, options.store, options.warehouse)


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the store to the reporting warehouse."""
    job = publish_changes if options.changes_only else publish
    run = job(spark, options.store, options.warehouse, take_over=options.take_over)
    if run.error_message:
        raise PartialFailureError(
            f"Published, but a full publish would refuse the store: {run.error_message}"
        )


def _publish_database(spark: SparkSession, options: Options) -> None:
    """Publish the store to the database whose JDBC URL is in spark.tallyhouse.warehouse.url."""
    job = (
        publish_customers_to_database
        if options.customer_master
        else publish_to_database
    )
    job(options.store, Database(spark, spark.conf.get(URL_SETTING)))


def _daily(spark: SparkSession, options: Options) -> None:
    """Load the sales and customer feeds, then publish."""
    paths = options.sales, options.customers, options.store, options.warehouse
    cycle = run_daily_cycle(
        spark, *paths, new_only=options.new_only, json_lines=options.json_lines
    )
    if not cycle.complete:
        raise PartialFailureError(
            "Some input was refused; see etl_run_log, customer_file_log and wh_load_run"
        )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming load or publish over a landing directory of Parquet files, or JSON files for the JSON jobs."""
    read_source, start_query = _STREAMS[options.job]
    stream_df = read_source(
        spark, options.input, files_per_batch=options.files_per_batch
    )
    start_query(stream_df, options.target, options.interval).awaitTermination()


def _reports(spark: SparkSession, options: Options) -> None:
    """Write and show the six standard sales reports."""
    reports = reporting.run_standard_reports(
        spark, options.store, options.output, from_warehouse=options.from_warehouse
    )
    for title in reporting.STANDARD_REPORTS:
        _show(title, reports.read(title))


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Write the dashboard measures and the source tables for its visuals."""
    dashboard = reporting.refresh_dashboard(
        spark, options.warehouse, options.store, options.output, options.date
    )
    _show("dashboard_measures", dashboard.read("dashboard_measures"))


def _rollup(spark: SparkSession, options: Options) -> None:
    """Refresh the rollup used by the standard reports."""
    maintenance.refresh_rollup(spark, options.store)


def _purge(spark: SparkSession, options: Options) -> None:
    """Purge error log and staging rows that are past their retention period."""
    _show("purged", maintenance.purge_audit_tables(spark, options.store, options.as_of))


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the small data directories left by repeated loads."""
    maintenance.compact(spark, options.store, *options.tables)


def _upgrade(spark: SparkSession, options: Options) -> None:
    """Add columns introduced by a newer release to the store's table schemas; no data is rewritten."""
    for table in sorted(TABLES.keys() & Store(spark, options.store).snapshot().tables):
        print(table, *maintenance.upgrade_schema(spark, options.store, table))


def _obsolete(spark: SparkSession, options: Options) -> None:
    """List the files and directories referenced only by older versions of the store."""
    for path in maintenance.find_obsolete_paths(
        spark, options.store, options.keep_versions
    ):
        print(path)


def _generate(spark: SparkSession, options: Options) -> None:
    """Write an initial test batch of raw sales as JSON Lines, using synthetic products and customers."""
    dimensions = batches.generate_catalog(
        spark, options.products, options.customers, options.seed
    )
    batches.write_batch(
        batches.generate_initial_batch(*dimensions, options.size, options.seed),
        options.output,
        "batch_1",
    )


def _generate_follow_up(spark: SparkSession, options: Options) -> None:
    """Write an incremental test batch of new, late-arriving, duplicate and corrected sales for an existing store."""
    batches.synthetic_incremental_batch(
        spark, options.store, options.seed, options.output
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a report, audit, preview or dry run by name, and show its first rows or write the full result."""
    feeds = {}
    with workspace(spark, "feeds") as checkpoint:
        if options.sales:
            records = read_sales(
                spark, options.sales, checkpoint, json_lines=options.json_lines
            )
            feeds["sales_feed"] = records.filter("record_id IS NOT NULL")
        if options.customers:
            numbered, _ = with_global_row_number(
                read_customer_files(spark, options.customers), ["file_name"]
            )
            feeds["customer_files"] = numbered.withColumn(
                "file_id", numbered["position"]
            )
        location, *extra_locations = options.location
        if extra_locations or feeds:
            location = combine_locations(spark, options.location, **feeds).root
    result = catalog.discover_queries()[options.name](spark, location)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(options.name, result)


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *paths: str, flags: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        for flag in flags:
            command.add_argument(f"--{flag}", action="store_true", help=_FLAGS[flag])
        return command

    load_flags = ["reset", "new-only", "json-lines", "commit-each", "check-constraints"]
    add_command("load-sales", _load_sales, "input", "store", flags=load_flags)
    add_command(
        "load-customers",
        _load_customers,
        "input",
        "store",
        "warehouse",
        flags=["fallback-rules"],
    )
    add_command("resume-customers", _resume_customers, "store", "warehouse")
    add_command(
        "publish", _publish, "store", "warehouse", flags=["changes-only", "take-over"]
    )
    add_command(
        "publish-database", _publish_database, "store", flags=["customer-master"]
    )
    command = add_command(
        "daily", _daily, "sales", "store", "warehouse", flags=["new-only", "json-lines"]
    )
    command.add_argument(
        "--customers", metavar="PATH", help="leave out on a day without customer files"
    )
    command = add_command("stream", _stream, "input", "target")
    command.add_argument("job", choices=_STREAMS)
    command.add_argument(
        "--interval",
        help="keep running, for example every '1 minute'; else stop when caught up",
    )
    command.add_argument("--files-per-batch", type=int)
    add_command("reports", _reports, "store", "output", flags=["from-warehouse"])
    command = add_command("dashboard", _dashboard, "warehouse", "store", "output")
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="end of the year to date",
    )
    add_command("rollup", _rollup, "store")
    add_command("purge", _purge, "store").add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC; default: now"
    )
    add_command("compact", _compact, "store").add_argument(
        "tables", nargs="*", help="default: all"
    )
    add_command("upgrade", _upgrade, "store")
    add_command("obsolete", _obsolete, "store").add_argument(
        "--keep-versions", type=int, default=10
    )
    command = add_command("generate", _generate, "output")
    for name, default in {
        "size": 800,
        "products": 10,
        "customers": 150,
        "seed": batches.SEED,
    }.items():
        command.add_argument(
            f"--{name}", type=int, default=default, help=f"default: {default}"
        )
    command = add_command("generate-follow-up", _generate_follow_up, "store", "output")
    command.add_argument("--seed", type=int, default=batches.SEED)

    queries = catalog.discover_queries()
    command = add_command("query", _query, flags=["json-lines"])
    command.add_argument("name", choices=queries, metavar="name")
    command.add_argument(
        "--location",
        action="append",
        required=True,
        metavar="PATH",
        help="may be repeated",
    )
    command.add_argument(
        "--sales", metavar="PATH", help="waiting sales files, for previews and trials"
    )
    command.add_argument(
        "--customers",
        metavar="PATH",
        help="waiting customer files, for previews and trials",
    )
    command.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:32} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    return parser
