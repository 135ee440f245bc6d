"""Publish the star schema and the customer master to a relational warehouse that enforces key constraints.

Spark detects changed rows and loads them into staging tables in parallel. The database then
merges them into the target tables in one transaction, using a few set-based statements.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict
from functools import partial
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_now
from tallyhouse.plans.publish import (
    PUBLISH_LOG,
    PublishRun,
    UnfitStoreError,
    inspect_store,
)
from tallyhouse.plans.runs import new_run_id
from tallyhouse.schemas import STAR_SCHEMA, TABLES
from tallyhouse.session import is_local, run_concurrently, scratch_path, workspace
from tallyhouse.sources.database import Database
from tallyhouse.sources.tables import open_snapshot, read_table
from tallyhouse.warehouse import conform, relational

URL_SETTING = "spark.tallyhouse.warehouse.url"


class _TableLoad(NamedTuple):
    """Rows to load into a database table. ``statement`` builds the SQL that loads the target from staging."""

    table: str
    rows: DataFrame
    statement: Callable[[Database, str, str], str]


def publish_to_database(
    store_location: str, database: Database, run_id: str | None = None
) -> PublishRun:
    """Publish one snapshot of the star schema, creating any missing database tables.

    The run is logged in ``wh_load_run``. If a value does not fit its column or a key constraint is
    violated, no data changes, the run is logged as FAILED and the error is raised.
    """
    snapshot = open_snapshot(database.spark, store_location, *STAR_SCHEMA)
    facts_df, products_df, customers_df = map(snapshot.read, STAR_SCHEMA)
    run, violations, _ = inspect_store(snapshot)
    run.run_id = run_id or run.run_id
    with workspace(database.spark, "database-publish") as persist, _logged_run(
        database, run
    ) as table_loads:
        if violations:
            raise UnfitStoreError("; ".join(violations))
        published_df = database.read("wh_fact_sales", hash_column="row_hash")
        changes_df = persist(
            conform.fact_changes(
                facts_df, published_df, run.run_id, run.started_at, persist
            )
        )
        counts_df = changes_df.selectExpr(
            "count_if(action = 'insert')", "count_if(action = 'update')"
        )
        run.sales_inserted, run.sales_updated = counts_df.first()
        table_loads += [
            _TableLoad(
                "wh_dim_product",
                conform.typed_products(products_df, run.started_at),
                relational.upsert,
            ),
            _TableLoad(
                "wh_dim_customer",
                conform.blank_customers(customers_df, run.started_at),
                relational.insert_missing,
            ),
            _TableLoad(
                "wh_fact_sales",
                changes_df.filter("action = 'update'"),
                relational.upsert,
            ),
            _TableLoad(
                "wh_fact_sales",
                changes_df.filter("action = 'insert'"),
                relational.insert_all,
            ),
        ]
    return run


def publish_customers_to_database(
    store_location: str, database: Database
) -> PublishRun:
    """Upsert the customer master into the database, filling in placeholders for customers seen only in sales."""
    master_df = read_table(database.spark, store_location, "customer_master")
    run = PublishRun(customers_read=master_df.count())
    with _logged_run(database, run) as table_loads:
        customers_df = conform.stamped_customers(master_df, run.started_at)
        table_loads.append(
            _TableLoad("wh_dim_customer", customers_df, relational.upsert)
        )
    return run


@contextmanager
def _logged_run(database: Database, run: PublishRun) -> Iterator[list[_TableLoad]]:
    """Log ``run`` as RUNNING, and yield a list of table loads to execute when the block exits.

    Loads run in order, so add parent tables first. Failures are logged and re-raised.
    """
    initial_log_entry, table_loads = asdict(run), []
    with database.transaction() as connection:
        relational.create_missing_tables(database, connection)
        relational.log_run(connection, initial_log_entry)
    try:
        yield table_loads
        _stage_and_merge(database, table_loads, run)
    except BaseException as error:
        with database.transaction() as connection:
            relational.log_run(
                connection, initial_log_entry | PUBLISH_LOG.failure(error)
            )
        raise


def _stage_and_merge(
    database: Database, table_loads: list[_TableLoad], run: PublishRun
) -> None:
    """Validate string lengths and stage the rows, then merge them and log the run's success in one transaction."""
    violations = {
        violation
        for table, df, _ in table_loads
        for violation in relational.overlong_text(table, df)
    }
    if violations:
        raise UnfitStoreError("; ".join(sorted(violations)))
    staging_tables = {
        f"stage_{uuid.uuid4().hex[:20]}": table_load for table_load in table_loads
    }
    write_tasks = (
        partial(database.stage, df.select(*TABLES[table]), name)
        for name, (table, df, _) in staging_tables.items()
    )
    try:
        run_concurrently(database.spark, *write_tasks)
        with database.transaction() as connection:
            for name, table_load in staging_tables.items():
                connection.execute(
                    table_load.statement(database, table_load.table, name)
                )
            run.status, run.finished_at = PUBLISH_LOG.success, utc_now()
            relational.log_run(connection, asdict(run))
    finally:
        with database.transaction() as connection:
            for name in filter(connection.has_table, staging_tables):
                connection.execute(f"DROP TABLE {name}")


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database whose JDBC URL is set in ``spark.tallyhouse.warehouse.url``.

    A local session without that setting gets a new embedded Derby database in the scratch folder.
    Other processes cannot connect to an embedded database, so the setting is required on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url)
    if not is_local(spark):
        raise RuntimeError(f"Set {URL_SETTING} to the JDBC URL of the warehouse")
    folder = urlparse(scratch_path(spark, "database")).path
    Path(folder).mkdir(parents=True)
    getattr(spark._jvm, "java.lang.System").setProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{folder}/warehouse;create=true")


def warehouse_database_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish the store to the configured database, and return that run's outcome from the database's log."""
    database = get_configured_database(spark)
    run_id = new_run_id()
    with suppress(UnfitStoreError):
        publish_to_database(location, database, run_id)
    runs_df = database.read("wh_load_run")
    return runs_df.filter(runs_df["run_id"] == run_id).drop(
        "run_id", "started_at", "finished_at"
    )
