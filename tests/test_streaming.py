"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import catalog, crosscheck
from tallyhouse.audits.loads import load_run_reconciliation
from tallyhouse.operators.rewrite import partition_by_month
from tallyhouse.schemas import TABLES
from tallyhouse.sources.streams import BATCH_BYTES_SETTING
from tallyhouse.sources.tables import branch
from tallyhouse.streaming import loads, monitors, runner
from tallyhouse.streaming.runner import MicroBatch, start
from tests.support import model
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql
from tests.support.tables import (
    create_arrow_table,
    customer_files,
    make_sales_feed,
    create_table_df,
    make_sale,
    write_tables,
)

INPUT_TABLES = generate_edge_case_tables()
STATEMENTS = crosscheck.load_statements()
STREAMING_TABLES = ("sales_feed", "customer_files", "fact_sales")


def append_parquet_file(directory: Path, table: str, rows: list[dict]) -> None:
    directory.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(TABLES[table], rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def build_projection_sql(query_name: str, columns) -> str:
    return f"SELECT {', '.join(columns)} FROM ({STATEMENTS[query_name]})"


def test_stream_reads_all_table_partitions(spark, awkward_location):
    store = branch(spark, awkward_location, "fact_sales")
    with store.begin() as transaction:
        partition_by_month(transaction, "fact_sales")
    totals_df = monitors.stream_daily_region_sales(spark, store.root)
    assert_matches_sql(
        totals_df, STATEMENTS["stream_daily_region_sales"], awkward_location
    )


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name.startswith("stream_")]
)
def test_backlog_is_processed_in_bounded_micro_batches(
    spark, tmp_path, monkeypatch, name
):
    location = write_tables(
        tmp_path,
        **{
            table: rows
            for table, rows in INPUT_TABLES.items()
            if table not in STREAMING_TABLES
        },
    )
    for table in STREAMING_TABLES:
        for offset in (1, 0):
            append_parquet_file(
                tmp_path / f"{table}.parquet", table, INPUT_TABLES[table][offset::2]
            )
    session, batches = spark.newSession(), []
    session.conf.set(BATCH_BYTES_SETTING, "1")
    monkeypatch.setattr(
        runner, "MicroBatch", lambda *args: batches.append(args) or MicroBatch(*args)
    )
    assert_matches_sql(
        catalog.discover_queries()[name](session, location), STATEMENTS[name], location
    )
    assert len(batches) == 2
