"""Tests for the customer load's error log and its reporting of unreadable files."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.customers.inspection import customer_file_scan
from tallyhouse.customers.records import RAW_RECORD_LENGTH, RECORD_KEY
from tallyhouse.plans.customer_trials import customer_error_log
from tests.support import model
from tests.support.awkward import UNREADABLE_FILES
from tests.support.compare import collect_sorted_rows
from tests.support.tables import customer, customer_files, create_table_df

NOW = datetime(2025, 6, 1)


@pytest.mark.parametrize(
    "tables", ["awkward_location", "sample_location", "empty_location"]
)
def test_error_log_contains_each_invalid_record_with_raw_text(spark, request, tables):
    location = request.getfixturevalue(tables)
    validation_results = model.validate_customers(
        pq.read_table(f"{location}/customer_files.parquet").to_pylist()
    )
    invalid_records = [
        record for record in validation_results if record["error_reason"]
    ]
    for log_row, record in zip(
        sorted(customer_error_log(spark, location).collect()),
        invalid_records,
        strict=True,
    ):
        assert log_row[:4] == tuple(
            map(record.get, ("file_id", "source_row_num", "sent_id", "error_reason"))
        )
        if (
            len(json.dumps(record["sent"], separators=",:", ensure_ascii=False))
            > RAW_RECORD_LENGTH
        ):
            assert len(log_row.raw_record) == RAW_RECORD_LENGTH
        else:
            assert repr(json.loads(log_row.raw_record)) == repr(record["sent"])


def test_file_scan_reports_unreadable_files(spark, awkward_location, tmp_path, caplog):
    report_path = str(tmp_path / "report")
    customer_file_scan(spark, awkward_location, report_path)
    assert f"{len(UNREADABLE_FILES)} customer files" in caplog.text
    assert report_path in caplog.text
    assert ("members_2.json", "FAILED") in collect_sorted_rows(
        spark.read.parquet(report_path), "file_name", "status"
    )
