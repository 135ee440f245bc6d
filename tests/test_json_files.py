"""Tests that JSON file records and validity match a reference parser, regardless of file size or sibling files."""

import json
import random
from collections import defaultdict
from pathlib import Path

import pytest

from tallyhouse.customers import records
from tallyhouse.customers.inspection import customer_file_scan
from tallyhouse.session import workspace
from tallyhouse.sources import json_files
from tests.support import model
from tests.support.awkward import EDGE_CASE_CUSTOMERS, UNREADABLE_FILES
from tests.support.compare import get_query_plan, collect_sorted_rows
from tests.support.tables import (
    customer,
    customer_files,
    create_table_df,
    make_sale,
    write_tables,
)

# Synthetic string values that could be mistaken for the surrounding JSON syntax.
EDGE_CASE_STRINGS = (
    "}",
    "},{",
    '"',
    "\\",
    '\\"',
    '"}, {"',
    "]",
    "[{",
    "\\\\",
    "}}}",
    "é🧀\n",
    "\ufeff",
    "x" * 900,
)


def generate_json_value(rng: random.Random, depth: int = 0) -> object:
    json_type = rng.choice(
        ("text", "number", "list", "object", "object") if depth < 3 else ("text",)
    )
    if json_type == "list":
        return [generate_json_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    if json_type == "object":
        return {
            rng.choice(EDGE_CASE_STRINGS[:-1]): generate_json_value(rng, depth + 1)
            for _ in range(rng.randrange(3))
        }
    return (
        rng.choice(EDGE_CASE_STRINGS) + rng.choice(EDGE_CASE_STRINGS)
        if json_type == "text"
        else rng.randrange(9)
    )


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text, "utf-8")
    return str(directory)


def test_read_sales_preserves_order_and_accepts_only_arrays_of_objects(
    large_spark, tmp_path
):
    rng = random.Random(0)
    texts = [
        json.dumps(
            [{"n": generate_json_value(rng)} for _ in range(60)],
            indent=n,
            ensure_ascii=not n,
        )
        for n in (None, 2)
    ]
    compact_json = json.dumps(
        [{"n": {"m": "}"}}, {}, {"n": 2}, {}, {}], separators=",:"
    )
    texts += [compact_json[:length] for length in range(len(compact_json) + 1)]
    texts += [
        "[]",
        " [ {} ]\n",
        "{}",
        f'{{"sales":{compact_json}}}',
        compact_json * 2,
        compact_json.replace("},{}", "}{}"),
    ]
    texts += [
        f"{compact_json}x",
        f"{compact_json}}}",
        f'{compact_json}],"x":[1',
        "[1,2,3]",
        "[{},null]",
        '["{}"]',
        "[[{}]]",
        '[""]',
    ]
    for file_index, text in enumerate(texts):
        (tmp_path / str(file_index)).write_text(
            text, "utf-8-sig" if file_index == 1 else "utf-8"
        )

    with workspace(large_spark, "test") as checkpoint:
        rows_by_file = defaultdict(list)
        for row in (
            json_files.read_sales(large_spark, str(tmp_path), checkpoint)
            .orderBy("record_id")
            .collect()
        ):
            rows_by_file[int(row.source_file)].append(row)
    assert len(rows_by_file) == len(texts)
    for file_index, rows in rows_by_file.items():
        expected = model.parse_json(texts[file_index])
        is_valid = isinstance(expected, list) and all(
            isinstance(element, dict) for element in expected
        )
        assert {row.readable for row in rows} == {is_valid}, texts[file_index]
        assert [
            json.loads(row.payload) for row in rows if row.record_id is not None
        ] == (expected if is_valid else [])


def test_batches_are_named_by_path_relative_to_landing_directory(spark, tmp_path):
    file_names = (
        "d1/sales.json",
        "d2/sales.json",
        "d2/source_file=a%2Fb/1",
        "d2/source_file=a%2Fb/2",
        "d3 +50%/x",
    )
    root = write_files(
        tmp_path / "in box",
        dict.fromkeys(file_names, "[{}]") | {"d1/empty": "", "d1/_SUCCESS": ""},
    )
    expected_by_path = {
        f"file://{root}/": {
            "d1/sales.json",
            "d1/empty",
            "d2/sales.json",
            "d2/a/b",
            "d3 +50%/x",
        },
        f"{root}/d*/sales.json": {"d1/sales.json", "d2/sales.json"},
        f"{root}/d1/sales.json": {"sales.json"},
        f"{root}/d2/source_file=a%2Fb": {"a/b"},
    }
    with workspace(spark, "test") as checkpoint:
        for path, expected_batches in expected_by_path.items():
            sales_df = json_files.read_sales(spark, path, checkpoint)
            assert {row.source_file for row in sales_df.collect()} == expected_batches
            assert "hashpartitioning" not in get_query_plan(sales_df)


def test_customer_records_parse_identically_from_files_and_table(large_spark, tmp_path):
    unclosed_array = json.dumps([customer()] * 3)[:-1]
    texts = [
        json.dumps(EDGE_CASE_CUSTOMERS, indent=1),
        "[]",
        *filter(None, UNREADABLE_FILES),
        "",
    ]
    texts += [
        unclosed_array + suffix
        for suffix in ("]", " ]", ",]", ", null]", ", 5, {}]", " {}]", ", {}]")
    ]
    rows = customer_files(*texts)
    files_df = json_files.read_customer_files(
        large_spark,
        write_files(tmp_path, {r["file_name"]: r["file_text"] for r in rows}),
    )
    from_table_df = records.parse_records(
        create_table_df(large_spark, "customer_files", rows), with_raw=True
    )
    from_files_df = records.parse_records(files_df, with_raw=True)
    assert collect_sorted_rows(from_files_df.drop("file_id")) == collect_sorted_rows(
        from_table_df.drop("file_id")
    )


def test_customer_file_scan_reports_all_unreadable_files(spark, tmp_path):
    # Synthetic malformed JSON with an unmatched closing bracket.
    malformed_json = json.dumps([customer()]) + '],"x":[1'
    location = write_tables(
        tmp_path, customer_files=customer_files([customer()], *[malformed_json] * 30)
    )
    assert collect_sorted_rows(
        customer_file_scan(spark, location, f"{tmp_path}/report"), "file_id"
    ) == [(1,)]
    failed_df = spark.read.parquet(f"{tmp_path}/report").filter("status = 'FAILED'")
    assert sorted(row.file_id for row in failed_df.collect()) == list(range(2, 32))
