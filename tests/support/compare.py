"""Helpers for comparing a Spark result with a reference SQL query run in DuckDB on the same tables."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``location``."""
    connection = duckdb.connect()
    for table_path in Path(location).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def to_sorted_tuples(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Convert dict rows to tuples, sorted in the same order as :func:`collect_sorted_rows`."""
    return sorted(
        (tuple(row.get(column) for column in columns) for row in rows), key=_sort_key
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_matches_sql(df: DataFrame, sql: str, location: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query, within floating-point tolerance."""
    with connect_duckdb(location) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        expected = sorted(relation.fetchall(), key=_sort_key)
    assert df.columns == columns
    actual = collect_sorted_rows(df)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(map(_values_match, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is\n{mismatches[0][0]}, not\n{mismatches[0][1]}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in floats_last
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
