"""Sales batches and customer files as they lie in a landing folder.

A file is named by its path below that folder. A sales batch is one file, or all files in a folder
called ``source_file=<name>``. A JSON array is one value, so a file of that form is parsed whole by one
task, whatever its size. JSON Lines are split among tasks, which makes them the form for large files.
"""

import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    try_url_decode,
    unix_millis,
    when,
)

from tallyhouse.functions.json import parse_strict
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.layout import evaluate_once
from tallyhouse.session import Materializer
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.store import literal_table
from tallyhouse.sources.streams import build_stream_reader

BATCH_PARTITION_PREFIX = "source_file="

# A record ID packs the block index into the upper bits and the position within the block into the lower bits.
_POSITION_BITS = 33
# Strip a leading byte order mark.
_TEXT_WITHOUT_BOM = "IF(startswith(value, '\ufeff'), substring(value, 2), value)"
_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"
_WILDCARD_OR_BATCH = re.compile(rf"[*?\[{{]|^{BATCH_PARTITION_PREFIX}")


def read_customer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files under ``path`` as ``customer_files`` rows. They share a ``file_id``, so they apply in name order."""
    files = _with_file_metadata(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True), path
    )
    files = files.unionByName(_list_empty_files(spark, path), allowMissingColumns=True)
    return files.selectExpr("0L AS file_id", "file_name", "text AS file_text")


def watch_customer_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files under ``path`` as ``customer_files`` rows, applied in order of modification time, then name."""
    files = build_stream_reader(spark, files_per_batch).text(
        path, wholetext=True, recursiveFileLookup=True
    )
    file_id = unix_millis("_metadata.file_modification_time").alias("file_id")
    return _with_file_metadata(files, path, file_id).selectExpr(
        "file_id", "file_name", "text AS file_text"
    )


def read_sales(
    spark: SparkSession,
    path: str,
    materialize: Materializer,
    *,
    json_lines: bool = False,
) -> DataFrame:
    """Read sales files under ``path`` into a materialized feed, so repeated scans do not reread the source files.

    Each record has its ``file_name`` and, in array files, its zero-based index in ``place``. An array file that
    is not a list of objects (``readable`` is false) or is an empty list yields one row with a null ``record_id``.
    """
    files = _with_file_metadata(
        spark.read.text(path, wholetext=not json_lines, recursiveFileLookup=True), path
    )
    if json_lines:
        return assign_line_ids(
            _to_line_payloads(files).withColumn("source_file", _batch_name()),
            materialize,
        )
    records = _explode_json_arrays(
        files.unionByName(_list_empty_files(spark, path), allowMissingColumns=True)
    )
    return _with_record_ids(
        materialize(records.withColumn("source_file", _batch_name())), materialize
    )


def watch_sales(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    *,
    json_lines: bool = False,
) -> DataFrame:
    """Stream sales files under ``path`` as ``sales_feed`` rows, treating each file as a separate sales batch.

    An array file that is not a list of objects yields one record with a null payload, so it gets quarantined.
    Lines cannot be numbered in a stream, so JSON Lines records get their ``record_id`` from :func:`assign_line_ids`.
    """
    text_df = build_stream_reader(spark, files_per_batch).text(
        path, wholetext=not json_lines, recursiveFileLookup=True
    )
    files = _with_file_metadata(text_df, path).withColumn(
        "source_file", col("file_name")
    )
    if json_lines:
        return _to_line_payloads(files)
    records = _explode_json_arrays(files).filter("place IS NOT NULL OR NOT readable")
    return records.selectExpr(
        "coalesce(place + 1L, 0) AS record_id", "source_file", "payload"
    )


def assign_line_ids(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign a ``record_id`` to freshly scanned lines, materializing first because positions are nondeterministic."""
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    return _with_record_ids(
        materialize(lines.withColumn("place", position)), materialize
    )


def _with_record_ids(records: DataFrame, materialize: Materializer) -> DataFrame:
    """Add a ``record_id`` that increases within each batch in file, block and position order."""
    blocks = records.select("source_file", "file_name", "block").distinct()
    block_index = (
        row_number().over(
            Window.partitionBy("source_file").orderBy("file_name", "block")
        )
        - 1
    )
    later_blocks = materialize(
        blocks.select("file_name", "block", block_index.alias("number")).filter(
            "number > 0"
        )
    )
    with_block_index = join_dimension(
        records, later_blocks, ["file_name", "block"], spread_by="place"
    )
    record_id = expr(
        f"shiftleft(bigint(coalesce(number, 0)), {_POSITION_BITS}) + place"
    )
    return with_block_index.withColumn("record_id", record_id).drop("block", "number")


def _to_line_payloads(files: DataFrame) -> DataFrame:
    return files.filter("trim(text) <> ''").withColumnRenamed("text", "payload")


def _explode_json_arrays(files: DataFrame) -> DataFrame:
    has_no_nulls = "forall(value, item -> item IS NOT NULL)"
    is_object_array = parse_strict(
        "text", "array<struct<transaction_id: string>>", has_no_nulls
    )
    flagged = evaluate_once(files, "readable", is_object_array.eqNullSafe(True))
    payloads_expr = "IF(readable, from_json(text, 'array<string>'), NULL)"
    return flagged.selectExpr(
        "* EXCEPT (text)", f"posexplode_outer({payloads_expr}) AS (place, payload)"
    )


def _with_file_metadata(
    text_df: DataFrame, landing_path: str, *extra_cols: Column
) -> DataFrame:
    """Select each row's ``text`` with its relative ``file_name`` and the start offset of its file ``block``."""
    name = _relative_path(
        text_df.sparkSession, landing_path, _url_decode(col("_metadata.file_path"))
    )
    block = col("_metadata.file_block_start")
    return text_df.select(
        name.alias("file_name"),
        block.alias("block"),
        expr(f"{_TEXT_WITHOUT_BOM} AS text"),
        *extra_cols,
    )


def _list_empty_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """List the names of zero-byte files, which Spark's file scans skip."""
    rows = [
        {"path": path}
        for path in FileSystem(spark, landing_path).empty_files(landing_path)
    ]
    paths_df = literal_table(spark, rows, {"path": "string"})
    return paths_df.select(
        _relative_path(spark, landing_path, col("path")).alias("file_name")
    )


def _relative_path(spark: SparkSession, landing_path: str, path: Column) -> Column:
    """Make ``path`` relative to the part of ``landing_path`` before any wildcard, batch partition or file name."""
    segments = (
        re.sub(
            _SCHEME_AND_HOST,
            "",
            FileSystem(spark, landing_path).qualified(landing_path),
        )
        .rstrip("/")
        .split("/")
    )
    depth = len(
        list(
            takewhile(lambda segment: not _WILDCARD_OR_BATCH.search(segment), segments)
        )
    )
    return regexp_replace(path, f"{_SCHEME_AND_HOST}([^/]*/){{0,{depth}}}", "")


def _batch_name() -> Column:
    """Return the parent path plus the partition value for files in a batch partition, otherwise ``file_name``."""
    partition_pattern = f"(?s)^(.*/|){BATCH_PARTITION_PREFIX}([^/]*)/[^/]*$"
    parent_path, partition_value = (
        regexp_extract("file_name", partition_pattern, group) for group in (1, 2)
    )
    name = col("file_name")
    return when(
        name.rlike(partition_pattern), concat(parent_path, _url_decode(partition_value))
    ).otherwise(name)


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
