"""Read and write WARC archives, deduplicate payloads into revisit records, and resolve revisits.

Records are rows of ``RECORD_SCHEMA``. Finding the original responses shuffles only headers, keyed by payload digest.
All file I/O uses Spark's built-in readers and writers, so any storage that Spark supports works, and a
retried task never leaves a partial archive behind.
"""

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import text_bytes, sanitize_text
from tallyhouse.llm.kernels.arrays import byte_sizes, iter_chunk_slices
from tallyhouse.llm.kernels.warc_format import (
    HEADER_COLUMNS,
    CorruptArchiveError,
    pack_record,
    unpack_records,
)
from tallyhouse.llm.tasks import CHUNK_BYTES, Batches, map_batches
from tallyhouse.operators.dedup import get_first_per_key
from tallyhouse.operators.joins import join_dimension, split_by_key_hash
from tallyhouse.operators.sizing import can_broadcast
from tallyhouse.session import materialize, workspace
from tallyhouse.sources.filesystem import FileSystem

MIN_SHARED_BYTES = 100
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS.values(), pa.string())
    | {"page_id": pa.int64(), "other_headers": pa.list_(pa.string())}
    | {"http_headers": pa.binary(), "payload": pa.binary()}
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_TYPE = from_arrow_schema(RECORD_SCHEMA)
_ORIGINAL_SORT_KEYS = ("page_id IS NULL", "page_id", "date", "record_id")
_REFERENCES = {
    "refers_to": "record_id",
    "refers_to_uri": "target_uri",
    "refers_to_date": "date",
}
_HEADER_BYTES = 512
_MAX_CONCURRENT_RENAMES = 32


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a WARC response record for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if null. A null URL becomes ``about:blank``. The record ID is
    derived from the row's values, so it is deterministic across runs and identical for duplicate rows.
    """
    payload = text_bytes("html")
    row_hash = md5(
        to_json(struct("page_id", "url", xxhash64(payload).alias("payload")))
    )
    uuid = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    http_header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    values = {
        "record_type": lit("response"),
        "record_id": uuid,
        "date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "target_uri": when(col("url").isNull(), "about:blank").otherwise(
            sanitize_text("url")
        ),
        "content_type": lit("application/http;msgtype=response"),
        "page_id": col("page_id"),
        "http_headers": concat(
            lit(http_header_prefix), length(payload), lit("\r\n\r\n")
        ),
        "payload": payload,
    }
    return pages.select(
        *(
            values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in _RECORD_TYPE
        )
    )


def deduplicate_payloads(
    records: DataFrame, min_bytes: int = MIN_SHARED_BYTES
) -> DataFrame:
    """Replace each duplicate response with a revisit record that refers to the earliest response with that payload.

    Responses are ordered by ``page_id`` (nulls last), date and record ID. Exact duplicates of the earliest row remain
    responses, as do those with payloads under ``min_bytes``. SHA-256 payload digests are recomputed for responses, and
    other record types pass through. Only candidate duplicate payloads are shuffled. Scans ``records`` more than once.
    """
    is_response = col("record_type") == "response"
    digest = when(is_response, concat(lit("sha256:"), sha2(text_bytes("payload"), 256)))
    hashed = records.select(*RECORD_SCHEMA.names).withColumn(
        "payload_digest", coalesce(digest, "payload_digest")
    )

    earliest = expr(
        f"min_by(struct({', '.join(_REFERENCES.values())}), struct({', '.join(_ORIGINAL_SORT_KEYS)}))"
    )
    eligible = hashed.where(is_response & (length(text_bytes("payload")) >= min_bytes))
    headers = eligible.groupBy("payload_digest").agg(
        earliest.alias("original"), count("*").alias("responses")
    )
    originals = materialize(
        headers.where("responses > 1").drop("responses"), "warc-originals"
    )

    if can_broadcast(originals):
        joined = hashed.join(broadcast(originals), "payload_digest", "left")
    else:
        candidates, unmatched = split_by_key_hash(
            hashed,
            xxhash64("payload_digest"),
            originals.select(xxhash64("payload_digest")),
        )
        matched = join_dimension(
            candidates, originals, "payload_digest", spread_by="record_id"
        )
        joined = matched.unionByName(unmatched, allowMissingColumns=True)
    revisit_values = {
        "record_type": lit("revisit"),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "payload": lit(b""),
    }
    revisit_values |= {
        column: col("original")[field] for column, field in _REFERENCES.items()
    }
    is_duplicate = is_response & (col("original.record_id") != col("record_id"))
    return _replace_columns_when(joined, is_duplicate, revisit_values).select(
        *RECORD_SCHEMA.names
    )


def resolve_revisits(
    records: DataFrame, copy_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``copy_columns`` from the earliest response with the same payload digest.

    Adds an ``original`` struct with that response's record ID and page ID. It is null for other record types and
    for revisits with no matching response, which are left unchanged. Scans ``records`` more than once.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    records = records.drop("original")
    revisits = records.where(is_revisit)
    revisit_digests = revisits.select("payload_digest").distinct()
    response_columns = "payload_digest", "page_id", "date", "record_id", *copy_columns
    responses = records.where("record_type = 'response'").select(*response_columns)
    earliest = get_first_per_key(
        responses.join(revisit_digests, "payload_digest", "left_semi"),
        ["payload_digest"],
        _ORIGINAL_SORT_KEYS,
    )
    originals = earliest.select(
        "payload_digest",
        struct("record_id", "page_id", *copy_columns).alias("original"),
    )

    joined = join_dimension(
        revisits,
        materialize(originals, "warc-responses"),
        "payload_digest",
        spread_by="record_id",
    )
    resolved = _replace_columns_when(
        joined,
        col("original").isNotNull(),
        {name: col("original")[name] for name in copy_columns},
    )
    resolved = resolved.withColumn(
        "original", col("original").dropFields(*copy_columns)
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def write_archives(
    records: DataFrame,
    output_dir: str,
    *,
    records_per_file: int = 10_000,
    compression_level: int = 3,
) -> None:
    """Write records as ``*.warc.gz`` files to a new directory. Control characters in headers are percent-encoded."""

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunk_slices(byte_sizes(batch["payload"]), CHUNK_BYTES):
                members = [
                    pack_record(record, compression_level)[:-1]
                    for record in batch[chunk].to_pylist()
                ]
                yield pa.record_batch({"member": members})

    # Spark's text writer copies row bytes verbatim and appends a separator, which restores the gzip member's last byte.
    members = map_batches(
        records.select(*RECORD_SCHEMA.names), serialize_batches, "member binary"
    )
    members.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", records_per_file
    ).text(output_dir, lineSep="\0")
    _rename_to_warc(FileSystem(records.sparkSession, output_dir), output_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under a directory. A corrupt file raises an error with its path.

    Each file's raw bytes are loaded by one task, which limits files to 2 GB. Records are parsed as a stream.
    """

    def parse_batches(batches: Batches) -> Batches:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    for chunk in _chunk_records(unpack_records(content.as_py())):
                        yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return map_batches(
        files.select("path", "content"), parse_batches, _RECORD_TYPE.toDDL()
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = MIN_SHARED_BYTES
) -> None:
    """Rewrite the archives of one or more crawls so that each payload is stored once, in its earliest response.

    Existing revisits are resolved first so that they refer to the new originals. Unresolved revisits are copied as is.
    """
    with workspace(spark, "warc") as checkpoint:
        resolved = resolve_revisits(checkpoint(read_archives(spark, source)))
        response_values = {"record_type": lit("response")} | dict.fromkeys(
            ["profile", *_REFERENCES], lit(None)
        )
        write_archives(
            deduplicate_payloads(
                _replace_columns_when(
                    resolved, col("original").isNotNull(), response_values
                ),
                min_bytes,
            ),
            target,
        )


def _rename_to_warc(fs: FileSystem, directory: str) -> None:
    """Rename the text writer's ``.txt`` files to ``.warc.gz``. Renames block on storage I/O, so run them concurrently."""

    def rename_file(name: str) -> None:
        if not fs.rename(
            f"{directory}/{name}", f"{directory}/{name.removesuffix('.txt')}.warc.gz"
        ):
            raise OSError(f"Cannot give {directory}/{name} its final name")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_file,
                (name for name in fs.children(directory) if name.endswith(".txt")),
            )
        )


def _replace_columns_when(
    df: DataFrame, condition: Column, values: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def _chunk_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, size_bytes = [], 0
    for record in records:
        chunk.append(record)
        size_bytes += len(record["payload"]) + _HEADER_BYTES
        if size_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, size_bytes = [], 0
    if chunk:
        yield chunk
