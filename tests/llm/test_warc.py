"""Tests for WARC round trips and the revisit query against its reference SQL. All pages and records are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from tallyhouse.llm import warc
from tallyhouse.llm.kernels.warc_format import (
    CorruptArchiveError,
    pack_record,
    unpack_records,
)
from tallyhouse.llm.queries import WARC_REVISITS_SQL, warc_revisits
from tests.llm.support import sort_rows, edge_case_texts, generate_text, table
from tests.support.compare import assert_matches_sql

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)
# A payload that contains what looks like a WARC record boundary.
EDGE_CASE_PAYLOAD = "é" * 50 + "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
ROWS = [
    *(
        (page_id, f"http://shop.example/{page_id}", html)
        for page_id, html in edge_case_texts(100)
    ),
    *((page_id, None, EDGE_CASE_PAYLOAD) for page_id in (None, *range(60, 20, -1))),
    *(
        (
            page_id,
            "http://shop.example/a\r\nWARC-Type: request",
            "x" * (99 + page_id % 2),
        )
        for page_id in range(4)
    ),
    *(
        (page_id, "http://shop.example/löng", generate_text(0, 200_000))
        for page_id in (8, 7)
    ),
]


def make_third_party_record(
    record_type: str, name: str, digest: str, block: bytes
) -> bytes:
    """Build a WARC record as a third-party crawler might write it."""
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI: http://{name}.example/\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        "WARC-IP-Address:\r\n 192.0.2.1\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_revisits_match_reference_sql(sieving_cluster, tmp_path, rows):
    table(sieving_cluster, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        warc_revisits(sieving_cluster, str(tmp_path)), WARC_REVISITS_SQL, str(tmp_path)
    )


def test_revisits_match_reference_sql_on_sample_data(spark, sample_location):
    assert_matches_sql(
        warc_revisits(spark, sample_location), WARC_REVISITS_SQL, sample_location
    )


def test_deduplicated_archives_round_trip_with_task_retries(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    archive_dir = tmp_path / "archives"
    records_df = warc.deduplicate_payloads(
        warc.build_response_records(table(spark, ROWS, PAGE_SCHEMA), CAPTURED_AT)
    )
    warc.write_archives(
        records_df.mapInArrow(fail_on_first_attempt, records_df.schema),
        str(archive_dir),
        records_per_file=10,
    )

    gzip_members = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            gzip_members.append(
                (decompressor := zlib.decompressobj(wbits=31)).decompress(remaining)
            )
            remaining = decompressor.unused_data
    assert len(gzip_members) == len(ROWS)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in gzip_members
    )
    assert sum(EDGE_CASE_PAYLOAD.encode() in member for member in gzip_members) == 1

    resolved = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir))
    ).collect()
    expected = [(page_id, html or "") for page_id, _, html in ROWS]
    assert sort_rows(
        (record.page_id, record.payload.decode()) for record in resolved
    ) == sort_rows(expected)
    revisit = next(record for record in resolved if record.page_id == 3)
    assert (revisit.refers_to, revisit.original.page_id) == (
        revisit.original.record_id,
        1,
    )
    assert (revisit.profile, revisit.refers_to_date) == (
        warc.IDENTICAL_PAYLOAD_PROFILE,
        "2025-03-01T12:00:00Z",
    )
    assert revisit.target_uri == "http://shop.example/a%0D%0AWARC-Type: request"


def test_deduplicate_archives_merges_crawls_and_updates_headers(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    payload = bytes(range(256))
    (tmp_path / "crawls/later").mkdir(parents=True)
    (tmp_path / "crawls/first.warc").write_bytes(
        make_third_party_record("response", "a", "ONE", http_header + payload)
    )
    later_crawl = [
        ("response", "b", "TWO", http_header + payload),
        ("revisit", "c", "TWO", http_header),
        ("revisit", "d", "LOST", http_header),
    ]
    later_crawl.append(("request", "e", "NONE", b"GET / HTTP/1.1\r\n\r\n"))
    (tmp_path / "crawls/later/x.warc.gz").write_bytes(
        b"".join(gzip.compress(make_third_party_record(*row)) for row in later_crawl)
    )

    warc.deduplicate_archives(spark, str(tmp_path / "crawls"), str(tmp_path / "merged"))
    merged = (
        warc.read_archives(spark, str(tmp_path / "merged"))
        .orderBy("record_id")
        .collect()
    )
    assert [
        (row.record_type, row.refers_to, row.payload_digest[:5], bytes(row.payload))
        for row in merged
    ] == [
        ("response", None, "sha25", payload),
        ("revisit", "<urn:a>", "sha25", b""),
        ("revisit", "<urn:a>", "sha25", b""),
        ("revisit", None, "sha1:", b""),
        ("request", None, "sha1:", b""),
    ]
    assert all(row.other_headers == ["WARC-IP-Address: 192.0.2.1"] for row in merged)


def test_large_record_ends_with_separator_and_corruption_raises():
    record = dict.fromkeys(warc.RECORD_SCHEMA.names) | {
        "record_type": "resource",
        "payload": b"ab" * (9 << 20),
    }
    packed = pack_record(record, compression_level=1)
    assert packed[-1] == 0
    assert [unpacked["payload"] for unpacked in unpack_records(packed)] == [
        record["payload"]
    ]
    decompressed = gzip.decompress(packed)
    for corrupted in (
        packed[:5000],
        decompressed[:5000],
        decompressed.replace(b"abababab", b"abababaa", 1),
        b"<html>",
    ):
        with pytest.raises(CorruptArchiveError):
            list(unpack_records(corrupted))
