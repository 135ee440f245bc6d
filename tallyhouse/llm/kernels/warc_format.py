"""Serialize and parse WARC 1.1 (ISO 28500) records, writing each record as a separate gzip member."""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import quote

# WARC headers that map to dedicated columns.
HEADER_COLUMNS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Date": "date",
    "WARC-Target-URI": "target_uri",
    "WARC-Payload-Digest": "payload_digest",
    "WARC-Profile": "profile",
    "WARC-Refers-To": "refers_to",
    "WARC-Refers-To-Target-URI": "refers_to_uri",
    "WARC-Refers-To-Date": "refers_to_date",
    "Content-Type": "content_type",
    "Page-ID": "page_id",
}

_COLUMN_BY_HEADER = {
    header.lower(): column for header, column in HEADER_COLUMNS.items()
}
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or malformed, or a record does not match its headers."""


def pack_record(record: Mapping[str, Any], compression_level: int) -> bytes:
    """Serialize and gzip a record, recomputing its length and block digest. The output always ends in a zero byte."""
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    headers = {
        header: record[column]
        for header, column in HEADER_COLUMNS.items()
        if record[column] is not None
    }
    headers |= {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{header}: {value}" for header, value in headers.items()),
        *(record["other_headers"] or ()),
    ]
    header_text = "".join(
        _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line) + "\r\n"
        for line in lines
    )
    member = gzip.compress(
        b"".join([header_text.encode(), b"\r\n", block, b"\r\n\r\n"]),
        compression_level,
        mtime=0,
    )
    # A member ends with the high byte of its uncompressed size. If that is nonzero (16 MiB+), append an empty member.
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def unpack_records(archive: bytes) -> Iterator[dict[str, Any]]:
    """Yield the records of an uncompressed or gzip-compressed archive."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else io.BytesIO(archive)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError(f"a record starts with {line[:20]!r}")
    except (EOFError, OSError, ValueError, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def _read_record(stream: io.BufferedIOBase) -> dict[str, Any]:
    lines: list[str] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        lines.append(
            f"{lines.pop()} {line.lstrip()}" if lines and line[0] in " \t" else line
        )
    record = {"other_headers": []}
    framing = {"content-length": "", "warc-block-digest": ""}
    for line in lines:
        name, _, value = line.partition(":")
        if name.lower() in _COLUMN_BY_HEADER:
            record[_COLUMN_BY_HEADER[name.lower()]] = value.strip(" \t")
        elif name.lower() in framing:
            framing[name.lower()] = value.strip()
        else:
            record["other_headers"].append(line)
    if "page_id" in record:
        record["page_id"] = int(record["page_id"])

    block = stream.read(int(framing["content-length"]))
    digest = re.fullmatch("sha256:([0-9a-f]{64})", framing["warc-block-digest"])
    if len(block) != int(framing["content-length"]) or (
        digest and digest[1] != hashlib.sha256(block).hexdigest()
    ):
        raise ValueError(
            f"the block of {record.get('record_id')} is cut off or altered"
        )
    payload_offset = 0
    if record.get("content_type", "").startswith("application/http"):
        blank_line = _END_OF_HTTP_HEADERS.search(block)
        payload_offset = blank_line.end() if blank_line else len(block)
    return record | {
        "http_headers": block[:payload_offset],
        "payload": block[payload_offset:],
    }
