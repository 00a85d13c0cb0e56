"""Parse WARC 1.1 records (ISO 28500) from a stream without buffering whole records in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains a malformed record."""


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the running size and SHA-256 including this chunk."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record's payload chunks, skipping HTTP headers. An empty payload has one chunk."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(
                f"Expected a WARC record, found {version[:40]!r}."
            )
        headers = _parse_fields(_read_header_lines(stream, _MAX_HEADER_BYTES))
        record_id = headers.get("warc-record-id")
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"Record {record_id} states no length.")
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            remaining -= sum(
                map(len, _read_header_lines(stream, min(remaining, _MAX_HEADER_BYTES)))
            )

        digest, size = hashlib.sha256(), remaining
        for chunk_no in count():
            data = _read_exact(stream, min(remaining, chunk_bytes), record_id)
            digest.update(data)
            remaining -= len(data)
            yield Chunk(
                record_id,
                chunk_no,
                not remaining,
                headers,
                data,
                size - remaining,
                digest.hexdigest(),
            )
            if not remaining:
                break
        if _read_exact(stream, len(RECORD_END), record_id) != RECORD_END:
            raise CorruptArchiveError(f"Record {record_id} is longer than it states.")


def _read_exact(stream: BinaryIO, size: int, record_id: str | None) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError(f"Record {record_id} is cut off.")
    return data


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most ``max_bytes``."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if not line.rstrip(b"\r\n"):
            break
    return lines


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields, keyed by lower-case name. Leading whitespace marks a continuation line."""
    fields: dict[str, str] = {}
    name = None
    for line in (line.decode(errors="replace").rstrip("\r\n") for line in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t")
        elif line:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t")
    return fields
