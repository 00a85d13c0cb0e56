"""Round-trip and parsing tests for WARC archives. Pages and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import io
import tracemalloc
from collections import defaultdict
from hashlib import sha256

import pytest

from ordermart.llm import warc
from ordermart.llm.queries import archived_pages
from ordermart.llm.warc_format import CorruptArchiveError, read_chunks
from tests.llm.corpora import (
    make_text,
    read_stored_rows,
    normalize_rows,
    with_conflicting_columns,
)

RECORD = b"WARC/1.0\r\nWARC-Type: resource\r\nX: a\r\n b\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    *[
        (5, "http://a.example", "é" * 50),
        (3, None, "é" * 50),
        (None, "http://b.example", "é" * 50),
    ],
    *[
        (6, "http://c.example", "x" * 99),
        (7, "http://c.example", "x" * 99),
        (8, "", None),
    ],
    *[(9, "http://d.example\r\nWARC-Type: revisit", RECORD.decode() * 3)] * 2,
    *[
        (10, "http://ü.example", make_text(100_000, "large")),
        (11, "http://e.example", ""),
    ],
]


def make_pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def expected_records(rows: list[tuple]) -> list[tuple]:
    page_ids_by_html = defaultdict(list)
    for page_id, _, html in rows:
        page_ids_by_html[html].append(page_id)
    results = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(page_ids_by_html[html], key=lambda x: (x is None, x or 0))
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and page_id != canonical_id
            else ("response", None)
        )
        results.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    return results


def test_round_trip_in_chunks(spark, tmp_path, no_broadcast):
    archive_dir = str(tmp_path / "my archives")
    written_df = warc.write_warc(
        make_pages(spark, PAGES), archive_dir, chunk_bytes=33, archive_bytes=400
    )
    archives_df = warc.find_archives(spark, archive_dir)
    assert archives_df.count() == written_df.count() > 1
    chunks_df = warc.read_warc_chunks(archives_df, chunk_bytes=50_000)
    actual = warc.describe_pages(chunks_df).drop("url").collect()
    assert normalize_rows(actual) == normalize_rows(expected_records(PAGES))

    payload = b""
    for chunk in (
        chunks_df.filter("headers['page-id'] = 10").orderBy("chunk_no").collect()
    ):
        assert chunk.chunk_no * 50_000 == len(payload)
        payload += chunk.data
        assert chunk.bytes_so_far == len(payload)
        assert chunk.digest_so_far == sha256(payload).hexdigest()
    assert payload.decode() == PAGES[-2][2]


def test_writes_standard_warc_record_layout(spark, tmp_path):
    warc.write_warc(make_pages(spark, [(1, "http://a.example", "<p>")]), str(tmp_path))
    (archive,) = tmp_path.iterdir()
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n<p>\r\n\r\n"
    )


def test_streams_large_record_with_bounded_memory():
    size = 20 << 20
    stream = io.BytesIO(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (size, bytes(size))
    )
    tracemalloc.start()
    bytes_read = sum(len(chunk.data) for chunk in read_chunks(stream, 1 << 16))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak < 1 << 20


def test_reads_records_from_other_writers():
    first, second = read_chunks(io.BytesIO(RECORD * 2), 100)
    assert first == second and (first.data, first.headers["x"]) == (b"hello", "a b")


@pytest.mark.parametrize(
    "damaged",
    [RECORD[:-7], RECORD[:20], b"junk" + RECORD, RECORD.replace(b": 5", b": 4")],
)
def test_corrupt_archive_raises_error(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(damaged), 100))


def test_handles_empty_input(spark, tmp_path):
    archives_df = warc.write_warc(make_pages(spark, []), str(tmp_path))
    assert warc.describe_pages(warc.read_warc_chunks(archives_df)).collect() == []


def test_sample_pages_round_trip(spark, sample):
    expected = expected_records(
        read_stored_rows(sample, "pages", "page_id", "url", "html")
    )
    assert normalize_rows(
        archived_pages(spark, sample).drop("url").collect()
    ) == normalize_rows(expected)
