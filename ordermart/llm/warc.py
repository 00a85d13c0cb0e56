"""Read and write WARC archives of web pages through a table of payload chunks.

A record can be too large for a single row, so payloads move between Spark and the archives as rows
with a record id, a chunk number and a size-limited chunk of data. On read, each row carries the
running payload digest, so a record's last row has the digest of the full payload.

Tasks open archives with ``pyarrow.fs``, so a folder can be any URI it supports on the executors.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.runtime import repartition_by_keys, limit_arrow_batch_size
from ordermart.llm.warc_format import RECORD_END, CorruptArchiveError, read_chunks
from ordermart.operators.joins import Lookup, lookup
from ordermart.sources.files import Folder
from ordermart.sources.scratch import Scratch, materialize

CHUNK_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_GZIP_LEVEL = 1
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the ``archive`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response
    record and the rest get revisit records. Each record is a separate gzip member. Archives become
    visible only when complete; the result omits any that a lost task finished but never reported.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Line breaks in a url
    are percent-encoded. Null ids sort last. Duplicate rows are written as identical records.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    timestamp = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = _build_records(pages)
    with Scratch(spark) as scratch:
        metadata = scratch.keep(records.drop("payload"))
        originals = scratch.keep(
            _find_revisit_targets(metadata.where(F.col("size") >= min_revisit_bytes))
        )
        records = lookup(
            records, Lookup(originals, ["digest"], "left"), keys_from=metadata
        )
        write_partition = partial(
            _write_archives, Folder(spark, folder).path, archive_bytes
        )
        chunks = _record_chunks(records, timestamp, chunk_bytes)
        return materialize(
            chunks.mapInArrow(write_partition, "archive string, records long")
        )


def find_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``archive`` paths of plain and gzipped WARC files in a folder or matching a glob."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select(F.col("path").alias("archive"))


def read_warc_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read each ``archive`` into rows holding at most ``chunk_bytes`` of payload ``data``.

    Rows also have ``record_id``, ``chunk_no`` (from 0), ``is_last``, the record's ``headers`` keyed
    by lower-case name, ``bytes_so_far`` and ``digest_so_far``. A corrupt archive fails the job.
    """
    paths = repartition_by_keys(archives.select("archive").dropna(), "archive")
    return paths.mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )


def describe_pages(chunks: DataFrame) -> DataFrame:
    """Return the page id, url, record type, payload size and digest of each response and revisit.

    Size and digest are computed from the bytes read. A revisit inherits them from its response,
    whose page id is in ``refers_to``; all three are null if the response is not in ``chunks``.
    """

    def get_header(name: str) -> Column:
        return F.try_element_at("headers", F.lit(name))

    is_page = get_header("warc-type").isin("response", "revisit")
    records = chunks.where(F.col("is_last") & is_page).select(
        get_header("page-id").try_cast("long").alias("page_id"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-target-uri").alias("url"),
        F.nvl(get_header("warc-refers-to"), F.col("record_id")).alias("holder"),
        F.struct("page_id", "bytes_so_far", "digest_so_far").alias("payload"),
    )
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    payloads = responses.groupBy("holder").agg(F.min("payload").alias("payload"))
    revisits = records.where("record_type = 'revisit'").drop("payload")
    revisits = lookup(revisits, Lookup(payloads, ["holder"], "left"))
    return responses.unionByName(revisits).selectExpr(
        "page_id",
        "payload.bytes_so_far AS payload_bytes",
        "payload.digest_so_far AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', payload.page_id, NULL) AS refers_to",
        "url",
    )


def _build_records(pages: DataFrame) -> DataFrame:
    payload = F.nvl(F.col("html"), F.lit("")).cast("binary")
    url = F.nvl(F.col("url"), F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    records = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    records = records.withColumns(
        {"size": F.length("payload"), "digest": F.sha2("payload", 256)}
    )
    # Derive a UUIDv8 from the content, so task retries write the same record ids.
    record_hash = F.sha2(F.concat_ws(" ", "digest", "page_id", "url"), 256)
    pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    replacement = "<urn:uuid:$1-$2-8$3-8$4-$5>"
    return records.withColumn(
        "record_id", F.regexp_replace(record_hash, pattern, replacement)
    )


def _find_revisit_targets(records: DataFrame) -> DataFrame:
    """Return the record with the smallest page id for each duplicated ``digest``."""
    first = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id", "url")
    )
    groups = records.groupBy("digest").agg(
        first.alias("original"), F.count("*").alias("records")
    )
    return groups.where("records > 1").drop("records")


def _record_chunks(records: DataFrame, timestamp: str, chunk_bytes: int) -> DataFrame:
    """Split each record into consecutive chunks. The first carries the headers in ``head``."""
    is_revisit = F.nvl(F.col("original.record_id") != F.col("record_id"), F.lit(False))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_header = _header_block("HTTP/1.1 200 OK", http_fields)
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("size"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": timestamp,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, timestamp),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + stored_bytes,
    }
    header = F.concat(_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(stored_bytes - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    chunk_size = F.least(stored_bytes, F.lit(chunk_bytes))
    parts = F.transform(
        offsets, lambda offset: F.substring("payload", offset + 1, chunk_size)
    )
    chunked = records.select(
        "record_id",
        header.alias("head"),
        F.size(offsets).alias("chunks"),
        parts.alias("parts"),
    )
    return chunked.select(
        "*", F.posexplode("parts").alias("chunk_no", "data")
    ).selectExpr(
        "record_id",
        "chunk_no",
        "chunk_no = chunks - 1 AS is_last",
        "if(chunk_no = 0, head, X'') AS head",
        "data",
    )


def _header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block terminated by a blank line, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _locate(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_archives(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(
        zip(
            *(batch[name].to_pylist() for name in ("head", "data", "is_last")),
            strict=True,
        )
        for batch in batches
    )
    fs, path = _locate(folder)
    for archive_no, first_chunk in zip(count(), chunks):
        name = f"part-{TaskContext.get().partitionId():05}-{archive_no:03}-{uuid4().hex}.warc.gz"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/.{name}", None, _BATCH_BYTES) as stream:
            n_records = _write_records(
                stream, chain([first_chunk], chunks), archive_bytes
            )
        fs.move(f"{path}/.{name}", f"{path}/{name}")
        yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [n_records]})


def _write_records(
    stream: pa.NativeFile, chunks: Iterable[tuple], archive_bytes: int
) -> int:
    """Write complete records until ``archive_bytes`` is reached, and return the record count."""
    n_records, bytes_written, compressor = 0, 0, None
    for header, data, is_last in chunks:
        compressor = compressor or zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
        bytes_written += stream.write(
            compressor.compress(header) + compressor.compress(data)
        )
        if is_last:
            bytes_written += stream.write(
                compressor.compress(RECORD_END) + compressor.flush()
            )
            n_records, compressor = n_records + 1, None
            if bytes_written >= archive_bytes:
                break
    return n_records


def _read_archives(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in (path for batch in batches for path in batch["archive"].to_pylist()):
        fs, path = _locate(archive)
        with io.BufferedReader(fs.open_input_stream(path), _BATCH_BYTES) as stream:
            try:
                for chunk in read_chunks(stream, chunk_bytes):
                    rows.append((archive, *chunk))
                    buffered_bytes += len(chunk.data) + sum(
                        map(len, chunk.headers.values())
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield _to_record_batch(rows)
                        rows, buffered_bytes = [], 0
            except (CorruptArchiveError, OSError) as error:
                raise CorruptArchiveError(
                    f"{archive} cannot be read. {error}"
                ) from error
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), _CHUNK_SCHEMA)
