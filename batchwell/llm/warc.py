"""Write and read web archives (WARC 1.1) with payload deduplication.

Each record is a separate gzip member, so an index can address it by offset. Each task streams one archive to a
temporary file and renames it on completion. A retried task writes to the same final path, so retries do not duplicate
records; at worst, a lost executor leaves behind an orphaned ``.open`` file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, islice
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, sha1, struct, unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from batchwell.folders import StoragePath, resolve_arrow_path
from batchwell.functions.times import instant
from batchwell.llm.texts import limit_arrow_batch_size, text_or_empty
from batchwell.operators.joins import join_on
from batchwell.scratch import materialize, release_materialized

MIN_REVISIT_BYTES = 1000

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_READ_BUFFER_BYTES = 16 << 10
_RECORD_BATCH_SIZE = 256
_HEADER_TERMINATOR = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
# The profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "record_offset": pa.int64(),
        "record_bytes": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; return each new ``archive`` and its ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page id is written as the
    response and the others as revisits of it. The record date is the ``fetched_at`` timestamp if present, otherwise
    ``crawled_at``. Null html becomes an empty payload, and a null or empty URL is written as ``about:blank``. Null ids
    sort lowest. Duplicate rows are each written, and empty input produces no archives.
    """
    limit_arrow_batch_size(pages.sparkSession)
    html = text_or_empty("html").cast("binary")
    fetched_at_cols = (
        [col("fetched_at")] if ("fetched_at", "timestamp") in pages.dtypes else []
    )
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        text_or_empty("url").cast("binary").alias("url"),
        unix_micros(coalesce(*fetched_at_cols, instant(crawled_at))).alias("micros"),
        sha1(html).alias("digest"),
        octet_length(html).alias("size"),
        html.alias("payload"),
    )
    dedup_candidates = materialize(
        captures.where(col("size") >= min_revisit_bytes).drop("payload")
    )
    originals = dedup_candidates.groupBy("digest").agg(
        F.max(struct("page_id", "url", "micros")).alias("original")
    )
    with_original = join_on(dedup_candidates, originals, ["digest"])
    revisits = materialize(
        with_original.where(~col("page_id").eqNullSafe(col("original.page_id")))
    )
    join_keys = ["page_id", "digest"]
    responses = join_on(
        captures, revisits.select(*join_keys), join_keys, "anti", nulls_match=True
    )

    prefix = f"{StoragePath(pages.sparkSession, output_dir).qualified_path}/{uuid.uuid4().hex}"
    records = responses.unionByName(revisits, allowMissingColumns=True)
    archives = materialize(
        records.mapInArrow(
            partial(_write_partition, prefix), "archive string, records long"
        )
    )
    release_materialized(dedup_candidates, revisits)
    return archives


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the response and revisit records of each ``archive``, with their offsets. Other record types are skipped.

    ``payload_bytes`` and the SHA-1 ``payload_digest`` describe the full payload, even for a revisit, whose own
    ``payload`` is null. For responses, both are computed on read. A corrupt or truncated archive fails the job.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = archives.select("archive").repartition(num_partitions, "archive")
    return repartitioned.mapInArrow(
        partial(_read_partition, schema), from_arrow_schema(schema)
    )


def _write_partition(
    prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _RECORD_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _RECORD_BATCH_SIZE)
    )
    captures = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    first = next(captures, None)
    if first is None:
        return
    task_context = TaskContext.get()
    archive = f"{prefix}-{task_context.partitionId():06}.warc.gz"
    fs, path = resolve_arrow_path(archive)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{task_context.taskAttemptId()}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record_count, capture in enumerate(chain([first], captures), 1):
            stream.write(zlib.compress(_record(capture), _GZIP_LEVEL, _GZIP_WBITS))
    fs.move(temp_path, path)
    yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _record(capture: dict) -> bytes:
    original = capture["original"]
    digest = capture["digest"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}"
    block = (
        http_header.encode()
        + _HEADER_TERMINATOR
        + (b"" if original else capture["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID"),
                _get_capture_identity(capture, digest),
            )
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "Refers-To-Page-ID",
        )
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            **dict(zip(refers_to_fields, _get_capture_identity(original, digest))),
        }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def _get_capture_identity(
    capture: dict, digest: str
) -> tuple[str, str, str, int | None]:
    """Return the record id, URI, date and page id. The record id is deterministic, so a revisit can reference it."""
    uri = quote(capture["url"], safe=punctuation) or _PLACEHOLDER_URL
    date = f"{pa.scalar(capture['micros'], pa.timestamp('us')).as_py().isoformat()}Z"
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{uri} {date} {capture['page_id']} {digest}"
    )
    return f"<{record_id.urn}>", uri, date, capture["page_id"]


def _read_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for archive in batch["archive"].to_pylist()
        for row in _iter_captures(archive)
    )
    while chunk := list(islice(rows, _RECORD_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _iter_captures(archive: str) -> Iterator[dict]:
    for offset, compressed_size, record in _iter_gzip_members(archive):
        warc_headers, body = _split_headers_and_body(record)
        if not record.startswith(b"WARC/") or len(body) != int(
            warc_headers["content-length"]
        ) + len(_HEADER_TERMINATOR):
            raise ValueError(f"{archive} has no whole record at byte {offset}")
        if warc_headers["warc-type"] not in ("response", "revisit"):
            continue
        http_headers, payload = _split_headers_and_body(
            body[: -len(_HEADER_TERMINATOR)]
        )
        digest = _parse_sha1_digest(warc_headers.get("warc-payload-digest", ""))
        if warc_headers["warc-type"] == "revisit":
            payload = None
            payload_size = _number(http_headers.get("content-length"))
        elif digest in (None, computed_digest := hashlib.sha1(payload).hexdigest()):
            digest = computed_digest
            payload_size = len(payload)
        else:
            raise ValueError(
                f"the payload at byte {offset} of {archive} does not match its digest"
            )
        yield {
            "page_id": _number(warc_headers.get("page-id")),
            "url": warc_headers["warc-target-uri"],
            "fetched_at": datetime.fromisoformat(warc_headers["warc-date"]),
            "record_type": warc_headers["warc-type"],
            "refers_to": _number(warc_headers.get("refers-to-page-id")),
            "payload_bytes": payload_size,
            "payload_digest": digest,
            "archive": archive,
            "record_offset": offset,
            "record_bytes": compressed_size,
            "payload": payload,
        }


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each gzip member in a file."""
    fs, path = resolve_arrow_path(archive)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BUFFER_BYTES):
            decompressor, bytes_read = zlib.decompressobj(_GZIP_WBITS), len(buffer)
            parts = [decompressor.decompress(buffer)]
            while not decompressor.eof:
                if not (chunk := stream.read(_READ_BUFFER_BYTES)):
                    raise ValueError(
                        f"{archive} ends inside the record at byte {offset}"
                    )
                parts.append(decompressor.decompress(chunk))
                bytes_read += len(chunk)
            buffer = decompressor.unused_data
            yield offset, bytes_read - len(buffer), b"".join(parts)
            offset += bytes_read - len(buffer)


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_sha1_digest(header_value: str) -> str | None:
    algorithm, _, value = header_value.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)
