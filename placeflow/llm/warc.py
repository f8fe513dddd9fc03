"""Read and write WARC 1.1 archives as DataFrames of payload chunks.

Each record has one row per chunk, keyed by ``record_id`` and ``chunk_no``. Python never holds a full
payload in memory: chunks are streamed through compression or decompression, and the digest is updated
incrementally. Tasks open files through Arrow, so the folder can be on any shared file system that
Arrow supports.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from placeflow.llm.batches import Batches, split_batches, use_small_batches
from placeflow.relational.joins import repartition_for_fanout, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.relational.membership import anti_join
from placeflow.storage.files import resolve_arrow_path, qualify_path
from placeflow.storage.scratch import keeps_only_result, materialize

CHUNK_BYTES = 1 << 20
FILE_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
MAX_HEADER_LINE_BYTES = 1 << 20
COMPRESSION_LEVEL = 4
# WARC extension header that links a record to its source row.
PAGE_ID_HEADER = "Page-ID"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_ESCAPES = {code: f"%{code:02X}" for code in (*range(33), 127)}
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


@keeps_only_result
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each ``file`` with its ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID
    becomes a response record and the others become revisit records that refer to it. Each record is a
    separate gzip member. Null HTML is written as an empty payload, and a missing URL as ``about:blank``.
    A row with a null ID is always a response and is never referenced. Duplicate rows are each written,
    with the same record ID. Large pages are not truncated: each is a single value in Spark and is
    streamed to the writer in chunks.

    Each file gets a unique name and is moved to its final path only when complete. Task retries after
    executor loss can leave orphaned files with duplicate records, so use the returned manifest rather
    than a folder listing to identify the run's output.
    Extra columns are ignored regardless of their names, and empty input produces no files.
    """
    use_small_batches(pages.sparkSession)
    payloads = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    ).selectExpr(
        "*", "CAST(length(payload) AS bigint) AS size", "sha2(payload, 256) AS digest"
    )
    eligible = materialize(
        payloads.where(f"page_id IS NOT NULL AND size >= {min_revisit_bytes}").drop(
            "payload"
        )
    )
    originals = aggregate(
        eligible,
        ["digest"],
        "min(struct(page_id, url)) AS original",
        "count(*) AS copies",
    )
    revisits = skew_join(
        eligible,
        materialize(originals.where("copies > 1").drop("copies")),
        ["digest"],
        "inner",
    )
    revisits = materialize(revisits.where("page_id <> original.page_id"))

    offsets_expr = f"sequence(0L, greatest(size - 1, 0L), {chunk_bytes})"
    chunks_expr = f"transform({offsets_expr}, skipped -> substring(payload, CAST(skipped + 1 AS int), {chunk_bytes}))"
    responses = anti_join(payloads, revisits, ["page_id", "digest"]).selectExpr(
        "* EXCEPT (payload)", f"posexplode({chunks_expr}) AS (chunk_no, chunk)"
    )
    records = responses.selectExpr(
        "*", f"(chunk_no + 1L) * {chunk_bytes} >= size AS is_last"
    ).unionByName(
        revisits.selectExpr("*", "0 AS chunk_no", "X'' AS chunk", "true AS is_last"),
        allowMissingColumns=True,
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, qualify_path(pages.sparkSession, folder), date, file_bytes
    )
    return records.mapInArrow(write_partition, "file string, records bigint")


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the record payloads of each plain or gzipped ``file`` as chunks of at most ``chunk_bytes``.

    Each row has ``file``, ``record_id``, ``chunk_no`` and ``chunk``, plus the cumulative payload length
    and SHA-256 as ``bytes_so_far`` and ``digest_so_far``. Every record has a final row flagged ``is_last``,
    which also holds the ``headers`` with lowercase keys. The payload of an HTTP message is its body.
    A truncated or invalid archive raises an error that includes the file name.
    Null file names and extra columns are ignored, and empty input produces no rows.
    """
    repartitioned = repartition_for_fanout(
        files.select("file").where("file IS NOT NULL"), ["file"]
    )
    return repartitioned.mapInArrow(
        partial(_read_files, chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarize ``read_chunks`` output as one row per record, resolving revisits to their original records.

    Returns ``record_id``, ``record_type``, ``url``, ``page_id``, ``payload_bytes`` and ``payload_digest``
    (computed from the full payload), ``refers_to`` (a revisit's original page ID) and ``intact`` (whether
    the computed digest matches the declared one). The last four are null for a revisit whose original
    is missing from the input. Extra columns are ignored, and empty input produces no rows.
    """
    records = chunks.where("is_last").selectExpr(
        "record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        f"try_cast(headers['{PAGE_ID_HEADER.lower()}'] AS bigint) AS page_id",
        "headers['warc-payload-digest'] AS declared",
        "headers['warc-refers-to'] AS original_id",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
    )
    records = materialize(records)
    non_revisits = records.where("record_type IS DISTINCT FROM 'revisit'")
    originals = non_revisits.selectExpr(
        "record_id AS original_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = skew_join(revisits, originals.distinct(), ["original_id"])
    return non_revisits.unionByName(
        resolved_revisits, allowMissingColumns=True
    ).selectExpr(
        "* EXCEPT (declared, original_id)",
        "IF(startswith(declared, 'sha256:'), declared = 'sha256:' || payload_digest, NULL) AS intact",
    )


def _write_files(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    """Write a partition's chunks to WARC files, rolling over between records once ``file_bytes`` is reached.

    Each record's chunks arrive consecutively because there is no shuffle after chunking.
    """
    rows = (
        row for batch in split_batches(batches, "chunk") for row in batch.to_pylist()
    )
    file_system, path = resolve_arrow_path(folder)
    for first_row in rows:
        name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}.open", compression=None, buffer_size=1 << 20
        ) as file:
            for row in chain([first_row], rows):
                if row["chunk_no"] == 0:
                    compressor = zlib.compressobj(
                        COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS
                    )
                    file.write(compressor.compress(_build_record_header(row, date)))
                file.write(compressor.compress(row["chunk"]))
                if row["is_last"]:
                    file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                    record_count += 1
                    if file.tell() >= file_bytes:
                        break
        file_system.move(f"{path}/{name}.open", f"{path}/{name}")
        yield pa.record_batch({"file": [f"{folder}/{name}"], "records": [record_count]})


def _build_record_header(row: dict, date: str) -> bytes:
    """Build the WARC record header and the HTTP header that starts its content block."""

    def get_target_uri(page: dict) -> str:
        return (page["url"] or "about:blank").translate(_URI_ESCAPES)

    def build_record_id(page: dict) -> str:
        name = f"{get_target_uri(page)} {page['page_id']} {row['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = row["original"]
    http_header = _HTTP_HEADER_TEMPLATE.format(row["size"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(row),
        "WARC-Date": date,
        "WARC-Target-URI": get_target_uri(row),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        PAGE_ID_HEADER: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original else row["size"]),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": get_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n{http_header}".encode()


def _read_files(chunk_bytes: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        file_system, path = resolve_arrow_path(file)
        with io.BufferedReader(
            file_system.open_input_stream(path, compression=None), 1 << 20
        ) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if raw.peek(2).startswith(b"\x1f\x8b")
                else raw
            )
            try:
                for row in stream_chunks(stream, chunk_bytes):
                    rows.append({"file": file, **row})
                    buffered_bytes += len(row["chunk"]) + 1024
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (EOFError, ValueError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(
                    f"{file} is not a whole WARC archive: {error}"
                ) from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def stream_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from an uncompressed archive, reading at most one chunk ahead."""
    while line := stream.readline(MAX_HEADER_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        headers = _read_header_fields(stream)
        remaining_bytes = int(headers.get("content-length", ""))
        if headers.get("content-type", "").startswith("application/http"):
            while remaining_bytes > 0 and line.strip():
                line = stream.readline(min(remaining_bytes, MAX_HEADER_LINE_BYTES))
                remaining_bytes -= len(line)
        payload_bytes = remaining_bytes
        digest = hashlib.sha256()
        for chunk_no in count():
            chunk = stream.read(min(max(remaining_bytes, 0), chunk_bytes))
            if remaining_bytes and not chunk:
                raise EOFError("a record ends before its stated length")
            remaining_bytes -= len(chunk)
            digest.update(chunk)
            yield {
                "record_id": headers.get("warc-record-id"),
                "chunk_no": chunk_no,
                "chunk": chunk,
                "bytes_so_far": payload_bytes - remaining_bytes,
                "digest_so_far": digest.hexdigest(),
                "is_last": not remaining_bytes,
                "headers": None if remaining_bytes else headers,
            }
            if not remaining_bytes:
                break


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next empty line. An indented line continues the previous field."""
    fields, name = {}, ""
    while (
        line := stream.readline(MAX_HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and fields:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields
