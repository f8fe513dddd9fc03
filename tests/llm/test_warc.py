"""Tests for writing and reading WARC archives."""

import gzip
import hashlib
import io
import tracemalloc
import zlib
from pathlib import Path

import pytest

from placeflow.llm import queries, sql
from placeflow.llm.warc import (
    describe_records,
    read_chunks,
    stream_chunks,
    write_archives,
)
from tests.llm.corpus import create_test_df, run_sql
from tests.support import SPARK_ERRORS, assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def create_paths_df(spark, *paths):
    return spark.createDataFrame([(str(path),) for path in paths], "file string")


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir),
        run_sql(sql.WARC_RECORDS_SQL, sample_dir),
    )


def test_round_trip_in_small_chunks_and_files(spark, as_on_a_cluster, tmp_path):
    # The fifth payload is crafted to look like the start of another WARC record.
    payloads = [
        None,
        "",
        "é" * 50,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "y" * 128,
        "漢" * 9000,
    ]
    rows = [
        (page_id, f"https://site.example/{page_id}", payloads[page_id % 7])
        for page_id in range(21)
    ]
    rows += [
        (30, None, "z"),
        (31, "https://site.example/a b\r\nWARC-Type: x", "z"),
        (None, None, "y" * 128),
        rows[5],
    ]
    files_df = write_archives(
        create_test_df(spark, rows, PAGE_SCHEMA),
        f"{tmp_path}/a b%20",
        chunk_bytes=64,
        file_bytes=1000,
    )
    assert files_df.count() > 2 and sum(
        row.records for row in files_df.collect()
    ) == len(rows)

    chunks_df = read_chunks(files_df, chunk_bytes=32)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = (
            page_id % 7 if page_id and page_id > 6 and len(payload) >= 100 else None
        )
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page_id,
                record_type,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                original_id,
                True,
            )
        )
    records_df = describe_records(chunks_df)
    columns = (
        "page_id",
        "record_type",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "intact",
    )
    assert_same_rows(records_df.select(*columns), expected)

    records_by_page = {row.page_id: row for row in records_df.collect()}
    assert [records_by_page[30].url, records_by_page[31].url] == [
        "about:blank",
        "https://site.example/a%20b%0D%0AWARC-Type:%20x",
    ]
    reassembled = b""
    for row in (
        chunks_df.where(chunks_df.record_id == records_by_page[6].record_id)
        .orderBy("chunk_no")
        .collect()
    ):
        reassembled += row.chunk
        assert len(row.chunk) <= 32
        assert (row.bytes_so_far, row.digest_so_far) == (
            len(reassembled),
            hashlib.sha256(reassembled).hexdigest(),
        )
    assert reassembled.decode() == payloads[6]


def test_each_record_is_a_gzip_member_in_the_standard_layout(spark, tmp_path):
    write_archives(
        create_test_df(
            spark, [(1, "https://a.example/", "one"), (2, None, "two")], PAGE_SCHEMA
        ).coalesce(1),
        str(tmp_path),
    )
    (path,) = tmp_path.iterdir()
    decompressor = zlib.decompressobj(wbits=31)
    header, block = decompressor.decompress(path.read_bytes()).split(b"\r\n\r\n", 1)
    assert decompressor.unused_data and header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\none\r\n\r\n"
    )
    assert b"Content-Length: %d" % (len(block) - 4) in header.split(b"\r\n")


def test_large_record_is_streamed_with_bounded_memory():
    size = 64 << 20
    archive = gzip.compress(
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % size + bytes(size) + b"\r\n\r\n", 1
    )
    tracemalloc.start()
    bytes_read = sum(
        len(row["chunk"])
        for row in stream_chunks(gzip.GzipFile(fileobj=io.BytesIO(archive)), 1 << 16)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < 2 << 20


def test_reads_uncompressed_archives_and_reports_truncated_files(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    Path(tmp_path, "whole.warc").write_bytes(record)
    # Intentionally truncate the record.
    Path(tmp_path, "cut.warc").write_bytes(record[:-6])
    (row,) = read_chunks(create_paths_df(spark, tmp_path / "whole.warc")).collect()
    assert (row.chunk, row.headers["note"]) == (b"hello", "one two")
    with pytest.raises(SPARK_ERRORS, match="cut.warc is not a whole WARC archive"):
        read_chunks(create_paths_df(spark, tmp_path / "cut.warc")).collect()


def test_empty_table(spark, tmp_path):
    assert describe_records(
        read_chunks(
            write_archives(create_test_df(spark, [], PAGE_SCHEMA), str(tmp_path))
        )
    ).isEmpty()
