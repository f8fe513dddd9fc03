"""Readers for ZIP exports: list archives, extract their members and parse the members into records.

An archive is a row with an ``archive_name`` and either its ``zip_bytes`` or its file ``path``.
Corrupt input is reported in an ``error`` column instead of failing the run.
"""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from placeflow.relational.joins import repartition_for_fanout
from placeflow.sources.folders import list_files, open_file
from placeflow.sources.records import (
    CHARACTERS_PER_PIECE,
    Cells,
    validate_file,
    parse_chunk,
    whole_file,
)
from placeflow.storage.scratch import materialize, materialize_and_count

ARCHIVE_LISTING_SCHEMA = (
    "archive_name string, received_at timestamp, size_bytes bigint, path string"
)
KIND_BY_SUFFIX = {".csv": "csv", ".json": "json", ".jsonl": "json"}

_BYTES_PER_BATCH = 8 << 20
# Exceptions that the ZIP reader and its decompressors raise on malformed input.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)
_MEMBER_FIELDS = {
    "archive_name": pa.string(),
    "member_name": pa.string(),
    "kind": pa.string(),
}
_CONTENTS_SCHEMA = pa.schema(_MEMBER_FIELDS | {"member_bytes": pa.binary()})
_STRING_LIST = pa.list_(pa.string())
_CHUNKS_SCHEMA = pa.schema(
    _MEMBER_FIELDS
    | {"error": pa.string(), "headers": _STRING_LIST, "first_pos": pa.int64()}
    | {"text": pa.string(), "columns": _STRING_LIST, "records": pa.list_(_STRING_LIST)}
)
_DIGESTS_SCHEMA = pa.schema(
    {"archive_name": pa.string(), "size_bytes": pa.int64(), "digest": pa.string()}
)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one archive row per file directly in the folder, regardless of name or size. No contents are read."""
    return as_archives(list_files(spark, folder))


def as_archives(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "file_name AS archive_name", "modified_at AS received_at", "size_bytes", "path"
    )


def filter_zip_archives(archives: DataFrame) -> DataFrame:
    """Keep archives whose name ends in ``.zip`` (case-sensitive). Only these are ever extracted."""
    return archives.where("endswith(archive_name, '.zip')")


def compute_fingerprints(archives: DataFrame) -> DataFrame:
    """Compute a change-detection ``fingerprint`` for each archive without opening it.

    Uses the MD5 of ``zip_bytes`` if that column exists, otherwise the file's size and timestamp.
    """
    file_fingerprint = (
        "concat_ws(' ', string(size_bytes), string(unix_micros(received_at)))"
    )
    fingerprint = (
        "md5(zip_bytes)" if "zip_bytes" in archives.columns else file_fingerprint
    )
    return archives.selectExpr("archive_name", f"{fingerprint} AS fingerprint")


def unpack(archives: DataFrame) -> DataFrame:
    """Extract the bytes of each archive's CSV and JSON members at any depth, skipping nested archives.

    An archive is treated as corrupt and produces no rows if it cannot be opened or any such member is corrupt.
    """
    return _map_archives(
        filter_zip_archives(archives), _iter_member_contents, _CONTENTS_SCHEMA
    )


def compute_digests(archives: DataFrame) -> DataFrame:
    """Compute the ``size_bytes`` and SHA-256 ``digest`` of every archive, including those never extracted."""
    return _map_archives(archives, _hash_archive, _DIGESTS_SCHEMA)


def check_members(archives: DataFrame) -> DataFrame:
    """Return one row per CSV or JSON member, with its ``headers`` or, if it is unparsable, an ``error``.

    A corrupt archive produces a single row instead, with an empty ``member_name`` and a null ``kind``.
    """
    chunks = _map_archives(
        filter_zip_archives(archives),
        partial(_iter_member_chunks, (), ""),
        _CHUNKS_SCHEMA,
    )
    return chunks.select(*_MEMBER_FIELDS, "error", "headers")


def read_members(
    archives: DataFrame, kinds: tuple[str, ...] = ("csv", "json"), wanted: str = ""
) -> DataFrame:
    """Materialize the ``check_members`` rows, expanding members of the given kinds to one row per chunk of ``records``.

    Records contain the values of ``columns``, which are the headers matching the regex ``wanted``.
    ``first_pos`` is the index of a chunk's first record, so each member has one row where it is 0.
    Small files are decompressed and parsed in one pass. Large files must also be read sequentially, but
    the reading task only validates and splits them; the chunks are then rebalanced and parsed in parallel.
    """
    chunks = _map_archives(
        filter_zip_archives(archives),
        partial(_iter_member_chunks, kinds, wanted),
        _CHUNKS_SCHEMA,
    )
    chunks, unparsed_count = materialize_and_count(chunks, "text IS NOT NULL")
    if unparsed_count:
        rebalanced = chunks.where("text IS NOT NULL").hint(
            "rebalance", "archive_name", "member_name", "first_pos"
        )
        chunks = chunks.where("text IS NULL").union(
            materialize(
                _flat_map(rebalanced, partial(_parse_chunk, wanted), _CHUNKS_SCHEMA)
            )
        )
    return chunks.drop("text")


def _map_archives(archives: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Run ``_flat_map`` over archives, passing each one's name and open binary stream to ``func``."""

    def process_archive(row: dict) -> Iterator[tuple[dict, int]]:
        with (
            open_file(row["path"]) if "path" in row else io.BytesIO(row["zip_bytes"])
        ) as content:
            yield from func(row["archive_name"], content)

    if "zip_bytes" in archives.columns:
        return _flat_map(
            archives.select("archive_name", "zip_bytes"), process_archive, schema
        )
    return _flat_map(
        repartition_for_fanout(archives.select("archive_name", "path"), ["path"]),
        process_archive,
        schema,
    )


def _hash_archive(archive_name: str, content: BinaryIO) -> Iterator[tuple[dict, int]]:
    digest = hashlib.file_digest(content, "sha256").hexdigest()
    yield {
        "archive_name": archive_name,
        "size_bytes": content.seek(0, io.SEEK_END),
        "digest": digest,
    }, 0


def _open_archive(
    archive_name: str, content: BinaryIO
) -> tuple[zipfile.ZipFile, dict[str, dict]]:
    """Return the open archive and the metadata of each data file. For duplicate names, the last entry is read."""
    archive = zipfile.ZipFile(content)
    kinds = {
        name: KIND_BY_SUFFIX.get(name[name.rfind(".") :]) for name in archive.namelist()
    }
    return archive, {
        name: dict(zip(_MEMBER_FIELDS, (archive_name, name, kind)))
        for name, kind in kinds.items()
        if kind
    }


def _iter_member_contents(
    archive_name: str, content: BinaryIO
) -> Iterator[tuple[dict, int]]:
    """Yield each member's bytes. Checksums are verified in a first pass, so members can be loaded one at a time."""
    try:
        archive, members = _open_archive(archive_name, content)
        for name in members:
            _read_to_end(archive.open(name))
    except _CORRUPTION_ERRORS:
        return
    for name, member in members.items():
        yield member | {"member_bytes": archive.read(name)}, archive.getinfo(
            name
        ).file_size


def _iter_member_chunks(
    kinds: tuple[str, ...], wanted: str, archive_name: str, content: BinaryIO
) -> Iterator[tuple[dict, int]]:
    """Yield the chunk rows of each member.

    Output is buffered until all members pass their integrity checks, so at most one batch is parsed eagerly.
    """
    try:
        archive, members = _open_archive(archive_name, content)
        remaining_bytes = _BYTES_PER_BATCH
        for name, member in members.items():
            size = archive.getinfo(name).file_size
            parse_eagerly = member["kind"] in kinds and size <= min(
                remaining_bytes, 4 * CHARACTERS_PER_PIECE
            )
            remaining_bytes -= size * parse_eagerly
            member |= {
                "first_pos": 0,
                **_inspect_member(
                    archive, name, member["kind"], wanted if parse_eagerly else None
                ),
            }
    except _CORRUPTION_ERRORS as error:
        yield {
            "archive_name": archive_name,
            "member_name": "",
            "first_pos": 0,
            "error": _format_error(error),
        }, 0
        return
    for name, member in members.items():
        if "pieces" in member and member["kind"] in kinds:
            with _open_text(archive, name) as text:
                for first_pos, length in member["pieces"]:
                    yield member | {
                        "first_pos": first_pos,
                        "text": text.read(length),
                    }, length
        else:
            yield member, archive.getinfo(name).file_size


def _inspect_member(
    archive: zipfile.ZipFile, name: str, kind: str, wanted: str | None
) -> dict:
    """Return a member's ``wanted`` columns, its layout if ``wanted`` is None, or its parse error.

    The member is always read to EOF so that its checksum is verified.
    """
    with _open_text(archive, name) as text:
        try:
            if wanted is None:
                return validate_file(kind, text)._asdict()
            return _select_columns(wanted, *whole_file(kind, text.read()))
        except ValueError as error:
            _read_to_end(text.buffer)
            return {"error": _format_error(error)}


def _parse_chunk(wanted: str, piece: dict) -> Iterator[tuple[dict, int]]:
    records = parse_chunk(
        piece["kind"], piece["headers"], piece["first_pos"], piece["text"]
    )
    yield piece | _select_columns(wanted, piece["headers"], records) | {
        "text": None
    }, len(piece["text"])


def _select_columns(wanted: str, headers: list[str], records: list[Cells]) -> dict:
    column_mask = [bool(re.search(wanted, header.lower())) for header in headers]
    projected = (
        records
        if all(column_mask)
        else [list(compress(record, column_mask)) for record in records]
    )
    return {
        "headers": headers,
        "columns": list(compress(headers, column_mask)),
        "records": projected,
    }


def _read_to_end(member: BinaryIO) -> None:
    while member.read(_BYTES_PER_BATCH):
        pass


def _open_text(archive: zipfile.ZipFile, name: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(archive.open(name), encoding="utf-8-sig", newline="")


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _flat_map(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Flat-map rows with ``func``, which yields pairs of an output row and its estimated size in bytes."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result, size in (
            output
            for batch in batches
            for row in batch.to_pylist()
            for output in func(row)
        ):
            buffer.append(result)
            buffered_bytes += size + 1024
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
