"""Batch and streaming listings of all files in a folder.

Spark's built-in file sources skip files that are empty or whose names start with ``_`` or ``.``,
which could silently drop a delivery. Here one task lists the folder and other tasks open the paths.
No file names are held on the driver.
"""

import io
import os
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from placeflow.storage.files import resolve_arrow_path, exists, qualify_path

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "path": pa.string(),
    }
)
_FILES_PER_BATCH = 10_000


class StorageError(Exception):
    """A file could not be read from storage. Unlike corrupt content, this fails the task so that it is retried."""


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name``, ``modified_at``, ``size_bytes`` and ``path`` of each file directly in the folder.

    The folder is listed each time the result is evaluated. Materialize it to reuse the same listing.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    folder = qualify_path(spark, folder)
    return spark.range(0, 1, 1, 1).mapInArrow(
        lambda input_batches: (
            batch for _ in input_batches for batch in _iter_listing_batches(folder)
        ),
        from_arrow_schema(_LISTING_SCHEMA),
    )


def stream_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full ``list_files`` output as a micro-batch whenever the set of file names changes.

    Consumers must filter out files they have already seen. Files must appear atomically, for example via a rename.
    """
    spark.dataSource.register(_ListingDataSource)
    return spark.readStream.load(
        format=_ListingDataSource.name(), folder=qualify_path(spark, folder)
    )


def open_file(path: str) -> io.BufferedReader:
    """Open a listed file for random access inside a task, without loading it all into memory."""
    return io.BufferedReader(_RandomAccessFile(path), 1 << 20)


def _iter_listing_batches(folder: str) -> Iterator[pa.RecordBatch]:
    rows = (
        (name, modified_at, size, f"{folder}/{name}")
        for name, modified_at, size in _iter_files(folder)
    )
    while batch_rows := list(islice(rows, _FILES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_LISTING_SCHEMA)


def _iter_files(folder: str) -> Iterator[tuple[str, datetime, int]]:
    """Yield each file's name, mtime and size. Locally mounted folders are scanned lazily; Arrow lists others eagerly."""
    file_system, root = resolve_arrow_path(folder)
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(root) as entries:
            for entry in filter(os.DirEntry.is_file, entries):
                yield entry.name, datetime.fromtimestamp(
                    entry.stat().st_mtime, UTC
                ), entry.stat().st_size
    else:
        entries = file_system.get_file_info(FileSelector(root))
        yield from (
            (entry.base_name, entry.mtime, entry.size)
            for entry in entries
            if entry.is_file
        )


class _RandomAccessFile(io.RawIOBase):
    def __init__(self, path: str) -> None:
        file_system, resolved_path = resolve_arrow_path(path)
        self._path = path
        self._file = file_system.open_input_file(resolved_path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._file.size())[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = (
                self._file.read_at(len(buffer), self._position)
                if self._position < self._file.size()
                else b""
            )
        except OSError as error:
            raise StorageError(self._path) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class _ListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "placeflow_listings"

    def schema(self) -> StructType:
        return from_arrow_schema(_LISTING_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["folder"])


class _ListingReader(DataSourceStreamReader):
    """Stream reader whose offset is a checksum of the folder's file names that increases with every new file."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"names": 0}

    def latestOffset(self) -> dict:
        return {
            "names": sum(
                1 + zlib.crc32(name.encode())
                for name, _, _ in _iter_files(self._folder)
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _iter_listing_batches(self._folder)
