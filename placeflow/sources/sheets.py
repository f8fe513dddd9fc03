"""Readers for manually maintained sheets, stored as CSV files with varying columns."""

import csv
import io
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from placeflow.storage.files import exists, literal_path, glob_paths, read_parquet
from placeflow.storage.published import Output, SheetSpec
from placeflow.storage.scratch import materialize, materialize_and_count

ROW_HEADER = "Row"

_ROWS_PER_BATCH = 10_000


def find_sheet(spark: SparkSession, folder: str, sheet: SheetSpec) -> DataFrame:
    """Load a sheet stored in ``folder`` as ``NAME.csv``, a published table or ``NAME``, checked in that order."""
    path = f"{folder}/{sheet.name}"
    if exists(spark, f"{path}.csv"):
        return load_sheet(spark, f"{path}.csv", sheet)
    paths = Output(spark, folder).folders(sheet.name) or [path]
    if glob_paths(spark, paths[0], "*.parquet"):
        df = sheet.with_columns(read_parquet(spark, sheet.schema, *paths))
        return df.selectExpr("monotonically_increasing_id() AS row_pos", "*")
    return _load_csv_files(spark, paths, sheet)


def load_sheet(spark: SparkSession, path: str, sheet: SheetSpec) -> DataFrame:
    """Read a CSV file or directory into a DataFrame with ``row_pos`` and the string columns of ``sheet``.

    Each file's headers are matched by exact name, never by position. Unknown columns are dropped;
    missing columns and empty cells become empty strings. ``row_pos`` comes from the ``Row`` column if
    present, and otherwise follows file name and line order. A missing sheet returns an empty DataFrame.
    A file with inconsistent field counts, or with none of the expected headers, raises an error.

    Spark's CSV reader applies one schema to all files. Instead, each file (up to 2 GB) is passed to a task
    that resolves its headers, so it is parsed only once regardless of how many different schemas there are.
    """
    return _load_csv_files(spark, [path], sheet)


def _load_csv_files(
    spark: SparkSession, paths: Sequence[str], sheet: SheetSpec
) -> DataFrame:
    columns = list(sheet.headers.values())
    position_fields = {"file": pa.string(), "line": pa.int64(), "row_pos": pa.int64()}
    schema = pa.schema(position_fields | dict.fromkeys(columns, pa.string()))
    if not exists(spark, paths[0]):
        return read_parquet(spark, from_arrow_schema(schema)).select(
            "row_pos", *columns
        )
    files_df = spark.read.text(list(map(literal_path, paths)), wholetext=True)
    contents_df = files_df.selectExpr(
        "_metadata.file_path AS file", "binary(value) AS content"
    )
    parsed_df = contents_df.mapInArrow(
        partial(_parse_files, list(sheet.headers), schema), from_arrow_schema(schema)
    )
    df, null_pos_count = materialize_and_count(parsed_df, "row_pos IS NULL")
    if not null_pos_count:
        return df.select("row_pos", *columns)
    sorted_df = df.orderBy("file", "line")
    return materialize(
        sorted_df.selectExpr(
            "coalesce(row_pos, monotonically_increasing_id()) AS row_pos", *columns
        )
    )


def _parse_files(
    wanted: list[str], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _parse_rows(wanted, **file)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def _parse_rows(wanted: list[str], file: str, content: bytes) -> Iterator[tuple]:
    records = filter(
        None,
        csv.reader(
            io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", "replace", newline="")
        ),
    )
    headers = next(records, wanted)
    if set(wanted).isdisjoint(headers):
        raise ValueError(f"{file} has none of the headers {wanted}.")
    row_pos_index, *column_indices = (
        headers.index(header) if header in headers else None
        for header in (ROW_HEADER, *wanted)
    )
    for line, cells in enumerate(records):
        if len(cells) != len(headers):
            raise ValueError(f"{file} has a row of another width: {cells}")
        row_pos = None if row_pos_index is None else int(cells[row_pos_index])
        yield file, line, row_pos, *(
            "" if index is None else cells[index] for index in column_indices
        )
