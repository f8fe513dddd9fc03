"""Helpers for transferring text between Spark, Arrow and NumPy in size-bounded batches."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

SUB_BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, so that sub-batches of empty texts are also bounded.
ROW_BYTES = 128

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Each task holds three or four copies of a batch outside the JVM heap, in memory that Spark does not
    track. The setting is not restored, because it is read when a plan executes, not when it is built.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SUB_BATCH_BYTES)


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    use_small_batches(docs.sparkSession)
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "make_valid_utf8(CAST(text AS string)) AS text",
    )


def split_batches(
    batches: Batches, column: str = "text", size: int = SUB_BATCH_BYTES
) -> Batches:
    """Split batches into sub-batches with about ``size`` bytes in ``column``. Rows are never split."""
    # Python workers are reused and would otherwise retain memory freed by earlier tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        if batch.num_rows:
            row_sizes = (
                pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
                + ROW_BYTES
            )
            for start, end in pairwise(
                [*find_run_starts(np.cumsum(row_sizes) // size), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def group_batches(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield one batch per group of consecutive rows with equal integer ``keys``. The caller must bound group sizes."""
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise([*find_run_starts(*key_columns), batch.num_rows]):
            key = [column[start] for column in key_columns]
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = key
    if slices:
        yield pa.concat_batches(slices)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract half-open spans of ``data`` as a binary array. Spans may overlap."""
    spans = pa.LargeListViewArray.from_arrays(starts, ends - starts, data)
    return from_flat_bytes(
        spans.flatten().to_numpy(), lengths_to_offsets(ends - starts)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > running_max_end[:-1]
    return starts[is_boundary[:-1]], running_max_end[is_boundary[1:]]


def covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sorted positions covered by at least one half-open span."""
    starts, ends = merge_spans(starts, ends)
    return concat_ranges(starts, ends - starts)
