"""Pack tokenized documents into training sequences with first-fit decreasing bin packing.

A document is split only when necessary, into full-length pieces and a remainder. The pieces are
hash-partitioned into groups of a few thousand documents. All groups have a similar length distribution,
so packing each one independently wastes little more space than packing the whole corpus at once.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from placeflow.llm.batches import (
    Batches,
    to_flat_bytes,
    from_flat_bytes,
    split_batches,
    concat_ranges,
    select_doc_texts,
)
from placeflow.llm.tokenization import ID_BYTES, SharedTokenizer
from placeflow.relational.keyed import aggregate
from placeflow.session import get_shuffle_partitions

DOCUMENTS_PER_GROUP = 2048
# Number of low bits of a sequence id that hold its index within the group. The high bits hold the group id.
SEQUENCE_BITS = 32

_PLACEMENT_COLUMNS = ("doc_id", "start", "length", "doc_tokens")


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, separator_id: int = 0
) -> DataFrame:
    """Tokenize each document, append the separator, and split it into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``
    (the document's token count), and ``ids`` as little-endian unsigned 32-bit integers. A null or empty
    text yields only the separator, and long texts are never truncated. Every row is processed,
    even if its id is null or duplicated.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    split_fn = partial(
        _tokenize_and_split,
        SharedTokenizer.load(docs.sparkSession, tokenizer_file),
        capacity,
        separator_id,
    )
    return select_doc_texts(docs).mapInArrow(
        split_fn,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def place_pieces(
    pieces: DataFrame, document_count: int, capacity: int = 1024, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are filled from 0 without gaps.

    Ties in length are broken by the other columns, so the result is deterministic regardless of input
    order, partitioning or task retries. Existing assignments are overwritten. Other columns pass
    through regardless of name, and empty input returns no rows.
    """
    num_groups = max(math.ceil(document_count / DOCUMENTS_PER_GROUP), 1)
    pieces = pieces.drop("sequence_id", "offset")
    input_columns = pieces.columns
    pieces = pieces.toDF(
        *(
            name if name in _PLACEMENT_COLUMNS else f"_{i}"
            for i, name in enumerate(input_columns)
        )
    )
    # sequence_id temporarily holds the group id until the piece is packed.
    grouped = pieces.selectExpr(
        "*",
        f"pmod(xxhash64({seed}, doc_id, start, doc_tokens), {num_groups}) AS sequence_id",
    )
    grouped = grouped.repartitionById(
        min(get_shuffle_partitions(pieces.sparkSession), num_groups),
        col("sequence_id").cast("int"),
    )
    sorted_pieces = grouped.sortWithinPartitions(
        "sequence_id", desc("length"), *pieces.columns
    )
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return sorted_pieces.mapInArrow(partial(_pack_first_fit, capacity), schema).toDF(
        *input_columns, "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    separator_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign the pieces to sequences with ``place_pieces``."""
    return place_pieces(
        split_into_pieces(docs, tokenizer_file, capacity, separator_id),
        docs.count(),
        capacity,
        seed,
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``doc_ids``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity``, unless their length is a power of two and they can be batched as is.
    """
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    byte_length_expr = (
        f"CAST(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}) * {ID_BYTES} AS int)"
    )
    padding_hex = padding_id.to_bytes(ID_BYTES, "little").hex()
    return aggregate(
        packed_pieces, ["sequence_id"], pieces_expr, "sum(length) AS n_tokens"
    ).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "n_tokens",
        f"rpad(aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)), {byte_length_expr}, X'{padding_hex}') AS ids",
    )


class CapacityTree:
    """A tournament tree over bins: leaves store free capacity, and internal nodes store their subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in. Return the bin index and the item's offset in that bin."""
        if length > self._capacity:
            raise ValueError(
                f"A piece of {length} ids does not fit a sequence of {self._capacity}."
            )
        if self._room[1] < length:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves, self._room = len(leaves), [0] * len(leaves) + leaves
        for node in reversed(range(1, self._leaves)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def _pack_first_fit(capacity: int, batches: Batches) -> Batches:
    """Pack rows sorted by group and descending length in a single pass, keeping only the tree as state."""
    current_group = tree = None
    for batch in batches:
        placements = np.empty((2, batch.num_rows), np.int64)
        for row, (group, length) in enumerate(
            zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
        ):
            if group != current_group:
                current_group = group
                tree = CapacityTree(capacity)
            bin_index, offset = tree.place(length)
            placements[:, row] = group << SEQUENCE_BITS | bin_index, offset
        packed = batch.drop_columns("sequence_id").append_column(
            "sequence_id", placements[0]
        )
        yield packed.append_column("offset", placements[1])


def _tokenize_and_split(
    tokenizer: SharedTokenizer, capacity: int, separator_id: int, batches: Batches
) -> Batches:
    encoder = tokenizer.encoder()
    for batch in split_batches(batches):
        pre_tokens, first_pre_token = encoder.cut(batch["text"])
        data, byte_offsets = to_flat_bytes(
            encoder.encode(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        doc_offsets = byte_offsets[first_pre_token] // ID_BYTES
        token_ids = np.insert(data.view("<u4"), doc_offsets[1:], separator_id)
        doc_offsets += np.arange(len(doc_offsets))
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
        starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_lengths[doc_indices],
                "ids": from_flat_bytes(token_ids, ID_BYTES * piece_offsets),
            }
        )
