"""Align the tokens of two tokenizers, for cross-tokenizer distillation or vocabulary transfer.

Token boundaries shared by both tokenizers split a text into groups. Within a group, each token from one
tokenizer is *linked* to each token from the other. Texts are tokenized and aligned once, map-side. Each
batch is reduced to one row of posting lists that map distinct token id pairs to the documents linking
them. Spark aggregates the postings into corpus-wide counts, and each batch is then scored against those
counts. Individual links are never exploded into rows.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from placeflow.llm.batches import (
    Batches,
    to_flat_bytes,
    from_flat_bytes,
    to_list_array,
    split_batches,
    find_run_starts,
    select_doc_texts,
)
from placeflow.llm.lockstep import ID_BITS, Alignment, Tokens, build_id_strings
from placeflow.llm.tokenization import ID_BYTES, SharedTokenizer
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_count,
)

# Maximum number of id pairs (16 bytes each) to broadcast. Above this, a join is used instead.
BROADCAST_PAIRS = 2_000_000

_TOTALS_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
)
_TOTALS_COLUMN_COUNT = len(_TOTALS_SCHEMA.split(","))
_SUMS_SCHEMA = "n_best bigint, count_sum bigint"
# Packs a pair's document count and is_best flag into a single integer.
_SCORE_EXPR = "2 * documents + int(is_best) AS score"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level ``.json`` or SentencePiece ``.model`` tokenizer with a lookup from token id to bytes."""

    tokenizer: SharedTokenizer
    token_bytes: Broadcast
    adds_space: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load and broadcast a vocabulary, treating special token strings as plain text.

        Relative paths are resolved against ``TOKENIZER_DIR``.
        """
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        content = file.read_bytes()
        if file.suffix == ".json":
            rules = json.loads(content)
            rules["added_tokens"] = [
                token for token in rules["added_tokens"] if not token["special"]
            ]
            content = json.dumps(rules).encode()
            token_bytes = _decode_byte_level_vocab(rules)
        else:
            token_bytes = _decode_sentencepiece_vocab(
                SentencePieceProcessor(model_proto=content)
            )
        broadcast = spark.sparkContext.broadcast
        tokenizer = SharedTokenizer(
            broadcast({"suffix": file.suffix, "content": content})
        )
        return cls(
            tokenizer,
            broadcast(pa.array(token_bytes, pa.large_binary())),
            file.suffix != ".json",
        )

    def tokens(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Return the tokens of each space-prefixed text and a mask of non-empty texts that round-trip exactly."""
        encoder = self.tokenizer.encoder()
        prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
        pre_tokens, doc_offsets = encoder.cut(
            texts if self.adds_space else prefixed_texts
        )
        packed_ids, packed_offsets = to_flat_bytes(
            encoder.encode(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        ids = packed_ids.view("<u4").astype(np.int64)
        doc_offsets = packed_offsets[doc_offsets] // ID_BYTES
        decoded_bytes, byte_offsets = to_flat_bytes(self.token_bytes.value.take(ids))
        is_lossless = pc.equal(
            from_flat_bytes(decoded_bytes, byte_offsets[doc_offsets]),
            prefixed_texts.cast(pa.binary()),
        )
        is_valid = pc.and_(is_lossless, pc.not_equal(texts, "")).fill_null(False)
        return Tokens(ids, byte_offsets, doc_offsets), is_valid.to_numpy(
            zero_copy_only=False
        )


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Return ``doc_id``, token ids ``a_ids`` and ``b_ids``, and group boundaries ``cuts`` for each input row.

    Each cut is a group's end offset in tokens (``a`` and ``b``) and in ``bytes``. Both tokenizers receive
    the untruncated text with a leading space. Texts that are null, empty or fail to round-trip byte for
    byte through either tokenizer have no tokens. Null and duplicate ids are preserved.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    schema = "doc_id bigint, a_ids array<int>, b_ids array<int>, cuts array<struct<a: int, b: int, bytes: int>>"
    return select_doc_texts(docs).mapInArrow(
        partial(_emit_aligned_tokens, _load_vocabularies(docs, a_file, b_file)), schema
    )


@keeps_only_result
def link_counts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Count the ``documents`` for each (``a_id``, ``b_id``) pair linked by ``align_tokens``.

    ``is_best`` flags the highest count per ``a_id``, including ties. Duplicate input rows count separately.
    """
    id_exprs = f"int(pair >> {ID_BITS}) AS a_id", f"int(pair % {1 << ID_BITS}) AS b_id"
    return _count_pairs(_build_postings(docs, a_file, b_file, None)).selectExpr(
        *id_exprs, "documents", "is_best"
    )


@keeps_only_result
def alignment_profile(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    of_groups: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Return alignment statistics for each input row, scored against the ``link_counts`` of the same documents.

    The columns are ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links flagged ``is_best``) and ``count_sum`` (document counts summed over all links). The optional
    ``of_groups`` maps the groups, serialized as ``a1,a2|b1;a3|b2,b3``, to a ``groups`` column. Serialized
    groups are several times larger than the texts, so they should be reduced before being stored. Edge cases
    are handled as in ``align_tokens`` and ``link_counts``, and texts without tokens get zero counts.
    """
    postings = _build_postings(docs, a_file, b_file, of_groups)
    postings = materialize(
        postings.selectExpr("*", "monotonically_increasing_id() AS portion")
    )
    scores, pair_count = materialize_and_count(
        _count_pairs(postings).selectExpr("pair", _SCORE_EXPR)
    )
    doc_fields = postings.schema["documents"].dataType.elementType.fields
    schema = StructType(
        [
            *doc_fields[:_TOTALS_COLUMN_COUNT],
            *StructType.fromDDL(_SUMS_SCHEMA),
            *doc_fields[_TOTALS_COLUMN_COUNT:],
        ]
    )
    if pair_count <= BROADCAST_PAIRS:
        score_lookup = [
            column.to_numpy() for column in scores.toArrow().sort_by("pair").columns
        ]
        return postings.mapInArrow(
            partial(
                _score_postings, docs.sparkSession.sparkContext.broadcast(score_lookup)
            ),
            schema,
        )
    # Pairs are distinct within a batch, so even the most frequent pair does not skew the join.
    scored_pairs = postings.selectExpr("portion", "explode(pairs) AS pair").join(
        scores, "pair"
    )
    batch_scores = aggregate(
        scored_pairs,
        ["portion"],
        "sort_array(collect_list(struct(pair, score))).score AS scores",
    )
    return (
        postings.drop("pairs")
        .join(batch_scores, "portion", "left")
        .mapInArrow(partial(_score_postings, None), schema)
    )


def _load_vocabularies(docs: DataFrame, *files: str) -> list[Vocabulary]:
    return [Vocabulary.load(docs.sparkSession, file) for file in files]


def _build_postings(
    docs: DataFrame, a_file: str, b_file: str, of_groups: Callable | None
) -> DataFrame:
    """Build one row of posting lists per batch.

    Each row holds per-document totals (``documents``), the sorted ``pairs``, their document counts
    (``holders``), and each posting's document index (``owners``) and link count (``uses``).
    """
    groups_ddl = (
        f", groups {from_arrow_type(of_groups(pa.array([b''])).type).simpleString()}"
        if of_groups
        else ""
    )
    arrays_ddl = f"documents array<struct<{_TOTALS_SCHEMA}{groups_ddl}>>, pairs array<bigint>, holders array<int>"
    emit_postings = partial(
        _emit_postings, _load_vocabularies(docs, a_file, b_file), of_groups
    )
    return select_doc_texts(docs).mapInArrow(
        emit_postings, f"{arrays_ddl}, owners binary, uses binary"
    )


def _count_pairs(postings: DataFrame) -> DataFrame:
    """Count documents per pair and flag the most frequent pairs for each ``a_id``.

    Each window partition is bounded by the size of the other vocabulary.
    """
    batch_counts = postings.selectExpr(
        "inline(arrays_zip(pairs, holders)) AS (pair, holders)"
    )
    counts = aggregate(batch_counts, ["pair"], "sum(holders) AS documents")
    return counts.selectExpr(
        "*",
        f"documents = max(documents) OVER (PARTITION BY pair >> {ID_BITS}) AS is_best",
    )


def _align_batches(
    sides: list[Vocabulary], batches: Batches
) -> Iterator[tuple[pa.Array, Alignment]]:
    for batch in split_batches(batches):
        (a, a_valid), (b, b_valid) = (vocab.tokens(batch["text"]) for vocab in sides)
        yield batch["doc_id"], Alignment.merge(
            a.only(a_valid & b_valid), b.only(a_valid & b_valid)
        )


def _emit_aligned_tokens(sides: list[Vocabulary], batches: Batches) -> Batches:
    for doc_ids, alignment in _align_batches(sides, batches):
        a, b, group_offsets = alignment.a, alignment.b, alignment.first_groups()
        boundaries = {
            "a": (alignment.a_ends, a.first),
            "b": (alignment.b_ends, b.first),
            "bytes": (a.bounds[alignment.a_ends], a.bounds[a.first]),
        }
        cuts = [
            np.int32(group_ends - np.repeat(doc_offsets[:-1], np.diff(group_offsets)))
            for group_ends, doc_offsets in boundaries.values()
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "a_ids": to_list_array(a.ids.astype(np.int32), a.first),
                "b_ids": to_list_array(b.ids.astype(np.int32), b.first),
                "cuts": to_list_array(
                    pa.StructArray.from_arrays(cuts, list(boundaries)), group_offsets
                ),
            }
        )


def _emit_postings(
    sides: list[Vocabulary], of_groups: Callable | None, batches: Batches
) -> Batches:
    id_strings = None
    for doc_ids, alignment in _align_batches(sides, batches):
        totals = {
            "doc_id": doc_ids,
            "n_a": np.diff(alignment.a.first),
            "n_b": np.diff(alignment.b.first),
            "n_groups": np.diff(alignment.first_groups()),
            "n_links": alignment.link_totals(),
        }
        if of_groups:
            id_strings = id_strings or build_id_strings(
                max(len(vocab.token_bytes.value) for vocab in sides)
            )
            totals["groups"] = of_groups(alignment.spelled(id_strings))
        pairs, doc_indices, occurrences = alignment.linked_pairs()
        run_starts = find_run_starts(pairs)
        arrays = {
            "documents": pa.record_batch(totals).to_struct_array(),
            "pairs": pairs[run_starts],
            "holders": np.diff(run_starts, append=len(pairs)).astype(np.int32),
        }
        columns = {
            name: to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
        yield pa.record_batch(
            columns
            | {
                "owners": [_compress_ints(doc_indices)],
                "uses": [_compress_ints(occurrences)],
            }
        )


def _score_postings(table: Broadcast | None, batches: Batches) -> Batches:
    """Score documents using the broadcast lookup ``table``, or each row's ``scores`` column if it is None."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            row = batch.slice(row_index, 1)
            if table:
                pairs, scores = table.value
                scores = scores[
                    np.searchsorted(pairs, row["pairs"].flatten().to_numpy())
                ]
            else:
                scores = row["scores"].flatten().to_numpy()
            scores = np.repeat(scores, row["holders"].flatten().to_numpy())
            doc_indices, occurrences = (
                _decompress_ints(row[name][0].as_py()) for name in ("owners", "uses")
            )
            scored_docs = pa.RecordBatch.from_struct_array(row["documents"].flatten())
            for name, values in (("count_sum", scores >> 1), ("n_best", scores & 1)):
                sums = np.zeros(scored_docs.num_rows, np.int64)
                np.add.at(sums, doc_indices, occurrences * values)
                scored_docs = scored_docs.add_column(_TOTALS_COLUMN_COUNT, name, sums)
            yield scored_docs


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Downcast to the smallest integer type that fits and compress, with the item size as a one-byte header."""
    downcast = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    return bytes([downcast.itemsize]) + zstandard.compress(downcast.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        zstandard.decompress(compressed[1:]), f"u{compressed[0]}"
    ).astype(np.int64)


def _decode_byte_level_vocab(rules: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by id.

    In the byte-level alphabet, printable bytes map to themselves and the rest map, in order, to code points
    starting at U+0100.
    """
    alphabet = {ord(symbol) for symbol in ByteLevel.alphabet()}
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), 256)
    )
    token_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in rules["model"]["vocab"].items()
    }
    token_bytes |= {
        token["id"]: token["content"].encode() for token in rules["added_tokens"]
    }
    return [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]
