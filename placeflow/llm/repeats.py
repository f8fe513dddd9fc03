"""Remove repeated passages using seed-and-extend matching.

1. **Anchors.** The anchor of each window of ``min_words`` words is its word n-gram with the minimum
   hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have identical
   anchors, and only about one position in twelve is an anchor.
2. **Seeds.** Documents are joined on the anchors that occur at least twice. Each occurrence
   is shuffled together with its left and right context.
3. **Extension.** All occurrences of an anchor are extended word by word in both directions, splitting into
   groups where their words differ. Those that still match at ``min_words`` words are repeats. There are no
   pairwise comparisons, so the cost is linear however often a passage occurs.
4. **Maximal repeats.** The overlapping matches of consecutive anchors are merged per document.

Frequent anchors are salted across many tasks. Each task emits its distinct matches
once, and those are compared across tasks, so no repeat is missed.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, struct, when
from pyspark.sql.types import StructType

from placeflow.llm.batches import (
    Batches,
    slice_spans,
    to_flat_bytes,
    from_flat_bytes,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    split_batches,
    find_run_starts,
    select_doc_texts,
)
from placeflow.llm.words import Words, chain, sliding_reduce
from placeflow.relational.joins import hot_keys, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import keeps_only_result, materialize

SEEDS_PER_SALT = 500
SEEDS_PER_BATCH = 20_000

_SEED_SCHEMA = "doc_id bigint, anchor bigint, occurrences bigint, position bigint, before binary, after binary"
_MATCH_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, wording bigint, occurrences bigint"
)
_FINDINGS_SCHEMA = "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 12
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once in the corpus.

    Repeats are detected on the original input, and all occurrences are removed. Words are split on ASCII
    whitespace and not normalised. Returns one row per input row: ``doc_id``, the remaining ``text`` in its
    original layout, ``n_words``, ``n_removed`` and the maximal ``repeats`` as half-open word ranges.

    Null, empty and short texts are returned unchanged, as are rows with a null id, which are excluded from
    matching. Long texts are never truncated. Duplicate rows count as repeats; if rows share an id but have
    different texts, the ranges found in any of them are removed from all of them.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    return _remove_repeats(
        select_doc_texts(docs), _Search(min_words, min(anchor_words, min_words))
    )


def without_repeats(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 12,
    length_column: str | None = None,
) -> DataFrame:
    """Apply ``remove_repeats`` while preserving all columns, and drop documents that have every word removed.

    If a text is modified, its ``length_column`` is set to the number of remaining characters.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    metadata = struct("*").withField("text", lit(""))
    df = docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8("text").alias("text"),
        metadata.alias("document"),
    )
    cleaned = _remove_repeats(df, _Search(min_words, min(anchor_words, min_words)))
    document = col("document").withField("text", col("text"))
    if length_column:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        document = when(
            col("n_removed") > 0, document.withField(length_column, length)
        ).otherwise(document)
    return (
        cleaned.where("n_removed = 0 OR n_removed < n_words")
        .select(document.alias("document"))
        .select("document.*")
    )


def _remove_repeats(docs: DataFrame, search: "_Search") -> DataFrame:
    docs_with_id = docs.where("doc_id IS NOT NULL")
    shared_anchors = _find_shared_anchors(
        select_doc_texts(docs_with_id).mapInArrow(
            search.list_anchors, "doc_id bigint, anchor bigint"
        )
    )
    # Both joins use the same rows and columns, so Spark shuffles the texts only once.
    seeds = docs_with_id.join(shared_anchors, "doc_id", "left").mapInArrow(
        search.cut_seeds, _SEED_SCHEMA
    )
    salt = expr(
        f"pmod(xxhash64(doc_id, position), ceil(occurrences / {SEEDS_PER_SALT}))"
    )
    matches = (
        seeds.repartition("anchor", salt)
        .sortWithinPartitions("anchor")
        .mapInArrow(search.extend, _MATCH_SCHEMA)
    )
    repeats = matches.selectExpr(
        "*", "sum(occurrences) OVER (PARTITION BY wording) AS total"
    ).where("total > 1")
    spans = aggregate(repeats, ["doc_id"], "collect_list(struct(start, end)) AS spans")
    schema = StructType(
        [*docs.schema, *StructType.fromDDL(_FINDINGS_SCHEMA)]
    ).toNullable()
    # Rows with a null id bypass the joins, which would shuffle them all to one task.
    # They must come first: the first side of a union keeps its aliases, which would prevent reuse of the text shuffle.
    docs_with_spans = docs.where("doc_id IS NULL").unionByName(
        docs_with_id.join(spans, "doc_id", "left"), allowMissingColumns=True
    )
    return docs_with_spans.mapInArrow(_remove_spans, schema)


@keeps_only_result
def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Return each document's anchors that occur at least twice in the corpus, with their occurrence counts."""
    anchors = materialize(anchors)
    shared = materialize(
        aggregate(anchors, ["anchor"], "count(*) AS occurrences").where(
            "occurrences > 1"
        )
    )
    joined = skew_join(
        anchors,
        shared,
        ["anchor"],
        "inner",
        hot=partial(hot_keys, shared, ["anchor"], "occurrences"),
    )
    return aggregate(
        joined, ["doc_id"], "collect_set(struct(anchor, occurrences)) AS shared"
    )


class _Anchors(NamedTuple):
    """The hash and word position of each anchor, and the starts of the first and last windows that selected it."""

    hashes: np.ndarray
    positions: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


@dataclass(frozen=True)
class _Search:
    """The seed-and-extend steps that run on the executors."""

    min_words: int
    anchor_words: int

    def winnow(self, words: Words) -> _Anchors:
        hashes = sliding_reduce(words.hashes(), self.anchor_words)
        sort_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        windows = np.flatnonzero(words.remaining() >= self.min_words)
        min_keys = sliding_reduce(
            sort_keys, self.min_words - self.anchor_words + 1, np.minimum
        )[windows]
        run_offsets = np.append(find_run_starts(min_keys), len(min_keys))
        positions = (min_keys[run_offsets[:-1]] & 0xFFFFFFFF).astype(np.int64)
        return _Anchors(
            hashes[positions].view(np.int64),
            positions,
            windows[run_offsets[:-1]],
            windows[run_offsets[1:] - 1],
        )

    def list_anchors(self, batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = Words.split(batch["text"])
            anchors = self.winnow(words)
            doc_ids = batch["doc_id"].take(words.owners()[anchors.positions])
            yield pa.record_batch({"doc_id": doc_ids, "anchor": anchors.hashes})

    def cut_seeds(self, batches: Batches) -> Batches:
        """Yield each occurrence of a shared anchor, with the context from the windows that selected it."""
        for batch in split_batches(
            batch.filter(batch["shared"].is_valid()) for batch in batches
        ):
            words = Words.split(batch["text"])
            anchors = self.winnow(words)
            shared = batch["shared"].flatten()
            shared_idx = pc.index_in(anchors.hashes, shared.field("anchor"))
            seed_idx = pc.indices_nonzero(shared_idx.is_valid()).to_numpy()
            word_to_row = words.owners()
            for chunk in np.split(
                seed_idx, range(SEEDS_PER_BATCH, len(seed_idx), SEEDS_PER_BATCH)
            ):
                hashes, positions, first_window, last_window = (
                    column[chunk] for column in anchors
                )
                anchor_ends = words.ends[positions + self.anchor_words - 1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(word_to_row[positions]),
                        "anchor": hashes,
                        "occurrences": shared.field("occurrences").take(
                            shared_idx.take(chunk)
                        ),
                        "position": positions - words.first[word_to_row[positions]],
                        "before": slice_spans(
                            words.data,
                            words.starts[first_window],
                            words.starts[positions],
                        ),
                        "after": slice_spans(
                            words.data,
                            anchor_ends,
                            words.ends[last_window + self.min_words - 1],
                        ),
                    }
                )

    def extend(self, batches: Batches) -> Batches:
        """Extend each batch's seeds into matches of ``min_words`` words. Seeds must be sorted by anchor."""
        max_steps = self.min_words - self.anchor_words
        steps = np.arange(max_steps + 1)
        for batch in split_batches(batches, "after", 4 << 20):
            anchors = batch["anchor"].to_numpy().view(np.uint64)
            positions = batch["position"].to_numpy()
            before = Words.split(batch["before"])
            after = Words.split(batch["after"])
            left_hashes = _extend_seeds(
                anchors, before, before.first[1:] - 1, -1, max_steps
            )
            right_hashes = _extend_seeds(anchors, after, after.first[:-1], 1, max_steps)
            seed_idx, left_steps = np.nonzero(
                (steps <= before.counts()[:, None])
                & (max_steps - steps <= after.counts()[:, None])
            )
            window_hashes = chain(
                left_hashes[left_steps, seed_idx],
                right_hashes[max_steps - left_steps, seed_idx],
            ).view(np.int64)
            _, unique_idx, inverse_idx, counts = np.unique(
                window_hashes, True, True, True
            )
            starts = positions[seed_idx] - left_steps
            match_counts = counts[inverse_idx]

            # A seed's matches all contain its anchor, so they form one span. They are ordered by descending start.
            matched_idx = np.flatnonzero(match_counts > 1)
            run_offsets = np.append(
                find_run_starts(seed_idx[matched_idx]), len(matched_idx)
            )
            rightmost_idx = matched_idx[run_offsets[:-1]]
            leftmost_idx = matched_idx[run_offsets[1:] - 1]
            # If an anchor also occurs in other batches, emit each distinct window once for matching across batches.
            local_counts = np.diff(find_run_starts(anchors), append=len(anchors))
            is_split = (
                np.repeat(local_counts, local_counts) < batch["occurrences"].to_numpy()
            )
            cross_batch_idx = unique_idx[is_split[seed_idx[unique_idx]]]
            first_idx = np.concatenate([leftmost_idx, cross_batch_idx])
            last_idx = np.concatenate([rightmost_idx, cross_batch_idx])
            doc_ids = batch["doc_id"].to_numpy()[seed_idx[first_idx]]
            # A span confirmed within the batch needs no further matching, so give it its own key to avoid skew.
            span_keys = chain(
                doc_ids.view(np.uint64), starts[first_idx].view(np.uint64)
            ).view(np.int64)[: len(leftmost_idx)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts[first_idx],
                    "end": starts[last_idx] + self.min_words,
                    "wording": np.concatenate(
                        [span_keys, window_hashes[cross_batch_idx]]
                    ),
                    "occurrences": match_counts[first_idx],
                }
            )


def _extend_seeds(
    anchors: np.ndarray,
    context: Words,
    start_idx: np.ndarray,
    direction: int,
    max_steps: int,
) -> np.ndarray:
    """Return cumulative hashes, equal in row n for seeds that still match after extending n words in ``direction``."""
    word_hashes = context.hashes()
    lengths = context.counts()
    prefix_hashes = np.zeros((max_steps + 1, len(anchors)), np.uint64)
    prefix_hashes[0] = anchors
    active_idx = np.arange(len(anchors))
    for step in range(max_steps):
        active_idx = active_idx[lengths[active_idx] > step]
        prefix_hashes[step + 1, active_idx] = chain(
            prefix_hashes[step, active_idx],
            word_hashes[start_idx[active_idx] + direction * step],
        )
    return prefix_hashes


def _remove_spans(batches: Batches) -> Batches:
    """Merge each row's spans, then remove the words they cover along with any trailing whitespace."""
    for batch in split_batches(batches):
        words, spans = Words.split(batch["text"]), batch["spans"].flatten()
        word_counts, row_idx = words.counts(), np.arange(batch.num_rows + 1)
        span_to_row = np.repeat(
            row_idx[:-1], pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        )
        starts, ends = (
            np.minimum(spans.field(name).to_numpy(), word_counts[span_to_row])
            for name in ("start", "end")
        )
        # Pad each text by one position so that spans from adjacent rows are not merged.
        row_offsets = words.first + row_idx
        is_nonempty = starts < ends
        starts, ends = merge_spans(
            (row_offsets[span_to_row] + starts)[is_nonempty],
            (row_offsets[span_to_row] + ends)[is_nonempty],
        )
        span_offsets = np.searchsorted(starts, row_offsets)
        span_to_row = np.repeat(row_idx[:-1], np.diff(span_offsets))

        byte_starts = words.starts[starts - span_to_row]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends - span_to_row],
            words.offsets[span_to_row + 1],
        )
        remaining_bytes, _ = to_flat_bytes(
            slice_spans(
                words.data,
                np.append(0, byte_ends),
                np.append(byte_starts, len(words.data)),
            )
        )
        texts = from_flat_bytes(
            remaining_bytes,
            words.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        ).view(pa.string())
        repeats = pa.StructArray.from_arrays(
            [starts - row_offsets[span_to_row], ends - row_offsets[span_to_row]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name != "spans"}
            | {
                "text": pc.if_else(batch["text"].is_valid(), texts, None),
                "n_words": word_counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "repeats": to_list_array(repeats, span_offsets),
            }
        )
