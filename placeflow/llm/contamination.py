"""Detect benchmark contamination in documents, tolerating word substitutions, insertions and deletions.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step
emits the current word, and a random bit derived from the word and the step decides whether to advance.
Walks over similar sequences diverge at an edit but soon resynchronize, so a small edit distance maps
to a small Hamming distance. A few sampled steps of a walk form a hash key, and many walks are run so
that at least one key is likely to collide. Windows that share a key with an item are then verified by
exact alignment. Walks rarely resynchronize after a long gap, so each item is split into short segments
that are compared with windows of the same size. If an item occurs at a given edit rate, at least one
of its segments occurs at that rate or lower, wherever the edits are, and locates the whole item.

Windows are prefiltered to avoid embedding every position. An edit breaks at most two word bigrams, so
a window with too few benchmark bigrams cannot match any item. This filter has no false negatives.

The corpus is scanned once. For a small benchmark, the index is broadcast to avoid a shuffle. A large
benchmark is embedded on the executors into a table of keys, which is joined with the window keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from placeflow.llm.alignment import find_fuzzy_matches
from placeflow.llm.batches import (
    Batches,
    covered_positions,
    to_list_array,
    merge_spans,
    split_batches,
    concat_ranges,
    find_run_starts,
    select_doc_texts,
)
from placeflow.llm.words import Words, chain, mix64, sliding_reduce
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.relational.membership import anti_join
from placeflow.session import get_shuffle_partitions
from placeflow.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_measuring,
)

# Maximum benchmark size for a broadcast index, and maximum size of each of the two filters used for larger benchmarks.
BROADCAST_BYTES = 4 << 20
FILTER_BYTES = 64 << 20
FILTER_BLOCK = 1 << 16
SLOTS_PER_PAIR = 16
KEYS_PER_SLOT = 2
# Each segment size uses one of the 16 bits in a bigram filter slot.
SEGMENT_WORDS = 9
# Any run of this many consecutive words of an item contains a complete segment.
MIN_PARTIAL_MATCH_WORDS = 2 * SEGMENT_WORDS - 1
MAX_WALK_CELLS = 1 << 21
CALIBRATION_TRIALS = 200

# Pad both sides of each text so a window can extend past it without overlapping the adjacent text.
_PADDING_WORDS = SEGMENT_WORDS
_LEAK_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item_id", "start", "end", "edits"], pa.int64())
    | {"kind": pa.string()}
)
_SEGMENT_SCHEMA = "item bigint, offset bigint, size bigint, mask bigint, pairs array<bigint>, keys array<bigint>"
# Each row holds either a window key, or the id and text of a document that produced one.
_PROBE_SCHEMA = pa.schema(
    dict.fromkeys(["row", "position", "key", "nearby", "id"], pa.int64())
    | {"text": pa.string()}
)
# Offsets of the six-bit fields of a key that select its bits within a Bloom filter slot.
_KEY_BIT_OFFSETS = range(28, 64, 6)


@dataclass(frozen=True)
class MatchTolerance:
    """Match thresholds and target recall for benchmark items.

    A passage matches if at most ``edit_share`` of its words must be substituted, inserted or deleted. A match
    with that many edits, in any positions, is found with probability at least ``recall``; exact matches are
    always found. Items with fewer than ``short_words`` words are flagged, since they may be common phrases.
    If ``part_words`` is set, that many consecutive words of an item count as a partial match. Partial matches
    of at least ``MIN_PARTIAL_MATCH_WORDS`` words are always found.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    short_words: int = 5
    part_words: int | None = None
    key_words: int = 3
    seed: int = 0

    def edits(self, length: int) -> int:
        return int(length * self.edit_share)

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, length: int, num_walks: int
    ) -> np.ndarray:
        """Return a (window, walk) array of hash keys for the windows beginning at ``starts``."""
        sample_ids = np.arange(num_walks * self.key_words, dtype=np.uint64).reshape(
            num_walks, -1
        )
        draws = chain(np.full_like(sample_ids, self.seed + 1), sample_ids)
        # Sample one step from each of ``key_words`` equal parts of a walk. A walk takes two steps per word.
        relative_steps = (
            2 * (np.arange(self.key_words) + draws / 2**64) / self.key_words
        )
        walk_offsets = random_walks(symbols, starts, mix64(draws[:, 0]), 2 * length)
        keys = draws[:, 0]
        for steps in (relative_steps * length).astype(int).T:
            offsets = walk_offsets[steps, np.arange(num_walks)].T
            keys = chain(
                keys,
                symbols.take(starts[:, None] + offsets, mode="clip")
                * (offsets < length),
            )
        return keys

    def walks_needed(self, length: int) -> int:
        """Estimate the number of walks needed to reach the target recall for a segment's worst-case edit variant.

        Recall is measured on random segments, using the two windows aligned with the start and end of each variant.
        """
        if not self.edits(length):
            return 1
        rng = np.random.default_rng([self.seed, length])
        variants = list(_generate_edit_variants(length, self.edits(length), rng))
        # For each variant and trial: the original segment and both windows.
        words = rng.integers(
            1, 2**64, (len(variants), CALIBRATION_TRIALS, 3, length), np.uint64
        )
        for variant, trials in zip(variants, words):
            for window, source_indices in enumerate(
                [
                    (variant + [-1] * length)[:length],
                    ([-1] * length + variant)[-length:],
                ],
                1,
            ):
                trials[:, window] = np.where(
                    np.array(source_indices) < 0,
                    trials[:, window],
                    trials[:, 0, source_indices],
                )
        missed, num_walks = np.arange(len(variants) * CALIBRATION_TRIALS), 4
        # Target half the allowed miss rate to leave a margin for sampling error.
        while (
            np.bincount(missed // CALIBRATION_TRIALS).max(initial=0)
            > CALIBRATION_TRIALS * (1 - self.recall) / 2
        ):
            num_walks += num_walks // 2
            matched = []
            for chunk in _batch_windows(missed, num_walks, length):
                segment_keys, *window_keys = (
                    self.keys(
                        words.ravel(), length * (3 * chunk + row), length, num_walks
                    )
                    for row in range(3)
                )
                matched.append((segment_keys == np.array(window_keys)).any(axis=(0, 2)))
            missed = missed[~np.concatenate(matched)]
        return num_walks


def _generate_edit_variants(
    length: int, edits: int, rng: np.random.Generator
) -> Iterator[list[int]]:
    """Yield variants as word indices (-1 for a new word): every contiguous run of edits, then random scattered edits."""
    positions = list(range(length))
    for pos, (deleted, inserted) in product(
        positions, [(edits, 0), (edits, edits), (0, edits)]
    ):
        yield positions[:pos] + [-1] * inserted + positions[pos + deleted :]
    for _ in range(3 * length if edits > 1 else 0):
        edit_types = dict(
            zip(rng.choice(length, edits, replace=False), rng.integers(1, 4, edits))
        )
        yield [
            word
            for pos in positions
            for word in ([pos], [], [-1], [pos, -1])[edit_types.get(pos, 0)]
        ]


def random_walks(
    symbols: np.ndarray, starts: np.ndarray, seeds: np.ndarray, steps: int
) -> np.ndarray:
    """Return the CGK walk offsets as a (step, seed, start) array. One hash per word supplies the random bits for 64 steps."""
    covered = covered_positions(starts, starts + steps)
    words = symbols.take(covered, mode="clip")
    origins = (
        np.searchsorted(covered, starts) + len(covered) * np.arange(len(seeds))[:, None]
    )
    positions = origins.copy()
    walk_offsets = np.empty((steps, *origins.shape), np.int32)
    for step in range(steps):
        if step % 64 == 0:
            random_bits = (
                chain(seeds[:, None] + np.uint64(step), words).view(np.int64).ravel()
            )
        np.subtract(positions, origins, out=walk_offsets[step], casting="unsafe")
        positions += random_bits[positions] >> step % 64 & 1
    return walk_offsets


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per occurrence of a benchmark item (``item_id``, ``text``) in a document.

    The output columns are ``doc_id``, ``item_id``, the half-open word range ``start`` and ``end``, the number
    of word ``edits``, and ``kind`` (``whole``, ``short`` or ``part``). Overlapping matches are resolved by
    fewest edits, then earliest end, then shortest span.
    Matching ignores case and punctuation. Each text is scanned independently and is never truncated.
    Null and empty texts match nothing. Null ids are preserved. Items with identical text are reported
    separately. Duplicate item rows are deduplicated, but duplicate document rows are not.
    Extra columns are ignored regardless of name. The result is empty if either input is empty.
    """
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items = items.where("text IS NOT NULL")
    if (
        items.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()[0]
        > BROADCAST_BYTES
    ):
        return _find_leaks_by_join(select_doc_texts(docs), items, tolerance)
    index = docs.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), tolerance)
    )
    return select_doc_texts(docs).mapInArrow(
        partial(_search_batches, index, tolerance), from_arrow_schema(_LEAK_SCHEMA)
    )


def remove_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    pardon_short: bool = False,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns. ``pardon_short`` ignores short items.

    Rows are matched by text, so they do not need an id.
    """
    keyed_docs = docs.selectExpr("xxhash64(text) AS doc_id", "struct(*) AS document")
    leaks = find_leaks(
        keyed_docs.select("doc_id", "document.text"), benchmark, tolerance
    )
    contaminated_ids = materialize(
        leaks.where("kind != 'short'" if pardon_short else "true").select("doc_id")
    )
    return anti_join(keyed_docs, contaminated_ids.distinct(), ["doc_id"]).select(
        "document.*"
    )


def _batch_windows(starts: np.ndarray, num_walks: int, length: int) -> list[np.ndarray]:
    """Split the windows into chunks whose walks fit within ``MAX_WALK_CELLS``."""
    chunk_size = max(MAX_WALK_CELLS // (2 * length * num_walks), 1)
    return [starts[low : low + chunk_size] for low in range(0, len(starts), chunk_size)]


def _pair_slots(symbols: np.ndarray, bigram_filter: np.ndarray) -> np.ndarray:
    return (sliding_reduce(symbols, 2) & len(bigram_filter) - 1).view(np.int64)


def _split_segments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each item into segments of near-equal length and return their item indices, offsets and lengths."""
    word_counts = words.counts()
    segment_counts = -(-word_counts // SEGMENT_WORDS)
    item_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
    offsets, ends = (
        idx * word_counts[item_idx] // segment_counts[item_idx]
        for idx in (segment_idx, segment_idx + 1)
    )
    return item_idx, offsets, ends - offsets


def _encode_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the zero-padded word hashes of all texts, plus each text's start offset and word count."""
    words = Words.folded(texts)
    word_counts = words.counts()
    text_starts = words.first[:-1] + _PADDING_WORDS * (2 * np.arange(len(texts)) + 1)
    symbols = np.zeros(words.first[-1] + 2 * _PADDING_WORDS * len(texts), np.uint64)
    symbols[concat_ranges(text_starts, word_counts)] = words.hashes()
    return symbols, text_starts, word_counts


def _build_index(items: pa.Table, tolerance: MatchTolerance) -> dict:
    """Build the benchmark index: word hashes, segments, a mask of segment sizes per bigram, and sorted keys per size."""
    items = items.group_by(items.column_names, use_threads=False).aggregate([])
    words = Words.folded(items["text"].combine_chunks())
    item_idx, offsets, lengths = _split_segments(words)
    symbols = words.hashes()
    starts = words.first[item_idx] + offsets

    bigram_filter = np.zeros(
        1 << (SLOTS_PER_PAIR * len(symbols)).bit_length(), np.uint16
    )
    slots = _pair_slots(symbols, bigram_filter)
    key_tables = {}
    for size in np.unique(lengths).tolist():
        segment_ids, num_walks = np.flatnonzero(
            lengths == size
        ), tolerance.walks_needed(size)
        bigram_filter[slots[starts[segment_ids, None] + np.arange(size - 1)]] |= (
            1 << size - 1
        )
        keys = np.vstack(
            [
                tolerance.keys(symbols, chunk, size, num_walks)
                for chunk in _batch_windows(starts[segment_ids], num_walks, size)
            ]
        )
        order = np.argsort(keys, axis=None)
        key_tables[size] = (
            num_walks,
            keys.ravel()[order],
            segment_ids[order // num_walks].astype(np.int32),
        )
    return {
        "ids": items["item_id"].to_pylist(),
        "symbols": symbols,
        "first": words.first,
        "segments": starts,
        "pairs": bigram_filter,
        "tables": key_tables,
    }


def _search_batches(
    shared: Broadcast, tolerance: MatchTolerance, batches: Batches
) -> Batches:
    index = shared.value
    for batch in split_batches(batches):
        (symbols, text_starts, word_counts), leaks = (
            _encode_with_padding(batch["text"]),
            [],
        )
        for item_idx, row, candidate_starts in _find_candidates(
            symbols, text_starts - _PADDING_WORDS, index, tolerance
        ):
            pattern = index["symbols"][
                index["first"][item_idx] : index["first"][item_idx + 1]
            ]
            text = symbols[text_starts[row] : text_starts[row] + word_counts[row]]
            for leak in _verify_candidates(
                pattern, text, candidate_starts - text_starts[row], tolerance
            ):
                leaks.append(
                    (batch["doc_id"][row].as_py(), index["ids"][item_idx], *leak)
                )
        if leaks:
            yield pa.record_batch(list(map(list, zip(*leaks))), schema=_LEAK_SCHEMA)


def _verify_candidates(
    pattern: np.ndarray,
    text: np.ndarray,
    candidate_starts: np.ndarray,
    tolerance: MatchTolerance,
) -> Iterator[tuple]:
    """Yield (start, end, edits, kind) for full matches near the candidate starts, then for partial matches outside them."""
    size = len(pattern)
    candidate_starts = np.unique(candidate_starts)
    is_matched = np.zeros(len(text), bool)
    for low, high in zip(
        *merge_spans(
            *np.clip(
                [candidate_starts - size, candidate_starts + 2 * size], 0, len(text)
            )
        )
    ):
        for start, end, edits in find_fuzzy_matches(
            pattern.tolist(), text[low:high].tolist(), tolerance.edits(size)
        ):
            is_matched[low + start : low + end] = True
            yield low + start, low + end, edits, (
                "short" if size < tolerance.short_words else "whole"
            )
    for item_start in candidate_starts if tolerance.part_words else ():
        positions = np.arange(max(item_start, 0), min(item_start + size, len(text)))
        is_new_match = (
            text[positions] == pattern[positions - item_start]
        ) & ~is_matched[positions]
        for start, end in max(item_start, 0) + np.flatnonzero(
            np.diff(is_new_match, prepend=0, append=0)
        ).reshape(-1, 2):
            if end - start >= tolerance.part_words:
                is_matched[start:end] = True
                yield start, end, 0, "part"


def _find_candidates(
    symbols: np.ndarray, text_bounds: np.ndarray, index: dict, tolerance: MatchTolerance
) -> Iterator[tuple]:
    """Yield (item index, text row, approximate item starts) for each item and text that share a key."""
    candidates = [np.empty((2, 0), np.int64)]
    for size, starts in _select_windows(
        symbols, index["pairs"], index["tables"], tolerance
    ):
        max_edits = tolerance.edits(size)
        for segment_ids, window_starts in _find_key_collisions(
            symbols, starts, size, index["tables"][size], tolerance
        ):
            # Common words can cause spurious key collisions. A true match contains nearly all of the segment's words.
            segment_starts = index["segments"][segment_ids]
            segment_words = index["symbols"][segment_starts[:, None] + np.arange(size)]
            is_present = False
            for offset in range(-max_edits, size + max_edits):
                is_present |= (
                    segment_words
                    == symbols.take(window_starts + offset, mode="clip")[:, None]
                )
            candidates.append(
                np.stack([segment_starts, window_starts])[
                    :, is_present.sum(axis=1) >= size - max_edits
                ]
            )
    segment_starts, window_starts = np.concatenate(candidates, axis=1)
    items = np.searchsorted(index["first"], segment_starts, "right") - 1
    rows = np.searchsorted(text_bounds, window_starts, "right") - 1
    order = np.lexsort([rows, items])
    candidate_starts = window_starts - (segment_starts - index["first"][items])
    for low, high in pairwise(
        [*find_run_starts(items[order], rows[order]), len(order)]
    ):
        yield items[order[low]], int(rows[order[low]]), candidate_starts[
            order[low:high]
        ]


def _select_windows(
    symbols: np.ndarray,
    pairs: np.ndarray,
    sizes: Iterable[int],
    tolerance: MatchTolerance,
) -> Iterator[tuple]:
    """Yield each segment size with the start positions of the windows that pass the bigram filter."""
    size_masks = pairs[_pair_slots(symbols, pairs)]
    bigram_hits = np.flatnonzero(size_masks * (symbols[1:] != 0))
    size_masks = size_masks[bigram_hits]
    for size in sizes:
        yield size, _find_candidate_starts(
            bigram_hits[size_masks & 1 << size - 1 != 0],
            size,
            tolerance.edits(size),
            len(symbols),
        )


def _find_candidate_starts(
    bigram_hits: np.ndarray, size: int, max_edits: int, word_count: int
) -> np.ndarray:
    """Return the positions near the start of each run of bigram hits that is dense enough to be a match."""
    min_hits = size - 1 - 2 * max_edits
    if min_hits < 1:
        return np.arange(word_count)
    run_ends = bigram_hits[min_hits - 1 :]
    run_starts = bigram_hits[: len(run_ends)]
    dense_starts = run_starts[run_ends - run_starts < size + max_edits]
    return covered_positions(
        np.maximum(dense_starts - 2 * max_edits, 0), dense_starts + max_edits + 1
    )


def _find_key_collisions(
    symbols: np.ndarray,
    starts: np.ndarray,
    size: int,
    key_table: tuple,
    tolerance: MatchTolerance,
) -> Iterator[np.ndarray]:
    """Yield two-row arrays pairing segments of the given size with the starts of windows that share a key with them.

    Identical windows, which are common in repetitive text, are embedded only once.
    """
    if not len(starts):
        return
    num_walks, sorted_keys, key_segment_ids = key_table
    covered = covered_positions(starts, starts + size)
    window_hashes = sliding_reduce(symbols.take(covered, mode="clip"), size)[
        np.searchsorted(covered, starts)
    ]
    order = np.argsort(window_hashes)
    starts = starts[order]
    bounds = np.append(find_run_starts(window_hashes[order]), len(order))
    for chunk in _batch_windows(np.arange(len(bounds) - 1), num_walks, size):
        keys = tolerance.keys(symbols, starts[bounds[chunk]], size, num_walks)
        low = np.searchsorted(sorted_keys, keys)
        window, walk = np.nonzero(sorted_keys.take(low, mode="clip") == keys)
        low = low[window, walk]
        match_counts = np.searchsorted(sorted_keys, keys[window, walk], "right") - low
        packed_pairs = key_segment_ids[concat_ranges(low, match_counts)].astype(
            np.int64
        ) * len(bounds) + np.repeat(chunk[window], match_counts)
        segment_ids, window_groups = np.divmod(np.unique(packed_pairs), len(bounds))
        group_sizes = bounds[window_groups + 1] - bounds[window_groups]
        yield np.stack(
            [
                np.repeat(segment_ids, group_sizes),
                starts[concat_ranges(bounds[window_groups], group_sizes)],
            ]
        )


@keeps_only_result
def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Implement ``find_leaks`` with a join, for benchmarks of any size. Only two size-limited filters are broadcast.

    Saturated filters let more keys through to the join but never cause false negatives. Row ids are assigned
    in the task that materializes the rows, so they are stable across all downstream steps.
    """
    spark = docs.sparkSession
    row_id = monotonically_increasing_id()
    key_join = _KeyJoin(
        tolerance,
        {size: tolerance.walks_needed(size) for size in range(1, SEGMENT_WORDS + 1)},
    )
    items = materialize(items.distinct().withColumn("item", row_id))
    segments, (sizes, bigram_count, key_count) = materialize_measuring(
        items.repartition(get_shuffle_partitions(spark), "item").mapInArrow(
            key_join.embed_items, _SEGMENT_SCHEMA
        ),
        "collect_set(size)",
        "sum(size(pairs))",
        "sum(size(keys))",
    )
    if not sizes:
        return spark.createDataFrame([], from_arrow_schema(_LEAK_SCHEMA))
    bigrams = segments.selectExpr("explode(pairs) AS key", "size")
    keys = segments.selectExpr("explode(keys) AS key", "item", "offset", "size", "mask")
    key_bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _KEY_BIT_OFFSETS
    )
    filters = (
        _build_bit_filter(
            bigrams,
            "shiftleft(1L, int(size) - 1)",
            SLOTS_PER_PAIR * bigram_count,
            np.dtype(np.uint16),
        ),
        _build_bit_filter(
            keys, key_bits_expr, key_count // KEYS_PER_SLOT, np.dtype(np.uint64)
        ),
    )

    embed_windows = partial(
        key_join.embed_windows, spark.sparkContext.broadcast(filters), sorted(sizes)
    )
    probes = materialize(
        docs.withColumn("row", row_id).mapInArrow(
            embed_windows, from_arrow_schema(_PROBE_SCHEMA)
        )
    )
    collisions = skew_join(
        probes.where("key IS NOT NULL").drop("id", "text"), keys, ["key"], "inner"
    )
    # Common words can cause spurious key collisions. A true match contains nearly all of the segment's words.
    collisions = collisions.where(
        f"bit_count(mask & ~nearby) <= size * {tolerance.edit_share}D"
    )
    candidates = materialize(
        aggregate(
            collisions, ["row", "item"], "collect_set(position - offset) AS beginnings"
        )
    )

    candidate_docs = (
        probes.where("text IS NOT NULL")
        .select("row", "id", "text")
        .join(candidates, "row", "semi")
    )
    candidate_items = skew_join(candidates, items, ["item"], "inner").selectExpr(
        "row", "item_id AS id", "text", "beginnings"
    )
    docs_and_items = candidate_docs.unionByName(
        candidate_items, allowMissingColumns=True
    ).repartition(get_shuffle_partitions(spark), "row")
    docs_and_items = docs_and_items.sortWithinPartitions(
        "row", col("beginnings").isNotNull()
    )
    return docs_and_items.mapInArrow(key_join.verify, from_arrow_schema(_LEAK_SCHEMA))


def _build_bit_filter(
    df: DataFrame, bits_expr: str, target_slots: int, dtype: np.dtype
) -> np.ndarray:
    """Build a filter of at most ``FILTER_BYTES`` by OR-ing each row's ``bits_expr`` into the slot for its ``key``."""
    num_slots = min(1 << target_slots.bit_length(), FILTER_BYTES // dtype.itemsize)
    block_size = min(num_slots, FILTER_BLOCK)

    def build_block(group: pa.Table) -> pa.Table:
        cells = np.zeros(block_size, dtype)
        cells[group["slot"].to_numpy() % block_size] = group["bits"].to_numpy()
        return pa.table({"block": group["block"][:1], "cells": [cells.tobytes()]})

    slot_masks = aggregate(
        df, [f"key & {num_slots - 1} AS slot"], f"bit_or({bits_expr}) AS bits"
    )
    blocks = slot_masks.selectExpr("*", f"slot div {block_size} AS block").groupBy(
        "block"
    )
    bit_filter = np.zeros((num_slots // block_size, block_size), dtype)
    for block, cells in blocks.applyInArrow(
        build_block, "block bigint, cells binary"
    ).collect():
        bit_filter[block] = np.frombuffer(cells, dtype)
    return bit_filter.ravel()


def _word_masks(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit mask per span, in which each word sets one bit. A word whose bit is unset is absent from the span."""
    words = symbols.take(starts[:, None] + np.arange(length), mode="clip")
    return np.bitwise_or.reduce(np.uint64(1) << (words & 63), axis=1).view(np.int64)


def _hashes_to_list_array(hashes: np.ndarray) -> pa.Array:
    return to_list_array(
        hashes.ravel().view(np.int64), hashes.shape[1] * np.arange(len(hashes) + 1)
    )


def _build_probe_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["row"]), field.type) for field in _PROBE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_PROBE_SCHEMA)


@dataclass(frozen=True)
class _KeyJoin:
    """Executor-side steps of ``_find_leaks_by_join``. ``walks`` maps each segment size to its number of walks."""

    tolerance: MatchTolerance
    walks: dict[int, int]

    def keys(self, symbols: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        return chain(
            self.tolerance.keys(symbols, starts, size, self.walks[size]),
            np.uint64(size),
        )

    def embed_items(self, batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = Words.folded(batch["text"])
            item_idx, offsets, lengths = _split_segments(words)
            symbols = words.hashes()
            bigrams = sliding_reduce(symbols, 2)
            for size, num_walks in self.walks.items():
                for chunk in _batch_windows(
                    np.flatnonzero(lengths == size), num_walks, size
                ):
                    starts = words.first[item_idx[chunk]] + offsets[chunk]
                    yield pa.record_batch(
                        {
                            "item": batch["item"].take(item_idx[chunk]),
                            "offset": offsets[chunk],
                            "size": lengths[chunk],
                            "mask": _word_masks(symbols, starts, size),
                            "pairs": _hashes_to_list_array(
                                bigrams[starts[:, None] + np.arange(size - 1)]
                            ),
                            "keys": _hashes_to_list_array(
                                self.keys(symbols, starts, size)
                            ),
                        }
                    )

    def embed_windows(
        self, filters: Broadcast, sizes: list[int], batches: Batches
    ) -> Batches:
        """Yield the window keys that pass both filters, plus one row for each document that contains them."""
        bigram_filter, bloom_filter = filters.value
        for batch in split_batches(batches):
            symbols, text_starts, _ = _encode_with_padding(batch["text"])
            is_candidate = np.zeros(batch.num_rows, bool)
            for size, starts in _select_windows(
                symbols, bigram_filter, sizes, self.tolerance
            ):
                max_edits = self.tolerance.edits(size)
                for chunk in _batch_windows(starts, self.walks[size], size):
                    keys = self.keys(symbols, chunk, size)
                    bits = reduce(
                        np.bitwise_or,
                        (
                            np.uint64(1) << (keys >> shift & 63)
                            for shift in _KEY_BIT_OFFSETS
                        ),
                    )
                    window, walk = np.nonzero(
                        bloom_filter[keys & len(bloom_filter) - 1] & bits == bits
                    )
                    rows = (
                        np.searchsorted(
                            text_starts - _PADDING_WORDS, chunk[window], "right"
                        )
                        - 1
                    )
                    is_candidate[rows] = True
                    yield _build_probe_batch(
                        row=batch["row"].take(rows),
                        position=chunk[window] - text_starts[rows],
                        key=keys[window, walk].view(np.int64),
                        nearby=_word_masks(
                            symbols, chunk[window] - max_edits, size + 2 * max_edits
                        ),
                    )
            candidate_docs = batch.filter(is_candidate)
            yield _build_probe_batch(
                row=candidate_docs["row"],
                id=candidate_docs["doc_id"],
                text=candidate_docs["text"],
            )

    def verify(self, batches: Batches) -> Batches:
        """Verify candidate matches. Each document must appear once in the input, followed by its candidate items."""
        doc_id = text = None
        for batch in split_batches(batches):
            words, leaks = Words.folded(batch["text"]), []
            symbols_by_row = np.split(words.hashes(), words.first[1:-1])
            for record_id, symbols, candidate_starts in zip(
                batch["id"].to_pylist(), symbols_by_row, batch["beginnings"]
            ):
                if candidate_starts.is_valid:
                    matches = _verify_candidates(
                        symbols,
                        text,
                        candidate_starts.values.to_numpy(),
                        self.tolerance,
                    )
                    leaks += [(doc_id, record_id, *leak) for leak in matches]
                else:
                    doc_id, text = record_id, symbols
            if leaks:
                yield pa.record_batch(list(map(list, zip(*leaks))), schema=_LEAK_SCHEMA)
