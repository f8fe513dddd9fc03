"""Near-duplicate document clustering with SuperMinHash (Ertl, 2017) and LSH.

Documents with identical shingle sets are deduplicated first. The remaining signatures are split into
bands, and documents that share a band are grouped into a neighbourhood, where their full sets are compared.
Each task emits only a spanning forest of the matches it finds, so a cluster costs one edge per member.

A large neighbourhood is first compared in overlapping random blocks, which connects a cluster of near
duplicates in linear time. Most documents still outside its largest component have too many unique
shingles to reach the threshold, and can safely be pruned.

The remaining candidates, such as pages generated from one template, are rebucketed with longer bands
for as long as that saves work, and are compared by parity bitmap instead of by text. Only those that
pass the bitmap filter get an exact comparison.
"""

import hashlib
import math
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from placeflow.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    find_run_starts,
    select_doc_texts,
)
from placeflow.llm.neighbourhoods import (
    TILE_KEYS,
    join_skewed_groups,
    map_tiles,
    build_neighbourhoods,
    reblock_largest_group_last,
    pair_blocks,
    filter_unmerged_neighbourhoods,
    with_block_count,
)
from placeflow.llm.parity import parity_bitmap, find_candidate_pairs
from placeflow.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    chain,
    mix64,
    number_pairs,
    sliding_reduce,
)
from placeflow.relational.graph import connected_components, union_find
from placeflow.relational.joins import repartition_for_fanout
from placeflow.relational.keyed import aggregate
from placeflow.relational.membership import bloom_filter, anti_join
from placeflow.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_count,
    materialize_measuring,
)

# Target documents per block. A block holds fewer if their total shingle count exceeds BLOCK_SHINGLES.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000
# Number of bitmaps that take up the same block capacity as one text.
BITMAPS_PER_TEXT = 8
# Sketching stores a permutation of all slots per shingle, so use small batches to bound memory.
SKETCHED_BYTES = 300_000
SHUFFLED_ELEMENTS = 50_000
SIGNATURE_SLOTS = 320
MAX_MATRIX_CELLS = 1 << 22

_SKETCH_SCHEMA = "id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
_SHINGLE_SCHEMA = "id bigint, holder bigint, n_shingles bigint, shingle bigint"


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and LSH parameters for near-duplicate matching.

    Two documents match if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words)
    is at least ``threshold``. Enough bands of ``band_size`` values are used to keep the false negative
    rate at the threshold below ``miss_rate``; the rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 6
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def with_longer_bands(self) -> "Resemblance":
        """Return a copy with longer bands, and about twice as many, for the same threshold and miss rate."""
        increment = math.log(0.5, min(self.threshold, 0.99))
        return replace(self, band_size=self.band_size + math.ceil(increment))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.split(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = sliding_reduce(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.first.tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
            else:
                sets.append(
                    sliding_reduce(hashes[start:end], end - start)
                    + np.uint64(end - start)
                )
        return sets

    def numbered_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as collision-free integer ids."""
        words = Words.split(pc.ascii_lower(texts))
        word_counts = words.counts()
        # Zero-pad short texts to the length of one shingle.
        offsets = lengths_to_offsets(np.maximum(word_counts, self.shingle_words))
        padded = np.zeros(offsets[-1], np.int64)
        padded[concat_ranges(offsets[:-1], word_counts)] = words.numbers() + 1
        shingles = sliding_reduce(padded, self.shingle_words, number_pairs)
        shingle_counts = (np.diff(offsets) - self.shingle_words + 1) * (word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(offsets, shingle_counts)
        )
        return [
            shingle_ids[find_run_starts(shingle_ids)] for shingle_ids in sorted_shingles
        ]

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a (set, band) array of LSH keys, using independent signatures for bands beyond ``SIGNATURE_SLOTS``."""
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(sets), 1))
        bands_per_signature = max(SIGNATURE_SLOTS // self.band_size, 1)
        for start in range(0, self.bands, bands_per_signature):
            chunk, seed = keys[:, start : start + bands_per_signature], mix64(
                np.array([start], np.uint64)
            )
            signatures = super_min_hash(
                [elements ^ seed for elements in sets], chunk.shape[1] * self.band_size
            )
            for offset in range(self.band_size):
                chunk[:] = chain(chunk, signatures[:, offset :: self.band_size])
        return keys

    def sketch(self, batches: Batches) -> Batches:
        for batch in split_batches(batches, size=SKETCHED_BYTES):
            sets = self.shingle_sets(batch["text"])
            buckets = self.band_keys(sets).ravel()
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "buckets": to_list_array(
                        buckets.view(np.int64), self.bands * np.arange(len(sets) + 1)
                    ),
                }
            )

    def list_shingles(self, batches: Batches) -> Batches:
        """Explode to one row per shingle, adding ``holder`` as a sentinel so every text has a unique shingle."""
        for batch in split_batches(batches):
            text_hashes = batch["holder"].to_numpy().view(np.uint64)
            sets = list(map(np.append, self.shingle_sets(batch["text"]), text_hashes))
            sizes = np.array([len(shingles) for shingles in sets])
            rows = batch.drop_columns("text").append_column("n_shingles", sizes - 1)
            yield rows.take(np.repeat(np.arange(len(sets)), sizes)).append_column(
                "shingle", np.concatenate(sets).view(np.int64)
            )

    def draw_bitmaps(self, batches: Batches) -> Batches:
        """Replace each text with its shingle count, ``n_shingles``, and the parity ``bitmap`` of its shingles."""
        for batch in split_batches(batches):
            sets = self.shingle_sets(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, sets), pa.int64())
            )
            yield with_counts.append_column(
                "bitmap", pa.array(map(parity_bitmap, sets), pa.binary())
            )

    def screen(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Group a tile's rows whose bitmaps allow a new match. Identical groups get the same pivot across tiles."""
        ids = tile["id"].to_numpy()
        components = tile["component"].to_numpy()
        roots = np.arange(len(ids))
        for left, right in find_candidate_pairs(
            tile["bitmap"], tile["n_shingles"].to_numpy(), float(self.fraction)
        ):
            if (
                is_new := (components[left] != components[right])
                & (roots[left] != roots[right])
            ).any():
                roots = union_find(len(ids), roots[left[is_new]], roots[right[is_new]])[
                    roots
                ]
        pivots = np.zeros(len(ids), np.uint64)
        np.add.at(pivots, roots, mix64(ids.view(np.uint64) + GOLDEN_RATIO_64))
        grouped = pa.record_batch(
            {"pivot": pivots[roots].view(np.int64), "id": ids, "share": tile["share"]}
        )
        return grouped.filter(np.bincount(roots)[roots] > 1)

    def link(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Compare a tile's documents by exact Jaccard similarity and return a spanning forest of the matches."""
        sets = self.numbered_sets(tile["text"])
        cutoff = self.fraction
        sizes = np.array([len(shingles) for shingles in sets])
        overlap = intersection_sizes(sets)
        is_match = (overlap > 0) & (
            cutoff.denominator * overlap
            >= cutoff.numerator * (sizes[:, None] + sizes - overlap)
        )
        ids = tile["id"].to_numpy()
        roots = ids[union_find(len(ids), *np.nonzero(np.triu(is_match, 1)))]
        return pa.record_batch(
            {"source": roots[roots != ids], "target": ids[roots != ids]}
        )


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the minimum id in the connected component, and that document is the one kept.
    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    counts as one shingle; long texts are never truncated. Null and blank texts never match.
    Rows with a null id never match either, and are kept with a null component. Rows that share an id
    are treated as one document with the union of their matches.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    texts = select_doc_texts(docs)
    sketches = materialize(texts.mapInArrow(resemblance.sketch, _SKETCH_SCHEMA))
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    digest_groups = aggregate(
        valid_sketches, ["digest"], "min(id) AS original", "count(*) AS size"
    ).where("size > 1")
    duplicates = join_skewed_groups(
        valid_sketches.select("id", "digest"),
        materialize(digest_groups),
        "digest",
        "inner",
    )
    duplicates = materialize(duplicates.where("id <> original"))
    deduplicated = anti_join(valid_sketches, duplicates, ["id", "digest"])
    members = build_neighbourhoods(
        deduplicated.selectExpr("id", "explode(buckets) AS bucket", "true AS resident")
    )

    share_expr = f"least(greatest(max(n_shingles) / {BLOCK_SHINGLES}, 1 / {BLOCK_DOCUMENTS}), 1 / 2)"
    members = materialize(
        members.join(aggregate(valid_sketches, ["id"], f"{share_expr} AS share"), "id")
    )
    members, multi_block_count = materialize_and_count(
        with_block_count(members, "share"), "blocks > 1"
    )

    def with_texts(
        df: DataFrame, source: DataFrame = texts.withColumnRenamed("doc_id", "id")
    ) -> DataFrame:
        return df.join(bloom_filter(source.select("id", "text"), df, ["id"]), "id")

    def find_edges(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles.select(*TILE_KEYS, "id", "text"),
            resemblance.link,
            "source bigint, target bigint",
        )

    edges = find_edges(_assign_overlapping_blocks(with_texts(members))).union(
        duplicates.select("original", "id")
    )
    components = connected_components(edges)
    if multi_block_count:
        unmerged = filter_unmerged_neighbourhoods(
            members.where("blocks > 1"), components
        )
        member_texts, count = materialize_and_count(
            with_texts(materialize(unmerged.select("id", "share").distinct()))
        )
        if count:
            size_filtered, count = materialize_and_count(
                _filter_by_size_limits(
                    unmerged, _compute_size_limits(member_texts, resemblance)
                )
            )
        if count:
            candidates, count = materialize_and_count(
                _prune_candidates(size_filtered, member_texts, components, resemblance)
            )
        if count:
            tiles = pair_blocks(
                with_texts(
                    materialize(
                        reblock_largest_group_last(
                            filter_unmerged_neighbourhoods(candidates, components)
                        )
                    ),
                    member_texts,
                )
            )
            components = connected_components(find_edges(tiles).union(components))
    return sketches.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Keep one document per cluster, with all its columns. For duplicate ids, keep the row whose text sorts first."""
    id_counts = aggregate(
        near_duplicate_groups(docs, resemblance).where("doc_id IS NOT NULL"),
        ["doc_id", "kept"],
        "count(*) AS size",
    )
    affected_ids, duplicate_id_count = materialize_and_count(
        id_counts.where("NOT kept OR size > 1"), "kept"
    )
    unique_docs = anti_join(docs, affected_ids, ["doc_id"])
    if not duplicate_id_count:
        return unique_docs
    candidates = bloom_filter(docs, affected_ids.where("kept"), ["doc_id"]).select(
        "doc_id", struct("*").alias("document")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            "document.text", col("document").cast("string")
        )
    )
    ranked = candidates.join(affected_ids.where("kept"), "doc_id", "semi").withColumn(
        "place", row_number
    )
    return unique_docs.union(ranked.where("place = 1").select("document.*"))


def _assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each multi-block neighbourhood twice, so one set of blocks connects the blocks of the other."""
    first_block = "pmod(xxhash64(id), blocks)"
    second_block = "blocks + pmod(xxhash64(id, pivot), blocks)"
    assigned = members.selectExpr(
        "*",
        f"explode(IF(blocks > 1, array({first_block}, {second_block}), array(0L))) AS low_block",
    )
    return assigned.selectExpr("*", "low_block AS high_block")


def _compute_size_limits(
    member_texts: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Return each member's ``n_shingles`` and ``partner_limit``, the maximum shingle count of a matching member.

    Shingles unique to one member cannot be in any intersection. If s of its n shingles are shared, a document
    can reach the threshold t only with documents of at most s (1 + t) / t - n shingles.
    """
    members = repartition_for_fanout(member_texts, ["id"]).selectExpr(
        "id", "xxhash64(text) AS holder", "text"
    )
    shingles = members.mapInArrow(resemblance.list_shingles, _SHINGLE_SCHEMA)
    text_keys = ["holder", "id", "n_shingles"]
    min_exprs = (f"min({name}) AS {name}" for name in text_keys)
    unshared_shingles = aggregate(
        shingles, ["shingle"], *min_exprs, "max(holder) AS rival"
    ).where("holder = rival")
    limit_expr = f"ceil((n_shingles - count_if(shingle <> holder)) * {1 + 1 / resemblance.threshold}D) - n_shingles"
    text_limits = aggregate(
        unshared_shingles, text_keys, f"{limit_expr} AS partner_limit"
    )
    return aggregate(
        text_limits,
        ["id"],
        "min(n_shingles) AS n_shingles",
        "max(partner_limit) AS partner_limit",
    )


def _filter_by_size_limits(unmerged: DataFrame, limits: DataFrame) -> DataFrame:
    """Keep members whose size limits allow a match, ignoring pairs within the largest component."""
    members = materialize(unmerged.join(limits, "id"))
    agg_exprs = (
        "min(n_shingles) AS n_shingles",
        "max(partner_limit) AS partner_limit",
        "count(*) AS size",
    )
    size_bins = aggregate(
        members, ["pivot", "is_main", "floor(log(1.01, n_shingles + 1))"], *agg_exprs
    )
    bounds_expr = "collect_list(struct(is_main, n_shingles, partner_limit)) AS offers"
    can_match = "NOT (is_main AND other.is_main) AND other.n_shingles <= partner_limit AND n_shingles <= other.partner_limit"
    summary = materialize(
        aggregate(size_bins, ["pivot"], bounds_expr, "sum(size) AS size")
    )
    with_bounds = join_skewed_groups(members, summary, "pivot", "inner")
    return with_bounds.where(f"exists(offers, other -> {can_match})").select(
        *unmerged.columns
    )


def _prune_candidates(
    members: DataFrame,
    member_texts: DataFrame,
    components: DataFrame,
    resemblance: Resemblance,
) -> DataFrame:
    """Apply the bitmap filter to ``members`` and return small neighbourhoods that cover the matches not yet found."""
    ids, id_count = materialize_and_count(members.select("id").distinct())
    member_texts = repartition_for_fanout(
        bloom_filter(member_texts, ids, ["id"]), ["id"]
    )
    bitmaps = member_texts.mapInArrow(
        resemblance.draw_bitmaps,
        "id bigint, share double, n_shingles bigint, bitmap binary",
    )
    labelled = bitmaps.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr("* EXCEPT (component)", "coalesce(component, id) AS component")
    tiles = pair_blocks(
        _select_cheapest_blocks(
            members, member_texts, id_count, components, resemblance
        ).join(labelled, "id")
    )
    return map_tiles(
        tiles, resemblance.screen, "pivot bigint, id bigint, share double"
    ).distinct()


def _select_cheapest_blocks(
    members: DataFrame,
    member_texts: DataFrame,
    size: int,
    components: DataFrame,
    resemblance: Resemblance,
) -> DataFrame:
    """Return the bitmap blocks with the fewest tile rows, built from the current neighbourhoods or longer bands.

    Longer bands produce smaller buckets, but more of them. They are tried while their key count is below half
    the best row count so far. The key count doubles each time, so all attempts together cost at most that many rows.
    """

    def build_blocks(unmerged: DataFrame) -> tuple[DataFrame, int]:
        blocks = reblock_largest_group_last(
            unmerged.withColumn("share", col("share") / BITMAPS_PER_TEXT)
        )
        blocks, (row_count,) = materialize_measuring(blocks, "sum(partners)")
        return blocks, row_count or 0

    best_blocks, min_row_count = build_blocks(members)
    next_resemblance = resemblance.with_longer_bands()
    while resemblance.bands < next_resemblance.bands < min_row_count / (2 * size):
        sketches = member_texts.withColumnRenamed("id", "doc_id").mapInArrow(
            next_resemblance.sketch, _SKETCH_SCHEMA
        )
        entries = sketches.join(member_texts.drop("text"), "id").selectExpr(
            "explode(buckets) AS pivot", "id", "share"
        )
        blocks, row_count = build_blocks(
            filter_unmerged_neighbourhoods(entries, components)
        )
        if row_count < min_row_count:
            best_blocks, min_row_count = blocks, row_count
        resemblance = next_resemblance
        next_resemblance = next_resemblance.with_longer_bands()
    return best_blocks


def super_min_hash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` values for each set of hashes.

    Each element generates its own permutation of the slots and gives its j-th slot the value j plus a random
    fraction; each slot keeps the minimum. One element cannot have low values in many slots, so variance is lower
    than with independent slots. Step j of the Fisher-Yates shuffle is vectorized over all elements, and a set
    stops once all its slots are filled, because later values are always larger. The top 16 bits store the step.
    """
    signatures = _compute_slot_minima(
        [elements[:SHUFFLED_ELEMENTS] for elements in sets], size
    )
    # Process the remaining elements of large sets in chunks.
    for signature, elements in zip(signatures, sets):
        for start in range(SHUFFLED_ELEMENTS, len(elements), SHUFFLED_ELEMENTS):
            np.minimum(
                signature,
                _compute_slot_minima(
                    [elements[start : start + SHUFFLED_ELEMENTS]], size
                )[0],
                out=signature,
            )
    return signatures


def _compute_slot_minima(sets: list[np.ndarray], size: int) -> np.ndarray:
    empty_slot = np.iinfo(np.uint64).max
    signatures = np.full((len(sets), size), empty_slot)
    set_sizes = np.array([len(elements) for elements in sets])
    states = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), set_sizes)
    permutations = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), len(states))
    offsets = size * np.arange(len(states))
    active_sets = np.flatnonzero(set_sizes)
    for step in range(size):
        states = states + GOLDEN_RATIO_64
        random_bits = mix64(states)
        swap_indices = (
            offsets + step + ((random_bits >> 48) * (size - step) >> 16).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + step]
        np.minimum.at(
            signatures.reshape(-1),
            size * set_ids + slots,
            random_bits << 16 >> 16 | np.uint64(step << 48),
        )
        is_active = signatures[active_sets].max(axis=1) == empty_slot
        if not is_active.any():
            break
        if not is_active.all():
            mask = np.repeat(is_active, set_sizes[active_sets])
            states = states[mask]
            set_ids = set_ids[mask]
            offsets = offsets[mask]
            active_sets = active_sets[is_active]
    return signatures


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by multiplying bounded-size incidence matrices."""
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    frequencies = np.diff(find_run_starts(elements[order]), append=len(order))
    set_ids = set_ids[order][np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    offsets = lengths_to_offsets(frequencies)
    chunk_size = max(MAX_MATRIX_CELLS // len(sets), 1)
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(frequencies), chunk_size):
        chunk = frequencies[start : start + chunk_size]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
