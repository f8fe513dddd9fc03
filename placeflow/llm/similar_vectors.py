"""Group vectors by cosine similarity using cross-polytope LSH (Andoni et al., 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and a fast Hadamard transform)
and returns the nearest signed axis. A bucket key combines several such hashes. A vector is assigned to
one bucket per table and also probes the next closest buckets (multi-probe LSH). Candidate pairs are
compared exactly, tile by tile; each tile returns link counts and a spanning forest rather than the pairs.

Embeddings tend to share a mean direction, which would skew them into a few buckets. It is estimated from a
sample and subtracted before hashing. Centring widens the angle between linked vectors, so the number of tables
is also calibrated on the sample. If separating dissimilar vectors would take too many tables, *dense* tables are
used instead: each bucket fills about one tile, so the cost per vector grows roughly as the cube root of their count.

Clusters of near duplicates need no pairwise comparison: vectors within half the threshold angle of a centroid
form a *core* and are all linked to each other. Only vectors outside it are compared with the whole neighbourhood.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placeflow.llm.batches import Batches, to_list_array
from placeflow.llm.neighbourhoods import (
    join_skewed_groups,
    map_tiles,
    build_neighbourhoods,
    reblock_largest_group_last,
    pair_blocks,
    filter_unmerged_neighbourhoods,
    with_block_count,
)
from placeflow.llm.words import chain
from placeflow.relational.graph import connected_components, union_find
from placeflow.relational.joins import repartition_for_fanout, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.relational.membership import bloom_filter
from placeflow.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_count,
)

BLOCK_VECTORS = 256
# Buckets per vector in each table, so that dissimilar vectors rarely collide at any dataset size.
SPARSENESS = 500
# The fraction of a block filled by one bucket of a dense table, and the cost of a vector measured in bucket keys.
DENSE_FILL, KEYS_PER_VECTOR = 0.75, 16
MIN_WIDTH = 16
ROTATED_CELLS = 1 << 17
CALIBRATION_PAIRS = 2000
# Limits on the number of vectors in the sample and on their total number of elements.
SAMPLE_VECTORS, SAMPLE_CELLS = 2000, 1 << 22
# Vectors are mean-centred if the sample has at least this many unlinked vectors with at least this mean cosine.
MIN_STRANGERS, MIN_MEAN_COSINE = 100, 0.1

_WIDTH_BITS_EXPR = "length(bin(size(vector) - 1))"
_IS_VALID_VECTOR = (
    "id IS NOT NULL AND exists(vector, x -> x <> 0)"
    " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)


@dataclass(frozen=True)
class CrossPolytope:
    """LSH tables for vectors padded to ``width``, a power of two. Each hash selects one of the first ``axes`` axes."""

    width: int
    probes: int
    hashes: int = 1
    axes: int = 1
    tables: int = 1
    seed: int = 0
    centre: tuple[float, ...] = (0.0,)
    is_dense: bool = False

    @classmethod
    def plan(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytope":
        """Choose bucket and table counts for ``num_vectors`` vectors to reach ``recall`` at the threshold.

        Per-table recall is estimated on pairs with exactly that cosine similarity. Without centring it depends on
        nothing else. With centring, each pair is a vector of the padded ``sample`` and a copy rotated towards another.
        """
        width = sample.shape[1]
        rng = np.random.default_rng(seed)
        sparse = cls(width, min(probes, width), seed=seed)
        sample = _l2_normalise(sample).astype(np.float32)
        dissimilar = sample[~np.tril(sample @ sample.T >= threshold, -1).any(axis=1)]
        centre = dissimilar.mean(axis=0)
        if len(dissimilar) < MIN_STRANGERS or centre @ centre < MIN_MEAN_COSINE:
            pairs = _make_pairs_at_cosine(
                *rng.standard_normal((2, CALIBRATION_PAIRS, width), np.float32),
                threshold,
            )
            return sparse._sized(SPARSENESS * num_vectors, pairs, recall)

        pairs = _make_pairs_at_cosine(
            *(
                rng.choice(half, CALIBRATION_PAIRS)
                for half in np.array_split(dissimilar, 2)
            ),
            threshold,
        )
        sparse = replace(sparse, centre=tuple(centre.tolist()))._sized(
            SPARSENESS * num_vectors, pairs, recall
        )
        dense = replace(sparse, probes=1, is_dense=True)._sized(
            num_vectors / (DENSE_FILL * BLOCK_VECTORS), pairs, recall
        )
        return (
            dense
            if KEYS_PER_VECTOR * dense.tables < sparse.probes * sparse.tables
            else sparse
        )

    def _sized(
        self, buckets: float, pairs: tuple[np.ndarray, np.ndarray], recall: float
    ) -> "CrossPolytope":
        """Return a copy with at least ``buckets`` buckets per table and enough tables to reach ``recall``."""
        num_hashes = max(math.ceil(math.log(buckets, 2 * self.width)), 1)
        num_axes = int(
            np.clip(math.ceil(buckets ** (1 / num_hashes) / 2), self.probes, self.width)
        )
        single_table = replace(self, hashes=num_hashes, axes=num_axes, tables=1)
        left_keys, right_keys = (single_table.buckets(side)[:, 0] for side in pairs)
        num_collisions = (
            ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1]))
            .any(axis=1)
            .sum()
        )
        return replace(
            single_table,
            tables=math.ceil(
                math.log(1 - recall, 1 - max(num_collisions - 1, 1) / CALIBRATION_PAIRS)
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys per vector and table: the primary bucket, then those most likely to hold neighbours."""
        num_vectors, dim = vectors.shape
        padded = np.zeros((self.width, num_vectors), np.float32)
        padded[:dim] = _l2_normalise(vectors).T
        padded -= np.float32(self.centre)[:, None]
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (self.tables, self.hashes, 3, self.width)
        )
        bucket_keys = np.empty((num_vectors, self.tables, self.probes), np.uint64)
        # Prune candidates: the i-th best prefix with the j-th best axis ranks below (i + 1)(j + 1) - 1 others.
        ranks = np.arange(1, self.probes + 1)
        candidates = np.argwhere(np.outer(ranks, ranks) <= self.probes)
        for table, rotations in enumerate(signs):
            keys = np.full((num_vectors, 1), dim << 32 | table, np.uint64)
            costs = np.zeros((num_vectors, 1), np.float32)
            for sign_flips in rotations:
                axes, gaps = self._nearest_axes(padded, sign_flips)
                prefix_idx, axis_idx = candidates[candidates[:, 0] < keys.shape[1]].T
                best_idx, costs = _pop_smallest(
                    costs[:, prefix_idx] + gaps[:, axis_idx] ** 2, self.probes
                )
                keys = chain(
                    np.take_along_axis(keys, prefix_idx[best_idx], 1),
                    np.take_along_axis(axes, axis_idx[best_idx], 1),
                )
            bucket_keys[:, table] = keys
        return bucket_keys

    def _nearest_axes(
        self, columns: np.ndarray, sign_flips: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signed axes nearest to each rotated vector, and their score gaps from the nearest one."""
        for signs in sign_flips:
            columns = hadamard_transform(columns * signs[:, None])
        axes, scores = _pop_smallest(
            -np.abs(np.ascontiguousarray(columns[: self.axes].T)), self.probes
        )
        return (2 * axes + (np.take_along_axis(columns.T, axes, 1) < 0)).astype(
            np.uint64
        ), scores - scores[:, :1]


def _make_pairs_at_cosine(
    first: np.ndarray, directions: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    first = _l2_normalise(first)
    orthogonal = _l2_normalise(
        directions - first * (first * directions).sum(axis=1, keepdims=True)
    )
    return first, cosine * first + math.sqrt(1 - cosine**2) * orthogonal


def _pop_smallest(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` smallest entries in order, setting them to inf in place."""
    row_idx = np.arange(len(matrix))
    indices = []
    values = []
    for _ in range(k):
        indices.append(matrix.argmin(axis=1))
        values.append(matrix[row_idx, indices[-1]])
        matrix[row_idx, indices[-1]] = np.inf
    return np.stack(indices, axis=1), np.stack(values, axis=1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(n log n) time."""
    width = len(columns)
    result = np.ascontiguousarray(columns / math.sqrt(width))
    for level in range(width.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


@keeps_only_result
def similar_vector_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Group by ``embedding`` similarity, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``. Pairs
    at the threshold are found with probability ``recall``, closer pairs with higher probability, and identical
    vectors always; recall is lower only for pairs unusually close to a direction shared by all vectors.
    ``n_links`` counts the other directly linked rows. ``component_id`` is the minimum id in the connected
    component, and the row with that id is marked as kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors
    of different dimensions are never linked to each other. A row with a null id is kept, with no links and
    a null component. A duplicate row counts as a link. Different vectors with the same id are compared
    separately, but share a component, and their links to other ids are summed.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    df = embeddings.selectExpr("CAST(vec_id AS bigint) AS id", "embedding AS vector")
    digest_expr = "array(xxhash64(vector), xxhash64(size(vector), vector))"
    df = df.selectExpr(
        "*", f"IF({_IS_VALID_VECTOR}, {digest_expr}, array(id)) AS digest"
    )
    agg_exprs = "min(id) AS id", "count(*) AS size", "first(vector) AS vector"
    distinct_vectors = materialize(
        aggregate(df.where(_IS_VALID_VECTOR), ["digest"], *agg_exprs)
    )
    width_counts = aggregate(distinct_vectors, [_WIDTH_BITS_EXPR], "count(*)").collect()
    plans = {
        width_bits: CrossPolytope.plan(
            _sample_vectors(distinct_vectors, width_bits),
            count,
            threshold,
            recall,
            probes,
            seed,
        )
        for width_bits, count in width_counts
    }
    hashed = repartition_for_fanout(
        distinct_vectors.select("id", "vector"), ["id"]
    ).mapInArrow(
        partial(_hash_vectors, plans),
        "id bigint, probes bigint, is_dense boolean, buckets array<bigint>",
    )
    entries = materialize(hashed).selectExpr(
        "* EXCEPT (buckets)", "posexplode(buckets) AS (place, bucket)"
    )
    members = build_neighbourhoods(
        entries.where("NOT is_dense").selectExpr(
            "id", "bucket", "place % probes = 0 AS resident"
        )
    )
    if any(plan.is_dense for plan in plans.values()):
        # Dense buckets contain mostly dissimilar vectors, so merging them would not save any work.
        members = materialize(
            members.union(entries.where("is_dense").select("bucket", "id").distinct())
        )

    link_counts = materialize(
        _count_links(members, distinct_vectors.drop("digest"), threshold)
    )
    components = connected_components(
        link_counts.where("id <> root").selectExpr("root AS source", "id AS target")
    )
    digest_groups = (
        distinct_vectors.join(
            aggregate(link_counts, ["id"], "sum(links) AS links"), "id", "left"
        )
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .where("size > 1 OR links > 0")
        .selectExpr(
            "digest",
            "size",
            "size - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS component",
        )
    )
    return join_skewed_groups(
        df.drop("vector"), materialize(digest_groups), "digest", "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def _sample_vectors(vectors: DataFrame, width_bits: int) -> np.ndarray:
    """Sample the vectors whose dimension rounds up to ``2 ** width_bits``, and pad them to a common width."""
    width = max(1 << width_bits, MIN_WIDTH)
    same_width = vectors.where(f"{_WIDTH_BITS_EXPR} = {width_bits}").orderBy("digest")
    sample = same_width.limit(min(SAMPLE_VECTORS, SAMPLE_CELLS // width + 1)).toArrow()
    matrix = _to_scaled_matrix(sample["vector"].combine_chunks())
    return np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])


def _count_links(members: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return partial ``links`` counts to be summed per ``id``, each with a ``root`` in the same component."""

    def with_vectors(df: DataFrame) -> DataFrame:
        return df.join(bloom_filter(vectors, df, ["id"]), "id")

    members = with_block_count(
        members.selectExpr("*", f"1 / {BLOCK_VECTORS} AS share"), "share"
    )
    members, num_multi_block = materialize_and_count(members, "blocks > 1")
    assignments = members.where("blocks = 1").selectExpr(
        "pivot", "id", "0L AS block", "1L AS partners"
    )
    cores = members.where("false").selectExpr("id", "0L AS links", "id AS root")
    if num_multi_block:
        multi_block_members = members.where("blocks > 1")
        cores = materialize(
            _find_dense_cores(materialize(with_vectors(multi_block_members)), threshold)
        )
        unmerged = filter_unmerged_neighbourhoods(
            multi_block_members, cores.selectExpr("id AS node", "root AS component")
        )
        assignments = assignments.union(
            materialize(reblock_largest_group_last(unmerged))
        )
    pivots_by_id = aggregate(members, ["id"], "collect_list(pivot) AS pivots").join(
        cores, "id", "left"
    )
    assignments = with_vectors(assignments).join(pivots_by_id, "id")
    assignments = assignments.selectExpr(
        "* EXCEPT (pivots, links, root)",
        "coalesce(root, id) AS core",
        "filter(pivots, other -> other < pivot) AS earlier",
    )
    schema = "id bigint, links bigint, root bigint"
    return map_tiles(
        pair_blocks(assignments), partial(_link_tile, threshold), schema
    ).union(cores)


def _find_dense_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Return vectors near a neighbourhood's centroid, with their ``links`` in that core and its minimum id as ``root``.

    The links are correct for any centroid, so the mean of one block is sufficient. A vector near several
    centroids is assigned to the largest neighbourhood.
    """
    sample_block = members.where("pmod(xxhash64(id), blocks) = 0").selectExpr(
        "*", "0 AS low_block", "0 AS high_block"
    )
    centroids = materialize(
        map_tiles(sample_block, _compute_centroid, "pivot bigint, centre array<double>")
    )
    dot_expr = "aggregate(zip_with(vector, {}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)".format
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    candidates = skew_join(members, centroids, ["pivot"], "inner").where(
        f"{dot_expr('vector')} > 1e-200 AND {dot_expr('centre')} > {min_cosine}D * sqrt({dot_expr('vector')})"
    )
    core_members = materialize(
        aggregate(
            candidates,
            ["id"],
            "max(struct(blocks, pivot)).pivot AS pivot",
            "max(size) AS copies",
        )
    )
    core_totals = aggregate(
        core_members,
        ["pivot"],
        "min(id) AS root",
        "sum(copies) AS total",
        "count(*) AS size",
    )
    members_with_totals = join_skewed_groups(
        core_members, materialize(core_totals), "pivot", "inner"
    )
    return members_with_totals.selectExpr("id", "total - copies AS links", "root")


def _compute_centroid(block: pa.RecordBatch) -> pa.RecordBatch:
    total = _l2_normalise(_to_scaled_matrix(block["vector"])).sum(axis=0)
    return pa.record_batch(
        {"pivot": block["pivot"][:1], "centre": [total / (np.linalg.norm(total) or 1)]}
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to zero-padded matrix rows, each scaled by a power of two to avoid overflow when squaring."""
    dims = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(dims.max()) < dims[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_vectors(plans: dict[int, CrossPolytope], batches: Batches) -> Batches:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims).tolist():
            same_dim = batch.filter(dims == dim)
            plan = plans[max((dim - 1).bit_length(), 1)]
            chunk_size = max(ROTATED_CELLS // plan.width, 1)
            for offset in range(0, same_dim.num_rows, chunk_size):
                chunk = same_dim.slice(offset, chunk_size)
                buckets = plan.buckets(_to_scaled_matrix(chunk["vector"])).view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        "probes": np.full(chunk.num_rows, plan.probes),
                        "is_dense": np.full(chunk.num_rows, plan.is_dense),
                        "buckets": to_list_array(
                            buckets.ravel(),
                            buckets[0].size * np.arange(chunk.num_rows + 1),
                        ),
                    }
                )


def _link_tile(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Count cross-core links between the tile's blocks. Each pair is counted only under its minimum shared pivot."""
    ids, row_counts, cores, blocks = (
        tile[name].to_numpy() for name in ("id", "size", "core", "block")
    )
    low_idx, high_idx = (
        np.flatnonzero(blocks == tile[name][0].as_py())
        for name in ("low_block", "high_block")
    )
    vectors = _to_scaled_matrix(tile["vector"])
    dims = pc.list_value_length(tile["vector"]).to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    is_linked = (
        vectors[low_idx]
        @ vectors[high_idx].T
        / np.outer(norms[low_idx], norms[high_idx])
        >= threshold
    )
    is_linked &= (dims[low_idx, None] == dims[high_idx]) & (
        cores[low_idx, None] != cores[high_idx]
    )
    if tile["low_block"][0] == tile["high_block"][0]:
        is_linked = np.triu(is_linked)
    if is_linked.any() and len(lower_pivots := tile["earlier"].flatten()):
        pivots, pivot_idx = np.unique(lower_pivots.to_numpy(), return_inverse=True)
        membership = np.zeros((len(ids), len(pivots)), np.float32)
        membership[
            np.repeat(
                np.arange(len(ids)), pc.list_value_length(tile["earlier"]).to_numpy()
            ),
            pivot_idx,
        ] = 1
        is_linked &= membership[low_idx] @ membership[high_idx].T == 0
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[low_idx] += is_linked @ row_counts[high_idx]
    link_counts[high_idx] += row_counts[low_idx] @ is_linked
    sources, targets = np.nonzero(is_linked)
    roots = ids[union_find(len(ids), low_idx[sources], high_idx[targets])]
    return pa.record_batch(
        {
            "id": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "root": roots[link_counts > 0],
        }
    )
