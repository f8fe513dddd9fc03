"""Tests for grouping vectors by cosine similarity."""

import numpy as np

from placeflow.llm import queries, similar_vectors, sql
from placeflow.llm.neighbourhoods import pair_blocks
from placeflow.llm.similar_vectors import hadamard_transform, similar_vector_groups
from tests.llm.corpus import create_test_df, label_connected_components, run_sql
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.similar_embeddings(spark, sample_dir),
        run_sql(sql.SIMILAR_EMBEDDINGS_SQL, sample_dir),
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


def test_clusters_spanning_multiple_tiles_count_each_link_once(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.standard_normal((100, 48)))
    clusters = [
        centre + stddev * rng.standard_normal((80, 48))
        for centre, stddev in zip(centres, (0.005, 0.04))
    ]
    vectors = rng.permutation(
        np.concatenate([centres, *clusters, np.tile(centres[1], (120, 1))])
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = label_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    groups_df = similar_vector_groups(
        create_test_df(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA),
        recall=0.999999,
    )
    assert_same_rows(
        groups_df,
        [
            (
                vec_id,
                int(adjacency[vec_id].sum()),
                component_ids[vec_id],
                component_ids[vec_id] == vec_id,
            )
            for vec_id in component_ids
        ],
    )


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def spy_pair_blocks(members_df):
        tile_row_counts.append((tiles_df := pair_blocks(members_df)).count())
        return tiles_df

    tile_row_counts = []
    vectors = 1 + 0.02 * np.random.default_rng(2).standard_normal((5000, 32))
    monkeypatch.setattr(similar_vectors, "pair_blocks", spy_pair_blocks)
    groups_df = similar_vector_groups(
        create_test_df(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    )
    assert_same_rows(
        groups_df.groupBy("n_links", "component_id").count(), [(4999, 0, 5000)]
    )
    assert sum(tile_row_counts) < 5000


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    base_vectors, orthogonal = l2_normalize(
        np.random.default_rng(1).standard_normal((2, 3000, 64))
    )
    orthogonal = l2_normalize(
        orthogonal
        - base_vectors * (base_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(3000) < 2000, 0.950001, 0.949999)[:, None]
    vectors = np.concatenate(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    groups_df = similar_vector_groups(
        create_test_df(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    )
    dropped_rows = groups_df.where("NOT kept").collect()
    assert all(row.component_id == row.vec_id - 3000 < 2000 for row in dropped_rows)
    assert len(dropped_rows) >= 0.995 * 2000


def test_anisotropic_vectors_keep_high_recall_without_comparing_all_pairs(
    spark, monkeypatch
):
    def spy_pair_blocks(members_df):
        tile_row_counts.append((tiles_df := pair_blocks(members_df)).count())
        return tiles_df

    tile_row_counts = []
    rng = np.random.default_rng(3)
    monkeypatch.setattr(similar_vectors, "pair_blocks", spy_pair_blocks)
    for num_vectors in (4000, 16_000):
        # Mean cosine similarity is 0.8, and 10% of the vectors have a neighbour just above the threshold.
        samples = l2_normalize(2 + rng.standard_normal((num_vectors, 64)))
        base_vectors = samples[: num_vectors // 10]
        orthogonal = samples[-num_vectors // 10 :]
        orthogonal = l2_normalize(
            orthogonal
            - base_vectors * (base_vectors * orthogonal).sum(axis=1, keepdims=True)
        )
        vectors = np.concatenate(
            [samples, 0.951 * base_vectors + np.sqrt(1 - 0.951**2) * orthogonal]
        )
        expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
        groups_df = similar_vector_groups(
            create_test_df(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
        )
        actual = groups_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
        assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()
    # Tiling all pairs would produce 16 times as many rows for the larger dataset (69 per vector).
    assert tile_row_counts[1] < 6 * tile_row_counts[0] and tile_row_counts[
        1
    ] < 35 * len(vectors)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    valid_rows = [
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3.0, 4.0, 0.0]),
        (23, [5.0]),
        (23, [5.0]),
    ]
    groups_df = similar_vector_groups(
        create_test_df(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (None, [3.0, 4.0])],
            EMBEDDING_SCHEMA,
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    assert_same_rows(
        groups_df,
        [
            *singletons,
            (20, 1, 20, True),
            (21, 1, 20, False),
            (23, 1, 23, True),
            (23, 1, 23, True),
        ],
    )


def test_empty_table(spark):
    assert similar_vector_groups(create_test_df(spark, [], EMBEDDING_SCHEMA)).isEmpty()
