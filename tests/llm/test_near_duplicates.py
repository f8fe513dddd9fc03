"""Tests for grouping near-duplicate documents."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from placeflow.llm import near_duplicates, queries, sql
from placeflow.llm.near_duplicates import (
    Resemblance,
    near_duplicate_groups,
    super_min_hash,
    remove_near_duplicates,
)
from placeflow.llm.parity import parity_bitmap, find_candidate_pairs
from placeflow.llm.words import GOLDEN_RATIO_64, Words, mix64
from tests.llm.corpus import (
    create_test_df,
    label_connected_components,
    make_edge_case_documents,
    generate_words,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_near_duplicates(rows, threshold_percent):
    def get_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and (overlap := len(x & y))
        and 100 * overlap >= threshold_percent * (len(x) + len(y) - overlap)
    ]
    component_ids = label_connected_components(dict(shingle_sets), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_edited_text(words, num_edits, rng):
    words = list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"new{rng.randrange(3)}"
    return " ".join(words)


def make_templated_pages(num_pages, values=10):
    """Generate 300-word pages from one template, filling every 20th word from `values` random options."""
    rng = random.Random(num_pages)
    template = list(enumerate(generate_words("template", 300)))
    return [
        " ".join(
            f"value{rng.randrange(values)}" if pos % 20 == 10 else word
            for pos, word in template
        )
        for _ in range(num_pages)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_sql(sql.NEAR_DUPLICATES_SQL, sample_dir),
    )


def test_early_stopping_matches_full_permutation_signature(monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHUFFLED_ELEMENTS", 70)
    sets = [
        np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        for size in (1, 0, 3, 200)
    ]
    for elements, signature in zip(sets, super_min_hash(sets, 16)):
        expected = [2**64 - 1] * 16
        for element in elements:
            permutation = list(range(16))
            for step, random_bits in enumerate(
                mix64(
                    element + GOLDEN_RATIO_64 * np.arange(1, 17, dtype=np.uint64)
                ).tolist()
            ):
                swap_index = step + ((random_bits >> 48) * (16 - step) >> 16)
                permutation[step], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[step],
                )
                expected[permutation[step]] = min(
                    expected[permutation[step]], step << 48 | random_bits % 2**48
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pools = np.random.default_rng(0).integers(0, 2**64, (1000, 40), np.uint64)
    estimates = (
        super_min_hash(list(pools[:, :30]), 128)
        == super_min_hash(list(pools[:, 10:]), 128)
    ).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.25 / 128


def test_threshold_transitive_matches_short_texts_and_edge_case_rows(spark):
    words = generate_words(1, 24)
    other_words = generate_words(2, 104)
    chain_words = generate_words(3, 200)
    rows = [
        *enumerate(
            " ".join(part)
            for part in (words, words[:21], other_words, other_words[:88])
        ),
        *(
            (20 - step, " ".join(chain_words[6 * step : 6 * step + 104]))
            for step in range(8)
        ),
        *enumerate(
            [
                "Two Words",
                "two\twords\n",
                "words two",
                "É",
                "é",
                "a a",
                "a a a",
                "a a a a a",
                "a " * 9,
            ],
            30,
        ),
        *make_edge_case_documents(),
    ]
    assert_same_rows(
        near_duplicate_groups(create_test_df(spark, rows), Resemblance(0.85)),
        brute_force_near_duplicates(rows, 85),
    )


def test_multi_block_neighbourhoods_match_brute_force(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    rng = random.Random(0)
    long_template = generate_words(4, 300)
    short_template = generate_words(5, 80)
    texts = [
        make_edited_text(long_template, rng.choice([1, 1, 1, 6]), rng)
        for _ in range(60)
    ]
    texts += [make_edited_text(short_template, 2, rng) for _ in range(90)] + [
        " ".join(generate_words(6, 30))
    ] * 70
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_near_duplicates(rows, 80)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 90
    assert_same_rows(near_duplicate_groups(create_test_df(spark, rows)), expected)


def test_bitmap_filter_keeps_all_matches_and_prunes_most_other_pairs():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**64, 400, np.uint64)
    sets = [
        pool[:size][rng.random(size) > rng.choice([0, 0.05, 0.2])]
        for size in [1, 4, 5, *range(100, 300)]
    ]
    batches = find_candidate_pairs(
        pa.array(map(parity_bitmap, sets)), np.array(list(map(len, sets))), 0.8
    )
    candidate_pairs = {frozenset(pair) for batch in batches for pair in zip(*batch)}
    all_pairs = combinations(enumerate(set(elements.tolist()) for elements in sets), 2)
    matching_pairs = {
        frozenset([a, b])
        for (a, x), (b, y) in all_pairs
        if 5 * len(x & y) >= 4 * len(x | y)
    }
    assert len(matching_pairs) > 1000
    assert matching_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.5 * len(matching_pairs)


def test_rebanding_large_neighbourhood_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(near_duplicates, "BITMAPS_PER_TEXT", 1)
    original_materialize = near_duplicates.materialize_measuring
    tile_row_counts = []

    def spy_materialize(*args):
        blocks_df, metrics = original_materialize(*args)
        tile_row_counts.extend(metrics)
        return blocks_df, metrics

    monkeypatch.setattr(near_duplicates, "materialize_measuring", spy_materialize)
    rows = list(enumerate(make_templated_pages(500, values=4)))
    expected = brute_force_near_duplicates(rows, 85)
    assert sum(not is_kept for *_, is_kept in expected) > 5
    assert_same_rows(
        near_duplicate_groups(create_test_df(spark, rows), Resemblance(0.85)), expected
    )
    assert min(tile_row_counts[1:]) < tile_row_counts[0]


def test_shuffled_text_count_scales_near_linearly_with_templated_pages(
    spark, monkeypatch
):
    original_map_tiles = near_duplicates.map_tiles
    shuffled_counts = []

    def spy_map_tiles(tiles_df, *args):
        shuffled_counts[-1] += tiles_df.count() if "text" in tiles_df.columns else 0
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "map_tiles", spy_map_tiles)
    for num_pages in (2000, 8000):
        shuffled_counts.append(0)
        near_duplicate_groups(
            create_test_df(spark, list(enumerate(make_templated_pages(num_pages)))),
            Resemblance(0.85),
        )
    assert shuffled_counts[1] <= 6 * shuffled_counts[0]


def test_matches_are_verified_on_words_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    texts = ["a b c d e f", "u v w x y z", "A b c d e\tf", "a b", "b a", ""]
    edges = Resemblance().link(
        pa.record_batch({"id": range(len(texts)), "text": texts})
    )
    assert edges.to_pylist() == [{"source": 0, "target": 2}]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    words = generate_words(7, 200)
    rows = [
        (2, " ".join(words)),
        (1, " ".join(words[:-3])),
        (3, " ".join(words)),
        *make_edge_case_documents(),
    ]
    docs_df = create_test_df(spark, rows)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], *make_edge_case_documents()[:-1]],
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_test_df(spark, [])).isEmpty()
