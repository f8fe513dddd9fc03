"""Tests for detecting benchmark contamination in documents."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placeflow.llm import contamination, queries
from placeflow.llm.contamination import (
    MIN_PARTIAL_MATCH_WORDS,
    MatchTolerance,
    find_leaks,
    random_walks,
    remove_contaminated_docs,
)
from tests.llm.corpus import (
    create_test_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_words,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def apply_random_edits(words, num_edits, rng):
    words = [[word] for word in words]
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = rng.choice([[], ["changed"], [*words[pos], "added"]])
    return sum(words, [])


def test_random_walks_resynchronize_after_edit():
    rng = np.random.default_rng(0)
    words, seeds = rng.integers(0, 2**64, (2, 400), np.uint64)
    embeddings = [
        symbols[random_walks(symbols, np.array([0]), seeds, 400)]
        for symbols in (words, np.delete(words, 5), words[::-1].copy())
    ]
    assert (embeddings[0] == embeddings[1]).mean() > 0.85
    assert (embeddings[0] == embeddings[2]).mean() < 0.01


def test_finds_all_exact_matches_in_sample_data(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert (
        expected
        and {(row.doc_id, row.item_id) for row in leaks_df.collect()} == expected
    )
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_high_recall_at_edit_limit_and_no_matches_beyond_it(spark):
    rng = random.Random(0)
    items = [generate_words(f"item{i}", 10 + 3 * i) for i in range(30)]
    rows = []
    for doc_id in range(700):
        item = items[doc_id % 30]
        over_limit_passage = [
            "changed" if pos % 3 == 1 else word for pos, word in enumerate(item)
        ]
        passage = (
            apply_random_edits(item, len(item) // 5, rng)
            if doc_id < 600
            else over_limit_passage
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *generate_words(doc_id, doc_id % 7),
                        *passage,
                        *generate_words(-doc_id - 1, doc_id % 5),
                    ]
                ),
            )
        )
    benchmark_df = create_test_df(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    leaks = find_leaks(create_test_df(spark, rows), benchmark_df).collect()
    assert all(row.doc_id < 600 and row.item_id == row.doc_id % 30 for row in leaks)
    assert len({row.doc_id for row in leaks}) >= 0.99 * 600


def run_search_task(items, texts, tolerance=MatchTolerance(), per_batch=10_000):
    """Run one search task locally on word lists and return the sorted matches."""
    benchmark = pa.table(
        {"item_id": range(len(items)), "text": list(map(" ".join, items))}
    )
    index = SimpleNamespace(value=contamination._build_index(benchmark, tolerance))
    batches = pa.table(
        {"doc_id": range(len(texts)), "text": list(map(" ".join, texts))}
    ).to_batches(per_batch)
    result_batches = contamination._search_batches(index, tolerance, batches)
    return sorted(
        tuple(row.values()) for batch in result_batches for row in batch.to_pylist()
    )


def min_substring_edit_distance(item, words):
    """Return the minimum edit distance from the item to any span of words, using the full DP table."""
    row = np.zeros(len(words) + 1, int)
    offsets = np.arange(len(words) + 1)
    for prefix_length, word in enumerate(item, 1):
        row = np.append(
            prefix_length, np.minimum(row[:-1] + (np.array(words) != word), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


EDIT_STRATEGIES = {
    "scattered": lambda words, num_edits, pos: apply_random_edits(
        words, num_edits, random.Random(pos)
    ),
    "gap": lambda words, num_edits, pos: words[:pos] + words[pos + num_edits :],
    "insertion": lambda words, num_edits, pos: words[:pos]
    + generate_words(pos, num_edits)
    + words[pos:],
    "no head": lambda words, num_edits, pos: words[num_edits:],
    "no tail": lambda words, num_edits, pos: words[:-num_edits],
    "evenly": lambda words, num_edits, pos: [
        word for i, word in enumerate(words) if i % 5 != 4
    ],
}


@pytest.mark.parametrize("edit", EDIT_STRATEGIES)
def test_recall_against_brute_force_across_edit_strategies_and_batch_sizes(edit):
    rng = random.Random(1)
    items = [generate_words(f"item{i}", 5 + i % 60) for i in range(300)]
    passages = [
        EDIT_STRATEGIES[edit](item, len(item) // 5, rng.randint(0, len(item) * 4 // 5))
        for item in items
    ]
    texts = [
        [*generate_words(f"a{i}", i % 3), *passage, *generate_words(f"b{i}", i % 2)]
        for i, passage in enumerate(passages)
    ]
    expected = {
        (i, i, min_substring_edit_distance(*pair))
        for i, pair in enumerate(zip(items, texts))
    }
    leaks = run_search_task(items, texts)
    actual = {(doc_id, item_id, edits) for doc_id, item_id, _, _, edits, _ in leaks}
    assert actual <= expected and len(actual) >= 0.99 * len(expected)
    assert run_search_task(items, texts, per_batch=1) == leaks


def test_partial_matching_is_opt_in_and_ties_use_earliest_end():
    item = generate_words("item", 59)
    parts = [
        ["before", *item[start : start + MIN_PARTIAL_MATCH_WORDS]]
        for start in range(60 - MIN_PARTIAL_MATCH_WORDS)
    ]
    assert not run_search_task([item], parts)
    matches = run_search_task(
        [item],
        [*parts, item[: MIN_PARTIAL_MATCH_WORDS - 1]],
        MatchTolerance(part_words=MIN_PARTIAL_MATCH_WORDS),
    )
    assert matches == [
        (doc_id, 0, 1, 1 + MIN_PARTIAL_MATCH_WORDS, 0, "part")
        for doc_id in range(len(parts))
    ]
    assert run_search_task([list("abcde")], [list("abcdx")]) == [
        (0, 0, 0, 4, 1, "whole")
    ]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [contamination.BROADCAST_BYTES, 1000],
    ids=["broadcast", "joined"],
)
def test_match_offsets_and_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", broadcast_bytes)
    item = generate_words(1, 20)
    long_item = " ".join(generate_words(2, 300))
    text = " ".join(item)
    items = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, "a row"),
        (5, long_item),
    ]
    rows = [
        (1, f"Before: {', '.join(item).upper()}! Between {text}"),
        (2, " ".join(item[:10])),
        (3, " ".join(item[10:])),
        (4, " ".join([*generate_words(3, 150_000), long_item])),
        (None, " ".join(item[:8] + item[9:])),
        *make_edge_case_documents(),
    ]
    docs_df = create_test_df(spark, rows)
    benchmark_df = create_test_df(spark, items, BENCHMARK_SCHEMA)
    matches = [(1, 1, 21, 0), (1, 22, 42, 0), (None, 0, 19, 1)]
    expected = [
        (doc_id, item_id, *match, "whole")
        for doc_id, *match in matches
        for item_id in (1, None)
    ]
    expected += [(doc_id, 4, 0, 2, 0, "short") for doc_id in (None, 9007, 9007)]
    assert_same_rows(
        find_leaks(docs_df, benchmark_df),
        [*expected, (4, 5, 150_000, 150_300, 0, "whole")],
    )
    assert_same_rows(
        remove_contaminated_docs(docs_df, benchmark_df).select("doc_id", "text"),
        [*rows[1:3], *make_edge_case_documents()[:6]],
    )
    clean_df = remove_contaminated_docs(docs_df, benchmark_df, pardon_short=True)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"), [*rows[1:3], *make_edge_case_documents()]
    )


@pytest.mark.parametrize(
    "filter_bytes",
    [contamination.FILTER_BYTES, 64],
    ids=["roomy filters", "full filters"],
)
def test_large_benchmark_matches_broadcast_results_in_single_scan(
    spark, monkeypatch, as_on_a_cluster, filter_bytes
):
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(contamination, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(contamination, "FILTER_BLOCK", 1024)
    # All items share a prefix, so their first segments produce hot keys.
    items = [
        [*generate_words("opening", 9), *generate_words(f"item{i}", 10 + i)]
        for i in range(40)
    ]
    passages = [
        edit(item, len(item) // 5, 3)
        for item in items
        for edit in EDIT_STRATEGIES.values()
    ]
    passages += [item[-MIN_PARTIAL_MATCH_WORDS:] for item in items] + [
        generate_words("clean", 200)
    ]
    texts = [
        [*generate_words(f"a{i}", i % 3), *passage]
        for i, passage in enumerate(passages)
    ]
    docs_df = create_test_df(spark, list(enumerate(map(" ".join, texts)))).select(
        "doc_id", "text"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tolerance = MatchTolerance(part_words=MIN_PARTIAL_MATCH_WORDS)
    expected = run_search_task(items, texts, tolerance)
    monkeypatch.delattr(contamination, "_build_index")
    benchmark_df = create_test_df(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    assert_same_rows(
        find_leaks(
            docs_df.mapInArrow(count_rows_read, docs_df.schema), benchmark_df, tolerance
        ),
        expected,
    )
    assert len(expected) >= 0.99 * (len(texts) - 1) and rows_read.value == len(texts)


def test_very_long_item_requires_whole_match(spark):
    item = generate_words("long", 10_000)
    passages = apply_random_edits(item, 1900, random.Random(1)), item[:7000]
    docs_df = create_test_df(
        spark,
        [
            (doc_id, " ".join([*generate_words(0, 50), *words]))
            for doc_id, words in enumerate(passages)
        ],
    )
    (leak,) = find_leaks(
        docs_df, create_test_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    ).collect()
    assert leak.doc_id == 0 and abs(leak.start - 50) < 3 and 1700 < leak.edits <= 1900


@pytest.mark.parametrize(
    "broadcast_bytes", [contamination.BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_empty_tables(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", broadcast_bytes)
    text = " ".join(generate_words(0, 20))
    assert find_leaks(
        create_test_df(spark, []), create_test_df(spark, [(1, text)], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        create_test_df(spark, [(1, text)]), create_test_df(spark, [], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        create_test_df(spark, [(1, text)]),
        create_test_df(spark, [(1, "?")], BENCHMARK_SCHEMA),
    ).isEmpty()
