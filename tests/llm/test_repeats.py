"""Tests for removing repeated passages."""

import random
from collections import Counter

import pytest

from placeflow.llm import queries, repeats, sql
from tests.llm.corpus import (
    create_test_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_words,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows


def reference_remove_repeats(rows, width):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]

    def get_ngrams(doc_id, words):
        return (
            []
            if doc_id is None
            else [
                tuple(words[start : start + width])
                for start in range(len(words) - width + 1)
            ]
        )

    ngram_counts = Counter(
        ngram for row in tokenized_docs for ngram in get_ngrams(*row)
    )
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(doc_id, words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def collect_summary(result_df):
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_df.collect()
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        run_sql(sql.REPEATED_PASSAGES_SQL, sample_dir),
    )


@pytest.mark.parametrize(("width", "anchor_words"), [(12, 3), (9, 9)])
def test_two_word_vocabulary_with_all_anchors_salted(
    spark, as_on_a_cluster, monkeypatch, width, anchor_words
):
    monkeypatch.setattr(repeats, "SEEDS_PER_SALT", 2)
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(50))))
        for doc_id in range(60)
    ]
    actual = collect_summary(
        repeats.remove_repeats(create_test_df(spark, rows), width, anchor_words)
    )
    assert_same_rows(actual, reference_remove_repeats(rows, width))


def test_length_threshold_intra_document_repeats_and_edge_case_rows(spark):
    at_threshold, below_threshold, intra_doc_repeat = (
        " ".join(generate_words(num_words, num_words)) for num_words in (35, 34, 40)
    )
    rows = [
        (1, f"one {at_threshold} two {below_threshold} three"),
        (2, f"{below_threshold} four\n{at_threshold}"),
        (3, f"{intra_doc_repeat} five {intra_doc_repeat}"),
        (4, "ha " * 36),
        (5, "ho " * 35),
        (6, at_threshold.upper()),
        *make_edge_case_documents(),
    ]
    assert_same_rows(
        collect_summary(repeats.remove_repeats(create_test_df(spark, rows))),
        reference_remove_repeats(rows, 35),
    )


def test_preserves_whitespace_and_schema_and_shuffles_texts_once(
    spark, as_on_a_cluster
):
    passage = " ".join(generate_words(0, 60))
    rows = [
        (1, f"Title\n\n{passage}\n\tEnd.\n", 0),
        (2, passage, 0),
        (3, " as  it was ", 7),
        (4, None, None),
    ]
    docs_df = create_test_df(spark, rows, "doc_id bigint, text string, n_chars int")
    spans = {
        row.doc_id: row.repeats for row in repeats.remove_repeats(docs_df).collect()
    }
    assert spans == {1: [(1, 61)], 2: [(0, 60)], 3: [], 4: []}
    deduplicated_df = repeats.without_repeats(docs_df, length_column="n_chars")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (1, "Title\n\nEnd.\n", 12),
        *rows[2:],
    ]
    assert "ReusedExchange" in get_physical_plan(deduplicated_df)


def test_parquet_texts_are_shuffled_once(spark, sample_dir, as_on_a_cluster):
    for deduplicate in (repeats.remove_repeats, repeats.without_repeats):
        deduplicated_df = deduplicate(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
        assert deduplicated_df.collect() and "ReusedExchange" in get_physical_plan(
            deduplicated_df
        )


def test_null_ids_do_not_cause_partition_skew(spark, as_on_a_cluster):
    docs_df = spark.range(0, 400, 1, 4).selectExpr(
        "IF(id = 0, id, NULL) AS doc_id", "'some words' AS text"
    )
    partition_sizes = (
        repeats.remove_repeats(docs_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 400
        and max(size for _, size in partition_sizes) <= 100
    )


def test_empty_table(spark):
    assert repeats.remove_repeats(create_test_df(spark, [])).isEmpty()
