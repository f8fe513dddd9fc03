"""Tests for the pipeline stages from raw documents to packed sequences."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from placeflow.storage.scratch import materialize
from tests.llm.corpus import create_test_df, make_edge_case_documents, generate_words

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = " ".join(generate_words("item", 25))
PASSAGE = " ".join(generate_words("passage", 55))


def text(seed, num_words=120):
    return " ".join(generate_words(seed, num_words))


@pytest.fixture
def folder(spark, tmp_path):
    create_test_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    texts = {
        1: text(1),
        2: "1234 5678",
        3: text(1) + " extra",
        4: f"{text(4)}\n{PASSAGE}",
        5: f"{PASSAGE}\n{text(5)}",
        6: PASSAGE,
        7: f"{text(7)} {ITEM}",
    }
    rows = [(doc_id, body, "one", "web", len(body)) for doc_id, body in texts.items()]
    docs_df = create_test_df(
        spark,
        rows + [(*row, None, None, None) for row in make_edge_case_documents()],
        DOCUMENT_SCHEMA,
    )
    dropped_ids_by_stage = {
        "language_id": [2, 9001, 9002, 9003],
        "near_dedup": [3, 9007],
        "substring_dedup": [6],
        "decontamination": [7],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        input_counts, output_counts = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in (docs_df, output_df)
        )
        assert (
            output_df.dtypes == docs_df.dtypes
            and output_counts + Counter(dropped_ids_by_stage[name]) == input_counts
        )
        docs_df = output_df
    remaining_docs = {
        row.doc_id: (row.text, row.n_chars)
        for row in docs_df.where("doc_id < 9").collect()
    }
    assert remaining_docs == {
        doc_id: (body, len(body))
        for doc_id, body in {1: text(1), 4: text(4) + "\n", 5: text(5)}.items()
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == set(
        output_counts
    )


def test_detects_benchmark_item_truncated_by_substring_dedup(spark, tmp_path):
    item = generate_words("long item", 59)
    create_test_df(
        spark, [(1, " ".join(item))], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = create_test_df(
        spark, [(1, " ".join([text(1), *item])), (2, " ".join([text(2), *item[:35]]))]
    )
    for stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert [(row.doc_id, row.text.strip()) for row in docs_df.collect()] == [
        (2, text(2))
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_run_reads_input_directory_and_cleans_up_intermediate_data(
    spark, folder, count
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("placeflow/*"))
    rows = [(doc_id, text(doc_id % 2), "one", "web", 0) for doc_id in range(count)]
    create_test_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == set(
        range(min(count, 2))
    )
    assert len(set(checkpoint_dir.glob("placeflow/*")) - existing_paths) == 1
