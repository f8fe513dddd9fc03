"""Tests for token counting and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placeflow.llm import packing, queries, token_counts, tokenization
from placeflow.llm.packing import CapacityTree, assemble_sequences, pack_documents
from placeflow.llm.pre_token_table import insert, look_up, create_table
from placeflow.llm.queries import COUNTING_TOKENIZER_FILE, PACKING_TOKENIZER_FILE
from tests.llm.corpus import (
    create_test_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_words,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [*"aéÁ7 \n\r\xa0　▁.!", "The", "  ", "'s", "<s>", "<|endoftext|>"]


@cache
def library_encoder(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(
    scope="module",
    params=[COUNTING_TOKENIZER_FILE, PACKING_TOKENIZER_FILE, "word_bpe_49k.json"],
)
def encoders(spark, request):
    return tokenization.SharedTokenizer.load(
        spark, request.param
    ).encoder(), library_encoder(request.param)


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / capacity / len(sequence_lengths)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*library_encoder(PACKING_TOKENIZER_FILE)(text or ""), 0], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids[start : start + capacity]), len(ids), ids[
                start : start + capacity
            ].tobytes()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    pre_tokens, offsets = encoder.cut(pa.array(texts, pa.string()))
    encoded = encoder.encode(pre_tokens.dictionary).take(pre_tokens.indices).to_pylist()
    actual = [
        np.frombuffer(b"".join(encoded[start:end]), "<u4").tolist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [reference_encode(text or "") for text in texts]


def test_cache_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr(tokenization, "CACHE_ENTRIES", 20)
    encoder = tokenization.SharedTokenizer.load(spark, PACKING_TOKENIZER_FILE).encoder()
    batches = [
        pa.array([f" {word}".encode() for word in generate_words(0, 7 * size)])
        for size in range(1, 8)
    ]
    assert [encoder.encode(batch) for batch in batches][::-1] == [
        encoder.encode(batch) for batch in batches[::-1]
    ]
    assert len(encoder._cached_ids) <= 20


def test_nearly_full_hash_table_finds_only_inserted_keys():
    table = create_table(47)
    keys = [byte * length for byte in (b"a", b"\0") for length in range(1, 24)]
    insert(table, pa.array(keys), np.arange(46))
    actual = look_up(table, pa.array([*keys, b"a" * 24, b"a" * 279, b"b", b"a\0"]))
    assert actual.tolist() == [*range(46), -1, -1, -1, -1]


def test_token_counts_match_reference_tokenizer(spark, sample_dir, sample_texts):
    encode = library_encoder(COUNTING_TOKENIZER_FILE)
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in sample_texts
    ]
    counts_df = queries.token_counts(spark, sample_dir)
    assert_same_rows(counts_df, [(*row, row[2] > 4096) for row in expected_counts])
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("file", [COUNTING_TOKENIZER_FILE, PACKING_TOKENIZER_FILE])
def test_count_tokens_handles_edge_cases(spark, file):
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    expected = [
        (doc_id, len(text.encode()), len(library_encoder(file)(text)))
        for doc_id, text in texts
    ]
    assert_same_rows(
        token_counts.count_tokens(
            create_test_df(spark, make_edge_case_documents()), file
        ),
        expected,
    )


def test_frequent_pre_tokens_cover_all_documents_and_are_reusable(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "TABLE_ENTRIES", 20)
    monkeypatch.setattr(token_counts, "SUMMARIES_PER_MERGE", 3)
    common_words = generate_words("usual", 10)
    rows = [
        (doc_id, " ".join([*common_words, *generate_words(doc_id, 2)]))
        for doc_id in range(20_000)
    ]
    docs_df = create_test_df(
        spark, [*rows, (None, " ".join(["lonely"] * 20_000))]
    ).repartition(8)
    frequent = token_counts.find_frequent_pre_tokens(docs_df, COUNTING_TOKENIZER_FILE)
    assert len(frequent) <= 20 and {
        f" {word}".encode() for word in [*common_words, "lonely"]
    } <= {*frequent.to_pylist()}
    counts_df = token_counts.count_tokens(
        create_test_df(spark, rows[:9]), COUNTING_TOKENIZER_FILE, frequent
    )
    encode = library_encoder(COUNTING_TOKENIZER_FILE)
    assert_same_rows(
        counts_df, [(doc_id, len(text), len(encode(text))) for doc_id, text in rows[:9]]
    )


@given(st.lists(st.integers(1, 10), max_size=60))
def test_capacity_tree_uses_first_fit_placement(lengths):
    tree, bins = CapacityTree(10), [0] * len(lengths)
    for length in lengths:
        bin_index = next(
            index for index, used in enumerate(bins) if used + length <= 10
        )
        assert tree.place(length) == (bin_index, bins[bin_index])
        bins[bin_index] += length


def test_sample_tokens_are_packed_exactly_once_with_little_padding(
    spark, sample_dir, sample_texts
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*span, zlib.crc32(ids), size)
        for *span, size, ids in expected_pieces(sample_texts, 1024)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert assert_gapless(pieces, 1024) > 0.99


def test_multi_group_packing_handles_edge_cases_in_any_input_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_GROUP", 20)
    rows = [
        *(
            (doc_id, " ".join(generate_words(doc_id % 9, doc_id % 50)))
            for doc_id in range(100)
        ),
        *make_edge_case_documents(),
    ]
    pieces = pack_documents(
        create_test_df(spark, rows), PACKING_TOKENIZER_FILE, capacity=512
    ).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(rows, 512))
    assert_gapless(pieces, 512)
    shuffled_df = create_test_df(
        spark, random.Random(0).sample(rows, len(rows))
    ).repartition(3)
    assert_same_rows(
        pack_documents(shuffled_df, PACKING_TOKENIZER_FILE, capacity=512), pieces
    )


def test_place_pieces_is_idempotent_and_preserves_extra_columns(spark):
    packed_df = pack_documents(
        create_test_df(spark, [(1, " a" * 4), (2, " b"), (3, " c" * 3)]),
        PACKING_TOKENIZER_FILE,
        capacity=8,
    )
    input_df = packed_df.selectExpr("*", "'extra' AS _group", "'extra' AS `a.b`")
    repacked_df = packing.place_pieces(input_df, 3, capacity=8)
    assert_same_rows(
        repacked_df.select(*packed_df.columns, "_group", "`a.b`"), input_df
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs_df = create_test_df(spark, [(1, " a" * 4), (2, " b"), (3, " c" * 3)])
    sequences = assemble_sequences(
        pack_documents(docs_df, PACKING_TOKENIZER_FILE, capacity=8), 8, padding_id=9
    ).collect()
    a, b, c = library_encoder(PACKING_TOKENIZER_FILE)(" a b c")
    actual = [
        (row.doc_ids, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ]
    assert sorted(actual) == [
        ([1, 2], 7, [a, a, a, a, 0, b, 0, 9]),
        ([3], 4, [c, c, c, 0]),
    ]


def test_empty_table(spark):
    assert token_counts.count_tokens(
        create_test_df(spark, []), COUNTING_TOKENIZER_FILE
    ).isEmpty()
    assert pack_documents(create_test_df(spark, []), PACKING_TOKENIZER_FILE).isEmpty()
