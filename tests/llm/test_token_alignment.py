"""Tests for cross-tokenizer alignment against a reference that processes one full text at a time."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placeflow.llm import queries, token_alignment
from placeflow.llm.lockstep import Alignment, Tokens
from placeflow.llm.token_alignment import align_tokens, alignment_profile, link_counts
from tests.llm.corpus import (
    create_test_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_words,
)
from tests.support import assert_same_rows

TOKENIZER_FILES = queries.PACKING_TOKENIZER_FILE, queries.COUNTING_TOKENIZER_FILE
TEXTS = [
    "a",
    "  two spaces,\ttabs\r\nand 12345.678 ",
    "\x00 Straße\xa0İ 漢字かな 🙂 <s> </s> <unk> <0x41> a<|endoftext|> <|endoftext|>",
    "=" * 5000,
    " ".join(generate_words(1, 3000)),
]
ROWS = [
    *enumerate(TEXTS),
    *(row for row in make_edge_case_documents() if row[0] != 9004),
]


@cache
def tokenizers():
    a_file, b_file = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES
    )
    a_tokenizer = Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_file)


@cache
def plain_groups(text):
    """Return both tokenizers' token IDs and the end byte offset for each alignment group."""
    a_tokenizer, b_tokenizer = tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_pieces) != f" {text}".encode():
        return []
    a_ends = list(accumulate(map(len, a_encoding.tokens)))
    b_ends = list(accumulate(map(len, b_pieces)))
    boundaries = sorted({*a_ends} & {*b_ends})
    groups = [([], [], boundary) for boundary in boundaries]
    for side, tokens in enumerate([zip(a_encoding.ids, a_ends), zip(b_ids, b_ends)]):
        for token_id, end in tokens:
            groups[bisect_left(boundaries, end)][side].append(token_id)
    return groups


@cache
def plain_links(text):
    links = Counter()
    for a_ids, b_ids, _ in plain_groups(text):
        for (a_id, a_count), (b_id, b_count) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += a_count * b_count
    return links


def reference_counts(rows):
    doc_counts = Counter(pair for _, text in rows for pair in plain_links(text))
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return {
        pair: (count, count == max_counts[pair[0]])
        for pair, count in doc_counts.items()
    }


def reference_profile(rows):
    pair_stats = reference_counts(rows)
    for doc_id, text in rows:
        groups, links = plain_groups(text), plain_links(text)
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        weighted_sums = (
            sum(count * pair_stats[pair][stat_index] for pair, count in links.items())
            for stat_index in (1, 0)
        )
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        yield doc_id, *token_counts, len(
            groups
        ), links.total(), *weighted_sums, serialized_groups


def test_query_matches_reference_implementation(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in reference_profile(rows)
    ]
    result_df = queries.token_alignment(spark, sample_dir)
    assert (
        result_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("broadcast_pairs", [0, token_alignment.BROADCAST_PAIRS])
def test_edge_case_rows_match_reference_with_joined_or_broadcast_counts(
    spark, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    docs_df = (
        create_test_df(spark, ROWS)
        .coalesce(2)
        .union(create_test_df(spark, [(-1, None)]))
        .selectExpr("*", "0 AS pairs", "0 AS groups")
    )
    profile_df = alignment_profile(
        docs_df, *TOKENIZER_FILES, lambda groups: groups.cast("string")
    )
    assert_same_rows(profile_df, reference_profile([*ROWS, (-1, None)]))


def test_returns_tokens_and_boundaries_without_shuffle(spark):
    expected = []
    for doc_id, text in ROWS:
        a_groups, b_groups, ends = (
            [group[field_index] for group in plain_groups(text)]
            for field_index in range(3)
        )
        boundaries = list(
            zip(accumulate(map(len, a_groups)), accumulate(map(len, b_groups)), ends)
        )
        expected.append(
            (
                doc_id,
                *(
                    [token_id for ids in groups for token_id in ids]
                    for groups in (a_groups, b_groups)
                ),
                boundaries,
            )
        )
    aligned_df = align_tokens(create_test_df(spark, ROWS).coalesce(2), *TOKENIZER_FILES)
    assert_same_rows(aligned_df, expected)
    assert "Exchange" not in get_physical_plan(aligned_df)


def test_link_counts_use_document_frequency_and_mark_all_ties_as_best(spark):
    expected = [(*pair, *stats) for pair, stats in reference_counts(ROWS).items()]
    assert (
        max(Counter(a_id for a_id, _, _, is_best in expected if is_best).values()) > 1
    )
    assert_same_rows(
        link_counts(create_test_df(spark, ROWS).coalesce(2), *TOKENIZER_FILES), expected
    )


def test_links_are_aggregated_when_text_has_no_shared_internal_boundary():
    num_tokens = 50_000
    a_tokens = Tokens(
        np.full(num_tokens, 5),
        np.arange(0, 2 * num_tokens + 1, 2),
        np.array([0, num_tokens]),
    )
    b_tokens = Tokens(
        np.full(num_tokens + 1, 6),
        np.array([0, *range(1, 2 * num_tokens, 2), 2 * num_tokens]),
        np.array([0, num_tokens + 1]),
    )
    alignment = Alignment.merge(a_tokens, b_tokens)
    assert (
        alignment.linked_pairs()[2].tolist()
        == alignment.link_totals().tolist()
        == [num_tokens * (num_tokens + 1)]
    )


def test_empty_table(spark):
    assert alignment_profile(create_test_df(spark, []), *TOKENIZER_FILES).isEmpty()
