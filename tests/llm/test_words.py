"""Tests for word splitting, hashing and alignment."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from placeflow.llm.alignment import find_fuzzy_matches
from placeflow.llm.batches import covered_positions, group_batches, split_batches
from placeflow.llm.words import Words, sliding_reduce
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab\x00é\xa0 \t\n", max_size=40), max_size=6)


def spelled(words):
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in zip(words.first, words.first[1:])]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@given(TEXTS)
def test_split_respects_text_boundaries_and_hashes_words_consistently(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    assert spelled(words) == [split_words(text) for text in texts]
    all_words = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@given(st.lists(st.text(max_size=12), max_size=4))
def test_batch_normalization_matches_per_text_normalization(texts):
    expected = [spelled(Words.folded(pa.array([text])))[0] for text in texts]
    assert spelled(Words.folded(pa.array(texts, pa.string()))) == expected


def test_words_of_different_lengths_do_not_collide():
    # These words are crafted so that their byte difference equals the length's contribution to the hash.
    assert len(set(Words.split(pa.array(["z跷嚳 elm8,!|b"])).hashes())) == 2


def test_normalization_ignores_case_and_punctuation():
    words = Words.folded(pa.array(["“Große”,\xa0ÉTÉ—2b!", "漢字 x"]))
    assert spelled(words) == [["grosse", "été", "2b"], ["漢", "字", "x"]]


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_reduce_aggregates_each_window(values, window_size):
    expected = [
        min(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        sliding_reduce(np.array(values), window_size, np.minimum).tolist() == expected
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_covered_positions_returns_union_of_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    assert covered_positions(starts, starts + lengths).tolist() == sorted(
        {start + offset for start, n in spans for offset in range(n)}
    )


def test_splitting_and_grouping_batches_preserves_all_rows():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["x" * 900, None, "", "y" * 5000, "z", "z"]}
    )
    sub_batches = list(split_batches([batch.slice(0, 0), batch], size=1000))
    assert len(sub_batches) > 1 and pa.concat_batches(sub_batches) == batch
    regrouped = group_batches(
        [batch.slice(0, 3), batch.slice(3, 0), batch.slice(3)], ["key"]
    )
    assert [group["key"].to_pylist() for group in regrouped] == [[1, 1], [2, 2, 2], [3]]


@given(
    st.text("abc", min_size=4, max_size=7),
    st.text("abc", max_size=18),
    st.integers(0, 2),
)
def test_fuzzy_matches_are_correct_disjoint_and_complete(pattern, text, max_edits):
    matches = sorted(find_fuzzy_matches(pattern, text, max_edits))
    assert all(
        edit_distance(pattern, text[start:end]) == edits <= max_edits
        for start, end, edits in matches
    )
    bounds = [
        0,
        *(bound for start, end, _ in matches for bound in (start, end)),
        len(text),
    ]
    assert bounds == sorted(bounds)
    for gap_start, gap_end in zip(bounds[::2], bounds[1::2]):
        assert all(
            edit_distance(pattern, text[a:b]) > max_edits
            for a in range(gap_start, gap_end)
            for b in range(a, gap_end + 1)
        )
