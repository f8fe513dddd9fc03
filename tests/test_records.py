"""Parsing of CSV and JSON archive members. The malformed files are synthetic test data."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeflow.sources import records
from placeflow.sources.records import (
    NULL_VALUES,
    validate_file,
    parse_chunk,
    whole_file,
)
from tests.plain.places import csv_table, json_table

hypothesis_settings = settings(
    max_examples=250, deadline=None, database=None, derandomize=True
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children, max_size=3),
    max_leaves=5,
)


@pytest.fixture(scope="module", params=[1, 7, 1000], autouse=True)
def piece_length(request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(records, "CHARACTERS_PER_PIECE", request.param)
        yield


def in_pieces(kind, text):
    headers, chunks = validate_file(kind, io.StringIO(text, ""))
    stream, rows = io.StringIO(text, ""), []
    for row_offset, length in chunks:
        assert row_offset == len(rows)
        rows += parse_chunk(kind, headers, row_offset, stream.read(length))
    return headers, rows


def table(kind, text):
    assert outcome(whole_file, kind, text) == outcome(in_pieces, kind, text)
    headers, rows = in_pieces(kind, text)
    return headers, [row + [None] * (len(headers) - len(row)) for row in rows]


def outcome(parse, *args):
    try:
        return parse(*args)
    except ValueError:
        return "unparsable"


@hypothesis_settings
@given(st.lists(st.lists(st.text(',"\r\n aé\0'), min_size=2, max_size=2), min_size=1))
def test_csv_round_trip(rows):
    text = io.StringIO()
    csv.writer(text).writerows(rows)
    expected_rows = [
        [None if cell in NULL_VALUES else cell for cell in row] for row in rows[1:]
    ]
    assert table("csv", text.getvalue()) == (rows[0], expected_rows)


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from([",", '"', "\n", "\r\n", " ", "a", "NA"]), max_size=12
    ).map("".join)
)
def test_irregular_csv_matches_reference_parser(text):
    assert outcome(table, "csv", text) == outcome(csv_table, text)


@hypothesis_settings
@given(
    st.lists(st.dictionaries(st.sampled_from("abc"), JSON_VALUES), max_size=4),
    st.sampled_from([None, 2]),
    st.data(),
)
def test_valid_and_corrupted_json_match_reference_parser(objects, indent, data):
    for text in (
        json.dumps(objects, indent=indent),
        "\n".join(json.dumps(obj, ensure_ascii=False) for obj in objects),
    ):
        assert table("json", text) == json_table(text)
        drop_index = data.draw(st.integers(0, len(text)))
        corrupted = text[:drop_index] + text[drop_index + 1 :]
        if "\\ud" not in corrupted:
            assert outcome(table, "json", corrupted) == outcome(json_table, corrupted)


def test_json_preserves_source_text():
    text = '{"id": 1.50, "big": 1E+400, "list": [ 1.0, "\\u00e9 x" ], "id2": "\\u00e9", "half": "\\ud83c", "id": -0}'
    assert table("json", text)[1] == [
        ["-0", "1E+400", '[1.0,"\\u00e9 x"]', "é", "\ufffd"]
    ]


@pytest.mark.parametrize(
    "text",
    [
        "[{},]",
        "[{}] []",
        '{"a": NaN}',
        "{} {}",
        '{\n"a": 1}',
        "[[]]",
        "null",
        "[" * 99_999,
    ],
)
def test_invalid_json_raises_value_error(text):
    with pytest.raises(ValueError):
        table("json", text)


def test_large_files_are_not_truncated():
    numbers = list(map(str, range(4500)))
    assert table("csv", "\n".join(["n", *numbers, "x" * 200_000]))[1] == [
        [cell] for cell in [*numbers, "x" * 200_000]
    ]
    lines = [*(f'{{"n": {number}}}' for number in numbers), '{"late": 1}']
    assert table("json", "\n".join(lines)) == (
        ["n", "late"],
        [*([number, None] for number in numbers), [None, "1"]],
    )
