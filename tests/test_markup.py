"""Tests for the HTML outline, using a tree built with the standard library parser as the reference."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeflow.sources.markup import Outline
from tests.plain.pages import ParsedPage
from tests.support import comparable

HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<P>",
    "</p>",
    "<li class=x>",
    "<li title='<a href=no>'>",
    "</LI >",
    "<b>",
    "</b>",
    "<br>",
    "</br>",
    "<i/>",
    "</nav>",
    "<a>",
    "</a>",
    "<a href>",
    "<a href=/m/>",
    "<A HREF='x&amp;y' href=\"a>b\" CLASS=' c  D'>",
    '<a href="x"/>',
    "<!-- <a href=x> $1 -->",
    "<!---->",
    "<script>a</p>&amp;<a></script>",
    "<STYLE x='>'> p{} </style>",
    "<script/>",
    "<!DOCTYPE html>",
    " ",
    "\n",
    "Soup",
    "é😀",
    "&nbsp;",
    "&#36;4",
    "&lt;b&gt;",
    "a < 3",
    " & ",
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_outline_matches_reference_parser(bodies):
    outline = Outline(pa.array(bodies, pa.string()), keyword="ps")
    columns = (
        getattr(outline, name)().to_pylist()
        for name in ("kinds", "texts", "spans", "hrefs", "mentions")
    )
    start_tags = Outline.start_tags(
        pa.array(bodies, pa.string()), "a", ["href"]
    ).to_pylist()
    anchor_rows = [
        row
        for page_indices, batch in outline.anchors()
        for row in zip(page_indices, comparable(pa.table(batch).to_pylist()))
    ]
    for i, (body, tags, kinds, texts, spans, hrefs, mentions) in enumerate(
        zip(bodies, start_tags, *columns)
    ):
        page = ParsedPage(body)
        expected_anchors = comparable(
            [(pos, *anchor) for pos, anchor in enumerate(page.anchors())]
        )
        assert (
            [tag["href"] for tag in tags]
            == hrefs
            == [anchor[1] for anchor in expected_anchors]
        )
        assert mentions == ["ps" in anchor[2].lower() for anchor in expected_anchors]
        assert comparable(
            list(zip(range(len(texts)), kinds, texts, spans))
        ) == comparable(list(page.text_nodes()))
        assert (
            tuple(anchor for page_index, anchor in anchor_rows if page_index == i)
            == expected_anchors
        )


def test_unclosed_anchors_yield_full_text_in_bounded_batches():
    outline = Outline(
        pa.array(["<a>" * 400 + "word " * 45_000 + "<b>Me</b>nu"]), keyword="menu"
    )
    sizes = [
        pc.binary_length(batch["anchor_text"]).to_pylist()
        for _, batch in outline.anchors()
    ]
    assert sum(sizes, []) == [225_004] * 400 and max(map(sum, sizes)) < 2 << 20
    assert outline.mentions().to_pylist() == [[True] * 400]


@pytest.mark.parametrize(
    ("body", "texts"),
    [
        ('one <a href="cut', ['one <a href="cut']),
        ("one<!-- two <b>", ["one", "two <b>"]),
        ("<script>one <b></style>", ["one <b></style>"]),
        ("<?xml version='1'?>one<scripted>two", ["one", "two"]),
    ],
)
def test_preserves_text_of_truncated_pages(body, texts):
    assert Outline(pa.array([body, "<p>next"])).texts().to_pylist() == [texts, ["next"]]


def test_nesting_depth_is_unlimited():
    outline = Outline(
        pa.array(["<li>x" * 70_000 + "<b>" * 70_000 + "y" + "</b>" * 70_000]),
        ancestors=1,
    )
    spans = outline.spans()[0]
    assert [spans[pos].as_py() for pos in (0, 69_999, 70_000)] == [
        [[0, 70_000]],
        [[69_999, 70_000]],
        [[70_000, 70_000]],
    ]


def test_decodes_very_long_numeric_character_references():
    body = f"&#{'9' * 5000};&#{'0' * 5000}65;"
    assert Outline(pa.array([body])).texts().to_pylist() == [["\ufffdA"]]
