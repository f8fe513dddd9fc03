"""Tests for menu item extraction from HTML pages, using hand-computed expected values."""

import pytest

from placeflow.operators.menu_items import MenuRules, with_items, with_menu
from tests.odd_rows import make_menu_html
from tests.plain.pages import ParsedPage
from tests.support import collect_tuples

TWENTY_ITEM_MENU = make_menu_html(
    ("Dish 1", 5), ("DISH 1", 5), *((f"Dish {i}", 5) for i in range(2, 20))
)


def read(spark, extract_fn, body, **rules):
    return list(
        collect_tuples(
            extract_fn(
                spark.createDataFrame([(body,)], "body string").coalesce(1),
                MenuRules(**rules),
            )
        )[0][0]
    )


@pytest.mark.parametrize(
    ("body", "menu"),
    [
        (
            "<li><b>Soup</b><i>Hot  and sour</i><u>$4.50</u></li>",
            [("Soup", "Hot and sour", "4.50")],
        ),
        ("<p>Latte $4.50</p>", [("Latte $4.50", "", "4.50")]),
        (
            "<div><b>Tea</b><u>$2</u><b>Pie</b><u>$3</u></div>",
            [("Tea", "Pie $3", "2"), ("Tea", "$2 Pie", "3")],
        ),
        ("<li><b>Cake</b><u>$5.5</u></li>", [("$5.5", "", "5")]),
        ("<li><b>Soup</b><i><em><u>$4</u></em></i></li>", []),
        (make_menu_html(("Ox", 4), ("x" * 100, 4)), []),
        (
            make_menu_html(("Tea", "5"), ("Tea", "5.00"), ("TEA", "5")),
            [("Tea", "", "5"), ("Tea", "", "5.00")],
        ),
        (None, []),
    ],
)
def test_extracts_menu_from_page(spark, body, menu):
    assert read(spark, with_menu, body) == menu


def test_duplicates_count_toward_item_limit(spark):
    assert len(read(spark, with_menu, TWENTY_ITEM_MENU)) == 14
    assert len(read(spark, with_menu, TWENTY_ITEM_MENU, items_per_menu=None)) == 19


def test_higher_ancestor_limit_finds_deeply_nested_prices(spark):
    assert read(
        spark, with_menu, "<li><b>Soup</b><i><em><u>$4</u></em></i></li>", ancestors=4
    ) == [("Soup", "", "4")]


@pytest.mark.parametrize("copies", [1, 51, 52, 400])
def test_long_flat_pages_match_reference_parser(spark, copies):
    digits = "".join(f"<i>{i % 10}</i>" for i in range(300))
    body = f"{'<u>$1</u>' * copies}<b>Name</b>{digits}<u>$2</u>"
    assert read(spark, with_items, body) == ParsedPage(body).items
