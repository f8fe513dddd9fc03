"""Tests comparing sketch-based approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

from placeflow.operators import dishes
from placeflow.plans import menus
from tests.plain.base import group_by_key
from tests.plain.restaurants import amounts
from tests.support import get_reference, collect_tuples


def test_approx_distinct_dishes_within_tolerance(spark, data_dir):
    state_dishes = [
        (place.state_code, item[0].lower())
        for place in get_reference(data_dir).enriched
        for item in place.menu
    ]
    groups = {("total", ""): state_dishes} | group_by_key(
        state_dishes, lambda row: ("state", row[0])
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(menus.approx_distinct_dishes(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for group, (item_count, estimate) in actual.items():
        distinct_count = len({dish for _, dish in groups[group]})
        assert item_count == len(groups[group])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_approx_price_quantiles_within_rank_tolerance(spark, data_dir):
    places_by_state = group_by_key(
        [place for place in get_reference(data_dir).enriched if amounts(place)],
        lambda place: place.state_code,
    )
    actual = collect_tuples(menus.approx_price_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (state, pct) for state in places_by_state for pct in (10, 25, 50, 75, 90, 99)
    }
    for state, pct, count, amount in actual:
        prices = sorted(
            price for place in places_by_state[state] for price in amounts(place)
        )
        tolerance = 0.01 * count + 1
        assert count == len(prices) and amount in prices
        assert (
            bisect_left(prices, amount) + 1 - tolerance
            <= count * pct / 100
            <= bisect_right(prices, amount) + tolerance
        )


def assert_frequent(result_df, exact_counts, total):
    actual = {
        dish: (estimate, item_count)
        for dish, estimate, item_count in collect_tuples(result_df)
    }
    assert {
        dish for dish, count in exact_counts.items() if count >= 0.002 * total
    } <= actual.keys()
    for dish, (estimate, item_count) in actual.items():
        assert item_count == total and exact_counts[dish] >= 0.001 * total
        assert abs(estimate - exact_counts[dish]) <= 0.0005 * total


def test_approx_frequent_dishes_within_tolerance(spark, data_dir):
    exact_counts = get_reference(data_dir).dish_counts()
    assert_frequent(
        menus.approx_frequent_dishes(spark, data_dir),
        exact_counts,
        exact_counts.total(),
    )


def test_finds_frequent_dishes_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 2 = 0 THEN 'Fries' WHEN id % 500 = 1 THEN 'Pie' WHEN id % 1250 = 3 THEN 'Eel'
        ELSE string(id) END"""
    pages_df = spark.range(500_000).selectExpr(
        f"array(struct({name_expr} AS item_name)) AS items"
    )
    assert_frequent(
        dishes.find_frequent_dishes(pages_df),
        {"fries": 250_000, "pie": 1000, "eel": 400},
        500_000,
    )
