"""Dish rankings, frequency estimates and menu similarity. A dish is a lower-cased item name."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from placeflow.functions.sql import evaluate_once
from placeflow.relational.keyed import aggregate, top_n_per_key
from placeflow.relational.similarity import find_similar_sets


def get_top_dishes_per_city(place_menus: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the dishes listed by the most places in each city, breaking ties by name."""
    city_keys = ["state_code", "city"]
    place_dishes = place_menus.selectExpr(
        *city_keys,
        "explode(array_distinct(transform(menu.name, name -> lower(name)))) AS dish",
    )
    dish_counts = aggregate(
        place_dishes, [*city_keys, "dish"], "count(*) AS place_count"
    )
    top_dishes = top_n_per_key(
        dish_counts, city_keys, "place_count DESC, dish", top_n, "dish_rank"
    )
    return top_dishes.select(*city_keys, "dish_rank", "dish", "place_count")


def estimate_distinct_dishes(place_menus: DataFrame) -> DataFrame:
    """Return the item count and approximate distinct dish count, per state and in total.

    The total merges the states' HyperLogLog sketches, whose standard error is under 1%.
    """
    items = place_menus.selectExpr("state_code", "explode(menu.name) AS name")
    state_sketches = aggregate(
        items,
        ["state_code"],
        "count(*) AS items",
        "hll_sketch_agg(xxhash64(lower(name)), 14) AS sketch",
    )
    total = aggregate(
        state_sketches,
        [],
        "'' AS state_code",
        "sum(items) AS items",
        "hll_union_agg(sketch) AS sketch",
    )
    combined = state_sketches.selectExpr("'state' AS grain", "*").unionByName(
        total.selectExpr("'total' AS grain", "*")
    )
    return combined.selectExpr(
        "grain",
        "state_code",
        "coalesce(items, 0) AS item_count",
        "coalesce(hll_sketch_estimate(sketch), 0) AS dish_estimate",
    )


def find_frequent_dishes(page_items: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find dishes whose estimated share of all items is at least ``min_share``, using a frequent-items sketch.

    The error in each count is under a fifth of that share. Only sketches are shuffled, and they are
    merged in two stages so that no task receives one from every partition.
    """
    max_items_tracked = math.ceil(18 / min_share)
    dishes = page_items.selectExpr(
        "spark_partition_id() % 256 AS part", "explode(items.item_name) AS name"
    )
    partial_sketches = aggregate(
        dishes,
        ["part"],
        f"approx_top_k_accumulate(lower(name), {max_items_tracked}) AS sketch",
        "count(*) AS items",
    )
    merged_sketch = aggregate(
        partial_sketches,
        ["'all' AS scope"],
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
        "sum(items) AS total_items",
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (dish, count_estimate)",
        "total_items",
    )
    return estimates.where(f"count_estimate >= {min_share} * total_items")


def find_similar_pages(
    page_items: DataFrame, threshold: Fraction = Fraction(4, 5), min_dishes: int = 5
) -> DataFrame:
    """Find all pairs of pages whose dish sets have a Jaccard similarity of at least ``threshold``."""
    dishes_expr = "array_distinct(transform(items.item_name, name -> lower(name)))"
    pages = page_items.selectExpr(
        "url AS id", evaluate_once(f"{dishes_expr} AS tokens")
    )
    pairs = find_similar_sets(
        pages.where(f"size(tokens) >= {max(min_dishes, 1)}"), threshold
    )
    return pairs.toDF("url_a", "url_b", "shared_dishes", "similarity")
