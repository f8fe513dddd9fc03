"""Evaluate rules and models against hand-labeled ground truth."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from placeflow.functions.prices import parse_cents
from placeflow.models.dish_names import name_key
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate, last_per_key

_METRIC_EXPRS = (
    "count_if(expected) AS expected_count",
    "count_if(found) AS found_count",
    "count_if(expected AND found) AS agreed_count",
    "try_divide(count_if(expected AND found), count_if(found)) AS precision",
    "try_divide(count_if(expected AND found), count_if(expected)) AS recall",
)


def score_items(
    menu_labels: DataFrame,
    current_captures: DataFrame,
    items_by_reader: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute precision and recall of each reader's items on the hand-labeled ``current_captures``.

    Dishes are deduplicated per page by price and name, ignoring case, accents and punctuation. If a
    capture has multiple completed labels, the latest is used.
    """
    latest_labels = last_per_key(
        menu_labels.where("dishes IS NOT NULL"), ["capture_id"], ["label_id"]
    )
    pages = latest_labels.join(
        current_captures.select("capture_id", "url"), "capture_id"
    )
    ground_truth = pages.selectExpr("url", "inline(dishes)").withColumnRenamed(
        "name", "item_name"
    )
    ground_truth = ground_truth.where(f"{parse_cents('price')} IS NOT NULL")

    def normalize_items(
        reader: str, items: DataFrame, is_ground_truth: bool
    ) -> DataFrame:
        key_exprs = (
            f"{name_key('item_name')} AS dish",
            f"{parse_cents('price')} AS cents",
        )
        return items.selectExpr(
            f"'{reader}' AS reader", "url", *key_exprs, f"{is_ground_truth} AS by_hand"
        )

    comparison_dfs = (
        normalize_items(reader, items.join(pages, "url", "semi"), False).union(
            normalize_items(reader, ground_truth, True)
        )
        for reader, items in items_by_reader.items()
    )
    flag_exprs = "bool_or(by_hand) AS expected", "bool_or(NOT by_hand) AS found"
    dishes = aggregate(
        reduce(DataFrame.union, comparison_dfs),
        ["reader", "url", "dish", "cents"],
        *flag_exprs,
    )
    return aggregate(dishes, ["reader"], *_METRIC_EXPRS)


def score_names(dish_reviews: DataFrame, canonical_names: DataFrame) -> DataFrame:
    """Compute precision and recall of dish name matching, by ``spelling`` alone and by ``canonical`` name.

    Only labeled reviews where both names appear on menus are evaluated.
    """
    name_lookup = aggregate(
        canonical_names,
        [f"{name_key('item_name')} AS key"],
        "min(canonical_name) AS canonical",
    )
    pairs = dish_reviews.where("is_same IS NOT NULL").selectExpr(
        "is_same AS expected",
        *(f"{name_key(f'name_{side}')} AS key_{side}" for side in "ab"),
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            name_lookup.where("key != ''").toDF(f"key_{side}", side),
            [f"key_{side}"],
            "inner",
        )
    predictions_expr = (
        "stack(2, 'spelling', key_a = key_b, 'canonical', a = b) AS (method, found)"
    )
    return aggregate(
        pairs.selectExpr("expected", predictions_expr), ["method"], *_METRIC_EXPRS
    )
