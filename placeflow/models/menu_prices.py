"""Predict dish prices from menu text as a plausibility check on extracted prices."""

from pyspark.sql import DataFrame

from placeflow.functions.prices import parse_cents, cents_to_dollars
from placeflow.functions.text import words
from placeflow.models.bag_of_words import (
    is_training_row,
    prefix_tokens,
    explode_tokens,
    with_bigrams,
)
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import materialize

# Fallback prediction when there is no training data.
DEFAULT_AMOUNT = 10.0


def predict_prices(page_items: DataFrame) -> DataFrame:
    """Predict the price of each item on the held-out pages, training on the remaining pages.

    The model is a table with one row per unigram or bigram, based on the median and interquartile range
    of its log prices. Each prediction averages the item's token medians, strongly weighted toward tokens
    with low spread: "espresso" is predictive of price, while "house" is not. Quartiles are robust to
    outliers such as a price that is off by 100x, and rare tokens are penalized with a larger spread.
    Digits are stripped first to prevent target leakage, since the text may contain the price.
    """

    def tokenize(text: str) -> str:
        return words(rf"regexp_replace({text}, r'\p{{N}}+', '')")

    items = page_items.selectExpr(
        "url", f"{is_training_row('capture_id')} AS is_example", "inline(items)"
    ).selectExpr(
        "url",
        "text_pos",
        "item_name",
        "is_example",
        f"{parse_cents('price')} AS cents",
        f"concat({with_bigrams(tokenize('item_name'))}, {prefix_tokens('about', tokenize('description'))}) AS tokens",
    )
    items = materialize(items.where("cents > 0"))
    quartiles_expr = (
        "percentile_approx(ln(cents / 100), array(0.25, 0.5, 0.75), 1000) AS quartiles"
    )
    model = aggregate(
        explode_tokens(items.where("is_example"), "cents"),
        ["token"],
        quartiles_expr,
        "count(*) AS sightings",
    )
    model = model.selectExpr(
        "token",
        "quartiles[1] AS level",
        "pow(0.05 + quartiles[2] - quartiles[0] + 1 / sqrt(sightings), -6) AS weight",
    )
    item_columns = ["url", "text_pos", "item_name", "cents"]
    token_estimates = skew_join(
        explode_tokens(items.where("NOT is_example"), *item_columns),
        materialize(model),
        ["token"],
    )
    return aggregate(
        token_estimates,
        item_columns,
        "exp(sum(weight * level) / sum(weight)) AS expected",
    ).selectExpr(
        "url",
        "text_pos",
        "item_name",
        f"{cents_to_dollars('cents')} AS amount",
        f"coalesce(bround(expected, 4), {DEFAULT_AMOUNT}) AS predicted_amount",
    )
