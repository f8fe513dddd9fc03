"""Impute missing labels in manually curated tables and feeds."""

from pyspark.sql import DataFrame

from placeflow.functions.text import words
from placeflow.models.bag_of_words import (
    classify,
    is_training_row,
    prefix_tokens,
    with_bigrams,
)
from placeflow.operators.schools import CATEGORIES, infer_category
from placeflow.storage.scratch import materialize


def predict_school_categories(curated_schools: DataFrame) -> DataFrame:
    """Predict the category of unlabeled and held-out curated schools from the name alone.

    Falls back to the directory's keyword rule if there are no training labels.
    """
    features = curated_schools.where("school != ''").selectExpr(
        "row_pos",
        "school",
        f"IF(category IN {CATEGORIES}, category, NULL) AS label",
        f"{with_bigrams(words('school'))} AS tokens",
    )
    return _predict_non_training_rows(features).selectExpr(
        "row_pos",
        "school",
        "label AS true_category",
        f"coalesce(predicted, {infer_category('school')}) AS predicted_category",
    )


def predict_cuisines(place_menus: DataFrame) -> DataFrame:
    """Predict the cuisine of unlabeled and held-out places from their shop and dish names."""
    dish_words_expr = words("array_join(menu.name, ' ')")
    features = place_menus.selectExpr(
        "place_id",
        "row_pos",
        "bigint(size(menu)) AS item_count",
        "nullif(cuisine, '') AS label",
        f"concat({prefix_tokens('shop', with_bigrams(words('shop_name')))}, array_distinct({dish_words_expr})) AS tokens",
    )
    return _predict_non_training_rows(features).selectExpr(
        "place_id",
        "item_count",
        "label AS true_cuisine",
        "predicted AS predicted_cuisine",
    )


def _predict_non_training_rows(df: DataFrame) -> DataFrame:
    is_training = f"label IS NOT NULL AND {is_training_row('row_pos')}"
    df = materialize(df)
    return classify(df.where(is_training), df.where(f"NOT ({is_training})"), "row_pos")
