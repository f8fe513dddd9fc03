"""Jobs that train, apply and evaluate models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.models.dish_names import build_canonical_names
from placeflow.models.evaluation import score_items, score_names
from placeflow.models.item_roles import predict_items
from placeflow.models.labels import predict_cuisines, predict_school_categories
from placeflow.models.link_match import predict_matches
from placeflow.models.menu_clusters import cluster_pages
from placeflow.models.menu_prices import predict_prices
from placeflow.operators.captures import get_latest_captures
from placeflow.operators.menu_items import MenuRules
from placeflow.operators.pages import extract_successful_pages
from placeflow.operators.prices import compute_dish_price_stats
from placeflow.plans.menus import load_page_items, menu_item_extract, load_place_menus
from placeflow.plans.places import place_dedup
from placeflow.sources.tables import Tables
from placeflow.storage.scratch import materialize


def school_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the curated labels and predict categories for unlabelled and held-out schools."""
    return predict_school_categories(Tables(spark, data_dir)["curated_schools"])


def link_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manual reviews and predict whether unlabelled and held-out links match their places."""
    return predict_matches(
        Tables(spark, data_dir)["link_reviews"], place_dedup(spark, data_dir)
    )


def cuisine_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cuisines from names and menus for unlabelled and held-out places."""
    return predict_cuisines(load_place_menus(spark, data_dir, "cuisine"))


def menu_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices from dish text on held-out pages and return them alongside the extracted prices."""
    return predict_prices(load_page_items(spark, data_dir))


def menu_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group menu pages into eight clusters by text similarity."""
    return cluster_pages(load_page_items(spark, data_dir))


def dish_name_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every extracted item name to its canonical dish name."""
    return build_canonical_names(load_page_items(spark, data_dir))


def dish_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices across restaurants by canonical dish name and identify the cheapest site."""
    pages = materialize(load_page_items(spark, data_dir))
    canonical_names = build_canonical_names(pages).where(
        r"canonical_name RLIKE r'\p{L}'"
    )
    return compute_dish_price_stats(pages, canonical_names)


def menu_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract menu items with a text classifier and compare them with the rule-based results."""
    return predict_items(
        extract_successful_pages(Tables(spark, data_dir)["site_pages"]), MenuRules()
    )


def menu_item_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the rule-based and model-based extractors against manually labelled menus."""
    tables = Tables(spark, data_dir)
    predictions = {
        "rule": menu_item_extract(spark, data_dir),
        "model": menu_item_model(spark, data_dir),
    }
    return score_items(
        tables["menu_labels"], get_latest_captures(tables["site_pages"]), predictions
    )


def dish_name_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of canonical names and a spelling-only baseline against manually labelled pairs."""
    return score_names(
        Tables(spark, data_dir)["dish_reviews"], dish_name_canonical(spark, data_dir)
    )
