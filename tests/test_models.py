"""Tests for the models: holdout accuracy, label leakage and behavior with insufficient training data."""

import re
from statistics import mean, median

import numpy as np
import pytest

from placeflow.models.bag_of_words import classify
from placeflow.models.dish_names import build_canonical_names
from placeflow.models.item_roles import predict_items
from placeflow.models.labels import predict_cuisines, predict_school_categories
from placeflow.models.link_match import predict_matches
from placeflow.models.menu_clusters import cluster_pages
from placeflow.models.menu_prices import predict_prices
from placeflow.operators.menu_items import MenuRules
from placeflow.operators.pages import extract_successful_pages
from placeflow.plans import models
from placeflow.plans.menus import load_page_items, load_place_menus
from placeflow.plans.places import place_dedup
from placeflow.sources.tables import Tables
from placeflow.storage import scratch
from placeflow.storage.scratch import materialize
from tests.odd_rows import make_menu_html
from tests.plain.base import parse_price, group_by_key
from tests.support import (
    assert_same_rows,
    make_capture,
    get_reference,
    find_plan_nodes,
    collect_tuples,
    write_tables,
)


def accuracy(pairs):
    is_correct = [
        label == prediction for label, prediction in pairs if label is not None
    ]
    assert len(is_correct) >= 50
    return mean(is_correct)


def test_school_category_model_is_accurate_without_label_leakage(spark, sample_dir):
    predictions = collect_tuples(models.school_category_model(spark, sample_dir))
    assert accuracy(row[2:] for row in predictions) >= 0.85
    relabelled_df = Tables(spark, sample_dir)["curated_schools"].selectExpr(
        "row_pos",
        "upper(school) AS school",
        "IF(row_pos % 5 = 0, 'Schools', category) AS category",
    )
    assert_same_rows(
        predict_school_categories(relabelled_df).select(
            "row_pos", "predicted_category"
        ),
        [row[::3] for row in predictions],
    )


def test_link_match_model_is_accurate_without_label_leakage(spark, sample_dir):
    predictions_df = models.link_match_model(spark, sample_dir)
    assert (
        accuracy(collect_tuples(predictions_df.select("is_match", "predicted_match")))
        >= 0.8
    )
    relabelled_df = Tables(spark, sample_dir)["link_reviews"].selectExpr(
        "* EXCEPT (is_match)", "is_match = (review_id % 5 != 0) AS is_match"
    )
    assert_same_rows(
        predict_matches(relabelled_df, place_dedup(spark, sample_dir)).drop("is_match"),
        predictions_df.drop("is_match"),
    )


def test_cuisine_model_coverage_and_accuracy(spark, sample_dir):
    predictions = collect_tuples(models.cuisine_model(spark, sample_dir))
    expected_places = [
        place
        for place in get_reference(sample_dir).enriched
        if not place.cuisine or place.row_pos % 5 == 0
    ]
    assert_same_rows(
        [row[:3] for row in predictions],
        [(p.place_id, len(p.menu), p.cuisine or None) for p in expected_places],
    )
    assert accuracy(row[2:] for row in predictions) >= 0.65


def test_holdout_cuisines_and_prices_do_not_leak_into_predictions(spark, sample_dir):
    places_df = materialize(load_place_menus(spark, sample_dir, "cuisine"))
    pages_df = load_page_items(spark, sample_dir)
    relabelled_df = places_df.selectExpr(
        "* EXCEPT (cuisine)", "IF(row_pos % 5 = 0, 'hidden', cuisine) AS cuisine"
    )
    assert_same_rows(
        *(
            predict_cuisines(df).drop("true_cuisine")
            for df in (relabelled_df, places_df)
        )
    )
    price_expr = "IF(capture_id % 5 = 0, translate(item.price, '123456789', '987654321'), item.price) AS price"
    items_expr = f"transform(items, item -> struct(item.text_pos, item.item_name, item.description, {price_expr})) AS items"
    repriced_df = pages_df.selectExpr("url", "capture_id", items_expr)
    assert_same_rows(
        *(predict_prices(df).drop("amount") for df in (repriced_df, pages_df))
    )


def test_classifier_uses_full_vocabulary(spark):
    df = spark.range(70_000).selectExpr(
        "id", "array(string(id)) AS tokens", "string(pmod(hash(id), 3)) AS label"
    )
    assert classify(df, df, "id").where("label = predicted").count() == 70_000


def test_price_model_fits_thousands_of_single_token_dishes(spark):
    name_expr = "translate(string(id % 4001), '0123456789', 'abcdefghij') AS item_name"
    item_expr = f"struct(0 AS text_pos, {name_expr}, '' AS description, string(2 + pmod(hash(id % 4001), 60)) AS price)"
    pages_df = spark.range(50_000).selectExpr(
        "string(id) AS url", "id AS capture_id", f"array({item_expr}) AS items"
    )
    assert (
        predict_prices(pages_df)
        .where("abs(predicted_amount / amount - 1) < 0.02")
        .count()
        == 10_000
    )


def test_no_empty_clusters_on_skewed_menus(spark):
    name_expr = "concat('tea soup ', IF(id < 9, chr(97 + id), ''))"
    pages_df = spark.range(3000).selectExpr(
        "string(id) AS url", f"array(struct({name_expr} AS item_name)) AS items"
    )
    assert_same_rows(
        cluster_pages(pages_df).select("cluster_id").distinct(), zip(range(8))
    )


def test_models_outperform_rule_baselines_on_labelled_data(spark, sample_dir):
    item_metrics = {
        row.reader: row
        for row in models.menu_item_accuracy(spark, sample_dir).collect()
    }
    assert item_metrics["model"].precision > item_metrics[
        "rule"
    ].precision and item_metrics["model"].recall > max(item_metrics["rule"].recall, 0.9)
    name_metrics = {
        row.method: row
        for row in models.dish_name_accuracy(spark, sample_dir).collect()
    }
    assert (
        name_metrics["canonical"].precision > 0.95
        and name_metrics["canonical"].recall > name_metrics["spelling"].recall + 0.2
    )


def test_canonicalization_does_not_merge_distinct_dishes(spark):
    common_names = ["Beef Salad", "Pear Tart", "Fried Rice", "Plum Cake"]
    unrelated_names = ["Beet Salad", "Pea Tart", "Lobster Fried Rice", "Egg Fried Rice"]
    unrelated_names += ["Beet Soup", "Pea Risotto", "Lobster Roll", "Egg Custard"]
    variants = dict.fromkeys(["Sunday Plum Cake", "Plum Ckae"], "Plum Cake")
    pages = [
        (f"http://{site}.example", [(name,) for name in common_names])
        for site in range(12)
    ]
    pages += [
        (f"http://rare{site}.example", [(name,)])
        for site, name in enumerate([*unrelated_names, *variants])
    ]
    result_df = build_canonical_names(
        spark.createDataFrame(
            pages, "url string, items array<struct<item_name: string>>"
        )
    )
    assert {row[0]: row[1] for row in collect_tuples(result_df)} == variants | {
        name: name for name in common_names + unrelated_names
    }


def test_keeps_well_formed_item_whose_name_is_usually_non_item_text(spark):
    pages = [(f"other{i}", "<p>Fries</p><p>Iced Tea</p>") for i in range(40)]
    pages.append(
        ("menu", make_menu_html(("Fries", 3), ("Iced Tea", 2), ("Lamb Stew", 9)))
    )
    predictions_df = predict_items(
        spark.createDataFrame(pages, "url string, body string"), MenuRules()
    )
    assert_same_rows(
        predictions_df.select("item_name", "price"),
        [("Fries", "3"), ("Iced Tea", "2"), ("Lamb Stew", "9")],
    )


def test_price_model_outperforms_median_baseline(spark, sample_dir):
    reference = get_reference(sample_dir)
    items = [
        (*item[:3], parse_price(item[4]))
        for item in reference.menu_item_extract()
        if parse_price(item[4])
    ]
    items_by_split = group_by_key(
        items,
        lambda item: (
            "held out" if reference.current[item[0]].capture_id % 5 == 0 else "training"
        ),
    )
    predictions = collect_tuples(models.menu_price_model(spark, sample_dir))
    assert_same_rows([row[:4] for row in predictions], items_by_split["held out"])
    median_price = median(item[3] for item in items_by_split["training"])
    assert median(abs(float(row[3]) - row[4]) for row in predictions) <= 0.5 * float(
        median(abs(row[3] - median_price) for row in predictions)
    )


def test_within_cluster_variance_is_below_total_variance(spark, sample_dir):
    names_by_url = {
        url: " ".join(item[1] for item in page.items)
        for url, page in get_reference(sample_dir).pages.items()
    }
    tokens_by_url = {
        url: set(re.findall(r"[^\W\d_]+", text.lower()))
        for url, text in names_by_url.items()
    }
    assignments = collect_tuples(models.menu_clusters(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in assignments],
        [(url, len(tokens)) for url, tokens in tokens_by_url.items() if tokens],
    )
    vocabulary = sorted(set().union(*tokens_by_url.values()))
    vectors = np.array(
        [
            [(token in tokens_by_url[url]) / count**0.5 for token in vocabulary]
            for url, count, _ in assignments
        ]
    )
    clusters = np.array([row[2] for row in assignments])

    def sum_squared_errors(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(clusters) == set(range(8))
    assert sum(
        sum_squared_errors(vectors[clusters == cluster]) for cluster in range(8)
    ) <= 0.85 * sum_squared_errors(vectors)


def test_dish_variants_map_to_one_canonical_name(spark):
    common_names = ["Plum Crêpe", "Mac & Cheese", "Beef Salad", "Salad", "Combo No 12"]
    variants = {
        "PLUM CREPE": "Plum Crêpe",
        "Plum Cre\u0302pe $4.50": "Plum Crêpe",
        "Sunday Plum Crêpe": "Plum Crêpe",
        "Plum Cerpe": "Plum Crêpe",
        "mac and cheese!": "Mac & Cheese",
    }
    unrelated_names = ["Corn Salad", "Plum Cake", "Combo No 13", "$5.5", "麺セット"]
    pages = [
        (f"http://{site}.example", [(name,) for name in common_names])
        for site in range(12)
    ]
    pages.append(
        ("http://odd.example", [(name,) for name in [*variants, *unrelated_names] * 40])
    )
    result_df = build_canonical_names(
        spark.createDataFrame(
            pages, "url string, items array<struct<item_name: string>>"
        )
    )
    assert {row[0]: row[1] for row in collect_tuples(result_df)} == variants | {
        name: name for name in common_names + unrelated_names
    }


@pytest.mark.parametrize(
    "report",
    [
        models.dish_name_canonical,
        models.dish_name_accuracy,
        models.dish_price_comparison,
    ],
)
def test_fuzzy_name_matching_avoids_broadcast_join(spark, odd_dir, monkeypatch, report):
    def spy_write_parquet(df, path):
        joins.extend(node.simpleString(100) for node in find_plan_nodes(df, ".*Join"))
        write_parquet(df, path)

    joins, write_parquet = [], scratch.write_parquet
    monkeypatch.setattr(scratch, "write_parquet", spy_write_parquet)
    report(spark, odd_dir)
    (join,) = (join for join in joins if "remainder" in join)
    assert join.startswith("SortMergeJoin") and "regexp_replace" not in join


def test_price_comparison_does_not_broadcast_menus(spark, odd_dir, monkeypatch):
    def spy_write_parquet(df, path):
        broadcasts.extend(
            set(node.schema().fieldNames())
            for node in find_plan_nodes(df, "BroadcastExchange")
        )
        write_parquet(df, path)

    broadcasts = []
    write_parquet = scratch.write_parquet
    monkeypatch.setattr(scratch, "write_parquet", spy_write_parquet)
    models.dish_price_comparison(spark, odd_dir)
    assert [columns for columns in broadcasts if "item_name" in columns] == [
        {"item_name", "canonical_name"}
    ]


def test_price_comparison_groups_name_variants(spark, tmp_path):
    menus = {
        "http://a.example/": make_menu_html(
            ("Plum Cake", 4), ("Only Here", 9), ("Free Tea", 0), ("x", "5.5")
        ),
        "http://a.example/lunch": make_menu_html(
            ("Plum Cake", "3.50"), ("Only Here", 8)
        ),
        "http://b.example/": make_menu_html(
            ("Plum Cake", 5), ("Free Tea", 0), ("x", "5.5")
        ),
        "http://c.example/": make_menu_html(("PLUM CAKE", 6)),
        "http://d.example/": make_menu_html(("Sunday Plum Cake", 12)),
    }
    input_dir = write_tables(
        tmp_path,
        site_pages=[
            make_capture(capture_id, *page)
            for capture_id, page in enumerate(menus.items())
        ],
    )
    assert_same_rows(
        models.dish_price_comparison(spark, input_dir),
        [("Plum Cake", 4, 3.5, 5.5, 12.0, "a.example")],
    )


LAYOUTS = {
    "<li><b>{name}</b><i>{about}</i><u>${price}</u></li>": "confirmed",
    "<b>{name}</b><i>{about}</i><u>${price}</u>": "corrected",
    "<div><p>{name} ${price}</p><p>{about}</p></div>": "corrected",
    "<li><b>{name}</b><p>{about}</p><i><em><u>${price}</u></em></i></li>": "recovered",
    "<div><dt>€{price}</dt><dd>{name}</dd><dd>{about}</dd></div>": "recovered",
}


def test_model_recovers_items_where_rule_based_extraction_fails(spark, sample_dir):
    menu = [
        ("Smoked Lentil Burger", "Served with lime", "9.50"),
        ("Ginger Trout Salad", "Topped with herb oil, slaw", "12.00"),
        ("Golden Maple Scone", "Made to order with brown sugar", "3.25"),
    ]

    def make_page(layout):
        items_html = "".join(
            layout.format(name=name, about=description, price=price)
            for name, description, price in menu
        )
        return (
            layout,
            f'<script>fee = "$3"</script><nav>Home</nav><h2>Our dishes</h2><div>{items_html}</div>',
        )

    synthetic_df = spark.createDataFrame(
        [*map(make_page, LAYOUTS), ("<blank>", None)], "url string, body string"
    )
    predictions_df = predict_items(
        extract_successful_pages(Tables(spark, sample_dir)["site_pages"]).union(
            synthetic_df
        ),
        MenuRules(),
    )
    rows_by_layout = group_by_key(
        sorted(collect_tuples(predictions_df.where("url LIKE '<%'"))),
        lambda row: row[0],
    )
    assert {
        layout: [row[2:5] for row in rows] for layout, rows in rows_by_layout.items()
    } == dict.fromkeys(LAYOUTS, menu)
    assert {layout: rows[-1][5] for layout, rows in rows_by_layout.items()} == LAYOUTS
    assert predictions_df.where("finding = 'confirmed'").count() >= 0.8 * len(
        get_reference(sample_dir).menu_item_extract()
    )


@pytest.mark.parametrize(
    "model",
    [
        models.school_category_model,
        models.link_match_model,
        models.menu_price_model,
        models.menu_clusters,
        models.dish_name_canonical,
        models.menu_item_model,
    ],
)
def test_models_handle_small_and_empty_inputs(spark, odd_dir, empty_dir, model):
    predictions = [row[-1] for row in collect_tuples(model(spark, odd_dir))]
    assert predictions and None not in predictions
    assert model(spark, empty_dir).isEmpty()


def test_predicted_cuisine_is_null_without_labels(spark, odd_dir):
    assert {row[3] for row in collect_tuples(models.cuisine_model(spark, odd_dir))} == {
        None
    }
