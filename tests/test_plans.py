"""Tests comparing every plan that has an exact result with its SQL or brute-force reference implementation."""

from types import SimpleNamespace

import pytest

from placeflow.operators import search
from placeflow.plans import crawl, links, menus, pages, places, restaurants, schools
from placeflow.plans.sql import load_statement
from tests.odd_rows import (
    make_area_entry,
    make_menu_html,
    geocoded,
    log,
    place,
    write_edge_case_tables,
)
from tests.plain.places import campuses, find_places_near_schools
from tests.support import (
    assert_same_rows,
    at,
    make_capture,
    get_reference,
    collect_tuples,
    run_sql,
    write_table,
    write_tables,
)

SQL_REFERENCE_QUERIES = [
    schools.school_directory,
    schools.school_missing_report,
    schools.school_run_publish,
    schools.school_directory_complete,
    schools.geocode_first_match,
    schools.osm_element_scan,
    schools.osm_tag_profile,
    schools.osm_element_changes,
    schools.school_candidates,
    schools.empty_location_causes,
    schools.school_coverage_rollup,
    schools.curated_school_drift,
    schools.school_report_retire,
    schools.school_website_check,
    schools.school_review_sample,
    crawl.map_fetch_frontier,
    crawl.map_retry_frontier,
    places.place_dedup,
    places.place_field_conflicts,
    places.place_golden_record,
    links.search_response_lookup,
    links.link_validation,
    links.link_outage_spells,
    links.name_override_join,
    pages.site_capture_compaction,
    pages.host_fetch_health,
]
PYTHON_REFERENCE_QUERIES = [
    places.zip_member_scan,
    places.csv_member_scan,
    places.json_member_scan,
    places.header_role_mapping,
    places.ingest_reconciliation,
    places.export_column_repair,
    places.places_upsert,
    places.place_near_duplicates,
    places.place_entity_clusters,
    links.search_link_candidates,
    links.platform_link_first,
    links.platform_link_host_audit,
    links.platform_links_pivot,
    links.restaurant_links,
    links.shared_link_audit,
    links.chain_footprint,
    pages.html_anchor_scan,
    pages.html_text_scan,
    pages.page_link_resolve,
    pages.menu_crawl_depth,
    pages.page_refresh_chains,
    menus.menu_item_extract,
    menus.page_menus,
    menus.menu_page_select,
    menus.restaurant_menus,
    menus.site_menu_assembly,
    menus.restaurant_menus_as_of,
    menus.menu_price_history,
    menus.menu_price_outliers,
    menus.city_menu_prices,
    menus.top_dishes_per_city,
    menus.similar_menus,
    restaurants.restaurant_missing_report,
    restaurants.restaurant_failure_causes,
    restaurants.enrichment_coverage_rollup,
    crawl.fetch_frontier,
    crawl.retry_frontier,
    crawl.stale_capture_frontier,
]


@pytest.mark.parametrize("plan", PYTHON_REFERENCE_QUERIES)
def test_plan_matches_python_reference(spark, data_dir, plan):
    expected = list(getattr(get_reference(data_dir), plan.__name__)())
    assert expected
    assert_same_rows(plan(spark, data_dir), expected)


@pytest.mark.parametrize(
    "plan",
    [
        links.search_link_candidates,
        links.platform_link_host_audit,
        links.restaurant_links,
    ],
)
def test_supports_over_1000_platforms(spark, odd_dir, tmp_path, plan):
    input_dir = write_edge_case_tables(tmp_path)
    # Synthetic platforms. The first has another platform's name as a suffix and uses a lookalike link's domain.
    rules = [
        {"platform": "Elm doordash", "domain_name": "evil.test", "markers": ["/store/"]}
    ]
    rules += [
        {"platform": f"p{i}", "domain_name": f"p{i}.test", "markers": []}
        for i in range(1000)
    ]
    rules += map(vars, get_reference(odd_dir).table("platform_rules"))
    write_table(f"{input_dir}/platform_rules.parquet", "platform_rules", rules)
    assert_same_rows(
        plan(spark, input_dir), getattr(get_reference(input_dir), plan.__name__)()
    )


def test_joined_and_inlined_platform_rules_select_same_links(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(search, "MAX_INLINE_PLATFORMS", 1)
    for plan in (links.search_link_candidates, links.platform_link_first):
        assert_same_rows(
            plan(spark, sample_dir), getattr(get_reference(sample_dir), plan.__name__)()
        )


def test_rejects_json_injection_and_double_encoded_responses(spark, tmp_path):
    # Synthetic responses crafted to escape the JSON wrapper added during parsing.
    bodies = [
        '[{"osm_id":7}]],"complete":true}',
        r'["{\"osm_id\":7}"]',
        '[{"osm_id":7}]',
    ]
    responses = [geocoded(str(i), body) for i, body in enumerate(bodies)]
    responses.append(make_area_entry(7, '{"elements":[{"id":1}]}],"complete":true}'))
    locations = [{"loc_pos": i, "location_name": str(i)} for i in range(3)]
    input_dir = write_tables(
        tmp_path, locations=locations, map_responses=log(*responses)
    )
    result_df = schools.geocode_first_match(spark, input_dir).select(
        "loc_pos", "area_id"
    )
    assert_same_rows(result_df, [(0, None), (1, None), (2, 3_600_000_007)])
    assert schools.osm_element_scan(spark, input_dir).isEmpty()


def test_price_index_matches_python_reference(spark, sample_dir):
    assert_same_rows(
        menus.menu_price_index(spark, sample_dir),
        get_reference(sample_dir).menu_price_index(),
    )


def test_price_index_uses_midnight_snapshots_and_ignores_added_or_removed_dishes(
    spark, tmp_path
):
    monday, week = 2 * 86400, 7 * 86400
    menus_by_offset = {
        monday: [("Tea", 2), ("Pie", 8), ("Gone", 5), ("Free", 0)],
        monday + week: [("Tea", 8), ("Pie", "8.00"), ("New", 90), ("Free", 0)],
        monday + week + 1: [("Tea", 2)],
        monday + 3 * week - 1: [("Tea", 50)],
    }
    captures = [
        make_capture(offset, "http://a.example", make_menu_html(*menu))
        for offset, menu in menus_by_offset.items()
    ]
    place_rows = [
        place(place_id, "Shop", "a.example", row_pos=ord(place_id)) for place_id in "ab"
    ]
    result_df = menus.menu_price_index(
        spark, write_tables(tmp_path, site_pages=captures, place_rows=place_rows)
    )
    expected_weeks = [
        (at(monday + week), 2, 1, 0, 2.0, 200.0),
        (at(monday + 2 * week), 1, 0, 1, 0.25, 50.0),
    ]
    assert_same_rows(result_df, [("QA", *metrics) for metrics in expected_weeks])


def test_ingest_rejects_include_error_message(spark, data_dir):
    rejects = collect_tuples(places.ingest_rejects(spark, data_dir))
    assert_same_rows(
        [reject[:3] for reject in rejects], get_reference(data_dir).ingest_rejects()
    )
    assert all(reject[3] for reject in rejects)


def load_school_candidates(data_dir):
    return [
        SimpleNamespace(**row)
        for row in run_sql(load_statement("school_candidates"), data_dir)
    ]


def test_campus_clusters_match_python_reference(spark, data_dir):
    assert_same_rows(
        schools.school_campus_clusters(spark, data_dir),
        campuses(load_school_candidates(data_dir)),
    )


def test_restaurants_near_schools_match_python_reference(spark, data_dir):
    expected = find_places_near_schools(
        load_school_candidates(data_dir), get_reference(data_dir).feed
    )
    assert_same_rows(places.restaurants_near_schools(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("plan", "total"),
    [
        (schools.school_coverage_rollup, ("total", "", "", 0, 0, 0, 0, 0, None)),
        (
            restaurants.enrichment_coverage_rollup,
            ("total", "", "", 0, 0, 0, 0, 0, 0, 0, 0),
        ),
        (menus.approx_distinct_dishes, ("total", "", 0, 0)),
    ],
)
def test_returns_total_row_for_empty_input(spark, empty_dir, plan, total):
    assert_same_rows(plan(spark, empty_dir), [total])
