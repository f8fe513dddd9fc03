"""Positional row lookups and the plans built on them, which must never sort, shuffle or needlessly read bodies."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from placeflow.operators import captures, maps
from placeflow.operators.captures import IndexedLog
from placeflow.operators.menu_items import MenuRules
from placeflow.operators.menus import resolve_site_menus
from placeflow.plans import links, menus, pages, restaurants, schools
from placeflow.plans.enricher import Enricher
from placeflow.relational import positions
from placeflow.relational.positions import Positioned
from placeflow.sources.tables import Tables
from placeflow.storage.published import Output
from placeflow.storage.scratch import materialize_measuring
from tests.odd_rows import make_area_entry, make_menu_html, geocoded, log
from tests.support import (
    assert_same_rows,
    make_capture,
    get_reference,
    find_plan_nodes,
    write_tables,
)


@pytest.fixture
def written(monkeypatch):
    """Record every DataFrame written during the test so that intermediate plans can be inspected too."""
    dfs, original_init = [], DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_init(writer, dfs.append(df) or df),
    )
    return dfs


@pytest.fixture
def four_files(spark, tmp_path):
    data_dir = tmp_path / "a b%20é"
    spark.range(0, 2000, 1, 4).write.parquet(str(data_dir))
    return spark.read.schema("id bigint").parquet(str(data_dir)), sorted(
        data_dir.glob("*.parquet")
    )


@pytest.mark.parametrize("shard_words", [3, positions.SHARD_WORDS])
def test_pick_reads_only_requested_rows_and_skips_other_files(
    spark, as_on_a_cluster, four_files, monkeypatch, shard_words
):
    monkeypatch.setattr(positions, "SHARD_WORDS", shard_words)
    df, files = four_files
    table = Positioned.of(df)
    ids = [0, 63, 64, 127, 130, 200, 499, 1500, 1999]
    shards = []
    requested_df = spark.createDataFrame(
        table.rows.where(table.rows["id"].isin(ids)).toArrow()
    )
    for file in files[1:3]:
        # Deliberately corrupt both files so that opening either one fails.
        file.write_bytes(bytes(file.stat().st_size))
    result_df = table.pick(
        requested_df.union(requested_df),
        lambda shard: shards.append(shard) or shard.select("id"),
    )
    assert_same_rows(result_df, zip(ids))
    assert len(shards) == 1 if shard_words > 7 else 3 <= len(shards) <= 4
    assert table.pick(requested_df.where("id < 0")).isEmpty()


@pytest.mark.parametrize(("shard_words", "bitmaps"), [(2, 1), (3, 0)])
def test_position_stats_skip_bitmap_write_only_if_positions_fit_one_shard(
    as_on_a_cluster, four_files, monkeypatch, written, shard_words, bitmaps
):
    monkeypatch.setattr(positions, "SHARD_WORDS", shard_words)
    df, files = four_files
    table = Positioned.of(df)
    positions_df = table.rows.selectExpr(
        "IF(id IN (1, 2, 1999), struct(_file, _row), NULL) AS position"
    )
    requested_df, (stats,) = materialize_measuring(
        positions_df, table.census("position")
    )
    for file in files[1:3]:
        # Deliberately corrupt both files so that opening either one fails.
        file.write_bytes(bytes(file.stat().st_size))
    written.clear()
    assert_same_rows(
        table.pick(requested_df.select("position.*"), census=stats).select("id"),
        zip([1, 2, 1999]),
    )
    assert len(written) == bitmaps


def test_pick_from_small_table_does_not_shuffle(four_files):
    table = Positioned.of(four_files[0])
    result_df = table.pick(table.rows.where("id % 3 = 0"))
    assert_same_rows(result_df.select("id"), zip(range(0, 2000, 3)))
    assert not find_plan_nodes(result_df, "Exchange")


def test_dataframe_without_source_files_is_materialized_first(spark):
    table = Positioned.of(spark.range(5).union(spark.range(5)))
    assert_same_rows(table.pick(table.rows.where("id = 3")).select("id"), [(3,), (3,)])


@pytest.mark.parametrize(
    "plan",
    [
        pages.html_anchor_scan,
        pages.html_text_scan,
        pages.page_link_resolve,
        menus.menu_item_extract,
        menus.restaurant_menus_as_of,
        menus.site_menu_assembly,
        links.restaurant_links,
        restaurants.restaurant_missing_report,
        schools.school_run_publish,
        schools.osm_element_scan,
        schools.osm_element_changes,
        schools.empty_location_causes,
        menus.menu_price_history,
        menus.menu_price_index,
    ],
)
def test_body_column_is_never_shuffled_or_sorted(
    spark, odd_dir, as_on_a_cluster, written, plan
):
    dfs = [plan(spark, odd_dir), *written]
    nodes = [node for df in dfs for node in find_plan_nodes(df, ".*Exchange|Sort.*")]
    assert nodes and not [
        node.nodeName() for node in nodes if re.search(r"\bbody\b", node.schema().sql())
    ]


def test_current_pages_deduplicates_redelivered_captures(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        site_pages=[
            make_capture(1, "a", "old"),
            make_capture(2, "a", "new"),
            make_capture(2, "a", "new"),
        ],
    )
    assert_same_rows(
        captures.current_pages(Tables(spark, data_dir)["site_pages"]).select("body"),
        [("new",)],
    )


def test_both_visit_hops_share_one_latest_capture_scan(
    spark, odd_dir, as_on_a_cluster, written
):
    enricher = Enricher.over(spark, odd_dir)
    dfs = [enricher.site_visits(enricher.feed_places()), *written]
    scans = [
        node
        for df in dfs
        for node in find_plan_nodes(df, "Scan.*")
        if "site_pages" in location(node)
    ]
    assert sorted("body" in scan.requiredSchema().sql() for scan in scans) == [
        False,
        True,
        True,
    ]


def location(scan):
    return scan.relation().location().rootPaths().toString()


def test_join_on_compacted_pages_uses_bucketed_scans(
    spark, odd_dir, as_on_a_cluster, tmp_path, written
):
    pages.site_capture_compaction(spark, odd_dir, str(tmp_path))
    written.clear()
    enricher = Enricher(
        Tables(spark, odd_dir),
        logs={"site_pages": pages.load_compacted_log(Output(spark, str(tmp_path)))},
    )
    result_df = enricher.with_menus(enricher.feed_places()).select("place_id", "menu")
    assert_same_rows(
        result_df,
        [(place.place_id, place.menu) for place in get_reference(odd_dir).enriched],
    )
    dfs = [result_df, *written]
    scans = [
        node
        for df in dfs
        for node in find_plan_nodes(df, "Scan.*")
        if "current_pages" in location(node)
    ]
    assert scans and all(scan.bucketedScan() for scan in scans)
    assert not spark.catalog.listTables()


def test_menu_page_shared_by_most_sites_is_read_once(spark, as_on_a_cluster, tmp_path):
    home_pages = [
        make_capture(i, f"http://{i}.example", "<a href=//all.example/menu>")
        for i in range(60)
    ]
    shared_page = make_capture(
        60, "http://all.example/menu", make_menu_html(("Tea", 2))
    )
    site_pages_df = Tables(
        spark, write_tables(tmp_path, site_pages=[*home_pages, shared_page])
    )["site_pages"]
    places_df = site_pages_df.selectExpr("url AS website")
    visits_df = resolve_site_menus(IndexedLog.of(site_pages_df), places_df, MenuRules())
    assert_same_rows(
        visits_df.select("page_url", "menu"),
        [(shared_page["url"], [("Tea", "", "2")])] * 61,
    )


@pytest.mark.parametrize("large", [False, True])
def test_unreferenced_area_is_never_parsed(
    spark, tmp_path, monkeypatch, request, large
):
    if large:
        request.getfixturevalue("as_on_a_cluster")
    guarded_expr = f"IF(contains(body, 'unneeded'), raise_error('parsed in vain'), {maps._AREA_ANSWER})"
    monkeypatch.setattr(maps, "_AREA_ANSWER", guarded_expr)
    template = '{"elements": [{"type": "node", "id": 1, "tags": {"amenity": "school", "name": "%s"}}]}'
    responses = [
        geocoded(name, f'[{{"osm_id": {osm_id}}}]')
        for osm_id, name in enumerate(["Elm", "Oak"])
    ]
    responses += [
        make_area_entry(0, template % "unneeded"),
        make_area_entry(0, template % "Elm High"),
        make_area_entry(1, template % "unneeded"),
    ]
    locations = [{"loc_pos": 0, "location_name": "Elm"}]
    data_dir = write_tables(
        Path(tmp_path, "data"), locations=locations, map_responses=log(*responses)
    )
    assert_same_rows(
        schools.school_directory(spark, data_dir).select("school"), [("Elm High",)]
    )
    assert_same_rows(
        schools.school_missing_report(spark, data_dir).select("school_name"),
        [("Elm High",)],
    )
    with pytest.raises(Exception, match="parsed in vain"):
        schools.osm_element_scan(spark, data_dir).collect()
