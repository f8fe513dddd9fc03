"""Recovery of data the heuristics miss: menu items on deeply linked pages and places with unrecognized headers."""

import random

import pytest

from placeflow.plans.menus import site_menu_assembly
from placeflow.plans.places import export_column_repair
from placeflow.relational.graph import distances_from
from placeflow.storage.published import Output
from tests.odd_rows import make_menu_html, place, write_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_capture,
    get_reference,
    write_table,
    write_tables,
    make_zip,
)


def test_crawl_handles_redirects_and_cycles_and_skips_other_hosts_and_shops(
    spark, tmp_path
):
    def make_links(*hrefs):
        return "".join(f"<a href={href}></a>" for href in hrefs)

    bodies = {
        "old.example": "<meta http-equiv=refresh content='0; url=http://mall.example/a'>"
        + make_menu_html(("Gone", 1)),
        "mall.example/a": make_menu_html(("Tea", 2))
        + make_links("/1", "/b", "//other.example/", "/failed", "/ruled"),
        "mall.example/1": make_menu_html(("TEA", 2), ("Tea", 3))
        + make_links("/a", "/2"),
        "mall.example/2": make_menu_html(("Eel", 4)) + make_links("/1"),
        "mall.example/b": make_menu_html(("Pie", 5)) + make_links("/2"),
        "mall.example/ruled": make_menu_html(("Cod", 6)),
        "other.example/": make_menu_html(("Ham", 7)),
    }
    pages = [
        make_capture(i, f"http://{url}", body)
        for i, (url, body) in enumerate(bodies.items())
    ]
    pages.append(
        make_capture(
            9, "http://mall.example/failed", make_menu_html(("Jam", 8)), status=500
        )
    )
    sites = {
        "a": "old.example",
        "b": "mall.example/b",
        "ruled": "mall.example/ruled",
        "none": "",
    }
    places = [
        place(name, name, site, row_pos=len(site)) for name, site in sites.items()
    ]
    rules = [{"rule_pos": 0, "needle": "ruled"}]
    data_dir = write_tables(
        tmp_path, site_pages=pages * 2, place_rows=places, name_overrides=rules
    )
    result_df = site_menu_assembly(spark, data_dir)
    expected = [
        ("a", "Tea", "2", 0, True),
        ("a", "Tea", "3", 1, True),
        ("a", "Eel", "4", 2, True),
    ]
    expected += [("b", "Pie", "5", 0, False), ("b", "Eel", "4", 1, True)]
    expected += [("b", "TEA", "2", 2, True), ("b", "Tea", "3", 2, True)]
    assert_same_rows(
        result_df.select("place_id", "item_name", "price", "click_count", "is_new"),
        expected,
    )
    assert_same_rows(result_df, get_reference(data_dir).site_menu_assembly())


@pytest.mark.parametrize("block_size", [5, 1000])
def test_distances_match_bfs_regardless_of_block_size(spark, block_size):
    rng = random.Random(1)
    nodes = list("abcdefghijklmn")
    starts = [("x", "a"), ("y", "a"), ("z", "n")]
    edges = [
        (*rng.sample(nodes, 2), rng.choice([None, None, None, "x"])) for _ in range(40)
    ]
    expected = []
    for origin, start in starts:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for source, target, only_for in edges:
                if (
                    source == node
                    and only_for in (None, origin)
                    and target not in distances
                ):
                    distances[target] = distances[node] + 1
                    queue.append(target)
        expected += [(origin, *node_distance) for node_distance in distances.items()]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, only_for string"
    )
    origins_df = spark.createDataFrame(starts, ["origin", "node"])
    assert_same_rows(distances_from(edges_df, origins_df, "0", block_size), expected)


def test_column_mapping_is_inferred_from_majority_of_distinct_values(spark, tmp_path):
    known_places = [
        {
            "row_pos": n,
            "place_id": f"p{n}",
            "shop_name": f"Shop {n}",
            "city": f"Town {n}",
        }
        for n in range(9)
    ]
    members = {
        "unknown.csv": "Code,Title\np1,Shop 1\n p2 ,Shop 2\nnew,Newcomer\n",
        "misleading.jsonl": '{"place_id": "p3", "name": "Shop 3", "city_name": "Town 3"}',
        "half.csv": "place_id,name,where\np4,Four,Town 4\np5,Five,Nowhere\np5,Again,Town 4\n",
        "tie.csv": "place_id,first,last\np6,Shop 6,Shop 7\n",
        "unmapped.csv": "place_id,name\np8,Town 8\n",
    }
    archives = [{"archive_name": "a.zip", "zip_bytes": make_zip(members)}]
    output = Output(spark, str(tmp_path / "out"))
    data_dir = write_tables(tmp_path, place_rows=known_places, place_archives=archives)
    repaired_df = export_column_repair(spark, data_dir, output.folder).select(
        "place_id", "shop_name", "city", "finding"
    )
    expected = [("p1", "Shop 1", "", "recovered"), ("p2", "Shop 2", "", "recovered")]
    expected += [
        ("new", "Newcomer", "", "recovered"),
        ("p3", "Shop 3", "Town 3", "corrected"),
    ]
    expected += [
        ("p4", "Four", "", "unchanged"),
        ("p5", "Five", "", "unchanged"),
        ("p6", "Shop 7", "", "recovered"),
    ]
    assert_same_rows(repaired_df, expected)
    choices_df = spark.read.parquet(output.path("column_choices")).where(
        "member_name = 'misleading.jsonl'"
    )
    assert_same_rows(
        choices_df.select("name_pos", "city_pos", "header_name_pos", "header_city_pos"),
        [(1, 2, 2, None)],
    )


def test_column_repair_is_noop_without_known_places(spark, odd_dir, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    write_table(f"{data_dir}/place_rows.parquet", "place_rows", [])
    expected = [(*row, "unchanged") for row in get_reference(odd_dir).places_ingest()]
    assert_same_rows(export_column_repair(spark, data_dir), expected)
