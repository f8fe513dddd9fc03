"""The capture store, its index, and the map element store."""

import shutil
from pathlib import Path

import pytest
from placeflow.operators import maps
from placeflow.plans.sheets import SCHOOLS
from placeflow.sources.tables import Tables
from placeflow.storage.published import Output
from placeflow.stores.captures import REQUEST_COLUMNS, CaptureStore
from placeflow.stores.elements import ElementStore
from tests.support import (
    assert_same_rows,
    make_capture,
    find_plan_nodes,
    collect_tuples,
    write_table,
    write_tables,
)

FIRST_DELIVERY = [
    make_capture(1, "a", "a1"),
    make_capture(2, "b", "b2", seconds=50),
    make_capture(3, "c", "c3"),
    make_capture(3, "c", "c3"),
]
SECOND_DELIVERY = [
    make_capture(4, "a", error="timeout"),
    make_capture(5, "b", "late"),
    make_capture(3, "c", "c3"),
    make_capture(6, "d", "d6"),
]


@pytest.fixture
def store(spark, tmp_path):
    return CaptureStore(Output(spark, str(tmp_path / "store [1]")))


@pytest.fixture
def deliver(spark, tmp_path_factory):
    def add_delivery(store, name, **logs):
        tables = Tables(
            spark, write_tables(tmp_path_factory.mktemp("delivery"), **logs)
        )
        return store.add(name, {log_name: tables[log_name] for log_name in logs})

    return add_delivery


def corrupt_files(*directories):
    """Overwrite every Parquet file under the directories with zeros so that opening any of them fails."""
    for file in (
        file
        for directory in directories
        for file in Path(directory).glob("**/*.parquet")
    ):
        file.write_bytes(bytes(file.stat().st_size))


def create_page_requests_df(spark, *urls):
    return spark.createDataFrame(
        [("site_pages", "GET", url, "") for url in urls], REQUEST_COLUMNS
    )


@pytest.mark.parametrize("max_index_parts", [1, 16])
def test_returns_latest_capture_per_request_across_deliveries(
    store, deliver, max_index_parts
):
    store = CaptureStore(store.output, max_index_parts)
    post_captures = [
        make_capture(1, "a", "x", method="POST", request="bc"),
        make_capture(2, "ab", "y", method="POST", request="c"),
    ]
    deliver(store, "first", site_pages=FIRST_DELIVERY, map_responses=post_captures)
    deliver(
        store,
        "second",
        site_pages=SECOND_DELIVERY,
        link_probes=[make_capture(1, "a", method="HEAD")],
        search_pages=[],
    )
    expected = [
        ("site_pages", "a", 4, None),
        ("site_pages", "b", 2, "b2"),
        ("site_pages", "c", 3, "c3"),
    ]
    expected += [("site_pages", "d", 6, "d6"), ("link_probes", "a", 1, None)]
    expected += [("map_responses", "a", 1, "x"), ("map_responses", "ab", 2, "y")]
    change_kinds = "replaced kept kept added added kept kept".split()
    index_df = store.index()
    assert_same_rows(
        index_df.select("log_name", "url", "change_kind"),
        [(*row[:2], kind) for row, kind in zip(expected, change_kinds)],
    )
    assert "body" not in index_df.columns and not find_plan_nodes(index_df, "Exchange")
    assert not deliver(store, "first", site_pages=FIRST_DELIVERY)
    assert deliver(store, "first again", site_pages=FIRST_DELIVERY)
    assert_same_rows(
        store.answers().select("log_name", "url", "capture_id", "body"), expected
    )
    assert len(store.output.folders("index")) == min(max_index_parts, 3)


def test_updates_and_lookups_read_only_required_files_even_after_relocation(
    spark, store, deliver, tmp_path
):
    deliver(store, "first", site_pages=FIRST_DELIVERY, search_pages=FIRST_DELIVERY)
    corrupt_files(store.output.path("site_pages"), store.output.path("search_pages"))
    deliver(store, "second", site_pages=SECOND_DELIVERY)
    copied_store = CaptureStore(
        Output(spark, shutil.copytree(store.output.folder, str(tmp_path / "copy")))
    )
    responses_df = copied_store.answers(
        create_page_requests_df(spark, "d", "d", "a", "never captured")
    )
    assert_same_rows(
        responses_df.select("url", "fetch_error", "body"),
        [("a", "timeout", None), ("d", None, "d6")],
    )


def test_interrupted_update_leaves_index_intact_and_can_be_retried(
    store, deliver, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    deliver(store, "first", site_pages=FIRST_DELIVERY)
    for step in ("write_clustered", "create_text"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(f"placeflow.storage.published.{step}", interrupt)
            deliver(store, "second", site_pages=SECOND_DELIVERY)
        assert_same_rows(store.index().select("capture_id"), zip([1, 2, 3]))
    assert deliver(store, "second", site_pages=SECOND_DELIVERY)
    assert_same_rows(store.index().select("capture_id"), zip([4, 2, 3, 6]))


def make_area_response(capture_id, area_id, *element_ids):
    body = '{"elements": [%s]}' % ", ".join(
        f'{{"id": {element_id}}}' for element_id in element_ids
    )
    return make_capture(
        capture_id, "areas", body, method="POST", request=f"area({area_id})"
    )


@pytest.mark.parametrize("max_parts", [1, 16])
def test_response_is_parsed_once_and_replaced_by_newer_response(
    spark, store, deliver, tmp_path, max_parts
):
    def collect_elements(*area_ids):
        areas_df = spark.createDataFrame(zip(area_ids), "area_id bigint")
        return sorted(
            collect_tuples(
                element_store.elements(store.log("map_responses"), areas_df).select(
                    "area_id", "el_id"
                )
            )
        )

    element_store = ElementStore(
        Output(spark, str(tmp_path / "elements")), 4, max_parts
    )
    deliver(
        store,
        "first",
        map_responses=[make_area_response(i, i, 10 * i) for i in (1, 2, 3)],
    )
    assert collect_elements(1, 2, 3, 3, None) == [(1, 10), (2, 20), (3, 30)]
    corrupt_files(store.output.path("map_responses"))
    deliver(
        store,
        "second",
        map_responses=[make_area_response(4, 1, 11, 12), make_area_response(5, 2)],
    )
    assert collect_elements(1, 2) == [(1, 11), (1, 12)]
    assert collect_elements(2, 3) == [(3, 30)]
    assert len(element_store.output.folders("map_elements")) == min(max_parts, 2)


def test_dynamic_partition_pruning_skips_buckets_of_other_areas(
    spark, as_on_a_cluster, store, deliver, tmp_path
):
    element_store = ElementStore(Output(spark, str(tmp_path / "elements")), 8)
    deliver(
        store, "all", map_responses=[make_area_response(i, i, i) for i in range(40)]
    )
    log = store.log("map_responses")
    columns = ["area_id", "el_pos", "el_id"]
    assert_same_rows(
        element_store.elements(log).select(columns),
        maps.elements(maps.get_latest_area_responses(log)).select(columns),
    )
    table_dir = element_store.output.path("map_elements")
    target_bucket = spark.read.parquet(table_dir).where("area_id = 7").first().bucket
    corrupt_files(
        *(
            f"{table_dir}/bucket={bucket}"
            for bucket in range(8)
            if bucket != target_bucket
        )
    )
    result_df = element_store.elements(log, spark.range(7, 8).toDF("area_id"))
    assert any(
        "dynamicpruning" in scan.partitionFilters().toString()
        for scan in find_plan_nodes(result_df, "Scan.*")
    )
    assert_same_rows(result_df.select(columns), [(7, 0, 7)])
