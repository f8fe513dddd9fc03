"""Test the streaming jobs with incremental input batches, restarting before each batch."""

import os
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from placeflow.plans.enricher import Enricher
from placeflow.plans.schools import SchoolJob
from placeflow.plans.sql import load_statement
from placeflow.storage.files import write_parquet
from placeflow.streaming.directories import (
    OrderingLinks,
    PageMenus,
    PlacesFromArchives,
    SchoolDirectory,
)
from placeflow.streaming.inputs import read_capture_stream
from placeflow.streaming.monitors import (
    CrawlVisits,
    FailureWindows,
    HeadGetPairs,
    LinkStatus,
)
from tests import odd_rows
from tests.odd_rows import UBEREATS_URL, make_menu_html
from tests.support import (
    assert_same_rows,
    at,
    make_capture,
    get_reference,
    collect_tuples,
    run_sql,
    write_table,
    make_zip,
)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the capture logs, runs the job, and collects its output."""

    def append_and_process(job, **rows_by_table):
        for name, rows in rows_by_table.items():
            (tmp_path / name).mkdir(exist_ok=True)
            write_table(
                tmp_path / name / f"{len(os.listdir(tmp_path / name))}.parquet",
                name,
                rows,
            )
        job.catch_up(
            *(
                read_capture_stream(spark, str(tmp_path / name), name)
                for name in rows_by_table
            )
        )
        return collect_tuples(job.read())

    return append_and_process


def test_archive_precedence_follows_sort_order_not_arrival_order(
    spark, odd_dir, tmp_path, store
):
    input_dir = tmp_path / "inbox"
    job = PlacesFromArchives(spark, store)
    input_dir.mkdir()
    first_archive, *late_archives = odd_rows.ARCHIVES
    for archive_names, modified_at in (
        ([first_archive], at(0)),
        (late_archives, at(-90 * 86400)),
    ):
        for name in archive_names:
            (input_dir / name).write_bytes(odd_rows.ARCHIVES[name])
            os.utime(input_dir / name, (modified_at.timestamp(),) * 2)
        job.catch_up(job.arrivals(str(input_dir)))
    assert_same_rows(job.read(), get_reference(odd_dir).places_ingest())
    assert_same_rows(
        job.quarantine.read().drop("detail"), get_reference(odd_dir).ingest_rejects()
    )


def test_reads_hidden_archives_added_while_stream_is_running(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"
    job = PlacesFromArchives(spark, store)
    input_dir.mkdir()
    query = job.start(job.arrivals(str(input_dir)), every="100 milliseconds")
    try:
        for name in ("_c.zip", ".b.zip"):
            (tmp_path / name).write_bytes(
                make_zip({"x.csv": f"place_id,name\n{name},Shop\n"})
            )
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().select("place_id"), [("_c.zip",), (".b.zip",)])


def test_late_capture_does_not_restore_deleted_menu(spark, deliver, store):
    job = PageMenus(spark, store)
    pages = [
        make_capture(2, "a", make_menu_html(("Tea", 1), ("Pie", 2))),
        make_capture(3, "b", make_menu_html(("Cod", 3))),
    ]
    assert len(deliver(job, site_pages=pages)) == 3
    newer_pages = [
        make_capture(5, "a", make_menu_html(("Eel", 4))),
        make_capture(6, "b", status=500),
    ]
    assert deliver(job, site_pages=newer_pages) == [("a", 0, 5, "Eel", "", "4")]
    assert deliver(
        job, site_pages=[*pages, make_capture(4, "b", make_menu_html(("Cod", 3)))]
    ) == [("a", 0, 5, "Eel", "", "4")]


def test_school_directory_applies_inserts_and_deletes(spark, odd_dir, deliver, store):
    job = SchoolDirectory(SchoolJob.over(spark, odd_dir), store)
    responses = odd_rows.map_responses()
    curated_rows = collect_tuples(job.read())
    first_batch = [row for row in responses if row["capture_id"] in (2, 5, 12, 15)]
    assert {("Closed", "Cut"), ("Closed", "Elm & Oak")} < {
        row[:2] for row in deliver(job, map_responses=first_batch)
    }
    expected = [
        row[:8]
        for row in collect_tuples(
            run_sql(load_statement("school_directory_complete"), odd_dir)
        )
    ]
    assert_same_rows(
        deliver(
            job, map_responses=[row for row in responses if row not in first_batch]
        ),
        expected,
    )
    failures = [
        make_capture(100 + row["capture_id"], row["url"], status=500)
        for row in responses
    ]
    assert_same_rows(deliver(job, map_responses=failures), curated_rows)


def test_school_directory_recovers_from_crash_after_every_write(
    spark, odd_dir, deliver, store, monkeypatch
):
    def write_and_crash(df, path):
        write_parquet(df, path)
        raise InterruptedError

    monkeypatch.setattr("placeflow.storage.versioned.write_parquet", write_and_crash)
    monkeypatch.setattr(SchoolDirectory, "snapshot_every", 1)
    job = SchoolDirectory(SchoolJob.over(spark, odd_dir), store)
    responses = odd_rows.map_responses()
    input_dir = str(Path(store).with_name("map_responses"))
    for rows in (
        [row for row in responses if row["capture_id"] in (2, 5, 12)],
        responses,
    ):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            deliver(job, map_responses=rows)
        for _ in range(8):
            with suppress(StreamingQueryException):
                job.catch_up(read_capture_stream(spark, input_dir, "map_responses"))
                break
    expected = [
        row[:8]
        for row in collect_tuples(
            run_sql(load_statement("school_directory_complete"), odd_dir)
        )
    ]
    assert job.directory.superseded()
    assert_same_rows(job.read(), expected)


def test_ordering_links_update_from_both_streams(spark, odd_dir, deliver, store):
    enricher = Enricher.over(spark, odd_dir)
    job = OrderingLinks(enricher, enricher.feed_places(), store)
    expected = get_reference(odd_dir).restaurant_links()
    assert [
        row[0]
        for row in deliver(job, search_pages=[], link_probes=odd_rows.link_probes())
    ] == ["zest"]
    assert_same_rows(
        deliver(job, search_pages=odd_rows.search_pages(), link_probes=[]), expected
    )
    dead_link_probe = make_capture(
        99, UBEREATS_URL + "a", status=410, seconds=9999, method="HEAD"
    )
    assert_same_rows(
        deliver(job, search_pages=[], link_probes=[dead_link_probe]),
        [row for row in expected if row[0] != "a"],
    )


def test_batch_replay_after_crash_is_idempotent(spark, deliver, store):
    class CrashingLinkStatus(LinkStatus):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError

    rejected_head = make_capture(5, "a", status=405, method="HEAD")
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        deliver(
            CrashingLinkStatus(spark, store),
            link_probes=[rejected_head, make_capture(6, "a")],
        )
    late_probes = [
        rejected_head,
        make_capture(1, "a", status=404),
        make_capture(2, "b", method="HEAD", error="reset"),
    ]
    actual = deliver(LinkStatus(spark, store), link_probes=late_probes)
    assert_same_rows(
        actual, [("a", True, 3, 1, at(6), at(6)), ("b", False, 1, 0, at(2), None)]
    )


@pytest.mark.parametrize(("lateness", "count"), [(None, 2), ("1 day", 1)])
def test_drops_late_rows_only_when_lateness_is_configured(
    spark, deliver, store, lateness, count
):
    job = FailureWindows(spark, store, lateness)
    deliver(
        job,
        search_pages=[
            make_capture(1, "a", status=429, seconds=0),
            make_capture(2, "a", seconds=30 * 86400),
        ],
    )
    actual = deliver(job, search_pages=[make_capture(3, "a", status=None, seconds=899)])
    expected_early_windows = [
        (at(start), at(start + 3600), count, count - 1, 0, 1, 1.0)
        for start in (-2700, -1800, -900, 0)
    ]
    assert sorted(actual)[:-4] == expected_early_windows


def test_late_capture_merges_two_visit_sessions(spark, deliver, store):
    job = CrawlVisits(spark, store)
    pages = [
        make_capture(capture_id, "http://A/x", seconds=seconds)
        for capture_id, seconds in enumerate((10, 610, 910.000001))
    ]
    assert len(deliver(job, site_pages=pages)) == 3
    actual = deliver(
        job,
        site_pages=[pages[0], make_capture(9, "https://a:1", status=404, seconds=310)],
    )
    assert_same_rows(
        actual,
        [("a", at(10), at(610), 3, 2), ("a", at(910.000001), at(910.000001), 1, 1)],
    )


@pytest.mark.parametrize("lateness", [None, "1 day"])
def test_pairs_head_and_get_probes_in_either_arrival_order(
    spark, deliver, store, lateness
):
    def make_head_probe(capture_id, url, seconds):
        return make_capture(capture_id, url, status=405, seconds=seconds, method="HEAD")

    job = HeadGetPairs(spark, store, lateness)
    first_batch = [make_head_probe(1, "a", 4), make_capture(2, "b", seconds=4)]
    assert deliver(job, link_probes=first_batch) == [(1, None, "a", 405, None, False)]
    get_probes = [
        make_capture(5, "a", status=404, seconds=9),
        make_capture(6, "a", seconds=9.000001),
        make_capture(7, "a", seconds=5),
    ]
    actual = deliver(
        job,
        link_probes=[
            *first_batch,
            *get_probes,
            make_head_probe(3, "b", 4),
            make_head_probe(4, "b", 4.000001),
        ],
    )
    matched_pairs = [
        (1, 5, "a", 405, 404, False),
        (1, 7, "a", 405, 200, True),
        (3, 2, "b", 405, 200, True),
    ]
    assert_same_rows(actual, [*matched_pairs, (4, None, "b", 405, None, False)])
