"""End-to-end tests for the restaurant and school jobs: entry points, outputs and reruns."""

import os
from pathlib import Path

import pytest

from placeflow import cli
from placeflow.operators import enrichment, exports
from placeflow.operators.overrides import LINK_COLUMNS, Overrides
from placeflow.plans import refresh, sheets
from placeflow.plans.enricher import Enricher
from placeflow.plans.menus import restaurant_menus
from placeflow.plans.pages import page_link_resolve
from placeflow.plans.places import ingest_archives
from placeflow.plans.restaurants import (
    RESULT_SHEETS,
    ResumableRun,
    read_published_places,
)
from placeflow.plans.schools import SchoolJob, school_report_retire, school_run_publish
from placeflow.plans.sql import load_statement
from placeflow.sources import markup
from placeflow.sources.archives import read_archive_folder
from placeflow.sources.tables import MENU_TYPE, SCHEMAS, Tables
from placeflow.storage.published import Output
from tests.odd_rows import (
    ARCHIVES,
    UBEREATS_URL,
    make_menu_html,
    place,
    write_edge_case_tables,
)
from tests.support import (
    SPARK_ERRORS,
    assert_same_rows,
    make_capture,
    get_reference,
    find_plan_nodes,
    collect_tuples,
    run_sql,
    write_table,
    write_tables,
    make_zip,
)

RESTAURANT_HEADERS = {
    sheets.MENU_DATA: [
        "Shop Name",
        "Shop Code (Place Id)",
        "Name",
        "Description",
        "Price",
    ],
    sheets.ORDERING_LINKS: [
        "Shop Name",
        "Shop Code",
        "Uber Eats Link",
        "DoorDash Link",
    ],
    sheets.MISSING_REPORT: ["Shop Name", "Shop Code", "Place ID", "Failure Reason"],
    sheets.MENU_SHEET: ["Shop Name", "Shop Code", "Name", "Description", "Price"],
    sheets.LINKS_SHEET: ["Shop Name", "Shop Code", "Ubareats Links", "Doordash Links"],
}


def test_restaurant_command_publishes_and_overwrites_five_tables(
    spark, odd_dir, tmp_path, capsys
):
    archives_dir = tmp_path / "exports"
    no_archives_dir = tmp_path / "nothing"
    output = Output(spark, str(tmp_path / "out"))
    archives_dir.mkdir()
    no_archives_dir.mkdir()
    for name, content in ARCHIVES.items():
        (archives_dir / name).write_bytes(content)
    command = [
        "restaurants",
        "--data",
        odd_dir,
        "--output",
        output.folder,
        "--archives",
    ]

    cli.main([*command, str(archives_dir)])
    assert capsys.readouterr().out == "5 places processed\n"
    assert_same_rows(
        read_published_places(output.read).drop("link_rows"),
        get_reference(odd_dir).restaurant_enrichment_run(),
    )
    assert_same_rows(
        spark.read.parquet(output.path("places")),
        get_reference(odd_dir).places_ingest(),
    )
    assert_same_rows(
        spark.read.parquet(output.path("quarantine")).drop("detail"),
        get_reference(odd_dir).ingest_rejects(),
    )
    assert_same_rows(output.read(sheets.MENU_SHEET), output.read(sheets.MENU_DATA))
    assert_same_rows(
        output.read(sheets.LINKS_SHEET), output.read(sheets.ORDERING_LINKS)
    )

    cli.main([*command, str(no_archives_dir)])
    for sheet, headers in RESTAURANT_HEADERS.items():
        stored_df = output.read_as_stored(sheet)
        assert (stored_df.columns, stored_df.count()) == (headers, 0)


def test_ingest_does_not_skip_hidden_empty_or_glob_named_files(spark, tmp_path):
    names = ["_a.zip", ".b.zip", "c:[1].zip"]
    for name in names:
        (tmp_path / name).write_bytes(
            make_zip({"x.csv": f"place_id,name\n{name},Shop\n"})
        )
    (tmp_path / "empty.zip").touch()
    output = Output(spark, str(tmp_path / "folder.zip"))
    for _ in range(2):
        places_df = ingest_archives(read_archive_folder(spark, str(tmp_path)), output)
        assert_same_rows(
            places_df.select("place_id", "archive_name"), zip(names, names)
        )
    quarantine_df = spark.read.parquet(output.path("quarantine")).drop("detail")
    assert_same_rows(quarantine_df, [("empty.zip", "", "corrupt_archive")])


def test_manifest_command_lists_every_file(spark, odd_dir, tmp_path, capsys):
    for name, content in ARCHIVES.items():
        (tmp_path / name).write_bytes(content)
    cli.main(["manifest", "--archives", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert "1 files empty" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(Output(spark, f"{tmp_path}/out").path("manifest")),
        get_reference(odd_dir).manifest(),
    )


def test_handles_page_with_many_unclosed_anchors(spark, tmp_path):
    # Synthetic page: each unclosed anchor contains the rest of the document.
    unclosed_html = "<a>" * 10_000 + "<a href=/eat>" + "word " * 45_000 + "menu"
    bodies = {
        "http://unused.example": unclosed_html,
        "http://a.example": unclosed_html,
        "http://a.example/eat": make_menu_html(("Tea", 2)),
    }
    captures = [
        make_capture(capture_id, *page)
        for capture_id, page in enumerate(bodies.items())
    ]
    input_dir = write_tables(
        tmp_path,
        site_pages=captures,
        place_rows=[place("a", "Shop", "a.example", row_pos=0)],
    )
    assert_same_rows(
        restaurant_menus(spark, input_dir), [("a", 0, "Shop", "Tea", "", "2")]
    )
    assert_same_rows(
        page_link_resolve(spark, input_dir).select("first_anchor_pos"), [(10_000,)] * 2
    )


def test_refresh_reprocesses_only_affected_places_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def make_archive(name, place_ids):
        lines = "".join(
            f"{place_id},{name} {place_id},{place_id}.example\n"
            for place_id in place_ids
        )
        return {
            "archive_name": f"{name}.zip",
            "zip_bytes": make_zip({"x.csv": "place_id,name,website\n" + lines}),
        }

    pages = [
        make_capture(
            ord(name), f"http://{name}.example", make_menu_html(("Tea", 2), ("Pie", 3))
        )
        for name in "abcdef"
    ]
    pages.append(make_capture(1, "http://h.example", "<a href=/menu>"))
    before_dir = write_tables(
        tmp_path / "old",
        place_archives=[make_archive("m", "abcdh"), make_archive("n", "e")],
        site_pages=pages,
    )
    pages += [
        make_capture(200, "http://b.example", make_menu_html(("Tea", 4), ("Pie", 3))),
        make_capture(201, "http://c.example"),
    ]
    pages.append(make_capture(202, "http://h.example/menu", make_menu_html(("Eel", 7))))
    after_dir = write_tables(
        tmp_path / "new",
        place_archives=[make_archive("k", "df"), make_archive("m", "abcdh")],
        site_pages=pages,
    )
    output = Output(spark, str(tmp_path / "out"))
    enriched_ids_per_run = []

    class SpyEnricher(Enricher):
        def enrich(self, df):
            enriched_ids_per_run.append(
                "".join(sorted(row.place_id for row in df.collect()))
            )
            return super().enrich(df)

    def run_refresh(input_dir):
        job = SpyEnricher.over(spark, input_dir)
        return collect_tuples(
            refresh.refresh_restaurant_job(job.tables["place_archives"], job, output)
        )

    def assert_published(input_dir):
        assert_same_rows(
            read_published_places(output.read).drop("link_rows"),
            get_reference(input_dir).restaurant_enrichment_run(),
        )

    def publish_then_interrupt(draft, tables, buckets):
        draft.publish(tables, buckets)
        raise InterruptedError

    run_refresh(before_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "publish_results", publish_then_interrupt)
        run_refresh(after_dir)
    assert_published(before_dir)
    assert_same_rows(
        run_refresh(after_dir),
        get_reference(after_dir).changes_since(get_reference(before_dir)),
    )
    assert run_refresh(after_dir) == []
    assert_published(after_dir)
    assert enriched_ids_per_run == ["abcdeh", "bcdfh", "bcdfh"]


def test_latest_captures_are_stored_once_and_changes_mark_places_stale(spark, tmp_path):
    def find_stale_place_ids(name, **logs):
        job = Enricher.over(spark, write_tables(tmp_path / name, **logs))
        with output.bundle() as draft:
            return {
                row.place_id
                for row in refresh._update_latest_captures(job, draft).collect()
            }

    output = Output(spark, str(tmp_path / "out"))
    requests = [
        (kind, url, f"{kind} {url}")
        for kind in ("home", "menu", "search", "head", "get")
        for url in "abcd"
    ]
    output.replace_table(
        "captures_used", spark.createDataFrame(requests, ["kind", "url", "place_id"])
    )
    output.replace_table(
        "enriched_places", spark.createDataFrame([("stored",)], ["place_id"])
    )
    captures = [make_capture(1, "a"), make_capture(2, "b"), make_capture(3, "c")]
    assert find_stale_place_ids(
        "old", site_pages=captures, search_pages=captures, link_probes=captures
    ) == {"stored"}
    assert spark.read.parquet(output.path("latest_captures")).count() == 3 * len(
        captures
    )

    # Page a is recaptured, b gets a duplicate and a late-arriving older capture, c is deleted and d is new.
    pages = [
        *captures[:2],
        make_capture(4, "a"),
        captures[1],
        make_capture(5, "b", seconds=0),
        make_capture(6, "d"),
    ]
    searches = [*captures, make_capture(4, "b")]
    probes = [*captures, make_capture(4, "c", method="HEAD")]
    expected = {f"{kind} {url}" for kind in ("home", "menu") for url in "acd"} | {
        "search b",
        "head c",
    }
    assert (
        find_stale_place_ids(
            "new", site_pages=pages, search_pages=searches, link_probes=probes
        )
        == expected
    )


def test_change_log_counts_duplicate_items_for_every_change_kind(spark):
    def make_enriched_df(shop_name, **menus):
        rows = [
            (place_id, shop_name, "", "", [(item, "", "1") for item in menu])
            for place_id, menu in menus.items()
        ]
        string_fields = "place_id string, shop_name string, ubereats_link string, doordash_link string"
        return spark.createDataFrame(rows, f"{string_fields}, menu {MENU_TYPE}")

    before_df = make_enriched_df("Old", gone="aab", renamed="aba", recooked="aabc")
    after_df = make_enriched_df(
        "New", new="bbbb", bare="", renamed="aab", recooked="abbbd"
    )
    expected = [
        ("gone", 0, 3),
        ("new", 4, 0),
        ("bare", 0, 0),
        ("renamed", 0, 0),
        ("recooked", 3, 2),
    ]
    assert_same_rows(
        enrichment.diff_places(before_df, after_df).select(
            "place_id", "items_added", "items_removed"
        ),
        expected,
    )


def test_filters_do_not_reevaluate_listing_cleanup(spark, odd_dir):
    places_df = exports.deduplicate_places_per_archive(
        exports.read_listings(Tables(spark, odd_dir)["place_archives"])
    )
    assert not [
        node
        for node in find_plan_nodes(places_df, "Filter")
        if "transform(" in node.condition().sql()
    ]


def test_refresh_rewrites_only_changed_bucket_and_skips_unchanged_archives(
    spark, tmp_path
):
    def run_refresh():
        changes_df = refresh.refresh_restaurant_job(
            read_archive_folder(spark, str(archives_dir)), job, output, buckets=4
        )
        return collect_tuples(changes_df.select("place_id", "change_kind")), {
            name: {*output.folders(name)} for name in table_names
        }

    archives_dir = tmp_path / "inbox"
    output = Output(spark, str(tmp_path / "out"), "csv")
    table_names = [
        "places",
        "enriched_places",
        *(sheet.name for sheet in RESULT_SHEETS),
    ]
    rules = [
        {
            "rule_pos": 0,
            "needle": "ruled",
            "menu": [{"name": "Tea"}],
            "ubereats": UBEREATS_URL,
        }
    ]
    job = Enricher.over(spark, write_tables(tmp_path / "data", name_overrides=rules))
    archives_dir.mkdir()
    unchanged_lines = "".join(
        f"{place_id},{'Ruled' if place_id % 2 else 'Plain'}\n" for place_id in range(60)
    )
    (archives_dir / "many.zip").write_bytes(
        make_zip({"x.csv": "place_id,name\n" + unchanged_lines})
    )
    (archives_dir / "one.zip").write_bytes(
        make_zip({"x.csv": "place_id,name\none,Plain\n"})
    )
    _, buckets_before = run_refresh()

    # Simulate corruption, preserving size and mtime: rereading the archive would lose its 60 places.
    file_stat = (archives_dir / "many.zip").stat()
    (archives_dir / "many.zip").write_bytes(bytes(file_stat.st_size))
    os.utime(
        archives_dir / "many.zip", ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns)
    )
    (archives_dir / "one.zip").write_bytes(
        make_zip({"x.csv": "place_id,name\none,Ruled now\n"})
    )
    changes, buckets_after = run_refresh()
    assert changes == [("one", "changed")]
    assert {
        (len(buckets_after[name]), len(buckets_after[name] - buckets_before[name]))
        for name in table_names
    } == {(4, 1)}
    assert [output.read(sheet).count() for sheet in RESULT_SHEETS] == [
        31,
        31,
        2 * 30,
        31,
        31,
    ]


def test_batch_parses_only_pages_of_its_places(spark, tmp_path, monkeypatch):
    def guarded_replace_body(df, parse):
        guard_expr = "IF(contains(body, 'unneeded'), raise_error('parsed in vain'), body) AS body"
        return replace_body(df.selectExpr("* EXCEPT (body)", guard_expr), parse)

    replace_body = markup._replace_body
    monkeypatch.setattr(markup, "_replace_body", guarded_replace_body)
    pages = [
        make_capture(1, "http://a.example", make_menu_html(("Tea", 2))),
        make_capture(2, "http://b.example", "unneeded $1"),
    ]
    archives = [
        {
            "archive_name": "a.zip",
            "zip_bytes": make_zip(
                {"x.csv": "place_id,name,website\na,Shop,a.example\n"}
            ),
        }
    ]
    job = Enricher.over(
        spark,
        write_tables(tmp_path / "data", site_pages=pages, place_archives=archives),
    )
    run = ResumableRun(spark, str(tmp_path / "batches"))
    assert (
        run.run(job.tables["place_archives"], job, 1)
        == run.read(sheets.MENU_DATA).count()
        == 1
    )


def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path
):
    job, steps = Enricher.over(spark, odd_dir), []
    archives_df = job.tables["place_archives"].where("archive_name BETWEEN 'a' AND 'c'")

    def interrupt_second_batch(step):
        steps.append(step)
        if len(steps) == 3:
            raise InterruptedError

    run = ResumableRun(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        run.run(archives_df, job, 1, interrupt_second_batch)
    assert {row[0] for row in collect_tuples(read_published_places(run.read))} == {
        "p1",
        "p2",
        "1.50",
    }
    assert run.run(archives_df, job, 1) == 2
    assert run.run(archives_df, job, 1) == 0
    run.publish(output := Output(spark, str(tmp_path / "out")))
    assert_same_rows(
        read_published_places(output.read).drop("link_rows"),
        get_reference(odd_dir).restaurant_enrichment_run(),
    )
    assert_same_rows(
        spark.read.parquet(output.path("places")),
        get_reference(odd_dir).places_ingest(),
    )
    rejects = [
        reject
        for reject in get_reference(odd_dir).ingest_rejects()
        if "a" < reject[0] < "c"
    ]
    assert_same_rows(
        spark.read.parquet(output.path("quarantine")).drop("detail"), rejects
    )


def test_compacted_pages_can_replace_capture_log(spark, odd_dir, tmp_path):
    no_pages_dir = write_edge_case_tables(tmp_path / "data")
    output = Output(spark, str(tmp_path / "out"))
    write_table(f"{no_pages_dir}/site_pages.parquet", "site_pages", [])
    cli.main(["compact", "--data", odd_dir, "--output", output.folder])
    cli.main(
        [
            "restaurants",
            "--data",
            no_pages_dir,
            "--pages",
            output.folder,
            "--output",
            output.folder,
        ]
    )
    assert_same_rows(
        read_published_places(output.read).drop("link_rows"),
        get_reference(odd_dir).restaurant_enrichment_run(),
    )


def test_strict_host_skips_links_on_other_hosts(spark, odd_dir):
    job = Enricher(Tables(spark, odd_dir), strict_host=True)
    links_df = job.with_links(job.feed_places().where("place_id = 'A'"))
    assert_same_rows(
        links_df.select("ubereats_link", "doordash_link"), [(UBEREATS_URL + "a", "")]
    )


@pytest.mark.parametrize("fallback", [[], [(9, "")]])
def test_inlined_and_joined_overrides_match_same_rules(
    spark, as_on_a_cluster, fallback
):
    names = [
        "The Long Needle Café",
        "THE LONG NEEDLE",
        "The Long Noodle",
        "x",
        "É.",
        "other",
        "other",
    ]
    places_df = spark.createDataFrame([(name,) for name in names], "shop_name string")
    patterns = [
        (1, "the long needle c"),
        (2, "long needle"),
        (3, "X"),
        (4, "é."),
        (5, "x"),
        (6, "long needle"),
        *fallback,
    ]
    rules_df = spark.createDataFrame(
        [(*rule, None, None, None, None) for rule in patterns],
        SCHEMAS["name_overrides"],
    )
    expected = [
        (
            name,
            min(
                (pos for pos, pattern in patterns if pattern in name.lower()),
                default=None,
            ),
        )
        for name in names
    ]
    assert_same_rows(Overrides(rules_df).with_rule_pos(places_df), expected)
    assert_same_rows(
        Overrides(rules_df, max_inline_rules=2).with_rule_pos(places_df), expected
    )


@pytest.mark.parametrize(
    ("repeats", "max_inline_rules", "join_count"), [(1, 2, 0), (1, 1, 1), (9000, 2, 1)]
)
def test_inlined_and_joined_overrides_apply_same_values(
    spark, tmp_path, repeats, max_inline_rules, join_count
):
    text = "'\"\\ ${x} é\n" * repeats
    rules = [
        {
            "rule_pos": -1,
            "needle": "a",
            "menu": [{"name": text}, None],
            "doordash": text,
        },
        {"rule_pos": 2, "needle": "b"},
    ]
    tables = Tables(spark, write_tables(tmp_path, name_overrides=rules))
    overrides = Overrides(tables["name_overrides"], max_inline_rules)
    input_df = spark.sql("SELECT explode(array(-1L, 2L, NULL)) AS rule_pos").selectExpr(
        "*",
        "array(struct('own' AS name, '' AS description, '1' AS price)) AS menu",
        *(f"'own' AS {column}" for column in LINK_COLUMNS),
    )
    result_df = overrides.apply(input_df, "menu", "doordash_link").select(
        "rule_pos", "menu", *LINK_COLUMNS
    )
    unmatched_row = (None, [("own", "", "1")], "own", "own", "own")
    assert_same_rows(
        result_df,
        [
            (-1, [(text, "", "")], "own", text, "own"),
            (2, [], "own", "", "own"),
            unmatched_row,
        ],
    )
    assert len(find_plan_nodes(result_df, ".*Join")) == join_count


def test_corrupt_curated_table_leaves_previous_output_intact(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path / "data")
    output = Output(spark, str(tmp_path / "out"))
    school_run_publish(spark, data_dir, output.folder)
    published = collect_tuples(output.read(sheets.SCHOOLS))
    # Simulate a corrupt Parquet file.
    Path(data_dir, "curated_report.parquet").write_text("not a table")
    with pytest.raises(SPARK_ERRORS):
        school_run_publish(spark, data_dir, output.folder)
    assert_same_rows(output.read(sheets.SCHOOLS), published)


def test_publish_does_not_overwrite_curated_input(spark, tmp_path):
    data_dir = Path(write_edge_case_tables(tmp_path / "Missing Data Report"))
    contents_before = {file: file.read_bytes() for file in data_dir.iterdir()}
    school_run_publish(spark, str(data_dir), str(tmp_path))
    assert {file: file.read_bytes() for file in data_dir.iterdir()} == contents_before


def test_school_refresh_is_append_only(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    earlier_tables = Tables(
        spark,
        odd_dir,
        {"map_responses": tables["map_responses"].where("capture_id <= 12")},
    )
    first_run = set(collect_tuples(SchoolJob(earlier_tables).refresh(str(tmp_path))))
    second_run = set(collect_tuples(SchoolJob(tables).refresh(str(tmp_path))))
    latest_schools = {
        row[:8]
        for row in collect_tuples(
            run_sql(load_statement("school_directory_complete"), odd_dir)
        )
    }
    assert "Closed" in {row[0] for row in first_run}
    assert second_run == first_run | {
        (*row, 2)
        for row in latest_schools
        if row[:2] not in {row[:2] for row in first_run}
    }
    assert_same_rows(SchoolJob(tables).refresh(str(tmp_path)), second_run)


def test_resolved_entries_are_removed_from_stored_report(spark, odd_dir, tmp_path):
    school_report_retire(spark, odd_dir, str(tmp_path))
    remaining_df = spark.read.parquet(
        Output(spark, str(tmp_path)).path("remaining_report")
    )
    assert sorted(row.row_pos for row in remaining_df.collect()) == [
        0,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
