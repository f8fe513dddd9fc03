"""Tests for job execution: physical plans, data pruning and fault tolerance."""

import io
import os
import random
import re
import subprocess
import sys
import zipfile
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest
from pyspark import cloudpickle

from placeflow.operators import captures, exports
from placeflow.plans import enricher, links, menus, pages, restaurants, schools
from placeflow.relational import joins
from placeflow.sources import archives, markup
from placeflow.sources.markup import Outline
from placeflow.sources.tables import Tables
from placeflow.storage.scratch import new_checkpoint_path
from tests.odd_rows import UBEREATS_URL, make_menu_html, place
from tests.support import make_capture, collect_tuples, write_tables, make_zip


@pytest.fixture
def explain(spark, sample_dir, capsys):
    def get_plan_text(plan):
        plan(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def test_school_job_stays_in_jvm_and_parses_each_response_once(explain):
    geocode_plan = explain(schools.geocode_first_match)
    candidates_plan = explain(schools.school_candidates)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", geocode_plan + candidates_plan
    )
    assert "EqualTo(http_method,POST)" in candidates_plan
    assert (
        geocode_plan.count('{"content":[') == candidates_plan.count('{"content":[') == 1
    )


@pytest.mark.parametrize(
    "plan", [links.search_response_lookup, pages.host_fetch_health]
)
def test_status_reports_prune_body_column(explain, plan):
    assert "body" not in explain(plan)


def test_enrichment_has_only_equi_joins(explain, as_on_a_cluster):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition|BatchEvalPython",
        explain(restaurants.enriched_feed),
    )


@pytest.mark.parametrize("large", [False, True])
def test_unused_pages_are_filtered_before_parsing(
    spark, tmp_path, monkeypatch, request, large
):
    def checked_replace_body(df, parse):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        guard_expr = "IF(contains(body, 'unneeded'), raise_error('parsed in vain'), body) AS body"
        return replace_body(df.selectExpr("* EXCEPT (body)", guard_expr), parse)

    if large:
        request.getfixturevalue("as_on_a_cluster")
    plans = []
    replace_body = markup._replace_body
    url_template = "https://search.example/html/?q=%s++Elm+ubereats"
    monkeypatch.setattr(markup, "_replace_body", checked_replace_body)
    sites = [
        ("a.example", "unneeded"),
        ("a.example", make_menu_html(("Tea", 2))),
        ("b.example", make_menu_html(("unneeded", 2))),
    ]
    folder = write_tables(
        tmp_path,
        place_rows=[place("a", "Shop", "a.example", row_pos=0)],
        platform_rules=[
            {
                "platform": "ubereats",
                "domain_name": "ubereats.example",
                "markers": ["/store/"],
            }
        ],
        site_pages=[
            make_capture(capture_id, f"http://{site}", body)
            for capture_id, (site, body) in enumerate(sites)
        ],
        search_pages=[
            make_capture(1, url_template % "Shop", UBEREATS_URL + "a"),
            make_capture(2, url_template % "Other", "unneeded"),
        ],
        link_probes=[make_capture(1, UBEREATS_URL + "a", method="HEAD")],
    )
    assert (
        menus.restaurant_menus(spark, folder).count()
        == links.restaurant_links(spark, folder).count()
        == 1
    )
    assert len(plans) == 3 and not any(re.search("Sort.*body", plan) for plan in plans)


@pytest.mark.parametrize("step", [captures.current_pages, captures.compact])
def test_sorts_exclude_body_column(spark, data_dir, step):
    def get_sort_outputs(node):
        child_outputs = (
            get_sort_outputs(node.children().apply(index))
            for index in range(node.children().size())
        )
        return (
            node.output().toString() if node.nodeName() == "Sort" else ""
        ) + "".join(child_outputs)

    plan = (
        step(Tables(spark, data_dir)["site_pages"])._jdf.queryExecution().executedPlan()
    )
    assert "body" not in get_sort_outputs(plan.initialPlan())


def test_enrichment_joins_skip_hot_key_detection(
    spark, odd_dir, as_on_a_cluster, monkeypatch
):
    hot_keys_spy = Mock(wraps=joins.hot_keys)
    for module in (enricher, joins):
        monkeypatch.setattr(module, "hot_keys", hot_keys_spy)
    restaurants.enriched_feed(spark, odd_dir)
    assert not hot_keys_spy.called


def test_menu_job_count_is_bounded_when_all_tables_are_large(
    spark, odd_dir, as_on_a_cluster
):
    sc = spark.sparkContext
    job = enricher.Enricher.over(spark, odd_dir)
    sc.setLocalProperty("spark.jobGroup.id", "menus")
    try:
        job.with_menus(job.feed_places()).write.save(format="noop", mode="append")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("menus")) <= 15


def test_pickled_task_code_runs_without_library_installed(tmp_path):
    script = """import pickle, sys, pyarrow
sys.modules["placeflow"] = None
print(pickle.load(sys.stdin.buffer)(pyarrow.array(["<p>a&lt;"])).texts().to_pylist())"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(Outline),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.decode() == f"[['a<']]{os.linesep}"


def test_cluster_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_checkpoint_path(session, "step")
    session.conf["spark.checkpoint.dir"] = "hdfs://shared/checkpoints/"
    assert new_checkpoint_path(session, "step").startswith(
        "hdfs://shared/checkpoints/placeflow/step-"
    )


def test_local_mode_checkpoints_to_hadoop_tmp_dir_without_modifying_session(spark):
    sc = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={}, sparkContext=sc, _jsc=spark._jsc, _jvm=spark._jvm
    )
    assert new_checkpoint_path(session, "step").startswith(
        f"file:{spark._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/"
    )


def create_archive_df(spark, contents):
    rows = [(f"{index}.zip", content) for index, content in enumerate(contents)]
    return spark.createDataFrame(rows, "archive_name string, zip_bytes binary")


def test_large_file_is_fully_parsed_across_multiple_tasks(spark, as_on_a_cluster):
    text = "place_id,name\n" + "".join(
        f'{index},"Shop\n{index}"\n' for index in range(200_000)
    )
    records_df = exports.records(
        create_archive_df(spark, [make_zip({"all.csv": text})]), "csv"
    )
    checks_df = records_df.selectExpr(
        "spark_partition_id() AS task", "cells[0] = string(record_pos) AS fits"
    )
    assert collect_tuples(
        checks_df.selectExpr("count_if(fits)", "count(*)", "count(DISTINCT task)")
    ) == [(200_000, 200_000, 3)]


def test_small_member_is_opened_once_and_returns_only_selected_columns():
    content = io.BytesIO(make_zip({"x.csv": "place_id,rating,name\n1,5,Shop\n"}))
    with patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
    ) as open_spy:
        ((chunk, _),) = archives._iter_member_chunks(
            ("csv",), "id|name", "a.zip", content
        )
    assert (open_spy.call_count, chunk.get("text"), chunk["records"]) == (
        1,
        None,
        [["1", "Shop"]],
    )


def test_corrupt_archives_do_not_fail_job(spark):
    """Simulate corruption by overwriting random bytes in archives built with each compression method."""
    rng, corrupt_archives = random.Random(3), []
    for compression in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", compression) as archive:
            archive.writestr("é.csv", "place_id,name\n1,Shop\n")
        for _ in range(1500):
            content = bytearray(buffer.getvalue())
            for position in rng.sample(range(len(content)), 2):
                content[position] = rng.randrange(256)
            corrupt_archives.append(bytes(content))
    listings_df = exports.read_listings(create_archive_df(spark, corrupt_archives))
    outcomes = set(collect_tuples(listings_df.select("reason", "listings")))
    assert {
        (None, (("1", "Shop", "", "", "", ""),)),
        ("corrupt_archive", ()),
    } == outcomes
