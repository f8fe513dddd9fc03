"""Published, versioned and intermediate tables, and manually maintained sheets."""

from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from placeflow.plans.sheets import MISSING_DATA_REPORT as REPORT
from placeflow.relational.keyed import last_per_key
from placeflow.sources.folders import list_files
from placeflow.sources.sheets import load_sheet
from placeflow.storage import scratch
from placeflow.storage.published import KeyBuckets, Output
from placeflow.storage.scratch import keeps_only_result, materialize, scratch_scope
from placeflow.storage.versioned import VersionedTable
from tests.support import (
    SPARK_ERRORS,
    assert_same_rows,
    find_plan_nodes,
    collect_tuples,
)

REPORT_SCHEMA = (
    "location_name string, school_name string, missing_fields string, reason string"
)
EDGE_CASE_ROWS = [
    (' a "b", c ', "line\nbreak", "N/A", "é\\"),
    ("", "", "", ""),
    ("#x", '""', "a\r\nb", "\t"),
]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_published_sheets_preserve_values_and_headers(spark, tmp_path, file_format):
    output = Output(spark, str(tmp_path / "out [1]"), file_format)
    df = spark.createDataFrame(EDGE_CASE_ROWS, REPORT_SCHEMA)
    assert_same_rows(output.replace_sheet(REPORT, df), EDGE_CASE_ROWS)
    assert output.replace_sheet(REPORT, df.where("false")).isEmpty()
    assert output.read_as_stored(REPORT).columns == [
        "Location",
        "School Name",
        "Missing Field(s)",
        "Reason",
    ]


def test_csv_sheet_round_trips_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('",\r\n \\#é\ufeff', repeat=length)
    ]
    rows = [(text, str(i), text, text) for i, text in enumerate(texts)]
    output = Output(spark, str(tmp_path), "csv")
    output.publish({REPORT: spark.createDataFrame(rows, REPORT_SCHEMA)})
    assert_same_rows(
        load_sheet(spark, output.path(REPORT.name), REPORT).drop("row_pos"), rows
    )


def test_failed_write_leaves_previous_bundle_intact(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.replace_tables({"first": spark.range(1), "second": spark.range(1)})
    with pytest.raises(SPARK_ERRORS), output.bundle() as staging:
        staging.replace_table("first", spark.range(2))
        staging.replace_table(
            "second",
            spark.range(2).selectExpr("IF(id = 1, raise_error('stop'), id) AS id"),
        )
    assert [
        spark.read.parquet(output.path(name)).count() for name in ("first", "second")
    ] == [1, 1]


def test_commit_is_atomic_when_interrupted_and_moves_no_data(
    spark, tmp_path, monkeypatch
):
    def interrupt_write(_, path, text):
        Path(f"{path}.stopped.draft").write_text(text[:20])
        raise InterruptedError

    def get_row_counts():
        return [
            output.read_table(name, "id bigint").count()
            for name in ("first", "second", "other")
        ]

    output = Output(spark, str(tmp_path))
    previous_tables = output.replace_tables(
        {"first": spark.range(1), "second": spark.range(1)}
    )
    output.replace_table("other", spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("placeflow.storage.published.create_text", interrupt_write)
        output.replace_tables({"first": spark.range(2), "second": spark.range(2)})
    assert get_row_counts() == [1, 1, 3]
    output.replace_tables({"first": spark.range(2), "second": spark.range(2)})
    assert get_row_counts() == [2, 2, 3]
    assert previous_tables["first"].count() == 1 and len(output.superseded()) == 2


def test_second_of_two_concurrent_commits_fails(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileExistsError), output.bundle() as staging:
        staging.replace_table("table", spark.range(1))
        output.replace_table("table", spark.range(2))
    assert output.read_table("table", "id bigint").count() == 2


def test_individual_buckets_can_be_overwritten_or_emptied(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    buckets = KeyBuckets("id", 4)
    df = spark.range(40)
    output.replace_table("table", df, buckets.touched_by(df))
    target_bucket = buckets.touched_by(spark.range(1))
    replaced_rows = collect_tuples(output.read_table("table", df.schema, target_bucket))
    with pytest.raises(ValueError, match="outside"):
        output.replace_table("table", df, target_bucket)
    for replacement_df in (spark.range(1), spark.range(0)):
        output.replace_table("table", replacement_df, target_bucket)
        expected = [
            *(row for row in collect_tuples(df) if row not in replaced_rows),
            *collect_tuples(replacement_df),
        ]
        assert_same_rows(output.read_table("table", df.schema), expected)


def test_list_files_runs_lazily_in_a_task(spark, tmp_path):
    files_df = list_files(spark, str(tmp_path))
    (tmp_path / "_late").write_text("abc")
    assert_same_rows(files_df.select("file_name", "size_bytes"), [("_late", 3)])
    assert not find_plan_nodes(files_df, "LocalTableScan")
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))


def test_sheet_files_with_different_schemas_are_read_in_one_scan(
    spark, tmp_path, monkeypatch
):
    for i in range(30):
        (tmp_path / f"{i:02}.csv").write_text(f"Note {i},Location\n,{i}\n")
    written_dfs = []
    original_write = scratch.write_parquet
    monkeypatch.setattr(
        scratch,
        "write_parquet",
        lambda df, path: original_write(written_dfs.append(df) or df, path),
    )
    sheet_df = load_sheet(spark, str(tmp_path), REPORT)
    assert [row[1] for row in sorted(collect_tuples(sheet_df))] == list(
        map(str, range(30))
    )
    assert (
        sum(
            len(find_plan_nodes(df, "Scan (text|csv).*"))
            for df in (sheet_df, *written_dfs)
        )
        == 1
    )


def test_sheet_columns_are_resolved_by_header_per_file(spark, tmp_path):
    (tmp_path / "b c.csv").write_text(
        'Reason,location,Notes,Location\n" r\n1 ",x,y,Elm\n,,,\n'
    )
    (tmp_path / "a.csv").write_text(
        "\ufeffSchool Name,Location\r\nN/A,Oak\r\n", encoding="utf-8"
    )
    rows = sorted(collect_tuples(load_sheet(spark, str(tmp_path), REPORT)))
    assert [row[1:] for row in rows] == [
        ("Oak", "N/A", "", ""),
        ("Elm", "", "", " r\n1 "),
        ("", "", "", ""),
    ]


def test_missing_sheet_loads_as_empty(spark, tmp_path):
    sheet_df = load_sheet(spark, str(tmp_path / "absent.csv"), REPORT)
    assert (sheet_df.columns, sheet_df.count()) == (
        ["row_pos", *REPORT.headers.values()],
        0,
    )


# The malformed sheets are synthetic test data.
@pytest.mark.parametrize(
    "content",
    [b"PK\x03\x04\xff\xfe", b"Location,Reason\na,b,c\n", b"Row,Location\nfirst,a\n"],
)
def test_malformed_sheet_fails_the_job(spark, tmp_path, content):
    (tmp_path / "sheet.csv").write_bytes(content)
    with pytest.raises((ValueError, *SPARK_ERRORS)):
        load_sheet(spark, str(tmp_path / "sheet.csv"), REPORT).collect()


@pytest.fixture
def table(spark, tmp_path):
    def merge(df):
        return last_per_key(df, ["id"], ["version"])

    return VersionedTable(
        spark, str(tmp_path), "id bigint, version int", merge, snapshot_every=2
    )


def test_failed_commit_leaves_table_intact_and_can_be_retried(spark, table):
    table.commit(0, spark.range(2).selectExpr("id", "0 AS version"))
    with pytest.raises(SPARK_ERRORS):
        table.commit(
            1,
            spark.range(9).selectExpr(
                "id", "IF(id = 8, raise_error('stop'), 1) AS version"
            ),
        )
    assert_same_rows(table.read(), [(0, 0), (1, 0)])
    table.commit(
        table.next_version(), spark.range(1, 3).selectExpr("id", "1 AS version")
    )
    table.commit(1, spark.range(9).selectExpr("id", "1 AS version"))
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 1)])


def test_snapshots_limit_number_of_directories_read(spark, table):
    for version in range(5):
        table.commit(
            version,
            spark.range(version, version + 2, numPartitions=1).selectExpr(
                "id", f"{version} AS version"
            ),
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert len(table.superseded()) == 6


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlsplit(materialize(outer_df).inputFiles()[0]).path)
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_path.parent.exists()
    assert outer_df.count() == 3


def test_keeps_only_result_removes_intermediate_tables(spark):
    intermediate_paths = []

    @keeps_only_result
    def double_ids(df):
        intermediate_paths.append(
            Path(urlsplit((materialized_df := materialize(df)).inputFiles()[0]).path)
        )
        return materialized_df.selectExpr("2 * id AS id")

    assert_same_rows(double_ids(spark.range(3)), [(0,), (2,), (4,)])
    assert not intermediate_paths[0].parent.exists()
