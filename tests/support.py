"""Helpers for comparing results and building small test inputs."""

import io
import os
import re
import zipfile
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeflow.sources.tables import SCHEMAS
from tests.plain.restaurants import Plain

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
SPARK_ERRORS = (PySparkException, Py4JJavaError)

get_reference = cache(Plain)


def get_data_folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def comparable(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return float(f"{value:.9g}") if isinstance(value, float) else value


def collect_tuples(result):
    """Collect the rows of a DataFrame or any iterable as tuples normalized for comparison."""
    return [
        comparable(row)
        for row in (
            result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
        )
    ]


def assert_same_rows(actual, expected):
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(collect_tuples(expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (len(unexpected), len(missing)) == (
        0,
        0,
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def find_plan_nodes(df, pattern):
    """Return the nodes of a DataFrame's initial (pre-execution) physical plan whose names match the pattern."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    return [node for node in nodes if re.fullmatch(pattern, node.nodeName())]


def run_sql(statement, folder):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def write_tables(folder, **tables):
    """Write Parquet tables to a folder from lists of dicts. Omitted columns are null and omitted tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path, name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_capture(
    capture_id,
    url,
    body=None,
    *,
    status=200,
    error=None,
    seconds=None,
    method="GET",
    request="",
):
    """Build a row for any capture log. Unless `seconds` is given, `fetched_at` increases with `capture_id`."""
    return {
        "capture_id": capture_id,
        "fetched_at": at(capture_id if seconds is None else seconds),
        "http_method": method,
        "url": url,
        "request_body": request,
        "http_status": status,
        "fetch_error": error,
        "body": body,
    }


def make_zip(members):
    """Return the bytes of a ZIP archive built from a mapping of member names to text or bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
