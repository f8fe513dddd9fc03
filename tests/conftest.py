"""Shared pytest fixtures."""

import pytest

from placeflow.relational import joins, sequences
from placeflow.session import get_or_create_session
from tests.odd_rows import write_edge_case_tables
from tests.support import get_data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_or_create_session("placeflow-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the sample tables with default settings, and the edge-case tables with large-table code paths forced."""
    if request.param == "odd":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force large-table code paths on small tables: no broadcast joins, salted keys and range-based slices."""
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)
    monkeypatch.setattr(sequences, "MAX_SLICE_ROWS", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
