"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and provides accurate size
statistics for planning downstream joins.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placeflow.storage.files import (
    resolve_hadoop_path,
    qualify_path,
    read_parquet,
    write_parquet,
)

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/placeflow/{label}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a ``new_checkpoint_path`` that is deleted when the enclosing ``scratch_scope``, if any, exits."""
    path = new_checkpoint_path(spark, "step")
    if (scratch_paths := _scoped_folders.get()) is not None:
        scratch_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    write_parquet(rows, path)
    return read_parquet(spark, rows.schema, path)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    materialized_df, (match_count,) = materialize_measuring(
        rows, f"count_if({condition})"
    )
    return materialized_df, match_count


def materialize_measuring(
    rows: DataFrame,
    *measures: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` using ``store`` and compute the aggregates in ``measures`` in the same pass."""
    observation = Observation()
    metric_names = [f"measure_{index}" for index in range(len(measures))]
    materialized_df = store(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for expr, name in zip(measures, metric_names)),
        )
    )
    return materialized_df, list(map(observation.get.get, metric_names))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            result_df = step(rows, *args, **kwargs)
            write_parquet(result_df, path)
        return read_parquet(spark, result_df.schema, path)

    return wrapper


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to ``hadoop.tmp.dir`` in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))
