"""Parquet tables bucketed by one column, so joins and aggregations on that column avoid a shuffle.

Spark only reads bucketing metadata from its catalog. Each directory is registered as an external
table just long enough to write it or plan its scan, so no catalog entries are left behind.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.sql import quote
from placeflow.storage.files import literal_path, qualify_path, read_parquet
from placeflow.storage.scratch import new_scratch_path


def default_buckets(spark: SparkSession) -> int:
    """Return the shuffle partition count, so data just grouped by the bucket key needs no further shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_clustered(rows: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``rows`` to a new directory with one file per bucket."""
    with _temp_catalog_table(rows.sparkSession) as table_name:
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        # Spark resolves the path again after writing, and must not interpret it as a glob pattern.
        writer.saveAsTable(
            table_name,
            "parquet",
            path=qualify_path(rows.sparkSession, path),
            __globPaths__=False,
        )


def read_clustered(
    spark: SparkSession,
    schema: str,
    base_path: str,
    subdirs: Sequence[str],
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Read ``subdirs`` of ``base_path`` as one table. All must share the same bucket key and bucket count."""
    if not subdirs:
        return read_parquet(spark, schema)
    location = f"{literal_path(qualify_path(spark, base_path))}/{{{','.join(map(literal_path, subdirs))}}}"
    with _temp_catalog_table(spark) as table_name:
        storage_clause = f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {quote(location)}"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {storage_clause}"
        )
        return spark.table(table_name)


def materialize_clustered(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` as an intermediate table bucketed by ``key``."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    num_buckets = default_buckets(spark)
    write_clustered(rows, path, key, num_buckets)
    base_path, _, subdir = path.rpartition("/")
    return read_clustered(
        spark, rows.schema.toNullable().toDDL(), base_path, [subdir], key, num_buckets
    )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"placeflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
