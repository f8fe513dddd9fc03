"""File and directory helpers that resolve paths to the same file system as Spark."""

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, base_path: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_path`` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{literal_path(base_path)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_completed_folders(
    spark: SparkSession, base_path: str, pattern: str
) -> list[str]:
    """Return the matching directories that contain the ``_SUCCESS`` marker from ``write_parquet``."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, base_path, f"{pattern}/_SUCCESS")
    ]


def write_parquet(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet with a ``_SUCCESS`` marker, even on clusters that disable success markers."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path, mode)


def read_parquet(
    spark: SparkSession, schema: str | StructType, *paths: str
) -> DataFrame:
    """Read Parquet with an explicit schema to avoid an inference job. With no paths, return an empty DataFrame."""
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if the path already exists."""
    (file_system, temp_path), (_, target_path) = resolve_hadoop_path(
        spark, f"{path}.{uuid.uuid4().hex}.draft"
    ), resolve_hadoop_path(spark, path)
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(
            f"Could not create {path}; another writer may have come first."
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a ``qualify_path`` result. Also works on executors."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return LocalFileSystem(), (
            path if path.startswith("/") else "/" + rest.lstrip("/")
        )
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
