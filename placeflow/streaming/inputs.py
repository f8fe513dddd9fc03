"""Streaming file sources that monitor input folders."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.sources.archives import as_archives
from placeflow.sources.folders import stream_listings
from placeflow.sources.tables import SCHEMAS


def read_capture_stream(
    spark: SparkSession, folder: str, log_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of a capture log as its Parquet files arrive in the folder."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[log_name]).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def read_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one archive row per file in the folder, re-emitting the full listing whenever new files arrive."""
    return as_archives(stream_listings(spark, folder))
