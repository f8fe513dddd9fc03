"""Base class for streaming jobs that store a checkpoint and versioned tables in one folder."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placeflow.relational.keyed import last_per_key
from placeflow.session import FILE_LISTING_SETTINGS, with_defaults
from placeflow.storage.scratch import scratch_scope
from placeflow.storage.versioned import VersionedTable


class StreamJob(ABC):
    """Applies each micro-batch of a stream to tables in ``folder``.

    Changes are committed under the batch ID. After a failure, Spark replays the batch with the same ID
    and rows, and tables skip versions they have already committed, giving exactly-once semantics.
    """

    output_mode = "append"
    snapshot_every = VersionedTable.snapshot_every

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process all available data and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_in_scope)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with with_defaults(self.spark, self.settings()):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        with with_defaults(self.spark, FILE_LISTING_SETTINGS):
            self.start(*streams).awaitTermination()

    def settings(self) -> dict[str, str]:
        """Return Spark config defaults for this query only. Values set on the session take precedence."""
        return {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the changes from one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, merge, self.snapshot_every
        )

    def upserted_table(
        self, name: str, schema: str, key: Sequence[str]
    ) -> VersionedTable:
        """Return a table that upserts by ``key``, using an extra ``batch_id`` column to keep the latest row."""
        return self.table(
            name,
            f"{schema}, batch_id bigint",
            lambda df: last_per_key(df, key, ["batch_id"]),
        )

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)
