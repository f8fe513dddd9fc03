"""Published tables with consumer-facing headers, committed atomically through a single manifest."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeflow.session import run_concurrently
from placeflow.storage.clustered import default_buckets, read_clustered, write_clustered
from placeflow.storage.files import (
    create_text,
    literal_path,
    resolve_hadoop_path,
    glob_paths,
    read_parquet,
    read_text,
)
from placeflow.storage.scratch import new_checkpoint_path

# RFC 4180 quoting, preserving line breaks and leading/trailing whitespace within fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMATS = {"parquet": {}, "csv": CSV_OPTIONS}


@dataclass(frozen=True, eq=False)
class SheetSpec:
    """The published name and header-to-column mapping of a table of string columns."""

    name: str
    headers: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{header}` string" for header in self.headers)

    @property
    def shown(self) -> list[str]:
        """Select expressions that alias each column to its published header."""
        return [f"{column} AS `{header}`" for header, column in self.headers.items()]

    def with_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"coalesce(`{header}`, '') AS {column}"
                for header, column in self.headers.items()
            )
        )


class KeyBuckets(NamedTuple):
    """Selected bucket IDs (``numbers``) of a table hash-partitioned by ``key`` into ``total`` buckets."""

    key: str
    total: int
    numbers: Sequence[int] = ()

    @property
    def column(self) -> str:
        return f"int(pmod(xxhash64({self.key}), {self.total})) AS bucket"

    def touched_by(self, df: DataFrame) -> "KeyBuckets":
        """Return the buckets that the keys in ``df`` hash to."""
        return self._replace(
            numbers=sorted(
                row.bucket for row in df.selectExpr(self.column).distinct().collect()
            )
        )


class TableLayout(NamedTuple):
    """A table's manifest entry: the directory of each partition and the bucket count (0 if unbucketed)."""

    parts: Mapping[str, str]
    buckets: int = 0


@dataclass(frozen=True)
class Output:
    """A directory of published tables.

    Each run writes its tables to its own permanent directory under ``runs``. It commits by writing the
    next file in ``manifests``, which lists the current directories of every table. An interruption thus
    always leaves a consistent set of tables, no data is moved or overwritten, and a run can replace or
    append individual partitions. If two runs overlap, the second to commit fails.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    _run: str | None = None
    _drafted: dict[str, TableLayout] = field(default_factory=dict)

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str | None, file_format: str = "parquet"
    ) -> "Output":
        """Create an ``Output`` at ``folder``, defaulting to a new directory in shared storage."""
        return cls(spark, folder or new_checkpoint_path(spark, "output"), file_format)

    @contextmanager
    def bundle(self) -> Iterator["Output"]:
        """Yield a transaction that reads its own writes. Commit on exit, or roll back if the block raises."""
        if self._run:
            yield self
            return
        version, tables = self._latest_manifest()
        run_dir = f"runs/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        txn = replace(self, _run=run_dir, _drafted=dict(tables))
        try:
            yield txn
        except BaseException:
            file_system, run_path = resolve_hadoop_path(
                self.spark, f"{self.folder}/{run_dir}"
            )
            file_system.delete(run_path, True)
            raise
        if txn._drafted != tables:
            manifest = json.dumps(
                {
                    name: layout._asdict()
                    for name, layout in sorted(txn._drafted.items())
                },
                indent=1,
            )
            create_text(
                self.spark, f"{self.folder}/manifests/{version + 1:010d}.json", manifest
            )

    def tables(self) -> Mapping[str, TableLayout]:
        """Return the current table layouts, keyed by table name."""
        return self._drafted if self._run else self._latest_manifest()[1]

    def layout(self, name: str) -> TableLayout:
        return self.tables().get(name, TableLayout({}))

    def folders(self, name: str, buckets: KeyBuckets | None = None) -> list[str]:
        """Return a table's current directories, optionally limited to ``buckets``."""
        partitions = self.layout(name).parts
        selected = partitions if buckets is None else map(str, buckets.numbers)
        return [
            f"{self.folder}/{partitions[partition]}"
            for partition in selected
            if partition in partitions
        ]

    def path(self, name: str) -> str:
        """Return the path of a table stored in a single directory."""
        (table_path,) = self.folders(name)
        return table_path

    def superseded(self) -> list[str]:
        """Return the run directories that no current table references, so a retention policy can expire them."""
        active_runs = {
            path.split("/")[1]
            for layout in self.tables().values()
            for path in layout.parts.values()
        }
        return [
            run
            for run in glob_paths(self.spark, self.folder, "runs/*")
            if run.rpartition("/")[2] not in active_runs
        ]

    def publish(
        self, tables: Mapping[SheetSpec, DataFrame], buckets: KeyBuckets | None = None
    ) -> None:
        """Atomically replace the sheets, or only the given ``buckets``. A failed write leaves all unchanged."""
        with self.bundle() as txn:
            write = partial(txn._write, self.file_format, buckets)
            run_concurrently(
                self.spark,
                *(
                    partial(write, sheet.name, df, sheet.shown)
                    for sheet, df in tables.items()
                ),
            )

    def read(self, sheet: SheetSpec) -> DataFrame:
        """Read a published sheet, mapping its headers to internal column names."""
        return sheet.with_columns(self.read_as_stored(sheet, sheet.schema))

    def read_as_stored(self, sheet: SheetSpec, schema: str | None = None) -> DataFrame:
        """Read a published sheet, keeping the headers stored in its files."""
        paths = list(map(literal_path, self.folders(sheet.name)))
        if not paths:
            return read_parquet(self.spark, sheet.schema)
        schema = (
            schema or self.spark.read.load(paths, self.file_format, header=True).schema
        )
        return self.spark.read.load(
            paths, self.file_format, schema, **FORMATS[self.file_format]
        )

    def replace_sheet(self, sheet: SheetSpec, df: DataFrame) -> DataFrame:
        """Publish one sheet and return the written rows."""
        with self.bundle() as txn:
            txn.publish({sheet: df})
            return txn.read(sheet).select(
                *(column for column in df.columns if column in sheet.headers.values())
            )

    def read_table(
        self, name: str, schema: str | StructType, buckets: KeyBuckets | None = None
    ) -> DataFrame:
        """Read an internal table or the given ``buckets``. Return an empty DataFrame if it was never written."""
        return read_parquet(self.spark, schema, *self.folders(name, buckets))

    def replace_table(
        self, name: str, df: DataFrame, buckets: KeyBuckets | None = None
    ) -> DataFrame:
        """Replace a typed internal table or the given ``buckets``, always as Parquet; return the written rows."""
        return self.replace_tables({name: df}, buckets)[name]

    def replace_tables(
        self, tables: Mapping[str, DataFrame], buckets: KeyBuckets | None = None
    ) -> dict[str, DataFrame]:
        """Replace multiple tables in one transaction. See ``replace_table``."""
        with self.bundle() as txn:
            write = partial(txn._write, "parquet", buckets)
            run_concurrently(
                self.spark,
                *(partial(write, name, df, ["*"]) for name, df in tables.items()),
            )
            return {
                name: txn.read_table(name, df.schema, buckets)
                for name, df in tables.items()
            }

    def append_tables(
        self, tables: Mapping[str, DataFrame], partition: str | None = None
    ) -> dict[str, DataFrame]:
        """Append a partition to each internal table without reading existing data; return the written rows."""
        with self.bundle() as txn:
            paths = {name: txn.new_part(name, partition) for name in tables}
            run_concurrently(
                self.spark,
                *(
                    partial(df.write.parquet, paths[name])
                    for name, df in tables.items()
                ),
            )
        return {
            name: read_parquet(self.spark, df.schema, paths[name])
            for name, df in tables.items()
        }

    def append_clustered(self, name: str, df: DataFrame, key: str) -> None:
        """Append a partition to an internal table bucketed by ``key`` for shuffle-free joins and aggregations."""
        with self.bundle() as txn:
            num_buckets = txn.layout(name).buckets or default_buckets(self.spark)
            write_clustered(
                df, txn.new_part(name, buckets=num_buckets), key, num_buckets
            )

    def read_clustered(self, name: str, schema: str, key: str) -> DataFrame:
        """Read all partitions written by ``append_clustered`` as one bucketed table."""
        partitions, num_buckets = self.layout(name)
        return read_clustered(
            self.spark, schema, self.folder, list(partitions.values()), key, num_buckets
        )

    def new_part(
        self, name: str, partition: str | None = None, buckets: int = 0
    ) -> str:
        """Register a new partition in this transaction and return the path the caller must write to."""
        partitions = self.layout(name).parts
        self._enter(
            name,
            TableLayout(
                {
                    **partitions,
                    partition or str(len(partitions)): f"{self._run}/{name}",
                },
                buckets,
            ),
        )
        return f"{self.folder}/{self._run}/{name}"

    def clear(self, *names: str, buckets: int = 0) -> None:
        """Truncate tables in this transaction. Their files are kept, so existing DataFrames remain valid."""
        for name in names:
            self._enter(name, TableLayout({}, buckets))

    def _enter(self, name: str, layout: TableLayout) -> None:
        if not self._run:
            raise ValueError("Only the draft of a bundle can be changed part by part.")
        self._drafted[name] = layout

    def _write(
        self,
        file_format: str,
        buckets: KeyBuckets | None,
        name: str,
        df: DataFrame,
        columns: Sequence[str],
    ) -> None:
        if buckets is None:
            self.clear(name)
            df.selectExpr(*columns).write.save(
                self.new_part(name), file_format, **FORMATS[file_format]
            )
            return
        partitions, num_buckets = self.layout(name)
        if partitions and num_buckets != buckets.total:
            raise ValueError(f"{name} has {num_buckets} buckets, not {buckets.total}.")
        table_path = f"{self.folder}/{self._run}/{name}"
        target_buckets = set(map(str, buckets.numbers))
        if target_buckets:
            bucketed_df = df.selectExpr(*columns, buckets.column).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.save(
                table_path, file_format, partitionBy="bucket", **FORMATS[file_format]
            )
        written_buckets = {
            path.rpartition("=")[2]
            for path in glob_paths(self.spark, table_path, "bucket=*")
        }
        if written_buckets - target_buckets:
            raise ValueError(
                f"Some rows of {name} lie outside the buckets that they are to replace."
            )
        unchanged_partitions = {
            partition: path
            for partition, path in partitions.items()
            if partition not in target_buckets
        }
        new_partitions = {
            partition: f"{self._run}/{name}/bucket={partition}"
            for partition in sorted(written_buckets)
        }
        self._enter(
            name, TableLayout(unchanged_partitions | new_partitions, buckets.total)
        )

    def _latest_manifest(self) -> tuple[int, dict[str, TableLayout]]:
        manifests = glob_paths(self.spark, self.folder, "manifests/*.json")
        if not manifests:
            return 0, {}
        tables = json.loads(read_text(self.spark, manifests[-1]))
        version = int(manifests[-1].rpartition("/")[2].removesuffix(".json"))
        return version, {name: TableLayout(**layout) for name, layout in tables.items()}
