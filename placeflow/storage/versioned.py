"""Merge-on-read tables that are updated by appending change sets, never by rewriting existing data."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeflow.relational.joins import skew_join
from placeflow.storage.files import list_completed_folders, read_parquet, write_parquet


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as versioned Parquet change sets, which ``merge`` reduces to the current rows.

    Write cost is proportional to the size of the changes. A version becomes visible atomically when
    Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table unchanged, and
    committing an existing version is a no-op. After ``snapshot_every`` versions the merged rows are
    compacted into a snapshot, so a read never opens more directories than that. ``merge`` must
    therefore accept its own output as input. Only one writer at a time is supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 16

    def next_version(self) -> int:
        changes, snapshots = self._finished()
        return max([*changes, *snapshots], default=-1) + 1

    def commit(self, version: int, changes_df: DataFrame) -> DataFrame:
        """Write the changes for ``version`` unless already committed, and return the stored changes."""
        changes, snapshots = self._finished()
        if version not in changes:
            active_paths = _get_active_versions(changes, snapshots)
            if (
                len(active_paths) >= self.snapshot_every
                and max(changes) not in snapshots
            ):
                self._write("snapshot", max(changes), self._merged(active_paths))
            changes[version] = self._write("changes", version, changes_df)
        return self._scan([changes[version]])

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._merged(_get_active_versions(*self._finished()))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given distinct keys. For a small key set, other rows are not shuffled."""
        matched_df = skew_join(self.unmerged(), keys_df, keys_df.columns, "semi")
        return self.merge(matched_df) if self.merge else matched_df

    def unmerged(self) -> DataFrame:
        """Return the rows that ``read`` merges: the current rows and at least those they most recently replaced."""
        return self._scan(_get_active_versions(*self._finished()))

    def superseded(self) -> list[str]:
        """Return the directories superseded by a snapshot, so a retention policy can expire them."""
        changes, snapshots = self._finished()
        return sorted(
            {*changes.values(), *snapshots.values()}
            - set(_get_active_versions(changes, snapshots))
        )

    def _finished(self) -> tuple[dict[int, str], dict[int, str]]:
        paths_by_kind = {"changes": {}, "snapshot": {}}
        for path in list_completed_folders(
            self.spark, self.folder, "{changes,snapshot}-*"
        ):
            kind, version, _ = path.rpartition("/")[2].split("-")
            paths_by_kind[kind][int(version)] = path
        return paths_by_kind["changes"], paths_by_kind["snapshot"]

    def _write(self, kind: str, version: int, df: DataFrame) -> str:
        path = f"{self.folder}/{kind}-{version:010d}-{uuid.uuid4().hex}"
        write_parquet(df.to(StructType.fromDDL(self.schema)), path)
        return path

    def _scan(self, paths: list[str]) -> DataFrame:
        return read_parquet(self.spark, self.schema, *paths)

    def _merged(self, paths: list[str]) -> DataFrame:
        df = self._scan(paths)
        return self.merge(df) if self.merge else df


def _get_active_versions(
    changes: dict[int, str], snapshots: dict[int, str]
) -> list[str]:
    """Return the paths of the latest snapshot and all subsequent change sets."""
    snapshot_version = max(snapshots, default=-1)
    change_paths = [
        path for version, path in changes.items() if version > snapshot_version
    ]
    return [snapshots[snapshot_version], *change_paths] if snapshots else change_paths
