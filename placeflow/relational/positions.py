"""Late materialization: select rows from a wide table without shuffling them.

The selection is computed on a narrow projection that includes each row's *locator*. The table is
then scanned again and filtered to the rows with those locators.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from placeflow.functions.sql import comma_separated
from placeflow.relational.joins import is_small
from placeflow.relational.keyed import aggregate
from placeflow.session import run_concurrently
from placeflow.storage.scratch import materialize, materialize_measuring

Transform = Callable[[DataFrame], DataFrame]
# The number of selected positions, and the hashes of the files that contain them.
FileStats = tuple[int, Sequence[int]]

# Bitmaps are broadcast in shards of at most this many words (64 rows each), a few shards at a time.
SHARD_WORDS = 1 << 20
MAX_CONCURRENT_SHARDS = 4


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Positioned:
    """Parquet ``rows`` addressed by file hash (``_file``) and row index within the file (``_row``).

    Selected positions are encoded as an exact bitmap of about one bit per row. Files with no selected
    rows are pruned. Only file-level information reaches the driver, as with any scan.
    """

    rows: DataFrame
    is_small: bool
    locator: ClassVar[Sequence[str]] = ("_file", "_row")

    @classmethod
    def of(cls, rows: DataFrame, file: str = "file_path") -> "Positioned":
        """Add position columns, materializing ``rows`` first unless they come directly from one Parquet scan.

        With ``file="file_name"``, positions stay valid when files are moved, but file names must be unique.
        """
        plan = rows._jdf.queryExecution().analyzed()
        metadata_attrs = plan.metadataOutput()
        if (plan.collectLeaves().size(), metadata_attrs.size()) != (
            1,
            1,
        ) or "row_index" not in metadata_attrs.head().dataType().sql():
            rows = materialize(rows)
        metadata = rows.metadataColumn("_metadata")
        return cls(
            rows.withColumns(
                {"_file": xxhash64(metadata[file]), "_row": metadata["row_index"]}
            ),
            is_small(rows),
        )

    def census(self, position: str) -> str:
        """Return a SQL aggregate that computes ``FileStats`` over the ``position`` struct, ignoring nulls."""
        return f"struct(count(({position})._file), collect_set(({position})._file))"

    def pick(
        self,
        wanted: DataFrame,
        transform: Transform = unchanged,
        census: FileStats | None = None,
    ) -> DataFrame:
        """Select the rows at the ``wanted`` positions and apply ``transform`` to each shard.

        For a small table, positions are broadcast directly, so they should not outnumber its rows.
        They are also broadcast directly, skipping the bitmap, if ``census`` shows that they fit in one shard.
        """
        wanted = wanted.select(*self.locator).where("_file IS NOT NULL")
        if self.is_small:
            return transform(
                self.rows.join(broadcast(wanted), list(self.locator), "semi")
            )
        if census and census[0] <= SHARD_WORDS:
            return transform(
                self._in_files(census[1]).join(
                    broadcast(wanted), list(self.locator), "semi"
                )
            )
        bitmap = aggregate(
            wanted,
            ["_file", "_row div 64 AS _word"],
            "bit_or(shiftleft(1L, int(_row % 64))) AS _bits",
        )
        bitmap, (word_count, files) = materialize_measuring(
            bitmap, "count(*)", "collect_set(_file)"
        )
        if not word_count or word_count <= SHARD_WORDS:
            return transform(self._marked(bitmap, files or []))

        def read_shard(files: list[int], predicate: str) -> DataFrame:
            return materialize(transform(self._marked(bitmap.where(predicate), files)))

        shard_jobs = (partial(read_shard, *shard) for shard in _iter_shards(bitmap))
        return reduce(
            DataFrame.union,
            run_concurrently(
                bitmap.sparkSession, *shard_jobs, at_once=MAX_CONCURRENT_SHARDS
            ),
        )

    def _in_files(self, files: Sequence[int]) -> DataFrame:
        return self.rows.where(
            f"_file IN ({comma_separated(f'{file}L' for file in files)})"
            if files
            else "false"
        )

    def _marked(self, bitmap: DataFrame, files: Sequence[int]) -> DataFrame:
        rows = self._in_files(files)
        is_selected = expr(
            "_file = _bitmap_file AND _row div 64 = _word AND getbit(_bits, int(_row % 64)) = 1"
        )
        return rows.join(
            broadcast(bitmap.withColumnRenamed("_file", "_bitmap_file")),
            is_selected,
            "semi",
        )


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by its unique key, which serves as the locator. Only the requested keys are shuffled."""

    rows: DataFrame
    locator: Sequence[str]
    is_small: ClassVar[bool] = False

    def census(self, position: str) -> str:
        """Return SQL ``NULL``, since bucketed lookups need no precomputed statistics."""
        return "NULL"

    def pick(
        self, wanted: DataFrame, transform: Transform = unchanged, census: None = None
    ) -> DataFrame:
        """Select the rows with the ``wanted`` keys and apply ``transform``. Each task hash-joins one bucket."""
        keys = wanted.select(*self.locator).distinct()
        return transform(
            self.rows.join(keys.hint("shuffle_hash"), list(self.locator), "semi")
        )


def _iter_shards(bitmap: DataFrame) -> Iterator[tuple[list[int], str]]:
    """Yield each shard's files and bitmap predicate. A file that exceeds one shard is split into chunks."""
    chunk_expr = f"_word div {SHARD_WORDS}"
    shards, remaining_words = [], 0
    for file, chunk_index, word_count in sorted(
        aggregate(bitmap, ["_file", chunk_expr], "count(*)").collect()
    ):
        if word_count > remaining_words:
            shards.append([])
            remaining_words = SHARD_WORDS
        shards[-1].append((file, chunk_index))
        remaining_words -= word_count
    for chunks in shards:
        lower_bound, upper_bound = (
            f"array({file}L, {chunk_index}L)"
            for file, chunk_index in (chunks[0], chunks[-1])
        )
        yield sorted(
            {file for file, _ in chunks}
        ), f"array(_file, {chunk_expr}) BETWEEN {lower_bound} AND {upper_bound}"
