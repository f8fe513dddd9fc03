"""Equi-joins that handle data skew by salting hot keys."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from placeflow.functions.sql import comma_separated
from placeflow.session import get_shuffle_partitions
from placeflow.storage.scratch import materialize, materialize_measuring

MIN_ROWS_PER_SALT = 200
# Tracking this many keys per task keeps the sketch's error below a third of the hot-key threshold.
KEYS_TRACKED_PER_TASK = 16
MAX_TRACKED_KEYS = 1 << 14

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    costly_rows: bool = False,
    hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``other`` (``inner``, ``left``, ``semi`` or ``anti``).

    If the source files of ``other`` together fit under the broadcast threshold, Spark chooses the join
    strategy. Otherwise each hot key is salted across several tasks, and only those keys are
    replicated in ``other``. AQE skew join optimization does not help here, because it skips
    joins that follow an aggregation.

    ``hot`` supplies the hot keys from a cheaper source, and is called only if they are needed.
    Without it, ``rows`` is scanned twice; set ``costly_rows`` to materialize it first.
    """
    on = list(on)
    if is_small(other):
        return rows.join(other, on, how)
    if costly_rows and not hot:
        rows = materialize(rows)
    salt_counts = hot() if hot else hot_keys(rows, on)
    if not salt_counts:
        return rows.join(other, on, how)
    hash_expr = f"xxhash64({comma_separated(on)})"
    hot_hashes = comma_separated(f"{key_hash}L" for key_hash in salt_counts)
    salt_map_entries = comma_separated(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    salt_count_expr = (
        f"IF({hash_expr} IN ({hot_hashes}), map({salt_map_entries})[{hash_expr}], 1)"
    )
    # The salt is deterministic across task retries, and the partition ID spreads out duplicate rows.
    salted = rows.selectExpr(
        "*", f"pmod(hash(*, spark_partition_id()), {salt_count_expr}) AS _salt"
    )
    replicated = other.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner ``skew_join`` against a lookup table with unique keys, without ever broadcasting ``rows``.

    Spark estimates size from the files, but repeated or array-nested rows can be many times larger than
    they are on disk. A small lookup table is broadcast; otherwise a sort-merge join is used, as it can spill.
    """
    return skew_join(
        rows,
        lookup_df.hint("broadcast" if is_small(lookup_df) else "merge"),
        on,
        "inner",
    )


def repartition_for_fanout(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, as Spark would pick too few from input size."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), xxhash64(*partition_cols)
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    remaining_bytes = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    for index in range(sources.size()):
        remaining_bytes -= int(sources.apply(index).stats().sizeInBytes())
        if remaining_bytes < 0:
            return False
    return True


def hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    weight: str = "1",
    also: Sequence[Sequence[str]] = (),
) -> HotKeys:
    """Return salt counts for keys with over half an average partition's rows (at most two keys per partition).

    ``on`` holds SQL expressions. For pre-aggregated input, ``weight`` is the row count each row represents.
    ``also`` lists the keys of other joins on the same rows, which are counted in the same pass.
    """
    hash_exprs = [f"xxhash64({comma_separated(key)})" for key in (on, *also)]
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession) * len(hash_exprs)
    weighted_keys = rows.selectExpr(
        f"explode(array({comma_separated(hash_exprs)})) AS key", f"{weight} AS weight"
    )
    key_counts = (
        weighted_keys.rollup("key")
        .agg(F.sum("weight").alias("size"))
        .where(f"size > {MIN_ROWS_PER_SALT}")
    )
    top_counts = dict(
        key_counts.orderBy("size", ascending=False).take(max_hot_keys + 1)
    )
    return _compute_salt_counts(
        top_counts.pop(None, 0) / max_hot_keys, top_counts.items()
    )


def materialize_with_hot_keys(
    rows: DataFrame, *keys: Sequence[str]
) -> tuple[DataFrame, Callable[[], HotKeys]]:
    """Materialize ``rows`` and estimate the hot keys of one or more joins from sketches built during the write.

    This avoids a scan and a shuffle of all keys. Every task reports its sketches, so if they would exceed
    ``MAX_TRACKED_KEYS``, the materialized rows are counted instead, lazily and at most once.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if KEYS_TRACKED_PER_TASK * num_partitions > MAX_TRACKED_KEYS:
        materialized = materialize(rows)
        return materialized, cache(
            partial(hot_keys, materialized, keys[0], also=keys[1:])
        )
    sketches = (
        f"approx_top_k(xxhash64({comma_separated(key)}), {2 * num_partitions}, {KEYS_TRACKED_PER_TASK * num_partitions})"
        for key in keys
    )
    materialized, (row_count, *top_keys_per_join) = materialize_measuring(
        rows, "count(*)", *sketches
    )
    # A key that is hot in several joins gets the highest salt count that any of them needs.
    key_counts = sorted(
        entry for entries in top_keys_per_join for entry in entries or ()
    )
    return materialized, partial(
        _compute_salt_counts, (row_count or 0) / (2 * num_partitions), key_counts
    )


def _compute_salt_counts(share: float, sizes: Iterable[tuple[int, int]]) -> HotKeys:
    share = max(share, MIN_ROWS_PER_SALT)
    return {key: math.ceil(size / share) for key, size in sizes if size > share}
