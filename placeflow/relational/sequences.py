"""Skew-resistant window operations that avoid sending all of a key's rows to one task.

Each key's rows are split into consecutive slices, such as hours. Window functions run within a slice,
and a summary with one row per slice carries state across slice boundaries. The input is scanned more
than once, so expensive input should be materialized first. Rows with a null key are dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.relational.joins import is_small, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.session import get_shuffle_partitions
from placeflow.storage.scratch import materialize

MAX_SLICE_ROWS = 50_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``; ``slice_by`` must be non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: str

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the ``_slice`` column, falling back to range partitioning if any slice is too large."""
        sliced = df.selectExpr("*", f"{self.slice_by} AS _slice")
        slice_sizes = aggregate(
            sliced,
            [f"xxhash64({comma_separated(self.slice_keys)})"],
            "count(*) AS size",
        )
        if is_small(df) or slice_sizes.where(f"size > {MAX_SLICE_ROWS}").isEmpty():
            return sliced
        range_partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *self.order
        )
        return materialize(
            range_partitioned.selectExpr("*", "spark_partition_id() AS _slice")
        )

    def within_slice(self, direction: str = "ASC") -> str:
        order_by = comma_separated(f"{column} {direction}" for column in self.order)
        return f"PARTITION BY {comma_separated(self.slice_keys)} ORDER BY {order_by}"

    def across_slices(self, direction: str = "ASC") -> str:
        return f"PARTITION BY {comma_separated(self.keys)} ORDER BY _slice {direction}"


def quarter_hour(timestamp_expr: str) -> str:
    """Return SQL for the standard 15-minute slice: about 35,000 per year, regardless of a key's row count."""
    return f"unix_seconds({timestamp_expr}) div 900"


def with_previous(
    df: DataFrame, ordering: Ordering, value: str, name: str
) -> DataFrame:
    """Add the previous non-null ``value`` for the same key as column ``name``."""
    return _with_nearest(df, ordering, value, name, "ASC", "max_by")


def with_next(df: DataFrame, ordering: Ordering, value: str, name: str) -> DataFrame:
    """Add the next non-null ``value`` for the same key as column ``name``."""
    return _with_nearest(df, ordering, value, name, "DESC", "min_by")


def _with_nearest(
    df: DataFrame,
    ordering: Ordering,
    value: str,
    name: str,
    direction: str,
    agg_func: str,
) -> DataFrame:
    sliced = ordering.sliced(df)
    boundary_values = aggregate(
        sliced,
        ordering.slice_keys,
        f"{agg_func}({value}, IF({value} IS NULL, NULL, struct({comma_separated(ordering.order)}))) AS _edge",
    )
    carried_values = boundary_values.selectExpr(
        *ordering.slice_keys,
        f"last(_edge, true) OVER ({ordering.across_slices(direction)} {_PRECEDING_ROWS_FRAME}) AS _carried",
    )
    within_slice_expr = f"last({value}, true) OVER ({ordering.within_slice(direction)} {_PRECEDING_ROWS_FRAME})"
    return sliced.join(carried_values, ordering.slice_keys).selectExpr(
        "* EXCEPT (_slice, _carried)",
        f"coalesce({within_slice_expr}, _carried) AS {name}",
    )


def with_running_total(
    df: DataFrame, ordering: Ordering, weight: str, running_col: str, total: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` as ``running_col`` and its per-key sum as ``total``."""
    sliced = ordering.sliced(df)
    offsets = aggregate(
        sliced, ordering.slice_keys, f"sum({weight}) AS _weight"
    ).selectExpr(
        *ordering.slice_keys,
        f"sum(_weight) OVER ({ordering.across_slices()}) - _weight AS _offset",
        f"sum(_weight) OVER (PARTITION BY {comma_separated(ordering.keys)}) AS {total}",
    )
    within_slice_expr = (
        f"sum({weight}) OVER ({ordering.within_slice()} ROWS UNBOUNDED PRECEDING)"
    )
    return sliced.join(offsets, ordering.slice_keys).selectExpr(
        "* EXCEPT (_slice, _offset)", f"_offset + {within_slice_expr} AS {running_col}"
    )


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, timestamp_col: str, state: str
) -> DataFrame:
    """Add the ``state`` of each row's key as of ``timestamp_col``, or null if the key had no state yet.

    ``history`` has the columns named by ``key``, ``timestamp_col`` and ``state``. Timestamp ties resolve to
    the greatest state. Each distinct key and timestamp is looked up once, by sorting it into the history.
    """
    lookups = df.selectExpr(key, timestamp_col, "true AS _question").distinct()
    timeline = history.selectExpr(key, timestamp_col, state, "false AS _question")
    ordering = Ordering(
        [key], [timestamp_col, "_question", state], quarter_hour(timestamp_col)
    )
    forward_filled = with_previous(
        timeline.unionByName(lookups, allowMissingColumns=True),
        ordering,
        state,
        "_answer",
    )
    as_of_states = forward_filled.where("_question").selectExpr(
        key, timestamp_col, f"_answer AS {state}"
    )
    return skew_join(df, as_of_states, [key, timestamp_col])
