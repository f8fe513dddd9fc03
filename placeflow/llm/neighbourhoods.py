"""Group hash buckets into bounded tiles of rows to compare, without enumerating candidate pairs.

Similar rows share many buckets. To compare them once rather than once per bucket, all buckets with
the same minimum id, their *pivot*, are merged into one *neighbourhood*. Any two rows that share a
bucket share a neighbourhood. A large neighbourhood is split into *blocks*, and a task processes one
*tile* (a block or a pair of blocks) at a time.
"""

from collections.abc import Callable
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from placeflow.llm.batches import Batches, group_batches
from placeflow.relational.joins import repartition_for_fanout, hot_keys, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import materialize

TILE_KEYS = ("pivot", "low_block", "high_block")
TILES_PER_BATCH = 256
SAMPLING_STRIDE = 32


def build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return the distinct (``pivot``, ``id``) pairs for entries with ``id``, ``bucket`` and ``resident`` columns.

    Entries where ``resident`` is false only probe the bucket. A bucket needs a ``resident`` entry and at least
    one other entry. Entries are shuffled once, except those in hot buckets too large for one task. Hot buckets
    (at most two per task) are detected from a sample of the ids, and their pivots are broadcast.
    """
    hot_hashes = hot_keys(
        entries.where(f"pmod(xxhash64(id), {SAMPLING_STRIDE}) = 0"),
        ["bucket"],
        str(SAMPLING_STRIDE),
    )
    is_hot = xxhash64("bucket").isin(*hot_hashes)
    agg_exprs = {"pivot": "min(IF(resident, id, NULL))", "size": "count(*)"}
    window_exprs = (
        f"{expr} OVER (PARTITION BY bucket) AS {name}"
        for name, expr in agg_exprs.items()
    )
    members = entries.where(~is_hot).selectExpr("id", *window_exprs)
    if hot_hashes:
        pivots = aggregate(entries.where(is_hot), ["bucket"], *agg_exprs.values()).toDF(
            "bucket", *agg_exprs
        )
        members = members.union(
            entries.join(broadcast(pivots), "bucket").select(*members.columns)
        )
    return materialize(
        members.where("size > 1 AND pivot IS NOT NULL").select("pivot", "id").distinct()
    )


def join_skewed_groups(
    df: DataFrame, summary: DataFrame, key: str, how: str
) -> DataFrame:
    """Skew-join ``df`` to a materialized group summary, using the summary's ``size`` column to find hot keys."""
    return skew_join(
        df,
        summary.drop("size"),
        [key],
        how,
        hot=partial(hot_keys, summary, [key], "size"),
    )


def with_block_count(members: DataFrame, share_expr: str) -> DataFrame:
    """Add each neighbourhood's block count as ``blocks``. ``share_expr`` is the fraction of a block a member uses."""
    sizes = aggregate(
        members,
        ["pivot"],
        "count(*) AS size",
        f"CAST(ceil(sum({share_expr})) AS bigint) AS blocks",
    )
    return join_skewed_groups(
        members, materialize(sizes.where("blocks > 1")), "pivot", "left"
    ).fillna(1, ["blocks"])


def filter_unmerged_neighbourhoods(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep members of neighbourhoods that span multiple components, flagging those in the largest as ``is_main``.

    ``components`` maps each connected ``node`` to its component. ``share`` is the fraction of a block a member uses.
    """
    labelled = materialize(
        members.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        ).selectExpr("pivot", "id", "share", "coalesce(component, id) AS component")
    )
    component_sizes = aggregate(labelled, ["pivot", "component"], "count(*) AS size")
    largest = aggregate(
        component_sizes,
        ["pivot"],
        "max(struct(size, component)) AS main",
        "sum(size) AS size",
    )
    unmerged = join_skewed_groups(
        labelled, materialize(largest.where("size > main.size")), "pivot", "inner"
    )
    return unmerged.selectExpr(
        "pivot", "id", "share", "component = main.component AS is_main"
    )


def reblock_largest_group_last(members: DataFrame) -> DataFrame:
    """Reassign members to blocks. The largest component's blocks come last and are not paired with each other."""
    block_counts = (
        "ceil(sum(IF(is_main, 0, share))) AS outer_blocks",
        "ceil(sum(IF(is_main, share, 0))) AS main_blocks",
    )
    layout = materialize(
        aggregate(members, ["pivot"], *block_counts, "count(*) AS size")
    )
    id_hash = "xxhash64(id)"
    return join_skewed_groups(
        members, layout.where("outer_blocks > 0"), "pivot", "inner"
    ).selectExpr(
        "pivot",
        "id",
        f"IF(is_main, outer_blocks + pmod({id_hash}, main_blocks), pmod({id_hash}, outer_blocks)) AS block",
        "IF(is_main, outer_blocks, outer_blocks + main_blocks) AS partners",
    )


def pair_blocks(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that pairs its ``block`` with a block numbered below ``partners``."""
    return members.selectExpr(
        "*", "explode(sequence(0L, partners - 1)) AS partner"
    ).selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )


def map_tiles(
    members: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Repartition ``members`` by tile and apply ``compare`` to each tile."""
    return (
        repartition_for_fanout(members, TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(partial(_map_tiles, compare), schema)
    )


def _map_tiles(
    compare: Callable[[pa.RecordBatch], pa.RecordBatch], batches: Batches
) -> Batches:
    results = map(compare, group_batches(batches, TILE_KEYS))
    while chunk := list(islice(results, TILES_PER_BATCH)):
        yield pa.concat_batches(chunk)
