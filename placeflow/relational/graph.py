"""Connected components, shortest paths and chain resolution over ``source``/``target`` edge tables.

None of the algorithms limits path length. Every iteration is materialized, so losing an executor
recomputes at most one iteration. Tasks that process edges in Python work on blocks of bounded
size, and Spark merges the per-block results.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate, first_per_key
from placeflow.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_count,
)

EDGES_PER_BLOCK = 500_000


@keeps_only_result
def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return one row per ``node``, with the smallest node in its connected component as ``component``.

    Each iteration contracts the components within a block to their smallest node. A node that appears
    in several blocks links their local components, and those links are the edges of the next, smaller
    graph. Edges are repartitioned by a reseeded endpoint hash each time, so neighbours soon share a block.
    Iteration stops when no links remain or the remaining edges fit in one block.
    """
    node_type = edges.schema["source"].dataType.simpleString()

    def contract(blocks: DataFrame) -> DataFrame:
        return blocks.mapInArrow(
            partial(_contract_blocks, block_size),
            f"node {node_type}, component {node_type}",
        )

    levels = []
    for level in count():
        edges, edge_count = materialize_and_count(edges.select("source", "target"))
        if edge_count <= block_size:
            return reduce(_expand_level, reversed(levels), contract(edges.coalesce(1)))
        endpoints = comma_separated(
            f"struct(xxhash64({level}, {column}) AS rank, {column} AS node)"
            for column in ("source", "target")
        )
        ranked = edges.selectExpr(
            f"least({endpoints}) AS low", f"greatest({endpoints}) AS high"
        ).selectExpr("low.rank", "low.node AS source", "high.node AS target")
        blocks = (
            ranked.distinct()
            .hint("rebalance", "rank")
            .sortWithinPartitions("rank", "source", "target")
        )
        nodes = materialize(
            aggregate(
                contract(blocks),
                ["node"],
                "sort_array(collect_set(component)) AS roots",
            )
        )
        levels.append(nodes.selectExpr("node", "roots[0] AS component"))
        edges = nodes.selectExpr(
            "roots[0] AS source", "explode(slice(roots, 2, size(roots))) AS target"
        )


def _expand_level(upper: DataFrame, lower: DataFrame) -> DataFrame:
    component_mapping = materialize(
        upper.selectExpr("node AS component", "component AS merged")
    )
    return skew_join(lower, component_mapping, ["component"]).selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _contract_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, block_size):
        endpoints = pa.concat_arrays([*block["source"].chunks, *block["target"].chunks])
        nodes = endpoints.unique().sort()
        sources, targets = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(union_find(len(nodes), sources, targets)),
            }
        )


def union_find(num_nodes: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while (
        (source_roots := parent[sources]) != (target_roots := parent[targets])
    ).any():
        np.minimum.at(
            parent,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def with_clusters(df: DataFrame, edges: DataFrame, member_expr: str) -> DataFrame:
    """Add the minimum ``member_expr`` and the row count of each ``node``'s connected component.

    ``node`` must be unique per row. The new columns are ``cluster_first`` and ``cluster_size``.
    """
    members = materialize(
        df.selectExpr("node", f"{member_expr} AS member").join(
            connected_components(edges), "node"
        )
    )
    clusters = aggregate(
        members, ["component"], "min(member) AS _first", "count(*) AS _size"
    )
    labels = skew_join(members, clusters, ["component"], "inner").selectExpr(
        "node", "_first", "_size"
    )
    return df.join(labels, "node", "left").selectExpr(
        "* EXCEPT (_first, _size)",
        f"coalesce(_first, {member_expr}) AS cluster_first",
        "coalesce(_size, 1) AS cluster_size",
    )


@keeps_only_result
def nearest_goals(
    edges: DataFrame, goals: DataFrame, locality: str, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node``'s nearest ``goal`` and its distance in ``steps``, breaking ties by smallest goal.

    Nodes that cannot reach a node in ``goals`` are omitted. Edges with the same ``locality`` (an
    expression over ``source``) are co-located as long as they fit in a task, and paths among them are
    fully traversed in one iteration. Only hops between blocks need another iteration. After n iterations,
    distances of up to n steps are final, so those nodes and their edges are periodically pruned from the search.
    """

    def drop_outgoing_edges(df: DataFrame, nodes: DataFrame) -> DataFrame:
        return materialize(
            skew_join(df, nodes.selectExpr("node AS source"), ["source"], "anti")
        )

    active_edges = drop_outgoing_edges(
        edges.selectExpr("source", "target", f"xxhash64({locality}) AS locality"), goals
    )
    distances = goals.selectExpr(
        "node", "0 AS steps", "node AS goal", "true AS improved"
    )
    finalized = []
    for iteration in count(1):
        frontier = distances.where("improved").selectExpr(
            "node AS target", "steps", "goal"
        )
        blocks = (
            skew_join(active_edges, frontier, ["target"])
            .hint("rebalance", "locality")
            .sortWithinPartitions("source")
        )
        block_distances = blocks.mapInArrow(
            partial(_search_blocks, block_size), "node string, steps int, goal string"
        )
        candidates = distances.selectExpr(
            "node", "steps", "goal", "false AS improved"
        ).unionByName(block_distances.selectExpr("*", "true AS improved"))
        distances, improved = materialize_and_count(
            first_per_key(candidates, ["node"], ["steps", "goal", "improved"]),
            "improved",
        )
        if not improved:
            break
        if iteration > 1 and iteration.bit_count() == 1:
            active_edges = drop_outgoing_edges(
                active_edges, distances.where(f"steps <= {iteration}")
            )
            finalized.append(distances.where(f"steps < {iteration}"))
            distances = distances.where(f"steps >= {iteration}")
    return reduce(DataFrame.union, finalized, distances).drop("improved")


def _search_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra's algorithm on each block's reversed edges, starting from targets with a known distance."""
    for block in _blocks(batches, block_size):
        predecessors = defaultdict(list)
        queue = []
        visited = {}
        columns = (
            block[name].to_pylist() for name in ("source", "target", "steps", "goal")
        )
        for source, target, steps, goal in zip(*columns):
            predecessors[target].append(source)
            if steps is not None:
                heapq.heappush(queue, (steps + 1, goal, source))
        while queue:
            steps, goal, node = heapq.heappop(queue)
            if node not in visited:
                visited[node] = steps, goal
                for source in predecessors.get(node, ()):
                    heapq.heappush(queue, (steps + 1, goal, source))
        if visited:
            steps, goals = zip(*visited.values())
            yield pa.record_batch(
                {
                    "node": list(visited),
                    "steps": pa.array(steps, pa.int32()),
                    "goal": list(goals),
                }
            )


@keeps_only_result
def distances_from(
    edges: DataFrame,
    starts: DataFrame,
    locality: str,
    block_size: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return the shortest distance in ``steps`` from each ``origin``'s start ``node`` to every reachable ``node``.

    An edge with a non-null ``only_for`` can be traversed only by that origin. As in ``nearest_goals``, paths
    within one ``locality`` are fully traversed in one iteration as long as their edges fit in a task.
    """
    edges = materialize(
        edges.selectExpr(
            "source", "target", "only_for", f"xxhash64({locality}) AS locality"
        )
    )
    distances = starts.selectExpr("origin", "node", "0 AS steps", "true AS improved")
    improved = True
    while improved:
        frontier = distances.where("improved").selectExpr(
            "node AS source", "origin", "steps"
        )
        # Each frontier row carries its first edge, so the search advances even if its block lacks the other edges.
        frontier_edges = materialize(
            skew_join(frontier, edges, ["source"], "inner").where(
                "coalesce(only_for, origin) = origin"
            )
        )
        local_edges = skew_join(
            edges, frontier_edges.select("locality").distinct(), ["locality"], "semi"
        )
        blocks = frontier_edges.unionByName(local_edges, allowMissingColumns=True).hint(
            "rebalance", "locality"
        )
        block_distances = blocks.sortWithinPartitions("locality", "source").mapInArrow(
            partial(_walk_blocks, block_size), "origin string, node string, steps int"
        )
        candidates = distances.selectExpr(
            "* EXCEPT (improved)", "false AS improved"
        ).unionByName(block_distances.selectExpr("*", "true AS improved"))
        distances, improved = materialize_and_count(
            first_per_key(candidates, ["origin", "node"], ["steps", "improved"]),
            "improved",
        )
    return distances.drop("improved")


def _walk_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    distances = (
        record
        for block in _blocks(batches, block_size)
        for record in _walk_block(block)
    )
    while chunk := list(islice(distances, block_size)):
        origins, nodes, steps = zip(*chunk)
        yield pa.record_batch(
            {
                "origin": list(origins),
                "node": list(nodes),
                "steps": pa.array(steps, pa.int32()),
            }
        )


def _walk_block(block: pa.Table) -> Iterator[tuple[str, str, int]]:
    """Run Dijkstra's algorithm on the block's edges, starting from each origin's frontier."""
    successors = defaultdict(list)
    queues = defaultdict(list)
    columns = (
        block[name].to_pylist()
        for name in ("source", "target", "only_for", "origin", "steps")
    )
    for source, target, only_for, origin, steps in zip(*columns):
        if origin is None:
            successors[source].append((target, only_for))
        else:
            heapq.heappush(queues[origin], (steps + 1, target))
    for origin, queue in queues.items():
        visited = set()
        while queue:
            steps, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                yield origin, node, steps
                for target, only_for in successors.get(node, ()):
                    if only_for in (None, origin):
                        heapq.heappush(queue, (steps + 1, target))


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while pending.num_rows >= block_size:
            yield pending.slice(0, block_size)
            pending = pending.slice(block_size)
    if pending is not None and pending.num_rows:
        yield pending


@keeps_only_result
def chain_ends(edges: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its terminal ``target`` and count the ``steps``, given one edge per source.

    Both are null for a chain that leads into a cycle. Pointer jumping doubles the distance covered in
    each iteration. Any unresolved acyclic chain contains a subchain that resolves in the next
    iteration, so once an iteration resolves nothing, only chains that lead into cycles remain.
    """
    chains = materialize(
        edges.selectExpr("source", "target", "1L AS steps", "false AS ended")
    )
    previous_resolved_count = 0
    while True:
        successors = chains.selectExpr(
            "source AS target", "struct(target, steps, ended) AS onward"
        )
        extended = skew_join(
            chains.where("NOT ended"), successors, ["target"]
        ).selectExpr(
            "source",
            "coalesce(onward.target, target) AS target",
            "steps + coalesce(onward.steps, 0) AS steps",
            "coalesce(onward.ended, true) AS ended",
        )
        chains, resolved_count = materialize_and_count(
            chains.where("ended").unionByName(extended).hint("rebalance"), "ended"
        )
        if resolved_count == previous_resolved_count:
            return chains.selectExpr(
                "source",
                "IF(ended, target, NULL) AS target",
                "IF(ended, steps, NULL) AS steps",
            )
        previous_resolved_count = resolved_count
