"""Merkle manifests for datasets: a single root hash and an inclusion proof for each document.

Each source has a tree with its documents as leaves, and the roots of those trees are the leaves of a
top-level tree. Trees are split into aligned *blocks*. A block is one row that stores each of its levels
as a string of concatenated hex digests. Digests are fixed-width, so a parent is the hash of a substring
and a node's siblings are the adjacent substrings. Block roots become the nodes of the next *tier*, which
is built the same way. Proofs are then propagated top-down with one join row per block, so large sources
do not cause skew. Everything runs in Spark SQL, and document text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated, evaluate_once
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.session import get_shuffle_partitions
from placeflow.storage.scratch import materialize, materialize_measuring

DIGEST_CHARS = 64

_EMPTY_PROOF_EXPR = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class MerkleTree:
    """Builds and verifies Merkle trees over documents. All hashes are SHA-256, and digests are hashed as hex text.

    A leaf is the hash of the ``fields``, each encoded as ``<byte length>:<value>``, or as ``-`` if null.
    Each group of ``fan_out`` consecutive nodes, including a final partial group, is hashed into a parent
    until one node remains. ``block_levels`` controls the block size and does not affect the results.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs a fan-out of two or more, and a block at least one level."
            )

    def manifest(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``leaf``, the source's ``subroot``, ``root`` and ``proof`` for each input row.

        A proof has one step per level, holding the siblings ``before`` and ``after`` the node. Leaves are
        sorted by ascending id and sources in byte order, both with nulls first. Ties on id are broken by
        leaf hash, and duplicate rows produce separate leaves. Null and empty texts hash differently, and
        long texts are never truncated.
        Other columns are ignored regardless of name, and empty input returns no rows.
        """
        return self._with_proofs(materialize(self._leaves(docs_df)))

    def verify(self, manifest_df: DataFrame, replica_df: DataFrame) -> DataFrame:
        """Verify a replica against a stored manifest, adding the recomputed ``folded_root`` and ``verified``.

        Documents missing from the replica have a null ``folded_root`` and fail verification. For duplicate
        ids, an unchanged row is preferred, then the row with the smallest leaf hash. A modified row with a
        null id counts as missing. Use ``strays`` to find rows that exist only in the replica.
        """
        return _verify_proof_roots(self._with_received(manifest_df, replica_df))

    def audit(self, docs_df: DataFrame, replica_df: DataFrame) -> DataFrame:
        """Build the ``manifest`` and ``verify`` a replica against it, joining leaves first to avoid shuffling proofs."""
        return _verify_proof_roots(
            self._with_proofs(
                materialize(
                    self._with_received(materialize(self._leaves(docs_df)), replica_df)
                )
            )
        )

    def strays(self, manifest_df: DataFrame, replica_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for new or modified replica rows that are not in the manifest."""
        known_leaves_df = manifest_df.select("leaf").distinct()
        return skew_join(
            self._leaves(replica_df),
            known_leaves_df,
            ["leaf"],
            "anti",
            costly_rows=True,
        ).select("doc_id", "leaf")

    @property
    def _block_nodes(self) -> int:
        return self.fan_out**self.block_levels

    def _leaves(self, docs_df: DataFrame) -> DataFrame:
        field_exprs = (f"string(`{field}`)" for field in self.fields)
        encoded_fields = comma_separated(
            f"coalesce(concat(string(octet_length({expr})), ':', {expr}), '-')"
            for expr in field_exprs
        )
        return docs_df.selectExpr(
            "coalesce(concat('+', string(source)), '') AS tree",
            "CAST(doc_id AS bigint) AS doc_id",
            f"sha2(concat({encoded_fields}), 256) AS leaf",
        )

    def _with_received(self, df: DataFrame, replica_df: DataFrame) -> DataFrame:
        """Add a ``received`` column with the replica's leaf hash for each row."""
        replica_leaves_df = materialize(self._leaves(replica_df).drop("tree"))
        flagged_df = skew_join(
            df,
            replica_leaves_df.selectExpr("leaf", "true AS intact").distinct(),
            ["leaf"],
        )
        fallback_df = aggregate(replica_leaves_df, ["doc_id"], "min(leaf) AS other")
        joined_df = skew_join(flagged_df, fallback_df, ["doc_id"], costly_rows=True)
        return joined_df.selectExpr(
            *(f"`{name}`" for name in df.columns), "IF(intact, leaf, other) AS received"
        )

    def _with_proofs(self, leaves_df: DataFrame) -> DataFrame:
        doc_nodes_df = leaves_df.selectExpr(
            "tree", "leaf AS node", "struct(* EXCEPT (tree)) AS payload"
        )
        doc_tiers = self._climb(doc_nodes_df)
        source_nodes_df = _get_top_nodes(doc_tiers).selectExpr(
            "top AS node", "struct(tree, tier, top) AS payload", "'' AS tree"
        )
        source_tiers = self._climb(source_nodes_df)
        root_df = _get_top_nodes(source_tiers).selectExpr(
            "tree", "tier", f"{_EMPTY_PROOF_EXPR} AS proof", "array(top) AS roots"
        )
        subroots_df = self._descend(source_tiers, root_df).selectExpr(
            "payload.tree",
            "payload.tier",
            "proof",
            "array_prepend(roots, payload.top) AS roots",
        )
        proofs_df = self._descend(doc_tiers, materialize(subroots_df))
        return proofs_df.selectExpr(
            "payload.*", "roots[0] AS subroot", "roots[1] AS root", "proof"
        )

    def _climb(self, leaves_df: DataFrame) -> list[DataFrame]:
        """Build and materialize each tier's blocks bottom-up. A tree ends at the tier where it fits in one block."""
        nodes_df, max_tree_size = _index_leaves(leaves_df)
        tiers = [materialize(self._blocks(nodes_df))]
        while max_tree_size > self._block_nodes ** len(tiers):
            block_roots_df = (
                tiers[-1]
                .where("NOT is_top")
                .selectExpr(
                    "tree",
                    f"(size - 1) div {self._block_nodes} + 1 AS size",
                    "block AS position",
                    "top AS node",
                    "true AS payload",
                )
            )
            tiers.append(materialize(self._blocks(block_roots_df)))
        return tiers

    def _blocks(self, nodes_df: DataFrame) -> DataFrame:
        """Group nodes into blocks and hash each level. Levels are binary so ``substr`` need not scan characters."""
        group_chars = self.fan_out * DIGEST_CHARS
        block_keys = ["tree", "size", f"position div {self._block_nodes} AS block"]
        blocks_df = aggregate(
            nodes_df,
            block_keys,
            "sort_array(collect_list(struct(position, node, payload))) AS members",
        )
        blocks_df = blocks_df.selectExpr(
            "* EXCEPT (members)",
            "members.payload AS payloads",
            "binary(array_join(members.node, '')) AS level_0",
        )
        # Hash a level whenever the full tree has multiple nodes at that level, even if this block has only one.
        hash_conditions = [
            f"size > {self.fan_out**level}" for level in range(self.block_levels)
        ]
        for level, condition in enumerate(hash_conditions):
            level_col = f"level_{level}"
            parents_expr = f"transform(sequence(1, length({level_col}), {group_chars}), at -> sha2(substr({level_col}, at, {group_chars}), 256))"
            next_level_expr = f"IF({condition}, binary(array_join({parents_expr}, '')), {level_col}) AS level_{level + 1}"
            blocks_df = blocks_df.selectExpr("*", next_level_expr)
        return blocks_df.selectExpr(
            f"* EXCEPT (level_{self.block_levels})",
            f"string(level_{self.block_levels}) AS top",
            " + ".join(f"int({condition})" for condition in hash_conditions)
            + " AS height",
            f"size <= {self._block_nodes} AS is_top",
        )

    def _descend(self, tiers: list[DataFrame], roots_df: DataFrame) -> DataFrame:
        """Propagate ``proof`` and ``roots`` down from each tree's root and return the resulting leaf rows."""
        proof_steps = comma_separated(map(self._siblings, range(self.block_levels)))
        nodes_df = None
        for tier, blocks_df in reversed(list(enumerate(tiers))):
            parents_df = roots_df.where(f"tier = {tier}").selectExpr(
                "tree", "0L AS block", "proof", "roots"
            )
            if nodes_df:
                parents_df = parents_df.union(
                    nodes_df.select("tree", "position", "proof", "roots")
                )
            # Each block explodes into many rows, so size-based partitioning would give Spark too few tasks.
            repartitioned_df = blocks_df.repartition(
                get_shuffle_partitions(blocks_df.sparkSession), "tree", "block"
            )
            exploded_df = repartitioned_df.join(
                parents_df, ["tree", "block"]
            ).selectExpr("*", "posexplode(payloads) AS (place, payload)")
            nodes_df = exploded_df.selectExpr(
                "tree",
                f"block * {self._block_nodes} + place AS position",
                "payload",
                f"concat(slice(array({proof_steps}), 1, height), proof) AS proof",
                "roots",
            )
        return nodes_df

    def _siblings(self, level: int) -> str:
        """Build SQL for the sibling digests before and after the ``level`` ancestor of the node at ``place``."""
        ancestor_idx = f"int(place div {self.fan_out**level})"
        child_idx = f"({ancestor_idx} % {self.fan_out})"

        def slice_digests(start: str, count: str) -> str:
            return f"string(substr(level_{level}, ({start}) * {DIGEST_CHARS} + 1, ({count}) * {DIGEST_CHARS}))"

        before_expr = slice_digests(f"{ancestor_idx} - {child_idx}", child_idx)
        after_expr = slice_digests(
            f"{ancestor_idx} + 1", f"{self.fan_out - 1} - {child_idx}"
        )
        return f"struct({before_expr} AS before, {after_expr} AS after)"


def _index_leaves(leaves_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the leaves with their ``position`` in payload order and tree ``size``, plus the maximum tree size.

    Leaves are numbered within range partitions, so computing global offsets needs only one row per partition and tree.
    """
    partitioned_df = leaves_df.repartitionByRange(
        get_shuffle_partitions(leaves_df.sparkSession), "tree", "payload"
    )
    numbered_df = partitioned_df.sortWithinPartitions("tree", "payload").selectExpr(
        "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS serial"
    )
    numbered_df = materialize(numbered_df)
    offsets_df = aggregate(
        numbered_df, ["tree", "part"], "min(serial) AS first", "count(*) AS length"
    ).selectExpr(
        "tree",
        "part",
        "sum(length) OVER (PARTITION BY tree ORDER BY part) - length - first AS shift",
        "sum(length) OVER (PARTITION BY tree) AS size",
    )
    offsets_df, (max_tree_size,) = materialize_measuring(offsets_df, "max(size)")
    nodes_df = numbered_df.join(offsets_df, ["tree", "part"])
    return (
        nodes_df.selectExpr(
            "tree", "size", "serial + shift AS position", "node", "payload"
        ),
        max_tree_size or 0,
    )


def _get_top_nodes(tiers: list[DataFrame]) -> DataFrame:
    """Return the root hash (``top``) of each ``tree`` and the ``tier`` that contains it."""
    root_dfs = (
        blocks_df.where("is_top").selectExpr("tree", f"{tier} AS tier", "top")
        for tier, blocks_df in enumerate(tiers)
    )
    return reduce(DataFrame.union, root_dfs)


def _verify_proof_roots(df: DataFrame) -> DataFrame:
    root_expr = "aggregate(proof, received, (node, step) -> sha2(concat(step.before, node, step.after), 256))"
    recomputed_df = df.selectExpr(
        "* EXCEPT (received)", evaluate_once(f"{root_expr} AS folded_root")
    )
    return recomputed_df.selectExpr("*", "folded_root <=> root AS verified")
