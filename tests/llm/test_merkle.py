"""Tests for the Merkle manifest against a reference tree built level by level in memory."""

import hashlib

import pytest

from placeflow.llm.merkle import MerkleTree
from placeflow.storage.scratch import materialize
from tests.llm.corpus import create_test_df, make_edge_case_documents, get_physical_plan
from tests.support import assert_same_rows

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = sha256_hex(left_siblings, node, right_siblings)
    return node


def build_reference_tree(nodes, fan_out):
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(pos, fan_out) for pos in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [sha256_hex(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows, fan_out=3):
    """Yield each row with its leaf hash, subroot, root and inclusion proof."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row)))
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    rows_by_source = [[row for row in rows if row[1] == source] for source in sources]
    subtrees = [
        build_reference_tree(list(map(leaf_of, source_rows)), fan_out)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for source_rows, (subroot, proofs), subroot_proof in zip(
        rows_by_source, subtrees, subroot_proofs
    ):
        yield from (
            (row, leaf_of(row), subroot, root, proof + subroot_proof)
            for row, proof in zip(source_rows, proofs)
        )


def make_documents(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (7919 * i % 1009 - 500, source, "en", i, f"text\n{i}")
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize(("fan_out", "block_levels"), [(3, 2), (2, 6)])
def test_manifest_matches_reference_across_tree_sizes_and_edge_cases(
    spark, as_on_a_cluster, fan_out, block_levels
):
    # The last two source names sort in opposite orders in UTF-8 and UTF-16.
    source_sizes = {
        None: 4,
        "": 1,
        "+": 2,
        "a": 3,
        "B": 8,
        "c": 9,
        "d": 10,
        "e": 27,
        "f": 28,
        "￿": 81,
        "🙂": 82,
    }
    rows = make_documents(source_sizes) + [
        (doc_id, "odd", None, None, text)
        for doc_id, text in [*make_edge_case_documents(), (9002, "tie")]
    ]
    docs_df = (
        create_test_df(spark, rows, DOCUMENT_SCHEMA)
        .selectExpr("*", "0 AS tree", "0 AS leaf", "0 AS proof")
        .repartition(5)
    )
    manifest_df = MerkleTree(fan_out=fan_out, block_levels=block_levels).manifest(
        docs_df
    )
    assert_same_rows(
        manifest_df,
        [(row[0], *rest) for row, *rest in build_reference_manifest(rows, fan_out)],
    )
    assert not any(
        keyword in get_physical_plan(manifest_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_stored_manifest_detects_modified_deleted_and_added_documents(spark):
    rows = make_documents({"a": 5, "b": 2})
    tree = MerkleTree()
    modified_row = (*rows[0][:2], "de", *rows[0][3:])
    deleted_row = rows[1]
    duplicate_id_row = (*rows[2][:4], "a second text")
    added_row = (9000, "a", "en", 0, "")
    modified_df = create_test_df(
        spark, [modified_row, duplicate_id_row, added_row, *rows[2:]], DOCUMENT_SCHEMA
    )
    manifest_df = materialize(
        tree.manifest(create_test_df(spark, rows, DOCUMENT_SCHEMA))
    )
    expected = [
        (
            row[0],
            {
                rows[0]: compute_root_from_proof(leaf_of(modified_row), proof),
                deleted_row: None,
            }.get(row, root),
            row in rows[2:],
        )
        for row, _, _, root, proof in build_reference_manifest(rows)
    ]
    assert_same_rows(
        tree.verify(manifest_df, modified_df).select(
            "doc_id", "folded_root", "verified"
        ),
        expected,
    )
    assert_same_rows(
        tree.strays(manifest_df, modified_df),
        [(row[0], leaf_of(row)) for row in (modified_row, duplicate_id_row, added_row)],
    )


def test_single_document_root_equals_leaf_and_empty_table_has_no_root(spark):
    (row,) = make_documents({"a": 1})
    docs_df = create_test_df(spark, [row], DOCUMENT_SCHEMA)
    empty_df = create_test_df(spark, [], DOCUMENT_SCHEMA)
    leaf = leaf_of(row)
    assert_same_rows(
        MerkleTree().audit(docs_df, docs_df),
        [(row[0], leaf, leaf, leaf, [], leaf, True)],
    )
    assert MerkleTree().audit(empty_df, empty_df).isEmpty()
