"""Infer the column mapping of export files from their values when headers are unknown or misleading.

Most listings in an export also appear in a reference table of known places. A column whose values are
mostly known cities is therefore mapped to the city, regardless of its header.
"""

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.functions.text import clean_field
from placeflow.operators.exports import (
    ROLE_KEYWORDS,
    ROLE_POSITIONS,
    extract_listings,
    with_role_positions,
)
from placeflow.operators.places import PLACE_COLUMNS
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import materialize

MEMBER_KEY = ["archive_name", "member_name"]

_ROLE_INDICES = range(len(PLACE_COLUMNS))


def score_column_candidates(chunks: DataFrame, known_places: DataFrame) -> DataFrame:
    """Find candidate columns per ``role`` index: over half of their distinct values are known values of that role.

    ``score`` is the number of matching values. If several roles tie, the column is a candidate for the first.
    """
    known_values = known_places.selectExpr(
        f"posexplode(array({comma_separated(PLACE_COLUMNS)})) AS (role, value)"
    )
    known_values = materialize(
        aggregate(
            known_values.where("value != ''"),
            ["value"],
            "bit_or(shiftleft(1, role)) AS roles",
        )
    )
    # Deduplicate within each chunk first, so a state column explodes to a few rows rather than one per record.
    distinct_values_expr = f"array_distinct(transform(records, cells -> {clean_field('get(cells, column_pos)')}))"
    columns = chunks.selectExpr(
        *MEMBER_KEY,
        f"posexplode(transform(headers, (header, column_pos) -> {distinct_values_expr})) AS (column_pos, cells)",
    )
    values = columns.selectExpr(
        "* EXCEPT (cells)", "explode(array_remove(cells, '')) AS value"
    ).distinct()
    scored = aggregate(
        skew_join(values, known_values, ["value"], costly_rows=True),
        [*MEMBER_KEY, "column_pos"],
        f"array({comma_separated(f'count_if(getbit(roles, {role}) = 1)' for role in _ROLE_INDICES)}) AS scores",
        "count(*) AS value_count",
    )
    return scored.where("2 * array_max(scores) > value_count").selectExpr(
        *MEMBER_KEY,
        "column_pos",
        "array_max(scores) AS score",
        "array_position(scores, array_max(scores)) - 1 AS role",
    )


def resolve_column_mapping(chunks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each member's ``headers`` with the resolved and the header-based position of each role.

    A role maps to its highest-scoring candidate, with ties going to the last column. With no candidate,
    it falls back to the header-based column, unless that column is a candidate for another role.
    """
    best_candidate_exprs = (
        f"max(IF(role = {role_index}, struct(score, column_pos), NULL)).column_pos AS claimed_{role}"
        for role_index, role in enumerate(ROLE_KEYWORDS)
    )
    value_mapping = aggregate(
        candidates,
        MEMBER_KEY,
        *best_candidate_exprs,
        "collect_list(column_pos) AS claimants",
    )
    header_mapping = with_role_positions(
        chunks.where("first_pos = 0").select(*MEMBER_KEY, "headers")
    )
    resolved_exprs = (
        f"coalesce(claimed_{role}, IF(array_contains(claimants, {position}), NULL, {position})) AS {position}"
        for role, position in zip(ROLE_KEYWORDS, ROLE_POSITIONS)
    )
    header_exprs = (f"{position} AS header_{position}" for position in ROLE_POSITIONS)
    return header_mapping.join(value_mapping, MEMBER_KEY, "left").selectExpr(
        *MEMBER_KEY, "headers", *resolved_exprs, *header_exprs
    )


def apply_column_mapping(chunks: DataFrame, mapping: DataFrame) -> DataFrame:
    """Extract the cleaned ``listings`` of each chunk using the resolved column mapping."""
    positions = mapping.where("id_pos IS NOT NULL AND name_pos IS NOT NULL").select(
        *MEMBER_KEY, *ROLE_POSITIONS
    )
    return extract_listings(
        skew_join(chunks, positions, MEMBER_KEY, "inner").selectExpr(
            "*", "true AS accepted"
        )
    )


def with_repair_status(repaired: DataFrame, ingested: DataFrame) -> DataFrame:
    """Mark each repaired place as ``recovered``, ``corrected`` or ``unchanged`` relative to header-based ingestion."""
    place_struct = f"struct({comma_separated(PLACE_COLUMNS)})"
    status_expr = f"CASE WHEN before IS NULL THEN 'recovered' WHEN before = {place_struct} THEN 'unchanged' ELSE 'corrected' END"
    joined = repaired.join(
        ingested.selectExpr("place_id", f"{place_struct} AS before"), "place_id", "left"
    )
    return joined.selectExpr("* EXCEPT (before)", f"{status_expr} AS finding")
