"""Consolidate duplicate and conflicting raw restaurant listings into one row per place."""

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.functions.text import clean_field
from placeflow.relational.keyed import aggregate, first_per_key

DETAIL_COLUMNS = ("shop_name", "address", "city", "state_code", "website")
PLACE_COLUMNS = ("place_id", *DETAIL_COLUMNS)
HAS_REQUIRED_FIELDS = "place_id != '' AND shop_name != ''"


def clean(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean listings and drop those missing an ID or name, keeping ``row_pos`` and any extra columns."""
    field_exprs = (f"{clean_field(column)} AS {column}" for column in PLACE_COLUMNS)
    return listings.selectExpr(*field_exprs, "row_pos", *extra_columns).where(
        HAS_REQUIRED_FIELDS
    )


def deduplicate(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the first cleaned listing for each place. Empty fields are not filled from later listings."""
    return first_per_key(clean(listings, *extra_columns), ["place_id"], ["row_pos"])


def find_field_conflicts(listings: DataFrame) -> DataFrame:
    """Find fields with conflicting values across a place's listings, along with the value deduplication keeps."""
    field_exprs = comma_separated(
        f"""struct('{column}' AS field_name, min_by({column}, row_pos) AS kept_value,
            sort_array(collect_set(IF({column} = '', NULL, {column}))) AS field_values)"""
        for column in DETAIL_COLUMNS
    )
    places = aggregate(
        clean(listings),
        ["place_id"],
        f"array({field_exprs}) AS fields",
        "count(*) AS copies",
    )
    return (
        places.where("copies > 1")
        .selectExpr("place_id", "inline(fields)", "copies")
        .where("size(field_values) > 1")
    )


def build_golden_records(listings: DataFrame) -> DataFrame:
    """Build one record per place from the most recently exported non-empty value of each field."""
    latest_value_exprs = (
        f"coalesce(max_by({column}, IF({column} = '', NULL, struct(exported_at, row_pos))), '') AS {column}"
        for column in DETAIL_COLUMNS
    )
    summary_exprs = ("count(*) AS copies", "max(exported_at) AS last_exported_at")
    return aggregate(
        clean(listings, "exported_at"),
        ["place_id"],
        *latest_value_exprs,
        *summary_exprs,
    )


def classify_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming place as ``inserted``, ``updated`` or ``unchanged``."""
    details_expr = f"struct({comma_separated(DETAIL_COLUMNS)})"
    change_kind_expr = f"CASE WHEN known IS NULL THEN 'inserted' WHEN known = {details_expr} THEN 'unchanged' ELSE 'updated' END"
    joined = incoming.join(
        existing.selectExpr("place_id", f"{details_expr} AS known"), "place_id", "left"
    )
    return joined.selectExpr(*PLACE_COLUMNS, f"{change_kind_expr} AS change_kind")
