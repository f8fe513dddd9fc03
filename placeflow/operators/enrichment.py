"""Reports on enriched places, which include their links, their menu and the provenance of both."""

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.operators.links import HAS_LINKS, PUBLISHED_LINKS
from placeflow.operators.overrides import LINK_COLUMNS, PLATFORMS
from placeflow.relational.keyed import aggregate_with_subtotals

# Failure reasons as they appear in the published failure report.
NO_MENU = "Menu Not Found"
NO_LINKS = "Ordering Links Not Found"
_FAILURE_REASONS_EXPR = f"array_compact(array(IF(size(menu) = 0, '{NO_MENU}', NULL), IF({HAS_LINKS}, NULL, '{NO_LINKS}')))"


def explode_failure_reasons(enriched: DataFrame) -> DataFrame:
    """Return one row per place and ``failure_reason``, so zero to two rows per place."""
    return enriched.selectExpr(
        "*", f"explode({_FAILURE_REASONS_EXPR}) AS failure_reason"
    )


def build_failure_report(enriched: DataFrame) -> DataFrame:
    return explode_failure_reasons(enriched).selectExpr(
        "shop_name", "place_id AS shop_code", "place_id", "failure_reason"
    )


def classify_failures(enriched: DataFrame) -> DataFrame:
    """Label each failure with the enrichment step that caused it."""
    cause_expr = f"""CASE
        WHEN rule_pos IS NOT NULL THEN 'override'
        WHEN failure_reason = '{NO_MENU}' THEN IF(page_url = '', outcome, 'no_items')
        WHEN links_offered > 0 THEN 'link_invalid'
        WHEN searches_failed > 0 THEN 'search_failed'
        ELSE 'no_match' END"""
    return explode_failure_reasons(enriched).selectExpr(
        "place_id",
        "failure_reason",
        f"{cause_expr} AS cause",
        "grubhub_link != '' AS has_grubhub_link",
    )


def compute_coverage(enriched: DataFrame) -> DataFrame:
    """Count the places with a menu and with each platform's link, by city, by state and in total."""
    count_exprs = {
        "place_count": "1",
        "with_menu": "size(menu) > 0",
        "item_count": "size(menu)",
        **{
            f"with_{platform}": f"{column} != ''"
            for platform, column in zip(PLATFORMS, LINK_COLUMNS)
        },
        "with_all_platforms": " AND ".join(
            f"{column} != ''" for column in LINK_COLUMNS
        ),
        "complete_count": f"size(menu) > 0 AND {HAS_LINKS}",
    }
    return aggregate_with_subtotals(
        enriched, {"city": ["state_code", "city"], "state": ["state_code"]}, count_exprs
    )


def diff_places(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the places that were ``added``, ``changed`` or ``removed``, comparing published fields only."""
    text_columns = ("shop_name", *PUBLISHED_LINKS)
    published_struct = f"struct({comma_separated(text_columns)}, sort_array(menu) AS menu, {_FAILURE_REASONS_EXPR} AS failure_reasons)"
    old = before.selectExpr("place_id", f"{published_struct} AS old")
    new = after.selectExpr("place_id", f"{published_struct} AS new")
    compared_columns = sorted([*text_columns, "menu", "failure_reasons"])
    diff_exprs = (
        f"IF(old.{column} != new.{column}, '{column}', NULL)"
        for column in compared_columns
    )
    changed = old.join(new, "place_id", "full").where("NOT old <=> new")
    return changed.selectExpr(
        "place_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        *(f"coalesce(new.{column}, '') AS {column}" for column in text_columns),
        f"array_compact(array({comma_separated(diff_exprs)})) AS changed_columns",
        f"{_count_unmatched_items('new.menu', 'old.menu')} AS items_added",
        f"{_count_unmatched_items('old.menu', 'new.menu')} AS items_removed",
    )


def _count_unmatched_items(menu: str, other_menu: str) -> str:
    """Build SQL counting a sorted menu's items missing from the other. Items are matched only if both menus exist and differ."""
    # Number duplicate items so that the set difference counts each occurrence.
    numbered_menus = (
        f"transform({items}, (item, at) -> struct(item, at - array_position({items}, item) AS nth))"
        for items in (menu, other_menu)
    )
    return f"""bigint(CASE
        WHEN {menu} IS NULL OR {menu} <=> {other_menu} THEN 0
        WHEN {other_menu} IS NULL THEN size({menu})
        ELSE size(array_except({comma_separated(numbered_menus)})) END)"""
