"""Validate the ordering links found by search and pivot them to one row per place."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.functions.urls import site_key
from placeflow.operators.overrides import LINK_COLUMNS, PLATFORMS
from placeflow.operators.search import SEARCH_KEY
from placeflow.relational.joins import (
    HotKeys,
    is_small,
    materialize_with_hot_keys,
    skew_join,
)
from placeflow.relational.keyed import aggregate

# Only these platforms are published and count towards whether a place has ordering links.
PUBLISHED_PLATFORMS = ("ubereats", "doordash")
PUBLISHED_LINKS = tuple(f"{platform}_link" for platform in PUBLISHED_PLATFORMS)
HAS_LINKS = "(" + " OR ".join(f"{column} != ''" for column in PUBLISHED_LINKS) + ")"


def with_validity(links: DataFrame, validation: DataFrame) -> DataFrame:
    """Add ``is_valid`` to each selected ``link``; it is null if the link was never probed."""
    links, hot_keys = (
        (links, None)
        if is_small(validation)
        else materialize_with_hot_keys(links, ["link"])
    )
    return skew_join(
        links, validation.selectExpr("url AS link", "is_valid"), ["link"], hot=hot_keys
    )


def pivot_links_by_place(
    requests: DataFrame,
    validated_links: DataFrame,
    place_columns: Sequence[str],
    get_hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Pivot to one row per place with a link column per platform. Invalid links are dropped, not replaced.

    ``links_offered`` and ``searches_failed`` count only the published platforms.
    ``offers`` holds the links before validation.
    """
    joined = skew_join(
        requests,
        validated_links.select(*SEARCH_KEY, "status", "link", "is_valid"),
        SEARCH_KEY,
        hot=get_hot_keys,
    )
    is_published = f"platform IN {PUBLISHED_PLATFORMS}"
    raw_link_exprs = comma_separated(
        f"max(IF(platform = '{platform}', link, NULL))" for platform in PLATFORMS
    )
    return aggregate(
        joined,
        ["place_id"],
        *(
            f"any_value({column}) AS {column}"
            for column in place_columns
            if column != "place_id"
        ),
        *(
            f"max(IF(platform = '{platform}' AND is_valid, link, '')) AS {column}"
            for platform, column in zip(PLATFORMS, LINK_COLUMNS)
        ),
        f"count_if({is_published} AND link != '') AS links_offered",
        f"count_if({is_published} AND NOT status <=> 200) AS searches_failed",
        f"array({raw_link_exprs}) AS offers",
    )


def get_ordering_links(place_links: DataFrame) -> DataFrame:
    """Return the places that have a link on a published platform."""
    return place_links.where(HAS_LINKS).select(
        "place_id", "shop_name", *PUBLISHED_LINKS
    )


def find_shared_links(place_links: DataFrame) -> DataFrame:
    """Find links shared by several places. Few distinct names suggest a chain; many suggest a wrong search result."""
    stack_args = comma_separated(
        f"'{platform}', {column}" for platform, column in zip(PLATFORMS, LINK_COLUMNS)
    )
    unpivoted = place_links.selectExpr(
        "*", f"stack({len(PLATFORMS)}, {stack_args}) AS (platform, link)"
    ).where("link != ''")
    return aggregate(
        unpivoted,
        ["platform", "link"],
        "count(*) AS place_count",
        "count(DISTINCT lower(shop_name)) AS name_count",
        "count(DISTINCT state_code, city) AS city_count",
        "min(place_id) AS first_place_id",
    ).where("place_count > 1")


def find_restaurant_chains(place_links: DataFrame) -> DataFrame:
    """Find websites shared by several places, with their most common name, geographic spread and linked place count."""
    branches = place_links.selectExpr(
        "*",
        f"{site_key('website')} AS site_key",
        f"int({HAS_LINKS}) AS linked",
        "1 AS places",
    )
    grouping_sets = [["site_key", "shop_name"], ["site_key", "state_code", "city"]]
    counts = (
        branches.where("contains(site_key, '.')")
        .groupingSets(grouping_sets, "site_key", "shop_name", "state_code", "city")
        .sum("places", "linked")
        .toDF("site_key", "shop_name", "state_code", "city", "places", "linked")
    )
    return aggregate(
        counts,
        ["site_key"],
        "min(IF(shop_name IS NULL, NULL, struct(-places, shop_name))).shop_name AS chain_name",
        "sum(IF(shop_name IS NULL, 0, places)) AS place_count",
        "count(DISTINCT IF(state_code = '', NULL, state_code)) AS state_count",
        "count_if(city != '') AS city_count",
        "sum(IF(shop_name IS NULL, 0, linked)) AS linked_places",
    ).where("place_count > 1")
