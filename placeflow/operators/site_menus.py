"""Build full menus from the dishes on all pages reachable from a place's home page.

Each site is traversed once, however many places share it. Only pages on those sites' hosts are
read, and each is parsed once for both links and dishes.
"""

from functools import partial

from pyspark.sql import DataFrame

from placeflow.functions.sql import evaluate_once
from placeflow.functions.urls import extract_host
from placeflow.operators.captures import IndexedLog
from placeflow.operators.menu_items import ITEM_PARTS, MenuRules
from placeflow.operators.pages import LINK_TARGETS, resolve_meta_redirects
from placeflow.relational.graph import distances_from
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import first_per_key
from placeflow.sources.markup import with_outline
from placeflow.storage.scratch import materialize

_DISH_KEY = ["home_url", "dish", "price"]


def collect_site_dishes(
    log: IndexedLog, sites: DataFrame, all_sites: DataFrame, rules: MenuRules
) -> DataFrame:
    """Return one item per ``home_url`` in ``sites``, lowercased ``dish`` and ``price``, at its lowest click depth.

    Traversal of a redirected site starts at its final URL. It stays on the starting host and skips the
    home pages of other sites in ``all_sites``, since shops may share a host. Ties in click depth are
    broken by ``url`` and ``text_pos``.
    """
    redirects = (
        resolve_meta_redirects(log)
        .where("outcome = 'resolved'")
        .selectExpr("url AS home_url", "final_url")
    )
    seeds = (
        sites.select("home_url")
        .where("home_url != ''")
        .distinct()
        .join(redirects, "home_url", "left")
    )
    seeds = materialize(
        seeds.selectExpr("home_url AS origin", "coalesce(final_url, home_url) AS node")
    )

    hosts = seeds.selectExpr(f"{extract_host('node')} AS host").distinct()
    successful_captures = (
        log.current()
        .where("status = 200")
        .selectExpr("locator", f"{extract_host('url')} AS host")
    )
    pages = materialize(
        log.read_pages(
            skew_join(successful_captures, hosts, ["host"], "semi"),
            partial(_extract_links_and_items, rules),
        )
    )

    home_pages = (
        all_sites.where("home_url != ''")
        .selectExpr("home_url AS target", "home_url AS only_for")
        .distinct()
    )
    edges = skew_join(
        pages.selectExpr("url AS source", "explode(targets) AS target"),
        home_pages,
        ["target"],
    )
    distances = distances_from(edges, seeds, extract_host("source"))
    visited = distances.selectExpr(
        "origin AS home_url", "node AS url", "steps AS click_count"
    )
    items = skew_join(
        visited, pages.where("size(items) > 0").select("url", "items"), ["url"], "inner"
    )
    items = items.selectExpr("* EXCEPT (items)", "inline(items)").selectExpr(
        "*", "lower(item_name) AS dish"
    )
    return first_per_key(
        items.drop("ancestor_level"), _DISH_KEY, ["click_count", "url", "text_pos"]
    )


def build_full_menus(
    places: DataFrame, dishes: DataFrame, visits: DataFrame
) -> DataFrame:
    """Join places to the ``collect_site_dishes`` output. ``is_new`` flags dishes the single-link visit missed."""
    published_dishes = visits.selectExpr("home_url", "inline(menu)").selectExpr(
        "home_url", "lower(name) AS dish", "price", "false AS is_new"
    )
    flagged_dishes = dishes.join(published_dishes, _DISH_KEY, "left").fillna(
        True, ["is_new"]
    )
    return skew_join(
        places.select("place_id", "home_url"), flagged_dishes, ["home_url"], "inner"
    ).select(
        "place_id",
        "url",
        "text_pos",
        "item_name",
        "description",
        "price",
        "click_count",
        "is_new",
    )


def _extract_links_and_items(rules: MenuRules, pages: DataFrame) -> DataFrame:
    same_host_links = f"filter(array_distinct({LINK_TARGETS}), link -> {extract_host('link')} = {extract_host('url')})"
    parsed = with_outline(
        pages.select("url", "body"), ["hrefs", *ITEM_PARTS], rules.ancestors
    )
    return parsed.selectExpr(
        "url",
        evaluate_once(f"{same_host_links} AS targets", f"{rules.items()} AS items"),
    )
