"""Resolve each place's menu by following at most one link from its home page.

Links are extracted only from home pages, and items only from the selected pages. Each page is read
once, however many places share it, and only the extracted data is joined.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from placeflow.functions.prices import may_contain_price
from placeflow.functions.sql import let, evaluate_once
from placeflow.functions.urls import resolve, ensure_scheme
from placeflow.operators.captures import IndexedLog
from placeflow.operators.menu_items import MenuRules, with_menu
from placeflow.relational.joins import HotKeys, materialize_with_hot_keys, skew_join
from placeflow.relational.sequences import as_of_join
from placeflow.sources.markup import with_outline
from placeflow.sources.tables import MENU_TYPE
from placeflow.storage.scratch import materialize

HOME_URL_EXPR = ensure_scheme("website")
HOME_URL = f"{HOME_URL_EXPR} AS home_url"
# Pages without a menu link use their own URL as the join key to avoid null-key skew.
_NEXT_URL = "coalesce(menu_url, url)"
# Fall back to the home page if the menu page returns a non-200 status, but not if there is no response.
_OUTCOME = """CASE
    WHEN menu_url IS NULL THEN 'home_only'
    WHEN linked.status IS NULL THEN 'menu_failed'
    WHEN linked.status = 200 THEN 'menu_page'
    ELSE 'home_fallback' END"""


def with_menu_url(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``menu_url``, the resolved URL of the first anchor that looks like a menu link.

    The value is null if no anchor matches, and empty if the anchor's URL is malformed.
    """
    is_menu_link = (
        "href IS NOT NULL AND (mentions[at] OR lower(href) RLIKE 'menu|food')"
    )
    menu_url = let(
        f"IF(href IS NULL, NULL, coalesce({resolve('url', 'href')}, ''))",
        href=f"get(filter(hrefs, (href, at) -> {is_menu_link}), 0)",
    )
    parsed_pages = with_outline(pages, ["hrefs", "mentions"], keyword="menu")
    return parsed_pages.selectExpr(
        "* EXCEPT (hrefs, mentions)", evaluate_once(f"{menu_url} AS menu_url")
    )


def _from_chosen_page(menu_page_expr: str, home_page_expr: str) -> str:
    return f"CASE outcome WHEN 'menu_page' THEN {menu_page_expr} WHEN 'menu_failed' THEN NULL ELSE {home_page_expr} END"


def resolve_site_menus(
    log: IndexedLog, places: DataFrame, rules: MenuRules | None
) -> DataFrame:
    """Resolve the ``outcome``, ``page_url`` and ``menu`` for each place's home page.

    The latest captures are computed once, and both hops look up URLs without shuffling the captures.
    Materializing a hop also collects the files to read and the hot keys to salt in the next hop.
    Menus are empty if ``rules`` is None.
    """
    log, home_pages = log.stored_with_good(
        places.selectExpr(f"{HOME_URL_EXPR} AS url").where("url != ''")
    )
    home_pages = log.read_pages(
        home_pages, lambda pages: with_menu_url(pages.select("url", "locator", "body"))
    )
    # A selected page can only be a hot key if it is also a hot link target, so both joins share one count.
    home_pages, get_hot_keys = (
        (home_pages, None)
        if log.is_small
        else materialize_with_hot_keys(home_pages, [_NEXT_URL])
    )
    # Salting shuffles both sides of the join, so filter the log to the linked pages first.
    is_salted = get_hot_keys and get_hot_keys()
    targets = log.current(
        home_pages.selectExpr("menu_url AS url") if is_salted else None
    ).where("url != ''")
    targets = targets.selectExpr("url AS next_url", "struct(status, locator) AS linked")
    hops = home_pages.selectExpr("*", f"{_NEXT_URL} AS next_url")
    visits = skew_join(hops, targets, ["next_url"], hot=get_hot_keys).selectExpr(
        "url AS home_url",
        "menu_url",
        f"{_OUTCOME} AS outcome",
        f"{_from_chosen_page('menu_url', 'url')} AS page_url",
        f"{_from_chosen_page('linked.locator', 'locator')} AS locator",
    )
    if not rules:
        return visits.selectExpr(
            "* EXCEPT (locator)", f"CAST(array() AS {MENU_TYPE}) AS menu"
        )
    selected_pages = log.noted(visits)
    # Every selected page yields a row, so an inner join is safe and may let Spark avoid shuffling the menus.
    menus = log.read_pages(
        selected_pages,
        lambda pages: with_menu(pages.selectExpr("url AS page_url", "body"), rules),
        may_contain_price("body"),
    )
    visits = selected_pages.rows.drop("locator")
    visits_with_menus = skew_join(
        visits.where("page_url IS NOT NULL"),
        menus,
        ["page_url"],
        "inner",
        hot=get_hot_keys,
    )
    return visits.where("page_url IS NULL").unionByName(
        visits_with_menus, allowMissingColumns=True
    )


def _extract_menus(rules: MenuRules, pages: DataFrame) -> DataFrame:
    return with_menu(
        pages.select("locator", "body").where(may_contain_price("body")), rules
    )


def with_site_menus(
    places: DataFrame, visits: DataFrame, hot: Callable[[], HotKeys] | None = None
) -> DataFrame:
    """Add ``home_url``, ``menu_url``, ``page_url``, ``outcome`` and ``menu`` to each place."""
    return skew_join(
        places.selectExpr("*", HOME_URL), visits, ["home_url"], hot=hot
    ).selectExpr(
        "* EXCEPT (menu_url, page_url, outcome, menu)",
        "coalesce(menu_url, '') AS menu_url",
        "coalesce(page_url, '') AS page_url",
        "coalesce(outcome, IF(home_url = '', 'no_website', 'home_failed')) AS outcome",
        "coalesce(menu, array()) AS menu",
    )


def with_menus_as_of(
    places: DataFrame, site_pages: DataFrame, rules: MenuRules
) -> DataFrame:
    """Add each place's point-in-time ``menu`` at ``as_of``, along with the source ``capture_id``.

    Captures are selected by timestamp and status alone, so the rest of the history is never parsed.
    """
    log = IndexedLog.of(site_pages).where("url != ''")

    def with_capture(df: DataFrame, url_column: str, output_column: str) -> DataFrame:
        capture_expr = f"struct(capture_id, status, locator) AS {output_column}"
        history = log.history().selectExpr(
            f"url AS {url_column}", "fetched_at AS as_of", capture_expr
        )
        return as_of_join(df, history, url_column, "as_of", output_column)

    home_pages = with_capture(
        materialize(places.selectExpr("*", HOME_URL)), "home_url", "home"
    )
    home_pages = materialize(
        home_pages.selectExpr(
            "* EXCEPT (home)",
            "IF(home.status = 200, home, NULL) AS page",
            "page.locator AS locator",
        )
    )
    links = log.read_pages(
        home_pages.select("locator").distinct(), with_menu_url
    ).select("locator", "menu_url")
    linked_pages = with_capture(
        materialize(skew_join(home_pages, links, ["locator"])), "menu_url", "linked"
    )
    selected_pages = linked_pages.selectExpr(
        "*",
        f"{_OUTCOME} AS outcome",
        f"{_from_chosen_page('linked', 'page')} AS chosen",
    )
    selected_pages = materialize(
        selected_pages.select(*places.columns, "chosen.capture_id", "chosen.locator")
    )
    menus = log.read_pages(
        selected_pages.select("locator").distinct(), partial(_extract_menus, rules)
    )
    return skew_join(selected_pages, menus, ["locator"]).drop("locator")
