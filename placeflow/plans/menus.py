"""Jobs that extract menus from restaurant websites and analyse their dishes and prices."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import dishes, menus, overrides, prices, site_menus
from placeflow.operators.menu_items import (
    MenuRules,
    explode_menu,
    extract_priced_pages,
    with_items,
    with_menu,
)
from placeflow.plans.enricher import Enricher
from placeflow.plans.sheets import MENU_DATA
from placeflow.session import run_concurrently
from placeflow.sources.tables import Tables
from placeflow.storage.published import Output
from placeflow.storage.scratch import materialize, scratch_scope


def load_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current pages that may contain prices, with all extracted items in an ``items`` array."""
    capture_log = Tables(spark, data_dir)["site_pages"]
    return extract_priced_pages(
        capture_log,
        lambda pages: with_items(
            pages.select("url", "capture_id", "body"), MenuRules()
        ),
    )


def load_place_menus(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the places in the feed, each with a ``menu`` array."""
    job = Enricher.over(spark, data_dir)
    return job.with_menus(job.feed_places(*extra_columns))


def restaurant_menus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the priced menu items of every place."""
    items = materialize(
        explode_menu(load_place_menus(spark, data_dir), "place_id", "shop_name")
    )
    Output.at(spark, output).publish({MENU_DATA: items})
    return items


def site_menu_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each place's full menu from all pages of its site, including redirected sites and deeply nested pages."""
    job = Enricher.over(spark, data_dir)
    with scratch_scope(spark):
        places = materialize(
            job.with_rule_pos(job.feed_places()).selectExpr("*", menus.HOME_URL)
        )
        lookup_places = places.where(overrides.NEEDS_LOOKUP)
        capture_log = job.log("site_pages").stored()
        site_dishes, resolved_menus = run_concurrently(
            spark,
            lambda: site_menus.collect_site_dishes(
                capture_log, lookup_places, places, job.rules
            ),
            lambda: materialize(
                menus.resolve_site_menus(capture_log, lookup_places, job.rules)
            ),
        )
        full_menus = site_menus.build_full_menus(
            lookup_places, site_dishes, resolved_menus
        )
        return Output.at(spark, output).replace_table("assembled_menus", full_menus)


def restaurant_menus_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's menu as of its listing's export time, using the capture history."""
    job = Enricher.over(spark, data_dir)
    places = job.with_rule_pos(job.feed_places("exported_at")).selectExpr(
        "place_id",
        "rule_pos",
        "exported_at AS as_of",
        "IF(rule_pos IS NULL, website, '') AS website",
    )
    as_of_menus = menus.with_menus_as_of(places, job.tables["site_pages"], job.rules)
    return explode_menu(
        job.overrides.apply(as_of_menus, "menu"), "place_id", "as_of", "capture_id"
    )


def menu_page_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page selected for each place's menu extraction, with the selection outcome."""
    job = Enricher.over(spark, data_dir)
    selected_pages = job.with_chosen_pages(job.feed_places())
    return selected_pages.select(
        "place_id", "home_url", "menu_url", "page_url", "outcome"
    )


def menu_item_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every price from the current pages, with the surrounding dish name and description."""
    return load_page_items(spark, data_dir).selectExpr("url", "inline(items)")


def page_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published menu for each page: its first 15 items, deduplicated."""
    capture_log = Tables(spark, data_dir)["site_pages"]
    return explode_menu(
        extract_priced_pages(
            capture_log,
            lambda pages: with_menu(pages.select("url", "body"), MenuRules()),
        ),
        "url",
    )


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history per page and dish, with a validity interval for each price."""
    return prices.build_price_history(
        Tables(spark, data_dir)["site_pages"], MenuRules()
    )


def menu_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly menu price index per state, using dishes listed on the same page in both compared weeks."""
    job = Enricher.over(spark, data_dir)
    pages = (
        job.with_chosen_pages(job.feed_places())
        .where("page_url != ''")
        .selectExpr("page_url AS url", "state_code")
    )
    return prices.compute_weekly_index(
        job.tables["site_pages"], materialize(pages.distinct()), job.rules
    )


def menu_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers for each dish, which are likely extraction errors."""
    return prices.find_outliers(load_page_items(spark, data_dir))


def city_menu_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute menu price statistics per city."""
    return prices.compute_city_price_stats(load_place_menus(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate menu price percentiles per state."""
    return prices.compute_state_price_quantiles(load_place_menus(spark, data_dir))


def top_dishes_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most widely offered dishes in each city."""
    return dishes.get_top_dishes_per_city(load_place_menus(spark, data_dir))


def approx_distinct_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct dish count per state and overall."""
    return dishes.estimate_distinct_dishes(load_place_menus(spark, data_dir))


def approx_frequent_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent item names across all pages: common dishes, or boilerplate extracted as dishes."""
    return dishes.find_frequent_dishes(load_page_items(spark, data_dir))


def similar_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pages with near-duplicate menus, such as one kitchen trading under several names."""
    return dishes.find_similar_pages(load_page_items(spark, data_dir))
