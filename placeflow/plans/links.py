"""Jobs for each step of finding ordering links on delivery platforms, and audits of the results."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import links, overrides, probes, search
from placeflow.operators.links import PUBLISHED_PLATFORMS
from placeflow.operators.overrides import LINK_COLUMNS
from placeflow.operators.pages import extract_successful_pages
from placeflow.plans.enricher import Enricher
from placeflow.plans.sheets import ORDERING_LINKS
from placeflow.relational.joins import skew_join
from placeflow.sources.tables import Tables
from placeflow.storage.published import Output


def restaurant_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the validated Uber Eats and DoorDash links for places that have at least one."""
    job = Enricher.over(spark, data_dir)
    ordering_links = links.get_ordering_links(
        job.with_links(job.feed_places(), PUBLISHED_PLATFORMS)
    )
    return Output.at(spark, output).replace_sheet(ORDERING_LINKS, ordering_links)


def search_response_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search request for each place and platform, with the outcome of its latest capture."""
    job = Enricher.over(spark, data_dir)
    responses = search.with_latest_responses(
        job.search_requests(job.feed_places()), job.tables["search_pages"]
    )
    return responses.select(
        "place_id", "platform", "search_url", "capture_id", "http_status", "outcome"
    )


def search_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links on each current search page: unwrapped results (tier 1), then raw mentions (tier 2)."""
    job = Enricher.over(spark, data_dir)
    pages = extract_successful_pages(
        job.tables["search_pages"], lambda df: search.with_candidates(df, job.platforms)
    )
    links_by_tier = pages.selectExpr(
        "url AS search_url", "explode(map(1, results, 2, mentions)) AS (tier, links)"
    )
    return links_by_tier.selectExpr(
        "search_url", "tier", "posexplode(links) AS (link_pos, link)"
    )


def platform_link_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first search result that looks like a store page, per place and platform, before validation."""
    job = Enricher.over(spark, data_dir)
    places = job.feed_places()
    selected_links = search.with_links(
        job.search_requests(places), job.link_choices(places)
    )
    return selected_links.select("place_id", "platform", "link", "tier")


def link_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each probed link using its latest HEAD and GET responses."""
    return probes.validate(Tables(spark, data_dir)["link_probes"])


def link_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage intervals and recovery times of each probed link."""
    return probes.find_outages(Tables(spark, data_dir)["link_probes"])


def name_override_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places whose name matches a manual override rule, with that rule's menu and links."""
    job = Enricher.over(spark, data_dir)
    matched_places = job.with_rule_pos(job.feed_places()).where("rule_pos IS NOT NULL")
    joined = skew_join(
        matched_places,
        overrides.get_rule_contents(job.tables["name_overrides"]),
        ["rule_pos"],
        "inner",
    )
    return joined.select("place_id", "shop_name", "rule_pos", "menu", *LINK_COLUMNS)


def platform_links_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every place with its final link for all three platforms, including the unpublished Grubhub link."""
    job = Enricher.over(spark, data_dir)
    count_expr = " + ".join(f"int({column} != '')" for column in LINK_COLUMNS)
    return job.with_links(job.feed_places()).selectExpr(
        "place_id",
        "rule_pos IS NOT NULL AS overridden",
        *LINK_COLUMNS,
        f"{count_expr} AS platform_count",
    )


def platform_link_host_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected links whose host does not match their platform, with the ``strict_link`` alternative."""
    job = Enricher.over(spark, data_dir)
    places = job.feed_places()
    return search.find_off_host_links(
        job.search_requests(places), job.link_choices(places), job.platforms
    )


def shared_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links assigned to multiple places: chains, duplicate listings or incorrect search matches."""
    job = Enricher.over(spark, data_dir)
    return links.find_shared_links(job.with_links(job.feed_places()))


def chain_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify chains by their shared website, and report their geographic spread and platform coverage."""
    job = Enricher.over(spark, data_dir)
    return links.find_restaurant_chains(
        job.with_links(job.feed_places().where("website != ''"), PUBLISHED_PLATFORMS)
    )
