"""Jobs that process captured restaurant web pages: fetch status, content and links."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import captures, pages
from placeflow.operators.captures import IndexedLog
from placeflow.operators.menu_items import MenuRules
from placeflow.sources.markup import anchor_rows
from placeflow.sources.tables import SCHEMAS, Tables
from placeflow.storage.published import Output
from placeflow.storage.scratch import scratch_scope

CURRENT_PAGES = "current_pages"


def site_capture_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current capture of each URL, clustered by URL, without modifying the source log."""
    with scratch_scope(spark), Output.at(spark, output).bundle() as staging:
        compacted = captures.compact(Tables(spark, data_dir)["site_pages"])
        staging.clear(CURRENT_PAGES)
        staging.append_clustered(CURRENT_PAGES, compacted, "url")
        return staging.read_table(CURRENT_PAGES, compacted.schema)


def load_compacted_log(output: Output) -> IndexedLog:
    """Load the pages written by ``site_capture_compaction`` for use in place of the full capture log."""
    if CURRENT_PAGES not in output.tables():
        raise FileNotFoundError(f"No pages were compacted into {output.folder}.")
    return IndexedLog.of_compacted(
        output.read_clustered(CURRENT_PAGES, SCHEMAS["site_pages"], "url")
    )


def host_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch outcomes per host and whether requests were at least one second apart."""
    return captures.compute_host_health(Tables(spark, data_dir)["site_pages"])


def html_anchor_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every anchor from the current pages, with its href, text and classes."""
    return pages.extract_successful_pages(
        Tables(spark, data_dir)["site_pages"], anchor_rows
    )


def html_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every text node from the current pages, with the text ranges of its three nearest ancestors."""
    return pages.extract_successful_pages(
        Tables(spark, data_dir)["site_pages"], pages.text_nodes
    )


def page_link_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of absolute links between current pages, flagging broken and uncaptured targets."""
    return pages.build_link_graph(
        IndexedLog.of(Tables(spark, data_dir)["site_pages"]).stored()
    )


def menu_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click distance to a page with prices, to find menus that a one-hop crawl misses."""
    return pages.compute_menu_click_depth(
        Tables(spark, data_dir)["site_pages"], MenuRules()
    )


def page_refresh_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve meta refresh redirect chains to their final URLs."""
    return pages.resolve_meta_redirects(
        IndexedLog.of(Tables(spark, data_dir)["site_pages"]).stored()
    )
