"""The end-to-end restaurant job, as a single run or in resumable batches, and its failure and coverage reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.sql import quote
from placeflow.operators import enrichment, exports, links
from placeflow.operators.menu_items import explode_menu
from placeflow.plans.enricher import Enricher
from placeflow.plans.places import QUARANTINE, ingest_archives
from placeflow.plans.sheets import (
    LINKS_SHEET,
    MENU_DATA,
    MENU_SHEET,
    MISSING_REPORT,
    ORDERING_LINKS,
)
from placeflow.relational.keyed import aggregate
from placeflow.relational.membership import semi_join
from placeflow.sources.archives import filter_zip_archives
from placeflow.storage.published import KeyBuckets, Output, SheetSpec
from placeflow.storage.scratch import materialize, materialize_and_count, scratch_scope

log = logging.getLogger(__name__)

RESULT_SHEETS = (MENU_DATA, ORDERING_LINKS, MISSING_REPORT, MENU_SHEET, LINKS_SHEET)

_PUBLISHED_COLUMNS = ("place_id", "shop_name", "menu", *links.PUBLISHED_LINKS)


def build_result_tables(enriched: DataFrame) -> dict[SheetSpec, DataFrame]:
    """Build the menu item, ordering link and failure tables from enriched places."""
    return {
        MENU_DATA: explode_menu(enriched, "place_id", "shop_name"),
        ORDERING_LINKS: links.get_ordering_links(enriched),
        MISSING_REPORT: enrichment.build_failure_report(enriched),
    }


def run_restaurant_job(archives: DataFrame, job: Enricher, output: Output) -> int:
    """Ingest and enrich the places in the archives, publish all tables, and return the place count."""
    with scratch_scope(output.spark), output.bundle() as staging:
        enriched, processed_count = materialize_and_count(
            job.enrich(ingest_archives(archives, staging)).select(*_PUBLISHED_COLUMNS)
        )
        publish_results(staging, build_result_tables(enriched))
    log.info("Processed %d places into %s", processed_count, output.folder)
    return processed_count


def publish_results(
    output: Output,
    tables: dict[SheetSpec, DataFrame],
    buckets: KeyBuckets | None = None,
) -> None:
    """Publish the three tables from ``build_result_tables``, plus copies of the menus and links as deliverable sheets."""
    output.publish(
        {**tables, MENU_SHEET: tables[MENU_DATA], LINKS_SHEET: tables[ORDERING_LINKS]},
        buckets,
    )


def read_published_places(read_sheet: Callable[[SheetSpec], DataFrame]) -> DataFrame:
    """Load the three result tables with ``read_sheet`` and aggregate them into one row per place."""
    key_columns = ("place_id", "shop_name")
    items = read_sheet(MENU_DATA).selectExpr(
        *key_columns, "struct(item_name AS name, description, price) AS item"
    )
    combined = items.unionByName(
        read_sheet(ORDERING_LINKS), allowMissingColumns=True
    ).unionByName(read_sheet(MISSING_REPORT), allowMissingColumns=True)
    return aggregate(
        combined,
        key_columns,
        "sort_array(collect_list(item)) AS menu",
        *(
            f"coalesce(max({column}), '') AS {column}"
            for column in links.PUBLISHED_LINKS
        ),
        "sort_array(collect_list(failure_reason)) AS failure_reasons",
        "count(ubereats_link) AS link_rows",
    )


@dataclass(frozen=True)
class ResumableRun:
    """Runs the restaurant job in batches of archives and can resume after an interruption at any point.

    Each batch appends to every table and to the list of completed archives in one atomic commit.
    Batches run in archive name order and skip places from earlier batches, so deduplication keeps the
    same record as a single run. The capture logs are indexed once per start, and each batch reads
    only the pages for its own places.
    """

    spark: SparkSession
    folder: str

    def run(
        self,
        archives: DataFrame,
        job: Enricher,
        archives_per_batch: int,
        on_progress: Callable[[str], None] = log.info,
    ) -> int:
        """Process pending archives, calling ``on_progress`` at each step, and return the number of places added."""
        archives = filter_zip_archives(archives)
        processed_count = 0
        with scratch_scope(self.spark):
            job = job.indexed()
            while (
                added_count := self._run_batch(
                    archives, job, archives_per_batch, on_progress
                )
            ) is not None:
                processed_count += added_count
        return processed_count

    def read(self, sheet: SheetSpec) -> DataFrame:
        """Read one result table across all committed batches."""
        return self._batches.read(sheet)

    def publish(self, output: Output) -> None:
        """Publish the committed batches as the same tables that a single run produces."""
        ingest_schemas = {
            "places": exports.PLACES_SCHEMA,
            QUARANTINE: exports.REJECTS_SCHEMA,
        }
        with output.bundle() as staging:
            staging.replace_tables(
                {
                    name: self._batches.read_table(name, schema)
                    for name, schema in ingest_schemas.items()
                }
            )
            publish_results(
                staging,
                {
                    sheet: self.read(sheet)
                    for sheet in (MENU_DATA, ORDERING_LINKS, MISSING_REPORT)
                },
            )

    @property
    def _batches(self) -> Output:
        return Output(self.spark, self.folder)

    def _run_batch(
        self,
        archives: DataFrame,
        job: Enricher,
        batch_size: int,
        on_progress: Callable[[str], None],
    ) -> int | None:
        """Process the next batch and return the number of places added, or None if no archives are pending."""
        with scratch_scope(self.spark), self._batches.bundle() as batch:
            completed = batch.read_table("archives", "archive_name string")
            pending = archives.select("archive_name").join(
                completed, "archive_name", "anti"
            )
            archive_names = materialize(
                pending.orderBy("archive_name").limit(batch_size)
            )
            min_name, max_name, archive_count = archive_names.selectExpr(
                "min(archive_name)", "max(archive_name)", "count(*)"
            ).first()
            if not archive_count:
                return None
            # The range filter enables file pruning; the semi join excludes completed archives within the range.
            in_range = archives.where(
                f"archive_name BETWEEN {quote(min_name)} AND {quote(max_name)}"
            )
            added_count = _add_places(
                semi_join(in_range, archive_names, ["archive_name"]), job, batch
            )
            on_progress(f"Wrote the tables for {min_name} to {max_name}")
            batch.append_tables({"archives": archive_names})
        on_progress(f"Finished {archive_count} archives")
        return added_count


def _add_places(archives: DataFrame, job: Enricher, batch: Output) -> int:
    listings = exports.read_listings(archives)
    places = exports.deduplicate_places(listings)
    existing_ids = semi_join(
        batch.read_table("places", "place_id string"), places, ["place_id"]
    )
    tables = {
        "places": places.join(existing_ids, "place_id", "anti"),
        QUARANTINE: exports.get_rejects(listings),
    }
    enriched, added_count = materialize_and_count(
        job.enrich(batch.append_tables(tables)["places"]).select(*_PUBLISHED_COLUMNS)
    )
    batch.append_tables(
        {
            sheet.name: df.selectExpr(*sheet.shown)
            for sheet, df in build_result_tables(enriched).items()
        }
    )
    return added_count


def enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the places in the listing feed with links and menus."""
    job = Enricher.over(spark, data_dir)
    return job.enrich(job.feed_places())


def restaurant_missing_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the places for which no menu or no ordering link was found."""
    return Output.at(spark, output).replace_sheet(
        MISSING_REPORT, enrichment.build_failure_report(enriched_feed(spark, data_dir))
    )


def restaurant_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of the failure report by the enrichment step that failed."""
    return enrichment.classify_failures(enriched_feed(spark, data_dir))


def enrichment_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up menu coverage and per-platform link coverage by city, by state and overall."""
    return enrichment.compute_coverage(enriched_feed(spark, data_dir))
