"""Streaming jobs that maintain the published tables incrementally.

Each archive or page is parsed once, in the micro-batch it arrives in, and only the extracted data
is stored. A batch writes only the affected rows, never the whole table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.prices import may_contain_price
from placeflow.functions.sql import comma_separated
from placeflow.operators import exports, maps, overrides, probes, schools, search
from placeflow.operators.captures import IndexedLog, current_pages, latest
from placeflow.operators.links import PUBLISHED_LINKS, PUBLISHED_PLATFORMS
from placeflow.operators.menu_items import MenuRules, explode_menu, with_menu
from placeflow.operators.schools import DIRECTORY_COLUMNS, SCHOOL_KEY
from placeflow.plans.enricher import Enricher
from placeflow.plans.schools import SchoolJob
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate, first_per_key
from placeflow.session import run_concurrently
from placeflow.sources.archives import ARCHIVE_LISTING_SCHEMA
from placeflow.sources.tables import MENU_TYPE
from placeflow.storage.scratch import materialize
from placeflow.streaming.inputs import read_archive_stream
from placeflow.streaming.job import StreamJob

_CAPTURE_ORDER_SCHEMA = "fetched_at timestamp, capture_id bigint"


def _build_string_schema(*columns: str) -> str:
    return comma_separated(f"{column} string" for column in columns)


class PlacesFromArchives(StreamJob):
    """Maintains deduplicated places from all ingested archives, with a ``quarantine`` table for unreadable input."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self.table("archives", ARCHIVE_LISTING_SCHEMA)
        self.places = self.table(
            "places", exports.PLACES_SCHEMA, exports.first_by_source
        )
        self.quarantine = self.table("quarantine", exports.REJECTS_SCHEMA)

    def arrivals(self, input_folder: str) -> DataFrame:
        """Return a stream of the archives in a folder. Each archive name is ingested once, regardless of file age."""
        return read_archive_stream(self.spark, input_folder)

    def settings(self) -> dict[str, str]:
        # Without this, catching up after a crash would only replay the unfinished batch.
        return {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the set of new archives first, since a replayed batch may list more files than the original attempt.
        new_archives = self.seen.commit(
            batch_id, batch.join(self.seen.read(), "archive_name", "anti")
        )
        listings = exports.read_listings(new_archives)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.commit(batch_id, exports.get_rejects(listings)),
            lambda: self.places.commit(batch_id, exports.deduplicate_places(listings)),
        )

    def read(self) -> DataFrame:
        return self.places.read()


class PageMenus(StreamJob):
    """Maintains the menu from the latest capture of each URL in ``site_pages``.

    A capture that failed or has no items is stored with an empty menu as a tombstone. This deletes
    the page's items and prevents a late-arriving older capture from restoring them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: MenuRules | None = None
    ):
        super().__init__(spark, folder)
        self.rules = rules or MenuRules()
        self.menus = self.table(
            "menus", f"url string, {_CAPTURE_ORDER_SCHEMA}, menu {MENU_TYPE}", latest
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.menus.commit(
            batch_id,
            current_pages(
                batch, partial(with_menu, rules=self.rules), may_contain_price("body")
            ),
        )

    def read(self) -> DataFrame:
        return explode_menu(self.menus.read(), "url", "capture_id")


class SchoolDirectory(StreamJob):
    """Maintains the full school directory from ``map_responses``. Locations and curated schools are static inputs."""

    def __init__(self, job: SchoolJob, folder: str):
        super().__init__(job.tables.spark, folder)
        self.requests = maps.build_geocode_requests(
            job.tables["locations"], job.geocoder_endpoint
        )
        self.curated = job.tables["curated_schools"].selectExpr(
            "row_pos", *schools.coalesce_to_empty(DIRECTORY_COLUMNS)
        )
        self.geocodes = self.table(
            "geocodes",
            f"url string, {_CAPTURE_ORDER_SCHEMA}, location_name string, loc_pos bigint, area_id bigint",
            latest,
        )
        self.areas = self.table(
            "areas",
            f"area_id bigint, {_CAPTURE_ORDER_SCHEMA}",
            lambda df: latest(df, ["area_id"]),
        )
        self.schools = self.table(
            "schools", schools.AREA_SCHOOLS_SCHEMA, self._of_latest_captures
        )
        self.directory = self.upserted_table(
            "directory", _build_string_schema(*DIRECTORY_COLUMNS, "origin"), SCHOOL_KEY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log = IndexedLog.of(batch)
        geocodes, areas = run_concurrently(
            self.spark,
            lambda: self.geocodes.commit(
                batch_id,
                self.requests.join(maps.get_latest_geocoder_responses(log), "url"),
            ),
            lambda: self._commit_areas(log, batch_id),
        )
        affected_keys = self._keys_touched(geocodes, areas)
        if batch_id == 0:
            affected_keys = affected_keys.union(self.curated.select(*SCHOOL_KEY))
        affected_keys = materialize(affected_keys.distinct())
        school_names = affected_keys.select("school").distinct()
        curated, map_schools = (
            skew_join(df, school_names, ["school"], "semi")
            for df in (self.curated, self.schools.unmerged())
        )
        merged = schools.merge_directory(
            curated,
            schools.candidates(
                self.geocodes.read(), self._of_latest_captures(map_schools)
            ),
        )
        # An unmatched key is stored with a null origin, a tombstone that deletes the school.
        changes = affected_keys.join(merged, list(SCHOOL_KEY), "left")
        self.directory.commit(
            batch_id, changes.selectExpr("*", f"{batch_id}L AS batch_id")
        )

    def read(self) -> DataFrame:
        if self.directory.next_version() == 0:
            return first_per_key(self.curated, SCHOOL_KEY, ["row_pos"]).select(
                *DIRECTORY_COLUMNS
            )
        return (
            self.directory.read().where("origin IS NOT NULL").select(*DIRECTORY_COLUMNS)
        )

    def _commit_areas(self, log: IndexedLog, batch_id: int) -> DataFrame:
        """Commit schools before areas, so a snapshot of the schools still includes the rows this batch replaces."""
        self.schools.commit(
            batch_id,
            schools.extract_area_schools(
                maps.elements(maps.get_latest_area_responses(log))
            ),
        )
        return self.areas.commit(batch_id, maps.get_latest_area_entries(log))

    def _of_latest_captures(self, df: DataFrame) -> DataFrame:
        return skew_join(
            df, self.areas.read().select("capture_id"), ["capture_id"], "semi"
        )

    def _keys_touched(self, new_geocodes: DataFrame, new_areas: DataFrame) -> DataFrame:
        """Return the keys of schools previously or currently listed for this batch's locations and areas."""
        stored_geocodes = self.geocodes.unmerged()
        url_matches = stored_geocodes.join(new_geocodes, "url", "semi")
        area_matches = skew_join(
            stored_geocodes, new_areas.select("area_id"), ["area_id"], "semi"
        )
        affected_locations = (
            url_matches.unionByName(area_matches)
            .select("location_name", "area_id")
            .distinct()
        )
        listings = skew_join(
            self.schools.unmerged(), affected_locations, ["area_id"], "inner"
        )
        return listings.selectExpr("school", f"{schools.CITY} AS city")


class OrderingLinks(StreamJob):
    """Maintains the published ordering links from ``search_pages`` and ``link_probes``. Places are a static input.

    Both streams feed one query, so there is one checkpoint and one writer however they interleave.
    Links are upserted by place and platform; an empty link is a tombstone that deletes the previous one.
    """

    def __init__(self, job: Enricher, places: DataFrame, folder: str):
        super().__init__(job.tables.spark, folder)
        self.job, self.places = job, places
        probe_type = "struct<fetched_at: timestamp, capture_id: bigint, status: int>"
        self.requests = self.table(
            "requests",
            _build_string_schema("place_id", "shop_name", *search.SEARCH_KEY),
        )
        self.choices = self.table(
            "choices",
            f"{_build_string_schema(*search.SEARCH_KEY, 'link')}, {_CAPTURE_ORDER_SCHEMA}",
            lambda df: latest(df, search.SEARCH_KEY),
        )
        self.probes = self.table(
            "probes",
            f"url string, last_head {probe_type}, last_get {probe_type}",
            lambda df: aggregate(
                df, ["url"], "max(last_head) AS last_head", "max(last_get) AS last_get"
            ),
        )
        self.links = self.upserted_table(
            "links",
            _build_string_schema("place_id", "platform", "shop_name", "link"),
            ["place_id", "platform"],
        )

    def prepare(self, search_pages: DataFrame, link_probes: DataFrame) -> DataFrame:
        if self.requests.next_version() == 0:
            self._store_standing_rows()
        return search_pages.selectExpr("*", "true AS is_search").unionByName(
            link_probes.selectExpr("*", "false AS is_search"), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        searches = batch.where("is_search")
        new_choices, new_probes = run_concurrently(
            self.spark,
            lambda: self.choices.commit(
                batch_id, self.job.link_choices(None, PUBLISHED_PLATFORMS, searches)
            ),
            lambda: self.probes.commit(
                batch_id, probes.get_latest_probes(batch.where("NOT is_search"))
            ),
        )
        join_key = list(search.SEARCH_KEY)
        reprobed = skew_join(
            self.choices.unmerged(),
            new_probes.selectExpr("url AS link"),
            ["link"],
            "semi",
        )
        affected_keys = materialize(
            new_choices.select(*join_key).union(reprobed.select(*join_key)).distinct()
        )
        choices = materialize(self.choices.read_keys(affected_keys))
        probe_states = self.probes.read_keys(
            choices.selectExpr("link AS url").distinct()
        )
        checked = skew_join(
            choices,
            probe_states.selectExpr("url AS link", f"{probes.IS_VALID} AS is_valid"),
            ["link"],
        )
        updates = skew_join(
            skew_join(self.requests.read(), affected_keys, join_key, "semi"),
            checked,
            join_key,
            "inner",
        )
        self._store_links(
            batch_id + 1,
            updates.selectExpr("* EXCEPT (link)", "IF(is_valid, link, '') AS link"),
        )

    def read(self) -> DataFrame:
        pivot_exprs = (
            f"max(IF(platform = '{name}', link, '')) AS {column}"
            for name, column in zip(PUBLISHED_PLATFORMS, PUBLISHED_LINKS)
        )
        return aggregate(
            self.links.read().where("link != ''"),
            ["place_id", "shop_name"],
            *pivot_exprs,
        )

    def _store_standing_rows(self) -> None:
        """Commit links for overridden places up front and precompute search requests for the remaining places."""
        places = self.job.with_rule_pos(self.places)
        overridden = skew_join(
            places,
            overrides.get_rule_contents(self.job.tables["name_overrides"]),
            ["rule_pos"],
            "inner",
        )
        pairs = comma_separated(
            f"'{name}', {column}"
            for name, column in zip(PUBLISHED_PLATFORMS, PUBLISHED_LINKS)
        )
        self._store_links(
            0,
            overridden.selectExpr(
                "*", f"stack({len(PUBLISHED_LINKS)}, {pairs}) AS (platform, link)"
            ),
        )
        lookup_places = places.where(overrides.NEEDS_LOOKUP)
        self.requests.commit(
            0,
            search.search_requests(
                lookup_places, PUBLISHED_PLATFORMS, self.job.search_endpoint
            ),
        )

    def _store_links(self, version: int, df: DataFrame) -> None:
        self.links.commit(version, df.selectExpr("*", f"{version}L AS batch_id"))
