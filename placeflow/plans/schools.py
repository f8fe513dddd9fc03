"""Jobs that build, publish and audit the school directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.sql import comma_separated, quote, string_array_literal
from placeflow.operators import maps, probes, school_audits, schools
from placeflow.operators.captures import IndexedLog
from placeflow.operators.schools import (
    DIRECTORY_COLUMNS,
    SCHOOL_KEY,
    SCHOOLS_PER_LOCATION,
)
from placeflow.plans.sheets import MISSING_DATA_REPORT, SCHOOLS
from placeflow.sources.tables import Tables
from placeflow.storage.published import Output, SheetSpec
from placeflow.storage.scratch import materialize, scratch_scope
from placeflow.storage.versioned import VersionedTable
from placeflow.stores.captures import CaptureStore
from placeflow.stores.elements import ElementStore


@dataclass
class SchoolJob:
    """The school job's steps, bound to one set of input tables. A ``limit`` of None includes all schools.

    Only responses for the listed locations' areas are parsed. If ``store`` is set, responses are read from it
    instead of ``tables``, and the parsed elements are cached alongside them for later runs.
    """

    tables: Tables
    geocoder_endpoint: str = maps.GEOCODER_ENDPOINT
    store: CaptureStore | None = None

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "SchoolJob":
        return cls(Tables(spark, data_dir))

    def log(self) -> IndexedLog:
        return (
            self.store.log("map_responses")
            if self.store
            else IndexedLog.of(self.tables["map_responses"])
        )

    def geocoded(self) -> DataFrame:
        return maps.geocode(
            self.tables["locations"], self.log(), self.geocoder_endpoint
        )

    def elements(self, areas: DataFrame | None = None) -> DataFrame:
        """Return the OSM elements for each ``area_id`` in ``areas``, or for all areas by default."""
        if self.store:
            element_store = ElementStore(
                Output(self.tables.spark, f"{self.store.output.folder}/elements")
            )
            return element_store.elements(self.log(), areas)
        return maps.elements(maps.get_latest_area_responses(self.log(), areas))

    def candidates(self, limit: int | None = None) -> DataFrame:
        geocoded = materialize(
            self.geocoded().select("area_id", "location_name", "loc_pos")
        )
        return schools.candidates(
            geocoded, schools.extract_area_schools(self.elements(geocoded), limit)
        )

    def directory(self, limit: int | None = None) -> DataFrame:
        return schools.merge_directory(
            self.tables["curated_schools"], self.candidates(limit)
        )

    def report(self, limit: int | None = None) -> DataFrame:
        return schools.merge_report(
            self.tables["curated_report"],
            self.tables["locations"],
            materialize(self.candidates(limit)),
        )

    def publish(
        self, output: Output, limit: int | None = SCHOOLS_PER_LOCATION
    ) -> DataFrame:
        """Publish the directory and report in one pass over the OSM data; return the loaded and saved row counts."""
        curated = {
            SCHOOLS: self.tables["curated_schools"],
            MISSING_DATA_REPORT: self.tables["curated_report"],
        }
        with scratch_scope(self.tables.spark):
            candidates = materialize(self.candidates(limit))
            directory = schools.merge_directory(curated[SCHOOLS], candidates)
            report = schools.merge_report(
                curated[MISSING_DATA_REPORT], self.tables["locations"], candidates
            )
            output.publish({SCHOOLS: directory, MISSING_DATA_REPORT: report})
        directory_counts, report_counts = (
            _count_sheet_rows(sheet, df, output.read_as_stored(sheet))
            for sheet, df in curated.items()
        )
        return directory_counts.union(report_counts)

    def refresh(self, folder: str) -> DataFrame:
        """Append new schools to the directory stored in ``folder``, and return the updated directory.

        Existing rows are never updated or rewritten; ``added_in_run`` is the 1-based run number.
        """
        schema = comma_separated(
            [*(f"{column} string" for column in DIRECTORY_COLUMNS), "added_in_run int"]
        )
        table = VersionedTable(self.tables.spark, folder, schema)
        version = table.next_version()
        new_schools = self.directory().join(table.read(), list(SCHOOL_KEY), "anti")
        table.commit(
            version,
            new_schools.selectExpr(
                *DIRECTORY_COLUMNS, f"{version + 1} AS added_in_run"
            ),
        )
        return table.read()


def _count_sheet_rows(
    sheet: SheetSpec, loaded: DataFrame, saved: DataFrame
) -> DataFrame:
    def count_rows(stage: str, df: DataFrame, headers: list[str]) -> DataFrame:
        label_exprs = (f"'{stage}' AS stage", f"{quote(sheet.name)} AS table_name")
        return df.selectExpr(
            *label_exprs,
            "count(*) AS row_count",
            f"{string_array_literal(headers)} AS headers",
        )

    return count_rows("loaded", loaded, []).union(
        count_rows("saved", saved, saved.columns)
    )


def school_run_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full school job: publish both tables and return the loaded and saved row counts."""
    return SchoolJob.over(spark, data_dir).publish(Output.at(spark, output))


def school_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the curated schools together with the first ten OSM schools per location."""
    directory = SchoolJob.over(spark, data_dir).directory(SCHOOLS_PER_LOCATION)
    return Output.at(spark, output).replace_sheet(SCHOOLS, directory)


def school_missing_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the curated report plus schools with missing contact details and locations with no schools."""
    report = SchoolJob.over(spark, data_dir).report(SCHOOLS_PER_LOCATION)
    return Output.at(spark, output).replace_sheet(MISSING_DATA_REPORT, report)


def school_directory_complete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full school directory, with no per-location limit, including the source of each row."""
    return Output.at(spark, output).replace_table(
        "school_directory", SchoolJob.over(spark, data_dir).directory()
    )


def geocode_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each location name to an OSM area, using the first candidate in its latest geocoder response."""
    return (
        SchoolJob.over(spark, data_dir)
        .geocoded()
        .select("location_name", "loc_pos", "capture_id", "area_id")
    )


def osm_element_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element in each area's latest response, with its position and its tags sorted by key."""
    elements = SchoolJob.over(spark, data_dir).elements()
    return elements.selectExpr(
        "* EXCEPT (fetched_at, capture_id, area_usable, tags)",
        "sort_array(map_entries(tags)) AS tags",
    )


def osm_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile OSM school tags to show which are populated and which the directory does not use."""
    return maps.profile_tags(SchoolJob.over(spark, data_dir).elements())


def osm_element_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect OSM elements added, removed or retagged between consecutive captures of each area."""
    return maps.detect_element_changes(Tables(spark, data_dir)["map_responses"])


def school_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every named school in each location as a directory row, before any limit or merge."""
    return SchoolJob.over(spark, data_dir).candidates()


def empty_location_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose why a location returned no schools, so that the right request can be retried."""
    job = SchoolJob.over(spark, data_dir)
    geocoded = materialize(job.geocoded())
    return school_audits.find_empty_locations(
        geocoded, maps.get_latest_area_responses(job.log(), geocoded)
    )


def school_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up contact detail completeness for OSM schools by location and category."""
    return school_audits.compute_coverage(school_candidates(spark, data_dir))


def school_campus_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster OSM buildings with the same name and location into campuses, transitively linking those within 200 metres."""
    return school_audits.cluster_campuses(school_candidates(spark, data_dir))


def curated_school_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated school fields that OSM data could fill or conflicts with; the merge never updates curated rows."""
    job = SchoolJob.over(spark, data_dir)
    return school_audits.detect_drift(job.tables["curated_schools"], job.candidates())


def school_report_retire(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check each curated report entry against OSM data, and write a copy without the resolved entries."""
    job = SchoolJob.over(spark, data_dir)
    target = Output.at(spark, output)
    report_with_status = target.replace_table(
        "report_verdicts",
        school_audits.with_resolution_status(
            job.tables["curated_report"], job.candidates()
        ),
    )
    target.replace_table(
        "remaining_report",
        report_with_status.where("verdict != 'resolved'").drop("verdict"),
    )
    return report_with_status.drop("reason")


def school_website_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each school's website is reachable, which the ``Verified`` status does not guarantee."""
    job = SchoolJob.over(spark, data_dir)
    return school_audits.check_websites(
        job.directory(), probes.validate(job.tables["link_probes"])
    )


def school_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% stratified sample of the full directory for manual review."""
    return school_audits.stratified_sample(SchoolJob.over(spark, data_dir).directory())
