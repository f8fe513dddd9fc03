"""Restaurant listing jobs: ingest zipped exports, clean the feed and maintain the places table."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.sql import comma_separated
from placeflow.operators import export_repair, exports, place_matching, places
from placeflow.operators.place_matching import COORDINATE_COLUMNS
from placeflow.operators.places import PLACE_COLUMNS
from placeflow.plans.schools import school_candidates
from placeflow.relational.keyed import last_per_key
from placeflow.sources.archives import (
    check_members,
    read_archive_folder,
    read_members,
    unpack,
)
from placeflow.sources.tables import Tables
from placeflow.storage.published import Output
from placeflow.storage.scratch import materialize, scratch_scope
from placeflow.storage.versioned import VersionedTable

QUARANTINE = "quarantine"


def ingest_archives(archives: DataFrame, output: Output) -> DataFrame:
    """Write the deduplicated ``places`` from the archives and a ``quarantine`` table of rejected inputs."""
    with scratch_scope(output.spark):
        listings = exports.read_listings(archives)
        tables = {
            "places": exports.deduplicate_places(listings),
            QUARANTINE: exports.get_rejects(listings),
        }
        return output.replace_tables(tables)["places"]


def write_manifest(folder: str, output: Output) -> DataFrame:
    """Write a ``manifest`` of every file in an export folder, so that no export is silently dropped."""
    with scratch_scope(output.spark):
        archives = materialize(read_archive_folder(output.spark, folder))
        return output.replace_table("manifest", exports.manifest(archives))


def repair_exports(
    archives: DataFrame, known_places: DataFrame, output: Output
) -> DataFrame:
    """Infer column mappings from values, then write each file's ``column_choices`` and the ``repaired_places``."""
    with scratch_scope(output.spark), output.bundle() as staging:
        chunks = read_members(archives).where("error IS NULL")
        column_mapping = export_repair.resolve_column_mapping(
            chunks, export_repair.score_column_candidates(chunks, known_places)
        )
        mapped_by_values = export_repair.apply_column_mapping(
            chunks, staging.replace_table("column_choices", column_mapping)
        )
        mapped_by_headers = exports.extract_listings(
            exports.with_role_positions(chunks)
        )
        repaired = export_repair.with_repair_status(
            exports.deduplicate_places(mapped_by_values),
            exports.deduplicate_places(mapped_by_headers),
        )
        return staging.replace_table("repaired_places", repaired)


class PlaceStore:
    """A versioned places table that supports upserts. An incoming row replaces the entire stored row."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = comma_separated(
            [
                *(f"{column} string" for column in PLACE_COLUMNS),
                "change_kind string",
                "delivery bigint",
            ]
        )
        self._table = VersionedTable(
            spark,
            folder,
            schema,
            lambda df: last_per_key(df, ["place_id"], ["delivery"]),
        )

    def upsert(self, updates: DataFrame) -> None:
        """Atomically upsert places, which must have unique ids. An interrupted write commits nothing."""
        version = self._table.next_version()
        changes = places.classify_upserts(self._table.read(), updates)
        self._table.commit(version, changes.selectExpr("*", f"{version}L AS delivery"))

    def read(self) -> DataFrame:
        """Return every place with its ``change_kind`` from the latest upsert, or ``retained`` if not in that batch."""
        change_kind_expr = f"IF(delivery = {self._table.next_version() - 1}, change_kind, 'retained') AS change_kind"
        return self._table.read().selectExpr(*PLACE_COLUMNS, change_kind_expr)


def places_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the places from the feed, followed by those from the zipped exports."""
    tables = Tables(spark, data_dir)
    store = PlaceStore(spark, f"{Output.at(spark, output).folder}/stored_places")
    store.upsert(places.deduplicate(tables["place_rows"]))
    store.upsert(
        exports.deduplicate_places(exports.read_listings(tables["place_archives"]))
    )
    return store.read()


def zip_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CSV and JSON files from all valid archives."""
    members = unpack(Tables(spark, data_dir)["place_archives"])
    return members.selectExpr(
        "archive_name",
        "member_name",
        "kind",
        "bigint(length(member_bytes)) AS size_bytes",
        "member_bytes",
    )


def csv_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every zipped CSV file as raw text, keeping the original headers."""
    return exports.records(Tables(spark, data_dir)["place_archives"], "csv")


def json_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every zipped JSON array or JSON Lines file as raw text, keeping the original keys."""
    return exports.records(Tables(spark, data_dir)["place_archives"], "json")


def header_role_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export file's columns to id, name, address, city, state and website."""
    members = check_members(Tables(spark, data_dir)["place_archives"]).where(
        "error IS NULL"
    )
    return exports.with_role_positions(
        members.select("archive_name", "member_name", "headers")
    )


def export_column_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover and correct exported places by matching column values against the feed to infer column mappings."""
    tables = Tables(spark, data_dir)
    return repair_exports(
        tables["place_archives"],
        places.deduplicate(tables["place_rows"]),
        Output.at(spark, output),
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the archives and files that ingestion skips, with the rejection reason."""
    validated = exports.validate_members(Tables(spark, data_dir)["place_archives"])
    return Output.at(spark, output).replace_table(
        QUARANTINE, exports.get_rejects(validated)
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected files and the invalid, duplicate and retained records per archive."""
    archives = Tables(spark, data_dir)["place_archives"]
    return exports.reconcile(archives, exports.read_listings(archives))


def place_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first cleaned listing for each place."""
    return places.deduplicate(Tables(spark, data_dir)["place_rows"]).selectExpr(
        *PLACE_COLUMNS, "row_pos"
    )


def place_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field conflicts between duplicate listings of a place, which deduplication would hide."""
    return places.find_field_conflicts(Tables(spark, data_dir)["place_rows"])


def place_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate listings into one golden record per place, using the latest available value of each field."""
    return places.build_golden_records(Tables(spark, data_dir)["place_rows"])


def place_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of places within 100 metres whose names have an edit distance of at most three."""
    return place_matching.find_near_duplicates(
        places.deduplicate(Tables(spark, data_dir)["place_rows"], *COORDINATE_COLUMNS)
    )


def place_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster place ids into businesses by transitive matches on phone, or on name and address."""
    return place_matching.cluster_entities(
        places.deduplicate(Tables(spark, data_dir)["place_rows"], "phone")
    )


def restaurants_near_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurants within one kilometre of each OSM school and identify the nearest."""
    restaurants = places.deduplicate(
        Tables(spark, data_dir)["place_rows"], *COORDINATE_COLUMNS
    )
    return place_matching.count_places_near_schools(
        school_candidates(spark, data_dir), restaurants
    )
