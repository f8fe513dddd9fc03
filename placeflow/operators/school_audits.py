"""Data quality checks for the school directory: missing data, drift and duplicates."""

from pyspark.sql import DataFrame

from placeflow.functions.geo import is_valid_position
from placeflow.functions.sql import comma_separated, string_array_literal
from placeflow.functions.text import strip
from placeflow.functions.urls import ensure_scheme
from placeflow.operators.maps import elements
from placeflow.operators.schools import (
    ALL_FIELDS,
    CONTACT_LABELS,
    NO_SCHOOL,
    REPORT_COLUMNS,
    SCHOOL_KEY,
    coalesce_to_empty,
    is_named_amenity,
)
from placeflow.relational.graph import with_clusters
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import (
    aggregate,
    first_per_key,
    aggregate_with_subtotals,
)
from placeflow.relational.sequences import Ordering, with_running_total
from placeflow.relational.spatial import aggregate_within_radius
from placeflow.storage.scratch import materialize


def find_empty_locations(geocoded: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the locations with no schools, with the first failing pipeline step as the ``cause``."""
    cause_expr = """CASE
        WHEN geocode_usable IS NULL THEN 'geocode_uncaptured'
        WHEN NOT geocode_usable THEN 'geocode_failed'
        WHEN area_id IS NULL THEN 'not_resolved'
        WHEN area_usable IS NULL THEN 'area_uncaptured'
        WHEN NOT area_usable THEN 'area_failed'
        ELSE 'no_named_school' END"""
    area_counts = aggregate(
        elements(responses, keep_empty=True),
        ["area_id", "area_usable"],
        f"count_if({is_named_amenity()}) AS schools",
    )
    locations = skew_join(geocoded, area_counts, ["area_id"], costly_rows=True)
    return locations.where("coalesce(schools, 0) = 0").selectExpr(
        "location_name", "area_id", f"{cause_expr} AS cause"
    )


def compute_coverage(map_schools: DataFrame) -> DataFrame:
    """Count the schools with each contact field populated, by location and category, with all subtotals."""
    grouping_sets = {
        "location_category": ["location_name", "category"],
        "location": ["location_name"],
        "category": ["category"],
    }
    count_exprs = {
        "schools": "1",
        **{f"with_{column}": f"{column} != ''" for column in CONTACT_LABELS},
        "verified": "verification_status = 'Verified'",
    }
    return aggregate_with_subtotals(map_schools, grouping_sets, count_exprs).selectExpr(
        "*", "try_divide(verified, schools) AS verified_share"
    )


def detect_drift(curated: DataFrame, map_schools: DataFrame) -> DataFrame:
    """Return the curated contact fields that differ from the map data or could be backfilled from it."""
    curated_rows = curated.selectExpr(
        *coalesce_to_empty([*SCHOOL_KEY, *CONTACT_LABELS]), "row_pos"
    )
    map_rows = map_schools.selectExpr(
        *SCHOOL_KEY,
        "loc_pos",
        "el_pos",
        f"struct({comma_separated(CONTACT_LABELS)}) AS on_map",
    )
    joined = first_per_key(curated_rows, SCHOOL_KEY, ["row_pos"]).join(
        first_per_key(map_rows, SCHOOL_KEY, ["loc_pos", "el_pos"]), list(SCHOOL_KEY)
    )
    stack_args = comma_separated(
        f"'{column}', {column}, on_map.{column}" for column in CONTACT_LABELS
    )
    return (
        joined.selectExpr(
            *SCHOOL_KEY,
            f"stack({len(CONTACT_LABELS)}, {stack_args}) AS (field_name, curated_value, map_value)",
        )
        .where("map_value NOT IN ('', curated_value)")
        .selectExpr("*", "IF(curated_value = '', 'fillable', 'differs') AS finding")
    )


def with_resolution_status(
    curated_report: DataFrame, map_schools: DataFrame
) -> DataFrame:
    """Add a ``verdict`` (resolved, open or unknown) to each curated report entry, based on current map data.

    A school-level entry is resolved once the school's first record has all the fields reported missing.
    A location-level entry is resolved once the location has any school.
    """
    populated_labels = comma_separated(
        f"IF({column} != '', '{label}', NULL)"
        for column, label in CONTACT_LABELS.items()
    )
    # Schools from the map always have a name, so an empty subject is a safe sentinel for the location itself.
    subjects = map_schools.selectExpr(
        "location_name",
        "explode(array(school, '')) AS subject",
        "el_pos",
        f"array({populated_labels}) AS filled",
    )
    is_location_entry = (
        f"school_name = '{NO_SCHOOL}' AND missing_fields = '{ALL_FIELDS}'"
    )
    entries = curated_report.selectExpr(
        "row_pos", *coalesce_to_empty(REPORT_COLUMNS)
    ).selectExpr(
        "*", f"IF({is_location_entry}, '', nullif(school_name, '')) AS subject"
    )
    join_keys = ["location_name", "subject"]
    missing_labels = "split(missing_fields, ', ')"
    verdict_expr = f"""CASE
        WHEN {is_location_entry} THEN IF(filled IS NULL, 'open', 'resolved')
        WHEN filled IS NULL OR size(array_except({missing_labels}, {string_array_literal(CONTACT_LABELS.values())})) > 0 THEN 'unknown'
        WHEN size(array_except({missing_labels}, filled)) = 0 THEN 'resolved'
        ELSE 'open' END"""
    joined = skew_join(
        entries, first_per_key(subjects, join_keys, ["el_pos"]), join_keys
    )
    return joined.selectExpr("row_pos", *REPORT_COLUMNS, f"{verdict_expr} AS verdict")


def check_websites(directory: DataFrame, validation: DataFrame) -> DataFrame:
    """Classify each school's website as valid, invalid or unprobed from the link probe results."""
    sites = directory.where("website != ''").selectExpr(
        *SCHOOL_KEY, "verification_status", f"{ensure_scheme('website')} AS url"
    )
    return skew_join(
        sites, validation.select("url", "is_valid"), ["url"], costly_rows=True
    ).selectExpr(
        *SCHOOL_KEY,
        "verification_status",
        "url",
        "CASE is_valid WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'unprobed' END AS link_state",
    )


def stratified_sample(directory: DataFrame, one_in_n: int = 20) -> DataFrame:
    """Sample one in N schools per origin, category and status, with at least one per stratum.

    Rows are ranked by a hash of the school key, so the sample is deterministic for a given directory.
    """
    stratum_columns = ["origin", "category", "verification_status"]
    hashed = directory.selectExpr(
        *SCHOOL_KEY, *stratum_columns, "sha2(concat(school, '|', city), 256) AS lot"
    )
    ordering = Ordering(stratum_columns, ["lot", "school"], "left(lot, 3)")
    ranked = with_running_total(hashed, ordering, "1", "draw_pos", "stratum_size")
    return ranked.where(f"(draw_pos - 1) * {one_in_n} < stratum_size").select(
        *SCHOOL_KEY, *stratum_columns, "stratum_size", "draw_pos"
    )


def cluster_campuses(
    map_schools: DataFrame, radius_m: float = 200, cell_capacity: int = 32
) -> DataFrame:
    """Cluster each location's same-name schools into connected components, linking pairs within ``radius_m``."""
    group_keys = ["location_name", "name"]
    point_keys = [*group_keys, "latitude", "longitude"]
    nodes = materialize(
        map_schools.selectExpr(
            "location_name",
            "el_pos",
            "school",
            "latitude",
            "longitude",
            f"{strip('lower(school)')} AS name",
            "concat(el_pos, ' ', location_name) AS node",
        )
    )
    candidates = nodes.where(f"name != '' AND {is_valid_position()}")
    duplicate_names = (
        aggregate(candidates, group_keys, "count(*) AS size")
        .where("size > 1")
        .select(*group_keys)
    )
    candidates = skew_join(candidates, duplicate_names, group_keys, "semi")
    points = materialize(
        aggregate(candidates, point_keys, "min(node) AS point_id", "count(*) AS weight")
    )
    neighbors = aggregate_within_radius(
        points.selectExpr(*point_keys, "point_id AS node"),
        points,
        radius_m,
        group_keys,
        cell_capacity=cell_capacity,
    )
    colocated = skew_join(candidates, points, point_keys, "inner")
    edges = neighbors.select("node", "point_id").union(
        colocated.select("node", "point_id")
    )
    clustered = with_clusters(
        nodes, edges.toDF("source", "target").where("source != target"), "el_pos"
    )
    return clustered.selectExpr(
        "location_name",
        "el_pos",
        "school",
        "cluster_first AS campus_pos",
        "cluster_size AS campus_size",
    )
