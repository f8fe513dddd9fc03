"""Build the school directory and its missing-data report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated, quote
from placeflow.functions.text import join_non_empty
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import first_per_key, top_n_per_key

SCHOOLS_PER_LOCATION = 10
SCHOOL_KEY = ("school", "city")
DIRECTORY_COLUMNS = (
    *SCHOOL_KEY,
    "category",
    "website",
    "description",
    "verification_status",
    "address",
    "phone",
)
REPORT_KEY = ("location_name", "school_name", "missing_fields")
REPORT_COLUMNS = (*REPORT_KEY, "reason")

# Labels used in the published tables.
PUBLIC, PRIVATE, OTHER = CATEGORIES = ("Public Schools", "Private Schools", "Schools")
CONTACT_LABELS = {"website": "Website", "phone": "Phone", "address": "Address"}
NO_SCHOOL, ALL_FIELDS = "N/A", "All"
REASON_INCOMPLETE = "Data not provided by OpenStreetMap"
REASON_NO_SCHOOLS = "No schools found for location or location not resolved."

# Columns read directly from a single OpenStreetMap tag.
_PLAIN_TAGS = {
    "school": "name",
    "website": "website",
    "description": "description",
    "number": "addr:housenumber",
    "street": "addr:street",
    "postcode": "addr:postcode",
}
CITY = "coalesce(tagged_city, location_name)"
AREA_SCHOOLS_SCHEMA = (
    "area_id bigint, capture_id bigint, el_pos int, latitude double, longitude double, "
    + comma_separated(
        f"{column} string" for column in (*_PLAIN_TAGS, "phone", "tagged_city")
    )
)


def infer_category(name_expr: str) -> str:
    """Return a SQL expression that infers the category from keywords in the name, including substring matches."""
    return f"""CASE WHEN {name_expr} RLIKE '(?i)private' THEN '{PRIVATE}'
        WHEN {name_expr} RLIKE '(?i)public|high school' THEN '{PUBLIC}'
        ELSE '{OTHER}' END"""


def is_named_amenity(amenity: str = "school") -> str:
    """Return a SQL predicate matching named map elements of this amenity type. Whitespace-only names count."""
    return f"el_type IN ('node', 'way', 'relation') AND tags['amenity'] = {quote(amenity)} AND tags['name'] != ''"


def extract_area_schools(
    elements: DataFrame, limit: int | None = None, amenity: str = "school"
) -> DataFrame:
    """Return each area's named schools, optionally only the first ``limit``, with tags flattened into columns.

    Fallbacks apply only when a tag is absent, not when it is present but empty. ``tagged_city`` is
    therefore null exactly when the city should fall back to the location name.
    """

    def tag_or_empty(key: str) -> str:
        return f"coalesce(tags['{key}'], '')"

    schools = elements.where(is_named_amenity(amenity)).selectExpr(
        "area_id",
        "capture_id",
        "el_pos",
        "latitude",
        "longitude",
        *(f"{tag_or_empty(key)} AS {column}" for column, key in _PLAIN_TAGS.items()),
        f"IF(map_contains_key(tags, 'phone'), {tag_or_empty('phone')}, {tag_or_empty('contact:phone')}) AS phone",
        f"IF(map_contains_key(tags, 'addr:city'), {tag_or_empty('addr:city')}, NULL) AS tagged_city",
    )
    return (
        schools
        if limit is None
        else top_n_per_key(schools, ["area_id"], "el_pos", limit, "rank").drop("rank")
    )


def candidates(geocoded: DataFrame, schools: DataFrame) -> DataFrame:
    """Join locations to the ``extract_area_schools`` output by area, giving one directory row per pair."""
    locations = geocoded.select("area_id", "location_name", "loc_pos")
    joined = skew_join(schools, locations, ["area_id"], "inner", costly_rows=True)
    return joined.selectExpr(
        "location_name",
        "el_pos",
        "loc_pos",
        "school",
        f"{CITY} AS city",
        f"{infer_category('school')} AS category",
        "website",
        f"IF(description = '', concat('School in ', {CITY}), description) AS description",
        "IF(website != '' AND phone != '', 'Verified', 'Unverified') AS verification_status",
        f"{join_non_empty(', ', 'number', 'street', CITY, 'postcode')} AS address",
        "phone",
        "latitude",
        "longitude",
    )


def coalesce_to_empty(columns: Sequence[str]) -> list[str]:
    """Return select expressions that replace nulls in a curated table's columns with empty strings."""
    return [f"coalesce({column}, '') AS {column}" for column in columns]


def merge_directory(curated: DataFrame, map_schools: DataFrame) -> DataFrame:
    """Merge and deduplicate by school and city, keeping the first curated row, or else the first map row.

    Rows are kept whole. ``origin`` records the source, and ``copies`` counts the rows that shared the key.
    """
    curated_rows = curated.selectExpr(
        *coalesce_to_empty(DIRECTORY_COLUMNS),
        "false AS from_map",
        "row_pos AS list_pos",
        "0 AS el_pos",
    )
    map_rows = map_schools.selectExpr(
        *DIRECTORY_COLUMNS, "true AS from_map", "loc_pos AS list_pos", "el_pos"
    )
    deduplicated = first_per_key(
        curated_rows.unionByName(map_rows),
        SCHOOL_KEY,
        ["from_map", "list_pos", "el_pos"],
        "count(*) AS copies",
    )
    return deduplicated.selectExpr(
        *DIRECTORY_COLUMNS, "IF(from_map, 'map', 'curated') AS origin", "copies"
    )


def merge_report(
    curated: DataFrame, locations: DataFrame, map_schools: DataFrame
) -> DataFrame:
    """Add incomplete schools and locations with no schools to the curated report. Reads ``map_schools`` twice."""
    missing_labels = comma_separated(
        f"IF({column} = '', '{label}', NULL)"
        for column, label in CONTACT_LABELS.items()
    )
    incomplete_schools = map_schools.selectExpr(
        "location_name",
        "school AS school_name",
        f"concat_ws(', ', {missing_labels}) AS missing_fields",
        f"'{REASON_INCOMPLETE}' AS reason",
    ).where("missing_fields != ''")
    empty_locations = (
        locations.select("location_name")
        .distinct()
        .join(map_schools.select("location_name").distinct(), "location_name", "anti")
    )
    new_entries = incomplete_schools.union(
        empty_locations.selectExpr(
            "location_name", *map(quote, (NO_SCHOOL, ALL_FIELDS, REASON_NO_SCHOOLS))
        )
    )
    curated_entries = curated.selectExpr(
        *coalesce_to_empty(REPORT_COLUMNS), "false AS from_map", "row_pos"
    )
    entries = curated_entries.unionByName(
        new_entries.selectExpr("*", "true AS from_map", "0L AS row_pos")
    )
    return first_per_key(entries, REPORT_KEY, ["from_map", "row_pos"]).select(
        *REPORT_COLUMNS
    )
