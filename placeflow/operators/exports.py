"""Extract deduplicated places from the parsed members of zipped exports, each with its own headers."""

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated, evaluate_once
from placeflow.functions.text import clean_field
from placeflow.operators.places import HAS_REQUIRED_FIELDS, PLACE_COLUMNS
from placeflow.relational.keyed import aggregate, first_per_key
from placeflow.sources.archives import (
    check_members,
    compute_digests,
    read_members,
    filter_zip_archives,
)

# Keywords that map a header to a role, in order of precedence and in the order of PLACE_COLUMNS.
ROLE_KEYWORDS = {
    "id": ("place_id", "placeid"),
    "name": ("name",),
    "address": ("address",),
    "city": ("city",),
    "state": ("state",),
    "website": ("website",),
}
ROLE_POSITIONS = tuple(f"{role}_pos" for role in ROLE_KEYWORDS)
SOURCE_ORDER = ("archive_name", "member_name", "record_pos")
_MEMBER_SCHEMA = "archive_name string, member_name string"
PLACES_SCHEMA = comma_separated(
    [
        *(f"{column} string" for column in PLACE_COLUMNS),
        _MEMBER_SCHEMA,
        "record_pos bigint",
    ]
)
REJECTS_SCHEMA = f"{_MEMBER_SCHEMA}, reason string, detail string"

_VALIDATION_COLUMNS = (
    "archive_name",
    "member_name",
    """CASE WHEN kind IS NULL THEN 'corrupt_archive' WHEN error IS NOT NULL THEN 'unparsable_member'
        WHEN NOT accepted THEN 'missing_required_columns' END AS reason""",
    "IF(accepted, NULL, coalesce(error, concat('No id or no name among the headers ', to_json(headers)))) AS detail",
)


def records(archives: DataFrame, file_format: str) -> DataFrame:
    """Return one row per record of the ``csv`` or ``json`` members, with one cell per header."""
    chunks = read_members(archives, (file_format,))
    return chunks.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (pos, cells)"
    ).selectExpr(
        "archive_name",
        "member_name",
        "first_pos + pos AS record_pos",
        "headers",
        "concat(cells, array_repeat(string(NULL), size(headers) - size(cells))) AS cells",
    )


def with_role_positions(
    chunks: DataFrame, headers_column: str = "headers"
) -> DataFrame:
    """Add each role's position in ``headers_column``, and whether the member is ``accepted``.

    A header maps to the first role whose keyword it contains; if several headers map to one role, the last
    is used. So ``city_name`` maps to name, ``seating_capacity`` to city, and ``Place ID`` is unmapped.
    """
    when_clauses = " ".join(
        f"WHEN lower(header) RLIKE '{'|'.join(keywords)}' THEN '{role}'"
        for role, keywords in ROLE_KEYWORDS.items()
    )
    position_exprs = (
        f"int(size({headers_column}) - nullif(array_position(roles_backwards, '{role}'), 0)) AS {role}_pos"
        for role in ROLE_KEYWORDS
    )
    return (
        chunks.selectExpr(
            "*",
            f"reverse(transform({headers_column}, header -> CASE {when_clauses} END)) AS roles_backwards",
        )
        .selectExpr("* EXCEPT (roles_backwards)", evaluate_once(*position_exprs))
        .selectExpr("*", "id_pos IS NOT NULL AND name_pos IS NOT NULL AS accepted")
    )


def validate_members(archives: DataFrame) -> DataFrame:
    """Return each member and corrupt archive with its rejection ``reason``, if any, without extracting records."""
    return with_role_positions(check_members(archives)).selectExpr(*_VALIDATION_COLUMNS)


def read_listings(archives: DataFrame) -> DataFrame:
    """Return the cleaned ``listings`` of each chunk, or the ``reason`` a member or archive was rejected.

    The archives are read eagerly and their records materialized, so the result is cheap to reuse.
    """
    header_pattern = "|".join(
        keyword for keywords in ROLE_KEYWORDS.values() for keyword in keywords
    )
    return extract_listings(
        with_role_positions(read_members(archives, wanted=header_pattern), "columns")
    )


def extract_listings(chunks: DataFrame) -> DataFrame:
    """Build the ``read_listings`` output from chunks that already have role positions."""
    field_exprs = comma_separated(
        f"{clean_field(f'get(cells, {position})')} AS {column}"
        for position, column in zip(ROLE_POSITIONS, PLACE_COLUMNS)
    )
    listings_expr = f"IF(accepted, transform(records, cells -> struct({field_exprs})), array()) AS listings"
    return chunks.selectExpr(*_VALIDATION_COLUMNS, "first_pos", listings_expr)


def deduplicate_places(listings: DataFrame) -> DataFrame:
    """Keep the first listing per place id, ordered by archive, member and position."""
    return first_by_source(_explode_valid_listings(listings))


def deduplicate_places_per_archive(listings: DataFrame) -> DataFrame:
    """Keep the first listing per place id and archive: the only ones that can survive deduplication, whichever archives remain."""
    deduplicated = first_per_key(
        _explode_valid_listings(listings),
        ["place_id", "archive_name"],
        SOURCE_ORDER[1:],
    )
    return deduplicated.select(*PLACE_COLUMNS, *SOURCE_ORDER)


def _explode_valid_listings(listings: DataFrame) -> DataFrame:
    # Use an outer explode: otherwise Spark adds a filter for empty arrays that would clean every field again.
    exploded = listings.selectExpr(
        "* EXCEPT (listings)", "posexplode_outer(listings) AS (pos, listing)"
    )
    return exploded.selectExpr(
        "listing.*", "archive_name", "member_name", "first_pos + pos AS record_pos"
    ).where(HAS_REQUIRED_FIELDS)


def first_by_source(places: DataFrame) -> DataFrame:
    """Deduplicate places by source name and position, so the result does not depend on file arrival order."""
    return first_per_key(places, ["place_id"], SOURCE_ORDER).selectExpr(
        *PLACE_COLUMNS, *SOURCE_ORDER
    )


def get_rejects(validated: DataFrame) -> DataFrame:
    """Return the rejected archives and members from the output of ``validate_members`` or ``read_listings``."""
    return validated.where("reason IS NOT NULL").select(
        "archive_name", "member_name", "reason", "detail"
    )


def reconcile(archives: DataFrame, listings: DataFrame) -> DataFrame:
    """Reconcile the member and record counts of each archive. ``listings`` is scanned twice."""
    chunk_stats = listings.selectExpr(
        "archive_name",
        "reason <=> 'corrupt_archive' AS corrupt",
        "first_pos = 0 AND member_name != '' AS member",
        "reason IS NOT NULL AND member_name != '' AS rejected",
        "size(listings) AS records",
        "size(filter(listings, listing -> listing.place_id = '' OR listing.shop_name = '')) AS invalid",
    )
    deduplicated = deduplicate_places(listings).selectExpr(
        "archive_name", "true AS kept"
    )
    archive_names = filter_zip_archives(archives).select("archive_name")
    return aggregate(
        chunk_stats.unionByName(deduplicated, allowMissingColumns=True).unionByName(
            archive_names, allowMissingColumns=True
        ),
        ["archive_name"],
        "count_if(corrupt) > 0 AS is_corrupt",
        "count_if(member) AS member_count",
        "count_if(rejected) AS rejected_members",
        "coalesce(sum(records), 0) AS record_count",
        "coalesce(sum(invalid), 0) AS invalid_records",
        "coalesce(sum(records - invalid), 0) - count_if(kept) AS repeated_records",
        "count_if(kept) AS kept_records",
    ).selectExpr("* EXCEPT (repeated_records)", "repeated_records")


def manifest(archives: DataFrame) -> DataFrame:
    """List every file with its size, digest, ingestion state and distinct place count."""
    listings = read_listings(archives).selectExpr(
        "archive_name", "reason", "inline_outer(listings)"
    )
    archive_stats = aggregate(
        listings,
        ["archive_name"],
        "bool_or(reason <=> 'corrupt_archive') AS corrupt",
        f"count(DISTINCT IF({HAS_REQUIRED_FIELDS}, place_id, NULL)) AS places",
    )
    state_expr = """CASE WHEN NOT endswith(archive_name, '.zip') THEN 'ignored' WHEN size_bytes = 0 THEN 'empty'
        WHEN corrupt THEN 'corrupt' ELSE 'read' END"""
    files = compute_digests(archives).join(archive_stats, "archive_name", "left")
    return files.selectExpr(
        "archive_name AS file_name",
        "size_bytes",
        "digest",
        f"{state_expr} AS state",
        "coalesce(places, 0) AS place_count",
    )
