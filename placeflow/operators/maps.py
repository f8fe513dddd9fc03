"""Parse captured map responses: the geocoder resolves a name to an area, and an area query lists its elements."""

from pyspark.sql import DataFrame

from placeflow.functions.sql import evaluate_once, quote
from placeflow.functions.strict_json import parse_whole
from placeflow.operators.captures import (
    CAPTURE_ORDER,
    STATUS_EXPR,
    IndexedLog,
    get_failure_streaks,
    latest,
    capture_ordering,
)
from placeflow.relational.joins import is_small, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.relational.sequences import with_previous
from placeflow.storage.scratch import materialize

GEOCODER_ENDPOINT = "https://geocoder.example/search.php"
AREA_ENDPOINT = "https://areas.example/api/interpreter"
# Overpass query for the schools in one area, with the centre point of each geometry.
AREA_QUERY = '[out:json][timeout:25];area(%d)->.town;nwr["amenity"="school"](area.town);out center;'
# OpenStreetMap derives a relation's area id by adding this offset to the relation id.
AREA_ID_OFFSET = 3_600_000_000

_SUCCESS_BODY = "IF(fetch_error IS NULL AND http_status < 400, body, NULL) AS body"
_CANDIDATES = parse_whole("body", "array<string>")
_AREA_ANSWER = parse_whole("body", "struct<elements: array<string>>")
_AREA_ID = (
    r"try_cast(regexp_extract(request_body, r'area\(([0-9]{1,18})\)', 1) AS bigint)"
)
# Leaf fields are parsed as strings and cast later, so one malformed value does not affect other fields.
_ELEMENT_JSON = "type string, id string, lat string, lon string, center struct<lat: string, lon: string>, tags map<string, string>"


def build_geocode_requests(
    locations: DataFrame, endpoint: str = GEOCODER_ENDPOINT
) -> DataFrame:
    """Return each distinct location name with its first position in the list and its geocoder ``url``."""
    names = aggregate(locations, ["location_name"], "min(loc_pos) AS loc_pos")
    return names.selectExpr(
        "*", f"concat({quote(endpoint)}, '?q=', location_name, '&format=jsonv2') AS url"
    )


def get_latest_geocoder_responses(
    log: IndexedLog, requests: DataFrame | None = None
) -> DataFrame:
    """Return the latest response per geocoder ``url``, with whether it is usable and its first candidate's area.

    ``requests`` must be distinct, and responses to other requests may be omitted. The responses are
    short, so for a small log it is faster to read them all than to filter first.
    """
    if log.is_small:
        return latest(_with_first_area(log.captures.rows.where("http_method = 'GET'")))
    entries = latest(
        log.entries.where("http_method = 'GET'").select(
            "url", *CAPTURE_ORDER, *log.captures.locator
        )
    )
    return log.captures.pick(
        entries.join(requests, "url", "semi") if requests else entries, _with_first_area
    )


def _with_first_area(captures: DataFrame) -> DataFrame:
    responses = captures.selectExpr("url", *CAPTURE_ORDER, _SUCCESS_BODY)
    osm_id_expr = r"regexp_extract(from_json(get(candidates, 0), 'osm_id string').osm_id, r'^[0-9]{1,18}\z', 0)"
    # Candidates are parsed as text, so a string containing JSON could be mistaken for an object.
    is_object = r"body RLIKE r'^\s*\[\s*\{'"
    return responses.selectExpr(
        "*", evaluate_once(f"{_CANDIDATES} AS candidates")
    ).selectExpr(
        "* EXCEPT (body, candidates)",
        "candidates IS NOT NULL AS geocode_usable",
        f"IF({is_object}, try_cast({osm_id_expr} AS bigint) + {AREA_ID_OFFSET}, NULL) AS area_id",
    )


def geocode(
    locations: DataFrame, log: IndexedLog, endpoint: str = GEOCODER_ENDPOINT
) -> DataFrame:
    """Join each location to its geocoder response; the response columns are null if none was captured."""
    requests = build_geocode_requests(locations, endpoint)
    return requests.join(get_latest_geocoder_responses(log, requests), "url", "left")


def get_area_captures(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the ``area_id``, timestamp and id of every area request capture, plus the given ``columns``."""
    post_captures = responses.where("http_method = 'POST'").selectExpr(
        f"{_AREA_ID} AS area_id", *CAPTURE_ORDER, *columns
    )
    return post_captures.where("area_id IS NOT NULL")


def cut_answers(responses: DataFrame) -> DataFrame:
    """Extend ``get_area_captures`` with ``area_usable`` and ``entries``, the elements as JSON strings (null if absent)."""
    captures = get_area_captures(responses, _SUCCESS_BODY)
    return captures.selectExpr(
        "* EXCEPT (body)", evaluate_once(f"{_AREA_ANSWER} AS answer")
    ).selectExpr(
        "* EXCEPT (answer)",
        "answer IS NOT NULL AS area_usable",
        "answer.elements AS entries",
    )


def get_latest_area_entries(
    log: IndexedLog, areas: DataFrame | None = None
) -> DataFrame:
    """Locate the latest capture per ``area_id``, optionally restricted to ``areas``, without reading bodies."""
    entries = latest(get_area_captures(log.entries, *log.captures.locator), ["area_id"])
    if areas is None:
        return entries
    areas = areas.select("area_id")
    return entries.join(
        areas if is_small(areas) else areas.distinct(), "area_id", "semi"
    )


def read_responses(log: IndexedLog, entries: DataFrame) -> DataFrame:
    """Read only the captures for the given log entries and apply ``cut_answers`` in the same tasks."""
    return log.captures.pick(entries, cut_answers)


def get_latest_area_responses(
    log: IndexedLog, areas: DataFrame | None = None
) -> DataFrame:
    """Return the latest response per area, split into entries and optionally restricted to ``areas``."""
    return read_responses(log, get_latest_area_entries(log, areas))


def elements(area_responses: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per entry, with ``tags`` as a map. ``keep_empty`` keeps empty responses with a null ``el_pos``.

    The response for a large city is a single value. Its entries are rebalanced across partitions before
    parsing, so only splitting the response runs in a single task.
    """
    generator = "posexplode_outer" if keep_empty else "posexplode"
    entries = area_responses.selectExpr(
        "* EXCEPT (entries)", f"{generator}(entries) AS (el_pos, entry)"
    )
    entries = entries.hint("rebalance", "capture_id", "el_pos")
    return entries.selectExpr(
        "* EXCEPT (entry)",
        evaluate_once(f"from_json(entry, '{_ELEMENT_JSON}') AS json"),
    ).selectExpr(
        "* EXCEPT (json)",
        "json.type AS el_type",
        "try_cast(json.id AS bigint) AS el_id",
        "try_cast(coalesce(json.lat, json.center.lat) AS double) AS latitude",
        "try_cast(coalesce(json.lon, json.center.lon) AS double) AS longitude",
        "coalesce(json.tags, map()) AS tags",
    )


def find_pending_requests(
    geocoded: DataFrame, responses: DataFrame, area_endpoint: str = AREA_ENDPOINT
) -> DataFrame:
    """Find the ``geocode`` and ``area`` requests never captured, with the number of locations that need each."""
    pending_geocodes = geocoded.where("capture_id IS NULL").selectExpr(
        "'geocode' AS kind", "url", "'' AS request_body", "1L AS location_count"
    )
    required_areas = aggregate(
        geocoded.where("area_id IS NOT NULL"), ["area_id"], "count(*) AS location_count"
    )
    pending_areas = required_areas.join(
        get_area_captures(responses).select("area_id").distinct(), "area_id", "anti"
    )
    return pending_geocodes.union(
        pending_areas.selectExpr(
            "'area'",
            quote(area_endpoint),
            f"format_string({quote(AREA_QUERY)}, area_id)",
            "location_count",
        )
    )


def find_failed_requests(geocoded: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the required ``geocode`` and ``area`` requests whose latest capture failed, as originally sent.

    ``failure`` is ``error``, ``bad_status`` or ``bad_body``. Bodies are validated in the tasks that read them.
    """
    failure_expr = f"""CASE WHEN {STATUS_EXPR} IS NULL THEN 'error' WHEN http_status >= 400 THEN 'bad_status'
        WHEN IF(kind = 'area', {_AREA_ANSWER}.elements, {_CANDIDATES}) IS NULL THEN 'bad_body' END"""
    captures = responses.where("http_method IN ('GET', 'POST')").selectExpr(
        *CAPTURE_ORDER,
        "url",
        "request_body",
        "IF(http_method = 'POST', 'area', 'geocode') AS kind",
        f"IF(kind = 'area', {_AREA_ID}, NULL) AS area_id",
        "IF(kind = 'area', string(area_id), url) AS request",
        f"{failure_expr} AS failure",
    )
    request_keys = ["kind", "request"]
    required_requests = geocoded.selectExpr(
        "stack(2, 'geocode', url, 'area', string(area_id)) AS (kind, request)"
    )
    streaks = get_failure_streaks(
        materialize(captures), request_keys, "failure IS NOT NULL"
    )
    return streaks.join(
        aggregate(required_requests, request_keys, "count(*) AS location_count"),
        request_keys,
    ).selectExpr(
        "capture_id",
        "kind",
        "url",
        "request_body",
        "area_id",
        "fetched_at",
        "failure",
        "failure_count AS failed_attempts",
        "location_count",
    )


def profile_tags(map_elements: DataFrame, amenity: str = "school") -> DataFrame:
    """Profile each tag key of the amenity's elements: frequency, area coverage and value statistics."""
    tags = map_elements.where(f"tags['amenity'] = {quote(amenity)}").selectExpr(
        "area_id", "explode(tags) AS (tag_key, value)"
    )
    counts = tags.groupingSets(
        [["tag_key", "area_id"], ["tag_key", "value"]], "tag_key", "area_id", "value"
    ).count()
    profile = materialize(
        aggregate(
            counts,
            ["tag_key"],
            "sum(IF(area_id IS NULL, count, 0)) AS element_count",
            "count(area_id) AS area_count",
            "sum(IF(area_id IS NULL AND coalesce(value, '') = '', count, 0)) AS empty_count",
            "count_if(value != '') AS distinct_values",
            "min(IF(value != '', struct(-count, value), NULL)).value AS top_value",
        )
    )
    total_elements = aggregate(
        profile.where("tag_key = 'amenity'"), [], "sum(element_count)"
    ).scalar()
    return profile.withColumn(
        "element_share", profile["element_count"] / total_elements
    )


def detect_element_changes(responses: DataFrame) -> DataFrame:
    """Detect the elements added, removed or retagged between consecutive usable captures of an area."""
    snapshots = materialize(
        elements(cut_answers(responses).where("entries IS NOT NULL"), keep_empty=True)
    )
    history = snapshots.select("area_id", *CAPTURE_ORDER).distinct()
    capture_pairs = with_previous(
        history, capture_ordering("area_id"), "capture_id", "earlier_id"
    ).where("earlier_id IS NOT NULL")
    pair_sides = capture_pairs.selectExpr(
        "area_id",
        *CAPTURE_ORDER,
        "stack(2, earlier_id, false, capture_id, true) AS (side, later)",
    )
    valid_elements = snapshots.where("el_type IS NOT NULL AND el_id IS NOT NULL")
    valid_elements = valid_elements.selectExpr(
        "capture_id AS side", "el_pos", "el_type", "el_id", "map_entries(tags) AS tags"
    )
    tag_versions = aggregate(
        skew_join(valid_elements, pair_sides, ["side"], "inner"),
        ["capture_id", "el_type", "el_id", "area_id", "fetched_at"],
        "min_by(tags, IF(later, NULL, el_pos)) AS old",
        "min_by(tags, IF(later, el_pos, NULL)) AS new",
    )
    changed_keys_expr = "concat(array_except(old, new), array_except(new, old)).key"
    return tag_versions.where("NOT sort_array(old) <=> sort_array(new)").selectExpr(
        "* EXCEPT (old, new)",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'retagged' END AS change_kind",
        f"coalesce(sort_array(array_distinct({changed_keys_expr})), array()) AS changed_keys",
    )
