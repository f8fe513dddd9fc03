"""Incremental refresh of the published restaurant tables.

Each run stores state alongside the published tables: the ingested archives and their places, the
enriched places, the requests each place depends on, and the latest capture of every request.
The next run reads only new or modified archives. It reprocesses a place only if its record, its override
rule or the latest capture of one of its requests has changed. All place-level tables are bucketed
by place id, and only buckets containing affected places are rewritten.
"""

import hashlib

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.operators import enrichment, exports, overrides
from placeflow.operators.captures import CAPTURE_ORDER, latest
from placeflow.operators.links import PUBLISHED_LINKS, PUBLISHED_PLATFORMS
from placeflow.operators.places import DETAIL_COLUMNS
from placeflow.plans.enricher import Enricher
from placeflow.plans.places import QUARANTINE
from placeflow.plans.restaurants import (
    RESULT_SHEETS,
    publish_results,
    build_result_tables,
)
from placeflow.relational.joins import skew_join
from placeflow.relational.membership import semi_join
from placeflow.session import run_concurrently
from placeflow.sources.archives import compute_fingerprints, filter_zip_archives
from placeflow.sources.tables import MENU_TYPE
from placeflow.storage.published import KeyBuckets, Output
from placeflow.storage.scratch import materialize, materialize_and_count, scratch_scope

CHANGE_LOG = "change_log"
MIN_BUCKETS = 16

_RESULT_COLUMNS = ("place_id", "inputs", "shop_name", *PUBLISHED_LINKS)
_PLACE_TABLE_SCHEMAS = {
    "archive_places": exports.PLACES_SCHEMA,
    "places": exports.PLACES_SCHEMA,
    "enriched_places": comma_separated(
        [*(f"{column} string" for column in _RESULT_COLUMNS), f"menu {MENU_TYPE}"]
    ),
    "captures_used": "kind string, url string, place_id string",
}
_ARCHIVE_TABLE_SCHEMAS = {
    "archives_read": "archive_name string, fingerprint string",
    QUARANTINE: exports.REJECTS_SCHEMA,
}
_REQUEST_TABLE_SCHEMAS = {"latest_captures": "request binary, capture_id bigint"}
# URLs are long and share prefixes, so their hashes sort much faster. Home and menu pages share one capture log.
_REQUEST_HASH = (
    "unhex(md5(concat(IF(kind = 'menu', 'home', kind), ' ', url))) AS request"
)


def refresh_restaurant_job(
    archives: DataFrame, job: Enricher, output: Output, buckets: int | None = None
) -> DataFrame:
    """Incrementally update ``output`` to match a full run, and return the change log.

    Every place is inserted on the first run in a folder, after a full run, or when the number of
    ``buckets`` changes; the default is one bucket per core. All tables are committed atomically at the
    end, so an interrupted run leaves the previous tables intact and can be retried.
    """
    with scratch_scope(output.spark), output.bundle() as staging:
        bucketing = _bucketing(staging, buckets)
        _, stale_ids = run_concurrently(
            output.spark,
            lambda: _ingest_changed_archives(
                filter_zip_archives(archives), staging, bucketing
            ),
            lambda: _update_latest_captures(job, staging),
        )
        changes = staging.replace_table(
            CHANGE_LOG, _enrich_affected_places(job, stale_ids, staging, bucketing)
        )
        changed_buckets = bucketing.touched_by(changes)
        publish_results(
            staging,
            build_result_tables(
                _read_state_table(staging, "enriched_places", changed_buckets)
            ),
            changed_buckets,
        )
    return changes


def _read_state_table(
    staging: Output, name: str, buckets: KeyBuckets | None = None
) -> DataFrame:
    return staging.read_table(
        name,
        (_PLACE_TABLE_SCHEMAS | _ARCHIVE_TABLE_SCHEMAS | _REQUEST_TABLE_SCHEMAS)[name],
        buckets,
    )


def _symmetric_difference(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of the two DataFrames. Neither may contain duplicates."""
    return after.union(before).groupBy(after.columns).count().where("count = 1")


def _bucketing(staging: Output, wanted: int | None) -> KeyBuckets:
    """Resolve the bucket layout. If a stored bucket count differs, the tables cannot be reused and are cleared."""
    num_buckets = (
        wanted
        or staging.layout("places").buckets
        or max(staging.spark.sparkContext.defaultParallelism, MIN_BUCKETS)
    )
    table_names = [*_PLACE_TABLE_SCHEMAS, *(sheet.name for sheet in RESULT_SHEETS)]
    if any(staging.layout(name).buckets != num_buckets for name in table_names):
        staging.clear(*table_names, buckets=num_buckets)
        staging.clear(*_ARCHIVE_TABLE_SCHEMAS)
    return KeyBuckets("place_id", num_buckets)


def _ingest_changed_archives(
    archives: DataFrame, staging: Output, bucketing: KeyBuckets
) -> None:
    """Ingest new and modified archives, then rerun deduplication for their places and those of deleted archives."""
    after = materialize(compute_fingerprints(archives))
    before = _read_state_table(staging, "archives_read")
    changed_archives, changed_count = materialize_and_count(
        _symmetric_difference(after, before).select("archive_name").distinct()
    )
    if not changed_count:
        return

    def join_changed_archives(df: DataFrame, how: str) -> DataFrame:
        return skew_join(df, changed_archives, ["archive_name"], how)

    listings = exports.read_listings(
        semi_join(archives, changed_archives, ["archive_name"])
    )
    incoming = materialize(exports.deduplicate_places_per_archive(listings))
    affected_buckets = bucketing.touched_by(
        incoming.unionByName(
            join_changed_archives(_read_state_table(staging, "archive_places"), "semi")
        )
    )
    candidates = incoming.unionByName(
        join_changed_archives(
            _read_state_table(staging, "archive_places", affected_buckets), "anti"
        )
    )
    candidates = staging.replace_table("archive_places", candidates, affected_buckets)
    staging.replace_table(
        "places", exports.first_by_source(candidates), affected_buckets
    )
    rejects = exports.get_rejects(listings).unionByName(
        join_changed_archives(_read_state_table(staging, QUARANTINE), "anti")
    )
    staging.replace_tables({"archives_read": after, QUARANTINE: rejects})


def _update_latest_captures(job: Enricher, staging: Output) -> DataFrame:
    """Write the latest capture per request, and return the ids of places whose request dependencies changed.

    A request's first capture counts as a change. With no previous capture table, all stored places are stale.
    """
    is_first_run = not staging.folders("latest_captures")
    before = _read_state_table(staging, "latest_captures")
    attempts = (
        job.attempts().where("kind != 'menu'").selectExpr(_REQUEST_HASH, *CAPTURE_ORDER)
    )
    after = staging.replace_table(
        "latest_captures", latest(attempts, ["request"]).select(before.columns)
    )
    if is_first_run:
        return _read_state_table(staging, "enriched_places").select("place_id")
    changed_requests = materialize(
        _symmetric_difference(after, before).select("request")
    )
    dependencies = _read_state_table(staging, "captures_used").selectExpr(
        "place_id", _REQUEST_HASH
    )
    return skew_join(dependencies, changed_requests, ["request"], "semi").select(
        "place_id"
    )


def _enrich_affected_places(
    job: Enricher, stale_ids: DataFrame, staging: Output, bucketing: KeyBuckets
) -> DataFrame:
    """Re-enrich the changed and stale places, update their state tables and return the diff."""
    places = _with_input_hash(_read_state_table(staging, "places"), job)
    stored = _read_state_table(staging, "enriched_places")
    changed_inputs = _symmetric_difference(
        places.select("place_id", "inputs"), stored.select("place_id", "inputs")
    )
    affected_ids = materialize(
        changed_inputs.select("place_id").union(stale_ids).distinct()
    )
    affected_buckets = bucketing.touched_by(affected_ids)
    before = _read_state_table(staging, "enriched_places", affected_buckets).join(
        affected_ids, "place_id", "semi"
    )
    if not affected_buckets.numbers:
        return enrichment.diff_places(before, before)

    enriched = materialize(
        job.enrich(materialize(places.join(affected_ids, "place_id", "semi")))
    )
    updates = {
        "enriched_places": enriched.select(stored.columns),
        "captures_used": _get_request_dependencies(enriched, job),
    }
    tables = {
        name: _read_state_table(staging, name, affected_buckets)
        .join(affected_ids, "place_id", "anti")
        .unionByName(df)
        for name, df in updates.items()
    }
    staging.replace_tables(tables, affected_buckets)
    return enrichment.diff_places(before, enriched)


def _with_input_hash(places: DataFrame, job: Enricher) -> DataFrame:
    """Add ``inputs``, a hash of all enrichment inputs except captures: record, override rule and settings."""
    platforms_hash = job.platforms.rules.selectExpr("bit_xor(xxhash64(*))").first()[0]
    settings_hash = hashlib.sha256(
        repr((platforms_hash, job.rules, job.search_endpoint, job.strict_host)).encode()
    ).hexdigest()
    rules = overrides.get_rule_contents(job.tables["name_overrides"]).selectExpr(
        "rule_pos", "struct(*) AS rule"
    )
    return skew_join(job.with_rule_pos(places), rules, ["rule_pos"]).selectExpr(
        "place_id",
        *DETAIL_COLUMNS,
        f"md5(to_json(struct({comma_separated(DETAIL_COLUMNS)}, rule, '{settings_hash}'))) AS inputs",
    )


def _get_request_dependencies(enriched: DataFrame, job: Enricher) -> DataFrame:
    """Return the requests that each place's result depends on, including those with no response."""
    lookup_places = enriched.where(overrides.NEEDS_LOOKUP)
    search_requests = job.search_requests(
        lookup_places, PUBLISHED_PLATFORMS
    ).selectExpr("place_id", "'search'", "search_url")
    urls_by_kind = "map('home', array(home_url), 'menu', array(menu_url), 'head', offers, 'get', offers)"
    other_requests = lookup_places.selectExpr(
        "place_id", f"explode({urls_by_kind}) AS (kind, urls)"
    )
    return (
        other_requests.selectExpr("place_id", "kind", "explode(urls) AS url")
        .where("url != ''")
        .union(search_requests)
    )
