"""Crawl frontier: compare the requests the restaurant job requires with those already attempted."""

from pyspark.sql import DataFrame

from placeflow.operators.captures import (
    CAPTURE_ORDER,
    STATUS_EXPR,
    get_failure_streaks,
    latest,
)
from placeflow.relational.keyed import aggregate

REQUEST_KEY = ["kind", "url"]
# A menu link may be a mailto: or javascript: link, which cannot be fetched.
_IS_FETCHABLE = "kind != 'menu' OR url RLIKE '^https?://'"
# No response, rate limiting or a server error: a retry may succeed.
_IS_TRANSIENT = "(status IS NULL OR status = 429 OR status >= 500)"


def build_required_requests(
    searches: DataFrame, sites: DataFrame, validation: DataFrame
) -> DataFrame:
    """Return the required requests by ``kind`` and ``url``, with the number of places that need each.

    ``searches`` holds each place's searches with their selected links, and ``sites`` its home and menu
    URLs. A link requires a ``head`` request, plus a ``get`` if that returned a non-200 status.
    """
    link_requests = searches.selectExpr(
        "place_id", "stack(2, 'search', search_url, 'head', link) AS (kind, url)"
    )
    menu_requests = sites.selectExpr(
        "place_id", "stack(2, 'home', home_url, 'menu', menu_url) AS (kind, url)"
    )
    requests = link_requests.union(menu_requests).where("url != ''")
    place_counts = aggregate(
        requests, REQUEST_KEY, "count(DISTINCT place_id) AS place_count"
    )
    head_failures = validation.where("head_status != 200").selectExpr(
        "'head' AS kind", "url", "true AS refused"
    )
    return place_counts.join(head_failures, REQUEST_KEY, "left").selectExpr(
        "explode(IF(refused, array(kind, 'get'), array(kind))) AS kind",
        "url",
        "place_count",
    )


def attempts(
    search_pages: DataFrame, site_pages: DataFrame, link_probes: DataFrame
) -> DataFrame:
    """Union the capture logs without bodies, with one row per capture and request ``kind`` it applies to."""

    def select_attempts(log: DataFrame, kind_expr: str) -> DataFrame:
        return log.selectExpr(
            f"{kind_expr} AS kind", "url", *CAPTURE_ORDER, f"{STATUS_EXPR} AS status"
        )

    probes = select_attempts(
        link_probes,
        "CASE http_method WHEN 'HEAD' THEN 'head' WHEN 'GET' THEN 'get' END",
    )
    return (
        select_attempts(search_pages, "'search'")
        .union(select_attempts(site_pages, "explode(array('home', 'menu'))"))
        .union(probes)
    )


def never_made(needed: DataFrame, made: DataFrame) -> DataFrame:
    """Return the required requests that have never been attempted."""
    return needed.where(_IS_FETCHABLE).join(
        made.select(*REQUEST_KEY).distinct(), REQUEST_KEY, "anti"
    )


def worth_repeating(
    needed: DataFrame, made: DataFrame, max_failures: int = 3
) -> DataFrame:
    """Return the required requests whose latest attempt was a transient failure, with its ``last_status``.

    Retries stop after ``max_failures`` consecutive transient failures. ``made`` is scanned twice.
    """
    streaks = get_failure_streaks(made, REQUEST_KEY, _IS_TRANSIENT).where(
        f"failure_count < {max_failures}"
    )
    return streaks.join(needed.where(_IS_FETCHABLE), REQUEST_KEY).selectExpr(
        *REQUEST_KEY,
        "place_count",
        "failure_count",
        "status AS last_status",
        "fetched_at AS last_tried_at",
    )


def gone_stale(
    needed: DataFrame, made: DataFrame, max_age_hours: int = 720
) -> DataFrame:
    """Return required requests whose latest attempt, successful or not, is stale relative to the newest attempt overall."""
    reference_time = made.selectExpr("unix_micros(max(fetched_at))").scalar()
    latest_attempts = latest(made, REQUEST_KEY).withColumn("now", reference_time)
    stale = latest_attempts.where(
        f"now - unix_micros(fetched_at) > {max_age_hours * 3_600_000_000}"
    )
    return stale.join(needed, REQUEST_KEY).selectExpr(
        *REQUEST_KEY,
        "capture_id",
        "fetched_at",
        "status <=> 200 AS was_good",
        "place_count",
    )
