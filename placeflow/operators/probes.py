"""Check link availability using captured HEAD and GET probes."""

from pyspark.sql import DataFrame

from placeflow.operators.captures import (
    CAPTURE_ORDER,
    IS_SUCCESSFUL,
    STATUS_EXPR,
    capture_ordering,
)
from placeflow.relational.keyed import aggregate
from placeflow.relational.sequences import with_next

_PROBE = f"struct(fetched_at, capture_id, {STATUS_EXPR} AS status)"
# Aggregate expressions that select a URL's latest probe for each HTTP method.
LATEST_PROBES = tuple(
    f"max(IF(http_method = '{method}', {_PROBE}, NULL)) AS last_{method.lower()}"
    for method in ("HEAD", "GET")
)
# A successful GET overrides a non-200 HEAD response, but not a HEAD that got no response.
IS_VALID = "(last_head.status IS NOT NULL AND (last_head.status = 200 OR last_get.status <=> 200))"


def get_latest_probes(probes: DataFrame) -> DataFrame:
    """Return ``last_head`` and ``last_get`` for each URL, with null for a method that was never tried."""
    return aggregate(probes, ["url"], *LATEST_PROBES)


def validate(probes: DataFrame) -> DataFrame:
    """Return the latest HEAD and GET status for each URL, and whether the link is valid."""
    return get_latest_probes(probes).selectExpr(
        "url",
        "last_head.status AS head_status",
        "last_get.status AS get_status",
        f"{IS_VALID} AS is_valid",
    )


def find_outages(probes: DataFrame) -> DataFrame:
    """Find each run of consecutive failed probes per URL, along with its recovery time.

    HEAD probes that return 405 are ignored, since they only mean the host does not support HEAD.
    Failed probes are grouped into outages by their next successful probe.
    """
    relevant_probes = probes.where("NOT (http_method = 'HEAD' AND http_status <=> 405)")
    history = relevant_probes.selectExpr(
        "url", *CAPTURE_ORDER, f"{IS_SUCCESSFUL} AS is_up"
    ).distinct()
    history_with_recovery = with_next(
        history,
        capture_ordering("url"),
        "IF(is_up, struct(fetched_at, capture_id), NULL)",
        "recovery",
    )
    outages = aggregate(
        history_with_recovery.where("NOT is_up"),
        ["url", "recovery"],
        "min(struct(fetched_at, capture_id)).capture_id AS first_capture_id",
        "min(fetched_at) AS started_at",
        "max(fetched_at) AS last_down_at",
        "count(*) AS probe_count",
    )
    return outages.selectExpr(
        "* EXCEPT (recovery)", "recovery.fetched_at AS recovered_at"
    )
