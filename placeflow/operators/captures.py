"""Shared logic for the capture logs, which hold one row per web request attempt.

A request may be captured many times, and rows can arrive late or be duplicated. The current capture
is the latest by ``fetched_at`` and then ``capture_id``, even if it failed and an earlier one succeeded.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.functions.urls import extract_host
from placeflow.relational.joins import is_small, skew_join
from placeflow.relational.keyed import aggregate, last_per_key
from placeflow.relational.positions import (
    FileStats,
    BucketedTable,
    Positioned,
    Transform,
    unchanged,
)
from placeflow.relational.sequences import Ordering, quarter_hour
from placeflow.storage.clustered import materialize_clustered
from placeflow.storage.scratch import materialize, materialize_measuring

CAPTURE_ORDER = ("fetched_at", "capture_id")
# The HTTP status, or null if the request got no response.
STATUS_EXPR = "IF(fetch_error IS NULL, http_status, NULL)"
IS_SUCCESSFUL = "(fetch_error IS NULL AND http_status <=> 200)"
OUTCOME_COUNTS = (
    "count(*) AS capture_count",
    "count_if(status IS NULL) AS error_count",
    "count_if(status = 200) AS ok_count",
    "count_if(status = 429) AS throttled_count",
    "count_if(NOT status <=> 200) / count(*) AS failure_share",
)


def latest(log: DataFrame, keys: Sequence[str] = ("url",), *measures: str) -> DataFrame:
    """Return the latest capture of each request."""
    return last_per_key(log, keys, CAPTURE_ORDER, *measures)


def capture_ordering(*keys: str) -> Ordering:
    """Return the chronological ordering of captures within each key."""
    return Ordering(keys, CAPTURE_ORDER, quarter_hour("fetched_at"))


class SelectedCaptures(NamedTuple):
    """``rows`` with a capture ``locator``, plus their file statistics (``census``) if collected on write."""

    rows: DataFrame
    census: FileStats | None = None


@dataclass(frozen=True)
class IndexedLog:
    """A capture log that selects captures by their metadata and reads only the selected bodies.

    ``entries`` holds the log's rows with a locator in place of the body: either all rows, or at least
    the latest per request. A duplicated capture has two locators and only one is selected, so bodies
    are never compared, sorted or shuffled. When ``is_stored`` is true, the entries are materialized
    and bucketed by URL.
    """

    captures: Positioned | BucketedTable
    entries: DataFrame
    is_stored: bool = False

    @classmethod
    def of(cls, log: DataFrame) -> "IndexedLog":
        captures = Positioned.of(log)
        return cls(captures, captures.rows.drop("body"))

    @classmethod
    def of_compacted(cls, pages: DataFrame) -> "IndexedLog":
        """Index a compacted table that holds the latest capture per URL and is clustered by ``url``."""
        return cls(BucketedTable(pages, ["url"]), pages.drop("body"), is_stored=True)

    @property
    def is_small(self) -> bool:
        return self.captures.is_small

    def stored(self) -> "IndexedLog":
        """Return this page log with its latest entries materialized for repeated lookups by URL."""
        if self.is_stored or self.is_small:
            return self
        return replace(
            self,
            entries=materialize_clustered(latest(self.entries), "url"),
            is_stored=True,
        )

    def stored_with_good(
        self, urls: DataFrame
    ) -> tuple["IndexedLog", SelectedCaptures]:
        """Return the ``stored`` log and the latest capture of each ``url`` in ``urls``, if it succeeded.

        The URLs are unioned into the shuffle that finds the latest captures, so the lookup needs no join.
        """
        if self.is_stored or self.is_small:
            return self, SelectedCaptures(self.current(urls).where("status = 200"))
        combined = self.entries.unionByName(
            urls.selectExpr("url", "true AS asks"), allowMissingColumns=True
        )
        current = (
            latest(combined, ["url"], "bool_or(asks) AS is_asked")
            .where("asks IS NULL")
            .drop("asks")
        )
        is_selected = f"is_asked AND {IS_SUCCESSFUL}"
        entries, (file_stats,) = materialize_measuring(
            current,
            self.captures.census(f"IF({is_selected}, {self._locator}, NULL)"),
            store=partial(materialize_clustered, key="url"),
        )
        selected = SelectedCaptures(
            self._described(entries.where(is_selected)), file_stats
        )
        return replace(self, entries=entries.drop("is_asked"), is_stored=True), selected

    def noted(self, df: DataFrame) -> SelectedCaptures:
        """Materialize rows that select captures by ``locator``, collecting file statistics in the same write."""
        materialized, (file_stats,) = materialize_measuring(
            df, self.captures.census("locator")
        )
        return SelectedCaptures(materialized, file_stats)

    def where(self, condition: str) -> "IndexedLog":
        """Filter the log to the requests that match the condition."""
        return replace(self, entries=self.entries.where(condition))

    def history(self) -> DataFrame:
        """Return the ``url``, timestamp, id, ``status`` and ``locator`` of each entry."""
        return self._described(self.entries)

    def current(self, urls: DataFrame | None = None) -> DataFrame:
        """Return the latest ``history`` row per ``url``, optionally restricted to ``urls``."""
        current = latest(self.history())
        return (
            current
            if urls is None
            else current.join(
                urls if is_small(urls) else urls.distinct(), "url", "semi"
            )
        )

    def read_pages(
        self,
        selected: DataFrame | SelectedCaptures,
        extract: Transform = unchanged,
        wanted: str = "true",
    ) -> DataFrame:
        """Read the capture at each ``locator`` in ``selected`` and apply ``extract`` in the same task.

        ``extract`` gets the ``history`` columns and a ``body``, null unless the capture succeeded and matches ``wanted``.
        """
        body_expr = f"IF({IS_SUCCESSFUL} AND {wanted}, body, NULL) AS body"
        rows, file_stats = (
            selected
            if isinstance(selected, SelectedCaptures)
            else SelectedCaptures(selected)
        )
        return self.captures.pick(
            rows.select("locator.*"),
            lambda df: extract(self._described(df, body_expr)),
            file_stats,
        )

    def read_good_pages(self, extract: Transform = unchanged) -> DataFrame:
        """Call ``read_pages`` for URLs whose latest capture succeeded, passing on only ``url`` and ``body``."""
        successful = self.current().where("status = 200")
        return self.read_pages(
            successful, lambda pages: extract(pages.select("url", "body"))
        )

    @property
    def _locator(self) -> str:
        return f"struct({comma_separated(self.captures.locator)})"

    def _described(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(
            "url",
            *CAPTURE_ORDER,
            f"{STATUS_EXPR} AS status",
            f"{self._locator} AS locator",
            *extra_exprs,
        )


def get_latest_captures(log: DataFrame) -> DataFrame:
    """Return the timestamp, id and ``status`` of the latest capture of each URL."""
    return latest(log.selectExpr("url", *CAPTURE_ORDER, f"{STATUS_EXPR} AS status"))


def current_pages(
    log: DataFrame, extract: Transform = unchanged, wanted: str = "true"
) -> DataFrame:
    """Call ``IndexedLog.read_pages`` for the latest capture of each URL, whether or not it succeeded."""
    indexed = IndexedLog.of(log)
    return indexed.read_pages(
        indexed.current(), lambda pages: extract(pages.drop("locator")), wanted
    )


def compact(log: DataFrame) -> DataFrame:
    """Return the latest raw capture of each URL with a summary of its history, partitioned by URL.

    This is the only time bodies are shuffled. Storing them with this partitioning avoids later shuffles.
    """
    indexed = IndexedLog.of(log)
    history = last_per_key(
        indexed.history(), ["url", *CAPTURE_ORDER, "status"], ["locator"]
    )
    measures = (
        "count(*) AS capture_count",
        "max(IF(status = 200, fetched_at, NULL)) AS last_good_at",
    )
    summaries = materialize(latest(history, ["url"], *measures).drop(*CAPTURE_ORDER))
    log_columns = [
        "url",
        "capture_id",
        "fetched_at",
        "http_status",
        "fetch_error",
        "body",
    ]
    current = indexed.captures.pick(summaries.select("locator.*")).join(
        summaries.hint("shuffle_hash"), "url"
    )
    return current.selectExpr(
        *log_columns, "status <=> 200 AS is_good", "capture_count", "last_good_at"
    )


def get_failure_streaks(
    captures: DataFrame, request_keys: Sequence[str], failure_condition: str
) -> DataFrame:
    """Return each request's latest capture if it failed, with the ``failure_count`` since the last success.

    ``captures`` is scanned twice.
    """
    order_key = f"struct({comma_separated(CAPTURE_ORDER)})"
    successes = aggregate(
        captures.where(f"NOT ({failure_condition})"),
        request_keys,
        f"max({order_key}) AS last_success",
    )
    failures = skew_join(
        captures.where(failure_condition).distinct(), successes, request_keys
    )
    trailing_failures = failures.where(
        f"last_success IS NULL OR {order_key} > last_success"
    ).drop("last_success")
    return latest(trailing_failures, request_keys, "count(*) AS failure_count")


def compute_host_health(log: DataFrame, pause_seconds: float = 1) -> DataFrame:
    """Count outcomes per host, and the requests made less than ``pause_seconds`` after the previous one."""
    host_captures = log.selectExpr(
        f"{extract_host('url')} AS host",
        "url",
        *CAPTURE_ORDER,
        f"{STATUS_EXPR} AS status",
    )
    outcomes = aggregate(
        host_captures.select("host", "capture_id", "status").distinct(),
        ["host"],
        *OUTCOME_COUNTS,
    )
    url_counts = aggregate(host_captures, ["host"], "count(DISTINCT url) AS url_count")
    metrics = outcomes.join(url_counts, "host").join(
        _count_captures_after_pause(host_captures, int(pause_seconds * 1_000_000)),
        "host",
    )
    return metrics.selectExpr(
        "host",
        "capture_count",
        "url_count",
        "error_count",
        "ok_count",
        "throttled_count",
        "capture_count - paused_count AS hasty_count",
        "failure_share",
    )


def _count_captures_after_pause(
    host_captures: DataFrame, pause_micros: int
) -> DataFrame:
    """Count each host's captures made at least ``pause_micros`` after the previous one, without sorting.

    Time is bucketed into slots as long as the pause. Only the first capture in a slot can qualify, and
    it only needs comparing with the last capture in the previous slot.
    """
    slots = host_captures.selectExpr(
        "host", "unix_micros(fetched_at) AS moment", "explode(array(0, 1)) AS ahead"
    )
    gaps = aggregate(
        slots,
        ["host", f"moment div {pause_micros} + ahead AS slot"],
        "min(IF(ahead = 0, moment, NULL)) AS first",
        "max(IF(ahead = 1, moment, NULL)) AS previous",
    )
    after_pause = gaps.where(
        f"first IS NOT NULL AND (previous IS NULL OR first - previous >= {pause_micros})"
    )
    return aggregate(after_pause, ["host"], "count(*) AS paused_count")
