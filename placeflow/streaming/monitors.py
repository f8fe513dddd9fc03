"""Streaming crawl metrics, maintained in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from placeflow.functions.urls import extract_host
from placeflow.operators.captures import IS_SUCCESSFUL, OUTCOME_COUNTS, STATUS_EXPR
from placeflow.operators.probes import IS_VALID, LATEST_PROBES
from placeflow.relational.keyed import aggregate
from placeflow.streaming.job import StreamJob

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State grows with the log, so keep it off-heap on the executors and use changelog checkpointing.
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class Monitor(StreamJob):
    """A stateful query over a capture log that upserts changed rows into one table.

    By default there is no watermark, so all capture IDs stay in state. Setting ``lateness``, such as
    ``"30 days"``, adds a watermark: state is evicted after that delay and later arrivals are dropped.
    """

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, lateness: str | None = None):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.stored = self.upserted_table("figures", self.schema, self.key)

    def settings(self) -> dict[str, str]:
        """Use the RocksDB state store unless the session already configures a provider."""
        return super().settings() | (
            {}
            if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else _ROCKSDB_STATE_CONFIG
        )

    def each_once(self, captures: DataFrame, *columns: str) -> DataFrame:
        """Select the capture ID, fetch time and given columns, and deduplicate redelivered captures."""
        projected = captures.selectExpr("capture_id", "fetched_at", *columns)
        watermarked = (
            projected.withWatermark("fetched_at", self.lateness)
            if self.lateness
            else projected
        )
        return watermarked.dropDuplicates(["capture_id", "fetched_at"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.stored.next_version():
            # This batch is already committed, but Spark only saves its state if the batch is executed.
            batch.write.save(format="noop", mode="append")
        else:
            self.stored.commit(
                batch_id, batch.selectExpr("*", f"{batch_id}L AS batch_id")
            )

    def read(self) -> DataFrame:
        return self.stored.read().drop("batch_id")


class LinkStatus(Monitor):
    """Tracks validity and probe totals for each link in ``link_probes``."""

    schema = (
        "url string, is_valid boolean, probe_count bigint, ok_count bigint, last_probed_at timestamp,"
        " last_ok_at timestamp"
    )
    key = ("url",)

    def prepare(self, probes: DataFrame) -> DataFrame:
        totals = aggregate(
            self.each_once(probes, "url", "http_method", "http_status", "fetch_error"),
            self.key,
            *LATEST_PROBES,
            "count(*) AS probe_count",
            f"count_if({IS_SUCCESSFUL}) AS ok_count",
            "max(fetched_at) AS last_probed_at",
            f"max(IF({IS_SUCCESSFUL}, fetched_at, NULL)) AS last_ok_at",
        )
        return totals.selectExpr("*", f"{IS_VALID} AS is_valid")


class FailureWindows(Monitor):
    """Counts capture outcomes over one-hour windows that slide every 15 minutes."""

    schema = (
        "window_start timestamp, window_end timestamp, capture_count bigint, error_count bigint, ok_count bigint,"
        " throttled_count bigint, failure_share double"
    )
    key = ("window_start",)

    def prepare(self, captures: DataFrame) -> DataFrame:
        windows = self.each_once(captures, f"{STATUS_EXPR} AS status").groupBy(
            window("fetched_at", "1 hour", "15 minutes")
        )
        counts = windows.agg(*map(expr, OUTCOME_COUNTS))
        return counts.selectExpr(
            "*", "window.start AS window_start", "window.end AS window_end"
        )


class CrawlVisits(Monitor):
    """Sessionizes ``site_pages`` captures into visits per host. A gap of more than five minutes ends a visit.

    State is keyed by host and five-minute tumbling window, so a hot host is spread across all tasks and
    a late capture updates one small row. A window cannot contain a gap that ends a visit; ``read`` merges
    adjacent windows, of which each host has at most about 100,000 per year.
    """

    gap = "5 minutes"
    schema = "host string, slot timestamp, first_at timestamp, last_at timestamp, capture_count bigint, ok_count bigint"
    key = ("host", "slot")

    def prepare(self, captures: DataFrame) -> DataFrame:
        host_captures = self.each_once(
            captures, f"{extract_host('url')} AS host", f"{IS_SUCCESSFUL} AS is_good"
        )
        agg_exprs = (
            "min(fetched_at) AS first_at",
            "max(fetched_at) AS last_at",
            "count(*) AS capture_count",
            "count_if(is_good) AS ok_count",
        )
        slots = host_captures.groupBy("host", window("fetched_at", self.gap)).agg(
            *map(expr, agg_exprs)
        )
        return slots.selectExpr("*", "window.start AS slot")

    def read(self) -> DataFrame:
        window_spec = "PARTITION BY host ORDER BY slot"
        slots = self.stored.read().selectExpr(
            "*",
            f"first_at > lag(last_at) OVER ({window_spec}) + INTERVAL {self.gap} AS opens",
        )
        return aggregate(
            slots.selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS visit"),
            ["host", "visit"],
            "min(first_at) AS first_at",
            "max(last_at) AS last_at",
            "sum(capture_count) AS capture_count",
            "sum(ok_count) AS ok_count",
        ).drop("visit")


class HeadGetPairs(Monitor):
    """Pairs each failed HEAD in ``link_probes`` with the GETs for the same URL in the next five seconds.

    The join key is the URL and a five-second time bucket, which reduces skew from frequently probed links. Each
    failed HEAD is also stored unpaired and returned until a matching GET arrives, so none waits for a watermark.
    """

    seconds = 5
    output_mode = "append"
    schema = "head_capture_id bigint, get_capture_id bigint, url string, head_status int, get_status int, rescued boolean"
    key = ("head_capture_id", "get_capture_id")

    def prepare(self, probes: DataFrame) -> DataFrame:
        slot_expr = f"unix_seconds(fetched_at) div {self.seconds}"
        failed_heads = probes.where(f"http_method = 'HEAD' AND {STATUS_EXPR} != 200")
        heads = self.each_once(failed_heads, "url", "http_status").selectExpr(
            "capture_id AS head_capture_id",
            "http_status AS head_status",
            "fetched_at AS head_at",
            "url",
            f"explode(array({slot_expr}, {slot_expr} + 1)) AS slot",
        )
        gets = self.each_once(
            probes.where("http_method = 'GET'"), "url", "http_status", "fetch_error"
        ).selectExpr(
            "capture_id AS get_capture_id",
            "http_status AS get_status",
            "fetched_at AS get_at",
            "url",
            f"{slot_expr} AS slot",
            f"{IS_SUCCESSFUL} AS rescued",
        )
        time_range_filter = (
            f"get_at >= head_at AND get_at <= head_at + INTERVAL {self.seconds} SECONDS"
        )
        pairs = (
            heads.join(gets, ["url", "slot"])
            .where(time_range_filter)
            .drop("slot", "head_at", "get_at")
        )
        unpaired_heads = failed_heads.selectExpr(
            "capture_id AS head_capture_id",
            "http_status AS head_status",
            "url",
            "false AS rescued",
        )
        return pairs.unionByName(unpaired_heads, allowMissingColumns=True)

    def read(self) -> DataFrame:
        with_counts = (
            super()
            .read()
            .selectExpr(
                "*",
                "count(get_capture_id) OVER (PARTITION BY head_capture_id) AS pairs",
            )
        )
        return with_counts.where("get_capture_id IS NOT NULL OR pairs = 0").drop(
            "pairs"
        )
