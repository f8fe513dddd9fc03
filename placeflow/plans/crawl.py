"""Keep the capture logs complete by listing missing requests and fetching them.

A response can trigger follow-up requests: a search leads to a probe, a home page to a menu page, and
a geocoded town to an area query. Three rounds of listing and fetching therefore complete the logs.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.sql import comma_separated, quote
from placeflow.operators import frontier, maps, probes, search
from placeflow.operators.overrides import NEEDS_LOOKUP
from placeflow.plans.enricher import Enricher
from placeflow.plans.schools import SchoolJob
from placeflow.relational.keyed import aggregate
from placeflow.sources.tables import SCHEMAS, Tables
from placeflow.sources.web import NON_PUBLIC_URL_ERROR, Fetcher
from placeflow.storage.files import literal_path, read_parquet, write_parquet
from placeflow.storage.published import Output
from placeflow.storage.scratch import materialize, new_scratch_path, scratch_scope

# Request kind -> (destination log, HTTP method, timeout in seconds).
REQUEST_KINDS = {
    "search": ("search_pages", "GET", 10),
    "home": ("site_pages", "GET", 10),
    "menu": ("site_pages", "GET", 10),
    "head": ("link_probes", "HEAD", 5),
    "get": ("link_probes", "GET", 5),
    "geocode": ("map_responses", "GET", 30),
    "area": ("map_responses", "POST", 30),
}
LOGS = sorted({log for log, _, _ in REQUEST_KINDS.values()})


def init_capture_logs(tables: Tables) -> None:
    """Create any missing capture logs as empty Parquet datasets."""
    for name in LOGS:
        write_parquet(
            read_parquet(tables.spark, SCHEMAS[name]), tables.path(name), "ignore"
        )


def get_due_restaurant_requests(
    job: Enricher,
    places: DataFrame,
    filter_due: Callable[[DataFrame, DataFrame], DataFrame] = frontier.never_made,
) -> DataFrame:
    """Return the places' required requests that ``filter_due`` selects: never attempted, retryable or stale.

    Places with an override require no requests.
    """
    places = job.with_rule_pos(places).where(NEEDS_LOOKUP)
    required_requests = frontier.build_required_requests(
        searches=search.with_links(
            job.search_requests(places), job.link_choices(places)
        ),
        sites=job.with_chosen_pages(places),
        validation=probes.validate(job.tables["link_probes"]),
    )
    return filter_due(required_requests, job.attempts())


def fetch_and_log(
    requests: DataFrame, logs: Tables, fetcher: Fetcher, output_dir: str | None = None
) -> DataFrame:
    """Send the requests and append the responses to the logs, or to logs of the same names in ``output_dir``.

    New captures get IDs above all existing ones, and are returned with their ``log`` but without bodies.
    Requests that the fetcher rejects are returned with a null ``capture_id`` and remain pending.
    """
    kind_entries = comma_separated(
        f"'{kind}', struct('{log}' AS log, '{method}' AS http_method, {timeout} AS timeout)"
        for kind, (log, method, timeout) in REQUEST_KINDS.items()
    )
    request_body_expr = (
        "request_body" if "request_body" in requests.columns else "'' AS request_body"
    )
    target_logs = Tables(logs.spark, output_dir or logs.folder)
    captures_path = new_scratch_path(logs.spark)
    last_id = _get_max_capture_id(
        *(
            tables[name]
            for tables in (logs, target_logs)
            for name in LOGS
            if name in tables
        )
    )
    for batch in fetcher.waves(
        requests.selectExpr(
            "kind",
            "url",
            request_body_expr,
            f"inline(array(map({kind_entries})[kind]))",
        )
    ):
        with scratch_scope(logs.spark):
            capture_id_expr = f"IF(fetch_error = {quote(NON_PUBLIC_URL_ERROR)}, NULL, monotonically_increasing_id() + {last_id + 1})"
            responses = materialize(
                batch.selectExpr("*", f"{capture_id_expr} AS capture_id")
            )
            captures = responses.where("capture_id IS NOT NULL")
            for name, max_id in aggregate(
                captures, ["log"], "max(capture_id)"
            ).collect():
                write_parquet(
                    captures.where(f"log = '{name}'").select(*logs[name].columns),
                    target_logs.path(name),
                    "append",
                )
                last_id = max(last_id, max_id)
            write_parquet(responses.drop("body"), captures_path, "append")
    return logs.spark.read.parquet(literal_path(captures_path))


def _get_max_capture_id(*logs: DataFrame) -> int:
    ids = reduce(DataFrame.union, (log.select("capture_id") for log in logs))
    return ids.selectExpr("coalesce(max(capture_id), 0)").first()[0]


def fetch_frontier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the next crawl frontier: the restaurant job's required requests that were never captured."""
    job = Enricher.over(spark, data_dir)
    return Output.at(spark, output).replace_table(
        "work_list", get_due_restaurant_requests(job, job.feed_places())
    )


def retry_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required requests eligible for retry after a timeout, throttling or server error on the last attempt."""
    job = Enricher.over(spark, data_dir)
    return get_due_restaurant_requests(job, job.feed_places(), frontier.worth_repeating)


def stale_capture_frontier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the required requests last captured over 30 days ago, so prices and links get refreshed."""
    job = Enricher.over(spark, data_dir)
    stale_requests = get_due_restaurant_requests(
        job, job.feed_places(), frontier.gone_stale
    )
    return Output.at(spark, output).replace_table("stale_work_list", stale_requests)


def map_retry_frontier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the school job's requests whose latest attempt failed, so one failure never drops a town permanently."""
    job = SchoolJob.over(spark, data_dir)
    failed_requests = maps.find_failed_requests(
        job.geocoded(), job.tables["map_responses"]
    )
    return Output.at(spark, output).replace_table("map_work_list", failed_requests)


def map_fetch_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school job's required geocoder and area requests that were never captured."""
    job = SchoolJob.over(spark, data_dir)
    return maps.find_pending_requests(job.geocoded(), job.tables["map_responses"])


def capture_fetch_live(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Send the restaurant job's pending requests and append the responses to the logs in ``output``."""
    output_dir = Output.at(spark, output).folder
    captures = fetch_and_log(
        fetch_frontier(spark, data_dir, output_dir),
        Tables(spark, data_dir),
        Fetcher(),
        output_dir,
    )
    return captures.select(
        "log", "capture_id", "kind", "http_method", "url", "http_status", "fetch_error"
    )
