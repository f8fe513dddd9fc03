"""HTTP fetching on the executors to populate the capture logs."""

import ipaddress
import re
import socket
import string
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote as escape
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from placeflow.functions import urls
from placeflow.functions.sql import quote
from placeflow.relational.joins import repartition_for_fanout
from placeflow.relational.sequences import Ordering, with_running_total
from placeflow.storage.scratch import materialize

USER_AGENT = "placeflow/0.1"
# Top-level domains reserved for tests, examples and private networks.
RESERVED_DOMAINS = "example|test|invalid|localhost|local|internal"
_HOST_END = r"\.?(?:[:/?#]|$)"
PUBLIC_URL_PATTERN = rf"(?i)^https?://[^/?#:]+\.(?!(?:{RESERVED_DOMAINS}){_HOST_END})[^/?#:.]+{_HOST_END}"
NON_PUBLIC_URL_ERROR = "not a public web address"

Send = Callable[[str, str, str, float], tuple[int, str]]

_RESPONSE_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "fetch_error": pa.string(),
        "body": pa.string(),
    }
)


class _PublicAddressGuard(urllib.request.BaseHandler):
    """SSRF guard: URLs come from untrusted pages, so requests and redirects must not reach internal addresses."""

    def default_open(self, request: urllib.request.Request) -> None:
        if not re.match(PUBLIC_URL_PATTERN, request.full_url):
            raise ValueError(NON_PUBLIC_URL_ERROR)
        address_info = socket.getaddrinfo(urlsplit(request.full_url).hostname, None)
        if not all(
            ipaddress.ip_address(address[0]).is_global for *_, address in address_info
        ):
            raise ValueError(NON_PUBLIC_URL_ERROR)


def send_request(
    method: str, url: str, request_body: str, timeout: float
) -> tuple[int, str]:
    """Send a request and return the final status and response text. Any body is sent as the form field ``data``."""
    form_data = urlencode({"data": request_body}).encode() if request_body else None
    request = urllib.request.Request(
        escape(url, safe=string.punctuation),
        form_data,
        {"User-Agent": USER_AGENT},
        method=method,
    )
    try:
        response = urllib.request.build_opener(_PublicAddressGuard).open(
            request, timeout=timeout
        )
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class Fetcher:
    """Rate-limited fetcher that waits ``pause_seconds`` between a response and the next request to that host.

    Hosts are fetched in parallel, but requests to the same host are sequential. To handle
    high-volume hosts such as the search engine, requests are sent in successive batches (waves) of
    at most ``per_wave`` requests per host. This keeps tasks short, and at most one wave is retried
    after an executor loss or an interrupted run.
    """

    pause_seconds: float = 1.0
    per_wave: int = 600
    allowed: str = PUBLIC_URL_PATTERN
    send: Send = send_request

    def waves(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Yield waves that append response columns to ``http_method``, ``url``, ``request_body`` and ``timeout``.

        The first wave contains error rows for URLs that do not match ``allowed``. Evaluating a wave
        sends its requests, so write each one exactly once before advancing to the next.
        """
        requests_df = materialize(requests_df)
        is_allowed = f"url RLIKE {quote(self.allowed)}"
        yield requests_df.where(f"NOT {is_allowed}").selectExpr(
            "*",
            "now() AS fetched_at",
            "int(NULL) AS http_status",
            f"'{NON_PUBLIC_URL_ERROR}' AS fetch_error",
            "string(NULL) AS body",
        )
        allowed_df = requests_df.where(is_allowed).selectExpr(
            "*", f"{urls.extract_host('url')} AS _host", "xxhash64(*) AS _lot"
        )
        if allowed_df.isEmpty():
            return
        ordering = Ordering(["_host"], ["_lot"], "shiftright(_lot, 52)")
        queued_df = materialize(
            with_running_total(
                allowed_df, ordering, "1", "_turn", "_turns"
            ).sortWithinPartitions("_turn")
        )
        schema = StructType([*queued_df.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
        fetch_partition = partial(_fetch_batches, self.send, self.pause_seconds)
        for offset in range(
            0, queued_df.selectExpr("max(_turns)").first()[0], self.per_wave
        ):
            wave_df = repartition_for_fanout(
                queued_df.where(
                    f"_turn > {offset} AND _turn <= {offset + self.per_wave}"
                ),
                ["_host"],
            )
            responses_df = wave_df.sortWithinPartitions("_turn").mapInArrow(
                fetch_partition, schema
            )
            yield responses_df.drop("_host", "_lot", "_turn", "_turns")
            time.sleep(self.pause_seconds)


def _fetch_batches(
    send: Send, pause_seconds: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_request_at: dict[str, float] = {}
    for chunk in (
        batch.slice(start, 50)
        for batch in batches
        for start in range(0, batch.num_rows, 50)
    ):
        next_request_at, responses = {
            host: ready_at
            for host, ready_at in next_request_at.items()
            if ready_at > time.monotonic()
        }, []
        for request in chunk.to_pylist():
            time.sleep(
                max(0.0, next_request_at.get(request["_host"], 0.0) - time.monotonic())
            )
            responses.append(_fetch_response(send, request))
            next_request_at[request["_host"]] = time.monotonic() + pause_seconds
        response_batch = pa.RecordBatch.from_pylist(responses, _RESPONSE_SCHEMA)
        yield pa.record_batch(
            [*chunk.columns, *response_batch.columns],
            schema=pa.schema([*chunk.schema, *_RESPONSE_SCHEMA]),
        )


def _fetch_response(send: Send, request: dict) -> dict:
    response = {"fetched_at": time.time_ns() // 1000}
    try:
        status, body = send(
            request["http_method"],
            request["url"],
            request["request_body"],
            request["timeout"],
        )
    except (OSError, ValueError, LookupError, HTTPException) as error:
        return response | {"fetch_error": f"{type(error).__name__}: {error}"}
    return response | {"http_status": status, "body": body}
