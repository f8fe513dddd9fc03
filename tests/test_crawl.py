"""Crawler tests using stubbed HTTP responses. No test accesses the network."""

import io
import re
import socket
import urllib.request
from email import message_from_string
from itertools import pairwise
from urllib.response import addinfourl

import pytest

from placeflow import cli
from placeflow.plans import crawl
from placeflow.plans.enricher import Enricher
from placeflow.sources.tables import Tables
from placeflow.sources.web import PUBLIC_URL_PATTERN, Fetcher, send_request
from tests.odd_rows import make_menu_html, place
from tests.plain.base import group_by_key, extract_host
from tests.support import assert_same_rows, get_reference, collect_tuples, write_table


def test_incremental_fetches_populate_capture_logs(spark, tmp_path):
    write_table(
        tmp_path / "place_rows.parquet",
        "place_rows",
        [place("a", "Shop", "shop.example", row_pos=0)],
    )
    # The store URL is synthetic test data.
    link = "https://ubereats.com/store/made-up"
    menu = make_menu_html(("Tea", 2))

    def fake_send(method, url, request_body, timeout):
        if url.endswith("doordash"):
            raise TimeoutError("timed out")
        if url.endswith("ubereats"):
            return 200, link
        return 405 if method == "HEAD" else 200, (
            menu if url.endswith("/menu") else "<a href=/menu>"
        )

    kinds_per_run = []
    for _ in range(4):
        job = Enricher.over(spark, str(tmp_path))
        crawl.init_capture_logs(job.tables)
        requests_df = crawl.get_due_restaurant_requests(job, job.feed_places())
        captures_df = crawl.fetch_and_log(
            requests_df, job.tables, Fetcher(0, send=fake_send, allowed="")
        )
        kinds_per_run.append(sorted(row.kind for row in captures_df.collect()))
    assert kinds_per_run == [
        ["home", "search", "search", "search"],
        ["head", "menu"],
        ["get"],
        [],
    ]
    assert_same_rows(
        job.enrich(job.feed_places()).select("ubereats_link", "menu"),
        [(link, [("Tea", "", "2")])],
    )
    assert (
        Tables(spark, str(tmp_path))["site_pages"]
        .select("capture_id")
        .distinct()
        .count()
        == 2
    )


def test_school_commands_bootstrap_from_empty_folder(spark, tmp_path, capsys):
    common_args = [
        "--data",
        str(tmp_path / "data"),
        "--location",
        "Elm",
        "--location",
        "Oak",
    ]
    cli.main(["fetch", "schools", *common_args])
    cli.main(["fetch", "schools", *common_args])
    cli.main(["fetch", "school-retries", *common_args])
    cli.main(["schools", *common_args, "--output", str(tmp_path / "out")])
    lines = capsys.readouterr().out.splitlines()
    assert lines[:3] == [f"0 requests captured, {count} refused" for count in (2, 2, 0)]
    assert "Missing Data Report: 2 rows saved" in lines


def test_requests_are_rate_limited_per_host(spark):
    requests_df = spark.range(24).selectExpr(
        "'GET' AS http_method",
        "concat('http://', id % 4, '.example/', id) AS url",
        "'' AS request_body",
        "1 AS timeout",
    )
    fetcher = Fetcher(0.1, per_wave=4, send=lambda *request: (200, ""), allowed="")
    batches = [batch_df.collect() for batch_df in fetcher.waves(requests_df)]
    captures = [row for batch in batches for row in batch]
    assert [len(batch) for batch in batches] == [0, 16, 8]
    assert len({row.url for row in captures}) == 24
    for host_captures in group_by_key(
        captures, lambda row: extract_host(row.url)
    ).values():
        timestamps = sorted(row.fetched_at for row in host_captures)
        assert (
            min(
                (later - earlier).total_seconds()
                for earlier, later in pairwise(timestamps)
            )
            >= 0.099
        )


def test_requests_to_reserved_hosts_are_rejected_and_not_logged(
    spark, odd_dir, tmp_path
):
    captures_df = crawl.capture_fetch_live(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        captures_df.select("kind", "url"),
        [request[:2] for request in get_reference(odd_dir).fetch_frontier()],
    )
    assert set(collect_tuples(captures_df.select("capture_id", "fetch_error"))) == {
        (None, "not a public web address")
    }
    assert not any(log in Tables(spark, str(tmp_path)) for log in crawl.LOGS)


@pytest.mark.parametrize(
    "url",
    [
        "file:///etc/hosts",
        "ftp://example.org",
        "http://localhost",
        "http://a.test.",
        "a.org",
    ],
)
def test_non_public_urls_are_rejected(url):
    assert not re.match(PUBLIC_URL_PATTERN, url)


@pytest.fixture
def canned_web(monkeypatch):
    """Stub HTTP responses by URL path. The hostnames and IP addresses are test values and are never contacted."""
    responses = {
        "/moved": (302, "Location: /caf%C3%A9%20x", b""),
        "/caf%C3%A9%20x": (
            404,
            "Content-Type: text/html; charset=latin-1",
            "é".encode("latin-1"),
        ),
        "/inwards": (302, "Location: http://inside.example.org/", b""),
    }

    def fake_http_open(handler, request):
        status, header, body = responses[request.selector]
        response = addinfourl(
            io.BytesIO(body), message_from_string(header), request.full_url, status
        )
        response.msg = ""
        return response

    monkeypatch.setattr(urllib.request, "getproxies", dict)
    monkeypatch.setattr(urllib.request.HTTPHandler, "http_open", fake_http_open)
    monkeypatch.setattr(
        socket,
        "getaddrinfo",
        lambda host, port: [(("10.0.0.1" if "inside" in host else "1.2.3.4", 0),)],
    )


def test_redirects_are_followed_but_not_into_private_networks(canned_web):
    assert send_request("GET", "http://example.org/moved", "", 1) == (404, "é")
    assert send_request("GET", "http://example.org/café x", "", 1) == (404, "é")
    with pytest.raises(ValueError, match="public"):
        send_request("GET", "http://example.org/inwards", "", 1)
