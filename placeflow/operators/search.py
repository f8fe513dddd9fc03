"""Search for a place on each delivery platform and select its store page from the results."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from placeflow.functions import urls
from placeflow.functions.sql import (
    comma_separated,
    evaluate_once,
    quote,
    string_array_literal,
)
from placeflow.functions.text import WHITE_SPACE_CLASS
from placeflow.operators.captures import CAPTURE_ORDER, STATUS_EXPR, latest
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.session import get_shuffle_partitions
from placeflow.sources.markup import with_start_tags
from placeflow.storage.scratch import materialize

SEARCH_ENDPOINT = "https://search.example/html/"
# CSS class that the search engine sets on each result anchor.
RESULT_CLASS = "result__url"
SEARCH_KEY = ("search_url", "platform")
MAX_INLINE_PLATFORMS = 50

_URL_CHAR = f'[^"<>{WHITE_SPACE_CLASS}]'


class Platform(NamedTuple):
    """A delivery platform and the URL path substrings that identify its store pages."""

    name: str
    domain: str
    markers: Sequence[str]


# Platforms to search when the data directory defines no platform rules.
DEFAULT_PLATFORMS = (
    Platform("ubereats", "ubereats.com", ["/store/", "/brand/"]),
    Platform("doordash", "doordash.com", ["/store/"]),
    Platform("grubhub", "grubhub.com", ["/restaurant/"]),
)


@dataclass(frozen=True)
class Platforms:
    """A set of platform rules. Small sets are embedded in the query as literals (``inline``); larger ones are joined."""

    rules: DataFrame
    inline: Sequence[Platform] | None

    @classmethod
    def read(cls, rules: DataFrame) -> "Platforms":
        rules = rules.selectExpr(
            "platform", "domain_name", "array_compact(markers) AS markers"
        )
        rows = rules.take(MAX_INLINE_PLATFORMS + 1)
        return cls(
            rules,
            (
                sorted(Platform(*row) for row in rows)
                if len(rows) <= MAX_INLINE_PLATFORMS
                else None
            ),
        )

    def among(self, names: Sequence[str]) -> list[str]:
        """Return the platforms in ``names`` that have a rule."""
        if self.inline is not None:
            return [platform.name for platform in self.inline if platform.name in names]
        return [
            row.platform
            for row in self.rules.where(self.rules["platform"].isin(*names)).take(
                len(names)
            )
        ]

    def with_each(self, df: DataFrame) -> DataFrame:
        """Cross join the rows with the platform names, adding a ``platform`` column."""
        if self.inline is not None:
            return df.selectExpr(
                "*",
                f"explode({string_array_literal(rule.name for rule in self.inline)}) AS platform",
            )
        num_salts = get_shuffle_partitions(df.sparkSession)
        salted_platforms = self.rules.selectExpr(
            "platform", f"explode(sequence(0, {num_salts - 1})) AS _lot"
        )
        return (
            df.selectExpr("*", f"pmod(hash(*), {num_salts}) AS _lot")
            .join(salted_platforms, "_lot")
            .drop("_lot")
        )

    def with_rule(self, pages: DataFrame) -> DataFrame:
        """Join each search page to the rule for the platform queried in its ``url``."""
        if self.inline is not None:
            rules = comma_separated(
                f"struct({quote(name)}, {quote(domain)}, {string_array_literal(markers)})"
                for name, domain, markers in self.inline
            )
            rules_array = (
                f"CAST(array({rules}) AS array<{self.rules.schema.simpleString()}>)"
            )
            return pages.selectExpr(
                "*",
                f"inline(filter({rules_array}, rule -> {is_platform_search('rule.platform')}))",
            )
        rules = self.rules.selectExpr(
            "*",
            f"substring_index({urls.form_encode('platform')}, '+', -1) AS _last_word",
        )
        pages = pages.selectExpr("*", "substring_index(url, '+', -1) AS _last_word")
        return skew_join(pages, rules, ["_last_word"], "inner", costly_rows=True).where(
            is_platform_search("platform")
        )

    def with_stretches(self, pages: DataFrame) -> DataFrame:
        """Add ``mentions``: the substrings of ``body`` from the start of a URL to the next non-URL character.

        Unless the rules are inlined, all URLs are extracted and ``on_platforms`` filters them later.
        """
        prefix_pattern = "https?://"
        if self.inline is not None:
            domain_pattern = (
                "|".join(re.escape(platform.domain) for platform in self.inline)
                or "(?!)"
            )
            prefix_pattern += rf"(?:www\.)?(?:{domain_pattern})/"
        url_pattern = quote(f"{prefix_pattern}{_URL_CHAR}+")
        return pages.selectExpr(
            "*", f"regexp_extract_all(coalesce(body, ''), {url_pattern}, 0) AS mentions"
        )

    def on_platforms(self, pages: DataFrame) -> DataFrame:
        """Trim each of the ``mentions`` to start at its first platform URL, dropping those without one."""
        if self.inline is not None:
            return pages
        pages = materialize(pages)
        host_variants = (
            "array_distinct(array(host, regexp_replace(host, r'^www\\.', '')))"
        )
        mention_hosts = pages.selectExpr(
            "url", "posexplode(mentions) AS (stretch_pos, stretch)"
        ).selectExpr(
            "*",
            "explode(array_distinct(regexp_extract_all(stretch, 'https?://(?=([^/]*))', 1))) AS host",
        )
        domains = self.rules.selectExpr(
            "substring_index(domain_name, '/', 1) AS _host", "domain_name"
        ).distinct()
        pattern = r"concat(r'https?://(?:www\.)?\Q', domain_name, r'\E/.+')"
        matches = skew_join(
            mention_hosts.selectExpr("*", f"explode({host_variants}) AS _host"),
            domains,
            ["_host"],
            "inner",
        )
        matches = matches.selectExpr(
            "*", f"regexp_extract(stretch, {pattern}, 0) AS mention"
        ).where("mention != ''")
        first_matches = aggregate(
            matches,
            ["url", "stretch_pos"],
            "max_by(mention, length(mention)) AS mention",
        )
        mentions_by_page = aggregate(
            first_matches,
            ["url"],
            "sort_array(collect_list(struct(stretch_pos, mention))) AS found",
        )
        return pages.join(mentions_by_page, "url", "left").selectExpr(
            "* EXCEPT (mentions, found)", "coalesce(found.mention, array()) AS mentions"
        )


def search_url(platform: str, endpoint: str = SEARCH_ENDPOINT) -> str:
    """Return a SQL expression for the URL that searches for a place on the platform."""
    query = urls.form_encode(f"concat_ws(' ', shop_name, address, city, {platform})")
    return f"concat({quote(endpoint)}, '?q=', {query})"


def search_requests(
    places: DataFrame, platforms: Sequence[str], endpoint: str = SEARCH_ENDPOINT
) -> DataFrame:
    """Return one row per place and given ``platform``, with its ``search_url``."""
    exploded = places.selectExpr(
        "*", f"explode({string_array_literal(platforms)}) AS platform"
    )
    return exploded.selectExpr("*", f"{search_url('platform', endpoint)} AS search_url")


def is_platform_search(platform: str) -> str:
    """Return a SQL predicate that checks whether the query in a search page's ``url`` ends with the platform name."""
    return "endswith(url, " + urls.form_encode(f"concat(' ', {platform})") + ")"


def with_latest_responses(requests: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Add the id, status and ``outcome`` of each request's latest capture, without reading bodies."""
    captures = search_pages.selectExpr(
        "url AS search_url", *CAPTURE_ORDER, "http_status", f"{STATUS_EXPR} AS status"
    )
    responses = latest(captures, ["search_url"])
    outcome_expr = """CASE WHEN capture_id IS NULL THEN 'uncaptured' WHEN status IS NULL THEN 'error'
        WHEN status = 200 THEN 'ok' ELSE 'bad_status' END"""
    return skew_join(requests, responses, ["search_url"]).selectExpr(
        "*", f"{outcome_expr} AS outcome"
    )


def with_candidates(pages: DataFrame, platforms: Platforms) -> DataFrame:
    """Replace ``body`` with two arrays of candidate links in page order.

    ``results`` holds the targets of the result anchors. ``mentions`` holds the platform URLs found
    anywhere in the raw page, truncated before their first ``&``.
    """
    link_expr = urls.percent_decode("substring_index(mention, '&', 1)")
    is_result = f"""anchor.class = '{RESULT_CLASS}'
        OR array_contains(split(anchor.class, r'[{WHITE_SPACE_CLASS}]'), '{RESULT_CLASS}')"""
    target_expr = urls.unwrap_redirect("href")
    parsed = with_start_tags(platforms.with_stretches(pages), "a", ["href", "class"])
    return platforms.on_platforms(parsed).selectExpr(
        "* EXCEPT (start_tags, mentions)",
        f"transform(filter(start_tags, anchor -> {is_result}).href, href -> coalesce({target_expr}, '')) AS results",
        f"transform(mentions, mention -> {link_expr}) AS mentions",
    )


def choose_links(pages: DataFrame, platforms: Platforms) -> DataFrame:
    """Select each search page's ``link`` for the platform at the end of its query, or an empty string.

    Use the first result that contains the platform's domain and one of its markers (``tier`` 1),
    falling back to the first mention with a marker (``tier`` 2). Neither tier validates the host, so a
    link may point to another platform or a look-alike domain; ``strict_link`` also requires a host match.
    """
    has_marker = "exists(markers, marker -> contains(link, marker))"
    host_matches = urls.is_on_domain(urls.extract_host("link"), "domain_name")

    def first_match_per_tier(predicate: str) -> str:
        first_result = f"get(filter(results, link -> contains(link, domain_name) AND {predicate}), 0)"
        return f"array({first_result}, get(filter(mentions, link -> {predicate}), 0))"

    searches = platforms.with_rule(with_candidates(pages, platforms))
    by_tier_expr = first_match_per_tier(has_marker)
    strict_expr = first_match_per_tier(f"{has_marker} AND {host_matches}")
    return searches.selectExpr(
        "*", f"{by_tier_expr} AS by_tier", f"{strict_expr} AS strict"
    ).selectExpr(
        "url AS search_url",
        "platform",
        "domain_name",
        *CAPTURE_ORDER,
        "status",
        "coalesce(by_tier[0], by_tier[1], '') AS link",
        "CASE WHEN by_tier[0] IS NOT NULL THEN 1 WHEN by_tier[1] IS NOT NULL THEN 2 END AS tier",
        "coalesce(strict[0], strict[1], '') AS strict_link",
    )


def with_links(requests: DataFrame, choices: DataFrame) -> DataFrame:
    """Join each request to its search page's columns. Unmatched requests get an empty ``link``."""
    return skew_join(requests, choices, SEARCH_KEY).selectExpr(
        "* EXCEPT (link)", "coalesce(link, '') AS link"
    )


def find_off_host_links(
    requests: DataFrame, choices: DataFrame, platforms: Platforms
) -> DataFrame:
    """Return the selected links whose host does not match their platform, with the ``strict_link`` alternative."""
    selected_links = choices.selectExpr(
        *SEARCH_KEY, "domain_name", "strict_link", evaluate_once("link")
    ).where("link != ''")
    links_with_host = selected_links.selectExpr(
        "*", f"{urls.extract_host('link')} AS host"
    )
    off_host_links = materialize(
        links_with_host.where(f"NOT {urls.is_on_domain('host', 'domain_name')}").drop(
            "domain_name"
        )
    )
    host_suffixes = "transform(split(host, '[.]'), (label, at) -> substring_index(host, '.', -at - 1))"
    domains = (
        off_host_links.select("host")
        .distinct()
        .selectExpr("host", f"explode({host_suffixes}) AS domain_name")
    )
    platform_hosts = skew_join(
        domains, platforms.rules, ["domain_name"], "semi"
    ).selectExpr("host", "true AS owned")
    return skew_join(
        requests,
        skew_join(off_host_links, platform_hosts.distinct(), ["host"]),
        SEARCH_KEY,
        "inner",
    ).selectExpr(
        "place_id",
        "platform",
        "link",
        "host",
        "IF(owned, 'other_platform', 'foreign_host') AS finding",
        "strict_link",
    )
