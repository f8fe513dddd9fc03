import re
from collections import Counter
from datetime import timedelta
from functools import cached_property
from hashlib import sha256
from itertools import takewhile
from statistics import geometric_mean, mean, median
from types import SimpleNamespace as Row
from urllib.parse import parse_qsl, quote_plus, unquote, urlsplit

from tests.plain.base import (
    PLACE_FIELDS,
    parse_price,
    group_by_key,
    extract_host,
    deduplicate_and_sort_captures,
    get_latest_captures,
    get_http_status,
)
from tests.plain.pages import ReferencePages, choose_page, parse_page
from tests.plain.places import ReferencePlaces

PLATFORMS = ("ubereats", "doordash", "grubhub")


def build_search_url(place, platform):
    return "https://search.example/html/?q=" + quote_plus(
        " ".join([place.shop_name, place.address, place.city, platform])
    )


def unwrapped(href):
    parts = urlsplit(href)
    return next(
        (
            value
            for key, value in parse_qsl(parts.query)
            if key == "uddg" and parts.path == "/l/"
        ),
        href,
    )


def matches_domain(link, rule):
    return extract_host(link) == rule.domain_name or extract_host(link).endswith(
        "." + rule.domain_name
    )


class Plain(ReferencePlaces, ReferencePages):
    """Pure-Python reference implementation of the restaurant pipelines for one data folder."""

    @cached_property
    def rules(self):
        return {rule.platform: rule for rule in self.table("platform_rules")}

    @cached_property
    def overrides(self):
        return sorted(self.table("name_overrides"), key=lambda rule: rule.rule_pos)

    @cached_property
    def searches(self):
        return get_latest_captures(self.table("search_pages"))

    @cached_property
    def probes(self):
        return get_latest_captures(
            self.table("link_probes"), lambda row: (row.http_method, row.url)
        )

    def candidates(self, url):
        if get_http_status(self.searches.get(url)) != 200:
            return []
        body = self.searches[url].body or ""
        results = [
            unwrapped(href or "")
            for href, _, classes in parse_page(body).anchors()
            if "result__url" in classes
        ]
        domain_pattern = "|".join(
            re.escape(rule.domain_name) for rule in self.rules.values()
        )
        url_matches = (
            re.finditer(rf'https?://(www[.])?({domain_pattern})/[^<>"\s]+', body)
            if domain_pattern
            else ()
        )
        mentions = [
            unquote(url_match[0].partition("&")[0]) for url_match in url_matches
        ]
        return [
            (tier, pos, link)
            for tier, links in ((1, results), (2, mentions))
            for pos, link in enumerate(links)
        ]

    def matches(self, place, platform):
        """Return matching (link, tier) pairs in priority order, followed by a ("", None) no-match sentinel."""
        rule = self.rules.get(platform, Row(markers=[]))
        marker_matches = [
            c
            for c in self.candidates(build_search_url(place, platform))
            if any(m is not None and m in c[2] for m in rule.markers)
        ]
        return [
            *(
                (link, tier)
                for tier, _, link in marker_matches
                if tier == 2 or rule.domain_name in link
            ),
            ("", None),
        ]

    def alive(self, link):
        head_status, get_status = (
            get_http_status(self.probes.get((method, link)))
            for method in ("HEAD", "GET")
        )
        return head_status is not None and 200 in (head_status, get_status)

    def enrich(self, place, get_capture=None):
        get_capture = get_capture or self.current.get
        result = Row(
            **vars(place),
            rule=next(
                (r for r in self.overrides if r.needle in place.shop_name.lower()), None
            ),
        )
        result.offered = [self.matches(place, platform)[0][0] for platform in PLATFORMS]
        result.home_url, result.menu_url, page_url, result.outcome = choose_page(
            place.website, get_capture
        )
        result.page = get_capture(page_url) if page_url and not result.rule else None
        if result.rule:
            result.links = [
                getattr(result.rule, platform) or "" for platform in PLATFORMS
            ]
            result.menu = [
                tuple(text or "" for text in item.values())
                for item in result.rule.menu or ()
                if item
            ]
        else:
            result.links = [link if self.alive(link) else "" for link in result.offered]
            result.menu = parse_page(result.page.body).menu() if result.page else []
        result.failures = ["Menu Not Found"] * (not result.menu) + [
            "Ordering Links Not Found"
        ] * (not any(result.links[:2]))
        return result

    @cached_property
    def enriched(self):
        return [self.enrich(place) for place in self.feed]

    @cached_property
    def cities(self):
        return group_by_key(self.enriched, lambda p: (p.state_code, p.city))

    def restaurant_enrichment_run(self):
        places = [
            self.enrich(Row(**dict(zip(PLACE_FIELDS, place))))
            for place in self.places_ingest()
        ]
        return [
            (p.place_id, p.shop_name, sorted(p.menu), *p.links[:2], p.failures)
            for p in places
        ]

    def search_link_candidates(self):
        return [
            (url, *candidate)
            for url in self.searches
            for candidate in self.candidates(url)
        ]

    def platform_link_first(self):
        return [
            (p.place_id, platform, *self.matches(p, platform)[0])
            for p in self.feed
            for platform in self.rules
        ]

    def platform_link_host_audit(self):
        for place in self.feed:
            for platform, rule in self.rules.items():
                top_link, *other_links = (
                    link for link, _ in self.matches(place, platform)
                )
                if top_link and not matches_domain(top_link, rule):
                    finding = (
                        "other_platform"
                        if any(matches_domain(top_link, r) for r in self.rules.values())
                        else "foreign_host"
                    )
                    strict_link = next(
                        (link for link in other_links if matches_domain(link, rule)), ""
                    )
                    yield place.place_id, platform, top_link, extract_host(
                        top_link
                    ), finding, strict_link

    def platform_links_pivot(self):
        return [
            (p.place_id, bool(p.rule), *p.links, sum(map(bool, p.links)))
            for p in self.enriched
        ]

    def restaurant_links(self):
        return [
            (p.place_id, p.shop_name, *p.links[:2])
            for p in self.enriched
            if any(p.links[:2])
        ]

    def site_menu_assembly(self):
        redirects = {
            url: target
            for url, outcome, target, _ in self.page_refresh_chains()
            if outcome == "resolved"
        }
        outlinks = group_by_key(
            [link for link in self.page_link_resolve() if link[4] == "good"],
            lambda link: link[0],
        )
        home_urls = {p.home_url for p in self.enriched}
        for p in (p for p in self.enriched if p.home_url and not p.rule):
            seed_url = redirects.get(p.home_url, p.home_url)
            visited = [(0, seed_url)] if seed_url in self.pages else []
            for depth, url in visited:
                targets = {
                    link[1]
                    for link in outlinks[url]
                    if link[1] == p.home_url or link[1] not in home_urls
                }
                targets -= {visited_url for _, visited_url in visited}
                visited += [
                    (depth + 1, target)
                    for target in targets
                    if extract_host(target) == extract_host(seed_url)
                ]
            items = [
                (url, *item[:4], depth)
                for depth, url in sorted(visited)
                for item in self.pages[url].items
            ]
            published = {(name.lower(), price) for name, _, price in p.menu}
            for dish_key, (item, *_) in group_by_key(
                items, lambda item: (item[2].lower(), item[4])
            ).items():
                yield p.place_id, *item, dish_key not in published

    def restaurant_menus(self):
        return [
            (p.place_id, pos, p.shop_name, *item)
            for p in self.enriched
            for pos, item in enumerate(p.menu)
        ]

    def restaurant_missing_report(self):
        return [
            (p.shop_name, p.place_id, p.place_id, reason)
            for p in self.enriched
            for reason in p.failures
        ]

    def restaurant_menus_as_of(self):
        history = group_by_key(self.table("site_pages"), lambda row: row.url)
        for place in self.feed:
            snapshot = self.enrich(
                place,
                lambda url, as_of=place.exported_at: get_latest_captures(
                    c for c in history[url] if c.fetched_at <= as_of
                ).get(url),
            )
            for pos, item in enumerate(snapshot.menu):
                yield place.place_id, pos, place.exported_at, snapshot.page and snapshot.page.capture_id, *item

    def restaurant_failure_causes(self):
        for p in self.enriched:
            statuses = {
                get_http_status(self.searches.get(build_search_url(p, name)))
                for name in PLATFORMS[:2]
                if name in self.rules
            }
            menu_cause = (
                p.outcome
                if p.outcome in ("no_website", "home_failed", "menu_failed")
                else "no_items"
            )
            link_cause = (
                "link_invalid"
                if any(p.offered[:2])
                else "search_failed" if statuses - {200} else "no_match"
            )
            for reason in p.failures:
                cause = menu_cause if reason.startswith("Menu") else link_cause
                yield p.place_id, reason, "override" if p.rule else cause, bool(
                    p.links[2]
                )

    def requests(self):
        """Return each required request with its place count and its captures in chronological order."""
        place_counts = Counter()
        for p in (p for p in self.enriched if not p.rule):
            links = {self.matches(p, platform)[0][0] for platform in self.rules} - {""}
            head_rejected = {
                link
                for link in links
                if get_http_status(self.probes.get(("HEAD", link))) not in (200, None)
            }
            place_counts.update(
                ("search", url)
                for url in {build_search_url(p, name) for name in self.rules}
            )
            place_counts.update(
                [
                    *(("head", link) for link in links),
                    *(("get", link) for link in head_rejected),
                ]
            )
            pages = {
                "home": p.home_url,
                "menu": re.match("https?://", p.menu_url) and p.menu_url,
            }
            place_counts.update((kind, url) for kind, url in pages.items() if url)
        history = group_by_key(
            self.table("link_probes"), lambda row: (row.http_method.lower(), row.url)
        )
        for kind, log in (
            ("search", "search_pages"),
            ("home", "site_pages"),
            ("menu", "site_pages"),
        ):
            history |= group_by_key(
                self.table(log), lambda row, kind=kind: (kind, row.url)
            )
        return [
            ((*request, count), deduplicate_and_sort_captures(history[request]))
            for request, count in place_counts.items()
        ]

    def fetch_frontier(self):
        return [request for request, captures in self.requests() if not captures]

    def retry_frontier(self):
        for request, captures in self.requests():
            recent_failures = list(
                takewhile(
                    lambda row: get_http_status(row) in (None, 429)
                    or get_http_status(row) >= 500,
                    captures[::-1],
                )
            )
            if 0 < len(recent_failures) < 3:
                yield *request, len(recent_failures), get_http_status(
                    recent_failures[0]
                ), recent_failures[0].fetched_at

    def stale_capture_frontier(self):
        as_of = max(
            row.fetched_at
            for log in ("search_pages", "site_pages", "link_probes")
            for row in self.table(log)
        )
        for (kind, url, count), captures in self.requests():
            for latest in captures[-1:]:
                if as_of - latest.fetched_at > timedelta(hours=720):
                    yield kind, url, latest.capture_id, latest.fetched_at, get_http_status(
                        latest
                    ) == 200, count

    def menu_price_index(self):
        timestamps = [row.fetched_at for row in self.table("site_pages")]
        week = timedelta(days=7)
        first_monday = min(timestamps).replace(
            hour=0, minute=0, second=0, microsecond=0
        ) - timedelta(min(timestamps).weekday())
        week_starts = [
            first_monday + offset * week
            for offset in range((max(timestamps) - first_monday) // week + 1)
        ]
        prices = {
            (url, dish, week_start): parse_price(price)
            for url, dish, _, price, valid_from, valid_to, _ in self.menu_price_history()
            for week_start in week_starts
            if parse_price(price)
            and valid_from <= week_start
            and (valid_to is None or week_start < valid_to)
        }
        for state, places in group_by_key(
            self.feed, lambda place: place.state_code
        ).items():
            urls, price_index = {
                choose_page(place.website, self.current.get)[2] for place in places
            }, 100
            keys_by_week = group_by_key(
                (key for key in prices if key[0] in urls), lambda key: key[2]
            )
            for week_start in week_starts:
                pairs = [
                    (prices[key], prices.get((*key[:2], week_start - week)))
                    for key in keys_by_week[week_start]
                ]
                if ratios := [float(new / old) for new, old in pairs if old]:
                    price_index *= geometric_mean(ratios)
                    change_counts = sum(ratio > 1 for ratio in ratios), sum(
                        ratio < 1 for ratio in ratios
                    )
                    yield state, week_start, len(
                        ratios
                    ), *change_counts, geometric_mean(ratios), price_index

    def changes_since(self, baseline):
        columns = (
            "shop_name",
            "menu",
            "ubereats_link",
            "doordash_link",
            "failure_reasons",
        )
        old_by_id = {row[0]: row[1:] for row in baseline.restaurant_enrichment_run()}
        for place_id, *new in self.restaurant_enrichment_run():
            old = old_by_id.pop(place_id, ())
            if old != tuple(new):
                changed_columns = sorted(
                    name
                    for name, before, after in zip(columns, old, new)
                    if before != after
                )
                old_items = Counter(old and old[1])
                new_items = Counter(new[1])
                change_type = "changed" if old else "added"
                yield place_id, change_type, new[0], *new[2:4], changed_columns, (
                    new_items - old_items
                ).total(), (old_items - new_items).total()
        yield from (
            (place_id, "removed", "", "", "", [], 0, len(old[1]))
            for place_id, old in old_by_id.items()
        )

    def manifest(self, get_file_name=lambda row: row.archive_name):
        by_archive = group_by_key(
            [listing for listing in self.exported if all(listing[:2])],
            lambda listing: listing[6],
        )
        for row in self.table("place_archives"):
            name, content = row.archive_name, row.zip_bytes
            checks = dict(
                ignored=name not in self.archives,
                empty=not content,
                corrupt=self.archives.get(name) is None,
            )
            status = next((status for status in checks if checks[status]), "read")
            yield get_file_name(row), len(content), sha256(
                content
            ).hexdigest(), status, len({listing[0] for listing in by_archive[name]})

    def enrichment_coverage_rollup(self):
        groups = {("city", *city): places for city, places in self.cities.items()} | {
            ("total", "", ""): self.enriched
        }
        groups |= group_by_key(self.enriched, lambda p: ("state", p.state_code, ""))
        for group, places in groups.items():
            metrics = [
                (
                    1,
                    bool(p.menu),
                    len(p.menu),
                    *map(bool, p.links),
                    all(p.links),
                    not p.failures,
                )
                for p in places
            ]
            yield *group, *map(sum, zip([0] * 8, *metrics))

    def shared_link_audit(self):
        for idx, platform in enumerate(PLATFORMS):
            for link, places in group_by_key(
                self.enriched, lambda p, idx=idx: p.links[idx]
            ).items():
                if link and len(places) > 1:
                    names = {p.shop_name.lower() for p in places}
                    cities = {(p.state_code, p.city) for p in places}
                    yield platform, link, len(places), len(names), len(cities), min(
                        p.place_id for p in places
                    )

    def chain_footprint(self):
        def normalize_website(place):
            return re.split(
                "[?#]",
                re.sub("^https?://", "", place.website.lower()).removeprefix("www."),
            )[0].rstrip("/")

        for key, places in group_by_key(self.enriched, normalize_website).items():
            if "." in key and len(places) > 1:
                name = Counter(sorted(p.shop_name for p in places)).most_common(1)[0][0]
                states = {p.state_code for p in places} - {""}
                cities = {(p.state_code, p.city) for p in places if p.city}
                yield key, name, len(places), len(states), len(cities), sum(
                    any(p.links[:2]) for p in places
                )

    def city_menu_prices(self):
        for city, places in self.cities.items():
            menus = list(filter(None, map(amounts, places)))
            if prices := [amount for menu in menus for amount in menu]:
                yield *city, len(menus), len(prices), *(
                    float(agg(prices)) for agg in (min, median, mean, max)
                )

    def top_dishes_per_city(self):
        for city, places in self.cities.items():
            dish_counts = Counter(
                sorted(
                    dish
                    for p in places
                    for dish in {item[0].lower() for item in p.menu}
                )
            )
            yield from (
                (*city, rank, *entry)
                for rank, entry in enumerate(dish_counts.most_common(5), 1)
            )


def amounts(place):
    return [
        amount for item in place.menu if (amount := parse_price(item[2])) is not None
    ]
