import re
from collections import Counter
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import combinations, groupby
from statistics import median
from types import SimpleNamespace as Row
from urllib.parse import urljoin

from tests.plain.base import (
    ReferenceTables,
    parse_price,
    deduplicate_by_key,
    group_by_key,
    deduplicate_and_sort_captures,
    get_latest_captures,
    get_http_status,
)

VOID_ELEMENTS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


class ParsedPage(HTMLParser):
    """A parsed HTML tree in which each element lists all its descendant text nodes."""

    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html):
        super().__init__()
        self.root = Row(tag=None, strings=[])
        self.path = [self.root]
        self.elements = []
        self.in_text = False
        self.feed(html or "")
        self.close()
        self.nodes = [node for node in self.root.strings if node.text.strip()]
        for position, node in enumerate(self.nodes):
            node.position = position

    def handle_starttag(self, tag, attrs):
        self.elements.append(
            Row(
                tag=tag,
                strings=[],
                attributes={name: value or "" for name, value in attrs},
            )
        )
        self.path = self.path + self.elements[-1:] * (tag not in VOID_ELEMENTS)
        self.in_text = False

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        self.path, self.in_text = self.path[: max(depths, default=None)], False

    def handle_data(self, data):
        if not self.in_text:
            self.add_string(
                (
                    self.path[-1].tag
                    if self.path[-1].tag in ("script", "style")
                    else "text"
                ),
                "",
            )
        self.root.strings[-1].text += data
        self.in_text = True

    def handle_comment(self, data):
        self.add_string("comment", data)
        self.in_text = False

    def handle_decl(self, decl):
        self.in_text = False

    def add_string(self, kind, text):
        node = Row(kind=kind, text=text, ancestors=self.path[::-1][:3], position=None)
        for element in self.path:
            element.strings.append(node)

    def text_nodes(self):
        for node in self.nodes:
            positions_by_ancestor = [
                [s.position for s in ancestor.strings if s.position is not None]
                for ancestor in node.ancestors
            ]
            yield node.position, node.kind, node.text.strip(), [
                (positions[0], positions[-1]) for positions in positions_by_ancestor
            ]

    def anchors(self):
        for anchor in (element for element in self.elements if element.tag == "a"):
            label = "".join(node.text for node in anchor.strings if node.kind == "text")
            yield anchor.attributes.get("href"), " ".join(
                label.split()
            ), anchor.attributes.get("class", "").split()

    @cached_property
    def items(self):
        candidates = []
        for node in self.nodes:
            for price_token in re.findall(r"[$]\d+(?:[.]\d\d)?", node.text)[:1]:
                for level, ancestor in enumerate(node.ancestors, 1):
                    name, *description_parts = [
                        " ".join(s.text.split())
                        for s in ancestor.strings
                        if s.text.strip() not in ("", price_token)
                    ] or [""]
                    candidates.append(
                        (
                            node.position,
                            name,
                            " ".join(description_parts)[:200],
                            price_token[1:],
                            level,
                        )
                    )
        return deduplicate_by_key(
            [item for item in candidates if 3 <= len(item[1]) <= 99],
            lambda item: item[0],
        )

    def menu(self):
        return [
            item[1:4]
            for item in deduplicate_by_key(
                self.items[:15], lambda item: (item[1].lower(), item[3])
            )
        ]


parse_page = cache(ParsedPage)


def resolve_url(base_url, href):
    try:
        return urljoin(base_url, href).partition("#")[0]
    except ValueError:
        return None


def choose_page(website, get_capture):
    """Return a website's home URL, menu URL, URL selected for parsing, and selection outcome."""
    if not website:
        return "", "", "", "no_website"
    home_url = website if website[:4] == "http" else f"http://{website}"
    if get_http_status(get_capture(home_url)) != 200:
        return home_url, "", "", "home_failed"
    links = [
        (href, label)
        for href, label, _ in parse_page(get_capture(home_url).body).anchors()
        if href is not None
    ]
    menu_hrefs = [
        href
        for href, label in links
        if re.search("menu|food", href.lower()) or "menu" in label.lower()
    ]
    if not menu_hrefs:
        return home_url, "", home_url, "home_only"
    menu_url = resolve_url(home_url, menu_hrefs[0]) or ""
    selection = {200: (menu_url, "menu_page"), None: ("", "menu_failed")}.get(
        get_http_status(get_capture(menu_url)), (home_url, "home_fallback")
    )
    return home_url, menu_url, *selection


class ReferencePages(ReferenceTables):
    @cached_property
    def current(self):
        return get_latest_captures(self.table("site_pages"))

    @cached_property
    def pages(self):
        return {
            url: parse_page(capture.body)
            for url, capture in self.current.items()
            if get_http_status(capture) == 200
        }

    def html_anchor_scan(self):
        return [
            (url, pos, *anchor)
            for url, page in self.pages.items()
            for pos, anchor in enumerate(page.anchors())
        ]

    def html_text_scan(self):
        return [
            (url, *node)
            for url, page in self.pages.items()
            for node in page.text_nodes()
        ]

    def menu_item_extract(self):
        return [(url, *item) for url, page in self.pages.items() for item in page.items]

    def page_menus(self):
        return [
            (url, pos, *item)
            for url, page in self.pages.items()
            for pos, item in enumerate(page.menu())
        ]

    def menu_page_select(self):
        return [
            (place.place_id, *choose_page(place.website, self.current.get))
            for place in self.feed
        ]

    def page_link_resolve(self):
        links = [
            (url, resolve_url(url, href), pos)
            for url, pos, href, _, _ in self.html_anchor_scan()
            if href is not None
        ]
        state_by_url = dict.fromkeys(self.current, "failed") | dict.fromkeys(
            self.pages, "good"
        )
        return [
            (
                url,
                target,
                len(anchors),
                anchors[0][2],
                state_by_url.get(target, "uncaptured"),
            )
            for (url, target), anchors in group_by_key(
                links, lambda link: link[:2]
            ).items()
            if target is not None
        ]

    def menu_crawl_depth(self):
        outlinks = group_by_key(
            [link for link in self.page_link_resolve() if link[4] == "good"],
            lambda link: link[0],
        )
        for url in self.pages:
            visited, frontier, depth = set(), {url}, 0
            while frontier and not any(self.pages[page].items for page in frontier):
                visited |= frontier
                frontier, depth = {
                    link[1] for page in frontier for link in outlinks[page]
                } - visited, depth + 1
            yield (
                (url, depth, min(page for page in frontier if self.pages[page].items))
                if frontier
                else (url, None, None)
            )

    def page_refresh_chains(self):
        redirects = {}
        for url, page in self.pages.items():
            metas = [e.attributes for e in page.elements if e.tag == "meta"]
            contents = [
                meta.get("content", "")
                for meta in metas
                if meta.get("http-equiv", "").lower() == "refresh"
            ]
            for target in [
                target
                for content in contents
                for target in re.findall("(?is)url=(.*)", content)
            ][:1]:
                redirects[url] = (
                    resolve_url(url, re.sub(r"""^[\s"']+|[\s"']+$""", "", target)) or ""
                )
        for url in redirects:
            chain = [url]
            while chain[-1] in redirects and len(chain) == len(set(chain)):
                chain.append(redirects[chain[-1]])
            outcome = "resolved" if chain[-1] in self.pages else "broken"
            yield (
                (url, "loop", None, None)
                if chain[-1] in redirects
                else (url, outcome, chain[-1], len(chain) - 1)
            )

    def menu_price_history(self):
        successful_captures = deduplicate_and_sort_captures(
            row for row in self.table("site_pages") if get_http_status(row) == 200
        )
        for url, captures in group_by_key(
            successful_captures, lambda row: row.url
        ).items():
            snapshots = [
                {
                    item[1].lower(): item[3]
                    for item in reversed(parse_page(row.body).items)
                }
                for row in captures
            ]
            timestamps = [*(row.fetched_at for row in captures), None]
            for dish in set().union(*snapshots):
                start = 0
                for price, run in groupby(snapshot.get(dish) for snapshot in snapshots):
                    end = start + len(list(run))
                    if price is not None:
                        yield url, dish, captures[start].capture_id, price, timestamps[
                            start
                        ], timestamps[end], end - start
                    start = end

    def menu_price_outliers(self):
        items = [
            (url, pos, name.lower(), parse_price(price))
            for url, pos, name, _, price, _ in self.menu_item_extract()
        ]
        for offers in group_by_key(
            [item for item in items if item[3] is not None], lambda item: item[2]
        ).values():
            median_price = median(offer[3] for offer in offers)
            for *item_key, amount in offers if len(offers) >= 5 else ():
                if not median_price / 5 <= amount <= median_price * 5:
                    yield *item_key, float(amount), float(median_price), len(offers), (
                        "high" if amount > median_price else "low"
                    )

    def dish_counts(self):
        return Counter(item[2].lower() for item in self.menu_item_extract())

    def similar_menus(self):
        dishes_by_url = {
            url: {item[1].lower() for item in page.items}
            for url, page in self.pages.items()
        }
        return similar_sets(
            {url: names for url, names in dishes_by_url.items() if len(names) >= 5}, 0.8
        )


def similar_sets(sets_by_key, threshold):
    for (left_key, left_set), (right_key, right_set) in combinations(
        sorted(sets_by_key.items()), 2
    ):
        if (
            jaccard := len(left_set & right_set) / len(left_set | right_set)
        ) >= threshold:
            yield left_key, right_key, len(left_set & right_set), jaccard
