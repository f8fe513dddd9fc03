"""Extract anchors, text nodes and the link graph from the latest page captures."""

from pyspark.sql import DataFrame

from placeflow.functions.sql import quote
from placeflow.functions.text import WHITE_SPACE
from placeflow.functions.urls import extract_host, resolve
from placeflow.operators.captures import IndexedLog
from placeflow.operators.menu_items import ITEM_PARTS, MenuRules
from placeflow.relational.graph import chain_ends, nearest_goals
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.relational.positions import Transform, unchanged
from placeflow.sources.markup import with_outline, with_start_tags
from placeflow.storage.scratch import materialize

LINK_TARGETS = f"transform(hrefs, href -> {resolve('url', 'href')})"


def extract_successful_pages(
    site_pages: DataFrame, extract: Transform = unchanged
) -> DataFrame:
    """Apply ``extract`` to the ``url`` and ``body`` of pages whose latest capture succeeded."""
    return IndexedLog.of(site_pages).read_good_pages(extract)


def get_page_states(log: IndexedLog, url_column: str) -> DataFrame:
    """Return each captured URL as ``url_column``, with ``is_good`` set if its latest capture succeeded."""
    return log.current().selectExpr(f"url AS {url_column}", "status <=> 200 AS is_good")


def text_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per text node, with the text position ranges of its three nearest ancestors."""
    nodes = with_outline(pages, ["kinds", "texts", "spans"]).selectExpr(
        "url", "posexplode(arrays_zip(kinds, texts, spans)) AS (text_pos, node)"
    )
    return nodes.selectExpr(
        "url",
        "text_pos",
        "node.kinds AS kind",
        "node.texts AS node_text",
        "transform(node.spans, span -> struct(span[0] AS first_pos, span[1] AS last_pos)) AS spans",
    )


def build_link_graph(log: IndexedLog) -> DataFrame:
    """Return one row per page and resolved link target, with the state of the target's latest capture."""
    targets = log.read_good_pages(
        lambda pages: with_outline(pages, ["hrefs"])
    ).selectExpr("url", f"posexplode({LINK_TARGETS}) AS (anchor_pos, target_url)")
    links = aggregate(
        targets.where("target_url IS NOT NULL"),
        ["url", "target_url"],
        "count(*) AS anchor_count",
        "min(anchor_pos) AS first_anchor_pos",
    )
    return skew_join(
        links, get_page_states(log, "target_url"), ["target_url"], costly_rows=True
    ).selectExpr(
        "url",
        "target_url",
        "anchor_count",
        "first_anchor_pos",
        "CASE is_good WHEN true THEN 'good' WHEN false THEN 'failed' ELSE 'uncaptured' END AS target_state",
    )


def compute_menu_click_depth(site_pages: DataFrame, rules: MenuRules) -> DataFrame:
    """For each successfully captured page, find the nearest page with menu items and its distance in clicks."""
    parsed_pages = extract_successful_pages(
        site_pages,
        lambda pages: with_outline(pages, ["hrefs", *ITEM_PARTS], rules.ancestors),
    )
    pages = materialize(
        parsed_pages.selectExpr(
            "url", "hrefs", f"size({rules.items()}) > 0 AS priced"
        ).selectExpr(
            "url AS node",
            "priced",
            f"IF(priced, array(), array_distinct({LINK_TARGETS})) AS targets",
        )
    )
    edges = pages.selectExpr("node AS source", "explode(targets) AS target")
    paths = nearest_goals(edges, pages.where("priced"), extract_host("source"))
    return pages.join(paths, "node", "left").selectExpr(
        "node AS url", "steps AS click_count", "goal AS priced_url"
    )


def resolve_meta_redirects(log: IndexedLog) -> DataFrame:
    """Resolve each ``<meta http-equiv="refresh">`` redirect chain to its final URL, flagging loops."""

    def with_meta_tags(pages: DataFrame) -> DataFrame:
        return with_start_tags(
            pages.where("body RLIKE '(?i)http-equiv'"),
            "meta",
            ["http-equiv", "content"],
        )

    is_redirect = (
        "lower(meta.`http-equiv`) = 'refresh' AND meta.content RLIKE '(?i)url='"
    )
    contents = log.read_good_pages(with_meta_tags).selectExpr(
        "url",
        f"explode(slice(filter(start_tags, meta -> {is_redirect}).content, 1, 1)) AS content",
    )
    trim_chars = quote(WHITE_SPACE + "\"'")
    target = resolve(
        "url", f"btrim(regexp_extract(content, '(?is)url=(.*)', 1), {trim_chars})"
    )
    # Treat a malformed target as an uncaptured URL.
    edges = contents.selectExpr("url AS source", f"coalesce({target}, '') AS target")
    return skew_join(
        chain_ends(edges), get_page_states(log, "target"), ["target"]
    ).selectExpr(
        "source AS url",
        "CASE WHEN target IS NULL THEN 'loop' WHEN is_good THEN 'resolved' ELSE 'broken' END AS outcome",
        "target AS final_url",
        "int(steps) AS hop_count",
    )
