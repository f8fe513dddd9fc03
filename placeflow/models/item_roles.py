"""Extract menu items by classifying text nodes, for layouts where the nearest-ancestor rule fails.

The rule is almost always correct on well-formed items: a name, a standalone price and at most one
other text node. These items provide training labels for a classifier of names, descriptions, prices
and other text. It uses only word and word-shape features, not DOM structure, so it generalizes to
flat lists, deeply nested prices, prices embedded in names and other currencies.
"""

from pyspark.sql import DataFrame

from placeflow.functions.prices import ANY_AMOUNT_PATTERN
from placeflow.functions.text import collapse_whitespace, words
from placeflow.models.bag_of_words import classify, with_bigrams
from placeflow.operators.menu_items import MenuRules
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.sources.markup import with_outline
from placeflow.storage.scratch import materialize

ANCESTOR_DEPTH = 6


def predict_items(pages: DataFrame, rules: MenuRules) -> DataFrame:
    """Return one row per predicted item, at the ``text_pos`` of its price.

    ``finding`` is ``confirmed`` if the rule extracts the same name and price at that position,
    ``corrected`` if either differs, and ``recovered`` if the rule finds no item there.
    """
    nodes = materialize(_label_nodes(pages, rules))
    features = materialize(_wordings(nodes))
    # Log-scale the weights so that frequent texts such as "Fries" outweigh rare ones without dominating.
    roles = classify(
        features.where("label IS NOT NULL"), features, "text", "1 + 3 * ln(sightings)"
    )
    # Fall back to the classifier for texts not labeled by a well-formed item on this or any other page.
    roles = roles.selectExpr(
        "text", "wording", "coalesce(nullif(label, 'other'), predicted) AS usual_role"
    )
    classified_nodes = skew_join(nodes, roles, ["text"], "inner")
    classified_nodes = classified_nodes.selectExpr(
        "*", "coalesce(nullif(label, 'other'), usual_role) AS role"
    )
    return _assemble_items(classified_nodes.where("role != 'other'"))


def _label_nodes(pages: DataFrame, rules: MenuRules) -> DataFrame:
    """Return visible text nodes with any rule-extracted item at their position and a nullable ``label``.

    Nodes with no amount within two positions are labeled ``other``.
    """
    parsed_pages = materialize(
        with_outline(pages, ["kinds", "phrases", "spans"], ANCESTOR_DEPTH).selectExpr(
            "*",
            f"filter({rules.items()}, item -> item.ancestor_level <= {rules.ancestors}) AS items",
            f"transform(phrases, text -> regexp_extract(text, r'{ANY_AMOUNT_PATTERN}', 1)) AS amounts",
        )
    )
    no_nearby_amount = "transform(amounts, (amount, at) -> array_join(slice(amounts, greatest(at - 1, 1), 5), '') = '')"
    nodes = parsed_pages.selectExpr("*", f"{no_nearby_amount} AS lonely").selectExpr(
        "url",
        "posexplode(arrays_zip(kinds, phrases, spans, amounts, lonely)) AS (text_pos, node)",
    )
    return (
        nodes.where("node.kinds = 'text'")
        .join(_derive_rule_labels(parsed_pages), ["url", "text_pos"], "left")
        .selectExpr(
            "url",
            "text_pos",
            "node.spans",
            "nullif(node.amounts, '') AS amount",
            "node.phrases AS text",
            "rule_name",
            "rule_price",
            "coalesce(label, IF(node.lonely, 'other', NULL)) AS label",
        )
    )


def _derive_rule_labels(parsed_pages: DataFrame) -> DataFrame:
    """Return the rule-extracted name and price at each price position, and labels for nodes in well-formed items."""
    items_expr = """transform(items, item -> struct(item,
        spans[item.text_pos][item.ancestor_level - 1] AS span,
        phrases[item.text_pos] = concat('$', item.price) AS bare))"""
    is_well_formed = f"""bare AND span[1] - span[0] <= 2
        AND NOT concat(item.item_name, item.description) RLIKE r'{ANY_AMOUNT_PATTERN}'"""
    item_nodes = parsed_pages.selectExpr("url", f"inline({items_expr})").selectExpr(
        "*",
        f"{is_well_formed} AS tidy",
        f"explode(IF({is_well_formed}, sequence(span[0], span[1]), array(item.text_pos))) AS text_pos",
    )
    label_expr = """CASE WHEN NOT tidy THEN NULL WHEN text_pos = item.text_pos THEN 'price'
        WHEN text_pos = span[0] + int(span[0] = item.text_pos) THEN 'name' ELSE 'description' END"""
    return aggregate(
        item_nodes,
        ["url", "text_pos"],
        f"max({label_expr}) AS label",
        "max(IF(text_pos = item.text_pos, item.item_name, NULL)) AS rule_name",
        "max(IF(text_pos = item.text_pos, item.price, NULL)) AS rule_price",
    )


def _wordings(nodes: DataFrame) -> DataFrame:
    """Return each distinct text with its most frequent label, its ``wording`` without amounts, and feature tokens."""
    wording_expr = collapse_whitespace(
        f"regexp_replace(text, r'{ANY_AMOUNT_PATTERN}', ' ')"
    )
    shape_expr = r"regexp_replace(regexp_replace(wording, r'\p{Lu}[\p{L}\p{M}]*', 'A'), r'[\p{L}\p{M}&&[^A]]+', 'a')"
    features_expr = f"""array(concat('shape:', {shape_expr}), concat('words:', size({words("wording")})),
        concat('end:', right({shape_expr}, 1)))"""
    return aggregate(
        nodes, ["text"], "mode(label, true) AS label", "count(label) AS sightings"
    ).selectExpr(
        "*",
        f"trim({wording_expr}) AS wording",
        f"concat({with_bigrams(words('wording'))}, {features_expr}) AS tokens",
    )


def _assemble_items(nodes: DataFrame) -> DataFrame:
    """Assign each price and description to the preceding name, or to the next name if it shares more ancestors."""
    page_window = "PARTITION BY url ORDER BY text_pos"
    name_pos = "IF(role = 'name', text_pos, NULL)"
    with_adjacent_names = nodes.selectExpr(
        "*",
        f"max({name_pos}) OVER ({page_window}) AS name_before",
        f"min({name_pos}) OVER ({page_window} DESC) AS name_after",
    )

    def count_shared_ancestors(other_pos: str) -> str:
        return f"size(filter(spans, span -> {other_pos} >= span[0] AND {other_pos} <= span[1]))"

    item_key_expr = f"IF({count_shared_ancestors('name_after')} > {count_shared_ancestors('name_before')}, name_after, name_before)"
    description_expr = "IF(role = 'description', struct(text_pos, wording), NULL)"
    price_expr = "IF(amount IS NULL, NULL, struct(text_pos, replace(amount, ',') AS price, rule_name, rule_price))"
    items = aggregate(
        with_adjacent_names,
        ["url", f"{item_key_expr} AS owner"],
        "max(IF(role = 'name', wording, NULL)) AS item_name",
        f"array_join(sort_array(collect_list({description_expr})).wording, ' ') AS description",
        f"min({price_expr}) AS priced",
    )
    finding_expr = """CASE WHEN priced.rule_name IS NULL THEN 'recovered'
        WHEN priced.rule_name = item_name AND priced.rule_price = priced.price THEN 'confirmed' ELSE 'corrected' END"""
    return items.where("item_name IS NOT NULL AND priced IS NOT NULL").selectExpr(
        "url",
        "priced.text_pos",
        "item_name",
        "description",
        "priced.price",
        f"{finding_expr} AS finding",
    )
