"""Extract menu items by finding prices and taking each item's name from a nearby ancestor's first text node.

Each page remains a single row, so extraction needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from placeflow.functions.prices import may_contain_price, price_token
from placeflow.functions.sql import let, evaluate_once
from placeflow.operators.captures import current_pages
from placeflow.relational.positions import Transform
from placeflow.sources.markup import with_outline

ITEM_PARTS = ("phrases", "spans")
_ITEM_TYPE = "struct<text_pos: int, item_name: string, description: string, price: string, ancestor_level: int>"


@dataclass(frozen=True)
class MenuRules:
    """Menu extraction settings: ancestor search depth, name length bounds and output limits."""

    ancestors: int = 3
    shortest_name: int = 3
    longest_name: int = 99
    description_length: int = 200
    items_per_menu: int | None = 15

    def items(self) -> str:
        """Return a SQL expression that builds a page's item array from ``phrases`` and ``spans``.

        For each text node with a price, ancestors are searched nearest first. Excluding the price
        token, an ancestor's first text node is the name and the rest form the description.
        """
        item_expr = f"""struct(text_pos, item_name,
            left(array_join(slice(others, 2, {self._texts_used - 1}), ' '), {self.description_length}) AS description,
            substring(token, 2) AS price, ancestor_level)"""
        candidate_expr = let(
            f"IF(length(item_name) BETWEEN {self.shortest_name} AND {self.longest_name}, {item_expr}, NULL)",
            span="spans[text_pos][ancestor_level - 1]",
            others=self._texts_beside_price(),
            item_name="get(others, 0)",
        )
        nearest_match_expr = f"""aggregate(sequence(1, size(spans[text_pos])), CAST(NULL AS {_ITEM_TYPE}),
            (found, ancestor_level) -> coalesce(found, {candidate_expr}))"""
        priced_item_expr = let(
            f"IF(token = '', NULL, {nearest_match_expr})", token=price_token("node")
        )
        node_items_expr = f"transform(phrases, (node, text_pos) -> IF(contains(node, '$'), {priced_item_expr}, NULL))"
        return f"filter({node_items_expr}, item -> item IS NOT NULL)"

    def menu(self) -> str:
        """Return a SQL expression for the first ``items_per_menu`` items, deduplicated by name and price.

        Duplicates count towards the limit, and prices are compared as strings.
        """
        limited_items = (
            self.items()
            if self.items_per_menu is None
            else f"slice({self.items()}, 1, {self.items_per_menu})"
        )
        return let(
            """transform(filter(firsts, (item, at) -> array_position(keys, keys[at]) = at + 1),
                item -> struct(item.item_name AS name, item.description, item.price))""",
            firsts=limited_items,
            keys="transform(firsts, item -> concat(item.price, ' ', lower(item.item_name)))",
        )

    @property
    def _texts_used(self) -> int:
        """Number of text nodes sufficient for a name and a full-length description, since nodes are never empty."""
        return self.description_length // 2 + 2

    def _texts_beside_price(self) -> str:
        """Return a SQL expression for enough text nodes in ``span``, excluding ``token``, to build an item.

        In a flat DOM, every price's parent spans the whole page. Scanning only a prefix of a long
        span keeps the cost linear; the full span is scanned if the prefix has too many copies of the price.
        """
        span_length = "span[1] - span[0] + 1"
        prefix_length = self._texts_used * 3 // 2

        def non_price_texts(count: str) -> str:
            return f"array_remove(slice(phrases, span[0] + 1, {count}), token)"

        prefix_with_fallback = let(
            f"IF(size(start) >= {self._texts_used}, start, {non_price_texts(span_length)})",
            start=non_price_texts(str(prefix_length)),
        )
        return f"IF({span_length} <= {prefix_length}, {non_price_texts(span_length)}, {prefix_with_fallback})"


def extract_priced_pages(site_pages: DataFrame, extract: Transform) -> DataFrame:
    """Apply ``extract`` only to pages whose latest capture succeeded and may contain a price."""
    return current_pages(
        site_pages, lambda pages: extract(pages.where(may_contain_price("body")))
    )


def with_items(pages: DataFrame, rules: MenuRules) -> DataFrame:
    """Replace ``body`` with an array of all extracted ``items``."""
    parsed_pages = with_outline(pages, ITEM_PARTS, rules.ancestors)
    return parsed_pages.selectExpr(
        "* EXCEPT (phrases, spans)", evaluate_once(f"{rules.items()} AS items")
    )


def with_menu(pages: DataFrame, rules: MenuRules) -> DataFrame:
    """Replace ``body`` with the truncated, deduplicated ``menu``."""
    parsed_pages = with_outline(pages, ITEM_PARTS, rules.ancestors)
    return parsed_pages.selectExpr(
        "* EXCEPT (phrases, spans)", evaluate_once(f"{rules.menu()} AS menu")
    )


def explode_menu(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``menu`` into one row per item, keeping ``columns`` and inserting ``item_pos`` after the first."""
    return df.selectExpr(*columns, "posexplode(menu) AS (item_pos, item)").selectExpr(
        columns[0],
        "item_pos",
        *columns[1:],
        "item.name AS item_name",
        "item.description",
        "item.price",
    )
