"""Manual menu and link overrides that replace lookups for places matched by name."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row

from placeflow.functions.sql import comma_separated, quote
from placeflow.relational.joins import HotKeys, repartition_for_fanout, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.sources.tables import MENU_TYPE

# The platforms that have a link column in the overrides and in the results.
PLATFORMS = ("ubereats", "doordash", "grubhub")
LINK_COLUMNS = tuple(f"{platform}_link" for platform in PLATFORMS)
NEEDS_LOOKUP = "rule_pos IS NULL"
MAX_INLINE_RULES = 200
MAX_INLINE_CHARS = 1 << 16

_KEY_LENGTH = 64
_ITEM = comma_separated(
    f"coalesce(item.{field}, '') AS {field}"
    for field in ("name", "description", "price")
)
_CONTENTS = (
    f"transform(array_compact(coalesce(menu, array())), item -> struct({_ITEM})) AS menu",
    *(
        f"coalesce({platform}, '') AS {column}"
        for platform, column in zip(PLATFORMS, LINK_COLUMNS)
    ),
)
_CONTENT_TYPES = {"menu": MENU_TYPE} | dict.fromkeys(LINK_COLUMNS, "string")


@dataclass
class Overrides:
    """A ``table`` of override rules. Small tables are collected once and inlined into the query to avoid a join."""

    table: DataFrame
    max_inline_rules: int = MAX_INLINE_RULES

    def with_rule_pos(self, places: DataFrame) -> DataFrame:
        """Add ``rule_pos`` for the first rule whose ``needle`` is a substring of the lowercased name, or null."""
        normalized_places = places.selectExpr("*", "lower(shop_name) AS _name")
        if self._short_list is None:
            first_matches = _match_first_rules(
                normalized_places.select("_name").distinct(), self.table
            )
            return skew_join(normalized_places, first_matches, ["_name"]).drop("_name")
        match_exprs = [
            f"IF(contains(_name, {quote(rule.needle)}), {rule.rule_pos}L, NULL)"
            for rule in self._short_list
        ]
        return normalized_places.selectExpr(
            "* EXCEPT (_name)",
            f"coalesce({comma_separated([*match_exprs, 'bigint(NULL)'])}) AS rule_pos",
        )

    def apply(
        self,
        results: DataFrame,
        *columns: str,
        hot: Callable[[], HotKeys] | None = None,
    ) -> DataFrame:
        """Overwrite ``columns`` with the matched rule's values, even if empty, wherever ``rule_pos`` is set."""
        if (
            self._short_list is None
            or sum(len(rule.contents) for rule in self._short_list) > MAX_INLINE_CHARS
        ):
            rules = get_rule_contents(self.table).selectExpr(
                "rule_pos", f"struct({comma_separated(columns)}) AS _rule"
            )
            results_with_rules = skew_join(
                results, rules, ["rule_pos"], costly_rows=True, hot=hot
            )
        else:
            entries = comma_separated(
                f'"{rule.rule_pos}": {rule.contents}' for rule in self._short_list
            )
            fields = comma_separated(
                f"{column}: {_CONTENT_TYPES[column]}" for column in columns
            )
            rules = f"from_json({quote('{' + entries + '}')}, 'map<string, struct<{fields}>>')"
            results_with_rules = results.selectExpr(
                "*", f"{rules}[string(rule_pos)] AS _rule"
            )
        return results_with_rules.selectExpr(
            f"* EXCEPT (_rule, {comma_separated(columns)})",
            *(f"coalesce(_rule.{column}, {column}) AS {column}" for column in columns),
        )

    @cached_property
    def _short_list(self) -> list[Row] | None:
        """Sorted rules, or None if there are too many to inline.

        ``contents`` holds JSON, truncated just past the inline limit so oversized rules can be detected.
        """
        contents_expr = f"left(to_json(struct({comma_separated(_CONTENTS)})), {MAX_INLINE_CHARS + 1}) AS contents"
        rules = self.table.selectExpr("rule_pos", "needle", contents_expr).take(
            self.max_inline_rules + 1
        )
        return sorted(rules) if len(rules) <= self.max_inline_rules else None


def _match_first_rules(names: DataFrame, overrides: DataFrame) -> DataFrame:
    """Find each name's first matching rule by joining its substrings to ``needle``, or to its prefix if very long."""
    patterns = aggregate(
        overrides,
        ["needle"],
        "min(rule_pos) AS rule_pos",
        f"left(needle, {_KEY_LENGTH}) AS piece",
    )
    (key_lengths,) = patterns.selectExpr("collect_set(length(piece))").first()
    substring_ranges = repartition_for_fanout(names, ["_name"]).selectExpr(
        "_name",
        "explode(sequence(1, length(_name))) AS start",
        f"explode(array({comma_separated(map(str, key_lengths))})) AS width",
    )
    substrings = substring_ranges.selectExpr(
        "_name", "substring(_name, start, width) AS piece"
    )
    candidates = skew_join(substrings, patterns, ["piece"], "inner")
    return aggregate(
        candidates.where("contains(_name, needle)"),
        ["_name"],
        "min(rule_pos) AS rule_pos",
    )


def get_rule_contents(overrides: DataFrame) -> DataFrame:
    """Return each rule's ``menu`` and links, dropping null items and replacing other nulls with empty values."""
    return overrides.selectExpr("rule_pos", *_CONTENTS)
