"""Canonicalize spelling and wording variants of dish names so that prices can be compared.

No dictionary is needed: names used by many sites are treated as canonical, and rare ones as variants.
"""

from pyspark.sql import DataFrame

from placeflow.functions.prices import ANY_AMOUNT_PATTERN
from placeflow.functions.text import strip_accents_and_apostrophes
from placeflow.functions.urls import extract_host
from placeflow.relational.graph import chain_ends
from placeflow.relational.joins import repartition_for_fanout, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import materialize

# Minimum ratio of site counts for a name to replace a longer wording or a similar spelling.
WORDING_RATIO = 2
SPELLING_RATIO = 10
MIN_MISSPELLING_LENGTH = 6


def name_key(name: str) -> str:
    """Return a SQL expression that lowercases a name and strips accents, punctuation and amounts."""
    normalized = strip_accents_and_apostrophes(
        f"replace(lower({_strip_amounts(name)}), '&', ' and ')"
    )
    return rf"array_join(regexp_extract_all({normalized}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0), ' ')"


def _strip_amounts(name: str) -> str:
    return rf"trim(regexp_replace(regexp_replace({name}, r'{ANY_AMOUNT_PATTERN}', ''), ' +', ' '))"


def build_canonical_names(page_items: DataFrame) -> DataFrame:
    """Map each distinct ``item_name`` to a ``canonical_name``, with the ``relation`` between them.

    Names that differ only in case, accents, punctuation or an embedded price share a key and are
    ``respelled`` to their most common form. A name is ``generalised`` if dropping its first word or
    correcting a single typo gives a much more common name: "Sunday Plum Cake" and "Plum Ckae" become
    "Plum Cake". The removed word must not be a meaningful dish word itself: "Beet Salad" is not merged
    into "Beef Salad", nor "Egg Fried Rice" into "Fried Rice", if the data also contains "Beet Soup"
    and "Egg Tart". A name is never shortened to a single word.
    """
    items = page_items.selectExpr(
        f"{extract_host('url')} AS site", "explode(items.item_name) AS item_name"
    )
    names = materialize(
        aggregate(
            items,
            ["item_name"],
            "count(*) AS item_count",
            "count(DISTINCT site) AS sites",
        ).selectExpr(
            "*",
            f"{_strip_amounts('item_name')} AS spelling",
            f"{name_key('item_name')} AS key",
        )
    )
    dishes = materialize(
        aggregate(
            names.where("key != ''"),
            ["key"],
            "max(sites) AS sites",
            "max(struct(sites, item_count, spelling)).spelling AS usual",
        )
    )
    roots = chain_ends(_build_variant_edges(dishes)).selectExpr(
        "source AS key", "target"
    )
    with_root = skew_join(names, roots, ["key"]).selectExpr(
        "*", "coalesce(target, key) AS root"
    )
    with_canonical = skew_join(
        with_root, dishes.selectExpr("key AS root", "usual"), ["root"]
    )
    relation_expr = "CASE WHEN root != key THEN 'generalised' WHEN usual != item_name THEN 'respelled' ELSE 'same' END"
    return with_canonical.selectExpr(
        "item_name",
        "coalesce(usual, item_name) AS canonical_name",
        f"{relation_expr} AS relation",
        "item_count",
    )


def _build_variant_edges(dishes: DataFrame) -> DataFrame:
    """Build an acyclic graph with at most one edge from each key to a more common key.

    Typos are found by symmetric delete matching: keys one edit apart match after deleting at most one
    character from each. Only the most common key per deletion variant is considered, which avoids
    pairwise comparison.

    Each key explodes into one variant per character, but Spark estimates their size from the stored keys
    and would broadcast them. Repartition and force a sort-merge join to prevent this.
    """
    deletions_expr = "array_append(transform(sequence(1, length(key)), at -> overlay(key, '', at, 1)), key)"
    eligible = repartition_for_fanout(
        dishes.where(f"length(key) >= {MIN_MISSPELLING_LENGTH}"), ["key"]
    )
    deletion_variants = eligible.selectExpr(
        "key", "sites", _extract_digits("key")
    ).selectExpr("*", f"explode(array_distinct({deletions_expr})) AS remainder")
    top_keys = aggregate(
        deletion_variants.where(f"sites >= {SPELLING_RATIO}"),
        ["remainder"],
        "max(struct(sites, key)) AS other",
    ).selectExpr("*", _extract_digits("other.key"))
    typo_matches = skew_join(
        deletion_variants, top_keys.hint("merge"), ["remainder", "numbers"], "inner"
    ).where(f"other.sites >= {SPELLING_RATIO} * sites")

    suffixes = dishes.selectExpr(
        "key", "sites", "regexp_extract(key, '^[^ ]+ ([^ ]+ .+)', 1) AS rest"
    ).where("rest != ''")
    suffix_matches = skew_join(
        suffixes,
        dishes.selectExpr("key AS rest", "struct(sites, key) AS other"),
        ["rest"],
        "inner",
    )
    candidates = typo_matches.select("key", "other").union(
        suffix_matches.where(f"other.sites >= {WORDING_RATIO} * sites").select(
            "key", "other"
        )
    )
    candidates = materialize(candidates.distinct())
    dropped_words = candidates.selectExpr(
        "*",
        "explode_outer(array_except(split(key, ' '), split(other.key, ' '))) AS word",
    )
    flagged_words = skew_join(
        dropped_words, _find_dish_words(dishes, dropped_words), ["word"]
    )
    valid_candidates = aggregate(
        flagged_words, ["key", "other"], "count(meaningful) AS harm"
    ).where("harm = 0")
    return aggregate(valid_candidates, ["key AS source"], "max(other).key AS target")


def _extract_digits(key: str) -> str:
    """Project a key's digits as a column so that sorting does not re-evaluate the expression per comparison."""
    return rf"regexp_replace({key}, r'\P{{N}}+', '') AS numbers"


def _find_dish_words(dishes: DataFrame, dropped_words: DataFrame) -> DataFrame:
    """Return words that are retained at least as often as candidate merges drop them, weighted by site count."""
    occurrences = dishes.selectExpr(
        "key", "sites", "explode(array_distinct(split(key, ' '))) AS word"
    )
    flagged = occurrences.join(
        dropped_words.selectExpr("key", "word", "true AS explained").distinct(),
        ["key", "word"],
        "left",
    )
    word_stats = aggregate(
        flagged, ["word"], "sum(IF(explained, -sites, sites)) >= 0 AS meaningful"
    )
    return word_stats.where("meaningful")
