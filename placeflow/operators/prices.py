"""Price statistics, outliers and change history. Amounts are integer cents until the final step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placeflow.functions.prices import parse_cents, cents_to_dollars, may_contain_price
from placeflow.functions.sql import let, comma_separated
from placeflow.functions.urls import extract_host
from placeflow.operators.captures import CAPTURE_ORDER, IS_SUCCESSFUL, capture_ordering
from placeflow.operators.menu_items import MenuRules, with_items
from placeflow.relational.joins import lookup_join, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.relational.membership import bloom_filter
from placeflow.relational.positions import Positioned
from placeflow.relational.sequences import Ordering, with_running_total
from placeflow.storage.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)
# In microseconds: the length of a week, and the first Monday after the Unix epoch (5 January 1970).
_WEEK = 7 * 86_400_000_000
_FIRST_MONDAY = 4 * 86_400_000_000
_FINGERPRINT = "unhex(sha2(body, 256))"
_MENU_CENTS = f"array_compact(transform(menu.price, price -> {parse_cents('price')}))"
# Sum of the two middle values of a cumulative histogram: twice the median, which keeps it an integer.
_TWICE_MEDIAN = (
    "(min(IF(2 * rank >= total, cents, NULL)) + min(IF(2 * rank > total, cents, NULL)))"
)


def _build_cumulative_histogram(
    items: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Count ``items`` per key and price, adding the cumulative count (``rank``) and the key's ``total``.

    This allows exact medians without collecting all of a key's prices in one task.
    """
    histogram = aggregate(items, [*keys, "cents"], "count(*) AS items", *measures)
    return with_running_total(
        materialize(histogram),
        Ordering(keys, ["cents"], "cents div 10000"),
        "items",
        "rank",
        "total",
    )


def compute_city_price_stats(place_menus: DataFrame) -> DataFrame:
    """Compute the minimum, median, mean and maximum menu price per city."""
    city_keys = ["state_code", "city"]
    items = place_menus.selectExpr(
        *city_keys, f"posexplode({_MENU_CENTS}) AS (pos, cents)"
    )
    return aggregate(
        _build_cumulative_histogram(items, city_keys, "count_if(pos = 0) AS places"),
        city_keys,
        "sum(places) AS place_count",
        "sum(items) AS item_count",
        "min(cents) / 100 AS min_amount",
        f"{_TWICE_MEDIAN} / 200 AS median_amount",
        "double(sum(CAST(cents AS decimal(8)) * items)) / (100 * sum(items)) AS mean_amount",
        "max(cents) / 100 AS max_amount",
    )


def compute_dish_price_stats(
    page_items: DataFrame, canonical_names: DataFrame
) -> DataFrame:
    """Compute price statistics and the cheapest site for each ``canonical_name`` listed on multiple sites."""
    items = page_items.selectExpr("url", "inline(items)").selectExpr(
        "url", "item_name", f"{parse_cents('price')} AS cents"
    )
    canonical_items = lookup_join(
        items.where("cents > 0"), canonical_names, ["item_name"]
    )
    # Count each site once, at its lowest price, even if several of its pages list the dish.
    site_prices = materialize(
        aggregate(
            canonical_items,
            ["canonical_name", f"{extract_host('url')} AS site"],
            "min(cents) AS cents",
        )
    )
    return aggregate(
        _build_cumulative_histogram(
            site_prices, ["canonical_name"], "min(site) AS site"
        ).where("total > 1"),
        ["canonical_name"],
        "sum(items) AS site_count",
        "min(cents) / 100 AS min_amount",
        f"{_TWICE_MEDIAN} / 200 AS median_amount",
        "max(cents) / 100 AS max_amount",
        "min_by(site, cents) AS cheapest_site",
    )


def compute_state_price_quantiles(
    place_menus: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate price percentiles per state using a mergeable sketch with at most 0.1% rank error."""
    fractions = comma_separated(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = aggregate(
        place_menus.selectExpr("state_code", f"explode({_MENU_CENTS}) AS cents"),
        ["state_code"],
        "count(*) AS item_count",
        f"percentile_approx(cents, array({fractions}), 1000) AS amounts",
    )
    return quantiles.selectExpr(
        "*",
        f"explode(map_from_arrays(array({comma_separated(map(str, percentiles))}), amounts)) AS (pct, cents)",
    ).selectExpr(
        "state_code", "pct", "item_count", f"{cents_to_dollars('cents')} AS amount"
    )


def find_outliers(
    page_items: DataFrame, factor: int = 5, min_items: int = 5
) -> DataFrame:
    """Find items priced more than ``factor`` times above or below the median for their dish."""
    items = page_items.selectExpr("url", "inline(items)").selectExpr(
        "url",
        "text_pos",
        "lower(item_name) AS dish",
        f"{parse_cents('price')} AS cents",
    )
    items = materialize(items.where("cents IS NOT NULL"))
    dish_medians = aggregate(
        _build_cumulative_histogram(items, ["dish"]).where(f"total >= {min_items}"),
        ["dish"],
        f"{_TWICE_MEDIAN} AS twice_median",
        "sum(items) AS dish_items",
    )
    direction_expr = f"""CASE WHEN 2 * cents > {factor} * twice_median THEN 'high'
        WHEN 2 * {factor} * cents < twice_median THEN 'low' END"""
    classified_items = skew_join(items, dish_medians, ["dish"], "inner").selectExpr(
        "url",
        "text_pos",
        "dish",
        "cents / 100 AS amount",
        "twice_median / 200 AS median_amount",
        "dish_items",
        f"{direction_expr} AS direction",
    )
    return classified_items.where("direction IS NOT NULL")


def build_price_history(
    site_pages: DataFrame, rules: MenuRules, urls: DataFrame | None = None
) -> DataFrame:
    """Return one row per run of consecutive successful captures in which a page lists a dish at the same price.

    Runs are computed within time slices and then merged across slice boundaries, so a frequently
    captured page is spread over many tasks. Page bodies are never shuffled.
    If ``urls`` is given, a Bloom filter drops other pages, though false positives may remain.
    """
    run_key = ["url", "dish", "price"]
    log = Positioned.of(site_pages.where(IS_SUCCESSFUL))
    history = _fingerprint_captures(
        log.rows if urls is None else bloom_filter(log.rows, urls, ["url"])
    )
    partial_runs = _find_runs_within_slices(
        history.drop("locator"), _extract_dish_prices(log, history, rules)
    )
    merge_window = f"PARTITION BY {comma_separated(run_key)}, inner_piece ORDER BY first_number ROWS UNBOUNDED PRECEDING"
    return aggregate(
        partial_runs.selectExpr(
            "*", f"first_number + captures - sum(captures) OVER ({merge_window}) AS run"
        ),
        [*run_key, "inner_piece", "run"],
        "min(opening) AS opening",
        "max_by(valid_to, first_number) AS valid_to",
        "sum(captures) AS capture_count",
    ).selectExpr(
        "url",
        "dish",
        "opening.capture_id AS first_capture_id",
        "price",
        "opening.fetched_at AS valid_from",
        "valid_to",
        "capture_count",
    )


def compute_weekly_index(
    site_pages: DataFrame, url_state_codes: DataFrame, rules: MenuRules
) -> DataFrame:
    """Compute a chained weekly price index per state, given distinct pairs of ``url`` and ``state_code``.

    Prices are sampled every Monday at midnight UTC up to the last capture. A week's ratio is the
    geometric mean of the price ratios for dishes also priced the previous week, so added or removed
    dishes and pages do not affect it. The index is 100 times the cumulative product of the ratios.
    """

    def to_week_number(micros: str) -> str:
        return f"({micros} - {_FIRST_MONDAY} - pmod({micros} - {_FIRST_MONDAY}, {_WEEK})) div {_WEEK}"

    latest_week = site_pages.selectExpr(
        to_week_number("unix_micros(max(fetched_at))")
    ).scalar()
    runs = build_price_history(site_pages, rules, url_state_codes).withColumn(
        "this_week", latest_week
    )
    week_ranges = runs.selectExpr(
        "url",
        "dish",
        f"{parse_cents('price')} AS cents",
        f"{to_week_number('unix_micros(valid_from) - 1')} + 1 AS first_week",
        f"coalesce({to_week_number('unix_micros(valid_to) - 1')}, this_week) AS last_week",
    ).where("cents > 0 AND first_week <= last_week")
    weekly_prices = aggregate(
        week_ranges.selectExpr(
            "*", "explode(sequence(first_week, last_week + 1)) AS week"
        ),
        ["url", "dish", "week"],
        "max(IF(week > first_week, cents, NULL)) AS old",
        "max(IF(week <= last_week, cents, NULL)) AS new",
    )
    change_metrics = dict(
        match_count="1",
        raised_count="int(new > old)",
        cut_count="int(new < old)",
        rise="ln(new / old)",
    )
    by_page = aggregate(
        weekly_prices.where("old IS NOT NULL AND new IS NOT NULL"),
        ["url", "week"],
        *(f"sum({expr}) AS {name}" for name, expr in change_metrics.items()),
    )
    by_state = aggregate(
        by_page.join(url_state_codes, "url"),
        ["state_code", "week"],
        *(f"sum({name}) AS {name}" for name in change_metrics),
    )
    return by_state.selectExpr(
        "state_code",
        f"timestamp_micros({_FIRST_MONDAY} + week * {_WEEK}) AS week_start",
        "match_count",
        "raised_count",
        "cut_count",
        "exp(rise / match_count) AS week_ratio",
        "100 * exp(sum(rise / match_count) OVER (PARTITION BY state_code ORDER BY week)) AS price_index",
    )


def _fingerprint_captures(captures: DataFrame) -> DataFrame:
    """Deduplicate captures, adding a ``locator`` and a ``fingerprint`` of any body that may contain a price."""
    fingerprint_expr = (
        f"IF({may_contain_price('body')}, {_FINGERPRINT}, NULL) AS fingerprint"
    )
    locator_expr = f"struct({comma_separated(Positioned.locator)}) AS locator"
    projected = captures.selectExpr(
        "url", *CAPTURE_ORDER, fingerprint_expr, locator_expr
    )
    return materialize(
        aggregate(
            projected, ["url", *CAPTURE_ORDER, "fingerprint"], "min(locator) AS locator"
        )
    )


def _extract_dish_prices(
    log: Positioned, history: DataFrame, rules: MenuRules
) -> DataFrame:
    """Extract each dish's first price per distinct body, parsing one capture of each body without shuffling it."""
    first_prices_expr = let(
        "filter(offers, (offer, at) -> at = 0 OR offer.dish != offers[at - 1].dish)",
        offers="sort_array(transform(items, item -> struct(lower(item.item_name) AS dish, item.text_pos, item.price)))",
    )

    def parse(pages: DataFrame) -> DataFrame:
        bodies = pages.selectExpr("body", f"{_FINGERPRINT} AS fingerprint")
        return with_items(bodies, rules).selectExpr(
            "fingerprint", f"{first_prices_expr} AS offers"
        )

    # Select by hash so that reads of unchanged pages are not concentrated in the files of a single crawl.
    representative_expr = (
        "min_by(locator, struct(xxhash64(locator), locator)) AS locator"
    )
    representatives = aggregate(
        history.where("fingerprint IS NOT NULL"), ["fingerprint"], representative_expr
    )
    return log.pick(representatives.select("locator.*"), parse)


def _find_runs_within_slices(history: DataFrame, dish_prices: DataFrame) -> DataFrame:
    """Find constant-price runs within each time slice. All steps after the joins share one partitioning."""
    ordering = capture_ordering("url")
    slice_window = ordering.within_slice()
    keys = ordering.slice_keys
    history = ordering.sliced(history)
    slices = aggregate(history, keys, "count(*) AS size", "min(fetched_at) AS start")
    slices = slices.selectExpr(
        *keys,
        "size",
        f"sum(size) OVER ({ordering.across_slices()}) - size AS earlier",
        f"lead(start) OVER ({ordering.across_slices()}) AS next_start",
    )
    captures = skew_join(history, dish_prices, ["fingerprint"]).join(slices, keys)
    numbered = captures.selectExpr(
        "*",
        f"row_number() OVER ({slice_window}) AS number",
        f"coalesce(lead(fetched_at) OVER ({slice_window}), next_start) AS next_at",
    )
    observations = numbered.selectExpr(
        "* EXCEPT (offers)", "inline(offers)"
    ).selectExpr(
        "*",
        f"number - row_number() OVER (PARTITION BY {comma_separated(keys)}, dish, price ORDER BY number) AS piece",
    )
    return aggregate(
        observations,
        [*keys, "dish", "price", "piece"],
        "min(earlier + number) AS first_number",
        "IF(bool_or(number IN (1, size)), 0, min(earlier + number)) AS inner_piece",
        "count(*) AS captures",
        "min(struct(fetched_at, capture_id)) AS opening",
        "max_by(next_at, number) AS valid_to",
    )
