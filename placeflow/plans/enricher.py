"""Restaurant enrichment pipeline steps, bound to one set of input tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.sql import quote
from placeflow.operators import frontier, links, menus, places, probes, search
from placeflow.operators.captures import IndexedLog
from placeflow.operators.menu_items import MenuRules
from placeflow.operators.overrides import (
    NEEDS_LOOKUP,
    LINK_COLUMNS,
    PLATFORMS,
    Overrides,
)
from placeflow.relational.joins import (
    HotKeys,
    hot_keys,
    is_small,
    materialize_with_hot_keys,
)
from placeflow.session import run_concurrently
from placeflow.sources.tables import SCHEMAS, Tables
from placeflow.storage.scratch import materialize

PAGE_LOGS = ("search_pages", "site_pages")
RESTAURANT_LOGS = (*PAGE_LOGS, "link_probes")


@dataclass
class Enricher:
    """Enriches any DataFrame of places with links and menus from the captures in ``tables``.

    Only the pages that those places need are read. Each entry in ``logs`` overrides the table of the same name.
    With ``strict_host``, a link from a search is accepted only if its host matches the platform.
    """

    tables: Tables
    rules: MenuRules = MenuRules()
    search_endpoint: str = search.SEARCH_ENDPOINT
    strict_host: bool = False
    logs: Mapping[str, IndexedLog] = field(default_factory=dict)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Enricher":
        return cls(Tables(spark, data_dir))

    @cached_property
    def platforms(self) -> search.Platforms:
        if "platform_rules" in self.tables:
            return search.Platforms.read(self.tables["platform_rules"])
        rules = self.tables.spark.createDataFrame(
            search.DEFAULT_PLATFORMS, SCHEMAS["platform_rules"]
        )
        return search.Platforms(rules, search.DEFAULT_PLATFORMS)

    @cached_property
    def overrides(self) -> Overrides:
        return Overrides(self.tables["name_overrides"])

    def log(self, name: str) -> IndexedLog:
        return self.logs.get(name) or IndexedLog.of(self.tables[name])

    def outcomes(self, name: str) -> DataFrame:
        """Return log rows that include each request's latest capture, for steps that need no response body."""
        return self.logs[name].entries if name in self.logs else self.tables[name]

    def indexed(self) -> "Enricher":
        """Return a copy of this job with the latest pages indexed once, for reuse across batches of places."""
        indexed_logs = run_concurrently(
            self.tables.spark, *(self.log(name).stored for name in PAGE_LOGS)
        )
        return replace(self, logs={**self.logs, **dict(zip(PAGE_LOGS, indexed_logs))})

    def feed_places(self, *extra_columns: str) -> DataFrame:
        """Return the deduplicated places in the listing feed, with any extra columns from their source rows."""
        return places.deduplicate(self.tables["place_rows"], *extra_columns)

    def with_rule_pos(self, places_df: DataFrame) -> DataFrame:
        return self.overrides.with_rule_pos(places_df)

    def attempts(self) -> DataFrame:
        return frontier.attempts(*map(self.outcomes, RESTAURANT_LOGS))

    def search_requests(
        self, places_df: DataFrame, platform_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a ``search_url`` per place and ``platform``, optionally limited to ``platform_names``."""
        if platform_names is None:
            url_expr = search.search_url("platform", self.search_endpoint)
            return self.platforms.with_each(places_df).selectExpr(
                "*", f"{url_expr} AS search_url"
            )
        # If no platform applies, use a placeholder search that matches no page so each place keeps a row.
        return search.search_requests(
            places_df,
            self.platforms.among(platform_names) or [""],
            self.search_endpoint,
        )

    def link_choices(
        self,
        places_df: DataFrame | None,
        platform_names: Sequence[str] | None = None,
        pages: DataFrame | None = None,
    ) -> DataFrame:
        """Select a link for each search in the log or in ``pages``, limited to searches for ``places_df`` if given."""
        log = IndexedLog.of(pages) if pages else self.log("search_pages")
        if platform_names is not None:
            log = log.where(
                " OR ".join(
                    search.is_platform_search(f"'{name}'") for name in platform_names
                )
            )
        urls = places_df and self.search_requests(places_df, platform_names).selectExpr(
            "search_url AS url"
        )
        choices = log.read_pages(
            log.current(urls),
            lambda df: search.choose_links(df.drop("locator"), self.platforms),
        )
        return (
            choices.selectExpr("* EXCEPT (link)", "strict_link AS link")
            if self.strict_host
            else choices
        )

    def checked_links(
        self, places_df: DataFrame, platform_names: Sequence[str] = PLATFORMS
    ) -> DataFrame:
        choices = self.link_choices(places_df, platform_names).select(
            *search.SEARCH_KEY, "status", "link"
        )
        return links.with_validity(
            choices, probes.validate(self.outcomes("link_probes"))
        )

    def site_visits(
        self, places_df: DataFrame, *, read_menus: bool = True
    ) -> DataFrame:
        return menus.resolve_site_menus(
            self.log("site_pages"), places_df, self.rules if read_menus else None
        )

    def with_chosen_pages(self, places_df: DataFrame) -> DataFrame:
        """Add the menu page selected from each place's website, without parsing the menu."""
        return menus.with_site_menus(
            places_df, self.site_visits(places_df, read_menus=False)
        )

    def with_links(
        self, places_df: DataFrame, platform_names: Sequence[str] = PLATFORMS
    ) -> DataFrame:
        """Add a link column per platform to each place. Only ``platform_names`` are searched."""
        places_df, get_hot_keys = self._prepared(
            places_df, *self._search_keys(platform_names)
        )
        validated_links = self.checked_links(
            places_df.where(NEEDS_LOOKUP), platform_names
        )
        places_with_links = links.pivot_links_by_place(
            self.search_requests(places_df, platform_names),
            validated_links,
            places_df.columns,
            get_hot_keys,
        )
        return self.overrides.apply(places_with_links, *LINK_COLUMNS, hot=get_hot_keys)

    def with_menus(self, places_df: DataFrame) -> DataFrame:
        """Add each place's ``menu`` and how its menu page was selected."""
        places_df, get_hot_keys = self._prepared(places_df, [menus.HOME_URL_EXPR])
        places_with_menus = menus.with_site_menus(
            places_df, self.site_visits(places_df.where(NEEDS_LOOKUP)), get_hot_keys
        )
        return self.overrides.apply(places_with_menus, "menu", hot=get_hot_keys)

    def enrich(self, places_df: DataFrame) -> DataFrame:
        """Add both the links and the menu to each place."""
        places_df, get_hot_keys = self._prepared(
            places_df, [menus.HOME_URL_EXPR], *self._search_keys(PLATFORMS)
        )
        validated_links, visits = run_concurrently(
            self.tables.spark,
            lambda: materialize(self.checked_links(places_df.where(NEEDS_LOOKUP))),
            lambda: materialize(self.site_visits(places_df.where(NEEDS_LOOKUP))),
        )
        places_with_links = links.pivot_links_by_place(
            self.search_requests(places_df, PLATFORMS),
            validated_links,
            places_df.columns,
            get_hot_keys,
        )
        enriched = menus.with_site_menus(places_with_links, visits, get_hot_keys)
        return self.overrides.apply(enriched, "menu", *LINK_COLUMNS, hot=get_hot_keys)

    def _search_keys(self, platform_names: Sequence[str]) -> list[list[str]]:
        return [
            [search.search_url(quote(name), self.search_endpoint), quote(name)]
            for name in platform_names
        ]

    def _prepared(
        self, places_df: DataFrame, *keys: Sequence[str]
    ) -> tuple[DataFrame, Callable[[], HotKeys]]:
        """Return the places matched to their override rules, and a callable giving the hot keys for all joins.

        Large inputs are materialized, detecting hot keys along the way. Small inputs are counted lazily in one pass.
        """
        places_df = self.with_rule_pos(places_df)
        if is_small(places_df):
            return places_df, cache(
                partial(hot_keys, places_df, ["rule_pos"], also=keys)
            )
        return materialize_with_hot_keys(places_df, ["rule_pos"], *keys)
