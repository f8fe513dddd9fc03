"""The input tables and their schemas."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from placeflow.storage.files import exists, read_parquet

_CAPTURE_SCHEMA = "capture_id bigint, fetched_at timestamp, url string, http_status int, fetch_error string"
MENU_TYPE = "array<struct<name: string, description: string, price: string>>"

SCHEMAS = {
    "locations": "loc_pos bigint, location_name string",
    "map_responses": f"{_CAPTURE_SCHEMA}, http_method string, request_body string, body string",
    "curated_schools": (
        "row_pos bigint, school string, city string, category string, website string, description string,"
        " verification_status string, address string, phone string"
    ),
    "curated_report": "row_pos bigint, location_name string, school_name string, missing_fields string, reason string",
    "place_archives": "archive_name string, received_at timestamp, zip_bytes binary",
    "place_rows": (
        "row_pos bigint, place_id string, shop_name string, address string, city string, state_code string,"
        " website string, phone string, cuisine string, latitude double, longitude double, exported_at timestamp"
    ),
    "search_pages": f"{_CAPTURE_SCHEMA}, body string",
    "site_pages": f"{_CAPTURE_SCHEMA}, body string",
    "link_probes": f"{_CAPTURE_SCHEMA}, http_method string",
    "link_reviews": "review_id bigint, place_id string, url string, is_match boolean",
    "menu_labels": f"label_id bigint, capture_id bigint, dishes {MENU_TYPE}",
    "dish_reviews": "review_id bigint, name_a string, name_b string, is_same boolean",
    "platform_rules": "platform string, domain_name string, markers array<string>",
    "name_overrides": (
        f"rule_pos bigint, needle string, menu {MENU_TYPE}, ubereats string, doordash string, grubhub string"
    ),
}
CAPTURE_LOGS = ("map_responses", "search_pages", "site_pages", "link_probes")
# Manually maintained tables. A missing table is treated as empty; an unreadable one still raises an error.
OPTIONAL_TABLES = frozenset({"curated_schools", "curated_report", "name_overrides"})


@dataclass
class Tables:
    """Input tables, loaded lazily from ``NAME.parquet`` in ``folder``. Entries in ``frames`` take precedence."""

    spark: SparkSession
    folder: str
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return name in self.frames or exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.frames:
            is_missing_optional = name in OPTIONAL_TABLES and name not in self
            self.frames[name] = read_parquet(
                self.spark,
                SCHEMAS[name],
                *([] if is_missing_optional else [self.path(name)]),
            )
        return self.frames[name]
