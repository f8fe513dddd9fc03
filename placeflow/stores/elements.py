"""A persistent table of parsed map elements, so that each response is parsed only once."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from placeflow.operators import maps
from placeflow.operators.captures import CAPTURE_ORDER, IndexedLog, latest
from placeflow.relational.joins import skew_join
from placeflow.storage.files import read_parquet
from placeflow.storage.published import KeyBuckets, Output
from placeflow.storage.scratch import materialize, materialize_and_count, scratch_scope

_ELEMENTS = "map_elements"
_PARSED = "parsed_answers"
_PARSED_SCHEMA = "area_id bigint, fetched_at timestamp, capture_id bigint"
_ELEMENT_SCHEMA = (
    "area_id bigint, capture_id bigint, el_pos int, el_type string, el_id bigint, latitude double, longitude double,"
    " tags map<string, string>, bucket int"
)


@dataclass(frozen=True)
class ElementStore:
    """Stores the elements parsed from map responses, partitioned by area into ``buckets`` buckets.

    A run parses the latest response for each requested area only if it is not already stored. Reads join
    on the requested areas, so dynamic partition pruning skips all other buckets. Each update appends a
    part; after ``max_parts``, the parts are compacted into one and superseded responses are dropped.
    """

    output: Output
    buckets: int = 32
    max_parts: int = 16

    def elements(self, log: IndexedLog, areas: DataFrame | None = None) -> DataFrame:
        """Return ``maps.elements`` for the latest response per ``area_id``, optionally filtered to ``areas``."""
        latest_entries = materialize(maps.get_latest_area_entries(log, areas))
        with scratch_scope(self.output.spark):
            self._add_missing(log, latest_entries)
        # Dynamic partition pruning requires a broadcast join with a filter. The broadcast side has one row per bucket.
        buckets = (
            latest_entries.where("area_id >= 0")
            .selectExpr(self._bucketing().column)
            .distinct()
        )
        pruned = (
            _read_elements(self.output)
            .join(broadcast(buckets), "bucket", "semi")
            .drop("bucket")
        )
        return skew_join(
            pruned,
            latest_entries.select("area_id", "capture_id"),
            ["area_id", "capture_id"],
            "semi",
        )

    def _bucketing(self) -> KeyBuckets:
        return KeyBuckets(
            "area_id", self.output.layout(_ELEMENTS).buckets or self.buckets
        )

    def _add_missing(self, log: IndexedLog, latest_entries: DataFrame) -> None:
        bucketing = self._bucketing()
        with self.output.bundle() as staging:
            stored_entries = staging.read_table(_PARSED, _PARSED_SCHEMA)
            stored_elements = _read_elements(staging)
            missing, count = materialize_and_count(
                latest_entries.join(stored_entries, ["area_id", "capture_id"], "anti")
            )
            if not count:
                return
            parsed = missing.select("area_id", *CAPTURE_ORDER)
            df = maps.elements(maps.read_responses(log, missing)).selectExpr(
                "*", bucketing.column
            )
            df = df.select(stored_elements.columns)
            if len(staging.layout(_ELEMENTS).parts) >= self.max_parts:
                other_area_entries = latest(stored_entries, ["area_id"]).join(
                    latest_entries, "area_id", "anti"
                )
                parsed = materialize(
                    other_area_entries.unionByName(
                        latest_entries.select(stored_entries.columns)
                    )
                )
                df = df.unionByName(
                    skew_join(
                        stored_elements,
                        parsed.select("capture_id"),
                        ["capture_id"],
                        "semi",
                    )
                )
                staging.clear(_ELEMENTS, _PARSED)
            sorted_df = df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "area_id", "el_pos"
            )
            sorted_df.write.parquet(
                staging.new_part(_ELEMENTS, buckets=bucketing.total),
                partitionBy="bucket",
            )
            staging.append_tables({_PARSED: parsed})


def _read_elements(output: Output) -> DataFrame:
    parts = [
        read_parquet(output.spark, _ELEMENT_SCHEMA, folder)
        for folder in output.folders(_ELEMENTS)
    ]
    return (
        reduce(DataFrame.union, parts)
        if parts
        else read_parquet(output.spark, _ELEMENT_SCHEMA)
    )
