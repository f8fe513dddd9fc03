"""Entity resolution for places, and proximity matching between places and schools."""

from pyspark.sql import DataFrame

from placeflow.functions.geo import distance_m, is_valid_position
from placeflow.relational.graph import with_clusters
from placeflow.relational.joins import repartition_for_fanout, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.relational.similarity import (
    bigram_mask,
    may_be_within_edit_distance,
    with_segment_keys,
    with_segment_probes,
)
from placeflow.relational.spatial import (
    grid_cell,
    with_cartesian,
    with_cells_in_radius,
    aggregate_within_radius,
)
from placeflow.storage.scratch import materialize, materialize_and_count

COORDINATE_COLUMNS = ("latitude", "longitude")


def find_near_duplicates(
    places: DataFrame,
    radius_m: float = 100,
    max_edits: int = 3,
    cell_capacity: int = 1024,
) -> DataFrame:
    """Find all pairs of places within ``radius_m`` whose lowercased names differ by at most ``max_edits`` edits.

    Candidates are blocked by grid cell. In cells over capacity, such as a mall or a town centre that
    many listings use as a default location, a name segment is added to the blocking key.
    """
    cell_size_m = 3.0 * radius_m
    match_columns = ["place_id", "name", "length", "pairs", *COORDINATE_COLUMNS]
    normalized_places = places.where(is_valid_position()).selectExpr(
        "place_id",
        "lower(shop_name) AS name",
        "length(name) AS length",
        *COORDINATE_COLUMNS,
    )
    features = materialize(
        with_cartesian(normalized_places).selectExpr(
            "*", f"{bigram_mask('name')} AS pairs"
        )
    )
    place_cells = features.selectExpr(
        *match_columns, f"{grid_cell(cell_size_m)} AS cell"
    )
    cell_probes = with_cells_in_radius(features, radius_m, cell_size_m).selectExpr(
        *match_columns, "cell"
    )

    def find_matching_pairs(
        longer_names: DataFrame, shorter_names: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        other_places = shorter_names.selectExpr(
            *join_keys, *(f"{column} AS other_{column}" for column in match_columns)
        )
        is_candidate = f"""{may_be_within_edit_distance("pairs", "other_pairs", max_edits)}
            AND (length > other_length OR (length = other_length AND place_id > other_place_id))"""
        candidates = skew_join(longer_names, other_places, join_keys, "inner").where(
            is_candidate
        )
        return candidates.selectExpr(
            "least(place_id, other_place_id) AS place_id_a",
            "greatest(place_id, other_place_id) AS place_id_b",
            f"{distance_m(*COORDINATE_COLUMNS, 'other_latitude', 'other_longitude')} AS distance_m",
            f"levenshtein(name, other_name, {max_edits}) AS name_edits",
        ).where(f"distance_m <= {radius_m} AND name_edits >= 0")

    dense_cells, dense_cell_count = materialize_and_count(
        place_cells.groupBy("cell").count().where(f"count > {cell_capacity}")
    )
    if not dense_cell_count:
        return find_matching_pairs(cell_probes, place_cells, ["cell"])
    dense_cell_probes = repartition_for_fanout(
        skew_join(cell_probes, dense_cells, ["cell"], "semi"), ["place_id"]
    )
    segment_probes = with_segment_probes(dense_cell_probes, "name", max_edits)
    segment_keys = with_segment_keys(
        skew_join(place_cells, dense_cells, ["cell"], "semi"), "name", "cell", max_edits
    )
    dense_cell_pairs = find_matching_pairs(
        segment_probes, materialize(segment_keys), ["cell", "segment"]
    ).distinct()
    return find_matching_pairs(
        cell_probes, skew_join(place_cells, dense_cells, ["cell"], "anti"), ["cell"]
    ).union(dense_cell_pairs)


def cluster_entities(places: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """Cluster places into connected components, matching on phone digits or on name, address and city.

    Places that share a match key are linked to the one with the lowest ID rather than pairwise.
    """
    match_keys_expr = f"""array(
        IF(length(digits) >= {min_phone_digits}, digits, NULL),
        IF(address != '' AND city != '', to_json(array(lower(shop_name), lower(address), lower(city))), NULL))"""
    nodes = materialize(
        places.selectExpr(
            "*", "regexp_replace(phone, '[^0-9]+', '') AS digits"
        ).selectExpr("place_id AS node", f"array_compact({match_keys_expr}) AS traits")
    )
    node_keys = nodes.selectExpr("node AS source", "explode(traits) AS trait")
    shared_keys = aggregate(
        node_keys, ["trait"], "min(source) AS target", "count(*) AS size"
    ).where("size > 1")
    edges = skew_join(node_keys, shared_keys, ["trait"], "inner").where(
        "source != target"
    )
    return with_clusters(nodes, edges, "node").selectExpr(
        "node AS place_id", "cluster_first AS cluster_id", "cluster_size"
    )


def count_places_near_schools(
    schools: DataFrame,
    places: DataFrame,
    radius_m: float = 1000,
    cell_capacity: int = 256,
) -> DataFrame:
    """For each school with valid coordinates, count the places within ``radius_m`` and find the nearest one."""
    valid_schools = materialize(
        schools.where(is_valid_position()).select(
            "location_name", "el_pos", "school", *COORDINATE_COLUMNS
        )
    )
    place_points = materialize(
        aggregate(
            places.where(is_valid_position()),
            COORDINATE_COLUMNS,
            "min(place_id) AS point_id",
            "count(*) AS weight",
        )
    )
    school_points = valid_schools.select(*COORDINATE_COLUMNS).distinct()
    proximity_stats = aggregate(
        aggregate_within_radius(
            school_points,
            place_points,
            radius_m,
            find_nearest=True,
            cell_capacity=cell_capacity,
        ),
        COORDINATE_COLUMNS,
        "sum(weight) AS place_count",
        "min(IF(distance_m IS NULL, NULL, struct(distance_m, point_id))) AS nearest",
    )
    return skew_join(valid_schools, proximity_stats, COORDINATE_COLUMNS).selectExpr(
        "location_name",
        "el_pos",
        "school",
        "coalesce(place_count, 0) AS place_count",
        "nearest.point_id AS nearest_place_id",
        "nearest.distance_m AS nearest_m",
    )
