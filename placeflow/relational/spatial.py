"""Radius search over geographic coordinates.

Positions are indexed in an Earth-centred 3D grid, which needs no special handling for the poles or
the antimeridian. Chord distance never exceeds great-circle distance, so the grid cells within a
radius of a position contain every point within that distance on the surface.
"""

from collections.abc import Sequence
from functools import reduce
from math import sin

from pyspark.sql import DataFrame

from placeflow.functions.geo import EARTH_RADIUS_M, to_cartesian, distance_m
from placeflow.functions.sql import comma_separated
from placeflow.relational.joins import repartition_for_fanout, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import materialize, materialize_and_count

_AXES = ("x", "y", "z")
_BOUNDING_BOX = {
    f"{end}_{axis}": f"{end}({axis})" for axis in _AXES for end in ("min", "max")
}
# Well above the floating-point error on coordinates. Cases within this margin are checked point by point.
_MARGIN_M = 1e-4
_SPLITS_PER_AXIS = 4


def with_cartesian(df: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` columns computed from ``latitude`` and ``longitude``."""
    return df.selectExpr(
        "*", *(f"{expr} AS {axis}" for axis, expr in to_cartesian().items())
    )


def grid_cell(cell_size_m: float) -> str:
    """Return a SQL expression for the grid cell containing ``x``, ``y`` and ``z``."""
    return (
        "struct("
        + comma_separated(f"floor({axis} / {cell_size_m}D) AS {axis}" for axis in _AXES)
        + ")"
    )


def with_cells_in_radius(
    df: DataFrame, radius_m: float, cell_size_m: float
) -> DataFrame:
    """Explode each row into one row per ``cell`` overlapping the bounding box of its search radius."""
    padded_radius_m = radius_m + _MARGIN_M
    index_exprs = (
        f"explode(sequence(floor(({axis} - {padded_radius_m}D) / {cell_size_m}D), floor(({axis} + {padded_radius_m}D) / {cell_size_m}D))) AS _{axis}"
        for axis in _AXES
    )
    return df.selectExpr("*", *index_exprs).selectExpr(
        "* EXCEPT (_x, _y, _z)", "struct(_x AS x, _y AS y, _z AS z) AS cell"
    )


def aggregate_within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    group_cols: Sequence[str] = (),
    *,
    find_nearest: bool = False,
    cell_capacity: int = 256,
) -> DataFrame:
    """Aggregate the points within the radius of each centre without enumerating every pair.

    Both inputs must be unique on ``group_cols``, ``latitude`` and ``longitude``. Points also have
    a ``point_id`` and a ``weight``. The result has the centre's columns plus ``point_id``,
    ``weight`` and ``distance_m``. Each centre's weights sum to the total weight of its points in range.

    A cell that is fully in range and no wider than the radius may be collapsed into one row, with
    its minimum id and a null distance. Other cells are joined point by point, or subdivided if they
    contain more than ``cell_capacity`` points. In dense areas, the cost per centre therefore scales
    with the perimeter of its search circle. With ``find_nearest``, the nearest points are always
    returned as separate rows.
    """
    join_keys = [*group_cols, "cell"]
    centre_cols = centres.columns
    is_dense = f"size > {cell_capacity}"
    cell_size_m = 4.0 * radius_m
    points = with_cartesian(points)
    probes = with_cells_in_radius(
        with_cartesian(centres), radius_m, cell_size_m
    ).selectExpr("*", "false AS counted")
    results = []
    while cell_size_m > _MARGIN_M:
        indexed_points = points.selectExpr("*", f"{grid_cell(cell_size_m)} AS cell")
        cells, dense_count = materialize_and_count(
            _summarise_cells(indexed_points, join_keys, cell_size_m, cell_capacity),
            is_dense,
        )
        if not dense_count and not results:
            break
        matched_cells = materialize(
            _join_cells(
                repartition_for_fanout(probes, centre_cols),
                cells,
                join_keys,
                centre_cols,
                radius_m,
                find_nearest,
            )
        )
        cells_to_expand = matched_cells.where("descend").selectExpr(
            *centre_cols, *_AXES, "cell", "size", "parts", "whole AS counted"
        )
        sparse_points = (
            skew_join(indexed_points, cells.where(is_dense), join_keys, "anti")
            if dense_count
            else indexed_points
        )
        results += [
            matched_cells.where("whole AND NOT counted").selectExpr(
                *centre_cols, "point_id", "weight", "double(NULL) AS distance_m"
            ),
            _join_points(
                cells_to_expand.where(f"NOT {is_dense}").drop("parts"),
                sparse_points,
                join_keys,
                centre_cols,
                radius_m,
            ),
        ]
        if not dense_count:
            return reduce(DataFrame.union, results)
        probes = cells_to_expand.where(is_dense).selectExpr(
            *centre_cols, *_AXES, "explode(parts) AS cell", "counted"
        )
        points = materialize(
            skew_join(indexed_points, cells.where(is_dense), join_keys, "semi").drop(
                "cell"
            )
        )
        cell_size_m /= _SPLITS_PER_AXIS
    indexed_points = points.selectExpr("*", f"{grid_cell(cell_size_m)} AS cell")
    return reduce(
        DataFrame.union,
        results,
        _join_points(probes, indexed_points, join_keys, centre_cols, radius_m),
    )


def _summarise_cells(
    indexed_points: DataFrame, cell_keys: list[str], cell_size_m: float, capacity: int
) -> DataFrame:
    """Compute each non-empty cell's totals, bounding box and, if over capacity, non-empty subcells."""
    return aggregate(
        indexed_points,
        cell_keys,
        "count(*) AS size",
        "sum(weight) AS weight",
        "min(point_id) AS point_id",
        f"IF(count(*) > {capacity}, collect_set({grid_cell(cell_size_m / _SPLITS_PER_AXIS)}), NULL) AS parts",
        *(f"{bound} AS {name}" for name, bound in _BOUNDING_BOX.items()),
    )


def _join_points(
    probes: DataFrame,
    indexed_points: DataFrame,
    join_keys: list[str],
    centre_cols: list[str],
    radius_m: float,
) -> DataFrame:
    coordinates = (
        f"{column} AS point_{column}" for column in ("latitude", "longitude", *_AXES)
    )
    pairs = skew_join(
        probes,
        indexed_points.selectExpr(*join_keys, "point_id", "weight", *coordinates),
        join_keys,
        "inner",
    )
    distance = distance_m("latitude", "longitude", "point_latitude", "point_longitude")
    chord = _vector_length("{0} - point_{0}")
    in_range = f"{chord} <= {radius_m + _MARGIN_M}D AND ({chord} < {_inner_chord_radius(radius_m)}D OR {distance} <= {radius_m})"
    return pairs.where(in_range).selectExpr(
        *centre_cols,
        "point_id",
        "IF(counted, 0, weight) AS weight",
        f"{distance} AS distance_m",
    )


def _join_cells(
    probes: DataFrame,
    cells: DataFrame,
    join_keys: list[str],
    centre_cols: list[str],
    radius_m: float,
    find_nearest: bool,
) -> DataFrame:
    """Join centres to cells in range, flagging the cells to aggregate (``whole``) and to expand (``descend``)."""
    min_distance = _vector_length("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    max_distance = _vector_length("greatest({0} - min_{0}, max_{0} - {0})")
    can_aggregate = f"greatest({max_distance}, {_vector_length('max_{0} - min_{0}')}) < {_inner_chord_radius(radius_m)}D"
    should_descend = f"NOT ({can_aggregate})"
    if find_nearest:
        should_descend += f" OR {min_distance} <= min({max_distance}) OVER (PARTITION BY {comma_separated(centre_cols)}) + {_MARGIN_M}D"
    matched_cells = skew_join(probes, cells, join_keys, "inner").where(
        f"{min_distance} <= {radius_m + _MARGIN_M}D"
    )
    return matched_cells.selectExpr(
        f"* EXCEPT ({comma_separated(_BOUNDING_BOX)})",
        f"{can_aggregate} AS whole",
        f"{should_descend} AS descend",
    )


def _vector_length(component: str) -> str:
    """Return a SQL expression for a Euclidean norm, formatting the ``component`` template with each axis."""
    return (
        "sqrt("
        + " + ".join(f"({component}) * ({component})".format(axis) for axis in _AXES)
        + ")"
    )


def _inner_chord_radius(radius_m: float) -> float:
    """Return the chord distance below which two positions are guaranteed to be within the radius."""
    return 2 * EARTH_RADIUS_M * sin(radius_m / (2 * EARTH_RADIUS_M)) - _MARGIN_M
