"""Exact distance searches that remain efficient in dense regions.

Points are rows of ``id``, ``latitude`` and ``longitude``. They are indexed on a 3D grid, and a
search only scans the cells that intersect its radius. While any cell is over capacity, the grid is
subdivided level by level, pruning the cells that can't affect the result at each level.
Positions are compared pairwise only once no candidate cell holds more than ``cell_capacity``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

from hazeline.functions import geo
from hazeline.functions.rounding import remove_float_noise
from hazeline.operators.keyed import keep_lowest
from hazeline.session import checkpoint

CELL_CAPACITY = 128

_POSITION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_SPLIT_PER_AXIS = 4

# Stop subdividing cells at a side length of one millimetre.
_MIN_CELL_SIDE_KM = 1e-6

# Distances are compared at six decimal places, so pruning needs a tolerance to preserve ties.
_DISTANCE_TOLERANCE_KM = 2e-6


def to_points(
    df: DataFrame,
    point_id: Column | str = "location_id",
    position_columns: Sequence[str] = tuple(_POSITION_COLUMNS),
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Convert rows with valid coordinates to points, retaining the ``keep`` columns."""
    latitude, longitude = (col(name) for name in position_columns)
    point_id = col(point_id) if isinstance(point_id, str) else point_id
    return df.filter(geo.has_valid_coordinates(latitude, longitude)).select(
        point_id.alias("id"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        *keep,
    )


def find_pairs_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return ``probe_id``, ``target_id`` and ``distance_km`` for all pairs within ``radius_km``."""
    sites = targets.select(*_POSITION_COLUMNS).distinct()
    matches = _join_sites_within_radius(probes, sites, radius_km, cell_capacity)
    return matches.join(
        targets.withColumnRenamed("id", "target_id"), _POSITION_COLUMNS
    ).select("probe_id", "target_id", "distance_km")


def find_nearest_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return each ``probe_id`` with its nearest ``target_id`` in range and the ``distance_km``.

    Ties are broken by the lowest target id.
    """
    sites = targets.groupBy(*_POSITION_COLUMNS).agg(F.min("id").alias("target_id"))
    matches = _join_sites_within_radius(
        probes, sites, radius_km, cell_capacity, nearest_only=True
    )
    candidates = matches.select("probe_id", "target_id", "distance_km")
    return keep_lowest(
        candidates, ["probe_id"], [remove_float_noise(col("distance_km")), "target_id"]
    )


def build_connectivity_edges(
    points: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Build edges ``a``, ``b`` with the same connected components as all pairs within the radius.

    Only points that match on the ``on`` columns can be linked. A cell's diagonal is just under
    ``radius_km``, so all its points are in range of each other and are linked to its lowest id.
    Two cells then need only one edge, so their search stops at the first pair within the radius.
    """
    side_km = radius_km / math.sqrt(3) * 0.99
    indexed_points = _with_cartesian_coordinates(points).withColumn(
        "cell", _grid_cell(side_km)
    )
    sites = indexed_points.groupBy(*on, *_POSITION_COLUMNS, *_AXES).agg(
        F.min("id").alias("id")
    )
    cells = checkpoint(_compute_bounding_boxes(sites, on, side_km))
    edges = indexed_points.join(cells, [*on, "cell"]).selectExpr(
        "id AS a", "box.first.id AS b"
    )

    pairs = _find_neighbouring_cubes(cells, on, side_km)
    edge_columns = ["a", "b"]
    is_within_radius = _distance_km(col("box_a.first"), col("box_b.first")) <= radius_km
    is_over_capacity = greatest("box_a.positions", "box_b.positions") > cell_capacity
    while True:
        pairs = checkpoint(
            pairs.filter(
                _min_box_distance_km("box_a", "box_b")
                <= radius_km + _DISTANCE_TOLERANCE_KM
            )
        )
        new_edges = pairs.filter(is_within_radius).select(*edge_columns).distinct()
        edges = edges.unionByName(new_edges)
        pairs = pairs.join(new_edges, edge_columns, "left_anti")
        if side_km <= _MIN_CELL_SIDE_KM or pairs.filter(is_over_capacity).isEmpty():
            break
        subcells = _compute_bounding_boxes(
            sites, [*on, _grid_cell(side_km).alias("parent")], side_km / _SPLIT_PER_AXIS
        )
        pairs = _split_boxes(pairs, subcells, on)
        side_km = side_km / _SPLIT_PER_AXIS

    site_box = struct(struct(*_POSITION_COLUMNS).alias("first"))
    leaf_boxes = sites.select(
        *on, _grid_cell(side_km).alias("parent"), site_box.alias("box")
    )
    remaining_edges = (
        _split_boxes(pairs, leaf_boxes, on)
        .filter(is_within_radius)
        .select(*edge_columns)
        .distinct()
    )
    return edges.unionByName(remaining_edges)


def _find_neighbouring_cubes(
    cells: DataFrame, on: Sequence[str], side_km: float
) -> DataFrame:
    """Return all cell pairs at most two cells apart on every axis, plus some more distant pairs."""
    centres = cells.withColumns(
        {axis: (col("cell")[axis] + 0.5) * side_km for axis in _AXES}
    )

    def select_endpoint(endpoint: str, block: Column) -> DataFrame:
        representative_id = col("box.first.id").alias(endpoint)
        box = col("box").alias(f"box_{endpoint}")
        return centres.select(*on, representative_id, box, block.alias("block"))

    left = select_endpoint("a", explode(_candidate_cells(4 * side_km)))
    right = select_endpoint("b", _grid_cell(4 * side_km))
    return left.join(right, [*on, "block"]).filter(col("a") < col("b")).drop("block")


def _split_boxes(pairs: DataFrame, subcells: DataFrame, on: Sequence[str]) -> DataFrame:
    """Expand each pair of boxes into all pairs of their ``subcells``, joined on ``parent``."""
    for box in ("box_a", "box_b"):
        parents = pairs.withColumn("parent", col(box)["cell"]).drop(box)
        children = subcells.select(*on, "parent", col("box").alias(box))
        pairs = parents.join(children, [*on, "parent"]).drop("parent")
    return pairs


def _join_sites_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    radius_km: float,
    cell_capacity: int,
    nearest_only: bool = False,
) -> DataFrame:
    """Join probes to distinct sites in range; ``nearest_only`` may prune all but the nearest."""
    sites = _with_cartesian_coordinates(sites)
    side_km = 2 * (radius_km + _DISTANCE_TOLERANCE_KM)
    corners = (struct(*_AXES).alias(corner) for corner in ("low", "high"))
    probe_cells = _with_cartesian_coordinates(probes).select(
        col("id").alias("probe_id"),
        struct(*_POSITION_COLUMNS, *corners).alias("probe"),
        explode(_candidate_cells(side_km)).alias("cell"),
    )

    search_radius = lit(radius_km)
    if nearest_only:
        site_distance = _distance_km(col("probe"), col("box.first"))
        search_radius = least(
            search_radius, F.min(site_distance).over(Window.partitionBy("probe_id"))
        )
    while side_km > _MIN_CELL_SIDE_KM and _has_cell_over_capacity(
        sites, side_km, cell_capacity
    ):
        subcells = _compute_bounding_boxes(
            sites, [_grid_cell(side_km).alias("parent")], side_km / _SPLIT_PER_AXIS
        )
        probe_subcells = probe_cells.withColumnRenamed("cell", "parent").join(
            subcells, "parent"
        )
        is_candidate = (
            _min_box_distance_km("probe", "box")
            <= col("reach") + _DISTANCE_TOLERANCE_KM
        )
        probe_cells = (
            probe_subcells.withColumn("reach", search_radius)
            .filter(is_candidate)
            .select(*probe_cells.columns)
        )
        side_km /= _SPLIT_PER_AXIS

    pairs = probe_cells.join(sites.withColumn("cell", _grid_cell(side_km)), "cell")
    pairs = pairs.withColumn(
        "distance_km", _distance_km(col("probe"), struct(*_POSITION_COLUMNS))
    )
    return pairs.filter(col("distance_km") <= radius_km)


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(geo.cartesian_km(col("latitude"), col("longitude")))


def _grid_cell(side_km: float) -> Column:
    return struct(*(floor(col(axis) / side_km).alias(axis) for axis in _AXES))


def _candidate_cells(side_km: float) -> Column:
    """Return the eight cells a sphere of diameter ``side_km`` around the point can intersect."""

    def get_corner_cell(index: Column) -> Column:
        base_cell = (floor(col(axis) / side_km - 0.5) for axis in _AXES)
        offsets = (getbit(index, lit(bit)) for bit in range(len(_AXES)))
        return struct(
            *(
                (base + offset).alias(axis)
                for base, offset, axis in zip(base_cell, offsets, _AXES)
            )
        )

    return transform(sequence(lit(0), lit(7)), get_corner_cell)


def _has_cell_over_capacity(sites: DataFrame, side_km: float, capacity: int) -> bool:
    return (
        not sites.groupBy(_grid_cell(side_km))
        .count()
        .filter(col("count") > capacity)
        .isEmpty()
    )


def _compute_bounding_boxes(
    sites: DataFrame, group_by: Sequence[Column | str], side_km: float
) -> DataFrame:
    """Return each occupied ``cell`` with a ``box`` of its site bounds, count and first site."""
    site = struct(
        *(name for name in ("id", *_POSITION_COLUMNS) if name in sites.columns)
    )
    box = struct(
        "cell",
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        count("*").alias("positions"),
        F.min(site).alias("first"),
    )
    return (
        sites.withColumn("cell", _grid_cell(side_km))
        .groupBy(*group_by, "cell")
        .agg(box.alias("box"))
    )


def _distance_km(a: Column, b: Column) -> Column:
    return geo.great_circle_km(
        a["latitude"], a["longitude"], b["latitude"], b["longitude"]
    )


def _min_box_distance_km(a: str, b: str) -> Column:
    """Return the Euclidean distance between two boxes, a lower bound for any pair across them."""

    def axis_gap(upper: str, lower: str, axis: str) -> Column:
        return col(f"{upper}.low.{axis}") - col(f"{lower}.high.{axis}")

    x, y, z = (
        greatest(axis_gap(a, b, axis), axis_gap(b, a, axis), lit(0.0)) for axis in _AXES
    )
    return sqrt(x * x + y * y + z * z)
