"""Geospatial reports based on station coordinates rather than the city in the register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    struct,
    when,
)

from hazeline.functions import air, geo
from hazeline.operators.components import with_component
from hazeline.operators.proximity import (
    build_connectivity_edges,
    find_nearest_within_radius,
    to_points,
)
from hazeline.operators.series import date_run_start
from hazeline.reports.dashboard import Selection
from hazeline.session import checkpoint
from hazeline.sources.register import filter_fixed_stations

# Grid cells and nodes are 1/8 degree apart, which is exactly representable as a binary float.
CELLS_PER_DEGREE = 8

CITY_RADIUS_KM = 25.0
SURFACE_RADIUS_KM = 25.0
METRO_LINK_KM = 5.0
SMOG_LINK_KM = 50.0
SMOG_LEVEL = air.CATEGORY_BOUNDS[air.PM25]["Unhealthy for Sensitive Groups"]


def nearest_cities(stations: DataFrame, radius_km: float = CITY_RADIUS_KM) -> DataFrame:
    """Suggest each missing city from the nearest station within ``radius_km`` that has one."""
    has_city = coalesce(col("locality") != "", lit(False))
    known_city = stations.filter(has_city)
    missing_city = stations.filter(~has_city)
    nearest = find_nearest_within_radius(
        to_points(missing_city), to_points(known_city), radius_km
    )
    cities = known_city.selectExpr(
        "location_id AS target_id", "locality AS suggested_city"
    )
    suggestions = nearest.join(cities, "target_id").selectExpr(
        "probe_id AS location_id",
        "target_id AS nearest_location_id",
        "suggested_city",
        "distance_km",
    )
    return missing_city.select("location_id").join(suggestions, "location_id", "left")


def pollution_grid(staged: DataFrame, parameter: str = air.PM25) -> DataFrame:
    """Aggregate daily levels per grid cell by reading coordinates, weighting stations equally."""
    latitude = col("latitude")
    longitude = col("longitude")
    located = staged.filter(
        (col("parameter") == parameter) & geo.has_valid_coordinates(latitude, longitude)
    )
    cell = {
        "cell_lat": floor(latitude * CELLS_PER_DEGREE) / CELLS_PER_DEGREE,
        "cell_lon": floor(longitude * CELLS_PER_DEGREE) / CELLS_PER_DEGREE,
    }
    grouped = located.withColumns(cell).groupBy(
        *cell, "measurement_date", "location_id"
    )
    per_station = grouped.agg(
        avg("value_normalized").alias("mean_value"),
        F.max("value_normalized").alias("max_value"),
        count("*").alias("readings"),
    )
    return per_station.groupBy(*cell, "measurement_date").agg(
        avg("mean_value").alias("mean_value"),
        F.max("max_value").alias("max_value"),
        count("*").alias("stations"),
        F.sum("readings").alias("readings"),
    )


def pollution_surface(
    staged: DataFrame,
    stations: DataFrame,
    parameter: str = air.PM25,
    radius_km: float = SURFACE_RADIUS_KM,
) -> DataFrame:
    """Interpolate daily levels at grid nodes from fixed stations by inverse-square weighting."""
    days = staged.filter(col("parameter") == parameter).groupBy(
        "location_id", "measurement_date"
    )
    levels = days.agg(avg("value_normalized").alias("level"))
    weight = F.pow(greatest("distance_km", lit(1.0)), -2)
    weights = _find_nodes_within_radius(
        to_points(filter_fixed_stations(stations)), radius_km
    ).select(
        col("id").alias("location_id"), "node_lat", "node_lon", weight.alias("weight")
    )
    nodes = levels.join(weights, "location_id").groupBy(
        "node_lat", "node_lon", "measurement_date"
    )
    return nodes.agg(
        (F.sum(col("level") * col("weight")) / F.sum("weight")).alias("estimate"),
        count("*").alias("stations"),
    )


def metro_areas(stations: DataFrame, link_km: float = METRO_LINK_KM) -> DataFrame:
    """Cluster stations into metro areas: connected components with edges up to ``link_km``."""
    edges = build_connectivity_edges(to_points(stations), link_km)
    members = with_component(
        stations.select("location_id", "locality"), "location_id", edges
    )
    areas = members.groupBy("component").agg(
        F.min("location_id").alias("area_id"),
        count("*").alias("area_stations"),
        count_distinct("locality").alias("area_localities"),
    )
    return members.join(areas, "component").drop("component", "locality")


def smog_events(
    facts: DataFrame, threshold: float = SMOG_LEVEL, link_km: float = SMOG_LINK_KM
) -> DataFrame:
    """Cluster PM2.5 city-days above ``threshold``, adjacent in time or space, into regional events.

    A city's consecutive days collapse into one graph node, so only spatial edges are needed.
    """
    exceedances = (
        Selection(air.PM25).of(facts).filter(col("city_avg_value") > threshold)
    )
    episode = struct(date_run_start(["city"]).alias("start_date"), "city")
    coords = ("city_latitude", "city_longitude")
    days = exceedances.select(
        episode.alias("episode"), "measurement_date", "city_avg_value", *coords
    )
    days = checkpoint(days)

    city_day = struct("episode", "measurement_date")
    points = to_points(days, city_day, coords, keep=["measurement_date"])
    edges = build_connectivity_edges(points, link_km, on=["measurement_date"])
    edges = edges.selectExpr("a.episode AS a", "b.episode AS b")

    events = with_component(days, "episode", edges).groupBy("component")
    summaries = events.agg(
        F.min("episode")["start_date"].alias("start_date"),
        F.min("episode")["city"].alias("first_city"),
        F.max("measurement_date").alias("end_date"),
        count_distinct("episode.city").alias("cities"),
        count("*").alias("city_days"),
        F.max("city_avg_value").alias("peak_value"),
    )
    return summaries.drop("component")


def _find_nodes_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Pair each point with the grid nodes within ``radius_km``, using a bounding box prefilter."""
    latitude = col("latitude")
    longitude = col("longitude")
    half_width = 180 * CELLS_PER_DEGREE
    lat_radius = radius_km / geo.KM_PER_DEGREE
    contains_pole = F.abs(latitude) + lat_radius >= 90
    lon_radius = degrees(asin(sin(radians(lit(lat_radius))) / cos(radians(latitude))))

    def get_indices(center: Column, radius: Column | float) -> Column:
        bounds = (center - radius) * CELLS_PER_DEGREE, (
            center + radius
        ) * CELLS_PER_DEGREE
        return sequence(floor(bounds[0]), ceil(bounds[1]))

    all_lon_indices = sequence(lit(-half_width), lit(half_width - 1))
    lon_indices = when(contains_pole, all_lon_indices).otherwise(
        get_indices(longitude, lon_radius)
    )
    candidates = points.withColumn("row", explode(get_indices(latitude, lat_radius)))
    candidates = candidates.withColumn("column", explode(lon_indices))

    wrapped_index = pmod(col("column") + half_width, lit(2 * half_width)) - half_width
    node_lat = col("row") / CELLS_PER_DEGREE
    node_lon = wrapped_index / CELLS_PER_DEGREE
    distance = geo.great_circle_km(latitude, longitude, node_lat, node_lon)
    nodes = candidates.withColumns(
        {"node_lat": node_lat, "node_lon": node_lon, "distance_km": distance}
    )
    return nodes.filter((F.abs("node_lat") < 90) & (col("distance_km") <= radius_km))
