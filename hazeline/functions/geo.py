"""Coordinate and distance calculations using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. Null, NaN and sentinels like -999 do not pass."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = _haversine(lat_b - lat_a) + cos_lat_product * _haversine(lon_b - lon_a)
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres.

    A grid over these axes has no discontinuity at the antimeridian and no distortion at the poles.
    """
    axis_distance_km = EARTH_RADIUS_KM * cos(radians(latitude))
    return {
        "x": axis_distance_km * cos(radians(longitude)),
        "y": axis_distance_km * sin(radians(longitude)),
        "z": EARTH_RADIUS_KM * sin(radians(latitude)),
    }


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
