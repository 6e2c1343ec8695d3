"""Assign stations to neighbourhoods.

Neighbours are groups rather than pairs, so that models can work from one sum or median per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, floor, lit, nullif, when

from hazeline.functions import geo
from hazeline.reports.maps import nearest_cities

# A station without a city is assigned to the nearest city only if it is within this radius.
CITY_ASSIGNMENT_RADIUS_KM = 10.0
REGION_DEGREES = 1.0


def assign_neighbourhoods(stations: DataFrame) -> DataFrame:
    """Return each station's ``city`` and ``region`` (a lat/lon grid cell); either may be null."""
    nearest = nearest_cities(stations, CITY_ASSIGNMENT_RADIUS_KM).select(
        "location_id", "suggested_city"
    )
    latitude = col("latitude")
    longitude = col("longitude")
    cell = concat_ws(
        "/", floor(latitude / REGION_DEGREES), floor(longitude / REGION_DEGREES)
    )
    return stations.join(nearest, "location_id", "left").select(
        "location_id",
        coalesce(nullif("locality", lit("")), "suggested_city").alias("city"),
        when(geo.has_valid_coordinates(latitude, longitude), cell).alias("region"),
    )
