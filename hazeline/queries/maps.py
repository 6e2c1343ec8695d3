"""Geospatial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.queries.common import open_layers
from hazeline.reports import hotspots, maps


def nearest_city_for_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the nearest city for each station with a missing city."""
    return maps.nearest_cities(open_layers(spark, folder).stations())


def pollution_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily PM2.5 per grid cell, including mobile stations and those without a city."""
    return maps.pollution_grid(open_layers(spark, folder).staging())


def interpolated_pollution_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate daily PM2.5 between stations to produce a continuous surface."""
    layers = open_layers(spark, folder)
    return maps.pollution_surface(layers.staged_levels(), layers.stations())


def station_metro_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations into contiguous metro areas."""
    return maps.metro_areas(open_layers(spark, folder).stations())


def regional_smog_events(spark: SparkSession, folder: str) -> DataFrame:
    """Group unhealthy city-days that are adjacent in space or time into regional events."""
    return maps.smog_events(open_layers(spark, folder).city_facts())


def mobile_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find locations where mobile PM2.5 readings exceed the nearest monitor's at the same time."""
    layers = open_layers(spark, folder)
    return hotspots.mobile_hotspots(layers.staging(), layers.stations())
