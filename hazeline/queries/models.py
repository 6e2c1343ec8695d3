"""Entry points for the models. Each trains and applies a model in a single run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hazeline.models import (
    calibration,
    drift,
    expected_levels,
    imputation,
    next_day,
    profiles,
)
from hazeline.queries.common import open_layers

# Models are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = dt.date(2025, 3, 5)


def forecast_city_pm25(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each city's PM2.5 one day ahead."""
    layers = open_layers(spark, folder)
    return next_day.forecast_pm25(layers.warehouse, layers.city_facts(), cutoff)


def predict_next_day_exceedance(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a city exceeds a pollutant's guideline the next day."""
    layers = open_layers(spark, folder)
    return next_day.predict_exceedance(layers.warehouse, layers.city_facts(), cutoff)


def calibrate_low_cost_sensors(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Calibrate hourly PM2.5 from low-cost sensors against co-located reference monitors."""
    layers = open_layers(spark, folder)
    staged_df = layers.staged_levels()
    cutoff_time = dt.datetime.combine(cutoff, dt.time(), dt.UTC)
    return calibration.calibrate(
        layers.warehouse, staged_df, layers.stations(), cutoff_time
    )


def cluster_station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations by their diurnal PM2.5 profile."""
    layers = open_layers(spark, folder)
    return profiles.cluster_stations(
        layers.warehouse, layers.staged_levels(), layers.stations()
    )


def station_expected_levels(
    spark: SparkSession, folder: str, block_size: int = expected_levels.BLOCK_SIZE
) -> DataFrame:
    """Compare each station's daily PM2.5 with the level expected from station and city-day effects."""
    layers = open_layers(spark, folder)
    return expected_levels.compute_departure_ratios(
        layers.staged_levels(), layers.stations(), block_size
    )


def detect_sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sensors that drift relative to their neighbours, and when the drift began."""
    layers = open_layers(spark, folder)
    return drift.sensor_drift(layers.staged_levels(), layers.stations())


def impute_long_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing hourly values for outages lasting at least a day."""
    layers = open_layers(spark, folder)
    return imputation.impute_outages(layers.staged_levels(), layers.stations())
