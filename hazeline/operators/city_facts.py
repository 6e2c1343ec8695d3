"""Build the daily city fact table.

A city's level is the mean over its sites (a site is one station at one position), so stations that
report more often get no extra weight. Readings are pre-aggregated by site and then by station
before the join to the station table, so the join input has one row per station, parameter and day
regardless of the number of readings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    from_utc_timestamp,
    isnotnull,
    lit,
    pmod,
    try_divide,
)

from hazeline.functions import air, clock
from hazeline.functions.rounding import percentage, round_half_up
from hazeline.operators.lookup import join_lookup
from hazeline.operators.staging import SLICES_PER_DAY
from hazeline.schemas import CITY_DAY_KEY, SERIES_KEY
from hazeline.session import estimate_size_bytes

STATION_DAYS = {
    "location_id": "bigint",
    "parameter": "string",
    "measurement_date": "date",
    "sites": "bigint",
    "sum_of_means": "double",
    "min_value": "double",
    "max_value": "double",
    "reading_count": "bigint",
    "sum_of_hours": "bigint",
    "sum_of_latitudes": "double",
    "latitudes": "bigint",
    "sum_of_longitudes": "double",
    "longitudes": "bigint",
}

_STAGED_BYTES_PER_SLICE = 2**30


def city_facts(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per city, date and parameter, excluding stations without a city."""
    return facts_from_totals(station_day_totals(staged), stations)


def aggregate_site_days(staged: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate by station, parameter, date and position; a moving station has several rows."""
    # A bitmask with one bit per hour counts distinct hours without a second shuffle.
    hour_bitmask = bit_or(expr("shiftleft(1, CAST(measurement_hour AS INT))"))
    return staged.groupBy(*SERIES_KEY, "measurement_date", "latitude", "longitude").agg(
        avg("value_normalized").alias("avg_value"),
        F.min("value_normalized").alias("min_value"),
        F.max("value_normalized").alias("max_value"),
        F.count("*").alias("reading_count"),
        bit_count(hour_bitmask).cast("bigint").alias("hours_with_readings"),
        *extra_aggregates,
    )


def station_day_totals(
    staged: DataFrame, counts: Mapping[str, Column] | None = None
) -> DataFrame:
    """Roll up site aggregates by station, parameter and date, as input for the city means.

    ``counts`` specifies additional reading counts to compute in the same pass.
    """
    counts = counts or {}
    sites = aggregate_site_days(
        staged, *(count.alias(name) for name, count in counts.items())
    )
    per_station = sites.groupBy(*SERIES_KEY, "measurement_date")
    return per_station.agg(
        F.count("*").alias("sites"),
        F.sum("avg_value").alias("sum_of_means"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("reading_count").alias("reading_count"),
        F.sum("hours_with_readings").alias("sum_of_hours"),
        F.sum("latitude").alias("sum_of_latitudes"),
        F.count("latitude").alias("latitudes"),
        F.sum("longitude").alias("sum_of_longitudes"),
        F.count("longitude").alias("longitudes"),
        *(F.sum(name).alias(name) for name in counts),
    )


def sliced_totals(staged: DataFrame) -> DataFrame:
    """Return :func:`station_day_totals` with a hash bucket (``slice``) for storage.

    The number of slices scales with the estimated input size.
    """
    num_slices = min(
        1 + estimate_size_bytes(staged) // _STAGED_BYTES_PER_SLICE, SLICES_PER_DAY
    )
    return station_day_totals(staged).withColumn(
        "slice", pmod(F.hash("location_id"), num_slices)
    )


def facts_from_totals(totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate the :func:`station_day_totals` rows that match ``stations`` into city facts."""
    possible_hours = F.sum("sites") * clock.HOURS_PER_DAY
    per_city = with_city(totals, stations).groupBy(*CITY_DAY_KEY)
    metrics = per_city.agg(
        round_half_up(_mean("sum_of_means", "sites"), 2).alias("city_avg_value"),
        round_half_up(F.max("max_value"), 2).alias("city_max_value"),
        round_half_up(F.min("min_value"), 2).alias("city_min_value"),
        F.count("*").alias("station_count"),
        F.sum("reading_count").alias("total_readings"),
        percentage(F.sum("sum_of_hours"), possible_hours, 1).alias("avg_coverage_pct"),
        _mean("sum_of_latitudes", "latitudes").alias("city_latitude"),
        _mean("sum_of_longitudes", "longitudes").alias("city_longitude"),
    )
    parameter = col("parameter")
    level = col("city_avg_value")
    return metrics.withColumns(
        {
            "aqi_category": air.aqi_category(parameter, level),
            "exceeds_who_guideline": air.exceeds_guideline(parameter, level),
        }
    )


def with_city(rows: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``city`` of each row's station; an inner join drops rows without a city."""
    return rows.join(station_cities(stations), "location_id", how)


def readings_with_city(
    readings: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like :func:`with_city`, for individual readings that may be heavily skewed by station."""
    return join_lookup(readings, station_cities(stations), ["location_id"], how)


def station_cities(stations: DataFrame) -> DataFrame:
    """Return the ``city`` of each station that has one."""
    return stations.selectExpr("location_id", "locality AS city").filter(
        isnotnull("city")
    )


def with_local_time(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Convert the date and hour of staged readings to their station's local time.

    Fall back to UTC for unknown stations and those without a valid time zone.
    """
    zones = stations.select(
        "location_id", clock.zone_or_utc(col("timezone")).alias("zone")
    )
    local_time = from_utc_timestamp(
        "measurement_datetime", coalesce("zone", lit("UTC"))
    )
    local_parts = {
        "measurement_date": clock.utc_date(local_time),
        "measurement_hour": clock.utc_hour(local_time),
    }
    return (
        join_lookup(staged, zones, ["location_id"], "left")
        .withColumns(local_parts)
        .drop("zone")
    )


def _mean(total: str, count: str) -> Column:
    return try_divide(F.sum(total), F.sum(count))
