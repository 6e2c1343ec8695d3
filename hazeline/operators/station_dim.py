"""The station dimension: each station's activity and how reliably it reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    size,
    struct,
    when,
)

from hazeline.functions.rounding import percentage
from hazeline.schemas import SERIES_KEY, STATION_DIM

# Minimum fraction of days on which a station must have reported to qualify for each tier.
RELIABILITY_TIERS = {"High": 0.9, "Medium": 0.7, "Low": 0.0}


def daily_activity(staged: DataFrame) -> DataFrame:
    """Count readings per station, parameter and date, the only aggregate the dimension needs."""
    return staged.groupBy(*SERIES_KEY, "measurement_date").agg(
        count("*").alias("reading_count")
    )


def station_dim(activity: DataFrame, stations: DataFrame) -> DataFrame:
    """Build one row per station in ``activity``, with null register columns for unlisted stations.

    Uptime is measured between the station's own first and last reading dates, so a station with
    a single day of data is rated highly reliable.
    """
    first_date = F.min("measurement_date")
    last_date = F.max("measurement_date")
    station_stats = activity.groupBy("location_id").agg(
        first_date.alias("first_reading_date"),
        last_date.alias("last_reading_date"),
        _count_distinct_low_cardinality("measurement_date").alias("active_days"),
        _count_distinct_low_cardinality("parameter").alias("parameters_observed"),
        F.sum("reading_count").alias("total_readings"),
        (datediff(last_date, first_date) + 1).cast("bigint").alias("date_range_days"),
    )
    active_days = col("active_days")
    date_range_days = col("date_range_days")
    with_reliability = station_stats.withColumns(
        {
            "uptime_pct": percentage(active_days, date_range_days, 1),
            "reliability_tier": _reliability_tier(active_days / date_range_days),
        }
    )
    return with_reliability.join(
        _select_register_attributes(stations), "location_id", "left"
    ).select(*STATION_DIM)


def find_outdated_stations(dimension: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the stations whose attributes in the dimension no longer match the register."""
    register = _select_register_attributes(stations)
    attributes = struct(*register.drop("location_id").columns)
    existing = dimension.select("location_id", attributes.alias("stated"))
    return existing.join(register, "location_id", "left").filter(
        col("stated") != attributes
    )


def _select_register_attributes(stations: DataFrame) -> DataFrame:
    register = stations.withColumnsRenamed({"name": "station_name", "locality": "city"})
    return register.select(*(name for name in STATION_DIM if name in register.columns))


def _count_distinct_low_cardinality(column_name: str) -> Column:
    """Count distinct values. Two ``count_distinct`` calls would triple rows and shuffle each value."""
    return size(collect_set(column_name)).cast("bigint")


def _reliability_tier(uptime: Column) -> Column:
    return coalesce(
        *(
            when(uptime >= threshold, tier)
            for tier, threshold in RELIABILITY_TIERS.items()
        )
    )
