"""Detect hotspots where mobile readings exceed those of the nearest fixed monitor at the time.

Most readings match a nearby monitor, so the search radius expands in steps and only unmatched
readings go on to the next step. This avoids joining a reading to every monitor in a large city
unless none of the closer ones was reporting.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from hazeline.functions import air, clock, geo
from hazeline.functions.rounding import remove_float_noise
from hazeline.operators.lookup import join_lookup
from hazeline.operators.proximity import find_pairs_within_radius, to_points
from hazeline.session import materialize
from hazeline.sources.register import filter_fixed_stations

CELLS_PER_DEGREE = 128
MONITOR_RADIUS_KM = 25.0

# Search radius at each step, as a fraction of the maximum radius.
_SEARCH_RADIUS_FRACTIONS = (1 / 16, 1 / 4, 1)

# Distances are compared at six decimal places, so a monitor this close to a step's boundary may
# tie with one just outside it.
_DISTANCE_TOLERANCE_KM = 2e-6

_MICROS_PER_HOUR = clock.SECONDS_PER_HOUR * 10**6
_MONITOR_HOUR_KEY = ["target_id", "hour"]
_VISIT_COLUMNS = ["location_id", "time", "hour", "probe_id", "level"]


def mobile_hotspots(
    staged: DataFrame,
    stations: DataFrame,
    parameter: str = air.PM25,
    radius_km: float = MONITOR_RADIUS_KM,
) -> DataFrame:
    """Compare mobile readings with their background levels, per grid cell.

    The background is the latest reading from the nearest monitor within ``radius_km`` that reported
    in the hour up to the mobile reading. Means cover only ``matched`` readings, which are those
    with a background.
    """
    monitors = filter_fixed_stations(stations).filter("is_monitor")
    levels = staged.filter(col("parameter") == parameter).select(
        "location_id",
        unix_micros("measurement_datetime").alias("time"),
        clock.epoch_hour("measurement_datetime").alias("hour"),
        struct("latitude", "longitude").alias("probe_id"),
        col("value_normalized").alias("level"),
    )
    roles = stations.filter(col("is_mobile") | col("is_monitor")).select(
        "location_id", "is_mobile"
    )
    levels = materialize(
        join_lookup(levels, roles.fillna({"is_mobile": False}), ["location_id"])
    )
    latitude = col("probe_id.latitude")
    longitude = col("probe_id.longitude")
    mobile_readings = levels.filter(
        col("is_mobile") & geo.has_valid_coordinates(latitude, longitude)
    ).select(*_VISIT_COLUMNS)
    monitor_readings = _explode_to_effective_hours(levels.filter(~col("is_mobile")))

    assigned = _with_nearest_monitor(
        mobile_readings, to_points(monitors), monitor_readings, radius_km
    )
    cell = {
        "cell_lat": floor(latitude * CELLS_PER_DEGREE) / CELLS_PER_DEGREE,
        "cell_lon": floor(longitude * CELLS_PER_DEGREE) / CELLS_PER_DEGREE,
    }
    by_cell = (
        _with_background(assigned, monitor_readings).withColumns(cell).groupBy(*cell)
    )
    metrics = by_cell.agg(
        count("*").alias("readings"),
        count("background").alias("matched"),
        avg(when(isnotnull("background"), col("level"))).alias("mobile_mean"),
        avg("background").alias("background_mean"),
    )
    return metrics.withColumn(
        "excess_ratio", try_divide("mobile_mean", "background_mean")
    )


def _explode_to_effective_hours(levels: DataFrame) -> DataFrame:
    """Explode each monitor reading into its own hour bucket and the next one."""
    hours = explode(array("hour", col("hour") + 1)).alias("hour")
    return levels.select(
        col("location_id").alias("target_id"),
        "time",
        col("level").alias("background"),
        hours,
    )


def _with_nearest_monitor(
    readings: DataFrame,
    monitors: DataFrame,
    monitor_readings: DataFrame,
    radius_km: float,
) -> DataFrame:
    """Add ``target_id``, the nearest monitor reporting at the time, or null if there is none."""
    time = col("time")
    in_own_hour = col("time") >= col("hour") * _MICROS_PER_HOUR
    # Within an hour bucket, a monitor is active until its last reading from the previous hour
    # expires, and again from its first new reading, regardless of its reporting frequency.
    coverage = materialize(
        monitor_readings.groupBy(*_MONITOR_HOUR_KEY).agg(
            F.max(when(~in_own_hour, time + _MICROS_PER_HOUR)).alias("until"),
            F.min(when(in_own_hour, time)).alias("again"),
        )
    )
    is_reporting = (time <= col("until")) | (time >= col("again"))
    sort_key = struct(remove_float_noise(col("distance_km")).alias("km"), "target_id")

    resolved = []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        points = readings.select(col("probe_id").alias("id"), "probe_id.*").distinct()
        pairs = readings.join(
            find_pairs_within_radius(points, monitors, fraction * radius_km), "probe_id"
        )
        candidates = (
            pairs.join(coverage, _MONITOR_HOUR_KEY)
            .filter(is_reporting)
            .withColumn("best", sort_key)
        )
        candidates = candidates.unionByName(readings, allowMissingColumns=True)
        nearest = materialize(
            candidates.groupBy(*_VISIT_COLUMNS).agg(F.min("best").alias("best"))
        )
        is_resolved = coalesce(
            col("best.km") < fraction * radius_km - _DISTANCE_TOLERANCE_KM, lit(False)
        )
        resolved.append(
            nearest.filter(is_resolved | lit(fraction == _SEARCH_RADIUS_FRACTIONS[-1]))
        )
        readings = nearest.filter(~is_resolved).select(*_VISIT_COLUMNS)
    return functools.reduce(DataFrame.union, resolved).select(
        *_VISIT_COLUMNS, "best.target_id"
    )


def _with_background(readings: DataFrame, monitor_readings: DataFrame) -> DataFrame:
    """Add ``background`` with an as-of join, forward-filling within each monitor and hour."""
    is_mobile = isnotnull("level")
    matched = readings.filter(isnotnull("target_id"))
    unmatched = readings.filter(isnull("target_id"))
    window = Window.partitionBy(*_MONITOR_HOUR_KEY).orderBy("time", is_mobile)
    merged = matched.unionByName(monitor_readings, allowMissingColumns=True)
    filled = merged.withColumn(
        "background", last("background", ignorenulls=True).over(window)
    )
    return filled.filter(is_mobile).unionByName(unmatched, allowMissingColumns=True)
