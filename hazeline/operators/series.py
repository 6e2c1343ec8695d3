"""Hourly aggregation and run detection (gaps and islands) for time series.

A window over all of a station's readings would put a high-volume station into a single task. Each
window here covers either one short time bucket or a row count bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    date_sub,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    when,
)

from hazeline.functions import air, clock
from hazeline.operators.sizing import repartition_by_size
from hazeline.schemas import SERIES_KEY
from hazeline.session import materialize

HOURLY_WIDE_SCHEMA = {
    "location_id": "bigint",
    "hour_start": "timestamp",
    **{f"{parameter}_avg": "double" for parameter in air.PARAMETERS},
    "readings": "bigint",
}


def compute_hourly_means(
    staged: DataFrame, key: Sequence[str] = tuple(SERIES_KEY)
) -> DataFrame:
    """Compute the mean ``level`` per series and ``hour`` (UTC hours since the epoch)."""
    valid_readings = staged.filter(col("parameter").isNotNull())
    by_hour = valid_readings.groupBy(
        *key, clock.epoch_hour("measurement_datetime").alias("hour")
    )
    return by_hour.agg(avg("value_normalized").alias("level"))


def compute_hourly_means_by_station(staged: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute the mean ``level`` per ``key`` and ``hour``, partitioned by station.

    Downstream windows and aggregations within a station need no further shuffle. Each day's means
    are packed into one row for the repartition, to avoid repeating the key for every hour.
    """
    time_column = "measurement_datetime"
    hour_of_day = col("time_of_day")
    bucketed = staged.withColumns(
        {
            "day": clock.time_bucket(time_column, clock.SECONDS_PER_DAY),
            "time_of_day": clock.utc_hour(time_column),
        }
    )
    means = (
        avg(when(hour_of_day == hour, col("value_normalized")))
        for hour in range(clock.HOURS_PER_DAY)
    )
    daily = materialize(
        bucketed.groupBy(*key, "day").agg(array(*means).alias("levels"))
    )
    hourly = repartition_by_size(
        daily, daily.count() * clock.HOURS_PER_DAY, "location_id"
    ).select(*key, "day", posexplode("levels").alias("time_of_day", "level"))
    hour = (col("day") * clock.HOURS_PER_DAY + hour_of_day).alias("hour")
    return hourly.filter(isnotnull("level")).select(*key, hour, "level")


def pivot_hourly_means(staged: DataFrame) -> DataFrame:
    """Pivot readings to one row per station and hour, with one mean column per parameter."""
    parameter = col("parameter")
    level = col("value_normalized")
    means = (
        avg(when(parameter == name, level)).alias(f"{name}_avg")
        for name in air.PARAMETERS
    )
    hour = clock.hour_start("measurement_datetime").alias("hour_start")
    supported_readings = staged.filter(parameter.isin(*air.PARAMETERS))
    return supported_readings.groupBy("location_id", hour).agg(
        *means, count("*").alias("readings")
    )


def run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Number the runs in a window; each row starts a new run unless ``continues_run`` is true."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(when(continues_run, 0).otherwise(1)).over(cumulative_window)


def date_run_start(key: Sequence[str]) -> Column:
    """Return the start of each row's run of consecutive dates. Expects one row per key and date."""
    date = col("measurement_date")
    window = Window.partitionBy(*key).orderBy("measurement_date")
    is_consecutive = lag(date).over(window).eqNullSafe(date_sub(date, 1))
    return F.max(when(~is_consecutive, date)).over(window)


def find_constant_runs(
    staged: DataFrame,
    min_readings: int,
    bucket_seconds: int = clock.SECONDS_PER_MINUTE,
    row_count: int = 0,
) -> DataFrame:
    """Find all maximal runs of at least ``min_readings`` equal values in each series.

    Runs are first detected within time buckets. Only a bucket's first and last runs can extend into
    an adjacent bucket, so only those are merged across the series. ``row_count`` is the number of
    readings, if known.
    """
    aggregations = [
        F.min("start_at").alias("start_at"),
        F.max("end_at").alias("end_at"),
        F.sum("readings").alias("readings"),
        F.min("value").alias("value"),
    ]
    value = col("value")
    meets_min_length = col("readings") >= min_readings
    points = staged.select(
        *SERIES_KEY,
        "value",
        col("measurement_datetime").alias("start_at"),
        col("measurement_datetime").alias("end_at"),
        lit(1).alias("readings"),
        clock.time_bucket("measurement_datetime", bucket_seconds).alias("block"),
    )

    bucket_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("start_at")
    previous_value = lag(value).over(bucket_window)
    next_value = lead(value).over(bucket_window)
    is_boundary = previous_value.isNull() | next_value.isNull()
    segments = (
        repartition_by_size(points, row_count, *SERIES_KEY, "block")
        .withColumns(
            {
                "repeats": previous_value == value,
                "repeated": next_value == value,
                "edge": is_boundary,
            }
        )
        .filter(col("repeats") | col("repeated") | col("edge") | meets_min_length)
        .withColumn("run", run_number(col("repeats"), bucket_window))
        .groupBy(*SERIES_KEY, "block", "run")
        .agg(*aggregations, bool_or("edge").alias("edge"))
        .filter(col("edge") | meets_min_length)
        .withColumn("alone", when(~col("edge"), col("start_at")))
    )

    series_window = Window.partitionBy(*SERIES_KEY, "alone").orderBy("start_at")
    continues_run = (lag(value).over(series_window) == value) & (
        lag("block").over(series_window) < col("block")
    )
    numbered = segments.withColumn("run", run_number(continues_run, series_window))
    runs = numbered.groupBy(*SERIES_KEY, "alone", "run").agg(*aggregations)
    return runs.filter(meets_min_length).drop("alone", "run")
