"""Daily and hourly time series per station."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from hazeline.functions import air, clock
from hazeline.functions.rounding import round_half_up, remove_float_noise
from hazeline.operators.city_facts import aggregate_site_days
from hazeline.operators.series import compute_hourly_means
from hazeline.schemas import SERIES_KEY

# Minimum fraction of hours in the window that must have readings for a valid rolling mean.
MIN_COMPLETENESS = 0.75
MAX_BRIDGED_HOURS = 3

# US EPA NowCast settings for particulate matter: window length, minimum hourly decay factor, and
# how many of the most recent hours must have readings.
NOWCAST_HOURS = 12
NOWCAST_MIN_DECAY = 0.5
NOWCAST_NEEDED, NOWCAST_LATEST = 2, 3


def daily_stats(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the daily stats per station, parameter and position that feed the city facts."""
    labels = stations.selectExpr(
        "location_id", "locality AS city", "name AS station_name"
    )
    return labels.join(aggregate_site_days(staged), "location_id", "right")


def rolling_guideline_means(staged: DataFrame) -> DataFrame:
    """Compute the trailing mean at each hour over the parameter's guideline averaging period."""
    parameter = col("parameter")
    period_hours = air.lookup_by_parameter(parameter, air.GUIDELINE_HOURS)
    # Scale time by each parameter's averaging period so one window frame works for all parameters.
    frame_size = math.lcm(*air.GUIDELINE_HOURS.values())
    scaled_time = col("hour") * (frame_size / period_hours).cast("int")
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(scaled_time)
        .rangeBetween(1 - frame_size, 0)
    )

    min_hours = period_hours * MIN_COMPLETENESS
    rolling = compute_hourly_means(staged.filter(air.has_guideline(parameter))).select(
        *SERIES_KEY,
        clock.start_of_epoch_hour(col("hour")).alias("hour_start"),
        col("level").alias("hourly_mean"),
        count("*").over(window).alias("hours_present"),
        avg("level").over(window).alias("rolling_mean"),
    )
    mean = when(col("hours_present") >= min_hours, col("rolling_mean"))
    exceeds = remove_float_noise(mean) > air.guideline(parameter)
    return rolling.withColumns({"rolling_mean": mean, "exceeds": exceeds})


def nowcasts(staged: DataFrame) -> DataFrame:
    """Compute the hourly particulate NowCast and AQI category, without needing a full day of data.

    The NowCast is a weighted mean of recent hours. Weights decay faster when levels vary more, so
    it responds to sudden changes and smooths stable periods.
    """
    by_hour = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    lookback, recent = (
        by_hour.rangeBetween(1 - n, 0) for n in (NOWCAST_HOURS, NOWCAST_LATEST)
    )
    min_max_ratio = try_divide(
        F.min("level").over(lookback), F.max("level").over(lookback)
    )
    hourly = compute_hourly_means(
        staged.filter(col("parameter").isin(*air.CATEGORY_BOUNDS))
    ).withColumns(
        {
            "past": collect_list(struct("hour", "level")).over(lookback),
            "decay": greatest(min_max_ratio, lit(NOWCAST_MIN_DECAY)),
            "is_current": count("*").over(recent) >= NOWCAST_NEEDED,
        }
    )
    weights = transform("past.hour", lambda hour: F.pow("decay", col("hour") - hour))
    terms = zip_with(weights, "past.level", lambda weight, level: weight * level)
    level = round_half_up(_array_sum(terms) / _array_sum(weights), 2)
    current = hourly.filter("is_current").select(
        *SERIES_KEY,
        clock.start_of_epoch_hour(col("hour")).alias("hour_start"),
        col("level").alias("hourly_mean"),
        level.alias("nowcast"),
    )
    return current.withColumn(
        "aqi_category", air.aqi_category(current.parameter, current.nowcast)
    )


def interpolate_hourly_gaps(
    staged: DataFrame, max_gap_hours: int = MAX_BRIDGED_HOURS
) -> DataFrame:
    """Return hourly means with short gaps linearly interpolated and flagged as ``filled``."""
    by_hour = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    hour = col("hour")
    level = col("level")
    step = col("step")
    span = col("span")
    spans = compute_hourly_means(staged).withColumns(
        {
            "span": lead(hour).over(by_hour) - hour,
            "rise": lead(level).over(by_hour) - level,
        }
    )
    hours_to_fill = when(span - 1 <= max_gap_hours, span - 1).otherwise(0)
    interpolated = when(step == 0, level).otherwise(level + col("rise") * step / span)
    return spans.withColumn("step", explode(sequence(lit(0), hours_to_fill))).select(
        *SERIES_KEY,
        clock.start_of_epoch_hour(hour + step).alias("hour_start"),
        interpolated.alias("hourly_value"),
        (step > 0).alias("filled"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
