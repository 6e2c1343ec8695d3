"""Queries over the two marts that back the dashboard tiles."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, desc, row_number

from hazeline.functions.air import PM25
from hazeline.functions.rounding import percentage, round_half_up

TOP_CITIES = 10


@dataclass(frozen=True)
class Selection:
    """Dashboard filter on one parameter, with optional inclusive ``first`` and ``last`` dates."""

    parameter: str = PM25
    first: dt.date | None = None
    last: dt.date | None = None

    def includes(self, day: str) -> bool:
        """Return whether an ISO 8601 date is within the selected range."""
        return str(self.first or day) <= day <= str(self.last or day)

    def of(self, facts: DataFrame) -> DataFrame:
        """Filter the facts to this selection. The dates prune partitions of the stored table."""
        selected = facts.filter(col("parameter") == self.parameter)
        if self.first:
            selected = selected.filter(col("measurement_date") >= self.first)
        if self.last:
            selected = selected.filter(col("measurement_date") <= self.last)
        return selected


def period_mean() -> Column:
    """Return the rounded, unweighted mean of a group's daily levels."""
    return round_half_up(avg("city_avg_value"), 2).alias("mean_value")


def days_observed() -> Column:
    """Count the city-days in a group."""
    return F.count("*").alias("days_observed")


def exceedance_pct() -> Column:
    """Return the percentage of a group's city-days that exceed the guideline."""
    return percentage(count_if("exceeds_who_guideline"), F.count("*")).alias(
        "exceedance_pct"
    )


def kpi_scorecard(
    facts: DataFrame, station_dim: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return one row with total stations and the selection's city count and exceedance rate."""
    station_count = station_dim.agg(F.count("*")).scalar().alias("stations")
    metrics = selection.of(facts).agg(
        count_distinct("city").alias("cities"), exceedance_pct()
    )
    return metrics.select(station_count, "*")


def pollution_map(facts: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Return each city's coordinates and mean level."""
    coords = avg("city_latitude").alias("latitude"), avg("city_longitude").alias(
        "longitude"
    )
    return selection.of(facts).groupBy("city").agg(*coords, period_mean())


def worst_cities(
    facts: DataFrame, selection: Selection = Selection(), count: int = TOP_CITIES
) -> DataFrame:
    """Return the top ``count`` cities by mean level, breaking ties by name."""
    sort_order = [desc("mean_value"), "city"]
    means = selection.of(facts).groupBy("city").agg(period_mean(), days_observed())
    top = means.orderBy(*sort_order).limit(count)
    rank = row_number().over(Window.orderBy(*sort_order))
    return top.select("city", rank.alias("city_rank"), "mean_value", "days_observed")


def daily_trend(
    facts: DataFrame, selection: Selection = Selection(), count: int = TOP_CITIES
) -> DataFrame:
    """Return daily levels for the most polluted cities, ordered by city rank and date."""
    ranks = worst_cities(facts, selection, count).select("city", "city_rank")
    series = selection.of(facts).join(ranks, "city")
    series = series.select("city", "measurement_date", "city_rank", "city_avg_value")
    return series.orderBy("city_rank", "measurement_date")
