"""Serving queries for dashboard tiles and ad hoc analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hazeline.queries.common import open_layers
from hazeline.reports import analyst, dashboard
from hazeline.reports.dashboard import Selection
from hazeline.session import checkpoint

DEFAULT_SELECTION = Selection(first=dt.date(2025, 3, 1), last=dt.date(2025, 3, 14))

# Default ad hoc query: monitoring coverage and PM2.5 exceedances per city.
MONITORING_BY_CITY_SQL = """
WITH air AS (
    SELECT city, count(*) AS pm25_days, count_if(exceeds_who_guideline) AS exceeding_days,
           max(city_avg_value) AS worst_day_value
    FROM fct_city_daily_aqi
    WHERE parameter = 'pm25'
    GROUP BY city
), network AS (
    SELECT city, count(*) AS stations, count_if(reliability_tier = 'High') AS reliable_stations
    FROM dim_stations
    GROUP BY city
)
SELECT * FROM air JOIN network USING (city)
ORDER BY exceeding_days DESC, city
"""


def dashboard_slice(
    spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Read the city facts for one parameter and date range, building the table first if missing."""
    layers = open_layers(spark, folder)
    table = layers.warehouse.city_daily
    if not table.exists():
        table.replace(layers.city_facts())
    return selection.of(table.read(filter(selection.includes, table.days())))


def kpi_scorecard(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Return station and city counts and the share of city-days above the guideline."""
    layers = open_layers(spark, folder)
    return dashboard.kpi_scorecard(layers.city_facts(), layers.station_dim(), selection)


def pollution_map(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Return each city's coordinates and mean pollutant level."""
    return dashboard.pollution_map(open_layers(spark, folder).city_facts(), selection)


def worst_cities(
    spark: SparkSession,
    folder: str,
    selection: Selection = Selection(),
    count: int = dashboard.TOP_CITIES,
) -> DataFrame:
    """Return the ``count`` most polluted cities."""
    return dashboard.worst_cities(
        open_layers(spark, folder).city_facts(), selection, count
    )


def top_cities_daily_trend(
    spark: SparkSession,
    folder: str,
    selection: Selection = Selection(),
    count: int = dashboard.TOP_CITIES,
) -> DataFrame:
    """Return daily pollutant levels for the ``count`` most polluted cities."""
    facts = checkpoint(selection.of(open_layers(spark, folder).city_facts()))
    return dashboard.daily_trend(facts, selection, count)


def parameter_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the fact table's date, city and city-day coverage for each parameter."""
    return analyst.parameter_coverage(open_layers(spark, folder).city_facts())


def guideline_exceedance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of city-days above each pollutant's guideline."""
    return analyst.exceedance_share(open_layers(spark, folder).city_facts())


def reliability_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stations by reliability tier."""
    return analyst.tier_counts(open_layers(spark, folder).station_dim())


def compare_two_cities(
    spark: SparkSession,
    folder: str,
    city_a: str = "Velmorán",
    city_b: str = "Tarquesil",
    selection: Selection = Selection(),
) -> DataFrame:
    """Compare the daily pollutant levels of two cities."""
    facts = open_layers(spark, folder).city_facts()
    return analyst.compare_cities(facts, city_a, city_b, selection)


def city_category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count each city's days by AQI category."""
    return analyst.category_breakdown(open_layers(spark, folder).city_facts())


def highest_mean_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city with the highest mean for each parameter."""
    return analyst.highest_mean_city(open_layers(spark, folder).city_facts())


def analyst_adhoc_query(
    spark: SparkSession, folder: str, query: str = MONITORING_BY_CITY_SQL
) -> DataFrame:
    """Answer any read-only SQL question over ``fct_city_daily_aqi`` and ``dim_stations``."""
    layers = open_layers(spark, folder)
    return analyst.run_adhoc_query(query, layers.city_facts(), layers.station_dim())
