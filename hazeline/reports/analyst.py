"""Standard analyst reports and ad hoc SQL queries over the two marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, least, when

from hazeline.functions import air
from hazeline.functions.rounding import percentage
from hazeline.operators.keyed import keep_lowest
from hazeline.reports.dashboard import (
    Selection,
    days_observed,
    exceedance_pct,
    period_mean,
)

# Table names under which the marts are exposed to ad hoc SQL.
CITY_FACTS_NAME = "fct_city_daily_aqi"
STATION_DIM_NAME = "dim_stations"


def run_adhoc_query(
    sql_text: str,
    facts: DataFrame,
    station_dim: DataFrame,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query over the marts, binding ``params`` to its ``:name`` markers.

    The SQL is wrapped in parentheses, where Spark's grammar only accepts a query, so DDL and DML
    statements are rejected at parse time. This prevents accidental writes but is not a substitute
    for storage permissions.
    """
    query = sql_text.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    ctes = (
        f"{CITY_FACTS_NAME} AS (TABLE {{facts}}), {STATION_DIM_NAME} AS (TABLE {{dim}})"
    )
    spark = facts.sparkSession
    statement = f"WITH {ctes} (\n{query}\n)"
    try:
        return spark.sql(statement, dict(params or {}), facts=facts, dim=station_dim)
    except ParseException as error:
        raise ValueError(
            f"not a single read-only query: {error.getMessage()}"
        ) from error


def parameter_coverage(facts: DataFrame) -> DataFrame:
    """Return the date range, city count and city-day count for each parameter."""
    return facts.groupBy("parameter").agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        count_distinct("city").alias("cities"),
        count("*").alias("city_days"),
    )


def exceedance_share(facts: DataFrame) -> DataFrame:
    """Return the share of city-days exceeding the guideline for each pollutant that has one."""
    pollutants = facts.filter(air.has_guideline(col("parameter")))
    return pollutants.groupBy("parameter").agg(
        count("*").alias("city_days"),
        count_if("exceeds_who_guideline").alias("exceeding_days"),
        exceedance_pct(),
    )


def tier_counts(station_dim: DataFrame) -> DataFrame:
    """Count the stations in each reliability tier."""
    return station_dim.groupBy("reliability_tier").agg(count("*").alias("stations"))


def compare_cities(
    facts: DataFrame, city_a: str, city_b: str, selection: Selection = Selection()
) -> DataFrame:
    """Pivot two cities' daily levels into columns; empty unless both occur in the selection."""
    cities = {"city_a_value": city_a, "city_b_value": city_b}
    city = col("city")
    level = col("city_avg_value")
    levels = [
        F.max(when(city == name, level)).alias(alias) for alias, name in cities.items()
    ]
    selected = selection.of(facts).filter(city.isin(city_a, city_b))
    pivoted = selected.groupBy("measurement_date").agg(*levels)
    min_day_count = least(
        *(count(alias).over(Window.partitionBy()) for alias in cities)
    )
    return (
        pivoted.withColumn("fewest", min_day_count)
        .filter(col("fewest") > 0)
        .drop("fewest")
    )


def category_breakdown(facts: DataFrame) -> DataFrame:
    """Return the count and share of days in each AQI category, per city and parameter."""
    rated = facts.filter(col("parameter").isin(*air.CATEGORY_BOUNDS))
    days = rated.groupBy("city", "parameter", "aqi_category").agg(
        count("*").alias("city_days")
    )
    total_days = F.sum("city_days").over(Window.partitionBy("city", "parameter"))
    return days.withColumn("share_pct", percentage(col("city_days"), total_days))


def highest_mean_city(facts: DataFrame) -> DataFrame:
    """Return the city with the highest mean for each parameter, breaking ties by name."""
    with_parameter = facts.filter(col("parameter").isNotNull())
    means = with_parameter.groupBy("parameter", "city").agg(
        period_mean(), days_observed()
    )
    return keep_lowest(means, ["parameter"], [-col("mean_value"), "city"])
