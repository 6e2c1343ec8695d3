"""Reports on changes to the published marts after a run or refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from hazeline.operators.city_facts import with_city
from hazeline.operators.keyed import join_old_and_new
from hazeline.operators.staging import filter_valid_readings, with_derived_columns
from hazeline.operators.station_dim import daily_activity
from hazeline.schemas import CITY_DAY_KEY


def find_restatements(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the city-days that were added, removed or restated with a different average."""
    output_columns = {
        "value": "city_avg_value",
        "category": "aqi_category",
        "exceeds": "exceeds_who_guideline",
    }
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.city_avg_value") != col("new.city_avg_value"), "restated")
    )
    old, new = (
        df.select(*CITY_DAY_KEY, *output_columns.values())
        for df in (old_facts, new_facts)
    )
    metrics = (
        col(side)[column].alias(f"{side}_{name}")
        for name, column in output_columns.items()
        for side in ("old", "new")
    )
    changed = join_old_and_new(old, new, CITY_DAY_KEY).filter(change_kind.isNotNull())
    return changed.select(*CITY_DAY_KEY, change_kind.alias("change_kind"), *metrics)


def with_refreshed_flag(
    facts: DataFrame, new_load: DataFrame, stations: DataFrame
) -> DataFrame:
    """Flag post-load facts as ``refreshed`` if ``new_load`` has a valid row for the city-day."""
    station_days = daily_activity(with_derived_columns(filter_valid_readings(new_load)))
    affected = with_city(station_days, stations).groupBy(*CITY_DAY_KEY).count()
    joined = join_old_and_new(facts, affected, CITY_DAY_KEY).filter(
        col("old").isNotNull()
    )
    return joined.select(
        *CITY_DAY_KEY, "old.*", col("new").isNotNull().alias("refreshed")
    )


def with_station_changes(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Add each station's previous tier and reading count delta to the new station dimension."""
    previous = old_dim.selectExpr(
        "location_id",
        "reliability_tier AS previous_tier",
        "total_readings AS previous_readings",
    )
    added_readings = col("total_readings") - zeroifnull("previous_readings")
    joined = new_dim.join(previous, "location_id", "left")
    return joined.withColumn("added_readings", added_readings).drop("previous_readings")
