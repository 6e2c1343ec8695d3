"""Entry points for table maintenance and incremental update jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline import schemas
from hazeline.plans import incremental, ingest, transform
from hazeline.plans.warehouse import Warehouse
from hazeline.queries.common import END_DATE, PREVIOUS_LISTING_DATE, RUN_TIME
from hazeline.reports import changes, load_audits
from hazeline.sources import register
from hazeline.sources.archive import DayRange
from hazeline.sources.landing import Landing

# Incremental refreshes start from a baseline of the data ingested before this time.
REFRESH_CUTOFF = dt.datetime(2025, 3, 13, tzinfo=dt.UTC)


def partition_raw_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw readings partitioned by day and clustered by parameter, and summarize the table."""
    warehouse = Warehouse.scratch(spark)
    ingest.import_raw_readings(warehouse, Landing(spark, folder).raw_readings())
    return load_audits.summarize_raw_table(warehouse.measurements.read())


def withdraw_raw_days(
    spark: SparkSession, folder: str, days: DayRange = DayRange.looking_back(END_DATE)
) -> DataFrame:
    """Delete a date range from the raw readings, e.g. after a bad load, and return remaining rows."""
    warehouse = Warehouse.scratch(spark)
    ingest.import_raw_readings(warehouse, Landing(spark, folder).raw_readings())
    ingest.withdraw_days(warehouse, days)
    return warehouse.measurements.read().select(*schemas.RAW_READINGS)


def compact_stream_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stream table, removing duplicate rows."""
    warehouse = Warehouse.scratch(spark)
    ingest.import_stream_readings(warehouse, Landing(spark, folder).stream_readings())
    incremental.compact_stream_table(warehouse)
    return warehouse.measurements_stream.read().select(
        *schemas.STREAM_READINGS, "copies"
    )


def merge_archive_into_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the archive into the staging table and return each row with its ``merge_action``."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    transform.build_staging(warehouse, landing.raw_readings())
    incremental.merge_archive(warehouse, landing.archive_files(), landing.stations())
    merged_df = warehouse.staging.read().select(*schemas.STAGING, "merge_action")
    return merged_df.fillna({"merge_action": "untouched"})


def refresh_city_daily_aqi(
    spark: SparkSession, folder: str, cutoff: dt.datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Build the city facts as of ``cutoff``, then incrementally apply the data ingested since."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    (baseline_df, incremental_df), stations = (
        _split_raw_at_cutoff(landing, cutoff),
        landing.stations(),
    )
    for batch_df in (baseline_df, incremental_df):
        ingest.append_raw_readings(warehouse, batch_df)
        incremental.refresh_city_facts(warehouse, stations)
    return changes.with_refreshed_flag(
        warehouse.city_daily.read(), incremental_df, stations
    )


def refresh_station_dim(
    spark: SparkSession, folder: str, cutoff: dt.datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Build the station dimension as of ``cutoff``, then refresh it and report the changes."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for batch_df in _split_raw_at_cutoff(landing, cutoff):
        previous_dim = warehouse.station_dim.read()
        ingest.append_raw_readings(warehouse, batch_df)
        incremental.refresh_station_dim(warehouse, landing.stations())
    return changes.with_station_changes(previous_dim, warehouse.station_dim.read())


def merge_station_history(
    spark: SparkSession,
    folder: str,
    previous_listing_date: dt.date = PREVIOUS_LISTING_DATE,
    listing_date: dt.date = RUN_TIME.date(),
) -> DataFrame:
    """Initialize the station history from the loaded registry, then merge in the latest snapshot."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    snapshot_df = register.deduplicate_stations(
        register.parse_station_entries(landing.station_pages())
    )
    incremental.merge_station_history(
        warehouse, landing.stations(), previous_listing_date
    )
    incremental.merge_station_history(warehouse, snapshot_df, listing_date)
    return warehouse.station_history.read()


def _split_raw_at_cutoff(
    landing: Landing, cutoff: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    raw_df = landing.raw_readings()
    is_new = col("ingested_at") >= cutoff
    return raw_df.filter(~is_new), raw_df.filter(is_new)
