"""Entry points for the batch jobs. Each returns the table it wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hazeline import schemas
from hazeline.operators.quality import report_failures
from hazeline.plans import incremental, ingest, transform
from hazeline.plans.daily import Mode, run_daily
from hazeline.plans.warehouse import Warehouse
from hazeline.queries.common import END_DATE, RUN_TIME, open_layers
from hazeline.session import checkpoint
from hazeline.sources.archive import DEFAULT_LOOKBACK_DAYS, DayRange
from hazeline.sources.landing import Landing

DEFAULT_RELOAD_END_DATES = DayRange.looking_back(RUN_TIME.date(), 2)


def load_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the station registry from the fetched JSON pages."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_stations(warehouse, Landing(spark, folder).station_pages())
    return warehouse.locations.read().select(*schemas.STATIONS)


def load_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Update the sensor lookup table from the station pages. Stream readings depend on it."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.sensors.replace(landing.sensors())
    ingest.load_sensors(warehouse, landing.station_pages())
    return warehouse.sensors.read()


def backfill_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty raw readings table from the full CSV archive of registered stations."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ingest.backfill(warehouse, landing.archive_files(), landing.stations())
    return warehouse.measurements.read().select(*schemas.ARCHIVE_READINGS)


def reload_recent_measurements(
    spark: SparkSession,
    folder: str,
    end_date: dt.date = END_DATE,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the raw readings in the lookback window from the current archive files."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    window = DayRange.looking_back(end_date, lookback_days)
    ingest.import_raw_readings(warehouse, landing.raw_readings())
    ingest.reload_window(
        warehouse, landing.archive_files(), landing.stations(), window, run_time
    )
    return warehouse.measurements.read().select(*schemas.RAW_READINGS)


def reload_without_loss(
    spark: SparkSession,
    folder: str,
    end_dates: DayRange = DEFAULT_RELOAD_END_DATES,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Run a file-level archive reload for each end date, with a run time of noon the next day."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ingest.import_raw_readings(warehouse, landing.raw_readings())
    for end_date in end_dates.days():
        window = DayRange.looking_back(end_date, lookback_days)
        run_time = dt.datetime.combine(
            end_date + dt.timedelta(days=1), RUN_TIME.timetz()
        )
        ingest.reload_files(
            warehouse, landing.archive_files(), landing.stations(), window, run_time
        )
    return warehouse.measurements.read().select(*schemas.RAW_READINGS, "file_path")


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage raw readings: validate, normalize units and deduplicate by station, parameter and time."""
    warehouse = Warehouse.scratch(spark)
    transform.build_staging(warehouse, Landing(spark, folder).raw_readings())
    return warehouse.staging.read().select(*schemas.STAGING)


def build_staging_with_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stage batch and stream readings together and include the ``source`` of each retained row."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    transform.build_staging_with_stream(
        warehouse, landing.raw_readings(), landing.stream_readings(), landing.sensors()
    )
    return warehouse.staging.read().select(*schemas.STAGING, "source")


def build_city_daily_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Build staging, then the daily city fact table."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    transform.build_staging(warehouse, landing.raw_readings())
    transform.build_city_facts(warehouse, landing.stations())
    return warehouse.city_daily.read()


def build_station_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build staging, then the station dimension."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    transform.build_staging(warehouse, landing.raw_readings())
    transform.build_station_dim(warehouse, landing.stations())
    return warehouse.station_dim.read()


def run_quality_checks(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Count the violations of every declared check; with ``strict``, raise if there are any."""
    results = open_layers(spark, folder).check_results()
    if strict:
        results = checkpoint(results)
        report_failures(results.collect(), strict)
    return results


def daily_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    end_date: dt.date = END_DATE,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    run_time: dt.datetime = RUN_TIME,
    mode: Mode = Mode.FULL,
) -> DataFrame:
    """Run or resume the daily batch in the warehouse at ``output``, and return the city facts.

    If the warehouse has no raw readings table, it is first imported from the landing folder.
    """
    landing = Landing(spark, folder)
    warehouse = Warehouse(spark, output) if output else Warehouse.scratch(spark)
    if not warehouse.measurements.exists():
        ingest.import_raw_readings(warehouse, landing.raw_readings())
    window = DayRange.looking_back(end_date, lookback_days)
    run_daily(
        warehouse,
        landing.station_pages(),
        landing.archive_files(),
        window,
        run_time,
        mode,
    )
    return warehouse.city_daily.read()


def daily_run_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily batch incrementally on the previous run's tables, reading only reloaded days."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ingest.import_raw_readings(warehouse, landing.raw_readings())
    incremental.refresh_city_facts(warehouse, landing.stations())
    return daily_run(spark, folder, warehouse.root, mode=Mode.INCREMENTAL)


def daily_run_with_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily batch, also staging the stream readings so that the marts include them."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.sensors.replace(landing.sensors())
    ingest.import_stream_readings(warehouse, landing.stream_readings())
    return daily_run(spark, folder, warehouse.root, mode=Mode.WITH_STREAM)
