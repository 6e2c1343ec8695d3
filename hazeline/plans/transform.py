"""Full rebuilds of staging and the marts: overwrite a table, validate it and report its row count."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazeline.operators.city_facts import facts_from_totals, station_day_totals
from hazeline.operators.series import pivot_hourly_means
from hazeline.operators.staging import stage_readings, convert_stream_to_raw
from hazeline.operators.station_dim import daily_activity, station_dim
from hazeline.plans.derived import get_backlog
from hazeline.plans.warehouse import Warehouse
from hazeline.sources.table import Marks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CombinedStagingResult:
    """Row counts from a staging build that combines batch and stream readings."""

    rows_staged: int
    stream_rows_left_out: int


def build_staging(warehouse: Warehouse, raw_df: DataFrame | None = None) -> int:
    """Rebuild staging from ``raw_df``, defaulting to the warehouse's raw readings."""
    if raw_df is not None:
        return _rebuild(warehouse, "staging", stage_readings(raw_df))
    marks = get_backlog(warehouse.staging, warehouse.measurements).marks
    return _rebuild(
        warehouse, "staging", stage_readings(warehouse.measurements.read()), marks
    )


def build_staging_with_stream(
    warehouse: Warehouse,
    raw_df: DataFrame,
    stream_readings: DataFrame,
    sensors: DataFrame,
) -> CombinedStagingResult:
    """Rebuild staging from batch and stream readings, deduplicating across both sources."""
    stream_raw_df = convert_stream_to_raw(stream_readings, sensors)
    result = CombinedStagingResult(
        rows_staged=_rebuild(
            warehouse, "staging", stage_readings(raw_df, stream_raw_df)
        ),
        stream_rows_left_out=stream_readings.count() - stream_raw_df.count(),
    )
    log.info("%s", result)
    return result


def build_city_facts(
    warehouse: Warehouse, stations: DataFrame, station_days: DataFrame | None = None
) -> int:
    """Rebuild the city facts from ``station_days`` if given, otherwise from the staging table."""
    if station_days is None:
        station_days = station_day_totals(warehouse.staging.read())
    return _rebuild(warehouse, "city_daily", facts_from_totals(station_days, stations))


def build_station_dim(
    warehouse: Warehouse, stations: DataFrame, station_days: DataFrame | None = None
) -> int:
    """Rebuild the station dimension from ``station_days`` if given, otherwise from staging."""
    if station_days is None:
        station_days = daily_activity(warehouse.staging.read())
    return _rebuild(warehouse, "station_dim", station_dim(station_days, stations))


def build_station_hourly(warehouse: Warehouse, staged_df: DataFrame) -> int:
    """Rebuild the wide research table: one row per station and hour, one column per parameter."""
    return warehouse.station_hourly.replace(pivot_hourly_means(staged_df))


def _rebuild(
    warehouse: Warehouse, asset: str, df: DataFrame, marks: Marks | None = None
) -> int:
    row_count = warehouse.checked_tables[asset].replace(df, marks)
    log.info("%s rebuilt with %d rows", asset, row_count)
    warehouse.verify(asset)
    return row_count
