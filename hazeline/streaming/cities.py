"""Streaming aggregates per city. Each batch updates the aggregates it affects, however old."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazeline.functions import clock
from hazeline.operators.city_facts import (
    facts_from_totals,
    readings_with_city,
    sliced_totals,
    station_cities,
    with_city,
)
from hazeline.operators.staging import SLICE_SCHEMA, hour_slice
from hazeline.plans.incremental import refresh_station_days
from hazeline.plans.warehouse import Warehouse
from hazeline.schemas import CITY_DAY_KEY, SERIES_KEY
from hazeline.session import cached
from hazeline.sources.table import Layout
from hazeline.streaming.batches import MicroBatch
from hazeline.streaming.feed import Feed, LiveTable
from hazeline.streaming.nearby import read_station_days
from hazeline.streaming.readings import as_streamed, upsert_staged

CITY_HOURLY = Layout(
    {
        "city": "string",
        "parameter": "string",
        "hour_start": "timestamp",
        "readings": "bigint",
        "mean_value": "double",
        "max_value": "double",
        **SLICE_SCHEMA,
    },
    "measurement_date",
    day_of="hour_start",
    slice_column="slice",
    cluster_by=("parameter", "city"),
)

# Deduplication key: a repeated poll matches on all columns; a revised value is a new reading.
_COUNTED_READINGS = Layout(
    {
        "location_id": "bigint",
        "sensors_id": "bigint",
        "measurement_datetime": "timestamp",
        "value": "double",
    },
    "measurement_date",
    day_of="measurement_datetime",
    cluster_by=("measurement_datetime", "location_id"),
)

_HOUR_KEY = ["city", "parameter", "hour_start"]
_SERIES_DAY_KEY = [*SERIES_KEY, "measurement_date"]


def start_city_hourly(feed: Feed) -> LiveTable:
    """Maintain the count, mean and maximum per city, parameter and event-time hour.

    Readings that haven't been counted yet are merged into the existing hourly aggregates.
    """
    table = feed.warehouse.table("live/city_hourly", CITY_HOURLY)
    dedup_table = feed.warehouse.table("live/city_hourly_readings", _COUNTED_READINGS)

    def enrich_readings(readings: DataFrame) -> DataFrame:
        return readings_with_city(readings, feed.stations()).select(
            *dedup_table.layout.columns,
            "city",
            "parameter",
            clock.hour_start("measurement_datetime").alias("hour_start"),
            lit(1).alias("readings"),
            col("value_normalized").alias("mean_value"),
            col("value_normalized").alias("max_value"),
            hour_slice("measurement_datetime").alias("slice"),
        )

    def upsert_hourly_aggregates(batch: MicroBatch) -> None:
        with cached(batch.unseen(dedup_table, dedup_table.layout.columns)) as new:
            partitions = (
                new.select(table.layout.day().cast("string"), "slice")
                .distinct()
                .collect()
            )
            old = table.read(partitions).join(
                new.select(*_HOUR_KEY).distinct(), _HOUR_KEY, "left_semi"
            )
            combined = old.unionByName(new, allowMissingColumns=True)
            batch.exchange(table, _HOUR_KEY, old, _merge_hourly_aggregates(combined))
            batch.append(dedup_table, new)

    return feed.follow_readings(table, enrich_readings, upsert_hourly_aggregates)


def start_city_daily(feed: Feed) -> LiveTable:
    """Keep staging, station-day totals and city facts up to date between nightly runs.

    Each batch recomputes daily totals for the affected series, then the facts for only their
    cities. This includes the work of ``start_staging_upserts``, so run only one of the two.
    """
    warehouse = feed.warehouse

    def update_daily_tables(batch: MicroBatch) -> None:
        upsert_staged(batch, warehouse.staging)
        with cached(batch.rows.select(*_SERIES_DAY_KEY).distinct()) as affected_keys:
            readings, old = (
                read_station_days(table, affected_keys).join(
                    affected_keys, _SERIES_DAY_KEY, "left_semi"
                )
                for table in (warehouse.staging, warehouse.station_days)
            )
            batch.exchange(
                warehouse.station_days, _SERIES_DAY_KEY, old, sliced_totals(readings)
            )
            _recompute_city_facts(batch, warehouse, affected_keys, feed.stations())

    refresh_station_days(warehouse)
    return feed.follow_readings(warehouse.city_daily, as_streamed, update_daily_tables)


def _recompute_city_facts(
    batch: MicroBatch, warehouse: Warehouse, series_days: DataFrame, stations: DataFrame
) -> None:
    table = warehouse.city_daily
    with cached(
        with_city(series_days, stations).select(*CITY_DAY_KEY).distinct()
    ) as affected_keys:
        station_keys = affected_keys.join(station_cities(stations), "city")
        candidates = read_station_days(warehouse.station_days, station_keys)
        new = facts_from_totals(
            candidates.join(station_keys, _SERIES_DAY_KEY, "left_semi"), stations
        )
        old = table.read(table.days_of(affected_keys)).join(
            affected_keys, CITY_DAY_KEY, "left_semi"
        )
        batch.exchange(table, CITY_DAY_KEY, old, new)


def _merge_hourly_aggregates(aggregates: DataFrame) -> DataFrame:
    weighted_sum = F.sum(col("mean_value") * col("readings"))
    return aggregates.groupBy(*_HOUR_KEY, "slice").agg(
        (weighted_sum / F.sum("readings")).alias("mean_value"),
        F.sum("readings").alias("readings"),
        F.max("max_value").alias("max_value"),
    )
