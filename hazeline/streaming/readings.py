"""Streaming tables of individual readings: cleaned, deduplicated, latest per series, and staged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from hazeline.operators.city_facts import readings_with_city, with_city
from hazeline.operators.keyed import keep_highest, upsert_highest
from hazeline.operators.staging import PROVENANCE_SCHEMA, to_staging_schema
from hazeline.schemas import READING_KEY, SERIES_KEY
from hazeline.session import cached
from hazeline.sources.table import Layout, Table
from hazeline.streaming.batches import MicroBatch
from hazeline.streaming.feed import Feed, LiveTable
from hazeline.streaming.messages import (
    MESSAGE_ORDER,
    clean_readings,
    filter_valid_readings,
)
from hazeline.streaming.nearby import read_station_hours

CLEAN_READINGS = Layout(
    {
        "msg_partition": "int",
        "msg_offset": "bigint",
        "location_id": "bigint",
        "sensors_id": "bigint",
        "city": "string",
        "parameter": "string",
        "units": "string",
        "measurement_datetime": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "value": "double",
        "value_normalized": "double",
        "produced_at": "timestamp",
    },
    "measurement_date",
    day_of="measurement_datetime",
    cluster_by=("parameter", "location_id"),
)

DISTINCT_READINGS = Layout(
    {
        "location_id": "bigint",
        "parameter": "string",
        "measurement_datetime": "timestamp",
        "sensors_id": "bigint",
        "value_normalized": "double",
    },
    "measurement_date",
    day_of="measurement_datetime",
    cluster_by=("parameter", "location_id"),
)

CURRENT_CONDITIONS = Layout(
    {
        "location_id": "bigint",
        "parameter": "string",
        "city": "string",
        "sensors_id": "bigint",
        "measurement_datetime": "timestamp",
        "value_normalized": "double",
        "message": PROVENANCE_SCHEMA["message"],
    }
)


def start_clean_readings(feed: Feed) -> LiveTable:
    """Append every cleaned reading with its city, including duplicates and late arrivals."""
    table = feed.warehouse.table("live/clean_readings", CLEAN_READINGS)

    def add_city(readings: DataFrame) -> DataFrame:
        return readings_with_city(readings, feed.stations(), "left").select(
            *CLEAN_READINGS.columns
        )

    return feed.follow_readings(
        table, add_city, lambda batch: batch.append(table, batch.rows)
    )


def start_distinct_readings(feed: Feed) -> LiveTable:
    """Deduplicate readings by key, appending only the first occurrence of each."""
    table = feed.warehouse.table("live/distinct_readings", DISTINCT_READINGS)

    def append_new(batch: MicroBatch) -> None:
        batch.append(table, batch.unseen(table, READING_KEY))

    return feed.follow_readings(
        table, lambda df: df.select(*table.layout.columns), append_new
    )


def start_current_conditions(feed: Feed) -> LiveTable:
    """Maintain the latest reading for each station and parameter.

    The streaming state holds the latest reading per sensor, so the lookup joins and the upsert
    process one row per sensor, even when a batch is heavily skewed towards a single sensor.
    """
    table = feed.warehouse.table("live/current_conditions", CURRENT_CONDITIONS)
    sensor_key = ["location_id", "sensors_id"]
    order_by = ["measurement_datetime", *MESSAGE_ORDER]
    latest = keep_highest(filter_valid_readings(feed.decoded()), sensor_key, order_by)

    def upsert(batch: MicroBatch) -> None:
        enriched = with_city(
            clean_readings(batch.rows, feed.sensors()), feed.stations(), "left"
        )
        updates = enriched.select(*table.layout.columns)
        rank = ["measurement_datetime", "message"]
        batch.update(
            table, lambda existing: upsert_highest(existing, updates, SERIES_KEY, rank)
        )

    return feed.follow(table, latest, upsert)


def start_staging_upserts(feed: Feed) -> LiveTable:
    """Upsert streamed readings into the staging table."""
    table = feed.warehouse.staging
    return feed.follow_readings(
        table, as_streamed, lambda batch: upsert_staged(batch, table)
    )


def as_streamed(readings: DataFrame) -> DataFrame:
    """Add stream provenance to cleaned readings and convert them to the staging schema."""
    provenance = {
        "location": lit(None).cast("string"),
        "source": lit("stream"),
        "ingested_at": col("consumed_at"),
    }
    return to_staging_schema(readings.withColumns(provenance))


def upsert_staged(batch: MicroBatch, staging: Table) -> None:
    """Upsert a batch of :func:`as_streamed` rows into staging. Batches may arrive in any order.

    The latest message takes precedence, and any message supersedes a batch-loaded reading. Only
    existing rows with a matching key are compared, and only slices that contain a superseded row
    are rewritten.
    """
    if not batch.is_new_to(staging):
        return
    candidates = read_station_hours(staging, batch.rows, "measurement_datetime")
    existing = candidates.select(
        *READING_KEY, struct("slice", "message").alias("rival")
    )
    latest = keep_highest(batch.rows, READING_KEY, ["message"])
    is_newer = isnull("rival.message") | (col("message") > col("rival.message"))
    with cached(latest.join(existing, READING_KEY, "left").filter(is_newer)) as upserts:
        superseded = upserts.filter(isnotnull("rival")).withColumn(
            "slice", col("rival.slice")
        )
        batch.exchange(staging, READING_KEY, superseded, upserts)
