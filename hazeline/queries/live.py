"""Entry points for the streaming jobs. Each processes all available input and returns its output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline import schemas
from hazeline.plans import ingest, transform
from hazeline.plans.warehouse import Warehouse
from hazeline.session import checkpoint
from hazeline.sources.landing import Landing
from hazeline.sources.register import parse_station_entries
from hazeline.sources.topic import FolderTopic
from hazeline.streaming import cities, consumer, monitoring, producer, readings
from hazeline.streaming.batches import Pacing
from hazeline.streaming.feed import Feed

# Target batch count and minimum batch size for draining a backlog when no batch config is given.
DRAIN_BATCHES = 10
MIN_DRAIN_BATCH_SIZE = 200


def tracked_stations(
    spark: SparkSession, folder: str, max_stations: int = producer.DEFAULT_MAX_STATIONS
) -> DataFrame:
    """Summarize poll results for the producer's watch list. ``max_stations=0`` means no limit."""
    landing = Landing(spark, folder)
    watch_list = producer.build_watch_list(
        parse_station_entries(landing.station_pages()), max_stations
    )
    return producer.summarize_polls(checkpoint(watch_list), landing.polls())


def publish_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the polled records to a file-backed topic and return its messages."""
    warehouse = Warehouse.scratch(spark)
    topic = _folder_topic(warehouse)
    polls = Landing(spark, folder).poll_stream()
    query = producer.start_producer(
        polls, topic, warehouse.stream_checkpoint("producer")
    )
    producer.monitor_producer(query)
    return topic.contents(spark, producer.PUBLISHED_SCHEMA).withColumns(
        {name: col(name).cast("string") for name in ("msg_key", "msg_value")}
    )


def stream_ingest_readings(
    spark: SparkSession, folder: str, batch_config: Pacing = Pacing()
) -> DataFrame:
    """Consume the topic into an empty stream table."""
    ingested_df = _consume_into_warehouse(
        spark, folder, batch_config
    ).measurements_stream.read()
    return ingested_df.select("msg_partition", "msg_offset", *schemas.STREAM_READINGS)


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return the dead-letter messages."""
    return (
        _consume_into_warehouse(spark, folder)
        .dead_letters.read()
        .select(*schemas.MESSAGES, "reason")
    )


def stream_drain_backlog(
    spark: SparkSession, folder: str, batch_config: Pacing | None = None
) -> DataFrame:
    """Drain the topic in bounded micro-batches and return the batch number of each message."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    if batch_config is None:
        batch_config = Pacing(
            max(
                MIN_DRAIN_BATCH_SIZE,
                math.ceil(landing.messages().count() / DRAIN_BATCHES),
            )
        )
    query = consumer.start_consumer(
        warehouse, landing.topic(in_order=False), batch_config, log_batches=True
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return warehouse.batch_log.read()


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic, then replay the dead-letter messages that can be repaired."""
    return consumer.replay_dead_letters(_consume_into_warehouse(spark, folder))


def stream_polls_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the producer and consumer to ingest poll responses into the existing stream table."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ingest.import_stream_readings(warehouse, landing.stream_readings())
    consumer.run_live_pipeline(
        warehouse, landing.poll_stream(), _folder_topic(warehouse)
    )
    return warehouse.measurements_stream.read().select(*schemas.STREAM_READINGS)


def stream_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's valid readings in normalized units, enriched with parameter and city."""
    return readings.start_clean_readings(_create_feed(spark, folder)).when_done()


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the topic's readings across repeated deliveries."""
    return readings.start_distinct_readings(_create_feed(spark, folder)).when_done()


def stream_current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading for each station and parameter."""
    return (
        readings.start_current_conditions(_create_feed(spark, folder))
        .when_done()
        .drop("message")
    )


def stream_upsert_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Build staging from the batch readings, then upsert the topic's readings into it."""
    feed = _create_feed(spark, folder)
    transform.build_staging(feed.warehouse, Landing(spark, folder).raw_readings())
    return (
        readings.start_staging_upserts(feed)
        .when_done()
        .select(*schemas.STAGING, "source")
    )


def stream_city_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly aggregates per city and parameter, deduplicating repeated polls."""
    return cities.start_city_hourly(_create_feed(spark, folder)).when_done()


def stream_city_daily_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Build the city facts from the batch readings, then update them from the topic."""
    feed = _create_feed(spark, folder)
    transform.build_staging(feed.warehouse, Landing(spark, folder).raw_readings())
    transform.build_city_facts(feed.warehouse, feed.stations())
    return cities.start_city_daily(feed).when_done()


def stream_unhealthy_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts that open when a station's PM2.5 is unhealthy and clear when it is moderate."""
    return monitoring.start_alerts(_create_feed(spark, folder)).when_done()


def stream_station_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each station's readings, splitting on gaps of more than three hours."""
    return monitoring.start_sessions(_create_feed(spark, folder)).when_done()


def stream_freshness_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report the feed's hourly message volume, rejected messages and data freshness."""
    return monitoring.start_feed_health(_create_feed(spark, folder)).when_done()


def _create_feed(spark: SparkSession, folder: str) -> Feed:
    landing = Landing(spark, folder)
    return Feed(
        Warehouse.scratch(spark), landing.topic(), landing.sensors, landing.stations
    )


def _consume_into_warehouse(
    spark: SparkSession, folder: str, batch_config: Pacing = Pacing()
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    consumer.start_consumer(
        warehouse, Landing(spark, folder).topic(), batch_config
    ).awaitTermination()
    return warehouse


def _folder_topic(warehouse: Warehouse) -> FolderTopic:
    return FolderTopic(f"{warehouse.root}/topic")
