"""A micro-batch must cost what it brings, not what is stored. The messages are made up."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from hazeline import schemas, session
from hazeline.operators import city_facts, lookup, staging
from hazeline.plans import transform
from hazeline.plans.warehouse import Warehouse
from hazeline.sources.topic import FolderTopic
from hazeline.streaming import cities, monitoring, readings
from hazeline.streaming.batches import Pacing
from hazeline.streaming.feed import Feed
from tests.metering import metered
from tests.support import (
    MICROGRAMS,
    make_api_record,
    write_stream_file,
    at,
    make_df,
    make_message,
    make_raw_df,
    make_reading,
    settings,
    station,
    make_stations_df,
)

STATEFUL_JOBS = [
    readings.start_distinct_readings,
    cities.start_city_hourly,
    monitoring.start_alerts,
    monitoring.start_sessions,
]
UPSERT_JOBS = [readings.start_staging_upserts, cities.start_city_daily]

# Station 1 revises a reading of the day before, repeats one and sends a new one.
EARLIER_RECORDS = [make_api_record(10, at(-20)), make_api_record(60, at(11))]
FIXED_BATCH = [
    make_api_record(70, at(-20)),
    make_api_record(60, at(11)),
    make_api_record(5, at(12)),
]


def make_feed(spark, folder):
    sensors = make_df(spark, schemas.SENSORS, [(100, 1, "pm25", MICROGRAMS)])
    stations = make_stations_df(spark, [station(1), station(2, "Brisa")])
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    topic = FolderTopic(str(folder / "topic"))
    return Feed(
        warehouse, topic, lambda: sensors, lambda: stations, Pacing(flush_seconds=0.1)
    )


def measure_last_batch(spark, start, feed, folder, *batches):
    """Send the batches one after the other to a running stream, and measure the last."""
    (folder / "topic").mkdir(parents=True)
    query = start(feed).query
    try:
        for number, contents in enumerate(batches):
            with metered(spark) as work:
                log = [
                    make_message(n, content, msg_partition=number)
                    for n, content in enumerate(contents)
                ]
                write_stream_file(folder / "topic", schemas.MESSAGES, log)
                query.processAllAvailable()
    finally:
        query.stop()
    return work


def assert_bounded_cost_growth(small, large):
    for figure in ("rows_read", "rows_shuffled", "rows_written"):
        assert getattr(large, figure) <= 1.5 * getattr(small, figure) + 20, (
            small,
            large,
        )


@pytest.mark.parametrize("start", STATEFUL_JOBS, ids=lambda start: start.__name__)
def test_a_batch_ignores_what_was_seen_of_other_stations_and_days(
    spark, tmp_path, start
):
    def work(size):
        folder = tmp_path / str(size)
        same_days = [
            make_api_record(5, at(-24 + 48 * n / size), location_id=2)
            for n in range(size)
        ]
        own_past = [
            make_api_record(5 + 60 * (n % 2), at(-96 - 48 * n / size))
            for n in range(size)
        ]
        batches = same_days + own_past, EARLIER_RECORDS, FIXED_BATCH
        return measure_last_batch(
            spark, start, make_feed(spark, folder), folder, *batches
        )

    assert_bounded_cost_growth(work(500), work(5000))


@pytest.mark.parametrize("start", UPSERT_JOBS, ids=lambda start: start.__name__)
def test_a_batch_rewrites_a_slice_of_staging_however_large_its_day(
    spark, tmp_path, start, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_BYTES", 0)
    monkeypatch.setattr(staging, "_SAMPLE", 1.0)
    monkeypatch.setattr(staging, "ROWS_PER_BUCKET", 1000)
    monkeypatch.setattr(city_facts, "_STAGED_BYTES_PER_SLICE", 10_000)

    def work(stations):
        folder = tmp_path / str(stations)
        feed = make_feed(spark, folder)
        hours = [make_reading(time=at(hour)) for hour in range(-24, 12)]
        every_station = explode(sequence(lit(1), lit(stations).cast("long")))
        transform.build_staging(
            feed.warehouse,
            make_raw_df(spark, hours).withColumn("location_id", every_station),
        )
        transform.build_city_facts(feed.warehouse, feed.stations())
        return measure_last_batch(spark, start, feed, folder, FIXED_BATCH)

    assert_bounded_cost_growth(work(80), work(800))


@pytest.mark.parametrize(
    "start",
    [readings.start_clean_readings, *STATEFUL_JOBS[1:3]],
    ids=lambda start: start.__name__,
)
def test_no_join_of_a_stream_gathers_a_busy_station_in_one_task(
    spark, tmp_path, start, monkeypatch
):
    monkeypatch.setattr(lookup, "BUSY_KEY_ROWS", 1000)
    at_this_size = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    flood = [make_api_record(5, at(seconds=n / 4)) for n in range(12_000)]
    with settings(spark, at_this_size):
        work = measure_last_batch(
            spark, start, make_feed(spark, tmp_path), tmp_path, flood
        )
    assert work.rows_written >= 12_000 and work.largest_task < 4_000
