"""Live tables must reach the same final state regardless of message order, batching and replays.

All messages, both valid and corrupted, are synthetic.
"""

import dataclasses
import random

import pytest

from hazeline import schemas
from hazeline.plans import transform
from hazeline.queries.live import stream_dedup_readings
from hazeline.sources.landing import Landing
from hazeline.sources.table import Layout
from hazeline.sources.topic import FolderTopic
from hazeline.streaming import cities, monitoring, readings
from hazeline.streaming.batches import Pacing
from hazeline.streaming.feed import Feed
from tests.support import (
    MICROGRAMS,
    make_api_record,
    write_stream_file,
    assert_same_rows,
    at,
    day,
    make_df,
    write_landing_tables,
    make_message,
    make_invalid_readings,
    make_reading,
    run_sql,
    station,
    stopped_before_changing,
    collect_tuples,
)

SENSORS = [
    (100, 1, "pm25", MICROGRAMS),
    (101, 1, "pm25", MICROGRAMS),
    (102, 1, "o3", "ppm"),
    (103, 1, None, None),
]

# (job start function, last table written in each batch, reference SQL query for the final result)
JOBS = [
    (readings.start_clean_readings, "live/clean_readings", "stream_clean_readings"),
    (
        readings.start_current_conditions,
        "live/current_conditions",
        "stream_current_conditions",
    ),
    (readings.start_staging_upserts, "staging/measurements", "stream_upsert_staging"),
    (cities.start_city_hourly, "live/city_hourly", "stream_city_hourly"),
    (cities.start_city_daily, "marts/city_daily", "stream_city_daily_aqi"),
    (monitoring.start_alerts, "live/alerts", "stream_unhealthy_alerts"),
    (monitoring.start_sessions, "live/sessions", "stream_station_sessions"),
    (monitoring.start_feed_health, "live/feed_health", "stream_freshness_monitor"),
]

JOBS_WITHOUT_HISTORY_READS = (
    readings.start_clean_readings,
    readings.start_current_conditions,
    monitoring.start_feed_health,
)


def make_shuffled_messages():
    """Build shuffled messages with duplicate, revised, implausible and malformed readings."""
    rng = random.Random(9)
    payloads = [
        None,
        b"{",
        b"[]",
        {},
        make_api_record("n/d"),
        make_api_record(datetime=None),
    ]
    for _ in range(400):
        payload = make_api_record(
            rng.choice([-1, 5, 5, 25, 40, 51, 90, None]),
            at(rng.randrange(0, 72, 3) + rng.choice([0, 0, 0, 0.5])),
            location_id=rng.randrange(1, 6),
            sensorsId=rng.randrange(100, 105),
            produced_at=rng.choice(
                [None, "2025-03-06T00:00:00Z", "2025-03-06T00:05:00Z"]
            ),
        )
        payloads += [payload] * rng.choice([1, 1, 2])
    messages = [
        make_message(
            n // 3, payload, msg_partition=n % 3, appended_at=at(rng.uniform(60, 66))
        )
        for n, payload in enumerate(payloads)
    ]
    rng.shuffle(messages)
    return messages


@pytest.fixture
def folder(tmp_path):
    batch_readings = [
        make_reading(20.0, at(hours)) for hours in range(-24, 48, 3)
    ] + make_invalid_readings()
    return write_landing_tables(
        tmp_path / "landing",
        topic_messages=make_shuffled_messages(),
        sensors=SENSORS,
        raw_locations=[station(1), station(2), station(3, ""), station(4, None)],
        raw_measurements=batch_readings,
    )


@pytest.fixture
def feed(spark, warehouse, folder, tmp_path):
    landing = Landing(spark, folder)
    return Feed(
        warehouse,
        FolderTopic(str(tmp_path / "topic")),
        landing.sensors,
        landing.stations,
    )


def run_batches_with_replay(start_job, feed, last_table, topic_folder):
    """Run the job in micro-batches, interrupting and replaying the last one.

    Every batch spans all three days, so most readings arrive late.
    """
    messages = make_shuffled_messages()
    feed = dataclasses.replace(feed, pacing=Pacing(batch_size=1000))
    num_batches = 2 if start_job in JOBS_WITHOUT_HISTORY_READS else 10
    *earlier_batches, last_batch = (
        messages[i::num_batches] for i in range(num_batches)
    )
    for batch in earlier_batches:
        write_stream_file(topic_folder, schemas.MESSAGES, batch)
    start_job(feed).when_done()
    write_stream_file(topic_folder, schemas.MESSAGES, last_batch)
    with stopped_before_changing(feed.warehouse.table(last_table, Layout({}))):
        start_job(feed).when_done()
    return start_job(feed).when_done()


@pytest.mark.parametrize(
    ("start", "last_table", "statement"), JOBS, ids=[j[2] for j in JOBS]
)
def test_live_table_matches_reference_sql(
    spark, feed, folder, tmp_path, start, last_table, statement
):
    warehouse, day_before = feed.warehouse, [day(-1)]
    if not last_table.startswith("live/"):
        transform.build_staging(warehouse, Landing(spark, folder).raw_readings())
        transform.build_city_facts(warehouse, feed.stations())
    nightly_tables = warehouse.staging, warehouse.city_daily
    files_before = [table.read(day_before).inputFiles() for table in nightly_tables]

    result_df = run_batches_with_replay(start, feed, last_table, tmp_path / "topic")
    expected = run_sql(folder, statement)
    assert expected.num_rows > 5
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert [
        table.read(day_before).inputFiles() for table in nightly_tables
    ] == files_before


def test_deduplication_emits_each_reading_once(spark, feed, folder, tmp_path):
    clean_readings = run_sql(folder, "stream_clean_readings")
    batched_df = run_batches_with_replay(
        readings.start_distinct_readings,
        feed,
        "live/distinct_readings",
        tmp_path / "topic",
    )
    for deduplicated_df in (batched_df, stream_dedup_readings(spark, folder)):
        keys = collect_tuples(deduplicated_df, *schemas.READING_KEY)
        assert keys == sorted(set(collect_tuples(clean_readings, *schemas.READING_KEY)))
        assert set(collect_tuples(deduplicated_df)) < set(
            collect_tuples(clean_readings, *deduplicated_df.columns)
        )


def test_running_stream_picks_up_new_sensors(spark, warehouse, tmp_path):
    topic_folder = tmp_path / "topic"
    lookups = (warehouse.sensors.read, warehouse.stations)
    write_stream_file(
        topic_folder, schemas.MESSAGES, [make_message(0, make_api_record())]
    )
    feed = Feed(
        warehouse, FolderTopic(str(topic_folder)), *lookups, Pacing(flush_seconds=0.1)
    )
    job = readings.start_clean_readings(feed)
    try:
        job.query.processAllAvailable()
        warehouse.sensors.replace(make_df(spark, schemas.SENSORS, SENSORS))
        write_stream_file(
            topic_folder, schemas.MESSAGES, [make_message(1, make_api_record())]
        )
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert collect_tuples(job.table.read(), "msg_offset", "parameter") == [(1, "pm25")]
