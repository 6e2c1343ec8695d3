"""Tests for the streaming producer and consumer. All corrupted messages are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from hazeline import schemas
from hazeline.queries import live
from hazeline.sources.register import parse_station_entries
from hazeline.sources.topic import FolderTopic, read_parquet_stream
from hazeline.streaming import batches, consumer, producer
from hazeline.streaming.batches import Pacing
from hazeline.streaming.consumer import LiveRunResult
from tests.support import (
    make_api_record,
    write_stream_file,
    assert_same_rows,
    at,
    group_rows,
    write_landing_tables,
    make_message,
    make_page,
    make_pages_df,
    make_poll,
    collect_dicts,
    stopped_before_changing,
    collect_tuples,
)


def test_published_messages_round_trip_through_topic(spark, tmp_path):
    records = [make_api_record(1.5), {"parameter": "o3", "value": None}]
    polls = [
        make_poll(1, *records),
        make_poll(2, None, records[0]),
        make_poll(3, *records, http_status=None),
    ]
    published_df = live.publish_latest_readings(
        spark, write_landing_tables(tmp_path, latest_polls=polls)
    )
    expected = [
        (1, 1, "1_pm25", records[0]),
        (1, 2, "1_o3", records[1]),
        (2, 2, "1_pm25", records[0]),
    ]
    rows = collect_tuples(published_df, "poll_id", "record_no", "msg_key", "msg_value")
    for (*metadata, value), (*expected_metadata, record) in zip(
        rows, expected, strict=True
    ):
        assert metadata == expected_metadata
        assert record.items() <= json.loads(value).items()


def test_every_message_is_stored_or_dead_lettered(spark, tmp_path):
    payloads = [
        make_api_record(-5),
        make_api_record(-5),
        {},
        None,
        b"{",
        make_api_record("n/d"),
    ]
    folder = write_landing_tables(
        tmp_path, topic_messages=[make_message(n, p) for n, p in enumerate(payloads)]
    )
    stored_df = live.stream_ingest_readings(spark, folder)
    assert collect_tuples(stored_df, "msg_offset", "value", "datetime_utc") == [
        (0, -5, at()),
        (1, -5, at()),
        (2, None, None),
    ]
    assert all(row["consumed_at"] for row in collect_dicts(stored_df))
    assert collect_tuples(live.stream_dead_letters(spark, folder), "msg_offset") == [
        (3,),
        (4,),
        (5,),
    ]


def test_landing_topic_can_be_multi_file_directory(spark, tmp_path):
    for offset in range(2):
        write_stream_file(
            tmp_path / "topic_messages.parquet",
            schemas.MESSAGES,
            [make_message(offset, {})],
        )
    stored_rows = collect_dicts(
        live.stream_ingest_readings(spark, str(tmp_path), Pacing(batch_size=1))
    )
    assert len(stored_rows) == len({row["consumed_at"] for row in stored_rows}) == 2


def test_polled_readings_are_appended_to_existing_rows(spark, tmp_path):
    existing_rows = [{"value": 9.0, "consumed_at": at()}] * 2
    polls = [
        make_poll(poll_id, make_api_record(1.5), make_api_record("n/d"), None)
        for poll_id in (1, 2)
    ]
    folder = write_landing_tables(
        tmp_path, latest_polls=polls, raw_measurements_stream=existing_rows
    )
    result_df = live.stream_polls_to_table(spark, folder).select(
        "value", "datetime_utc", "produced_at"
    )
    new_rows = [(1.5, at(), poll["polled_at"]) for poll in polls]
    assert_same_rows(result_df, [(9.0, None, None)] * 2 + new_rows)


def test_consumer_interrupted_between_writes_resumes_without_duplicates(
    warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    write_stream_file(
        tmp_path / "topic",
        schemas.MESSAGES,
        [make_message(0, make_api_record()), make_message(1, b"{")],
    )
    with stopped_before_changing(warehouse.dead_letters):
        consumer.start_consumer(warehouse, topic).awaitTermination()
    assert warehouse.measurements_stream.read().count() == 1

    write_stream_file(
        tmp_path / "topic", schemas.MESSAGES, [make_message(2, make_api_record())]
    )
    consumer.start_consumer(warehouse, topic).awaitTermination()
    assert collect_tuples(warehouse.measurements_stream.read(), "msg_offset") == [
        (0,),
        (2,),
    ]
    assert collect_tuples(warehouse.dead_letters.read(), "msg_offset") == [(1,)]


def test_running_consumer_limits_batch_size_and_compacts_files(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLD_AFTER_FOLDERS", 3)
    for start_offset in (0, 2, 4):
        messages = [
            make_message(offset, make_api_record())
            for offset in (start_offset, start_offset + 1)
        ]
        write_stream_file(tmp_path / "topic", schemas.MESSAGES, messages)
    topic = FolderTopic(str(tmp_path / "topic"), messages_per_file=2)
    query = consumer.start_consumer(
        warehouse, topic, Pacing(batch_size=2, flush_seconds=0.1)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [progress.numInputRows for progress in query.recentProgress][:3] == [2, 2, 2]
    stored_df = warehouse.measurements_stream.read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (6, 1)


def test_live_pipeline_resumes_and_reports_each_run(spark, warehouse, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    polls_folder = tmp_path / "polls"
    entries_df = parse_station_entries(
        make_pages_df(spark, [make_page(1, {"id": 1}, {"id": 2})])
    )
    watch_list_df = producer.build_watch_list(entries_df, max_stations=1)

    def run_pipeline(*polls):
        write_stream_file(polls_folder, schemas.POLLS, polls)
        polls_df = read_parquet_stream(spark, str(polls_folder), schemas.POLLS)
        return consumer.run_live_pipeline(
            warehouse, polls_df, topic, watched=watch_list_df
        )

    assert run_pipeline(
        make_poll(1, make_api_record(1), make_api_record("n/d"))
    ) == LiveRunResult(2, 1, 1)
    assert run_pipeline(
        make_poll(2, make_api_record(2), location_id=2)
    ) == LiveRunResult(0, 0, 0)
    assert run_pipeline(make_poll(3, make_api_record(3))) == LiveRunResult(1, 1, 0)
    assert collect_tuples(warehouse.measurements_stream.read(), "value") == [(1,), (3,)]


def test_watch_list_preserves_listing_order(spark):
    pages = [
        make_page(7, {"id": 1}, {"id": 8}, {"id": 2}),
        make_page(3, {"id": 9}, {}, {"id": 8}, {"id": 9}),
    ]
    entries_df = parse_station_entries(make_pages_df(spark, pages))
    ranked = [(1, 9), (2, 8), (3, 1), (4, 2)]
    for limit, expected in {3: ranked[:3], 0: ranked, 20: ranked}.items():
        assert (
            collect_tuples(
                producer.build_watch_list(entries_df, limit),
                "track_rank",
                "location_id",
            )
            == expected
        )


def test_producer_fails_when_poll_id_overflows_offset(spark, tmp_path):
    folder = write_landing_tables(
        tmp_path,
        latest_polls=[
            make_poll(1, make_api_record()),
            make_poll(1, make_api_record()) | {"poll_id": 2**44 + 1},
        ],
    )
    with pytest.raises(StreamingQueryException, match="doesn't fit an offset"):
        live.publish_latest_readings(spark, folder)


def test_timestamps_must_be_iso_8601_strings(spark, tmp_path):
    timestamps = [20250315, "2025-0315", "20250315"]
    payload_builders = [
        lambda t: {"datetime": t},
        lambda t: {"datetime": {"utc": t}},
        lambda t: {"produced_at": t},
    ]
    messages = [
        make_message(n, build_payload(timestamp), msg_partition=p)
        for n, timestamp in enumerate(timestamps)
        for p, build_payload in enumerate(payload_builders)
    ]
    rejected_df = live.stream_dead_letters(
        spark, write_landing_tables(tmp_path, topic_messages=messages)
    )
    assert (
        collect_tuples(rejected_df, "msg_offset", "reason")
        == [(0, "bad_field")] * 3 + [(1, "bad_field")] * 3
    )


def make_backlog(size):
    """Build shuffled messages with non-contiguous offsets; every seventh has truncated JSON."""
    messages = [
        make_message(n * n, make_api_record() if n % 7 else b"{", msg_partition=n % 3)
        for n in range(size)
    ]
    random.Random(3).shuffle(messages)
    return messages


def test_backlog_is_drained_in_bounded_batches_in_offset_order(spark, tmp_path):
    messages = make_backlog(650)
    for chunk in (messages[:500], messages[500:]):
        write_stream_file(tmp_path / "topic_messages.parquet", schemas.MESSAGES, chunk)
    audit_rows = collect_dicts(live.stream_drain_backlog(spark, str(tmp_path)))

    assert Counter(row["batch_no"] for row in audit_rows) == {
        1: 200,
        2: 200,
        3: 200,
        4: 50,
    }
    outcomes = {row["msg_offset"]: row["outcome"] for row in audit_rows}
    assert outcomes == {n * n: "stored" if n % 7 else "rejected" for n in range(650)}
    for rows in group_rows(audit_rows, "msg_partition").values():
        batch_numbers = [
            row["batch_no"] for row in sorted(rows, key=lambda row: row["msg_offset"])
        ]
        assert batch_numbers == sorted(batch_numbers)


def test_empty_backlog_produces_no_batches(spark, tmp_path):
    assert live.stream_drain_backlog(spark, write_landing_tables(tmp_path)).count() == 0


def test_consumer_interrupted_mid_file_resumes_with_different_batch_size(
    warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    write_stream_file(tmp_path / "topic", schemas.MESSAGES, make_backlog(25))
    with stopped_before_changing(warehouse.dead_letters):
        consumer.start_consumer(warehouse, topic, Pacing(10)).awaitTermination()
    assert warehouse.measurements_stream.read().count() == 8

    consumer.start_consumer(warehouse, topic, Pacing(1000)).awaitTermination()
    tables = warehouse.measurements_stream, warehouse.dead_letters
    offsets = [
        offset
        for table in tables
        for (offset,) in collect_tuples(table.read(), "msg_offset")
    ]
    assert sorted(offsets) == [n * n for n in range(25)]


def test_dead_letter_replay_recovers_only_repairable_messages_exactly_once(
    warehouse, tmp_path
):
    accented_json = json.dumps(
        make_api_record(1, datetime={"local": "mañana"}), ensure_ascii=False
    )
    recoverable = [
        accented_json.encode("latin-1"),
        f" [ {json.dumps(make_api_record(2))} ]\n".encode(),
        make_api_record(3, location_id="x", locationsId="7"),
        f'[{{"location_id": 1.5, {accented_json[1:]}]'.encode("latin-1"),
    ]
    unrecoverable = [
        None,
        accented_json.encode("latin-1")[:-1],
        b"[{}, {}]",
        b"[[{}]]",
        make_api_record("n/d"),
    ]
    unrecoverable += [
        make_api_record(location_id="x", locationsId=7.5),
        {"location_id": "x"},
    ]
    messages = [
        make_message(n, payload)
        for n, payload in enumerate([*recoverable, *unrecoverable, make_api_record(9)])
    ]
    write_stream_file(tmp_path / "topic", schemas.MESSAGES, messages)
    consumer.start_consumer(
        warehouse, FolderTopic(str(tmp_path / "topic"))
    ).awaitTermination()

    with stopped_before_changing(warehouse.dead_letters):
        consumer.replay_dead_letters(warehouse)
    outcomes_df = consumer.replay_dead_letters(warehouse)
    columns = (
        "msg_offset",
        "reason",
        "recovered",
        "location_id",
        "value",
        "datetime_local",
    )
    reasons = ["empty", "bad_encoding", "not_object", "not_object", *["bad_field"] * 3]
    assert collect_tuples(outcomes_df, *columns) == [
        (0, "bad_encoding", True, 1, 1, "mañana"),
        (1, "not_object", True, 1, 2, "local time"),
        (2, "bad_field", True, 7, 3, "local time"),
        (3, "bad_encoding", True, 1, 1, "mañana"),
        *((n, reason, False, None, None, None) for n, reason in enumerate(reasons, 4)),
    ]

    assert (
        collect_tuples(consumer.replay_dead_letters(warehouse), "recovered")
        == [(False,)] * 7
    )
    assert collect_tuples(warehouse.measurements_stream.read(), "msg_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (11,),
    ]
    remaining_dead_letters = collect_tuples(
        warehouse.dead_letters.read(), "msg_offset", "msg_value"
    )
    assert remaining_dead_letters == [
        (row["msg_offset"], row["msg_value"]) for row in messages[4:11]
    ]
