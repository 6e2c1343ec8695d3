"""Tests for message encoding and decoding. The corrupted payloads are synthetic."""

import datetime as dt
import json

from hazeline import schemas
from hazeline.streaming import messages
from tests.support import (
    make_api_record,
    assert_same_rows,
    at,
    make_df,
    make_message,
    make_poll,
    collect_dicts,
    collect_tuples,
)


def decode(spark, payloads):
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    return messages.decode_messages(make_df(spark, schemas.MESSAGES, rows))


def decode_columns(spark, payloads, *columns):
    readings_df = messages.get_accepted_readings(decode(spark, payloads))
    return [row[1:] for row in collect_tuples(readings_df, "msg_offset", *columns)]


def encode(spark, polls):
    encoded_df = messages.encode_messages(make_df(spark, schemas.POLLS, polls))
    return collect_dicts(encoded_df.orderBy("poll_id", "record_no"))


def test_decodes_full_and_empty_records_into_readings(spark):
    full_record = make_api_record(
        "12.5", location_id=2**40, sensorsId="7", produced_at="2025-03-03T01:00:00"
    )
    columns = [name for name in schemas.STREAM_READINGS if name != "consumed_at"]
    assert decode_columns(spark, [full_record, {}], *columns) == [
        (2**40, 7, 12.5, at(), "local time", 15.0, -105.0, at(1)),
        (None,) * len(columns),
    ]


def test_missing_location_id_falls_back_to_api_locations_id(spark):
    payloads = [
        {"location_id": value, "locationsId": 9} for value in (5, "5", "0", None, 0, "")
    ]
    payloads += [
        {"locationsId": 9},
        {"location_id": 5, "locationsId": "unused, so unchecked"},
    ]
    assert decode_columns(spark, payloads, "location_id") == [
        (n,) for n in (5, 5, 0, 9, 9, 9, 9, 5)
    ]


def test_decodes_datetime_and_coordinate_variants(spark):
    payloads = [
        {"datetime": "2025-03-03T01:00:00+01:00", "coordinates": [1, 2]},
        {"datetime": {"local": "mediodía"}, "coordinates": {"latitude": "1e1"}},
        {"datetime": {"utc": None, "local": None}, "coordinates": {"latitude": None}},
        {"datetime": None, "coordinates": None},
    ]
    assert decode_columns(
        spark, payloads, "datetime_utc", "datetime_local", "latitude"
    ) == [
        (at(), None, None),
        (None, "mediodía", 10.0),
        (None, None, None),
        (None, None, None),
    ]


def test_rejected_messages_keep_raw_payload_and_first_failure_reason(spark):
    invalid_fields = [
        '"value": "n/d"',
        '"value": true',
        '"value": ""',
        '"value": [1]',
        '"sensorsId": 1.0',
    ]
    invalid_fields += [
        '"location_id": 12.0',
        '"location_id": "x"',
        '"locationsId": 9223372036854775808',
    ]
    invalid_fields += [
        '"datetime": "soon"',
        '"datetime": {"utc": 5}',
        '"datetime": []',
        '"produced_at": 1',
    ]
    invalid_fields += [
        '"coordinates": {"latitude": "north"}',
        '"coordinates": {"longitude": {}}',
    ]
    payloads_by_reason = {
        "empty": [None, b""],
        "bad_encoding": [b'{"value": "\xff"}'],
        "bad_json": [
            b'{"value": 1',
            b"{} x",
            b"{}{}",
            b"{},{}",
            b"{}]",
            b"{'a': 1}",
            b" ",
            b"NaN",
        ],
        "not_object": [b"[]", b"[{}]", b'"{}"', b"5", b"true", b"null"],
        "bad_field": [f"{{{field}}}".encode() for field in invalid_fields],
    }
    expected = [
        (payload, reason)
        for reason in payloads_by_reason
        for payload in payloads_by_reason[reason]
    ]
    decoded_df = decode(spark, [payload for payload, _ in expected])
    assert_same_rows(
        messages.get_rejected_messages(decoded_df).select("msg_value", "reason"),
        expected,
    )
    assert messages.get_accepted_readings(decoded_df).count() == 0


def test_publishes_only_json_objects_from_successful_polls(spark):
    ok_poll = make_poll(1, None, {"value": 1}, 5, [{}], "{}", {"value": 2})
    failed_polls = [ok_poll | {"http_status": status} for status in (None, 404, 429)]
    malformed_bodies = [
        None,
        ok_poll["body"][:-1],
        '{"results": {"value": 1}}',
        f"[{ok_poll['body']}]",
    ]
    published = encode(
        spark,
        [
            ok_poll,
            *failed_polls,
            *(ok_poll | {"body": body} for body in malformed_bodies),
        ],
    )
    actual = [
        (row["record_no"], json.loads(row["msg_value"])["value"]) for row in published
    ]
    assert actual == [(2, 1), (6, 2)]


def test_message_key_combines_station_and_parameter_and_determines_partition(spark):
    parameters = [{"name": "o3"}, "o3", "µ", {"name": 5}, {}, None, 5]
    published = encode(
        spark, [make_poll(1, *({"parameter": value} for value in parameters), {})]
    )
    keys = [row["msg_key"].decode() for row in published]
    assert keys == ["1_o3", "1_o3", "1_µ"] + ["1_unknown"] * 5
    assert len({(row["msg_key"], row["msg_partition"]) for row in published}) == len(
        set(keys)
    )
    assert {row["msg_partition"] for row in published} <= {0, 1, 2}


def test_encoding_preserves_record_fields(spark):
    edge_case = {
        'say "µ"': "a\nb\\",
        "float": 26.0,
        "text": "26",
        "none": None,
        "deep": [{"a": 1.0}],
    }
    records = [
        make_api_record(),
        {},
        edge_case,
        edge_case | {"produced_at": "replaced"},
        {"produced_at": None},
    ]
    records += [{"location_id": location_id} for location_id in (7, "7", None)]
    poll = make_poll(1, *records)
    multiline_poll = poll | {"poll_id": 2, "body": poll["body"].replace("{", "{\n ")}

    published = encode(spark, [poll, multiline_poll])
    assert [row["location_id"] for row in published] == [
        1,
        1,
        1,
        1,
        1,
        7,
        None,
        None,
    ] * 2
    for record, row in zip(records * 2, published):
        payload = json.loads(row["msg_value"])
        assert dt.datetime.fromisoformat(payload["produced_at"]) == poll["polled_at"]
        expected = {"location_id": 1, **record, "produced_at": payload["produced_at"]}
        assert json.dumps(payload, sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )
