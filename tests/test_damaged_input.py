"""Fuzz tests that compare the parsers with Python's own on randomly corrupted synthetic input."""

import csv
import datetime as dt
import json
import random
import re

from pyspark.sql.functions import transform

from hazeline import schemas
from hazeline.functions import text
from hazeline.sources import register
from hazeline.streaming import messages
from tests.support import (
    make_api_record,
    assert_same_rows,
    evaluate_column_function,
    make_df,
    make_message,
    make_page,
    make_pages_df,
    make_poll,
    collect_tuples,
)

EDGE_CASE_JSON_VALUES = [
    None,
    True,
    0,
    7,
    -1.5,
    12.0,
    2**63,
    "",
    "7",
    "1e2",
    "é",
    [],
    [1],
    {},
    {"name": "é"},
]
EDGE_CASE_JSON_VALUES += [
    "2025-03-03T01:02:03+01:00",
    {"utc": "2025-03-03T00:00:00"},
    {"latitude": 1},
]


def mutate_json_value(value, rng):
    """Return the JSON value with random fields dropped or replaced by edge-case values."""
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_JSON_VALUES)
    if isinstance(value, dict):
        return {
            name: mutate_json_value(v, rng)
            for name, v in value.items()
            if rng.random() > 0.05
        }
    return (
        [mutate_json_value(v, rng) for v in value] if isinstance(value, list) else value
    )


def make_corrupted_json(value, rng):
    """Serialize a mutated value to JSON, inserting or replacing one character half of the time."""
    json_text = json.dumps(
        mutate_json_value(value, rng), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.5:
        return json_text
    position = rng.randrange(len(json_text) + 1)
    return (
        json_text[:position]
        + rng.choice('{}[]",\\\n')
        + json_text[position + rng.randrange(2) :]
    )


def try_parse_json(json_text):
    try:
        return json.loads(json_text)
    except ValueError:
        return ValueError


def get_nested_field(value, *path, kinds=None):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if kinds is None or type(value) in kinds else None


def extract_result_objects(body):
    results = get_nested_field(try_parse_json(body), "results", kinds=[list]) or []
    return [
        (position, entry)
        for position, entry in enumerate(results, 1)
        if isinstance(entry, dict)
    ]


def integer(spelling):
    if not re.fullmatch(r"[+-]?\d+", spelling.strip()) or abs(int(spelling)) >= 2**63:
        raise ValueError(spelling)
    return int(spelling)


def instant(spelling):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(,\d+)?(\+\d\d:\d\d)?", spelling
    ):
        raise ValueError(spelling)
    timestamp = dt.datetime.fromisoformat(spelling)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def decoded(json_text):
    """Return a message's parsed numeric and timestamp fields, or its rejection reason."""
    record = try_parse_json(json_text)
    if not isinstance(record, dict):
        return "bad_json" if record is ValueError else "not_object"
    has_location_id = json.dumps(record.get("location_id")) not in ("null", "0", '""')
    event_time = record.get("datetime")
    fields = [
        (integer, record.get("location_id" if has_location_id else "locationsId")),
        (integer, record.get("sensorsId")),
        (float, record.get("value")),
        (
            instant,
            (
                get_nested_field(event_time, "utc")
                if isinstance(event_time, dict)
                else event_time
            ),
        ),
        (float, get_nested_field(record, "coordinates", "latitude")),
        (float, get_nested_field(record, "coordinates", "longitude")),
        (instant, record.get("produced_at")),
    ]
    try:
        return tuple(
            None if value is None else convert(str(value)) for convert, value in fields
        )
    except ValueError:
        return "bad_field"


def test_csv_splitting_matches_python_csv_module(spark):
    rng = random.Random(13)
    lines = [
        "".join(rng.choices('""",,aé \\', k=rng.randrange(1, 12))) for _ in range(5000)
    ]

    def split_fields(line):
        return transform(text.csv_fields(line), text.csv_unquote)

    actual = dict(
        zip(lines, evaluate_column_function(spark, split_fields, "string", lines))
    )
    assert actual == {line: next(csv.reader([line])) for line in lines}


def test_corrupted_message_decoding_matches_python_reference(spark):
    rng = random.Random(14)
    valid_record = make_api_record(location_id=3, produced_at="2025-03-03T09:00:00")
    payloads = [make_corrupted_json(valid_record, rng) for _ in range(5000)]
    messages_df = make_df(
        spark,
        schemas.MESSAGES,
        [make_message(n, p.encode()) for n, p in enumerate(payloads)],
    )
    outcomes = list(enumerate(map(decoded, payloads)))
    decoded_df = messages.decode_messages(messages_df)

    reasons = [(n, outcome) for n, outcome in outcomes if isinstance(outcome, str)]
    assert_same_rows(
        messages.get_rejected_messages(decoded_df).select("msg_offset", "reason"),
        reasons,
    )
    readings_df = messages.get_accepted_readings(decoded_df).drop(
        "msg_partition", "datetime_local", "consumed_at"
    )
    assert_same_rows(
        readings_df, [(n, *row) for n, row in outcomes if isinstance(row, tuple)]
    )


def test_records_from_corrupted_polls_round_trip(spark):
    rng = random.Random(15)
    valid_body = {"results": [make_api_record(), make_api_record(produced_at="own")]}
    bodies = [make_corrupted_json(valid_body, rng) for _ in range(2000)]
    polls_df = make_df(
        spark, schemas.POLLS, [make_poll(n, body=body) for n, body in enumerate(bodies)]
    )
    published = collect_tuples(
        messages.encode_messages(polls_df), "poll_id", "record_no", "msg_value"
    )
    null_produced_at = {"produced_at": None}
    assert [
        (n, position, json.loads(value) | null_produced_at)
        for n, position, value in published
    ] == [
        (n, position, {"location_id": 1} | record | null_produced_at)
        for n, body in enumerate(bodies)
        for position, record in extract_result_objects(body)
    ]


def test_corrupted_page_flattening_matches_python_reference(spark):
    def flatten_entry(entry):
        sensors = get_nested_field(entry, "sensors", kinds=[list]) or []
        names = [
            get_nested_field(sensor, "parameter", "name", kinds=[str])
            for sensor in sensors
        ]
        return (
            (
                None
                if entry.get("id") == 2**63
                else get_nested_field(entry, "id", kinds=[int])
            ),
            get_nested_field(entry, "locality", kinds=[str]),
            get_nested_field({"isMobile": False} | entry, "isMobile", kinds=[bool]),
            get_nested_field(entry, "coordinates", "latitude", kinds=[int, float]),
            json.dumps(names, ensure_ascii=False),
        )

    entry = {
        "id": 5,
        "locality": "León",
        "isMobile": True,
        "coordinates": {"latitude": 1.25},
    }
    entry["sensors"] = [{"parameter": {"name": name}} for name in ("pm25", "o3")]
    rng = random.Random(16)
    valid_body = json.loads(make_page(0, entry, entry)["body"])
    bodies = [make_corrupted_json(valid_body, rng) for _ in range(2000)]
    entries_df = register.parse_station_entries(make_pages_df(spark, enumerate(bodies)))
    columns = "location_id", "locality", "is_mobile", "latitude", "parameters"
    assert collect_tuples(entries_df, *register.LISTING_ORDER, *columns) == [
        (n, position, *flatten_entry(page_entry))
        for n, body in enumerate(bodies)
        for position, page_entry in extract_result_objects(body)
    ]
