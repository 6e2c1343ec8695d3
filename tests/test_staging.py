import math
import random

import pytest

from hazeline import schemas, session
from hazeline.operators import staging
from tests.support import (
    MICROGRAMS,
    assert_same_rows,
    at,
    day,
    make_df,
    group_rows,
    make_raw_df,
    make_reading,
    make_staged_df,
    collect_tuples,
)


@pytest.fixture(params=["small", "large", "crowded"])
def either_plan(request, monkeypatch):
    """Run a test with the default plan, with day bucketing, and with bucketing plus skew handling."""
    if request.param != "small":
        monkeypatch.setattr(session, "SMALL_BYTES", -1)
        monkeypatch.setattr(staging, "_SAMPLE", 1.0)
        monkeypatch.setattr(staging, "ROWS_PER_BUCKET", 2)
        monkeypatch.setattr(
            staging, "_CROWD_IN_SAMPLE", 1 if request.param == "crowded" else 99
        )


def test_staging_renames_columns_converts_units_and_adds_date_parts(spark):
    saturday_night = at(23.5, days=5)
    staged_df = make_staged_df(
        spark, [make_reading(9.0, saturday_night, parameter="co", units="ppm")]
    )
    assert collect_tuples(staged_df, *schemas.STAGING) == [
        (
            1,
            100,
            "Plaza",
            saturday_night,
            15,
            -105,
            "co",
            "ppm",
            9,
            10305,
            day(5),
            23,
            7,
        )
    ]
    assert dict(staged_df.select(*schemas.STAGING).dtypes) == schemas.STAGING


def test_invalid_duplicate_does_not_replace_valid_reading(spark):
    invalid_readings = [
        make_reading(v, ingested_at=at(days=50))
        for v in (None, math.nan, -1.0, 10000.0)
    ]
    staged_df = make_staged_df(
        spark, [make_reading(7.0), make_reading(8.0, None), *invalid_readings]
    )
    assert collect_tuples(staged_df, "value") == [(7.0,)]


def test_deduplication_matches_parameter_exactly_and_is_null_safe(spark):
    spellings = [None, "PM25", "pm25", "pm25 "]
    staged_df = make_staged_df(
        spark, [make_reading(parameter=name) for name in spellings * 2]
    )
    assert collect_tuples(staged_df, "parameter") == [(name,) for name in spellings]


def test_deduplication_keeps_latest_ingested_and_breaks_ties_by_lowest_values(
    spark, either_plan
):
    column_values = {
        "sensors_id": [1, 2**40],
        "value": [1.0, 2.0],
        "units": ["PPM", "ppm", MICROGRAMS, None],
        "lat": [-1.0, 1.0, None],
        "lon": [-1.0, 1.0, None],
        "location": ["Z", "a", "\uffff", "\U0001f32b", None],
    }

    def sort_key(reading):
        tiebreakers = [
            (reading[name] is None, reading[name] or 0) for name in column_values
        ]
        return -reading["ingested_at"].timestamp(), tiebreakers

    rng, readings = random.Random(1), []
    for hour in range(300):
        reading = make_reading(time=at(hour))
        for _ in range(4):
            name, values = rng.choice(
                [*column_values.items(), ("ingested_at", [at(days=41)])]
            )
            reading = reading | {name: rng.choice(values)}
            readings.append(reading)
    rng.shuffle(readings)
    deduplicated = [
        min(group, key=sort_key) for group in group_rows(readings, "datetime").values()
    ]
    expected = [
        (row["datetime"], *(row[name] for name in column_values))
        for row in deduplicated
    ]

    raw_df = make_raw_df(spark, readings)
    staged_df = staging.stage_readings(raw_df)
    assert_same_rows(
        staged_df.select("measurement_datetime", *staging.REPORTED_COLUMNS), expected
    )
    for reported_columns in (staging.LEVEL_COLUMNS, staging.LEVEL_AND_POSITION_COLUMNS):
        view_df = staging.build_staging_view(raw_df, reported_columns)
        assert_same_rows(view_df, staged_df.select(*view_df.columns))


def test_deduplication_applies_same_rules_to_batch_and_stream(spark, either_plan):
    def make_stream_row(hour, ingest_day, location_id=1, sensors_id=100):
        return (
            location_id,
            sensors_id,
            10.0,
            at(hour),
            None,
            15.0,
            -105.0,
            None,
            at(days=ingest_day),
        )

    batch_rows = [make_reading(time=at(hour), location=None) for hour in (0, 1, 2)]
    stream_rows = [
        make_stream_row(0, 39),
        make_stream_row(1, 40),
        make_stream_row(2, 41),
        make_stream_row(3, 39),
    ]
    invalid_rows = [
        make_stream_row(4, 41, None),
        make_stream_row(5, 41, 1, 101),
        make_stream_row(6, 41, 1, 102),
    ]
    sensors_df = make_df(
        spark, schemas.SENSORS, [(100, 9, "pm25", MICROGRAMS), (101, 1, None, None)]
    )
    stream_raw_df = staging.convert_stream_to_raw(
        make_df(spark, schemas.STREAM_READINGS, stream_rows + invalid_rows), sensors_df
    )
    staged_df = staging.stage_readings(make_raw_df(spark, batch_rows), stream_raw_df)
    expected_sources = ["batch", "batch", "stream", "stream"]
    assert collect_tuples(staged_df, "measurement_hour", "source") == list(
        enumerate(expected_sources)
    )


def test_upsert_records_merge_action_for_each_reading(spark):
    missing_values = {"parameter": None, "lat": math.nan, "lon": None}
    existing = [
        make_reading(1.0, at(0)),
        make_reading(1.0, at(1), **missing_values),
        make_reading(1.0, at(2)),
    ]
    incoming = [
        make_reading(1.0, at(1), **missing_values),
        make_reading(2.0, at(2)),
        make_reading(3.0, at(3)),
    ]
    merged_df = staging.upsert_corrections(
        make_staged_df(spark, existing), make_staged_df(spark, incoming)
    )
    assert collect_tuples(merged_df, "measurement_hour", "value", "merge_action") == [
        (0, 1.0, None),
        (1, 1.0, "confirmed"),
        (2, 2.0, "updated"),
        (3, 3.0, "inserted"),
    ]
