"""Tests for parsing the station register. The malformed pages are synthetic."""

import json

from hazeline import schemas
from hazeline.sources import register
from tests.support import assert_same_rows, make_page, make_pages_df, collect_tuples


def make_sensor(sensor_id, name, units="ppm"):
    return {"id": sensor_id, "parameter": {"name": name, "units": units}}


def test_flattens_station_entry(spark):
    entry = {
        "id": 2**40,
        "name": ' Plaza "Sur", 2 ',
        "locality": "Velmorán",
        "timezone": "America/Lima",
        "isMobile": True,
        "isMonitor": False,
        "coordinates": {"latitude": 15, "longitude": -105.25},
        "sensors": [
            make_sensor(1, "o3"),
            make_sensor(2, 'µ"b'),
            {"id": 3},
            make_sensor(4, "o3"),
        ],
        "provider": {"name": "unused"},
    }
    stations_df = register.parse_station_entries(
        make_pages_df(spark, [make_page(1, entry)])
    )
    parameters_json = '["o3", "µ\\"b", null, "o3"]'
    assert collect_tuples(stations_df, *schemas.STATIONS) == [
        (
            2**40,
            entry["name"],
            "Velmorán",
            "America/Lima",
            True,
            False,
            15.0,
            -105.25,
            parameters_json,
            4,
        )
    ]


def test_handles_missing_null_and_mistyped_fields(spark):
    fields = ["id", "name", "isMobile", "isMonitor", "coordinates", "sensors"]
    mistyped_entry = dict(
        zip(fields, ["7", 7, "true", 1, {"latitude": "15"}, {"id": 1}])
    )
    pages_df = make_pages_df(
        spark, [make_page(1, {}, dict.fromkeys(fields), mistyped_entry)]
    )
    nulls = (None,) * 4
    expected = [
        (*nulls, False, False, None, None, "[]", 0),
        (*nulls, None, None, None, None, "[]", 0),
        (*nulls, None, None, None, None, "[]", 0),
    ]
    assert_same_rows(
        register.parse_station_entries(pages_df).select(*schemas.STATIONS), expected
    )


def test_parses_only_objects_from_valid_json_pages(spark):
    body = json.dumps({"results": [None, 5, [{"id": 9}], {"id": 1}]}, indent=2)
    malformed_bodies = [
        None,
        "",
        "<html>",
        body[:-1],
        body + "x",
        body + "," + body,
        f"[{body}]",
    ]
    malformed_bodies += ["{}", '{"results": null}', '{"results": {"id": 1}}']
    pages_df = make_pages_df(
        spark, [*enumerate(malformed_bodies), (20, body), make_page(21)]
    )

    entries_df = register.parse_station_entries(pages_df)
    assert collect_tuples(entries_df, "location_id", "page_no", "entry_no") == [
        (1, 20, 4)
    ]
    assert collect_tuples(register.unreadable_pages(pages_df)) == list(
        enumerate(malformed_bodies)
    )


def test_station_deduplication_keeps_last_entry(spark):
    pages = [
        make_page(
            10, {"id": 1, "name": "third"}, {"id": 1, "name": "last"}, {"name": "no id"}
        ),
        make_page(
            9, {"id": 2}, {"id": 1, "name": "first"}, {"id": 1, "name": "second"}
        ),
    ]
    stations_df = register.deduplicate_stations(
        register.parse_station_entries(make_pages_df(spark, pages))
    )
    assert collect_tuples(stations_df, "location_id", "name") == [
        (1, "last"),
        (2, None),
    ]


def test_sensor_deduplication_keeps_last_entry(spark):
    pages = [
        make_page(
            1,
            {
                "id": 1,
                "sensors": [
                    make_sensor(10, "o3"),
                    make_sensor(11, "co"),
                    make_sensor(None, "no"),
                ],
            },
        ),
        make_page(
            2,
            {"id": 2, "sensors": [make_sensor(11, "no2", "µg")]},
            {"sensors": [make_sensor(12, "o3")]},
        ),
    ]
    sensors_df = register.parse_sensors(make_pages_df(spark, pages))
    assert collect_tuples(sensors_df) == [(10, 1, "o3", "ppm"), (11, 2, "no2", "µg")]


def test_page_numbers_are_parsed_from_file_names(spark, tmp_path):
    bodies = {2: json.dumps({"results": []}, indent=2), 12: "cut {"}
    for page_no, body in bodies.items():
        (tmp_path / f"page-{page_no}.json").write_text(body)
    (tmp_path / "notes.json").write_text("{}")
    assert (
        dict(collect_tuples(register.read_page_folder(spark, str(tmp_path)))) == bodies
    )
