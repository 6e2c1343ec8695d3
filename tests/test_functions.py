import datetime as dt
import math

import pytest
from pyspark.sql.functions import parse_json, transform

from hazeline.functions import air, clock, geo, rounding, text, variant
from tests.support import MICROGRAMS, at, day, evaluate_column_function, haversine_km

SENSITIVE_GROUPS_CATEGORY = "Unhealthy for Sensitive Groups"


@pytest.fixture
def check(spark):
    def assert_outputs(function, types, expected):
        assert (
            dict(
                zip(
                    expected, evaluate_column_function(spark, function, types, expected)
                )
            )
            == expected
        )

    return assert_outputs


def test_plausible_values_are_non_negative_and_below_ten_thousand(check):
    plausible = dict.fromkeys([0.0, 9999.99], True)
    implausible = dict.fromkeys([-0.01, 10000.0, math.nan, math.inf, -math.inf], False)
    check(air.is_plausible, "double", plausible | implausible | {None: None})


def test_only_gases_in_ppm_are_converted(check):
    expected = {
        (2.0, "co", "ppm"): 2290,
        (2.0, "no", "ppm"): 2460,
        (2.0, "no2", "ppm"): 3760,
        (2.0, "nox", "ppm"): 3760,
        (2.0, "o3", "ppm"): 3920,
        (2.0, "so2", "ppm"): 5240,
        (2.0, "o3", "PPM"): 2,
        (2.0, "o3", "ppb"): 2,
        (2.0, "o3", MICROGRAMS): 2,
        (2.0, "o3", None): 2,
        (2.0, "o3 ", "ppm"): 2,
        (2.0, "pm25", "ppm"): 2,
        (2.0, None, "ppm"): 2,
    }
    check(air.normalized_value, "double string string", expected)


def test_aqi_category_upper_bounds_are_inclusive(check):
    expected = {
        ("pm25", 15.0): "Good",
        ("pm25", 15.01): "Moderate",
        ("pm25", 25.0): "Moderate",
        ("pm25", 25.01): SENSITIVE_GROUPS_CATEGORY,
        ("pm25", 50.0): SENSITIVE_GROUPS_CATEGORY,
        ("pm25", 50.01): "Unhealthy",
        ("pm25", 100.0): "Unhealthy",
        ("pm25", 100.01): "Very Unhealthy",
        ("pm25", 250.0): "Very Unhealthy",
        ("pm25", 250.01): "Hazardous",
        ("pm10", 45.0): "Good",
        ("pm10", 45.01): "Moderate",
        ("pm10", 100.0): "Moderate",
        ("pm10", 150.0): SENSITIVE_GROUPS_CATEGORY,
        ("pm10", 150.01): "Unhealthy",
        ("pm10", 9000.0): "Unhealthy",
        ("PM25", 1.0): None,
        ("o3", 1.0): None,
        (None, 1.0): None,
    }
    check(air.aqi_category, "string double", expected)


def test_guideline_is_exceeded_only_above_threshold(check):
    thresholds = {"pm25": 15.0, "pm10": 45.0, "no2": 25.0, "o3": 100.0}
    at_threshold = {(name, threshold): False for name, threshold in thresholds.items()}
    above_threshold = {
        (name, threshold + 0.01): True for name, threshold in thresholds.items()
    }
    without_guideline = {("co", 9000.0): False, (None, 9000.0): False}
    check(
        air.exceeds_guideline,
        "string double",
        at_threshold | above_threshold | without_guideline,
    )


def test_round_half_up_tolerates_floating_point_error(check):
    expected = {
        math.nextafter(1.005, 0): 1.01,
        1.005: 1.01,
        1.004999: 1.0,
        2.675: 2.68,
        -1.005: -1.01,
        None: None,
    }
    check(lambda value: rounding.round_half_up(value, 2), "double", expected)


def test_percentage_is_null_for_zero_denominator(check):
    check(
        rounding.percentage,
        "bigint bigint",
        {(1, 3): 33.33, (1, 800): 0.13, (0, 0): None},
    )


def test_dates_and_hours_are_in_utc(check):
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 500000, dt.UTC)
    dates = {
        at(seconds=-0.001): day(-1),
        at(): day(),
        before_epoch: before_epoch.date(),
    }
    check(clock.utc_date, "timestamp", dates | {None: None})
    check(clock.utc_hour, "timestamp", {at(23.99): 23, at(24): 0, before_epoch: 23})
    check(clock.hour_start, "timestamp", {at(5.9): at(5), at(6): at(6)})


def test_time_zone_falls_back_to_utc_unless_exact_iana_name(check):
    invalid = dict.fromkeys(
        [None, "", "asia/tokyo", "Asia/Tokyo ", "+09:00", "PST", "Mars"], "UTC"
    )
    check(clock.zone_or_utc, "string", {"Asia/Tokyo": "Asia/Tokyo"} | invalid)


def test_parse_integer_requires_ascii_digits_within_64_bits(check):
    rejected = dict.fromkeys(
        ["12.0", "1e3", "1_000", "x", "", " ", str(2**63), "١٢", None]
    )
    accepted = {"12": 12, " -7 ": -7, "+3": 3, str(2**63 - 1): 2**63 - 1}
    check(text.parse_integer, "string", accepted | rejected)


def test_parse_number_accepts_decimal_notation(spark, check):
    rejected = dict.fromkeys(["3,5", "n/d", "1d", "1f", "0x10", ".", "", "1 2", None])
    accepted = {" 1.5 ": 1.5, "1e3": 1000, ".5": 0.5, "5.": 5, "-inf": -math.inf}
    check(text.parse_number, "string", accepted | rejected)
    assert all(
        map(
            math.isnan,
            evaluate_column_function(
                spark, text.parse_number, "string", ["NaN", "nan"]
            ),
        )
    )


def test_parse_instant_requires_iso_8601_and_defaults_to_utc(check):
    accepted = {
        "2025-03-03T06:00:00Z": at(6),
        "2025-03-03T00:00:00-06:00": at(6),
        "2025-03-03T11:30:00+0530": at(6),
        "2025-03-03T07:00+01": at(6),
        "2025-03-03T06:00:00": at(6),
        "2025-03-03 06:00:00": at(6),
        "20250303T060000Z": at(6),
        "2025-03-03T06:00:00.25": at(6, seconds=0.25),
        "2025-03-03": at(),
    }
    rejected = [
        "2025",
        "2025-02-30T00:00:00Z",
        "2025-03-03T25:00:00Z",
        "03/03/2025",
        "now",
        "",
    ]
    rejected += [
        "2025-0315",
        "202503-15",
        "2025-03-03T06:0000",
        "2025-03-03T0600",
        "20250303T06:00",
    ]
    check(text.parse_instant, "string", accepted | dict.fromkeys(rejected))


def test_csv_lines_are_split_at_unquoted_commas(check):
    expected = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'an "inner" quote, b ': ['an "inner" quote', " b "],
        '"never closed,b': ["never closed,b"],
        f'"{"long, " * 5000}"': ["long, " * 5000],
    }
    check(
        lambda line: transform(text.csv_fields(line), text.csv_unquote),
        "string",
        expected,
    )


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (variant.as_integer, {"12": 12}),
        (variant.as_number, {"12": 12, "12.0": 12, "1e2": 100}),
        (variant.as_boolean, {"true": True}),
    ],
)
def test_variant_readers_return_null_on_type_mismatch(check, reader, accepted):
    values = ['"12"', "12", "12.0", "1e2", "true", "null", "[12]", '{"a": 12}']
    check(
        lambda json_text: reader(parse_json(json_text)),
        "string",
        dict.fromkeys(values) | accepted,
    )


def test_as_text_reads_only_json_strings_and_preserves_unicode(check):
    def get_nested_text(json_text):
        value = variant.get_field(parse_json(json_text), "a.b")
        return variant.as_text(value, variant.get_field_text(json_text, "a.b"))

    cases = dict.fromkeys(["12", "12.0", "1e2", "true", "null", "[12]", '{"a": 12}'])
    cases |= {'"12"': "12", '"µg/m³"': "µg/m³", '"\\u00e1"': "á"}
    expected = {
        f'{{"a": {{"b": {json_text}}}}}': content
        for json_text, content in cases.items()
    }
    check(
        get_nested_text, "string", expected | {'{"a": "{\\"b\\": \\"quoted\\"}"}': None}
    )


def test_great_circle_distance_matches_haversine(spark):
    pairs = [
        (15.0, -105.0, 15.0, -105.0),
        (0.0, 179.9, 0.0, -179.9),
        (10.0, 20.0, -10.0, -160.0),
    ]
    distances = evaluate_column_function(
        spark, geo.great_circle_km, "double double double double", pairs
    )
    assert distances == pytest.approx(
        [haversine_km(pair[:2], pair[2:]) for pair in pairs]
    )
    assert distances == pytest.approx([0, 22.239, 20015.087], abs=1e-3)
