import datetime as dt

from hazeline import schemas
from hazeline.operators.city_facts import (
    city_facts,
    with_local_time,
    station_day_totals,
)
from hazeline.operators.station_dim import daily_activity, station_dim
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_reading,
    collect_dicts,
    make_staged_df,
    station,
    make_stations_df,
    collect_tuples,
)


def build_city_facts(spark, readings, stations):
    return city_facts(
        make_staged_df(spark, readings), make_stations_df(spark, stations)
    )


def test_city_mean_weights_sites_equally(spark):
    frequent_readings = [make_reading(10.0, at(quarter / 4)) for quarter in range(24)]
    mobile_readings = [
        make_reading(20.0, at(0), location_id=2, lat=16.0, lon=-104.0),
        make_reading(60.0, at(1), location_id=2, lat=None, lon=None),
    ]
    facts_df = build_city_facts(
        spark, frequent_readings + mobile_readings, [station(1), station(2)]
    )
    assert dict(facts_df.dtypes) == schemas.CITY_FACTS
    assert collect_dicts(facts_df) == [
        {
            "city": "Alba",
            "measurement_date": day(),
            "parameter": "pm25",
            "city_avg_value": 30.0,
            "city_max_value": 60.0,
            "city_min_value": 10.0,
            "station_count": 2,
            "total_readings": 26,
            "avg_coverage_pct": 11.1,
            "city_latitude": 15.5,
            "city_longitude": -104.5,
            "aqi_category": "Unhealthy for Sensitive Groups",
            "exceeds_who_guideline": True,
        }
    ]


def test_aqi_category_and_exceedance_flag_use_rounded_mean(spark):
    facts_df = build_city_facts(
        spark, [make_reading(15.004), make_reading(15.005, at(days=1))], [station()]
    )
    assert collect_tuples(
        facts_df, "city_avg_value", "aqi_category", "exceeds_who_guideline"
    ) == [
        (15.0, "Good", False),
        (15.01, "Moderate", True),
    ]


def test_city_facts_drop_only_readings_with_null_city(spark):
    readings = [
        make_reading(location_id=location_id, parameter=None, lat=None)
        for location_id in range(1, 6)
    ]
    stations = [
        station(1, "Alba"),
        station(2, "alba"),
        station(3, ""),
        station(4, None),
    ]
    facts_df = build_city_facts(spark, readings, stations)
    assert collect_tuples(facts_df, "city", "parameter", "city_latitude") == [
        (city, None, None) for city in ("", "Alba", "alba")
    ]


def test_local_time_handles_daylight_saving(spark):
    dst_start = dt.datetime(2025, 3, 9, 7, tzinfo=dt.UTC)
    timestamps = [dst_start + dt.timedelta(hours=hours) for hours in (-3, -1, 0)]
    readings = [make_reading(time=timestamp) for timestamp in timestamps]
    readings += [
        make_reading(time=timestamps[0], location_id=location_id)
        for location_id in (2, 3)
    ]
    stations = [station(1, timezone="America/New_York"), station(2, timezone="-05:00")]
    local_time_df = with_local_time(
        make_staged_df(spark, readings), make_stations_df(spark, stations)
    )
    saturday, sunday = day(5), day(6)
    assert collect_tuples(
        local_time_df, "location_id", "measurement_date", "measurement_hour"
    ) == [
        (1, saturday, 23),
        (1, sunday, 1),
        (1, sunday, 3),
        (2, sunday, 4),
        (3, sunday, 4),
    ]


def test_reliability_tier_uses_unrounded_uptime(spark):
    activity_by_station = {
        1: (1, 1),
        2: (9, 10),
        3: (1799, 1999),
        4: (7, 10),
        5: (2, 3),
    }
    readings = [
        make_reading(time=at(days=day_offset), location_id=location_id)
        for location_id, (active_days, total_days) in activity_by_station.items()
        for day_offset in [*range(active_days - 1), total_days - 1]
    ]
    dim_df = station_dim(
        daily_activity(make_staged_df(spark, readings)), make_stations_df(spark, [])
    )
    assert collect_tuples(dim_df, "location_id", "uptime_pct", "reliability_tier") == [
        (1, 100.0, "High"),
        (2, 90.0, "High"),
        (3, 90.0, "Medium"),
        (4, 70.0, "Medium"),
        (5, 66.7, "Low"),
    ]


def test_station_dim_contains_exactly_the_stations_with_readings(spark):
    readings = [make_reading(parameter=name) for name in ("pm25", "PM25", None)]
    readings += [make_reading(time=at(days=3)), make_reading(location_id=3)]
    staged_df = make_staged_df(spark, readings)
    stations_df = make_stations_df(spark, [station(1), station(2)])
    station_attrs = ("Station 1", "Alba", 15.0, -105.0, '["pm25"]', 1)
    expected = [
        (1, *station_attrs, day(0), day(3), 2, 2, 4, 4, 50.0, "Low"),
        (3, *[None] * len(station_attrs), day(0), day(0), 1, 1, 1, 1, 100.0, "High"),
    ]
    for aggregate in (daily_activity, station_day_totals):
        dim_df = station_dim(aggregate(staged_df), stations_df)
        assert dict(dim_df.dtypes) == schemas.STATION_DIM
        assert_same_rows(dim_df, expected)
