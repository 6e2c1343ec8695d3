"""Report tests for ties, boundaries and empty cases, using data small enough to verify by hand."""

import math
import random

import pytest

from hazeline import schemas
from hazeline.queries.audits import approx_active_sensors
from hazeline.reports import analyst, dashboard, maps, register, stations
from hazeline.reports.dashboard import Selection
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_fact,
    make_facts_df,
    make_df,
    haversine_km,
    write_landing_tables,
    make_invalid_readings,
    make_reading,
    collect_dicts,
    make_staged_df,
    station,
    make_stations_df,
    collect_tuples,
)


@pytest.fixture
def facts(spark):
    levels = {"alba": [10, 30], "Zafra": [20, 20], "Ébano": [5, 50, 5]}
    rows = [
        make_fact(city, n, float(level))
        for city in levels
        for n, level in enumerate(levels[city])
    ]
    return make_facts_df(
        spark,
        [*rows, make_fact("Coarse", 0, 99.0, "pm10"), make_fact("Odd", 0, 99.0, None)],
    )


@pytest.fixture
def station_dim(spark):
    return make_df(
        spark, schemas.STATION_DIM, [{"location_id": n, "city": "alba"} for n in (1, 2)]
    )


def test_worst_cities_breaks_ties_by_code_point(facts):
    ranking_df = dashboard.worst_cities(facts, count=2)
    assert collect_tuples(ranking_df, "city_rank", "city", "mean_value") == [
        (1, "Zafra", 20),
        (2, "alba", 20),
    ]


def test_daily_trend_is_filtered_by_selection_and_sorted(facts):
    trend_df = dashboard.daily_trend(facts, Selection(last=day(1)), count=2)
    assert [
        (row["city"], row["measurement_date"]) for row in collect_dicts(trend_df)
    ] == [
        (city, day(day_offset)) for city in ("Ébano", "Zafra") for day_offset in (0, 1)
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), (2, 3, 57.14)),
        (Selection(first=day(2), last=day(2)), (2, 1, 0.0)),
        (Selection("o3"), (2, 0, None)),
    ],
)
def test_scorecard_filters_cities_but_not_stations(
    facts, station_dim, selection, expected
):
    assert collect_tuples(dashboard.kpi_scorecard(facts, station_dim, selection)) == [
        expected
    ]


def test_compare_cities_requires_data_for_both_cities(facts):
    comparison_df = analyst.compare_cities(facts, "alba", "Ébano")
    assert collect_tuples(comparison_df) == [
        (day(0), 10, 5),
        (day(1), 30, 50),
        (day(2), None, 5),
    ]
    assert collect_tuples(analyst.compare_cities(facts, "alba", "Coarse")) == []


def test_adhoc_query_can_join_marts_by_table_name(spark, facts, station_dim):
    query = """
        WITH bad AS (SELECT * FROM fct_city_daily_aqi WHERE city_avg_value > :level)
        SELECT location_id, '{braces}' FROM bad JOIN dim_stations USING (city) -- a remark
        ORDER BY location_id LIMIT 1;
    """
    assert collect_tuples(
        analyst.run_adhoc_query(query, facts, station_dim, {"level": 25})
    ) == [(1, "{braces}")]
    assert not spark.catalog.tableExists("dim_stations")


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE dim_stations",
        "INSERT INTO dim_stations SELECT * FROM dim_stations",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; DROP TABLE dim_stations",
        "FROM dim_stations INSERT INTO copy SELECT *",
        "SELECT 1) INSERT INTO dim_stations (SELECT 1",
    ],
)
def test_adhoc_query_is_read_only(facts, station_dim, statement):
    with pytest.raises(ValueError, match="read-only"):
        analyst.run_adhoc_query(statement, facts, station_dim)


def test_rolling_means_use_guideline_averaging_period(spark):
    rng = random.Random(10)
    readings = []
    expected = []
    for parameter, window_hours, min_hours in [("pm25", 24, 18), ("o3", 8, 6)]:
        levels = {
            hour: rng.uniform(0, 200) for hour in range(100) if rng.random() < 0.75
        }
        for hour, level in levels.items():
            window_values = [
                levels[h]
                for h in range(hour - window_hours + 1, hour + 1)
                if h in levels
            ]
            mean = (
                sum(window_values) / len(window_values)
                if len(window_values) >= min_hours
                else None
            )
            readings.append(make_reading(level, at(hour + 0.5), parameter=parameter))
            expected.append((parameter, at(hour), len(window_values), mean))
    means_df = stations.rolling_guideline_means(
        make_staged_df(spark, readings + make_invalid_readings())
    )
    columns = "parameter", "hour_start", "hours_present", "rolling_mean"
    assert_same_rows(means_df.select(*columns), expected)


def test_nowcast_weights_recent_values_and_requires_two_of_last_three_hours(spark):
    series = {
        1: {0: 40, 1: 10, 3: 100, 6: 5},
        2: {0: 8, 2: 10},
        3: {0: 99, 11: 0, 12: 0},
    }
    rows = [
        make_reading(v, at(h), location_id=n)
        for n in series
        for h, v in series[n].items()
    ]
    nowcasts_df = stations.nowcasts(make_staged_df(spark, rows))
    assert collect_tuples(
        nowcasts_df, "location_id", "hour_start", "nowcast", "aqi_category"
    ) == [
        (1, at(1), 20, "Moderate"),
        (
            1,
            at(3),
            round((100 + 10 / 4 + 40 / 8) / (1 + 1 / 4 + 1 / 8), 2),
            "Unhealthy",
        ),
        (2, at(2), round((10 + 8 * 0.8**2) / (1 + 0.8**2), 2), "Good"),
        (3, at(12), 0, "Good"),
    ]


def test_interpolates_gaps_of_up_to_three_hours(spark):
    staged_df = make_staged_df(
        spark, [make_reading(2.0 * hour, at(hour)) for hour in (0, 4, 9)]
    )
    assert collect_tuples(
        stations.interpolate_hourly_gaps(staged_df),
        "hour_start",
        "hourly_value",
        "filled",
    ) == [(at(hour), 2 * hour, 0 < hour < 4) for hour in (0, 1, 2, 3, 4, 9)]


def test_declared_parameters_must_be_a_json_array_of_strings(spark):
    declarations = [
        '["pm25", "pm25", "o₃"]',
        '["pm25", 5]',
        '["pm25", null]',
        '["pm25"] x',
        '"pm25"',
    ]
    station_rows = [
        station(location_id, parameters=text)
        for location_id, text in enumerate(declarations, 1)
    ]
    staged_df = make_staged_df(
        spark, [make_reading(location_id=location_id) for location_id in (1, 2, 9)]
    )
    audit_df = register.audit_declared_parameters(
        staged_df, make_stations_df(spark, station_rows)
    )
    assert collect_tuples(
        audit_df, "location_id", "parameter", "status", "declared_sensors"
    ) == [
        (1, "o₃", "silent", 1),
        (1, "pm25", "ok", 2),
        (2, "pm25", "undeclared", 0),
        (9, "pm25", "unlisted_station", 0),
    ]


def test_registered_positions_are_validated_against_readings(spark):
    latitudes = {
        1: [15.0, 15.002],
        2: [15.0, 15.003],
        3: [16.0, None],
        4: [-999.0],
        5: [16.0],
    }
    rows = [
        make_reading(time=at(hour), location_id=n, lat=latitude)
        for n in latitudes
        for hour, latitude in enumerate(latitudes[n])
    ]
    stations_df = make_stations_df(
        spark, [station(n, is_mobile=n == 5 or None) for n in latitudes]
    )
    audit_df = register.audit_station_positions(
        make_staged_df(spark, rows), stations_df
    )
    statuses = ["in_place", "wanders", "misplaced", "unverifiable", "mobile"]
    assert collect_tuples(audit_df, "location_id", "status") == list(
        enumerate(statuses, 1)
    )


def test_city_name_matching_ignores_case_accents_and_spaces(spark):
    spellings = ["León", "León", "Leo\u0301n", "LEON ", "Leon\t", "", " ", None]
    stations_df = make_stations_df(
        spark, [station(n, name) for n, name in enumerate(spellings)]
    )
    assert collect_tuples(register.city_name_variants(stations_df)) == [
        ("LEON ", "leon", 1, "León"),
        ("Leo\u0301n", "leon", 1, "León"),
        ("León", "leon", 2, "León"),
    ]


@pytest.mark.parametrize(
    "position", [(0.05, 179.95), (70.0, -180.0), (89.7, 3.0), (-89.9, 3.0)]
)
def test_pollution_surface_handles_antimeridian_and_poles(spark, position):
    stations_df = make_stations_df(
        spark, [station(latitude=position[0], longitude=position[1])]
    )
    surface_df = maps.pollution_surface(
        make_staged_df(spark, [make_reading()]), stations_df
    )
    latitudes = [row / 8 for row in range(-719, 720) if abs(row / 8 - position[0]) < 1]
    nodes = [
        (latitude, column / 8)
        for latitude in latitudes
        for column in range(-1440, 1440)
    ]
    nodes_within_radius = [node for node in nodes if haversine_km(node, position) <= 25]
    assert collect_tuples(surface_df, "node_lat", "node_lon") == nodes_within_radius


def test_smog_events_connect_nearby_cities_on_same_day_only(spark):
    latitudes = {"A": 0.0, "B": 0.4, "C": 0.8, "D": None}
    smog_days = [("B", 0), ("B", 1), ("C", 1), ("C", 2), ("A", 2), ("D", 1), ("D", 2)]
    rows = [
        make_fact(c, n, 51.0 + n, city_latitude=latitudes[c], city_longitude=0.0)
        for c, n in smog_days
    ]
    rows.append(make_fact("B", 2, 50.0, city_latitude=0.4, city_longitude=0.0))
    assert collect_tuples(maps.smog_events(make_facts_df(spark, rows))) == [
        (day(0), "B", day(2), 2, 4, 53),
        (day(1), "D", day(2), 1, 2, 53),
        (day(2), "A", day(2), 1, 1, 53),
    ]


def test_approx_active_sensors_is_close_to_exact_distinct_counts(spark, tmp_path):
    sensors_by_day = {
        0: range(50_000),
        1: range(40_000, 60_000),
        7: range(3),
        8: range(1),
        20: range(9),
    }
    rows = [
        make_reading(
            time=at(days=day_offset), sensors_id=2**40 + sensor, location_id=sensor // 2
        )
        for day_offset in sensors_by_day
        for sensor in sensors_by_day[day_offset]
    ]
    invalid_rows = [make_reading(math.nan, at(days=3)), make_reading(time=None)]
    folder = write_landing_tables(tmp_path, raw_measurements=rows + invalid_rows)
    estimates = collect_dicts(approx_active_sensors(spark, folder))

    assert len(estimates) == len(sensors_by_day)
    for row in estimates:
        day_offset = (row["measurement_date"] - day()).days
        weekly_sensors = set().union(
            *(sensors_by_day.get(day_offset - lag, ()) for lag in range(7))
        )
        assert row["valid_rows"] == len(sensors_by_day[day_offset])
        for period, ids in {
            "day": sensors_by_day[day_offset],
            "week": weekly_sensors,
        }.items():
            exact = [len(ids), len({sensor // 2 for sensor in ids})]
            estimated = [row[f"sensors_{period}"], row[f"stations_{period}"]]
            assert estimated == pytest.approx(exact, rel=0.03)
