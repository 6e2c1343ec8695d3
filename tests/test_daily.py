import pytest

from hazeline import schemas
from hazeline.operators.city_facts import city_facts
from hazeline.operators.staging import stage_readings
from hazeline.operators.station_dim import daily_activity, station_dim
from hazeline.plans import incremental, ingest, transform
from hazeline.plans.daily import Mode, preview_city_facts, run_daily
from hazeline.sources.archive import DayRange
from tests.support import (
    make_archive_file,
    assert_same_rows,
    at,
    make_csv_line,
    day,
    make_files_df,
    make_page,
    make_pages_df,
    make_raw_df,
    make_reading,
    stopped_before_changing,
    collect_tuples,
)

WINDOW = DayRange(day(1), day(2))


@pytest.fixture(autouse=True)
def earlier_readings(spark, warehouse):
    rows = [make_reading(10.0, at(days=day_offset)) for day_offset in range(3)] + [
        make_reading(None, None)
    ]
    ingest.import_raw_readings(warehouse, make_raw_df(spark, rows))


def make_inputs(spark, city, *daily_values):
    """Build an API page for a station in ``city`` and one archive file per value, from day 1."""
    files = [
        make_archive_file(make_csv_line(v, at(days=n)), number=n)
        for n, v in enumerate(daily_values, 1)
    ]
    pages = [make_page(1, {"id": 1, "name": "Plaza", "locality": city})]
    return make_pages_df(spark, pages), make_files_df(spark, files)


def levels(warehouse):
    return collect_tuples(
        warehouse.city_daily.read(), "city", "measurement_date", "city_avg_value"
    )


def test_interrupted_run_skips_downstream_steps_and_resumes(spark, warehouse):
    pages_df, files_df = make_inputs(spark, "Alba", 20)
    preview_df = preview_city_facts(
        warehouse.measurements.read(), pages_df, files_df, WINDOW, at(days=50)
    )
    with stopped_before_changing(warehouse.staging):
        run_daily(warehouse, pages_df, files_df, WINDOW)
    assert not warehouse.city_daily.exists() and not warehouse.station_dim.exists()

    outcomes = run_daily(warehouse, pages_df, files_df, WINDOW)
    assert [(step.step, step.outcome, step.rows) for step in outcomes] == [
        ("locations", "kept", 1),
        ("measurements", "kept", 1),
        ("staging", "built", 2),
        ("city_daily", "built", 2),
        ("station_dim", "built", 1),
    ]
    assert levels(warehouse) == [("Alba", day(0), 10), ("Alba", day(1), 20)]
    assert_same_rows(preview_df, warehouse.city_daily.read())

    check_results_df = warehouse.check_results()
    assert check_results_df.count() == 17
    failed_checks_df = check_results_df.filter("NOT passed")
    assert collect_tuples(failed_checks_df, "asset", "column_name") == [
        ("measurements", "value")
    ]


def test_incremental_run_restages_only_its_window_but_renames_cities_for_all_days(
    spark, warehouse
):
    run_daily(
        warehouse, *make_inputs(spark, "Alba", 20, 30), WINDOW, mode=Mode.INCREMENTAL
    )
    original_files = warehouse.staging.read([day(0)]).inputFiles()

    outcomes = run_daily(
        warehouse, *make_inputs(spark, "Brisa", 25), WINDOW, mode=Mode.INCREMENTAL
    )
    assert {step.outcome for step in outcomes} == {"built"}
    assert warehouse.staging.read([day(0)]).inputFiles() == original_files
    assert levels(warehouse) == [("Brisa", day(0), 10), ("Brisa", day(1), 25)]
    assert collect_tuples(warehouse.station_dim.read(), "city", "total_readings") == [
        ("Brisa", 2)
    ]


def test_fact_partitions_outside_window_are_not_rewritten_when_stations_are_unchanged(
    spark, warehouse
):
    run_daily(
        warehouse, *make_inputs(spark, "Alba", 20, 30), WINDOW, mode=Mode.INCREMENTAL
    )
    original_dirs = warehouse.city_daily.folders([day(0)])
    run_daily(
        warehouse,
        *make_inputs(spark, "Alba", 25),
        WINDOW,
        mode=Mode.INCREMENTAL,
        lossless=True
    )
    assert warehouse.city_daily.folders([day(0)]) == original_dirs
    assert levels(warehouse) == [
        ("Alba", day(0), 10),
        ("Alba", day(1), 25),
        ("Alba", day(2), 30),
    ]


def test_incremental_results_match_full_rebuild_after_mixed_jobs(spark, warehouse):
    pages_df, daily_files_df = make_inputs(spark, "Alba", 20, 30)

    def make_archive_df(day_offset, *hourly_values):
        lines = (
            make_csv_line(value, at(hour, day_offset))
            for hour, value in enumerate(hourly_values)
        )
        return make_files_df(spark, [make_archive_file(*lines, number=day_offset)])

    def refresh():
        incremental.refresh_city_facts(warehouse, warehouse.stations())
        incremental.refresh_station_dim(warehouse, warehouse.stations())

    def assert_matches_full_rebuild(expected):
        staged_df = stage_readings(warehouse.measurements.read())
        stations_df = warehouse.stations()
        assert_same_rows(
            *(
                df.select(*schemas.STAGING)
                for df in (warehouse.staging.read(), staged_df)
            )
        )
        assert_same_rows(
            warehouse.city_daily.read(), city_facts(staged_df, stations_df)
        )
        assert_same_rows(
            warehouse.station_dim.read(),
            station_dim(daily_activity(staged_df), stations_df),
        )
        assert levels(warehouse) == [
            ("Alba", day(n), avg_value) for n, avg_value in expected.items()
        ]

    ingest.load_stations(warehouse, pages_df)
    ingest.backfill(warehouse, make_archive_df(5, 10, 900), warehouse.stations())
    refresh()
    assert_matches_full_rebuild({0: 10, 1: 10, 2: 10, 5: 455})

    ingest.reload_window(
        warehouse,
        make_archive_df(5, 10),
        warehouse.stations(),
        DayRange(day(5), day(5)),
    )
    refresh()
    assert_matches_full_rebuild({0: 10, 1: 10, 2: 10, 5: 10})

    incremental.merge_archive(
        warehouse,
        make_archive_df(0, 99).union(make_archive_df(7, 99)),
        warehouse.stations(),
    )
    ingest.withdraw_days(warehouse, DayRange(day(5), day(5)))
    run_daily(warehouse, pages_df, daily_files_df, WINDOW, mode=Mode.INCREMENTAL)
    assert_matches_full_rebuild({0: 10, 1: 20, 2: 30})

    ingest.backfill(warehouse, make_archive_df(5, 12), warehouse.stations())
    ingest.withdraw_days(warehouse, DayRange(day(0), day(2)))
    refresh()
    assert_matches_full_rebuild({5: 12})

    transform.build_city_facts(warehouse, warehouse.stations())
    transform.build_station_dim(warehouse, warehouse.stations())
    ingest.withdraw_days(warehouse, DayRange(day(5), day(5)))
    refresh()
    assert_matches_full_rebuild({})
