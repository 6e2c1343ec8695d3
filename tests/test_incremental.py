"""Incremental updates must match a full rebuild without rewriting a table's unaffected files."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hazeline import schemas
from hazeline.operators.city_facts import city_facts
from hazeline.operators.staging import stage_readings
from hazeline.operators.station_dim import daily_activity, station_dim
from hazeline.plans import incremental, ingest, transform
from hazeline.plans.incremental import ArchiveMergeResult
from hazeline.sources.archive import DayRange
from tests.support import (
    make_archive_file,
    assert_same_rows,
    at,
    make_csv_line,
    day,
    make_files_df,
    make_df,
    make_raw_df,
    make_reading,
    station,
    make_stations_df,
    stopped_before_changing,
    collect_tuples,
)

CUTOFF = at(days=45)


@pytest.fixture
def stations(spark):
    return make_stations_df(spark, [station(1), station(2), station(3, "Brisa")])


@pytest.fixture
def raw(spark):
    """Return two loads; the second has a duplicate, a correction, a late reading and a new station."""
    first_load = [
        make_reading(10.0, at(days=day_offset)) for day_offset in (0, 1, 3)
    ] + [make_reading(location_id=2)]
    second_load = [
        make_reading(10.0, at(days=1)),
        make_reading(30.0, at(days=3)),
        make_reading(20.0, at(days=2)),
    ]
    second_load += [
        make_reading(5.0, at(days=3), location_id=3, parameter=None),
        make_reading(-1.0, at(days=1)),
    ]
    return make_raw_df(
        spark, first_load + [row | {"ingested_at": CUTOFF} for row in second_load]
    )


def load(warehouse, raw, new):
    ingest.append_raw_readings(
        warehouse, raw.filter((raw.ingested_at >= CUTOFF) == new)
    )


def test_city_facts_refresh_matches_full_rebuild(warehouse, raw, stations):
    table = warehouse.city_daily
    load(warehouse, raw, new=False)
    incremental.refresh_city_facts(warehouse, stations)
    assert collect_tuples(table.read(), "city_avg_value") == [(10,)] * 3
    files_before = table.read([day(0)]).inputFiles()

    load(warehouse, raw, new=True)
    with stopped_before_changing(table):
        incremental.refresh_city_facts(warehouse, stations)
    for _ in range(2):
        incremental.refresh_city_facts(warehouse, stations)
    assert_same_rows(table.read(), city_facts(stage_readings(raw), stations))
    assert table.read([day(0)]).inputFiles() == files_before
    assert table.marks()[incremental.CURRENT_THROUGH_MARK] == CUTOFF.isoformat()


def test_station_dim_refresh_matches_full_rebuild(warehouse, raw, stations):
    table = warehouse.station_dim
    load(warehouse, raw, new=False)
    incremental.refresh_station_dim(warehouse, stations)
    assert collect_tuples(table.read(), "location_id", "reliability_tier") == [
        (1, "Medium"),
        (2, "High"),
    ]

    load(warehouse, raw, new=True)
    with stopped_before_changing(table):
        incremental.refresh_station_dim(warehouse, stations)
    for _ in range(2):
        incremental.refresh_station_dim(warehouse, stations)
    assert_same_rows(
        table.read(), station_dim(daily_activity(stage_readings(raw)), stations)
    )


def test_station_city_change_recomputes_only_affected_days(
    spark, warehouse, raw, stations
):
    table = warehouse.city_daily
    ingest.import_raw_readings(warehouse, raw)
    incremental.refresh_city_facts(warehouse, stations)
    folders_before = table.folders([day(1), day(2), day(3)])

    updated_stations_df = make_stations_df(
        spark, [station(1), station(2, "Brisa"), station(3, "Brisa")]
    )
    incremental.refresh_city_facts(warehouse, updated_stations_df)
    assert_same_rows(table.read(), city_facts(stage_readings(raw), updated_stations_df))
    assert table.folders([day(1), day(2), day(3)]) == folders_before


def test_quality_checks_rescan_only_changed_days(spark, warehouse):
    def count_violations():
        warehouse.verify("measurements")
        return dict(
            collect_tuples(warehouse.check_results(), "column_name", "violations")
        )["value"]

    table = warehouse.measurements
    rows = [
        make_reading(None, timestamp) for timestamp in (None, at(), at(), at(days=1))
    ]
    ingest.import_raw_readings(warehouse, make_raw_df(spark, rows))
    assert count_violations() == 4

    # Corrupt this day's file so that any attempt to rescan it fails.
    (file,) = table.read([day(0)]).inputFiles()
    Path(urlparse(file).path).write_bytes(b"ruined")
    ingest.withdraw_days(warehouse, DayRange(day(1), day(1)))
    ingest.append_raw_readings(
        warehouse, make_raw_df(spark, [make_reading(None, None)] * 3)
    )
    assert count_violations() == 6


def test_archive_merge_is_idempotent(spark, warehouse, stations):
    existing_rows = [make_reading(10.0, at(hours)) for hours in (0, 24, 25, 26)]
    transform.build_staging(warehouse, make_raw_df(spark, existing_rows))
    files_before = warehouse.staging.read([day(0)]).inputFiles()
    lines = (
        make_csv_line(10, at(25)),
        make_csv_line(11, at(26)),
        make_csv_line(12, at(48)),
        make_csv_line(-1, at(0)),
    )
    files_df = make_files_df(spark, [make_archive_file(*lines)])

    for expected in (
        ArchiveMergeResult(inserted=1, updated=1, confirmed=1),
        ArchiveMergeResult(confirmed=3),
    ):
        assert incremental.merge_archive(warehouse, files_df, stations) == expected
        assert collect_tuples(warehouse.staging.read(), "value") == [
            (10,),
            (10,),
            (10,),
            (11,),
            (12,),
        ]
    assert warehouse.staging.read([day(0)]).inputFiles() == files_before


def test_compaction_deduplicates_rows_differing_only_in_consumed_at(spark, warehouse):
    nan_row = {"value": math.nan}
    valid_row = {
        "location_id": 1,
        "value": 5.0,
        "datetime_utc": at(),
        "produced_at": at(1),
    }
    rows = [
        row | {"consumed_at": at(hours)}
        for row in (nan_row, valid_row)
        for hours in (4, 3, 3)
    ]
    rows.append(valid_row | {"produced_at": at(2), "consumed_at": at(5)})
    ingest.import_stream_readings(
        warehouse, make_df(spark, schemas.STREAM_READINGS, rows)
    )

    for _ in range(2):
        incremental.compact_stream_table(warehouse)
    compacted_df = warehouse.measurements_stream.read()
    assert collect_tuples(compacted_df, "produced_at", "consumed_at", "copies") == [
        (None, at(3), 3),
        (at(1), at(3), 3),
        (at(2), at(5), 1),
    ]
    assert len(compacted_df.inputFiles()) == 2


def test_station_history_keeps_every_version(spark, warehouse):
    def merge_snapshot(day_offset, cities):
        snapshot = [station(location_id, city) for location_id, city in cities.items()]
        incremental.merge_station_history(
            warehouse, make_stations_df(spark, snapshot), day(day_offset)
        )
        columns = "location_id", "valid_from", "valid_to", "change_kind", "locality"
        return collect_tuples(warehouse.station_history.read(), *columns)

    merge_snapshot(0, {1: None, 2: "Alba", 3: "Alba"})
    expected_history = [
        (1, day(0), None, "unchanged", None),
        (2, day(0), day(2), "superseded", "Alba"),
        (2, day(2), None, "changed", None),
        (3, day(0), day(2), "removed", "Alba"),
        (4, day(2), None, "added", "Alba"),
    ]
    assert merge_snapshot(2, {1: None, 2: None, 4: "Alba"}) == expected_history
    assert merge_snapshot(2, {1: None, 2: None, 4: "Alba"}) == expected_history
    assert (3, day(5), None, "added", "Brisa") in merge_snapshot(5, {3: "Brisa"})
    with pytest.raises(ValueError, match="later than"):
        merge_snapshot(4, {})
