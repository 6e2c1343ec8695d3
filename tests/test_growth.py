"""Scalability tests: nightly jobs must stay fast and their tasks small as the station network grows."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from hazeline import session
from hazeline.operators import lookup, sizing, staging
from hazeline.operators.station_dim import daily_activity, station_dim
from hazeline.plans import incremental, ingest
from hazeline.sources import archive
from hazeline.streaming import nearby
from hazeline.streaming.batches import MicroBatch
from tests import support
from tests.metering import metered
from tests.support import at, make_raw_df, make_reading, settings, collect_tuples

STATIONS, DAYS = 40, 20
HOURS = DAYS * 24
READINGS = STATIONS * HOURS


@pytest.fixture
def raw(spark):
    """Generate synthetic hourly readings, ordered by station."""
    overrides = {
        "location_id": floor(col("id") / HOURS),
        "datetime": timestamp_seconds(
            unix_seconds("datetime") + col("id") % HOURS * 3600
        ),
        "value": pmod(F.hash("id"), 99_991) / 100,
    }
    row_ids = explode(sequence(lit(0), lit(READINGS - 1)))
    return (
        make_raw_df(spark, [make_reading()])
        .withColumn("id", row_ids)
        .withColumns(overrides)
        .drop("id")
    )


@pytest.fixture
def files(spark):
    lines = (support.make_csv_line(hour, at(hour)) for hour in range(24))
    return support.make_files_df(spark, [support.make_archive_file(*lines)])


def test_archive_parser_codegen_stays_below_jit_method_size_limit(spark, files):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with contextlib.redirect_stdout(io.StringIO()) as codegen_output:
            archive.parse_files(files).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())))
        < 8000
    )


@pytest.fixture
def large(monkeypatch):
    """Force the large-input code path for every input."""
    monkeypatch.setattr(session, "SMALL_BYTES", 0)
    monkeypatch.setattr(staging, "_SAMPLE", 1.0)


def test_upsert_balances_tasks_in_single_shuffle(spark, raw, large, monkeypatch):
    stored_df = session.materialize(staging.stage_readings(raw))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", READINGS // DAYS)
    monkeypatch.setattr(sizing, "_USUAL_MOST_TASKS", DAYS)
    merged_df = staging.upsert_corrections(
        stored_df, stored_df.filter("location_id = 1")
    )
    with metered(spark) as metrics:
        assert merged_df.toArrow().num_rows == READINGS
    assert metrics.rows_shuffled == READINGS + HOURS == metrics.largest_task * DAYS
    assert collect_tuples(merged_df.drop("merge_action")) == collect_tuples(
        stored_df.drop("merge_action")
    )


def test_days_missing_from_sample_are_still_staged(raw, monkeypatch):
    expected = collect_tuples(staging.stage_readings(raw))
    monkeypatch.setattr(session, "SMALL_BYTES", 0)
    monkeypatch.setattr(staging, "_SAMPLE", 5 / READINGS)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", READINGS // 8)
    assert collect_tuples(staging.stage_readings(raw.union(raw))) == expected


def assert_staging_matches_rebuild(warehouse):
    rebuilt_df = staging.stage_readings(warehouse.measurements.read()).drop("slice")
    support.assert_same_rows(
        warehouse.staging.read().select(*rebuilt_df.columns), rebuilt_df
    )


@pytest.fixture
def late(spark):
    """Return newer, stale and invalid corrections, new series and a row with a null timestamp."""
    rows = [make_reading(1.5, at(days=n), ingested_at=at(days=90)) for n in range(DAYS)]
    rows += [
        make_reading(2.5, at(1), ingested_at=at()),
        make_reading(-1.0, at(2), ingested_at=at(days=90)),
    ]
    rows += [
        make_reading(parameter=None),
        make_reading(location_id=99),
        make_reading(time=None),
    ]
    return make_raw_df(spark, rows)


def test_late_readings_are_staged_without_shuffling_full_days(
    spark, warehouse, raw, late, large
):
    ingest.import_raw_readings(warehouse, raw)
    incremental.restage_changed_days(warehouse)
    for _ in range(2):
        ingest.append_raw_readings(warehouse, late)
        with metered(spark) as metrics:
            assert incremental.restage_changed_days(warehouse) == READINGS + 2
        assert metrics.rows_shuffled < READINGS / 4
        assert_staging_matches_rebuild(warehouse)
    assert incremental.restage_changed_days(warehouse) == 0


def test_days_with_other_changes_or_many_late_series_are_fully_restaged(
    spark, warehouse, raw, late, files, large, monkeypatch
):
    monkeypatch.setattr(incremental, "LATE_SERIES_DAYS", DAYS // 2)
    ingest.import_raw_readings(warehouse, raw)
    incremental.restage_changed_days(warehouse)
    incremental.merge_archive(
        warehouse, files, support.make_stations_df(spark, [support.station(1)])
    )
    ingest.append_raw_readings(warehouse, late)
    incremental.restage_changed_days(warehouse)
    assert_staging_matches_rebuild(warehouse)


def test_backfill_parses_files_with_multiple_tasks_per_core(
    spark, warehouse, files, large, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    part_files = []
    copy_ids_df = spark.range(4 * cores, numPartitions=4 * cores)
    replicated_df = session.materialize(copy_ids_df.crossJoin(broadcast(files)))

    def capture_part_files(_warehouse, lines, _load_no):
        part_files.extend(lines.inputFiles())

    monkeypatch.setattr(ingest, "quarantine_lines", capture_part_files)
    stations_df = support.make_stations_df(spark, [support.station(1)])
    report = ingest.backfill(
        warehouse, replicated_df.drop("id"), broadcast(stations_df)
    )
    assert report.rows_loaded == 4 * cores * 24
    assert len(part_files) >= 2 * cores
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_dedup_repartition_shuffles_fewer_bytes_than_plain_repartition(spark, raw):
    valid_df = staging.filter_valid_readings(raw)
    repartitioned_df = staging.repartition_for_dedup(valid_df)
    baseline_df = session.materialize(repartitioned_df).select(
        *valid_df.columns, "measurement_date", "odd_part"
    )
    shuffle_bytes = []
    for df in (
        repartitioned_df,
        baseline_df.repartition(*staging.DEDUP_GROUP_KEY[:-1]),
    ):
        with metered(spark) as metrics:
            assert df.toArrow().num_rows == READINGS
        shuffle_bytes.append(metrics.bytes_shuffled)
    assert shuffle_bytes[0] < 0.95 * shuffle_bytes[1]
    assert all(file.endswith(".zstd.parquet") for file in baseline_df.inputFiles())


def test_ingest_and_staging_shuffle_fewer_bytes_than_plain_repartition(
    spark, warehouse, raw
):
    with metered(spark) as baseline_metrics:
        raw.repartition(warehouse.measurements.layout.day()).toArrow()
    with metered(spark) as ingest_metrics:
        ingest.append_raw_readings(warehouse, raw)
    with metered(spark) as staging_metrics:
        warehouse.staging.replace(staging.stage_readings(raw))
    assert (
        max(ingest_metrics.bytes_shuffled, staging_metrics.bytes_shuffled)
        < baseline_metrics.bytes_shuffled
    )


def test_station_dim_aggregates_days_before_shuffle(spark, raw):
    activity_df = session.materialize(
        daily_activity(staging.stage_readings(raw)).coalesce(1)
    )
    dim_df = station_dim(
        activity_df, support.make_stations_df(spark, [support.station(1)])
    )
    with metered(spark) as metrics:
        assert (
            collect_tuples(dim_df, "active_days", "parameters_observed")
            == [(DAYS, 1)] * STATIONS
        )
    assert metrics.rows_shuffled < 2 * STATIONS


def test_refreshing_many_stations_does_not_shuffle_daily_rows(
    spark, warehouse, raw, request
):
    ingest.import_raw_readings(warehouse, raw)
    incremental.restage_changed_days(warehouse)
    incremental.refresh_station_days(warehouse)
    stations_df = support.make_stations_df(spark, [support.station(1)])
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.minPartitionNum"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), metered(
        spark
    ) as metrics:
        assert incremental.refresh_station_dim(warehouse, stations_df) == STATIONS
    assert metrics.rows_shuffled < STATIONS * DAYS / 2


def test_reads_for_many_late_stations_are_filtered_before_join(
    warehouse, raw, large, monkeypatch
):
    monkeypatch.setattr(nearby, "LISTED_STATIONS", 1)
    table = warehouse.staging
    table.replace(staging.stage_readings(raw))
    requested_df = table.read().filter("location_id < 2 AND measurement_hour = 0")
    assert nearby.read_station_days(table, requested_df).count() == 2 * HOURS
    assert (
        nearby.read_station_hours(table, requested_df, "measurement_datetime").count()
        == 2 * DAYS
    )


@pytest.mark.parametrize("words", [64, lookup.SIEVE_WORDS])
def test_bulk_update_avoids_shuffling_unchanged_readings(
    spark, warehouse, raw, large, monkeypatch, words
):
    monkeypatch.setattr(lookup, "SIEVE_WORDS", words)
    table = warehouse.staging
    key_columns = ["location_id", "parameter", "measurement_datetime"]
    table.replace(staging.stage_readings(raw))
    old_df, unchanged_df = (
        table.read().filter(f"location_id {operator} 1") for operator in ("=", "!=")
    )
    new_df = old_df.withColumn("value", lit(0.5))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), metered(
        spark
    ) as metrics:
        MicroBatch(new_df, "stream", 0).exchange(table, key_columns, old_df, new_df)
    assert metrics.rows_shuffled < READINGS / 2
    support.assert_same_rows(table.read(), unchanged_df.union(new_df))
