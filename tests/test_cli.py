"""End-to-end CLI tests, from gzipped files and JSON pages to query results. Input is synthetic."""

import gzip
from collections import Counter

import pytest

from hazeline import cli, schemas
from tests.support import (
    make_api_record,
    make_archive_file,
    write_stream_file,
    at,
    make_csv_line,
    day,
    make_message,
    make_page,
    make_poll,
    make_reading,
    collect_tuples,
)


@pytest.fixture
def hazeline(warehouse, tmp_path):
    """Return a CLI runner for the test warehouse. ``@name`` expands to ``tmp_path / name``."""

    def run_command(command, *args):
        resolved_args = [
            str(tmp_path / arg[1:]) if arg.startswith("@") else arg
            for arg in map(str, args)
        ]
        return cli.main([command, warehouse.root, *resolved_args])

    return run_command


@pytest.fixture(autouse=True)
def inputs_on_disk(tmp_path):
    sensors = [{"id": 100, "parameter": {"name": "pm25"}}]
    (tmp_path / "pages").mkdir()
    unnamed_station = {"id": 1, "locality": "Alba", "sensors": sensors}
    (tmp_path / "pages/1.json").write_text(make_page(1, unnamed_station)["body"])
    for day_offset in range(3):
        file = make_archive_file(
            make_csv_line(10 * day_offset, at(days=day_offset)), number=day_offset
        )
        path = tmp_path / "archive" / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(file["body"].encode()))


def test_batch_commands_maintain_queryable_warehouse(spark, hazeline, tmp_path, capsys):
    window_args = "--end-date", day(2), "--lookback", 1
    assert (
        hazeline("daily", "--pages", "@pages", "--archive", "@archive", *window_args)
        == 0
    )
    hazeline("ask", "SELECT concat('days: ', count(*)) FROM fct_city_daily_aqi")
    assert "days: 2" in capsys.readouterr().out

    hazeline("backfill", "--archive", "@archive")
    hazeline("refresh")
    hazeline("run", "worst_cities", "--output", "@worst")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "worst"))) == [
        ("Alba", 1, 10, 3)
    ]
    hazeline(
        "run", "worst_cities", "--days", f"{day(0)}..{day(1)}", "--output", "@early"
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "early"))) == [
        ("Alba", 1, 5, 2)
    ]

    hazeline("reload", "--archive", "@archive", "--lossless", *window_args)
    hazeline("export", "@export")
    assert len(list(tmp_path.glob("export/*/measurement_date=*/*.csv.gz"))) == 3


def test_adopt_imports_export_only_once_and_withdraw_deletes_days(
    hazeline, warehouse, tmp_path
):
    exported_rows = [
        make_reading(day_offset, at(days=day_offset)) for day_offset in range(3)
    ]
    write_stream_file(tmp_path / "export", schemas.ARCHIVE_READINGS, exported_rows)
    hazeline("adopt", "--raw", "@export")
    with pytest.raises(SystemExit, match="exists already"):
        hazeline("adopt", "--raw", "@export")

    hazeline("withdraw", f"{day(0)}..{day(1)}")
    ((value, ingested_at),) = collect_tuples(
        warehouse.measurements.read(), "value", "ingested_at"
    )
    assert (value, ingested_at.timestamp()) == (2, 0)


def test_rejects_unsupported_query_filters(hazeline):
    with pytest.raises(SystemExit, match="takes neither"):
        hazeline("run", "reliability_tier_counts", "--parameter", "o3")


def test_streaming_commands_load_poll_into_stream_and_staging_tables(
    hazeline, warehouse, tmp_path
):
    with pytest.raises(SystemExit, match="'stations' first"):
        hazeline("follow", "staging", "--topic", "@topic")

    write_stream_file(
        tmp_path / "polls",
        schemas.POLLS,
        [make_poll(1, make_api_record(7), make_api_record(7))],
    )
    hazeline("stations", "--pages", "@pages")
    hazeline("live", "--polls", "@polls", "--topic", "@topic", "--max-stations", 1)
    hazeline("compact")
    hazeline("follow", "staging", "--topic", "@topic")
    assert collect_tuples(warehouse.measurements_stream.read(), "value", "copies") == [
        (7, 2)
    ]
    assert collect_tuples(warehouse.staging.read(), "parameter", "value") == [
        ("pm25", 7)
    ]


def test_consumer_respects_batch_size_and_dead_letters_can_be_replayed(
    hazeline, warehouse, tmp_path
):
    messages = [make_message(offset, make_api_record()) for offset in range(450)] + [
        make_message(450, b"[{}]")
    ]
    write_stream_file(tmp_path / "topic", schemas.MESSAGES, messages)
    hazeline("consume", "--topic", "@topic", "--batch-size", 200)
    hazeline("replay")
    file_names_df = warehouse.measurements_stream.read().selectExpr("input_file_name()")
    assert sorted(Counter(collect_tuples(file_names_df)).values()) == [1, 50, 200, 200]


def test_failed_check_returns_nonzero_exit_code_in_strict_mode(hazeline):
    assert hazeline("stations", "--pages", "@pages", "--strict") == 1
