"""Command-line interface for maintaining and querying an air-quality warehouse.

Each command is a function whose parameters after the first map to its CLI arguments.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from hazeline import schemas
from hazeline.functions.air import PM25
from hazeline.operators.quality import ChecksFailedError
from hazeline.plans import incremental, ingest
from hazeline.plans.daily import Mode, run_daily
from hazeline.plans.export import Export
from hazeline.plans.warehouse import CHECKS, Warehouse
from hazeline.queries import all_runs
from hazeline.reports import analyst
from hazeline.reports.dashboard import Selection
from hazeline.session import build_session
from hazeline.sources.archive import (
    DEFAULT_LOOKBACK_DAYS,
    DayRange,
    read_archive_folder,
)
from hazeline.sources.register import read_page_folder
from hazeline.sources.topic import open_topic, read_parquet_stream
from hazeline.streaming import cities, consumer, monitoring, producer, readings
from hazeline.streaming.batches import DEFAULT_BATCH_SIZE, Pacing
from hazeline.streaming.feed import Feed

log = logging.getLogger(__name__)

ROWS_SHOWN = 50

LIVE_TABLES = {
    "clean-readings": readings.start_clean_readings,
    "distinct-readings": readings.start_distinct_readings,
    "current-conditions": readings.start_current_conditions,
    "staging": readings.start_staging_upserts,
    "city-hourly": cities.start_city_hourly,
    "city-daily": cities.start_city_daily,
    "alerts": monitoring.start_alerts,
    "sessions": monitoring.start_sessions,
    "feed-health": monitoring.start_feed_health,
}


def daily(
    warehouse: Warehouse,
    pages: str,
    archive: str,
    end_date: dt.date,
    lookback: int,
    mode: Mode,
    lossless: bool,
) -> None:
    """Run or resume the daily batch: stations, recent readings, staging and both marts."""
    spark = warehouse.spark
    window = DayRange.looking_back(end_date, lookback)
    inputs = _read_pages(spark, pages), _files(spark, archive, window)
    run_daily(warehouse, *inputs, window, mode=mode, lossless=lossless)


def stations(warehouse: Warehouse, pages: str, listed_on: dt.date) -> None:
    """Load a register snapshot into the station, station history and sensor lookup tables."""
    pages_df = _read_pages(warehouse.spark, pages)
    ingest.load_stations(warehouse, pages_df)
    ingest.load_sensors(warehouse, pages_df)
    incremental.merge_station_history(warehouse, warehouse.stations(), listed_on)


def adopt(warehouse: Warehouse, raw: str | None, streamed: str | None) -> None:
    """Bootstrap the raw and stream tables from Parquet exports of a previous warehouse."""
    spark = warehouse.spark
    for path, table in [
        (raw, warehouse.measurements),
        (streamed, warehouse.measurements_stream),
    ]:
        if path and table.exists():
            raise SystemExit(f"{table.path} exists already")
    if raw:
        # Default missing ingestion times to the epoch so those rows predate any later load.
        ingested_at = coalesce("ingested_at", timestamp_seconds(lit(0)))
        raw_df = _read_parquet(spark, raw, schemas.RAW_READINGS)
        ingest.import_raw_readings(
            warehouse, raw_df.withColumn("ingested_at", ingested_at)
        )
    if streamed:
        ingest.import_stream_readings(
            warehouse, _read_parquet(spark, streamed, schemas.STREAM_READINGS)
        )


def backfill(warehouse: Warehouse, archive: str, days: DayRange | None) -> None:
    """Load archive files that have not been ingested yet."""
    ingest.backfill(
        warehouse, _files(warehouse.spark, archive, days), warehouse.stations(), days
    )


def reload(
    warehouse: Warehouse, archive: str, end_date: dt.date, lookback: int, lossless: bool
) -> None:
    """Replace raw readings in the lookback window with the current archive files."""
    window = DayRange.looking_back(end_date, lookback)
    reload_fn = ingest.reload_files if lossless else ingest.reload_window
    reload_fn(
        warehouse,
        _files(warehouse.spark, archive, window),
        warehouse.stations(),
        window,
    )


def withdraw(warehouse: Warehouse, period: DayRange) -> None:
    """Delete a date range from the raw readings; a later backfill reloads its files."""
    ingest.withdraw_days(warehouse, period)


def refresh(warehouse: Warehouse) -> None:
    """Incrementally refresh staging and both marts from inserts and deletes in the raw readings."""
    incremental.refresh_city_facts(warehouse, warehouse.stations())
    incremental.refresh_station_dim(warehouse, warehouse.stations())


def export(warehouse: Warehouse, target: str) -> None:
    """Publish the staged readings as gzipped CSV files with a manifest and a fault flag."""
    Export(warehouse.spark, target).publish(
        warehouse.staging.read(), warehouse.stations()
    )


def compact(warehouse: Warehouse, days: DayRange | None) -> None:
    """Compact the stream table into fewer files and deduplicate redelivered rows."""
    incremental.compact_stream_table(warehouse, days.days() if days else None)


def check(warehouse: Warehouse, output: str | None) -> None:
    """Run data quality checks on all five tables."""
    for asset in CHECKS:
        warehouse.verify(asset)
    _write_or_show(warehouse.check_results(), output)


def produce(
    warehouse: Warehouse,
    polls: str,
    topic: str,
    max_stations: int,
    flush_seconds: float | None,
) -> None:
    """Publish records from poll responses to the topic."""
    query = producer.start_producer(
        read_parquet_stream(warehouse.spark, polls, schemas.POLLS),
        open_topic(topic),
        warehouse.stream_checkpoint("producer"),
        Pacing(flush_seconds=flush_seconds),
        _load_watch_list(warehouse, max_stations),
    )
    producer.monitor_producer(query)


def consume(
    warehouse: Warehouse, topic: str, batch_size: int, flush_seconds: float | None
) -> None:
    """Write readings from the topic to the stream table and quarantine invalid messages."""
    _await_termination(
        consumer.start_consumer(
            warehouse, open_topic(topic), Pacing(batch_size, flush_seconds)
        )
    )


def replay(warehouse: Warehouse, output: str | None) -> None:
    """Replay recoverable dead-letter messages into the stream table."""
    _write_or_show(consumer.replay_dead_letters(warehouse), output)


def live(
    warehouse: Warehouse,
    polls: str,
    topic: str,
    max_stations: int,
    batch_size: int,
    flush_seconds: float | None,
) -> None:
    """Run the producer and consumer together."""
    polls_df = read_parquet_stream(warehouse.spark, polls, schemas.POLLS)
    batch_config = Pacing(batch_size, flush_seconds)
    watch_list = _load_watch_list(warehouse, max_stations)
    consumer.run_live_pipeline(
        warehouse, polls_df, open_topic(topic), batch_config, watch_list
    )


def follow(
    warehouse: Warehouse,
    table: str,
    topic: str,
    batch_size: int,
    flush_seconds: float | None,
) -> None:
    """Stream updates from the topic into one of the live tables."""
    if not warehouse.sensors.exists():
        raise SystemExit(
            "the warehouse has no sensor lookup yet; run the command 'stations' first"
        )
    lookups = warehouse.sensors.read, warehouse.stations
    feed = Feed(
        warehouse, open_topic(topic), *lookups, Pacing(batch_size, flush_seconds)
    )
    _await_termination(LIVE_TABLES[table](feed).query)


def ask(warehouse: Warehouse, question: str, output: str | None) -> None:
    """Answer a read-only SQL question over fct_city_daily_aqi and dim_stations."""
    marts = warehouse.city_daily.read(), warehouse.station_dim.read()
    _write_or_show(analyst.run_adhoc_query(question, *marts), output)


def run(
    warehouse: Warehouse,
    name: str,
    parameter: str | None,
    days: DayRange | None,
    output: str | None,
) -> None:
    """Run a report or model by name. ROOT may also be a landing folder, which supports all runs."""
    run_fn, filters = all_runs()[name], {}
    if parameter or days:
        if "selection" not in inspect.signature(run_fn).parameters:
            raise SystemExit(f"{name} takes neither --parameter nor --days")
        dates = (days.first, days.last) if days else ()
        filters["selection"] = Selection(parameter or PM25, *dates)
    _write_or_show(run_fn(warehouse.spark, warehouse.root, **filters), output)


_BATCH_COMMANDS = (
    daily,
    stations,
    adopt,
    backfill,
    reload,
    withdraw,
    refresh,
    compact,
    check,
)
_COMMANDS = (*_BATCH_COMMANDS, export, produce, consume, replay, live, follow, ask, run)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = vars(_build_parser().parse_args(argv))
    command, root, strict = (
        options.pop(name) for name in ("command", "root", "strict")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        command(
            Warehouse(build_session(f"hazeline {command.__name__}"), root, strict),
            **options,
        )
    except ChecksFailedError as exc:
        log.error("stopped by failed checks: %s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazeline", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_specs = _argument_specs()
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_run_catalogue() if command is run else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("root", metavar="ROOT", help="the warehouse's folder")
        subparser.add_argument(
            "--strict", action="store_true", help="stop at a failed quality check"
        )
        for name in list(inspect.signature(command).parameters)[1:]:
            arg_name = name if name in arg_specs else f"--{name.replace('_', '-')}"
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def _argument_specs() -> dict[str, dict]:
    date_spec = {
        "type": dt.date.fromisoformat,
        "default": dt.datetime.now(dt.UTC).date(),
    }
    return {
        "name": {
            "choices": all_runs(),
            "metavar": "NAME",
            "help": "one of the runs below",
        },
        "table": {"choices": LIVE_TABLES},
        "question": {"help": "one Spark SQL query"},
        "period": {
            "type": DayRange.parse,
            "metavar": "FIRST..LAST",
            "help": "days in UTC",
        },
        "target": {"help": "the folder of the exports"},
        "--raw": {"help": "Parquet table of batch readings"},
        "--streamed": {"help": "Parquet table of readings that a consumer stored"},
        "--parameter": {"help": f"for a dashboard tile (default: {PM25})"},
        "--pages": {
            "required": True,
            "help": "folder of numbered JSON pages, or a .parquet table",
        },
        "--archive": {
            "required": True,
            "help": "folder of gzipped CSV files, or a .parquet table",
        },
        "--polls": {
            "required": True,
            "help": "folder where Parquet files of poll answers arrive",
        },
        "--topic": {"required": True, "help": "a folder, or kafka://SERVERS/NAME"},
        "--end-date": {
            **date_spec,
            "help": "last day to reload (default: today in UTC)",
        },
        "--listed-on": {
            **date_spec,
            "help": "day of the fetch (default: today in UTC)",
        },
        "--lookback": {
            "type": int,
            "default": DEFAULT_LOOKBACK_DAYS,
            "help": "days before the end date to reload as well (default: %(default)s)",
        },
        "--days": {
            "type": DayRange.parse,
            "metavar": "FIRST..LAST",
            "help": "default: all days",
        },
        "--mode": {"type": Mode, "choices": list(Mode), "default": Mode.FULL},
        "--lossless": {
            "action": "store_true",
            "help": "replace file by file instead of emptying UTC days, which loses edge hours",
        },
        "--max-stations": {
            "type": int,
            "default": 0,
            "help": "publish only the register's first stations (default: 0, meaning all)",
        },
        "--batch-size": {
            "type": int,
            "default": DEFAULT_BATCH_SIZE,
            "help": "most messages in a batch (default: %(default)s)",
        },
        "--flush-seconds": {
            "type": float,
            "help": "keep running, with a batch at this interval (default: catch up and end)",
        },
        "--output": {
            "help": "new folder for the whole result as Parquet (default: print a page)"
        },
    }


def _format_run_catalogue() -> str:
    runs = all_runs().items()
    return "\n".join(
        f"{name}\n    {run_fn.__doc__.splitlines()[0]}" for name, run_fn in runs
    )


def _read_parquet(
    spark: SparkSession, path: str, columns: schemas.Columns
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return _read_parquet(spark, path, schemas.STATION_PAGES)
    return read_page_folder(spark, path)


def _files(spark: SparkSession, path: str, days: DayRange | None) -> DataFrame:
    if path.endswith(".parquet"):
        return _read_parquet(spark, path, schemas.ARCHIVE_FILES)
    return read_archive_folder(spark, path, days)


def _load_watch_list(warehouse: Warehouse, max_stations: int) -> DataFrame | None:
    if not max_stations:
        return None
    if not warehouse.locations.exists():
        raise SystemExit(
            "the warehouse has no register yet; run the command 'stations' first"
        )
    return producer.build_watch_list(warehouse.locations.read(), max_stations)


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(ROWS_SHOWN, truncate=False)
