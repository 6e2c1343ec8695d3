"""Ingest the station register and the CSV archive into the raw layer."""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
)

from hazeline.functions.clock import utc_date
from hazeline.operators.keyed import replace_groups
from hazeline.operators.lookup import join_lookup
from hazeline.plans.warehouse import Warehouse
from hazeline.session import cached, materialize, short_tasks
from hazeline.sources import archive, register
from hazeline.sources.archive import DayRange
from hazeline.sources.table import NULL_DAY_PARTITION, Marks, Table

log = logging.getLogger(__name__)

_LAST_LOAD_MARK = "last_archive_load"
_WITHDRAWN = "withdrawn"
_RAW_READING_KEY = ["location_id", "sensors_id", "datetime"]


@dataclass(frozen=True)
class StationLoadResult:
    """Metrics for a station register load."""

    stations_loaded: int
    unreadable_pages: int


@dataclass(frozen=True)
class ArchiveLoadResult:
    """Metrics for an archive load. Files that are unreadable or missing a column are skipped."""

    rows_loaded: int = 0
    rows_rejected: int = 0
    rows_deleted: int = 0
    files_loaded: int = 0
    files_skipped: int = 0


def load_stations(warehouse: Warehouse, pages: DataFrame) -> StationLoadResult:
    """Overwrite the stations table with a new snapshot, quarantining unreadable pages."""
    result = StationLoadResult(
        stations_loaded=warehouse.locations.replace(
            register.parse_station_entries(pages)
        ),
        unreadable_pages=warehouse.unreadable_pages.replace(
            register.unreadable_pages(pages)
        ),
    )
    log.log(logging.WARNING if result.unreadable_pages else logging.INFO, "%s", result)
    warehouse.verify("locations")
    return result


def load_sensors(warehouse: Warehouse, pages: DataFrame) -> int:
    """Upsert the sensors from a new register snapshot into the sensor lookup.

    Delisted sensors are retained, because their stored and late-arriving readings still need them.
    """
    with cached(register.parse_sensors(pages)) as incoming:
        row_count = warehouse.sensors.update(
            lambda existing: replace_groups(existing, incoming, ["sensors_id"])
        )
    log.info("the lookup now holds %d sensors", row_count)
    return row_count


def import_raw_readings(warehouse: Warehouse, raw: DataFrame) -> int:
    """Overwrite the raw table with ``raw``, partitioned by day and clustered by parameter."""
    row_count = warehouse.measurements.replace(raw.withColumn("file_path", lit(None)))
    log.info("raw readings table replaced by %d rows", row_count)
    return row_count


def append_raw_readings(warehouse: Warehouse, raw: DataFrame) -> int:
    """Append raw readings that were loaded externally."""
    return warehouse.measurements.append(raw.withColumn("file_path", lit(None)))


def import_stream_readings(warehouse: Warehouse, stream_readings: DataFrame) -> int:
    """Overwrite the stream table with the rows stored by a previous consumer."""
    defaults = {"msg_partition": lit(None), "msg_offset": lit(None), "copies": lit(1)}
    row_count = warehouse.measurements_stream.replace(
        stream_readings.withColumns(defaults)
    )
    log.info("stream table replaced by %d rows", row_count)
    return row_count


def backfill(
    warehouse: Warehouse,
    files: DataFrame,
    stations: DataFrame,
    days: DayRange | None = None,
    ingested_at: dt.datetime | None = None,
) -> ArchiveLoadResult:
    """Load the known stations' files that have not been loaded yet.

    A file is reloaded if any of its rows have since been withdrawn. After any withdrawal, files
    replace their previous rows as in :func:`reload_files`, so adjacent days get no duplicates.
    A large archive can be loaded in batches of ``days``; each batch is atomic.
    """
    selected_files = archive.filter_files_by_station(
        archive.filter_files_by_day(files, days) if days else files, stations
    )
    load_log = _read_load_log(warehouse)
    is_withdrawal = col("status") == _WITHDRAWN
    had_lines = col("rows_loaded") + col("rows_rejected") > 0
    latest_status = load_log.filter(had_lines | is_withdrawal).groupBy("file_path")
    latest_status = latest_status.agg(max_by("status", "load_no").alias("status"))

    def write_readings(readings: DataFrame, marks: Marks) -> tuple[int, int]:
        if not warehouse.measurements.marks().get(_WITHDRAWN):
            return warehouse.measurements.append(readings, marks), 0
        return _replace_files(warehouse, readings, marks)

    pending_files = selected_files.join(
        latest_status.filter(~is_withdrawal), "file_path", "left_anti"
    )
    return _load_archive_files(warehouse, pending_files, ingested_at, write_readings)


def reload_window(
    warehouse: Warehouse,
    files: DataFrame,
    stations: DataFrame,
    window: DayRange,
    ingested_at: dt.datetime | None = None,
) -> ArchiveLoadResult:
    """Atomically overwrite the window's UTC days with the known stations' files for those dates.

    Files cover local days, so some of their rows fall outside the window. Those are loaded too, and
    rerunning the same window replaces them instead of duplicating them. Rows inside the window that
    came from a file dated before it are lost; :func:`reload_files` preserves them.
    """
    table = warehouse.measurements
    days = window.days()
    label = f"reload-{window}"

    def write_readings(readings: DataFrame, marks: Marks) -> tuple[int, int]:
        rows_deleted = table.read(days, label).count()
        return table.replace_days(days, readings, marks, label), rows_deleted

    selected_files = archive.filter_files_by_station(
        archive.filter_files_by_day(files, window), stations
    )
    return _load_archive_files(warehouse, selected_files, ingested_at, write_readings)


def reload_files(
    warehouse: Warehouse,
    files: DataFrame,
    stations: DataFrame,
    window: DayRange,
    ingested_at: dt.datetime | None = None,
) -> ArchiveLoadResult:
    """Reload the known stations' files for the window's dates, without data loss or duplication.

    A readable file replaces the rows previously loaded from it, and any imported rows that match
    one of its lines on station, sensor and time. All other rows are retained, so any sequence of
    nightly runs gives the same result as a single backfill of their files.
    """
    selected_files = archive.filter_files_by_station(
        archive.filter_files_by_day(files, window), stations
    )
    return _load_archive_files(
        warehouse,
        selected_files,
        ingested_at,
        functools.partial(_replace_files, warehouse),
    )


def withdraw_days(warehouse: Warehouse, days: DayRange) -> int:
    """Delete and count the raw readings for the given UTC days. Rows with no timestamp are kept.

    The source files are logged as withdrawn, so that the next backfill restores the days.
    """
    table = warehouse.measurements
    load_no = _get_last_load_number(warehouse) + 1
    withdrawn = table.read(days.days())
    log_entries = (
        withdrawn.select("file_path")
        .dropna()
        .distinct()
        .withColumn("status", lit(_WITHDRAWN))
    )
    null_columns = dict.fromkeys(("rows_loaded", "rows_rejected", "days"), lit(None))
    _overwrite_load_rows(
        warehouse.loaded_files, log_entries.withColumns(null_columns), load_no
    )
    row_count = withdrawn.count()
    table.replace_days(
        days.days(), withdrawn.limit(0), {_LAST_LOAD_MARK: load_no, _WITHDRAWN: True}
    )
    log.info("%d raw readings of %s withdrawn", row_count, days)
    return row_count


def quarantine_lines(warehouse: Warehouse, lines: DataFrame, load_no: int = 0) -> int:
    """Quarantine the rejected rows in parsed ``lines``. Load 0 is a dry run that loads nothing."""
    return _overwrite_load_rows(
        warehouse.rejected_lines, archive.rejected_lines(lines), load_no
    )


def _load_archive_files(
    warehouse: Warehouse,
    files: DataFrame,
    ingested_at: dt.datetime | None,
    write_readings: Callable[[DataFrame, Marks], tuple[int, int]],
) -> ArchiveLoadResult:
    """Parse the files once, then write their rejected lines, log entries and readings, in order.

    ``write_readings`` returns the number of rows loaded and deleted. A load is committed only when
    the readings are written with its load number. An attempt that fails earlier leaves that number
    unused, and the next attempt overwrites its partial output.
    """
    load_no = _get_last_load_number(warehouse) + 1
    ingestion_time = lit(ingested_at or dt.datetime.now(dt.UTC))
    with short_tasks(warehouse.spark):
        lines = materialize(archive.parse_files(files))
    rows_rejected = quarantine_lines(warehouse, lines, load_no)
    file_counts = _log_file_outcomes(warehouse, lines, load_no)
    readings = archive.select_accepted_readings(lines, "file_path").withColumn(
        "ingested_at", ingestion_time
    )
    rows_loaded, rows_deleted = write_readings(readings, {_LAST_LOAD_MARK: load_no})

    result = ArchiveLoadResult(rows_loaded, rows_rejected, rows_deleted, **file_counts)
    log.info("%s", result)
    warehouse.verify("measurements")
    return result


def _replace_files(
    warehouse: Warehouse, readings: DataFrame, marks: Marks
) -> tuple[int, int]:
    """Replace the previous rows of this load's files, returning the loaded and deleted row counts.

    The load log records every day a file has had rows on, so other days are pruned. Aggregate counts
    determine each day's deletions, and full rows are joined only on days that may be partly replaced.
    """
    table = warehouse.measurements
    load_log = warehouse.loaded_files.read()
    is_read_in_load = (col("load_no") == marks[_LAST_LOAD_MARK]) & col("status").isin(
        "loaded", "no_rows"
    )
    reloaded_flag = lit(True).alias("reloaded")
    reloaded_files = load_log.filter(is_read_in_load).select("file_path", reloaded_flag)
    incoming_keys = readings.select(*_RAW_READING_KEY).dropna().distinct()
    file_history = load_log.join(reloaded_files, "file_path", "left_semi")
    days = (
        file_history.select(explode(col("days").cast("array<string>")))
        .distinct()
        .collect()
    )

    partition_day = coalesce(
        col("reading_date").cast("string"), lit(NULL_DAY_PARTITION)
    )
    is_imported = isnull("file_path")
    previous_rows = table.read([None, *days])
    counts_by_file = (
        previous_rows.filter(~is_imported)
        .groupBy("file_path", partition_day.alias("day"))
        .count()
    )
    counts_by_day = (
        counts_by_file.join(reloaded_files, "file_path", "left")
        .groupBy("day", "reloaded")
        .sum("count")
    )
    day_stats = counts_by_day.collect()
    superseded_counts = {
        date: row_count for date, is_reloaded, row_count in day_stats if is_reloaded
    }
    partially_replaced_days = [
        date
        for date, is_reloaded, _ in day_stats
        if not is_reloaded and date in superseded_counts
    ]
    timestamped_imports = previous_rows.filter(is_imported & isnotnull("datetime"))
    matched_counts = dict(
        timestamped_imports.join(incoming_keys, _RAW_READING_KEY, "left_semi")
        .groupBy(partition_day)
        .count()
        .collect()
    )

    def replace_rows(existing: DataFrame) -> DataFrame:
        imported_rows = existing.filter(is_imported)
        archive_rows = existing.filter(~is_imported)
        parts = [
            readings,
            imported_rows.filter(~partition_day.isin(list(matched_counts))),
            imported_rows.filter(partition_day.isin(list(matched_counts))).join(
                incoming_keys, _RAW_READING_KEY, "left_anti"
            ),
            archive_rows.filter(~partition_day.isin(list(superseded_counts))),
        ]
        if partially_replaced_days:
            flagged = join_lookup(
                archive_rows.filter(partition_day.isin(partially_replaced_days)),
                reloaded_files,
                ["file_path"],
                "left",
            )
            parts.append(flagged.filter(isnull("reloaded")))
        return functools.reduce(
            DataFrame.union, (df.select(*readings.columns) for df in parts)
        )

    table.update(replace_rows, {*superseded_counts, *matched_counts}, marks)
    return readings.count(), sum(superseded_counts.values()) + sum(
        matched_counts.values()
    )


def _get_last_load_number(warehouse: Warehouse) -> int:
    return warehouse.measurements.marks().get(_LAST_LOAD_MARK, 0)


def _read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the log entries for committed loads and withdrawals."""
    return warehouse.loaded_files.read().filter(
        col("load_no") <= _get_last_load_number(warehouse)
    )


def _log_file_outcomes(
    warehouse: Warehouse, lines: DataFrame, load_no: int
) -> dict[str, int]:
    observation = Observation()
    status = col("status")
    days = collect_set(utc_date("datetime")).alias("days")
    outcomes = archive.summarize_file_outcomes(lines, days).observe(
        observation,
        count_if(status == "loaded").alias("files_loaded"),
        count_if(status.isin("unreadable", "bad_header")).alias("files_skipped"),
    )
    return (
        observation.get
        if _overwrite_load_rows(warehouse.loaded_files, outcomes, load_no)
        else {}
    )


def _overwrite_load_rows(table: Table, rows: DataFrame, load_no: int) -> int:
    """Write rows tagged with ``load_no``, overwriting any from a previous attempt at that load."""
    return table.replace_days(
        [], rows.withColumn("load_no", lit(load_no)), label=f"load-{load_no}"
    )
