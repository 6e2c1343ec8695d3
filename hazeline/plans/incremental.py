"""Incremental jobs that refresh tables by rewriting only what new data affects.

Each table is derived day by day from its upstream table: raw readings -> staging -> station-day
totals -> both marts. A day is recomputed if rows were added or removed upstream, or if another job
has written it, so a refresh always produces the same result as a full rebuild. A refresh that is
rerun, or restarted after an interruption, resumes from each table's own marks.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    exists,
    isnotnull,
    lit,
    split,
    struct,
    unix_micros,
    xxhash64,
)

from hazeline import schemas
from hazeline.operators import staging
from hazeline.operators.city_facts import (
    facts_from_totals,
    sliced_totals,
    station_cities,
)
from hazeline.operators.history import merge_listing
from hazeline.operators.keyed import replace_groups
from hazeline.operators.station_dim import find_outdated_stations, station_dim
from hazeline.plans.derived import get_backlog, refresh_derived_table
from hazeline.plans.warehouse import Warehouse
from hazeline.session import is_small, materialize, short_tasks
from hazeline.sources import archive
from hazeline.sources.table import Day, Marks, day_of_folder, write_of_folder

log = logging.getLogger(__name__)

CURRENT_THROUGH_MARK = "current_through"

# Late-arriving readings for up to this many series-days are staged without shuffling other series.
LATE_SERIES_DAYS = 500_000

_CITIES_MARK = "cities"
_LAST_LISTING_MARK = "last_listing"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


@dataclass(frozen=True)
class ArchiveMergeResult:
    """Counts of the staged readings that a merge inserted, updated or confirmed as unchanged."""

    inserted: int = 0
    updated: int = 0
    confirmed: int = 0


def restage_changed_days(warehouse: Warehouse) -> int:
    """Restage only the days on which staging may be out of sync with the raw readings."""
    row_count = _stage_late_readings(warehouse)
    row_count += refresh_derived_table(
        warehouse.staging, warehouse.measurements, staging.stage_readings
    )
    warehouse.verify("staging")
    return row_count


def refresh_station_days(warehouse: Warehouse) -> DataFrame:
    """Re-aggregate changed staging days and return all totals per station, parameter and day.

    Both marts are derived from these totals, which have far fewer rows than the readings.
    """
    refresh_derived_table(warehouse.station_days, warehouse.staging, sliced_totals)
    return warehouse.station_days.read()


def refresh_city_facts(warehouse: Warehouse, stations: DataFrame) -> int:
    """Refresh staging and then the city facts from the raw readings and the register.

    A date is recomputed only if its readings have changed, or if it has readings from a station
    whose city has since changed.
    """
    table = warehouse.city_daily
    totals = _refresh_totals(warehouse)
    backlog = get_backlog(table, warehouse.station_days)
    cities = station_cities(stations)
    cities_mark = {
        _CITIES_MARK: cities.agg(bit_xor(xxhash64("location_id", "city"))).first()[0]
        or 0
    }
    days = {
        *backlog.days,
        *_find_days_with_city_changes(
            warehouse, totals, cities, cities_mark[_CITIES_MARK]
        ),
    }

    facts = facts_from_totals(warehouse.station_days.read(days), stations)
    watermark = _compute_high_watermark(warehouse, backlog.days, table.marks())
    row_count = table.replace_days(
        days, facts, {**backlog.marks, **cities_mark, **watermark}
    )
    if warehouse.fact_cities.marks() != cities_mark:
        warehouse.fact_cities.replace(cities, cities_mark)
    log.info("city facts of %d days restated in %d rows", len(days), row_count)
    warehouse.verify("city_daily")
    return row_count


def refresh_station_dim(warehouse: Warehouse, stations: DataFrame) -> int:
    """Refresh staging and then the station dimension from the raw readings and the register.

    A station is upserted if it has or may have had readings on a changed day, or if its register
    attributes changed. Its history comes from the stored totals, never from its readings.
    """
    table = warehouse.station_dim
    totals = _refresh_totals(warehouse)
    backlog = get_backlog(table, warehouse.station_days)
    marks = table.marks()
    changed_days = split(lit(" ".join(backlog.days)), " ").try_cast("array<date>")
    first_date = col("first_reading_date")
    last_date = col("last_reading_date")

    def upsert_stations(existing: DataFrame) -> DataFrame:
        change_sources = (
            warehouse.station_days.read(backlog.days),
            # A full build leaves no marks to identify days emptied since, so refresh all stations.
            (
                existing.filter(
                    exists(changed_days, lambda day: day.between(first_date, last_date))
                )
                if marks
                else existing
            ),
            find_outdated_stations(existing, stations),
        )
        affected_ids = functools.reduce(
            DataFrame.union, (df.select("location_id") for df in change_sources)
        )
        affected_ids = materialize(affected_ids.distinct())
        # Spark applies the semi join before aggregating for few stations, and afterwards for many.
        updates = station_dim(totals, stations).join(
            affected_ids, "location_id", "left_semi"
        )
        return replace_groups(existing, updates, ["location_id"], affected_ids)

    watermark = _compute_high_watermark(warehouse, backlog.days, marks)
    row_count = table.update(upsert_stations, marks={**backlog.marks, **watermark})
    warehouse.verify("station_dim")
    return row_count


def merge_archive(
    warehouse: Warehouse,
    files: DataFrame,
    stations: DataFrame,
    ingested_at: dt.datetime | None = None,
) -> ArchiveMergeResult:
    """Atomically upsert the known stations' archive files directly into staging.

    The raw table is not modified, so the next refresh or daily run restages those days from the
    raw readings.
    """
    table = warehouse.staging
    ingestion_time = lit(ingested_at or dt.datetime.now(dt.UTC))
    lines = archive.parse_files(archive.filter_files_by_station(files, stations))
    # Staging samples its input to size partitions, so materialize it to avoid reparsing the files.
    with short_tasks(warehouse.spark):
        raw = materialize(archive.select_accepted_readings(lines)).withColumn(
            "ingested_at", ingestion_time
        )
    readings = materialize(staging.build_staging_view(raw, staging.REPORTED_COLUMNS))
    days = table.days_of(readings)
    incoming = staging.to_staging_schema(
        readings.withColumn("ingested_at", ingestion_time)
    )
    table.update(lambda existing: staging.upsert_corrections(existing, incoming), days)

    merged = table.read(days).filter(
        (col("ingested_at") == ingestion_time) & isnotnull("merge_action")
    )
    result = ArchiveMergeResult(
        **dict(merged.groupBy("merge_action").count().collect())
    )
    log.info("%s", result)
    return result


def merge_station_history(
    warehouse: Warehouse, snapshot: DataFrame, listed_on: dt.date
) -> int:
    """Merge a register snapshot, with one row per station, into the station history."""
    table = warehouse.station_history
    day = listed_on.isoformat()
    if day < table.marks().get(_LAST_LISTING_MARK, day):
        raise ValueError(f"the history already holds a listing later than {day}")
    return table.update(
        lambda history: merge_listing(history, snapshot, listed_on),
        marks={_LAST_LISTING_MARK: day},
    )


def compact_stream_table(warehouse: Warehouse, days: list[Day] | None = None) -> int:
    """Deduplicate redelivered rows, keeping the first delivery, and compact each day's files.

    Stop the consumer first: if two jobs write to the same table concurrently, one fails.
    """
    dedup_columns = [name for name in schemas.STREAM_READINGS if name != "consumed_at"]
    first_delivery = F.min(struct("consumed_at", "msg_partition", "msg_offset")).alias(
        "first"
    )

    def deduplicate(existing: DataFrame) -> DataFrame:
        deduplicated = existing.groupBy(*dedup_columns).agg(
            first_delivery, F.sum("copies").alias("copies")
        )
        return deduplicated.select(*dedup_columns, "first.*", "copies")

    row_count = warehouse.measurements_stream.update(deduplicate, days)
    log.info("stream table compacted to %d rows", row_count)
    return row_count


def _stage_late_readings(warehouse: Warehouse) -> int:
    """Refresh staged days with append-only changes, prioritizing those with few affected series."""
    table = warehouse.staging
    raw_table = warehouse.measurements
    backlog = get_backlog(table, raw_table)
    if not backlog.added or is_small(table.read(map(day_of_folder, backlog.added))):
        return 0
    late_readings = raw_table.scan(backlog.added).dropna(subset="reading_date")
    series_days = late_readings.select(
        col("reading_date").cast("string"), *schemas.SERIES_KEY
    ).distinct()
    series_counts = dict(series_days.groupBy("reading_date").count().collect())
    sorted_days = sorted(series_counts, key=series_counts.get)
    running_totals = itertools.accumulate(map(series_counts.get, sorted_days))
    days = {
        day
        for day, total in zip(sorted_days, running_totals)
        if total <= LATE_SERIES_DAYS
    }
    if not days:
        return 0
    late_readings = raw_table.scan(
        [folder for folder in backlog.added if day_of_folder(folder) in days]
    )
    load_count = len(set(map(write_of_folder, raw_table.folders())))
    return table.update(
        lambda existing: staging.stage_new_readings(
            existing, late_readings, load_count
        ),
        days,
        backlog.marks_after(days),
    )


def _refresh_totals(warehouse: Warehouse) -> DataFrame:
    if get_backlog(warehouse.staging, warehouse.measurements).days:
        restage_changed_days(warehouse)
    return refresh_station_days(warehouse)


def _find_days_with_city_changes(
    warehouse: Warehouse, totals: DataFrame, cities: DataFrame, current_digest: int
) -> list[Day]:
    """Return the days with readings from stations whose city changed since the facts were built."""
    facts_table = warehouse.city_daily
    previous_cities = warehouse.fact_cities
    stored_digest = facts_table.marks().get(_CITIES_MARK)
    if stored_digest == current_digest:
        return []
    if stored_digest is not None and stored_digest == previous_cities.marks().get(
        _CITIES_MARK
    ):
        station_city_counts = (
            previous_cities.read().union(cities).groupBy("location_id", "city").count()
        )
        totals = totals.join(
            station_city_counts.filter(col("count") == 1), "location_id", "left_semi"
        )
    return facts_table.days_of(totals)


def _compute_high_watermark(
    warehouse: Warehouse, days: list[str], marks: Marks
) -> Marks:
    """Return a mark holding a table's ``ingested_at`` high watermark after processing ``days``."""
    (max_micros,) = (
        warehouse.staging.read(days).agg(unix_micros(F.max("ingested_at"))).first()
    )
    if max_micros is None:
        return {}
    latest = (_EPOCH + dt.timedelta(microseconds=max_micros)).isoformat()
    return {CURRENT_THROUGH_MARK: max(latest, marks.get(CURRENT_THROUGH_MARK, latest))}
