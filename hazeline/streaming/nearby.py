"""Prune table reads to the data that a micro-batch can affect.

A batch typically has most stations for the current hour, plus a few late ones for each of many
earlier hours. These functions prune partitions by date and push down predicates so that Parquet
can skip row groups and pages. They may return extra rows, but never omit a matching one.
In a large network every day has many late stations, so large reads also use a Bloom filter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, row_number, struct, unix_micros

from hazeline.functions import clock
from hazeline.operators.lookup import bloom_filter_by_key
from hazeline.session import is_small
from hazeline.sources.table import NULL_DAY_PARTITION, Table

# Above this many stations in an hour or day, read that period without a station predicate.
LISTED_STATIONS = 50

# Above this many hours in a batch, read whole days without hour predicates.
MAX_PREDICATE_HOURS = 500


def read_station_hours(table: Table, keys_df: DataFrame, time: str) -> DataFrame:
    """Read rows matching ``keys_df`` on ``location_id`` and the hour of the ``time`` column."""
    stations_by_hour = _collect_stations_by_period(
        keys_df, struct(_day(time), clock.epoch_hour(time))
    )
    rows = _prefilter_station_days(
        table.read({day for day, _ in stations_by_hour}), keys_df, clock.utc_date(time)
    )
    if not 0 < len(stations_by_hour) <= MAX_PREDICATE_HOURS:
        return rows

    def build_hour_predicate(hour: int, stations: list[int]) -> str:
        start, end = (
            f"timestamp_seconds({bound * clock.SECONDS_PER_HOUR})"
            for bound in (hour, hour + 1)
        )
        station_predicate = (
            _build_station_predicate(stations)
            if len(stations) <= LISTED_STATIONS
            else "true"
        )
        return f"{time} >= {start} AND {time} < {end} AND {station_predicate}"

    return rows.filter(
        " OR ".join(
            build_hour_predicate(hour, ids)
            for (_, hour), ids in stations_by_hour.items()
        )
    )


def read_station_days(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read rows matching ``keys_df`` on ``location_id`` and ``measurement_date``."""
    stations_by_day = _collect_stations_by_period(
        keys_df, col("measurement_date").cast("string")
    )
    sparse_days = {
        day: ids for day, ids in stations_by_day.items() if len(ids) <= LISTED_STATIONS
    }
    rows = _prefilter_station_days(
        table.read(stations_by_day.keys() - sparse_days.keys()),
        keys_df,
        "measurement_date",
    )
    if not sparse_days:
        return rows
    station_predicate = _build_station_predicate(
        sorted(set().union(*sparse_days.values()))
    )
    return rows.unionByName(table.read(sparse_days).filter(station_predicate))


def read_since(table: Table, start_times: DataFrame) -> DataFrame:
    """For each station in ``start_times``, read only rows whose time is null or >= ``since``."""
    time = table.layout.day_of
    bounds = start_times.select(
        "location_id", unix_micros("since").alias("at"), _day("since")
    )
    earliest = bounds.orderBy("at").take(LISTED_STATIONS + 1)
    if not earliest:
        return table.read([])
    rows = table.read(
        day
        for day in table.days()
        if day == NULL_DAY_PARTITION or day >= earliest[0].day
    )

    # The final "true" covers all unlisted stations, which start no earlier than the last bound.
    station_predicates = [
        *(
            _build_station_predicate([row.location_id])
            for row in earliest[:LISTED_STATIONS]
        ),
        "true",
    ]
    time_predicates = (
        f"({time} IS NULL OR {time} >= timestamp_micros({row.at}))" for row in earliest
    )
    candidates = rows.filter(
        " OR ".join(map(" AND ".join, zip(station_predicates, time_predicates)))
    )
    in_range = isnull(time) | (col(time) >= col("since"))
    return (
        candidates.join(start_times, "location_id")
        .filter(in_range)
        .select(*rows.columns)
    )


def _prefilter_station_days(
    rows: DataFrame, keys_df: DataFrame, day: Column | str
) -> DataFrame:
    return (
        rows
        if is_small(rows)
        else bloom_filter_by_key(rows, keys_df, ["location_id", day])
    )


def _collect_stations_by_period(
    rows: DataFrame, period: Column
) -> dict[Hashable, list[int]]:
    """Collect up to ``LISTED_STATIONS + 1`` station IDs per period.

    The number of periods is bounded by the date range, so the result is safe to collect.
    """
    pairs = rows.select(period.alias("period"), "location_id").distinct()
    rank = row_number().over(Window.partitionBy("period").orderBy("location_id"))
    capped_pairs = pairs.withColumn("place", rank).filter(
        col("place") <= LISTED_STATIONS + 1
    )
    stations = defaultdict(list)
    for row in capped_pairs.collect():
        stations[row.period].append(row.location_id)
    return stations


def _build_station_predicate(stations: list[int]) -> str:
    return f"location_id IN ({', '.join(f'{station}L' for station in stations)})"


def _day(time: str) -> Column:
    return clock.utc_date(time).cast("string").alias("day")
