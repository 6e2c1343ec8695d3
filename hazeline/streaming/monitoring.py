"""Monitor the live feed: pollution alerts, station reporting sessions and feed health metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    timestamp_micros,
    unix_micros,
    when,
)

from hazeline.functions import air, clock
from hazeline.operators.keyed import replace_groups
from hazeline.operators.lookup import join_lookup
from hazeline.operators.periods import AlertRule, SessionRule
from hazeline.operators.staging import SLICE_SCHEMA, hour_slice
from hazeline.schemas import Columns
from hazeline.session import cached
from hazeline.sources.table import Layout, Table
from hazeline.streaming.batches import MicroBatch
from hazeline.streaming.feed import Feed, LiveTable
from hazeline.streaming.messages import get_accepted_readings
from hazeline.streaming.nearby import read_since, read_station_hours

STALE_AFTER_SECONDS = 2 * clock.SECONDS_PER_HOUR

FEED_HEALTH = Layout(
    {
        "hour_start": "timestamp",
        "messages": "bigint",
        "rejected": "bigint",
        "stale": "bigint",
        "ahead_of_clock": "bigint",
        "mean_age_seconds": "double",
        "max_age_seconds": "double",
    }
)

_TIME = "measurement_datetime"
_STATION_HOUR_KEY = ["location_id", "hour_start"]

# Partition periods by end date to colocate those that a new reading can extend.
_ALERTS = Layout(
    AlertRule.PERIODS, "end_date", day_of="cleared_at", cluster_by=("location_id",)
)
_SESSIONS = Layout(
    SessionRule.PERIODS, "end_date", day_of="last_at", cluster_by=("location_id",)
)

_ALERT_SEGMENTS = Layout(
    AlertRule.PIECES | SLICE_SCHEMA,
    "measurement_date",
    day_of="starts_at",
    slice_column="slice",
    cluster_by=("location_id",),
)


def start_alerts(feed: Feed, rule: AlertRule = AlertRule()) -> LiveTable:
    """Open and clear PM2.5 alerts per station, correcting them when late readings arrive.

    Each batch recomputes segments for the affected station-hours. Alerts that cleared before those
    hours can't change; the rest are rebuilt by merging the segments since they opened.
    """
    points = feed.warehouse.table(
        "live/alerts_points", _build_point_layout(rule.POINTS)
    )
    segments = feed.warehouse.table("live/alerts_pieces", _ALERT_SEGMENTS)
    alerts = feed.warehouse.table("live/alerts", _ALERTS)

    def select_pm25_readings(readings: DataFrame) -> DataFrame:
        return readings.filter(col("parameter") == air.PM25).select(*rule.POINTS)

    def recompute_alerts(batch: MicroBatch) -> None:
        batch.append(points, batch.unseen(points, rule.POINTS))
        hours = batch.rows.select(
            "location_id", clock.hour_start(_TIME).alias("hour_start")
        )
        with cached(hours.distinct()) as affected_keys:
            new = rule.day_pieces(
                _read_exact_station_hours(points, affected_keys), clock.SECONDS_PER_HOUR
            )
            new = new.withColumn("slice", hour_slice("starts_at"))
            batch.exchange(
                segments,
                ["location_id", "starts_at"],
                _read_exact_station_hours(segments, affected_keys),
                new,
            )

            start_times = _get_earliest_time_per_station(
                affected_keys, col("hour_start")
            )
            old = read_since(alerts, start_times)
            open_times = old.select(
                "location_id", clock.hour_start("opened_at").alias("since")
            )
            periods = rule.periods(
                read_since(
                    segments,
                    _get_earliest_time_per_station(
                        start_times.union(open_times), col("since")
                    ),
                )
            )
            is_affected = isnull("cleared_at") | (col("cleared_at") >= col("since"))
            new = periods.join(start_times, "location_id").filter(is_affected)
            batch.exchange(alerts, ["location_id", "opened_at"], old, new)

    return feed.follow_readings(alerts, select_pm25_readings, recompute_alerts)


def start_sessions(feed: Feed, rule: SessionRule = SessionRule()) -> LiveTable:
    """Track each station's reporting sessions; a late reading can merge two sessions into one.

    Timestamps that haven't been counted yet are merged into existing sessions within the maximum
    session gap.
    """
    points = feed.warehouse.table(
        "live/sessions_points", _build_point_layout(rule.POINTS)
    )
    sessions = feed.warehouse.table("live/sessions", _SESSIONS)
    lookback_start = timestamp_micros(
        unix_micros(_TIME) - rule.max_pause_seconds * 10**6
    )

    def select_event_times(readings: DataFrame) -> DataFrame:
        return (
            readings.withColumnRenamed("datetime_utc", _TIME)
            .select(*rule.POINTS)
            .dropna()
        )

    def merge_sessions(batch: MicroBatch) -> None:
        with cached(batch.unseen(points, rule.POINTS)) as new:
            old = read_since(
                sessions, _get_earliest_time_per_station(new, lookback_start)
            )
            combined = old.unionByName(rule.day_pieces(new), allowMissingColumns=True)
            batch.exchange(
                sessions, ["location_id", "first_at"], old, rule.periods(combined)
            )
            batch.append(points, new)

    return feed.follow(
        sessions,
        get_accepted_readings(feed.decoded()),
        merge_sessions,
        select_event_times,
    )


def start_feed_health(
    feed: Feed, stale_after_seconds: float = STALE_AFTER_SECONDS
) -> LiveTable:
    """Aggregate message counts, rejection counts and reading age by arrival hour.

    The streaming state is one row per hour.
    """
    table = feed.warehouse.table("live/feed_health", FEED_HEALTH)
    age = when(
        col("reason").isNull(), clock.seconds_between("datetime_utc", "appended_at")
    )
    metrics = (
        feed.decoded()
        .groupBy(clock.hour_start("appended_at").alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count("reason").alias("rejected"),
            count_if(age > stale_after_seconds).alias("stale"),
            count_if(age < 0).alias("ahead_of_clock"),
            avg(age).alias("mean_age_seconds"),
            F.max(age).alias("max_age_seconds"),
        )
    )

    def upsert(batch: MicroBatch) -> None:
        batch.update(
            table, lambda existing: replace_groups(existing, batch.rows, ["hour_start"])
        )

    return feed.follow(table, metrics, upsert)


def _build_point_layout(columns: Columns) -> Layout:
    return Layout(
        columns, "measurement_date", day_of=_TIME, cluster_by=(_TIME, "location_id")
    )


def _get_earliest_time_per_station(df: DataFrame, time: Column) -> DataFrame:
    return df.groupBy("location_id").agg(F.min(time).alias("since"))


def _read_exact_station_hours(table: Table, station_hours: DataFrame) -> DataFrame:
    """Read only the rows matching ``station_hours``, which must hold distinct keys."""
    time_col = table.layout.day_of
    candidates = read_station_hours(
        table, station_hours.withColumnRenamed("hour_start", time_col), time_col
    )
    hourly = candidates.withColumn("hour_start", clock.hour_start(time_col))
    return join_lookup(hourly, station_hours, _STATION_HOUR_KEY)
