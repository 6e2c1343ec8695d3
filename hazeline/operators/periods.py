"""Session and alert periods derived from each station's time-ordered readings.

Both are computed in two stages. The first aggregates each station's day or hour independently into
a few segments; the second merges those segments. A late reading therefore only reruns the first
stage for its own day or hour, and no task ever holds all readings of a high-volume station.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from hazeline.functions import air, clock
from hazeline.operators.series import run_number
from hazeline.schemas import Columns

_POINT_SCHEMA = {"location_id": "bigint", "measurement_datetime": "timestamp"}


@dataclass(frozen=True)
class SessionRule:
    """Sessionization rule: a reporting gap longer than ``max_pause_seconds`` ends a session."""

    POINTS: ClassVar[Columns] = _POINT_SCHEMA
    PERIODS: ClassVar[Columns] = {
        "location_id": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "report_times": "bigint",
    }
    PIECES: ClassVar[Columns] = PERIODS

    max_pause_seconds: int = 3 * clock.SECONDS_PER_HOUR

    def day_pieces(self, reports: DataFrame) -> DataFrame:
        """Build per-day sessions from distinct ``location_id``, ``measurement_datetime`` pairs."""
        event_time = col("measurement_datetime")
        # Buckets are as long as the maximum gap, so no gap within a bucket can end a session.
        buckets = reports.groupBy(
            "location_id",
            clock.utc_date(event_time).alias("measurement_date"),
            clock.time_bucket(event_time, self.max_pause_seconds),
        ).agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            count("*").alias("report_times"),
        )
        return self._join_close(buckets, "location_id", "measurement_date")

    def periods(self, segments: DataFrame) -> DataFrame:
        """Merge segments into sessions. Segments may be earlier sessions and may be nested."""
        return self._join_close(segments, "location_id")

    def _join_close(self, segments: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_seconds = clock.seconds_between(previous_end, "first_at")
        numbered = segments.withColumn(
            "session", run_number(gap_seconds <= self.max_pause_seconds, window)
        )
        sessions = numbered.groupBy(*partition_by, "session").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("report_times").alias("report_times"),
        )
        return sessions.drop("session")


@dataclass(frozen=True)
class AlertRule:
    """Hysteresis rule: alerts open above ``opens_above`` and clear at or below ``clears_at``."""

    POINTS: ClassVar[Columns] = _POINT_SCHEMA | {"value_normalized": "double"}
    PERIODS: ClassVar[Columns] = {
        "location_id": "bigint",
        "opened_at": "timestamp",
        "cleared_at": "timestamp",
        "peak_value": "double",
    }
    PIECES: ClassVar[Columns] = PERIODS | {
        "starts_at": "timestamp",
        "settled": "boolean",
    }

    opens_above: float = air.CATEGORY_BOUNDS[air.PM25]["Unhealthy for Sensitive Groups"]
    clears_at: float = air.CATEGORY_BOUNDS[air.PM25]["Moderate"]

    def __post_init__(self) -> None:
        if self.clears_at > self.opens_above:
            raise ValueError("an alert can't clear at a level that opens one")

    def day_pieces(
        self, readings: DataFrame, bucket_seconds: int = clock.SECONDS_PER_DAY
    ) -> DataFrame:
        """Split each time bucket (a day by default) into segments delimited by clearing readings.

        If several readings share a timestamp, the highest value is used.
        """
        event_time = col("measurement_datetime")
        level = col("level")
        levels = readings.groupBy("location_id", event_time).agg(
            F.max("value_normalized").alias("level")
        )
        opens_alert = level > self.opens_above
        clears_alert = level <= self.clears_at
        segments = levels.filter(opens_alert | clears_alert).select(
            "location_id",
            event_time.alias("starts_at"),
            when(opens_alert, event_time).alias("opened_at"),
            when(clears_alert, event_time).alias("cleared_at"),
            level.alias("peak_value"),
            lit(False).alias("settled"),
        )
        for seconds in (clock.SECONDS_PER_MINUTE, bucket_seconds):
            segments = _merge_segments_until_cleared(
                segments, clock.time_bucket("starts_at", seconds)
            )
        return segments.withColumn("measurement_date", clock.utc_date("starts_at"))

    def periods(self, segments: DataFrame) -> DataFrame:
        """Merge segments from all days into alerts; ``cleared_at`` is null for open alerts."""
        merged = _merge_segments_until_cleared(segments, lit(0))
        return merged.filter(col("opened_at").isNotNull()).select(*self.PERIODS)


def _merge_segments_until_cleared(segments: DataFrame, bucket: Column) -> DataFrame:
    """Within each bucket, merge segments through the next one that ends in a clearing reading.

    A segment between two clearing readings is final (``settled``): no other bucket can affect it.
    It gets its own window partition in later merges, or is dropped if it opened no alert.
    """
    partition_by = ["location_id", "block", "alone"]
    final_segment_key = when(col("settled"), col("starts_at"))
    bucket_window = Window.partitionBy(*partition_by)
    lookahead_window = bucket_window.orderBy(desc("starts_at"))
    next_cleared_at, first_cleared_at = (
        F.min("cleared_at").over(w) for w in (lookahead_window, bucket_window)
    )
    is_final = coalesce(next_cleared_at > first_cleared_at, lit(False))
    merged = (
        segments.withColumns({"block": bucket, "alone": final_segment_key})
        .withColumns(
            {"cleared_at": next_cleared_at, "settled": col("settled") | is_final}
        )
        .groupBy(*partition_by, "cleared_at", "settled")
        .agg(
            F.min("starts_at").alias("starts_at"),
            F.min("opened_at").alias("opened_at"),
            F.max("peak_value").alias("peak_value"),
        )
    )
    return merged.filter(col("opened_at").isNotNull() | ~col("settled")).drop(
        "block", "alone"
    )
