"""Station history as an SCD Type 2 table: one row per version, bounded by snapshot dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    equal_null,
    inline,
    lit,
    struct,
    when,
)

from hazeline.operators.keyed import all_of, join_old_and_new
from hazeline.schemas import STATIONS

# A change in any of these starts a new version.
TRACKED_COLUMNS = ("name", "locality", "latitude", "longitude", "sensor_count")

STATION_HISTORY = {
    "location_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
    "change_kind": "string",
    **{name: STATIONS[name] for name in TRACKED_COLUMNS},
}


def merge_listing(
    history: DataFrame, snapshot: DataFrame, snapshot_date: dt.date
) -> DataFrame:
    """Merge a registry snapshot with one row per station into the history.

    Snapshots must be merged in date order. Another snapshot for the same date corrects the
    versions opened on that date, so no version has a zero-length validity interval.
    """

    def build_version(
        side: str, valid_from: Column, valid_to: Column, kind: Column | str
    ) -> Column:
        metadata = (
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            lit(kind).alias("change_kind"),
        )
        return struct(
            *metadata, *(col(side)[name].alias(name) for name in TRACKED_COLUMNS)
        )

    effective_date = lit(snapshot_date)
    null_date = lit(None).cast("date")
    old_valid_from = col("old.valid_from")
    is_in_snapshot = col("new").isNotNull()
    is_unchanged = is_in_snapshot & all_of(
        equal_null(f"old.{name}", f"new.{name}") for name in TRACKED_COLUMNS
    )
    predates_snapshot = coalesce(old_valid_from < effective_date, lit(False))

    old_version = (
        when(is_unchanged, build_version("old", old_valid_from, null_date, "unchanged"))
        .when(
            is_in_snapshot,
            build_version("old", old_valid_from, effective_date, "superseded"),
        )
        .otherwise(build_version("old", old_valid_from, effective_date, "removed"))
    )
    new_kind = coalesce(
        when(predates_snapshot, "changed"), "old.change_kind", lit("added")
    )
    new_version = build_version("new", effective_date, null_date, new_kind)
    versions = array(
        when(predates_snapshot, old_version),
        when(is_in_snapshot & ~(predates_snapshot & is_unchanged), new_version),
    )

    is_current = col("valid_to").isNull()
    joined = join_old_and_new(history.filter(is_current), snapshot, ["location_id"])
    merged = joined.select("location_id", inline(array_compact(versions)))
    return history.filter(~is_current).unionByName(merged)
