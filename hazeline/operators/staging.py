"""Stage raw readings: filter implausible values, normalize units and deduplicate.

Deduplication is the most expensive step of the platform. When the result is persisted, a single
shuffle by day and bucket both co-locates duplicates and arranges rows for the table's file layout.
A day's bucket count scales with its size, and its buckets are grouped into slices, so that a late
correction rewrites one slice instead of the whole day.
"""

from __future__ import annotations

import contextlib
import itertools
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    dayofweek,
    desc,
    desc_nulls_last,
    isnull,
    lead,
    lit,
    pmod,
    row_number,
    split,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from hazeline.functions import air, clock
from hazeline.operators.keyed import keep_lowest, nulls_last
from hazeline.operators.lookup import join_lookup
from hazeline.operators.sizing import (
    reorder_for_compression,
    repartition_by_size,
    estimate_partition_count,
)
from hazeline.schemas import RAW_READINGS, READING_KEY, SERIES_KEY, STAGING
from hazeline.session import estimate_size_bytes, is_small

# Keeps each series-day contiguous, so readers of staging can pre-aggregate it before shuffling.
STAGING_SORT_ORDER = (
    "measurement_date",
    "slice",
    "parameter",
    "location_id",
    "measurement_datetime",
)
SLICE_SCHEMA = {"slice": "int"}

ROWS_PER_BUCKET = 500_000
SLICES_PER_DAY = 64

# A reading counts as a hot key from about 10,000 duplicates: 20 rows in a 1-in-500
# sample.
_SAMPLE = 1 / 500
_CROWD_IN_SAMPLE = 20

# For larger inputs, only about 1,000 files are sampled. A typical file fills _BUCKETS_PER_FILE.
_MAX_SAMPLE_BYTES = 2**37
_BUCKETS_PER_FILE = 4

# Size of the lookup array for per-day bucket counts. Days about 11 years apart share a slot.
_DAY_SLOTS = 4096

# Stored with every staged reading, so that later deliveries can be ranked against it. ``message``
# is set for readings merged in from the topic, ``merge_action`` for those from an archive merge.
PROVENANCE_SCHEMA = {
    "source": "string",
    "ingested_at": "timestamp",
    "message": "struct<produced_at: timestamp, msg_partition: int, msg_offset: bigint>",
    "merge_action": "string",
}

# The payload columns of a reading; the other staged columns are derived from these and the key.
# Duplicates with the same ingestion time are tie-broken by these columns, ascending, in this order.
LEVEL_COLUMNS = ("sensors_id", "value", "units")
LEVEL_AND_POSITION_COLUMNS = (*LEVEL_COLUMNS, "latitude", "longitude")
REPORTED_COLUMNS = (*LEVEL_AND_POSITION_COLUMNS, "location")

# The reading key, plus the columns derived from it that determine its shuffle partition.
_SHUFFLE_KEY = (*SERIES_KEY, "measurement_date", "odd_part")
DEDUP_GROUP_KEY = (*_SHUFFLE_KEY, "measurement_datetime")

_STAGING_COLUMN_RENAMES = {
    "datetime": "measurement_datetime",
    "lat": "latitude",
    "lon": "longitude",
}

# These are cheaper to recompute than to shuffle and sort.
_DERIVED_COLUMNS = ("value_normalized", "measurement_hour", "day_of_week")


class _DataDistribution(NamedTuple):
    """Estimated rows per sampled day, the bucket count for unsampled days, and a hot-key flag."""

    days: dict[int, int]
    other_days: int = 1
    crowded: bool = False

    @property
    def rows(self) -> int:
        return sum(self.days.values())


def stage_readings(raw: DataFrame, streamed: DataFrame | None = None) -> DataFrame:
    """Build staging rows, keeping the most recently ingested valid record for each reading.

    ``streamed`` rows, from :func:`convert_stream_to_raw`, are ranked the same way as batch rows.
    The batch row takes precedence only on an exact tie.
    """
    readings = raw.select(*RAW_READINGS)
    tie_breakers = REPORTED_COLUMNS
    if streamed is not None:
        batch = readings.withColumn("source", lit("batch"))
        readings = batch.unionByName(streamed.withColumn("source", lit("stream")))
        tie_breakers = (*REPORTED_COLUMNS, "source")
    readings = filter_valid_readings(readings)
    distribution = _estimate_distribution(readings)
    if distribution.crowded:
        # Bucketing can't split a single hot key, so pre-aggregate its duplicates to avoid skew.
        readings = keep_lowest(readings, READING_KEY, dedup_order(REPORTED_COLUMNS))
    return to_staging_schema(
        _deduplicate_readings(
            _repartition_into_buckets(readings, distribution),
            _latest_ingested_window(tie_breakers),
        )
    )


def stage_new_readings(
    existing: DataFrame, raw: DataFrame, slice_offset: int
) -> DataFrame:
    """Merge ``raw`` into ``existing`` batch rows, matching a full :func:`stage_readings` run.

    Only series-days with new rows are shuffled. Their keys are broadcast, so they must be few.
    Their slices are shifted by ``slice_offset``, which should vary between loads.
    """
    series_day_hash = xxhash64(*SERIES_KEY, "measurement_date")
    affected_keys = (
        _with_measurement_date(filter_valid_readings(raw))
        .select(series_day_hash.alias("touched"))
        .distinct()
    )
    affected, unaffected = (
        existing.join(
            broadcast(affected_keys), series_day_hash == col("touched"), join_type
        )
        for join_type in ("left_semi", "left_anti")
    )
    affected = affected.withColumnsRenamed(
        {
            staged_name: raw_name
            for raw_name, staged_name in _STAGING_COLUMN_RENAMES.items()
        }
    )
    combined = affected.select(*RAW_READINGS).union(raw.select(*RAW_READINGS))
    shifted_slice = (col("slice") + slice_offset) % SLICES_PER_DAY
    return to_staging_schema(unaffected).unionByName(
        stage_readings(combined).withColumn("slice", shifted_slice)
    )


def build_staging_view(raw: DataFrame, reported_columns: Sequence[str]) -> DataFrame:
    """Return staged readings for a report, using only a prefix of ``REPORTED_COLUMNS``.

    Later columns only break ties between duplicates that match on the earlier ones, so a report
    that doesn't read them needn't shuffle them. Unless there is a hot key, the shuffle co-locates
    each series-day, so that the report can aggregate it without shuffling the readings again.
    """
    partitioned = repartition_for_dedup(
        filter_valid_readings(raw).select(
            *READING_KEY, _recency_sort_key(), *reported_columns
        )
    )
    deduplicated = keep_lowest(
        partitioned, DEDUP_GROUP_KEY, ["age", *nulls_last(*reported_columns)]
    )
    return with_derived_columns(deduplicated.drop("age", "odd_part"))


def repartition_for_dedup(copies: DataFrame) -> DataFrame:
    """Repartition readings into bounded-size partitions for grouping by ``DEDUP_GROUP_KEY``.

    Most readings have no duplicates, so map-side aggregation would only waste memory.
    It does pay off when there is a hot key, in which case the shuffle is left to the aggregation.
    """
    salted = reorder_for_compression(
        _with_measurement_date(copies).withColumn("odd_part", _sub_minute_salt()),
        "measurement_datetime",
    )
    distribution = _estimate_distribution(salted)
    return (
        salted
        if distribution.crowded
        else repartition_by_size(salted, distribution.rows, *_SHUFFLE_KEY)
    )


def upsert_corrections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming``, which must have one row per reading, into ``existing``.

    Each incoming row's ``merge_action`` records whether the reading was ``inserted``, ``updated``
    or ``confirmed`` (matched with identical values).
    """
    flagged = incoming.withColumn("is_incoming", lit(True))
    combined = existing.unionByName(flagged, allowMissingColumns=True)
    combined = _repartition_into_buckets(
        combined.drop(*_DERIVED_COLUMNS), _estimate_distribution(combined)
    )
    incoming_first = _dedup_window(desc_nulls_last("is_incoming"))
    payload = struct(*REPORTED_COLUMNS)
    existing_payload = lead(payload).over(incoming_first)
    action = (
        when(isnull("is_incoming"), col("merge_action"))
        .when(existing_payload.isNull(), "inserted")
        .when(existing_payload == payload, "confirmed")
        .otherwise("updated")
    )
    merged = _deduplicate_readings(
        combined.withColumn("merge_action", action), incoming_first
    )
    return to_staging_schema(merged)


def filter_valid_readings(raw: DataFrame) -> DataFrame:
    """Keep raw rows with a timestamp and a plausible value, and apply the staging column names."""
    is_valid = col("datetime").isNotNull() & air.is_plausible(col("value"))
    return raw.filter(is_valid).withColumnsRenamed(_STAGING_COLUMN_RENAMES)


def dedup_order(reported_columns: Sequence[str]) -> list[Column | str]:
    """Return the sort keys that rank a reading's duplicates; the row that sorts first is kept."""
    return [_recency_sort_key(), *nulls_last(*reported_columns)]


def with_derived_columns(readings: DataFrame) -> DataFrame:
    """Add the unit-normalized value, and the UTC date, hour and day of the week (1 is Sunday)."""
    value = col("value")
    parameter = col("parameter")
    units = col("units")
    return _with_measurement_date(readings).withColumns(
        {
            "value_normalized": air.normalized_value(value, parameter, units),
            "measurement_hour": clock.utc_hour("measurement_datetime"),
            "day_of_week": dayofweek("measurement_date").cast("bigint"),
        }
    )


def to_staging_schema(readings: DataFrame) -> DataFrame:
    """Conform valid readings to the staging schema; a missing ``source`` defaults to batch."""
    defaults = {
        name: lit("batch" if name == "source" else None).cast(sql_type)
        for name, sql_type in PROVENANCE_SCHEMA.items()
        if name not in readings.columns
    }
    if "slice" not in readings.columns:
        defaults["slice"] = hour_slice("measurement_datetime")
    staged = with_derived_columns(readings).withColumns(defaults)
    return staged.select(*STAGING, *PROVENANCE_SCHEMA, *SLICE_SCHEMA)


def hour_slice(time: str) -> Column:
    """Return the hourly slice for rows arriving singly; negative to avoid a build's slice IDs."""
    return (-1 - clock.utc_hour(time)).cast("int")


def build_sensor_lookup(sensors: DataFrame) -> DataFrame:
    """Build the parameter and units lookup for stream rows, skipping sensors with no parameter."""
    return sensors.filter(col("parameter").isNotNull()).select(
        "sensors_id", "parameter", "units"
    )


def convert_stream_to_raw(stream_readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Convert stream rows that have a station and a known sensor to the raw readings schema."""
    with_station = stream_readings.filter(col("location_id").isNotNull())
    return join_lookup(
        with_station, build_sensor_lookup(sensors), ["sensors_id"]
    ).select(
        "location_id",
        "sensors_id",
        lit(None).cast("string").alias("location"),
        col("datetime_utc").alias("datetime"),
        col("latitude").alias("lat"),
        col("longitude").alias("lon"),
        "parameter",
        "units",
        "value",
        col("consumed_at").alias("ingested_at"),
    )


def _estimate_distribution(copies: DataFrame) -> _DataDistribution:
    """Estimate daily row counts and key skew from a bounded file sample; skip small inputs."""
    if is_small(copies):
        return _DataDistribution({})
    sampled, stride = _sample_files(copies)
    key_counts = _with_measurement_date(
        sampled.select(*READING_KEY).sample(_SAMPLE, 0).groupBy(*READING_KEY).count()
    )
    by_day = key_counts.groupBy(_day_slot())
    day_stats = by_day.agg(F.sum("count"), F.max("count")).collect()
    return _DataDistribution(
        {
            day: round(row_count * stride / _SAMPLE)
            for day, row_count, _ in sorted(day_stats)
        },
        other_days=1 + (stride - 1) * _BUCKETS_PER_FILE,
        crowded=any(
            max_key_count >= _CROWD_IN_SAMPLE for *_, max_key_count in day_stats
        ),
    )


def _sample_files(rows: DataFrame) -> tuple[DataFrame, int]:
    """Sample about one in N files, returning their rows and N. Spark prunes the other files."""
    stride = estimate_size_bytes(rows) // _MAX_SAMPLE_BYTES
    if stride > 1:
        # Rows from a join or union have no file metadata, so fall back to the full input.
        with contextlib.suppress(AnalysisException):
            return rows.filter(xxhash64("_metadata.file_path") % stride == 0), stride
    return rows, 1


def _repartition_into_buckets(
    copies: DataFrame, distribution: _DataDistribution
) -> DataFrame:
    bucket_counts = {
        day: math.ceil(row_count / ROWS_PER_BUCKET)
        for day, row_count in distribution.days.items()
    }
    num_buckets = _lookup_by_day(bucket_counts, distribution.other_days)
    bucket = col("bucket")
    bucketed = _with_measurement_date(copies).withColumn(
        "bucket", pmod(F.hash(*SERIES_KEY, _sub_minute_salt()), num_buckets).cast("int")
    )
    sliced = bucketed.withColumn("slice", bucket % SLICES_PER_DAY)
    sliced = reorder_for_compression(sliced, "measurement_datetime")
    num_partitions = estimate_partition_count(copies.sparkSession, distribution.rows)
    if not num_partitions:
        return sliced.repartition("measurement_date", "bucket")

    # With hash partitioning, more buckets mean more collisions and skew. Instead, split the buckets
    # into equal ranges by cumulative row count, and treat each range as a single bucket.
    day_offsets = dict(
        zip(
            distribution.days,
            itertools.accumulate(distribution.days.values(), initial=0),
        )
    )
    day_row_count = _lookup_by_day(distribution.days, 0)
    bucket_midpoint = (
        _lookup_by_day(day_offsets, 0) + day_row_count * (bucket + 0.5) / num_buckets
    )
    hash_partition_id = pmod(F.hash("measurement_date", bucket), num_partitions)
    partition_id = (
        when(day_row_count > 0, bucket_midpoint * num_partitions / distribution.rows)
        .otherwise(hash_partition_id)
        .cast("int")
    )
    return sliced.withColumn("bucket", partition_id).repartitionById(
        num_partitions, "bucket"
    )


def _lookup_by_day(values_by_slot: Mapping[int, int], default: int) -> Column:
    if not values_by_slot:
        return lit(default)
    serialized = " ".join(
        str(values_by_slot.get(slot, default)) for slot in range(_DAY_SLOTS)
    )
    return split(lit(serialized), " ").cast("array<bigint>")[_day_slot()]


def _deduplicate_readings(partitioned: DataFrame, copies: WindowSpec) -> DataFrame:
    ranked = partitioned.withColumn("place", row_number().over(copies))
    return ranked.filter(col("place") == 1).drop("place")


def _dedup_window(*order_by: Column) -> WindowSpec:
    return Window.partitionBy(*STAGING_SORT_ORDER, "bucket").orderBy(*order_by)


def _latest_ingested_window(tie_breakers: Sequence[str]) -> WindowSpec:
    return _dedup_window(desc("ingested_at"), *map(asc_nulls_last, tie_breakers))


def _with_measurement_date(readings: DataFrame) -> DataFrame:
    # Recomputing the date would make Spark lose track of the existing sort order on it.
    if "measurement_date" in readings.columns:
        return readings
    return readings.withColumn(
        "measurement_date", clock.utc_date("measurement_datetime")
    )


def _day_slot() -> Column:
    return pmod(unix_date("measurement_date"), _DAY_SLOTS)


def _sub_minute_salt() -> Column:
    """Return the microseconds past the minute, a salt that spreads out high-frequency series.

    A series that reports on the minute stays co-located, and each salt value covers at most one
    reading per minute of a series-day.
    """
    micros_per_minute = clock.SECONDS_PER_MINUTE * 10**6
    return (unix_micros("measurement_datetime") % micros_per_minute).alias("odd_part")


def _recency_sort_key() -> Column:
    return (-unix_micros("ingested_at")).alias("age")
