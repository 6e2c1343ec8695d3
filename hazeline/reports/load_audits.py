"""Ingestion audits: completeness, latency, batch/stream reconciliation and row accounting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    isnan,
    length,
    lit,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    when,
    zeroifnull,
)

from hazeline.functions import air, clock
from hazeline.operators.city_facts import with_city
from hazeline.operators.staging import (
    DEDUP_GROUP_KEY,
    repartition_for_dedup,
    filter_valid_readings,
)
from hazeline.schemas import SERIES_KEY
from hazeline.sources import archive
from hazeline.sources.archive import DayRange

# Sketches of 2^14 hashes are exact up to that many ids, with a standard error of 0.8% beyond.
_SKETCH_SIZE_LOG2 = 14
_DAYS_PER_WEEK = 7


def archive_load_report(
    files: DataFrame, stations: DataFrame, window: DayRange
) -> DataFrame:
    """Return the file status and row counts for each station and day in the window."""
    days = explode(sequence(lit(window.first), lit(window.last))).alias("file_date")
    path = archive.archive_path(col("location_id"), col("file_date"))
    expected = stations.select("location_id", days).withColumn("file_path", path)
    lines = archive.parse_files(
        archive.filter_files_by_station(
            archive.filter_files_by_day(files, window), stations
        )
    )
    report = expected.join(
        archive.summarize_file_outcomes(lines), "file_path", "left"
    ).drop("file_path")
    return report.fillna({"status": "missing", "rows_loaded": 0, "rows_rejected": 0})


def staging_funnel(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each station's raw rows dropped (by reason), staged and included in the city facts."""
    value = col("value")
    reject_rules = {
        "no_time": col("datetime").isNull(),
        "no_value": value.isNull() | isnan(value),
        "negative": value < 0,
        "too_large": value >= air.IMPLAUSIBLE_THRESHOLD,
    }
    reject_reason = coalesce(*(when(rule, name) for name, rule in reject_rules.items()))
    by_reading = raw.withColumn("fault", reject_reason).groupBy(*SERIES_KEY, "datetime")
    per_reading = by_reading.agg(
        F.count("*").alias("raw_rows"),
        *(count_if(col("fault") == name).alias(name) for name in reject_rules),
        count_if(col("fault").isNull()).alias("valid"),
    )
    staged_count = count_if(col("valid") > 0)
    per_station = per_reading.groupBy("location_id").agg(
        *(F.sum(name).alias(name) for name in ("raw_rows", *reject_rules)),
        (F.sum("valid") - staged_count).alias("duplicates"),
        staged_count.alias("staged"),
    )
    in_city_facts = when(col("city").isNotNull(), col("staged")).otherwise(0)
    enriched = with_city(per_station, stations, "left")
    return enriched.withColumn("in_city_facts", in_city_facts).drop("city")


def reconcile_stream(raw: DataFrame, stream_readings: DataFrame) -> DataFrame:
    """Count batch-only, stream-only, matching and differing readings per station and day.

    Each side is deduplicated to the latest row per reading, breaking ties by lowest value.
    """
    key = ["location_id", "sensors_id", "time"]

    def select_versions(
        df: DataFrame, side: str, time_col: str, load_time_col: str
    ) -> DataFrame:
        version = struct((-unix_micros(load_time_col)).alias("age"), "value").alias(
            side
        )
        valid = df.withColumnRenamed(time_col, "time").filter(
            air.is_plausible(col("value"))
        )
        return valid.dropna(subset=key).select(*key, version)

    from_batch = select_versions(raw, "batch", "datetime", "ingested_at")
    from_stream = select_versions(
        stream_readings, "stream", "datetime_utc", "consumed_at"
    )
    merged = from_batch.unionByName(from_stream, allowMissingColumns=True)
    readings = merged.groupBy(*key).agg(
        *(F.min(s)["value"].alias(s) for s in ("batch", "stream"))
    )

    batch, stream = col("batch"), col("stream")
    return readings.groupBy(
        "location_id", clock.utc_date("time").alias("measurement_date")
    ).agg(
        count_if(stream.isNull()).alias("batch_only"),
        count_if(batch.isNull()).alias("stream_only"),
        count_if(batch == stream).alias("matching"),
        count_if(batch != stream).alias("differing"),
    )


def load_delays(raw: DataFrame) -> DataFrame:
    """Return the distribution of days until first ingestion, for sizing the lookback window."""
    with_time = raw.filter(col("datetime").isNotNull())
    rows = with_time.selectExpr(
        *SERIES_KEY, "datetime AS measurement_datetime", "ingested_at"
    )
    delay = datediff(clock.utc_date(F.min("ingested_at")), "measurement_date")
    readings = (
        repartition_for_dedup(rows)
        .groupBy(*DEDUP_GROUP_KEY)
        .agg(delay.alias("delay_days"))
    )
    delays = readings.groupBy("delay_days").agg(
        F.count("*").alias("readings"), count_distinct("location_id").alias("stations")
    )
    by_delay = Window.orderBy("delay_days")
    full_window = by_delay.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_pct = (
        F.sum("readings").over(by_delay) * 100.0 / F.sum("readings").over(full_window)
    )
    return delays.withColumn("cumulative_pct", cumulative_pct)


def topic_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each partition's volume, offsets, top key and keys shared with other partitions."""
    key, count = col("msg_key"), col("messages")
    per_key = messages.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(zeroifnull(length("msg_value"))).alias("value_bytes"),
    )
    key_stats = per_key.withColumn(
        "partitions", F.count(key).over(Window.partitionBy(key))
    )
    top_key = F.min(when(key.isNotNull(), struct(-count, key)))
    return key_stats.groupBy("msg_partition").agg(
        F.sum(count).alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count(key).alias("distinct_keys"),
        count_if(col("partitions") > 1).alias("shared_keys"),
        top_key["msg_key"].alias("top_key"),
        F.max(when(key.isNotNull(), count).otherwise(0)).alias("top_key_messages"),
    )


def summarize_raw_table(stored_raw: DataFrame) -> DataFrame:
    """Summarize the stored raw table by day and parameter."""
    return stored_raw.groupBy("reading_date", "parameter").agg(
        F.count("*").alias("row_count"),
        count_distinct("location_id").alias("stations"),
        F.min("datetime").alias("first_at"),
        F.max("datetime").alias("last_at"),
    )


def estimate_active_sensors(raw: DataFrame) -> DataFrame:
    """Estimate distinct stations and sensors with valid rows, per day and trailing week.

    Daily theta sketches are built in a single pass, then unioned over seven days. Sketches retain
    the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    id_columns = {"stations": "location_id", "sensors": "sensors_id"}
    by_day = filter_valid_readings(raw).groupBy(
        clock.utc_date("measurement_datetime").alias("day")
    )
    daily_sketches = by_day.agg(
        F.count("*").alias("valid_rows"),
        *(
            theta_sketch_agg(id_columns[name], _SKETCH_SIZE_LOG2).alias(name)
            for name in id_columns
        ),
    )
    week_ends = explode(sequence("day", date_add("day", _DAYS_PER_WEEK - 1)))
    is_same_day = col("day") == col("measurement_date")

    def estimate(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_SIZE_LOG2))

    by_week = daily_sketches.withColumn("measurement_date", week_ends).groupBy(
        "measurement_date"
    )
    estimates = by_week.agg(
        F.sum(when(is_same_day, col("valid_rows"))).alias("valid_rows"),
        *(
            estimate(when(is_same_day, col(name))).alias(f"{name}_day")
            for name in id_columns
        ),
        *(estimate(col(name)).alias(f"{name}_week") for name in id_columns),
    )
    return estimates.filter(col("valid_rows").isNotNull())
