"""Data quality audits for conflicting duplicate readings and unconverted units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, min_by, struct, when

from hazeline.functions import air
from hazeline.operators.staging import (
    DEDUP_GROUP_KEY,
    LEVEL_COLUMNS,
    repartition_for_dedup,
    dedup_order,
    filter_valid_readings,
    with_derived_columns,
)
from hazeline.schemas import READING_KEY

CONFLICT_TOLERANCE = 1e-6


def find_conflicting_readings(
    raw: DataFrame, tolerance: float = CONFLICT_TOLERANCE
) -> DataFrame:
    """Find valid duplicates that differ after unit conversion, and the value staging keeps."""
    level = col("value_normalized")
    valid = repartition_for_dedup(
        filter_valid_readings(raw).select(*READING_KEY, "ingested_at", *LEVEL_COLUMNS)
    )
    by_reading = with_derived_columns(valid).groupBy(*DEDUP_GROUP_KEY)
    reading_stats = by_reading.agg(
        count("*").alias("copies"),
        count_distinct("sensors_id").alias("sensor_count"),
        F.min(level).alias("min_value"),
        F.max(level).alias("max_value"),
        min_by(level, struct(*dedup_order(LEVEL_COLUMNS))).alias("kept_value"),
    )
    conflicts = reading_stats.filter(col("max_value") - col("min_value") > tolerance)
    return conflicts.drop("measurement_date", "odd_part")


def audit_unit_conversions(staged: DataFrame) -> DataFrame:
    """Classify each parameter and unit pair as ``converted``, ``native`` or ``unconverted``."""
    units = col("units")
    handling = (
        when(air.conversion_factor(col("parameter"), units).isNotNull(), "converted")
        .when(units == air.MASS_UNIT, "native")
        .otherwise("unconverted")
    )
    return staged.groupBy("parameter", "units").agg(
        handling.alias("handling"),
        count("*").alias("readings"),
        count_distinct("location_id").alias("stations"),
        avg("value").alias("mean_value"),
        avg("value_normalized").alias("mean_normalized"),
    )
