"""Shuffle partition sizing that keeps task size stable as the input grows.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions.
Readings are about ten times larger in memory, so large shuffles are sized by row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.functions import clock

ROWS_PER_TASK = 1_000_000

# Maximum partition count, unless spark.sql.shuffle.partitions is set higher.
_USUAL_MOST_TASKS = 10_000

_BLOCK_HOURS = (clock.HOURS_PER_DAY, 6, 1)


def repartition_by_size(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """Repartition by ``key``, scaled to ``size`` rows. Spark picks the count for small inputs."""
    num_partitions = estimate_partition_count(rows.sparkSession, size)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def reorder_for_compression(readings: DataFrame, time: str) -> DataFrame:
    """Move the ``value`` and ``time`` columns last, reducing shuffle size by up to 10%.

    Other columns rarely change within a series, so consecutive rows share a compressible prefix.
    """
    varying_columns = [name for name in ("value", time) if name in readings.columns]
    return readings.select(*readings.drop(*varying_columns).columns, *varying_columns)


def estimate_partition_count(spark: SparkSession, size: int) -> int | None:
    """Estimate partitions for ``size`` rows in full task waves; ``None`` lets Spark decide."""
    if size <= ROWS_PER_TASK:
        return None
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(
        _USUAL_MOST_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(cores * math.ceil(size / ROWS_PER_TASK / cores), max_partitions)


def choose_block_seconds(staged: DataFrame, key: Sequence[str]) -> int:
    """Return the largest time bucket, in seconds, in which every key's readings fit in one task.

    Ranges from a minute to a day. ``staged`` is scanned up to three times, so materialize it first.
    """
    for bucket_seconds in (hours * clock.SECONDS_PER_HOUR for hours in _BLOCK_HOURS):
        bucket_counts = staged.groupBy(
            *key, clock.time_bucket("measurement_datetime", bucket_seconds)
        ).count()
        if bucket_counts.filter(col("count") > ROWS_PER_TASK).isEmpty():
            return bucket_seconds
    return clock.SECONDS_PER_MINUTE
