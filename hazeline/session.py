"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SMALL_BYTES = 16 * 2**20

# Minimum number of tasks per core when reading files that are expensive to process.
_TASK_WAVES = 8

RUNTIME_DEFAULTS = {
    # One city can hold a third of the rows, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes each, so even a small file or shuffle is worth several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # For the same reason, the default 128 and 64 MB partitions would decompress to gigabytes.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Allow AQE to coalesce the partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Zstd compresses readings better than the default Snappy, at the same write speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # Listing three months of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Arrow batches are off-heap in both the JVM and Python, and long strings fill them quickly.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # JSON allows duplicate keys in an object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default limit of 100, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Beyond 2000 partitions, Spark would otherwise average shuffle block sizes and miss any skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "hazeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's runtime defaults without overriding explicit session settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hazeline-")
        spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/hazeline-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Prefer this to :func:`checkpoint` for large results that are read several times: Parquet is
    smaller and supports column pruning and predicate pushdown.
    """
    path = new_run_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on file sizes without scanning the data.

    Use it only to choose between equivalent query plans.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is small enough for a single task."""
    return estimate_size_bytes(rows) <= SMALL_BYTES


@contextmanager
def short_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily split file scans into several tasks per core, unless already configured.

    With long tasks, one more task than there are cores leaves the other cores idle until it ends.
    """
    config_key = "spark.sql.files.minPartitionNum"
    with ExitStack() as stack:
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(
                config_key, _TASK_WAVES * spark.sparkContext.defaultParallelism
            )
            stack.callback(spark.conf.unset, config_key)
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()
