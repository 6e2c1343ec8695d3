"""Collect Spark read, shuffle and write metrics from an event log scoped to a block of code."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Aggregated metrics for the tasks run inside a ``metered`` block.

    ``largest_task`` is the maximum number of shuffle records read by one task. ``largest_step`` is
    the maximum number of rows output by one plan operator, such as a join, in one task.
    """

    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0
    largest_task: int = 0
    largest_step: int = 0

    def add(self, event: dict) -> None:
        metrics = event["Task Metrics"]
        self.rows_read += metrics["Input Metrics"]["Records Read"]
        self.rows_shuffled += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.bytes_shuffled += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        self.rows_written += metrics["Output Metrics"]["Records Written"]
        shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        self.largest_task = max(self.largest_task, shuffle_records_read)
        for accumulator in event["Task Info"]["Accumulables"]:
            if accumulator.get("Name") == "number of output rows":
                self.largest_step = max(self.largest_step, int(accumulator["Update"]))


@contextmanager
def metered(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield task metrics for the enclosed block. They are populated only when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = TaskMetrics()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                metrics.add(event)
