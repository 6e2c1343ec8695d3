"""Shared components for streaming jobs that consume the topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.plans.warehouse import Warehouse
from hazeline.sources.table import Table
from hazeline.sources.topic import Topic
from hazeline.streaming.batches import MicroBatch, Pacing, start_foreach_batch
from hazeline.streaming.messages import (
    clean_readings,
    decode_messages,
    filter_valid_readings,
)


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: Table

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate and return the table's rows without partition columns."""
        self.query.awaitTermination()
        return self.table.read().select(*self.table.layout.columns).drop("slice")


@dataclass(frozen=True)
class Feed:
    """A source topic, the lookup tables that enrich its readings, and the target warehouse.

    Lookups are reloaded for every batch, so a running query picks up new sensors and stations as
    soon as they are loaded.
    """

    warehouse: Warehouse
    topic: Topic
    sensors: Callable[[], DataFrame]
    stations: Callable[[], DataFrame]
    pacing: Pacing = Pacing()

    def decoded(self) -> DataFrame:
        """Return a stream of all messages, each with its decoded reading or rejection reason."""
        return decode_messages(
            self.topic.read(self.warehouse.spark, self.pacing.batch_size)
        )

    def follow_readings(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        process_batch: Callable[[MicroBatch], None],
    ) -> LiveTable:
        """Maintain ``table`` by running ``transform``, then ``process_batch``, on clean readings."""

        def prepare(readings: DataFrame) -> DataFrame:
            return transform(clean_readings(readings, self.sensors()))

        return self.follow(
            table, filter_valid_readings(self.decoded()), process_batch, prepare
        )

    def follow(
        self,
        table: Table,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> LiveTable:
        """Start the query that maintains ``table``, resuming from that table's own checkpoint."""
        job_name = table.path.removeprefix(f"{self.warehouse.root}/")
        checkpoint = self.warehouse.stream_checkpoint(job_name)
        return LiveTable(
            start_foreach_batch(
                stream, process_batch, checkpoint, self.pacing, prepare
            ),
            table,
        )
