"""Consume readings from the topic, replay dead letters and run the end-to-end live pipeline."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from hazeline import schemas
from hazeline.plans.warehouse import Warehouse
from hazeline.session import materialize
from hazeline.sources.topic import Topic
from hazeline.streaming import messages
from hazeline.streaming.batches import MicroBatch, Pacing, start_foreach_batch
from hazeline.streaming.producer import monitor_producer, start_producer

log = logging.getLogger(__name__)

_LAST_BATCH = "last_batch"
_MESSAGE_ID_COLUMNS = ["msg_partition", "msg_offset"]


@dataclass(frozen=True)
class LiveRunResult:
    """Message and row counts for one run of the producer and consumer."""

    messages_published: int
    rows_written: int
    messages_rejected: int


def start_consumer(
    warehouse: Warehouse,
    topic: Topic,
    batch_config: Pacing = Pacing(),
    log_batches: bool = False,
) -> StreamingQuery:
    """Append every message exactly once to either the stream table or the dead-letter table.

    If ``log_batches`` is set, record each message's batch number and outcome in the batch log.
    """

    def write_batch(batch: MicroBatch) -> None:
        readings = messages.get_accepted_readings(batch.rows).withColumn(
            "copies", lit(1)
        )
        batch.append(warehouse.measurements_stream, readings)
        batch.append(warehouse.dead_letters, messages.get_rejected_messages(batch.rows))
        if log_batches and not batch.rows.isEmpty():
            batch_no = warehouse.batch_log.marks().get(_LAST_BATCH, 0) + 1
            outcome = when(isnull("reason"), "stored").otherwise("rejected")
            entries = batch.rows.withColumns(
                {"outcome": outcome, "batch_no": lit(batch_no)}
            )
            batch.append(warehouse.batch_log, entries, {_LAST_BATCH: batch_no})

    decoded = messages.decode_messages(
        topic.read(warehouse.spark, batch_config.batch_size)
    )
    return start_foreach_batch(
        decoded, write_batch, warehouse.stream_checkpoint("consumer"), batch_config
    )


def replay_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Move repairable messages from the dead-letter table to the stream table.

    Returns each dead letter with its original ``reason``, a ``recovered`` flag and, if recovered,
    its reading. Readings are inserted only if absent, and before their dead letters are deleted, so
    a replay is safe to interrupt or rerun. The consumer must not be running.
    """
    stream_table = warehouse.measurements_stream
    dead_letter_table = warehouse.dead_letters
    dead_letters = dead_letter_table.read().withColumnRenamed("reason", "first_reason")
    replayed = materialize(
        messages.repair_and_decode_messages(dead_letters).drop("msg_key", "msg_value")
    )
    is_recovered = isnull("reason")
    recovered = replayed.filter(is_recovered)

    if days := dead_letter_table.days_of(recovered):
        readings = messages.get_accepted_readings(recovered).withColumn(
            "copies", lit(1)
        )
        existing = stream_table.read(stream_table.days_of(readings)).join(
            readings, _MESSAGE_ID_COLUMNS, "left_semi"
        )
        stream_table.append(readings.join(existing, _MESSAGE_ID_COLUMNS, "left_anti"))
        dead_letter_table.update(
            lambda df: df.join(recovered, _MESSAGE_ID_COLUMNS, "left_anti"), days
        )

    reading_cols = (name for name in schemas.STREAM_READINGS if name != "consumed_at")
    outcomes = replayed.select(
        *_MESSAGE_ID_COLUMNS,
        col("first_reason").alias("reason"),
        is_recovered.alias("recovered"),
        *(when(is_recovered, col(name)).alias(name) for name in reading_cols),
    )
    counts = outcomes.groupBy("reason").agg(
        count_if("recovered"), count_if(~col("recovered"))
    )
    for row in sorted(counts.collect()):
        log.info("%s: %d messages recovered, %d still rejected", *row)
    return outcomes


def run_live_pipeline(
    warehouse: Warehouse,
    polls: DataFrame,
    topic: Topic,
    batch_config: Pacing = Pacing(),
    watched: DataFrame | None = None,
) -> LiveRunResult:
    """Run the producer and consumer, each from its own checkpoint.

    With a flush interval, both run concurrently until Ctrl-C. With or without one, the producer
    stops first and the consumer then drains the topic.
    """
    tables = warehouse.measurements_stream, warehouse.dead_letters
    totals_before = [table.rows_appended() for table in tables]

    checkpoint = warehouse.stream_checkpoint("producer")
    queries = [start_producer(polls, topic, checkpoint, batch_config, watched)]
    try:
        if batch_config.flush_seconds is not None:
            queries.append(start_consumer(warehouse, topic, batch_config))
        published_count = monitor_producer(*queries)
    finally:
        for query in queries:
            query.stop()
    start_consumer(warehouse, topic, Pacing(batch_config.batch_size)).awaitTermination()

    added_counts = (
        table.rows_appended() - before for table, before in zip(tables, totals_before)
    )
    result = LiveRunResult(published_count, *added_counts)
    log.info("%s", result)
    return result
