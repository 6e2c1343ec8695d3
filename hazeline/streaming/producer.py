"""Publish poll responses to the topic as messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.keyed import keep_lowest
from hazeline.sources.register import LISTING_ORDER
from hazeline.sources.topic import Topic
from hazeline.streaming.batches import Pacing
from hazeline.streaming.messages import HTTP_OK, encode_messages, explode_poll_records

log = logging.getLogger(__name__)

DEFAULT_MAX_STATIONS = 20

# A file-based topic also stores each message's source poll ID and record number.
PUBLISHED_SCHEMA = {
    "poll_id": "bigint",
    "record_no": "int",
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_partition": "int",
    "location_id": "bigint",
    "produced_at": "timestamp",
}

_OBSERVATION_NAME = "published"
_REPORT_INTERVAL_SECONDS = 5


def build_watch_list(
    entries: DataFrame, max_stations: int = DEFAULT_MAX_STATIONS
) -> DataFrame:
    """Return a listing's first ``max_stations`` stations (all if 0) with their ``track_rank``.

    The rank is a station's position on its page plus the number of stations on earlier pages. This
    avoids sorting the whole station registry in a single task.
    """
    valid_entries = entries.select("location_id", *LISTING_ORDER).dropna()
    stations = keep_lowest(valid_entries, ["location_id"], list(LISTING_ORDER))
    if max_stations:
        stations = stations.orderBy(*LISTING_ORDER).limit(max_stations)
    page_offset = F.sum("count").over(Window.orderBy("page_no")) - col("count")
    pages = (
        stations.groupBy("page_no")
        .count()
        .select("page_no", page_offset.alias("earlier"))
    )
    rank_in_page = row_number().over(Window.partitionBy("page_no").orderBy("entry_no"))
    rank = (col("earlier") + rank_in_page).cast("int")
    return stations.join(pages, "page_no").select(
        "location_id", rank.alias("track_rank")
    )


def summarize_polls(watch_list: DataFrame, polls: DataFrame) -> DataFrame:
    """Count polls, failed polls and messages for each station in ``watch_list``."""
    poll_counts = polls.groupBy("location_id").agg(
        count("*").alias("polls"),
        count_if(~col("http_status").eqNullSafe(HTTP_OK)).alias("failed_polls"),
    )
    records = explode_poll_records(polls.join(watch_list, "location_id", "left_semi"))
    message_counts = records.groupBy("location_id").agg(count("*").alias("messages"))
    summary = watch_list.join(poll_counts, "location_id", "left").join(
        message_counts, "location_id", "left"
    )
    return summary.fillna(0, ["polls", "failed_polls", "messages"])


def start_producer(
    polls: DataFrame,
    topic: Topic,
    checkpoint: str,
    batch_config: Pacing = Pacing(),
    watch_list: DataFrame | None = None,
) -> StreamingQuery:
    """Publish records from a stream of polls, limited to stations in ``watch_list`` if given."""
    if watch_list is not None:
        polls = polls.join(watch_list, "location_id", "left_semi")
    messages = encode_messages(polls).observe(
        _OBSERVATION_NAME, count("*").alias("messages")
    )
    return batch_config.start(topic.writer(messages), checkpoint)


def monitor_producer(producer: StreamingQuery, *dependents: StreamingQuery) -> int:
    """Log the producer's progress until it or one of ``dependents`` terminates, or until Ctrl-C.

    Stops the producer and returns the number of messages it published.
    """
    total, last_batch_id, running = 0, -1, True
    while running:
        try:
            terminated = producer.awaitTermination(_REPORT_INTERVAL_SECONDS)
            running = not terminated and all(query.isActive for query in dependents)
        except KeyboardInterrupt:
            running = False
        if not running:
            producer.stop()
        for progress in producer.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                published_count = progress.observedMetrics[_OBSERVATION_NAME][
                    "messages"
                ]
                total = total + published_count
                last_batch_id = progress.batchId
                log.info(
                    "batch %d: %d messages, %d in total",
                    last_batch_id,
                    published_count,
                    total,
                )
    return total
