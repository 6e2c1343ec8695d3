"""Process a stream in size-limited batches with exactly-once writes to warehouse tables.

Spark commits a micro-batch only after processing it, so a restart may replay the last one. To keep
writes idempotent, each table commits the last batch ID atomically with its rows.
"""

from __future__ import annotations

import bisect
import itertools
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeline.operators.lookup import anti_join_keys
from hazeline.session import cached, materialize
from hazeline.sources.folder import Folder
from hazeline.sources.table import Marks, PartitionKey, Table
from hazeline.streaming.nearby import read_station_hours

log = logging.getLogger(__name__)

# Maximum messages per batch. Limits the work lost if a stream stops partway through a backlog.
DEFAULT_BATCH_SIZE = 100_000_000

# Each batch appends one folder per day. At this many folders, compact them into one per day.
FOLD_AFTER_FOLDERS = 100

_APPEND_COMMIT_TAG = "batch"
_MESSAGE_ID_COLUMNS = ("msg_offset", "msg_partition")

# monotonically_increasing_id() is the partition ID followed by this many bits of row number.
_ROW_BITS = 33


@dataclass(frozen=True)
class Pacing:
    """Batch size and trigger settings for a streaming query.

    ``batch_size`` limits the messages per batch. If ``flush_seconds`` is set, the query triggers at
    that interval until it is stopped. Otherwise it processes all available data and terminates.
    """

    batch_size: int = DEFAULT_BATCH_SIZE
    flush_seconds: float | None = None

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("a batch must hold at least one message")

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Start ``writer`` with the configured trigger, resuming from ``checkpoint``."""
        if self.flush_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.flush_seconds} seconds")
        return writer.option("checkpointLocation", checkpoint).start()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, or a chunk of one with ``waiting`` messages left to process after it.

    Writes are idempotent: they skip any table that has already committed this batch.
    """

    rows: DataFrame
    stream_id: str
    number: int
    waiting: int = 0

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not been committed to ``table`` yet."""
        return self._marks[self.stream_id] > table.marks().get(self.stream_id, [])

    def unseen(self, table: Table, key: Sequence[str]) -> DataFrame:
        """Deduplicate the batch by ``key`` and drop keys already in the readings table.

        Checking against the table avoids unbounded streaming state and a cutoff for late data.
        Append to this table last, so that a replayed batch returns the same rows.
        """
        existing = read_station_hours(table, self.rows, "measurement_datetime")
        incoming = self.rows.dropDuplicates(list(key))
        return incoming.join(
            existing.join(incoming, list(key), "left_semi"), list(key), "left_anti"
        )

    def append(self, table: Table, rows: DataFrame, marks: Marks | None = None) -> None:
        """Append ``rows``. Each row is compacted only once, which bounds write amplification."""
        if self.is_new_to(table):
            count = table.append(
                rows, {**self._marks, **(marks or {})}, _APPEND_COMMIT_TAG
            )
            progress = count, table.path, table.rows_appended(), self.waiting
            log.info("%d rows to %s, %d in total; %d messages waiting", *progress)
            if len(table.folders([], _APPEND_COMMIT_TAG)) >= FOLD_AFTER_FOLDERS:
                table.update(lambda df: df, [], label=_APPEND_COMMIT_TAG)

    def update(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[PartitionKey] | None = None,
    ) -> None:
        """Rewrite the given ``partitions`` with ``transform``, or the whole table if None."""
        if self.is_new_to(table):
            count = table.update(transform, partitions, self._marks)
            log.info(
                "%d rows rewritten in %s; %d waiting", count, table.path, self.waiting
            )

    def exchange(
        self, table: Table, key: Sequence[str], old: DataFrame, new: DataFrame
    ) -> None:
        """Replace the stored rows ``old`` with ``new``, rewriting only affected partitions."""
        if not self.is_new_to(table):
            return
        columns, date_col, *slice_cols = (
            table.layout.columns,
            *table.layout.partitioning,
        )
        # Caching gives Spark the size of the keys, so it can broadcast them if they are small.
        with cached(
            old.select(*dict.fromkeys([*key, date_col, *slice_cols]))
        ) as old_keys:

            def replace_rows(existing: DataFrame) -> DataFrame:
                unchanged = anti_join_keys(
                    existing, old_keys, list(key), date_col, *slice_cols
                )
                return unchanged.select(*columns).unionByName(new.select(*columns))

            partitions = (
                old_keys.select(col(date_col).cast("string"), *slice_cols)
                .distinct()
                .collect()
            )
            self.update(table, replace_rows, partitions)

    @property
    def _marks(self) -> Marks:
        return {self.stream_id: [self.number, -self.waiting]}


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    pacing: Pacing,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each batch of messages or updated aggregates.

    A source can exceed the batch size because files must be read whole. Its messages are then split
    into smaller batches in offset order. The input rows and the output of ``prepare`` are cached,
    so each is computed only once.
    """

    def on_micro_batch(rows: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a fresh stream isn't mistaken for a replay.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sizes_dir = Folder(rows.sparkSession, f"{checkpoint}/batch_sizes")
        with cached(rows):
            for chunk, remaining in _split_batch(
                rows, pacing.batch_size, sizes_dir, str(batch_id)
            ):
                with (
                    cached(prepare(chunk)) if prepare else nullcontext(chunk)
                ) as prepared:
                    process_batch(
                        MicroBatch(prepared, f"stream {query_id}", batch_id, remaining)
                    )

    writer = stream.writeStream.outputMode("update").foreachBatch(on_micro_batch)
    return pacing.start(writer, checkpoint)


def _split_batch(
    rows: DataFrame, size: int, sizes_dir: Folder, name: str
) -> Iterator[tuple[DataFrame, int]]:
    """Yield chunks of at most ``size`` messages, each with the number of messages remaining."""
    # Reuse the saved size: a replayed micro-batch must be split at the same boundaries.
    size = int(sizes_dir.read_text(name)) if sizes_dir.has(name) else size
    if (
        not set(_MESSAGE_ID_COLUMNS) <= set(rows.columns)
        or (total := rows.count()) <= size
    ):
        yield rows, 0
        return
    sizes_dir.publish_text(name, str(size))
    sorted_rows = materialize(
        rows.orderBy(*_MESSAGE_ID_COLUMNS).withColumn(
            "turn", monotonically_increasing_id()
        )
    )
    partition_ids, counts = zip(
        *sorted(sorted_rows.groupBy(shiftright("turn", _ROW_BITS)).count().collect())
    )
    partition_starts = [0, *itertools.accumulate(counts)]

    def get_row_id(rank: int) -> int:
        index = bisect.bisect(partition_starts, rank) - 1
        return (partition_ids[index] << _ROW_BITS) + rank - partition_starts[index]

    for start, end in itertools.pairwise([*range(0, total, size), total]):
        in_chunk = col("turn").between(get_row_id(start), get_row_id(end - 1))
        yield sorted_rows.filter(in_chunk).drop("turn"), total - end
