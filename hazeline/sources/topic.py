"""Message topics for the producer and consumers, backed by Kafka or a Parquet directory.

Both backends read and write streams with the ``schemas.MESSAGES`` schema.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from hazeline import schemas

TOPIC_PARTITIONS = 3

# Sized so that one task decodes a split in a few seconds.
MESSAGES_PER_SPLIT = 100_000

_KAFKA_SCHEME = "kafka://"

# Maps Kafka source column names to the message schema.
_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "appended_at",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: schemas.Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, oldest first."""
    reader = spark.readStream.schema(schemas.to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, written with at most ``messages_per_file`` messages each.

    If ``in_order`` is false, later files may contain earlier offsets, so all pending files are read
    in a single micro-batch.
    """

    path: str
    messages_per_file: int = MESSAGES_PER_SPLIT
    in_order: bool = True

    def read(self, spark: SparkSession, batch_size: int) -> DataFrame:
        """Stream from the earliest message, rounding ``batch_size`` up to whole files."""
        files_per_batch = (
            math.ceil(batch_size / self.messages_per_file) if self.in_order else None
        )
        messages = read_parquet_stream(
            spark, self.path, schemas.MESSAGES, files_per_batch
        )
        # Decoding a message costs far more than shuffling it, and a batch may be one large file.
        return messages.repartition("msg_offset")

    def contents(self, spark: SparkSession, columns: schemas.Columns) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return spark.read.schema(schemas.to_ddl(columns)).parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a file sink writer, whose metadata log provides exactly-once output."""
        sink = messages.writeStream.format("parquet")
        return sink.options(path=self.path, maxRecordsPerFile=self.messages_per_file)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka-0-10`` package must be on the classpath."""

    bootstrap_servers: str
    name: str

    def read(self, spark: SparkSession, batch_size: int) -> DataFrame:
        """Stream from the earliest offsets, with at most ``batch_size`` messages per batch."""
        options = self.read_options(spark.sparkContext.defaultParallelism, batch_size)
        records = spark.readStream.format("kafka").options(**options).load()
        return records.withColumnsRenamed(_KAFKA_COLUMNS).select(*schemas.MESSAGES)

    def read_options(self, min_partitions: int, batch_size: int) -> dict[str, str]:
        """Build the Kafka source options.

        Each batch has at least ``min_partitions`` Spark partitions, even if the topic has fewer.
        """
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(min_partitions),
            "maxRecordsPerPartition": str(MESSAGES_PER_SPLIT),
            "maxOffsetsPerTrigger": str(batch_size),
        }

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a Kafka sink writer, which partitions by key and delivers at least once."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
        }
        return records.writeStream.format("kafka").options(topic=self.name, **options)


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port,host:port/name``, or else a file-backed topic."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {_KAFKA_SCHEME}SERVERS/NAME, not {address}")
    return KafkaTopic(servers, name)
