"""Read the landing zone, which has one Parquet table per input, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline import schemas
from hazeline.session import apply_defaults
from hazeline.sources.topic import FolderTopic, read_parquet_stream


class Landing:
    """Reader for landing zone tables. Each may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder

    def raw_readings(self) -> DataFrame:
        """Load the readings written by previous nightly loads."""
        return self._read("raw_measurements", schemas.RAW_READINGS)

    def stream_readings(self) -> DataFrame:
        """Load the readings written by a previous streaming consumer."""
        return self._read("raw_measurements_stream", schemas.STREAM_READINGS)

    def stations(self) -> DataFrame:
        """Load the most recently ingested station register, one row per station."""
        return self._read("raw_locations", schemas.STATIONS)

    def sensors(self) -> DataFrame:
        """Load the metadata describing what each sensor measures, one row per sensor."""
        return self._read("sensors", schemas.SENSORS)

    def station_pages(self) -> DataFrame:
        """Load the newly fetched station register pages, one JSON response per row."""
        return self._read("station_pages", schemas.STATION_PAGES)

    def archive_files(self) -> DataFrame:
        """Load the decompressed daily CSV files, one per row."""
        return self._read("archive_files", schemas.ARCHIVE_FILES)

    def polls(self) -> DataFrame:
        """Load the poll responses containing the stations' latest readings."""
        return self._read("latest_polls", schemas.POLLS)

    def messages(self) -> DataFrame:
        """Load the topic's message log."""
        return self._read("topic_messages", schemas.MESSAGES)

    def poll_stream(self) -> DataFrame:
        """Load the poll responses as a streaming DataFrame."""
        return read_parquet_stream(
            self.spark, self._stream_path("latest_polls"), schemas.POLLS
        )

    def topic(self, in_order: bool = True) -> FolderTopic:
        """Return a file-backed topic for consuming the message log."""
        return FolderTopic(self._stream_path("topic_messages"), in_order=in_order)

    def _read(self, table: str, columns: schemas.Columns) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(path)

    def _stream_path(self, table: str) -> str:
        # Spark can stream from a single file only if the path is a glob pattern.
        return f"{self.folder}/{table}[.]parquet"
