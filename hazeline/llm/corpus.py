"""Read a corpus folder with one Parquet table per input, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline import schemas
from hazeline.session import apply_defaults

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BENCHMARK = {"item_id": "bigint", "text": "string"}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}
CONVERSATIONS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


class Corpus:
    """Reader for the text tables in a folder. Each table may be a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder

    def documents(self) -> DataFrame:
        """Read plain-text documents with their language and source."""
        return self._read("documents", DOCUMENTS)

    def labels(self) -> DataFrame:
        """Read binary (0 or 1) labels for a subset of the documents."""
        return self._read("labels", LABELS)

    def benchmark(self) -> DataFrame:
        """Read evaluation items, which must not appear in training data."""
        return self._read("benchmark", BENCHMARK)

    def pages(self) -> DataFrame:
        """Read raw web pages."""
        return self._read("pages", PAGES)

    def conversations(self) -> DataFrame:
        """Read conversations, one row per turn."""
        return self._read("conversations", CONVERSATIONS)

    def _read(self, table: str, columns: schemas.Columns) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(path)
