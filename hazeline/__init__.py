"""Air-quality data platform on Apache Spark: ingestion, marts, streaming, reports and models."""

__version__ = "0.2.0"
