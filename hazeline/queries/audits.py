"""Audit queries for data loads, the message topic and the station registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import ingest
from hazeline.plans.daily import preview_city_facts
from hazeline.plans.warehouse import Warehouse
from hazeline.queries.common import END_DATE, RUN_TIME, LandingLayers, open_layers
from hazeline.reports import changes, content_audits, load_audits, register
from hazeline.sources import archive
from hazeline.sources.landing import Landing


def archive_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid archive lines and return them with their file, line number and reason."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    files = archive.filter_files_by_station(landing.archive_files(), landing.stations())
    ingest.quarantine_lines(warehouse, archive.parse_files(files))
    return warehouse.rejected_lines.read().drop("load_no")


def archive_load_report(
    spark: SparkSession,
    folder: str,
    end_date: dt.date = END_DATE,
    lookback_days: int = archive.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Report whether the archive file for each station and day in the reload window is loadable."""
    landing = Landing(spark, folder)
    window = archive.DayRange.looking_back(end_date, lookback_days)
    return load_audits.archive_load_report(
        landing.archive_files(), landing.stations(), window
    )


def staging_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each station's raw rows by staging outcome."""
    layers = open_layers(spark, folder)
    return load_audits.staging_funnel(layers.raw_readings(), layers.stations())


def batch_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stream readings against the batch load, per station and day."""
    layers = open_layers(spark, folder)
    return load_audits.reconcile_stream(layers.raw_readings(), layers.stream_readings())


def load_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ingestion delay of readings, in days."""
    return load_audits.load_delays(open_layers(spark, folder).raw_readings())


def topic_partition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the topic's partition skew and key affinity."""
    return load_audits.topic_partitions(Landing(spark, folder).messages())


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active station and sensor counts per day and trailing week."""
    return load_audits.estimate_active_sensors(
        open_layers(spark, folder).raw_readings()
    )


def city_day_restatements(
    spark: SparkSession,
    folder: str,
    end_date: dt.date = END_DATE,
    lookback_days: int = archive.DEFAULT_LOOKBACK_DAYS,
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Preview the daily run's inserts, deletes and updates to the published city facts."""
    layers = LandingLayers(spark, folder)
    inputs = layers.raw_readings(), layers.station_pages(), layers.archive_files()
    window = archive.DayRange.looking_back(end_date, lookback_days)
    return changes.find_restatements(
        layers.city_facts(), preview_city_facts(*inputs, window, run_time)
    )


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting duplicate readings, where the row that staging keeps affects the result."""
    return content_audits.find_conflicting_readings(
        open_layers(spark, folder).raw_readings()
    )


def unit_conversion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which parameter/unit pairs are converted and which reach the marts in another unit."""
    return content_audits.audit_unit_conversions(
        open_layers(spark, folder).staged_levels()
    )


def station_registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors with no readings, undeclared parameters and unregistered stations."""
    layers = open_layers(spark, folder)
    return register.audit_declared_parameters(layers.staged_levels(), layers.stations())


def station_position_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the coordinates of each station's readings with its registered position."""
    layers = open_layers(spark, folder)
    return register.audit_station_positions(layers.staging(), layers.stations())


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find cities with multiple spellings in the station registry."""
    return register.city_name_variants(open_layers(spark, folder).stations())
