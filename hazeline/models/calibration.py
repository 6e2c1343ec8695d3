"""Calibrate low-cost PM2.5 devices against colocated reference monitors.

Optical devices overestimate by a device-specific factor, and more so in humid air, which swells
the particles. The log correction is therefore a weather curve shared by all devices plus a
per-device offset. Devices not seen in training use only the curve.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    percentile_approx,
    when,
    zeroifnull,
)

from hazeline.functions import air, clock
from hazeline.models.linear import WEIGHTS, LinearModel
from hazeline.operators.series import compute_hourly_means
from hazeline.plans.warehouse import Warehouse
from hazeline.reports.faults import PAIR_KEY, colocated_bias, colocated_hours
from hazeline.session import materialize
from hazeline.sources.table import Layout

log = logging.getLogger(__name__)

# Weather readings outside these ranges are sensor faults and are treated as missing.
WEATHER_RANGES = {air.HUMIDITY: (0, 100), air.TEMPERATURE: (0, 60)}

# Device and monitor readings that differ by more than this factor indicate a fault, not a bias.
MAX_TRAINING_RATIO = 4

# Shrinkage prior: a device's offset gets half weight at this many training hours.
OFFSET_PRIOR_HOURS = 6

_NO_CORRECTION = LinearModel(
    {
        f"{name}_{term}": 0.0
        for name in WEATHER_RANGES
        for term in ("linear", "square", "missing")
    }
)
_OFFSETS = Layout({"device_id": "bigint", "offset": "double"})


class Correction:
    """Calibration model persisted in warehouse tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.curve = warehouse.table("models/calibration_curve", WEIGHTS)
        self.offsets = warehouse.table("models/calibration_offsets", _OFFSETS)

    def train(self, df: DataFrame) -> None:
        """Fit the model on :func:`with_weather` rows that have a ``monitor_value``, and save it."""
        log_ratio = log1p("monitor_value") - log1p("device_value")
        inliers = df.filter(F.abs(log_ratio) <= math.log(MAX_TRAINING_RATIO))
        curve = _NO_CORRECTION.refit(inliers, log_ratio)
        weight = count("*") / (count("*") + OFFSET_PRIOR_HOURS)
        offset = percentile_approx(log_ratio - curve.score(), 0.5) * weight
        self.offsets.replace(df.groupBy("device_id").agg(offset.alias("offset")))
        curve.save(self.curve)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``corrected_value`` to :func:`with_weather` rows. Monitor data is not required."""
        log_ratio = LinearModel.load(self.curve).score() + zeroifnull("offset")
        corrected = greatest(expm1(log1p("device_value") + log_ratio), lit(0.0))
        with_offsets = df.join(self.offsets.read(), "device_id", "left")
        return with_offsets.withColumn("corrected_value", corrected).drop("offset")


def calibrate(
    warehouse: Warehouse, staged: DataFrame, stations: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """Train on colocated hourly readings before ``cutoff`` and correct those at or after it."""
    readings = staged.filter(col("parameter").isin(air.PM25, *WEATHER_RANGES))
    hourly = materialize(compute_hourly_means(readings))
    colocated = materialize(colocated_hours(hourly, stations))
    df = with_weather(
        colocated.join(colocated_bias(colocated), PAIR_KEY, "left_semi"), hourly
    )
    df = materialize(
        df.withColumn("hour_start", clock.start_of_epoch_hour(col("hour")))
    )

    correction = Correction(warehouse)
    is_training = col("hour_start") < cutoff
    correction.train(df.filter(is_training))
    corrected = correction.apply(df.filter(~is_training)).select(
        *PAIR_KEY, "hour_start", "device_value", "monitor_value", "corrected_value"
    )
    log.info("median absolute errors: %s", median_errors(corrected))
    return corrected


def with_weather(df: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add per-device weather features to rows of ``device_id``, ``hour`` and ``device_value``."""
    parameter = col("parameter")
    level = col("level")
    scaled, features = [], {}
    for name, (low, high) in WEATHER_RANGES.items():
        is_valid = (parameter == name) & level.between(low, high)
        scaled.append(
            F.max(when(is_valid, (level - low) / (high - low) - 0.5)).alias(name)
        )
        features[f"{name}_linear"] = zeroifnull(name)
        features[f"{name}_square"] = zeroifnull(name) ** 2
        features[f"{name}_missing"] = isnull(name).cast("double")
    readings = hourly.filter(parameter.isin(*WEATHER_RANGES))
    weather = readings.groupBy(col("location_id").alias("device_id"), "hour").agg(
        *scaled
    )
    return df.join(weather, ["device_id", "hour"], "left").withColumns(features)


def median_errors(corrected: DataFrame) -> dict[str, float | None]:
    """Return the median absolute error against the monitor ``before`` and ``after`` correction."""
    errors = (
        percentile_approx(F.abs(col(column) - col("monitor_value")), 0.5).alias(name)
        for name, column in {
            "before": "device_value",
            "after": "corrected_value",
        }.items()
    )
    return corrected.agg(*errors).first().asDict()
