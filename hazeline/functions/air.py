"""Air-quality rules: plausibility checks, unit conversion, AQI categories and health guidelines."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

PM25 = "pm25"
PM10 = "pm10"
HUMIDITY = "relativehumidity"
TEMPERATURE = "temperature"

# All parameters measured by the network: particulates, gases and weather.
PARAMETERS = (
    PM25,
    PM10,
    "pm1",
    "um003",
    "o3",
    "no2",
    "no",
    "nox",
    "co",
    "so2",
    TEMPERATURE,
    HUMIDITY,
)

# Unit used in the marts. It starts with the micro sign U+00B5, not the Greek letter mu.
MASS_UNIT = "µg/m³"

# Sensors report errors as negative values or as values at or above this threshold.
IMPLAUSIBLE_THRESHOLD = 10000

# Conversion factors from ppm to micrograms per cubic metre, at 25 °C and one atmosphere.
PPM_FACTORS = {
    "co": 1145,
    "no": 1230,
    "no2": 1880,
    "nox": 1880,
    "o3": 1960,
    "so2": 2620,
}

# World Health Organization short-term guideline levels, in micrograms per cubic metre.
GUIDELINES = {PM25: 15, PM10: 45, "no2": 25, "o3": 100}

# Averaging period for each guideline, in hours.
GUIDELINE_HOURS = {PM25: 24, PM10: 24, "no2": 24, "o3": 8}

# AQI categories with their inclusive upper bounds, in micrograms per cubic metre.
CATEGORY_BOUNDS = {
    PM25: {
        "Good": 15,
        "Moderate": 25,
        "Unhealthy for Sensitive Groups": 50,
        "Unhealthy": 100,
        "Very Unhealthy": 250,
        "Hazardous": math.inf,
    },
    PM10: {
        "Good": 45,
        "Moderate": 100,
        "Unhealthy for Sensitive Groups": 150,
        "Unhealthy": math.inf,
    },
}


def lookup_by_parameter(parameter: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the parameter in ``mapping`` by exact match, returning null if it is missing."""
    return coalesce(
        *(when(parameter == name, value) for name, value in mapping.items())
    )


def is_plausible(value: Column) -> Column:
    """Check whether a raw value is in the valid range. NaN fails because Spark sorts it last."""
    return (value >= 0) & (value < IMPLAUSIBLE_THRESHOLD)


def conversion_factor(parameter: Column, units: Column) -> Column:
    """Return the conversion factor to micrograms per cubic metre, or null if none applies."""
    return when(units == "ppm", lookup_by_parameter(parameter, PPM_FACTORS))


def normalized_value(value: Column, parameter: Column, units: Column) -> Column:
    """Convert gas readings from ppm to micrograms per cubic metre, leaving others unchanged."""
    return value * coalesce(conversion_factor(parameter, units), lit(1))


def aqi_category(parameter: Column, level: Column) -> Column:
    """Return the AQI category for a PM2.5 or PM10 level, or null for other parameters."""
    category_exprs = {
        name: coalesce(
            *(when(level <= bound, label) for label, bound in bounds.items())
        )
        for name, bounds in CATEGORY_BOUNDS.items()
    }
    return lookup_by_parameter(parameter, category_exprs)


def guideline(parameter: Column) -> Column:
    """Return the parameter's guideline level, or null if it has none."""
    return lookup_by_parameter(parameter, GUIDELINES)


def has_guideline(parameter: Column) -> Column:
    """Check whether the parameter has a guideline. Supports predicate pushdown."""
    return parameter.isin(*GUIDELINES)


def exceeds_guideline(parameter: Column, level: Column) -> Column:
    """Check whether the level exceeds the guideline; false if the parameter has none."""
    return coalesce(level > guideline(parameter), lit(False))
