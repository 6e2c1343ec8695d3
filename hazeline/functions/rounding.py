"""Deterministic rounding for published metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

STABLE_DECIMALS = 6


def remove_float_noise(value: Column) -> Column:
    """Round to six decimals to remove floating-point noise caused by summation order."""
    return F.round(value, STABLE_DECIMALS)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half away from zero, deterministically across runs.

    After a shuffle, a mean of exactly 1.005 may evaluate to 1.00499999... or 1.00500000...;
    removing floating-point noise first gives 1.01 in both cases.
    """
    return F.round(remove_float_noise(value), decimals)


def percentage(part: Column, whole: Column, decimals: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``whole``, or null if ``whole`` is zero."""
    return round_half_up(try_divide(part * 100.0, whole), decimals)
