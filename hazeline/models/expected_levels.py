"""Compare each station's daily level with the prediction of a two-way fixed effects model.

The model is ``ln(1 + level) = station effect + city-day effect``, fitted by least squares. Missing
data couples the two sets of effects, but either set can be eliminated exactly. The larger set is
eliminated in each city, leaving one equation per ``kept`` effect: per day for a city with many
stations, per station for a long history. Each block of ``eliminated`` effects produces partial
normal equations, which Spark then sums.

Functions that run in tasks are nested so that they are serialized to the executors with the job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_distinct,
    exp,
    greatest,
    log1p,
    pmod,
    unix_date,
    when,
    zeroifnull,
)

from hazeline.functions.air import PM25
from hazeline.operators.city_facts import with_city
from hazeline.session import materialize

BLOCK_SIZE = 2000


def compute_departure_ratios(
    staged: DataFrame,
    stations: DataFrame,
    block_size: int = BLOCK_SIZE,
    parameter: str = PM25,
) -> DataFrame:
    """Return each station-day's ``observed`` mean and ``departure`` (1 = expected, 2 = double)."""
    per_station_day = staged.filter(col("parameter") == parameter).groupBy(
        "location_id", "measurement_date"
    )
    observed = per_station_day.agg(avg("value_normalized").alias("observed"))
    city_stations = stations.filter(col("locality") != "")
    levels = with_city(observed, city_stations).withColumn("level", log1p("observed"))
    levels = materialize(_with_effect_roles(materialize(levels), block_size))
    effects = _solve_kept_effects(_build_normal_equations(levels))

    partial_residual = col("level") - zeroifnull("effect")
    residual = partial_residual - avg(partial_residual).over(
        Window.partitionBy("city", "eliminated")
    )
    return levels.join(effects, ["city", "kept"], "left").select(
        "location_id",
        "measurement_date",
        "city",
        "observed",
        exp(residual).alias("departure"),
    )


def _with_effect_roles(levels: DataFrame, block_size: int) -> DataFrame:
    """Add the ``kept`` and ``eliminated`` effect IDs, and hash the latter into a ``block``."""
    station = col("location_id")
    day = unix_date("measurement_date")
    city_counts = levels.groupBy("city").agg(
        count_distinct(station).alias("stations"), count_distinct(day).alias("days")
    )
    keep_day_effects = col("days") <= col("stations")
    eliminated = when(keep_day_effects, station).otherwise(day)
    block_count = ceil(greatest("stations", "days") / block_size)
    return levels.join(city_counts, "city").select(
        *levels.columns,
        when(keep_day_effects, day).otherwise(station).alias("kept"),
        eliminated.alias("eliminated"),
        pmod(F.hash(eliminated), block_count).alias("block"),
    )


def _build_normal_equations(levels: DataFrame) -> DataFrame:
    """Build each city's normal equations as the nonzero entries of the upper triangle.

    The right-hand side is stored with the diagonal entries.
    """

    def build_partial_equations(key: tuple, block: pa.Table) -> pa.Table:
        _, eliminated_idx = np.unique(
            block["eliminated"].to_numpy(), return_inverse=True
        )
        kept_ids, kept_idx = np.unique(block["kept"].to_numpy(), return_inverse=True)
        level = block["level"].to_numpy()
        counts = np.bincount(eliminated_idx)
        incidence = np.zeros((len(counts), len(kept_ids)))
        incidence[eliminated_idx, kept_idx] = 1

        lhs = np.diag(incidence.sum(axis=0)) - (incidence.T / counts) @ incidence
        rhs = np.bincount(
            kept_idx,
            level - (np.bincount(eliminated_idx, level) / counts)[eliminated_idx],
        )
        row, column = np.nonzero(np.triu(lhs))
        return pa.table(
            {
                "city": pa.repeat(key[0], len(row)),
                "kept": kept_ids[row],
                "other": kept_ids[column],
                "left": lhs[row, column],
                "right": rhs[row] * (row == column),
            }
        )

    blocks = levels.select("city", "block", "kept", "eliminated", "level").groupBy(
        "city", "block"
    )
    partial_equations = blocks.applyInArrow(
        build_partial_equations,
        "city string, kept bigint, other bigint, left double, right double",
    )
    sums = (F.sum(side).alias(side) for side in ("left", "right"))
    return partial_equations.groupBy("city", "kept", "other").agg(*sums)


def _solve_kept_effects(equations: DataFrame) -> DataFrame:
    """Solve each city's rank-deficient system. All solutions give the same fitted values."""

    def solve(key: tuple, entries: pa.Table) -> pa.Table:
        kept_ids, row = np.unique(entries["kept"].to_numpy(), return_inverse=True)
        column = np.searchsorted(kept_ids, entries["other"].to_numpy())
        lhs = np.zeros((len(kept_ids), len(kept_ids)))
        lhs[row, column] = lhs[column, row] = entries["left"].to_numpy()
        rhs = np.bincount(row, entries["right"].to_numpy())
        effects = np.linalg.lstsq(lhs, rhs, rcond=1e-11)[0]
        return pa.table(
            {
                "city": pa.repeat(key[0], len(kept_ids)),
                "kept": kept_ids,
                "effect": effects,
            }
        )

    return equations.groupBy("city").applyInArrow(
        solve, "city string, kept bigint, effect double"
    )
