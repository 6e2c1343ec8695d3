"""Detect sensors that gradually drift from their neighbours.

Weather affects all sensors in a city alike. Each sensor's baseline and diurnal cycle are subtracted
from its log readings, followed by the same-day median of its neighbours. A healthy sensor's
residuals are flat noise. A drifting sensor's residuals are flat up to a changepoint and follow a
linear trend after it. The changepoint is found by exhaustive search over the days.

Neighbours are the other sensors measuring the same parameter in the same city. If there are too
few, sensors within a radius are used instead. Their weather can differ for days at a time, so a
higher significance threshold applies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    expm1,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    median,
    pmod,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from hazeline.functions import geo
from hazeline.functions.clock import HOURS_PER_DAY
from hazeline.models.neighbours import assign_neighbourhoods
from hazeline.operators.keyed import keep_highest
from hazeline.operators.proximity import find_pairs_within_radius, to_points
from hazeline.operators.series import compute_hourly_means_by_station
from hazeline.session import checkpoint, materialize

_SENSOR_KEY = ["location_id", "sensors_id", "parameter"]
_POSITION = ("latitude", "longitude")

# Variance floor: no sensor tracks its neighbours to better than about 1%, even if a short series
# suggests otherwise.
_MIN_VARIANCE = 0.01**2

# Levels are clipped from below at this fraction of the sensor's mean to avoid log(0).
_FLOOR = 0.01

# Sensors in large cities are hashed into panels of about this size to keep groups small.
_PANEL_SIZE = 64

# For the radius search, stations are snapped to a grid with a spacing of about 7 km.
_NODES_PER_DEGREE = 16


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds for evaluating a sensor and flagging it as drifting."""

    min_neighbours: int = 2
    reach_km: float = 100.0
    min_days: int = 14
    min_drift_days: int = 7
    min_total_drift: float = 0.2
    min_significance: float = 5.0
    min_distant_significance: float = 8.0


def sensor_drift(
    staged: DataFrame,
    stations: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Return one row per sensor with a ``status`` of ``drifting``, ``steady`` or ``not_judged``.

    ``significance`` is the best-fit slope divided by its standard error. A sensor is ``drifting``
    if its significance and total drift both meet their thresholds, unless a step change fits much
    better or its neighbours disagree with each other by as much. Only drifting sensors get an
    ``onset_date``, the last day at the normal level. ``basis`` is the neighbour group used:
    ``city`` or ``nearby``. For ``not_judged`` sensors, ``reason`` is ``no_parameter``,
    ``always_zero``, ``too_few_days`` or ``too_few_neighbours``.
    """
    cities = assign_neighbourhoods(stations).select("location_id", "city")
    anomalies = materialize(
        _daily_anomalies(staged).join(cities, "location_id", "left")
    )
    valid = anomalies.dropna(subset=["parameter", "anomaly"])
    city_results = checkpoint(
        _classify_sensors(
            _with_city_peers(valid), thresholds, "city", thresholds.min_significance
        )
    )
    unclassified = valid.join(city_results, _SENSOR_KEY, "left_anti")
    nearby = _with_nearby_peers(unclassified, valid, stations, thresholds.reach_km)
    results = city_results.union(
        _classify_sensors(
            nearby, thresholds, "nearby", thresholds.min_distant_significance
        )
    )

    sensors = anomalies.groupBy(*_SENSOR_KEY, "city").agg(
        count("anomaly").alias("own_days")
    )
    drifting = col("drifting")
    own_days = col("own_days")
    status = (
        when(drifting, "drifting").when(~drifting, "steady").otherwise("not_judged")
    )
    reason = (
        when(drifting.isNotNull(), None)
        .when(isnull("parameter"), "no_parameter")
        .when(own_days == 0, "always_zero")
        .when(own_days < thresholds.min_days, "too_few_days")
        .otherwise("too_few_neighbours")
    )
    metric_columns = results.drop(*_SENSOR_KEY).columns
    return sensors.join(results, _SENSOR_KEY, "left").select(
        *_SENSOR_KEY,
        "city",
        status.alias("status"),
        reason.alias("reason"),
        *metric_columns,
    )


def _daily_anomalies(staged: DataFrame) -> DataFrame:
    """Compute each sensor's ``anomaly`` per ``day``; null if it has no positive readings at all."""
    hourly = compute_hourly_means_by_station(staged, _SENSOR_KEY)
    floor = _FLOOR * avg("level").over(Window.partitionBy(*_SENSOR_KEY))
    hourly = hourly.withColumn("level", log(greatest("level", floor)))
    hour_of_day_window = Window.partitionBy(*_SENSOR_KEY, col("hour") % HOURS_PER_DAY)
    anomaly = col("level") - avg("level").over(hour_of_day_window)
    day = F.floor(col("hour") / HOURS_PER_DAY).cast("int").alias("day")
    per_sensor_day = hourly.withColumn("anomaly", anomaly).groupBy(*_SENSOR_KEY, day)
    return per_sensor_day.agg(median("anomaly").alias("anomaly"))


def _with_city_peers(anomalies: DataFrame) -> DataFrame:
    """Add ``peers``: the sorted same-day anomalies of the other sensors in the same city panel."""
    sensor_count = count_distinct("location_id", "sensors_id")
    panel_counts = anomalies.groupBy("city", "parameter").agg(
        ceil(sensor_count / _PANEL_SIZE).alias("panels")
    )
    panel_window = Window.partitionBy(
        "city", "parameter", "day", pmod(F.hash(*_SENSOR_KEY), "panels")
    )
    current_sensor = struct("anomaly", "location_id", "sensors_id")
    members = sort_array(collect_list(current_sensor).over(panel_window))
    peers = array_remove(members, current_sensor)["anomaly"]
    return anomalies.join(panel_counts, ["city", "parameter"]).withColumn(
        "peers", peers
    )


def _with_nearby_peers(
    unclassified: DataFrame, anomalies: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``peers``: the mean anomaly of the other sensors at each grid node within the radius.

    Aggregating by node bounds the comparisons per sensor-day, even next to a large city. Node
    aggregates are collected into one array per one-degree tile, which avoids shuffling pairs.
    """
    snapped_coordinates = (
        (F.round(col(name) * _NODES_PER_DEGREE) / _NODES_PER_DEGREE).alias(name)
        for name in _POSITION
    )
    station_nodes = to_points(stations).select(
        col("id").alias("location_id"), struct(*snapped_coordinates).alias("node")
    )
    nodes = checkpoint(
        station_nodes.select(col("node").alias("id"), "node.*").distinct()
    )
    tile_node_pairs = find_pairs_within_radius(nodes, nodes, radius_km).select(
        _tile("probe_id"), "target_id"
    )
    tiles = (
        tile_node_pairs.distinct()
        .groupBy("target_id")
        .agg(collect_list("tile").alias("tiles"))
    )
    per_node = anomalies.join(station_nodes, "location_id").groupBy(
        col("node").alias("target_id"), "parameter", "day"
    )
    sums = per_node.agg(F.sum("anomaly").alias("total"), count("*").alias("sensors"))

    join_keys = ["tile", "parameter", "day"]
    replicated = (
        sums.join(tiles, "target_id").withColumn("tile", explode("tiles")).drop("tiles")
    )
    entry = struct("target_id", "total", "sensors", *_cartesian_columns("target_id"))
    candidates = (
        replicated.repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(collect_list(entry).alias("around"))
    )
    joined = (
        unclassified.join(station_nodes, "location_id")
        .select("*", _tile("node"))
        .join(candidates, join_keys)
    )

    # Convert the radius to a chord length, which is much cheaper to compare than arc distance.
    diameter = 2 * geo.EARTH_RADIUS_KM
    chord = diameter * math.sin(min(radius_km / diameter, math.pi / 2))

    def is_within_radius(candidate: Column) -> Column:
        x, y, z = ((candidate[axis] - col(axis)) ** 2 for axis in "xyz")
        return x + y + z <= chord**2

    def leave_one_out_mean(candidate: Column) -> Column:
        is_own_node = (col("node") == candidate["target_id"]).cast("int")
        return try_divide(
            candidate["total"] - is_own_node * col("anomaly"),
            candidate["sensors"] - is_own_node,
        )

    peers = array_compact(
        transform(F.filter("around", is_within_radius), leave_one_out_mean)
    )
    return joined.select("*", *_cartesian_columns("node")).withColumn(
        "peers", sort_array(peers)
    )


def _tile(node_column: str) -> Column:
    return struct(
        *(F.floor(col(node_column)[name]).alias(name) for name in _POSITION)
    ).alias("tile")


def _cartesian_columns(node_column: str) -> list[Column]:
    axes = geo.cartesian_km(*(col(node_column)[name] for name in _POSITION))
    return [value.alias(axis) for axis, value in axes.items()]


def _classify_sensors(
    anomalies: DataFrame,
    thresholds: DriftThresholds,
    basis: str,
    min_significance: float,
) -> DataFrame:
    """Return drift metrics for each sensor that has enough days with enough ``peers``."""
    peer_count = size("peers")
    low, high = (
        get("peers", shiftright(index, 1)) for index in (peer_count - 1, peer_count)
    )
    # Using a generator evaluates the peers once, and only the two middle values are shuffled.
    median_bounds = array(struct(low.alias("low"), high.alias("high")))
    exploded_bounds = inline(
        when(peer_count >= thresholds.min_neighbours, median_bounds)
    )
    low, high = col("low"), col("high")
    residual = col("anomaly") - (low + high) / 2
    sensor_window = Window.partitionBy(*_SENSOR_KEY)
    # Guard against false positives: if one of two neighbours drifts, their median deviates from a
    # healthy sensor by half the gap between them.
    exceeds_peer_spread = F.sum(residual**2).over(sensor_window) > F.sum(
        (high - low) ** 2
    ).over(sensor_window)
    residuals = anomalies.select(
        *_SENSOR_KEY, "day", "anomaly", exploded_bounds
    ).select(
        *_SENSOR_KEY,
        "day",
        residual.alias("residual"),
        exceeds_peer_spread.alias("stands_apart"),
    )
    total_drift = col("slope") * (col("last_day") - col("day"))
    variance = greatest(try_divide("bend_error", col("days") - 3), lit(_MIN_VARIANCE))
    significance = sqrt(col("bend_gain") / variance)
    drifting = (
        (significance >= min_significance)
        & (F.abs(total_drift) >= math.log1p(thresholds.min_total_drift))
        & (col("jump_error") >= col("bend_error") / 2)
        & col("stands_apart")
    )
    return _best_changepoints(residuals, thresholds).select(
        *_SENSOR_KEY,
        lit(basis).alias("basis"),
        col("days").alias("days_compared"),
        drifting.alias("drifting"),
        when(drifting, date_from_unix_date("day")).alias("onset_date"),
        (expm1("slope") * 100).alias("drift_pct_per_day"),
        (expm1(total_drift) * 100).alias("total_drift_pct"),
        significance.alias("significance"),
    )


def _best_changepoints(residuals: DataFrame, thresholds: DriftThresholds) -> DataFrame:
    """Find the ``day`` after which a linear trend best explains each sensor's residuals.

    Cumulative sums over the subsequent days give the least-squares fit for all candidate days at
    once, for both a hinge model and, as a comparison, a step-change model.
    """
    sensor_window = Window.partitionBy(*_SENSOR_KEY)
    later_days_window = sensor_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    t = col("t")
    y = col("y")
    n_days = col("days")
    n_after = col("after")
    sum_t, sum_y = col("sum_t"), col("sum_y")
    sums = residuals.withColumns(
        {
            "days": count("*").over(sensor_window),
            "last_day": F.max("day").over(sensor_window),
            "t": (col("day") - F.min("day").over(sensor_window)).cast("double"),
            "y": col("residual") - avg("residual").over(sensor_window),
        }
    ).withColumns(
        {
            "variation": F.sum(y * y).over(sensor_window),
            "after": count("*").over(later_days_window),
            "sum_t": F.sum(t).over(later_days_window),
            "sum_tt": F.sum(t * t).over(later_days_window),
            "sum_y": F.sum(y).over(later_days_window),
            "sum_ty": F.sum(t * y).over(later_days_window),
        }
    )

    def fit_slope_and_gain(
        sum_x: Column, sum_xx: Column, sum_xy: Column
    ) -> tuple[Column, Column]:
        slope = try_divide(sum_xy, sum_xx - sum_x * sum_x / n_days)
        return slope, slope * sum_xy

    slope, hinge_gain = fit_slope_and_gain(
        sum_t - n_after * t,
        col("sum_tt") - 2 * t * sum_t + n_after * t * t,
        col("sum_ty") - t * sum_y,
    )
    _, step_gain = fit_slope_and_gain(n_after, n_after, sum_y)
    fits = sums.withColumns(
        {
            "slope": slope,
            "bend_gain": hinge_gain,
            "bend_error": col("variation") - hinge_gain,
            "jump_error": col("variation") - F.max(step_gain).over(sensor_window),
        }
    )
    candidates = fits.filter(
        (n_days >= thresholds.min_days) & (n_after >= thresholds.min_drift_days)
    )
    return keep_highest(candidates, _SENSOR_KEY, ["bend_gain", -col("day")])
