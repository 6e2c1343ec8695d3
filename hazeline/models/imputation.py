"""Impute the hourly readings that are missing during long outages.

On a log scale, each estimate is the series' mean for that hour of day plus a coefficient times its
neighbours' mean anomaly in the missing hour. Neighbours are the other stations in the city, falling
back to the region if none of them reported. The coefficient is fitted per parameter on the observed
hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expm1,
    floor,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from hazeline.functions import clock
from hazeline.models.neighbours import assign_neighbourhoods
from hazeline.operators.series import compute_hourly_means_by_station
from hazeline.operators.sizing import repartition_by_size
from hazeline.schemas import SERIES_KEY
from hazeline.session import checkpoint, materialize

MIN_OUTAGE_HOURS = 24

# Neighbourhood scopes in priority order, most informative first.
_SCOPES = ("city", "region")

_OUTAGE_COLUMNS = ["outage_start", "outage_hours", "ongoing"]


def impute_outages(
    staged: DataFrame, stations: DataFrame, min_outage_hours: int = MIN_OUTAGE_HOURS
) -> DataFrame:
    """Return one row per outage hour with an ``estimate`` and its ``basis``.

    An outage starts after a reading and ends at the series' next reading or, if ``ongoing``, at the
    network's latest hour. ``basis`` is ``city``, ``region`` or, if no neighbour reported,
    ``own_pattern``. An outage with hours that cannot be imputed gets one row with a null hour and a
    ``reason``: ``reports_rarely`` if the series is too infrequent to expect hourly readings, or
    ``network_silent`` if the hours fall on days with no data from any station (for example, after
    a clock error).
    """
    hourly = compute_hourly_means_by_station(
        staged.filter(isnotnull("parameter")), SERIES_KEY
    )
    neighbourhoods = checkpoint(assign_neighbourhoods(stations))
    observed = materialize(
        _group_by_day(_with_anomaly(hourly)).join(neighbourhoods, "location_id", "left")
    )
    observed_hours = observed.select(*SERIES_KEY, inline("hours"))
    outages = materialize(_find_outages(observed_hours, min_outage_hours))
    imputable = outages.filter("reports_often").join(
        neighbourhoods, "location_id", "left"
    )
    enriched_days = outage_days = imputable.withColumn("day", explode("days")).drop(
        "days"
    )

    for scope in _SCOPES:
        join_keys = [scope, "parameter", "day"]
        outage_keys = outage_days.select(
            *join_keys, lit(True).alias("wanted")
        ).distinct()
        anomaly_stats = _aggregate_anomalies(observed, scope).join(
            outage_keys, join_keys, "left"
        )
        anomaly_stats = materialize(
            anomaly_stats.withColumn("sums", when(col("wanted"), col("sums")))
        )
        signals = anomaly_stats.filter("wanted").join(
            _fit_anomaly_slopes(anomaly_stats), "parameter"
        )
        enriched_days = enriched_days.join(
            signals.select(*join_keys, struct("share", "sums").alias(f"{scope}_day")),
            join_keys,
            "left",
        )

    signal = coalesce(*map(_neighbour_signal, _SCOPES))
    estimate = expm1(col("usual") + zeroifnull(signal["anomaly"]))
    estimates = _explode_outage_hours(enriched_days).select(
        *SERIES_KEY,
        clock.start_of_epoch_hour(col("hour")).alias("hour_start"),
        greatest(estimate, lit(0.0)).alias("estimate"),
        coalesce(signal["basis"], lit("own_pattern")).alias("basis"),
        zeroifnull(signal["neighbours"]).alias("neighbours"),
        *_OUTAGE_COLUMNS,
    )
    days_spanned = _epoch_day(col("last")) - _epoch_day(col("first")) + 1
    reason = when(~col("reports_often"), "reports_rarely").when(
        size("days") < days_spanned, "network_silent"
    )
    skip_reasons = outages.select(
        *SERIES_KEY, *_OUTAGE_COLUMNS, reason.alias("reason")
    ).dropna(subset="reason")
    return estimates.unionByName(skip_reasons, allowMissingColumns=True)


def _epoch_day(hour: Column) -> Column:
    return floor(hour / clock.HOURS_PER_DAY)


def _hour_of_day() -> Column:
    return pmod("hour", lit(clock.HOURS_PER_DAY))


def _with_anomaly(hourly: DataFrame) -> DataFrame:
    """Add the hour-of-day baseline (``usual``), ``anomaly`` and following gap (``silence``)."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    hour_of_day_window = Window.partitionBy(*SERIES_KEY, "time_of_day")
    gap_hours = lead("hour").over(series_window) - col("hour") - 1
    return (
        hourly.withColumns({"silence": gap_hours, "time_of_day": _hour_of_day()})
        .withColumn("usual", avg(log1p("level")).over(hour_of_day_window))
        .withColumn("anomaly", log1p("level") - col("usual"))
        .drop("level")
    )


def _group_by_day(hourly: DataFrame) -> DataFrame:
    """Collect rows into one ``hours`` array per series and ``day`` to reduce shuffle volume."""
    hourly_values = struct(*hourly.drop(*SERIES_KEY).columns)
    per_series_day = hourly.groupBy(*SERIES_KEY, _epoch_day(col("hour")).alias("day"))
    return per_series_day.agg(sort_array(collect_list(hourly_values)).alias("hours"))


def _find_outages(observed: DataFrame, min_outage_hours: int) -> DataFrame:
    """Return each outage's ``first`` and ``last`` hour and its ``days`` with network data.

    Each row also includes the series' diurnal profile and whether it reports frequently.
    """
    hour, gap_hours = col("hour"), col("silence")
    network_coverage = observed.agg(
        struct(F.max(hour).alias("end"), collect_set(_epoch_day(hour)).alias("days"))
    )
    network_coverage = checkpoint(network_coverage).scalar()
    hour_of_day_stats = observed.groupBy(*SERIES_KEY, "time_of_day").agg(
        F.max("usual").alias("usual"),
        count(gap_hours).alias("steps"),
        count_if(gap_hours + 1 < min_outage_hours).alias("short_steps"),
    )
    series_profiles = hour_of_day_stats.groupBy(*SERIES_KEY).agg(
        map_from_entries(collect_list(struct("time_of_day", "usual"))).alias("pattern"),
        avg("usual").alias("overall"),
        (F.sum("short_steps") * 2 > F.sum("steps")).alias("reports_often"),
    )
    duration = coalesce(gap_hours, network_coverage["end"] - hour)
    first_hour, last_hour = hour + 1, hour + duration
    outages = observed.filter(duration >= min_outage_hours).select(
        *SERIES_KEY,
        clock.start_of_epoch_hour(first_hour).alias("outage_start"),
        duration.alias("outage_hours"),
        gap_hours.isNull().alias("ongoing"),
        first_hour.alias("first"),
        last_hour.alias("last"),
        network_coverage["days"].alias("days"),
    )
    day_bounds = _epoch_day(col("first")), _epoch_day(col("last"))
    outages = outages.withColumn(
        "days", F.filter("days", lambda day: day.between(*day_bounds))
    )
    return outages.join(series_profiles, SERIES_KEY)


def _explode_outage_hours(outage_days: DataFrame) -> DataFrame:
    """Explode outage days into hours and add the series' hour-of-day baseline (``usual``)."""
    day_start = col("day") * clock.HOURS_PER_DAY
    hour_bounds = greatest("first", day_start), least(
        "last", day_start + (clock.HOURS_PER_DAY - 1)
    )
    baseline = coalesce(try_element_at("pattern", _hour_of_day()), "overall")
    return outage_days.withColumn("hour", explode(sequence(*hour_bounds))).withColumn(
        "usual", baseline
    )


def _neighbour_signal(scope: str) -> Column:
    """Estimate a missing hour's anomaly from the neighbours in ``scope``; null if none reported."""
    day_stats = col(f"{scope}_day")
    sums = try_element_at(day_stats["sums"], _hour_of_day())
    signal = struct(
        lit(scope).alias("basis"),
        sums["stations"].alias("neighbours"),
        (day_stats["share"] * sums["total"] / sums["stations"]).alias("anomaly"),
    )
    return when(sums.isNotNull(), signal)


def _aggregate_anomalies(observed: DataFrame, scope: str) -> DataFrame:
    """Compute hourly ``sums`` and regression statistics per neighbourhood, parameter and day.

    For n stations whose anomalies a sum to T, the leave-one-out mean is (T - a) / (n - 1). The
    inputs to :func:`_fit_anomaly_slopes` can therefore be derived from T and the sum of squares,
    without a self-join.
    """
    group_keys = [scope, "parameter", "day"]
    anomaly = col("anomaly")
    daily = observed.filter(isnotnull(scope)).select(
        *group_keys, "hours.time_of_day", "hours.anomaly"
    )
    repartitioned = repartition_by_size(
        daily, observed.count() * clock.HOURS_PER_DAY, *group_keys
    )
    hourly = repartitioned.select(
        *group_keys, inline(arrays_zip("time_of_day", "anomaly"))
    )
    sums = hourly.groupBy(*group_keys, "time_of_day").agg(
        count("*").alias("stations"),
        F.sum(anomaly).alias("total"),
        F.sum(anomaly * anomaly).alias("squares"),
    )

    n = col("stations")
    total = col("total")
    sum_squares = col("squares")
    sum_cross_products = try_divide(total * total - sum_squares, n - 1)
    neighbour_sum_squares = try_divide(
        (n - 2) * total * total + sum_squares, (n - 1) ** 2
    )
    entry = struct("time_of_day", struct(n, total))
    return sums.groupBy(*group_keys).agg(
        map_from_entries(collect_list(entry)).alias("sums"),
        F.sum(sum_cross_products).alias("own_by_others"),
        F.sum(neighbour_sum_squares).alias("others_squared"),
    )


def _fit_anomaly_slopes(anomaly_stats: DataFrame) -> DataFrame:
    """Regress anomalies on their leave-one-out mean per parameter, clipping the slope to [0, 1]."""
    slope = try_divide(F.sum("own_by_others"), F.sum("others_squared"))
    clipped_slope = least(greatest(slope, lit(0.0)), lit(1.0))
    valid_stats = anomaly_stats.filter(isnotnull("own_by_others"))
    return valid_stats.groupBy("parameter").agg(clipped_slope.alias("share"))
