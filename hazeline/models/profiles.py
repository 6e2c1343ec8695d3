"""Cluster stations by diurnal PM2.5 profile, such as rush-hour peaks or night-time smoke."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
)

from hazeline.functions.air import PM25
from hazeline.functions.clock import HOURS_PER_DAY
from hazeline.operators.city_facts import with_local_time
from hazeline.plans.warehouse import Warehouse
from hazeline.session import checkpoint
from hazeline.sources.table import Layout

CLUSTERS = 4

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
RESTARTS = 3
MAX_ITERATIONS = 100

CLUSTER_PROFILES = Layout(
    {
        "cluster_id": "bigint",
        "local_hour": "int",
        "mean_offset": "double",
        "stations": "bigint",
    }
)


def daily_profiles(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the ``profile`` of each station with PM2.5 readings for all 24 local hours.

    Each element is that hour's mean log value minus the mean across all 24 hours, so the profile
    captures the diurnal shape regardless of the overall level.
    """
    local_readings = with_local_time(staged.filter(col("parameter") == PM25), stations)
    hourly_means = local_readings.groupBy("location_id", "measurement_hour").agg(
        avg(log1p("value_normalized")).alias("level")
    )
    offset = col("level") - avg("level").over(Window.partitionBy("location_id"))
    sorted_hours = sort_array(collect_list(struct("measurement_hour", "offset")))
    per_station = hourly_means.withColumn("offset", offset).groupBy("location_id")
    profiles = per_station.agg(sorted_hours["offset"].alias("profile"))
    return profiles.filter(size("profile") == HOURS_PER_DAY)


def cluster_stations(
    warehouse: Warehouse,
    staged: DataFrame,
    stations: DataFrame,
    num_clusters: int = CLUSTERS,
) -> DataFrame:
    """Return each station's diurnal range (``swing``) and ``cluster_id``.

    A cluster's ID is its smallest station ID. The mean profile of each cluster is written to
    ``models/cluster_profiles``.
    """
    assigned = _with_cluster(checkpoint(daily_profiles(staged, stations)), num_clusters)
    cluster_ids = assigned.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id")
    )
    # Safe to broadcast: one row per cluster, regardless of the number of stations.
    members = assigned.join(broadcast(cluster_ids), "cluster")

    hourly_offsets = members.select(
        "cluster_id", posexplode("profile").alias("local_hour", "offset")
    )
    mean_profiles = hourly_offsets.groupBy("cluster_id", "local_hour").agg(
        avg("offset").alias("mean_offset"), count("*").alias("stations")
    )
    warehouse.table("models/cluster_profiles", CLUSTER_PROFILES).replace(mean_profiles)

    diurnal_range = array_max("profile") - array_min("profile")
    return members.select("location_id", diurnal_range.alias("swing"), "cluster_id")


def _with_cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    # MLlib's k-means fails unless it can find at least two distinct centroids.
    (has_distinct_profiles,) = profiles.agg(F.min("profile") < F.max("profile")).first()
    if num_clusters == 1 or not has_distinct_profiles:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=num_clusters, maxIter=MAX_ITERATIONS, predictionCol="cluster")
    models = [kmeans.setSeed(seed).fit(points) for seed in range(RESTARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
