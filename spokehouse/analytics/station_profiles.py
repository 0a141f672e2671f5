"""Cluster stations by their hourly departure profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    zip_with,
)

from spokehouse.functions.clock import key_hour
from spokehouse.runtime.parallel import run_concurrently
from spokehouse.runtime.scratch import materialize

HOURS = range(24)
KMEANS_SEEDS = (1, 2, 3, 4)


def build_hourly_profiles(trips: DataFrame, min_departures: int) -> DataFrame:
    """Return ``departures`` and a ``profile`` of 24 hourly shares for stations with at least ``min_departures``."""
    hourly_counts = trips.groupBy(
        col("start_station_id").alias("station_id"),
        key_hour("start_time_id").alias("hour"),
    ).count()
    shares = (expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in HOURS)
    profiles = hourly_counts.groupBy("station_id").agg(
        F.sum("count").alias("departures"), array(*shares).alias("profile")
    )
    return profiles.filter(col("departures") >= min_departures)


def _with_cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster`` from the lowest-cost k-means run, or the profile itself if too few profiles are distinct."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", col("profile"))
    training = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.0, predictionCol="cluster"
        ).fit(training)

    models = run_concurrently(
        profiles.sparkSession, (partial(fit_kmeans, seed) for seed in KMEANS_SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training).drop("features")


def cluster_stations(
    trips: DataFrame, num_clusters: int = 3, min_departures: int = 20
) -> DataFrame:
    """Return each station's cluster, identified by its lowest station id, and the distance to its centroid."""
    assignments = _with_cluster(
        materialize(build_hourly_profiles(trips, min_departures)), num_clusters
    )
    centroids = assignments.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"),
        array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("centre"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(broadcast(centroids), "cluster").select(
        "station_id", "departures", "cluster_id", distance.alias("distance")
    )
