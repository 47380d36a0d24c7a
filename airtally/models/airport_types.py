"""Cluster airports by the hourly distribution of their scheduled departures."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import hour_of_day
from airtally.functions.text import all_present
from airtally.operators.parsing import filter_valid_times
from airtally.workspace import materialize

HOURS = 24
_AIRPORTS_PER_TASK = 10_000
_MAX_KMEANS_ATTEMPTS = 50


def build_hourly_profiles(flights: DataFrame, min_flights: int) -> DataFrame:
    """Build a ``profile`` of hourly departure shares per origin with at least ``min_flights``."""
    scheduled = filter_valid_times(flights.filter(all_present("origin")), ["sched_dep"])
    per_hour = scheduled.groupBy(
        "origin", hour_of_day(F.col("sched_dep_s")).alias("hour")
    ).count()
    airports = per_hour.groupBy("origin").agg(
        F.sum("count").alias("flights"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS - 1)),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("flights"),
    )
    return airports.filter(F.col("flights") >= min_flights).select(
        "origin", "flights", profile.alias("profile")
    )


def cluster_airports(
    flights: DataFrame, k: int = 4, min_flights: int = 20
) -> DataFrame:
    """Return each airport's k-means cluster and its profile's squared distance to the centroid.

    Clusters are numbered in ascending order of mean departure hour.
    """
    profiles = materialize(build_hourly_profiles(flights, min_flights))
    centroids = sorted(
        _fit_centroids(profiles, k), key=lambda centroid: centroid @ np.arange(HOURS)
    )
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return profiles.withColumn("nearest", F.array_min(F.array(*candidates))).select(
        "origin",
        "flights",
        F.col("nearest.number").alias("cluster_id"),
        F.col("nearest.distance").alias("squared_distance"),
    )


def _fit_centroids(profiles: DataFrame, k: int) -> list[np.ndarray]:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    airport_count, distinct_count = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    if not airport_count:
        return [np.zeros(HOURS)]
    # Random initialization depends on partitioning and row order, so make both deterministic.
    points = materialize(
        profiles.repartition(airport_count // _AIRPORTS_PER_TASK + 2, "origin")
        .sortWithinPartitions("origin")
        .select(array_to_vector(F.col("profile")).alias("features"))
    )
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        # The default block solver fails when there are fewer than k distinct points.
        model = KMeans(k=k, seed=seed, maxIter=10_000, tol=1e-12, solver="row").fit(
            points
        )
        sizes = model.summary.clusterSizes
        centroids = [
            centroid for centroid, size in zip(model.clusterCenters(), sizes) if size
        ]
        if len(centroids) == min(k, distinct_count):
            return centroids
    raise RuntimeError(
        f"k-means left a cluster empty from {_MAX_KMEANS_ATTEMPTS} different starts"
    )


def _squared_distance(centroid: np.ndarray) -> Column:
    squared_diffs = F.zip_with(
        "profile", F.lit(centroid), lambda share, mean: (share - mean) ** 2
    )
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
