"""Cluster employees by their shift start times.

Uses k-means initialized with one centroid per time block, rather than randomly as in MLlib.
This keeps cluster IDs and their meaning stable across runs, and the result is never worse than
grouping employees by their most frequent block.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.relational import filter_not_null
from shiftledger.storage.scratch import materialize

TIME_BLOCKS = range(6)
_HOURS_PER_BLOCK = 4
_START_TIME_COLUMN = "work_summary_start_time"


def build_shift_profiles(lines: DataFrame) -> DataFrame:
    """Compute each employee's ``shift_count`` and ``profile``, the fraction of shifts starting in each time block."""
    shifts = (
        filter_not_null(lines, "employee_id", _START_TIME_COLUMN)
        .select("employee_id", _START_TIME_COLUMN)
        .distinct()
    )
    shifts = shifts.withColumn(
        "block", F.expr(f"hour({_START_TIME_COLUMN}) div {_HOURS_PER_BLOCK}")
    )
    block_shares = [
        F.expr(f"count_if(block = {block}) / count(*)") for block in TIME_BLOCKS
    ]
    return shifts.groupBy("employee_id").agg(
        F.count("*").alias("shift_count"), F.array(*block_shares).alias("profile")
    )


def _points_to_literal(points: np.ndarray) -> Column:
    """Encode points as a single literal, which codegen passes by reference, to avoid recompiling on each iteration."""
    return F.from_json(F.lit(json.dumps(points.tolist())), "array<array<double>>")


def _squared_distance(point: Column) -> Column:
    squared_diffs = F.zip_with("profile", point, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each profile, breaking ties by the lowest index."""
    distances = F.transform(
        _points_to_literal(centroids),
        lambda centroid, index: F.struct(
            _squared_distance(centroid), index.alias("no")
        ),
    )
    return F.array_min(distances)["no"]


def _mean_profile() -> Column:
    return F.expr(
        f"array({', '.join(f'avg(profile[{block}])' for block in TIME_BLOCKS)})"
    ).alias("mean_profile")


def _run_kmeans_iteration(
    profiles: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the updated cluster means and the fraction of profiles assigned the same cluster by both sets of centroids."""
    assignments = profiles.withColumns(
        {
            "cluster_id": _nearest_centroid(centroids),
            "earlier_id": _nearest_centroid(previous_centroids),
        }
    )
    clusters = assignments.groupBy("cluster_id").agg(
        _mean_profile(),
        F.count("*").alias("size"),
        F.count_if(F.expr("cluster_id = earlier_id")).alias("stayed"),
    )
    means = centroids.copy()
    total_count = 0
    unchanged_count = 0
    for cluster in clusters.collect():
        means[cluster.cluster_id] = cluster.mean_profile
        total_count = total_count + cluster.size
        unchanged_count = unchanged_count + cluster.stayed
    return means, unchanged_count / total_count if total_count else 1.0


def cluster_employees(
    lines: DataFrame, convergence_threshold: float = 0.995
) -> DataFrame:
    """Add ``cluster_id`` and the ``distance`` to that cluster's mean to each employee's profile.

    Iteration stops once the fraction of employees nearest to their own cluster's mean reaches
    ``convergence_threshold``. Each iteration is one aggregation that collects only the six cluster
    means and their counts to the driver.
    """
    profiles = materialize(build_shift_profiles(lines), "shift-profiles")
    centroids = np.identity(len(TIME_BLOCKS))
    means, _ = _run_kmeans_iteration(profiles, centroids, centroids)
    while True:
        next_means, unchanged_fraction = _run_kmeans_iteration(
            profiles, means, centroids
        )
        if unchanged_fraction >= convergence_threshold:
            break
        centroids, means = means, next_means

    distance = F.sqrt(_squared_distance(F.get(_points_to_literal(means), "cluster_id")))
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids)).withColumn(
        "distance", distance
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's mean profile and employee count."""
    return clustered.groupBy("cluster_id").agg(
        _mean_profile(), F.count("*").alias("employees")
    )
