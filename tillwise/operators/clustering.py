"""K-means initialized from existing cluster assignments.

MLlib's k-means initializes from a sample, so its clusters depend on how the rows are partitioned.
Starting from given assignments makes the result deterministic, and never worse than those
assignments.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centroids = list[list[float]]

# Convergence threshold: the largest fraction of points that may still change clusters.
_SETTLED_SHARE = 0.01
MAX_PASSES = 1000


def standardize_features(rows: DataFrame, features: Sequence[Column]) -> Column:
    """Return the features as an array, each scaled to mean 0 and variance 1 over ``rows``."""
    moments = rows.agg(*(F.struct(F.avg(x), F.stddev_pop(x)) for x in features)).first()
    scaled = [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    return F.array(*scaled)


def run_kmeans(points: DataFrame, num_clusters: int, dimensions: int) -> DataFrame:
    """Reassign each ``point`` to the nearest centroid's ``group`` (1-based) until convergence.

    Each iteration runs one aggregation, which collects a row per cluster. Raises ``RuntimeError``
    if the clusters have not converged after ``MAX_PASSES`` iterations.
    """
    assigned = F.col("group")
    summary = _summarize_clusters(points, assigned, assigned, F.lit(0.0), dimensions)
    if not summary:
        return points.withColumn("group", assigned.cast("int"))
    for _ in range(MAX_PASSES):
        centroids = _update_centroids(summary, num_clusters)
        was_reseeded = len(centroids) > len(summary)
        distances = _squared_distances(centroids)
        nearest = F.array_position(distances, F.array_min(distances))
        summary = _summarize_clusters(
            points, nearest, assigned, F.array_min(distances), dimensions
        )
        num_moved, num_points = (
            sum(row[name] for row in summary) for name in ("moved", "size")
        )
        if num_moved <= _SETTLED_SHARE * num_points and not was_reseeded:
            return points.withColumn("group", assigned.cast("int"))
        assigned = nearest
    raise RuntimeError(f"the groups have not settled after {MAX_PASSES} passes")


def _squared_distances(centroids: Centroids) -> Column:
    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"), distance_to
    )


def _summarize_clusters(
    points: DataFrame,
    group: Column,
    previous_group: Column,
    distance: Column,
    dimensions: int,
) -> list[Row]:
    # Round the means to remove floating-point noise that depends on summation order.
    means = [F.round(F.avg(F.col("point")[axis]), 9) for axis in range(dimensions)]
    summary = points.groupBy(group.alias("number")).agg(
        F.array(*means).alias("mean"),
        F.count("*").alias("size"),
        F.count_if(group != previous_group).alias("moved"),
        F.max(F.struct(distance.alias("distance"), "point")).alias("farthest"),
    )
    return sorted(summary.collect())


def _update_centroids(summary: Sequence[Row], num_clusters: int) -> Centroids:
    """Return cluster means, reseeding one empty cluster at the point farthest from its centroid."""
    centroids = [row["mean"] for row in summary]
    distance, point = max(row["farthest"] for row in summary)
    if len(centroids) < num_clusters and distance > 1e-12:
        centroids.append(point)
    return centroids
