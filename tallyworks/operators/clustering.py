"""Deterministic k-means that runs to convergence and leaves no cluster empty."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

# The algorithm has converged when no centroid moves farther than this.
TOLERANCE = 1e-6


def k_means(points: DataFrame, vector_col: str, num_clusters: int) -> DataFrame:
    """Cluster a materialized DataFrame by the array column `vector_col`, adding a zero-based `cluster` id.

    Fewer clusters are used only if there are too few distinct points. Each iteration updates the centroids with a
    single aggregation.
    """
    initial_centroid = points.agg(F.min(vector_col)).first()[0]
    if initial_centroid is None:
        return points.withColumn("cluster", F.lit(0))
    mean = F.array(
        *(F.avg(F.col(vector_col)[axis]) for axis in range(len(initial_centroid)))
    )

    centroids = [initial_centroid]
    while True:
        centroids = _add_farthest_centroids(points, vector_col, centroids, num_clusters)
        assigned = points.withColumn(
            "cluster", _nearest_centroid(vector_col, centroids)["cluster"]
        )
        new_centroids = [
            centroid
            for _, centroid in sorted(assigned.groupBy("cluster").agg(mean).collect())
        ]
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, centroids, new_centroids)) <= TOLERANCE
        ):
            return assigned
        centroids = new_centroids


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    """Return a struct with the `squared_distance` and `cluster` of the nearest centroid."""

    def build_candidate(centroid: Column, cluster: Column) -> Column:
        squared_diffs = F.zip_with(vector_col, centroid, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("squared_distance"), cluster.alias("cluster")
        )

    return F.array_min(
        F.transform(
            F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
            build_candidate,
        )
    )


def _add_farthest_centroids(
    points: DataFrame, vector_col: str, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Add centroids up to `num_clusters`, each time choosing the point farthest from its nearest centroid."""
    while len(centroids) < num_clusters:
        farthest = F.max(
            F.struct(
                _nearest_centroid(vector_col, centroids)["squared_distance"], vector_col
            )
        )
        squared_distance, point = points.agg(farthest).first()[0]
        if math.isclose(squared_distance, 0, abs_tol=1e-24):
            break
        centroids = [*centroids, point]
    return centroids
