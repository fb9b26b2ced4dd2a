"""Cluster teams into playing styles by offense and defense."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.errors import ConvergenceError
from scorelake.reports.rows import results
from scorelake.sources.scratch import stage

POINT_COLUMNS = ("points_for", "points_allowed")
CENTER_COLUMNS = ("center_for", "center_allowed")

# Clustering has converged once every center is within this many points of its cluster mean.
CONVERGENCE_TOLERANCE = 0.05


def cluster_points(points: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Add each point's ``cluster`` and cluster center. ``points`` should be materialized.

    Centers are initialized with k-means, then refined until each matches its cluster mean and no
    cluster is empty. Raises ``ConvergenceError`` if an iteration fails to reduce the sum of
    squared distances.
    """
    if points.isEmpty():
        return _assign_nearest_center(points, [(0.0, 0.0)]).drop("distance")
    vectors = VectorAssembler(
        inputCols=list(POINT_COLUMNS), outputCol="features"
    ).transform(points)
    model = KMeans(k=num_clusters, seed=seed, tol=CONVERGENCE_TOLERANCE / 2).fit(
        vectors
    )
    centers = sorted(tuple(center.tolist()) for center in model.clusterCenters())
    cost = math.inf
    while True:
        assignments = _assign_nearest_center(points, centers)
        means = [F.avg(name).alias(name) for name in POINT_COLUMNS]
        drift = F.greatest(
            *[F.abs(F.avg(p) - F.max(c)) for p, c in zip(POINT_COLUMNS, CENTER_COLUMNS)]
        )
        farthest = F.max(F.struct("distance", *POINT_COLUMNS)).alias("far")
        agg_exprs = [
            *means,
            drift.alias("drift"),
            farthest,
            F.sum("distance").alias("cost"),
        ]
        cluster_stats = assignments.groupBy("cluster").agg(*agg_exprs).collect()
        max_distance, *farthest_point = max(row["far"] for row in cluster_stats)
        can_add_cluster = len(cluster_stats) < num_clusters and max_distance > 0
        if not can_add_cluster and all(
            row["drift"] <= CONVERGENCE_TOLERANCE for row in cluster_stats
        ):
            return assignments.drop("distance")
        previous_cost = cost
        cost = sum(row["cost"] for row in cluster_stats)
        if not cost < previous_cost:
            raise ConvergenceError(
                f"The clusters do not settle; their cost stays at {cost:.6g}."
            )
        centers = [(row["points_for"], row["points_allowed"]) for row in cluster_stats]
        centers = sorted(
            {*centers, tuple(farthest_point)} if can_add_cluster else centers
        )


def team_style_clusters(
    spark: SparkSession, data_dir: str, styles: int = 4
) -> DataFrame:
    """Cluster teams into styles by their mean points scored and allowed."""
    points = (
        results(read_games(spark, data_dir))
        .groupBy("team_id")
        .agg(
            F.avg("team_score").alias("points_for"),
            F.avg("opponent_score").alias("points_allowed"),
        )
    )
    return cluster_points(stage(points, "team_points"), styles)


def _assign_nearest_center(
    points: DataFrame, centers: list[tuple[float, float]]
) -> DataFrame:
    """Add the squared distance, cluster ID and coordinates of each point's nearest center."""
    scored, allowed = map(F.col, POINT_COLUMNS)
    candidates = [
        F.struct(
            ((scored - center[0]) ** 2 + (allowed - center[1]) ** 2).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
            *[F.lit(value).alias(name) for name, value in zip(CENTER_COLUMNS, center)],
        )
        for cluster_id, center in enumerate(centers)
    ]
    assignments = points.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assignments.select(*points.columns, "nearest.*")
