"""K-means clustering of pairs by benchmark correlation and volatility.

A single k-means run often converges to a poor local optimum, and MLlib's initialisation depends on partitioning.
Instead, Spark aggregates the points to a bounded grid, k-means runs on that grid from many seeded initialisations,
and the best result is refined on the full dataset until convergence.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK
from tickweave.functions.statistics import correlation
from tickweave.prices.daily import MIN_DAYS, daily_returns_with_benchmark
from tickweave.session import materialize
from tickweave.sources.inputs import read_history

GRID_CELLS = 100
NUM_INITIALIZATIONS = 40

_MAX_STEPS = 1000
_CONVERGENCE_TOLERANCE = 1e-10


def fit_centroids(points_df: DataFrame, clusters: int) -> np.ndarray:
    """Return ``clusters`` sorted k-means centroids of ``x`` and ``y``, or fewer if there are fewer distinct points."""
    cells, weights = _aggregate_to_grid(points_df)
    rng = np.random.default_rng(0)
    _, centroids = min(
        (
            _fit_weighted_kmeans(cells, weights, clusters, rng)
            for _ in range(NUM_INITIALIZATIONS)
        ),
        key=lambda fit: fit[0],
    )
    for _ in range(_MAX_STEPS):
        prev_centroids = centroids
        centroids = _run_lloyd_step(points_df, centroids, clusters)
        if (
            prev_centroids.shape == centroids.shape
            and np.abs(centroids - prev_centroids).max() <= _CONVERGENCE_TOLERANCE
        ):
            return np.array(sorted(centroids.tolist()))
    raise ArithmeticError(f"The clusters did not settle in {_MAX_STEPS} steps")


def nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the ``distance`` to the nearest centroid and its index as ``cluster``."""
    candidates = (
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, (x, y) in enumerate(centroids.tolist())
    )
    return F.array_min(F.array(*candidates))


def _aggregate_to_grid(points_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the points in each non-empty cell of a square grid."""
    extent = points_df.agg(
        F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    ).first()[0]
    cell_size = max(extent / GRID_CELLS, _CONVERGENCE_TOLERANCE)
    cells = points_df.groupBy(
        F.floor(F.col("x") / cell_size), F.floor(F.col("y") / cell_size)
    )
    cell_stats = np.array(
        sorted(cells.agg(F.avg("x"), F.avg("y"), F.count("*")).collect()), dtype=float
    )
    return cell_stats[:, 2:4], cell_stats[:, 4]


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids[None]) ** 2).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < clusters and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(cells[seed_indices]).min(axis=1)
    centroids, cost = cells[seed_indices], np.inf
    while (
        new_cost := weights @ (distances := squared_distances(centroids)).min(axis=1)
    ) < cost:
        cost, labels = new_cost, distances.argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
    return cost, centroids


def _run_lloyd_step(
    points_df: DataFrame, centroids: np.ndarray, clusters: int
) -> np.ndarray:
    """Run one Lloyd iteration on all points, reseeding an empty cluster at the point farthest from its centroid."""
    cluster_stats = sorted(
        points_df.withColumn("nearest", nearest_centroid(centroids))
        .groupBy("nearest.cluster")
        .agg(
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.max(F.struct("nearest.distance", "x", "y")).alias("worst"),
        )
        .collect()
    )
    farthest = max(row.worst for row in cluster_stats)
    new_seeds = (
        [farthest]
        if len(cluster_stats) < clusters and farthest.distance > _CONVERGENCE_TOLERANCE
        else []
    )
    return np.array(
        [(centroid.x, centroid.y) for centroid in cluster_stats + new_seeds]
    )


def cluster_pairs_by_behaviour(
    spark: SparkSession, data_dir: str, *, clusters: int = 5, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return each pair's benchmark correlation, daily volatility and the resulting cluster assignment."""
    points_df = materialize(
        daily_returns_with_benchmark(read_history(spark, data_dir), benchmark)
        .groupBy("id")
        .agg(
            F.count("*").alias("days"),
            correlation("daily_return", "btc_return").alias("correlation"),
            F.stddev_samp("daily_return").alias("volatility"),
        )
        .filter((F.col("days") >= MIN_DAYS) & F.col("correlation").isNotNull())
        .withColumns({"x": F.col("correlation"), "y": F.log("volatility")})
    )
    centroids = (
        np.zeros((1, 2)) if points_df.isEmpty() else fit_centroids(points_df, clusters)
    )
    return points_df.select(
        "id",
        "correlation",
        "volatility",
        nearest_centroid(centroids)["cluster"].alias("cluster"),
    )
