"""K-means clustering of staff by checkout speed and sign-up rate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    hypot,
    least,
    lit,
    rint,
    stddev_pop,
    struct,
)

FEATURES = ("pct_within_target", "per_100")
NUM_SEGMENTS = 4

# Centroids are initialised on a grid of at most 161 by 161 cells, regardless of the staff count.
_GRID_STEP = 0.1
_GRID_LIMIT = 8.0
_NUM_RESTARTS = 12
_GRID_ITERATIONS = 30

# Refinement stops when at most this fraction of staff would be reassigned to another segment.
_CONVERGENCE_TOLERANCE = 0.001


def segment_staff(staff_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each staff member a `segment`, numbered slowest first, and a `distance` to its mean.

    Features are standardised first. The result is deterministic and independent of partitioning.
    `staff_df` is scanned once per pass.
    """
    points_df = _standardise_features(staff_df)
    grid_cells = _aggregate_to_grid(points_df)
    if len(grid_cells):
        centroids, means = _refine_centroids(
            points_df, _initialise_centroids(grid_cells, num_segments), num_segments
        )
    else:
        centroids = means = np.zeros((1, 2))
    segment_ids = np.argsort(np.lexsort(means.T[::-1])) + 1
    nearest = col("nearest")
    mean_x, mean_y = (lit(axis_means.tolist())[nearest] for axis_means in means.T)
    return points_df.withColumn(
        "nearest", _nearest_centroid(centroids)["centre"]
    ).select(
        "staff",
        *FEATURES,
        lit(segment_ids.tolist())[nearest].alias("segment"),
        hypot(col("x") - mean_x, col("y") - mean_y).alias("distance"),
    )


def _standardise_features(staff_df: DataFrame) -> DataFrame:
    moments = staff_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return staff_df.withColumns(
        {
            axis: (col(name) - mean) / stddev if stddev else lit(0.0)
            for axis, name, (mean, stddev) in zip("xy", FEATURES, moments)
        }
    )


def _aggregate_to_grid(points_df: DataFrame) -> np.ndarray:
    """Return the mean point and row count of each non-empty grid cell, in deterministic order."""
    limit = lit(_GRID_LIMIT)
    cell_keys = [
        rint(greatest(least(axis, limit), -limit) / _GRID_STEP) for axis in "xy"
    ]
    grid_cells = (
        points_df.groupBy(*cell_keys).agg(avg("x"), avg("y"), count("*")).collect()
    )
    return np.array([row[2:] for row in sorted(grid_cells)]).round(9)


def _initialise_centroids(grid_cells: np.ndarray, num_segments: int) -> np.ndarray:
    """Return the best of several k-means++ runs on the grid, so Spark needs only a pass or two."""
    points = grid_cells[:, :2]
    weights = grid_cells[:, 2]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < num_segments and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            nearest = squared_distances(centroids).argmin(axis=1)
            member_weights = (nearest == np.unique(nearest)[:, None]) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    runs = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _refine_centroids(
    points_df: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points and return the assignment centroids and cluster means.

    While there are too few clusters, an extreme point of an existing cluster seeds a new one. Both
    splitting and updating reduce the sum of squared distances, so the loop terminates.
    """
    while True:
        clusters = (
            points_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.centre")
            .agg(
                array(avg("x"), avg("y")).alias("mean"),
                F.min(array("x", "y")).alias("least"),
                F.max(array("x", "y")).alias("greatest"),
            )
            .collect()
        )
        clusters.sort()
        means = np.array([cluster.mean for cluster in clusters])
        splittable = next(
            (cluster for cluster in clusters if cluster.least != cluster.greatest), None
        )
        if len(clusters) < num_segments and splittable:
            centroids = np.vstack([means, splittable.greatest])
        elif (
            len(clusters) == len(centroids)
            and _reassigned_fraction(points_df, centroids, means)
            <= _CONVERGENCE_TOLERANCE
        ):
            return centroids, means
        else:
            centroids = means


def _reassigned_fraction(
    points_df: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> float:
    is_reassigned = (
        _nearest_centroid(centroids)["centre"] != _nearest_centroid(means)["centre"]
    )
    return points_df.agg(avg(is_reassigned.cast("int"))).first()[0]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    candidates = (
        struct(
            hypot(col("x") - x, col("y") - y).alias("distance"),
            lit(index).alias("centre"),
        )
        for index, (x, y) in enumerate(centroids.tolist())
    )
    return array_min(array(*candidates))
