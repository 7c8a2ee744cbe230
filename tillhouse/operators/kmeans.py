"""Deterministic k-means for standardised, low-dimensional features.

MLlib's k-means samples its initial centroids per partition, so its results depend on the input
partitioning. This version initialises from a coarse grid of counts, which is independent of
partitioning and close enough to the optimum to converge in one or two iterations.
"""

from collections.abc import Sequence
from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    struct,
)

# Grid resolution (cells per unit) and extent (units from 0). With three features the grid has
# at most 41^3 cells, regardless of the number of points.
_CELLS_PER_UNIT, _GRID_REACH = 4, 5
_STARTS, _MAX_PASSES = 12, 100
# The fit has converged when at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


def assign_clusters(df: DataFrame, feature_cols: Sequence[str], k: int) -> Column:
    """Fit ``k`` clusters, capped at the number of distinct points, and return each row's cluster.

    Clusters are numbered from 1 in descending order of the last feature's mean.
    """
    bound = lit(_GRID_REACH)
    clipped = (greatest(-bound, least(name, bound)) for name in feature_cols)
    cells = (floor(value * _CELLS_PER_UNIT) for value in clipped)
    sizes, means = _compute_sizes_and_means(df, feature_cols, struct(*cells))
    if not len(sizes):
        return lit(None).cast("int")
    centroids = _init_centroids(means, sizes, k)

    for _ in range(_MAX_PASSES):
        cluster = _nearest_centroid(feature_cols, centroids)["index"]
        sizes, means = _compute_sizes_and_means(df, feature_cols, cluster)
        if (
            len(means) < k
            and (farthest := _find_farthest_point(df, feature_cols, means)) is not None
        ):
            centroids = np.vstack([means, farthest])
            continue
        num_reassigned = df.filter(
            cluster != _nearest_centroid(feature_cols, means)["index"]
        ).count()
        if (
            len(means) == len(centroids)
            and num_reassigned <= _CONVERGENCE_TOLERANCE * sizes.sum()
        ):
            labels = (-means[:, -1]).argsort(kind="stable").argsort() + 1
            return lit(labels.tolist())[cluster]
        centroids = means
    raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes")


def _compute_sizes_and_means(
    df: DataFrame, feature_cols: Sequence[str], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size and mean of each grid cell or cluster. Decimal sums are order-independent."""
    sums = (F.sum(col(name).cast("decimal(18, 11)")) for name in feature_cols)
    groups = df.groupBy(group_key).agg(count("*"), *sums).collect()
    stats = np.array([row[1:] for row in sorted(groups)], float).reshape(
        -1, len(feature_cols) + 1
    )
    return stats[:, 0], stats[:, 1:] / stats[:, :1]


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``index``."""

    def distance_to(index: int, centroid: list[float]) -> Column:
        distance = sum(
            (col(name) - value) ** 2 for name, value in zip(feature_cols, centroid)
        )
        return struct(distance.alias("distance"), lit(index).alias("index"))

    return array_min(array(*starmap(distance_to, enumerate(centroids.tolist()))))


def _find_farthest_point(
    df: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
) -> tuple[float, ...] | None:
    """Return the farthest point to seed a missing cluster, or None if all points are centroids."""
    distance = _nearest_centroid(feature_cols, centroids)["distance"]
    candidates_df = df.filter(distance > 1e-20).select(*feature_cols)
    return candidates_df.orderBy(distance.desc(), *feature_cols).first()


def _init_centroids(cells: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs over the grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, scores = cells[:0], sizes
        for _ in range(min(k, len(cells))):
            centroids = np.vstack(
                [centroids, rng.choice(cells, p=scores / scores.sum())]
            )
            scores = sizes * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_PASSES):
            nearest = squared_distances(centroids).argmin(axis=1)
            weights = (nearest == np.unique(nearest)[:, None]) * sizes
            previous = centroids
            centroids = weights @ cells / weights.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centroids):
                break
        return centroids

    runs = (run_kmeans() for _ in range(_STARTS))
    return min(
        runs, key=lambda centroids: sizes @ squared_distances(centroids).min(axis=1)
    )
