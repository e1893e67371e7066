"""Cluster the fleet's windows into operating regimes with k-means.

Lloyd's algorithm runs as Spark aggregations over all windows. To converge in two or three passes and avoid poor
local optima, it is initialised with the best of many restarts on a coarse grid of the feature space.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.numeric import clamp
from fleetmeter.operators.rules import useful_tokens
from fleetmeter.operators.windows import WINDOW_KEY
from fleetmeter.runtime import truncate_lineage

FEATURES = ("busy", "volume", "gen_share")

_FULL_VOLUME_DIGITS = 5
# The grid has at most (_GRID_STEPS + 1)^3 cells, about 9,000, regardless of the number of windows.
_GRID_STEPS = 20
_NUM_RESTARTS = 20
_MAX_ITERATIONS = 50
# Stop iterating when at most this fraction of the windows would be reassigned to another regime.
_CONVERGENCE_TOLERANCE = 0.001


def regime_features(windows: DataFrame) -> DataFrame:
    """Compute each window's utilisation, token volume and share of generated tokens, scaled to roughly [0, 1]."""
    token_count = useful_tokens()
    volume = (
        F.log10(1 + F.least(token_count, F.lit(10**_FULL_VOLUME_DIGITS)))
        / _FULL_VOLUME_DIGITS
    )
    return windows.select(
        *WINDOW_KEY,
        (F.col("avg_gpu_util") / 100).alias("busy"),
        volume.alias("volume"),
        F.coalesce(F.try_divide("gen_tokens_win", token_count), F.lit(0.0)).alias(
            "gen_share"
        ),
    )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation. Return the sum of squared distances and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    for _ in range(num_clusters):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        membership = (
            squared_distances(centroids).argmin(axis=1)
            == np.arange(num_clusters)[:, np.newaxis]
        ) * weights
        weight_sums = membership.sum(axis=1, keepdims=True)
        previous, centroids = centroids, np.divide(
            membership @ points,
            weight_sums,
            out=centroids.copy(),
            where=weight_sums > 0,
        )
        if np.array_equal(previous, centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids


def _init_centroids(features: DataFrame, num_clusters: int) -> np.ndarray:
    grid_keys = [
        F.floor(clamp(name, 0, 1) * _GRID_STEPS).alias(f"{name}_step")
        for name in FEATURES
    ]
    grid = (
        features.groupBy(*grid_keys)
        .agg(F.count("*"), *(F.avg(name) for name in FEATURES))
        .collect()
    )
    if not grid:
        return np.zeros((1, len(FEATURES)))
    cell_stats = np.array(sorted(grid), dtype=float)[:, len(FEATURES) :]
    weights = cell_stats[:, 0]
    points = cell_stats[:, 1:]
    rng = np.random.default_rng(0)
    runs = (
        _weighted_kmeans(points, weights, min(num_clusters, len(points)), rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def build_candidate(index: int, centroid: list[float]) -> Column:
        distance = " + ".join(
            f"pow({name} - {value}D, 2)"
            for name, value in zip(FEATURES, centroid, strict=True)
        )
        return F.expr(f"struct({distance} AS distance, {index} AS index)")

    return F.array_min(
        F.array(
            *(build_candidate(*indexed) for indexed in enumerate(centroids.tolist()))
        )
    )["index"]


def cluster_regimes(
    windows: DataFrame, num_regimes: int = 4, max_passes: int = _MAX_ITERATIONS
) -> DataFrame:
    """Return each window's ``regime_features`` and ``regime``, numbered from 0 by ascending mean token volume.

    Raises ``RuntimeError`` if the clustering does not converge within ``max_passes``.
    """
    features = truncate_lineage(regime_features(windows))
    centroids = _init_centroids(features, num_regimes)
    assignment = F.lit(-1)
    for _ in range(max_passes):
        nearest = _nearest_centroid(centroids)
        per_regime = features.groupBy(nearest.alias("regime")).agg(
            F.array(*(F.avg(name) for name in FEATURES)).alias("mean"),
            F.count("*").alias("windows"),
            F.count_if(nearest != assignment).alias("moved"),
        )
        clusters = per_regime.collect()
        if sum(row.moved for row in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            row.windows for row in clusters
        ):
            break
        assignment = nearest
        for row in clusters:
            centroids[row.regime] = row.mean
    else:
        raise RuntimeError(f"The regimes have not settled after {max_passes} passes")
    ranks = centroids[:, FEATURES.index("volume")].argsort().argsort()
    return features.withColumn("regime", F.get(F.lit(ranks.tolist()), assignment))
