"""Distributed k-means whose fitted model is a plain column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.numbers import weighted_sum

_FINE_CLUSTERS_PER_GROUP = 16
# The fine-grained clusters are only used for initialization, so a loose tolerance on centroid movement is enough.
_FINE_TOLERANCE = 0.1
_MAX_ITERATIONS = 2**31 - 1
_RESTARTS = 30
_SEED = 7


def nearest_centroid(
    features: Sequence[Column], centroids: Sequence[np.ndarray]
) -> Column:
    """Return the index of the centroid closest to each row's feature vector."""
    # Squared distance to each centroid, omitting the term that is constant across centroids.
    distances = F.array(
        *(
            weighted_sum(features, -2 * centroid) + float(centroid @ centroid)
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def init_centroids(df: DataFrame, features: Sequence[Column], k: int) -> np.ndarray:
    """Compute initial centroids for :func:`refine_centroids`, assuming features of roughly unit variance.

    With a small ``k``, k-means often converges to a poor local optimum, and every restart would rescan the data.
    Instead, fit many fine-grained clusters once and run the restarts on their centroids only.
    """
    # Unlike the default solver, the row solver handles fewer distinct rows than clusters.
    kmeans = KMeans(
        k=k * _FINE_CLUSTERS_PER_GROUP,
        tol=_FINE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        seed=_SEED,
    )
    model = kmeans.fit(df.select(array_to_vector(F.array(*features)).alias("features")))
    fine_centroids = np.array(model.clusterCenters())
    return weighted_kmeans(
        fine_centroids,
        np.maximum(model.summary.clusterSizes[: len(fine_centroids)], 1),
        k,
    )


def refine_centroids(
    df: DataFrame,
    features: Sequence[Column],
    centroids: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Run Lloyd's algorithm on all rows until the relative gain in explained variance is at most ``tolerance``."""
    feature_cols = [f"axis_{i}" for i in range(len(features))]
    explained = -np.inf
    points = df.select(*features).toDF(*feature_cols)
    while True:
        clusters = points.groupBy(nearest_centroid(feature_cols, centroids)).agg(
            F.count("*"), *map(F.avg, feature_cols)
        )
        summary = np.array(sorted(clusters.collect()))
        sizes, centroids = summary[:, 1], summary[:, 2:]
        prev_explained = explained
        explained = sizes @ (centroids**2).sum(axis=1)
        if explained - prev_explained <= tolerance * explained:
            return centroids


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run k-means with random restarts on a small set of weighted points and return the lowest-cost centroids."""
    rng = np.random.default_rng(_SEED)

    def fit_once() -> tuple[float, np.ndarray]:
        centroids = rng.permutation(points)[:k]
        cost = np.inf
        while True:
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels, new_cost = distances.argmin(axis=1), weights @ distances.min(axis=1)
            if new_cost >= cost:
                return cost, centroids
            cluster_weights = [
                weights * (labels == label) for label in np.unique(labels)
            ]
            centroids = np.array(
                [np.average(points, axis=0, weights=w) for w in cluster_weights]
            )
            cost = new_cost

    return min((fit_once() for _ in range(_RESTARTS)), key=lambda result: result[0])[1]
