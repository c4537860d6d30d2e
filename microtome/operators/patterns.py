"""Unsupervised analysis of feature vectors: k-means clustering and PCA."""

import functools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.functions.vectors import distance, dot
from microtome.workspace import cached, run_concurrently

_VALUES_PER_TASK = 1 << 20

Centroids = Sequence[Sequence[float]]


class _Moments(NamedTuple):
    """Count, mean and sum of squared distances from the mean for a set of vectors."""

    n: int
    mean: list[float]
    scatter: float


def _compute_moments(vectors: DataFrame) -> _Moments | None:
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector("features")
    )
    row = vectors.groupBy(F.lit(True)).agg(summary.alias("summary")).first()
    if row is None:
        return None
    n, mean, variance = row.summary
    return _Moments(
        n, mean.toArray().tolist(), float(variance.toArray().sum()) * (n - 1)
    )


def assign_clusters(
    vectors: DataFrame, k: int, n_init: int = 3, seed: int = 42
) -> DataFrame:
    """Add a ``cluster`` column by running k-means on all vectors.

    A single run can converge to a poor local optimum, so ``n_init`` initializations are tried. The
    run with the fewest empty clusters is selected, with ties broken by lowest cost.
    """
    moments = _compute_moments(vectors)
    if not moments or not moments.scatter:
        return vectors.withColumn("cluster", F.lit(0))
    # Spark samples initial centroids by partition and row position, so derive both from the ids.
    n_partitions = max(2, moments.n * len(moments.mean) // _VALUES_PER_TASK)
    ordered = vectors.repartition(n_partitions, "vector_id").sortWithinPartitions(
        "vector_id"
    )
    with cached(
        ordered.select(array_to_vector("features").alias("features"))
    ) as points:
        runs = [
            functools.partial(_fit_kmeans, points, k, seed + i) for i in range(n_init)
        ]
        _, centroids = min(
            run_concurrently(vectors.sparkSession, runs), key=lambda run: run[0]
        )
    return _assign_nearest_centroid(vectors, centroids)


def _fit_kmeans(
    points: DataFrame, k: int, seed: int
) -> tuple[tuple[int, float], Centroids]:
    """Fit k-means once and return ((number of empty clusters, cost), centroids)."""
    # The block solver fails if there are fewer than k distinct initial centroids.
    model = KMeans(solver="row", k=k, seed=seed).fit(points)
    n_empty = k - np.count_nonzero(model.summary.clusterSizes)
    # Round the cost to float32 so that summation order cannot break ties between equivalent runs.
    return (n_empty, np.float32(model.summary.trainingCost)), model.clusterCenters()


def _assign_nearest_centroid(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    # Squared distances minus the vector's own squared norm, which is the same for all centroids.
    relative_distances = F.array(
        *[float(np.dot(c, c)) - 2 * dot("features", c) for c in centroids]
    )
    nearest = (F.array_position("_gaps", F.array_min("_gaps")) - 1).cast("int")
    return (
        vectors.withColumn("_gaps", relative_distances)
        .withColumn("cluster", nearest)
        .drop("_gaps")
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's mean, size, and tumour fraction among its labelled members."""
    return clustered.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("mean"),
        F.count("*").alias("n_patches"),
        F.expr("avg(IF(label IN (0, 1), label, NULL)) AS tumor_share"),
    )


def add_centroid_distance(clustered: DataFrame, cluster_stats: DataFrame) -> DataFrame:
    """Add each vector's ``distance`` to its cluster's mean. The broadcast table has only k rows."""
    means = F.broadcast(cluster_stats.select("cluster", "mean"))
    centroid_distance = distance("features", F.col("mean")).alias("distance")
    return clustered.join(means, "cluster", "left").select(
        *clustered.columns, centroid_distance
    )


class PcaProjection(NamedTuple):
    """A fitted PCA projection: the mean, principal axes and explained variance ratios."""

    mean: list[float]
    axes: list[list[float]]
    variance_shares: list[float]

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add ``pc1``, ``pc2`` and so on by projecting the centred vectors onto each axis."""
        return vectors.withColumns(
            {
                f"pc{number}": dot("features", axis) - float(np.dot(self.mean, axis))
                for number, axis in enumerate(self.axes, 1)
            }
        )


def fit_pca(vectors: DataFrame, n_features: int, k: int) -> PcaProjection:
    """Fit the top ``k`` principal components, each signed so its largest-magnitude entry is positive."""
    with cached(vectors.select("features")) as points:
        moments = _compute_moments(points) or _Moments(0, [0.0] * n_features, 0.0)
        if not moments.scatter:
            return PcaProjection(
                moments.mean, np.eye(k, n_features).tolist(), [0.0] * k
            )
        model = PCA(k=k, inputCol="x").fit(
            points.select(array_to_vector("features").alias("x"))
        )
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in model.pc.toArray().T
    ]
    variance_ratios = model.explainedVariance.toArray()
    return PcaProjection(
        moments.mean, np.array(axes).tolist(), variance_ratios.tolist()
    )
