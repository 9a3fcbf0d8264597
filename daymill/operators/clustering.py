"""Deterministic k-means whose result depends on the points and the seed, but not on partitioning.

MLlib's k-means samples initial centroids per partition and initializes only once, so its results vary with the
Spark cluster size and are sometimes poor. This module uses k-means|| initialization with hash-based sampling:
candidates are sampled from all points, weighted by squared distance to earlier candidates, and each point is assigned
to its nearest candidate. The best of several runs on these micro-clusters is then refined on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centroids = list[list[float]]

# Number of candidates sampled per cluster in each round.
CANDIDATES_PER_ROUND = (4, 8, 8, 12)
NUM_INITS = 16
MAX_ITERATIONS = 300

# Clustering has converged once at most this fraction of points is closer to another cluster's centroid.
CONVERGENCE_THRESHOLD = 0.005

_SAMPLING_BITS = 52
_ITERATIONS_PER_INIT = 20


def _squared_distances(features: Sequence[str], centroids: Centroids) -> Column:
    """Return an array of squared distances from a point to each centroid."""
    distance_exprs = [
        " + ".join(
            f"pow(`{feature}` - ({value!r}D), 2)"
            for feature, value in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: Centroids, output_column: str
) -> DataFrame:
    """Add the index of the nearest centroid as ``output_column``."""
    nearest = F.array_position("_gaps", F.array_min("_gaps")).cast("int") - 1
    return points.withColumn(
        "_gaps", _squared_distances(features, centroids)
    ).withColumn(output_column, nearest)


def _nearest_candidate(features: Sequence[str], candidates: Centroids) -> Column:
    """Return a struct of the nearest candidate's index (``number``) and squared distance (``gap``).

    There are too many candidates for Spark to compile the distance expressions, so this uses an Arrow UDF.
    """

    @F.arrow_udf("number bigint, gap double")
    def find_nearest(points: pa.Array) -> pa.Array:
        coords = points.flatten().to_numpy().reshape(len(points), -1).T.copy()
        sq_dists = np.array(
            [
                ((coords - candidate[:, None]) ** 2).sum(axis=0)
                for candidate in np.array(candidates)
            ]
        )
        return pa.StructArray.from_arrays(
            [sq_dists.argmin(axis=0), sq_dists.min(axis=0)], ["number", "gap"]
        )

    return find_nearest(F.array(*features))


def _sample_candidates(
    points: DataFrame, features: Sequence[str], sampled: Centroids, n: int
) -> Centroids:
    """Sample up to ``n`` points, weighted by squared distance to the nearest point already ``sampled``."""
    weight = _nearest_candidate(features, sampled)["gap"] if sampled else F.lit(1.0)
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64("_key", F.lit(len(sampled))), 64 - _SAMPLING_BITS
        )
        + 1
    ) / 2**_SAMPLING_BITS
    scored = points.select(
        F.try_divide(-F.log(uniform), weight).alias("time"),
        F.array(*features).alias("point"),
    )
    return [
        row.point
        for row in scored.orderBy(F.asc_nulls_last("time")).take(n)
        if row.time is not None
    ]


def _run_kmeans_plus_plus(
    means: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centroids]:
    """Run weighted k-means++ once on the micro-clusters and return the cost and centroids.

    Returns fewer than ``k`` centroids if there are too few micro-clusters.
    """

    def squared_distances_to(centroids: Sequence[np.ndarray]) -> np.ndarray:
        return ((means[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, weights = [], sizes
    while len(centroids) < k and weights.any():
        centroids.append(rng.choice(means, p=weights / weights.sum()))
        weights = sizes * squared_distances_to(centroids).min(axis=1)
    for _ in range(_ITERATIONS_PER_INIT):
        labels = squared_distances_to(centroids).argmin(axis=1)
        centroids = [
            np.average(means, 0, sizes * (labels == cluster))
            for cluster in np.unique(labels)
        ]
    return (
        sizes @ squared_distances_to(centroids).min(axis=1),
        np.array(centroids).tolist(),
    )


def _init_centres(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> Centroids:
    candidates = []
    for per_cluster in CANDIDATES_PER_ROUND:
        candidates = candidates + _sample_candidates(
            points, features, candidates, per_cluster * k
        )
    grouped = points.groupBy(
        _nearest_candidate(features, candidates)["number"].alias("number")
    )
    stats = sorted(
        grouped.agg(
            F.count("*").alias("size"), F.array(*map(F.avg, features)).alias("mean")
        ).collect()
    )
    # Round the means: their last digits depend on partitioning and must not affect tie-breaking.
    means = np.array([[float(f"{value:.11g}") for value in row.mean] for row in stats])
    sizes = np.array([row.size for row in stats])
    rng = np.random.default_rng(seed)
    return min(_run_kmeans_plus_plus(means, sizes, k, rng) for _ in range(NUM_INITS))[1]


def _run_iteration(
    points: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    previous: Centroids | None,
) -> list[Row]:
    """Assign points to ``centroids`` and return each non-empty cluster's ``size``, ``mean`` and ``joined`` count.

    ``joined`` counts the points whose assignment differs from that under the ``previous`` centroids.
    """
    assigned = (
        _assign_clusters(points, features, previous, "_before")
        if previous
        else points.withColumn("_before", F.lit(-1))
    )
    stats = (
        _assign_clusters(assigned, features, centroids, "cluster")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("cluster") != F.col("_before")).alias("joined"),
            F.array(*map(F.avg, features)).alias("mean"),
        )
    )
    return sorted(stats.collect())


def k_means(
    points: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each point's zero-based ``cluster`` and its ``distance`` to that cluster's centroid.

    Ids must be unique and features non-null. All ``k`` clusters are non-empty given at least ``k`` distinct points.
    Raises ``RuntimeError`` if clustering does not converge within ``max_passes``. ``points`` is scanned five times
    during initialization and once per iteration, so checkpoint it if it is expensive to compute.
    """
    # Without null checks, the generated code is short enough for the JVM to compile, and three times faster.
    points = points.fillna(0.0, list(features)).withColumn(
        "_key", F.xxhash64(F.lit(seed), id_column)
    )
    if points.isEmpty():
        return points.select(
            id_column, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    # Invariant: when `previous` is set, `centroids` are the exact means of the clusters it defines.
    centroids = _init_centres(points, features, k, seed)
    previous = None
    for _ in range(max_passes):
        stats = _run_iteration(points, features, centroids, previous)
        if sum(row.joined for row in stats) <= CONVERGENCE_THRESHOLD * sum(
            row.size for row in stats
        ):
            distance = F.sqrt(
                F.get(_squared_distances(features, centroids), "cluster")
            ).alias("distance")
            return _assign_clusters(points, features, previous, "cluster").select(
                id_column, "cluster", distance
            )
        means = [row.mean for row in stats]
        num_empty = len(centroids) - len(stats)
        centroids, previous = (
            (means + _sample_candidates(points, features, means, num_empty), None)
            if num_empty
            else (means, centroids)
        )
    raise RuntimeError(f"The clusters have not settled after {max_passes} passes")
