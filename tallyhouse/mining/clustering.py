"""k-means and Ward clustering using Euclidean distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.mining.linear import matrix_literal
from tallyhouse.mining.training import SEED, TrainingSet, feature_vector
from tallyhouse.runtime import materialize, small_table

KMEANS_MAX_ITERATIONS = 100
KMEANS_TOLERANCE = 1e-4
# Maximum number of microclusters for Ward's method; they only need to be compact, not optimal.
WARD_MICROCLUSTERS = 256
WARD_TOLERANCE = 0.1


@dataclass(frozen=True)
class Cluster:
    """A cluster's size, centroid and inertia (sum of squared distances to the centroid)."""

    size: int
    mean: list[float]
    inertia: float


@dataclass(frozen=True)
class Clustering:
    """Rows with a ``cluster`` label, numbered from 0 in order of each cluster's minimum key."""

    rows: DataFrame
    features: Sequence[str]
    clusters: list[Cluster]

    def with_distance(self) -> DataFrame:
        """Return the rows with their ``distance`` to the cluster centroid."""
        if not self.clusters:
            return self.rows.withColumn("distance", F.lit(0.0))
        centroids = matrix_literal(
            np.array([cluster.mean for cluster in self.clusters])
        )
        squared_diffs = [
            f"pow({name} - _mean[{i}], 2)" for i, name in enumerate(self.features)
        ]
        return (
            self.rows.withColumn("_mean", F.expr(f"{centroids}[cluster]"))
            .withColumn("distance", F.expr(f"sqrt({' + '.join(squared_diffs)})"))
            .drop("_mean")
        )


def kmeans(
    points: TrainingSet, k: int, tolerance: float = KMEANS_TOLERANCE
) -> Clustering:
    """Find ``k`` clusters with MLlib's k-means, or one per distinct point if there are at most ``k``.

    Stops when no centroid moves more than ``tolerance``, or after ``KMEANS_MAX_ITERATIONS``.
    """
    distinct_df = _distinct_points_within_limit(points, k)
    if distinct_df is not None:
        return _renumber_clusters(
            points.rows.join(F.broadcast(distinct_df), list(points.features)), points
        )
    # One extreme outlier can consume a whole initialization step, so MLlib's default of two is too few.
    # Only the row solver handles initialization still producing fewer than k centroids.
    estimator = KMeans(
        k=k,
        seed=SEED,
        maxIter=KMEANS_MAX_ITERATIONS,
        tol=tolerance,
        initSteps=min(k, 5),
        solver="row",
        predictionCol="group",
    )
    vector = feature_vector(points.features)
    model = estimator.fit(points.arranged().select(vector.alias("features")))
    clustered_df = model.transform(points.rows.withColumn("features", vector)).drop(
        "features"
    )
    return _renumber_clusters(materialize(clustered_df), points)


def ward(
    points: TrainingSet,
    k: int,
    max_groups: int = WARD_MICROCLUSTERS,
    tolerance: float = WARD_TOLERANCE,
) -> Clustering:
    """Find ``k`` clusters by agglomerative clustering with Ward (minimum variance) linkage.

    Merging individual rows is quadratic. Since the merge cost depends only on sizes and centroids,
    Spark first reduces the rows to ``max_groups`` microclusters, which are then merged (as in Zhang,
    Ramakrishnan and Livny, "BIRCH", SIGMOD 1996). With at most ``max_groups`` distinct points, each
    is its own microcluster and the result is exact. Microclusters are refined until no centroid moves
    more than ``tolerance`` times the root mean square distance of all points from their mean.
    """
    variance = (
        points.rows.agg(sum(F.var_pop(name) for name in points.features)).first()[0]
        or 0.0
    )
    microclusters = kmeans(points, max_groups, tolerance * variance**0.5)
    if len(microclusters.clusters) <= k:
        return microclusters
    labels = merge_by_ward(microclusters.clusters, k)
    return _renumber_clusters(
        microclusters.rows.withColumn("group", _remap_labels("cluster", labels)), points
    )


def merge_by_ward(microclusters: Sequence[Cluster], k: int) -> list[int]:
    """Merge into ``k`` clusters, labelling each microcluster with the lowest index in its final cluster."""
    sizes = np.array([cluster.size for cluster in microclusters], dtype=float)
    centroids = np.array([cluster.mean for cluster in microclusters])
    labels = np.arange(len(microclusters))

    def compute_merge_costs(i: int) -> np.ndarray:
        costs = (
            sizes
            * sizes[i]
            / (sizes + sizes[i])
            * ((centroids - centroids[i]) ** 2).sum(axis=1)
        )
        costs[labels != np.arange(len(microclusters))] = costs[i] = np.inf
        return costs

    costs = np.array([compute_merge_costs(i) for i in range(len(microclusters))])
    for _ in range(len(microclusters) - k):
        target, source = pair = sorted(np.unravel_index(costs.argmin(), costs.shape))
        centroids[target] = np.average(centroids[pair], axis=0, weights=sizes[pair])
        sizes[target] += sizes[source]
        labels[labels == source] = target
        costs[source, :] = costs[:, source] = np.inf
        costs[target, :] = costs[:, target] = compute_merge_costs(target)
    return labels.tolist()


def _distinct_points_within_limit(points: TrainingSet, limit: int) -> DataFrame | None:
    """Return the distinct points, each with a ``group`` ID, or None if there are more than ``limit``."""
    features_df = points.rows.select(*points.features)
    # Check the first rows first: they nearly always exceed the limit, which avoids a full shuffle.
    for candidate_df in (features_df.limit(10 * limit), features_df):
        distinct_points = candidate_df.distinct().limit(limit + 1).collect()
        if len(distinct_points) > limit:
            return None
    rows = [(*point, group_id) for group_id, point in enumerate(distinct_points)]
    return small_table(
        features_df.sparkSession,
        rows,
        StructType([*features_df.schema]).add("group", "integer"),
    )


def _renumber_clusters(clustered_df: DataFrame, points: TrainingSet) -> Clustering:
    """Collect statistics for the few ``group`` values and renumber them by their minimum key."""
    summaries = sorted(
        clustered_df.groupBy("group")
        .agg(
            F.min(F.struct(*points.keys)).alias("lowest"),
            F.count("*").alias("size"),
            F.expr(
                f"array({', '.join(f'avg({name})' for name in points.features)}) AS mean"
            ),
            F.expr(
                f"{' + '.join(f'var_pop({name})' for name in points.features)} AS variance"
            ),
        )
        .collect(),
        key=lambda row: row.lowest,
    )
    new_labels = [0] * (max((row.group for row in summaries), default=0) + 1)
    for label, row in enumerate(summaries):
        new_labels[row.group] = label
    return Clustering(
        clustered_df.select(
            *points.rows.columns, _remap_labels("group", new_labels).alias("cluster")
        ),
        points.features,
        [Cluster(row.size, row.mean, row.size * row.variance) for row in summaries],
    )


def _remap_labels(column: str, new_labels: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, new_labels))})[`{column}`]")
