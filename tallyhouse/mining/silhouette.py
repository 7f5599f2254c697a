"""Euclidean silhouette scores, computed in time linear in the row count.

A row scores (b - a) / max(a, b), where a is its mean distance to the rest of its cluster and b is
its smallest mean distance to another cluster. Spark's ``ClusteringEvaluator`` uses squared distances,
which gives different values, and a naive implementation needs all pairwise distances.

The first pass summarizes each cluster as a few hundred Voronoi cells around sampled seed rows. The
second pass estimates every row's score from those cells. It also computes exact scores for a sample
of evaluation points (probes) by comparing them with every row. The mean estimation error on that
sample is subtracted as a bias correction, so the result is exact when the sample covers all rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.mining.training import repartition_for_compute, uniform_hash_sql
from tallyhouse.runtime import collect_bounded, small_table

DEFAULT_SAMPLE_BUDGET = 2000
# Approximate number of seeds, and minimum number of evaluation points, sampled per cluster.
SAMPLES_PER_CLUSTER = 300
_MAX_CLUSTERS = 200
# Small enough for a block's distance matrix to fit in the CPU cache.
_ROWS_PER_BLOCK = 256

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLUSTER_KEYS = ["clustering", "cluster"]
ClusterId = tuple[int, int]
ClusterArrays = dict[ClusterId, np.ndarray]
# Cluster sizes, grouped by clustering.
ClusterSizes = dict[int, dict[ClusterId, int]]


def compute_silhouettes(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    sample_budget: int = DEFAULT_SAMPLE_BUDGET,
) -> DataFrame:
    """Compute ``row_count`` and mean ``silhouette`` per cluster, plus an overall row with a null cluster.

    ``points`` may hold several clusterings of the same rows, identified by the integer column
    ``clustering``. Singleton clusters score 0; with fewer than two clusters the mean is null.
    Each clustering samples about ``sample_budget`` evaluation points, in proportion to cluster size.
    """
    count_rows = collect_bounded(
        points.groupBy(*_CLUSTER_KEYS).count(), _MAX_CLUSTERS, "clusters"
    )
    sizes = {
        (clustering, cluster): size for clustering, cluster, size in sorted(count_rows)
    }
    sizes_by_clustering = {
        cluster_id[0]: {
            other_id: sizes[other_id]
            for other_id in sizes
            if other_id[0] == cluster_id[0]
        }
        for cluster_id in sizes
    }
    seeds, eval_points = _sample_seeds_and_eval_points(
        points, key, features, sizes_by_clustering, sample_budget
    )
    points = repartition_for_compute(points, [key], sum(sizes.values()))
    cell_stats = _compute_cell_stats(points, features, seeds)
    all_eval_points = {
        clustering: np.vstack(
            [eval_points[cluster_id] for cluster_id in sizes_by_clustering[clustering]]
        )
        for clustering in sizes_by_clustering
    }

    def estimate_scores(cluster_id: ClusterId, block: np.ndarray) -> np.ndarray:
        distance_sums = {
            other_id: _estimate_distance_sums(block, cell_stats[other_id])
            for other_id in sizes_by_clustering[cluster_id[0]]
        }
        return _scores(cluster_id, distance_sums, sizes)

    def aggregate_block(cluster_id: ClusterId, block: np.ndarray) -> np.ndarray:
        eval_distance_sums = np.sqrt(
            _squared_distances(block, all_eval_points[cluster_id[0]])
        ).sum(axis=0)
        return np.append(eval_distance_sums, estimate_scores(cluster_id, block).sum())

    sums = _sum_per_cluster(points, features, aggregate_block)
    mean_scores = {}
    for cluster_sizes in sizes_by_clustering.values():
        end_offsets = np.cumsum(
            [len(eval_points[cluster_id]) for cluster_id in cluster_sizes]
        )
        for cluster_id, end in zip(cluster_sizes, end_offsets):
            exact_sums = {
                other_id: sums[other_id][end - len(eval_points[cluster_id]) : end]
                for other_id in cluster_sizes
            }
            error = estimate_scores(cluster_id, eval_points[cluster_id]) - _scores(
                cluster_id, exact_sums, sizes
            )
            mean_scores[cluster_id] = (
                sums[cluster_id][-1] / sizes[cluster_id] - error.mean()
            )
    schema = "clustering int, cluster int, row_count bigint, silhouette double"
    return small_table(
        points.sparkSession,
        _iter_summary_rows(sizes_by_clustering, mean_scores),
        schema,
    )


def _iter_summary_rows(
    sizes_by_clustering: ClusterSizes, mean_scores: dict[ClusterId, float]
) -> Iterator[tuple]:
    for clustering, cluster_sizes in sizes_by_clustering.items():
        is_defined = len(cluster_sizes) > 1
        for cluster_id, size in cluster_sizes.items():
            yield *cluster_id, size, mean_scores[cluster_id] if is_defined else None
        overall_score = np.average(
            [mean_scores[cluster_id] for cluster_id in cluster_sizes],
            weights=list(cluster_sizes.values()),
        )
        yield clustering, None, sum(cluster_sizes.values()), (
            overall_score if is_defined else None
        )


def _sample_seeds_and_eval_points(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    sizes_by_clustering: ClusterSizes,
    sample_budget: int,
) -> tuple[ClusterArrays, ClusterArrays]:
    """Sample seeds from the low end of the key's hash range and evaluation points from the high end."""
    fractions = [
        (
            *cluster_id,
            SAMPLES_PER_CLUSTER / size,
            max(
                sample_budget / sum(cluster_sizes.values()), SAMPLES_PER_CLUSTER / size
            ),
        )
        for cluster_sizes in sizes_by_clustering.values()
        for cluster_id, size in cluster_sizes.items()
    ]
    schema = "clustering int, cluster int, seed_share double, probe_share double"
    fractions_df = small_table(points.sparkSession, fractions, schema)
    hash_sql = uniform_hash_sql([key])
    flagged_df = points.join(F.broadcast(fractions_df), _CLUSTER_KEYS).selectExpr(
        *_CLUSTER_KEYS,
        f"{hash_sql} <= seed_share AS seed",
        f"1 - {hash_sql} <= probe_share AS probe",
        *features,
    )
    expected_count = (
        len(sizes_by_clustering) * sample_budget
        + len(fractions) * 2 * SAMPLES_PER_CLUSTER
    )
    sampled_rows = sorted(
        collect_bounded(
            flagged_df.where("seed OR probe"), 2 * expected_count, "chosen rows"
        )
    )

    def group_samples(flag_col: str) -> ClusterArrays:
        grouped: dict[ClusterId, list] = {}
        for row in sampled_rows:
            if row[flag_col]:
                grouped.setdefault(row[:2], []).append(row[4:])
        return {
            cluster_id: np.array(values, dtype=float)
            for cluster_id, values in grouped.items()
        }

    return group_samples("seed"), group_samples("probe")


def _compute_cell_stats(
    points: DataFrame, features: Sequence[str], seeds: ClusterArrays
) -> ClusterArrays:
    """Return an array per cluster with one row per cell: size, mean distance to the seed, and centroid."""

    def aggregate_block(cluster_id: ClusterId, block: np.ndarray) -> np.ndarray:
        sq_distances = _squared_distances(block, seeds[cluster_id])
        point_stats = np.column_stack(
            [np.ones(len(block)), np.sqrt(sq_distances.min(axis=1)), block]
        )
        sums = np.zeros((len(seeds[cluster_id]), point_stats.shape[1]))
        np.add.at(sums, sq_distances.argmin(axis=1), point_stats)
        return sums.ravel()

    cell_stats = {}
    for cluster_id, flat_sums in _sum_per_cluster(
        points, features, aggregate_block
    ).items():
        sums = flat_sums.reshape(len(seeds[cluster_id]), -1)
        cell_stats[cluster_id] = sums[sums[:, 0] > 0]
        cell_stats[cluster_id][:, 1:] /= cell_stats[cluster_id][:, :1]
    return cell_stats


def _sum_per_cluster(
    points: DataFrame,
    features: Sequence[str],
    aggregate_block: Callable[[ClusterId, np.ndarray], np.ndarray],
) -> ClusterArrays:
    """Apply ``aggregate_block`` to each block of rows and sum its fixed-length vectors per cluster."""

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: ClusterArrays = {}
        for batch in batches:
            for cluster_id, cluster_pdf in batch.groupby(_CLUSTER_KEYS):
                matrix = cluster_pdf[list(features)].to_numpy(dtype=float)
                for start in range(0, len(matrix), _ROWS_PER_BLOCK):
                    sums[cluster_id] = sums.get(cluster_id, 0) + aggregate_block(
                        cluster_id, matrix[start : start + _ROWS_PER_BLOCK]
                    )
        for (clustering, cluster), vector in sums.items():
            indices = np.arange(len(vector))
            yield pd.DataFrame(
                {
                    "clustering": clustering,
                    "cluster": cluster,
                    "slot": indices,
                    "part": vector,
                }
            )

    totals = (
        points.select(*_CLUSTER_KEYS, *features)
        .mapInPandas(
            aggregate_partition, "clustering int, cluster int, slot int, part double"
        )
        .groupBy(*_CLUSTER_KEYS, "slot")
        .agg(F.sum("part").alias("total"))
    )
    by_cluster = totals.toArrow().to_pandas().sort_values("slot").groupby(_CLUSTER_KEYS)
    return {
        cluster_id: totals_pdf.total.to_numpy() for cluster_id, totals_pdf in by_cluster
    }


def _scores(
    cluster_id: ClusterId, distance_sums: ClusterArrays, sizes: dict[ClusterId, int]
) -> np.ndarray:
    """Compute silhouette scores for rows of one cluster from their summed distances to each cluster."""
    zeros = np.zeros(len(distance_sums[cluster_id]))
    if len(distance_sums) == 1 or sizes[cluster_id] == 1:
        return zeros
    intra_distance = distance_sums[cluster_id] / (sizes[cluster_id] - 1)
    inter_distance = np.min(
        [
            total / sizes[other_id]
            for other_id, total in distance_sums.items()
            if other_id != cluster_id
        ],
        axis=0,
    )
    denominator = np.maximum(intra_distance, inter_distance)
    return np.divide(
        inter_distance - intra_distance, denominator, out=zeros, where=denominator > 0
    )


def _estimate_distance_sums(block: np.ndarray, cell_stats: np.ndarray) -> np.ndarray:
    # Centroid distance underestimates the mean distance to a cell's rows. Their squared spread about the
    # centroid is roughly half that about the seed, and roughly half of it is orthogonal to the distance vector.
    sizes = cell_stats[:, 0]
    mean_radii = cell_stats[:, 1]
    centroids = cell_stats[:, 2:]
    return np.sqrt(_squared_distances(block, centroids) + mean_radii**2 / 4) @ sizes


def _squared_distances(block: np.ndarray, targets: np.ndarray) -> np.ndarray:
    # Centre on the block's median to keep the squared terms small and limit floating-point cancellation.
    origin = np.median(block, axis=0)
    block, targets = block - origin, targets - origin
    sq_distances = (-2 * block) @ targets.T
    sq_distances += (block**2).sum(axis=1)[:, None]
    sq_distances += (targets**2).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)
