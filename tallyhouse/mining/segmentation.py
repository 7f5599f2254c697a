"""Client segmentation. Features are not scaled, so the monetary columns dominate the distances."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.features.clients import SEGMENT_FEATURES, segment_features
from tallyhouse.mining.clustering import Clustering, kmeans, ward
from tallyhouse.mining.silhouette import compute_silhouettes
from tallyhouse.mining.task import MiningTask
from tallyhouse.mining.training import TrainingSet
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.runtime import map_concurrently, materialize, small_table
from tallyhouse.sinks.versions import write_version
from tallyhouse.warehouse.star import StarSchema

NUM_SEGMENTS = 3
CANDIDATE_SEGMENT_COUNTS = range(2, 7)
CLUSTERING_METHODS = {"KMeans": kmeans, "AgglomerativeClustering": ward}

# Output column names for the feature means, in SEGMENT_FEATURES order.
PROFILE_COLUMNS = (
    "mean_age",
    "mean_transactions",
    "mean_transaction_amount",
    "mean_balance",
    "loan_share",
    "mean_loan_amount",
    "card_share",
)


def build_client_training_set(star: StarSchema) -> TrainingSet:
    """Build the client training set, materialized for reuse across clustering iterations."""
    features_df = materialize(segment_features(star))
    return TrainingSet(
        features_df, features_df.count(), ["client_id"], SEGMENT_FEATURES
    )


def profile_segments(segments: Clustering) -> DataFrame:
    """Return each segment's size and feature means to help analysts label it."""
    means_ddl = ", ".join(f"{name} double" for name in PROFILE_COLUMNS)
    return small_table(
        segments.rows.sparkSession,
        [
            (cluster_id, cluster.size, *cluster.mean)
            for cluster_id, cluster in enumerate(segments.clusters)
        ],
        f"cluster int, client_count bigint, {means_ddl}",
    )


def compute_segment_silhouettes(clients: DataFrame) -> DataFrame:
    """Compute the silhouette score per client ``segment``, with the overall score as segment -1."""
    points = materialize(
        clients.selectExpr("*", "0 AS clustering", "segment AS cluster")
    )
    return compute_silhouettes(points, "client_id", SEGMENT_FEATURES).selectExpr(
        "coalesce(cluster, -1) AS segment", "row_count AS client_count", "silhouette"
    )


def search_segment_count(
    star: StarSchema, output: str, k_values: Iterable[int] = CANDIDATE_SEGMENT_COUNTS
) -> DataFrame:
    """Select k for k-means by silhouette score, and write the cluster assignments for each candidate."""
    training, k_values = build_client_training_set(star), list(k_values)
    results = map_concurrently(star.spark, lambda k: kmeans(training, k), k_values)
    # There are fewer than k clusters only if there are fewer than k distinct clients.
    candidates = {
        k: clustering
        for k, clustering in zip(k_values, results)
        if len(clustering.clusters) == k
    }
    rows = []
    if candidates:
        write_version(_union_cluster_assignments(candidates, "k"), f"{output}/clusters")
        scores = _compute_mean_silhouettes(candidates)
        best_k = max(scores, key=lambda k: (scores[k], -k))
        rows = [
            (
                k,
                training.row_count,
                sum(cluster.inertia for cluster in clustering.clusters),
                scores[k],
                k == best_k,
            )
            for k, clustering in candidates.items()
        ]
    return small_table(
        star.spark,
        rows,
        "k int, client_count bigint, inertia double, silhouette double, chosen boolean",
    )


class SegmentationTask(MiningTask):
    """Segment all clients with k-means and Ward's method, and compare their silhouette scores."""

    name = "task_client_clustering"
    score_schema = (
        "model string, client_count bigint, clusters int, silhouette_score double"
    )
    metrics = ("clusters", "silhouette_score")

    def readiness(self, star: StarSchema) -> DataFrame:
        return star.dimension("client").selectExpr(
            "count(*) AS row_count", "count(*) > 0 AS ready"
        )

    def _compare_models(self, star: StarSchema, output: str) -> DataFrame | None:
        training = build_client_training_set(star)
        if not training.row_count:
            return None
        results = map_concurrently(
            star.spark,
            lambda method: method(training, NUM_SEGMENTS),
            CLUSTERING_METHODS.values(),
        )
        clusterings = dict(zip(CLUSTERING_METHODS, results))
        write_version(
            _union_cluster_assignments(clusterings, "model"), f"{output}/clusters"
        )
        rows = [
            (model, training.row_count, len(clusterings[model].clusters), score)
            for model, score in _compute_mean_silhouettes(clusterings).items()
        ]
        return small_table(star.spark, rows, self.score_schema)


CLIENT_SEGMENTS = SegmentationTask()


def _union_cluster_assignments(
    clusterings: Mapping[object, Clustering], label_col: str
) -> DataFrame:
    return union_by_name(
        clustering.rows.select(F.lit(label).alias(label_col), "client_id", "cluster")
        for label, clustering in clusterings.items()
    )


def _compute_mean_silhouettes(clusterings: Mapping[object, Clustering]) -> dict:
    """Compute the mean silhouette score of each clustering in shared passes over the data."""
    points = union_by_name(
        clustering.rows.withColumn("clustering", F.lit(index))
        for index, clustering in enumerate(clusterings.values())
    )
    overall_df = compute_silhouettes(points, "client_id", SEGMENT_FEATURES).filter(
        "cluster IS NULL"
    )
    scores = dict(overall_df.select("clustering", "silhouette").collect())
    return {label: scores[index] for index, label in enumerate(clusterings)}
