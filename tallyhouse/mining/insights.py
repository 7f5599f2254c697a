"""Model interpretation: random forest feature importances and relationships between client features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.features.clients import client_profile
from tallyhouse.mining import classification, forecasting
from tallyhouse.mining.forests import Forest
from tallyhouse.operators.ordering import with_position
from tallyhouse.runtime import map_concurrently, materialize, small_table
from tallyhouse.warehouse.star import StarSchema

ACTIVITY_BANDS = 5


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of non-null columns; null if either column is constant."""
    pair_exprs = [
        f"""('{a}', '{b}', if(min({a}) < max({a}) AND min({b}) < max({b}),
                try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), null))"""
        for a, b in combinations(sorted(columns), 2)
    ]
    return df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(pair_exprs)}) AS pairs"
    ).selectExpr("row_count", "inline(pairs) AS (feature_a, feature_b, correlation)")


def reliability_by_activity(
    star: StarSchema, num_bands: int = ACTIVITY_BANDS
) -> DataFrame:
    """Summarize loan status for equal-sized bands of borrowers, from least to most active."""
    borrowers = client_profile(star).filter("has_loan = 1")
    borrowers = borrowers.select(
        "client_id", "total_transactions", "avg_balance", "loan_status", "troubled"
    )
    ranked_df, total_rows = with_position(
        materialize(borrowers), ["total_transactions", "client_id"]
    )
    return ranked_df.groupBy(
        F.expr(f"int({num_bands} * position div {total_rows}L) + 1 AS band")
    ).agg(
        F.count("*").alias("borrower_count"),
        F.min("total_transactions").alias("min_transactions"),
        F.max("total_transactions").alias("max_transactions"),
        F.avg("avg_balance").alias("mean_balance"),
        F.avg("loan_status").alias("mean_loan_status"),
        F.count_if("troubled").alias("troubled_count"),
    )


def forest_importances(star: StarSchema) -> DataFrame:
    """Return random forest feature importances and ranks for each task that has enough data."""

    def fit_volume_forest() -> Forest | None:
        forecast = forecasting.VolumeForecast(star)
        return forecast.fit(forecasting.FOREST) if forecast.ready else None

    def make_fit_fn(task: classification.ClassificationTask):
        return lambda: task.fit_holdout(classification.FOREST, task.split(star))

    fit_fns = {
        classification.LOAN_STATUS.name: make_fit_fn(classification.LOAN_STATUS),
        forecasting.VOLUME_FORECAST.name: fit_volume_forest,
        classification.CREDIT_RELIABILITY.name: make_fit_fn(
            classification.CREDIT_RELIABILITY
        ),
    }
    rows = []
    for task, forest in zip(
        fit_fns, map_concurrently(star.spark, lambda fit: fit(), fit_fns.values())
    ):
        importances = forest.importances() if forest else {}
        ranked = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        rows += [
            (task, feature, importances[feature], rank)
            for rank, feature in enumerate(ranked, start=1)
        ]
    return small_table(
        star.spark,
        rows,
        "task string, feature string, importance double, importance_rank int",
    )
