"""Regression models that predict each client's yearly transaction volume from same-year behaviour."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.features.panel import (
    TEST_YEAR,
    VOLUME_FEATURES,
    aggregate_client_years,
    forecast_table,
    split_by_year,
)
from tallyhouse.mining.forests import ForestRegressor, fit_forest_regressor
from tallyhouse.mining.least_squares import (
    LinearRegressor,
    fit_least_squares,
    compute_group_moments,
)
from tallyhouse.mining.metrics import regression_scores
from tallyhouse.mining.task import MiningTask
from tallyhouse.mining.training import TrainingSet
from tallyhouse.runtime import map_concurrently, materialize
from tallyhouse.sinks.versions import publish, write_version
from tallyhouse.warehouse.star import StarSchema

TARGET = "trans_amount"
LINEAR = "Linear Regression"
FOREST = "Random Forest Regressor"
LEARNERS = {LINEAR: fit_least_squares, FOREST: fit_forest_regressor}
FORECAST_COLUMNS = {LINEAR: "lr_trans_amount", FOREST: "rf_trans_amount"}


class VolumeForecast:
    """Computes the usable client-year rows once and fits regression models on them."""

    def __init__(self, star: StarSchema, test_year: int = TEST_YEAR):
        self.rows = forecast_table(star, test_year).filter("balance IS NOT NULL")
        self.train_rows, self.test_rows = self.rows.selectExpr(
            "count_if(split = 'train')", "count_if(split = 'test')"
        ).first()
        self.ready = bool(self.train_rows and self.test_rows)

    def fit(self, model: str) -> LinearRegressor | ForestRegressor:
        """Fit the named model from ``LEARNERS`` on the years before the test year."""
        train_df = self.rows.filter("split = 'train'")
        return LEARNERS[model](
            TrainingSet(
                train_df,
                self.train_rows,
                ["client_id", "year"],
                VOLUME_FEATURES,
                TARGET,
            )
        )

    def predictions(self, output_cols: dict[str, str]) -> DataFrame:
        """Return the test rows with predictions; ``output_cols`` maps model names to column names.

        The result is empty if either the training or the test split is empty.
        """
        df = self.rows.filter("split = 'test'")
        if not self.ready:
            return df.limit(0).withColumns(
                {name: F.lit(0.0) for name in output_cols.values()}
            )
        for model, name in zip(
            map_concurrently(df.sparkSession, self.fit, output_cols),
            output_cols.values(),
        ):
            df = model.predict(df, name)
        return df

    def backtest(self) -> DataFrame:
        """Score the linear model on each year after the first, using an expanding training window."""
        history_df = self.rows.filter("split <> 'future'")
        yearly_moments = compute_group_moments(
            history_df, F.col("year"), VOLUME_FEATURES, TARGET
        )
        prediction = F.lit(None).cast("double")
        train_count = F.lit(None).cast("long")
        for year, train_moments in zip(
            list(yearly_moments)[1:], accumulate(yearly_moments.values())
        ):
            is_test_year = F.col("year") == year
            prediction = F.when(
                is_test_year, train_moments.solve().prediction()
            ).otherwise(prediction)
            train_count = F.when(is_test_year, train_moments.count).otherwise(
                train_count
            )
        predictions = history_df.withColumns(
            {"predicted": prediction, "train_rows": train_count}
        )
        scores = regression_scores(
            predictions.filter("train_rows IS NOT NULL"),
            TARGET,
            "predicted",
            ["year", "train_rows"],
        )
        return scores.selectExpr(
            "year AS test_year",
            "train_rows",
            "row_count AS test_rows",
            "rmse",
            "r2_score",
        )


def forecast_next_year(predictions: DataFrame) -> DataFrame:
    """Forecast next year's volume from the ``FORECAST_COLUMNS`` predictions, assuming unchanged behaviour.

    The year is not a feature, so the test year's predictions are carried forward.
    """
    return predictions.selectExpr(
        "client_id", "year + 1 AS year", *FORECAST_COLUMNS.values()
    )


def score_naive_baseline(star: StarSchema) -> DataFrame:
    """Compute R-squared per year for a baseline that predicts each client's previous-year volume."""
    prev_year_window = (
        Window.partitionBy("client_id").orderBy("year").rangeBetween(-1, -1)
    )
    baseline_df = aggregate_client_years(star).withColumn(
        "guess", F.max(TARGET).over(prev_year_window)
    )
    scores = regression_scores(
        baseline_df.filter("guess IS NOT NULL"), TARGET, "guess", ["year"]
    )
    return scores.selectExpr("year", "row_count AS client_count", "r2_score")


class ForecastTask(MiningTask):
    """Compares linear regression and a random forest on the test year, and forecasts the following year."""

    name = "task_volume_forecast"
    score_schema = "model string, train_rows bigint, test_rows bigint, r2_score double"
    metrics = ("r2_score",)

    def __init__(self, test_year: int = TEST_YEAR):
        self.test_year = test_year

    def readiness(self, star: StarSchema) -> DataFrame:
        usable_df = split_by_year(
            aggregate_client_years(star).filter("balance IS NOT NULL"), self.test_year
        )
        return usable_df.selectExpr(
            "count_if(split = 'train') AS train_rows",
            "count_if(split = 'test') AS test_rows",
        ).selectExpr(
            "*",
            "train_rows + test_rows AS row_count",
            "train_rows > 0 AND test_rows > 0 AS ready",
        )

    def _compare_models(self, star: StarSchema, output: str) -> DataFrame | None:
        forecast = VolumeForecast(star, self.test_year)
        if not forecast.ready:
            return None
        predictions = materialize(forecast.predictions(FORECAST_COLUMNS))
        write_version(forecast_next_year(predictions), f"{output}/forecast")
        wide_df = predictions.withColumnsRenamed(
            {column: model for model, column in FORECAST_COLUMNS.items()}
        )
        long_df = wide_df.unpivot(
            ["client_id", TARGET], list(FORECAST_COLUMNS), "model", "predicted_amount"
        )
        published_df = publish(long_df, f"{output}/predictions")
        return regression_scores(
            published_df, TARGET, "predicted_amount", ["model"]
        ).selectExpr(
            "model",
            f"{forecast.train_rows}L AS train_rows",
            "row_count AS test_rows",
            "r2_score",
        )


VOLUME_FORECAST = ForecastTask()
