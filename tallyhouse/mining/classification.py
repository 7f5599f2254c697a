"""Classification tasks for predicting loan status, and credit reliability from account activity."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.features.clients import ACTIVITY_FEATURES, reliability_table
from tallyhouse.features.loans import (
    LOAN_FEATURES,
    LOAN_KEYS,
    TROUBLED,
    WARNING_FEATURES,
    early_warning_table,
    loan_table,
)
from tallyhouse.mining.forests import ForestClassifier, fit_forest_classifier
from tallyhouse.mining.linear import LinearClassifier, fit_logistic
from tallyhouse.mining.metrics import classification_scores
from tallyhouse.mining.splits import (
    TEST_FRACTION,
    TrainTestSplit,
    count_rows_per_class,
    assign_stratified_folds,
    stratified_split,
)
from tallyhouse.mining.svm import fit_linear_svm
from tallyhouse.mining.task import MiningTask
from tallyhouse.mining.training import TrainingSet, repartition_for_compute
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.runtime import map_concurrently, small_table
from tallyhouse.sinks.versions import publish
from tallyhouse.warehouse.star import StarSchema

Classifier = LinearClassifier | ForestClassifier

LOGISTIC = "Logistic Regression"
LINEAR_SVM = "LinearSVC"
FOREST = "Random Forest Classifier"
LEARNERS: Mapping[str, Callable[[TrainingSet], Classifier]] = {
    LOGISTIC: fit_logistic,
    LINEAR_SVM: fit_linear_svm,
    FOREST: fit_forest_classifier,
}
FOLDS = 5
MIN_CLASSES = 2


@dataclass(frozen=True)
class ClassificationTask(MiningTask):
    """Predicts ``label`` from the ``features`` columns of ``table``; each distinct label is a class."""

    name: str
    table: Callable[[StarSchema], DataFrame]
    keys: Sequence[str]
    features: Sequence[str]
    label: str
    models: Sequence[str]
    f1_average: str

    score_schema = "model string, train_rows bigint, test_rows bigint, accuracy double, f1_score double"
    metrics = ("accuracy", "f1_score")

    def usable_rows(self, star: StarSchema) -> DataFrame:
        """Return the rows with no null feature or label."""
        required_cols = [*self.features, self.label]
        return (
            self.table(star)
            .select(*self.keys, *required_cols)
            .dropna(subset=required_cols)
        )

    def split(self, star: StarSchema) -> TrainTestSplit:
        """Return a stratified train/test split of the usable rows."""
        return stratified_split(self.usable_rows(star), self.keys, self.label)

    def fit(self, model: str, rows: DataFrame, class_counts: Mapping) -> Classifier:
        """Fit the named model from ``LEARNERS`` on ``rows``, given the row count of each class."""
        return LEARNERS[model](self._training_set(rows, class_counts))

    def fit_holdout(self, model: str, holdout: TrainTestSplit) -> Classifier | None:
        """Fit on the training split only, or return None if there are fewer than two classes."""
        if len(holdout.train_sizes) < MIN_CLASSES:
            return None
        return self.fit(
            model, holdout.rows.filter("split = 'train'"), holdout.train_sizes
        )

    def predictions(self, star: StarSchema, model: str) -> DataFrame:
        """Return each usable row with its split and prediction; empty if there are fewer than two classes."""
        holdout = self.split(star)
        classifier = self.fit_holdout(model, holdout)
        if classifier is None:
            predictions = holdout.rows.limit(0).withColumns(
                {"predicted_status": F.col(self.label), "probability": F.lit(0.0)}
            )
        else:
            df = repartition_for_compute(
                holdout.rows, self.keys, holdout.train_rows + holdout.test_rows
            )
            predictions = classifier.predict(df)
        extra_cols = ["probability"] if model == LOGISTIC else []
        return predictions.select(
            *self.keys, self.label, "split", "predicted_status", *extra_cols
        )

    def cross_validate(
        self, star: StarSchema, output: str, num_folds: int = FOLDS
    ) -> DataFrame:
        """Cross-validate each model, write the out-of-fold predictions and return the scores per fold."""
        folds_df = assign_stratified_folds(
            self.usable_rows(star), self.keys, self.label, num_folds
        )
        class_counts = count_rows_per_class(folds_df, self.label)
        total_rows = sum(class_counts.values())
        if total_rows < num_folds or len(class_counts) < MIN_CLASSES:
            return small_table(
                star.spark,
                [],
                "model string, fold int, train_rows bigint, test_rows bigint, accuracy double, "
                "f1_macro double",
            )

        def predict_fold(run: tuple[str, int]) -> DataFrame:
            model, fold = run
            train_df = folds_df.filter(F.col("fold") != fold)
            classifier = self.fit(
                model, train_df, count_rows_per_class(train_df, self.label)
            )
            return self._labelled(
                model,
                classifier.predict(folds_df.filter(F.col("fold") == fold)),
                "fold",
            )

        runs = product(self.models, range(1, num_folds + 1))
        predictions = publish(
            union_by_name(map_concurrently(star.spark, predict_fold, runs)),
            f"{output}/predictions",
        )
        return classification_scores(
            predictions, self.label, "predicted_status", ["model", "fold"]
        ).selectExpr(
            "model",
            "fold",
            f"{total_rows}L - row_count AS train_rows",
            "row_count AS test_rows",
            "accuracy",
            "f1_macro",
        )

    def readiness(self, star: StarSchema) -> DataFrame:
        numerator, denominator = TEST_FRACTION.as_integer_ratio()
        class_counts = self.usable_rows(star).groupBy(self.label).count()
        return class_counts.selectExpr(
            "coalesce(sum(count), 0) row_count", "count(*) class_count"
        ).selectExpr(
            "*",
            f"({numerator} * row_count + {denominator - 1}) div {denominator} AS test_rows",
            "row_count - test_rows AS train_rows",
            f"class_count >= {MIN_CLASSES} AS ready",
        )

    def _compare_models(self, star: StarSchema, output: str) -> DataFrame | None:
        holdout = self.split(star)
        classifiers = map_concurrently(
            star.spark, lambda name: self.fit_holdout(name, holdout), self.models
        )
        if not all(classifiers):
            return None
        test_df = repartition_for_compute(
            holdout.rows.filter("split = 'test'"), self.keys, holdout.test_rows
        )
        predictions = union_by_name(
            self._labelled(name, model.predict(test_df))
            for name, model in zip(self.models, classifiers)
        )
        return self._scores(
            publish(predictions, f"{output}/predictions"), holdout.train_rows
        )

    def _training_set(self, rows: DataFrame, class_counts: Mapping) -> TrainingSet:
        classes = [label for label, count in class_counts.items() if count]
        return TrainingSet(
            rows,
            sum(class_counts.values()),
            self.keys,
            self.features,
            self.label,
            classes,
        )

    def _scores(self, predictions: DataFrame, train_rows: int) -> DataFrame:
        return classification_scores(
            predictions, self.label, "predicted_status", ["model"]
        ).selectExpr(
            "model",
            f"{train_rows}L AS train_rows",
            "row_count AS test_rows",
            "accuracy",
            f"f1_{self.f1_average} AS f1_score",
        )

    def _labelled(
        self, model: str, predictions: DataFrame, *extra_cols: str
    ) -> DataFrame:
        return predictions.select(
            F.lit(model).alias("model"),
            *self.keys,
            *extra_cols,
            self.label,
            "predicted_status",
        )


class WarningTask(ClassificationTask):
    """Detects troubled loans, a minority class that a model optimized for accuracy would never predict.

    Training uses balanced class weights. The scores also include ``recall`` and ``precision`` for the
    troubled class, and its ``base_rate``, which is the precision of a random classifier.
    """

    score_schema = f"{ClassificationTask.score_schema}, recall double, precision double, base_rate double"
    metrics = (*ClassificationTask.metrics, "recall", "precision")

    def _training_set(self, rows: DataFrame, class_counts: Mapping) -> TrainingSet:
        training = super()._training_set(rows, class_counts)
        mean_count = training.row_count / len(training.classes)
        return replace(
            training,
            class_weights=[
                mean_count / class_counts[label] for label in training.classes
            ],
        )

    def _scores(self, predictions: DataFrame, train_rows: int) -> DataFrame:
        is_troubled = F.col(self.label) == TROUBLED
        is_flagged = F.col("predicted_status") == TROUBLED
        warning_metrics = predictions.groupBy("model").agg(
            F.try_divide(
                F.count_if(is_troubled & is_flagged), F.count_if(is_troubled)
            ).alias("recall"),
            F.try_divide(
                F.count_if(is_troubled & is_flagged), F.count_if(is_flagged)
            ).alias("precision"),
            F.avg(is_troubled.cast("double")).alias("base_rate"),
        )
        return super()._scores(predictions, train_rows).join(warning_metrics, "model")


LOAN_STATUS = ClassificationTask(
    name="task_loan_classification",
    table=loan_table,
    keys=LOAN_KEYS,
    features=LOAN_FEATURES,
    label="status",
    models=(LOGISTIC, FOREST),
    f1_average="macro",
)
CREDIT_RELIABILITY = ClassificationTask(
    name="task_credit_dependency",
    table=reliability_table,
    keys=("client_id",),
    features=ACTIVITY_FEATURES,
    label="loan_status",
    models=(LINEAR_SVM, FOREST),
    f1_average="weighted",
)

# Two stricter variants of the reliability task. Across all clients, a model scores well just by
# separating borrowers from non-borrowers, and activity after a loan is granted may leak its outcome.
BORROWER_RELIABILITY = replace(
    CREDIT_RELIABILITY,
    name="task_borrower_dependency",
    table=lambda star: reliability_table(star).filter("has_loan = 1"),
)
EARLY_WARNING = WarningTask(
    name="task_early_warning",
    table=early_warning_table,
    keys=("loan_id",),
    features=WARNING_FEATURES,
    label="outcome",
    models=(LOGISTIC, FOREST),
    f1_average="macro",
)
