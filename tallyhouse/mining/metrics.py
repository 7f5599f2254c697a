"""Evaluation metrics for DataFrames of actual and predicted values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import whole_cents
from tallyhouse.operators.ordering import with_exclusive_prefix_sum
from tallyhouse.runtime import collect_bounded, materialize

# A confusion matrix has a row for every pair of classes.
MAX_MATRIX_CLASSES = 10_000


def classification_scores(
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count``, ``accuracy``, ``f1_macro`` and ``f1_weighted``.

    F1 is 2TP / (2TP + FP + FN) for each class that occurs as a label or prediction. Macro F1 is
    the unweighted mean; weighted F1 weights each class by its support. Scores are null for empty input.
    """
    pair_counts = predictions.groupBy(*group_cols, label_col, prediction_col).agg(
        F.count("*").alias("n")
    )
    stacked_counts = pair_counts.selectExpr(
        *group_cols,
        f"""stack(2, {label_col}, n, 0L, if({label_col} = {prediction_col}, n, 0L),
                     {prediction_col}, 0L, n, 0L) AS (class, actual, chosen, hits)""",
    )
    class_metrics = stacked_counts.groupBy(*group_cols, "class").agg(
        F.sum("actual").alias("size"),
        F.sum("hits").alias("right"),
        F.expr("2 * sum(hits) / (sum(actual) + sum(chosen)) AS f1"),
    )
    return class_metrics.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(size), 0) AS row_count"),
        F.expr("sum(`right`) / sum(size) AS accuracy"),
        F.expr("avg(f1) AS f1_macro"),
        F.expr("sum(f1 * size) / sum(size) AS f1_weighted"),
    )


def confusion_matrix(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return ``row_count`` for every class pair, with its share of the true and predicted class totals.

    On the diagonal the two shares are recall and precision.
    """
    pair_counts = materialize(
        predictions.groupBy(label_col, prediction_col).agg(
            F.count("*").alias("row_count")
        )
    )
    classes = pair_counts.select(
        F.explode(F.array(label_col, prediction_col)).alias(label_col)
    ).distinct()
    labels = [row[0] for row in collect_bounded(classes, MAX_MATRIX_CLASSES, "classes")]
    label_array = F.lit(labels).cast(f"array<{classes.dtypes[0][1]}>")
    return (
        classes.withColumn(prediction_col, F.explode(label_array))
        .join(pair_counts, [label_col, prediction_col], "left")
        .fillna(0, ["row_count"])
        .selectExpr(
            "*",
            f"try_divide(row_count, sum(row_count) OVER (PARTITION BY {label_col})) share_of_true",
            f"try_divide(row_count, sum(row_count) OVER (PARTITION BY {prediction_col})) share_of_predicted",
        )
    )


def threshold_curve(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Compute binary classification metrics at each distinct score, flagging rows at or below it.

    ``label_col`` must be boolean. Each ``threshold`` has ``flagged``, ``hits`` (true positives),
    ``precision``, ``recall`` and ``false_positive_rate``. ``roc_auc`` is repeated on every row, with
    ties counting half. Ratios with a zero denominator are null. Cumulative counts use a distributed
    sort to avoid moving all thresholds to a single partition.
    """
    counts = df.groupBy(F.col(score_col).alias("threshold")).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    cumulative = with_exclusive_prefix_sum(
        materialize(counts), ["threshold"], "positives", negatives_before="negatives"
    )
    totals = cumulative.selectExpr(
        "sum(positives)",
        "sum(negatives)",
        "sum(negatives * (total_before + positives / 2))",
    )
    positives, negatives, concordant_pairs = (
        F.lit(total).cast("double") for total in totals.first()
    )
    true_positives = F.expr("total_before + positives")
    false_positives = F.expr("negatives_before + negatives")
    return cumulative.select(
        "threshold",
        (true_positives + false_positives).alias("flagged"),
        true_positives.alias("hits"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        F.try_divide(true_positives, positives).alias("recall"),
        F.try_divide(false_positives, negatives).alias("false_positive_rate"),
        F.try_divide(concordant_pairs, positives * negatives).alias("roc_auc"),
    )


def regression_scores(
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count``, ``rmse`` and ``r2_score`` for predicted monetary amounts.

    R-squared is 1 minus the mean squared error over the label variance, so it can be negative,
    unlike SQL's ``regr_r2``. If all labels are equal to the cent, it is 1 when all predictions
    match to the cent, and 0 otherwise.
    """
    mse = F.expr(f"avg(pow({label_col} - {prediction_col}, 2))")
    label_cents = whole_cents(label_col)
    all_match = F.every(label_cents == whole_cents(prediction_col)).cast("double")
    r2 = F.when(F.min(label_cents) == F.max(label_cents), all_match).otherwise(
        1 - F.try_divide(mse, F.var_pop(label_col))
    )
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), F.sqrt(mse).alias("rmse"), r2.alias("r2_score")
    )
