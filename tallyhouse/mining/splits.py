"""Exact stratified train/test splits and cross-validation folds.

``randomSplit`` and ``sampleBy`` match the requested fractions only on average and depend on the
input partitioning. Here rows are sorted globally by class and a seeded hash of their keys, then
assigned by position.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.mining.training import SEED
from tallyhouse.operators.ordering import with_position
from tallyhouse.runtime import collect_bounded, small_table

TEST_FRACTION = Fraction(3, 10)
# Maximum cardinality accepted for a class label column.
MAX_CLASSES = 100_000


@dataclass(frozen=True)
class TrainTestSplit:
    """Rows with ``split`` set to ``train`` or ``test``, and the class counts of each split."""

    rows: DataFrame
    train_sizes: dict
    test_sizes: dict

    @property
    def train_rows(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def test_rows(self) -> int:
        return sum(self.test_sizes.values())


def count_rows_per_class(df: DataFrame, label_col: str) -> dict:
    """Return the row count per class in ascending label order. Labels must not be null."""
    class_counts = collect_bounded(
        df.groupBy(label_col).count(), MAX_CLASSES, f"values of {label_col}"
    )
    return dict(sorted(class_counts))


def allocate_test_counts(
    class_counts: Mapping, test_fraction: Fraction = TEST_FRACTION
) -> dict:
    """Allocate ``ceil(test_fraction * total)`` rows by largest remainder, breaking ties by lowest label."""
    total = sum(class_counts.values())
    test_total = math.ceil(test_fraction * total)
    test_counts = {
        label: test_total * size // total for label, size in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(test_total * class_counts[label] % total), label),
    )
    for label in by_remainder[: test_total - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> TrainTestSplit:
    """Hold out ``test_fraction`` of the rows, preserving class proportions."""
    ranked_df = _with_stratified_position(df, keys, label_col, seed)
    class_counts = count_rows_per_class(ranked_df, label_col)
    test_counts = allocate_test_counts(class_counts, test_fraction)
    offsets = accumulate(class_counts.values(), initial=0)
    boundaries_df = small_table(
        df.sparkSession,
        [
            (label, offset + test_counts[label])
            for label, offset in zip(class_counts, offsets)
        ],
        StructType()
        .add(label_col, df.schema[label_col].dataType)
        .add("_first_train", "long"),
    )
    split_df = ranked_df.join(F.broadcast(boundaries_df), label_col).select(
        *df.columns, F.expr("if(position < _first_train, 'test', 'train') AS split")
    )
    return TrainTestSplit(
        split_df,
        {label: class_counts[label] - test_counts[label] for label in class_counts},
        test_counts,
    )


def assign_stratified_folds(
    df: DataFrame, keys: Sequence[str], label_col: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most one, overall and within each class."""
    ranked_df = _with_stratified_position(df, keys, label_col, seed)
    return ranked_df.select(
        *df.columns, F.expr(f"int(position % {num_folds}) + 1 AS fold")
    )


def _with_stratified_position(
    df: DataFrame, keys: Sequence[str], label_col: str, seed: int
) -> DataFrame:
    sort_cols = [label_col, F.xxhash64(F.lit(seed), *keys), *keys]
    return with_position(df, sort_cols)[0]
