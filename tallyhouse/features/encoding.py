"""Label encoding for categorical features and z-score standardization for numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_position
from tallyhouse.operators.skew import join_lookup
from tallyhouse.runtime import small_table

# Maximum number of categories to index on the driver and broadcast; above this, use a distributed sort.
MAX_LOCAL_CATEGORIES = 10_000


def label_encode(
    rows: DataFrame,
    columns: Sequence[str],
    max_local_categories: int = MAX_LOCAL_CATEGORIES,
) -> DataFrame:
    """Add ``<column>_encoded``, the zero-based index of each value in the column's sorted distinct values.

    Values are sorted by Unicode code point, with null encoded last. The codes are plain integers,
    so tree models do not treat them as categorical features.
    """
    categories_df = (
        rows.unpivot([], list(columns), "column", "text").dropna().distinct()
    )
    local_categories = categories_df.limit(max_local_categories + 1).collect()
    encoded_df = rows
    for column in columns:
        encoded_col = f"{column}_encoded"
        if len(local_categories) <= max_local_categories:
            labels = sorted(
                row.text for row in local_categories if row.column == column
            )
            num_categories = len(labels)
            lookup_df = small_table(
                rows.sparkSession,
                enumerate(labels),
                f"{encoded_col} int, {column} string",
            )
            encoded_df = encoded_df.join(F.broadcast(lookup_df), column, "left")
        else:
            lookup_df, num_categories = with_position(
                rows.select(column).dropna().distinct(), [column]
            )
            lookup_df = lookup_df.selectExpr(column, f"int(position) AS {encoded_col}")
            encoded_df = join_lookup(encoded_df, lookup_df, [column], "left")
        encoded_df = encoded_df.fillna(num_categories, [encoded_col])
    return encoded_df.select(
        *rows.columns, *(f"{column}_encoded" for column in columns)
    )


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation; constant features use a standard deviation of 1.

    In contrast, Spark's ``StandardScaler`` uses the sample standard deviation and maps constant features to 0.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    row_count: int

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute scaling statistics from the training ``rows`` in a single pass."""
        means_sql = ", ".join(f"coalesce(avg({name}), 0D)" for name in features)
        stddevs_sql = ", ".join(
            f"if(min({name}) < max({name}), stddev_pop({name}), 1D)"
            for name in features
        )
        stats = rows.selectExpr(
            f"array({means_sql})", f"array({stddevs_sql})", "count(*)"
        ).first()
        return cls(tuple(features), tuple(stats[0]), tuple(stats[1]), stats[2])

    def z_scores(self) -> dict[str, Column]:
        """Return a z-score expression for each feature, keyed by ``<feature>_z``."""
        return {
            f"{name}_z": F.expr(f"({name} - {mean!r}D) / {stddev!r}D")
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        }
