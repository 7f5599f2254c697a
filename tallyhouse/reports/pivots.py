"""The dashboard's four yearly pivots. Amounts are summed as stored: debits are not netted."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_half_even
from tallyhouse.operators.reshape import pivot_wide, unpivot_years
from tallyhouse.runtime import materialize
from tallyhouse.warehouse.measures import (
    money_sums,
    money_total,
    number_mean,
    number_sums,
    number_total,
)
from tallyhouse.warehouse.star import Columns, StarSchema


@dataclass(frozen=True)
class YearlyPivot:
    """A pivot report with one row per label and one column per year in the data; empty cells are 0.

    ``filled_cells`` computes the non-empty cells from the yearly subtotals of ``fact`` by ``key``.
    ``sums`` lists the subtotal columns it requires.
    """

    name: str
    table_name: str
    label: str
    value: str
    value_type: str
    fact: str
    key: str
    sums: tuple[str, ...]
    filled_cells: Callable[[StarSchema, DataFrame], DataFrame]

    def wide(self, star: StarSchema, parts: DataFrame | None = None) -> DataFrame:
        """Build the report in wide format, with labels and years in ascending order.

        Pass ``parts`` from :func:`compute_shared_subtotals` to avoid rescanning the fact table.
        """
        if parts is None:
            parts = star.yearly_subtotals(
                self.fact, [self.key], _fact_measures(self.fact)
            )
        return pivot_wide(
            self.filled_cells(star, parts), [self.label], "year", self.value
        )

    def cells(self, wide_df: DataFrame) -> DataFrame:
        """Unpivot ``wide_df`` to one row per cell, so that the schema does not depend on the data."""
        return unpivot_years(wide_df, self.value, self.value_type)


def compute_shared_subtotals(star: StarSchema, fact: str) -> DataFrame:
    """Compute the yearly subtotals shared by all pivots of a fact table in a single scan."""
    pivots = [pivot for pivot in YEARLY_PIVOTS if pivot.fact == fact]
    keys = sorted({pivot.key for pivot in pivots})
    sum_columns = sorted({name for pivot in pivots for name in pivot.sums})
    return materialize(
        star.yearly_subtotals(fact, keys, _fact_measures(fact)).select(
            *keys, "year", *sum_columns
        )
    )


def _fact_measures(fact: str) -> Columns:
    return (
        money_sums("amount")
        if fact == "trans"
        else number_sums("amount") | number_sums("duration")
    )


def _trans_by_district(star: StarSchema, parts: DataFrame) -> DataFrame:
    grouped = star.in_named_districts(parts).groupBy("region", "year")
    return grouped.agg(money_total("amount").alias("amount"))


def _trans_by_card(star: StarSchema, parts: DataFrame) -> DataFrame:
    # A fact row counts once per card of its disposition. Multiply by the card count to avoid a row per card.
    typed_cards_df = star.dimension("card").filter("type IS NOT NULL")
    card_counts_df = typed_cards_df.groupBy(
        "disp_id", F.col("type").alias("card_type")
    ).count()
    return (
        parts.join(card_counts_df, "disp_id")
        .withColumn("amount_sum", F.expr("amount_sum * count"))
        .groupBy("card_type", "year")
        .agg(money_total("amount").alias("amount"))
    )


def _loan_amount(star: StarSchema, parts: DataFrame) -> DataFrame:
    grouped = star.in_named_districts(parts).groupBy("region", "year")
    return grouped.agg(number_total("amount").alias("amount"))


def _loan_duration(star: StarSchema, parts: DataFrame) -> DataFrame:
    return (
        star.in_named_districts(parts.filter("duration_count > 0"), "district_name")
        .groupBy("district_name", "year")
        .agg(round_half_even(number_mean("duration"), 2).alias("avg_duration"))
    )


# Existing dashboards depend on these exact table names, including the "avarage" misspelling.
TRANS_BY_DISTRICT = YearlyPivot(
    name="pivot_trans_by_district",
    table_name="pivot_by_year_district",
    label="region",
    value="amount",
    value_type="double",
    fact="trans",
    key="district_id",
    sums=("amount_sum",),
    filled_cells=_trans_by_district,
)
TRANS_BY_CARD = YearlyPivot(
    name="pivot_trans_by_card",
    table_name="pivot_by_year_card",
    label="card_type",
    value="amount",
    value_type="double",
    fact="trans",
    key="disp_id",
    sums=("amount_sum",),
    filled_cells=_trans_by_card,
)
LOAN_AMOUNT = YearlyPivot(
    name="pivot_loan_amount",
    table_name="pivot_loan_by_year_district",
    label="region",
    value="amount",
    value_type="bigint",
    fact="loan",
    key="district_id",
    sums=("amount_sum",),
    filled_cells=_loan_amount,
)
LOAN_DURATION = YearlyPivot(
    name="pivot_loan_duration",
    table_name="pivot_loan_avarage_by_year_district",
    label="district_name",
    value="avg_duration",
    value_type="double",
    fact="loan",
    key="district_id",
    sums=("duration_sum", "duration_count"),
    filled_cells=_loan_duration,
)
YEARLY_PIVOTS = (TRANS_BY_DISTRICT, TRANS_BY_CARD, LOAN_AMOUNT, LOAN_DURATION)
