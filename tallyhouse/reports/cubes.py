"""Cubes and rollups. Subtotals are computed from the finest-grain aggregates, never from individual fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import key_month
from tallyhouse.operators.cube import cube_with_distinct
from tallyhouse.warehouse.dimensions import with_age_band
from tallyhouse.warehouse.measures import (
    merge_partial_sums,
    fact_count,
    money_mean,
    money_sums,
    money_total,
    number_mean,
    number_sums,
    number_total,
)
from tallyhouse.warehouse.star import StarSchema

GEOGRAPHY_LEVELS = ("district_name", "region")
TIME_LEVELS = ("year", "quarter", "month")


def transaction_cube(star: StarSchema) -> DataFrame:
    """Aggregate transactions by year, age band, statement frequency and loan flag, with all subtotals.

    A rolled-up dimension is null and adds 8, 4, 2 or 1, respectively, to ``level_mask``.
    """
    loan_accounts_df = (
        star.subtotals("loan", ["account_id"]).select("account_id").distinct()
    )
    accounts_df = (
        star.dimension("account")
        .join(loan_accounts_df.withColumn("borrows", F.lit(1)), "account_id", "left")
        .selectExpr("account_id", "frequency", "coalesce(borrows, 0) AS has_loan")
    )
    sum_columns = ["fact_count", "amount_sum"]
    per_client_df = (
        star.yearly_subtotals(
            "trans", ["account_id", "client_id"], money_sums("amount")
        )
        .join(accounts_df, "account_id")
        .groupBy("client_id", "year", "frequency", "has_loan")
        .agg(*merge_partial_sums(sum_columns))
        .join(with_age_band(star.dimension("client")), "client_id", "left")
    )
    dimensions = ["year", "age_band", "frequency", "has_loan"]
    cube_df = cube_with_distinct(
        per_client_df, dimensions, sum_columns, "client_id", fixed=["age_band"]
    )
    return cube_df.selectExpr(
        "level_mask",
        *dimensions,
        "fact_count AS trans_count",
        "coalesce(amount_sum, 0D) / 100 AS trans_amount",
        "distinct_count AS client_count",
    )


def hierarchy_rollup(star: StarSchema) -> DataFrame:
    """Aggregate transactions for every combination of geography level and time level.

    ``geo_level`` and ``time_level`` count the grouping columns from ``GEOGRAPHY_LEVELS`` and ``TIME_LEVELS``.
    """
    subtotals_df = star.yearly_subtotals(
        "trans", ["district_id"], money_sums("amount"), by={"month": key_month("date")}
    )
    district_month_df = (
        subtotals_df.groupBy("district_id", "year", "month")
        .agg(*merge_partial_sums(["fact_count", "amount_sum"]))
        .join(star.dimension("district"), "district_id")
        .withColumn("quarter", F.expr("int((month + 2) div 3)"))
    )
    grouping_sets = [
        [*GEOGRAPHY_LEVELS[:geo_depth], *TIME_LEVELS[:time_depth]]
        for geo_depth in range(len(GEOGRAPHY_LEVELS) + 1)
        for time_depth in range(len(TIME_LEVELS) + 1)
    ]
    level_exprs = [
        F.expr(
            f"int({' + '.join(f'1 - grouping({name})' for name in columns)}) AS {level}"
        )
        for level, columns in (
            ("geo_level", GEOGRAPHY_LEVELS),
            ("time_level", TIME_LEVELS),
        )
    ]
    return (
        district_month_df.groupingSets(grouping_sets, *GEOGRAPHY_LEVELS, *TIME_LEVELS)
        .agg(
            *level_exprs,
            fact_count().alias("trans_count"),
            money_total("amount").alias("trans_amount"),
        )
        .select(
            "geo_level",
            "time_level",
            *GEOGRAPHY_LEVELS,
            *TIME_LEVELS,
            "trans_count",
            "trans_amount",
        )
    )


def loan_cube(star: StarSchema) -> DataFrame:
    """Aggregate the loan portfolio by year, province and status, with all subtotals.

    A rolled-up dimension is null and adds 4, 2 or 1, respectively, to ``level_mask``.
    """
    partial_sums = (
        number_sums("amount") | number_sums("duration") | money_sums("payments")
    )
    dimensions = ["year", "district_name", "status"]
    measures = {
        "loan_count": fact_count(),
        "loan_amount": number_total("amount"),
        "avg_duration": number_mean("duration"),
        "avg_payments": money_mean("payments"),
    }
    subtotals_df = star.yearly_subtotals(
        "loan", ["district_id"], partial_sums, by={"status": F.col("status")}
    )
    return (
        star.with_district(subtotals_df)
        .groupBy(*dimensions)
        .agg(*merge_partial_sums(["fact_count", *partial_sums]))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level_mask"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level_mask", *dimensions, *measures)
    )
