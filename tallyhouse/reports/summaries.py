"""Transaction reports by month, type, district and client."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.codes import UNDEFINED
from tallyhouse.functions.dates import key_month
from tallyhouse.functions.money import whole_cents
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.warehouse.measures import (
    fact_count,
    money_sums,
    money_total,
    number_sums,
    number_total,
    value_count,
)
from tallyhouse.warehouse.star import StarSchema

TOP_CLIENTS = 10


def monthly_amounts(star: StarSchema) -> DataFrame:
    """Return total transaction amounts with one row per year and month columns ``m01`` to ``m12``."""
    subtotals_df = star.yearly_subtotals(
        "trans", [], money_sums("amount"), by={"month": key_month("date")}
    )
    monthly_df = subtotals_df.groupBy("year", "month").agg(
        money_total("amount").alias("amount")
    )
    return monthly_df.groupBy("year").agg(
        *(
            F.expr(f"sum(if(month = {month}, amount, 0)) AS m{month:02d}")
            for month in range(1, 13)
        )
    )


def by_type_and_operation(star: StarSchema) -> DataFrame:
    """Return the transaction count and total amount per type and payment method."""
    group_columns = {
        name: F.coalesce(name, F.lit(UNDEFINED)) for name in ("type", "operation")
    }
    return (
        star.subtotals("trans", [], money_sums("amount"), by=group_columns)
        .groupBy(*group_columns)
        .agg(
            fact_count().alias("trans_count"),
            money_total("amount").alias("trans_amount"),
        )
    )


def count_by_region(star: StarSchema) -> DataFrame:
    """Return each district's transaction count, share of the total and rank."""
    subtotals_df = star.in_named_districts(star.subtotals("trans", ["district_id"]))
    region_counts_df = subtotals_df.groupBy("region").agg(
        fact_count().alias("trans_count")
    )
    # Unpartitioned windows are safe here because there is only one row per district.
    return region_counts_df.selectExpr(
        "*",
        "trans_count / sum(trans_count) OVER () AS trans_share",
        "rank() OVER (ORDER BY trans_count DESC) AS count_rank",
    )


def drill_across(star: StarSchema, population_df: DataFrame) -> DataFrame:
    """Combine transaction and loan measures per district and year, with per-capita and prior-year amounts.

    ``population_df`` must have ``district_id`` and ``inhabitants`` columns. The two fact tables are
    unioned rather than joined to avoid join fan-out.
    """
    group_columns = ["district_id", "year"]
    trans_subtotals_df = star.yearly_subtotals(
        "trans", ["district_id"], money_sums("amount")
    )
    loan_subtotals_df = star.yearly_subtotals(
        "loan", ["district_id"], number_sums("amount")
    )
    combined_df = union_by_name(
        [
            trans_subtotals_df.selectExpr(
                *group_columns, "fact_count AS postings_sum", "amount_sum AS volume_sum"
            ),
            loan_subtotals_df.selectExpr(
                *group_columns, "fact_count AS loans_sum", "amount_sum AS lent_sum"
            ),
        ]
    )
    totals_df = combined_df.groupBy(*group_columns).agg(
        number_total("postings").alias("trans_count"),
        money_total("volume").alias("trans_amount"),
        number_total("loans").alias("loan_count"),
        number_total("lent").alias("loan_amount"),
    )
    prior_year_window = (
        Window.partitionBy("district_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        totals_df.join(star.dimension("district"), "district_id")
        .join(population_df, "district_id", "left")
        .select(
            *group_columns,
            "region",
            "trans_count",
            "trans_amount",
            "loan_count",
            "loan_amount",
            F.expr(
                "if(inhabitants > 0, trans_amount / inhabitants, null) AS amount_per_inhabitant"
            ),
            F.max("trans_amount")
            .over(prior_year_window)
            .alias("previous_trans_amount"),
        )
    )


def top_clients(star: StarSchema, top_n: int = TOP_CLIENTS) -> DataFrame:
    """Return the ``top_n`` clients by total transaction amount per district and year; ties go to the lower id.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a large district.
    """
    partial_sums = number_sums("amount", whole_cents("amount"))
    subtotals_df = star.yearly_subtotals(
        "trans", ["district_id", "client_id"], partial_sums
    )
    client_totals_df = (
        star.in_named_districts(
            subtotals_df.filter("client_id IS NOT NULL AND amount_count > 0")
        )
        .groupBy("region", "year", "client_id")
        .agg(
            money_total("amount").alias("trans_amount"),
            value_count("amount").alias("trans_count"),
        )
    )
    rank_window = Window.partitionBy("region", "year").orderBy(
        F.desc("trans_amount"), "client_id"
    )
    return (
        client_totals_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("region", "year", "place", "client_id", "trans_amount", "trans_count")
    )
