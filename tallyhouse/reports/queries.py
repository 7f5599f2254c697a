"""Reports computed from a folder of Parquet source tables.

Queries that persist their result write it to ``output``, which defaults to the shared scratch space.
The yearly pivots are written in wide format and returned in long format, with one row per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import union_by_name
from tallyhouse.reports import accounts, arrears, cubes, estimates, pivots, summaries
from tallyhouse.reports.slicing import CubeView
from tallyhouse.runtime import new_scratch_folder
from tallyhouse.sinks.versions import publish
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse.star import open_star


def pivot_trans_by_district(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the main report: the total transaction amount per district and year."""
    return _publish_pivot(spark, folder, pivots.TRANS_BY_DISTRICT, output)


def pivot_trans_by_card(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the total transaction amount per card type and year."""
    return _publish_pivot(spark, folder, pivots.TRANS_BY_CARD, output)


def pivot_loan_amount(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the total loan amount per district and year."""
    return _publish_pivot(spark, folder, pivots.LOAN_AMOUNT, output)


def pivot_loan_duration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the mean loan duration per province and year."""
    return _publish_pivot(spark, folder, pivots.LOAN_DURATION, output)


def pivot_trans_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return total transaction amounts with one row per year and one column per month."""
    return summaries.monthly_amounts(open_star(spark, folder))


def trans_by_type_and_operation(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transactions by type and payment method."""
    return summaries.by_type_and_operation(open_star(spark, folder))


def trans_count_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank districts by transaction count."""
    return summaries.count_by_region(open_star(spark, folder))


def district_year_drill_across(spark: SparkSession, folder: str) -> DataFrame:
    """Combine transaction and loan measures per district and year."""
    star = open_star(spark, folder)
    population_df = star.bank["district"].selectExpr(
        "a1 AS district_id", "a4 AS inhabitants"
    )
    return summaries.drill_across(star, population_df)


def top_clients_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten clients by total transaction amount per district and year."""
    return summaries.top_clients(open_star(spark, folder))


def trans_olap_cube(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the transaction cube over time, client, account and loan attributes."""
    cube_df = cubes.transaction_cube(open_star(spark, folder))
    return publish(cube_df, output or new_scratch_folder(spark, "transaction-cube"))


def trans_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction totals at every level from the grand total down to district and month."""
    return cubes.hierarchy_rollup(open_star(spark, folder))


def loan_portfolio_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the loan portfolio by year, province and status, with all subtotals."""
    return cubes.loan_cube(open_star(spark, folder))


def cube_adhoc_slicing(spark: SparkSession, folder: str) -> DataFrame:
    """Run slice, dice, drill-down and pivot requests that cover both fact tables and all five dimensions.

    Returns one row per request, cell and measure; the cell's coordinates are a JSON object. Build a
    :class:`~tallyhouse.reports.slicing.CubeView` for any other request.
    """
    star = open_star(spark, folder)
    card_view = CubeView("trans", by=("card_type", "frequency")).slice(year=1998)
    arrears_view = CubeView(
        "loan", by=("age_band",), measures=("count", "avg_duration")
    )
    arrears_view = arrears_view.dice(status=["B", "D"], frequency=["MONTHLY", "WEEKLY"])
    quarterly_view = (
        CubeView("trans", by=("year",)).drill_down("time").drill_down("geography")
    )
    loan_amount_view = CubeView("loan", by=("district_name",), measures=("amount",))
    results = {
        "slice: card types and statements in 1998": (card_view, card_view.table(star)),
        "dice: troubled loans by age": (arrears_view, arrears_view.table(star)),
        "drill down: provinces by quarter": (
            quarterly_view,
            quarterly_view.table(star),
        ),
        "pivot: amount lent per province across years": (
            loan_amount_view,
            loan_amount_view.pivot(star, "year"),
        ),
    }
    return union_by_name(
        _unpivot_measures(request, view, df) for request, (view, df) in results.items()
    )


def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active clients per province and year, with subtotals."""
    return estimates.active_clients(open_star(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 transaction amounts per province and year."""
    return estimates.amount_quantiles(open_star(spark, folder))


def approx_frequent_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which external accounts are involved in the most transfers."""
    return estimates.frequent_counterparties(
        BankTables.from_parquet(spark, folder)["trans"]
    )


def account_month_end_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-end balance snapshot per account. Balances are semi-additive: don't sum them over time."""
    return accounts.month_end_balances(BankTables.from_parquet(spark, folder)["trans"])


def standing_order_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the executions of each standing order, including orders that were never executed."""
    bank = BankTables.from_parquet(spark, folder)
    return accounts.summarize_order_executions(bank["order"], bank["trans"])


def linked_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of clients connected through shared accounts, with each group's loan total."""
    bank = BankTables.from_parquet(spark, folder)
    return accounts.find_linked_client_groups(bank["disp"], bank["loan"])


def loan_arrears_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compare instalments due with instalments paid, per month for each account with a loan."""
    bank = BankTables.from_parquet(spark, folder)
    return arrears.arrears_history(bank["loan"], bank["trans"])


def _publish_pivot(
    spark: SparkSession, folder: str, pivot: pivots.YearlyPivot, output: str | None
) -> DataFrame:
    wide_df = pivot.wide(open_star(spark, folder))
    return pivot.cells(
        publish(wide_df, output or new_scratch_folder(spark, pivot.name))
    )


def _unpivot_measures(request: str, view: CubeView, df: DataFrame) -> DataFrame:
    measure_columns = [name for name in df.columns if name not in view.by]
    map_args = [
        arg
        for name in measure_columns
        for arg in (F.lit(name), df[name].cast("double"))
    ]
    return df.select(
        F.lit(request).alias("request"),
        F.lit(view.fact).alias("fact"),
        F.to_json(F.struct(*view.by), {"ignoreNullFields": "false"}).alias("cell"),
        F.explode(F.create_map(*map_args).cast("map<string, double>")).alias(
            "measure", "value"
        ),
    )
