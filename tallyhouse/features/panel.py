"""Panel data for the transaction volume forecast, with one row per client and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.features.encoding import label_encode
from tallyhouse.runtime import materialize
from tallyhouse.warehouse.dimensions import with_age
from tallyhouse.warehouse.measures import (
    fact_count,
    money_mean,
    money_sums,
    money_total,
)
from tallyhouse.warehouse.star import StarSchema

TEST_YEAR = 1998
VOLUME_FEATURES = (
    "trans_count",
    "balance",
    "client_age",
    "frequency_encoded",
    "region_encoded",
)

# Bits available for the transaction ID in a positive long after reserving 11 for month and day.
_ID_BITS = 52


def aggregate_client_years(star: StarSchema) -> DataFrame:
    """Aggregate yearly transaction volume, count and mean balance for known clients in known districts.

    For clients with multiple accounts, ``frequency`` comes from the account with the year's latest
    transaction and ``region`` from the account with the earliest, ignoring null values.
    """
    subtotals_df = _aggregate_account_years(star)
    ages_df = with_age(star.dimension("client")).selectExpr(
        "client_id", "age AS client_age"
    )
    frequencies_df = star.dimension("account").select("account_id", "frequency")
    return (
        star.with_district(subtotals_df.join(frequencies_df, "account_id"))
        .groupBy("client_id", "year")
        .agg(
            money_total("amount").alias("trans_amount"),
            fact_count().alias("trans_count"),
            money_mean("balance").alias("balance"),
            F.expr(
                "max_by(frequency, latest) FILTER (WHERE frequency IS NOT NULL) AS frequency"
            ),
            F.expr(
                "min_by(region, earliest) FILTER (WHERE region IS NOT NULL) AS region"
            ),
        )
        .join(ages_df, "client_id")
    )


def _aggregate_account_years(star: StarSchema) -> DataFrame:
    """Compute yearly subtotals with ``earliest`` and ``latest`` transaction sort keys, ordered by date then ID.

    Aggregating a struct would force Spark to sort all transactions, so the date and ID are packed into one
    long. The ID's high bits do not fit and have low cardinality, so they are added to the grouping key.
    """
    sort_key = F.expr(
        f"shiftleft(date % 10000, {_ID_BITS}) | trans_id & {2**_ID_BITS - 1}"
    )
    min_max_aggs = {"earliest": F.min(sort_key), "latest": F.max(sort_key)}
    subtotals_df = star.yearly_subtotals(
        "trans",
        ["account_id", "client_id", "district_id"],
        money_sums("amount") | money_sums("balance"),
        by={"top_bits": F.shiftright("trans_id", _ID_BITS)},
        extremes=min_max_aggs,
    )
    return subtotals_df.withColumns(
        {
            name: F.struct(F.shiftright(name, _ID_BITS), "top_bits", name)
            for name in min_max_aggs
        }
    )


def forecast_table(star: StarSchema, test_year: int = TEST_YEAR) -> DataFrame:
    """Return the label-encoded panel with a ``split`` column of ``train``, ``test`` or ``future``.

    Categories are encoded across all years so that training and test rows use the same codes.
    """
    encoded_df = label_encode(
        materialize(aggregate_client_years(star)), ["frequency", "region"]
    )
    return split_by_year(encoded_df, test_year).select(
        "client_id", "year", "split", *VOLUME_FEATURES, "trans_amount"
    )


def split_by_year(df: DataFrame, test_year: int) -> DataFrame:
    """Assign ``test_year`` to ``test`` and earlier years to ``train``, dropping later years.

    Each test row is also copied to the next year as ``future``, assuming client behaviour is unchanged.
    """
    splits = F.expr(f"if(year < {test_year}, array('train'), array('test', 'future'))")
    return (
        df.filter(F.col("year") <= test_year)
        .withColumn("split", F.explode(splits))
        .withColumn("year", F.expr("if(split = 'future', year + 1, year)"))
    )
