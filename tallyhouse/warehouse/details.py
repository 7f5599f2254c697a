"""Row-level joins between fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_parts, is_valid_key, key_date
from tallyhouse.operators.ordering import PREVIEW_ROWS, preview
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import join_children, join_dimension
from tallyhouse.warehouse.dimensions import with_age
from tallyhouse.warehouse.star import FACTS, StarSchema


def with_calendar(facts: DataFrame) -> DataFrame:
    """Filter to rows with a valid date key and add the date dimension's columns.

    The date dimension covers every valid date, so decoding the key is equivalent to joining it.
    """
    dated_facts = facts.filter(is_valid_key("date")).withColumn(
        "date_full", key_date("date")
    )
    return dated_facts.withColumns(date_parts("date_full"))


def with_client_and_account(star: StarSchema, df: DataFrame) -> DataFrame:
    """Add ``client_age``, ``account_date`` and ``frequency``, dropping rows with no matching client or account."""
    accounts = star.dimension("account").selectExpr(
        "account_id", "date AS account_date", "frequency"
    )
    clients = with_age(star.dimension("client")).selectExpr(
        "client_id", "age AS client_age"
    )
    return join_dimension(df.join(accounts, "account_id"), clients, ["client_id"])


def get_first_facts(
    star: StarSchema, fact: str, limit: int = PREVIEW_ROWS, ids: DataFrame | None = None
) -> DataFrame:
    """Return the first ``limit`` fact rows, ordered by fact ID and then card ID.

    The minimum ID per account is cheap to aggregate. The smallest ``limit`` of these give an upper bound
    on the result's IDs, so other rows are filtered out before the full join. A stored fact table can supply
    ``ids`` without a join; the aggregation is then skipped unless one of them is null.
    """
    id_column = f"{fact}_id"
    lowest_ids = (
        [] if ids is None else preview(ids.toDF("lowest"), count=limit).collect()
    )
    if ids is None or any(row.lowest is None for row in lowest_ids):
        account_min_ids = star.subtotals(
            fact, ["account_id"], extremes={"lowest": F.min(id_column)}
        )
        lowest_ids = preview(account_min_ids.select("lowest"), count=limit).collect()
    candidates = star.fact(fact)
    if len(lowest_ids) == limit:
        candidates = candidates.filter(F.col(id_column) <= lowest_ids[-1].lowest)
    return preview(candidates, [id_column, "card_id"], limit)


def district_details(star: StarSchema) -> DataFrame:
    """Union both fact tables and add date and district attributes, dropping invalid dates and unknown districts."""
    facts = union_by_name(
        star.fact(fact).selectExpr(
            f"'{fact}' AS fact",
            f"{fact}_id AS fact_id",
            "date",
            "district_id",
            "double(amount) amount",
        )
        for fact in FACTS
    )
    date_columns = ["date_full", "year", "quarter", "month"]
    return star.with_district(with_calendar(facts)).select(
        "fact",
        "fact_id",
        *date_columns,
        "district_id",
        "region",
        "district_name",
        "amount",
    )


def card_details(star: StarSchema) -> DataFrame:
    """Join each transaction fact row with a valid date to every card on its disposition.

    The fact table already has one row per card, so a holder with k cards yields k * k rows per transaction.
    """
    cards = star.dimension("card").selectExpr(
        "disp_id", "card_id AS paired", "type AS card_type"
    )
    joined_df = star.details(
        "trans", lambda holders: join_children(holders, cards, ["disp_id"])
    )
    return with_calendar(joined_df).selectExpr(
        "trans_id",
        "disp_id",
        "paired AS card_id",
        "card_type",
        "date_full",
        "year",
        "amount",
    )


def enriched_transactions(star: StarSchema) -> DataFrame:
    """Add dimension attributes to transaction facts, keeping rows with a valid date and known client and district."""

    def enrich_holders(holders: DataFrame) -> DataFrame:
        return star.with_district(with_client_and_account(star, holders))

    return with_calendar(star.details("trans", enrich_holders)).select(
        "trans_id",
        "account_id",
        "client_id",
        "card_id",
        "amount",
        "balance",
        F.col("date").alias("trans_date"),
        "date_full",
        "year",
        F.col("district_id").alias("trans_district"),
        "account_date",
        "frequency",
        "region",
        "district_name",
        "client_age",
    )


def cards_in_use(star: StarSchema) -> DataFrame:
    """Return the distinct non-null (client, card) pairs found in either fact table."""
    keys = ["client_id", "card_id"]
    return (
        union_by_name(star.subtotals(fact, keys).select(keys) for fact in FACTS)
        .dropna()
        .distinct()
    )
