"""Account history (SCD Type 2) and point-in-time reporting by district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import FIRST_DAY, LAST_DAY, is_valid_key, key_date
from tallyhouse.maintenance.changes import validate_account_changes
from tallyhouse.operators.asof import join_as_of
from tallyhouse.operators.ordering import get_latest_per_key
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.sequences import SkewAwareWindow
from tallyhouse.warehouse.measures import fact_count, money_sums, money_total
from tallyhouse.warehouse.star import StarSchema

TRACKED_COLUMNS = ("district_id", "frequency")


def build_account_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each account's ``TRACKED_COLUMNS`` with its validity period.

    The initial version comes from ``accounts`` and has no start, so its ``valid_from`` is null. ``valid_to``
    is exclusive, and null for the current version. No-op changes do not create a version.
    """
    # Exact epoch seconds; the initial row gets a sentinel earlier than any Spark timestamp.
    epoch_seconds = F.expr(
        "coalesce(cast(changed_at - TIMESTAMP_NTZ '1970-01-01' as decimal(20, 6)), -10000000000000)"
    )
    valid_df = validate_account_changes(changes).accepted
    window = SkewAwareWindow(
        valid_df.withColumn("moment", epoch_seconds), "account_id", "moment"
    )

    records = union_by_name(
        [
            accounts,
            get_latest_per_key(valid_df, ["account_id", "changed_at"], ["change_id"]),
        ]
    )
    records = records.select(
        "account_id", *TRACKED_COLUMNS, "changed_at", epoch_seconds.alias("moment")
    )
    is_unchanged = " AND ".join(
        f"previous.{name} <=> {name}" for name in TRACKED_COLUMNS
    )
    versions = window.annotate(records, TRACKED_COLUMNS).filter(
        f"previous IS NULL OR NOT ({is_unchanged})"
    )
    return window.annotate(versions.select(records.columns), ["changed_at"]).selectExpr(
        "account_id",
        "int(position) AS version",
        *TRACKED_COLUMNS,
        "changed_at AS valid_from",
        "following.changed_at AS valid_to",
    )


def totals_by_historical_district(star: StarSchema, changes: DataFrame) -> DataFrame:
    """Aggregate transactions by year and by the account's district as of the start of the transaction date."""
    effective_date = F.expr(
        f"""
        greatest(date_add(date(changed_at - INTERVAL 1 MICROSECOND), 1), DATE '{FIRST_DAY}')"""
    )
    updates = validate_account_changes(changes).accepted.withColumn(
        "day", effective_date
    )
    updates = updates.filter(F.col("day") <= LAST_DAY)
    updates = updates.select(
        "account_id", "day", "district_id", "changed_at", "change_id"
    )
    district_history = get_latest_per_key(
        updates, ["account_id", "day"], ["changed_at", "change_id"]
    )

    daily_totals = star.subtotals(
        "trans",
        ["account_id", "district_id"],
        money_sums("amount"),
        by={"day": key_date("date")},
        where=is_valid_key("date"),
    )
    as_of_df = join_as_of(
        daily_totals,
        district_history.drop("changed_at", "change_id"),
        "account_id",
        "day",
    ).withColumn(
        "district_id", F.expr("if(state IS NULL, district_id, state.district_id)")
    )
    return (
        star.in_named_districts(as_of_df)
        .groupBy("region", F.year("day").alias("year"))
        .agg(fact_count().alias("trans_count"), money_total("amount").alias("amount"))
    )
