"""Merge change logs into a stored warehouse.

Merges are atomic and idempotent: changes that were already applied have no effect. A failed
merge can safely be rerun, and logs may overlap or arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.maintenance.changes import (
    validate_account_changes,
    validate_trans_changes,
)
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import join_lookup
from tallyhouse.runtime import materialize
from tallyhouse.sinks.screening import add_to_quarantine
from tallyhouse.warehouse.keys import ENRICHMENT_KEYS
from tallyhouse.warehouse.star import AccountKeyLookup
from tallyhouse.warehouse.stored import StoredStar, with_fact_year


def merge_trans_changes(
    warehouse: StoredStar,
    accounts: AccountKeyLookup,
    changes: DataFrame,
    quarantine_path: str,
) -> None:
    """Replace each transaction's rows in the fact table with its latest change.

    Cancelled transactions and those moved to an unknown account are both soft-deleted. Only the latter
    keep their account id, so :func:`propagate_account_changes` can restore them once the account exists.
    """
    valid_df, invalid_df = validate_trans_changes(changes)
    add_to_quarantine(invalid_df, quarantine_path)
    fact = warehouse.tracked_fact("trans")
    new_changes = fact.news(valid_df).withColumn(
        "account_id", F.expr("if(deleted, null, account_id)")
    )
    enriched_df = accounts.attach(new_changes, "left")
    fact.apply(
        with_fact_year(enriched_df).withColumn(
            "deleted", F.expr("deleted OR disp_id IS NULL")
        )
    )


def upsert_accounts(
    warehouse: StoredStar, changes: DataFrame, quarantine_path: str
) -> None:
    """Upsert each account's latest change into the account dimension."""
    valid_df, invalid_df = validate_account_changes(changes)
    add_to_quarantine(invalid_df, quarantine_path)
    dimension = warehouse.tracked_accounts()
    dimension.apply(dimension.news(valid_df))


def propagate_account_changes(
    warehouse: StoredStar,
    accounts: AccountKeyLookup,
    fact_name: str,
    source_df: DataFrame,
) -> None:
    """Update fact rows to their account's current district, and add the rows of late-arriving accounts.

    The added rows are those from ``source_df`` and from earlier changes that had no matching account. Pending
    work is derived from the stored fact table rather than a change log, so a failed run can safely be rerun.
    """
    fact = warehouse.tracked_fact(fact_name).storage
    key = f"{fact_name}_id"
    stored_df = fact.read()
    current_districts = accounts.holders.selectExpr(
        "account_id", "district_id AS present"
    )
    active_df = stored_df.filter("deleted IS NOT TRUE")
    stored_districts = active_df.selectExpr(
        "account_id", "district_id", "last_change_id IS NULL AS loaded"
    )
    stored_districts = materialize(stored_districts.distinct())

    moved_accounts = (
        current_districts.join(stored_districts, "account_id")
        .filter("NOT district_id <=> present")
        .select(current_districts.columns)
        .distinct()
    )
    updated_df = join_lookup(active_df, moved_accounts, ["account_id"]).withColumn(
        "district_id", F.col("present")
    )

    new_accounts = current_districts.join(
        stored_districts.filter("loaded"), "account_id", "left_anti"
    )
    missing_df = join_lookup(source_df, new_accounts, ["account_id"], "left_semi")
    missing_df = join_lookup(
        missing_df,
        stored_df.filter("last_change_id IS NOT NULL").select(key),
        [key],
        "left_anti",
    )
    orphaned_df = (
        stored_df.filter("deleted AND account_id IS NOT NULL")
        .drop(*ENRICHMENT_KEYS)
        .withColumn("deleted", F.lit(False))
    )
    added_df = materialize(
        accounts.attach(union_by_name([orphaned_df, with_fact_year(missing_df)]))
    )
    if not (moved_accounts.isEmpty() and added_df.isEmpty()):
        fact.upsert(union_by_name([added_df, updated_df]))
