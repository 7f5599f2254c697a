"""Incremental update pipeline: apply the account and transaction change logs to the warehouse."""

from __future__ import annotations

from tallyhouse.maintenance.changes import (
    validate_account_changes,
    validate_trans_changes,
)
from tallyhouse.maintenance.merges import (
    propagate_account_changes,
    merge_trans_changes,
    upsert_accounts,
)
from tallyhouse.plans.warehouse import refresh_pivots
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse.dimensions import build_date_dimension
from tallyhouse.warehouse.star import FACTS, AccountKeyLookup
from tallyhouse.warehouse.stored import StoredStar


def update_warehouse(warehouse: StoredStar, bank: BankTables) -> None:
    """Apply the bank's change logs, extend the date dimension to cover their dates, and refresh the pivots.

    Facts and pivots match a full rebuild from the corrected tables: both facts are updated for accounts
    that have moved and backfilled for new accounts. Invalid changes accumulate in the warehouse's
    ``quarantine`` folder. Every step is idempotent, so an interrupted update can be rerun.
    """
    account_changes = bank["account_changes"]
    trans_changes = bank["trans_changes"]
    quarantine_folder = f"{warehouse.folder}/quarantine"
    upsert_accounts(warehouse, account_changes, f"{quarantine_folder}/account_changes")

    account_lookup = AccountKeyLookup(
        bank.replacing("account", warehouse.dimension("account")), reused=True
    )
    merge_trans_changes(
        warehouse, account_lookup, trans_changes, f"{quarantine_folder}/trans_changes"
    )
    for fact in FACTS:
        propagate_account_changes(warehouse, account_lookup, fact, bank[fact])

    valid_changes = [
        validate_account_changes(account_changes).accepted,
        validate_trans_changes(trans_changes).accepted,
    ]
    date_sources = [
        warehouse.dimension("date"),
        *(changes.filter("NOT deleted") for changes in valid_changes),
    ]
    warehouse.write_table("dim_date", build_date_dimension(date_sources))
    refresh_pivots(warehouse)
