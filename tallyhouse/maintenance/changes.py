"""Validation and batching of change log records."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import collect_bounded
from tallyhouse.sinks.screening import ValidationResult

_MAX_MONTHS = 12 * datetime.MAXYEAR


def validate_trans_changes(changes: DataFrame) -> ValidationResult:
    """Validate that changes have a known op, a transaction id and a timestamp; flag deletes as ``deleted``.

    Inserts and updates are both treated as upserts: the change record becomes the transaction row.
    """
    valid_df, invalid_df = _validate_changes(
        changes,
        unknown_op="op IS NULL OR op NOT IN ('I', 'U', 'D')",
        missing_id="trans_id IS NULL",
        missing_time="changed_at IS NULL",
    )
    return ValidationResult(
        valid_df.withColumn("deleted", F.expr("op = 'D'")), invalid_df
    )


def validate_account_changes(changes: DataFrame) -> ValidationResult:
    """Validate that changes have an account id and a timestamp. Accounts are never deleted."""
    valid_df, invalid_df = _validate_changes(
        changes, missing_id="account_id IS NULL", missing_time="changed_at IS NULL"
    )
    return ValidationResult(valid_df.withColumn("deleted", F.lit(False)), invalid_df)


def monthly_batches(changes: DataFrame) -> Iterator[DataFrame]:
    """Yield the changes for each calendar month, oldest first, using range filters that allow data skipping."""
    months = changes.selectExpr("trunc(date(changed_at), 'month')").dropna().distinct()
    for (month,) in sorted(collect_bounded(months, _MAX_MONTHS, "months")):
        start = f"TIMESTAMP_NTZ '{month}'"
        yield changes.filter(
            f"changed_at >= {start} AND changed_at < {start} + INTERVAL 1 MONTH"
        )


def _validate_changes(changes: DataFrame, **rejection_rules: str) -> ValidationResult:
    is_invalid = " OR ".join(rejection_rules.values())
    when_clauses = " ".join(
        f"when {condition} then '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return ValidationResult(
        accepted=changes.filter(f"NOT ({is_invalid})"),
        quarantined=changes.filter(is_invalid).withColumn(
            "reason", F.expr(f"case {when_clauses} end")
        ),
    )
