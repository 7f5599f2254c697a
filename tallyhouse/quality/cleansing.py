"""Transaction cleansing: deduplicate, normalize codes and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import normalized_code, trimmed
from tallyhouse.functions.dates import key_date
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sinks.screening import ValidationResult, publish_validation_result

_INPUT_COLUMNS = (
    "trans_id",
    "account_id",
    "date",
    "type",
    "operation",
    "amount",
    "balance",
    "k_symbol",
)


def validate_transactions(trans_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Deduplicate and normalize transactions, adding a ``reason`` that lists any validation failures.

    The raw ``date`` key is kept alongside ``date_full``, so that a rejected date can be repaired.
    """
    account_keys_df = accounts_df.selectExpr("account_id", "true AS known")
    # Rows with the same id are exact duplicates, so a whole-row distinct removes them, and does so map-side.
    deduplicated_df = join_lookup(
        trans_df.select(*_INPUT_COLUMNS), account_keys_df, ["account_id"], "left"
    ).distinct()
    reason = F.expr("""
        nullif(concat_ws(',',
            if(known IS NULL, 'unknown_account', null),
            if(date_full IS NULL, 'invalid_date', null),
            if(amount IS NULL, 'missing_amount', null)), '')""")
    return deduplicated_df.withColumn("date_full", key_date("date")).select(
        "trans_id",
        "account_id",
        "date_full",
        normalized_code("type").alias("type"),
        normalized_code("operation").alias("operation"),
        "amount",
        "balance",
        trimmed("k_symbol").alias("k_symbol"),
        "date",
        reason.alias("reason"),
    )


def cleanse_transactions(
    trans_df: DataFrame, accounts_df: DataFrame, location: str
) -> ValidationResult:
    """Publish the valid and the quarantined transactions at ``location``."""
    result = publish_validation_result(
        validate_transactions(trans_df, accounts_df), location
    )
    return ValidationResult(result.accepted.drop("date"), result.quarantined)
