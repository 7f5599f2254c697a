"""Column expressions for the bank's coded values: birth numbers, loan statuses and free-text codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ages are computed as of this year; two-digit birth years up to and including the cutoff map to 20xx.
AGE_REFERENCE_YEAR = 2025
CENTURY_CUTOFF = 25

# Loan statuses: A = closed and repaid, B = closed and unpaid, C = active and current, D = active and in arrears.
# The numeric codes are nominal and do not rank risk.
LOAN_STATUS_CODES = {"A": 0, "B": 1, "C": 2, "D": 3}
TROUBLED_STATUSES = ("B", "D")

# Placeholder for missing labels in reports.
UNDEFINED = "Undefined"


def age_from_birth_number(
    birth_number: str,
    as_of_year: int = AGE_REFERENCE_YEAR,
    cutoff: int = CENTURY_CUTOFF,
) -> Column:
    """Compute age from the first two characters of a birth number, or return 0 if they are missing.

    The number is not zero-padded, and month and day are ignored.
    """
    digits = f"string(try_cast(`{birth_number}` as bigint))"
    yy = f"if(length({digits}) >= 2, int(left({digits}, 2)), null)"
    return F.expr(
        f"coalesce({as_of_year} - {yy} - if({yy} <= {cutoff}, 2000, 1900), 0)"
    )


def loan_status_code(status: str) -> Column:
    """Map a loan status to its numeric code, or null if it is unrecognized."""
    when_clauses = " ".join(
        f"when '{label}' then {code}" for label, code in LOAN_STATUS_CODES.items()
    )
    return F.expr(f"case `{status}` {when_clauses} end")


def trimmed(text: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim(`{text}`), '')")


def normalized_code(text: str) -> Column:
    """Normalize a code by trimming it and converting it to uppercase."""
    return F.upper(trimmed(text))
