"""Monetary arithmetic that is independent of row order.

Amounts are summed as cents stored in doubles. Integer sums are exact up to 2**53, which is also
where a double result loses cent precision; larger sums lose precision but do not overflow.
This is several times cheaper than using high-precision decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_cents(amount: str) -> Column:
    """Convert an amount to cents, rounded to the nearest whole cent."""
    return F.expr(f"rint(`{amount}` * 100D)")


def cents(amount: str) -> Column:
    """Convert an amount to cents, preserving fractional cents but removing floating-point noise."""
    scaled = f"`{amount}` * 100D"
    return F.expr(f"if(rint({scaled}) / 100 = `{amount}`, rint({scaled}), {scaled})")


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even, and scaling back.

    Rounding uses the binary floating-point value, so 1.015 gives 1.01, whereas Spark's ``bround`` gives 1.02.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(value * 10**decimals) / 10**decimals
