"""Measures for two-stage aggregation: additive partial sums, then final totals and means.

The ``*_sums`` functions define the partial aggregates for :meth:`StarSchema.subtotals`. The other
functions aggregate those subtotals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents


def number_sums(name: str, value: Column | None = None) -> dict[str, Column]:
    """Return sum and non-null count aggregates for column ``name``, or for ``value`` under that name."""
    value = F.col(name) if value is None else value
    return {f"{name}_sum": F.sum(value), f"{name}_count": F.count(value)}


def money_sums(name: str) -> dict[str, Column]:
    """Return sum (in cents) and non-null count aggregates for a monetary column."""
    return number_sums(name, cents(name))


def merge_partial_sums(names: Iterable[str]) -> list[Column]:
    """Roll up partial sums to a coarser grain, keeping their names for further aggregation."""
    return [F.sum(name).alias(name) for name in names]


def fact_count() -> Column:
    """Return the number of fact rows."""
    return F.sum("fact_count")


def value_count(name: str) -> Column:
    """Return the number of non-null values."""
    return F.sum(f"{name}_count")


def number_total(name: str) -> Column:
    """Return the sum, or 0 if there are no values."""
    return F.expr(f"coalesce(sum({name}_sum), 0)")


def number_mean(name: str) -> Column:
    """Return the mean, or null if there are no values."""
    return F.expr(f"try_divide(sum({name}_sum), sum({name}_count))")


def money_total(name: str) -> Column:
    """Return the sum in currency units, or 0 if there are no values."""
    return F.expr(f"coalesce(sum({name}_sum), 0D) / 100")


def money_mean(name: str) -> Column:
    """Return the mean in currency units, or null if there are no values."""
    return F.expr(f"try_divide(sum({name}_sum), sum({name}_count) * 100D)")
