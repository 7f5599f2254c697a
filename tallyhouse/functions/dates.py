"""Column expressions for date keys: ``yymmdd`` integers without leading zeros, e.g. 229 for 2000-02-29.

Years 69-99 map to 19xx and 00-68 to 20xx, so keys do not sort chronologically. Invalid keys
convert to null. Validation is arithmetic, which avoids the cost of parse errors.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 100-year range that date keys can represent.
FIRST_DAY = datetime.date(1969, 1, 1)
LAST_DAY = datetime.date(2068, 12, 31)
YEAR_SPAN = LAST_DAY.year - FIRST_DAY.year + 1

# Days per month in a leap year, indexed by month number.
_MAX_DAYS_IN_MONTH = "array(0L, 31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def is_valid_key(key: str) -> Column:
    """Return whether the key represents a valid date; false for null."""
    return F.expr(f"coalesce({_is_valid_sql(key)}, false)")


def key_year(key: str) -> Column:
    """Extract the four-digit year from a date key, or null if the key is invalid."""
    return F.expr(_year_sql(key))


def key_month(key: str) -> Column:
    """Extract the month (1-12) from a date key, or null if the key is invalid."""
    return F.expr(f"if({_is_valid_sql(key)}, {_month_sql(key)}, null)")


def key_date(key: str) -> Column:
    """Convert a date key to a date, or null if the key is invalid."""
    return F.expr(f"make_date({_year_sql(key)}, {_month_sql(key)}, {_day_sql(key)})")


def key_in_years(key: str, years: Collection[int | None]) -> Column:
    """Return whether the key's year is in ``years``, where None matches invalid keys.

    Years are expressed as key ranges to allow Parquet predicate pushdown.
    """
    starts = [
        year % 100 * 10000
        for year in years
        if year and FIRST_DAY.year <= year <= LAST_DAY.year
    ]
    ranges_sql = " or ".join(
        f"`{key}` >= {start} and `{key}` < {start + 10000}" for start in starts
    )
    in_range = F.expr(ranges_sql or "false")
    return (
        in_range | ~is_valid_key(key) if None in years else in_range & is_valid_key(key)
    )


def date_key(date_col: str) -> Column:
    """Convert a date to a ``yymmdd`` date key."""
    return F.expr(
        f"bigint(year(`{date_col}`) % 100 * 10000 + month(`{date_col}`) * 100 + day(`{date_col}`))"
    )


def date_parts(date_col: str) -> dict[str, Column]:
    """Return year, quarter, month and day-of-month expressions, keyed by name."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
    }


def _month_sql(key: str) -> str:
    return f"int(`{key}` div 100 % 100)"


def _day_sql(key: str) -> str:
    return f"int(`{key}` % 100)"


def _year_sql(key: str) -> str:
    year_offset = f"int((`{key}` div 10000 + {-FIRST_DAY.year % 100}) % 100)"
    return f"if({_is_valid_sql(key)}, {FIRST_DAY.year} + {year_offset}, null)"


def _is_valid_sql(key: str) -> str:
    # Between 1969 and 2068 every fourth year is a leap year, including 2000.
    return f"""(
        `{key}` > 0 and `{key}` <= 999999
        and `{key}` % 100 > 0 and `{key}` % 100 <= get({_MAX_DAYS_IN_MONTH}, {_month_sql(key)})
        and `{key}` % 40000 not in (10229, 20229, 30229))"""
