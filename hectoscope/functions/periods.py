"""Helpers for YYYYMM period codes. Codes sort chronologically but must never be subtracted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted

# Range of valid period codes. It limits every calendar series to 2,400 months.
FIRST_MONTH = 190001
LAST_MONTH = 209912


def _is_valid_month_sql(name: str) -> str:
    code = quoted(name)
    return f"{code} >= {FIRST_MONTH} AND {code} <= {LAST_MONTH} AND {code} % 100 BETWEEN 1 AND 12"


def is_valid_month(name: str) -> Column:
    """Return whether the period code is a valid calendar month, or null for a null code."""
    return F.expr(_is_valid_month_sql(name))


def year_of(name: str) -> Column:
    """Extract the year from a period code."""
    return F.expr(f"int({quoted(name)} DIV 100)")


def month_number(name: str) -> Column:
    """Convert a period code to months since year 0, so that consecutive months differ by one."""
    return F.expr(f"int({quoted(name)} DIV 100 * 12 + {quoted(name)} % 100 - 1)")


def period_code(name: str) -> Column:
    """Convert a :func:`month_number` back to a period code."""
    return F.expr(f"int({quoted(name)} DIV 12 * 100 + {quoted(name)} % 12 + 1)")


def first_day(name: str, strict: bool = False) -> Column:
    """Return the first day of the month. Invalid codes return null, or raise if ``strict``."""
    code = quoted(name)
    on_invalid = f"WHEN {code} IS NOT NULL THEN raise_error('period code is no month: ' || {code})"
    return F.expr(
        f"CASE WHEN {_is_valid_month_sql(name)} THEN make_date({code} DIV 100, {code} % 100, 1) "
        f"{on_invalid if strict else ''} END"
    )


def add_months(code: int, months: int) -> int:
    """Add ``months`` to a period code."""
    year, month = divmod(code, 100)
    if not (FIRST_MONTH <= code <= LAST_MONTH and 1 <= month <= 12):
        raise ValueError(f"period code is no month: {code}")
    year, month = divmod(year * 12 + month - 1 + months, 12)
    return year * 100 + month + 1
