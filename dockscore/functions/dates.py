"""Helpers for business dates and UTC timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    pmod,
    trunc,
    weekday,
)

EARLIEST_DATE = 17530101
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_business_date(column: str) -> Column:
    """Parse a yyyyMMdd column (eight ASCII digits) as a date. Return null for invalid dates and years before 1753.

    This runs on every row of the log, and integer arithmetic is several times faster than a date parser.
    Requiring both eight bytes and an eight-digit value rules out signs and whitespace.
    """
    as_int = f"try_cast({column} AS INT)"
    month = f"CAST({as_int} div 100 % 100 AS INT)"
    day = f"{as_int} % 100"
    first_of_month = f"make_date(CAST({as_int} div 10000 AS INT), {month}, 1)"
    return expr(
        f"""CASE WHEN octet_length({column}) = 8 AND {as_int} >= {EARLIEST_DATE} AND {month} >= 1 AND {month} <= 12
                  AND {day} >= 1 AND ({day} <= 28 OR {day} <= day(last_day({first_of_month})))
                 THEN date_add({first_of_month}, {day} - 1) END"""
    )


def format_business_date(day: date) -> str:
    """Format a date as the ERP's yyyyMMdd string. Valid dates sort lexicographically, allowing predicate pushdown."""
    return day.isoformat().replace("-", "")


def time_slot(micros: Column, width: int) -> Column:
    """Return a timestamp's bucket index, for buckets of ``width`` microseconds counted from the epoch."""
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def utc_day(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(time_slot(micros, MICROS_PER_DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)
