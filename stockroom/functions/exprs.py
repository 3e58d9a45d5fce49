"""Column expressions shared by the business queries.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Money stays decimal; ``round`` rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(25,2)"


def money(c: Column) -> Column:
    """Round to cents and type as a summed money column."""
    return F.round(c, 2).cast(MONEY)


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)


def margin_pct(selling: Column, cost: Column) -> Column:
    """(selling - cost) / selling x 100 to 2 places; NULL for a zero or NULL price."""
    return F.round(F.try_divide((selling - cost) * F.lit(100), selling), 2)


def whole(c: Column) -> Column:
    """Round half away from zero to a whole number (int)."""
    return F.round(c.cast("double"), 0).cast("int")


def days_between(start_date: Column, end_date: Column) -> Column:
    """Calendar days from one date to another (date difference)."""
    return F.datediff(end_date, start_date)


def elapsed_days(start_ts: Column, end_ts: Column) -> Column:
    """Whole days elapsed between two timestamps, rounded down."""
    seconds = F.timestamp_diff("SECOND", start_ts, end_ts)
    return F.floor(seconds / F.lit(86_400)).cast("int")


def count_if(cond: Column) -> Column:
    return F.count_if(cond)


def sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def eq(c: Column, value) -> Column:
    """Exact equality that is False (never NULL) for a NULL column."""
    return F.coalesce(c == F.lit(value), F.lit(False))
