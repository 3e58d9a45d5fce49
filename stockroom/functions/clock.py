"""The query clock.

No query reads the wall clock: ``as_of`` is an argument (default
2025-07-01 00:00:00 UTC) and ``today`` is its date.  Cut-offs are computed here
once and enter plans as ``timestamp_ntz`` literals, so Catalyst folds them and
pushes them into the Parquet scan.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-07-01 00:00:00"


def parse_as_of(as_of: str | datetime | None) -> datetime:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        return as_of
    if isinstance(as_of, date):
        return datetime.combine(as_of, time())
    return datetime.fromisoformat(str(as_of))


def today(as_of: str | datetime | None) -> date:
    return parse_as_of(as_of).date()


def midnight(d: date) -> datetime:
    return datetime.combine(d, time())


def days_before(as_of, days: int) -> datetime:
    """Midnight of ``today - days``."""
    return midnight(today(as_of) - timedelta(days=days))


def months_before(as_of, months: int) -> datetime:
    """Midnight of ``today`` minus whole calendar months (day clamped to month end)."""
    d = today(as_of)
    total = d.year * 12 + (d.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(d.day, calendar.monthrange(year, month)[1])
    return midnight(date(year, month, day))


def years_before(as_of, years: int) -> datetime:
    return months_before(as_of, 12 * years)


def ts(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def dt(value: date | datetime | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def day_start(value: date | str) -> datetime:
    """Midnight starting a whole-day bound."""
    if isinstance(value, str):
        value = date.fromisoformat(value[:10])
    if isinstance(value, datetime):
        value = value.date()
    return midnight(value)


def day_range(column: str, date_from=None, date_to=None) -> Column:
    """Inclusive whole-day range on a timestamp column; either bound works alone."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col(column) >= ts(day_start(date_from)))
    if date_to is not None:
        cond = cond & (F.col(column) < ts(day_start(date_to) + timedelta(days=1)))
    return cond
