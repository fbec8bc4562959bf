"""Date expressions: fixed-width buckets and offsets from an as-of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin of fixed-width day buckets: Monday 2000-01-03, the conventional default origin of
# time_bucket in time-series databases, so 7-day buckets start on Mondays.
BUCKET_ORIGIN = dt.date(2000, 1, 3)

DateLike = dt.date | str | Column | None


def as_date(value: DateLike) -> Column:
    """A date column from a ``date``, an ISO string, a column, or ``None`` for today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_before(value: DateLike, days: int) -> Column:
    """``value - days`` as a date; constant-folded to a literal when ``value`` is a literal."""
    return F.date_sub(as_date(value), days)


def time_bucket(date_col: str | Column, days: int, origin: dt.date = BUCKET_ORIGIN) -> Column:
    """First day of the ``days``-wide bucket holding ``date_col``, counted from ``origin``.

    ``date - ((date - origin) mod days)`` with a non-negative modulus, so dates before the
    origin fall in the bucket that starts at or before them (2000-01-02 at 3 days is
    1999-12-31).
    """
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    offset = F.pmod(F.datediff(col, F.lit(origin)), F.lit(days))
    return F.date_sub(col, offset)
