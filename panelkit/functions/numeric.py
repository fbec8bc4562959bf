"""Arithmetic used by growth rates, shares and per-capita measures.

Sums stay ``bigint``; a ratio multiplies first and divides once in ``double``.  Division by
zero gives NULL (``try_divide``) so that one zero denominator cannot fail a large job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_whole(x: str | Column) -> Column:
    """Round to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3), as ``bigint``."""
    return F.round(_c(x), 0).cast("long")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole``, unrounded; NULL when ``whole`` is 0 or NULL."""
    return ratio(_c(part) * F.lit(100), whole)


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """Whole-number growth ``round(100 * (current - previous) / previous)``; NULL if previous is 0."""
    return round_whole(ratio((_c(current) - _c(previous)) * F.lit(100), previous))


def growth_pct_smoothed(current: str | Column, previous: str | Column) -> Column:
    """Growth with one added to the denominator: ``round(100 * (c - p) / (1 + p))``."""
    return round_whole(ratio((_c(current) - _c(previous)) * F.lit(100), F.lit(1) + _c(previous)))
