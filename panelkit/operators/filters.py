"""Row filters: recent days, member lists and (county, state) watchlists.

All are plain column predicates, so Catalyst pushes them to the Parquet scan (and below
the current-report aggregation when they name its grouping keys).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import DateLike, as_date, days_before

def trailing_days(date_col: str, as_of: DateLike, days: int) -> Column:
    """``date >= as_of - days``, with no upper bound."""
    return F.col(date_col) >= days_before(as_of, days)


def on_day(date_col: str, as_of: DateLike, days_back: int = 0) -> Column:
    """``date = as_of - days_back``."""
    return F.col(date_col) == days_before(as_of, days_back)


def in_range(date_col: str, start: DateLike, end: DateLike) -> Column:
    """``start <= date <= end``, both ends included."""
    return F.col(date_col).between(as_date(start), as_date(end))


def members(state: str, counties: Iterable[str], state_col: str = "state", county_col: str = "county") -> Column:
    """Rows of ``state`` whose county is one of ``counties`` (exact match)."""
    return (F.col(state_col) == F.lit(state)) & F.col(county_col).isin(list(counties))


def keep_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    county_col: str = "county",
    state_col: str = "state",
) -> DataFrame:
    """Keep rows whose (county, state) is one of ``pairs``.

    The states and the counties named reach the scan as member lists, whatever their number; the exact
    pairs are told apart by one member list for each state.
    """
    by_state: dict[str, list[str]] = {}
    for county, state in dict.fromkeys(pairs):
        by_state.setdefault(state, []).append(county)
    named = F.col(state_col).isin(list(by_state)) & F.col(county_col).isin(sorted({c for c, _ in pairs}))
    exact = reduce(or_, (members(state, own, state_col, county_col) for state, own in by_state.items()), F.lit(False))
    return df.filter(named & exact)
