"""Current reports: one row per key, the newest arrival winning.

Feeds re-send rows, send corrections with a later ``loaded_at`` and deliver some days late.
The current report of a key is the row with the latest ``loaded_at``; ties go to larger
``cases``, then larger ``deaths`` with NULL lowest.  Identical copies count once.

The choice is a ``max`` over a struct whose leading fields are the ordering keys, grouped
by the key.  Spark evaluates it partially on the map side before the shuffle, so a burst
of copies of one key collapses inside each map task instead of landing in one reducer.
The result does not depend on input order and is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order in which arrivals of one key compete: newest load, then larger cases, then larger
# deaths (NULL lowest, as struct comparison puts NULL first).
ARRIVAL_ORDER = ("loaded_at", "cases", "deaths")


def latest_reports(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The current row per ``keys``: greatest ``order``; remaining columns break exact ties.

    ``columns`` sets the output order (default: the input's).
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys and c not in order]
    pick = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_pick")
    return df.groupBy(*keys).agg(pick).select(
        *[F.col(c) if c in keys else F.col(f"_pick.{c}").alias(c) for c in columns]
    )


def last_of_each(reports: str, *fields: str) -> Column:
    """Of a sorted array column, the last element of each run with equal ``fields`` (NULL equal to NULL)."""
    def ends(report: Column, i: Column) -> Column:
        after = F.get(reports, i + 1)
        return reduce(or_, (~after[f].eqNullSafe(report[f]) for f in fields), i + 1 == F.size(reports))

    return F.filter(reports, ends)


def current_county_reports(counties: DataFrame) -> DataFrame:
    """Current county reports: one row per (date, state, county), names compared exactly."""
    return latest_reports(counties, ["date", "state", "county"],
                          columns=["date", "county", "state", "fips", "cases", "deaths", "loaded_at"])


def current_county_series(counties: DataFrame) -> DataFrame:
    """Current county reports, dealt by county, so that a window or sum per county needs no other shuffle.

    A series is bounded by the calendar and the copies sent of it, so no county fills a task.
    """
    return current_county_reports(counties.repartition("state", "county"))


def current_state_reports(states: DataFrame) -> DataFrame:
    """Current state reports: one row per (date, state)."""
    return latest_reports(states, ["date", "state"],
                          columns=["date", "state", "fips", "cases", "deaths", "loaded_at"])


def as_known_at(df: DataFrame, cutoff: Column | str) -> DataFrame:
    """Rows that had arrived by ``cutoff`` (``loaded_at <= cutoff``); pushed to the scan."""
    cutoff_col = F.lit(cutoff).cast("timestamp") if isinstance(cutoff, str) else cutoff
    return df.filter(F.col("loaded_at") <= cutoff_col)
