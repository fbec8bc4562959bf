"""Per-entity series operators: previous row, increments, growth and moving averages.

Windows are partitioned by the entity and ordered by date, so each entity's series is
processed in one task.  Feed them current reports: one row per entity and date bounds a
series by the calendar, whatever the volume of copies in the raw feed.  Lags and frames
count rows, not days; gaps are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def by_entity(entity: Sequence[str], order: Sequence[str] = ("date",)) -> WindowSpec:
    return Window.partitionBy(*entity).orderBy(*order)


def previous(col: str, entity: Sequence[str], order: Sequence[str] = ("date",), offset: int = 1) -> Column:
    """Value of ``col`` in the entity's previous row by ``order`` (NULL for the first)."""
    return F.lag(col, offset).over(by_entity(entity, order))


def with_previous(df: DataFrame, cols: Sequence[str], entity: Sequence[str],
                  order: Sequence[str] = ("date",), prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``, all from one window."""
    w = by_entity(entity, order)
    return df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols])


def with_increments(df: DataFrame, measures: dict[str, str], entity: Sequence[str],
                    order: Sequence[str] = ("date",)) -> DataFrame:
    """Turn running totals into increments: ``{out: measure}`` adds ``measure - previous``.

    The first row of an entity gets NULL; negative increments (revisions) are kept.
    """
    w = by_entity(entity, order)
    return df.select("*", *[(F.col(m) - F.lag(m).over(w)).alias(out) for out, m in measures.items()])


def moving_average(col: str, entity: Sequence[str], rows: int = 7, order: Sequence[str] = ("date",)) -> Column:
    """Mean of the non-NULL ``col`` over this row and the ``rows - 1`` before it."""
    return F.avg(col).over(by_entity(entity, order).rowsBetween(-(rows - 1), Window.currentRow))


def lag_over_dates(daily: DataFrame, value: str, date_col: str = "date", out: str = "previous") -> DataFrame:
    """Previous row's ``value`` over a one-row-per-date series.

    The window has no partition key, so it runs in one task; callers aggregate to one row
    per date first, which bounds the series by the calendar rather than by data volume.
    """
    return daily.withColumn(out, F.lag(value).over(Window.orderBy(date_col)))
