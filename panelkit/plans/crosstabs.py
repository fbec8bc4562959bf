"""Recent-days cross-tabs: one row per state or region, one column per day back.

Column ``ck`` holds the value on ``as_of - k`` for k = 0 .. 10, so the shape is fixed and
the reshape is a single hash aggregation over the recent rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import DateLike
from panelkit.operators.current import current_state_reports
from panelkit.operators.filters import trailing_days
from panelkit.operators.reshape import newest_cell_order, recent_crosstab
from panelkit.plans.regions import regions_daily
from panelkit.plans.states import state_growth_rows
from panelkit.presets import Region

DAYS = 10


def region_cases_crosstab(counties: DataFrame, regions: Sequence[Region], as_of: DateLike) -> DataFrame:
    """Regions' daily ``total_cases`` side by side, rows by label descending."""
    return recent_crosstab(regions_daily(counties, regions), ["region"], "total_cases", as_of, DAYS).orderBy(F.col("region").desc())


def _recent_states(states: DataFrame, as_of: DateLike) -> DataFrame:
    return current_state_reports(states.filter(trailing_days("date", as_of, DAYS)))


def state_cases_crosstab(states: DataFrame, as_of: DateLike) -> DataFrame:
    """Recent case running totals per state."""
    return recent_crosstab(_recent_states(states, as_of), ["state"], "cases", as_of, DAYS).orderBy("state")


def state_deaths_crosstab(states: DataFrame, as_of: DateLike) -> DataFrame:
    """Recent death running totals per state."""
    return recent_crosstab(_recent_states(states, as_of), ["state"], "deaths", as_of, DAYS).orderBy("state")


def hotspot_deaths_crosstab(states: DataFrame, names: Sequence[str], as_of: DateLike) -> DataFrame:
    """Recent death running totals of the listed states."""
    listed = states.filter(F.col("state").isin(list(names)))
    return recent_crosstab(_recent_states(listed, as_of), ["state"], "deaths", as_of, DAYS).orderBy("state")


def _growth_crosstab(states: DataFrame, measure: str, smoothed: bool, as_of: DateLike) -> DataFrame:
    rows = state_growth_rows(states, measure, smoothed=smoothed, as_of=as_of, days=DAYS)
    tab = recent_crosstab(rows, ["state"], "rate_of_change", as_of, DAYS)
    return tab.orderBy(*newest_cell_order(tab, DAYS), F.col("state").asc())


def case_growth_crosstab(states: DataFrame, as_of: DateLike) -> DataFrame:
    """Recent plain case growth per state; the oldest column is NULL in every row."""
    return _growth_crosstab(states, "cases", smoothed=False, as_of=as_of)


def case_growth_smoothed_crosstab(states: DataFrame, as_of: DateLike) -> DataFrame:
    """Recent smoothed case growth per state, computed after the date cut."""
    return _growth_crosstab(states, "cases", smoothed=True, as_of=as_of)


def death_growth_crosstab(states: DataFrame, as_of: DateLike) -> DataFrame:
    """Recent smoothed death growth per state."""
    return _growth_crosstab(states, "deaths", smoothed=True, as_of=as_of)
