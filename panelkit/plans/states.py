"""National and per-state series from the state report feed.

Every analysis starts from the current state reports (newest arrival per date and
state).  The state feed has a fixed number of states, so a per-state window holds one
state's calendar of reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import DateLike, growth_pct, growth_pct_smoothed, time_bucket
from panelkit.operators.current import current_state_reports
from panelkit.operators.filters import in_range, trailing_days
from panelkit.operators.series import moving_average, with_increments, with_previous



def _totals() -> list:
    return [F.sum("cases").alias("total_cases"), F.sum("deaths").alias("total_deaths")]


def national_trend(states: DataFrame) -> DataFrame:
    """National totals per day, newest first."""
    return current_state_reports(states).groupBy("date").agg(*_totals()).orderBy(F.col("date").desc())


def national_trend_excluding(states: DataFrame, state: str) -> DataFrame:
    """National totals per day without one state (exact name; unknown names exclude nothing)."""
    kept = current_state_reports(states).filter(F.col("state") != F.lit(state))
    return kept.groupBy("date").agg(*_totals()).orderBy(F.col("date").desc())


def state_history(states: DataFrame) -> DataFrame:
    """Every current state report, newest date first, then state."""
    return (
        current_state_reports(states)
        .select("date", "state", "cases", "deaths")
        .orderBy(F.col("date").desc(), F.col("state").asc())
    )


def hotspot_deaths(states: DataFrame, names: Sequence[str]) -> DataFrame:
    """Death running totals of the listed states over time."""
    return (
        current_state_reports(states.filter(F.col("state").isin(list(names))))
        .select(F.col("date").alias("time"), "state", "deaths")
        .orderBy(F.col("time").desc(), F.col("state").asc())
    )


def _daily_change(states: DataFrame, measure: str) -> DataFrame:
    changes = with_increments(current_state_reports(states), {"daily_change": measure}, ["state"])
    return changes.select(F.col("date").alias("time"), "state", "daily_change").orderBy(
        F.col("time").desc(), F.col("daily_change").desc_nulls_first()
    )


def state_new_cases(states: DataFrame) -> DataFrame:
    """Daily new cases per state: cases minus the state's previous report."""
    return _daily_change(states, "cases")


def state_new_deaths(states: DataFrame) -> DataFrame:
    """Daily new deaths per state: deaths minus the state's previous report."""
    return _daily_change(states, "deaths")


def state_growth_rows(states: DataFrame, measure: str, smoothed: bool, as_of: DateLike = None,
                      days: int | None = 10) -> DataFrame:
    """Per-state growth of ``measure`` against the previous report.

    The reports are first cut to ``date >= as_of - days`` (``as_of`` None: today), so the oldest kept
    report of each state has no previous value; with ``days`` None all history is used.
    """
    current = current_state_reports(states)
    if days is not None:
        current = current.filter(trailing_days("date", as_of, days))
    rows = with_previous(current, [measure], ["state"])
    formula = growth_pct_smoothed if smoothed else growth_pct
    return rows.select(
        "date", "state", measure,
        F.col(f"prev_{measure}").alias("previous_day"),
        formula(measure, f"prev_{measure}").alias("rate_of_change"),
    )


def state_case_growth(states: DataFrame, as_of: DateLike, days: int = 10) -> DataFrame:
    """Recent plain percentage growth in cases per state (NULL after a zero)."""
    rows = state_growth_rows(states, "cases", smoothed=False, as_of=as_of, days=days)
    return rows.withColumnRenamed("date", "day").orderBy(
        F.col("day").desc(), F.col("rate_of_change").desc_nulls_first()
    )


def state_case_growth_smoothed(states: DataFrame) -> DataFrame:
    """Growth in cases per state over all dates, with one added to the denominator."""
    rows = state_growth_rows(states, "cases", smoothed=True, days=None)
    return rows.withColumnRenamed("date", "time").orderBy(
        F.col("time").desc(), F.col("rate_of_change").desc_nulls_first()
    )


def state_death_growth(states: DataFrame, as_of: DateLike, days: int = 10) -> DataFrame:
    """Recent smoothed growth in deaths per state; sorted by day, then deaths."""
    rows = state_growth_rows(states, "deaths", smoothed=True, as_of=as_of, days=days)
    return rows.withColumnRenamed("date", "day").orderBy(
        F.col("day").desc(), F.col("deaths").desc_nulls_first()
    )


def _change_with_average(current: DataFrame) -> DataFrame:
    changes = with_increments(current, {"daily_change": "cases"}, ["state"])
    return changes.withColumn("avg_daily_change", moving_average("daily_change", ["state"], rows=7))


def all_states_7day_avg(states: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Daily case increase and its 7-report mean for every state, cut to a date range.

    The increase and the mean use all history; the range is applied last.
    """
    rows = _change_with_average(current_state_reports(states))
    return (
        rows.filter(in_range("date", start, end))
        .select(F.col("date").alias("time"), "state", "daily_change", "avg_daily_change")
        .orderBy(F.col("time").asc(), F.col("state").asc())
    )


def state_change_7day_avg(states: DataFrame, state: str, start: DateLike, end: DateLike) -> DataFrame:
    """One state's daily case increase and its 7-report mean, as a dashboard series.

    It counts cases, not cases per inhabitant.
    """
    rows = _change_with_average(current_state_reports(states.filter(F.col("state") == F.lit(state))))
    return (
        rows.filter(in_range("date", start, end))
        .select(
            F.col("date").alias("time"),
            F.col("daily_change").alias("daily change"),
            F.col("avg_daily_change").alias("7-day avg daily change"),
        )
        .orderBy("time")
    )


def state_3day_totals(states: DataFrame) -> DataFrame:
    """Per-state sums of running totals in fixed 3-day buckets."""
    return (
        current_state_reports(states)
        .groupBy("state", time_bucket("date", 3).alias("day"))
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
        .orderBy(F.col("day").asc(), F.col("state").asc())
    )
