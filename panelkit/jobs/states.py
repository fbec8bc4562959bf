"""Jobs over the state report feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import crosstabs, states as plan
from panelkit.presets import SAMPLE
from panelkit.sources.feeds import read_feed


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "states")


def national_trend(spark: SparkSession, folder: str) -> DataFrame:
    """National totals of cases and deaths per day from the state feed."""
    return plan.national_trend(_states(spark, folder))


def national_trend_excluding(spark: SparkSession, folder: str, state: str = SAMPLE.excluded_state) -> DataFrame:
    """National daily totals without one chosen state."""
    return plan.national_trend_excluding(_states(spark, folder), state)


def state_history(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned history of every state's running totals."""
    return plan.state_history(_states(spark, folder))


def hotspot_deaths(spark: SparkSession, folder: str, names: tuple[str, ...] = SAMPLE.hotspot_states) -> DataFrame:
    """Death running totals of a list of watched states over time."""
    return plan.hotspot_deaths(_states(spark, folder), names)


def state_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases per state, from running totals."""
    return plan.state_new_cases(_states(spark, folder))


def state_new_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new deaths per state, from running totals."""
    return plan.state_new_deaths(_states(spark, folder))


def state_case_growth(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of) -> DataFrame:
    """Recent day-over-day percentage growth in cases per state."""
    return plan.state_case_growth(_states(spark, folder), as_of)


def state_case_growth_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day case growth per state over all dates, one added to the denominator."""
    return plan.state_case_growth_smoothed(_states(spark, folder))


def state_death_growth(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of) -> DataFrame:
    """Recent smoothed growth in deaths per state."""
    return plan.state_death_growth(_states(spark, folder), as_of)


def state_change_7day_avg(spark: SparkSession, folder: str, state: str = SAMPLE.state,
                          start: dt.date = SAMPLE.range_start, end: dt.date = SAMPLE.range_end) -> DataFrame:
    """One state's daily case increase and 7-report mean over a date range (a dashboard panel)."""
    return plan.state_change_7day_avg(_states(spark, folder), state, start, end)


def all_states_7day_avg(spark: SparkSession, folder: str, start: dt.date = SAMPLE.range_start,
                        end: dt.date = SAMPLE.range_end) -> DataFrame:
    """Daily case increase and 7-report moving average for every state over a date range."""
    return plan.all_states_7day_avg(_states(spark, folder), start, end)


def state_3day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state sums of running totals in fixed 3-day buckets."""
    return plan.state_3day_totals(_states(spark, folder))


def state_cases_crosstab(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of) -> DataFrame:
    """Recent case running totals per state, one column per date."""
    return crosstabs.state_cases_crosstab(_states(spark, folder), as_of)


def state_deaths_crosstab(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of) -> DataFrame:
    """Recent death running totals per state, one column per date."""
    return crosstabs.state_deaths_crosstab(_states(spark, folder), as_of)


def hotspot_deaths_crosstab(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of,
                            names: tuple[str, ...] = SAMPLE.hotspot_states) -> DataFrame:
    """Recent death running totals of watched states, one column per date."""
    return crosstabs.hotspot_deaths_crosstab(_states(spark, folder), names, as_of)


def case_growth_crosstab(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of) -> DataFrame:
    """Recent plain percentage case growth per state, one column per date."""
    return crosstabs.case_growth_crosstab(_states(spark, folder), as_of)


def case_growth_smoothed_crosstab(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of) -> DataFrame:
    """Recent smoothed case growth per state, one column per date."""
    return crosstabs.case_growth_smoothed_crosstab(_states(spark, folder), as_of)


def death_growth_crosstab(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of) -> DataFrame:
    """Recent smoothed death growth per state, one column per date."""
    return crosstabs.death_growth_crosstab(_states(spark, folder), as_of)
