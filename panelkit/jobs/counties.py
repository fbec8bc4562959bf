"""Jobs over the county report feed: series, regions, cohorts and cross-tabs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import cohorts, counties as plan, coverage, crosstabs, outlook, regions
from panelkit.presets import SAMPLE, Region
from panelkit.sources.feeds import Feeds, read_feed


def _counties(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "counties")


def county_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases and deaths for every county, from running totals."""
    return plan.county_new_cases(_counties(spark, folder))


def county_7day_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-report moving average of daily new cases for every county."""
    return plan.county_7day_avg(_counties(spark, folder))


def top_growth_counties(spark: SparkSession, folder: str, day: dt.date = SAMPLE.growth_day,
                        k: int = SAMPLE.top_k) -> DataFrame:
    """The k counties with the highest smoothed case growth on one day."""
    return plan.top_growth_counties(_counties(spark, folder), day, k)


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """County reports whose running total of cases fell below the previous report."""
    return plan.report_revisions(_counties(spark, folder))


def national_weekly_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """National new cases and deaths per 7-day bucket, from county increments."""
    return plan.national_weekly_new_cases(_counties(spark, folder))


def approx_county_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of county daily new cases per date."""
    return plan.approx_county_change_quantiles(_counties(spark, folder))


def approx_reporting_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct counties reporting on each date."""
    return plan.approx_reporting_counties(_counties(spark, folder))


def states_from_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-state totals computed from current county reports."""
    return plan.states_from_counties(_counties(spark, folder))


def county_3day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-county sums of running totals in fixed 3-day buckets."""
    return plan.county_3day_totals(_counties(spark, folder))


def county_history(spark: SparkSession, folder: str, state: str = SAMPLE.state) -> DataFrame:
    """The cleaned history of every county in one state."""
    return plan.county_history(_counties(spark, folder), state)


def latest_county_rows(spark: SparkSession, folder: str, k: int = SAMPLE.latest_k) -> DataFrame:
    """Load check: the newest k current county reports."""
    return plan.latest_county_rows(_counties(spark, folder), k)


def state_county_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The state feed beside the sum of its counties per day."""
    feeds = Feeds(spark, folder)
    return plan.state_county_reconciliation(feeds.states, feeds.counties)


def region_trend(spark: SparkSession, folder: str, region: Region = SAMPLE.regions[0]) -> DataFrame:
    """Daily totals of a named region: a list of counties within one state."""
    return regions.region_trend(_counties(spark, folder), region.state, region.counties)


def region_trend_by_fips(spark: SparkSession, folder: str, region: Region = SAMPLE.regions[0]) -> DataFrame:
    """A named region's daily totals per county code."""
    return regions.region_trend_by_fips(_counties(spark, folder), region.state, region.counties)


def region_trend_by_county(spark: SparkSession, folder: str, region: Region = SAMPLE.city_region) -> DataFrame:
    """A named region's daily totals per county name."""
    return regions.region_trend_by_county(_counties(spark, folder), region.state, region.counties)


def watchlist_trend(spark: SparkSession, folder: str,
                    pairs: tuple[tuple[str, str], ...] = SAMPLE.watchlist) -> DataFrame:
    """Daily totals of a watchlist of (county, state) pairs, one row per county and day."""
    return regions.watchlist_trend(_counties(spark, folder), pairs)


def region_series(spark: SparkSession, folder: str, region: Region = SAMPLE.regions[1]) -> DataFrame:
    """A region's daily cases as a labelled series for a dashboard."""
    return regions.region_series(_counties(spark, folder), region.label, region.state, region.counties)


def region_cases_crosstab(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of,
                          pair: tuple[Region, Region] = SAMPLE.regions) -> DataFrame:
    """Two regions' daily case totals side by side, one column per recent date."""
    return crosstabs.region_cases_crosstab(_counties(spark, folder), pair, as_of)


def cohort_trend(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
                 as_of: dt.date = SAMPLE.as_of, year: int = SAMPLE.year) -> DataFrame:
    """Recent daily case and death totals in the counties one candidate won."""
    feeds = Feeds(spark, folder)
    return cohorts.cohort_trend(feeds.counties, feeds.elections, candidate, as_of, year)


def cohort_series(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
                  year: int = SAMPLE.year) -> DataFrame:
    """A cohort's daily cases over all dates, as a dashboard series."""
    feeds = Feeds(spark, folder)
    return cohorts.cohort_series(feeds.counties, feeds.elections, candidate, year)


def winner_cohort_trends(spark: SparkSession, folder: str, year: int = SAMPLE.year) -> DataFrame:
    """Daily case and death totals for every winning candidate's cohort at once."""
    feeds = Feeds(spark, folder)
    return cohorts.winner_cohort_trends(feeds.counties, feeds.elections, year)


def cohort_share_of_cases(spark: SparkSession, folder: str, year: int = SAMPLE.year) -> DataFrame:
    """Each winner cohort's daily cases as a percentage of national cases."""
    feeds = Feeds(spark, folder)
    return cohorts.cohort_share_of_cases(feeds.counties, feeds.elections, year)


def cohort_per_capita(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
                      as_of: dt.date = SAMPLE.as_of, year: int = SAMPLE.year) -> DataFrame:
    """A cohort's recent daily totals divided by the cohort's whole population."""
    feeds = Feeds(spark, folder)
    return cohorts.cohort_per_capita(feeds.counties, feeds.elections, feeds.population, candidate, as_of, year)


def cohort_deaths_crosstab(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of,
                           year: int = SAMPLE.year,
                           pairs: tuple[tuple[str, str], ...] = (
                               (SAMPLE.cohort_labels[0], SAMPLE.candidate),
                               (SAMPLE.cohort_labels[1], SAMPLE.other_candidate),
                           )) -> DataFrame:
    """Recent daily deaths of two election cohorts side by side, one column per date."""
    feeds = Feeds(spark, folder)
    return cohorts.cohort_deaths_crosstab(feeds.counties, feeds.elections, pairs, as_of, year)


def county_incidence(spark: SparkSession, folder: str, start: dt.date = SAMPLE.range_start,
                     end: dt.date = SAMPLE.range_end) -> DataFrame:
    """Weekly new cases per 100,000 inhabitants for every county and calendar day, with unreported days filled."""
    feeds = Feeds(spark, folder)
    return outlook.county_incidence(feeds.counties, feeds.population, start, end)


def county_case_forecast(spark: SparkSession, folder: str, origins: tuple[dt.date, ...] | None = None) -> DataFrame:
    """Forecast every county's running total of cases two weeks ahead, with a check against past dates."""
    return outlook.county_case_forecast(_counties(spark, folder), origins)


def county_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources know each county code, and under which names."""
    feeds = Feeds(spark, folder)
    return coverage.county_source_coverage(feeds.counties, feeds.population, feeds.employment, feeds.gdp, feeds.elections)


def county_outbreaks(spark: SparkSession, folder: str, threshold: float = 100, gap: int = 14) -> DataFrame:
    """Every period in which a county's weekly new cases per inhabitant stayed high, with its length, peak and size."""
    feeds = Feeds(spark, folder)
    return outlook.county_outbreaks(feeds.counties, feeds.population, threshold, gap)


def reporting_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each day's county totals were after waiting some days, to know when a day can be trusted."""
    return plan.reporting_delays(_counties(spark, folder))


def place_codeless_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases reported without a county code, placed in the counties of their state."""
    feeds = Feeds(spark, folder)
    return plan.place_codeless_cases(feeds.counties, feeds.population)


def cohort_lag(spark: SparkSession, folder: str, year: int = SAMPLE.year) -> DataFrame:
    """How many days each candidate's counties trail or lead another candidate's in total cases and deaths."""
    feeds = Feeds(spark, folder)
    return cohorts.cohort_lag(feeds.counties, feeds.elections, year)


def allocate_tests(spark: SparkSession, folder: str, tests: int = 1_000_000, as_of: dt.date | None = None) -> DataFrame:
    """A fixed number of test kits shared out among all counties in proportion to their recent new cases."""
    return plan.allocate_tests(_counties(spark, folder), tests, as_of)
