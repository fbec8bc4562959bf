"""Jobs over the election returns, GDP, labour force and population tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import economy, elections as plan
from panelkit.presets import SAMPLE, Region
from panelkit.sources.feeds import Feeds, read_feed


def election_results(spark: SparkSession, folder: str, year: int = SAMPLE.year) -> DataFrame:
    """One election year's distinct county results."""
    return plan.election_results(read_feed(spark, folder, "elections"), year)


def county_winners(spark: SparkSession, folder: str, year: int = SAMPLE.year) -> DataFrame:
    """The winning candidate and vote count in each county for one election year."""
    return plan.county_winners(read_feed(spark, folder, "elections"), year)


def counties_won_by(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
                    year: int = SAMPLE.year) -> DataFrame:
    """The counties one candidate won in one year: the cohort used by later queries."""
    return plan.counties_won_by(read_feed(spark, folder, "elections"), candidate, year)


def cohort_voters(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
                  year: int = SAMPLE.year) -> DataFrame:
    """Total votes cast in the counties a candidate won."""
    return plan.cohort_voters(read_feed(spark, folder, "elections"), candidate, year)


def total_gdp(spark: SparkSession, folder: str) -> DataFrame:
    """GDP of all counties in the report."""
    return economy.total_gdp(read_feed(spark, folder, "gdp"))


def cohort_gdp(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
               year: int = SAMPLE.year) -> DataFrame:
    """GDP of the counties one candidate won."""
    feeds = Feeds(spark, folder)
    return economy.cohort_gdp(feeds.gdp, feeds.elections, candidate, year)


def exposed_gdp(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of,
                threshold: int = SAMPLE.threshold) -> DataFrame:
    """GDP of counties whose cases exceeded a threshold on the day before as_of."""
    feeds = Feeds(spark, folder)
    return economy.exposed_gdp(feeds.gdp, feeds.counties, as_of, threshold)


def gdp_share(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
              year: int = SAMPLE.year) -> DataFrame:
    """A cohort's GDP and its percentage of all counties' GDP."""
    feeds = Feeds(spark, folder)
    return economy.gdp_share(feeds.gdp, feeds.elections, candidate, year)


def cohort_unemployment(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
                        year: int = SAMPLE.year) -> DataFrame:
    """Monthly unemployment rate of a candidate's counties, weighted by labour force."""
    feeds = Feeds(spark, folder)
    return economy.cohort_unemployment(feeds.employment, feeds.elections, candidate, year)


def watchlist_unemployment(spark: SparkSession, folder: str,
                           pairs: tuple[tuple[str, str], ...] = SAMPLE.watchlist) -> DataFrame:
    """Monthly unemployment rate of the watchlist counties, weighted by labour force."""
    feeds = Feeds(spark, folder)
    return economy.watchlist_unemployment(feeds.employment, feeds.counties, pairs)


def total_population(spark: SparkSession, folder: str) -> DataFrame:
    """Total 2019 population over all counties."""
    return economy.total_population(read_feed(spark, folder, "population"))


def region_population(spark: SparkSession, folder: str, region: Region = SAMPLE.regions[0]) -> DataFrame:
    """2019 population of a named region, matched on county names."""
    return economy.region_population(read_feed(spark, folder, "population"), region.state, region.counties)


def cohort_population(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
                      year: int = SAMPLE.year) -> DataFrame:
    """2019 population of the counties one candidate won."""
    feeds = Feeds(spark, folder)
    return economy.cohort_population(feeds.population, feeds.elections, candidate, year)


def county_profile(spark: SparkSession, folder: str, as_of: dt.date = SAMPLE.as_of,
                   year: int = SAMPLE.year) -> DataFrame:
    """One row per county joining population, GDP, election winner and latest case totals."""
    feeds = Feeds(spark, folder)
    return economy.county_profile(feeds.population, feeds.gdp, feeds.elections, feeds.counties, as_of, year)


def county_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Counties whose winning party changed from one presidential election to the next."""
    return plan.county_flips(read_feed(spark, folder, "elections"))


def county_death_factors(spark: SparkSession, folder: str, candidate: str = SAMPLE.candidate,
                         as_of: dt.date = SAMPLE.as_of, year: int = SAMPLE.year) -> DataFrame:
    """How county death rates relate to GDP, unemployment and the election result, each with the others held fixed."""
    feeds = Feeds(spark, folder)
    return economy.county_death_factors(
        feeds.population, feeds.gdp, feeds.elections, feeds.counties, feeds.employment, candidate, as_of, year
    )
