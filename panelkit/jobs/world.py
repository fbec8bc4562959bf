"""Jobs over the world feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import world as plan
from panelkit.presets import SAMPLE
from panelkit.sources.feeds import read_feed


def world_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide totals of cases, recoveries and deaths per day."""
    return plan.world_trend(read_feed(spark, folder, "world"))


def country_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per day for each country and coordinate pair, for mapping."""
    return plan.country_trend(read_feed(spark, folder, "world"))


def world_today_yesterday(spark: SparkSession, folder: str) -> DataFrame:
    """Global cases beside the previous group's, for groups of equal (date, cases)."""
    return plan.world_today_yesterday(read_feed(spark, folder, "world"))


def country_today_yesterday(spark: SparkSession, folder: str, country: str = SAMPLE.country) -> DataFrame:
    """One country's case counts beside the previous value."""
    return plan.country_today_yesterday(read_feed(spark, folder, "world"), country)


def country_share(spark: SparkSession, folder: str, country: str = SAMPLE.country) -> DataFrame:
    """One country's percentage of worldwide cases on each date."""
    return plan.country_share(read_feed(spark, folder, "world"), country)


def world_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide cases per day and the change from the previous reported day."""
    return plan.world_daily_change(read_feed(spark, folder, "world"))


def country_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases and smoothed growth of every country and province."""
    return plan.country_growth(read_feed(spark, folder, "world"))


def world_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cases and deaths of every country in proportion to its population."""
    return plan.world_per_capita(read_feed(spark, folder, "world"), read_feed(spark, folder, "world_static_data"))
