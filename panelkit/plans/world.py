"""Worldwide and per-country series from the country and province feed.

The world feed repeats some rows identically; every analysis here counts such copies
once.  The feed has a fixed number of places, so per-date series are bounded by the
calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import growth_pct_smoothed, percent_of, ratio


def _totals() -> list:
    return [
        F.sum("cases").alias("total_cases"),
        F.sum("recovered").alias("total_recovered"),
        F.sum("deaths").alias("total_deaths"),
    ]


def distinct_world(world: DataFrame) -> DataFrame:
    """The feed with identical repeated rows once (NULLs equal to NULLs)."""
    return world.distinct()


def world_trend(world: DataFrame) -> DataFrame:
    """Worldwide totals of cases, recoveries and deaths per day, newest first."""
    return distinct_world(world).groupBy("date").agg(*_totals()).orderBy(F.col("date").desc())


def country_trend(world: DataFrame) -> DataFrame:
    """Totals per day, country and coordinate pair (one row per province position)."""
    return (
        distinct_world(world)
        .groupBy("date", "country", "latitude", "longitude")
        .agg(*_totals())
        .orderBy(F.col("date").desc(), F.col("country").asc())
    )


def world_today_yesterday(world: DataFrame) -> DataFrame:
    """Groups of equal (date, cases), each with its sum and the previous group's ``cases``.

    Rows are grouped by date *and* case count, so ``yesterday`` is usually another place's value on the same date.  Groups are
    ordered by (date, cases).  Instead of one window over every group (a single task), the
    previous group is found in two bounded steps: within a date by a window partitioned by
    date, and for a date's first group from the previous date's largest ``cases``, over a
    one-row-per-date series.
    """
    groups = distinct_world(world).groupBy("date", "cases").agg(F.sum("cases").alias("today"))
    within = groups.withColumn("_prev", F.lag("cases").over(Window.partitionBy("date").orderBy("cases")))
    last_of_day = (
        groups.groupBy("date").agg(F.max("cases").alias("_last"))
        .withColumn("_prev_day_last", F.lag("_last").over(Window.orderBy("date")))
        .select("date", "_prev_day_last")
    )
    return (
        within.join(last_of_day, "date")
        .select("date", "today", F.coalesce("_prev", "_prev_day_last").alias("yesterday"), "cases")
        .orderBy(F.col("date").desc(), F.col("cases").desc())
        .drop("cases")
    )


def country_today_yesterday(world: DataFrame, country: str) -> DataFrame:
    """One country's distinct (date, cases) pairs beside the previous pair's cases."""
    pairs = world.filter(F.col("country") == F.lit(country)).select("date", "cases").distinct()
    return (
        pairs.withColumn("yesterday", F.lag("cases").over(Window.orderBy("date", "cases")))
        .orderBy(F.col("date").desc(), F.col("cases").desc())
    )


def country_share(world: DataFrame, country: str) -> DataFrame:
    """One country's percentage of worldwide cases, per distinct (date, cases) of its rows.

    The denominator is the day's total over every place, computed once per date and joined
    back (one row per date, so the join side is bounded by the calendar).
    """
    rows = distinct_world(world)
    daily = rows.groupBy("date").agg(F.sum("cases").alias("_world_cases"))
    mine = rows.filter(F.col("country") == F.lit(country)).select("date", "cases").distinct()
    return (
        mine.join(daily, "date", "left")
        .select("date", percent_of("cases", "_world_cases").alias("percentage"), "cases")
        .orderBy(F.col("date").desc(), F.col("cases").desc())
        .drop("cases")
    )


def world_daily_change(world: DataFrame) -> DataFrame:
    """Worldwide cases per date and the change from the previous date present."""
    daily = distinct_world(world).groupBy("date").agg(F.sum("cases").alias("total_cases"))
    prev = F.lag("total_cases").over(Window.orderBy("date"))
    return (
        daily.select("date", "total_cases", prev.alias("previous_total"))
        .withColumn("daily_change", F.col("total_cases") - F.col("previous_total"))
        .orderBy(F.col("date").desc())
    )


def country_growth(world: DataFrame) -> DataFrame:
    """Daily new cases and smoothed growth of every country as a whole and of each of its provinces.

    Both levels are added up in one pass over the feed.  A country's own row has no province; rows of places
    without a province count for the country only.
    """
    levels = [["date", "country"], ["date", "country", "province"]]
    totals = distinct_world(world).groupingSets(levels, "date", "country", "province").agg(
        F.sum("cases").alias("cases"), F.grouping("province").alias("whole")
    ).filter("whole = 1 or province is not null")
    before = F.lag("cases").over(Window.partitionBy("country", "whole", "province").orderBy("date"))
    return totals.withColumn("previous_day", before).select(
        F.col("date").alias("time"), "country", "province", "cases", "previous_day",
        (F.col("cases") - F.col("previous_day")).alias("daily_change"),
        growth_pct_smoothed("cases", "previous_day").alias("rate_of_change"),
    ).orderBy(F.desc("time"), F.desc_nulls_first("rate_of_change"), "country", "province")


def world_per_capita(world: DataFrame, cities: DataFrame) -> DataFrame:
    """Daily cases and deaths of every country as fractions of its population, that of its listed cities.

    A country without cities keeps its rows, with NULL for what follows from the population.
    """
    totals = distinct_world(world).groupBy("date", "country").agg(F.sum("cases").alias("total_cases"), F.sum("deaths").alias("total_deaths"))
    population = cities.distinct().groupBy("country").agg(F.sum("population").alias("population"))
    return totals.join(population, "country", "left").select(
        "date", "country", "total_cases", "total_deaths", "population",
        ratio("total_cases", "population").alias("per_capita_cases"), ratio("total_deaths", "population").alias("per_capita_deaths"),
    ).orderBy(F.desc("date"), "country")
