"""GDP, unemployment and population of all counties, regions and cohorts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import DateLike, as_date, percent_of, ratio, time_bucket
from panelkit.operators.cohorts import in_cohort, with_scalar
from panelkit.operators.current import current_county_reports
from panelkit.operators.filters import keep_pairs, on_day
from panelkit.plans.elections import cohort_fips, county_winners
from panelkit.sources.cleaning import typed_gdp


def total_gdp(gdp: DataFrame) -> DataFrame:
    """GDP of all data rows of the report export (thousands of dollars)."""
    return typed_gdp(gdp).agg(F.sum("dollars").alias("total_gdp"))


def cohort_gdp(gdp: DataFrame, elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """GDP of the counties ``candidate`` won."""
    return in_cohort(typed_gdp(gdp), cohort_fips(elections, candidate, year)).agg(
        F.sum("dollars").alias("total_gdp")
    )


def exposed_fips(counties: DataFrame, threshold: int, as_of: DateLike) -> DataFrame:
    """Codes of counties whose current report on ``as_of - 1`` has more than ``threshold`` cases."""
    day = current_county_reports(counties.filter(on_day("date", as_of, 1)))
    return day.filter((F.col("cases") > F.lit(threshold)) & F.col("fips").isNotNull()).select("fips")


def exposed_gdp(gdp: DataFrame, counties: DataFrame, as_of: DateLike, threshold: int = 100) -> DataFrame:
    """GDP of the counties that had more than ``threshold`` cases on the day before ``as_of``."""
    return in_cohort(typed_gdp(gdp), exposed_fips(counties, threshold, as_of)).agg(
        F.sum("dollars").alias("total_gdp")
    )


def gdp_share(gdp: DataFrame, elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """A cohort's GDP and its unrounded percentage of all counties' GDP."""
    part = cohort_gdp(gdp, elections, candidate, year)
    whole = total_gdp(gdp).select(F.col("total_gdp").alias("_whole"))
    return with_scalar(part, whole).select("total_gdp", percent_of("total_gdp", "_whole").alias("percentage"))


def unemployment_rate(employment: DataFrame, cohort: DataFrame, day_col: str = "day",
                      value_col: str = "unemployment_rate") -> DataFrame:
    """Labour-force-weighted unemployment per employment date of a cohort.

    Identical repeated rows count once.  ``100 * sum(unemployed) / sum(population)``; a
    NULL ``unemployed`` is skipped in the numerator only.  The label is the date's 30-day
    bucket, so two dates can share it (the grouping is by date).
    """
    rows = in_cohort(employment.distinct(), cohort)
    return rows.groupBy("date").agg(
        F.sum("unemployed").alias("_u"), F.sum("population").alias("_p")
    ).select(
        time_bucket("date", 30).alias(day_col), percent_of("_u", "_p").alias(value_col), "date"
    ).orderBy("date").drop("date")


def cohort_unemployment(employment: DataFrame, elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """Monthly unemployment rate of the counties ``candidate`` won."""
    return unemployment_rate(employment, cohort_fips(elections, candidate, year))


def watchlist_unemployment(employment: DataFrame, counties: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Monthly unemployment rate of the counties on a (county, state) watchlist."""
    cohort = keep_pairs(counties, pairs).select("fips").filter(F.col("fips").isNotNull()).distinct()
    return unemployment_rate(employment, cohort, "time", "value")


def total_population(population: DataFrame) -> DataFrame:
    """Total 2019 population over all rows."""
    return population.agg(F.sum("population2019").alias("total_population"))


def region_population(population: DataFrame, state: str, names: Sequence[str], suffix: str = " County") -> DataFrame:
    """2019 population of a region, matching ``name + suffix`` exactly within ``state``."""
    wanted = [n + suffix for n in names]
    rows = population.filter((F.col("state") == F.lit(state)) & F.col("county").isin(wanted))
    return rows.agg(F.sum("population2019").alias("population"))


def cohort_population(population: DataFrame, elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """2019 population of the counties ``candidate`` won."""
    return in_cohort(population, cohort_fips(elections, candidate, year)).agg(
        F.sum("population2019").alias("population")
    )


def county_profile(population: DataFrame, gdp: DataFrame, elections: DataFrame, counties: DataFrame,
                   as_of: DateLike, year: int = 2016) -> DataFrame:
    """One row per county: population, GDP, election winner and latest case totals.

    Each side is first reduced to one row per code (GDP summed, greatest winner name, the
    newest current report up to ``as_of``; of several on that date, the latest arrival,
    then larger cases), then left-joined to the population table, so
    every join is one-to-one on ``fips``.
    """
    dollars = typed_gdp(gdp).groupBy("fips").agg(F.sum("dollars").alias("dollars"))
    winner = county_winners(elections, year).groupBy("fips").agg(F.max("winner").alias("winner"))
    latest = (
        current_county_reports(counties.filter(F.col("date") <= as_date(as_of)))
        .filter(F.col("fips").isNotNull())
        .groupBy("fips")
        .agg(F.max(F.struct("date", "loaded_at", "cases", "deaths")).alias("_r"))
        .select("fips", F.col("_r.cases").alias("cases"), F.col("_r.deaths").alias("deaths"))
    )
    return (
        population.select("fips", "state", "county", "population2019")
        .join(dollars, "fips", "left")
        .join(winner, "fips", "left")
        .join(latest, "fips", "left")
        .withColumn("cases_per_100k", ratio(F.col("cases") * F.lit(100000), "population2019"))
        .orderBy("fips")
    )


FACTORS = ["gdp_per_head", "unemployment_rate", "won"]
DEPENDENT = 1e-10  # least eigenvalue of the factors' correlations, below which they count as linearly dependent


def least_squares(rows: DataFrame, target: str, factors: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``target`` on a constant and ``factors``, with classical standard errors.

    Spark adds up means and covariances in one pass, in a form that keeps its precision far from zero; only these few numbers reach
    the Spark driver, which solves for the coefficients.  Both results are NULL when there are no more rows than terms, or
    the terms are linearly dependent.
    """
    columns = [*factors, target]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = rows.agg(F.count("*").alias("n"), *(F.avg(c).alias(c) for c in columns), *(F.covar_pop(a, b).alias(f"{a} {b}") for a, b in pairs)).first()
    n, k = sums["n"], len(factors)
    terms, coefficients, errors = ["intercept", *factors], [None] * (k + 1), [None] * (k + 1)
    if n > k + 1:
        products = np.array([[sums[f"{a} {b}"] if (a, b) in pairs else sums[f"{b} {a}"] for b in columns] for a in columns]) * n
        scale = np.sqrt(np.diag(products)[:k])
        if scale.all() and np.linalg.eigvalsh(products[:k, :k] / np.outer(scale, scale))[0] > DEPENDENT:
            inverse = np.linalg.inv(products[:k, :k] / np.outer(scale, scale)) / np.outer(scale, scale)
            slopes, means = inverse @ products[:k, k], np.array([sums[c] for c in factors])
            variance = max(products[k, k] - slopes @ products[:k, k], 0) / (n - k - 1)
            coefficients = [sums[target] - slopes @ means, *slopes]
            errors = np.sqrt(variance * np.array([1 / n + means @ inverse @ means, *np.diag(inverse)]))
    result = [(t, None if c is None else float(c), None if e is None else float(e), n) for t, c, e in zip(terms, coefficients, errors, strict=True)]
    return rows.sparkSession.createDataFrame(result, "term string, coefficient double, standard_error double, n bigint")


def county_death_factors(population: DataFrame, gdp: DataFrame, elections: DataFrame, counties: DataFrame, employment: DataFrame,
                         candidate: str, as_of: DateLike, year: int = 2016) -> DataFrame:
    """How county deaths per 100,000 inhabitants relate to GDP, unemployment and ``candidate``'s win, each with the others held fixed.

    Unemployment is that of the year up to ``as_of``.  Counties that lack one of the values are left out.
    """
    recent = employment.distinct().filter(
        (F.col("date") > F.date_sub(as_date(as_of), 365)) & (F.col("date") <= as_date(as_of)) & F.col("unemployed").isNotNull()
    )
    jobless = recent.groupBy("fips").agg(F.sum("unemployed").alias("_u"), F.sum("population").alias("_p")).select(
        "fips", percent_of("_u", "_p").alias("unemployment_rate")
    )
    profile = county_profile(population, gdp, elections, counties, as_of, year).join(jobless, "fips").filter("dollars != 0 and population2019 != 0")
    rows = profile.select(
        ratio(F.lit(100000) * F.col("deaths"), "population2019").alias("death_rate"), ratio("dollars", "population2019").alias("gdp_per_head"),
        "unemployment_rate", (F.col("winner") == candidate).cast("double").alias("won"),
    ).dropna()
    return least_squares(rows, "death_rate", FACTORS)
