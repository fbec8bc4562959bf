"""Case and death series of election cohorts: the counties one candidate won.

A cohort is a set of county codes semi-joined to the current county reports.  Rows with
a NULL or unmatched code are in no cohort, so cohorts need not add up to the nation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import DateLike, percent_of, ratio
from panelkit.operators.cohorts import in_cohort, with_scalar
from panelkit.operators.current import current_county_reports
from panelkit.operators.filters import trailing_days
from panelkit.operators.reshape import recent_crosstab
from panelkit.plans.elections import cohort_fips, winner_assignment


def _totals() -> list:
    return [F.sum("cases").alias("total_cases"), F.sum("deaths").alias("total_deaths")]


def cohort_reports(counties: DataFrame, elections: DataFrame, candidate: str, year: int = 2016,
                   as_of: DateLike = None, days: int | None = 10) -> DataFrame:
    """Current county reports in the cohort, cut to ``date >= as_of - days`` (None: today) unless ``days`` is None."""
    current = current_county_reports(counties)
    if days is not None:
        current = current.filter(trailing_days("date", as_of, days))
    return in_cohort(current, cohort_fips(elections, candidate, year))


def cohort_trend(counties: DataFrame, elections: DataFrame, candidate: str, as_of: DateLike,
                 year: int = 2016, days: int = 10) -> DataFrame:
    """Recent daily case and death totals in the counties ``candidate`` won."""
    rows = cohort_reports(counties, elections, candidate, year, as_of, days)
    return rows.groupBy("date").agg(*_totals()).orderBy(F.col("date").desc())


def cohort_series(counties: DataFrame, elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """A cohort's daily cases over all dates, as a dashboard series."""
    rows = cohort_reports(counties, elections, candidate, year, days=None)
    return rows.groupBy(F.col("date").alias("time")).agg(F.sum("cases").alias("cases")).orderBy(F.col("time").desc())


def winner_cohort_trends(counties: DataFrame, elections: DataFrame, year: int = 2016) -> DataFrame:
    """Daily totals for every winner's cohort at once.

    One join of the current reports to the (fips, winner) assignment replaces one query
    per candidate; the aggregation by (winner, date) combines on the map side, so a winner
    holding most counties does not gather its rows in one task.
    """
    current = current_county_reports(counties).filter(F.col("fips").isNotNull())
    joined = current.join(winner_assignment(elections, year), "fips")
    return joined.groupBy("winner", "date").agg(*_totals()).orderBy("winner", F.col("date").desc())


def cohort_lag(counties: DataFrame, elections: DataFrame, year: int = 2016) -> DataFrame:
    """How many days each winner's cohort trails (positive) or leads (negative) every other one in total cases and deaths.

    A total puts a question to each other cohort: when did you first have as many?  Questions and the other's own totals are
    sorted together, highest first, so the answer is the earliest date among the totals up to there and no date is
    compared with every other.  A sorted group holds one row per winner and day.  A cohort that never got that far gives NULL.
    """
    winners = winner_assignment(elections, year).agg(F.collect_set("winner").alias("others"))
    totals = winner_cohort_trends(counties, elections, year).select("winner", "date", F.inline(F.array(
        F.struct(F.lit("cases").alias("measure"), F.col("total_cases").alias("total")),
        F.struct(F.lit("deaths").alias("measure"), F.col("total_deaths").alias("total")),
    )))
    asked = with_scalar(totals, winners).select("winner", "measure", "date", "total", F.explode("others").alias("other"))
    as_many = Window.partitionBy("other", "measure").orderBy(F.col("total").desc())
    reached = F.min(F.when(F.col("winner") == F.col("other"), F.col("date"))).over(as_many)
    answered = asked.withColumn("reached_on", reached).filter((F.col("winner") != F.col("other")) & (F.col("total") > 0))
    return answered.select(
        "winner", "other", "measure", "date", "total", "reached_on", F.datediff("date", "reached_on").alias("lag_days")
    )


def cohort_share_of_cases(counties: DataFrame, elections: DataFrame, year: int = 2016) -> DataFrame:
    """Each winner cohort's daily cases as a percentage of the nation's, all cohorts at once.

    The denominator is every current county report of the day, those with no code or no
    winner included, so the shares of one day need not add up to 100.  The feed is read and summed once, by date
    and set of winners (a code may belong to several); cohorts and nation are both sums over these few rows.
    """
    winners = winner_assignment(elections, year).groupBy("fips").agg(F.array_sort(F.collect_set("winner")).alias("winners"))
    daily = current_county_reports(counties).join(winners, "fips", "left").groupBy("date", "winners").agg(F.sum("cases").alias("cases"))
    # The nation's sum comes first: within one select, rows would be exploded before it.
    daily = daily.withColumn("national_cases", F.sum("cases").over(Window.partitionBy("date")))
    cohort = daily.select("date", "cases", "national_cases", F.explode("winners").alias("winner"))
    return (
        cohort.groupBy("winner", "date")
        .agg(F.sum("cases").alias("cohort_cases"), F.max("national_cases").alias("national_cases"))
        .select("winner", "date", "cohort_cases", "national_cases",
                percent_of("cohort_cases", "national_cases").alias("share"))
        .orderBy("winner", F.col("date").desc())
    )


def cohort_population_total(population: DataFrame, elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """One row: 2019 population of the cohort, counties without case rows included."""
    return in_cohort(population, cohort_fips(elections, candidate, year)).agg(
        F.sum("population2019").alias("population")
    )


def cohort_per_capita(counties: DataFrame, elections: DataFrame, population: DataFrame, candidate: str,
                      as_of: DateLike, year: int = 2016, days: int = 10) -> DataFrame:
    """A cohort's recent daily totals divided by its whole 2019 population (fractions)."""
    trend = cohort_trend(counties, elections, candidate, as_of, year, days)
    pop = cohort_population_total(population, elections, candidate, year).select(F.col("population").alias("_p"))
    return (
        with_scalar(trend, pop)
        .select(
            "date", "total_cases", "total_deaths",
            ratio("total_cases", "_p").alias("per_capita_cases"),
            ratio("total_deaths", "_p").alias("per_capita_deaths"),
        )
        .orderBy(F.col("date").desc())
    )


def cohort_deaths_crosstab(counties: DataFrame, elections: DataFrame, cohorts: Sequence[tuple[str, str]],
                           as_of: DateLike, year: int = 2016, days: int = 10) -> DataFrame:
    """Recent daily deaths of labelled cohorts side by side: ``area, c0 .. c<days>``.

    All cohorts come from one pass: the recent current reports join a small table of
    distinct (fips, label) pairs -- a code belongs to each cohort whose candidate won it,
    once -- and are summed per (label, date) before the reshape.
    """
    spark = counties.sparkSession
    labels = spark.createDataFrame(list(cohorts), "area string, winner string")
    members = winner_assignment(elections, year).join(F.broadcast(labels), "winner").select("fips", "area").distinct()
    recent = current_county_reports(counties).filter(trailing_days("date", as_of, days))
    daily = recent.join(members, "fips").groupBy("area", "date").agg(F.sum("deaths").alias("total_deaths"))
    return recent_crosstab(daily, ["area"], "total_deaths", as_of, days).orderBy(F.col("area").desc())
