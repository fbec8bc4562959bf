"""County series by calendar day: weekly incidence, and forecasts with their check against past dates.

Counties skip days, so a total "as of" a day is that of the latest report dated that day or earlier.  A report
therefore holds from its date until the day before the county's next one.  Both analyses spell out only
the days they need from these spans; no county meets a calendar in a join, and everything about a county
stays in the partition that its reports were shuffled to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import DateLike, as_date, ratio
from panelkit.operators.current import current_county_series

COUNTY = ["state", "county"]
HORIZON = 14  # days ahead
WEEKS = 3  # a county is forecast once its first report is that many weeks old
GROWTH_LIMIT = 2.0  # new cases at most double or halve from week to week in a forecast
LEAST_WEEKLY_CASES = 20  # a county with fewer new cases in a week says little about growth


def spans(reports: DataFrame, entity: Sequence[str] = COUNTY) -> DataFrame:
    """Each report with ``until``, the day before the entity's next one (NULL for its last)."""
    following = F.lead("date").over(Window.partitionBy(*entity).orderBy("date"))
    return reports.withColumn("until", F.date_sub(following, 1))


def county_incidence(counties: DataFrame, population: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Weekly new cases per 100,000 inhabitants of every county and calendar day from ``start`` to ``end``.

    A day without a report takes over the latest earlier one, also from before ``start``, so no county drops
    out of a day's total and a wider range changes no row.  ``reported`` tells the two apart.  Seven days earlier
    is seven rows earlier once all days are there.
    """
    first, last = F.date_sub(as_date(start), 7), as_date(end)
    held = spans(current_county_series(counties.filter(F.col("date") <= last)))
    days = F.sequence(F.greatest("date", first), F.coalesce("until", last))
    daily = held.filter(F.coalesce("until", last) >= first).select(
        *COUNTY, "fips", "cases", F.col("date").alias("report"), F.explode(days).alias("date")
    )
    week = F.col("cases") - F.lag("cases", 7).over(Window.partitionBy(*COUNTY).orderBy("date"))
    daily = daily.withColumn("new_cases_7d", week).filter(F.col("date") >= as_date(start))
    inhabitants = population.groupBy("fips").agg(F.max("population2019").alias("inhabitants"))
    return daily.join(inhabitants, "fips", "left").select(
        "date", *COUNTY, "fips", "cases", (F.col("report") == F.col("date")).alias("reported"), "new_cases_7d",
        ratio(F.lit(100000) * F.col("new_cases_7d"), "inhabitants").alias("incidence"),
    )


def county_outbreaks(counties: DataFrame, population: DataFrame, threshold: float = 100, gap: int = 14) -> DataFrame:
    """Every period in which a county's weekly new cases per 100,000 inhabitants stayed at ``threshold`` or above.

    Days below it part two outbreaks once the hot days around them lie more than ``gap`` days apart.  A county's
    inhabitants are those of the code in its latest report that has one; counties without any are left out.
    """
    last = F.lit(counties.agg(F.max("date")).first()[0]).cast("date")
    county = Window.partitionBy(*COUNTY)
    code = F.max(F.when(F.col("fips").isNotNull(), F.struct("date", "fips"))).over(county)["fips"]
    held = spans(current_county_series(counties)).withColumn("code", code)
    daily = held.select(*COUNTY, "code", "cases", F.explode(F.sequence("date", F.coalesce("until", last))).alias("day"))
    inhabitants = population.groupBy(F.col("fips").alias("code")).agg(F.max("population2019").alias("inhabitants")).filter("inhabitants != 0")
    by_day = county.orderBy("day")
    weekly = daily.withColumn("week", F.col("cases") - F.lag("cases", 7).over(by_day)).filter(F.col("week").isNotNull())
    hot = weekly.join(inhabitants, "code").withColumn("incidence", ratio(F.lit(100000) * F.col("week"), "inhabitants")).filter(F.col("incidence") >= threshold)
    begins = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap, F.lit(True))
    outbreak = hot.withColumn("begins", begins.cast("int")).withColumn("outbreak", F.sum("begins").over(by_day))
    return outbreak.groupBy(*COUNTY, "outbreak").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"),
        F.min_by("day", F.struct(-F.col("incidence"), "day")).alias("peak_date"), F.max("incidence").alias("peak_incidence"),
        (F.max_by("cases", "day") - F.min_by(F.col("cases") - F.col("week"), "day")).alias("new_cases"),
    ).drop("outbreak")


def default_origins(latest: dt.date, start: dt.date = dt.date(2020, 6, 1)) -> list[dt.date]:
    """The first of each month from ``start`` to the latest report, and the day of that report."""
    months = range(start.year * 12 + start.month - 1, latest.year * 12 + latest.month)
    return sorted({latest, *(dt.date(m // 12, m % 12 + 1, 1) for m in months)} if latest >= start else {latest})


def _median(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def county_case_forecast(counties: DataFrame, origins: Sequence[dt.date] | None = None) -> DataFrame:
    """Every county's running total of cases two weeks after each origin date, as forecast on that date.

    New cases of a week change by the same factor everywhere: the median over counties of how the last week compares with the
    one before.  Each county has a level of its own: its last three weeks, carried forward by that factor, and of
    these the middle one, so that a revision or a late bulk report does not become a trend.  Nothing dated after the
    origin is used.  ``naive`` carries on the last week unchanged; ``actual`` is what was reported later (NULL where
    the feed ends earlier), so the two errors can be compared.  A table without reports has no forecasts.
    """
    latest = counties.agg(F.max("date")).first()[0]
    if latest is None:
        return counties.sparkSession.createDataFrame([], "origin date, state string, county string, forecast double, actual bigint, naive bigint")
    origins = sorted(set(origins or default_origins(latest)))
    offsets = [-7 * w for w in range(WEEKS + 1)] + [HORIZON]
    wanted = F.array(*(
        F.struct(F.lit(o).alias("origin"), F.lit(k).alias("offset"), F.lit(o + dt.timedelta(days=k)).alias("day"))
        for o in origins for k in offsets if o + dt.timedelta(days=k) <= latest
    ))
    held = spans(current_county_series(counties))
    known = held.select(*COUNTY, "cases", F.inline(
        F.filter(wanted, lambda w: (w["day"] >= F.col("date")) & (F.col("until").isNull() | (w["day"] <= F.col("until"))))
    ))

    def total(offset: int) -> Column:
        return F.max(F.when(F.col("offset") == offset, F.col("cases")))

    totals = known.groupBy(*COUNTY, "origin").agg(
        *(total(-7 * w).alias(f"total{w}") for w in range(WEEKS + 1)), total(HORIZON).alias("actual")
    ).filter(F.col(f"total{WEEKS}").isNotNull())
    weeks = totals.select("*", *((F.col(f"total{w}") - F.col(f"total{w + 1}")).alias(f"week{w}") for w in range(WEEKS)))
    factor = F.percentile_approx(F.when(F.col("week1") >= LEAST_WEEKLY_CASES, F.col("week0") / F.col("week1")), 0.5)
    growth = weeks.groupBy("origin").agg(F.least(F.greatest(F.coalesce(factor, F.lit(1.0)), F.lit(1 / GROWTH_LIMIT)), F.lit(GROWTH_LIMIT)).alias("growth"))
    g = F.col("growth")
    level = F.greatest(_median(F.col("week0").cast("double"), F.col("week1") * g, F.col("week2") * g * g), F.lit(0.0))
    return weeks.join(growth, "origin").select(
        "origin", *COUNTY, (F.col("total0") + level * (g + g * g)).alias("forecast"), "actual",
        (3 * F.col("total0") - 2 * F.col("total1")).alias("naive"),
    )
