"""Per-county series from the county report feed.

The county feed is the largest table and grows with the number of counties.  Every
analysis starts from the current reports (one per date, state and county, chosen by a
map-side-combined aggregation); per-county windows are partitioned by (state, county), so
each task holds whole county series whose length the calendar bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import DateLike, as_date, growth_pct_smoothed, percent_of, time_bucket
from panelkit.operators.cohorts import with_scalar
from panelkit.operators.current import ARRIVAL_ORDER, current_county_reports, current_county_series, current_state_reports
from panelkit.operators.reshape import numbered, top_k
from panelkit.operators.series import moving_average, with_increments, with_previous

COUNTY = ["state", "county"]


def county_increments(counties: DataFrame) -> DataFrame:
    """Current county reports with ``new_cases`` and ``new_deaths`` against the previous report."""
    return with_increments(
        current_county_series(counties), {"new_cases": "cases", "new_deaths": "deaths"}, COUNTY
    )


def county_new_cases(counties: DataFrame) -> DataFrame:
    """Daily new cases and deaths for every county (NULL for its first report)."""
    return county_increments(counties).select("date", "state", "county", "fips", "new_cases", "new_deaths")


def county_7day_avg(counties: DataFrame) -> DataFrame:
    """Seven-report moving average of each county's daily new cases."""
    rows = county_increments(counties)
    return rows.select(
        "date", "state", "county", "new_cases",
        moving_average("new_cases", COUNTY, rows=7).alias("avg_new_cases"),
    )


def top_growth_counties(counties: DataFrame, day: DateLike, k: int = 25) -> DataFrame:
    """The ``k`` counties with the highest smoothed case growth on ``day``.

    Reports after ``day`` cannot matter, so they are cut at the scan.  Each county's
    previous report is its newest current report before ``day`` however far back, found
    by an aggregation that combines on the map side (one row per county leaves each map
    task) rather than a window that sorts every county's history.  Ties go to higher
    cases, then state and county names.
    """
    d = as_date(day)
    today = current_county_reports(counties.filter(F.col("date") == d))
    previous = (
        counties.filter(F.col("date") < d)
        .groupBy(*COUNTY)
        .agg(F.max(F.struct("date", *ARRIVAL_ORDER)).alias("_p"))
        .select(*COUNTY, F.col("_p.cases").alias("previous_day"))
    )
    rated = today.join(previous, COUNTY).filter(F.col("previous_day").isNotNull()).select(
        "state", "county", "fips", "cases", "previous_day",
        growth_pct_smoothed("cases", "previous_day").alias("rate_of_change"),
    ).filter(F.col("rate_of_change").isNotNull())
    order = [F.col("rate_of_change").desc(), F.col("cases").desc(), F.col("state").asc(), F.col("county").asc()]
    return top_k(rated, k, order)


def report_revisions(counties: DataFrame) -> DataFrame:
    """County reports whose running total of cases fell below the previous report."""
    rows = with_previous(current_county_series(counties), ["cases"], COUNTY)
    return rows.filter(F.col("cases") < F.col("prev_cases")).select(
        "date", "state", "county", "fips",
        F.col("prev_cases").alias("previous_cases"), "cases",
        (F.col("prev_cases") - F.col("cases")).alias("drop"),
    ).orderBy(F.col("date").desc(), F.col("drop").desc(), "state", "county")


def national_weekly_new_cases(counties: DataFrame) -> DataFrame:
    """National new cases and deaths per 7-day bucket (Mondays), summed from county increments."""
    return (
        county_increments(counties)
        .groupBy(time_bucket("date", 7).alias("week"))
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
        .orderBy("week")
    )


def approx_county_change_quantiles(counties: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of county daily new cases per date.

    ``percentile_approx`` keeps a mergeable sketch per date, so a date with millions of
    counties is summarised without sorting its values; rank error is at most
    ``n / accuracy``.  ``n`` is exact.
    """
    inc = county_increments(counties).filter(F.col("new_cases").isNotNull())
    q = F.percentile_approx("new_cases", [0.5, 0.9], accuracy)
    return (
        inc.groupBy("date")
        .agg(F.count("new_cases").alias("n"), q.alias("_q"))
        .select("date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
        .orderBy("date")
    )


def approx_reporting_counties(counties: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate number of distinct (state, county) pairs with any arrival on each date.

    HyperLogLog sketches are built on the map side and merged per date, so no distinct
    set is ever materialised.
    """
    pair = F.xxhash64("state", "county")
    return (
        counties.groupBy("date")
        .agg(F.approx_count_distinct(pair, relative_error).cast("double").alias("reporting"))
        .orderBy("date")
    )


def states_from_counties(counties: DataFrame) -> DataFrame:
    """Daily per-state totals of current county reports (Unknown and city rows included)."""
    return state_totals(current_county_reports(counties))


def state_totals(current: DataFrame) -> DataFrame:
    """Daily per-state totals of reports that are current already, such as those of a stored county table.

    They are summed within each task first, so only totals are shuffled.
    """
    return current.groupBy("state", F.col("date").alias("day")).agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    )


def county_3day_totals(counties: DataFrame) -> DataFrame:
    """Per-county sums of running totals in fixed 3-day buckets."""
    return (
        current_county_series(counties)
        .groupBy("state", "county", time_bucket("date", 3).alias("day"))
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
        .orderBy(F.col("day").asc(), "state", "county")
    )


def county_history(counties: DataFrame, state: str) -> DataFrame:
    """Every current report of one state's counties, newest first, then county."""
    current = current_county_reports(counties.filter(F.col("state") == F.lit(state)))
    return current.select("date", "county", "cases", "deaths").orderBy(
        F.col("date").desc(), F.col("county").asc()
    )


def latest_county_rows(counties: DataFrame, k: int = 25) -> DataFrame:
    """Load check: the newest ``k`` current reports by date, county descending, then state.

    Only the newest days are read: first one, then twice as many while they hold fewer than ``k`` reports.
    """
    order = [F.col("date").desc(), F.col("county").desc(), F.col("state").asc()]
    first, last = counties.agg(F.min("date"), F.max("date")).first()
    days, current = 1, current_county_reports(counties)
    while last is not None and days <= (last - first).days:
        recent = current.filter(F.col("date") > F.lit(last - dt.timedelta(days=days)))
        if recent.limit(k).count() == k:
            current = recent
            break
        days *= 2
    return top_k(current.drop("loaded_at"), k, order, rank_col=None)


def reporting_delays(counties: DataFrame, waits: Sequence[int] = (1, 2, 3, 7, 14, 30)) -> DataFrame:
    """How complete each date's county totals were after waiting some days, compared with all that has arrived since.

    What was known after each wait and what is known now are chosen in one aggregation per report, so the feed is
    shuffled once.  Waits that end after the last arrival's day are left out.  Days are those of UTC.
    """
    last = counties.agg(F.max(F.unix_seconds("loaded_at"))).first()[0]
    pick = F.struct("loaded_at", "cases")

    def arrived(wait: int) -> Column:
        return F.unix_seconds("loaded_at") < (F.unix_date("date") + wait + 1) * 86400

    reports = counties.groupBy("date", "state", "county").agg(
        F.max(pick)["cases"].alias("final"), *(F.max(F.when(arrived(w), pick)).alias(f"known{w}") for w in waits)
    )
    daily = reports.groupBy("date").agg(
        F.count("*").alias("reports_final"), F.coalesce(F.sum("final"), F.lit(0)).alias("cases_final"),
        *(F.struct(
            F.lit(w).alias("wait_days"), F.count(f"known{w}").alias("reports_known"), F.coalesce(F.sum(f"known{w}.cases"), F.lit(0)).alias("cases_known")
        ).alias(f"wait{w}") for w in waits),
    )
    rows = daily.select("date", "reports_final", "cases_final", F.inline(F.array(*(f"wait{w}" for w in waits))))
    ended = F.unix_date("date") + F.col("wait_days") <= F.lit((last or 0) // 86400)
    return rows.filter(ended).select(
        "date", "wait_days", "reports_known", "reports_final", "cases_known", "cases_final", percent_of("cases_known", "cases_final").alias("percentage")
    )


def place_codeless_cases(counties: DataFrame, population: DataFrame) -> DataFrame:
    """Cases and deaths per date and county code, with codeless reports spread over the counties of their state.

    A report without a code is shared out by population, so that totals over codes add up to the nation.  Where a
    state has no population, its share stays with the date's row without a code.
    """
    current = current_county_reports(counties)
    own = current.filter(F.col("fips").isNotNull()).groupBy("date", "fips").agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("reported_cases"), F.coalesce(F.sum("deaths"), F.lit(0)).alias("reported_deaths")
    )
    spread = current.filter(F.col("fips").isNull()).groupBy("date", "state").agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"), F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths")
    )
    weights = population.groupBy("state", "fips").agg(F.sum("population2019").alias("people"))
    whole = weights.groupBy("state").agg(F.sum("people").alias("all")).filter(F.col("all") != 0)
    weights = weights.join(whole, "state").select("state", "fips", (F.col("people") / F.col("all")).alias("weight"))
    shares = spread.join(weights, "state", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    placed = shares.groupBy("date", "fips").agg(
        F.sum(F.col("cases") * F.col("weight")).alias("placed_cases"), F.sum(F.col("deaths") * F.col("weight")).alias("placed_deaths")
    ).filter("placed_cases != 0 or placed_deaths != 0")
    stacked = own.unionByName(placed, allowMissingColumns=True).groupBy("date", "fips")
    return stacked.agg(*(F.coalesce(F.sum(c), F.lit(0).cast(kind)).alias(c) for c, kind in (
        ("reported_cases", "bigint"), ("reported_deaths", "bigint"), ("placed_cases", "double"), ("placed_deaths", "double")
    )))


def allocate_tests(counties: DataFrame, tests: int = 1_000_000, as_of: DateLike = None) -> DataFrame:
    """Share out ``tests`` kits among the counties in proportion to their new cases of the last seven days.

    Each county gets its quota rounded down; the kits left over go to the largest remainders, then to more new cases, then by
    name.  Remainders are whole numbers of a common denominator, so the comparison is exact.  Both totals that a county's new
    cases need come from one aggregation, which combines before its shuffle.  Without ``as_of``, the latest report counts.  Nobody gets
    a kit where there are no new cases.
    """
    day = F.lit(counties.agg(F.max("date")).first()[0]).cast("date") if as_of is None else as_date(as_of)
    report = F.struct("date", *ARRIVAL_ORDER, "fips")
    known = counties.filter((F.col("date") <= day) & ~F.col("county").eqNullSafe("Unknown")).groupBy(*COUNTY).agg(
        F.max(report).alias("now"), F.max(F.when(F.col("date") <= F.date_sub(day, 7), report)).alias("before")
    )
    rise = F.coalesce("now.cases", F.lit(0)) - F.coalesce("before.cases", F.lit(0))
    new = known.select(*COUNTY, "now.fips", F.greatest(rise, F.lit(0)).alias("new_cases_7d")).checkpoint()
    share = F.lit(tests).cast("decimal(19,0)") * F.col("new_cases_7d").cast("decimal(19,0)")
    whole = F.col("_all").cast("decimal(38,0)")
    quota = with_scalar(new, new.agg(F.sum("new_cases_7d").alias("_all"))).select(
        *new.columns, F.when(whole > 0, (share - share % whole) / whole).otherwise(0).cast("long").alias("_floor"),
        F.when(whole > 0, share % whole).otherwise(0).alias("_rest"),
    )
    ranked = numbered(quota, [F.col("_rest").desc(), F.col("new_cases_7d").desc(), *COUNTY], "_place")
    left = ranked.agg((F.lit(tests) - F.sum("_floor")).alias("_left"), F.max("new_cases_7d").alias("_most"))
    extra = ((F.col("_place") <= F.col("_left")) & (F.col("_most") > 0)).cast("long")
    return with_scalar(ranked, left).select(*new.columns, (F.col("_floor") + extra).alias("tests"))


def state_county_reconciliation(states: DataFrame, counties: DataFrame) -> DataFrame:
    """The state feed beside the sum of its county reports, per (date, state), with the gap.

    Both sides are aggregated to (date, state) before the full outer join, so the join
    moves one row per state and day from each feed.
    """
    st = current_state_reports(states).select(
        "date", "state", F.col("cases").alias("state_cases"), F.col("deaths").alias("state_deaths")
    )
    ct = current_county_reports(counties).groupBy("date", "state").agg(
        F.sum("cases").alias("county_cases"), F.sum("deaths").alias("county_deaths")
    )
    return (
        st.join(ct, ["date", "state"], "full_outer")
        .select(
            "date", "state", "state_cases", "county_cases", "state_deaths", "county_deaths",
            (F.col("state_cases") - F.col("county_cases")).alias("case_gap"),
        )
        .orderBy(F.col("date").desc(), "state")
    )
