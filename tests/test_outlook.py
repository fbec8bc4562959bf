"""Incidence by calendar day, forecasts and death factors, against plain recomputations on rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.jobs import counties as jobs
from panelkit.jobs import elections as election_jobs
from panelkit.plans import economy, outlook
from panelkit.sources.feeds import Feeds

DAY, LOADED = dt.timedelta(days=1), dt.datetime(2021, 1, 1)
START = dt.date(2020, 3, 1)


def feed(spark, series):
    """Arrivals from {(county, fips): {day number: cases}}."""
    rows = [(START + k * DAY, county, "S", fips, cases, 0, LOADED) for (county, fips), days in series.items() for k, cases in days.items()]
    return spark.createDataFrame(rows, schemas.COUNTIES)


def people(spark, *rows):
    return spark.createDataFrame([(1, 1, fips, "S", "c", None, n) for fips, n in rows], schemas.POPULATION)


def incidence(spark, counties, population, first, last):
    rows = outlook.county_incidence(counties, population, START + first * DAY, START + last * DAY).collect()
    return {(r.county, (r.date - START).days): (r.fips, r.cases, r.reported, r.new_cases_7d, r.incidence) for r in rows}


def test_unreported_days_take_over_the_latest_report(spark):
    counties = feed(spark, {("a", 1): {0: 10, 3: 20, 30: 5}, ("b", 2): {12: 7}, ("late", 3): {40: 1}, ("zero", 4): {0: 1}, ("Unknown", None): {9: 4}})
    population = people(spark, (1, 1000), (4, 0))
    found = incidence(spark, counties, population, 8, 32)
    assert found["a", 8] == (1, 20, False, 10, 1000.0) and found["a", 10] == (1, 20, False, 0, 0.0)
    assert found["a", 30] == (1, 5, True, -15, -1500.0) and found["a", 32][:4] == (1, 5, False, -15)
    assert ("b", 11) not in found and found["b", 12] == (2, 7, True, None, None) and found["b", 19] == (2, 7, False, 0, None)
    assert found["zero", 8][3:] == (0, None) and found["Unknown", 9][0] is None and not any(c == "late" for c, _ in found)
    assert len(found) == 25 + 21 + 25 + 24


def test_a_wider_range_changes_no_row(spark):
    rng = np.random.default_rng(3)
    series = {(f"c{i}", i): {int(k): int(n) for k, n in zip(np.unique(rng.integers(0, 60, 12)), rng.integers(0, 99, 12), strict=False)} for i in range(1, 8)}
    counties, population = feed(spark, series), people(spark, *((i, 50 * i) for i in range(1, 8)))
    narrow, wide = incidence(spark, counties, population, 20, 30), incidence(spark, counties, population, -5, 90)
    assert narrow and narrow == {k: wide[k] for k in wide if 20 <= k[1] <= 30}


def test_no_calendar_is_joined_and_counties_are_shuffled_once(spark):
    plan = outlook.county_incidence(feed(spark, {("a", 1): {0: 1}}), people(spark, (1, 1)), START, START)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and plan.count("hashpartitioning(state") == 1


def test_forecasts_ignore_what_was_reported_later(spark):
    origin = START + 40 * DAY
    before = {("a", 1): {k: k * k for k in range(0, 41)}, ("b", 2): {k: 30 * k for k in range(0, 41, 3)}, ("new", 3): {20: 5}}
    later = {c: {**days, **{k: 10**6 + k for k in range(41, 60)}} for c, days in before.items()}

    def forecasts(series):
        return {r.county: (r.forecast, r.naive, r.actual) for r in outlook.county_case_forecast(feed(spark, series), [origin]).collect()}

    known, revised = forecasts(before), forecasts(later)
    assert set(known) == {"a", "b"}  # the third county's first report is less than 21 days old
    assert {c: v[:2] for c, v in known.items()} == {c: v[:2] for c, v in revised.items()}
    assert all(v[2] is None for v in known.values()) and revised["a"][2] == 10**6 + 54
    assert known["a"][1] == 3 * 40**2 - 2 * 33**2


def test_a_steady_trend_goes_on_and_a_bulk_report_is_no_trend(spark):
    steady = {k: 10 * k for k in range(41)}
    bulk = {k: 10 * k + (5000 if k >= 38 else 0) for k in range(41)}
    origin = START + 40 * DAY
    rows = outlook.county_case_forecast(feed(spark, {("a", 1): steady, ("b", 2): steady, ("bulk", 3): bulk}), [origin]).collect()
    assert {r.county: r.forecast for r in rows} == {"a": 540.0, "b": 540.0, "bulk": 5540.0}


def test_an_empty_feed_has_no_forecasts(spark):
    assert outlook.county_case_forecast(spark.createDataFrame([], schemas.COUNTIES)).count() == 0


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_last_week(spark, data_dir, sample):
    rows = jobs.county_case_forecast(spark, f"{data_dir}/{sample}").cache()
    error = {c: F.sum(F.when(F.col("actual").isNotNull(), F.abs(F.col(c) - F.col("actual")))) for c in ("forecast", "naive")}
    found = rows.agg(error["forecast"].alias("forecast"), error["naive"].alias("naive"), F.count("forecast").alias("n"), F.count("*").alias("all")).first()
    assert found["n"] == found["all"] > 500 and found["forecast"] <= 0.9 * found["naive"]


def direct(x, y):
    x = np.column_stack([np.ones(len(y)), x])
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    variance = ((y - x @ b) ** 2).sum() / (len(y) - x.shape[1])
    return b, np.sqrt(np.diag(variance * np.linalg.inv(x.T @ x)))


def fit(spark, x, y):
    frame = spark.createDataFrame([(float(t), *map(float, r)) for t, r in zip(y, x, strict=True)], "y double, a double, b double, c double").repartition(5)
    rows = economy.least_squares(frame, "y", ["a", "b", "c"]).collect()
    assert [r.term for r in rows] == ["intercept", "a", "b", "c"] and {r.n for r in rows} == {len(y)}
    return [r.coefficient for r in rows], [r.standard_error for r in rows]


def test_least_squares_equal_a_direct_solution(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(1e6, 3, 200), rng.normal(0, 1e-3, 200), rng.integers(0, 2, 200)])
    y = 3 * (x[:, 0] - 1e6) - 40 * x[:, 1] + 2 * x[:, 2] + rng.normal(0, 1, 200)
    coefficients, errors = fit(spark, x, y)
    b, e = direct(x - [1e6, 0, 0], y)  # centred, as the plain solution is less exact far from zero
    assert np.allclose(coefficients[1:], b[1:], rtol=1e-6) and np.allclose(errors[1:], e[1:], rtol=1e-6)
    assert np.isclose(coefficients[0], b[0] - 1e6 * b[1], rtol=1e-6)


@pytest.mark.parametrize("x", [
    [[i, 2 * i + 1, i % 2] for i in range(9)], [[i, i * i, 1] for i in range(9)], [[1, 2, 3], [2, 3, 5], [4, 1, 1], [0, 1, 0]], [],
], ids=["dependent", "constant", "few rows", "no rows"])
def test_no_coefficients_without_a_unique_solution(spark, x):
    assert fit(spark, x, list(range(len(x)))) == ([None] * 4, [None] * 4)


def test_death_factors_over_the_sample(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = {r.term: r for r in election_jobs.county_death_factors(spark, folder).collect()}
    feeds, as_of = Feeds(spark, folder), jobs.SAMPLE.as_of
    profile = economy.county_profile(feeds.population, feeds.gdp, feeds.elections, feeds.counties, as_of).toPandas()
    work = feeds.employment.toPandas().drop_duplicates().dropna(subset=["unemployed"])
    work = work[(work.date > as_of - 365 * DAY) & (work.date <= as_of)].groupby("fips")[["unemployed", "population"]].sum()
    profile["rate"] = profile.fips.map(100 * work.unemployed / work.population)
    used = profile.dropna(subset=["deaths", "dollars", "winner", "rate"])
    used = used[(used.dollars != 0) & (used.population2019 != 0)]
    x = np.column_stack([used.dollars / used.population2019, used.rate, used.winner == jobs.SAMPLE.candidate]).astype(float)
    b, e = direct(x, (100000 * used.deaths / used.population2019).to_numpy(float))
    terms = ["intercept", *economy.FACTORS]
    assert {r.n for r in rows.values()} == {len(used)} and set(rows) == set(terms)
    assert np.allclose([rows[t].coefficient for t in terms], b) and np.allclose([rows[t].standard_error for t in terms], e)
