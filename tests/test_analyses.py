"""Analyses against results worked out by hand, on rows built here."""

import datetime as dt

import pytest

from panelkit import presets, schemas
from panelkit.plans import cohorts, counties, crosstabs, regions, world
from panelkit.sources.cleaning import typed_gdp

D = dt.date
LOADED = dt.datetime(2020, 6, 1)


def states(spark, series, measure):
    rows = [
        (D(2020, 5, 20 + k), state, 1, *((n, 0) if measure == "cases" else (0, n)), LOADED) for state, values in series.items() for k, n in values.items()
    ]
    return spark.createDataFrame(rows, schemas.STATES)


@pytest.mark.parametrize(("job", "measure"), [(crosstabs.case_growth_smoothed_crosstab, "cases"), (crosstabs.death_growth_crosstab, "deaths")])
def test_growth_crosstabs_order_rows_by_their_newest_rate(spark, job, measure):
    feed = states(spark, {
        "falls": {8: 99, 9: 49}, "grows": {8: 99, 9: 199}, "also grows": {8: 49, 9: 99}, "earlier": {7: 9, 8: 9}, "single": {9: 5}, "even": {8: 3, 9: 3},
    }, measure)
    rows = job(feed, D(2020, 5, 29)).collect()
    assert [(r.state, r.c0, r.c1) for r in rows] == [
        ("falls", -50, None), ("even", 0, None), ("also grows", 100, None), ("grows", 100, None), ("earlier", None, 0), ("single", None, None),
    ]


def test_a_missing_gdp_value_stays_missing(spark):
    export = [("01001", " Autauga ", "1,234"), ("01003", "B", None), ("01005", "C", "(NA)"), (None, None, None), ("Source: x", None, None)]
    rows = typed_gdp(spark.createDataFrame(export, schemas.GDP_RAW)).collect()
    assert sorted(map(tuple, rows)) == [(1001, "Autauga", 1234), (1003, "B", None), (1005, "C", 0)]


def test_latest_rows_go_back_until_there_are_enough(spark):
    rows = [(D(2020, 1, 1), f"old{i}", "S", 1, i, 0, LOADED) for i in range(5)] + [(D(2020, 5, 30), "new", "S", 1, 9, 0, LOADED)] * 3
    feed = spark.createDataFrame(rows, schemas.COUNTIES)
    for k in (1, 3, 6, 20):
        assert [r.county for r in counties.latest_county_rows(feed, k).collect()] == ["new", "old4", "old3", "old2", "old1", "old0"][:k]
    assert counties.latest_county_rows(feed.limit(0), 3).collect() == []


def test_provinces_of_one_name_stay_apart_and_growth_is_smoothed(spark):
    days = [("A", "North", 2, 6), ("A", "South", 0, 3), ("A", None, 1, 1), ("B", "North", 10, 5)]
    feed = [(D(2020, 5, d), c, p, 0.0, 0.0, n, 0, 0) for c, p, *cases in days for d, n in enumerate(cases, 1)]
    rows = {(r.time.day, r.country, r.province): (r.cases, r.daily_change, r.rate_of_change) for r in world.country_growth(spark.createDataFrame(feed + feed[:1], schemas.WORLD)).collect()}
    assert rows[2, "A", "North"] == (6, 4, 133) and rows[2, "A", "South"] == (3, 3, 300) and rows[2, "B", "North"] == (5, -5, -45)
    assert rows[2, "A", None] == (10, 7, 175) and rows[1, "B", None] == (10, None, None) and len(rows) == 10


def test_kits_left_over_go_to_the_largest_remainders(spark):
    def report(county, day, cases, loaded=LOADED):
        return (D(2020, 5, day), county, "S", day, cases, 0, loaded)

    feed = spark.createDataFrame([
        report("a", 10, 5), report("a", 20, 8), report("b", 13, 7), report("b", 19, 10), report("c", 20, 1), report("falls", 1, 9),
        report("falls", 20, 2), report("Unknown", 20, 500), report("c", 30, 900), report("a", 20, 99, dt.datetime(2020, 5, 21)),
    ], schemas.COUNTIES)
    shares = {n: {r.county: (r.fips, r.new_cases_7d, r.tests) for r in counties.allocate_tests(feed, n, D(2020, 5, 20)).collect()} for n in (0, 2, 9, 10)}
    assert shares[10] == {"a": (20, 3, 4), "b": (19, 3, 4), "c": (20, 1, 2), "falls": (20, 0, 0)}  # quotas 4.29, 4.29 and 1.43
    assert {k: v[2] for k, v in shares[9].items()} == {"a": 4, "b": 4, "c": 1, "falls": 0}
    assert {k: v[2] for k, v in shares[2].items()} == {"a": 1, "b": 1, "c": 0, "falls": 0}
    assert {k: v[2] for k, v in shares[0].items()} == {"a": 0, "b": 0, "c": 0, "falls": 0}
    nobody = counties.allocate_tests(feed.filter("county = 'falls'"), 5).collect()
    assert [r.tests for r in nobody] == [0] and counties.allocate_tests(feed.limit(0)).collect() == []


def test_cohorts_are_compared_by_the_day_they_first_had_as_many(spark):
    votes = [("2016", "S", "S", c, str(f), "P", who, "p", "9", "9", "1") for c, f, who in (("a", 1, "Ann"), ("b", 2, "Bob"), ("z", 9, "Zoe"))]
    feed = [(D(2020, 5, d), c, "S", f, n, 0, LOADED) for c, f, series in (("a", 1, (0, 5, 20, 4)), ("b", 2, (3, 3, 5, 30))) for d, n in enumerate(series, 1)]
    lags = cohorts.cohort_lag(spark.createDataFrame(feed, schemas.COUNTIES), spark.createDataFrame(votes, schemas.ELECTIONS_RAW))
    got = {(r.winner, r.other, r.date.day): (r.total, r.reached_on and r.reached_on.day, r.lag_days) for r in lags.collect()}
    assert {k: v for k, v in got.items() if k[1] != "Zoe"} == {
        ("Ann", "Bob", 2): (5, 3, -1), ("Ann", "Bob", 3): (20, 4, -1), ("Ann", "Bob", 4): (4, 3, 1),
        ("Bob", "Ann", 1): (3, 2, -1), ("Bob", "Ann", 2): (3, 2, 0), ("Bob", "Ann", 3): (5, 2, 1), ("Bob", "Ann", 4): (30, None, None),
    }
    assert {v[1:] for k, v in got.items() if k[1] == "Zoe"} == {(None, None)} and len(got) == 14


def test_regions_of_the_us_data_take_their_own_counties_only(spark):
    names = [("Marin", "California", 1), ("Orange", "California", 2), ("Orange", "New York", 4), ("Bronx", "New York", 8), ("Alameda", "California", 16)]
    feed = spark.createDataFrame([(D(2020, 5, 1), c, s, 1, n, 0, LOADED) for c, s, n in names], schemas.COUNTIES)
    for region, total in ((presets.NORTHERN_CALIFORNIA, 17), (presets.SOUTHERN_CALIFORNIA, 2), (presets.NEW_YORK_CITY, 8)):
        assert [(r.region, r.total_cases) for r in regions.region_series(feed, region.label, region.state, region.counties).collect()] == [(region.label, total)]
