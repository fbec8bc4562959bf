"""Approximate per-date statistics against exact brute force on the sample tables."""

import math
import os
from collections import defaultdict

import pytest

from panelkit.plans.counties import approx_county_change_quantiles, approx_reporting_counties, county_new_cases
from panelkit.sources.feeds import read_feed


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    counties = read_feed(spark, folder, "counties")
    by_date = defaultdict(list)
    for r in county_new_cases(counties).collect():
        if r.new_cases is not None:
            by_date[r.date].append(r.new_cases)
    got = {r.date: r for r in approx_county_change_quantiles(counties).collect()}
    assert set(got) == set(by_date)
    for day, values in by_date.items():
        values.sort()
        n = len(values)
        assert got[day].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[day].p50), (0.9, got[day].p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= slack


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_reporting_counties_within_five_percent(spark, data_dir, sample):
    counties = read_feed(spark, os.path.join(data_dir, sample), "counties")
    exact = defaultdict(set)
    for r in counties.select("date", "state", "county").collect():
        exact[r.date].add((r.state, r.county))
    got = {r.date: r.reporting for r in approx_reporting_counties(counties).collect()}
    assert set(got) == set(exact)
    for day, pairs in exact.items():
        assert abs(got[day] - len(pairs)) <= 0.05 * len(pairs)
