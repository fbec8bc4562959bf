"""Stored tables after a failed swap, exact CSV round trips, watchlists of any length, today as default, shuffles."""

import datetime as dt

import pytest

from panelkit.operators.filters import keep_pairs
from panelkit.plans import counties, states
from panelkit.sources import csv_files, tables

REPORTS = "date date, county string, state string, fips bigint, cases bigint, deaths bigint, loaded_at timestamp"


def test_old_table_survives_a_failed_swap(spark, scratch, monkeypatch):
    path, rename = f"{scratch}/table", tables._rename
    tables.replace_table(spark, spark.range(3), path)

    def fails_on_staging(session, source, target):
        if ".staging-" in source:
            raise OSError("the store refused")
        rename(session, source, target)

    monkeypatch.setattr(tables, "_rename", fails_on_staging)
    with pytest.raises(OSError):
        tables.replace_table(spark, spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_csv_keeps_white_space_around_text(spark, scratch):
    rows = [(" lead", "trail "), (" ", ""), (None, "a, b")]
    df = spark.createDataFrame(rows, "a string, b string")
    csv_files.write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, csv_files.read_csv(spark, f"{scratch}/csv", df.schema).collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("size", [0, 2, 300])
def test_watchlists_of_any_length_filter_at_the_scan(spark, scratch, size):
    rows = [(f"c{i}", f"s{i % 5}") for i in range(400)] + [(f"c{i}", f"s{(i + 1) % 5}") for i in range(400)]
    spark.createDataFrame(rows, "county string, state string").write.parquet(f"{scratch}/pairs")
    kept = keep_pairs(spark.read.parquet(f"{scratch}/pairs"), rows[:size])
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:size])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and (not size or "In(state" in plan)


def test_no_date_means_today(spark):
    today = dt.date.today()
    rows = [(today - dt.timedelta(days=k), "x", "s", 1, 100 - k, 0, dt.datetime(2020, 1, 1)) for k in (0, 1, 400)]
    feed = spark.createDataFrame(rows, REPORTS)
    assert states.state_growth_rows(feed, "cases", False).count() == 2
    assert states.state_growth_rows(feed, "cases", False, days=None).count() == 3


@pytest.mark.parametrize("job", [counties.county_new_cases, counties.county_7day_avg, counties.county_3day_totals])
def test_county_series_are_shuffled_once(spark, job):
    plan = job(spark.createDataFrame([], REPORTS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
