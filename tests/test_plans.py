"""Physical plans: pushdown, semi-joins, map-side combining and no Python evaluation."""

import os

import pytest

from jobs import job
from panelkit.jobs.reference import JOB_SQL


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_members_reach_the_scan(spark, data_dir):
    text = plan_text(job("region_trend")(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state," in text
    assert "In(county" in text


def test_recent_window_reaches_the_scan(spark, data_dir):
    text = plan_text(job("state_case_growth")(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(date,2022-12-22)" in text


def test_cohort_is_a_semi_join(spark, data_dir):
    text = plan_text(job("cohort_trend")(spark, os.path.join(data_dir, "sf0.001")))
    assert "LeftSemi" in text


def test_current_reports_combine_before_the_shuffle(spark, data_dir):
    lines = plan_text(job("states_from_counties")(spark, os.path.join(data_dir, "sf0.001"))).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(date" in line)
    assert any("partial_max" in line for line in lines[shuffle:])  # what is below runs first


def test_region_crosstab_scans_its_days_once(spark, data_dir):
    df = job("region_cases_crosstab")(spark, os.path.join(data_dir, "sf0.001"))
    *_, above_scan, scan = df._jdf.queryExecution().optimizedPlan().toString().strip().splitlines()
    assert "Relation" in scan and ">= 2022-12-22" in above_scan and plan_text(df).count("FileScan") == 1


def test_latest_rows_read_only_the_newest_days(spark, data_dir):
    text = plan_text(job("latest_county_rows")(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThan(date,2022-12-" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(job("total_population")(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<population2019:bigint>" in text


@pytest.mark.parametrize("name", [n for n in JOB_SQL if n not in {
    "state_rollup_stream", "county_increments_stream", "reload_all", "refresh_counties", "refresh_states", "layout_counties",
    "upsert_county_reports", "state_rollup_materialize", "state_rollup_refresh", "export_elections_csv",
    "refresh_world", "load_elections", "load_gdp", "load_employment", "load_population"}])
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(job(name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


def test_merge_reads_only_the_touched_date_partitions(spark, scratch):
    import datetime as dt

    from panelkit.sources import tables

    path = f"{scratch}/by_date"
    days = [dt.date(2020, 4, d) for d in range(1, 11)]
    spark.createDataFrame([(d, i) for i, d in enumerate(days)], "date date, v int").write.partitionBy("date").parquet(path)
    batch = spark.createDataFrame([(days[2], 1), (days[7], 2), (None, 3)], "date date, v int")
    dates = tables.touched_dates(batch)
    assert dates == [days[2], days[7]]
    read = spark.read.parquet(path).filter(tables.on_dates("date", dates))
    text = plan_text(read)
    assert "PartitionFilters: [" in text and "2020-04-03" in text and "2020-04-08" in text
    assert sorted(r.v for r in read.collect()) == [2, 7]
    assert spark.read.parquet(path).filter(tables.on_dates("date", [])).count() == 0
