"""Round trips and failure behaviour of the stored tables, on rows built here."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.operators.current import current_county_reports
from panelkit.plans import tables as plan
from panelkit.plans.counties import states_from_counties
from panelkit.sources import csv_files
from panelkit.sources.cleaning import typed_elections
from panelkit.sources.feeds import SchemaMismatch, read_parquet
from panelkit.sources.tables import replace_table, write_laid_out

D = dt.date
TS = dt.datetime


def _county_rows():
    rows = []
    for d in range(1, 6):
        for i, (county, state) in enumerate([("Yuma", "Arizona"), ("Yuma", "Colorado"), ("Peña", "Texas"), ("Ås", "Texas")]):
            rows.append((D(2020, 4, d), county, state, 1000 * (i + 1), d * (i + 1), None if d == 3 else d, TS(2020, 4, d + 1, i)))
    return rows


def test_replace_keeps_old_table_when_the_write_fails(spark, scratch):
    path = f"{scratch}/elections"
    good = spark.createDataFrame(
        [("2016", "S", "SP", "C", "01001", "President", "a", "p", "5", "10", "v")], schemas.ELECTIONS_RAW)
    plan_path = f"{scratch}/raw.parquet"
    good.write.parquet(plan_path)
    first = plan.load_elections_table(spark, plan_path, path).collect()
    bad_path = f"{scratch}/bad.parquet"
    spark.createDataFrame(
        [("2016", "S", "SP", "C", "01001", "President", "a", "p", "five", "10", "v")], schemas.ELECTIONS_RAW
    ).write.parquet(bad_path)
    with pytest.raises(Exception, match="not a whole number"):
        plan.load_elections_table(spark, bad_path, path)
    assert spark.read.parquet(path).collect() == first
    assert not glob.glob(f"{path}.staging-*")


def test_strict_read_rejects_a_changed_file(spark, scratch):
    path = f"{scratch}/counties.parquet"
    spark.createDataFrame([(D(2020, 1, 1), "c", "s", "1", 1, 1)],
                          "date date, county string, state string, fips string, cases long, deaths long").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, path, schemas.COUNTIES, strict=True)


def test_replace_swaps_and_keeps_previous(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark, spark.range(3), path)
    kept = replace_table(spark, spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    assert spark.read.parquet(kept).count() == 3


def test_layout_buckets_sorting_and_pruning(spark, scratch):
    counties = spark.createDataFrame(_county_rows(), schemas.COUNTIES)
    path = f"{scratch}/layout"
    back = plan.lay_out_counties(spark, counties, path, buckets=2)
    assert sorted(back.collect()) == sorted(current_county_reports(counties).collect())
    folders = sorted(glob.glob(f"{path}/date=*"))
    assert len(folders) == 5
    for folder in folders:
        files = glob.glob(f"{folder}/bucket=*/*.parquet")
        assert 1 <= len(files) <= 2
        for f in files:
            names = pq.read_table(f).column("county").to_pylist()
            assert names == sorted(names, key=lambda s: s.encode())
    plan_text = spark.read.parquet(path).filter(F.col("date") == D(2020, 4, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan_text


def test_laid_out_files_hold_at_most_the_bucket_count_per_date(spark, scratch):
    rows = [(D(2020, 4, 1 + i % 3), f"c{i % 7}", i) for i in range(60)]
    df = spark.createDataFrame(rows, "date date, county string, v int")
    path = f"{scratch}/laid"
    write_laid_out(df, path, "date", "county", buckets=3)
    back = spark.read.parquet(path).select("date", "county", "v")
    assert sorted(back.collect()) == sorted(df.collect())
    for folder in glob.glob(f"{path}/date=*"):
        assert 1 <= len(glob.glob(f"{folder}/bucket=*/*.parquet")) <= 3
    held = {}
    for f in glob.glob(f"{path}/date=*/bucket=*/*.parquet"):
        for county in pq.ParquetFile(f).read().column("county").to_pylist():
            held.setdefault(county, set()).add(f.split("bucket=")[1].split("/")[0])
    assert len(held) == 7 and all(len(b) == 1 for b in held.values())
    assert len(set().union(*held.values())) > 1


def test_csv_export_round_trip_keeps_empty_and_null_apart(spark, scratch):
    # Made-up returns with a quoted comma, an inner quote, a line break, empty text and NULLs.
    raw = spark.createDataFrame([
        ("2016", "S", "SP", 'Yuma, "Old"', "04027", "President", "a\nb", "", "5", "10", None),
        ("2016", "S", "SP", "C", "NA", "President", "Other", "NA", "NA", "NA", "v"),
    ], schemas.ELECTIONS_RAW)
    back = plan.export_elections(spark, raw, f"{scratch}/export")
    assert sorted(back.collect(), key=str) == sorted(typed_elections(raw).collect(), key=str)
    with open(glob.glob(f"{scratch}/export/*.csv")[0], encoding="utf-8") as fh:
        assert fh.readline().startswith("year,state,state_abbreviation")
    with pytest.raises(Exception):
        csv_files.write_csv(typed_elections(raw), f"{scratch}/export")


def test_merge_equals_rebuild_for_any_cutoff(spark, scratch):
    rows = _county_rows()
    # A correction and a late row arriving after everything else.
    rows.append((D(2020, 4, 2), "Yuma", "Arizona", 1000, 99, 9, TS(2020, 5, 1)))
    rows.append((D(2020, 3, 20), "Peña", "Texas", 3000, 1, 0, TS(2020, 5, 2)))
    counties = spark.createDataFrame(rows, schemas.COUNTIES)
    expected = sorted(current_county_reports(counties).collect())
    for i, cutoff in enumerate([TS(2019, 1, 1), TS(2020, 4, 3, 12), TS(2030, 1, 1)]):
        store = f"{scratch}/upsert{i}"
        got = plan.upsert_county_reports(spark, counties, store, cutoff)
        assert sorted(got.collect()) == expected
        again = plan.merge_county_reports(spark, store, counties.filter(F.col("loaded_at") > F.lit(cutoff)))
        assert sorted(again.collect()) == expected


def test_rollup_refresh_equals_rebuild(spark, scratch):
    rows = _county_rows()
    rows.append((D(2020, 4, 2), "Yuma", "Arizona", 1000, 99, 9, TS(2020, 5, 1)))
    counties = spark.createDataFrame(rows, schemas.COUNTIES)
    expected = sorted(states_from_counties(counties).collect())
    cut = F.lit(TS(2020, 4, 4)).cast("timestamp")
    store = f"{scratch}/rollup"
    plan.materialize_state_rollup(spark, counties.filter(F.col("loaded_at") <= cut), store)
    got = plan.refresh_state_rollup(spark, counties, counties.filter(F.col("loaded_at") > cut), store)
    assert sorted(got.collect()) == expected
    assert sorted(spark.table("state_rollup").collect()) == expected
    assert os.path.isdir(f"{store}/day=2020-04-02")


def test_csv_load_parses_codes_and_keeps_old_table_on_a_bad_file(spark, scratch):
    good = f"{scratch}/good"
    os.makedirs(good)
    with open(f"{good}/part.csv", "w", encoding="utf-8") as fh:
        fh.write('fips,county,dollars\n04027,"Yuma, AZ",15\n04028,,\n04030,"",7\n')
    store = f"{scratch}/gdp"
    loaded = plan.load_csv_table(spark, good, schemas.GDP, store).collect()
    assert [tuple(r) for r in loaded] == [(4027, "Yuma, AZ", 15), (4028, None, None), (4030, "", 7)]
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("fips,county,dollars\n04029,Mohave,12,extra\n")
    with pytest.raises(Exception):
        plan.load_csv_table(spark, bad, schemas.GDP, store)
    with open(f"{bad}/part.csv", "w", encoding="utf-8") as fh:
        fh.write('fips,county,dollars\n04031,Pima,""\n')
    with pytest.raises(Exception):
        plan.load_csv_table(spark, bad, schemas.GDP, store)
    assert [tuple(r) for r in spark.read.parquet(store).collect()] == [tuple(r) for r in loaded]
