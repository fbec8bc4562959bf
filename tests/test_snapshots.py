"""Full CSV snapshots against the feed they are turned into, on rows built here."""

import datetime as dt

import pytest

from panelkit import schemas
from panelkit.operators.current import as_known_at, current_county_reports
from panelkit.plans import tables as plan
from panelkit.sources import csv_files, snapshots, versions

D, UTC = dt.date, dt.timezone.utc
T1, T2, T3 = (dt.datetime(2020, 4, d, 12, tzinfo=UTC) for d in (1, 2, 3))
HEADER = "date,county,state,fips,cases,deaths\n"
KEYS = ["date", "state", "county"]
FILES = {
    T1: [(D(2020, 3, 31), " Peña, \"Old\" ", "Texas", 48001, 5, None), (D(2020, 3, 31), "Unknown", "Texas", None, 1, 0), (D(2020, 3, 31), "Yuma", "Arizona", 4027, 7, 0)],
    T2: [(D(2020, 3, 31), " Peña, \"Old\" ", "Texas", 48001, 5, 0), (D(2020, 3, 31), "Unknown", "Texas", None, 1, 0), (D(2020, 3, 31), "Yuma", "Arizona", 4027, 6, 0), (D(2020, 4, 1), "Yuma", "Arizona", None, 9, None)],
    T3: [(D(2020, 3, 31), " Peña, \"Old\" ", "Texas", 48001, 5, None), (D(2020, 3, 31), "Unknown", "Texas", 0, 1, 0), (D(2020, 3, 31), "Yuma", "Arizona", 4027, 6, 0), (D(2020, 4, 1), "Yuma", "Arizona", None, 9, None)],
}
COLUMNS = "date date, county string, state string, fips bigint, cases bigint, deaths bigint"


@pytest.fixture
def files(spark, scratch):
    for i, rows in enumerate(FILES.values()):
        csv_files.write_csv(spark.createDataFrame(rows, COLUMNS), f"{scratch}/file{i}")
    return [(t, f"{scratch}/file{i}") for i, t in enumerate(FILES)]


def load(spark, feed, file):
    return snapshots.import_snapshot(spark, file[1], file[0], feed, schemas.COUNTIES, KEYS)


def test_the_feed_read_as_of_each_snapshot_equals_its_file(spark, scratch, files):
    feed = f"{scratch}/feed"
    for file in files:
        arrivals = load(spark, feed, file)
    assert arrivals.columns == schemas.COUNTIES.names
    # three new reports, then two changed ones and a new one, then a NULL that comes back and one that goes
    assert sorted(r.loaded_at.astimezone(UTC).day for r in arrivals.collect()) == [1, 1, 1, 2, 2, 2, 3, 3]
    for taken_at, rows in FILES.items():
        known = current_county_reports(as_known_at(arrivals, taken_at.isoformat())).drop("loaded_at")
        assert sorted(map(tuple, known.collect()), key=str) == sorted(rows, key=str)


def test_loading_files_again_adds_nothing(spark, scratch, files):
    feed = f"{scratch}/feed"
    for file in files[:2]:
        arrivals = load(spark, feed, file)
    before = sorted(arrivals.collect(), key=str)
    for file in files[:2]:
        assert sorted(load(spark, feed, file).collect(), key=str) == before
    late = (T1 + dt.timedelta(hours=1), files[2][1])
    with pytest.raises(ValueError, match="already holds"):
        load(spark, feed, late)


@pytest.mark.parametrize("row", ["2020-04-01,Yuma,Arizona,4027,many,0\n", "2020-04-01,Yuma,Arizona,4027,1,0,extra\n", "April,Yuma,Arizona,4027,1,0\n", "2020-04-01,Yuma\n"])
def test_a_malformed_row_rejects_its_file(spark, scratch, files, row):
    feed = f"{scratch}/feed"
    before = sorted(load(spark, feed, files[0]).collect(), key=str)
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as out:
        out.write(HEADER + "2020-04-01,Mohave,Arizona,4015,1,0\n" + row)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|malformed"):
        load(spark, feed, (T2, f"{scratch}/bad.csv"))
    assert sorted(snapshots.read_arrivals(spark, feed, schemas.COUNTIES).collect(), key=str) == before


def test_files_before_a_malformed_one_are_kept(spark, scratch, files):
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as out:
        out.write(HEADER + "2020-04-01,Yuma,Arizona,4027,many,0\n")  # made up: a count that is no number
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|malformed"):
        snapshots.import_snapshots(spark, [*files[:2], (T3, f"{scratch}/bad.csv")], f"{scratch}/feed", schemas.COUNTIES, KEYS)
    kept = snapshots.read_arrivals(spark, f"{scratch}/feed", schemas.COUNTIES).collect()
    assert sorted(r.loaded_at.astimezone(UTC).day for r in kept) == [1, 1, 1, 2, 2, 2]


def test_two_files_of_one_time_must_agree(spark, scratch, files):
    again, other = (T1, files[0][1]), (T1, files[1][1])
    feed = snapshots.import_snapshots(spark, [files[0], again], f"{scratch}/same", schemas.COUNTIES, KEYS)
    assert feed.count() == 3
    with pytest.raises(ValueError, match="already holds"):
        snapshots.import_snapshots(spark, [again, other], f"{scratch}/differs", schemas.COUNTIES, KEYS)


def test_repeated_and_missing_keys_in_compressed_files(spark, scratch):
    """A key that stands in a file twice counts once, with its largest values; one without names or date is a key like others."""
    day, none = D(2020, 4, 1), (None, None, None, None, 1, None)
    loads = [[(day, "a", "S", 1, 5, None), (day, "a", "S", 1, 5, 2), (day, "a", "S", 1, 4, 9), none, none],
             [(day, "a", "S", 1, 5, 2), none], [(day, "a", "S", None, 5, 2), (day, None, "S", 1, 1, 1)]]
    for i, rows in enumerate(loads):
        csv_files.write_csv(spark.createDataFrame(rows, COLUMNS), f"{scratch}/file{i}", compression="gzip")
    times = [(t, f"{scratch}/file{i}") for i, t in enumerate((T1, T2, T3))]
    feed = snapshots.import_snapshots(spark, times, f"{scratch}/feed", schemas.COUNTIES, KEYS)
    found = sorted((r.loaded_at.astimezone(UTC).day, *r[:-1]) for r in feed.filter("date is not null").collect() if r.county)
    assert found == [(1, day, "a", "S", 1, 5, 2), (3, day, "a", "S", None, 5, 2)]
    assert [tuple(r)[:-1] for r in feed.filter("date is null").collect()] == [none] and feed.count() == 4


def test_an_import_shuffles_each_report_once_for_the_feed_and_once_for_the_table(spark, scratch, files, monkeypatch):
    plans, commit = [], versions.commit

    def noted(df, folder, *rest, **named):
        plans.append((folder.rsplit("/", 1)[1], df._jdf.queryExecution().executedPlan().toString().count("Exchange ")))
        return commit(df, folder, *rest, **named)

    monkeypatch.setattr(versions, "commit", noted)
    plan.import_case_csvs(spark, f"{scratch}/root", files)
    assert plans == [("counties_feed", 1), ("counties", 1)]


def test_the_stored_tables_follow_the_files(spark, scratch, files):
    state = spark.createDataFrame([(D(2020, 4, 1), "Texas", 48, 9, None)], "date date, state string, fips bigint, cases bigint, deaths bigint")
    world = spark.createDataFrame([(D(2020, 4, 1), "A", None, 1.5, -2.0, 3, None, 0)], schemas.WORLD)
    csv_files.write_csv(state, f"{scratch}/states")
    csv_files.write_csv(world, f"{scratch}/world")
    root = f"{scratch}/root"
    plan.import_case_csvs(spark, root, files, [(T1, f"{scratch}/states")], f"{scratch}/world", rollup_store=f"{root}/rollup")
    stored = plan.read_stored(spark, f"{root}/counties", schemas.COUNTIES).drop("loaded_at")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(FILES[T3], key=str)
    assert [r.cases for r in plan.read_stored(spark, f"{root}/states", schemas.STATES).collect()] == [9]
    assert plan.read_stored(spark, f"{root}/world", schemas.WORLD).collect() == world.collect()
    assert {(r.state, r.day.day, r.cases) for r in plan.read_rollup(spark, f"{root}/rollup").collect()} == {("Texas", 31, 6), ("Arizona", 31, 6), ("Arizona", 1, 9)}


def reports(*rows):
    return [(D(2020, 4, d), county, "Texas", 1, cases, 0, T1) for d, county, cases in rows]


def test_a_stopped_merge_leaves_the_old_table_and_can_be_repeated(spark, scratch, monkeypatch):
    store = f"{scratch}/counties"
    plan.store_county_table(spark, spark.createDataFrame(reports((1, "a", 1), (1, "b", 2), (2, "a", 3)), schemas.COUNTIES), store)
    before = sorted(plan.read_stored(spark, store, schemas.COUNTIES).collect())
    batch = spark.createDataFrame([(D(2020, 4, 1), "a", "Texas", 1, 10, 0, T2)], schemas.COUNTIES)

    def stops(*args):
        raise OSError("the machine went away")

    with monkeypatch.context() as broken:
        broken.setattr(versions, "publish", stops)
        with pytest.raises(OSError):
            plan.merge_county_reports(spark, store, batch)
    assert sorted(plan.read_stored(spark, store, schemas.COUNTIES).collect()) == before
    assert len(versions.superseded(spark, store, "date")) == 1
    merged = {(r.date.day, r.county, r.cases) for r in plan.merge_county_reports(spark, store, batch).collect()}
    assert merged == {(1, "a", 10), (1, "b", 2), (2, "a", 3)}


def test_emptied_days_disappear_and_other_partitions_stay(spark, scratch):
    store, schema = f"{scratch}/table", schemas.STATE_ROLLUP
    versions.commit(spark.createDataFrame([("s", D(2020, 4, d), d, 0) for d in (1, 2, 3)], schema), store, "day")
    versions.commit(spark.createDataFrame([("s", D(2020, 4, 2), 20, 0)], schema), store, "day", [D(2020, 4, 1), D(2020, 4, 2)])
    assert sorted((r.day.day, r.cases) for r in versions.read_version(spark, store, schema, "day").collect()) == [(2, 20), (3, 3)]
    with pytest.raises(ValueError, match="not to be replaced"):
        versions.commit(spark.createDataFrame([("s", D(2020, 4, 3), 9, 9)], schema), store, "day", [D(2020, 4, 2)])


def test_the_second_of_two_concurrent_commits_is_refused(spark, scratch):
    store = f"{scratch}/table"
    versions.commit(spark.createDataFrame([("s", D(2020, 4, 1), 1, 0)], schemas.STATE_ROLLUP), store, "day")
    with pytest.raises(versions.ConcurrentCommit):
        versions.publish(spark, store, 1, {}, "other")


def test_a_feed_with_one_changed_file_is_rejected(spark, scratch):
    from panelkit.sources.feeds import SchemaMismatch, read_parquet

    feed = f"{scratch}/counties.parquet"
    good = spark.createDataFrame(reports((1, "a", 1), (2, "b", 2), (3, "c", 3)), schemas.COUNTIES).repartition(3)
    good.write.parquet(feed)
    assert read_parquet(spark, feed, schemas.COUNTIES).count() == 3
    good.limit(1).drop("deaths").write.mode("append").parquet(feed)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, feed, schemas.COUNTIES)
