"""The streamed county tables against the batch results, with long gaps, late rows, corrections and repeated batches."""

import datetime as dt

import pytest

from panelkit import schemas
from panelkit.plans.counties import county_new_cases, states_from_counties
from panelkit.sources import versions
from panelkit.streaming.county_store import CountyStore, absorb, start_county_stream

BOTH = ("rollup", "increments")


def day(n):
    return dt.date(2020, 3, 1) + dt.timedelta(days=n)


def arrivals(spark, loaded, *rows):
    made = [(day(d), county, "S", 1, cases, deaths, dt.datetime(2021, 1, loaded)) for d, county, cases, deaths in rows]
    return spark.createDataFrame(made, schemas.COUNTIES)


@pytest.fixture
def batches(spark):
    return [
        arrivals(spark, 1, *((d, c, 10 * d, d) for d in (0, 1, 2, 200) for c in "abc"), (0, "silent", 5, None)),
        arrivals(spark, 2, (100, "silent", 9, 1), (201, "a", 3000, 9), (201, "new", 1, 0)),
        arrivals(spark, 3, (1, "b", 7, 0), (50, "c", 600, 3), (-9, "silent", 1, 0), (1, "b", 7, 0)),
    ]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def check(spark, store, seen):
    assert rows(store.read_increments(spark)) == rows(county_new_cases(seen))
    assert rows(store.read_rollup(spark)) == rows(states_from_counties(seen))


def test_every_batch_leaves_what_a_rebuild_gives(spark, scratch, batches):
    store, seen = CountyStore(scratch), None
    for batch in batches:
        seen = batch if seen is None else seen.union(batch)
        for _ in range(2):  # a batch that was cut short comes again
            absorb(spark, store, batch, BOTH)
        check(spark, store, seen)


def test_a_late_row_rewrites_its_own_date_and_the_next_report(spark, scratch, batches):
    store = CountyStore(scratch)
    absorb(spark, store, batches[0], BOTH)
    before = versions.latest(spark, store.increments)[1]
    absorb(spark, store, arrivals(spark, 4, (30, "a", 25, 2)), BOTH)
    after = versions.latest(spark, store.increments)[1]
    assert {name for name in after if after[name] != before.get(name)} == {f"date={day(30)}", f"date={day(200)}"}


def test_a_batch_cut_short_is_made_good_by_repeating_it(spark, scratch, batches, monkeypatch):
    store, publish = CountyStore(scratch), versions.publish
    absorb(spark, store, batches[0], BOTH)
    for stop in range(4):
        calls = iter(range(9))

        def stops(*args, calls=calls, stop=stop):
            if next(calls) == stop:
                raise OSError("the machine went away")
            publish(*args)

        with monkeypatch.context() as broken:
            broken.setattr(versions, "publish", stops)
            with pytest.raises(OSError):
                absorb(spark, store, batches[2], BOTH)
    absorb(spark, store, batches[2], BOTH)
    check(spark, store, batches[0].union(batches[2]))


def test_a_restarted_stream_goes_on_where_it_stopped(spark, scratch, batches):
    source, seen = f"{scratch}/source", None
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(source)
        start_county_stream(spark, source, f"{scratch}/store", f"{scratch}/progress", BOTH).awaitTermination()
        seen = batch if seen is None else seen.union(batch)
    check(spark, CountyStore(f"{scratch}/store"), seen)


def test_all_files_present_make_one_micro_batch(spark, scratch, batches):
    """Many small files of one delivery must not rewrite its dates again and again."""
    for batch in batches:
        batch.repartition(3).write.mode("append").parquet(f"{scratch}/source")
    start_county_stream(spark, f"{scratch}/source", f"{scratch}/store", f"{scratch}/progress", BOTH).awaitTermination()
    store = CountyStore(f"{scratch}/store")
    assert [versions.latest(spark, table)[0] for table in (store.current, store.rollup, store.increments)] == [1, 1, 1]
    check(spark, store, batches[0].union(batches[1]).union(batches[2]))


def test_a_batch_finds_predecessors_without_joining_reports(spark, scratch, batches, monkeypatch):
    """One pass over the series gives the increments, so no table of reports is shuffled once for each side of a join."""
    store, plans, commit = CountyStore(scratch), {}, versions.commit

    def noted(df, folder, *rest, **named):
        plans[folder] = df._jdf.queryExecution().executedPlan().toString()
        return commit(df, folder, *rest, **named)

    monkeypatch.setattr(versions, "commit", noted)
    absorb(spark, store, batches[0], BOTH)
    absorb(spark, store, batches[1], BOTH)
    assert "Window" in plans[store.increments] and "Join" not in plans[store.increments]
