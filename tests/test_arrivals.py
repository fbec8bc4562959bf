"""The log of arrivals: merging its files changes no row, whatever else happens meanwhile."""

import datetime as dt
from pathlib import Path

import pytest

from panelkit import schemas
from panelkit.plans.counties import states_from_counties
from panelkit.sources import arrivals, versions
from panelkit.streaming.county_store import CountyStore, start_arrival_stream


def delivery(spark, n):
    """A new day, a correction of the first day, and a row that comes twice."""
    made = [
        (dt.date(2020, 3, n), "a", "S", 1, 10 * n, None), (dt.date(2020, 3, 1), "b", "S", None, n, 0),
        (dt.date(2020, 3, n), " ", "T, \"U\"", 3, n, 1), (dt.date(2020, 3, n), " ", "T, \"U\"", 3, n, 1),
    ]
    return spark.createDataFrame([(*row, dt.datetime(2021, 1, n)) for row in made], schemas.COUNTIES)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def expected(spark, *numbers):
    return sorted((tuple(r) for n in numbers for r in delivery(spark, n).collect()), key=str)


def read(spark, log, *span):
    return rows(arrivals.read_batches(spark, log, schemas.COUNTIES, *span))


def files(spark, log):
    return len(arrivals.read_batches(spark, log, schemas.COUNTIES).inputFiles())


def test_merging_keeps_every_row_as_often_as_it_came(spark, scratch):
    assert read(spark, scratch) == [] and arrivals.merge_batches(spark, scratch, schemas.COUNTIES) == 0
    assert [arrivals.append(delivery(spark, n), scratch) for n in range(1, 6)] == [1, 2, 3, 4, 5]
    before, planned = files(spark, scratch), arrivals.read_batches(spark, scratch, schemas.COUNTIES)
    assert arrivals.merge_batches(spark, scratch, schemas.COUNTIES) == 5
    assert files(spark, scratch) == 1 < before
    assert read(spark, scratch) == rows(planned) == expected(spark, 1, 2, 3, 4, 5)
    assert read(spark, scratch, 1, 3) == expected(spark, 2, 3)
    assert arrivals.merge_batches(spark, scratch, schemas.COUNTIES) == 0
    assert arrivals.append(delivery(spark, 6), scratch) == 6
    assert arrivals.append(delivery(spark, 7).limit(0), scratch) == 7 == arrivals.append(delivery(spark, 7), scratch)
    assert read(spark, scratch, 5) == expected(spark, 6, 7)


def test_ranges_of_full_size_are_left_alone(spark, scratch):
    for n in range(1, 5):
        arrivals.append(delivery(spark, n).coalesce(1), scratch)
    assert arrivals.merge_batches(spark, scratch, schemas.COUNTIES, size=1) == 0
    one = max(f.stat().st_size for f in Path(scratch).rglob("*.parquet"))
    assert arrivals.merge_batches(spark, scratch, schemas.COUNTIES, size=int(2.5 * one)) == 4
    assert set(versions.latest(spark, scratch)[1]) == {"batches=1-2", "batches=3-4"}


def test_a_delivery_during_a_merge_is_kept_and_a_stopped_merge_changes_nothing(spark, scratch, monkeypatch):
    for n in (1, 2):
        arrivals.append(delivery(spark, n), scratch)
    publish = versions.publish

    def stops(*args):
        raise OSError("the machine went away")

    def late(*args):
        monkeypatch.setattr(versions, "publish", publish)
        arrivals.append(delivery(spark, 3), scratch)
        publish(*args)

    monkeypatch.setattr(versions, "publish", stops)
    with pytest.raises(OSError):
        arrivals.merge_batches(spark, scratch, schemas.COUNTIES)
    assert read(spark, scratch) == expected(spark, 1, 2)
    monkeypatch.setattr(versions, "publish", late)
    arrivals.merge_batches(spark, scratch, schemas.COUNTIES)
    assert set(versions.latest(spark, scratch)[1]) == {"batches=1-2", "batches=3-3"}
    assert read(spark, scratch) == expected(spark, 1, 2, 3)


def test_two_merges_at_once_do_not_double_rows(spark, scratch, monkeypatch):
    for n in (1, 2):
        arrivals.append(delivery(spark, n), scratch)
    publish = versions.publish

    def other(*args):
        monkeypatch.setattr(versions, "publish", publish)
        arrivals.merge_batches(spark, scratch, schemas.COUNTIES)
        publish(*args)

    monkeypatch.setattr(versions, "publish", other)
    with pytest.raises(versions.ConcurrentCommit):
        arrivals.merge_batches(spark, scratch, schemas.COUNTIES)
    assert read(spark, scratch) == expected(spark, 1, 2)


def test_a_stream_goes_on_behind_a_merge(spark, scratch, monkeypatch):
    log, store = f"{scratch}/log", CountyStore(f"{scratch}/store")
    seen = []

    def follow():
        read_batches = arrivals.read_batches
        with monkeypatch.context() as noted:
            noted.setattr(arrivals, "read_batches", lambda *args: seen.append(args[3:]) or read_batches(*args))
            start_arrival_stream(spark, log, f"{scratch}/store", f"{scratch}/progress").awaitTermination()

    for n in (1, 2):
        arrivals.append(delivery(spark, n), log)
    follow()
    for n in (3, 4):
        arrivals.append(delivery(spark, n), log)
    arrivals.merge_batches(spark, log, schemas.COUNTIES)
    follow()
    follow()
    assert [span for span in seen if span[1]] == [(0, 2), (2, 4)]
    assert rows(store.read_rollup(spark)) == rows(states_from_counties(arrivals.read_batches(spark, log, schemas.COUNTIES)))
