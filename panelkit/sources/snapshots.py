"""Full CSV snapshots, turned into an arrival feed.

A publisher replaces its case files every day and says neither what changed nor when.  Each snapshot is
compared with what was known before it, and only its new and changed reports are added, stamped with
the snapshot's time.  So the feed, read as of that time, equals the file.

The feed is a versioned table with one partition per snapshot: a file with a malformed row adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.current import ARRIVAL_ORDER, last_of_each
from panelkit.sources import csv_files, versions

ARRIVAL = "loaded_at"
PARTITION = "snapshot"  # seconds since 1970, as a folder name needs no escaping


def changed_reports(known: DataFrame, snapshots: Sequence[tuple[dt.datetime, DataFrame]], keys: Sequence[str]) -> DataFrame:
    """The reports that are new in a snapshot or differ from what was known before it, with its time as their arrival time.

    ``known`` holds arrivals, ``snapshots`` come with the times they were taken at; the first of ``keys`` is the date.  All reports
    of a place are put in order of date and time, and one counts if it differs from the one before it.  So each row is shuffled
    once, however many snapshots there are; a series is bounded by the calendar and their number.  Values are compared with NULL equal to NULL, and so
    are keys.  A key that stands in a snapshot several times counts once, with its largest values.  A key that a snapshot no
    longer has keeps its last report.
    """
    date, *place = keys
    names = [c for c in known.columns if c != ARRIVAL]
    values = sorted((c for c in names if c not in keys), key=lambda c: ARRIVAL_ORDER.index(c) if c in ARRIVAL_ORDER else len(ARRIVAL_ORDER))
    rows = known.select(*names, ARRIVAL, F.lit(False).alias("new"))
    for taken_at, snapshot in snapshots:
        rows = rows.unionByName(snapshot.select(*names, F.lit(taken_at).cast("timestamp").alias(ARRIVAL), F.lit(True).alias("new")))
    report = F.struct(date, ARRIVAL, "new", F.struct(*values).alias("is"))
    series = rows.repartition(*place).groupBy(*place).agg(F.sort_array(F.collect_list(report)).alias("all"))
    once = series.select(*place, last_of_each("all", date, ARRIVAL, "new").alias("once"))

    def changes(report: Column, i: Column) -> Column:
        before = F.get("once", i - 1)
        return report.new & ((i == 0) | ~before[date].eqNullSafe(report[date]) | ~before["is"].eqNullSafe(report["is"]))

    return once.select(*place, F.inline(F.filter("once", changes))).select(*place, date, ARRIVAL, "is.*").select(*names, ARRIVAL)


def read_arrivals(spark: SparkSession, feed: str, schema: T.StructType) -> DataFrame:
    """All arrivals that the feed at ``feed`` holds."""
    return versions.read_version(spark, feed, schema, PARTITION)


def import_snapshot(spark: SparkSession, path: str, taken_at: dt.datetime, feed: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Add what the CSV file at ``path``, taken at ``taken_at``, changes to the feed at ``feed``; see :func:`import_snapshots`."""
    return import_snapshots(spark, [(taken_at, path)], feed, schema, keys)


def import_snapshots(spark: SparkSession, files: Sequence[tuple[dt.datetime, str]], feed: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Add what CSV files, given with the times they were taken at, change to the feed at ``feed``; return the feed.

    ``schema`` is that of the feed; the files have the same columns but the arrival time.  Every field is parsed while the changes
    are written, and a malformed row rejects its file and those after it; the feed gains the ones before.  Loading a file again adds
    nothing.  Snapshots must come in the order of their times: an earlier one than the feed's latest may only repeat what is known.
    """
    columns, files = T.StructType([f for f in schema if f.name != ARRIVAL]), sorted(files)
    _, loaded = versions.latest(spark, feed)
    newest, fresh = max((int(name.split("=")[1]) for name in loaded), default=None), {}

    def read(taken_at: dt.datetime, path: str) -> tuple[dt.datetime, DataFrame]:
        return taken_at, csv_files.read_csv(spark, path, columns, multi_line=False)

    for i, (taken_at, path) in enumerate(files):
        stamp = int(taken_at.timestamp())
        if stamp in fresh:  # the second file of one time may only repeat the first, which must be loaded for that
            import_snapshots(spark, files[:i], feed, schema, keys)
            return import_snapshots(spark, files[i:], feed, schema, keys)
        if newest is None or stamp > newest:
            fresh[stamp] = taken_at, path
        elif not changed_reports(read_arrivals(spark, feed, schema), [read(taken_at, path)], keys).isEmpty():
            raise ValueError(f"{path}: taken at {taken_at}, but the feed already holds a snapshot of that time or later with other values")
    if fresh:
        changes = changed_reports(read_arrivals(spark, feed, schema), [read(*file) for file in fresh.values()], keys)
        try:
            versions.commit(changes.withColumn(PARTITION, F.unix_timestamp(ARRIVAL)), feed, PARTITION, list(fresh))
        except versions.ConcurrentCommit:
            raise
        except Exception:
            if len(fresh) == 1:
                raise
            for file in fresh.values():  # one by one, so that those before a malformed one are kept
                import_snapshots(spark, [file], feed, schema, keys)
    return read_arrivals(spark, feed, schema)
