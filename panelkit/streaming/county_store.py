"""Streaming maintenance of the state rollup and the county increments.

County report files land in a source folder.  A Structured Streaming query reads them
with the declared schema and hands each micro-batch to ``foreachBatch``, which

1. merges the batch into the current table: of the dates it touches, each (state, county) keeps its
   newest arrival,
2. brings the derived tables up to date: the per-state rollup of the touched dates, or the increments of the touched
   reports and of each one's next report.

All tables are versioned (:mod:`panelkit.sources.versions`), so a batch changes each of them in one step.  Merging
a batch again gives the same tables; so a batch that was cut short is simply repeated.

The source checkpoint records which files were processed, so a restarted query resumes
without counting a file twice.  There is no watermark: a late row for any past date is
applied, as the feed has no lateness limit.  The work per batch is bounded by the dates
it touches, whatever arrived for them before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit import schemas
from panelkit.operators.series import with_increments
from panelkit.plans.counties import state_totals
from panelkit.plans.tables import merge_county_reports, read_rollup
from panelkit.session import scratch_root
from panelkit.sources import arrivals, tables, versions

COUNTY = ["state", "county"]
INDEX_BUCKETS = 64  # parts of the index of report dates; a batch rewrites those that hold its counties


class CountyStore:
    """Folders of one streaming deployment: current table, derived tables and the index of report dates."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.current = f"{root}/current"
        self.rollup = f"{root}/state_rollup"
        self.increments = f"{root}/county_increments"
        self.report_dates = f"{root}/report_dates"

    def read_current(self, spark: SparkSession, only: list[dt.date] | None = None) -> DataFrame:
        return versions.read_version(spark, self.current, schemas.COUNTIES, "date", only)

    def read_rollup(self, spark: SparkSession) -> DataFrame:
        return read_rollup(spark, self.rollup)

    def read_increments(self, spark: SparkSession, only: list[dt.date] | None = None) -> DataFrame:
        return versions.read_version(spark, self.increments, schemas.COUNTY_INCREMENTS, "date", only)


def refresh_rollup(spark: SparkSession, store: CountyStore, dates: list[dt.date]) -> None:
    """Rewrite the rollup days the batch touched from the refreshed current table."""
    rollup = state_totals(store.read_current(spark, dates)).hint("rebalance", "day")
    versions.commit(rollup, store.rollup, "day", dates)


def touched_reports(spark: SparkSession, store: CountyStore, batch: DataFrame) -> DataFrame:
    """``state``, ``county``, ``date`` and ``previous`` of each report whose increment a batch changes.

    These are the batch's own reports and the next report of each.  An index holds the dates of every county's reports, one
    row a county, which the calendar bounds; it takes in the batch's dates first.  So neighbours are found however
    long a county was silent, without a search through older reports.
    """
    bucket = F.pmod(F.xxhash64(*COUNTY), F.lit(INDEX_BUCKETS)).alias("bucket")
    new = batch.groupBy(*COUNTY).agg(F.collect_set("date").alias("new")).select(*COUNTY, bucket, "new")
    buckets = [r[0] for r in new.select("bucket").distinct().collect()]
    known = versions.read_version(spark, store.report_dates, schemas.REPORT_DATES, "bucket", buckets)
    none = F.array().cast("array<date>")
    both = known.select(*COUNTY, "bucket", "dates", none.alias("new")).unionByName(new.select(*COUNTY, "bucket", none.alias("dates"), "new"))
    merged = both.groupBy(*COUNTY, "bucket").agg(F.flatten(F.collect_list("dates")).alias("dates"), F.flatten(F.collect_list("new")).alias("new"))
    merged = merged.withColumn("dates", F.array_sort(F.array_union("dates", "new"))).checkpoint()
    versions.commit(merged.drop("new").hint("rebalance", "bucket"), store.report_dates, "bucket", buckets)
    dates = F.transform("dates", lambda date, i: F.struct(date.alias("date"), F.when(i > 0, F.get("dates", i - 1)).alias("previous")))
    return merged.filter(F.size("new") > 0).select(*COUNTY, "new", F.inline(dates)).filter(
        F.array_contains("new", F.col("date")) | F.coalesce(F.array_contains("new", F.col("previous")), F.lit(False))
    ).drop("new")


def refresh_increments(spark: SparkSession, store: CountyStore, batch: DataFrame) -> list[dt.date]:
    """Rewrite the dates on which a batch changes an increment; return these dates.

    Besides them, only the dates of the reports before theirs are read.  So each report read stands behind its true predecessor,
    and one pass over the counties' series gives all increments of these dates.
    """
    dates = tables.touched_dates(touched_reports(spark, store, batch))
    index = versions.read_version(spark, store.report_dates, schemas.REPORT_DATES, "bucket")
    steps = F.transform("dates", lambda date, i: F.struct(date.alias("date"), F.when(i > 0, F.get("dates", i - 1)).alias("previous")))
    before = tables.touched_dates(index.select(F.inline(steps)).filter(tables.on_dates("date", dates)), "previous")
    reports = store.read_current(spark, sorted({*dates, *before})).select("date", *COUNTY, "fips", "cases", "deaths")
    fresh = with_increments(reports, {"new_cases": "cases", "new_deaths": "deaths"}, COUNTY).filter(tables.on_dates("date", dates))
    versions.commit(fresh.drop("cases", "deaths").hint("rebalance", "date"), store.increments, "date", dates)
    return dates


def absorb(spark: SparkSession, store: CountyStore, batch: DataFrame, outputs: tuple[str, ...]) -> None:
    """Bring the current table and the ``outputs`` up to date with a batch of arrivals."""
    merge_county_reports(spark, store.current, batch)
    if "rollup" in outputs:
        refresh_rollup(spark, store, tables.touched_dates(batch))
    if "increments" in outputs:
        refresh_increments(spark, store, batch)


def start_county_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    outputs: tuple[str, ...] = ("rollup",),
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming query that keeps ``outputs`` ("rollup", "increments") current from a folder of files.

    ``available_now`` processes every file present and stops (a scheduled run); otherwise
    the query keeps polling the source folder.  All files present make one micro-batch, as each one rewrites the dates it
    touches: many small ones would write the same dates again and again.  ``files_per_batch`` limits it where that is wanted.
    """
    reader = spark.readStream.schema(schemas.COUNTIES)
    stream = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)
    return _start(stream, lambda batch: batch, store_root, checkpoint, outputs, available_now)


def start_arrival_stream(
    spark: SparkSession,
    log: str,
    store_root: str,
    checkpoint: str,
    outputs: tuple[str, ...] = ("rollup",),
    available_now: bool = True,
) -> StreamingQuery:
    """Like :func:`start_county_stream`, from a log of arrivals (:mod:`panelkit.sources.arrivals`) whose files may be merged at any time."""
    spark.dataSource.register(arrivals.BatchNumbers)

    def rows(numbers: DataFrame) -> DataFrame:
        first, last = numbers.agg(F.min("batch"), F.max("batch")).first()
        return arrivals.read_batches(spark, log, schemas.COUNTIES, (first or 1) - 1, last or 0)

    return _start(spark.readStream.format("arrival_batches").load(log), rows, store_root, checkpoint, outputs, available_now)


def _start(stream: DataFrame, rows: Callable[[DataFrame], DataFrame], store_root: str, checkpoint: str, outputs: tuple[str, ...],
           available_now: bool) -> StreamingQuery:
    """Absorb the county reports that ``rows`` finds for each micro-batch."""
    spark, store = stream.sparkSession, CountyStore(store_root)
    scratch_root(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = rows(batch).persist()
        try:
            if not batch.isEmpty():
                absorb(spark, store, batch, outputs)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
