"""Stored tables: staged replacement, touched dates, layouts and named views.

A table is a folder of Parquet files.  Replacing it never exposes a half-written table:
the new contents are written completely to a staging folder next to it, and only then
swapped in with two renames on the cluster file system.  The previous contents are kept
beside the table (``<table>.replaced-<id>``) for rollback; retention is the operator's
choice.  If the write fails, the staging folder this run made is removed and the stored
table is untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging output); never called on caller paths."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as the new contents of the table at ``path``; all or nothing.

    Returns the path where the previous contents were kept ("" when there were none).
    """
    run = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{run}"
    try:
        write_parquet(df, staging, partition_by)
    except Exception:
        _remove_own(spark, staging)
        raise
    kept = ""
    if path_exists(spark, path):
        kept = f"{path.rstrip('/')}.replaced-{run}"
        _rename(spark, path, kept)
    try:
        _rename(spark, staging, path)
    except Exception:
        if kept:
            _rename(spark, kept, path)
        _remove_own(spark, staging)
        raise
    return kept


def touched_dates(batch: DataFrame, date_col: str = "date") -> list[dt.date]:
    """The distinct non-NULL dates of a batch, oldest first.

    Used to prune a date-partitioned table to the partitions a batch rewrites.  A semi-join
    against the batch's dates would not prune the scan (Spark plans no dynamic pruning for
    it), so each merge would read the whole table.  A literal list on the partition column
    prunes partitions when the plan is built, and on an unpartitioned table it turns into
    a Parquet filter that skips row groups.  The distinct runs on the executors; only the
    dates come to the Spark driver, at most one per calendar day whatever the batch size.
    """
    rows = batch.select(date_col).filter(F.col(date_col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def on_dates(date_col: str, dates: Sequence[dt.date]) -> Column:
    """``date_col`` is one of ``dates`` (FALSE for an empty list)."""
    return F.col(date_col).isin(list(dates)) if dates else F.lit(False)


def bucket_of(col: str, buckets: int) -> Column:
    """Hash bucket in ``[0, buckets)`` of a column."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))


def write_laid_out(
    df: DataFrame,
    path: str,
    time_col: str = "date",
    entity_col: str = "county",
    buckets: int = 2,
    mode: str = "errorifexists",
) -> None:
    """Lay a table out by time and by a hash of the entity, sorted for lookups.

    One folder per ``time_col`` value; within it one ``bucket`` folder per hash bucket of
    ``entity_col``, whose files are sorted by time then entity so Parquet min/max
    statistics let a reader skip row groups.  A filter on one date reads one folder.
    Adaptive execution splits a heavy bucket into several sorted files.
    """
    laid = df.withColumn("bucket", bucket_of(entity_col, buckets)).hint("rebalance", time_col, "bucket")
    write_parquet(laid.sortWithinPartitions(time_col, "bucket", entity_col), path, [time_col, "bucket"], mode)


def publish_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the stored table at ``path`` readable by ``name`` in this session."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return spark.table(name)
