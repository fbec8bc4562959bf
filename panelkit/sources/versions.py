"""Versioned tables: a pointer names the partitions that count, so a change appears whole or not at all.

A table is a folder with one folder per partition value.  Every commit writes new folders below those,
named after itself, and then a pointer: a small file under ``_versions`` that maps each partition of the
table to the commit that holds its rows.  The pointer appears by a single rename.  A run that stops
before that leaves the table as it was, and running it again gives the same table.  Readers that
planned their scan keep their version, as no commit touches the files of another.

Pointers hold an entry per partition, so partition by date or by load, not by entity.  Files of earlier
versions stay for readers and for going back; :func:`superseded` lists what may be removed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.tables import _fs, path_exists

POINTERS = "_versions"
EMPTY = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of NULL


class ConcurrentCommit(RuntimeError):
    """Another run published a version since this one read the table."""


def _names(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, below its first wildcard's folder."""
    fs, path = _fs(spark, pattern)
    return [str(status.getPath()) for status in fs.globStatus(path) or []]


def latest(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """The number of the newest version (0: none) and the commit of each partition folder."""
    found = [int(p.rsplit("/", 1)[1]) for p in _names(spark, f"{store}/{POINTERS}/[0-9]*") if p.rsplit("/", 1)[1].isdigit()]
    if not found:
        return 0, {}
    fs, path = _fs(spark, f"{store}/{POINTERS}/{max(found):010d}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(found), json.loads(text)


def publish(spark: SparkSession, store: str, number: int, partitions: dict[str, str], run: str) -> None:
    """Make ``partitions`` the version ``number`` of what ``store`` holds, by one rename; refuse if that version exists."""
    fs, draft = _fs(spark, f"{store}/{POINTERS}/.{run}-{number}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(partitions, sort_keys=True).encode()))
    finally:
        out.close()
    _, final = _fs(spark, f"{store}/{POINTERS}/{number:010d}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise ConcurrentCommit(f"{store}: version {number} was published by another run")


def folder_of(column: str, value) -> str:
    """The folder of a partition value that needs no escaping, such as a date or a number."""
    return f"{column}={EMPTY if value is None else value}"


def commit(df: DataFrame, store: str, column: str, replaced: Iterable | None = None, beside_others: bool = False) -> int:
    """Write ``df``, partitioned by ``column``, as part of the table's next version; return its number.

    ``replaced`` lists the values whose rows ``df`` replaces: those without a row in ``df`` disappear, all others
    keep their rows.  Without it, ``df`` is the whole new table.  ``df`` may read the table itself.  With ``beside_others``, runs
    that changed other partitions meanwhile are no conflict; use it where ``df`` depends on the replaced ones alone.
    """
    spark, store, run = df.sparkSession, store.rstrip("/"), uuid.uuid4().hex[:12]
    number, partitions = latest(spark, store)
    if not number and _names(spark, f"{store}/{{*.parquet,{column}=*/*.parquet}}"):
        raise ValueError(f"{store} holds a table without versions; store into another folder")
    df.withColumn("version", F.lit(run)).write.mode("append").partitionBy(column, "version").parquet(store)
    written = [p.rsplit("/", 2)[1] for p in _names(spark, f"{store}/{column}=*/version={run}")]
    gone = set(partitions) if replaced is None else {folder_of(column, v) for v in replaced}
    if clash := (set(partitions) - gone) & set(written):
        raise ValueError(f"{store}: rows for partitions that were not to be replaced: {sorted(clash)[:5]}")
    while True:
        kept = {name: own for name, own in partitions.items() if name not in gone}
        try:
            publish(spark, store, number + 1, kept | dict.fromkeys(written, run), run)
            return number + 1
        except ConcurrentCommit:
            number, now = latest(spark, store)
            if not beside_others or any(now.get(name) != partitions.get(name) for name in gone | set(written)):
                raise
            partitions = now


def is_versioned(spark: SparkSession, store: str) -> bool:
    return path_exists(spark, f"{store.rstrip('/')}/{POINTERS}")


def read_version(spark: SparkSession, store: str, schema: T.StructType, column: str, only: Iterable | None = None) -> DataFrame:
    """The table's newest version; with ``only``, just the partitions of these values, so that no others are even listed."""
    store = store.rstrip("/")
    _, partitions = latest(spark, store)
    wanted = partitions if only is None else [name for v in only if (name := folder_of(column, v)) in partitions]
    paths = [f"{store}/{name}/version={partitions[name]}" for name in sorted(wanted)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", store).parquet(*paths).select(*schema.fieldNames())


def superseded(spark: SparkSession, store: str, column: str) -> list[str]:
    """Folders that the newest version does not use: those of earlier versions and of runs that stopped."""
    store = store.rstrip("/")
    _, partitions = latest(spark, store)
    used = {f"{name}/version={run}" for name, run in partitions.items()}
    return sorted(p for p in _names(spark, f"{store}/{column}=*/version=*") if "/".join(p.rsplit("/", 2)[1:]) not in used)
