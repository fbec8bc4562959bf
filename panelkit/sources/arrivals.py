"""A log of arrivals whose small files can be merged while streams read it.

Every delivery is appended as the next numbered batch, and each row keeps its batch number.  The log is a versioned
table (:mod:`panelkit.sources.versions`) with one partition per range of batches; merging writes neighbouring ranges
anew as one and swaps them in by a single step, so readers see every row exactly as often as it arrived, before, during and
after a merge, and a merge that stops halfway changes nothing.

Streams follow batch numbers, not files: :class:`BatchNumbers` is a streaming source whose offset is the number of the last
batch, and a batch's rows are looked up where they now lie.  A stream that stopped before a merge goes on behind it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from panelkit.sources import versions
from panelkit.sources.tables import _fs

RANGE = "batches"  # partition column, such as 3-17
FILE_BYTES = 128 << 20  # ranges are merged up to about this size


def _range(partition: str) -> tuple[int, int]:
    first, last = partition.split("=", 1)[1].split("-")
    return int(first), int(last)


def last_batch(spark: SparkSession, log: str) -> int:
    """The number of the newest batch; 0 for an empty log."""
    return max((_range(p)[1] for p in versions.latest(spark, log)[1]), default=0)


def append(rows: DataFrame, log: str) -> int:
    """Add a delivery to the log as its next batch and return the batch's number.  A delivery without rows adds no batch."""
    number = last_batch(rows.sparkSession, log) + 1
    name = f"{number}-{number}"
    versions.commit(rows.select("*", F.lit(number).cast("long").alias("batch"), F.lit(name).alias(RANGE)), log, RANGE, [name], beside_others=True)
    return number


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField(RANGE, T.StringType())])


def read_batches(spark: SparkSession, log: str, schema: T.StructType, after: int = 0, until: int | None = None) -> DataFrame:
    """The rows of all batches, or of those numbered above ``after`` up to ``until``; only files that hold these are read."""
    ranges = [_range(p) for p in versions.latest(spark, log)[1]]
    last = max((r[1] for r in ranges), default=0) if until is None else until
    wanted = [f"{a}-{b}" for a, b in ranges if b > after and a <= last]
    rows = versions.read_version(spark, log, _with_batch(schema), RANGE, wanted)
    return rows.filter((F.col("batch") > after) & (F.col("batch") <= last)).select(*schema.fieldNames())


def _groups(spark: SparkSession, log: str, size: int) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring ranges that together hold at most about ``size`` bytes, where there are two or more."""
    store, group, held = log.rstrip("/"), [], 0
    for name, run in sorted(versions.latest(spark, log)[1].items(), key=lambda item: _range(item[0])):
        files, path = _fs(spark, f"{store}/{name}/version={run}")
        length = files.getContentSummary(path).getLength()
        if group and held + length > size:
            if len(group) > 1:
                yield group
            group, held = [], 0
        group.append(_range(name))
        held += length
    if len(group) > 1:
        yield group


def merge_batches(spark: SparkSession, log: str, schema: T.StructType, size: int = FILE_BYTES) -> int:
    """Merge neighbouring small batches into files of about ``size`` bytes; return how many ranges were merged.

    One job writes all of them and one step puts them in place.  Batches that arrive meanwhile stay as they are, and two merges at once
    can't both succeed.  A range that has reached its size is not written again.
    """
    moves = [(f"{a}-{b}", f"{group[0][0]}-{group[-1][1]}") for group in _groups(spark, log, size) for a, b in group]
    if moves:
        old = [name for name, _ in moves]
        # One row per merged range, as many as the table's pointer holds.
        targets = F.broadcast(spark.createDataFrame(moves, f"{RANGE} string, target string"))
        rows = versions.read_version(spark, log, _with_batch(schema), RANGE, old).join(targets, RANGE)
        merged = rows.drop(RANGE).withColumnRenamed("target", RANGE).hint("rebalance", RANGE)
        versions.commit(merged, log, RANGE, old, beside_others=True)
    return len(moves)


class BatchNumbers(DataSource):
    """Streaming source ``arrival_batches``: the numbers of the batches of the log at ``path``, as they arrive."""

    @classmethod
    def name(cls) -> str:
        return "arrival_batches"

    def schema(self) -> str:
        return "batch bigint"

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return _Numbers(self.options["path"])


class _Numbers(DataSourceStreamReader):
    """Reads the log's newest pointer by Arrow's file systems, as sources run in a process without a Spark session.

    So a log that streams follow must lie in a store that Arrow knows, such as HDFS, S3 or a shared disk.
    """

    def __init__(self, log: str):
        self.log = log

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        store, root = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", self.log.rstrip("/")))
        files = store.get_file_info(fs.FileSelector(f"{root}/{versions.POINTERS}", allow_not_found=True))
        pointers = [f.path for f in files if f.base_name.isdigit()]
        if not pointers:
            return {"batch": 0}
        with store.open_input_stream(max(pointers)) as newest:
            return {"batch": max((_range(p)[1] for p in json.loads(newest.read())), default=0)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["batch"], end["batch"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple[int]]:
        after, until = partition.value
        return ((number,) for number in range(after + 1, until + 1))
