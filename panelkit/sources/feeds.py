"""Strict readers for the Parquet feeds.

Every feed is read with its declared schema.  ``strict=True`` first compares the schema of each of
its files (footers only, read by Spark tasks) with the declaration and rejects a feed with a file whose
column names or types differ, so a changed export fails loudly instead of loading NULLs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from panelkit import schemas


class SchemaMismatch(ValueError):
    """A feed's columns or types differ from the declared schema."""


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    if _shape(actual) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: columns {_shape(actual)} differ from the declared {_shape(declared)}"
        )


def file_schemas(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``columns`` (as JSON) of every Parquet file of a feed, from their footers."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            found = []
            for name in names:
                store, at = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", name))
                found.append(from_arrow_schema(pq.read_schema(at, filesystem=store)).json())
            yield pa.RecordBatch.from_pydict({"path": names, "columns": found})

    return files.select("path").mapInArrow(footers, "path string, columns string")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; optionally reject a feed in which any file has another one."""
    if strict:
        kinds = file_schemas(spark, path).groupBy("columns").agg(F.min("path").alias("path"))
        for kind in kinds.toLocalIterator():
            check_schema(T.StructType.fromJson(json.loads(kind["columns"])), schema, kind["path"])
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read feed ``name`` (``counties``, ``states``, ...) from ``folder`` with its declared schema."""
    return read_parquet(spark, feed_path(folder, name), schemas.FEEDS[name], strict=strict)


class Feeds:
    """The feeds of one folder, read on first use and reused within a job."""

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.spark, self.folder, self.strict = spark, folder, strict
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.FEEDS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_feed(self.spark, self.folder, name, strict=self.strict)
        return self._frames[name]
