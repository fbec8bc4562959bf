"""Stable sharding by jump consistent hashing, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.texts import read_table
from panelkit.session import scratch_root

ROW_OVERHEAD_BYTES = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key`` by jump consistent hashing.

    Starting from shard 0, a key jumps to ever higher shards; each jump is drawn from a hash
    of the key and its present shard, and the last one below ``shards`` counts.  With one more shard a key
    either stays or moves to the new shard.  A NULL key is a key like any other.
    """
    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + F.lit(1)
        target = F.floor((state["next"] + F.lit(1)) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), target.alias("next"))
        ).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"].cast("int"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: its shard, its slot in the shard and its shard after adding one more.

    Slots count from 0 without gaps in each shard.  Every task numbers its own rows, sorted by shard;
    the rows of a shard in earlier tasks are then added from one count per task and shard.
    So no shard is ever gathered in one task, however many rows share a key.  A NULL text has no bytes.
    """
    scratch_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    # The numbering below is read twice, so it is fixed in the shared folder first.
    rows = rows.sortWithinPartitions("shard").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    parts = rows.groupBy("shard", "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return rows.join(parts.drop("_n"), ["shard", "_task"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("_before") + F.col("_row") - F.col("_first")).alias("slot"), "grown_shard",
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Spread all documents over ``shards`` stable shards."""
    return shard_documents(read_table(spark, folder, "documents"), shards)
