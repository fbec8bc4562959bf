"""Reshaping: recent-days cross-tabs, top-k and labelled unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import DateLike, as_date, days_before
from panelkit.operators.filters import in_range
from panelkit.session import scratch_root


def recent_crosstab(
    df: DataFrame,
    row_cols: Sequence[str],
    value: str,
    as_of: DateLike,
    days: int = 10,
    date_col: str = "date",
    prefix: str = "c",
) -> DataFrame:
    """One row per ``row_cols`` with columns ``c0 .. c<days>``: ``ck`` is ``value`` on ``as_of - k``.

    Only rows dated ``as_of - days`` to ``as_of`` count, a plain range that reaches the scan; an entity with none has no row and a
    missing cell is NULL.  The columns are fixed by ``days``, so no pass over the data is
    needed to find them, and the reshape is one hash aggregation (partial on the map side)
    of conditional ``max`` per cell.  A cell that would hold two values fails the query
    rather than silently picking one.
    """
    offset = F.datediff(as_date(as_of), F.col(date_col))
    recent = df.filter(in_range(date_col, days_before(as_of, days), as_of)).select(*row_cols, offset.alias("_k"), F.col(value).alias("_v"))
    cells = []
    for k in range(days + 1):
        hit = F.col("_k") == k
        n = F.count(F.when(hit, F.lit(1)))
        cells.append(
            F.when(n > 1, F.raise_error(F.lit(f"cross-tab cell {prefix}{k} holds more than one value")))
            .otherwise(F.max(F.when(hit, F.col("_v"))))
            .cast(df.schema[value].dataType)
            .alias(f"{prefix}{k}")
        )
    return recent.groupBy(*row_cols).agg(*cells)


def newest_cell_order(df: DataFrame, days: int = 10, prefix: str = "c", ascending: bool = True) -> list[Column]:
    """Sort keys that order cross-tab rows by their newest filled cell, then that cell's value.

    Rows whose newest report is more recent come first; within one newest date the value
    sorts ascending (NULL last) or descending (NULL first).
    """
    newest_k = F.coalesce(*[F.when(F.col(f"{prefix}{k}").isNotNull(), F.lit(k)) for k in range(days + 1)])
    newest_v = F.coalesce(*[F.col(f"{prefix}{k}") for k in range(days + 1)])
    value_order = newest_v.asc_nulls_last() if ascending else newest_v.desc_nulls_first()
    return [newest_k.asc_nulls_last(), value_order]


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` (which should be total), with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows); the rank is
    numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered(df: DataFrame, order: Sequence[Column], column: str = "rank") -> DataFrame:
    """Every row with its 1-based place in ``order`` (which should be total).

    Spark sorts into ranges, one a task, and each range starts where the sizes of those before it end; no task sees all rows.
    The sorted rows are checkpointed, so that both steps see the same ranges.
    """
    scratch_root(df.sparkSession)
    at = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = at.groupBy("_range").agg(F.count("*").alias("_size")).select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return at.join(F.broadcast(starts), "_range").withColumn(column, place).drop("_at", "_range", "_start")


def union_labelled(parts: Sequence[tuple[str, DataFrame]], label_col: str) -> DataFrame:
    """Stack results, each with a constant label column; duplicates are kept."""
    labelled = [df.withColumn(label_col, F.lit(label)) for label, df in parts]
    out = labelled[0]
    for other in labelled[1:]:
        out = out.unionByName(other)
    return out
