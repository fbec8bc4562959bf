"""Reload every stored table from its source in one run, all or nothing.

All tables of a run are written into a release folder of their own.  A pointer then names it as the current
release, in one step: readers see all tables old or all new, and a run that fails or stops leaves the
release before it.  Any session reads a table by name through :func:`read_released`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.operators.current import current_county_reports, current_state_reports
from panelkit.plans.counties import state_totals
from panelkit.plans.tables import define_county_views
from panelkit.sources import tables, versions
from panelkit.sources.cleaning import typed_elections, typed_gdp
from panelkit.sources.feeds import feed_path, read_parquet

# Each stored table: its source feed, how its rows follow from the feed, its schema, and the date it is split by.
TABLES: dict[str, tuple[str, Callable[[DataFrame], DataFrame], object, str | None]] = {
    "counties": ("counties", current_county_reports, schemas.COUNTIES, "date"),
    "states": ("states", current_state_reports, schemas.STATES, "date"),
    "world": ("world", DataFrame.distinct, schemas.WORLD, None),
    "world_static_data": ("world_static_data", DataFrame.distinct, schemas.CITIES, None),
    "elections": ("elections", typed_elections, schemas.ELECTIONS, None),
    "gdp": ("gdp", typed_gdp, schemas.GDP, None),
    "employment": ("employment", DataFrame.distinct, schemas.EMPLOYMENT, None),
    "population": ("population", lambda rows: rows, schemas.POPULATION, None),
    "state_rollup": ("counties", state_totals, schemas.STATE_ROLLUP, "day"),
}


def _read(spark: SparkSession, root: str, release: str, name: str) -> DataFrame:
    schema = TABLES[name][2]
    return spark.read.schema(schema).parquet(f"{root}/{release}/{name}").select(*schema.fieldNames())


def read_released(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the current release below ``root``."""
    number, release = versions.latest(spark, root.rstrip("/"))
    if not number:
        raise FileNotFoundError(f"{root}: nothing has been released yet")
    return _read(spark, root.rstrip("/"), release["release"], name)


def _report(name: str, source: DataFrame, stored: DataFrame) -> DataFrame:
    date = next((F.col(c) for c in ("date", "day") if c in stored.columns), F.lit(None).cast("date"))
    rows = stored.agg(F.count("*").alias("rows_stored"), F.min(date).alias("first_date"), F.max(date).alias("last_date"))
    return rows.select(F.lit(name).alias("table_name"), F.lit(source.count()).cast("bigint").alias("rows_read"), "rows_stored", "first_date", "last_date")


def reload_all(spark: SparkSession, folder: str, root: str, regions: Sequence = (), watchlist: Sequence[tuple[str, str]] = (),
               cohorts: Sequence[tuple[str, str, int]] = ()) -> DataFrame:
    """Rebuild all stored tables below ``root`` from the feeds in ``folder``; return what was loaded, a row per table.

    Every file of every feed is checked against its declared columns before anything is written.  The named region, watchlist
    and cohort views, and the view ``state_rollup``, then show the new release in this session.
    """
    root, release = root.rstrip("/"), f"release-{uuid.uuid4().hex[:12]}"
    number, _ = versions.latest(spark, root)
    feeds = {feed: read_parquet(spark, feed_path(folder, feed), schemas.FEEDS[feed], strict=True) for feed in {t[0] for t in TABLES.values()}}
    for name, (feed, prepare, _, date) in TABLES.items():
        source = _read(spark, root, release, "counties") if name == "state_rollup" else feeds[feed]  # its reports are current
        rows = prepare(source)
        tables.write_parquet(rows.hint("rebalance", date) if date else rows, f"{root}/{release}/{name}", [date] if date else [])
    report = reduce(DataFrame.unionAll, (_report(name, feeds[t[0]], _read(spark, root, release, name)) for name, t in TABLES.items()))
    versions.publish(spark, root, number + 1, {"release": release}, release)
    define_county_views(_read(spark, root, release, "counties"), regions, watchlist, cohorts, feeds["elections"])
    _read(spark, root, release, "state_rollup").createOrReplaceTempView("state_rollup")
    return report
