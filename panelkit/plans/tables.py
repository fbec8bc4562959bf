"""Maintenance of the stored tables: refreshes, loads, merges, layouts and rollups.

Each function writes to a table folder given by the caller and returns the stored table
as read back.  Tables split by date are versioned (:mod:`panelkit.sources.versions`): a refresh or
merge writes new folders for the dates it touches and publishes them in one step, so a run that stops
leaves the old table and can simply be repeated.  Small tables are staged and swapped in
(:func:`panelkit.sources.tables.replace_table`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.operators.current import as_known_at, current_county_reports, current_state_reports
from panelkit.plans.counties import state_totals, states_from_counties
from panelkit.plans.elections import counties_won_by
from panelkit.plans.regions import region_trend_by_fips, watchlist_trend
from panelkit.presets import Region
from panelkit.sources import csv_files, snapshots, tables, versions
from panelkit.sources.cleaning import typed_elections, typed_gdp
from panelkit.sources.feeds import read_parquet


def read_stored(spark: SparkSession, path: str, schema, column: str = "date", only=None) -> DataFrame:
    """A stored table with its declared column order (partition columns included).

    Of a versioned table, ``only`` these values of its partition ``column``.
    """
    if versions.is_versioned(spark, path):
        return versions.read_version(spark, path, schema, column, only)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _laid_out_by_date(df: DataFrame, time_col: str, entity_col: str) -> DataFrame:
    """Rows grouped into files by date, balanced by size, sorted for date and entity lookups.

    ``rebalance`` lets adaptive execution split a heavy date into several files instead of
    one task per date, so a date of any size writes files of a bounded size.
    """
    return df.hint("rebalance", time_col).sortWithinPartitions(time_col, entity_col)


def refresh_county_table(spark: SparkSession, feed: str, store: str, **views) -> DataFrame:
    """Rebuild the current county table from the report feed at ``feed``, and what depends on it.

    The feed is read with its declared schema; a file with a different one is rejected.  ``views`` are
    those of :func:`store_county_table`.
    """
    return store_county_table(spark, read_parquet(spark, feed, schemas.COUNTIES, strict=True), store, **views)


def store_county_table(spark: SparkSession, arrivals: DataFrame, store: str,
                       regions: Sequence[Region] = (), watchlist: Sequence[tuple[str, str]] = (),
                       cohorts: Sequence[tuple[str, str, int]] = (), elections: DataFrame | None = None,
                       rollup_store: str | None = None) -> DataFrame:
    """Store the current report per (date, state, county) of all arrivals, date by date.

    Then the named region views (``region_<label>``), the watchlist view, the cohort views
    (``counties_won_by_<label>``) and the state rollup are rebuilt over the new table.
    """
    return _store_counties(spark, _laid_out_by_date(current_county_reports(arrivals), "date", "county"), store, regions, watchlist, cohorts, elections, rollup_store)


def _store_counties(spark: SparkSession, current: DataFrame, store: str, regions: Sequence[Region] = (), watchlist: Sequence[tuple[str, str]] = (),
                    cohorts: Sequence[tuple[str, str, int]] = (), elections: DataFrame | None = None, rollup_store: str | None = None) -> DataFrame:
    """Store current reports that are laid out by date, and rebuild the views and the state rollup over them."""
    versions.commit(current, store, "date")
    stored = read_stored(spark, store, schemas.COUNTIES)
    define_county_views(stored, regions, watchlist, cohorts, elections)
    if rollup_store:
        store_state_rollup(state_totals(stored), rollup_store)
    return stored


def define_county_views(stored: DataFrame, regions: Sequence[Region] = (), watchlist: Sequence[tuple[str, str]] = (),
                        cohorts: Sequence[tuple[str, str, int]] = (), elections: DataFrame | None = None) -> None:
    """Name the stored county table, the regions, the watchlist and the cohorts as views of this session."""
    stored.createOrReplaceTempView("counties_current")
    for region in regions:
        region_trend_by_fips(stored, region.state, region.counties).createOrReplaceTempView(
            f"region_{region.label.lower()}"
        )
    if watchlist:
        watchlist_trend(stored, watchlist).createOrReplaceTempView("watchlist_counties")
    if elections is not None:
        for label, candidate, year in cohorts:
            counties_won_by(elections, candidate, year).createOrReplaceTempView(f"counties_won_by_{label}")


def refresh_state_table(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Rebuild the current state table (one report per date and state) from its feed."""
    return store_state_table(spark, read_parquet(spark, feed, schemas.STATES, strict=True), store)


def store_state_table(spark: SparkSession, arrivals: DataFrame, store: str) -> DataFrame:
    """Store the current report per (date, state) of all arrivals, date by date."""
    versions.commit(_laid_out_by_date(current_state_reports(arrivals), "date", "state"), store, "date")
    return read_stored(spark, store, schemas.STATES)


def refresh_world_table(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Reload the world table from its snapshot, identical repeated rows once."""
    raw = read_parquet(spark, feed, schemas.WORLD, strict=True)
    tables.replace_table(spark, raw.distinct(), store)
    return read_stored(spark, store, schemas.WORLD)


def load_elections_table(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Clean the published election returns into the typed table, row for row.

    Every field of every row is validated inside the write; one bad value fails the job
    and leaves the stored table as it was.
    """
    raw = read_parquet(spark, feed, schemas.ELECTIONS_RAW, strict=True)
    tables.replace_table(spark, typed_elections(raw), store)
    return read_stored(spark, store, schemas.ELECTIONS)


def load_gdp_table(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Turn the GDP report export into ``(fips, county, dollars)`` data rows."""
    raw = read_parquet(spark, feed, schemas.GDP_RAW, strict=True)
    tables.replace_table(spark, typed_gdp(raw), store)
    return read_stored(spark, store, schemas.GDP)


def load_employment_table(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Load the monthly labour-force table, identical repeated rows once."""
    raw = read_parquet(spark, feed, schemas.EMPLOYMENT, strict=True)
    tables.replace_table(spark, raw.distinct(), store)
    return read_stored(spark, store, schemas.EMPLOYMENT)


def load_population_table(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Load the county population table row for row."""
    raw = read_parquet(spark, feed, schemas.POPULATION, strict=True)
    tables.replace_table(spark, raw, store)
    return read_stored(spark, store, schemas.POPULATION)


def load_csv_table(spark: SparkSession, csv_path: str, schema, store: str,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Load a CSV export by position into ``schema`` and replace the table at ``store``.

    Every column of every row is parsed while the staging copy is written, so a file
    with a malformed row or a value of the wrong type fails the load before anything is
    swapped in (a narrow read could skip such rows), and the old table survives.
    """
    rows = csv_files.read_csv(spark, csv_path, schema)
    tables.replace_table(spark, rows, store, partition_by)
    return read_stored(spark, store, schema)


def import_case_csvs(spark: SparkSession, root: str, counties: Sequence[tuple[dt.datetime, str]] = (),
                     states: Sequence[tuple[dt.datetime, str]] = (), world: str | None = None, **views) -> DataFrame:
    """Load the publisher's full case CSV files, given with the times they were taken at, in that order.

    Below ``root``, the feeds ``counties_feed`` and ``states_feed`` gain the new and changed reports of each file, and
    the tables ``counties``, ``states`` and ``world`` are stored anew where a file came for them.  ``views`` are those of
    :func:`store_county_table`.  Returns the county arrivals.  A file with a malformed row stops the run; the feeds
    keep the files before it and the tables stay as they were.  The same call after a mended file goes on from there.
    """
    arrivals = {}
    for name, files, schema, keys in (
        ("counties", counties, schemas.COUNTIES, ["date", "state", "county"]), ("states", states, schemas.STATES, ["date", "state"]),
    ):
        feed = f"{root}/{name}_feed"
        arrivals[name] = snapshots.import_snapshots(spark, files, feed, schema, keys)
    if counties:
        # A snapshot adds a key once at most, so arrivals need not be combined before they are dealt; one shuffle serves both steps.
        dealt = arrivals["counties"].repartitionByRange("date", "state", "county")
        _store_counties(spark, current_county_reports(dealt).sortWithinPartitions("date", "county"), f"{root}/counties", **views)
    if states:
        store_state_table(spark, arrivals["states"], f"{root}/states")
    if world:
        load_csv_table(spark, world, schemas.WORLD, f"{root}/world")
    return arrivals["counties"]


def export_elections(spark: SparkSession, elections: DataFrame, path: str) -> DataFrame:
    """Write the cleaned returns as a new CSV folder and return them read back."""
    csv_files.write_csv(typed_elections(elections), path)
    return csv_files.read_csv(spark, path, schemas.ELECTIONS)


def lay_out_counties(spark: SparkSession, counties: DataFrame, path: str, buckets: int = 2) -> DataFrame:
    """Store current county reports by date and county bucket, sorted by date then county."""
    tables.write_laid_out(current_county_reports(counties), path, "date", "county", buckets)
    return read_stored(spark, path, schemas.COUNTIES)


def counties_as_known_at(counties: DataFrame, known_at: dt.datetime | str) -> DataFrame:
    """The current county table as it was known at ``known_at`` (later arrivals ignored)."""
    return current_county_reports(as_known_at(counties, F.lit(known_at).cast("timestamp")))


def merge_county_reports(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Merge newly arrived county reports into the stored current table.

    Per (date, state, county) the newest arrival wins, exactly as in a rebuild.  Only the
    dates the batch touches are read and written anew; the table changes when their new folders are
    published, in one step.  Merging the same batch again changes nothing.
    """
    dates = tables.touched_dates(batch)
    stored = versions.read_version(spark, store, schemas.COUNTIES, "date", dates)
    merged = current_county_reports(stored.unionByName(batch.select(*schemas.COUNTY_REPORT_COLUMNS)))
    versions.commit(_laid_out_by_date(merged, "date", "county"), store, "date", dates)
    return read_stored(spark, store, schemas.COUNTIES)


def upsert_county_reports(spark: SparkSession, counties: DataFrame, store: str,
                          cutoff: dt.datetime | str) -> DataFrame:
    """Build the stored table from arrivals up to ``cutoff``, then merge the later ones."""
    cut = F.lit(cutoff).cast("timestamp")
    early = current_county_reports(counties.filter(F.col("loaded_at") <= cut))
    versions.commit(_laid_out_by_date(early, "date", "county"), store, "date")
    later = counties.filter(F.col("loaded_at") > cut)
    return merge_county_reports(spark, store, later)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, schemas.STATE_ROLLUP, "day")


def materialize_state_rollup(spark: SparkSession, counties: DataFrame, store: str,
                             name: str = "state_rollup") -> DataFrame:
    """Store the daily per-state rollup of the current ones of all county reports, split by day, as ``name``."""
    return store_state_rollup(states_from_counties(counties), store, name)


def store_state_rollup(rollup: DataFrame, store: str, name: str = "state_rollup") -> DataFrame:
    """Store daily per-state totals, split by day, as ``name``."""
    spark = rollup.sparkSession
    versions.commit(_laid_out_by_date(rollup, "day", "state"), store, "day")
    read_rollup(spark, store).createOrReplaceTempView(name)
    return spark.table(name)


def refresh_state_rollup(spark: SparkSession, counties: DataFrame, new_rows: DataFrame, store: str,
                         name: str = "state_rollup") -> DataFrame:
    """Bring a stored state rollup up to date after ``new_rows`` arrived.

    The days the new rows touch (a list bounded by the calendar) are recomputed from all
    arrivals of those days in ``counties`` and published together; a day left without reports
    disappears.  Untouched days keep their stored values; a corrected report replaces the old one
    because the recomputation picks current reports again.  The view ``name`` is re-published over the new files.
    """
    days = tables.touched_dates(new_rows)
    rollup = states_from_counties(counties.filter(tables.on_dates("date", days)))
    versions.commit(_laid_out_by_date(rollup, "day", "state"), store, "day", days)
    read_rollup(spark, store).createOrReplaceTempView(name)
    return spark.table(name)
