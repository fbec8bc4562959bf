"""Jobs that load, refresh, merge, lay out, export and roll up stored tables.

``store`` names the folder the job writes; by default a new folder below the session's
shared checkpoint folder, so repeated runs never collide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import reload, tables as plan
from panelkit.presets import SAMPLE
from panelkit.session import new_scratch_folder
from panelkit.sources.feeds import feed_path, read_feed


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store or new_scratch_folder(spark, f"table-{name}")


def _cohorts() -> list[tuple[str, str, int]]:
    return [(label, candidate, SAMPLE.year) for label, candidate in
            zip(SAMPLE.cohort_labels, (SAMPLE.candidate, SAMPLE.other_candidate), strict=True)]


def reload_all(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Reload every stored table from its source in one run, all or nothing, and report what was loaded."""
    return reload.reload_all(spark, folder, _store(spark, root, "release"), (*SAMPLE.regions, SAMPLE.city_region),
                             SAMPLE.watchlist, _cohorts())


def refresh_counties(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rebuild the stored county table from the report feed, one current report per key.

    Also rebuilds the named region, watchlist and cohort views and the state rollup.
    """
    store = _store(spark, store, "counties")
    return plan.refresh_county_table(
        spark, feed_path(folder, "counties"), store,
        regions=(*SAMPLE.regions, SAMPLE.city_region), watchlist=SAMPLE.watchlist,
        cohorts=_cohorts(), elections=read_feed(spark, folder, "elections"),
        rollup_store=f"{store}.state_rollup",
    )


def refresh_states(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rebuild the stored state table from the state report feed."""
    return plan.refresh_state_table(spark, feed_path(folder, "states"), _store(spark, store, "states"))


def refresh_world(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Reload the world table from its snapshot, dropping identical repeated rows."""
    return plan.refresh_world_table(spark, feed_path(folder, "world"), _store(spark, store, "world"))


def load_elections(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Clean the published county election returns and load them as a typed table."""
    return plan.load_elections_table(spark, feed_path(folder, "elections"), _store(spark, store, "elections"))


def load_gdp(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Turn the county GDP report export into a typed table."""
    return plan.load_gdp_table(spark, feed_path(folder, "gdp"), _store(spark, store, "gdp"))


def load_employment(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the monthly county labour-force table with its declared types."""
    return plan.load_employment_table(spark, feed_path(folder, "employment"), _store(spark, store, "employment"))


def load_population(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the county population table with its declared types."""
    return plan.load_population_table(spark, feed_path(folder, "population"), _store(spark, store, "population"))


def export_elections_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the cleaned election returns as a CSV folder with a header; return it read back."""
    path = path or new_scratch_folder(spark, "export-elections")
    return plan.export_elections(spark, read_feed(spark, folder, "elections"), path)


def layout_counties(spark: SparkSession, folder: str, buckets: int = SAMPLE.layout_buckets,
                    store: str | None = None) -> DataFrame:
    """Store current county reports by date and county bucket, sorted for lookups."""
    return plan.lay_out_counties(spark, read_feed(spark, folder, "counties"), _store(spark, store, "layout"), buckets)


def counties_as_known_at(spark: SparkSession, folder: str, known_at: dt.datetime = SAMPLE.known_at) -> DataFrame:
    """The county table exactly as it was known at a past load time."""
    return plan.counties_as_known_at(read_feed(spark, folder, "counties"), known_at)


def upsert_county_reports(spark: SparkSession, folder: str, cutoff: dt.datetime = SAMPLE.cutoff,
                          store: str | None = None) -> DataFrame:
    """Build the county table from arrivals up to ``cutoff``, then merge the later arrivals."""
    return plan.upsert_county_reports(spark, read_feed(spark, folder, "counties"),
                                      _store(spark, store, "upsert"), cutoff)


def state_rollup_materialize(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the daily per-state rollup of county reports as a table readable by name."""
    return plan.materialize_state_rollup(spark, read_feed(spark, folder, "counties"),
                                         _store(spark, store, "state-rollup"))


def state_rollup_refresh(spark: SparkSession, folder: str, cutoff: dt.datetime = SAMPLE.cutoff,
                         store: str | None = None) -> DataFrame:
    """Build the rollup from arrivals up to ``cutoff``, then refresh only the days later rows touch."""
    counties = read_feed(spark, folder, "counties")
    cut = F.lit(cutoff).cast("timestamp")
    store = _store(spark, store, "state-rollup")
    plan.materialize_state_rollup(spark, counties.filter(F.col("loaded_at") <= cut), store)
    return plan.refresh_state_rollup(spark, counties, counties.filter(F.col("loaded_at") > cut), store)
