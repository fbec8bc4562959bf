"""Named regions and watchlists: county lists within a state, or (county, state) pairs.

Region members are matched exactly on the grouping keys of the current-report
aggregation, so Catalyst pushes the member predicate below the aggregation into the
Parquet scan and only the region's rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.current import current_county_reports
from panelkit.operators.filters import keep_pairs, members
from panelkit.presets import Region


def _totals() -> list:
    return [F.sum("cases").alias("total_cases"), F.sum("deaths").alias("total_deaths")]


def region_reports(counties: DataFrame, state: str, names: Sequence[str]) -> DataFrame:
    """Current reports of the listed counties of one state; unknown names match nothing."""
    return current_county_reports(counties.filter(members(state, names)))


def region_daily(counties: DataFrame, state: str, names: Sequence[str]) -> DataFrame:
    """Daily totals of a region, unsorted, for jobs that combine regions."""
    return region_reports(counties, state, names).groupBy("date").agg(*_totals())


def regions_daily(counties: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """``region``, ``date`` and ``total_cases`` of several regions from one scan; a county in two regions counts in both."""
    inside = {r.label: members(r.state, r.counties) for r in regions}
    current = current_county_reports(counties.filter(reduce(or_, inside.values())))
    labels = F.array_compact(F.array(*(F.when(own, F.lit(label)) for label, own in inside.items())))
    return current.select("date", F.explode(labels).alias("region"), "cases").groupBy("region", "date").agg(F.sum("cases").alias("total_cases"))


def region_trend(counties: DataFrame, state: str, names: Sequence[str]) -> DataFrame:
    """Daily totals of a region, newest first."""
    return region_daily(counties, state, names).orderBy(F.col("date").desc())


def region_trend_by_fips(counties: DataFrame, state: str, names: Sequence[str]) -> DataFrame:
    """A region's daily totals per county code (NULL codes form one group)."""
    return (
        region_reports(counties, state, names)
        .groupBy("date", "fips").agg(*_totals())
        .orderBy(F.col("date").desc(), F.col("fips").asc_nulls_last())
    )


def region_trend_by_county(counties: DataFrame, state: str, names: Sequence[str]) -> DataFrame:
    """A region's daily totals per county name: each report's own cases and deaths."""
    return (
        region_reports(counties, state, names)
        .select("date", "state", "county", F.col("cases").alias("total_cases"), F.col("deaths").alias("total_deaths"))
        .orderBy(F.col("date").desc(), "county")
    )


def watchlist_trend(counties: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Daily totals of a watchlist of (county, state) pairs, one row per county and day."""
    current = current_county_reports(keep_pairs(counties, pairs))
    return (
        current.groupBy("date", "fips", "state", "county").agg(*_totals())
        .orderBy(F.col("date").desc(), "state", "county")
    )


def region_series(counties: DataFrame, label: str, state: str, names: Sequence[str]) -> DataFrame:
    """A region's daily cases as a labelled dashboard series, oldest first."""
    return (
        region_daily(counties, state, names)
        .select(F.col("date").alias("time"), F.lit(label).alias("region"), "total_cases")
        .orderBy("time")
    )
