"""Which sources know which counties, to find those that drop out of joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.sources.cleaning import strip, typed_elections, typed_gdp

SUFFIXES = " (county|parish)$"


def comparable_name(name: Column) -> Column:
    """A county name without surrounding white space, in lower case and without one final ' county' or ' parish'."""
    return F.regexp_replace(F.lower(strip(name)), SUFFIXES, "")


def county_source_coverage(counties: DataFrame, population: DataFrame, employment: DataFrame, gdp: DataFrame, elections: DataFrame) -> DataFrame:
    """One row per county code: whether each source has it, and the distinct names the sources give it.

    The sources are stacked with their names as labels and grouped by code, so one shuffle compares all five.  Repeated
    reports collapse before it.  Code 0 stands for an unknown code and is left out, as is NULL.
    """
    sources = {
        "counties": counties, "population": population, "employment": employment.withColumn("county", F.lit(None).cast("string")),
        "gdp": typed_gdp(gdp), "elections": typed_elections(elections),
    }
    stacked = reduce(DataFrame.unionAll, (
        rows.select("fips", comparable_name(F.col("county")).alias("name"), F.lit(source).alias("source")) for source, rows in sources.items()
    ))
    known = stacked.filter(F.col("fips").isNotNull() & (F.col("fips") != 0)).groupBy("fips").agg(
        *(F.max(F.col("source") == source).alias(f"in_{source}") for source in sources), F.sort_array(F.collect_set("name")).alias("names")
    )
    return known
