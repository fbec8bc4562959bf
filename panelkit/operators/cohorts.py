"""Cohorts: sets of county codes that restrict another table.

A cohort is a one-column DataFrame of keys.  Membership is a left semi-join, so repeated
cohort keys never multiply rows and a NULL key never matches.  Spark decides from
measured sizes whether to broadcast the cohort (it is bounded by the number of counties)
or to shuffle both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cohort(df: DataFrame, cohort: DataFrame, key: str = "fips", cohort_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the cohort."""
    keys = cohort.select(F.col(cohort_key or key).alias(key)).filter(F.col(key).isNotNull())
    return df.join(keys, key, "left_semi")


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a total or a denominator) to every row.

    The one-row side is an aggregate without grouping keys, so its size is fixed at one
    row and broadcasting it is always safe.
    """
    return df.crossJoin(F.broadcast(one_row))
