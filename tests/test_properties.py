"""Properties of the county operators on generated rows."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions import time_bucket
from panelkit.operators.cohorts import in_cohort
from panelkit.operators.current import current_county_reports
from panelkit.plans.counties import county_increments

BASE = dt.date(2020, 3, 1)
rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 20),                      # day offset
        st.sampled_from(["Yuma", "Peña", "Ås"]),  # county
        st.sampled_from(["Arizona", "Texas"]),    # state
        st.integers(0, 500),                      # cases
        st.one_of(st.none(), st.integers(0, 50)), # deaths
        st.integers(0, 5),                        # arrival hour
    ),
    min_size=1, max_size=60,
)


def _df(spark, rows):
    data = [(BASE + dt.timedelta(days=d), c, s, hash((c, s)) % 1000, cases, deaths,
             dt.datetime(2020, 4, 1, h)) for d, c, s, cases, deaths, h in rows]
    return spark.createDataFrame(data, schemas.COUNTIES)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_increments_add_up_to_last_minus_first(spark, rows):
    inc = county_increments(_df(spark, rows))
    per_county = inc.groupBy("state", "county").agg(
        F.sum("new_cases").alias("s"),
        F.max_by("cases", "date").alias("last"),
        F.min_by("cases", "date").alias("first"),
    ).collect()
    for r in per_county:
        assert (r.s or 0) == r.last - r.first


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.sampled_from([1, 3, 7, 30]))
def test_bucket_sums_preserve_the_total(spark, rows, width):
    cur = current_county_reports(_df(spark, rows))
    total = cur.agg(F.sum("cases")).first()[0]
    bucketed = cur.groupBy("state", "county", time_bucket("date", width).alias("b")).agg(F.sum("cases").alias("c"))
    assert bucketed.agg(F.sum("c")).first()[0] == total


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_shuffled_and_repeated_input_gives_the_same_current_reports(spark, rows):
    shuffled = list(rows) + list(rows)
    random.Random(7).shuffle(shuffled)
    a = sorted(current_county_reports(_df(spark, rows)).collect())
    b = sorted(current_county_reports(_df(spark, shuffled)).collect())
    assert a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=12))
def test_repeated_cohort_keys_change_nothing(spark, keys):
    facts = spark.createDataFrame([(k,) for k in range(6)], "fips long")
    cohort = spark.createDataFrame([(k,) for k in keys], "fips long")
    once = spark.createDataFrame([(k,) for k in set(keys)], "fips long")
    assert sorted(in_cohort(facts, cohort).collect()) == sorted(in_cohort(facts, once).collect())
    assert {r.fips for r in in_cohort(facts, cohort).collect()} == {k for k in keys if k is not None}
