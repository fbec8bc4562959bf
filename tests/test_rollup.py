"""The state rollup that is rebuilt together with the stored county table."""

import datetime as dt

from panelkit import schemas
from panelkit.plans.counties import states_from_counties
from panelkit.plans.tables import read_rollup, store_county_table
from panelkit.sources import versions


def test_rollup_of_a_stored_table_shuffles_totals_only(spark, scratch, monkeypatch):
    """The stored reports are current, so they needn't be compared with each other once more."""
    made = [(dt.date(2020, 3, 1 + d), c, s, 1, cases, None, dt.datetime(2021, 1, load))
            for d in (0, 1) for c in "ab" for s in "ST" for load, cases in ((1, 5), (2, 7), (2, 7))]
    arrivals, plans, commit = spark.createDataFrame(made, schemas.COUNTIES), {}, versions.commit

    def noted(df, folder, *rest, **named):
        plans[folder] = df._jdf.queryExecution().executedPlan().toString()
        return commit(df, folder, *rest, **named)

    monkeypatch.setattr(versions, "commit", noted)
    store_county_table(spark, arrivals, f"{scratch}/counties", rollup_store=f"{scratch}/rollup")
    assert "max(" not in plans[f"{scratch}/rollup"]
    assert sorted(map(str, read_rollup(spark, f"{scratch}/rollup").collect())) == sorted(map(str, states_from_counties(arrivals).collect()))
