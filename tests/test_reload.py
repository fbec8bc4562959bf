"""All tables reloaded in one step: a run that fails leaves every table of the release before it."""

import shutil

import pytest

from panelkit.jobs.tables import reload_all
from panelkit.plans.reload import TABLES, read_released
from panelkit.sources import versions
from panelkit.sources.feeds import SchemaMismatch


def test_readers_see_all_tables_old_or_all_new(spark, data_dir, scratch, monkeypatch):
    root, feeds = f"{scratch}/tables", f"{scratch}/feeds"
    shutil.copytree(f"{data_dir}/sf0.001", feeds)
    with pytest.raises(FileNotFoundError):
        read_released(spark, root, "counties")
    first = {r.table_name: r for r in reload_all(spark, feeds, root).collect()}
    assert set(first) == set(TABLES)
    assert all(read_released(spark, root, name).count() == row.rows_stored > 0 for name, row in first.items())
    assert spark.table("state_rollup").count() == first["state_rollup"].rows_stored

    release = versions.latest(spark, root)
    spark.read.parquet(f"{feeds}/population.parquet").drop("population2010").write.parquet(f"{scratch}/changed")
    with monkeypatch.context() as changed:
        changed.setattr("panelkit.plans.reload.feed_path", lambda folder, name: f"{scratch}/changed" if name == "population" else f"{folder}/{name}.parquet")
        with pytest.raises(SchemaMismatch):
            reload_all(spark, feeds, root)
    assert versions.latest(spark, root) == release
