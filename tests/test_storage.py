"""Storage jobs: integrity counts against reference SQL, idempotent partitioned rewrites."""

from __future__ import annotations

import os
from sitepulse.sources.tables import SCHEMAS


def _files(path):
    return sorted(
        os.path.relpath(os.path.join(d, f), path)
        for d, _, fs in os.walk(path)
        for f in fs
        if f.endswith(".parquet")
    )


def test_balanced_write_splits_a_large_partition(spark, sf001, scratch):
    from sitepulse.plans.common import write_balanced

    items = spark.read.schema(SCHEMAS["saleitems"]).parquet(f"{sf001}/saleitems.parquet")
    write_balanced(items, f"{scratch}/items", ["hub_id"], rows_per_file=5_000)
    biggest = max(items.groupBy("hub_id").count().collect(), key=lambda r: r["count"])
    folder = f"{scratch}/items/hub_id={biggest.hub_id}"
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) >= 2
    sizes = [spark.read.parquet(os.path.join(folder, f)).count() for f in files]
    assert max(sizes) <= 3 * 5_000
    back = spark.read.schema(SCHEMAS["saleitems"]).parquet(f"{scratch}/items").select(*items.columns)
    assert back.count() == items.count()
    assert back.exceptAll(items).count() == 0 and items.exceptAll(back).count() == 0


def test_store_returns_only_what_the_run_wrote(spark, scratch):
    from sitepulse.plans.common import store

    rows = lambda *r: spark.createDataFrame(r, "hub_id bigint, period string, n int")
    store(rows((1, "a", 1), (2, "a", 2)), scratch, ["hub_id", "period"])
    again = store(rows((1, "b", 3)), scratch, ["hub_id", "period"])
    assert [tuple(r) for r in again.collect()] == [(1, "b", 3)]
    rerun = store(rows((1, "a", 4)), scratch, ["hub_id", "period"])
    assert [tuple(r) for r in rerun.collect()] == [(1, "a", 4)]
    assert spark.read.parquet(scratch).count() == 3


def test_second_quarter_in_one_folder(spark, sf0001, scratch):
    from dataclasses import replace

    from sitepulse.config import DEFAULT_PERIOD
    from sitepulse.plans.reports import quarterly_report

    first = quarterly_report(spark, sf0001, replace(DEFAULT_PERIOD, quarter=(2023, 1)), scratch).count()
    second = quarterly_report(spark, sf0001, DEFAULT_PERIOD, scratch).collect()
    assert first and len(second) == len({(r.hub_id, r.hub_site) for r in second})
