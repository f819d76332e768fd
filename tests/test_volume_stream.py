"""Daily volume from two streams equals one run over everything, and stored batches survive a stop at any step."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from sitepulse.sources.tables import Tables
from sitepulse.streaming import volume
from tests.oracle import assert_same


def _land(rows, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows, os.path.join(folder, f"{name}.parquet"))


def test_any_split_and_a_restart_give_the_result_of_one_run(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    sales, lines = (pq.read_table(f"{sf0001}/{name}.parquet") for name in ("sale", "saleitems"))
    folders = os.path.join(scratch, "sales"), os.path.join(scratch, "lines")
    out = os.path.join(scratch, "out")

    def run():
        volume.start_volume_stream(spark, *folders, out, max_files_per_trigger=1).awaitTermination()
        return volume.daily_volume(spark, out, t.item, t.sites, t.hubs)

    # Lines in their order, sales from the last to the first: most lines and sales meet in different batches.
    half, third = len(sales) // 2, len(lines) // 3
    _land(lines.slice(0, third), folders[1], "a")
    _land(sales.slice(half), folders[0], "a")
    first = run().count()
    _land(sales.slice(0, half), folders[0], "b")
    _land(lines.slice(third, third), folders[1], "b")
    _land(lines.slice(2 * third), folders[1], "c")
    assert assert_same(run(), sf0001, volume.STREAM_DAILY_VOLUME_SQL) > first > 0
    assert assert_same(run(), sf0001, volume.STREAM_DAILY_VOLUME_SQL) > 0  # nothing new has arrived


def test_a_line_long_before_its_sale_counts_on_the_day_of_the_sale(spark, scratch):
    sale = "hub_id bigint, site int, objid bigint, logdate timestamp_ntz"
    line = "hub_id bigint, site int, saleid bigint, item bigint, amt decimal(18,2)"
    rows = lambda text, schema: spark.sql(f"SELECT * FROM VALUES {text}").to(T.StructType.fromDDL(schema)) if text else spark.createDataFrame([], schema)
    named = lambda text, names: f"{text} AS t({names})"
    store = volume.BatchStore(spark, scratch, volume.TABLES)
    day = lambda d: f"timestamp_ntz'2022-03-0{d} 00:00:00'"

    def add(number, sales="", lines=""):
        sales = sales and named(sales, "hub_id, site, objid, logdate")
        lines = lines and named(lines, "hub_id, site, saleid, item, amt")
        volume.add_sales(store, rows(sales, sale), rows(lines, line), number)

    add(0, lines="(1, 1, 7, 10, 5.00), (1, 1, 7, 11, -5.00), (1, 2, 7, 10, 9.00), (1, 1, 8, 10, NULL)")
    add(1, sales=f"(1, 1, 8, {day(2)})")
    add(2, sales=f"(1, 1, 7, {day(1)}), (1, 1, 9, NULL)", lines="(1, 1, 9, 10, 1.00), (1, 1, 8, 99, 3.00)")
    add(3, lines="(1, 1, 7, 12, 2.50), (1, 1, 7, NULL, 1.00)")
    add(3, lines="(1, 1, 7, 12, 2.50)")  # the same batch once more
    item = spark.createDataFrame([(1, 10, 100), (1, 11, 200), (1, 12, 300), (1, 99, 999)], "hub_id bigint, objid bigint, reportcategory bigint")
    sites = spark.createDataFrame([(1, 1), (1, 2)], "hub_id bigint, hub_site int")
    hubs = spark.createDataFrame([(1, 100, 200, [100, 300])], "hub_id bigint, wash_category bigint, redemption_category bigint, package_categories array<bigint>")
    got = {str(r.date): (r.hub_site, r.washes, r.member_washes, r.retail_revenue) for r in volume.daily_volume(spark, scratch, item, sites, hubs).collect()}
    assert got == {"2022-03-01": (1, 1, 1, pytest.approx(2.5)), "2022-03-02": (1, 1, 0, None)}
