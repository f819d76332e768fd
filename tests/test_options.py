"""Options of jobs: one site, whole hubs, filled categories, alignment by rows; captions and restated months."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sitepulse.jobs import rows_of_site
from sitepulse.operators import geo, packages, sales, trends
from sitepulse.plans import context, kpis
from sitepulse.plans import trends as trend_jobs
from tests.oracle import assert_same


def test_one_site_is_still_compared_with_its_peers(spark, sf0001):
    every = trend_jobs.peer_average(spark, sf0001)
    hub, site = every.where("n_peers > 0").select("hub_id", "hub_site").first()
    one = rows_of_site(trend_jobs.peer_average, spark, sf0001, hub, site).collect()
    assert one and sorted(one, key=str) == sorted(every.where((F.col("hub_id") == hub) & (F.col("hub_site") == site)).collect(), key=str)


def test_package_shares_of_a_whole_hub(spark):
    rows = [(1, 1, "retail", "Gold Wash", 2023, 4, 30), (1, 2, "retail", "Gold Wash", 2023, 5, 30), (1, 2, "retail", "Silver Wash", 2023, 5, 40)]
    counts = spark.createDataFrame(rows, "hub_id bigint, hub_site int, channel string, name string, year int, month int, n bigint")
    got = packages.package_share(counts, date(2023, 4, 1), date(2023, 6, 1), keys=("hub_id", "channel"))
    assert {r["name"]: r.share for r in got.collect()} == {"Gold Wash": 60, "Silver Wash": 40} and "hub_site" not in got.columns


def test_absent_categories_are_null_or_zero(spark):
    totals = spark.createDataFrame([(1, 1, 2022, 1, "A", Decimal(5), 2)], "hub_id bigint, site int, year int, month int, category_name string, total_amount decimal(18,2), total_count bigint")
    assert tuple(sales.category_pivot(totals, ["A", "B"]).first())[4:] == (5, 2, None, None)
    assert tuple(sales.category_pivot(totals, ["A", "B"], fill_missing=True).first())[4:] == (5, 2, 0, 0)


def test_changes_count_calendar_quarters_or_rows(spark):
    rows = [(1, 1, 2022, 4, 10.0), (1, 1, 2023, 2, 15.0)]
    quarterly = spark.createDataFrame(rows, "hub_id bigint, hub_site int, year int, quarter int, x double")
    change = {a: trends.quarterly_changes(quarterly, trends.SITE, ["x"], (2023, 2), a).first().qoq_x for a in ("calendar", "rows")}
    assert change == {"calendar": None, "rows": 50.0}
    with pytest.raises(ValueError):
        trends.quarterly_changes(quarterly, trends.SITE, ["x"], None, "days")


def test_caption_leaves_out_what_is_unknown(spark, sf001):
    sites = spark.createDataFrame([(7, 1, 1, "Blue Wave", "1 Elm St", "Ulm, TX"), (8, 1, 2, "Blue Wave", None, None)], "site_id bigint, hub_id bigint, hub_site int, hub_name string, address string, city_line string")
    got = [r.caption for r in geo.site_captions(sites, date(2023, 6, 1)).orderBy("site_id").collect()]
    assert got == ["BLUE WAVE \u2022 1 ELM ST \u2022 JUNE 2023", "BLUE WAVE \u2022 JUNE 2023"]
    assert assert_same(context.site_captions(spark, sf001), sf001, context.SITE_CAPTIONS_SQL) > 0


def test_restated_months_match_reference_sql_and_end_up_as_the_monthly_kpis(spark, sf001, scratch):
    for _ in range(2):
        assert assert_same(kpis.restate_closed_months(spark, sf001, out=scratch), sf001, kpis.RESTATE_CLOSED_MONTHS_SQL) > 0
        want = kpis.site_kpi_frame(spark, sf001)
        stored = spark.read.schema(want.schema).parquet(f"{scratch}/restated_kpis").select(*want.columns)
        names = ["hub_id", "hub_site", "date", "total_wash_counts", "churn_rate", "redeem_customer_count"]
        assert sorted(map(str, stored.select(*names).collect())) == sorted(map(str, want.select(*names).collect()))
