"""Hand-built cases: small tables made up for the test, with odd rows on purpose."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import kpis as kpi_ops
from sitepulse.operators import membership as mem_ops
from sitepulse.operators import packages as pkg_ops
from sitepulse.operators import sales as sales_ops
from sitepulse.operators import trends as trend_ops
from sitepulse.operators import weather as weather_ops
from sitepulse.sources.tables import SCHEMAS

D = Decimal


def ts(y, m, d, h=10):
    return datetime(y, m, d, h, 0, 0)


@pytest.fixture()
def pos(spark):
    """Two hubs; sale id 1 exists at two sites of hub 1 and at hub 2 (sale ids are per site)."""
    hubs = spark.createDataFrame(
        [(1, "Hub_One", 10, [10, 11], 12, ["Test Wash"]), (2, "Hub_Two", 20, [20], 22, [])], SCHEMAS["hubs"]
    )
    sites = spark.createDataFrame(
        [(101, 1, 1, "1 Main", "Alpha", "NC", None, None, None), (102, 1, 2, "2 Main", "Beta", "NC", "12345", None, None),
         (201, 2, 1, "3 Main", "Gamma", "ZZ", None, None, None)],
        SCHEMAS["sites"],
    )
    cats = spark.createDataFrame(
        [(1, 10, "Express Basics"), (1, 11, "Express Pkgs"), (1, 12, "ARM Plan Extra Rdmd"), (1, 13, "ARM Plans Sold"),
         (1, 14, "Wash Misc."), (1, 15, "Wash Misc."), (2, 20, "Express Basics"), (2, 22, "ARM Plan Extra Rdmd")],
        SCHEMAS["itemrptcategory"],
    )
    items = spark.createDataFrame(
        [(1, 500, "Gold Wash", 10), (1, 501, "Silver Upgrade", 11), (1, 502, "Club Redeem", 12), (1, 503, "Join", 13),
         (1, 504, "Towel", 14), (1, 505, "Freshener", 15), (1, 506, "Test Wash", 10), (1, 507, "Mystery", 99),
         (2, 500, "Bronze Wash", 20), (2, 502, "Club Redeem", 22)],
        SCHEMAS["item"],
    )
    sale = spark.createDataFrame(
        [
            (1, 1, 1, ts(2023, 5, 1, 0), ts(2023, 5, 1, 9), "C1"),     # retail sale: wash + upgrade
            (1, 2, 1, ts(2023, 5, 2, 0), ts(2023, 5, 2, 13), "C2 "),   # same id at site 2: member wash
            (2, 1, 1, ts(2023, 5, 3, 0), ts(2023, 5, 3, 18), None),    # same id in hub 2
            (1, 1, 2, ts(2023, 5, 4, 0), ts(2023, 5, 4, 10), "C3"),    # no lines
            (1, 1, 3, None, ts(2023, 5, 5, 10), "C4"),                 # no business day
            (1, 1, 4, ts(2023, 5, 6, 0), ts(2023, 5, 6, 10), "C5"),    # two misc lines of two ids with one name
            (1, 1, 5, ts(2023, 5, 6, 0), ts(2023, 5, 6, 11), "C6"),    # excluded test wash
            (1, 1, 5, ts(2023, 5, 6, 0), ts(2023, 5, 6, 11), "C6"),    # exact repeat
        ],
        SCHEMAS["sale"],
    )
    lines = spark.createDataFrame(
        [
            (1, 1, 1, 500, D("10.00")), (1, 1, 1, 501, D("4.00")),
            (1, 2, 1, 500, D("10.00")), (1, 2, 1, 502, D("-10.00")),
            (2, 1, 1, 500, D("8.00")),
            (1, 1, 4, 504, D("2.00")), (1, 1, 4, 505, None),
            (1, 1, 5, 506, D("0.00")),
            (1, 1, 9, 500, D("10.00")),   # orphan line
            (1, 1, 1, 507, D("1.00")),    # unknown category
        ],
        SCHEMAS["saleitems"],
    )
    return dict(hubs=hubs, sites=sites, cats=cats, items=items, sale=sale, lines=lines)


def test_lines_join_on_hub_site_and_id(spark, pos):
    lines = sales_ops.sale_lines(pos["sale"], pos["lines"], pos["items"], pos["cats"])
    got = sorted(
        (r.hub_id, r.site, r.sale_id, r.item_name, r.category_name, r.amt) for r in lines.collect() if r.sale_id == 1
    )
    assert got == [
        (1, 1, 1, "Gold Wash", "Express Basics", D("10.00")),
        (1, 1, 1, "Mystery", None, D("1.00")),
        (1, 1, 1, "Silver Upgrade", "Express Pkgs", D("4.00")),
        (1, 2, 1, "Club Redeem", "ARM Plan Extra Rdmd", D("-10.00")),
        (1, 2, 1, "Gold Wash", "Express Basics", D("10.00")),
        (2, 1, 1, "Bronze Wash", "Express Basics", D("8.00")),
    ]
    no_lines = [r for r in lines.collect() if r.sale_id == 2]
    assert len(no_lines) == 1 and no_lines[0].item is None
    assert lines.where(F.col("sale_id") == 3).count() == 0
    assert lines.where(F.col("sale_id") == 5).count() == 2


def test_pivot_sums_shared_names_and_keeps_missing_null(spark, pos):
    lines = sales_ops.sale_lines(pos["sale"], pos["lines"], pos["items"], pos["cats"])
    piv = sales_ops.category_pivot(sales_ops.category_totals(lines))
    row = piv.where((F.col("hub_id") == 1) & (F.col("site") == 1)).first()
    assert row.wash_misc__count == 2 and row.wash_misc__amount == D("2.00")
    assert row.arm_plans_sold_amount is None and row.arm_plans_sold_count is None
    assert "free_washes_redeemed_amount" in piv.columns


def test_retail_lines_drop_member_sales_and_excluded_items(spark, pos):
    joined = sales_ops.joined_wash_lines(pos["sale"], pos["lines"], pos["items"], pos["sites"], pos["hubs"])
    retail = sales_ops.retail_package_lines(joined)
    got = sorted((r.hub_id, r.hub_site, r.sale_id, r.name) for r in retail.collect())
    assert got == [(1, 1, 1, "Gold Wash"), (1, 1, 1, "Silver Upgrade"), (2, 1, 1, "Bronze Wash")]
    washes = sales_ops.wash_lines(joined)
    assert washes.where(F.col("name") == "Test Wash").count() == 2


def test_ledger_statuses_distincts_and_plans(spark):
    ev = spark.createDataFrame(
        [
            (1, 1, 101, 1, 7, "Gold", 0, D("0.00"), "A", 2023, 5),
            (1, 1, 101, 2, 7, "Gold", 0, D("0.00"), "A", 2023, 5),
            (1, 1, 101, 3, 8, "Silver", 0, D("0.00"), "A", 2023, 5),     # same customer, second plan
            (1, 1, 101, 4, 7, "Gold", 0, D("0.00"), None, 2023, 5),      # anonymous
            (1, 1, 101, 5, 7, "Gold", 1, D("20.00"), "B", 2023, 5),
            (1, 1, 101, 6, 7, "Gold", 29, D("0.00"), "C", 2023, 5),
            (1, 1, 101, 6, 7, "Gold", 30, D("0.00"), "C", 2023, 5),      # same sale, another closing status
            (1, 1, 101, 7, 7, "Gold", 7, D("0.00"), "D", 2023, 5),
            (1, 1, 101, 8, None, None, 999, D("5.00"), "E", 2023, 5),    # unknown plan and status
        ],
        "hub_id long, hub_site int, site_id long, saleid long, plantype long, plan_name string, status int, "
        "amount decimal(18,2), customercode string, year int, month int",
    )
    led = {(r.plantype, r.plan_name): r for r in mem_ops.membership_ledger(ev).collect()}
    g = led[(7, "Gold")]
    assert (g.redeemed, g.joined, g.terminated, g.transfer_out, g.discontinuing) == (3, 1, 1, 1, 1)
    assert g.redeem_customer_count == 1
    assert g.distinct_terminated_discontinue_transfer_out == 2
    assert g.distinct_terminated_discontinue == 2
    assert g.joined_amt == D("20.00") and g.renewed_amt == D("0.00")
    u = led[(None, None)]
    assert u.redeemed == 0 and sum(getattr(u, n) for _, n in mem_ops.PASS_STATUSES) == 0
    roll = mem_ops.membership_rollup(mem_ops.membership_ledger(ev)).first()
    assert roll.redeem_customer_count == 2  # a customer on two plans counts twice
    approx = mem_ops.active_members_approx(ev).first()
    assert approx.active_members == 1       # ...but once across plans


def test_kpis_zero_divisor_and_missing_category_give_null(spark):
    base = spark.createDataFrame(
        [(1, 1, 2023, 5, D("100.00"), 10, D("50.00"), 5, D("-30.00"), 10, D("40.00"), 2, None, None, D("0.00"), 0, 12, 0)],
        "hub_id long, hub_site int, year int, month int, express_basics_amount decimal(28,2), express_basics_count long, "
        "express_pkgs_amount decimal(28,2), express_pkgs_count long, arm_plan_extra_rdmd_amount decimal(28,2), "
        "arm_plan_extra_rdmd_count long, arm_plans_sold_amount decimal(28,2), arm_plans_sold_count long, "
        "arm_plans_recharged_amount decimal(28,2), arm_plans_recharged_count long, arm_plans_terminated_amount decimal(28,2), "
        "arm_plans_terminated_count long, arms_redeemed long, redeem_customer_count long",
    )
    r = base.select(*kpi_ops.kpi_columns()).first()
    assert r.retail_counts == 0
    assert r.retail_revenue == 120.0
    assert r.retail_ticket_average is None and r.capture_rate is None
    assert r.arms_total_revenue is None and r.total_wash_revenue is None
    assert r.churn_rate is None and r.arm_usage_rate is None


def _series(spark, values, start=(2022, 10)):
    y, m = start
    rows = []
    for v in values:
        rows.append((1, 1, date(y, m, 1), v))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return spark.createDataFrame(rows, "hub_id long, hub_site int, date date, total_wash_counts long")


def test_trailing_average_golden(spark):
    a = [13602, 12028, 15097, 15774, 18175, 16644, 15830, 17168, 17678, 11196, 14374, 13357]
    df = _series(spark, a)
    out = trend_ops.trailing_average(df, cols=["total_wash_counts"]).orderBy("date").collect()
    assert round(out[-1].avg12_total_wash_counts) == 15077 and out[-1].n_months == 12


def test_lag_golden_and_missing_month(spark):
    b = [25322, 19176, 15998, 14273, 16991, 14695, 24294, 10253, 18883, 20730, 14378, 23740, 27304]
    out = trend_ops.lag_features(_series(spark, b)).orderBy("date").collect()[-1]
    assert (out.one_month_prev_count, out.two_month_prev_count, out.three_month_prev_count, out.last_year_prev_count) == (
        23740, 14378, 20730, 25322)
    gap = _series(spark, [100, 200]).union(spark.createDataFrame([(1, 1, date(2023, 1, 1), 400)], "hub_id long, hub_site int, date date, total_wash_counts long"))
    last = trend_ops.lag_features(gap).orderBy("date").collect()[-1]
    assert last.one_month_prev_count is None and last.two_month_prev_count == 200


def test_mom_change_is_relative(spark):
    df = spark.createDataFrame(
        [(1, 1, date(2023, 8, 1), 10, 1.0, 2.46, 1.02, 5.0), (1, 1, date(2023, 9, 1), 10, 1.0, 2.08, 2.49, 5.0)],
        "hub_id long, hub_site int, date date, total_wash_counts long, revenue_per_car double, churn_rate double, "
        "capture_rate double, total_wash_revenue double",
    )
    r = trend_ops.mom_change(df).orderBy("date").collect()[-1]
    assert r.mom_churn == -15.4 and r.mom_capture == 144.1 and r.mom_washes == 0.0


def test_peer_average_leaves_out_own_value(spark):
    df = spark.createDataFrame(
        [(1, s, date(2023, 5, 1), v, None, None, None, None, None) for s, v in ((1, 10), (2, 20), (3, None))]
        + [(2, 1, date(2023, 5, 1), 99, None, None, None, None, None)],
        "hub_id long, hub_site int, date date, total_wash_counts long, revenue_per_car double, arm_average_ticket double, "
        "retail_ticket_average double, churn_rate double, capture_rate double",
    )
    got = {(r.hub_id, r.hub_site): (r.n_peers, r.hub_avg_total_wash_count) for r in trend_ops.peer_average(df).collect()}
    assert got == {(1, 1): (2, 20.0), (1, 2): (2, 10.0), (1, 3): (2, 15.0), (2, 1): (0, None)}


def test_weather_days_are_a_union_and_stations_dedupe(spark):
    rows = [
        (1, "S1", date(2023, 1, 1), 20.0, 0.0, None, None, None),
        (1, "S2", date(2023, 1, 1), 0.0, 5.0, None, None, None),    # same day, snow at another station
        (1, "S1", date(2023, 1, 2), 0.0, 3.0, None, None, None),
        (1, "S1", date(2023, 1, 2), 0.0, 3.0, None, None, None),    # repeated reading
        (1, "S2", date(2023, 1, 3), None, None, None, -5.0, -20.0),
    ]
    w = weather_ops.weather_monthly(spark.createDataFrame(rows, SCHEMAS["weather_daily"])).first()
    assert (w.prcp_days_above_15, w.snow_days_above_1, w.prcp_snow_days_above_threshold) == (1, 2, 2)
    assert w.prcp_total_average == 10.0 and w.prcp_stations == 2 and w.tmin_stations == 1
    assert w.tmin_days_below_0 == 1 and w.tmax_average == -5.0 and w.snwd_total_average is None
    mart = spark.createDataFrame([(1, 1, 1, 2023, 1, 13357, 11)], "hub_id long, hub_site int, site_id long, year int, month int, car_counts long, prcp_snow_days_above_threshold long")
    r = weather_ops.washes_per_optimal_day(mart).first()
    assert r.optimal_days == 20 and r.washes_per_optimal_day == 667.85


def test_package_share_merges_small_into_other(spark):
    counts = spark.createDataFrame(
        [(1, 1, "membership", "Gold Plan", 2023, 4, 90), (1, 1, "membership", "Silver Plan", 2023, 4, 6),
         (1, 1, "membership", ".Fleet", 2023, 4, 4), (1, 1, "retail", "Bronze", 2023, 4, 0), (1, 1, "retail", "Gold", 2023, 4, 5)],
        "hub_id long, hub_site int, channel string, name string, year int, month int, n long",
    )
    got = {(r.channel, r.name): (r.priority, round(r.share, 9)) for r in pkg_ops.package_share(counts, date(2023, 4, 1), date(2023, 6, 1)).collect()}
    assert got == {("membership", "Gold Plan"): (2, 90.0), ("membership", "Silver Plan"): (1, 6.0),
                   ("membership", "Other"): (4, 4.0), ("retail", "Gold"): (2, 100.0), ("retail", "Other"): (4, 0.0)}


def test_month_labels(spark):
    from sitepulse.functions.columns import chart_month_label, hour_label, title_month

    df = spark.createDataFrame([(date(2023, 1, 1), 0), (date(2023, 3, 1), 12), (date(2023, 10, 1), 13)], "d date, h int")
    got = [(r.a, r.t, r.h) for r in df.select(chart_month_label("d").alias("a"), title_month("d").alias("t"), hour_label("h").alias("h")).collect()]
    assert got == [("Jan 2023", "January 2023", "12AM"), ("Mar", "March 2023", "12PM"), ("Oct", "October 2023", "1PM")]


def test_a_grown_dimension_is_not_broadcast(spark, scratch, capsys):
    from sitepulse.operators.geo import site_directory
    from sitepulse.sources.tables import SCHEMAS

    def plan(n: int) -> str:
        hubs = spark.range(n).selectExpr("id AS hub_id", "repeat(uuid(), 20) AS hub_name")
        hubs.write.mode("overwrite").parquet(f"{scratch}/hubs")
        sites = spark.createDataFrame([], SCHEMAS["sites"])
        site_directory(sites, spark.read.parquet(f"{scratch}/hubs")).explain()
        return capsys.readouterr().out

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        assert "hint" not in plan(5).lower()
        assert "BuildRight" not in plan(5000)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
