"""Report assembly: the quarterly row per site, the monthly document round trip and sentences."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import functions as F
from sitepulse.operators import reports as report_ops
from sitepulse.plans import packages, reports, traffic, trends


def test_quarterly_report_one_row_per_site_with_ordered_packages(spark, sf001, scratch):
    q = reports.quarterly_report(spark, sf001, out=scratch)
    sites = trends.site_qoq(spark, sf001).select("hub_id", "hub_site")
    assert sorted(q.select("hub_id", "hub_site").collect()) == sorted(sites.collect())
    shares = packages.package_share(spark, sf001).where("channel = 'retail'").collect()
    expect = {}
    for r in sorted(shares, key=lambda r: (r.priority, r.name)):
        expect.setdefault((r.hub_id, r.hub_site), []).append((r.name, r.share))
    got = {(r.hub_id, r.hub_site): [(p.name, p.share) for p in r.retail_packages or []] for r in q.collect()}
    assert {k: v for k, v in got.items() if v} == expect


def test_insights_have_text_for_every_section(spark, sf001):
    ins = reports.report_insights(spark, sf001)
    sections = {r.section for r in ins.select("section").distinct().collect()}
    assert {"volume", "peers", "membership", "weather", "economy"} <= sections
    assert ins.where(F.col("text").isNull()).count() == 0


def test_quarterly_report_columns_equal_their_parts(spark, sf001, scratch):
    q = {(r.hub_id, r.hub_site): r for r in reports.quarterly_report(spark, sf001, out=scratch).collect()}
    mix = {(r.hub_id, r.hub_site): r for r in trends.channel_mix(spark, sf001).collect()}
    summ = {(r.hub_id, r.hub_site): r for r in trends.quarter_kpi_summary(spark, sf001).where("year = 2023 AND quarter = 2").collect()}
    qoq = {(r.hub_id, r.hub_site): r for r in trends.site_qoq(spark, sf001).collect()}
    days = {(r.hub_id, r.hub_site, r.direction): r for r in traffic.weekday_extremes(spark, sf001).collect()}
    hours = {(r.hub_id, r.hub_site, r.direction): r for r in traffic.hour_extremes(spark, sf001).collect()}
    movers = {
        (r.hub_id, r.hub_site, r.channel, r.direction): r.name
        for r in packages.package_movers_quarterly(spark, sf001).where("year = 2023 AND quarter = 2").collect()
    }
    weather = {(r.hub_id, r.hub_site): r for r in traffic.quarter_weather_summary(spark, sf001).where("year = 2023 AND quarter = 2").collect()}
    assert q
    for key, r in q.items():
        m = mix.get(key)
        assert (r.retail_pct, r.member_pct) == ((m.retail_pct, m.member_pct) if m else (None, None))
        s = summ.get(key)
        assert r.avg_total_wash_counts == (s.total_wash_counts if s else None)
        assert r.avg_churn_rate == (s.churn_rate if s else None)
        assert r.qoq_total_wash_counts == qoq[key].qoq_total_wash_counts
        d = days.get((*key, "max"))
        assert r.busiest_day == (d.weekday if d else None)
        h = hours.get((*key, "min"))
        assert r.quietest_hour == (h.hour_label if h else None)
        assert r.retail_up == movers.get((*key, "retail", "up"))
        assert r.membership_down == movers.get((*key, "membership", "down"))
        w = weather.get(key)
        assert r.optimal_days == (w.optimal_days if w else None)


def test_sentences_for_a_rise_a_fall_no_change_and_a_missing_value(spark):
    panel_cols = (
        "total_wash_counts mom_washes revenue_per_car hub_avg_revenue_per_car churn_rate hub_avg_churn_rate capture_rate "
        "optimal_days washes_per_optimal_day avg12_total_wash_counts avg12_revenue_per_car avg12_capture_rate "
        "avg12_churn_rate avg12_arm_average_ticket avg12_retail_ticket_average"
    ).split()
    context_cols = (
        "region_unemployment unemploy_pct_ch_reg_nat gas_regional gas_pct_ch_reg_nat cpi_yoy_region cpi_yoy_national "
        "traffic_yoy_regional traffic_yoy_national"
    ).split()
    names = "busiest_day quietest_day busiest_hour quietest_hour retail_up retail_down membership_up membership_down".split()
    panel_cols += ["score", "retail_up_mom", "retail_down_mom", "membership_up_mom", "membership_down_mom", *names]

    def frame(keys, cols, rows):
        data = [(*k, *(v.get(c) for c in cols)) for k, v in rows]
        return spark.createDataFrame(data, keys + ", " + ", ".join(f"{c} {'string' if c in names else 'double'}" for c in cols))

    day, changes = date(2023, 5, 1), {1: 4.0, 2: -4.0, 3: 0.0, 4: None}
    panel = frame("hub_id bigint, hub_site int, site_id bigint, date date", panel_cols, [
        ((1, i, i, day), {"mom_washes": x, "revenue_per_car": None if x is None else 10 + x, "hub_avg_revenue_per_car": 10.0})
        for i, x in changes.items()
    ])
    panel = panel.unionByName(frame("hub_id bigint, hub_site int, site_id bigint, date date", panel_cols, [
        ((1, 5, 5, day), {
            "busiest_day": "Saturday", "quietest_day": "Tuesday", "busiest_hour": "1 PM", "quietest_hour": "7 AM", "score": 92.14,
            "retail_up": "Gold", "retail_up_mom": 6.1, "retail_down": "Basic", "retail_down_mom": -4.4,
            "membership_up": "Gold", "membership_up_mom": 0.0, "membership_down": "Gold", "membership_down_mom": 0.0,
        })
    ]))
    context = frame("site_id bigint, date date", context_cols, [
        ((i, day), {"cpi_yoy_region": x, "cpi_yoy_national": 1.3}) for i, x in changes.items()
    ])
    identity = spark.createDataFrame([(1, i, "OH") for i in range(1, 6)], "hub_id bigint, hub_site int, state string")
    got = {}
    for r in report_ops.report_insights(panel, context, identity).orderBy("hub_site", "section", "ordinal").collect():
        got.setdefault(r.hub_site, []).append(r.text)
    prices = "Consumer prices {} on the year in the division and rose 1.3% nationally."
    assert got == {
        1: [prices.format("rose 4.0%"), "Revenue per car was $14.00, $4.00 greater than the hub average of $10.00.",
            "Washes were 4.0% higher than the previous month."],
        2: [prices.format("fell 4.0%"), "Revenue per car was $6.00, $4.00 less than the hub average of $10.00.",
            "Washes were 4.0% lower than the previous month."],
        3: [prices.format("did not change"), "Revenue per car was $10.00, the same as the hub average of $10.00.",
            "Washes were the same as the previous month."],
        5: ["The site washed 92.1% of the cars expected for its weather, economy, season and history.",
            "Among retail packages, the share of Gold rose 6.1% and that of Basic fell 4.4%.",
            "Among membership plans, the share of Gold did not change.",
            "The busiest day of the week was Saturday, the quietest Tuesday.",
            "The busiest hour began at 1 PM, the quietest at 7 AM."],
    }
