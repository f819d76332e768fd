"""Physical plan checks: no Python UDF, no Cartesian or nested-loop join, no single-partition exchange."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from sitepulse.config import DEFAULT_PERIOD
from sitepulse.plans import context, documents, index, kpis, packages, reports, traffic, trends

JOBS = {
    "site_kpis": kpis.site_kpi_frame,
    "category_pivot": kpis.category_pivot,
    "membership_ledger": kpis.membership_ledger,
    "hub_monthly_kpis": kpis.hub_monthly_kpis,
    "division_monthly_kpis": kpis.division_monthly_kpis,
    "active_members_approx": kpis.active_members_approx,
    "yoy_monthly": trends.yoy_monthly,
    "site_qoq": trends.site_qoq,
    "hub_qoq": trends.hub_qoq,
    "trailing_average": trends.trailing_average,
    "peer_average": trends.peer_average,
    "current_snapshot": trends.current_snapshot,
    "site_month_spine": trends.site_month_spine,
    "channel_monthly": trends.channel_monthly,
    "retail_package_lines": packages.retail_package_lines,
    "package_catalog": packages.package_catalog,
    "package_share": packages.package_share,
    "complete_series": packages.complete_series,
    "package_mom": packages.package_mom,
    "package_movers_quarterly": packages.package_movers_quarterly,
    "weekday_extremes": traffic.weekday_extremes,
    "hour_extremes": traffic.hour_extremes,
    "weather_monthly": traffic.weather_monthly,
    "washes_per_optimal_day": traffic.washes_per_optimal_day,
    "latest_indicator": context.latest_indicator,
    "indicator_summary": context.indicator_summary,
    "site_economic_context": context.site_economic_context,
    "document_series": documents.document_series,
    "document_categories": documents.document_categories,
    "site_vs_peers": documents.site_vs_peers,
    "index_features": index.index_features,
    "report_insights": reports.report_insights,
}

FORBIDDEN = [
    r"CartesianProduct",
    r"BroadcastNestedLoopJoin",
    r"BatchEvalPython",
    r"ArrowEvalPython",
    r"SinglePartition",
]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_forbidden_operator(spark, sf0001, name, capsys):
    JOBS[name](spark, sf0001).explain(mode="extended")
    plan = capsys.readouterr().out
    plan = plan[plan.index("== Physical Plan ==") :]
    for pattern in FORBIDDEN:
        assert not re.search(pattern, plan), f"{name}: {pattern}\n{plan}"
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan), f"{name}: unpartitioned window\n{plan}"


def test_a_run_for_one_hub_gives_that_hubs_rows_and_filters_at_the_scan(spark, sf0001):
    every = trends.peer_average(spark, sf0001)
    hub = min(r.hub_id for r in every.select("hub_id").distinct().collect())
    one = trends.peer_average(spark, sf0001, replace(DEFAULT_PERIOD, hubs=(hub,)))
    assert sorted(one.collect(), key=str) == sorted(every.where(every.hub_id == hub).collect(), key=str)
    scans = [x for x in one._jdf.queryExecution().executedPlan().toString().splitlines() if "saleitems.parquet" in x]
    assert scans and all(f"EqualTo(hub_id,{hub})" in x or f"In(hub_id, [{hub}])" in x for x in scans)
