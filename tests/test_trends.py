"""Trend jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from sitepulse.plans import trends
from tests.oracle import assert_same

NAMES = [
    "yoy_monthly",
    "site_qoq",
    "hub_qoq",
    "trailing_average",
    "mom_change",
    "lag_features",
    "current_snapshot",
    "peer_average",
    "site_month_spine",
    "quarter_kpi_summary",
    "channel_mix",
    "channel_monthly",
    "site_rank_in_hub",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(trends, name)
    sql = getattr(trends, f"{name.upper()}_SQL")
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_metric_matrix_holds_every_value_by_hub_and_site(spark, sf001):
    rows = trends.site_kpi_frame(spark, sf001).select("hub_id", "date", "hub_site", "total_wash_counts").collect()
    want = {(r.hub_id, r.date, r.hub_site): r.total_wash_counts for r in rows}
    got = {(r.hub_id, r.date, site): n for r in trends.metric_matrix(spark, sf001).collect() for site, n in r.sites.items()}
    assert got == want
    hub = rows[0].hub_id
    one = trends.metric_matrix(spark, sf001, hub=hub)
    cells = {(hub, r.date, int(c[5:])): r[c] for r in one.collect() for c in one.columns if c.startswith("site_") and r[c] is not None}
    assert cells == {k: n for k, n in want.items() if k[0] == hub and n is not None}
