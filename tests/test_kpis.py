"""KPI chain against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from sitepulse.plans import kpis
from tests.oracle import assert_same

CASES = [
    ("sale_lines", kpis.sale_lines, kpis.SALE_LINES_SQL),
    ("category_totals", kpis.category_totals, kpis.CATEGORY_TOTALS_SQL),
    ("category_pivot", kpis.category_pivot, kpis.CATEGORY_PIVOT_SQL),
    ("pass_events", kpis.pass_events, kpis.PASS_EVENTS_SQL),
    ("membership_ledger", kpis.membership_ledger, kpis.MEMBERSHIP_LEDGER_SQL),
    ("membership_cohort_retention", kpis.membership_cohort_retention, kpis.MEMBERSHIP_COHORT_RETENTION_SQL),
    ("membership_rollup", kpis.membership_rollup, kpis.MEMBERSHIP_ROLLUP_SQL),
    ("site_monthly_kpis", kpis.site_monthly_kpis, kpis.SITE_MONTHLY_KPIS_SQL),
    ("hub_monthly_kpis", kpis.hub_monthly_kpis, kpis.HUB_MONTHLY_KPIS_SQL),
    ("division_monthly_kpis", kpis.division_monthly_kpis, kpis.DIVISION_MONTHLY_KPIS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    assert n > 0


def test_spark_sql_over_views_equals_dataframe_plan(spark, sf001):
    a = kpis.site_monthly_kpis_sql(spark, sf001)
    b = kpis.site_kpi_frame(spark, sf001)
    assert a.columns == b.columns
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
