"""Economic context and site identity jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

from datetime import date

import pytest

from sitepulse.operators import indicators as ind
from sitepulse.plans import context
from tests.oracle import assert_same

NAMES = [
    "latest_indicator",
    "regional_vs_national",
    "indicator_yoy",
    "indicator_summary",
    "site_economic_context",
    "site_directory",
    "site_geography",
    "report_keys",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(context, name)
    sql = getattr(context, f"{name.upper()}_SQL")
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_late_state_series_uses_last_published_month(spark):
    # Unemployment: August 5.1, September 4.9, October not published (0); national 3.6.
    rows = [
        ("unemployment", "state", "NC", date(2023, 8, 1), 5.1),
        ("unemployment", "state", "NC", date(2023, 9, 1), 4.9),
        ("unemployment", "state", "NC", date(2023, 10, 1), 0.0),
        ("unemployment", "national", "US", date(2023, 9, 1), 3.6),
        ("unemployment", "national", "US", date(2023, 10, 1), 3.6),
    ]
    df = spark.createDataFrame(rows, "indicator string, level string, area string, date date, value double")
    usable = ind.usable_indicators(df)
    s = ind.indicator_summary(usable, ind.indicator_yoy(usable), date(2023, 10, 1), date(2023, 10, 1)).collect()
    assert len(s) == 1
    r = s[0]
    assert r.regional_date == date(2023, 9, 1)
    assert round(r.mom_pct, 6) == -3.921569
    assert round(r.reg_nat_pct, 6) == 36.111111
