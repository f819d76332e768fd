"""Traffic and weather jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from sitepulse.plans import traffic
from tests.oracle import assert_same

NAMES = [
    "weekday_counts",
    "hour_counts",
    "weekday_profile",
    "hour_profile",
    "weekday_extremes",
    "hour_extremes",
    "weather_monthly",
    "optimal_weather_days",
    "weather_wash_mart",
    "washes_per_optimal_day",
    "quarter_weather_summary",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(traffic, name)
    sql = getattr(traffic, f"{name.upper()}_SQL")
    assert assert_same(job(spark, sf001), sf001, sql) > 0
