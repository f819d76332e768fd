"""Package-mix jobs against their reference SQL on the sf0.01 tables, plus share laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitepulse.plans import packages
from tests.oracle import assert_same

NAMES = [
    "wash_lines",
    "retail_package_lines",
    "retail_package_counts",
    "membership_package_counts",
    "package_upgrade_flow",
    "package_tiers",
    "package_catalog",
    "package_share",
    "package_share_monthly",
    "complete_series",
    "package_qoq",
    "package_mom",
    "package_movers_quarterly",
    "package_movers_monthly",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(packages, name)
    sql = getattr(packages, f"{name.upper()}_SQL")
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_quarter_shares_total_100(spark, sf001):
    totals = (
        packages.package_share(spark, sf001)
        .groupBy("hub_id", "hub_site", "channel")
        .agg(F.sum("share").alias("t"))
        .collect()
    )
    assert totals
    assert all(abs(r.t - 100.0) < 1e-9 for r in totals)
