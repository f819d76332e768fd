"""Failed charges, quarterly sentences and member sketches on hand-written rows, and against reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from sitepulse.operators import membership as ops
from sitepulse.operators import reports as report_ops
from sitepulse.plans import kpis, reports
from tests.oracle import assert_same


def test_failed_charges_match_reference_sql(spark, sf001):
    assert assert_same(kpis.failed_charge_recovery(spark, sf001), sf001, kpis.FAILED_CHARGE_RECOVERY_SQL) > 0


def test_failed_charge_is_made_good_within_exactly_thirty_days_at_any_site(spark):
    start, day, moment = datetime(2022, 3, 1, 9), timedelta(days=1), timedelta(microseconds=1)
    events = [  # site, sale, status, member, time
        (1, 1, 120, "a", start), (2, 2, 3, "a", start + 30 * day),  # on the last moment, at another site
        (1, 3, 110, "b", start), (1, 4, 3, "b", start + 30 * day + moment),  # just too late
        (1, 5, 130, "c", start), (1, 5, 3, "c", start),  # a renewal in the same moment doesn't count
        (1, 6, 120, "d", start), (1, 7, 120, "d", start + day), (1, 7, 110, "d", start + day), (1, 8, 3, "d", start + 2 * day),  # one renewal for two
        (1, 9, 120, "e ", start), (1, 10, 3, "e", start + day),  # another code
        (1, 11, 120, None, start), (1, 12, 120, "f", start + 31 * day),  # nobody; outcome still open
        (1, 13, 120, "a", start - 60 * day),
    ]
    rows = [(1, site, sale, status, member, time, time.year, time.month) for site, sale, status, member, time in events]
    table = spark.createDataFrame(rows * 2, "hub_id bigint, hub_site int, saleid bigint, status int, customercode string, created timestamp_ntz, year int, month int")
    got = ops.failed_charge_recovery(table, F.lit(start + 60 * day).cast("timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2021, 12, 1, 0, 0.0), (1, 1, 2022, 3, 6, 3, 50.0)]


def test_quarterly_sentences_match_reference_sql(spark, sf001):
    assert assert_same(reports.quarterly_insights(spark, sf001), sf001, reports.QUARTERLY_INSIGHTS_SQL) > 0


def test_quarterly_sentences_of_zero_negative_and_missing_numbers(spark):
    changes = spark.createDataFrame(
        [(1, 7, 2023, 2, -0.04, 1234.25, None, -12.75)],
        "hub_id bigint, hub_site int, year int, quarter int, qoq_total_wash_counts double, qoq_total_wash_revenue double, qoq_churn_rate double, qoq_capture_rate double",
    )
    weather = spark.createDataFrame([(1, 7, 2023, 2, 81, 12.5), (1, 7, 2023, 1, 3, 3.0)], "hub_id bigint, hub_site int, year int, quarter int, optimal_days bigint, avg_washes_per_optimal_day double")
    assert {r.ordinal: r.text for r in report_ops.quarterly_insights(changes, weather).collect()} == {
        1: "Total wash volume changed by 0.0% compared to last quarter",
        2: "Total revenue changed by 1234.2%",
        4: "Average capture rate changed by -12.8%",
        5: "Quarter 2 2023 experienced approximately 81 days of optimal car wash weather",
        6: "Site 7 washed approximately 12 cars per optimal wash day in Quarter 2 2023.",
    }
    assert {r.ordinal for r in report_ops.quarterly_insights(changes, weather.limit(0)).collect()} == {1, 2, 4}


def test_members_of_longer_periods_come_from_monthly_sketches(spark):
    rows = [(1, site, 2022, month, 0, f"m{i}") for site, month, members in ((1, 1, range(900)), (1, 3, range(600, 1500)), (2, 4, range(50))) for i in members]
    rows += [(1, 1, 2022, 1, 3, "other status"), (1, 1, 2022, 1, 0, None)]
    events = spark.createDataFrame(rows * 2, "hub_id bigint, hub_site int, year int, month int, status int, customercode string")
    got = {(r.level, r.hub_site, r.period, r.period_start): r.active_members for r in ops.period_members(ops.member_sketches(events)).collect()}
    want = {("hub", None, "year", date(2022, 1, 1)): 1500, ("site", 1, "year", date(2022, 1, 1)): 1500, ("site", 2, "year", date(2022, 1, 1)): 50}
    for level, site in (("site", 1), ("hub", None)):
        want |= {(level, site, "month", date(2022, 1, 1)): 900, (level, site, "month", date(2022, 3, 1)): 900, (level, site, "quarter", date(2022, 1, 1)): 1500}
    for level, site in (("site", 2), ("hub", None)):
        want |= {(level, site, "month", date(2022, 4, 1)): 50, (level, site, "quarter", date(2022, 4, 1)): 50}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.08 * n for k, n in want.items())


def test_ledger_counts_each_member_and_ended_sale_once(spark):
    """Made-up events: a member redeems twice, an anonymous one once, and sale 7 ends a plan with two statuses."""
    rows = [(0, 1, "m", 2), (0, 2, "m", 2), (0, 3, None, 2), (7, 7, "m", 0), (30, 7, "m", 5), (30, 8, "m", None), (29, 9, None, 1), (99, 10, "x", 1)]
    events = spark.createDataFrame(rows, "status int, saleid bigint, customercode string, paid int").selectExpr(
        "*", "CAST(paid AS decimal(18,2)) AS amount", "1L AS hub_id", "1 AS hub_site", "1L AS site_id", "2022 AS year", "5 AS month", "CAST(NULL AS bigint) AS plantype", "CAST(NULL AS string) AS plan_name"
    )
    ledger = ops.membership_ledger(events)
    row = ledger.first()
    assert (row.redeemed, row.redeem_customer_count, row.redeemed_amt, row.joined, row.joined_amt) == (3, 1, 6, 0, 0)
    assert (row.discontinuing, row.terminated, row.transfer_out, row.transfer_out_amt) == (1, 1, 2, 5)
    assert (row.distinct_terminated_discontinue_transfer_out, row.distinct_terminated_discontinue) == (3, 2)
    # No event is copied for each of the distinct counts.
    assert "Expand" not in ledger._jdf.queryExecution().toString()
