"""Revenue movement, conversion of retail cars, reconciled redemptions and the busiest hour."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import accounts as ops
from sitepulse.plans import accounts, traffic
from tests.oracle import assert_same

CASES = [
    ("recurring_revenue_movement", accounts.recurring_revenue_movement, accounts.RECURRING_REVENUE_MOVEMENT_SQL),
    ("retail_member_conversion", accounts.retail_member_conversion, accounts.RETAIL_MEMBER_CONVERSION_SQL),
    ("redemption_reconciliation", accounts.redemption_reconciliation, accounts.REDEMPTION_RECONCILIATION_SQL),
    ("busiest_hour", traffic.busiest_hour, traffic.BUSIEST_HOUR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_revenue_movement_explains_each_change(spark):
    events = [  # member, month, amount
        ("a", 1, 10), ("a", 2, 15), ("a", 2, 5), ("a", 3, 8), ("a", 6, 8),  # grows, shrinks, is lost and returns
        ("b", 1, 0), ("b", 2, 7), ("b ", 1, 1),  # pays nothing at first; another code
        (None, 1, 99), ("c", 6, 3),
    ]
    rows = [(1, m, 2022, month, 3, Decimal(n)) for m, month, n in events] + [(1, "a", 2022, 7, 0, Decimal(50)), (2, "a", 2022, 1, 1, Decimal(4))]
    table = spark.createDataFrame(rows, "hub_id bigint, customercode string, year int, month int, status int, amount decimal(18,2)")
    got = {(r.hub_id, r.date): tuple(map(int, r[2:])) for r in ops.revenue_movement(table).collect()}
    assert got == {  # opening, new, returned, expansion, contraction, lost, closing, paying members
        (1, date(2022, 1, 1)): (0, 11, 0, 0, 0, 0, 11, 2),
        (1, date(2022, 2, 1)): (11, 7, 0, 10, 0, -1, 27, 2),
        (1, date(2022, 3, 1)): (27, 0, 0, 0, -12, -7, 8, 1),
        (1, date(2022, 4, 1)): (8, 0, 0, 0, 0, -8, 0, 0),
        (1, date(2022, 5, 1)): (0, 0, 0, 0, 0, 0, 0, 0),
        (1, date(2022, 6, 1)): (0, 3, 8, 0, 0, 0, 11, 2),
        (2, date(2022, 1, 1)): (0, 4, 0, 0, 0, 0, 4, 1),
    }


def test_car_converts_within_exactly_ninety_days(spark):
    start, day, moment = datetime(2022, 3, 1, 9), timedelta(days=1), timedelta(microseconds=1)
    visits = [  # car, site, sale, member wash, time
        (1, 1, 1, False, start), (1, 2, 2, True, start + 90 * day), (2, 1, 3, False, start), (2, 1, 4, True, start + 90 * day + moment),
        (3, 1, 5, False, start), (3, 1, 6, True, start),  # already a member
        (4, 1, 7, False, start + 91 * day), (None, 1, 8, False, start), (5, 2, 9, False, start), (5, 1, 10, False, start),  # open; unread; first at site 1
    ]
    rows = [(1, site, sale, member, time, time.year, time.month, 0) for _, site, sale, member, time in visits] * 2
    table = spark.createDataFrame(rows, "hub_id bigint, hub_site int, sale_id bigint, member boolean, created timestamp_ntz, year int, month int, status int")
    cars = spark.createDataFrame([(1, site, sale, car) for car, site, sale, _, _ in visits], "hub_id bigint, site int, saleid bigint, vehicle bigint")
    got = ops.retail_conversion(table.where("NOT member"), table.where("member").withColumnRenamed("sale_id", "saleid"), cars, F.lit(start + 180 * day).cast("timestamp_ntz"))
    assert [tuple(r) for r in got.collect()] == [(1, 1, 2022, 3, 3, 1, 100 / 3)]


def test_unmatched_and_lost_redemptions_are_written(spark, sf0001, scratch):
    total = accounts.redemption_reconciliation(spark, sf0001, out=scratch).agg(F.sum("till_only"), F.sum("membership_only")).first()
    written = {r.lacking: r["count"] for r in spark.read.parquet(f"{scratch}/unmatched_redemptions").groupBy("lacking").count().collect()}
    assert (written.get("membership", 0), written.get("till", 0)) == tuple(total)
    lost = spark.read.parquet(f"{scratch}/redemptions_without_sale").select("hub_id", F.col("hub_site").alias("site"), F.col("sale_id").alias("objid"))
    sale = spark.read.parquet(f"{sf0001}/sale.parquet")
    assert lost.count() > 0 and lost.join(sale, ["hub_id", "site", "objid"]).count() == 0
