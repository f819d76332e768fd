"""Membership operators: pass events, the per-plan ledger and the site-month roll-up."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import AMOUNT_STATUSES, PASS_STATUSES
from sitepulse.operators.sales import dated_sales

PASS_COLUMNS = (
    "hub_id", "hub_site", "site_id", "saleid", "plantype", "plan_name", "status", "amount", "customercode", "year", "month",
)
LEDGER_KEYS = ("hub_id", "hub_site", "site_id", "year", "month", "plantype", "plan_name")
STATUS_NAMES = dict(PASS_STATUSES)


def pass_events(
    salepasses: DataFrame,
    sites: DataFrame,
    plantype: DataFrame,
    sale: DataFrame,
    since: date | None = date(2021, 1, 1),
    columns: Sequence[str] = PASS_COLUMNS,
) -> DataFrame:
    """Pass events with their site, plan name and the sale's month and customer (`columns` may also ask for the sale's `created`).

    Joins on (hub_id, site, sale id); repeated rows on either side multiply, as in
    the source system.
    """
    st = sites.select("hub_id", F.col("hub_site").alias("site"), "site_id")
    pl = (
        plantype.select(
            "hub_id",
            F.col("objid").alias("plantype"),
            F.when(F.trim(F.col("name")) != "", F.col("name")).alias("plan_name"),
        )
    )
    s = dated_sales(sale, since).select(
        "hub_id", "site", F.col("objid").alias("saleid"), "logdate", "created", "customercode"
    )
    ev = salepasses.join(st, ["hub_id", "site"]).join(pl, ["hub_id", "plantype"], "left")
    ev = ev.join(s, ["hub_id", "site", "saleid"])
    month = {"year": F.year("logdate"), "month": F.month("logdate")}
    return ev.withColumnRenamed("site", "hub_site").withColumns(month).select(*columns)


def membership_ledger(events: DataFrame) -> DataFrame:
    """Counts, amounts and distinct counts per site, month and plan, in one pass over the events.

    Distinct members and sales are found by grouping in steps. The first keeps just a count and an
    amount for each member who redeemed and each sale that ended a plan, and one for all other events of a
    status, so a task needs little memory and a site holding a third of the events is spread over many tasks.
    """
    status = F.col("status")
    member = F.when(status == 0, F.col("customercode")).alias("member")
    ended = F.when(status.isin(7, 29, 30), F.col("saleid")).alias("ended")
    found = events.groupBy(*LEDGER_KEYS, "status", member, ended).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    counts = [*STATUS_NAMES.values(), "redeem_customer_count"]
    amounts = [f"{STATUS_NAMES[code]}_amt" for code in AMOUNT_STATUSES]
    found = found.groupBy(*LEDGER_KEYS, "ended").agg(
        *[F.sum(F.when(status == code, F.col("n")).otherwise(0)).alias(name) for code, name in PASS_STATUSES],
        F.count("member").alias("redeem_customer_count"),
        *[F.sum(F.when(status == code, F.col("total"))).alias(name) for code, name in zip(AMOUNT_STATUSES, amounts)],
    )
    ends = F.col("ended").isNotNull()
    sums = found.groupBy(*LEDGER_KEYS).agg(
        *[F.sum(c).alias(c) for c in counts],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in amounts],
        F.count_if(ends).alias("distinct_terminated_discontinue_transfer_out"),
        F.count_if(ends & (F.col("discontinuing") + F.col("terminated") > 0)).alias("distinct_terminated_discontinue"),
    )
    return sums.select(*LEDGER_KEYS, *counts[:-1], *amounts, counts[-1], *sums.columns[-2:])


ROLLUP_COLUMNS = (
    "arms_redeemed",
    "redeem_customer_count",
    "arms_redeemed_revenue",
    "arms_joined",
    "arms_sold_transfer",
    "arms_sold_revenue",
    "arms_recharged",
    "arms_recharge_amt",
    "arms_terminated",
    "arms_discontinued",
    "arms_discontinuing_nxt_month",
    "arms_transfer_out",
    "arms_transfer_in",
    "distinct_arms_terminated",
)


def membership_rollup(ledger: DataFrame) -> DataFrame:
    """Site-month membership measures summed over plans.

    A customer on two plans counts twice in redeem_customer_count, because the
    per-plan distinct counts are added.
    """
    c = F.col
    return ledger.groupBy("hub_id", "hub_site", "site_id", "year", "month").agg(
        F.sum("redeemed").alias("arms_redeemed"),
        F.sum("redeem_customer_count").alias("redeem_customer_count"),
        F.sum("redeemed_amt").alias("arms_redeemed_revenue"),
        F.sum("joined").alias("arms_joined"),
        F.sum(c("joined") + c("transfer_in")).alias("arms_sold_transfer"),
        F.sum(c("joined_amt") + c("transfer_in_amt")).cast("decimal(38,2)").alias("arms_sold_revenue"),
        F.sum("renewed").alias("arms_recharged"),
        F.sum("renewed_amt").alias("arms_recharge_amt"),
        F.sum("terminated").alias("arms_terminated"),
        F.sum("discontinued").alias("arms_discontinued"),
        F.sum("discontinuing").alias("arms_discontinuing_nxt_month"),
        F.sum("transfer_out").alias("arms_transfer_out"),
        F.sum("transfer_in").alias("arms_transfer_in"),
        F.sum("distinct_terminated_discontinue").alias("distinct_arms_terminated"),
    )


def active_members_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct members per site-month across all plans.

    HyperLogLog++ sketches are built per partition and merged, so no raw customer
    codes are shuffled; a customer on two plans counts once.
    """
    return (
        events.where(F.col("status") == 0)
        .groupBy("hub_id", "hub_site", "year", "month")
        .agg(F.approx_count_distinct("customercode", rsd).alias("active_members"))
    )


def member_sketches(events: DataFrame, size_log2: int = 12) -> DataFrame:
    """One sketch of the redeeming members per site and month, a few kilobytes whatever their number.

    Sketches of several months or sites can be united. An estimate is off by about 2 % (one standard deviation).
    """
    members = events.where((F.col("status") == 0) & F.col("customercode").isNotNull())
    return members.groupBy("hub_id", "hub_site", "year", "month").agg(F.hll_sketch_agg("customercode", size_log2).alias("members"))


def period_members(sketches: DataFrame) -> DataFrame:
    """Approximate distinct members per month, quarter and year, for each site and for the whole hub, from their monthly sketches."""
    month = F.make_date("year", "month", F.lit(1))
    levels = F.array(
        F.struct(F.lit("site").alias("level"), F.col("hub_site")), F.struct(F.lit("hub").alias("level"), F.lit(None).cast("int").alias("hub_site"))
    )
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(month, p).alias("period_start")) for p in ("month", "quarter", "year")])
    rows = sketches.select("hub_id", "members", F.explode(levels).alias("at"), periods.alias("periods"))
    rows = rows.select("hub_id", "members", "at.*", F.explode("periods").alias("during")).select("hub_id", "level", "hub_site", "during.*", "members")
    return rows.groupBy("hub_id", "level", "hub_site", "period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("active_members")
    )


def cohort_retention(events: DataFrame, months_later: Sequence[int] = (1, 3, 6, 12)) -> DataFrame:
    """Share of the members joining at a site in a month who redeem a given number of months later.

    Events without a customer are left out. Each member's joins and redeeming months are
    gathered in one grouped pass; both are sets of months, so they stay small however
    many events a member has. Months after the last one with any event are not reported.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    last = events.agg(F.max(month)).scalar()
    members = events.where(F.col("customercode").isNotNull()).groupBy("hub_id", "customercode").agg(
        F.collect_set(F.when(F.col("status") == 1, F.struct("hub_site", month.alias("joined")))).alias("joins"),
        F.collect_set(F.when(F.col("status") == 0, month)).alias("redeemed"),
    )
    cohorts = members.select("hub_id", "redeemed", F.inline("joins")).withColumn(
        "months_later", F.explode(F.array(*map(F.lit, months_later)))
    )
    later = F.col("joined") + F.col("months_later")
    counts = cohorts.where(later <= last).groupBy("hub_id", "hub_site", "joined", "months_later").agg(
        F.count("*").alias("members"), F.count_if(F.array_contains("redeemed", later)).alias("retained")
    )
    return counts.select(
        "hub_id",
        "hub_site",
        F.make_date(F.floor(F.col("joined") / 12).cast("int"), F.col("joined") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later",
        "members",
        "retained",
        (F.lit(100.0) * F.col("retained") / F.col("members")).alias("retention_rate"),
    )


FAILED_CHARGES, RENEWED = (110, 120, 130), 3


def failed_charge_recovery(events: DataFrame, latest: Column, days: int = 30) -> DataFrame:
    """Failed charges per site and month, and how many of them the member made good within `days` days, at any site of the hub.

    A charge is a sale with a failed event. Each member's events are read once, from the last to the
    first, with the next renewal at hand, so failures and renewals are never paired. Charges too close
    to `latest`, the time of the last sale, have an open outcome and are left out.
    """
    next_renewal = F.expr(f"""
        min(CASE WHEN status = {RENEWED} THEN created END) OVER (
            PARTITION BY hub_id, customercode ORDER BY created DESC
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)""")
    events = events.where(F.col("customercode").isNotNull() & F.col("status").isin(RENEWED, *FAILED_CHARGES))
    wait = F.make_dt_interval(F.lit(days))
    failed = events.withColumn("renewal", next_renewal).where(F.col("status").isin(*FAILED_CHARGES) & (F.col("created") <= latest - wait))
    sales = failed.groupBy("hub_id", "hub_site", "year", "month", "saleid").agg(
        F.coalesce(F.bool_or(F.col("renewal") <= F.col("created") + wait), F.lit(False)).alias("recovered")
    )
    counts = sales.groupBy("hub_id", "hub_site", "year", "month").agg(
        F.count("*").alias("failed"), F.count_if("recovered").alias("recovered")
    )
    return counts.withColumn("recovery_rate", F.lit(100.0) * F.col("recovered") / F.col("failed"))
