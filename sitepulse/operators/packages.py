"""Package mix operators: counts per package, shares, complete series,
quarterly and monthly changes and the biggest movers.

Retail packages are counted in car washes (retail_package_counts) and
membership plans in active members (membership_package_counts); both are
brought to one long frame `(hub_id, hub_site, channel, name, year, month, n)`
so every share operator serves both channels in one plan. All windows are
partitioned by site and channel (and month or quarter), over rows already
aggregated per package, so each partition holds a handful of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import SHARE_THRESHOLDS, TIER_WORDS
from sitepulse.functions.columns import (
    date_month_index,
    first_of_month,
    has_tier_word,
    pct_change,
    quarter_index,
    quarter_of,
    share_pct,
    tier_priority,
)
from sitepulse.operators.trends import month_between, shifted

SITE_CHANNEL = ("hub_id", "hub_site", "channel")
OTHER = "Other"


def retail_package_counts(retail_lines: DataFrame) -> DataFrame:
    """Retail car counts per site, month, package name (exactly as stored) and category."""
    return (
        retail_lines.groupBy("hub_id", "hub_site", "name", "reportcategory", "year", "month")
        .agg(F.count(F.lit(1)).alias("car_counts"))
        .select(
            "hub_id", "hub_site", "name", "reportcategory", "year", "month",
            first_of_month().alias("date"), "car_counts",
        )
    )


def membership_package_counts(ledger: DataFrame) -> DataFrame:
    """Active members per site, month and plan name (plans sharing a name are added)."""
    return (
        ledger.where(F.col("plan_name").isNotNull())
        .groupBy("hub_id", "hub_site", F.col("plan_name").alias("name"), "year", "month")
        .agg(F.sum("redeem_customer_count").alias("active_arms"))
        .select("hub_id", "hub_site", "name", "year", "month", first_of_month().alias("date"), "active_arms")
    )


def channel_counts(retail_counts: DataFrame, member_counts: DataFrame) -> DataFrame:
    """Both channels as one long frame of (site, channel, name, month, n)."""
    r = retail_counts.select(
        "hub_id", "hub_site", F.lit("retail").alias("channel"), "name", "year", "month",
        F.col("car_counts").alias("n"),
    )
    m = member_counts.select(
        "hub_id", "hub_site", F.lit("membership").alias("channel"), "name", "year", "month",
        F.col("active_arms").alias("n"),
    )
    return r.unionByName(m)


def threshold_for(channel: Column, thresholds: Mapping[str, float] = SHARE_THRESHOLDS) -> Column:
    expr = None
    for ch, t in thresholds.items():
        expr = F.when(channel == ch, F.lit(float(t))) if expr is None else expr.when(channel == ch, F.lit(float(t)))
    return expr.otherwise(F.lit(0.0))


def package_tiers(item: DataFrame, plantype: DataFrame, hubs: DataFrame, words: Sequence[str] = TIER_WORDS) -> DataFrame:
    """Tier priority of every retail package name and membership plan name per hub."""
    hb = hubs.select("hub_id", "package_categories")
    retail = (
        item.join(hb, "hub_id")
        .where(F.array_contains("package_categories", F.col("reportcategory")))
        .select("hub_id", F.lit("retail").alias("channel"), "name")
    )
    member = plantype.where(F.col("name").isNotNull()).select(
        "hub_id", F.lit("membership").alias("channel"), "name"
    )
    return (
        retail.unionByName(member)
        .distinct()
        .select(
            "hub_id", "channel", "name",
            tier_priority("name", words).alias("priority"),
            has_tier_word("name", words).alias("has_tier_word"),
        )
    )


def package_catalog(counts: DataFrame, start: date, end: date, words: Sequence[str] = TIER_WORDS) -> DataFrame:
    """One ordered package list per site over both channels, ordered by priority then name."""
    q = counts.where(month_between(first_of_month(), start, end))
    names = q.groupBy("hub_id", "hub_site", "name").agg(
        F.max(F.col("channel") == "retail").alias("in_retail"),
        F.max(F.col("channel") == "membership").alias("in_membership"),
    )
    pr = tier_priority("name", words)
    w = Window.partitionBy("hub_id", "hub_site").orderBy(pr, F.col("name"))
    return names.select(
        "hub_id", "hub_site", "name", pr.alias("priority"),
        F.row_number().over(w).cast("int").alias("ordinal"), "in_retail", "in_membership",
    )


def _merge_small(shares: DataFrame, keys: Sequence[str], thresholds: Mapping[str, float], words: Sequence[str]) -> DataFrame:
    """Shares at or below the channel threshold merge into one 'Other' row."""
    small = F.col("share") <= threshold_for(F.col("channel"), thresholds)
    merged = shares.withColumn("name", F.when(small, F.lit(OTHER)).otherwise(F.col("name"))).withColumn(
        "_other", small
    )
    return merged.groupBy(*keys, "name").agg(
        F.sum("share").alias("share"),
        F.max("_other").alias("_other"),
    ).withColumn(
        "priority", F.when(F.col("_other"), F.lit(len(words))).otherwise(tier_priority("name", words))
    ).drop("_other")


def package_share(
    counts: DataFrame,
    start: date,
    end: date,
    thresholds: Mapping[str, float] = SHARE_THRESHOLDS,
    words: Sequence[str] = TIER_WORDS,
    keys: Sequence[str] = SITE_CHANNEL,
) -> DataFrame:
    """Each package's percentage of the period per site and channel, or per hub and channel if `keys` say so; small shares merge into 'Other'."""
    q = counts.where(month_between(first_of_month(), start, end))
    per_name = q.groupBy(*keys, "name").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(*keys)
    shares = per_name.withColumn("share", share_pct(F.col("n"), F.sum("n").over(w))).where(
        F.col("share").isNotNull()
    )
    return _merge_small(shares, keys, thresholds, words).select(
        *keys, "name", "priority", "share"
    )


def package_share_monthly(counts: DataFrame, start: date, end: date, words: Sequence[str] = TIER_WORDS) -> DataFrame:
    """Monthly percentage of each tier-named package among the tier-named packages of the site and channel."""
    q = counts.where(month_between(first_of_month(), start, end) & has_tier_word("name", words))
    per = q.groupBy(*SITE_CHANNEL, first_of_month().alias("date"), "name").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(*SITE_CHANNEL, "date")
    return (
        per.withColumn("share", share_pct(F.col("n"), F.sum("n").over(w)))
        .where(F.col("share") > 0)
        .select(*SITE_CHANNEL, "date", "name", tier_priority("name", words).alias("priority"), "share")
    )


def complete_series(monthly: DataFrame) -> DataFrame:
    """Series worth drawing: names with at least two months, present in every remaining month."""
    by_name = Window.partitionBy(*SITE_CHANNEL, "name")
    long_enough = monthly.withColumn("_n", F.count(F.lit(1)).over(by_name)).where(F.col("_n") >= 2)
    by_site = Window.partitionBy(*SITE_CHANNEL)
    return (
        long_enough.withColumn("_months", F.size(F.collect_set("date").over(by_site)))
        .where(F.col("_n") == F.col("_months"))
        .select(*monthly.columns)
    )


def package_qoq(
    counts: DataFrame, since: date | None = date(2021, 1, 1), thresholds: Mapping[str, float] = SHARE_THRESHOLDS
) -> DataFrame:
    """Quarterly share as a fraction and its relative change on the prior and year-earlier quarter.

    Shares at or below threshold/100 are dropped first; a dropped or zero base
    gives NULL.
    """
    q = counts
    if since is not None:
        q = q.where(first_of_month() >= F.lit(since))
    per = q.groupBy(*SITE_CHANNEL, "year", quarter_of().alias("quarter"), "name").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(*SITE_CHANNEL, "year", "quarter")
    shares = per.withColumn(
        "share", F.try_divide(F.col("n").cast("double"), F.sum("n").over(w).cast("double"))
    ).where(F.col("share") > threshold_for(F.col("channel"), thresholds) / 100.0)
    shares = shares.withColumn("_q", quarter_index())
    keys = [*SITE_CHANNEL, "name"]
    return shares.select(
        *SITE_CHANNEL, "year", "quarter", "name", "share",
        pct_change(F.col("share"), shifted("share", keys, "_q", 1)).alias("qoq"),
        pct_change(F.col("share"), shifted("share", keys, "_q", 4)).alias("qoq_yoy"),
    )


def package_mom(
    counts: DataFrame,
    start: date,
    end: date,
    thresholds: Mapping[str, float] = SHARE_THRESHOLDS,
    words: Sequence[str] = TIER_WORDS,
) -> DataFrame:
    """Monthly shares (small ones merged into 'Other'), rounded to 1 place, and their change on the previous month."""
    q = counts.where(month_between(first_of_month(), start, end))
    per = q.groupBy(*SITE_CHANNEL, first_of_month().alias("date"), "name").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(*SITE_CHANNEL, "date")
    shares = per.withColumn("share", share_pct(F.col("n"), F.sum("n").over(w))).where(
        F.col("share").isNotNull()
    )
    merged = _merge_small(shares, [*SITE_CHANNEL, "date"], thresholds, words)
    rounded = merged.withColumn("share", F.bround("share", 1)).withColumn("_m", date_month_index("date"))
    prev = shifted("share", [*SITE_CHANNEL, "name"], "_m", 1)
    return rounded.select(
        *SITE_CHANNEL, "date", "name", "share", F.bround(pct_change(F.col("share"), prev), 1).alias("mom")
    )


def movers(changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Largest ('up') and smallest ('down') non-NULL change per group; ties to the first name.

    A plain aggregation over (value, name) structs, so it is partially
    aggregated before the shuffle.
    """
    v = F.col(value)
    cand = changes.where(v.isNotNull())
    agg = cand.groupBy(*keys).agg(
        F.min(F.struct((-v).alias("k"), F.col("name").alias("name"), v.alias("v"))).alias("up"),
        F.min(F.struct(v.alias("k"), F.col("name").alias("name"), v.alias("v"))).alias("down"),
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit("up").alias("direction"), F.col("up.name").alias("name"), F.col("up.v").alias(value)),
            F.struct(F.lit("down").alias("direction"), F.col("down.name").alias("name"), F.col("down.v").alias(value)),
        )
    ).alias("_r")
    return agg.select(*keys, rows).select(*keys, "_r.direction", "_r.name", f"_r.{value}")


def package_upgrade_flow(lines: DataFrame, salevehicles: DataFrame) -> DataFrame:
    """Moves of retail customers between package tiers from one visit to the next.

    `lines` are retail package lines with the sale's time `created`. A visit is a sale with a
    tier-named package and a recognised vehicle; it takes the highest tier among its
    lines. Visits follow each other over all sites of the hub, and count at the later one's site and month.
    """
    visits = lines.where(has_tier_word("name")).groupBy("hub_id", "hub_site", "sale_id").agg(
        F.max(tier_priority("name")).alias("tier"),
        F.min("created").alias("created"),
        F.min("year").alias("year"),
        F.min("month").alias("month"),
    )
    vehicles = salevehicles.where(F.col("vehicle").isNotNull()).select(
        "hub_id", F.col("site").alias("hub_site"), F.col("saleid").alias("sale_id"), "vehicle"
    ).distinct()
    in_order = Window.partitionBy("hub_id", "vehicle").orderBy("created", "hub_site", "sale_id")
    moves = visits.join(vehicles, ["hub_id", "hub_site", "sale_id"]).withColumn("before", F.lag("tier").over(in_order))
    word = lambda tier: F.element_at(F.array(*[F.lit(w.lower()) for w in TIER_WORDS]), F.col(tier) + 1)
    return (
        moves.where(F.col("before").isNotNull())
        .groupBy("hub_id", "hub_site", "year", "month", word("before").alias("from_tier"), word("tier").alias("to_tier"))
        .agg(F.count("*").alias("moves"), F.countDistinct("vehicle").alias("customers"))
    )
