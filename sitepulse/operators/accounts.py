"""Member accounts over time: movement of membership revenue, conversion of retail cars, and redemptions that one system lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import PASS_STATUSES

MONEY = "decimal(38,2)"
#: Why a member pays another amount than in the month before.
MOVEMENTS = ("new_members", "returned", "expansion", "contraction", "lost")
_CODES = {name: code for code, name in PASS_STATUSES}
PAYING = [_CODES[name] for name in ("joined", "transfer_in", "renewed")]
REDEEMED = _CODES["redeemed"]


def revenue_movement(events: DataFrame) -> DataFrame:
    """Each hub's membership revenue per month, and what new, returned, growing, shrinking and lost members add to the month before.

    Events without a customer are left out. They are summed per member and month first, so the sort behind the
    comparison handles at most one row for each month of a member. A member who stops paying is counted as lost in
    the month after, unless the hub has no later month. Months without payments are filled in.
    """
    paid = (
        events.where(F.col("status").isin(PAYING) & F.col("customercode").isNotNull())
        .groupBy("hub_id", "customercode", F.make_date("year", "month", F.lit(1)).alias("date"))
        .agg(F.sum("amount").cast(MONEY).alias("paid"))
    )
    months = Window.partitionBy("hub_id", "customercode").orderBy("date")
    payment = F.when(F.col("paid") != 0, F.struct("date", "paid"))
    paid = paid.withColumns({
        "before": F.last(payment, ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.first(payment, ignorenulls=True).over(months.rowsBetween(1, Window.unboundedFollowing)),
    })
    following, pays = F.add_months("date", 1), F.col("paid") != 0
    stays = F.coalesce(F.add_months("before.date", 1) == F.col("date"), F.lit(False))
    kind = (
        F.when(F.col("before").isNull(), "new_members").when(~stays, "returned")
        .when(F.col("paid") > F.col("before.paid"), "expansion").otherwise("contraction")
    )
    change = F.col("paid") - F.when(stays, F.col("before.paid")).otherwise(0)
    stops = pays & F.coalesce(F.col("after.date") != following, F.lit(True))

    def step(date: Column, kind: Column, change: Column, paid: Column, paying: Column) -> Column:
        columns = {"date": date, "kind": kind, "change": change.cast(MONEY), "paid": paid.cast(MONEY), "paying": paying}
        return F.struct(*[c.alias(name) for name, c in columns.items()])

    steps = paid.select("hub_id", F.inline(F.array(
        step(F.col("date"), F.when(pays, kind), change, F.col("paid"), pays),
        step(F.when(stops, following), F.lit("lost"), -F.col("paid"), F.lit(0), F.lit(None).cast("boolean")),
    ))).where(F.col("date").isNotNull())
    sums = steps.groupBy("hub_id", "date").agg(
        *[F.sum(F.when(F.col("kind") == m, F.col("change"))).alias(m) for m in MOVEMENTS],
        F.sum("paid").alias("closing"), F.count_if("paying").alias("paying_members"), F.count("paying").alias("payments"),
    )
    hub = Window.partitionBy("hub_id")
    sums = sums.withColumn("last", F.max(F.when(F.col("payments") > 0, F.col("date"))).over(hub)).where(F.col("date") <= F.col("last"))
    until = F.coalesce(F.add_months(F.lead("date").over(hub.orderBy("date")), -1), F.col("date"))
    filled = sums.withColumn("until", until).withColumn("at", F.explode(F.expr("sequence(date, until, interval 1 month)")))

    def own(name: str, kind: str) -> Column:
        return F.coalesce(F.when(F.col("at") == F.col("date"), F.col(name)), F.lit(0)).cast(kind).alias(name)

    filled = filled.select("hub_id", F.col("at").alias("date"), *[own(c, MONEY) for c in (*MOVEMENTS, "closing")], own("paying_members", "bigint"))
    opening = F.coalesce(F.lag("closing").over(hub.orderBy("date")), F.lit(0)).cast(MONEY).alias("opening")
    return filled.select("hub_id", "date", opening, *MOVEMENTS, "closing", "paying_members")


def retail_conversion(retail: DataFrame, events: DataFrame, vehicles: DataFrame, latest: Column, days: int = 90) -> DataFrame:
    """New retail cars per site and month of their first visit, and how many became member cars within `days` days, at any site of the hub.

    Only a car's first retail visit and its first member wash matter, so both are found by one grouped
    pass over all visits. A car whose first member wash isn't later than its first retail visit is not new. Cars
    whose first visit is too close to `latest`, the time of the last sale, have an open outcome and are left out.
    """
    visit = ["hub_id", "hub_site", "sale_id", "created", "year", "month"]
    washes = events.where(F.col("status") == REDEEMED).withColumnRenamed("saleid", "sale_id")
    visits = retail.select(*visit, F.lit(False).alias("member")).unionByName(washes.select(*visit, F.lit(True).alias("member")))
    cars = vehicles.where(F.col("vehicle").isNotNull()).select("hub_id", F.col("site").alias("hub_site"), F.col("saleid").alias("sale_id"), "vehicle")
    firsts = visits.join(cars, ["hub_id", "hub_site", "sale_id"]).groupBy("hub_id", "vehicle").agg(
        F.min(F.when(~F.col("member"), F.struct("created", "hub_site", "sale_id", "year", "month"))).alias("first"),
        F.min(F.when(F.col("member"), F.col("created"))).alias("joined"),
    )
    wait, start = F.make_dt_interval(F.lit(days)), F.col("first.created")
    new = firsts.where((start <= latest - wait) & F.coalesce(F.col("joined") > start, F.lit(True)))
    counts = new.groupBy("hub_id", "first.hub_site", "first.year", "first.month").agg(
        F.count("*").alias("new_cars"), F.count_if(F.col("joined") <= start + wait).alias("converted")
    )
    return counts.withColumn("conversion_rate", F.lit(100.0) * F.col("converted") / F.col("new_cars"))


def redemptions(saleitems: DataFrame, item: DataFrame, hubs: DataFrame, salepasses: DataFrame, sale: DataFrame) -> DataFrame:
    """Every sale with a member redemption at the till or in the membership system: on which sides, the till's amount, and its business day.

    Both sides are reduced to one row for each sale before the sales are joined. `known` tells whether the sale exists.
    """
    key = ["hub_id", "site", "saleid"]
    kinds = item.select("hub_id", F.col("objid").alias("item"), "reportcategory").join(hubs.select("hub_id", "redemption_category"), "hub_id")
    kinds = kinds.where(F.col("reportcategory") == F.col("redemption_category")).select("hub_id", "item")
    till = saleitems.join(kinds, ["hub_id", "item"]).select(*key, F.lit(True).alias("till"), "amt")
    passes = salepasses.where(F.col("status") == REDEEMED).select(*key, F.lit(False).alias("till"), F.lit(None).cast("decimal(18,2)").alias("amt"))
    sides = till.unionByName(passes).groupBy(*key).agg(
        F.bool_or("till").alias("at_till"), F.bool_or(~F.col("till")).alias("in_membership"), F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(28,2)").alias("amount")
    )
    sales = sale.groupBy("hub_id", "site", F.col("objid").alias("saleid")).agg(F.max("logdate").alias("logdate"), F.lit(True).alias("known"))
    found = sides.join(sales, key, "left").withColumn("known", F.coalesce("known", F.lit(False)))
    return found.withColumnRenamed("site", "hub_site").withColumnRenamed("saleid", "sale_id")


def reconciled(sales: DataFrame) -> DataFrame:
    """Sales with a redemption per site and month: on both sides, at the till only and in the membership system only."""
    till, membership = F.col("at_till"), F.col("in_membership")
    return sales.groupBy("hub_id", "hub_site", F.year("logdate").alias("year"), F.month("logdate").alias("month")).agg(
        F.count_if(till & membership).alias("matched"),
        F.count_if(till & ~membership).alias("till_only"),
        F.count_if(~till & membership).alias("membership_only"),
        F.coalesce(F.sum(F.when(~membership, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("till_only_amount"),
    )
