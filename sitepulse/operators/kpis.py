"""Monthly KPIs: per site, pooled per hub and pooled per census division.

The KPI formulas are written once (`kpi_columns`) over six category amounts and
counts plus the membership redemptions, so the pooled tables apply exactly the
same rule to their sums.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import KPI_CATEGORIES
from sitepulse.functions.columns import first_of_month, month_index, quarter_of
from sitepulse.operators.membership import ROLLUP_COLUMNS

# Column stems of the six KPI categories in the category pivot.
ROLE_COLUMNS = {
    "basics": "express_basics",
    "pkgs": "express_pkgs",
    "rdmd": "arm_plan_extra_rdmd",
    "sold": "arm_plans_sold",
    "recharged": "arm_plans_recharged",
    "terminated": "arm_plans_terminated",
}
assert set(ROLE_COLUMNS) == set(KPI_CATEGORIES)

KPI_COLUMNS = (
    "total_wash_revenue",
    "total_wash_counts",
    "arm_plans_redeemed_amount",
    "arm_plans_redeemed_count",
    "arms_count_by_code",
    "retail_counts",
    "retail_revenue",
    "retail_ticket_average",
    "capture_rate",
    "arms_total_revenue",
    "churn_rate",
    "arm_average_ticket",
    "active_arm_count",
    "arm_usage_rate",
    "revenue_per_car",
)

# Inputs the KPI formulas read, besides the category columns.
KPI_INPUTS = tuple(f"{s}_{k}" for s in ROLE_COLUMNS.values() for k in ("amount", "count")) + (
    "arms_redeemed",
    "redeem_customer_count",
)


def kpi_columns() -> list[Column]:
    """The fifteen KPI expressions. A NULL operand or zero divisor yields NULL."""
    amt = {r: F.col(f"{s}_amount") for r, s in ROLE_COLUMNS.items()}
    cnt = {r: F.col(f"{s}_count") for r, s in ROLE_COLUMNS.items()}
    retail_revenue = amt["basics"] + amt["pkgs"] + amt["rdmd"]
    arms_total_revenue = amt["sold"] + amt["recharged"]
    total_wash_revenue = arms_total_revenue + retail_revenue
    retail_counts = cnt["basics"] - cnt["rdmd"]
    return [
        total_wash_revenue.cast("double").alias("total_wash_revenue"),
        cnt["basics"].alias("total_wash_counts"),
        amt["rdmd"].cast("double").alias("arm_plans_redeemed_amount"),
        cnt["rdmd"].alias("arm_plans_redeemed_count"),
        F.col("arms_redeemed").alias("arms_count_by_code"),
        retail_counts.alias("retail_counts"),
        retail_revenue.cast("double").alias("retail_revenue"),
        F.try_divide(retail_revenue.cast("double"), retail_counts.cast("double")).alias(
            "retail_ticket_average"
        ),
        F.try_divide(F.lit(100.0) * cnt["sold"], retail_counts.cast("double")).alias("capture_rate"),
        arms_total_revenue.cast("double").alias("arms_total_revenue"),
        F.try_divide(
            F.lit(100.0) * cnt["terminated"], (cnt["recharged"] + cnt["terminated"]).cast("double")
        ).alias("churn_rate"),
        F.try_divide(arms_total_revenue.cast("double"), cnt["rdmd"].cast("double")).alias(
            "arm_average_ticket"
        ),
        F.col("redeem_customer_count").alias("active_arm_count"),
        F.try_divide(
            F.col("arms_redeemed").cast("double"), F.col("redeem_customer_count").cast("double")
        ).alias("arm_usage_rate"),
        F.try_divide(total_wash_revenue.cast("double"), cnt["basics"].cast("double")).alias(
            "revenue_per_car"
        ),
    ]


def in_months(start: date | None, end: date | None) -> Column:
    """Month range on (year, month), both ends inclusive."""
    m = month_index()
    cond = F.lit(True)
    if start is not None:
        cond = cond & (m >= start.year * 12 + start.month - 1)
    if end is not None:
        cond = cond & (m <= end.year * 12 + end.month - 1)
    return cond


def kpi_base(
    pivot: DataFrame,
    rollup: DataFrame,
    start: date | None = date(2021, 1, 1),
    end: date | None = date(2023, 6, 1),
) -> DataFrame:
    """Site-months present in both the category pivot and the membership roll-up.

    Both sides are already reduced to one row per site-month, so the join moves
    aggregates, not facts. A month missing on either side disappears.
    """
    p = pivot.withColumnRenamed("site", "hub_site").where(in_months(start, end))
    r = rollup.where(in_months(start, end))
    return p.join(r, ["hub_id", "hub_site", "year", "month"])


def site_monthly_kpis(base: DataFrame) -> DataFrame:
    """Membership roll-up columns plus the fifteen KPIs, one row per site-month."""
    return base.select(
        "hub_id",
        "hub_site",
        "site_id",
        "year",
        "month",
        *ROLLUP_COLUMNS,
        first_of_month().alias("date"),
        quarter_of().alias("quarter"),
        *kpi_columns(),
    )


def _pooled(base: DataFrame, keys: list[str], extra: list[Column]) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in KPI_INPUTS]
    pooled = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sites"), *extra, *sums)
    return pooled


def hub_monthly_kpis(base: DataFrame) -> DataFrame:
    """KPIs of each hub and month, from the sums of its site rows."""
    pooled = _pooled(base, ["hub_id", "year", "month"], [])
    return pooled.select(
        "hub_id", "year", "month", first_of_month().alias("date"), "n_sites", *kpi_columns()
    )


def division_monthly_kpis(base: DataFrame, sites: DataFrame, geography: DataFrame) -> DataFrame:
    """KPIs pooled over all sites of a census division, across hubs."""
    geo = geography.select("state", "division")
    st = (
        sites.select("hub_id", "hub_site", "state").join(geo, "state", "left").drop("state")
    )
    with_div = base.join(st, ["hub_id", "hub_site"], "left")
    pooled = _pooled(
        with_div,
        ["division", "year", "month"],
        [F.count_distinct("hub_id").alias("n_hubs")],
    )
    return pooled.select(
        "division",
        "year",
        "month",
        first_of_month().alias("date"),
        "n_hubs",
        "n_sites",
        *kpi_columns(),
    )
