"""Trend operators over site-month KPI rows: calendar shifts, trailing means,
quarterly changes, peers, snapshots and spines.

Every window is partitioned by site (or hub, or hub and month) and works on
rows already aggregated to one per site-month, so a partition holds at most a
few dozen rows however large the facts are. Shifts are by calendar position
(range frames on a month or quarter index), never by row count, so a missing
month yields NULL instead of a shifted base.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.columns import chart_month_label, date_month_index, pct_change, quarter_index

SITE = ("hub_id", "hub_site")
MAIN_KPIS = ("total_wash_counts", "total_wash_revenue", "revenue_per_car", "capture_rate", "churn_rate")


def shifted(value: Column | str, keys: Sequence[str], index: str, n: int, align: str = "calendar") -> Column:
    """Value of the row exactly n index steps earlier in the same partition, else NULL; with align="rows", of the nth row before."""
    v = F.col(value) if isinstance(value, str) else value
    if align == "rows":
        return F.lag(v, n).over(Window.partitionBy(*keys).orderBy(F.col(index)))
    if align != "calendar":
        raise ValueError(f"align must be 'calendar' or 'rows', not {align!r}")
    w = Window.partitionBy(*keys).orderBy(F.col(index)).rangeBetween(-n, -n)
    return F.first(v).over(w)


def month_between(d: Column | str, start: date | None, end: date | None) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def yoy_monthly(
    kpis: DataFrame,
    cols: Sequence[str] = MAIN_KPIS,
    start: date | None = None,
    end: date | None = None,
    align: str = "calendar",
) -> DataFrame:
    """yoy_<col> = percent change on the same site's value twelve calendar months earlier, or twelve rows with align="rows".

    The shift runs over the whole history, then the output is trimmed to
    [start, end], so bases may lie before the window.
    """
    df = kpis.withColumn("_m", date_month_index("date"))
    out = [F.col(c) for c in SITE] + [F.col("date")]
    for c in cols:
        out.append(F.col(c).cast("double").alias(c))
        out.append(pct_change(F.col(c), shifted(c, SITE, "_m", 12, align)).alias(f"yoy_{c}"))
    return df.select(*out).where(month_between("date", start, end))


def _quarterly(kpis: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return kpis.groupBy(*keys, "year", "quarter").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]
    )


def quarterly_changes(
    quarterly: DataFrame, keys: Sequence[str], cols: Sequence[str], quarter: tuple[int, int] | None, align: str = "calendar"
) -> DataFrame:
    """Change of each value on the prior quarter and the same quarter a year earlier; align="rows" counts rows, so gaps close up."""
    df = quarterly.withColumn("_q", quarter_index())
    out = [F.col(k) for k in keys] + [F.col("year"), F.col("quarter")]
    for c in cols:
        out.append(F.col(c))
        out.append(pct_change(F.col(c), shifted(c, keys, "_q", 1, align)).alias(f"qoq_{c}"))
        out.append(pct_change(F.col(c), shifted(c, keys, "_q", 4, align)).alias(f"yoy_quarterly_{c}"))
    res = df.select(*out)
    if quarter is not None:
        res = res.where((F.col("year") == quarter[0]) & (F.col("quarter") == quarter[1]))
    return res


def site_qoq(
    kpis: DataFrame, cols: Sequence[str] = MAIN_KPIS, quarter: tuple[int, int] | None = (2023, 2), align: str = "calendar"
) -> DataFrame:
    """Quarterly mean of each site's monthly values, with change on the prior and year-earlier quarter."""
    return quarterly_changes(_quarterly(kpis, SITE, cols), SITE, cols, quarter, align)


def hub_qoq(
    kpis: DataFrame, cols: Sequence[str] = MAIN_KPIS, quarter: tuple[int, int] | None = (2023, 2), align: str = "calendar"
) -> DataFrame:
    """As site_qoq, with every site-month of the hub weighing the same."""
    return quarterly_changes(_quarterly(kpis, ["hub_id"], cols), ["hub_id"], cols, quarter, align)


TRAILING_KPIS = (
    "total_wash_counts",
    "revenue_per_car",
    "churn_rate",
    "capture_rate",
    "arm_average_ticket",
    "retail_ticket_average",
    "total_wash_revenue",
)


def trailing_average(kpis: DataFrame, cols: Sequence[str] = TRAILING_KPIS, months: int = 12) -> DataFrame:
    """Unweighted mean over the month and the months-1 calendar months before it; no reset in January."""
    df = kpis.withColumn("_m", date_month_index("date"))
    w = Window.partitionBy(*SITE).orderBy("_m").rangeBetween(-(months - 1), 0)
    return df.select(
        *SITE,
        "date",
        F.count(F.lit(1)).over(w).alias("n_months"),
        *[F.avg(F.col(c).cast("double")).over(w).alias(f"avg12_{c}") for c in cols],
    )


MOM_FIELDS = (
    ("mom_washes", "total_wash_counts"),
    ("mom_rpc", "revenue_per_car"),
    ("mom_churn", "churn_rate"),
    ("mom_capture", "capture_rate"),
    ("mom_revenue", "total_wash_revenue"),
)


def mom_change(kpis: DataFrame, fields: Sequence[tuple[str, str]] = MOM_FIELDS) -> DataFrame:
    """Relative change on the previous calendar month, rounded half-even to 1 place."""
    df = kpis.withColumn("_m", date_month_index("date"))
    return df.select(
        *SITE,
        "date",
        *[F.bround(pct_change(F.col(c), shifted(c, SITE, "_m", 1)), 1).alias(n) for n, c in fields],
    )


LAGS = (
    ("one_month_prev_count", 1),
    ("two_month_prev_count", 2),
    ("three_month_prev_count", 3),
    ("last_year_prev_count", 12),
)


def lag_features(kpis: DataFrame, value: str = "total_wash_counts") -> DataFrame:
    """The site's value 1, 2, 3 and 12 calendar months earlier; NULL when that month has no row."""
    df = kpis.withColumn("_m", date_month_index("date"))
    return df.select(*SITE, "date", *[shifted(value, SITE, "_m", n).alias(name) for name, n in LAGS])


SNAPSHOT_COLUMNS = (
    "total_wash_counts",
    "total_wash_revenue",
    "revenue_per_car",
    "retail_ticket_average",
    "arm_average_ticket",
    "capture_rate",
    "churn_rate",
    "active_arm_count",
)


def current_snapshot(kpis: DataFrame, cols: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Each site's latest month and that row's values (a plain aggregation, no window)."""
    latest = kpis.groupBy(*SITE).agg(F.max_by(F.struct("date", *cols), F.col("date")).alias("_r"))
    return latest.select(*SITE, "_r.date", *[f"_r.{c}" for c in cols])


PEER_FIELDS = (
    ("hub_avg_total_wash_count", "total_wash_counts"),
    ("hub_avg_revenue_per_car", "revenue_per_car"),
    ("hub_avg_membership_rpc", "arm_average_ticket"),
    ("hub_avg_retail_rpc", "retail_ticket_average"),
    ("hub_avg_churn_rate", "churn_rate"),
    ("hub_avg_capture_rate", "capture_rate"),
)


def peer_average(kpis: DataFrame, fields: Sequence[tuple[str, str]] = PEER_FIELDS) -> DataFrame:
    """Mean of the hub's other sites in the same month, the site's own value left out.

    Computed as (hub-month total - own value) / (hub-month count - own count)
    over one window per hub and month, so no site is paired with every peer.
    """
    w = Window.partitionBy("hub_id", "date")
    out = [*SITE, "date", (F.count(F.lit(1)).over(w) - 1).alias("n_peers")]
    for name, c in fields:
        x = F.col(c).cast("double")
        total = F.sum(x).over(w) - F.coalesce(x, F.lit(0.0))
        n = F.count(x).over(w) - F.when(x.isNotNull(), 1).otherwise(0)
        out.append(F.when(n > 0, F.try_divide(total, n.cast("double"))).alias(name))
    return kpis.select(*out)


def metric_matrix(
    kpis: DataFrame,
    metric: str,
    column_values: Sequence[int | str],
    by: str = "hub_site",
    keys: Sequence[str] = ("hub_id", "date"),
    prefix: str = "site_",
) -> DataFrame:
    """Month-by-site (or month-by-package) table of one metric, one column per value of `by`.

    The column values are passed in, so the pivot needs no discovery job; each
    cell takes the first non-NULL value.
    """
    wide = kpis.groupBy(*keys).pivot(by, list(column_values)).agg(F.first(metric, ignorenulls=True))
    label = [chart_month_label("date").alias("label")] if "date" in keys else []
    return wide.select(*keys, *label, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in column_values])


def metric_by_site(kpis: DataFrame, metric: str) -> DataFrame:
    """One row per hub and month, with a map from each of its site numbers to the metric."""
    entries = F.map_from_entries(F.sort_array(F.collect_list(F.struct("hub_site", metric))))
    return kpis.groupBy("hub_id", "date").agg(entries.alias("sites")).select("hub_id", "date", chart_month_label("date").alias("label"), "sites")


def site_month_spine(kpis: DataFrame) -> DataFrame:
    """Every calendar month of each site between its first and last KPI month."""
    bounds = kpis.groupBy(*SITE).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    spine = bounds.select(
        *SITE,
        "_first",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("date"),
    )
    present = kpis.select(*SITE, "date").distinct().withColumn("_has", F.lit(True))
    return spine.join(present, [*SITE, "date"], "left").select(
        *SITE,
        "date",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_data"),
        (date_month_index("date") - date_month_index("_first")).cast("int").alias("months_since_first"),
    )


QUARTER_SUMMARY = (
    ("total_wash_counts", 0),
    ("total_wash_revenue", 0),
    ("churn_rate", 1),
    ("capture_rate", 1),
    ("retail_ticket_average", 2),
    ("arm_average_ticket", 2),
)


def quarter_kpi_summary(kpis: DataFrame, fields: Sequence[tuple[str, int]] = QUARTER_SUMMARY) -> DataFrame:
    """Unweighted quarterly means of monthly KPIs, rounded half-even as the quarterly report prints them."""
    return kpis.groupBy(*SITE, "year", "quarter").agg(
        F.count(F.lit(1)).alias("n_months"),
        *[F.bround(F.avg(F.col(c).cast("double")), d).alias(c) for c, d in fields],
    )


def channel_mix(kpis: DataFrame, start: date, end: date) -> DataFrame:
    """Retail and member washes of the period as whole percentages of their sum."""
    q = kpis.where(month_between("date", start, end))
    sums = q.groupBy(*SITE).agg(
        F.sum("retail_counts").alias("retail"), F.sum("arms_redeemed").alias("member")
    )
    total = (F.col("retail") + F.col("member")).cast("double")
    return sums.select(
        *SITE,
        "retail",
        "member",
        F.bround(F.try_divide(F.lit(100.0) * F.col("retail"), total), 0).cast("bigint").alias("retail_pct"),
        F.bround(F.try_divide(F.lit(100.0) * F.col("member"), total), 0).cast("bigint").alias("member_pct"),
    )


def channel_monthly(kpis: DataFrame, start: date, end: date) -> DataFrame:
    """Retail and member washes per hub and month with the sorted list of contributing sites."""
    q = kpis.where(month_between("date", start, end))
    return q.groupBy("hub_id", "date").agg(
        F.sum("retail_counts").alias("retail_counts"),
        F.sum("arms_redeemed").alias("arms_redeemed"),
        F.array_sort(F.collect_set("hub_site")).alias("sites"),
    )


RANKED_KPIS = (("wash_rank", "total_wash_counts"), ("rpc_rank", "revenue_per_car"), ("capture_rank", "capture_rate"))


def site_rank_in_hub(kpis: DataFrame, ranked: Sequence[tuple[str, str]] = RANKED_KPIS) -> DataFrame:
    """Rank of each site among its hub's sites in the same month, highest value first.

    Ties share a rank; a NULL value gets no rank. One window per hub and month
    over site-month rows, so a partition holds one row per site of the hub.
    """
    w = Window.partitionBy("hub_id", "date")
    out = [*SITE, "date", F.count(F.lit(1)).over(w).alias("n_sites")]
    for name, c in ranked:
        order = w.orderBy(F.col(c).desc_nulls_last())
        out.append(F.when(F.col(c).isNotNull(), F.rank().over(order)).cast("int").alias(name))
    return kpis.select(*out)
