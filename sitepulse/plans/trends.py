"""Trend jobs over the monthly site KPIs: year-over-year, quarter-over-quarter,
trailing means, monthly changes, peers, snapshots, spines and channel mix."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_PERIOD, ReportPeriod
from sitepulse.operators import trends as ops
from sitepulse.plans.kpis import SITE_MONTHLY_KPIS_CTE, site_kpi_frame
from sitepulse.sources.tables import Tables


def yoy_monthly(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Year-over-year percent change of the main monthly KPIs per site, over the report window."""
    return ops.yoy_monthly(site_kpi_frame(spark, root, period), start=period.window_start, end=period.window_end)


def site_qoq(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Report-quarter KPI means per site with quarterly and yearly change."""
    return ops.site_qoq(site_kpi_frame(spark, root, period), quarter=period.quarter)


def hub_qoq(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Report-quarter KPI means pooled over each hub's site-months, with changes."""
    return ops.hub_qoq(site_kpi_frame(spark, root, period), quarter=period.quarter)


def trailing_average(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Twelve-month trailing mean of each site's main KPIs for every month."""
    return ops.trailing_average(site_kpi_frame(spark, root, period))


def mom_change(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Month-on-month relative change of washes, revenue per car, churn, capture and revenue."""
    return ops.mom_change(site_kpi_frame(spark, root, period))


def lag_features(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each site-month's wash count 1, 2, 3 and 12 months earlier."""
    return ops.lag_features(site_kpi_frame(spark, root, period))


def current_snapshot(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each site's latest reported month and its KPI values."""
    return ops.current_snapshot(site_kpi_frame(spark, root, period))


def peer_average(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Monthly mean of six KPIs over each site's peers in the same hub."""
    return ops.peer_average(site_kpi_frame(spark, root, period))


def metric_matrix(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, metric: str = "total_wash_counts", hub: int | None = None
) -> DataFrame:
    """Month-by-site table of one KPI: a map from site number to value per hub and month, or for one `hub` a column per site."""
    if hub is None:
        return ops.metric_by_site(site_kpi_frame(spark, root, period), metric)
    period = replace(period, hubs=(hub,))
    numbers = sorted(r.hub_site for r in Tables(spark, root, period.hubs).sites.select("hub_site").collect())
    return ops.metric_matrix(site_kpi_frame(spark, root, period), metric, numbers)


def site_month_spine(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Every calendar month between each site's first and last KPI month, flagging gaps."""
    return ops.site_month_spine(site_kpi_frame(spark, root, period))


def quarter_kpi_summary(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Quarterly means of each site's monthly KPIs, rounded for print."""
    return ops.quarter_kpi_summary(site_kpi_frame(spark, root, period))


def channel_mix(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Retail and member washes as whole percentages of the report quarter per site."""
    return ops.channel_mix(site_kpi_frame(spark, root, period), period.quarter_start, period.quarter_end)


def channel_monthly(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Retail and member washes per hub and month over the report window, with the sites included."""
    return ops.channel_monthly(site_kpi_frame(spark, root, period), period.window_start, period.window_end)


def site_rank_in_hub(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each site's rank within its hub per month by washes, revenue per car and capture rate."""
    return ops.site_rank_in_hub(site_kpi_frame(spark, root, period))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------


def _pct(a: str, b: str) -> str:
    return f"((CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)) - 1) * 100"


_K = SITE_MONTHLY_KPIS_CTE + """,
k AS (SELECT *, year * 12 + month AS m FROM site_monthly_kpis)"""

_MAIN = ops.MAIN_KPIS

YOY_MONTHLY_SQL = f"""WITH {_K}
SELECT a.hub_id, a.hub_site, a.date,
       {", ".join(f"CAST(a.{c} AS DOUBLE) AS {c}, {_pct('a.' + c, 'b.' + c)} AS yoy_{c}" for c in _MAIN)}
FROM k a LEFT JOIN k b ON b.hub_id = a.hub_id AND b.hub_site = a.hub_site AND b.m = a.m - 12
WHERE a.date BETWEEN DATE '2022-04-01' AND DATE '2023-06-01'"""


def _qoq_sql(keys: list[str]) -> str:
    kl = ", ".join(keys)
    on = " AND ".join(f"{{t}}.{k} = a.{k}" for k in keys)
    avgs = ", ".join(f"AVG(CAST({c} AS DOUBLE)) AS {c}" for c in _MAIN)
    cols = ", ".join(
        f"a.{c}, {_pct('a.' + c, 'b.' + c)} AS qoq_{c}, {_pct('a.' + c, 'c.' + c)} AS yoy_quarterly_{c}"
        for c in _MAIN
    )
    return f"""WITH {SITE_MONTHLY_KPIS_CTE},
q AS (SELECT {kl}, year, quarter, year * 4 + quarter AS qi, {avgs}
      FROM site_monthly_kpis GROUP BY {kl}, year, quarter)
SELECT {", ".join("a." + k for k in keys)}, a.year, a.quarter, {cols}
FROM q a
LEFT JOIN q b ON {on.format(t="b")} AND b.qi = a.qi - 1
LEFT JOIN q c ON {on.format(t="c")} AND c.qi = a.qi - 4
WHERE a.year = 2023 AND a.quarter = 2"""


SITE_QOQ_SQL = _qoq_sql(["hub_id", "hub_site"])
HUB_QOQ_SQL = _qoq_sql(["hub_id"])

TRAILING_AVERAGE_SQL = f"""WITH {_K}
SELECT a.hub_id, a.hub_site, a.date, COUNT(*) AS n_months,
       {", ".join(f"AVG(CAST(b.{c} AS DOUBLE)) AS avg12_{c}" for c in ops.TRAILING_KPIS)}
FROM k a JOIN k b ON b.hub_id = a.hub_id AND b.hub_site = a.hub_site AND b.m BETWEEN a.m - 11 AND a.m
GROUP BY a.hub_id, a.hub_site, a.date"""

MOM_CHANGE_SQL = f"""WITH {_K}
SELECT a.hub_id, a.hub_site, a.date,
       {", ".join(f"round_even({_pct('a.' + c, 'b.' + c)}, 1) AS {n}" for n, c in ops.MOM_FIELDS)}
FROM k a LEFT JOIN k b ON b.hub_id = a.hub_id AND b.hub_site = a.hub_site AND b.m = a.m - 1"""

LAG_FEATURES_SQL = f"""WITH {_K}
SELECT a.hub_id, a.hub_site, a.date,
       {", ".join(f"l{n}.total_wash_counts AS {name}" for name, n in ops.LAGS)}
FROM k a
{" ".join(f"LEFT JOIN k l{n} ON l{n}.hub_id = a.hub_id AND l{n}.hub_site = a.hub_site AND l{n}.m = a.m - {n}" for _, n in ops.LAGS)}"""

CURRENT_SNAPSHOT_SQL = f"""WITH {SITE_MONTHLY_KPIS_CTE}
SELECT hub_id, hub_site, date, {", ".join(ops.SNAPSHOT_COLUMNS)}
FROM site_monthly_kpis
QUALIFY row_number() OVER (PARTITION BY hub_id, hub_site ORDER BY date DESC) = 1"""

PEER_AVERAGE_SQL = f"""WITH {SITE_MONTHLY_KPIS_CTE}
SELECT a.hub_id, a.hub_site, a.date, COUNT(b.hub_site) AS n_peers,
       {", ".join(f"AVG(CAST(b.{c} AS DOUBLE)) AS {n}" for n, c in ops.PEER_FIELDS)}
FROM site_monthly_kpis a
LEFT JOIN site_monthly_kpis b ON b.hub_id = a.hub_id AND b.date = a.date AND b.hub_site <> a.hub_site
GROUP BY a.hub_id, a.hub_site, a.date"""

SITE_MONTH_SPINE_SQL = f"""WITH {_K},
bounds AS (SELECT hub_id, hub_site, MIN(m) AS m0, MAX(m) AS m1 FROM k GROUP BY hub_id, hub_site),
spine AS (SELECT hub_id, hub_site, m0, unnest(range(m0, m1 + 1)) AS m FROM bounds)
SELECT s.hub_id, s.hub_site, make_date(CAST((s.m - 1) // 12 AS INTEGER), CAST((s.m - 1) % 12 + 1 AS INTEGER), 1) AS date,
       k.hub_id IS NOT NULL AS has_data, CAST(s.m - s.m0 AS INTEGER) AS months_since_first
FROM spine s LEFT JOIN k ON k.hub_id = s.hub_id AND k.hub_site = s.hub_site AND k.m = s.m"""

QUARTER_KPI_SUMMARY_SQL = f"""WITH {SITE_MONTHLY_KPIS_CTE}
SELECT hub_id, hub_site, year, quarter, COUNT(*) AS n_months,
       {", ".join(f"round_even(AVG(CAST({c} AS DOUBLE)), {d}) AS {c}" for c, d in ops.QUARTER_SUMMARY)}
FROM site_monthly_kpis GROUP BY hub_id, hub_site, year, quarter"""

CHANNEL_MIX_SQL = f"""WITH {SITE_MONTHLY_KPIS_CTE},
s AS (SELECT hub_id, hub_site, CAST(SUM(retail_counts) AS BIGINT) AS retail, CAST(SUM(arms_redeemed) AS BIGINT) AS member
      FROM site_monthly_kpis WHERE date BETWEEN DATE '2023-04-01' AND DATE '2023-06-01'
      GROUP BY hub_id, hub_site)
SELECT hub_id, hub_site, retail, member,
       CAST(round_even(100.0::DOUBLE * retail / NULLIF(CAST(retail + member AS DOUBLE), 0), 0) AS BIGINT) AS retail_pct,
       CAST(round_even(100.0::DOUBLE * member / NULLIF(CAST(retail + member AS DOUBLE), 0), 0) AS BIGINT) AS member_pct
FROM s"""

CHANNEL_MONTHLY_SQL = f"""WITH {SITE_MONTHLY_KPIS_CTE}
SELECT hub_id, date, CAST(SUM(retail_counts) AS BIGINT) AS retail_counts,
       CAST(SUM(arms_redeemed) AS BIGINT) AS arms_redeemed,
       list(DISTINCT hub_site ORDER BY hub_site) AS sites
FROM site_monthly_kpis WHERE date BETWEEN DATE '2022-04-01' AND DATE '2023-06-01'
GROUP BY hub_id, date"""


SITE_RANK_IN_HUB_SQL = f"""WITH {SITE_MONTHLY_KPIS_CTE}
SELECT hub_id, hub_site, date, COUNT(*) OVER (PARTITION BY hub_id, date) AS n_sites,
       {", ".join(f"CAST(CASE WHEN {c} IS NOT NULL THEN rank() OVER (PARTITION BY hub_id, date ORDER BY {c} DESC NULLS LAST) END AS INTEGER) AS {n}" for n, c in ops.RANKED_KPIS)}
FROM site_monthly_kpis"""
