"""Context jobs: economic indicators (as-of values, regional against national,
year-over-year, summaries, per-site context) and site identity (directory,
geography, report keys)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.config import DEFAULT_PERIOD, ReportPeriod
from sitepulse.operators import geo as geo_ops
from sitepulse.operators import indicators as ops
from sitepulse.plans.kpis import SITE_MONTHLY_KPIS_CTE, site_kpi_frame
from sitepulse.sources.tables import Tables


def usable_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ops.usable_indicators(Tables(spark, root).indicators)


def latest_indicator(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """As-of value of each economic series for every report month."""
    return ops.latest_indicator(usable_indicators(spark, root), period.indicator_start, period.indicator_end)


def regional_vs_national(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Regional economic series lined up with the national series by month."""
    return ops.regional_vs_national(usable_indicators(spark, root))


def indicator_yoy(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Year-over-year change of consumer prices and miles travelled for every area and month."""
    return ops.indicator_yoy(usable_indicators(spark, root))


def indicator_summary(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Latest regional value of four measures per area and report month, with changes."""
    usable = usable_indicators(spark, root)
    return ops.indicator_summary(usable, ops.indicator_yoy(usable), period.indicator_start, period.indicator_end)


def site_economic_context(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each site's division and state measures beside national ones, for every report month."""
    t = Tables(spark, root, period.hubs)
    return ops.site_economic_context(
        indicator_summary(spark, root, period), t.sites, t.geography, period.indicator_start, period.indicator_end
    )


def site_directory(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each site's address with its hub's display name and city caption."""
    t = Tables(spark, root, period.hubs)
    return geo_ops.site_directory(t.sites, t.hubs)


def site_captions(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The lines that identify each site on the report of the last charted month."""
    return geo_ops.site_captions(site_directory(spark, root, period), period.window_end)


def site_geography(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each site's state name, census division and region."""
    t = Tables(spark, root, period.hubs)
    return geo_ops.site_geography(t.sites, t.geography)


def report_keys(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Object key of every monthly report a site will get."""
    return geo_ops.report_keys(site_kpi_frame(spark, root, period), Tables(spark, root, period.hubs).hubs)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------


def _pct(a: str, b: str) -> str:
    return f"((CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)) - 1) * 100"


USABLE_CTE = """
usable AS (
  SELECT DISTINCT indicator, level, area, date, value FROM indicators
  WHERE value IS NOT NULL
    AND NOT (level = 'state' AND indicator IN ('unemployment', 'traffic_miles') AND value = 0)
),
months AS (
  SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS DATE) AS report_date
)"""

LATEST_INDICATOR_SQL = f"""WITH {USABLE_CTE},
series AS (SELECT DISTINCT indicator, level, area FROM usable)
SELECT m.report_date, s.indicator, s.level, s.area, u.date AS value_date, u.value,
       CAST((year(m.report_date) * 12 + month(m.report_date)) - (year(u.date) * 12 + month(u.date)) AS INTEGER) AS lag_months
FROM series s CROSS JOIN months m
JOIN usable u ON u.indicator = s.indicator AND u.level = s.level AND u.area = s.area AND u.date <= m.report_date
QUALIFY row_number() OVER (PARTITION BY s.indicator, s.level, s.area, m.report_date ORDER BY u.date DESC) = 1"""

REGIONAL_VS_NATIONAL_SQL = f"""WITH {USABLE_CTE}
SELECT r.indicator, r.level, r.area, r.date, r.value, n.value AS national_value
FROM usable r
LEFT JOIN usable n ON n.indicator = r.indicator AND n.date = r.date AND n.level = 'national'
WHERE ((r.indicator LIKE 'cpi\\_%' ESCAPE '\\' OR r.indicator = 'gas_per_gallon') AND r.level = 'division')
   OR (r.indicator IN ('unemployment', 'traffic_miles') AND r.level = 'state')"""

_YOY_CTE = f"""{USABLE_CTE},
yoy AS (
  SELECT a.indicator, a.level, a.area, a.date, a.value, {_pct('a.value', 'b.value')} AS yoy
  FROM usable a
  LEFT JOIN usable b ON b.indicator = a.indicator AND b.level = a.level AND b.area = a.area
                    AND b.date = a.date - INTERVAL 12 MONTH
  WHERE a.indicator LIKE 'cpi\\_%' ESCAPE '\\' OR a.indicator = 'traffic_miles'
)"""

INDICATOR_YOY_SQL = f"WITH {_YOY_CTE}\nSELECT * FROM yoy"

_SUMMARY_CTE = f"""{_YOY_CTE},
ms AS (
  SELECT 'cpi_yoy' AS measure, level, area, date, yoy AS value FROM yoy
  WHERE indicator = 'cpi_all_items' AND level IN ('division', 'national') AND yoy IS NOT NULL
  UNION ALL
  SELECT 'unemployment', level, area, date, value FROM usable
  WHERE indicator = 'unemployment' AND level IN ('state', 'national')
  UNION ALL
  SELECT 'traffic_yoy', level, area, date, yoy FROM yoy
  WHERE indicator = 'traffic_miles' AND level IN ('state', 'national') AND yoy IS NOT NULL
  UNION ALL
  SELECT 'gas_per_gallon', level, area, date, value FROM usable
  WHERE indicator = 'gas_per_gallon' AND level IN ('division', 'national')
),
msp AS (
  SELECT a.*, b.value AS previous FROM ms a
  LEFT JOIN ms b ON b.measure = a.measure AND b.level = a.level AND b.area = a.area
                AND b.date = a.date - INTERVAL 1 MONTH
),
mseries AS (SELECT DISTINCT measure, level, area FROM ms),
asof_v AS (
  SELECT s.measure, s.level, s.area, m.report_date, p.date AS value_date, p.value, p.previous
  FROM mseries s CROSS JOIN months m
  JOIN msp p ON p.measure = s.measure AND p.level = s.level AND p.area = s.area AND p.date <= m.report_date
  QUALIFY row_number() OVER (PARTITION BY s.measure, s.level, s.area, m.report_date ORDER BY p.date DESC) = 1
),
indicator_summary AS (
  SELECT r.report_date, r.measure, r.area, r.value AS regional, r.value_date AS regional_date, r.previous,
         n.value AS national, {_pct('r.value', 'r.previous')} AS mom_pct, {_pct('r.value', 'n.value')} AS reg_nat_pct
  FROM asof_v r
  LEFT JOIN asof_v n ON n.measure = r.measure AND n.report_date = r.report_date AND n.level = 'national'
  WHERE r.level <> 'national'
)"""

INDICATOR_SUMMARY_SQL = f"WITH {_SUMMARY_CTE}\nSELECT * FROM indicator_summary"


def _ctx_cols(alias: str, measures: list[str]) -> str:
    parts = []
    for m in measures:
        names = ops.CONTEXT_COLUMNS[m]
        for src, out in zip(("regional", "national", "mom_pct", "reg_nat_pct"), names):
            parts.append(f"MAX({src}) FILTER (WHERE measure = '{m}') AS {out}")
    return ",\n         ".join(parts)


_ALL_CONTEXT = [c for m in ("cpi_yoy", "unemployment", "traffic_yoy", "gas_per_gallon") for c in ops.CONTEXT_COLUMNS[m]]

SITE_ECONOMIC_CONTEXT_SQL = f"""WITH {_SUMMARY_CTE},
dv AS (SELECT area AS division, report_date, {_ctx_cols('d', ['cpi_yoy', 'gas_per_gallon'])}
       FROM indicator_summary WHERE measure IN ('cpi_yoy', 'gas_per_gallon') GROUP BY area, report_date),
sv AS (SELECT area AS state, report_date, {_ctx_cols('s', ['unemployment', 'traffic_yoy'])}
       FROM indicator_summary WHERE measure IN ('unemployment', 'traffic_yoy') GROUP BY area, report_date),
grid AS (SELECT st.site_id, st.state, g.division, m.report_date
         FROM sites st LEFT JOIN geography g ON g.state = st.state CROSS JOIN months m)
SELECT grid.site_id, grid.report_date, {", ".join(_ALL_CONTEXT)}
FROM grid
LEFT JOIN dv ON dv.division = grid.division AND dv.report_date = grid.report_date
LEFT JOIN sv ON sv.state = grid.state AND sv.report_date = grid.report_date"""

SITE_DIRECTORY_SQL = """SELECT s.site_id, s.hub_id, s.hub_site, replace(h.hub_name, '_', ' ') AS hub_name,
       s.address, s.city, s.state, s.zip, s.city || ', ' || s.state || coalesce(' ' || s.zip, '') AS city_line
FROM sites s LEFT JOIN hubs h ON h.hub_id = s.hub_id"""

SITE_CAPTIONS_SQL = f"""SELECT site_id, hub_id, hub_site, city_line, upper(concat_ws(' \u2022 ', hub_name, address, 'June 2023')) AS caption
FROM ({SITE_DIRECTORY_SQL})"""

SITE_GEOGRAPHY_SQL = """SELECT s.site_id, s.hub_id, s.hub_site, s.state, g.state_name, g.division, g.region
FROM sites s LEFT JOIN geography g ON g.state = s.state"""

REPORT_KEYS_SQL = f"""WITH {SITE_MONTHLY_KPIS_CTE}
SELECT k.hub_id, k.hub_site, k.year, k.month,
       printf('%d/%d_%d/reports/%s_Site_%d_monthly_report_%d_%d', k.hub_id, k.year, k.month,
              replace(h.hub_name, ' ', '_'), k.hub_site, k.year, k.month) AS key
FROM site_monthly_kpis k JOIN hubs h ON h.hub_id = k.hub_id"""
