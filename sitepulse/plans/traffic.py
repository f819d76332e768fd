"""Traffic and weather jobs: weekday and hour counts, quarterly profiles and
extremes, weather roll-ups, optimal days and the wash-weather mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.config import DEFAULT_PERIOD, ReportPeriod
from sitepulse.operators import traffic as ops
from sitepulse.operators import weather as wops
from sitepulse.plans.common import store, work_dir
from sitepulse.sources.tables import Tables


def _lines(spark: SparkSession, root: str, period: ReportPeriod) -> DataFrame:
    t = Tables(spark, root, period.hubs)
    return ops.wash_category_lines(t.sale, t.saleitems, t.item, t.itemrptcategory, t.sites, t.hubs)


def wash_times(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Washes per site, month, weekday and hour, computed once for jobs that count them in several ways."""
    return ops.wash_times(_lines(spark, root, period)).checkpoint(eager=True)


def weekday_counts(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Wash lines per site, month and weekday."""
    return ops.weekday_counts(_lines(spark, root, period))


def hour_counts(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Wash lines per site, month and hour of day."""
    return ops.hour_counts(_lines(spark, root, period))


def busiest_hour(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The most cars that each site washed within any 60 minutes of a month."""
    t = Tables(spark, root, period.hubs)
    return ops.busiest_hour(ops.wash_category_lines(t.sale, t.saleitems, t.item, t.itemrptcategory, t.sites, t.hubs, (*ops.LINE_COLUMNS, "sale_id")))


def weekday_profile(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Average monthly wash count per weekday over the report quarter."""
    return ops.weekday_profile(weekday_counts(spark, root, period), period.quarter_start, period.quarter_end)


def hour_profile(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Average monthly wash count per busy hour over the report quarter."""
    return ops.hour_profile(hour_counts(spark, root, period), period.quarter_start, period.quarter_end)


def weekday_extremes(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Busiest and quietest weekday of each site in the report quarter."""
    return ops.weekday_extremes(weekday_profile(spark, root, period))


def hour_extremes(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Busiest and quietest hour of each site in the report quarter."""
    return ops.hour_extremes(hour_counts(spark, root, period), period.quarter_start, period.quarter_end)


def weather_monthly(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Daily station readings rolled up to site-month weather measures."""
    return wops.weather_monthly(Tables(spark, root, period.hubs).weather_daily)


def optimal_weather_days(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Days in each site-month without rain or snow above threshold."""
    return wops.optimal_weather_days(weather_monthly(spark, root, period), Tables(spark, root, period.hubs).sites)


def weather_wash_mart_frame(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return wops.weather_wash_mart(weekday_counts(spark, root, period), weather_monthly(spark, root, period))


def weather_wash_mart(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Site-month wash counts beside bad-weather day counts, stored partitioned by hub_id."""
    mart = weather_wash_mart_frame(spark, root, period)
    path = f"{work_dir(spark, root, out)}/weather_wash_mart"
    return store(mart, path, ["hub_id"])


def washes_per_optimal_day(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """A site-month's washes divided by its optimal weather days."""
    return wops.washes_per_optimal_day(weather_wash_mart_frame(spark, root, period))


def quarter_weather_summary(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Quarterly optimal days and mean washes per optimal day per site."""
    return wops.quarter_weather_summary(washes_per_optimal_day(spark, root, period))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

WASH_CATEGORY_LINES_CTE = """
wash_category_lines AS (
  SELECT s.hub_id, s.site AS hub_site, st.site_id,
         CAST(year(s.logdate) AS INTEGER) AS year, CAST(month(s.logdate) AS INTEGER) AS month, s.created
  FROM sale s
  JOIN saleitems li ON li.hub_id = s.hub_id AND li.site = s.site AND li.saleid = s.objid
  JOIN item it ON it.hub_id = s.hub_id AND it.objid = li.item
  JOIN itemrptcategory c ON c.hub_id = s.hub_id AND c.objid = it.reportcategory
  JOIN sites st ON st.hub_id = s.hub_id AND st.hub_site = s.site
  JOIN hubs h ON h.hub_id = s.hub_id
  WHERE s.logdate IS NOT NULL AND c.objid = h.wash_category
),
weekday_counts AS (
  SELECT hub_id, hub_site, site_id, year, month, dayname(created) AS weekday,
         CAST(isodow(created) AS INTEGER) AS weekday_ordinal, COUNT(*) AS counts
  FROM wash_category_lines GROUP BY ALL
),
hour_counts AS (
  SELECT hub_id, hub_site, site_id, year, month, CAST(hour(created) AS INTEGER) AS hour, COUNT(*) AS counts
  FROM wash_category_lines GROUP BY ALL
)"""

BUSIEST_HOUR_SQL = """
WITH cars AS (
  SELECT DISTINCT s.hub_id, s.site AS hub_site, s.objid, s.created
  FROM sale s
  JOIN saleitems li ON li.hub_id = s.hub_id AND li.site = s.site AND li.saleid = s.objid
  JOIN item it ON it.hub_id = s.hub_id AND it.objid = li.item
  JOIN itemrptcategory c ON c.hub_id = s.hub_id AND c.objid = it.reportcategory
  JOIN sites st ON st.hub_id = s.hub_id AND st.hub_site = s.site
  JOIN hubs h ON h.hub_id = s.hub_id
  WHERE s.logdate IS NOT NULL AND c.objid = h.wash_category
),
hours AS (
  SELECT a.hub_id, a.hub_site, a.objid, a.created, COUNT(*) AS n
  FROM cars a JOIN cars b ON b.hub_id = a.hub_id AND b.hub_site = a.hub_site
    AND b.created >= a.created AND b.created < a.created + INTERVAL 60 MINUTE
  GROUP BY ALL
)
SELECT hub_id, hub_site, CAST(year(created) AS INTEGER) AS year, CAST(month(created) AS INTEGER) AS month, n AS peak_cars, created AS peak_start
FROM hours QUALIFY ROW_NUMBER() OVER (PARTITION BY hub_id, hub_site, year(created), month(created) ORDER BY n DESC, created) = 1"""

_HOUR_LABEL = "CAST((hour + 11) % 12 + 1 AS VARCHAR) || CASE WHEN hour < 12 THEN 'AM' ELSE 'PM' END"
_Q2 = "make_date(year, month, 1) BETWEEN DATE '2023-04-01' AND DATE '2023-06-01'"

WEEKDAY_COUNTS_SQL = f"WITH {WASH_CATEGORY_LINES_CTE}\nSELECT * FROM weekday_counts"
HOUR_COUNTS_SQL = f"""WITH {WASH_CATEGORY_LINES_CTE}
SELECT hub_id, hub_site, site_id, year, month, hour, {_HOUR_LABEL} AS hour_label, counts FROM hour_counts"""

_WEEKDAY_PROFILE_CTE = f"""{WASH_CATEGORY_LINES_CTE},
weekday_profile AS (
  SELECT hub_id, hub_site, weekday, weekday_ordinal, AVG(CAST(counts AS DOUBLE)) AS avg_counts, COUNT(*) AS n_months
  FROM weekday_counts WHERE {_Q2} GROUP BY hub_id, hub_site, weekday, weekday_ordinal
),
hour_means AS (
  SELECT hub_id, hub_site, hour, AVG(CAST(counts AS DOUBLE)) AS avg_counts, COUNT(*) AS n_months
  FROM hour_counts WHERE {_Q2} GROUP BY hub_id, hub_site, hour
)"""

WEEKDAY_PROFILE_SQL = f"WITH {_WEEKDAY_PROFILE_CTE}\nSELECT * FROM weekday_profile"
HOUR_PROFILE_SQL = f"""WITH {_WEEKDAY_PROFILE_CTE}
SELECT hub_id, hub_site, hour, {_HOUR_LABEL} AS hour_label, avg_counts, n_months
FROM hour_means WHERE avg_counts >= 10"""

WEEKDAY_EXTREMES_SQL = f"""WITH {_WEEKDAY_PROFILE_CTE}
SELECT hub_id, hub_site, 'max' AS direction, weekday, avg_counts FROM weekday_profile
QUALIFY row_number() OVER (PARTITION BY hub_id, hub_site ORDER BY avg_counts DESC, weekday_ordinal) = 1
UNION ALL
SELECT hub_id, hub_site, 'min' AS direction, weekday, avg_counts FROM weekday_profile
QUALIFY row_number() OVER (PARTITION BY hub_id, hub_site ORDER BY avg_counts ASC, weekday_ordinal) = 1"""

HOUR_EXTREMES_SQL = f"""WITH {_WEEKDAY_PROFILE_CTE},
c AS (SELECT * FROM hour_means WHERE avg_counts > 5)
SELECT hub_id, hub_site, 'max' AS direction, hour, {_HOUR_LABEL} AS hour_label, avg_counts FROM c
QUALIFY row_number() OVER (PARTITION BY hub_id, hub_site ORDER BY avg_counts DESC, hour) = 1
UNION ALL
SELECT hub_id, hub_site, 'min' AS direction, hour, {_HOUR_LABEL} AS hour_label, avg_counts FROM c
QUALIFY row_number() OVER (PARTITION BY hub_id, hub_site ORDER BY avg_counts ASC, hour) = 1"""

WEATHER_MONTHLY_CTE = """
wd AS (SELECT DISTINCT ON (site_id, station, day) * FROM weather_daily),
st_m AS (
  SELECT site_id, station, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         SUM(prcp) AS prcp_s, SUM(snow) AS snow_s, SUM(snwd) AS snwd_s,
         COUNT(prcp) AS prcp_n, COUNT(snow) AS snow_n, COUNT(snwd) AS snwd_n, COUNT(tmax) AS tmax_n, COUNT(tmin) AS tmin_n
  FROM wd GROUP BY ALL
),
a AS (
  SELECT site_id, year, month, AVG(prcp_s) AS prcp_total_average, AVG(snow_s) AS snow_total_average,
         AVG(snwd_s) AS snwd_total_average,
         COUNT(*) FILTER (WHERE prcp_n > 0) AS prcp_stations, COUNT(*) FILTER (WHERE snow_n > 0) AS snow_stations,
         COUNT(*) FILTER (WHERE snwd_n > 0) AS snwd_stations, COUNT(*) FILTER (WHERE tmax_n > 0) AS tmax_stations,
         COUNT(*) FILTER (WHERE tmin_n > 0) AS tmin_stations
  FROM st_m GROUP BY ALL
),
b AS (
  SELECT site_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         AVG(tmax) AS tmax_average, AVG(tmin) AS tmin_average,
         COUNT(DISTINCT day) FILTER (WHERE prcp > 15) AS prcp_days_above_15,
         COUNT(DISTINCT day) FILTER (WHERE snow > 1) AS snow_days_above_1,
         COUNT(DISTINCT day) FILTER (WHERE snwd > 15) AS snwd_days_above_15,
         COUNT(DISTINCT day) FILTER (WHERE tmax > 340) AS tmax_days_above_340,
         COUNT(DISTINCT day) FILTER (WHERE tmin < 0) AS tmin_days_below_0,
         COUNT(DISTINCT day) FILTER (WHERE prcp > 15 OR snow > 1) AS prcp_snow_days_above_threshold
  FROM wd GROUP BY ALL
),
weather_monthly AS (
  SELECT a.site_id, a.year, a.month, prcp_total_average, snow_total_average, snwd_total_average,
         tmax_average, tmin_average, prcp_days_above_15, snow_days_above_1, snwd_days_above_15,
         tmax_days_above_340, tmin_days_below_0, prcp_stations, snow_stations, snwd_stations,
         tmax_stations, tmin_stations, prcp_snow_days_above_threshold
  FROM a JOIN b ON b.site_id = a.site_id AND b.year = a.year AND b.month = a.month
)"""

WEATHER_MONTHLY_SQL = f"WITH {WEATHER_MONTHLY_CTE}\nSELECT * FROM weather_monthly"

_DAYS_IN_MONTH = "CAST(day(last_day(make_date(year, month, 1))) AS INTEGER)"

OPTIMAL_WEATHER_DAYS_SQL = f"""WITH {WEATHER_MONTHLY_CTE}
SELECT s.hub_id, s.hub_site, w.site_id, w.year, w.month,
       CAST(day(last_day(make_date(w.year, w.month, 1))) AS INTEGER) AS days_in_month,
       CAST(day(last_day(make_date(w.year, w.month, 1))) - w.prcp_snow_days_above_threshold AS BIGINT) AS optimal_days
FROM weather_monthly w JOIN sites s ON s.site_id = w.site_id"""

_MART_CTE = f"""{WASH_CATEGORY_LINES_CTE}, {WEATHER_MONTHLY_CTE},
mart AS (
  SELECT c.hub_id, c.hub_site, c.site_id, c.year, c.month, CAST(SUM(c.counts) AS BIGINT) AS car_counts
  FROM weekday_counts c GROUP BY c.hub_id, c.hub_site, c.site_id, c.year, c.month
),
weather_wash_mart AS (
  SELECT m.*, w.prcp_snow_days_above_threshold
  FROM mart m LEFT JOIN weather_monthly w ON w.site_id = m.site_id AND w.year = m.year AND w.month = m.month
),
per_day AS (
  SELECT hub_id, hub_site, year, month, car_counts,
         CAST({_DAYS_IN_MONTH} - prcp_snow_days_above_threshold AS BIGINT) AS optimal_days,
         CAST(car_counts AS DOUBLE) / NULLIF({_DAYS_IN_MONTH} - prcp_snow_days_above_threshold, 0) AS washes_per_optimal_day
  FROM weather_wash_mart WHERE prcp_snow_days_above_threshold IS NOT NULL
)"""

WEATHER_WASH_MART_SQL = f"WITH {_MART_CTE}\nSELECT * FROM weather_wash_mart"
WASHES_PER_OPTIMAL_DAY_SQL = f"WITH {_MART_CTE}\nSELECT * FROM per_day"
QUARTER_WEATHER_SUMMARY_SQL = f"""WITH {_MART_CTE}
SELECT hub_id, hub_site, year, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter,
       CAST(SUM(optimal_days) AS BIGINT) AS optimal_days, AVG(washes_per_optimal_day) AS avg_washes_per_optimal_day,
       COUNT(*) AS n_months
FROM per_day GROUP BY hub_id, hub_site, year, CAST((month - 1) // 3 + 1 AS INTEGER)"""
