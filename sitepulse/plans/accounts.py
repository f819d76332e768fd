"""Jobs on member accounts: revenue movement, conversion of retail cars and reconciliation of redemptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_PERIOD, ReportPeriod
from sitepulse.operators import accounts as ops
from sitepulse.operators import membership as mem_ops
from sitepulse.operators import sales as sales_ops
from sitepulse.plans.common import work_dir, write_partitioned
from sitepulse.plans.kpis import PASS_EVENTS_CTE, pass_events
from sitepulse.plans.packages import JOINED_LINES_CTE
from sitepulse.sources.tables import Tables


def recurring_revenue_movement(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each hub's membership revenue per month, explained by new, returned, growing, shrinking and lost members."""
    return ops.revenue_movement(pass_events(spark, root, period))


def retail_member_conversion(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Share of new retail cars that become member cars within 90 days, per site and month of their first visit."""
    t = Tables(spark, root, period.hubs)
    joined = sales_ops.joined_wash_lines(t.sale, t.saleitems, t.item, t.sites, t.hubs, since=period.history_start)
    retail = sales_ops.retail_package_lines(joined, (*sales_ops.WASH_LINE_COLUMNS, "created"))
    events = mem_ops.pass_events(t.salepasses, t.sites, t.plantype, t.sale, period.history_start, (*mem_ops.PASS_COLUMNS, "created"))
    return ops.retail_conversion(retail, events, t.salevehicles, Tables(spark, root).sale.agg(F.max("created")).scalar())


def redemption_reconciliation(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Member washes at the till against the membership system, per site and month.

    Also written, for follow-up: `unmatched_redemptions`, the sales that one side lacks, with that side as
    `lacking`, and `redemptions_without_sale`.
    """
    t = Tables(spark, root, period.hubs)
    found = ops.redemptions(t.saleitems, t.item, t.hubs, t.salepasses, t.sale).checkpoint(eager=True)
    folder = work_dir(spark, root, out)
    sales = sales_ops.dated_sales(found, period.history_start)
    lacking = F.when(~F.col("in_membership"), "membership").when(~F.col("at_till"), "till")
    unmatched = sales.select("hub_id", "hub_site", "sale_id", "logdate", lacking.alias("lacking"), "amount").where("lacking IS NOT NULL")
    write_partitioned(unmatched, f"{folder}/unmatched_redemptions", ["hub_id"])
    write_partitioned(found.where(~F.col("known")).drop("known", "logdate"), f"{folder}/redemptions_without_sale", ["hub_id"])
    return ops.reconciled(sales)


# Reference SQL (DuckDB).

RECURRING_REVENUE_MOVEMENT_SQL = f"""WITH {PASS_EVENTS_CTE},
e AS (
  SELECT hub_id, customercode, make_date(year, month, 1) AS date, SUM(amount) AS paid
  FROM pass_events WHERE status IN (1, 2, 3) AND customercode IS NOT NULL GROUP BY ALL
),
months AS (
  SELECT hub_id, CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 MONTH)) AS DATE) AS date FROM e GROUP BY hub_id
),
grid AS (
  SELECT m.hub_id, m.date, c.customercode, COALESCE(e.paid, 0) AS paid
  FROM months m JOIN (SELECT DISTINCT hub_id, customercode FROM e) c USING (hub_id) LEFT JOIN e USING (hub_id, customercode, date)
),
moves AS (
  SELECT *, COALESCE(LAG(paid) OVER w, 0) AS before, COALESCE(BOOL_OR(paid <> 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS earlier
  FROM grid WINDOW w AS (PARTITION BY hub_id, customercode ORDER BY date)
)
SELECT hub_id, date, SUM(before) AS opening,
       COALESCE(SUM(paid) FILTER (WHERE before = 0 AND NOT earlier), 0) AS new_members,
       COALESCE(SUM(paid) FILTER (WHERE before = 0 AND earlier), 0) AS returned,
       COALESCE(SUM(paid - before) FILTER (WHERE before <> 0 AND paid <> 0 AND paid > before), 0) AS expansion,
       COALESCE(SUM(paid - before) FILTER (WHERE before <> 0 AND paid <> 0 AND paid < before), 0) AS contraction,
       COALESCE(SUM(-before) FILTER (WHERE before <> 0 AND paid = 0), 0) AS lost,
       SUM(paid) AS closing, COUNT(*) FILTER (WHERE paid <> 0) AS paying_members
FROM moves GROUP BY hub_id, date"""

RETAIL_MEMBER_CONVERSION_SQL = f"""WITH {JOINED_LINES_CTE},
cars AS (
  SELECT DISTINCT v.hub_id, v.site, v.saleid, v.vehicle, s.created, s.logdate
  FROM salevehicles v JOIN sale s ON s.hub_id = v.hub_id AND s.site = v.site AND s.objid = v.saleid WHERE v.vehicle IS NOT NULL
),
first_visit AS (
  SELECT * FROM cars c
  WHERE EXISTS (SELECT 1 FROM retail_package_lines r WHERE r.hub_id = c.hub_id AND r.hub_site = c.site AND r.sale_id = c.saleid)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY hub_id, vehicle ORDER BY created, site, saleid) = 1
),
washes AS (
  SELECT DISTINCT c.hub_id, c.vehicle, c.created
  FROM cars c JOIN salepasses p ON p.hub_id = c.hub_id AND p.site = c.site AND p.saleid = c.saleid
  JOIN sites st ON st.hub_id = c.hub_id AND st.hub_site = c.site
  WHERE p.status = 0 AND c.logdate >= DATE '2021-01-01'
),
judged AS (
  SELECT f.*, EXISTS (SELECT 1 FROM washes w WHERE w.hub_id = f.hub_id AND w.vehicle = f.vehicle AND w.created <= f.created) AS known,
         EXISTS (SELECT 1 FROM washes w WHERE w.hub_id = f.hub_id AND w.vehicle = f.vehicle AND w.created <= f.created + INTERVAL 2160 HOUR) AS member
  FROM first_visit f WHERE f.created <= (SELECT MAX(created) FROM sale) - INTERVAL 2160 HOUR
)
SELECT hub_id, site AS hub_site, CAST(year(logdate) AS INTEGER) AS year, CAST(month(logdate) AS INTEGER) AS month,
       COUNT(*) AS new_cars, COUNT(*) FILTER (WHERE member) AS converted, 100.0 * COUNT(*) FILTER (WHERE member) / COUNT(*) AS conversion_rate
FROM judged WHERE NOT known GROUP BY ALL"""

REDEMPTION_RECONCILIATION_SQL = """
WITH sales AS (SELECT DISTINCT hub_id, site, objid, logdate FROM sale WHERE logdate >= DATE '2021-01-01'),
till AS (
  SELECT li.hub_id, li.site, li.saleid, COALESCE(SUM(li.amt), 0) AS amount
  FROM saleitems li JOIN item i ON i.hub_id = li.hub_id AND i.objid = li.item JOIN hubs h ON h.hub_id = li.hub_id
  WHERE i.reportcategory = h.redemption_category GROUP BY ALL
),
passes AS (SELECT DISTINCT hub_id, site, saleid FROM salepasses WHERE status = 0)
SELECT s.hub_id, s.site AS hub_site, CAST(year(s.logdate) AS INTEGER) AS year, CAST(month(s.logdate) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE t.saleid IS NOT NULL AND p.saleid IS NOT NULL) AS matched,
       COUNT(*) FILTER (WHERE p.saleid IS NULL) AS till_only, COUNT(*) FILTER (WHERE t.saleid IS NULL) AS membership_only,
       COALESCE(SUM(t.amount) FILTER (WHERE p.saleid IS NULL), 0) AS till_only_amount
FROM sales s
LEFT JOIN till t ON t.hub_id = s.hub_id AND t.site = s.site AND t.saleid = s.objid
LEFT JOIN passes p ON p.hub_id = s.hub_id AND p.site = s.site AND p.saleid = s.objid
WHERE t.saleid IS NOT NULL OR p.saleid IS NOT NULL GROUP BY ALL"""
