"""Jobs of the KPI chain, each a function of (spark, data root).

sale_lines -> category_totals -> category_pivot  \\
                                                   kpi_base -> site_monthly_kpis, hub and division KPIs
pass_events -> membership_ledger -> membership_rollup /

Each job builds one lazy plan over the raw tables; only site_monthly_kpis
stores its result (partitioned by hub_id) for the report jobs to reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_PERIOD, PASS_STATUSES, REPORT_CATEGORIES, ReportPeriod
from sitepulse.functions.columns import normalize_name
from sitepulse.operators import kpis as kpi_ops
from sitepulse.operators import membership as mem_ops
from sitepulse.operators import sales as sales_ops
from sitepulse.plans.common import store, work_dir
from sitepulse.sources.sql import query_views
from sitepulse.sources.tables import Tables


#: KPIs that a restatement lists, and their short names.
RESTATED = (
    ("total_wash_counts", "wash_counts"), ("total_wash_revenue", "revenue"), ("churn_rate", "churn_rate"), ("capture_rate", "capture_rate"),
)


def sale_lines(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Every sale from the history start with its lines, item and report category."""
    t = Tables(spark, root, period.hubs)
    return sales_ops.sale_lines(t.sale, t.saleitems, t.item, t.itemrptcategory, since=period.history_start)


def category_totals(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Amount and line count per site, month and report category."""
    return sales_ops.category_totals(sale_lines(spark, root, period))


def category_pivot(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, fill_missing: bool = False) -> DataFrame:
    """One row per site-month with amount and count columns for the nineteen report categories; `fill_missing` writes 0 for absent ones."""
    return sales_ops.category_pivot(category_totals(spark, root, period), fill_missing=fill_missing)


def pass_events(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Membership pass events with site, plan name and the sale's month."""
    t = Tables(spark, root, period.hubs)
    return mem_ops.pass_events(t.salepasses, t.sites, t.plantype, t.sale, since=period.history_start)


def membership_ledger(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Per site, month and plan: status counts, amounts and distinct counts."""
    return mem_ops.membership_ledger(pass_events(spark, root, period))


def membership_rollup(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Membership measures per site and month, summed over plans."""
    return mem_ops.membership_rollup(membership_ledger(spark, root, period))


def active_members_approx(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Approximate distinct redeeming members per site-month across plans."""
    return mem_ops.active_members_approx(pass_events(spark, root, period))


def period_members_approx(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Approximate distinct members per month, quarter and year, per site and hub, from one stored sketch per site and month."""
    sketches = mem_ops.member_sketches(pass_events(spark, root, period))
    return mem_ops.period_members(store(sketches, f"{work_dir(spark, root, out)}/member_sketches", ["hub_id"], cluster=True))


def membership_cohort_retention(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Share of the members joining in a month who still redeem 1, 3, 6 and 12 months later, per site."""
    return mem_ops.cohort_retention(pass_events(spark, root, period))


def failed_charge_recovery(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Share of failed membership charges that the member makes good within 30 days, per site and month."""
    t = Tables(spark, root, period.hubs)
    columns = [*mem_ops.PASS_COLUMNS, "created"]
    events = mem_ops.pass_events(t.salepasses, t.sites, t.plantype, t.sale, period.history_start, columns)
    return mem_ops.failed_charge_recovery(events, Tables(spark, root).sale.agg(F.max("created")).scalar())


def kpi_base(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Category pivot joined to the membership roll-up over the KPI months."""
    return kpi_ops.kpi_base(
        category_pivot(spark, root, period),
        membership_rollup(spark, root, period),
        start=period.history_start,
        end=period.window_end,
    )


def site_kpi_frame(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The monthly site KPIs as a lazy plan (not stored)."""
    return kpi_ops.site_monthly_kpis(kpi_base(spark, root, period))


def materialized_kpis(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The monthly site KPIs computed once for a job that reads them many times.

    A reliable checkpoint (in the shared checkpoint folder) cuts the lineage, so
    later stages neither recompute the fact joins nor depend on cached blocks
    of lost executors.
    """
    return site_kpi_frame(spark, root, period).checkpoint(eager=True)


def site_monthly_kpis(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Monthly KPIs for every hub and site, stored partitioned by hub_id.

    Returns the stored table, so later steps read the written files rather than
    recomputing the joins.
    """
    kpis = site_kpi_frame(spark, root, period)
    path = f"{work_dir(spark, root, out)}/site_monthly_kpis"
    return store(kpis, path, ["hub_id"], sort_by=["hub_site", "year", "month"], cluster=True)


def restate_closed_months(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Bring the stored KPIs of closed months up to date with sales entered late, and list what changed.

    A month closes after the first day of the next one. Its KPIs are stored without later entries first, as `restated_kpis`. Then only
    site-months with late sales are computed again, and their stored rows replaced. The table ends up equal to the
    monthly KPIs, however often the job runs.
    """
    t, keys = Tables(spark, root, period.hubs), ["hub_id", "hub_site", "date"]
    sale = sales_ops.dated_sales(t.sale, period.history_start)
    late = F.col("created") >= F.date_add(F.last_day("logdate"), 2).cast("timestamp_ntz")
    month = F.trunc("logdate", "month").alias("date")

    def kpis_of(sales: DataFrame) -> DataFrame:
        lines = sales_ops.sale_lines(sales, t.saleitems, t.item, t.itemrptcategory, period.history_start)
        events = mem_ops.pass_events(t.salepasses, t.sites, t.plantype, sales, period.history_start)
        pivot, rollup = sales_ops.category_pivot(sales_ops.category_totals(lines)), mem_ops.membership_rollup(mem_ops.membership_ledger(events))
        return kpi_ops.site_monthly_kpis(kpi_ops.kpi_base(pivot, rollup, period.history_start, period.window_end))

    path, by = f"{work_dir(spark, root, out)}/restated_kpis", ["hub_id", "date"]
    stored = store(kpis_of(sale.where(~late)), path, by, sort_by=["hub_site"], cluster=True)
    changed = sale.where(late).groupBy("hub_id", F.col("site").alias("hub_site"), month).agg(F.count_distinct("objid").alias("late_sales"))
    changed = changed.checkpoint(eager=True)
    again = sale.withColumn("date", month).join(changed.withColumnRenamed("hub_site", "site"), ["hub_id", "site", "date"], "left_semi")
    final = kpis_of(again.drop("date")).checkpoint(eager=True)

    def version(kpis: DataFrame, name: str) -> DataFrame:
        return kpis.select(*keys, *[F.col(c).alias(f"{name}_{short}") for c, short in RESTATED])

    report = final.select(*keys).join(changed, keys).join(version(stored, "closing"), keys, "left").join(version(final, "final"), keys)
    pairs = [f"{name}_{short}" for _, short in RESTATED for name in ("closing", "final")]
    report = report.select(*keys, "late_sales", *pairs).checkpoint(eager=True)  # read before the stored rows change
    others = stored.join(final.select(*by).distinct(), by, "left_semi").join(final.select(*keys), keys, "left_anti")
    store(others.unionByName(final), path, by, sort_by=["hub_site"], cluster=True)
    return report


# The KPI statement in Spark SQL over two registered views; the month range is bound.
SITE_KPIS_SPARK_SQL = """
SELECT p.hub_id, p.site AS hub_site, r.site_id, p.year, p.month,
       r.arms_redeemed, r.redeem_customer_count, r.arms_redeemed_revenue, r.arms_joined, r.arms_sold_transfer,
       r.arms_sold_revenue, r.arms_recharged, r.arms_recharge_amt, r.arms_terminated, r.arms_discontinued,
       r.arms_discontinuing_nxt_month, r.arms_transfer_out, r.arms_transfer_in, r.distinct_arms_terminated,
       make_date(p.year, p.month, 1) AS date, CAST(floor((p.month - 1) / 3) + 1 AS INT) AS quarter,
       CAST(express_basics_amount + express_pkgs_amount + arm_plan_extra_rdmd_amount
            + arm_plans_sold_amount + arm_plans_recharged_amount AS DOUBLE) AS total_wash_revenue,
       express_basics_count AS total_wash_counts,
       CAST(arm_plan_extra_rdmd_amount AS DOUBLE) AS arm_plans_redeemed_amount,
       arm_plan_extra_rdmd_count AS arm_plans_redeemed_count,
       r.arms_redeemed AS arms_count_by_code,
       express_basics_count - arm_plan_extra_rdmd_count AS retail_counts,
       CAST(express_basics_amount + express_pkgs_amount + arm_plan_extra_rdmd_amount AS DOUBLE) AS retail_revenue,
       try_divide(CAST(express_basics_amount + express_pkgs_amount + arm_plan_extra_rdmd_amount AS DOUBLE),
                  CAST(express_basics_count - arm_plan_extra_rdmd_count AS DOUBLE)) AS retail_ticket_average,
       try_divide(100.0D * arm_plans_sold_count, CAST(express_basics_count - arm_plan_extra_rdmd_count AS DOUBLE)) AS capture_rate,
       CAST(arm_plans_sold_amount + arm_plans_recharged_amount AS DOUBLE) AS arms_total_revenue,
       try_divide(100.0D * arm_plans_terminated_count,
                  CAST(arm_plans_recharged_count + arm_plans_terminated_count AS DOUBLE)) AS churn_rate,
       try_divide(CAST(arm_plans_sold_amount + arm_plans_recharged_amount AS DOUBLE),
                  CAST(arm_plan_extra_rdmd_count AS DOUBLE)) AS arm_average_ticket,
       r.redeem_customer_count AS active_arm_count,
       try_divide(CAST(r.arms_redeemed AS DOUBLE), CAST(r.redeem_customer_count AS DOUBLE)) AS arm_usage_rate,
       try_divide(CAST(express_basics_amount + express_pkgs_amount + arm_plan_extra_rdmd_amount
                       + arm_plans_sold_amount + arm_plans_recharged_amount AS DOUBLE),
                  CAST(express_basics_count AS DOUBLE)) AS revenue_per_car
FROM category_pivot p
JOIN membership_rollup r
  ON r.hub_id = p.hub_id AND r.hub_site = p.site AND r.year = p.year AND r.month = p.month
WHERE p.year * 12 + p.month - 1 BETWEEN :first_month AND :last_month
"""


def site_monthly_kpis_sql(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The monthly site KPIs written as Spark SQL over the registered pivot and roll-up views."""
    return query_views(
        spark,
        SITE_KPIS_SPARK_SQL,
        {"category_pivot": category_pivot(spark, root, period), "membership_rollup": membership_rollup(spark, root, period)},
        {
            "first_month": period.history_start.year * 12 + period.history_start.month - 1,
            "last_month": period.window_end.year * 12 + period.window_end.month - 1,
        },
    )


def hub_monthly_kpis(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The monthly KPIs pooled over all sites of each hub."""
    return kpi_ops.hub_monthly_kpis(kpi_base(spark, root, period))


def division_monthly_kpis(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The monthly KPIs pooled over all sites of each census division."""
    t = Tables(spark, root, period.hubs)
    return kpi_ops.division_monthly_kpis(kpi_base(spark, root, period), t.sites, t.geography)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views by name).
# Tests compare each job with the statement of the same name.
# ---------------------------------------------------------------------------

SALE_LINES_CTE = """
sale_lines AS (
  SELECT s.hub_id, s.site, s.objid AS sale_id, s.logdate, s.created, s.customercode,
         CAST(year(s.logdate) AS INTEGER) AS year, CAST(month(s.logdate) AS INTEGER) AS month,
         li.item, it.name AS item_name, c.objid AS report_id, c.name AS category_name, li.amt
  FROM sale s
  LEFT JOIN saleitems li ON li.hub_id = s.hub_id AND li.site = s.site AND li.saleid = s.objid
  LEFT JOIN item it ON it.hub_id = s.hub_id AND it.objid = li.item
  LEFT JOIN itemrptcategory c ON c.hub_id = s.hub_id AND c.objid = it.reportcategory
  WHERE s.logdate >= TIMESTAMP '2021-01-01'
)"""

CATEGORY_TOTALS_CTE = (
    SALE_LINES_CTE
    + """,
category_totals AS (
  SELECT hub_id, site, year, month, report_id, category_name,
         SUM(amt) AS total_amount, COUNT(*) AS total_count
  FROM sale_lines GROUP BY hub_id, site, year, month, report_id, category_name
)"""
)


def _pivot_select() -> str:
    parts = []
    for c in REPORT_CATEGORIES:
        n = normalize_name(c)
        q = c.replace("'", "''")
        parts.append(
            f"CAST(SUM(total_amount) FILTER (WHERE category_name = '{q}') AS DECIMAL(28,2)) AS {n}_amount"
        )
        parts.append(f"CAST(SUM(total_count) FILTER (WHERE category_name = '{q}') AS BIGINT) AS {n}_count")
    return ",\n         ".join(parts)


_CATEGORY_LIST = ", ".join("'" + c.replace("'", "''") + "'" for c in REPORT_CATEGORIES)

CATEGORY_PIVOT_CTE = (
    CATEGORY_TOTALS_CTE
    + f""",
category_pivot AS (
  SELECT hub_id, site, year, month,
         {_pivot_select()}
  FROM category_totals WHERE category_name IN ({_CATEGORY_LIST})
  GROUP BY hub_id, site, year, month
)"""
)

PASS_EVENTS_CTE = """
pass_events AS (
  SELECT p.hub_id, p.site AS hub_site, st.site_id, p.saleid, p.plantype,
         CASE WHEN trim(pl.name) <> '' THEN pl.name END AS plan_name,
         p.status, p.amount, s.customercode,
         CAST(year(s.logdate) AS INTEGER) AS year, CAST(month(s.logdate) AS INTEGER) AS month
  FROM salepasses p
  JOIN sites st ON st.hub_id = p.hub_id AND st.hub_site = p.site
  LEFT JOIN plantype pl ON pl.hub_id = p.hub_id AND pl.objid = p.plantype
  JOIN sale s ON s.hub_id = p.hub_id AND s.site = p.site AND s.objid = p.saleid
  WHERE s.logdate >= TIMESTAMP '2021-01-01'
)"""


def _ledger_select() -> str:
    parts = [f"COUNT(*) FILTER (WHERE status = {code}) AS {name}" for code, name in PASS_STATUSES]
    names = dict(PASS_STATUSES)
    for code in (0, 1, 2, 3, 29, 30):
        parts.append(
            f"CAST(COALESCE(SUM(amount) FILTER (WHERE status = {code}), 0) AS DECIMAL(28,2)) AS {names[code]}_amt"
        )
    parts.append("COUNT(DISTINCT customercode) FILTER (WHERE status = 0) AS redeem_customer_count")
    parts.append(
        "COUNT(DISTINCT saleid) FILTER (WHERE status IN (7, 29, 30)) AS distinct_terminated_discontinue_transfer_out"
    )
    parts.append("COUNT(DISTINCT saleid) FILTER (WHERE status IN (7, 29)) AS distinct_terminated_discontinue")
    return ",\n         ".join(parts)


MEMBERSHIP_LEDGER_CTE = (
    PASS_EVENTS_CTE
    + f""",
membership_ledger AS (
  SELECT hub_id, hub_site, site_id, year, month, plantype, plan_name,
         {_ledger_select()}
  FROM pass_events GROUP BY hub_id, hub_site, site_id, year, month, plantype, plan_name
)"""
)

MEMBERSHIP_ROLLUP_CTE = (
    MEMBERSHIP_LEDGER_CTE
    + """,
membership_rollup AS (
  SELECT hub_id, hub_site, site_id, year, month,
         CAST(SUM(redeemed) AS BIGINT) AS arms_redeemed,
         CAST(SUM(redeem_customer_count) AS BIGINT) AS redeem_customer_count,
         CAST(SUM(redeemed_amt) AS DECIMAL(38,2)) AS arms_redeemed_revenue,
         CAST(SUM(joined) AS BIGINT) AS arms_joined,
         CAST(SUM(joined + transfer_in) AS BIGINT) AS arms_sold_transfer,
         CAST(SUM(joined_amt + transfer_in_amt) AS DECIMAL(38,2)) AS arms_sold_revenue,
         CAST(SUM(renewed) AS BIGINT) AS arms_recharged,
         CAST(SUM(renewed_amt) AS DECIMAL(38,2)) AS arms_recharge_amt,
         CAST(SUM(terminated) AS BIGINT) AS arms_terminated,
         CAST(SUM(discontinued) AS BIGINT) AS arms_discontinued,
         CAST(SUM(discontinuing) AS BIGINT) AS arms_discontinuing_nxt_month,
         CAST(SUM(transfer_out) AS BIGINT) AS arms_transfer_out,
         CAST(SUM(transfer_in) AS BIGINT) AS arms_transfer_in,
         CAST(SUM(distinct_terminated_discontinue) AS BIGINT) AS distinct_arms_terminated
  FROM membership_ledger GROUP BY hub_id, hub_site, site_id, year, month
)"""
)

# KPI formulas over columns named like the category pivot; used by the site,
# hub and division statements alike.
KPI_FORMULAS_SQL = """
  CAST(express_basics_amount + express_pkgs_amount + arm_plan_extra_rdmd_amount
       + arm_plans_sold_amount + arm_plans_recharged_amount AS DOUBLE) AS total_wash_revenue,
  express_basics_count AS total_wash_counts,
  CAST(arm_plan_extra_rdmd_amount AS DOUBLE) AS arm_plans_redeemed_amount,
  arm_plan_extra_rdmd_count AS arm_plans_redeemed_count,
  arms_redeemed AS arms_count_by_code,
  express_basics_count - arm_plan_extra_rdmd_count AS retail_counts,
  CAST(express_basics_amount + express_pkgs_amount + arm_plan_extra_rdmd_amount AS DOUBLE) AS retail_revenue,
  CAST(express_basics_amount + express_pkgs_amount + arm_plan_extra_rdmd_amount AS DOUBLE)
     / NULLIF(express_basics_count - arm_plan_extra_rdmd_count, 0) AS retail_ticket_average,
  CAST(100 AS DOUBLE) * arm_plans_sold_count / NULLIF(express_basics_count - arm_plan_extra_rdmd_count, 0) AS capture_rate,
  CAST(arm_plans_sold_amount + arm_plans_recharged_amount AS DOUBLE) AS arms_total_revenue,
  CAST(100 AS DOUBLE) * arm_plans_terminated_count
     / NULLIF(arm_plans_recharged_count + arm_plans_terminated_count, 0) AS churn_rate,
  CAST(arm_plans_sold_amount + arm_plans_recharged_amount AS DOUBLE)
     / NULLIF(arm_plan_extra_rdmd_count, 0) AS arm_average_ticket,
  redeem_customer_count AS active_arm_count,
  CAST(arms_redeemed AS DOUBLE) / NULLIF(redeem_customer_count, 0) AS arm_usage_rate,
  CAST(express_basics_amount + express_pkgs_amount + arm_plan_extra_rdmd_amount
       + arm_plans_sold_amount + arm_plans_recharged_amount AS DOUBLE)
     / NULLIF(express_basics_count, 0) AS revenue_per_car"""

KPI_BASE_CTE = (
    CATEGORY_PIVOT_CTE
    + ","
    + MEMBERSHIP_ROLLUP_CTE
    + """,
kpi_base AS (
  SELECT p.*, r.* EXCLUDE (hub_id, hub_site, year, month)
  FROM category_pivot p
  JOIN membership_rollup r
    ON r.hub_id = p.hub_id AND r.hub_site = p.site AND r.year = p.year AND r.month = p.month
  WHERE p.year * 12 + p.month BETWEEN 2021 * 12 + 1 AND 2023 * 12 + 6
)"""
)

SITE_MONTHLY_KPIS_CTE = (
    KPI_BASE_CTE
    + f""",
site_monthly_kpis AS (
  SELECT hub_id, site AS hub_site, site_id, year, month,
         arms_redeemed, redeem_customer_count, arms_redeemed_revenue, arms_joined, arms_sold_transfer,
         arms_sold_revenue, arms_recharged, arms_recharge_amt, arms_terminated, arms_discontinued,
         arms_discontinuing_nxt_month, arms_transfer_out, arms_transfer_in, distinct_arms_terminated,
         make_date(year, month, 1) AS date, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter,
         {KPI_FORMULAS_SQL}
  FROM kpi_base
)"""
)

SALE_LINES_SQL = f"WITH {SALE_LINES_CTE}\nSELECT * FROM sale_lines"
CATEGORY_TOTALS_SQL = f"WITH {CATEGORY_TOTALS_CTE}\nSELECT * FROM category_totals"
CATEGORY_PIVOT_SQL = f"WITH {CATEGORY_PIVOT_CTE}\nSELECT * FROM category_pivot"
PASS_EVENTS_SQL = f"WITH {PASS_EVENTS_CTE}\nSELECT * FROM pass_events"
MEMBERSHIP_LEDGER_SQL = f"WITH {MEMBERSHIP_LEDGER_CTE}\nSELECT * FROM membership_ledger"
MEMBERSHIP_ROLLUP_SQL = f"WITH {MEMBERSHIP_ROLLUP_CTE}\nSELECT * FROM membership_rollup"
SITE_MONTHLY_KPIS_SQL = f"WITH {SITE_MONTHLY_KPIS_CTE}\nSELECT * FROM site_monthly_kpis"

MEMBERSHIP_COHORT_RETENTION_SQL = f"""WITH {PASS_EVENTS_CTE},
e AS (SELECT *, make_date(year, month, 1) AS m FROM pass_events),
cohort AS (SELECT DISTINCT hub_id, hub_site, m, customercode FROM e WHERE status = 1 AND customercode IS NOT NULL),
redeemed AS (SELECT DISTINCT hub_id, m, customercode FROM e WHERE status = 0 AND customercode IS NOT NULL)
SELECT c.hub_id, c.hub_site, c.m AS cohort_month, n.months_later, COUNT(*) AS members, COUNT(r.m) AS retained,
       100.0 * COUNT(r.m) / COUNT(*) AS retention_rate
FROM cohort c CROSS JOIN (VALUES (1), (3), (6), (12)) n(months_later)
LEFT JOIN redeemed r ON r.hub_id = c.hub_id AND r.customercode = c.customercode
                    AND r.m = c.m + to_months(n.months_later)
WHERE c.m + to_months(n.months_later) <= (SELECT MAX(m) FROM e)
GROUP BY ALL"""

_POOLED_SUMS = ",\n         ".join(
    f"SUM({c}) AS {c}" for c in kpi_ops.KPI_INPUTS
)

HUB_MONTHLY_KPIS_SQL = f"""WITH {KPI_BASE_CTE},
pooled AS (
  SELECT hub_id, year, month, COUNT(*) AS n_sites,
         {_POOLED_SUMS}
  FROM kpi_base GROUP BY hub_id, year, month
)
SELECT hub_id, year, month, make_date(year, month, 1) AS date, n_sites,
       {KPI_FORMULAS_SQL}
FROM pooled"""

DIVISION_MONTHLY_KPIS_SQL = f"""WITH {KPI_BASE_CTE},
site_division AS (
  SELECT st.hub_id, st.hub_site, g.division
  FROM sites st LEFT JOIN geography g ON g.state = st.state
),
pooled AS (
  SELECT d.division, b.year, b.month, COUNT(*) AS n_sites, COUNT(DISTINCT b.hub_id) AS n_hubs,
         {_POOLED_SUMS}
  FROM kpi_base b LEFT JOIN site_division d ON d.hub_id = b.hub_id AND d.hub_site = b.site
  GROUP BY d.division, b.year, b.month
)
SELECT division, year, month, make_date(year, month, 1) AS date, n_hubs, n_sites,
       {KPI_FORMULAS_SQL}
FROM pooled"""


FAILED_CHARGE_RECOVERY_SQL = """
WITH events AS (
  SELECT p.hub_id, p.site, p.saleid, p.status, s.created, s.customercode, year(s.logdate) AS year, month(s.logdate) AS month
  FROM salepasses p
  JOIN sites st ON st.hub_id = p.hub_id AND st.hub_site = p.site
  JOIN sale s ON s.hub_id = p.hub_id AND s.site = p.site AND s.objid = p.saleid
  WHERE s.logdate >= DATE '2021-01-01' AND s.customercode IS NOT NULL
),
failed AS (
  SELECT hub_id, site, saleid, year, month, bool_or(EXISTS (
    SELECT 1 FROM events r
    WHERE r.status = 3 AND r.hub_id = f.hub_id AND r.customercode = f.customercode
      AND r.created > f.created AND r.created <= f.created + INTERVAL 720 HOUR)) AS recovered
  FROM events f
  WHERE status IN (110, 120, 130) AND created <= (SELECT MAX(created) FROM sale) - INTERVAL 720 HOUR
  GROUP BY ALL
)
SELECT hub_id, site AS hub_site, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       COUNT(*) AS failed, COUNT(*) FILTER (WHERE recovered) AS recovered,
       100.0 * COUNT(*) FILTER (WHERE recovered) / COUNT(*) AS recovery_rate
FROM failed GROUP BY ALL"""


_LATE = "created >= date_trunc('month', logdate) + INTERVAL 1 MONTH + INTERVAL 1 DAY"
RESTATE_CLOSED_MONTHS_SQL = f"""
WITH closing AS (
  WITH sale AS (SELECT * FROM main.sale WHERE NOT {_LATE}), {SITE_MONTHLY_KPIS_CTE} SELECT * FROM site_monthly_kpis
),
final AS (WITH {SITE_MONTHLY_KPIS_CTE} SELECT * FROM site_monthly_kpis),
late AS (
  SELECT hub_id, site AS hub_site, CAST(date_trunc('month', logdate) AS DATE) AS date, COUNT(DISTINCT objid) AS late_sales
  FROM sale WHERE {_LATE} GROUP BY ALL
)
SELECT f.hub_id, f.hub_site, f.date, l.late_sales, c.total_wash_counts AS closing_wash_counts, f.total_wash_counts AS final_wash_counts,
       c.total_wash_revenue AS closing_revenue, f.total_wash_revenue AS final_revenue, c.churn_rate AS closing_churn_rate,
       f.churn_rate AS final_churn_rate, c.capture_rate AS closing_capture_rate, f.capture_rate AS final_capture_rate
FROM final f JOIN late l USING (hub_id, hub_site, date) LEFT JOIN closing c USING (hub_id, hub_site, date)"""
