"""Package-mix jobs: wash lines, retail and membership package counts, tiers,
catalog, shares, complete series, quarterly and monthly changes and movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.config import DEFAULT_PERIOD, TIER_WORDS, ReportPeriod
from sitepulse.operators import packages as ops
from sitepulse.operators import sales as sales_ops
from sitepulse.plans.kpis import MEMBERSHIP_LEDGER_CTE, membership_ledger
from sitepulse.sources.tables import Tables


def _joined(spark: SparkSession, root: str, period: ReportPeriod) -> DataFrame:
    t = Tables(spark, root, period.hubs)
    return sales_ops.joined_wash_lines(t.sale, t.saleitems, t.item, t.sites, t.hubs, since=period.history_start)


def wash_lines(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Sale lines in each hub's wash and package categories, with item name and month."""
    return sales_ops.wash_lines(_joined(spark, root, period))


def retail_package_lines(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Wash and package lines of retail sales only (sales with a redemption line removed)."""
    return sales_ops.retail_package_lines(_joined(spark, root, period))


def package_upgrade_flow(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Retail customers moving between package tiers from one visit to the next, per site and month."""
    lines = sales_ops.retail_package_lines(_joined(spark, root, period), (*sales_ops.WASH_LINE_COLUMNS, "created"))
    return ops.package_upgrade_flow(lines, Tables(spark, root, period.hubs).salevehicles)


def retail_package_counts(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Retail car counts per site, month, package name and category."""
    return ops.retail_package_counts(retail_package_lines(spark, root, period))


def membership_package_counts(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Active members per site, month and plan name."""
    return ops.membership_package_counts(membership_ledger(spark, root, period))


def channel_counts(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Retail car counts and membership active members as one long frame."""
    return ops.channel_counts(
        retail_package_counts(spark, root, period), membership_package_counts(spark, root, period)
    )


def package_tiers(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Tier priority of every retail package and membership plan name per hub."""
    t = Tables(spark, root, period.hubs)
    return ops.package_tiers(t.item, t.plantype, t.hubs)


def package_catalog(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """One ordered package list per site covering both channels over the report window."""
    return ops.package_catalog(channel_counts(spark, root, period), period.window_start, period.window_end)


def package_share(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, whole_hub: bool = False) -> DataFrame:
    """Each package's percentage of the report quarter per site and channel, or over all sites of a hub."""
    keys = ("hub_id", "channel") if whole_hub else ops.SITE_CHANNEL
    return ops.package_share(channel_counts(spark, root, period), period.quarter_start, period.quarter_end, keys=keys)


def package_share_monthly(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Monthly percentage of each tier-named package per site and channel over the report window."""
    return ops.package_share_monthly(channel_counts(spark, root, period), period.window_start, period.window_end)


def complete_series(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Monthly package share series that are long enough and gap-free to draw."""
    return ops.complete_series(package_share_monthly(spark, root, period))


def package_qoq(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Quarterly package share as a fraction with its quarterly and yearly change."""
    return ops.package_qoq(channel_counts(spark, root, period), since=period.history_start)


def package_mom(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Monthly rounded package shares with Other, and their month-on-month change."""
    return ops.package_mom(channel_counts(spark, root, period), period.history_start, period.window_end)


def package_movers_quarterly(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Packages whose quarterly share rose and fell most, per site, channel and quarter."""
    return ops.movers(package_qoq(spark, root, period), [*ops.SITE_CHANNEL, "year", "quarter"], "qoq")


def package_movers_monthly(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Packages whose monthly share rose and fell most, per site, channel and month."""
    return ops.movers(package_mom(spark, root, period), [*ops.SITE_CHANNEL, "date"], "mom")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------


def _priority_sql(col: str) -> str:
    whens = " ".join(f"WHEN contains(lower({col}), '{w}') THEN {i}" for i, w in enumerate(TIER_WORDS))
    return f"CAST(CASE {whens} ELSE {len(TIER_WORDS)} END AS INTEGER)"


JOINED_LINES_CTE = """
joined AS (
  SELECT s.hub_id, s.site AS hub_site, s.objid AS sale_id, li.item, it.name, it.reportcategory,
         CAST(year(s.logdate) AS INTEGER) AS year, CAST(month(s.logdate) AS INTEGER) AS month,
         h.package_categories, h.redemption_category, h.excluded_items
  FROM sale s
  JOIN saleitems li ON li.hub_id = s.hub_id AND li.site = s.site AND li.saleid = s.objid
  JOIN item it ON it.hub_id = s.hub_id AND it.objid = li.item
  JOIN sites st ON st.hub_id = s.hub_id AND st.hub_site = s.site
  JOIN hubs h ON h.hub_id = s.hub_id
  WHERE s.logdate >= TIMESTAMP '2021-01-01'
),
wash_lines AS (
  SELECT hub_id, hub_site, sale_id, item, name, reportcategory, year, month
  FROM joined WHERE list_contains(package_categories, reportcategory)
),
member_sales AS (
  SELECT DISTINCT hub_id, hub_site, sale_id FROM joined WHERE reportcategory = redemption_category
),
retail_package_lines AS (
  SELECT j.hub_id, j.hub_site, j.sale_id, j.item, j.name, j.reportcategory, j.year, j.month
  FROM joined j
  WHERE list_contains(j.package_categories, j.reportcategory)
    AND NOT coalesce(list_contains(j.excluded_items, j.name), false)
    AND NOT EXISTS (SELECT 1 FROM member_sales m
                    WHERE m.hub_id = j.hub_id AND m.hub_site = j.hub_site AND m.sale_id = j.sale_id)
),
retail_package_counts AS (
  SELECT hub_id, hub_site, name, reportcategory, year, month, make_date(year, month, 1) AS date,
         COUNT(*) AS car_counts
  FROM retail_package_lines GROUP BY hub_id, hub_site, name, reportcategory, year, month
)"""

CHANNEL_COUNTS_CTE = (
    JOINED_LINES_CTE
    + ","
    + MEMBERSHIP_LEDGER_CTE
    + """,
membership_package_counts AS (
  SELECT hub_id, hub_site, plan_name AS name, year, month, make_date(year, month, 1) AS date,
         CAST(SUM(redeem_customer_count) AS BIGINT) AS active_arms
  FROM membership_ledger WHERE plan_name IS NOT NULL
  GROUP BY hub_id, hub_site, plan_name, year, month
),
channel_counts AS (
  SELECT hub_id, hub_site, 'retail' AS channel, name, year, month, make_date(year, month, 1) AS date, car_counts AS n
  FROM retail_package_counts
  UNION ALL
  SELECT hub_id, hub_site, 'membership' AS channel, name, year, month, date, active_arms AS n
  FROM membership_package_counts
)"""
)

WASH_LINES_SQL = f"WITH {JOINED_LINES_CTE}\nSELECT * FROM wash_lines"
RETAIL_PACKAGE_LINES_SQL = f"WITH {JOINED_LINES_CTE}\nSELECT * FROM retail_package_lines"
RETAIL_PACKAGE_COUNTS_SQL = f"WITH {JOINED_LINES_CTE}\nSELECT * FROM retail_package_counts"
MEMBERSHIP_PACKAGE_COUNTS_SQL = f"WITH {CHANNEL_COUNTS_CTE}\nSELECT * FROM membership_package_counts"

_TIER_LIST = ", ".join(f"'{w.lower()}'" for w in TIER_WORDS)
PACKAGE_UPGRADE_FLOW_SQL = f"""WITH {JOINED_LINES_CTE},
visits AS (
  SELECT l.hub_id, l.hub_site, l.sale_id, l.year, l.month, s.created, v.vehicle, MAX({_priority_sql('l.name')}) AS tier
  FROM retail_package_lines l
  JOIN sale s ON s.hub_id = l.hub_id AND s.site = l.hub_site AND s.objid = l.sale_id
  JOIN salevehicles v ON v.hub_id = l.hub_id AND v.site = l.hub_site AND v.saleid = l.sale_id
  WHERE v.vehicle IS NOT NULL AND {_priority_sql('l.name')} < {len(TIER_WORDS)}
  GROUP BY ALL
),
moves AS (
  SELECT *, lag(tier) OVER (PARTITION BY hub_id, vehicle ORDER BY created, hub_site, sale_id) AS before FROM visits
)
SELECT hub_id, hub_site, year, month, [{_TIER_LIST}][before + 1] AS from_tier, [{_TIER_LIST}][tier + 1] AS to_tier,
       COUNT(*) AS moves, COUNT(DISTINCT vehicle) AS customers
FROM moves WHERE before IS NOT NULL GROUP BY ALL"""

PACKAGE_TIERS_SQL = f"""WITH names AS (
  SELECT DISTINCT it.hub_id, 'retail' AS channel, it.name
  FROM item it JOIN hubs h ON h.hub_id = it.hub_id
  WHERE list_contains(h.package_categories, it.reportcategory)
  UNION
  SELECT DISTINCT hub_id, 'membership' AS channel, name FROM plantype WHERE name IS NOT NULL
)
SELECT hub_id, channel, name, {_priority_sql('name')} AS priority,
       {_priority_sql('name')} < {len(TIER_WORDS)} AS has_tier_word
FROM names"""

PACKAGE_CATALOG_SQL = f"""WITH {CHANNEL_COUNTS_CTE},
names AS (
  SELECT hub_id, hub_site, name, bool_or(channel = 'retail') AS in_retail,
         bool_or(channel = 'membership') AS in_membership
  FROM channel_counts WHERE date BETWEEN DATE '2022-04-01' AND DATE '2023-06-01'
  GROUP BY hub_id, hub_site, name
)
SELECT hub_id, hub_site, name, {_priority_sql('name')} AS priority,
       CAST(row_number() OVER (PARTITION BY hub_id, hub_site ORDER BY {_priority_sql('name')}, name) AS INTEGER) AS ordinal,
       in_retail, in_membership
FROM names"""


def _merged_shares_cte(where: str, keys: str) -> str:
    return f"""per AS (
  SELECT {keys}, name, SUM(n) AS n FROM channel_counts WHERE {where} GROUP BY {keys}, name
),
sh AS (
  SELECT *, 100.0::DOUBLE * n / NULLIF(CAST(SUM(n) OVER (PARTITION BY {keys}) AS DOUBLE), 0) AS share FROM per
),
sh2 AS (
  SELECT *, share <= CASE WHEN channel = 'retail' THEN 0 ELSE 5 END AS small FROM sh WHERE share IS NOT NULL
),
merged AS (
  SELECT {keys}, CASE WHEN small THEN 'Other' ELSE name END AS name,
         bool_or(small) AS any_small, SUM(share) AS share
  FROM sh2 GROUP BY {keys}, CASE WHEN small THEN 'Other' ELSE name END
)"""


PACKAGE_SHARE_SQL = f"""WITH {CHANNEL_COUNTS_CTE},
{_merged_shares_cte("date BETWEEN DATE '2023-04-01' AND DATE '2023-06-01'", "hub_id, hub_site, channel")}
SELECT hub_id, hub_site, channel, name,
       CASE WHEN any_small THEN 4 ELSE {_priority_sql('name')} END AS priority, share
FROM merged"""

_SHARE_MONTHLY_CTE = f"""{CHANNEL_COUNTS_CTE},
per_m AS (
  SELECT hub_id, hub_site, channel, date, name, SUM(n) AS n FROM channel_counts
  WHERE date BETWEEN DATE '2022-04-01' AND DATE '2023-06-01' AND {_priority_sql('name')} < 4
  GROUP BY hub_id, hub_site, channel, date, name
),
package_share_monthly AS (
  SELECT hub_id, hub_site, channel, date, name, {_priority_sql('name')} AS priority,
         100.0::DOUBLE * n / NULLIF(CAST(SUM(n) OVER (PARTITION BY hub_id, hub_site, channel, date) AS DOUBLE), 0) AS share
  FROM per_m
  QUALIFY share > 0
)"""

PACKAGE_SHARE_MONTHLY_SQL = f"WITH {_SHARE_MONTHLY_CTE}\nSELECT * FROM package_share_monthly"

COMPLETE_SERIES_SQL = f"""WITH {_SHARE_MONTHLY_CTE},
a AS (SELECT *, COUNT(*) OVER (PARTITION BY hub_id, hub_site, channel, name) AS n_months FROM package_share_monthly),
b AS (SELECT * FROM a WHERE n_months >= 2),
m AS (SELECT hub_id, hub_site, channel, COUNT(DISTINCT date) AS months FROM b GROUP BY hub_id, hub_site, channel)
SELECT b.hub_id, b.hub_site, b.channel, b.date, b.name, b.priority, b.share
FROM b JOIN m ON m.hub_id = b.hub_id AND m.hub_site = b.hub_site AND m.channel = b.channel
WHERE b.n_months = m.months"""

_QOQ_CTE = f"""{CHANNEL_COUNTS_CTE},
perq AS (
  SELECT hub_id, hub_site, channel, year, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter, name, SUM(n) AS n
  FROM channel_counts WHERE year >= 2021
  GROUP BY hub_id, hub_site, channel, year, CAST((month - 1) // 3 + 1 AS INTEGER), name
),
shq AS (
  SELECT *, year * 4 + quarter AS qi,
         CAST(n AS DOUBLE) / NULLIF(CAST(SUM(n) OVER (PARTITION BY hub_id, hub_site, channel, year, quarter) AS DOUBLE), 0) AS share
  FROM perq
  QUALIFY share > CASE WHEN channel = 'retail' THEN 0 ELSE 5 END / 100.0
),
package_qoq AS (
  SELECT a.hub_id, a.hub_site, a.channel, a.year, a.quarter, a.name, a.share,
         ((a.share / NULLIF(b.share, 0)) - 1) * 100 AS qoq,
         ((a.share / NULLIF(c.share, 0)) - 1) * 100 AS qoq_yoy
  FROM shq a
  LEFT JOIN shq b ON b.hub_id = a.hub_id AND b.hub_site = a.hub_site AND b.channel = a.channel AND b.name = a.name AND b.qi = a.qi - 1
  LEFT JOIN shq c ON c.hub_id = a.hub_id AND c.hub_site = a.hub_site AND c.channel = a.channel AND c.name = a.name AND c.qi = a.qi - 4
)"""

PACKAGE_QOQ_SQL = f"WITH {_QOQ_CTE}\nSELECT * FROM package_qoq"

_MOM_CTE = f"""{CHANNEL_COUNTS_CTE},
{_merged_shares_cte("date BETWEEN DATE '2021-01-01' AND DATE '2023-06-01'", "hub_id, hub_site, channel, date")},
r AS (SELECT hub_id, hub_site, channel, date, name, round_even(share, 1) AS share,
             year(date) * 12 + month(date) AS m FROM merged),
package_mom AS (
  SELECT a.hub_id, a.hub_site, a.channel, a.date, a.name, a.share,
         round_even(((a.share / NULLIF(b.share, 0)) - 1) * 100, 1) AS mom
  FROM r a LEFT JOIN r b ON b.hub_id = a.hub_id AND b.hub_site = a.hub_site AND b.channel = a.channel
                        AND b.name = a.name AND b.m = a.m - 1
)"""

PACKAGE_MOM_SQL = f"WITH {_MOM_CTE}\nSELECT * FROM package_mom"


def _movers_sql(cte: str, source: str, keys: str, value: str) -> str:
    return f"""WITH {cte},
c AS (SELECT * FROM {source} WHERE {value} IS NOT NULL),
up AS (SELECT {keys}, 'up' AS direction, name, {value} FROM c
       QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {value} DESC, name) = 1),
down AS (SELECT {keys}, 'down' AS direction, name, {value} FROM c
         QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {value} ASC, name) = 1)
SELECT * FROM up UNION ALL SELECT * FROM down"""


PACKAGE_MOVERS_QUARTERLY_SQL = _movers_sql(_QOQ_CTE, "package_qoq", "hub_id, hub_site, channel, year, quarter", "qoq")
PACKAGE_MOVERS_MONTHLY_SQL = _movers_sql(_MOM_CTE, "package_mom", "hub_id, hub_site, channel, date", "mom")
