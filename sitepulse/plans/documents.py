"""Report document jobs: parse deliveries (quarantining unreadable ones), pick
the document in force per site-month and unnest its sections into long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.config import DEFAULT_PERIOD, ReportPeriod
from sitepulse.operators import documents as ops
from sitepulse.plans.common import work_dir
from sitepulse.sources import documents as src
from sitepulse.sources.tables import Tables


def parsed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return src.parse_deliveries(Tables(spark, root).report_documents)


def read_report_documents(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Valid deliveries with their period, identity and optional sections.

    Unreadable bodies and badly named files are written to a quarantine table
    with their path; the job itself never fails on them.
    """
    parsed = parsed_deliveries(spark, root)
    (
        src.quarantined(parsed)
        .write.mode("overwrite")
        .parquet(f"{work_dir(spark, root, out)}/report_documents_quarantine")
    )
    return src.document_summary(src.valid_documents(parsed))


def latest_report_documents(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The document in force per site and report month: the newest valid delivery."""
    parsed = parsed_deliveries(spark, root)
    return ops.latest_report_documents(src.document_summary(src.valid_documents(parsed)))


def documents_in_force(spark: SparkSession, root: str) -> DataFrame:
    return ops.documents_in_force(src.valid_documents(parsed_deliveries(spark, root)))


def document_series(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Every month-keyed numeric series of the documents in force, as long rows."""
    return ops.document_series(documents_in_force(spark, root))


def document_package_series(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The monthly package share objects of the documents in force, as long rows."""
    return ops.document_package_series(documents_in_force(spark, root))


def document_categories(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Ordered category sections, extreme pairs and factor shares of the documents in force."""
    return ops.document_categories(documents_in_force(spark, root))


def site_vs_peers(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """A site's document series beside its peer series (NULL when the peer section is absent)."""
    return ops.site_vs_peers(documents_in_force(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB JSON functions).
# ---------------------------------------------------------------------------

DOCUMENTS_CTE = r"""
d AS (SELECT DISTINCT path, arrived, body FROM report_documents),
v AS (
  SELECT *, regexp_extract(path, '[^/]*$', 0) AS fname FROM d
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
valid_docs AS (
  SELECT path, arrived, body,
         CAST(regexp_extract(fname, '^([0-9]+)_([0-9]{4})', 2) AS INTEGER) AS year,
         CAST(regexp_extract(fname, '^([0-9]+)_([0-9]{4})', 1) AS INTEGER) AS month,
         CASE WHEN regexp_matches(fname, '^[0-9]+_[0-9]{4}_')
              THEN regexp_extract(fname, '^[0-9]+_[0-9]{4}_(.*)\.json$', 1) END AS suffix,
         CAST(json_extract(body, '$.hub_id') AS BIGINT) AS hub_id,
         CAST(json_extract(body, '$.site_number') AS INTEGER) AS site_number,
         json_extract_string(body, '$.hub_name') AS hub_name,
         json_extract_string(body, '$.site_state') AS site_state,
         CAST(len(json_keys(body, '$.total_wash_count')) AS INTEGER) AS series_months,
         json_extract(body, '$.hub_avg_total_wash_count') IS NOT NULL AS has_peers,
         json_extract(body, '$.one_month_prev_count') IS NOT NULL AS has_history,
         json_extract(body, '$.feature_importances') IS NOT NULL AS has_attribution
  FROM v WHERE regexp_matches(fname, '^([1-9]|1[0-2])_([0-9]{4})(_.*)?\.json$')
),
in_force AS (
  SELECT * FROM valid_docs
  QUALIFY row_number() OVER (PARTITION BY hub_id, site_number, year, month ORDER BY arrived DESC, path DESC) = 1
)"""

READ_REPORT_DOCUMENTS_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT path, arrived, year, month, suffix, hub_id, site_number, hub_name, site_state, series_months,
       has_peers, has_history, has_attribution
FROM valid_docs"""

LATEST_REPORT_DOCUMENTS_SQL = f"""WITH {DOCUMENTS_CTE},
n AS (SELECT hub_id, site_number, year, month, COUNT(DISTINCT path) AS n_versions
      FROM valid_docs GROUP BY hub_id, site_number, year, month)
SELECT f.hub_id, f.site_number, f.year, f.month, f.path, f.arrived, n.n_versions
FROM in_force f JOIN n USING (hub_id, site_number, year, month)"""

_ZERO_NULL = ", ".join(f"'{m}'" for m in ("one_month_prev_count", "two_month_prev_count", "three_month_prev_count",
                                            "last_year_prev_count", "state_traffic_miles", "state_unemployment"))

DOCUMENT_SERIES_SQL = f"""WITH {DOCUMENTS_CTE},
f AS (SELECT hub_id, site_number, year, month, body, unnest(json_keys(body)) AS metric FROM in_force),
o AS (SELECT *, json_extract(body, '$."' || metric || '"') AS obj FROM f
      WHERE json_type(body, '$."' || metric || '"') = 'OBJECT'),
e AS (SELECT hub_id, site_number, year, month, metric, obj, unnest(json_keys(obj)) AS k FROM o),
val AS (SELECT *, json_extract(obj, '$."' || k || '"') AS jv FROM e)
SELECT hub_id, site_number, year, month, metric,
       make_date(CAST(split_part(k, '_', 2) AS INTEGER), CAST(split_part(k, '_', 1) AS INTEGER), 1) AS date,
       CASE WHEN metric IN ({_ZERO_NULL}) AND CAST(jv AS DOUBLE) = 0 THEN NULL ELSE CAST(jv AS DOUBLE) END AS value
FROM val
WHERE regexp_matches(k, '^([1-9]|1[0-2])_[0-9]{{4}}$') AND json_type(jv) IN ('UBIGINT', 'BIGINT', 'DOUBLE')"""

_MONTH_KEY_RE = "'^([1-9]|1[0-2])_[0-9]{4}$'"


def _month_date(k: str) -> str:
    return f"make_date(CAST(split_part({k}, '_', 2) AS INTEGER), CAST(split_part({k}, '_', 1) AS INTEGER), 1)"


DOCUMENT_PACKAGE_SERIES_SQL = f"""WITH {DOCUMENTS_CTE},
ch AS (
  SELECT hub_id, site_number, year, month, body, c.channel, c.field
  FROM in_force, (VALUES ('retail', 'monthly_retail_package_distribution'),
                         ('membership', 'monthly_membership_package_distribution')) c(channel, field)
  WHERE json_type(body, '$.' || c.field) = 'OBJECT'
),
n AS (SELECT *, unnest(json_keys(body, '$.' || field)) AS name FROM ch),
s AS (SELECT *, json_extract(body, '$.' || field || '."' || replace(name, '"', '\\"') || '"') AS series FROM n),
e AS (SELECT hub_id, site_number, year, month, channel, name, series, unnest(json_keys(series)) AS k FROM s)
SELECT hub_id, site_number, year, month, channel, name, {_month_date('k')} AS date,
       CAST(json_extract(series, '$."' || k || '"') AS DOUBLE) AS share
FROM e WHERE regexp_matches(k, {_MONTH_KEY_RE})"""

_PEER_METRICS = "('total_wash_count'), ('revenue_per_car'), ('membership_rpc'), ('retail_rpc'), ('churn_rate'), ('capture_rate')"

SITE_VS_PEERS_SQL = f"""WITH {DOCUMENTS_CTE},
m AS (
  SELECT hub_id, site_number, year, month, body, p.metric
  FROM in_force, (VALUES {_PEER_METRICS}) p(metric)
  WHERE json_type(body, '$.' || p.metric) = 'OBJECT'
),
e AS (SELECT *, unnest(json_keys(body, '$.' || metric)) AS k FROM m)
SELECT hub_id, site_number, year, month, metric, {_month_date('k')} AS date,
       CAST(json_extract(body, '$.' || metric || '."' || k || '"') AS DOUBLE) AS site_value,
       CAST(json_extract(body, '$.hub_avg_' || metric || '."' || k || '"') AS DOUBLE) AS peer_value
FROM e WHERE regexp_matches(k, {_MONTH_KEY_RE})"""

_ORDERED = "('popular_days'), ('popular_hours'), ('retail_package_distribution'), ('membership_package_distribution'), ('feature_importances')"
_PAIRS = "('popular_days_extrema'), ('popular_hours_extrema'), ('mom_retail_package'), ('mom_membership_package')"
_GROUPS = "('seasonal'), ('weather'), ('economic'), ('historic')"

DOCUMENT_CATEGORIES_SQL = f"""WITH {DOCUMENTS_CTE},
sec AS (
  SELECT hub_id, site_number, year, month, body, s.section, s.paired
  FROM in_force,
       (SELECT o.section, false AS paired FROM (VALUES {_ORDERED}) o(section)
        UNION ALL SELECT p.section, true FROM (VALUES {_PAIRS}) p(section)) s
  WHERE json_type(body, '$.' || s.section) = 'OBJECT'
),
ks AS (SELECT *, json_keys(body, '$.' || section) AS keys FROM sec),
e AS (SELECT *, generate_subscripts(keys, 1) AS pos FROM ks),
vals AS (
  SELECT hub_id, site_number, year, month, section, paired, pos, keys[pos] AS label,
         CAST(json_extract(body, '$.' || section || '."' || replace(keys[pos], '"', '\\"') || '"') AS DOUBLE) AS value
  FROM e
),
entries AS (
  SELECT hub_id, site_number, year, month, section,
         CAST(CASE WHEN paired THEN row_number() OVER (PARTITION BY hub_id, site_number, year, month, section
                                                       ORDER BY value DESC, pos)
                   ELSE pos END AS INTEGER) AS ordinal,
         label, value
  FROM vals
),
g AS (
  SELECT hub_id, site_number, year, month, body, gr.grp || '_shap' AS section
  FROM in_force, (VALUES {_GROUPS}) gr(grp)
  WHERE json_type(body, '$.' || gr.grp || '_shap') = 'OBJECT'
),
shap AS (
  SELECT hub_id, site_number, year, month, section, 0 AS ordinal, 'total_frac' AS label,
         CAST(json_extract(body, '$.' || section || '.total_frac') AS DOUBLE) AS value FROM g
  UNION ALL
  SELECT hub_id, site_number, year, month, section, 1, json_extract_string(body, '$.' || section || '.feat1[0]'),
         TRY_CAST(json_extract_string(body, '$.' || section || '.feat1[1]') AS DOUBLE)
  FROM g WHERE json_type(body, '$.' || section || '.feat1') = 'ARRAY'
  UNION ALL
  SELECT hub_id, site_number, year, month, section, 2, json_extract_string(body, '$.' || section || '.feat2[0]'),
         TRY_CAST(json_extract_string(body, '$.' || section || '.feat2[1]') AS DOUBLE)
  FROM g WHERE json_type(body, '$.' || section || '.feat2') = 'ARRAY'
)
SELECT * FROM entries
UNION ALL
SELECT hub_id, site_number, year, month, section, CAST(ordinal AS INTEGER), label, value FROM shap"""

STREAM_REPORTS_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT hub_id, site_number, year, month, path, arrived,
       printf('%d/%d_%d/reports/%s_Site_%d_monthly_report_%d_%d', hub_id, year, month,
              replace(hub_name, ' ', '_'), site_number, year, month) AS report_key
FROM in_force"""
