"""Catalogue of the library's jobs by name, and the session settings they are tuned for."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_PERIOD, ReportPeriod
from sitepulse.plans import accounts, context, documents, index, kpis, packages, reports, storage, traffic, trends
from sitepulse.streaming import reports as stream
from sitepulse.streaming import volume

# Session settings the jobs are designed around; applied only where the
# session does not set them already.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "site_monthly_kpis": kpis.site_monthly_kpis,
    "sale_lines": kpis.sale_lines,
    "category_totals": kpis.category_totals,
    "category_pivot": kpis.category_pivot,
    "pass_events": kpis.pass_events,
    "membership_ledger": kpis.membership_ledger,
    "membership_rollup": kpis.membership_rollup,
    "hub_monthly_kpis": kpis.hub_monthly_kpis,
    "division_monthly_kpis": kpis.division_monthly_kpis,
    "active_members_approx": kpis.active_members_approx,
    "period_members_approx": kpis.period_members_approx,
    "membership_cohort_retention": kpis.membership_cohort_retention,
    "failed_charge_recovery": kpis.failed_charge_recovery,
    "restate_closed_months": kpis.restate_closed_months,
    "recurring_revenue_movement": accounts.recurring_revenue_movement,
    "retail_member_conversion": accounts.retail_member_conversion,
    "redemption_reconciliation": accounts.redemption_reconciliation,
    "yoy_monthly": trends.yoy_monthly,
    "site_qoq": trends.site_qoq,
    "hub_qoq": trends.hub_qoq,
    "trailing_average": trends.trailing_average,
    "mom_change": trends.mom_change,
    "lag_features": trends.lag_features,
    "current_snapshot": trends.current_snapshot,
    "peer_average": trends.peer_average,
    "metric_matrix": trends.metric_matrix,
    "site_month_spine": trends.site_month_spine,
    "quarter_kpi_summary": trends.quarter_kpi_summary,
    "channel_mix": trends.channel_mix,
    "channel_monthly": trends.channel_monthly,
    "site_rank_in_hub": trends.site_rank_in_hub,
    "wash_lines": packages.wash_lines,
    "retail_package_lines": packages.retail_package_lines,
    "retail_package_counts": packages.retail_package_counts,
    "membership_package_counts": packages.membership_package_counts,
    "package_upgrade_flow": packages.package_upgrade_flow,
    "package_tiers": packages.package_tiers,
    "package_catalog": packages.package_catalog,
    "package_share": packages.package_share,
    "package_share_monthly": packages.package_share_monthly,
    "complete_series": packages.complete_series,
    "package_qoq": packages.package_qoq,
    "package_mom": packages.package_mom,
    "package_movers_quarterly": packages.package_movers_quarterly,
    "package_movers_monthly": packages.package_movers_monthly,
    "weekday_counts": traffic.weekday_counts,
    "hour_counts": traffic.hour_counts,
    "busiest_hour": traffic.busiest_hour,
    "weekday_profile": traffic.weekday_profile,
    "hour_profile": traffic.hour_profile,
    "weekday_extremes": traffic.weekday_extremes,
    "hour_extremes": traffic.hour_extremes,
    "weather_monthly": traffic.weather_monthly,
    "optimal_weather_days": traffic.optimal_weather_days,
    "weather_wash_mart": traffic.weather_wash_mart,
    "washes_per_optimal_day": traffic.washes_per_optimal_day,
    "quarter_weather_summary": traffic.quarter_weather_summary,
    "latest_indicator": context.latest_indicator,
    "regional_vs_national": context.regional_vs_national,
    "indicator_yoy": context.indicator_yoy,
    "indicator_summary": context.indicator_summary,
    "site_economic_context": context.site_economic_context,
    "site_directory": context.site_directory,
    "site_captions": context.site_captions,
    "site_geography": context.site_geography,
    "report_keys": context.report_keys,
    "read_report_documents": documents.read_report_documents,
    "latest_report_documents": documents.latest_report_documents,
    "document_series": documents.document_series,
    "document_package_series": documents.document_package_series,
    "document_categories": documents.document_categories,
    "site_vs_peers": documents.site_vs_peers,
    "stream_reports": stream.stream_reports,
    "stream_daily_volume": volume.stream_daily_volume,
    "load_hub_tables": storage.load_hub_tables,
    "write_reports": storage.write_reports,
    "index_features": index.index_features,
    "read_feature_csv": index.read_feature_csv,
    "predict_volume": index.predict_volume,
    "forecast_volume": index.forecast_volume,
    "index_score": index.index_score,
    "weather_adjusted_volume": index.weather_adjusted_volume,
    "factor_attribution": index.factor_attribution,
    "volume_drivers": index.volume_drivers,
    "top_features": index.top_features,
    "describe_features": index.describe_features,
    "quarterly_report": reports.quarterly_report,
    "quarterly_insights": reports.quarterly_insights,
    "monthly_report": reports.monthly_report,
    "report_insights": reports.report_insights,
}


def rows_of_site(
    job: Callable[..., DataFrame], spark: SparkSession, root: str, hub: int, site: int | None = None, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """A job's rows for one hub, or for one of its sites, by its number in the hub.

    Other hubs are not read. The hub's other sites are, where a site is compared with its peers; elsewhere Spark pushes the filter down.
    """
    rows = job(spark, root, replace(period, hubs=(hub,)))
    return rows if site is None else rows.where(F.col("hub_site") == site)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended settings that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
