"""Report jobs: the quarterly site report, the monthly report document and the
report's sentences, for every site of every hub in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_PERIOD, ReportPeriod
from sitepulse.functions.columns import first_of_month, tier_priority
from sitepulse.operators import geo as geo_ops
from sitepulse.operators import index as index_ops
from sitepulse.operators import indicators as ind_ops
from sitepulse.operators import packages as pkg_ops
from sitepulse.operators import reports as ops
from sitepulse.operators import traffic as traffic_ops
from sitepulse.operators import trends as trend_ops
from sitepulse.operators import weather as weather_ops
from sitepulse.plans import context, index, packages, traffic, trends
from sitepulse.plans.common import store, work_dir
from sitepulse.plans.kpis import materialized_kpis
from sitepulse.sources.tables import Tables


def quarterly_report(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """The quarterly report of every site as one row, stored partitioned by hub and period.

    Monthly KPIs, wash times and package counts are small tables, each computed once
    from the facts and shared by the sections.
    """
    t = Tables(spark, root, period.hubs)
    kpis = materialized_kpis(spark, root, period)
    times = traffic.wash_times(spark, root, period)
    weekday = traffic_ops.weekday_counts(times)
    hours = traffic_ops.hour_counts(times)
    qs, qe = period.quarter_start, period.quarter_end
    per_day = weather_ops.washes_per_optimal_day(
        weather_ops.weather_wash_mart(weekday, weather_ops.weather_monthly(t.weather_daily))
    )
    counts = packages.channel_counts(spark, root, period).checkpoint(eager=True)
    report = ops.quarterly_report(
        trend_ops.site_qoq(kpis, quarter=period.quarter),
        geo_ops.site_directory(t.sites, t.hubs),
        trend_ops.channel_mix(kpis, qs, qe),
        trend_ops.quarter_kpi_summary(kpis),
        weather_ops.quarter_weather_summary(per_day),
        traffic_ops.weekday_extremes(traffic_ops.weekday_profile(weekday, qs, qe)),
        traffic_ops.hour_extremes(hours, qs, qe),
        pkg_ops.movers(pkg_ops.package_qoq(counts, since=period.history_start), [*pkg_ops.SITE_CHANNEL, "year", "quarter"], "qoq"),
        pkg_ops.package_share(counts, qs, qe),
        period.quarter,
    ).withColumn("period", F.format_string("%d_Q%d", F.col("year"), F.col("quarter")))
    path = f"{work_dir(spark, root, out)}/quarterly_reports"
    return store(report, path, ["hub_id", "period"], sort_by=["hub_site"], cluster=True).drop("period")


def monthly_report(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """The nested monthly report document of every site and report month, written as JSON
    partitioned by hub and period; returns (site, month, key, body) rows."""
    t = Tables(spark, root, period.hubs)
    keys = ["hub_id", "hub_site", "date"]
    kpis = materialized_kpis(spark, root, period)
    features = index.feature_table(spark, root, period, kpis)
    times = traffic.wash_times(spark, root, period)
    counts = packages.channel_counts(spark, root, period).checkpoint(eager=True)
    weather = weather_ops.weather_monthly(t.weather_daily).checkpoint(eager=True)
    weekday = traffic_ops.weekday_counts(times).withColumn("date", first_of_month())
    hours = traffic_ops.hour_counts(times).withColumn("date", first_of_month())
    per_day = weather_ops.washes_per_optimal_day(
        weather_ops.weather_wash_mart(traffic_ops.weekday_counts(times), weather)
    ).select("hub_id", "hub_site", first_of_month().alias("date"), "optimal_days", "washes_per_optimal_day")
    stations = weather.select("site_id", first_of_month().alias("date"), *ops.STATION_SERIES)
    latest = ind_ops.latest_indicator(ind_ops.usable_indicators(t.indicators), period.indicator_start, period.indicator_end)
    places = t.sites.join(t.geography, "state", "left").select(
        "hub_id", "hub_site", "state", "division", "region", "latitude", "longitude"
    )
    ctx = context.site_economic_context(spark, root, period).withColumnRenamed("report_date", "date")
    panel = (
        features.drop("total_wash_counts")
        .join(kpis.select(*keys, "total_wash_counts", "retail_counts", "arm_plans_redeemed_count", "revenue_per_car",
                          "retail_ticket_average", "arm_average_ticket", "capture_rate", "churn_rate"), keys)
        .join(trend_ops.peer_average(kpis), keys, "left")
        .join(per_day, keys, "left")
        .join(ctx, ["site_id", "date"], "left")
        .join(stations, ["site_id", "date"], "left")
        .join(places, ["hub_id", "hub_site"], "left")
        .join(ops.area_values(latest, "division", ops.PRICE_SERIES), ["division", "date"], "left")
        .join(ops.area_values(latest, "state", ["traffic_miles"]), ["state", "date"], "left")
        .withColumnRenamed("traffic_miles", "state_traffic_miles")
        .checkpoint(eager=True)
    )
    more_series = {
        c: c
        for c in (
            *ops.STATION_SERIES, *ops.PRICE_SERIES, "state_traffic_miles", "division", "region",
            "cpi_yoy_region", "cpi_yoy_national", "region_unemployment", "national_unemployment",
            "traffic_yoy_regional", "traffic_yoy_national", "gas_regional", "gas_national", "latitude", "longitude",
        )
    }
    series = ops.monthly_series(panel, {**ops.MONTHLY_SERIES, **more_series}).join(kpis.select(*keys), keys, "left_semi")
    trailing = trend_ops.trailing_average(kpis).select(
        *keys,
        F.col("avg12_total_wash_counts").alias("ytd_avg_washes"),
        F.col("avg12_revenue_per_car").alias("ytd_avg_rpc"),
        F.col("avg12_churn_rate").alias("ytd_avg_churn"),
        F.col("avg12_capture_rate").alias("ytd_avg_capture"),
        F.col("avg12_arm_average_ticket").alias("ytd_avg_mem_rpc"),
        F.col("avg12_retail_ticket_average").alias("ytd_avg_retail_rpc"),
        F.col("avg12_total_wash_revenue").alias("ytd_avg_revenue"),
    )
    econ_now = panel.select(
        *keys,
        "cpi_mom_region", "unemploy_mom_region", "traffic_mom_regional", "gas_mom_regional",
        "cpi_pct_ch_reg_nat", "unemploy_pct_ch_reg_nat", "traffic_pct_ch_reg_nat", "gas_pct_ch_reg_nat",
    )
    current = trailing.join(trend_ops.mom_change(kpis), keys, "left").join(econ_now, keys, "left")
    days = ops.ordered_map(weekday, keys, F.col("weekday_ordinal"), F.col("weekday"), F.col("counts"), "popular_days")
    hrs = ops.ordered_map(hours, keys, F.col("hour"), F.col("hour_label"), F.col("counts"), "popular_hours")
    days_x = ops.extrema_map(weekday.withColumn("_o", F.col("weekday_ordinal")), keys, "weekday", "counts", "popular_days_extrema")
    hrs_x = ops.extrema_map(hours.withColumn("_o", F.col("hour")), keys, "hour_label", "counts", "popular_hours_extrema")
    monthly_shares = pkg_ops.package_share_monthly(counts, period.history_start, period.window_end)
    mom = pkg_ops.package_mom(counts, period.history_start, period.window_end)
    mom = mom.withColumn("_prio", F.when(F.col("name") == pkg_ops.OTHER, F.lit(4)).otherwise(tier_priority("name")))
    movers = pkg_ops.movers(mom, [*pkg_ops.SITE_CHANNEL, "date"], "mom")

    def share_map(channel: str) -> DataFrame:
        part = mom.where(F.col("channel") == channel)
        return ops.ordered_map(
            part, keys, F.struct("_prio", "name"), F.col("name"), F.col("share"), f"{channel}_package_distribution"
        )

    def mover_map(channel: str) -> DataFrame:
        return ops.pair_map(movers.where(F.col("channel") == channel), keys, "mom", f"mom_{channel}_package")

    model = index.volume_model(spark, root, features, period, out)
    predicted = index_ops.predict_volume(model, features, period.predict_start, period.predict_end)
    score = index_ops.index_score(predicted, kpis).select(
        *keys, F.struct("actual_counts", "predicted_counts", "score").alias("wash_index_score")
    )
    contributions = index_ops.feature_contributions(model, features, period.predict_start, period.predict_end)
    attribution = ops.attribution_sections(
        index_ops.factor_attribution(contributions), index_ops.top_features(contributions), keys
    )
    identity = ops.identity_frame(geo_ops.site_directory(t.sites, t.hubs), t.hubs)
    docs = ops.monthly_report(
        series,
        identity,
        [current, days, hrs, days_x, hrs_x, share_map("retail"), share_map("membership"),
         ops.package_series(monthly_shares, "retail"), ops.package_series(monthly_shares, "membership"),
         mover_map("retail"), mover_map("membership"), score, attribution],
        period.window_start,
        period.window_end,
    )
    path = f"{work_dir(spark, root, out)}/monthly_reports"
    return store(docs, path, ["hub_id", "period"], fmt="json", sort_by=["hub_site"], cluster=True)


def report_insights(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """The report's sentences per site and month: volume, peers, membership, traffic, packages, weather and economy."""
    t = Tables(spark, root, period.hubs)
    keys = ["hub_id", "hub_site", "date"]
    kpis = materialized_kpis(spark, root, period)
    times = traffic.wash_times(spark, root, period)
    weekday = traffic_ops.weekday_counts(times)
    changes = pkg_ops.package_mom(packages.channel_counts(spark, root, period), period.history_start, period.window_end)
    per_day = weather_ops.washes_per_optimal_day(
        weather_ops.weather_wash_mart(weekday, weather_ops.weather_monthly(t.weather_daily))
    ).select("hub_id", "hub_site", first_of_month().alias("date"), "optimal_days", "washes_per_optimal_day")
    panel = (
        kpis.where(F.col("date").between(F.lit(period.window_start), F.lit(period.window_end)))
        .join(trend_ops.mom_change(kpis), keys, "left")
        .join(trend_ops.trailing_average(kpis).drop("n_months"), keys, "left")
        .join(trend_ops.peer_average(kpis), keys, "left")
        .join(per_day, keys, "left")
        .join(ops.busy_times(weekday, traffic_ops.hour_counts(times)), keys, "left")
        .join(ops.package_moves(pkg_ops.movers(changes, [*pkg_ops.SITE_CHANNEL, "date"], "mom")), keys, "left")
        .join(index.index_score(spark, root, period, kpis, out).select(*keys, "score"), keys, "left")
    )
    ctx = context.site_economic_context(spark, root, period).withColumnRenamed("report_date", "date")
    identity = ops.identity_frame(geo_ops.site_directory(t.sites, t.hubs), t.hubs)
    return ops.report_insights(panel, ctx, identity)




def quarterly_insights(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The quarterly report's sentences on volume, revenue, churn, capture and weather, for every site."""
    return ops.quarterly_insights(trends.site_qoq(spark, root, period), traffic.quarter_weather_summary(spark, root, period))


def _insight(value: str, places: int, before: str, after: str) -> str:
    """A sentence around a number that is rounded half-even; adding 0 removes the sign of a negative zero."""
    return f"'{before}' || printf('%.{places}f', CAST(round_even({value}, {places}) + 0 AS DOUBLE)) || '{after}'"


# Reference SQL (DuckDB).
QUARTERLY_INSIGHTS_SQL = f"""
WITH changes AS ({trends.SITE_QOQ_SQL}), weather AS ({traffic.QUARTER_WEATHER_SUMMARY_SQL}),
texts AS (
  SELECT c.hub_id, c.hub_site, unnest([1, 2, 3, 4, 5, 6]) AS ordinal, unnest([
    {_insight("qoq_total_wash_counts", 1, "Total wash volume changed by ", "% compared to last quarter")},
    {_insight("qoq_total_wash_revenue", 1, "Total revenue changed by ", "%")},
    {_insight("qoq_churn_rate", 1, "Average churn rate changed by ", "% compared to last quarter")},
    {_insight("qoq_capture_rate", 1, "Average capture rate changed by ", "%")},
    {_insight("optimal_days", 0, "Quarter 2 2023 experienced approximately ", " days of optimal car wash weather")},
    'Site ' || c.hub_site || {_insight("avg_washes_per_optimal_day", 0, " washed approximately ", " cars per optimal wash day in Quarter 2 2023.")}
  ]) AS text
  FROM changes c LEFT JOIN weather w ON w.hub_id = c.hub_id AND w.hub_site = c.hub_site AND w.year = c.year AND w.quarter = c.quarter
)
SELECT * FROM texts WHERE text IS NOT NULL"""
