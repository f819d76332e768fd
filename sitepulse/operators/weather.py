"""Weather operators: daily station readings rolled up to site-months,
optimal days, the wash-weather mart and washes per optimal day.

The roll-up runs in two grouped passes over the de-duplicated readings, one
per station-month (totals and reporting stations) and one per site-day (did
any station cross a threshold), so no distinct aggregate and no per-site
collection is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import (
    PRCP_THRESHOLD,
    SNOW_THRESHOLD,
    SNWD_THRESHOLD,
    TMAX_THRESHOLD,
    TMIN_THRESHOLD,
)
from sitepulse.functions.columns import days_in_month, quarter_of

TOTAL_ELEMENTS = ("prcp", "snow", "snwd")
MEAN_ELEMENTS = ("tmax", "tmin")
ELEMENTS = TOTAL_ELEMENTS + MEAN_ELEMENTS


def weather_monthly(daily: DataFrame) -> DataFrame:
    """Site-month totals, averages, threshold days and reporting-station counts."""
    d = (
        daily.dropDuplicates(["site_id", "station", "day"])
        .withColumn("year", F.year("day"))
        .withColumn("month", F.month("day"))
    )
    station = d.groupBy("site_id", "station", "year", "month").agg(
        *[F.sum(e).alias(f"{e}_sum") for e in ELEMENTS],
        *[F.count(e).alias(f"{e}_n") for e in ELEMENTS],
    )
    site_station = station.groupBy("site_id", "year", "month").agg(
        *[F.avg(f"{e}_sum").alias(f"{e}_total_average") for e in TOTAL_ELEMENTS],
        *[
            F.try_divide(F.sum(f"{e}_sum"), F.sum(f"{e}_n").cast("double")).alias(f"{e}_average")
            for e in MEAN_ELEMENTS
        ],
        *[F.count_if(F.col(f"{e}_n") > 0).alias(f"{e}_stations") for e in ELEMENTS],
    )
    day = d.groupBy("site_id", "year", "month", "day").agg(
        F.max("prcp").alias("prcp"),
        F.max("snow").alias("snow"),
        F.max("snwd").alias("snwd"),
        F.max("tmax").alias("tmax"),
        F.min("tmin").alias("tmin"),
    )
    wet = F.col("prcp") > PRCP_THRESHOLD
    snowy = F.col("snow") > SNOW_THRESHOLD
    site_day = day.groupBy("site_id", "year", "month").agg(
        F.count_if(wet).alias("prcp_days_above_15"),
        F.count_if(snowy).alias("snow_days_above_1"),
        F.count_if(F.col("snwd") > SNWD_THRESHOLD).alias("snwd_days_above_15"),
        F.count_if(F.col("tmax") > TMAX_THRESHOLD).alias("tmax_days_above_340"),
        F.count_if(F.col("tmin") < TMIN_THRESHOLD).alias("tmin_days_below_0"),
        F.count_if(wet | snowy).alias("prcp_snow_days_above_threshold"),
    )
    out = site_station.join(site_day, ["site_id", "year", "month"])
    return out.select(
        "site_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "prcp_total_average", "snow_total_average", "snwd_total_average",
        "tmax_average", "tmin_average",
        "prcp_days_above_15", "snow_days_above_1", "snwd_days_above_15",
        "tmax_days_above_340", "tmin_days_below_0",
        "prcp_stations", "snow_stations", "snwd_stations", "tmax_stations", "tmin_stations",
        "prcp_snow_days_above_threshold",
    )


def optimal_weather_days(monthly: DataFrame, sites: DataFrame) -> DataFrame:
    """Days in the month minus days with rain or snow above threshold; days without readings count as optimal."""
    st = sites.select("site_id", "hub_id", "hub_site")
    dim = days_in_month()
    return monthly.join(st, "site_id").select(
        "hub_id", "hub_site", "site_id", "year", "month",
        dim.alias("days_in_month"),
        (dim - F.col("prcp_snow_days_above_threshold")).alias("optimal_days"),
    )


def weather_wash_mart(weekday_counts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Site-month wash counts beside bad-weather day counts (NULL when the site has no readings)."""
    washes = weekday_counts.groupBy("hub_id", "hub_site", "site_id", "year", "month").agg(
        F.sum("counts").alias("car_counts")
    )
    w = monthly.select("site_id", "year", "month", "prcp_snow_days_above_threshold")
    return washes.join(w, ["site_id", "year", "month"], "left").select(
        "hub_id", "hub_site", "site_id", "year", "month", "car_counts", "prcp_snow_days_above_threshold"
    )


def washes_per_optimal_day(mart: DataFrame) -> DataFrame:
    """All of the month's washes divided by its optimal days (NULL on zero optimal days)."""
    opt = (days_in_month() - F.col("prcp_snow_days_above_threshold")).cast("bigint")
    return mart.where(F.col("prcp_snow_days_above_threshold").isNotNull()).select(
        "hub_id", "hub_site", "year", "month", "car_counts",
        opt.alias("optimal_days"),
        F.try_divide(F.col("car_counts").cast("double"), opt.cast("double")).alias("washes_per_optimal_day"),
    )


def quarter_weather_summary(per_day: DataFrame) -> DataFrame:
    """Quarterly sum of optimal days and mean of the monthly washes-per-optimal-day ratios."""
    return per_day.groupBy("hub_id", "hub_site", "year", quarter_of().alias("quarter")).agg(
        F.sum("optimal_days").alias("optimal_days"),
        F.avg("washes_per_optimal_day").alias("avg_washes_per_optimal_day"),
        F.count(F.lit(1)).alias("n_months"),
    )
