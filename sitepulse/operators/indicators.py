"""Economic indicator operators: usable values, as-of lookups, regional vs
national series, year-over-year changes and the per-site economic context.

The as-of lookup (the value of a late series for a report month is its last
published value) is a window over each series: report-month marker rows are
unioned with the value rows and `last(..., ignorenulls)` carries the latest
value forward. No report month is paired with every earlier value, so the
work is linear in the number of series rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import STATE_ZERO_UNPUBLISHED
from sitepulse.functions.columns import date_month_index, pct_change
from sitepulse.operators.trends import shifted

SERIES = ("indicator", "level", "area")


def usable_indicators(indicators: DataFrame, zero_unpublished: Sequence[str] = STATE_ZERO_UNPUBLISHED) -> DataFrame:
    """Values that count: non-NULL, not a state-level 0 meaning 'not published', repeats once."""
    unpublished = (
        (F.col("level") == "state") & F.col("indicator").isin(list(zero_unpublished)) & (F.col("value") == 0)
    )
    return indicators.where(F.col("value").isNotNull() & ~unpublished).dropDuplicates(
        ["indicator", "level", "area", "date"]
    )


def month_sequence(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))


def as_of(values: DataFrame, keys: Sequence[str], carry: Sequence[str], start: date, end: date) -> DataFrame:
    """For every report month in [start, end] and series with a value at or before it,
    the latest such month (value_date) and the carried columns."""
    keys = list(keys)
    series = values.select(*keys).distinct()
    reports = series.select(*keys, month_sequence(start, end).alias("date"))
    vals = values.select(
        *keys,
        "date",
        F.struct(F.col("date").alias("value_date"), *[F.col(c) for c in carry]).alias("_v"),
        F.lit(False).alias("_report"),
    )
    reps = reports.select(
        *keys, "date", F.lit(None).cast(vals.schema["_v"].dataType).alias("_v"), F.lit(True).alias("_report")
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy("date", "_report")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = vals.unionByName(reps).withColumn("_last", F.last("_v", ignorenulls=True).over(w))
    return carried.where(F.col("_report") & F.col("_last").isNotNull()).select(
        *keys,
        F.col("date").alias("report_date"),
        "_last.value_date",
        *[F.col(f"_last.{c}").alias(c) for c in carry],
    )


def latest_indicator(usable: DataFrame, start: date, end: date) -> DataFrame:
    """As-of value of each series for every report month, with the publication lag in months."""
    a = as_of(usable, SERIES, ["value"], start, end)
    return a.select(
        "report_date", *SERIES, "value_date", "value",
        (date_month_index("report_date") - date_month_index("value_date")).cast("int").alias("lag_months"),
    )


def _regional_filter() -> Column:
    ind, lvl = F.col("indicator"), F.col("level")
    return ((ind.startswith("cpi_") | (ind == "gas_per_gallon")) & (lvl == "division")) | (
        ind.isin("unemployment", "traffic_miles") & (lvl == "state")
    )


def regional_vs_national(usable: DataFrame) -> DataFrame:
    """Regional series (CPI and fuel by division, unemployment and traffic by state) beside the national value."""
    regional = usable.where(_regional_filter())
    national = usable.where(F.col("level") == "national").select(
        "indicator", "date", F.col("value").alias("national_value")
    )
    return regional.join(national, ["indicator", "date"], "left").select(
        *SERIES, "date", "value", "national_value"
    )


def indicator_yoy(usable: DataFrame) -> DataFrame:
    """Percent change on the same series twelve calendar months earlier, for CPI and miles travelled."""
    s = usable.where(F.col("indicator").startswith("cpi_") | (F.col("indicator") == "traffic_miles"))
    s = s.withColumn("_m", date_month_index("date"))
    return s.select(
        *SERIES, "date", "value", pct_change(F.col("value"), shifted("value", SERIES, "_m", 12)).alias("yoy")
    )


# Summary measures: (measure, source indicator, regional level, use year-over-year change).
SUMMARY_MEASURES: tuple[tuple[str, str, str, bool], ...] = (
    ("cpi_yoy", "cpi_all_items", "division", True),
    ("unemployment", "unemployment", "state", False),
    ("traffic_yoy", "traffic_miles", "state", True),
    ("gas_per_gallon", "gas_per_gallon", "division", False),
)

MEASURE_SERIES = ("measure", "level", "area")


def measure_series(usable: DataFrame, yoy: DataFrame) -> DataFrame:
    """The four summary measures as (measure, level, area, date, value), regional and national."""
    parts = []
    for measure, indicator, level, use_yoy in SUMMARY_MEASURES:
        src = yoy.select(*SERIES, "date", F.col("yoy").alias("value")) if use_yoy else usable
        parts.append(
            src.where(
                (F.col("indicator") == indicator)
                & F.col("level").isin(level, "national")
                & F.col("value").isNotNull()
            ).select(F.lit(measure).alias("measure"), "level", "area", "date", "value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def indicator_summary(usable: DataFrame, yoy: DataFrame, start: date, end: date) -> DataFrame:
    """Latest regional value per measure, area and report month, its monthly change and its gap to the nation."""
    series = measure_series(usable, yoy).withColumn("_m", date_month_index("date"))
    series = series.withColumn("previous", shifted("value", MEASURE_SERIES, "_m", 1))
    latest = as_of(series, MEASURE_SERIES, ["value", "previous"], start, end)
    regional = latest.where(F.col("level") != "national")
    national = latest.where(F.col("level") == "national").select(
        "measure", "report_date", F.col("value").alias("national")
    )
    return regional.join(national, ["measure", "report_date"], "left").select(
        "report_date",
        "measure",
        "area",
        F.col("value").alias("regional"),
        F.col("value_date").alias("regional_date"),
        "previous",
        "national",
        pct_change(F.col("value"), F.col("previous")).alias("mom_pct"),
        pct_change(F.col("value"), F.col("national")).alias("reg_nat_pct"),
    )


# Context columns per measure: (regional, national, monthly change, gap to the nation).
CONTEXT_COLUMNS: dict[str, tuple[str, str, str, str]] = {
    "cpi_yoy": ("cpi_yoy_region", "cpi_yoy_national", "cpi_mom_region", "cpi_pct_ch_reg_nat"),
    "unemployment": (
        "region_unemployment",
        "national_unemployment",
        "unemploy_mom_region",
        "unemploy_pct_ch_reg_nat",
    ),
    "traffic_yoy": (
        "traffic_yoy_regional",
        "traffic_yoy_national",
        "traffic_mom_regional",
        "traffic_pct_ch_reg_nat",
    ),
    "gas_per_gallon": ("gas_regional", "gas_national", "gas_mom_regional", "gas_pct_ch_reg_nat"),
}


def _pivot_measures(summary: DataFrame, measures: Sequence[str], area_name: str) -> DataFrame:
    aggs = []
    for m in measures:
        names = CONTEXT_COLUMNS[m]
        for src, out in zip(("regional", "national", "mom_pct", "reg_nat_pct"), names):
            aggs.append(F.max(F.when(F.col("measure") == m, F.col(src))).alias(out))
    return (
        summary.where(F.col("measure").isin(list(measures)))
        .groupBy(F.col("area").alias(area_name), "report_date")
        .agg(*aggs)
    )


def site_economic_context(summary: DataFrame, sites: DataFrame, geography: DataFrame, start: date, end: date) -> DataFrame:
    """Per site and report month: its division's and state's latest measures beside the national ones."""
    geo = geography.select("state", "division")
    st = sites.select("site_id", "state").join(geo, "state", "left")
    grid = st.select("site_id", "state", "division", month_sequence(start, end).alias("report_date"))
    div = _pivot_measures(summary, ["cpi_yoy", "gas_per_gallon"], "division")
    sta = _pivot_measures(summary, ["unemployment", "traffic_yoy"], "state")
    out = grid.join(div, ["division", "report_date"], "left").join(sta, ["state", "report_date"], "left")
    cols = [c for m in ("cpi_yoy", "unemployment", "traffic_yoy", "gas_per_gallon") for c in CONTEXT_COLUMNS[m]]
    return out.select("site_id", "report_date", *cols)
