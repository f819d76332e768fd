"""Report assembly: the quarterly site report as one row per site, the nested
monthly report document per site and month, and the report's sentences.

Every part is first reduced to one row per site (or site-month) and the parts
are then left-joined on the site key, so assembling a report never moves
facts. Month-keyed series of the monthly document are built by fanning each
site-month out to the (at most 13) report months whose window contains it and
collecting per report month, so no site's history is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.columns import date_month_index, month_key, report_key, title_month

SITE = ("hub_id", "hub_site")


def _in_quarter(df: DataFrame, quarter: tuple[int, int]) -> DataFrame:
    return df.where((F.col("year") == quarter[0]) & (F.col("quarter") == quarter[1]))


def _package_list(shares: DataFrame, channel: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("priority", "name", "share")))
    return (
        shares.where(F.col("channel") == channel)
        .groupBy(*SITE)
        .agg(ordered.alias("_p"))
        .select(*SITE, F.transform("_p", lambda e: F.struct(e["name"].alias("name"), e["share"].alias("share"))).alias(f"{channel}_packages"))
    )


def quarterly_report(
    site_qoq: DataFrame,
    directory: DataFrame,
    channel_mix: DataFrame,
    summary: DataFrame,
    weather: DataFrame,
    weekday_extremes: DataFrame,
    hour_extremes: DataFrame,
    movers: DataFrame,
    shares: DataFrame,
    quarter: tuple[int, int],
) -> DataFrame:
    """One row per site of the report quarter, every part left-joined on (hub_id, hub_site)."""
    base = _in_quarter(site_qoq, quarter).select(
        *SITE, "year", "quarter", "qoq_total_wash_counts", "yoy_quarterly_total_wash_counts"
    )
    d = directory.select(*SITE, "hub_name", "address", "city_line")
    mix = channel_mix.select(*SITE, "retail_pct", "member_pct")
    s = _in_quarter(summary, quarter).select(
        *SITE,
        *[
            F.col(c).alias(f"avg_{c}")
            for c in (
                "total_wash_counts", "total_wash_revenue", "churn_rate", "capture_rate",
                "retail_ticket_average", "arm_average_ticket",
            )
        ],
    )
    w = _in_quarter(weather, quarter).select(*SITE, "optimal_days", "avg_washes_per_optimal_day")
    days = weekday_extremes.groupBy(*SITE).agg(
        F.max(F.when(F.col("direction") == "max", F.col("weekday"))).alias("busiest_day"),
        F.max(F.when(F.col("direction") == "max", F.col("avg_counts"))).alias("busiest_day_avg"),
        F.max(F.when(F.col("direction") == "min", F.col("weekday"))).alias("quietest_day"),
        F.max(F.when(F.col("direction") == "min", F.col("avg_counts"))).alias("quietest_day_avg"),
    )
    hours = hour_extremes.groupBy(*SITE).agg(
        F.max(F.when(F.col("direction") == "max", F.col("hour_label"))).alias("busiest_hour"),
        F.max(F.when(F.col("direction") == "min", F.col("hour_label"))).alias("quietest_hour"),
    )
    mv = _in_quarter(movers, quarter).groupBy(*SITE).agg(
        *[
            F.max(F.when((F.col("channel") == ch) & (F.col("direction") == dr), F.col("name"))).alias(f"{ch}_{dr}")
            for ch in ("retail", "membership")
            for dr in ("up", "down")
        ]
    )
    out = base
    for part in (d, mix, s, w, days, hours, mv, _package_list(shares, "retail"), _package_list(shares, "membership")):
        out = out.join(part, list(SITE), "left")
    return out.select(
        *SITE, "year", "quarter", "hub_name", "address", "city_line", "retail_pct", "member_pct",
        "avg_total_wash_counts", "avg_total_wash_revenue", "avg_churn_rate", "avg_capture_rate",
        "avg_retail_ticket_average", "avg_arm_average_ticket",
        "qoq_total_wash_counts", "yoy_quarterly_total_wash_counts",
        "optimal_days", "avg_washes_per_optimal_day",
        "busiest_day", "busiest_day_avg", "quietest_day", "quietest_day_avg",
        "busiest_hour", "quietest_hour",
        "retail_up", "retail_down", "membership_up", "membership_down",
        "retail_packages", "membership_packages",
    )


# Document series name -> panel column.
MONTHLY_SERIES: Mapping[str, str] = {
    "total_wash_count": "total_wash_counts",
    "retail_wash_count": "retail_counts",
    "membership_wash_count": "arm_plans_redeemed_count",
    "revenue_per_car": "revenue_per_car",
    "retail_rpc": "retail_ticket_average",
    "membership_rpc": "arm_average_ticket",
    "capture_rate": "capture_rate",
    "churn_rate": "churn_rate",
    "hub_avg_total_wash_count": "hub_avg_total_wash_count",
    "hub_avg_revenue_per_car": "hub_avg_revenue_per_car",
    "hub_avg_membership_rpc": "hub_avg_membership_rpc",
    "hub_avg_retail_rpc": "hub_avg_retail_rpc",
    "hub_avg_churn_rate": "hub_avg_churn_rate",
    "hub_avg_capture_rate": "hub_avg_capture_rate",
    "prcp_total_average": "prcp_total_average",
    "snow_total_average": "snow_total_average",
    "snwd_total_average": "snwd_total_average",
    "tmax_average": "tmax_average",
    "tmin_average": "tmin_average",
    "prcp_days_above_15": "prcp_days_above_15",
    "snow_days_above_1": "snow_days_above_1",
    "snwd_days_above_15": "snwd_days_above_15",
    "tmax_days_above_340": "tmax_days_above_340",
    "tmin_days_below_0": "tmin_days_below_0",
    "optimal_weather_days": "optimal_days",
    "washes_per_optimal_day": "washes_per_optimal_day",
    "cpi_all_items": "cpi_all_items",
    "gas_per_gallon": "gas_per_gallon",
    "state_unemployment": "state_unemployment",
    "one_month_prev_count": "one_month_prev_count",
    "two_month_prev_count": "two_month_prev_count",
    "three_month_prev_count": "three_month_prev_count",
    "last_year_prev_count": "last_year_prev_count",
    "months_since_opening": "months_since_opening",
    "sin_1": "sin_1",
    "cos_1": "cos_1",
    "sin_3": "sin_3",
    "cos_3": "cos_3",
}


STATION_SERIES = ("prcp_stations", "snow_stations", "snwd_stations", "tmax_stations", "tmin_stations")
PRICE_SERIES = ("cpi_energy", "cpi_food", "cpi_housing", "cpi_gas")


def area_values(latest: DataFrame, level: str, indicators: Sequence[str]) -> DataFrame:
    """One column per indicator, keyed by the area (named after its level) and date."""
    rows = latest.where((F.col("level") == level) & F.col("indicator").isin(*indicators))
    return rows.groupBy(F.col("area").alias(level), F.col("report_date").alias("date")).agg(
        *[F.max(F.when(F.col("indicator") == i, F.col("value"))).alias(i) for i in indicators]
    )


def _month_of(index: str) -> Column:
    return F.make_date((F.col(index) / 12).cast("int"), (F.col(index) % 12 + 1).cast("int"), F.lit(1))


def monthly_series(panel: DataFrame, series: Mapping[str, str] = MONTHLY_SERIES, months: int = 13) -> DataFrame:
    """Per site and report month, each series as a map 'M_YYYY' -> value over the trailing months.

    Each panel row is fanned out to the `months` report months whose window holds
    it; entries are sorted by month inside each map.
    """
    m, text = date_month_index("date"), {c for c, kind in panel.dtypes if kind == "string"}
    fanned = panel.withColumn("_m", m).withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    fanned = fanned.withColumn("_rm", F.col("_m") + F.col("_k"))
    aggs = []
    for name, col in series.items():
        value = F.col(col).cast("string" if col in text else "double")
        entries = F.collect_list(
            F.when(F.col(col).isNotNull(), F.struct(F.col("_m").alias("m"), month_key("date").alias("k"), value.alias("v")))
        )
        mapped = F.map_from_entries(F.transform(F.array_sort(entries), lambda e: F.struct(e["k"], e["v"])))
        # an empty series is left out of the document rather than written as {}
        aggs.append(F.when(F.size(mapped) > 0, mapped).alias(name))
    grouped = fanned.groupBy(*SITE, "_rm").agg(*aggs)
    return grouped.select(
        *SITE,
        _month_of("_rm").alias("date"),
        *series.keys(),
    )


def package_series(shares: DataFrame, channel: str, months: int = 13) -> DataFrame:
    """Per site and report month, each package's monthly shares as name -> 'M_YYYY' -> percent over the trailing months."""
    m = date_month_index("date")
    fanned = shares.where(F.col("channel") == channel).withColumn("_rm", F.explode(F.sequence(m, m + (months - 1))))
    entry = F.struct(m.alias("m"), month_key("date").alias("k"), F.bround("share", 1).alias("v"))
    by_name = fanned.groupBy(*SITE, "_rm", "priority", "name").agg(F.array_sort(F.collect_list(entry)).alias("e"))
    by_month = by_name.groupBy(*SITE, "_rm").agg(F.array_sort(F.collect_list(F.struct("priority", "name", "e"))).alias("p"))
    series = lambda e: F.map_from_entries(F.transform(e, lambda x: F.struct(x["k"], x["v"])))
    named = F.map_from_entries(F.transform("p", lambda p: F.struct(p["name"], series(p["e"]))))
    return by_month.select(*SITE, _month_of("_rm").alias("date"), named.alias(f"monthly_{channel}_package_distribution"))


def ordered_map(df: DataFrame, keys: Sequence[str], order: Column, label: Column, value: Column, name: str) -> DataFrame:
    """One map per group, entries ordered by `order` (document order carries meaning)."""
    entries = F.array_sort(F.collect_list(F.struct(order.alias("o"), label.alias("k"), value.cast("double").alias("v"))))
    return df.groupBy(*keys).agg(
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["k"], e["v"]))).alias(name)
    )


def extrema_map(df: DataFrame, keys: Sequence[str], label: str, value: str, name: str) -> DataFrame:
    """Two-entry map, maximum first, then minimum (ties to the earlier label order)."""
    v = F.col(value)
    agg = df.groupBy(*keys).agg(
        F.min(F.struct((-v).alias("k"), F.col("_o").alias("o"), F.col(label).alias("l"), v.alias("v"))).alias("hi"),
        F.min(F.struct(v.alias("k"), F.col("_o").alias("o"), F.col(label).alias("l"), v.alias("v"))).alias("lo"),
    )
    both = F.map_from_arrays(
        F.array(F.col("hi.l"), F.col("lo.l")), F.array(F.col("hi.v").cast("double"), F.col("lo.v").cast("double"))
    )
    # a single candidate is both the maximum and the minimum: one entry
    single = F.create_map(F.col("hi.l"), F.col("hi.v").cast("double"))
    return agg.select(*keys, F.when(F.col("hi.l") == F.col("lo.l"), single).otherwise(both).alias(name))


def monthly_report(
    series: DataFrame,
    identity: DataFrame,
    parts: Sequence[DataFrame],
    start,
    end,
) -> DataFrame:
    """The nested monthly document per site and report month, with its object key and JSON body.

    `parts` are frames keyed by (hub_id, hub_site, date) whose other columns
    become document sections; a section missing for a month is left out.
    """
    keys = [*SITE, "date"]
    doc = series.where(F.col("date").between(F.lit(start), F.lit(end)))
    for part in parts:
        doc = doc.join(part, keys, "left")
    doc = doc.join(identity.drop("state"), list(SITE), "inner")
    body_fields = [c for c in doc.columns if c not in ("hub_id", "hub_site", "date", "hub_name_raw")]
    year, month = F.year("date"), F.month("date")
    return doc.select(
        *SITE,
        year.alias("year"),
        month.alias("month"),
        F.format_string("%d_%d", year, month).alias("period"),
        report_key(F.col("hub_id"), year, month, F.col("hub_name_raw"), F.col("hub_site")).alias("report_key"),
        F.to_json(
            F.struct(
                F.col("hub_id"),
                F.col("hub_name_raw").alias("hub_name"),
                F.col("hub_site").alias("site_number"),
                *[F.col(c) for c in body_fields],
            )
        ).alias("body"),
    )


def pair_map(movers: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Two-entry map {rising name: change, falling name: change}, one entry when they coincide."""
    agg = movers.groupBy(*keys).agg(
        F.max(F.when(F.col("direction") == "up", F.struct(F.col("name").alias("l"), F.col(value).alias("v")))).alias("hi"),
        F.max(F.when(F.col("direction") == "down", F.struct(F.col("name").alias("l"), F.col(value).alias("v")))).alias("lo"),
    )
    both = F.map_from_arrays(F.array(F.col("hi.l"), F.col("lo.l")), F.array(F.col("hi.v"), F.col("lo.v")))
    single = F.create_map(F.col("hi.l"), F.col("hi.v"))
    return agg.select(*keys, F.when(F.col("hi.l") == F.col("lo.l"), single).otherwise(both).alias(name))


FACTOR_ORDER = ("Seasonal", "Weather", "Economic", "Historic")


def attribution_sections(shares: DataFrame, top: DataFrame, keys: Sequence[str]) -> DataFrame:
    """feature_importances (factor -> percent) and one <factor>_shap section per factor group."""
    order = F.coalesce(*[F.when(F.col("factor") == f, F.lit(i)) for i, f in enumerate(FACTOR_ORDER)], F.lit(len(FACTOR_ORDER)))
    importances = ordered_map(shares, keys, order, F.col("factor"), F.bround("share", 1), "feature_importances")
    feats = top.groupBy(*keys, "factor").agg(
        *[
            F.max(
                F.when(F.col("rank") == r, F.struct("feature", F.bround("pct", 1).alias("pct")))
            ).alias(f"feat{r}")
            for r in (1, 2)
        ]
    )
    groups = shares.join(feats, [*keys, "factor"], "left").select(
        *keys, "factor", F.struct(F.bround("share", 1).alias("total_frac"), "feat1", "feat2").alias("_s")
    )
    shap = groups.groupBy(*keys).agg(*[F.max(F.when(F.col("factor") == f, F.col("_s"))).alias(f) for f in FACTOR_ORDER])

    def pair(feat: Column) -> Column:
        """[name, number]: variants, as an array's elements otherwise share one type."""
        return F.when(feat.isNotNull(), F.array(feat["feature"].cast("variant"), feat["pct"].cast("variant")))

    def section(group: Column) -> Column:
        parts = F.struct(group["total_frac"].alias("total_frac"), pair(group["feat1"]).alias("feat1"), pair(group["feat2"]).alias("feat2"))
        return F.when(group.isNotNull(), parts)

    shap = shap.select(*keys, *[section(F.col(f)).alias(f"{f.lower()}_shap") for f in FACTOR_ORDER])
    return importances.join(shap, list(keys), "left")


def busy_times(weekday: DataFrame, hours: DataFrame) -> DataFrame:
    """Busiest and quietest weekday and hour of each site and month; ties go to the earlier one."""

    def ends(counts: DataFrame, label: str, order: str, name: str) -> DataFrame:
        return counts.groupBy(*SITE, F.make_date("year", "month", F.lit(1)).alias("date")).agg(
            F.max_by(label, F.struct("counts", -F.col(order))).alias(f"busiest_{name}"),
            F.min_by(label, F.struct("counts", order)).alias(f"quietest_{name}"),
        )

    days = ends(weekday.where("weekday IS NOT NULL"), "weekday", "weekday_ordinal", "day")
    return days.join(ends(hours.where("hour IS NOT NULL"), "hour_label", "hour", "hour"), [*SITE, "date"], "full")


def package_moves(movers: DataFrame) -> DataFrame:
    """Name and change of the most and least risen package of each site and month, one column group per channel."""
    return movers.groupBy(*SITE, "date").agg(
        *[
            F.max(F.when((F.col("channel") == channel) & (F.col("direction") == direction), F.col(col))).alias(name)
            for channel in ("retail", "membership")
            for direction in ("up", "down")
            for col, name in (("name", f"{channel}_{direction}"), ("mom", f"{channel}_{direction}_mom"))
        ]
    )


def _package_shift(channel: str) -> Column:
    """'the share of Gold rose 6.1% and that of Basic fell 4.4%', or the first half if there is one package only."""
    up, down = F.col(f"{channel}_up"), F.col(f"{channel}_down")
    first = F.concat(F.lit("the share of "), up, F.lit(" "), _moved(F.col(f"{channel}_up_mom")))
    second = F.concat(F.lit(" and that of "), down, F.lit(" "), _moved(F.col(f"{channel}_down_mom")))
    return F.concat(first, F.when(up == down, F.lit("")).otherwise(second))


def _money(c: Column) -> Column:
    return F.format_string("$%s", F.format_number(c, 2))


def _beside(diff: Column, amount: Column, places: int, more: str = "greater", less: str = "less") -> Column:
    """'<amount> greater than', '<amount> less than', or 'the same as' where the difference rounds to nothing."""
    word = F.when(diff > 0, F.lit(more)).otherwise(F.lit(less))
    return F.when(F.round(diff, places) == 0, F.lit("the same as")).otherwise(F.concat_ws(" ", amount, word, F.lit("than")))


def _moved(change: Column) -> Column:
    """'rose 1.2%', 'fell 1.2%' or 'did not change'."""
    amount = F.concat(F.format_number(F.abs(change), 1), F.lit("%"))
    return F.when(F.round(change, 1) == 0, F.lit("did not change")).otherwise(
        F.concat_ws(" ", F.when(change > 0, F.lit("rose")).otherwise(F.lit("fell")), amount)
    )


def report_insights(panel: DataFrame, context: DataFrame, identity: DataFrame) -> DataFrame:
    """The report's sentences per site and month as (section, ordinal, text) rows; a sentence
    whose numbers are missing is left out."""
    p = panel.join(context, ["site_id", "date"], "left").join(identity.select(*SITE, "state"), list(SITE), "left")
    label = title_month("date")
    rpc_gap = F.col("revenue_per_car") - F.col("hub_avg_revenue_per_car")
    churn_gap = F.col("churn_rate") - F.col("hub_avg_churn_rate")
    percent = lambda c: F.concat(F.format_number(F.abs(F.col(c)), 1), F.lit("%"))
    sentences = [
        ("volume", 1, F.format_string("In %s the site washed %s cars.", label, F.format_number(F.col("total_wash_counts"), 0)),
         F.col("total_wash_counts")),
        ("volume", 2, F.format_string("Washes were %s the previous month.",
                                       _beside(F.col("mom_washes"), percent("mom_washes"), 1, "higher", "lower")),
         F.col("mom_washes")),
        ("volume", 3, F.format_string("The twelve-month average is %s washes.", F.format_number(F.col("avg12_total_wash_counts"), 0)),
         F.col("avg12_total_wash_counts")),
        ("volume", 4, F.format_string("Revenue per car averaged %s over twelve months.", _money(F.col("avg12_revenue_per_car"))),
         F.col("avg12_revenue_per_car")),
        ("peers", 1, F.format_string("Revenue per car was %s, %s the hub average of %s.",
                                      _money(F.col("revenue_per_car")), _beside(rpc_gap, _money(F.abs(rpc_gap)), 2),
                                      _money(F.col("hub_avg_revenue_per_car"))),
         rpc_gap),
        ("peers", 2, F.format_string("Churn was %s%%, %s the hub average.", F.format_number(F.col("churn_rate"), 2),
                                      _beside(churn_gap, F.concat(F.format_number(F.abs(churn_gap), 2), F.lit(" points")), 2)),
         churn_gap),
        ("membership", 1, F.format_string("Capture rate was %s%% and churn rate %s%%.",
                                           F.format_number(F.col("capture_rate"), 2), F.format_number(F.col("churn_rate"), 2)),
         F.col("capture_rate") + F.col("churn_rate")),
        ("membership", 2, F.format_string("Over twelve months capture averaged %s%% and churn %s%%.",
                                           F.format_number(F.col("avg12_capture_rate"), 2), F.format_number(F.col("avg12_churn_rate"), 2)),
         F.col("avg12_capture_rate") + F.col("avg12_churn_rate")),
        ("membership", 3, F.format_string("Over twelve months the average ticket was %s for members and %s for retail customers.",
                                           _money(F.col("avg12_arm_average_ticket")), _money(F.col("avg12_retail_ticket_average"))),
         F.col("avg12_arm_average_ticket") + F.col("avg12_retail_ticket_average")),
        ("traffic", 1, F.format_string("The busiest day of the week was %s, the quietest %s.", F.col("busiest_day"), F.col("quietest_day")),
         F.col("busiest_day")),
        ("traffic", 2, F.format_string("The busiest hour began at %s, the quietest at %s.", F.col("busiest_hour"), F.col("quietest_hour")),
         F.col("busiest_hour")),
        ("packages", 1, F.format_string("Among retail packages, %s.", _package_shift("retail")), F.col("retail_up_mom")),
        ("packages", 2, F.format_string("Among membership plans, %s.", _package_shift("membership")), F.col("membership_up_mom")),
        ("index", 1, F.format_string("The site washed %s%% of the cars expected for its weather, economy, season and history.",
                                      F.format_number("score", 1)),
         F.col("score")),
        ("weather", 1, F.format_string("The month had %d optimal weather days, %s washes per optimal day.",
                                        F.col("optimal_days").cast("int"), F.format_number(F.col("washes_per_optimal_day"), 1)),
         F.col("washes_per_optimal_day")),
        ("economy", 1, F.format_string("Unemployment in %s was %s%%, %s the national rate.",
                                        F.col("state"), F.format_number(F.col("region_unemployment"), 1),
                                        _beside(F.col("unemploy_pct_ch_reg_nat"), percent("unemploy_pct_ch_reg_nat"), 1)),
         F.col("unemploy_pct_ch_reg_nat")),
        ("economy", 2, F.format_string("Fuel cost %s per gallon, %s the national price.", _money(F.col("gas_regional")),
                                        _beside(F.col("gas_pct_ch_reg_nat"), percent("gas_pct_ch_reg_nat"), 1)),
         F.col("gas_pct_ch_reg_nat")),
        ("economy", 3, F.format_string("Consumer prices %s on the year in the division and %s nationally.",
                                        _moved(F.col("cpi_yoy_region")), _moved(F.col("cpi_yoy_national"))),
         F.col("cpi_yoy_region") + F.col("cpi_yoy_national")),
        ("economy", 4, F.format_string("Miles travelled %s on the year in the state and %s nationally.",
                                        _moved(F.col("traffic_yoy_regional")), _moved(F.col("traffic_yoy_national"))),
         F.col("traffic_yoy_regional") + F.col("traffic_yoy_national")),
    ]
    rows = F.array(
        *[
            F.when(need.isNotNull(), F.struct(F.lit(sec).alias("section"), F.lit(o).alias("ordinal"), text.alias("text")))
            for sec, o, text, need in sentences
        ]
    )
    out = p.select(*SITE, "date", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_s"))
    return out.select(*SITE, "date", "_s.section", "_s.ordinal", "_s.text")


def quarterly_insights(changes: DataFrame, weather: DataFrame) -> DataFrame:
    """The quarterly report's sentences per site as (ordinal, text) rows; one whose number is missing is left out.

    `changes` has each site's quarter with its changes on the quarter before, `weather` the quarter's optimal days.
    """

    def number(value: Column, places: int) -> Column:
        exact = F.bround(value, places).cast(f"decimal(38,{places})")  # as a decimal, zero has no minus sign
        return exact.cast("string")

    changed = lambda name: number(F.col(f"qoq_{name}"), 1)
    quarter = F.format_string("Quarter %d %d", "quarter", "year")
    texts = [
        F.concat(F.lit("Total wash volume changed by "), changed("total_wash_counts"), F.lit("% compared to last quarter")),
        F.concat(F.lit("Total revenue changed by "), changed("total_wash_revenue"), F.lit("%")),
        F.concat(F.lit("Average churn rate changed by "), changed("churn_rate"), F.lit("% compared to last quarter")),
        F.concat(F.lit("Average capture rate changed by "), changed("capture_rate"), F.lit("%")),
        F.concat(quarter, F.lit(" experienced approximately "), number(F.col("optimal_days"), 0), F.lit(" days of optimal car wash weather")),
        F.concat(
            F.format_string("Site %d washed approximately ", "hub_site"), number(F.col("avg_washes_per_optimal_day"), 0),
            F.lit(" cars per optimal wash day in "), quarter, F.lit("."),
        ),
    ]
    rows = changes.join(weather, [*SITE, "year", "quarter"], "left").select(*SITE, F.posexplode(F.array(*texts)).alias("place", "text"))
    return rows.where("text IS NOT NULL").select(*SITE, (F.col("place") + 1).alias("ordinal"), "text")


def identity_frame(directory: DataFrame, hubs: DataFrame) -> DataFrame:
    """Site identity fields of the documents, keyed by (hub_id, hub_site)."""
    return directory.join(hubs.select("hub_id", F.col("hub_name").alias("hub_name_raw")), "hub_id", "inner").select(
        *SITE,
        "hub_name_raw",
        F.col("address").alias("site_address"),
        F.col("city").alias("site_city"),
        F.col("state").alias("site_state"),
        F.col("zip").alias("site_zip"),
        "state",
    )

