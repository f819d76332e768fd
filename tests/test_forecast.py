"""Forecasts, weather effects and volume drivers: quality bounds, laws and a brute-force check."""

from __future__ import annotations

import os
from datetime import date
from itertools import combinations
from math import comb

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitepulse.operators import forecast
from sitepulse.operators import index as ops
from sitepulse.operators import weather as weather_ops
from sitepulse.plans import index, kpis
from sitepulse.sources.tables import Tables

KEY = ["hub_id", "hub_site", "date"]


def test_forecast_is_close_and_later_sales_have_no_influence(spark, data_root, scratch):
    root = f"{data_root}/sf0.1"
    found = index.forecast_volume(spark, root).toPandas()
    june = kpis.site_kpi_frame(spark, root).where("date = DATE'2023-06-01'").count()
    assert len(found) == 3 * june and set(map(str, found["date"])) == {"2023-07-01", "2023-08-01", "2023-09-01"}
    assert (found["forecast_counts"] >= 0).all()
    actual = kpis.category_pivot(spark, root).selectExpr("hub_id", "site AS hub_site", "make_date(year, month, 1) AS date", "express_basics_count AS n")
    both = found.merge(actual.where("n >= 300").toPandas(), on=KEY)
    assert len(both) >= 10 and ((both["forecast_counts"] - both["n"]).abs() / both["n"]).median() <= 0.15

    for name in os.listdir(root):
        if name != "sale.parquet":
            os.symlink(os.path.join(root, name), os.path.join(scratch, name))
    sale = pq.read_table(f"{root}/sale.parquet")
    early = pc.less(sale["logdate"], pc.cast("2023-07-01", sale["logdate"].type))
    pq.write_table(sale.filter(early), os.path.join(scratch, "sale.parquet"))
    again = index.forecast_volume(spark, scratch).toPandas()
    assert again.sort_values(KEY, ignore_index=True).equals(found.sort_values(KEY, ignore_index=True))


def test_forecast_of_young_and_unknown_sites(spark):
    rows = [(1, 1, date(2022 + m // 12, m % 12 + 1, 1), 100 + 10 * (m % 12)) for m in range(18)]
    rows += [(1, 2, date(2023, 6, 1), 500), (1, 3, date(2023, 6, 1), None), (1, 4, date(2023, 5, 1), 80)]
    table = spark.createDataFrame(rows, "hub_id bigint, hub_site int, date date, total_wash_counts bigint")
    got = forecast.forecast_volume(table, date(2022, 1, 1), date(2023, 6, 1)).toPandas().pivot(index="hub_site", columns="date", values="forecast_counts")
    assert got.index.tolist() == [1, 2, 3]  # site 4 has no row for June
    assert (got.loc[2] > 200).all() and (got.loc[3] == 0).all()
    assert got.loc[1].between(130, 230).all() and got.loc[1].is_monotonic_increasing
    alone = forecast.forecast_volume(table.where("hub_site = 2"), date(2022, 1, 1), date(2023, 6, 1)).toPandas()
    assert alone["forecast_counts"].tolist() == pytest.approx([500] * 3)
    assert forecast.forecast_volume(table.limit(0), date(2022, 1, 1), date(2023, 6, 1)).collect() == []


def test_wet_months_lose_washes_and_typical_ones_do_not(spark, data_root):
    root = f"{data_root}/sf0.1"
    features = index.feature_table(spark, root)
    monthly = weather_ops.weather_monthly(Tables(spark, root).weather_daily).checkpoint()
    model = index.volume_model(spark, root, features)
    found = ops.weather_adjusted_volume(model, features, monthly).checkpoint()
    assert found.count() == features.count()
    typical = ops.typical_weather(monthly).select("site_id", "month", "typical_prcp_days_above_15")
    wetter = features.withColumn("month", F.month("date")).join(typical, ["site_id", "month"])
    wetter = wetter.select(*KEY, (F.col("prcp_days_above_15") - F.col("typical_prcp_days_above_15")).alias("more"))
    effect = found.join(wetter, KEY).toPandas()
    wet, dry = effect[effect["more"] >= 3], effect[effect["more"] <= -3]
    assert min(len(wet), len(dry)) >= 50 and wet["weather_effect"].mean() < 0 < dry["weather_effect"].mean()

    one_year = monthly.where("year = 2022")  # a month is typical if its year is the only one
    same = ops.weather_adjusted_volume(model, features.where("year(date) = 2022"), one_year).toPandas()
    assert same["weather_effect"].abs().max() < 1e-6 and len(same) > 50
    unread = ops.weather_adjusted_volume(model, features.where("year(date) = 2021"), one_year)
    assert unread.where("weather_effect IS NOT NULL OR adjusted_counts IS NOT NULL").isEmpty() and not unread.isEmpty()


def test_drivers_equal_brute_force_over_all_orders(spark):
    used = ("tmax_average", "gas_per_gallon", "one_month_prev_count")
    values = [(3.0, 2.5, 90), (9.0, None, 110), (20.0, 3.5, 140), (14.0, 3.0, None), (7.0, 4.0, 60)]
    rows = [(1, i, date(2022, 1, 1), int(40 + 3 * t + (p or 0)), t, p, n) for i, (t, p, n) in enumerate(values)]
    rows.append((1, 9, date(2023, 1, 1), None, 25.0, 2.0, 30))
    kinds = "hub_id bigint, hub_site int, date date, total_wash_counts bigint, tmax_average double, gas_per_gallon double, one_month_prev_count bigint"
    table = spark.createDataFrame(rows, kinds)
    table = table.select("*", *[F.lit(None).cast("double").alias(c) for c in ops.MODEL_INPUTS if c not in used])
    model = ops.fit_volume_model(table, date(2022, 12, 1))
    predict = lambda x: ops._as_double(x, ops.MODEL_INPUTS).transform(model.transform).agg(F.avg("prediction")).first()[0]
    train, new = table.where("hub_site < 9"), rows[-1][4:]

    def expected(known):
        """The model's mean over the training rows, with the known features as in the new row."""
        return predict(train.withColumns({used[i]: F.lit(float(new[i])) for i in known} or {"hub_id": F.col("hub_id")}))

    worth = {known: expected(known) for n in range(4) for known in combinations(range(3), n)}
    got = {r.feature: r for r in ops.volume_drivers(model, table, date(2023, 1, 1), date(2023, 1, 1)).collect()}
    for i, name in enumerate(used):
        others = [s for s in worth if i not in s]
        want = sum((worth[tuple(sorted((*s, i)))] - worth[s]) / (3 * comb(2, len(s))) for s in others)
        assert got[name].contribution == pytest.approx(want)
    assert len(got) == 22 and got["sin_1"].contribution == 0
    assert got["sin_1"].base_counts == pytest.approx(worth[()]) and got["sin_1"].model_counts == pytest.approx(worth[(0, 1, 2)])
