"""Demand index: seasonal goldens, score rounding, a fit that recovers planted coefficients,
the CSV round trip and attribution laws."""

from __future__ import annotations

import math
import statistics
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_PERIOD
from sitepulse.operators import index as ops
from sitepulse.plans import index


def test_seasonal_terms_for_october(spark, sf001):
    f = index.index_features(spark, sf001).where(F.month("date") == 10).select("sin_1", "cos_1", "sin_3", "cos_3").first()
    assert math.isclose(f.sin_1, -0.866025, abs_tol=1e-6)
    assert math.isclose(f.cos_1, 0.5, abs_tol=1e-9)
    assert abs(f.sin_3) < 1e-9
    assert math.isclose(f.cos_3, -1.0, abs_tol=1e-9)


def test_index_score_examples(spark):
    pred = spark.createDataFrame(
        [(1, 1, date(2023, 1, 1), 14497.0), (1, 2, date(2023, 1, 1), 23235.0), (1, 3, date(2023, 1, 1), 7062.0), (1, 4, date(2023, 1, 1), 0.0)],
        "hub_id long, hub_site int, date date, predicted_counts double",
    )
    kpis = spark.createDataFrame(
        [(1, 1, date(2023, 1, 1), 13357), (1, 2, date(2023, 1, 1), 27304), (1, 3, date(2023, 1, 1), 3562), (1, 4, date(2023, 1, 1), 10)],
        "hub_id long, hub_site int, date date, total_wash_counts long",
    )
    got = {r.hub_site: r.score for r in ops.index_score(pred, kpis).collect()}
    assert got == {1: 92.1, 2: 117.5, 3: 50.4, 4: None}


def test_fit_recovers_planted_coefficients(spark):
    rows = []
    for s in range(20):
        for m in range(24):
            lag1 = 1000.0 + 37 * s + 11 * m
            tmin = float((s * 7 + m * 3) % 13)
            target = 50.0 + 0.8 * lag1 - 12.0 * tmin
            rows.append((1, s, date(2021 + m // 12, m % 12 + 1, 1), int(round(target)), lag1, tmin))
    df = spark.createDataFrame(rows, "hub_id long, hub_site int, date date, total_wash_counts long, one_month_prev_count double, tmin_days_below_0 double")
    for c in ops.MODEL_INPUTS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double") if c != "months_since_opening" else F.lit(0.0))
    model = ops.fit_volume_model(df, date(2022, 12, 1), reg_param=0.0)
    terms = ops.model_terms(model)
    assert abs(terms["one_month_prev_count"][0] - 0.8) < 0.01
    assert abs(terms["tmin_days_below_0"][0] + 12.0) < 0.5


def test_feature_csv_round_trip(spark, sf001, scratch):
    back = index.read_feature_csv(spark, sf001, out=scratch)
    orig = index.index_features(spark, sf001)
    assert back.schema == orig.schema or [f.dataType for f in back.schema] == [f.dataType for f in orig.schema]
    assert back.count() == orig.count()
    assert back.exceptAll(orig).count() == 0


def test_attribution_shares_total_100(spark, sf001):
    fa = index.factor_attribution(spark, sf001)
    totals = fa.groupBy("hub_id", "hub_site", "date").agg(F.sum("share").alias("t"), F.count("*").alias("n")).collect()
    assert totals
    assert all(abs(r.t - 100.0) < 1e-6 and r.n == 4 for r in totals)
    top = index.top_features(spark, sf001)
    assert top.groupBy("hub_id", "hub_site", "date", "factor").count().where("count > 2").count() == 0


def test_prediction_quality_at_sf01(spark, data_root):
    rows = index.index_score(spark, f"{data_root}/sf0.1").collect()
    assert rows and all(r.predicted_counts >= 0 and math.isfinite(r.predicted_counts) for r in rows)
    ape = [abs(r.predicted_counts - r.actual_counts) / r.actual_counts for r in rows if r.actual_counts and r.actual_counts >= 300]
    assert ape and statistics.median(ape) <= 0.15


def test_saved_model_serves_the_same_rows_only(spark, sf0001, scratch, monkeypatch):
    fits = []
    fit = ops.fit_volume_model
    monkeypatch.setattr(ops, "fit_volume_model", lambda *a: fits.append(a) or fit(*a))
    first = sorted(index.predict_volume(spark, sf0001, out=scratch).collect())
    assert first and sorted(index.predict_volume(spark, sf0001, out=scratch).collect()) == first
    index.factor_attribution(spark, sf0001, out=scratch)
    assert len(fits) == 1
    index.predict_volume(spark, sf0001, replace(DEFAULT_PERIOD, train_end=date(2022, 11, 1)), scratch)
    assert len(fits) == 2


def test_features_match_reference_sql(spark, sf001, scratch):
    from tests.oracle import assert_same

    assert assert_same(index.index_features(spark, sf001), sf001, index.INDEX_FEATURES_SQL) > 0
    assert assert_same(index.read_feature_csv(spark, sf001, out=scratch), sf001, index.READ_FEATURE_CSV_SQL) > 0
