"""Demand index jobs: features, the feature CSV hand-over, the volume model,
index scores and the factor attribution of each prediction."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitepulse.config import DEFAULT_PERIOD, ReportPeriod
from sitepulse.operators import forecast
from sitepulse.operators import index as ops
from sitepulse.operators import indicators as ind_ops
from sitepulse.operators import trends as trend_ops
from sitepulse.operators import weather as weather_ops
from sitepulse.plans.common import work_dir
from sitepulse.plans.context import USABLE_CTE
from sitepulse.plans.kpis import SITE_MONTHLY_KPIS_CTE, site_kpi_frame
from sitepulse.plans.traffic import WEATHER_MONTHLY_CTE
from sitepulse.sources.tables import Tables


def index_features(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, kpis: DataFrame | None = None
) -> DataFrame:
    """One row per site-month of weather, economic, historic and seasonal features."""
    t = Tables(spark, root, period.hubs)
    kpis = kpis if kpis is not None else site_kpi_frame(spark, root, period)
    latest = ind_ops.latest_indicator(ind_ops.usable_indicators(t.indicators), period.indicator_start, period.indicator_end)
    return ops.index_features(
        kpis,
        weather_ops.weather_monthly(t.weather_daily),
        latest,
        t.sites,
        t.geography,
        trend_ops.lag_features(kpis),
    )


def feature_table(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, kpis: DataFrame | None = None
) -> DataFrame:
    """The index features computed once and cut from their lineage with a reliable checkpoint,
    so fitting (several passes) and scoring do not recompute the KPI chain."""
    return index_features(spark, root, period, kpis).checkpoint(eager=True)


def read_feature_csv(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Write the feature table as CSV files with a header and read it back with the declared types."""
    features = index_features(spark, root, period)
    path = f"{work_dir(spark, root, out)}/index_features_csv"
    features.write.mode("overwrite").option("header", True).csv(path)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in features.schema.fields])
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def volume_model(
    spark: SparkSession, root: str, features: DataFrame, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> PipelineModel:
    """The volume model of the months up to the training end.

    A saved model is used again if it was fitted on the same months and rows; otherwise
    a new one is fitted and saved beside it.
    """
    rows = ops.training_digest(features, period.train_end)
    path = f"{work_dir(spark, root, out, lasting=True)}/models/volume/{period.train_end:%Y-%m}/{rows}"
    try:
        spark.read.schema("id bigint").parquet(f"{path}/complete")
        return PipelineModel.load(f"{path}/model")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    model = ops.fit_volume_model(features, period.train_end)
    model.write().overwrite().save(f"{path}/model")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")  # only after the whole model is there
    return model


def predict_volume(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Expected washes per site-month of the prediction months, from a model fitted on earlier months."""
    features = feature_table(spark, root, period)
    model = volume_model(spark, root, features, period, out)
    return ops.predict_volume(model, features, period.predict_start, period.predict_end)


def index_score(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, kpis: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Actual washes as a percentage of predicted washes per site-month."""
    features = feature_table(spark, root, period, kpis)
    model = volume_model(spark, root, features, period, out)
    predicted = ops.predict_volume(model, features, period.predict_start, period.predict_end)
    return ops.index_score(predicted, features)


def feature_contributions(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    features = feature_table(spark, root, period)
    model = volume_model(spark, root, features, period, out)
    return ops.feature_contributions(model, features, period.predict_start, period.predict_end)


def factor_attribution(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Share of each predicted site-month attributed to weather, historic, economic and seasonal factors."""
    return ops.factor_attribution(feature_contributions(spark, root, period, out))


def top_features(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """The two largest contributing features per factor group and predicted site-month."""
    return ops.top_features(feature_contributions(spark, root, period, out))


def describe_features(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Each predicted site-month's feature contributions with a readable description of every feature."""
    return ops.describe_features(feature_contributions(spark, root, period, out), ops.feature_catalog(spark))


def volume_drivers(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """How many washes each feature adds to each predicted site-month's expected washes."""
    features = feature_table(spark, root, period)
    model = volume_model(spark, root, features, period, out)
    return ops.volume_drivers(model, features, period.predict_start, period.predict_end)


def weather_adjusted_volume(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, out: str | None = None
) -> DataFrame:
    """Washes of every site-month adjusted to a month of typical weather."""
    features = feature_table(spark, root, period)
    model = volume_model(spark, root, features, period, out)
    return ops.weather_adjusted_volume(model, features, weather_ops.weather_monthly(Tables(spark, root, period.hubs).weather_daily))


def forecast_volume(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Expected washes of every site in each of the three months after the report window."""
    return forecast.forecast_volume(site_kpi_frame(spark, root, period), period.history_start, period.window_end)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the feature table.
# ---------------------------------------------------------------------------


def _index_features_sql() -> str:
    weather_cols = ", ".join(f"w.{c}" for c in ops.WEATHER_FEATURES)
    lags = (("one_month_prev_count", 1), ("two_month_prev_count", 2), ("three_month_prev_count", 3), ("last_year_prev_count", 12))
    lag_cols = ", ".join(f"l{n}.total_wash_counts AS {name}" for name, n in lags)
    lag_joins = "\n".join(
        f"LEFT JOIN k l{n} ON l{n}.hub_id = k.hub_id AND l{n}.hub_site = k.hub_site AND l{n}.m = k.m - {n}" for _, n in lags
    )
    return f"""WITH {SITE_MONTHLY_KPIS_CTE}, {WEATHER_MONTHLY_CTE}, {USABLE_CTE},
latest AS (
  SELECT m.report_date, s.indicator, s.level, s.area, u.value
  FROM (SELECT DISTINCT indicator, level, area FROM usable) s CROSS JOIN months m
  JOIN usable u ON u.indicator = s.indicator AND u.level = s.level AND u.area = s.area AND u.date <= m.report_date
  QUALIFY row_number() OVER (PARTITION BY s.indicator, s.level, s.area, m.report_date ORDER BY u.date DESC) = 1
),
k AS (SELECT *, year * 12 + month AS m FROM site_monthly_kpis),
first_m AS (SELECT hub_id, hub_site, MIN(m) AS m0 FROM k GROUP BY hub_id, hub_site)
SELECT k.hub_id, k.hub_site, k.site_id, k.date, k.total_wash_counts, {weather_cols},
       c.value AS cpi_all_items, un.value AS state_unemployment, gp.value AS gas_per_gallon,
       {lag_cols},
       CAST(k.m - f.m0 AS INTEGER) AS months_since_opening,
       sin(2 * pi() * 1 * k.month / 12) AS sin_1, cos(2 * pi() * 1 * k.month / 12) AS cos_1,
       sin(2 * pi() * 3 * k.month / 12) AS sin_3, cos(2 * pi() * 3 * k.month / 12) AS cos_3
FROM k
JOIN first_m f ON f.hub_id = k.hub_id AND f.hub_site = k.hub_site
LEFT JOIN sites st ON st.hub_id = k.hub_id AND st.hub_site = k.hub_site
LEFT JOIN geography g ON g.state = st.state
LEFT JOIN weather_monthly w ON w.site_id = k.site_id AND w.year = k.year AND w.month = k.month
LEFT JOIN latest c ON c.indicator = 'cpi_all_items' AND c.level = 'division' AND c.area = g.division AND c.report_date = k.date
LEFT JOIN latest gp ON gp.indicator = 'gas_per_gallon' AND gp.level = 'division' AND gp.area = g.division AND gp.report_date = k.date
LEFT JOIN latest un ON un.indicator = 'unemployment' AND un.level = 'state' AND un.area = st.state AND un.report_date = k.date
{lag_joins}"""


INDEX_FEATURES_SQL = _index_features_sql()
READ_FEATURE_CSV_SQL = INDEX_FEATURES_SQL
