"""Demand index: features per site-month, a volume model learned from earlier
months, the index score and the attribution of each prediction to factors.

The model is an MLlib pipeline (mean imputation, vector assembly, linear
regression), so fitting and scoring are distributed. Attribution uses the
linear model's exact decomposition: a feature's contribution to a prediction
is coefficient * (value - training mean), the linear case of Shapley
additive explanations (Lundberg and Lee, 2017). Contributions are plain
column expressions over the fitted coefficients, evaluated inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.columns import date_month_index, seasonal_term

WEATHER_FEATURES = (
    "prcp_total_average", "snow_total_average", "snwd_total_average", "tmax_average", "tmin_average",
    "prcp_days_above_15", "snow_days_above_1", "snwd_days_above_15", "tmax_days_above_340", "tmin_days_below_0",
)
ECONOMIC_FEATURES = ("cpi_all_items", "state_unemployment", "gas_per_gallon")
HISTORIC_FEATURES = (
    "one_month_prev_count", "two_month_prev_count", "three_month_prev_count", "last_year_prev_count",
    "months_since_opening",
)
SEASONAL_TERMS = ("sin_1", "cos_1", "sin_3", "cos_3")
MODEL_INPUTS = WEATHER_FEATURES + ECONOMIC_FEATURES + HISTORIC_FEATURES + SEASONAL_TERMS

# The twenty reported features, their factor group and the model inputs each one sums.
FEATURES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    *[(f, "Weather", (f,)) for f in WEATHER_FEATURES],
    *[(f, "Economic", (f,)) for f in ECONOMIC_FEATURES],
    *[(f, "Historic", (f,)) for f in HISTORIC_FEATURES],
    ("annual", "Seasonal", ("sin_1", "cos_1")),
    ("quarterly", "Seasonal", ("sin_3", "cos_3")),
)
FACTORS = ("Weather", "Historic", "Economic", "Seasonal")

# Plain-language description of each reported feature.
FEATURE_DESCRIPTIONS: dict[str, str] = {
    "prcp_total_average": "Monthly precipitation total, averaged over the site's stations (tenths of mm)",
    "snow_total_average": "Monthly snowfall total, averaged over the site's stations (mm)",
    "snwd_total_average": "Monthly snow depth total, averaged over the site's stations (mm)",
    "tmax_average": "Average daily maximum temperature (tenths of degrees C)",
    "tmin_average": "Average daily minimum temperature (tenths of degrees C)",
    "prcp_days_above_15": "Days with precipitation above 1.5 mm at any station",
    "snow_days_above_1": "Days with snowfall above 1 mm at any station",
    "snwd_days_above_15": "Days with snow depth above 15 mm at any station",
    "tmax_days_above_340": "Days with a maximum temperature above 34 degrees C",
    "tmin_days_below_0": "Days with a minimum temperature below freezing",
    "cpi_all_items": "Consumer price index, all items, for the site's census division",
    "state_unemployment": "Unemployment rate of the site's state",
    "gas_per_gallon": "Fuel price per gallon in the site's census division",
    "one_month_prev_count": "Washes one month earlier",
    "two_month_prev_count": "Washes two months earlier",
    "three_month_prev_count": "Washes three months earlier",
    "last_year_prev_count": "Washes in the same month a year earlier",
    "months_since_opening": "Months since the site's first reported month",
    "annual": "Yearly seasonal cycle",
    "quarterly": "Quarterly seasonal cycle",
}

SITE = ("hub_id", "hub_site")


def index_features(
    kpis: DataFrame,
    weather: DataFrame,
    latest: DataFrame,
    sites: DataFrame,
    geography: DataFrame,
    lags: DataFrame,
) -> DataFrame:
    """One row per KPI site-month with weather, economic, historic and seasonal features."""
    geo = geography.select("state", "division")
    st = (
        sites.select("hub_id", "hub_site", "state").join(geo, "state", "left")
    )
    base = kpis.select(*SITE, "site_id", "date", "year", "month", "total_wash_counts").join(st, list(SITE), "left")
    w = weather.select("site_id", "year", "month", *WEATHER_FEATURES)
    division = latest.where(
        (F.col("level") == "division") & F.col("indicator").isin("cpi_all_items", "gas_per_gallon")
    ).groupBy(F.col("area").alias("division"), F.col("report_date").alias("date")).agg(
        F.max(F.when(F.col("indicator") == "cpi_all_items", F.col("value"))).alias("cpi_all_items"),
        F.max(F.when(F.col("indicator") == "gas_per_gallon", F.col("value"))).alias("gas_per_gallon"),
    )
    state = latest.where((F.col("level") == "state") & (F.col("indicator") == "unemployment")).select(
        F.col("area").alias("state"), F.col("report_date").alias("date"), F.col("value").alias("state_unemployment")
    )
    m = date_month_index("date")
    out = (
        base.join(w, ["site_id", "year", "month"], "left")
        .join(division, ["division", "date"], "left")
        .join(state, ["state", "date"], "left")
        .join(lags, [*SITE, "date"], "left")
        .withColumn("months_since_opening", (m - F.min(m).over(Window.partitionBy(*SITE))).cast("int"))
    )
    return out.select(
        *SITE, "site_id", "date", "total_wash_counts",
        *WEATHER_FEATURES, "cpi_all_items", "state_unemployment", "gas_per_gallon",
        "one_month_prev_count", "two_month_prev_count", "three_month_prev_count", "last_year_prev_count",
        "months_since_opening",
        seasonal_term("month", 1, "sin").alias("sin_1"),
        seasonal_term("month", 1, "cos").alias("cos_1"),
        seasonal_term("month", 3, "sin").alias("sin_3"),
        seasonal_term("month", 3, "cos").alias("cos_3"),
    )


def _as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in df.columns if c not in cols], *[F.col(c).cast("double").alias(c) for c in cols])


def fit_volume_model(features: DataFrame, train_end: date, reg_param: float = 0.1) -> PipelineModel:
    """Fit the volume model on site-months dated up to train_end; missing inputs are imputed, never dropped.

    An input with no value at all in the training months carries no information
    and cannot be imputed, so it is left out of the model (its coefficient is 0).
    """
    train = _as_double(features, MODEL_INPUTS).where(
        (F.col("date") <= F.lit(train_end)) & F.col("total_wash_counts").isNotNull()
    ).withColumn("label", F.col("total_wash_counts").cast("double"))
    present = train.select(*[F.count(c).alias(c) for c in MODEL_INPUTS]).first().asDict()
    used = [c for c in MODEL_INPUTS if present[c] > 0]
    imputed = [f"{c}_i" for c in used]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=used, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                             standardization=True, maxIter=200, tol=1e-9),
        ]
    )
    return pipeline.fit(train)


def training_digest(features: DataFrame, train_end: date) -> str:
    """Short name of the rows and inputs a model is fitted on; other rows give another name."""
    rows = features.where(F.col("date") <= F.lit(train_end)).select(*SITE, "date", "total_wash_counts", *MODEL_INPUTS)
    count, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{count}-{int(total or 0) % 2**64:016x}"


def predict_volume(model: PipelineModel, features: DataFrame, start: date, end: date) -> DataFrame:
    """Expected washes per site-month in [start, end], clipped at zero."""
    rows = _as_double(features, MODEL_INPUTS).where(F.col("date").between(F.lit(start), F.lit(end)))
    scored = model.transform(rows)
    return scored.select(*SITE, "date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_counts"))


def index_score(predictions: DataFrame, kpis: DataFrame) -> DataFrame:
    """Actual washes as a percentage of predicted washes, half-even to 1 place; par is 100."""
    actual = kpis.select(*SITE, "date", F.col("total_wash_counts").cast("double").alias("actual_counts"))
    return predictions.join(actual, [*SITE, "date"], "left").select(
        *SITE, "date", "actual_counts", "predicted_counts",
        F.bround(F.try_divide(F.lit(100.0) * F.col("actual_counts"), F.col("predicted_counts")), 1).alias("score"),
    )


def model_terms(model: PipelineModel) -> dict[str, tuple[float, float]]:
    """Coefficient and training mean of each model input (a fixed, small number of terms)."""
    imputer = model.stages[0]
    lr = model.stages[-1]
    used = imputer.getInputCols()
    means = imputer.surrogateDF.collect()[0].asDict()
    coefs = lr.coefficients.toArray().tolist()
    terms = {c: (0.0, 0.0) for c in MODEL_INPUTS}
    terms.update({c: (coefs[i], float(means[c])) for i, c in enumerate(used)})
    return terms


def feature_contributions(model: PipelineModel, features: DataFrame, start: date, end: date) -> DataFrame:
    """Per site-month and reported feature: the absolute contribution |sum coef * (x - mean)|."""
    terms = model_terms(model)
    rows = _as_double(features, MODEL_INPUTS).where(F.col("date").between(F.lit(start), F.lit(end)))

    def contribution(inputs: tuple[str, ...]) -> Column:
        parts = [
            F.lit(terms[c][0]) * (F.coalesce(F.col(c), F.lit(terms[c][1])) - F.lit(terms[c][1])) for c in inputs
        ]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return F.abs(total)

    entries = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), F.lit(factor).alias("factor"), contribution(inputs).alias("contribution"))
            for name, factor, inputs in FEATURES
        ]
    )
    return rows.select(*SITE, "date", F.explode(entries).alias("_f")).select(
        *SITE, "date", "_f.feature", "_f.factor", "_f.contribution"
    )


def factor_attribution(contributions: DataFrame) -> DataFrame:
    """Share (percent) of each site-month's attributed prediction per factor group; shares total 100."""
    per = contributions.groupBy(*SITE, "date", "factor").agg(F.sum("contribution").alias("contribution"))
    w = Window.partitionBy(*SITE, "date")
    return per.select(
        *SITE, "date", "factor", "contribution",
        F.try_divide(F.lit(100.0) * F.col("contribution"), F.sum("contribution").over(w)).alias("share"),
    )


def top_features(contributions: DataFrame, k: int = 2) -> DataFrame:
    """The k largest contributors within each factor group per site-month, as percentages of the group."""
    w = Window.partitionBy(*SITE, "date", "factor")
    ranked = contributions.withColumn(
        "pct", F.try_divide(F.lit(100.0) * F.col("contribution"), F.sum("contribution").over(w))
    ).withColumn("rank", F.row_number().over(w.orderBy(F.col("contribution").desc(), F.col("feature"))))
    return ranked.where(F.col("rank") <= k).select(*SITE, "date", "factor", "rank", "feature", "pct")


def feature_catalog(spark) -> DataFrame:
    """The twenty reported features with their factor group and description."""
    rows = [(name, factor, FEATURE_DESCRIPTIONS[name]) for name, factor, _ in FEATURES]
    return spark.createDataFrame(rows, "feature string, factor string, description string")


def describe_features(contributions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each site-month's feature contributions with a readable description of the feature."""
    w = Window.partitionBy(*SITE, "date", "factor")
    return contributions.join(F.broadcast(catalog.drop("factor")), "feature", "left").select(
        *SITE, "date", "factor", "feature", "description", "contribution",
        F.try_divide(F.lit(100.0) * F.col("contribution"), F.sum("contribution").over(w)).alias("pct_of_factor"),
    )


def typical_weather(monthly: DataFrame) -> DataFrame:
    """Mean of each weather feature per site and calendar month, over all years."""
    return monthly.groupBy("site_id", "month").agg(*[F.avg(c).alias(f"typical_{c}") for c in WEATHER_FEATURES])


def weather_adjusted_volume(model: PipelineModel, features: DataFrame, monthly: DataFrame) -> DataFrame:
    """Washes per site-month beside what they had been in typical weather.

    The model scores every month twice, with its real weather and with the typical weather of that site and
    calendar month. A reading that is missing counts as typical. Without any reading of the month the effect is NULL.
    """
    rows = _as_double(features, MODEL_INPUTS).withColumns({"year": F.year("date"), "month": F.month("date")})
    read = monthly.select("site_id", "year", "month", F.lit(True).alias("has_readings"))
    rows = rows.join(read, ["site_id", "year", "month"], "left").join(typical_weather(monthly), ["site_id", "month"], "left")
    kept = [*SITE, "date", "total_wash_counts", "has_readings", *(c for c in MODEL_INPUTS if c not in WEATHER_FEATURES)]
    typical = [F.col(f"typical_{c}") for c in WEATHER_FEATURES]
    real = [F.coalesce(F.col(c), t) for c, t in zip(WEATHER_FEATURES, typical)]

    def scored(rows: DataFrame, weather: list[Column], name: str) -> DataFrame:
        rows = rows.select(*rows.columns, *[c.alias(f) for c, f in zip(weather, WEATHER_FEATURES)])
        return model.transform(rows).withColumnRenamed("prediction", name)

    both = rows.select(*kept, F.array(*real).alias("real"), F.array(*typical).alias("typical"))
    both = scored(both, [F.col("real")[i] for i in range(len(real))], "with_real").select(*kept, "typical", "with_real")
    both = scored(both, [F.col("typical")[i] for i in range(len(real))], "with_typical")
    effect = F.when(F.col("has_readings"), F.col("with_real") - F.col("with_typical"))
    return both.select(
        *SITE, "date", F.col("total_wash_counts").alias("actual_counts"), effect.alias("weather_effect"),
        (F.col("total_wash_counts") - effect).alias("adjusted_counts"),
    )


def volume_drivers(model: PipelineModel, features: DataFrame, start: date, end: date) -> DataFrame:
    """How many washes each feature adds to, or takes from, each site-month's expected washes.

    The contributions are exact Shapley values. For a linear model a feature's average effect over all
    orders is its coefficient times its distance from the training mean, and a missing value is that mean.
    """
    terms = model_terms(model)
    base = model.stages[-1].intercept + sum(weight * mean for weight, mean in terms.values())
    rows = _as_double(features, MODEL_INPUTS).where(F.col("date").between(F.lit(start), F.lit(end)))
    parts = [
        F.struct(F.lit(name).alias("feature"), (F.lit(weight) * (F.coalesce(F.col(name), F.lit(mean)) - F.lit(mean))).alias("contribution"))
        for name, (weight, mean) in terms.items()
    ]
    rows = rows.select(*SITE, "date", F.array(*parts).alias("parts"))
    total = F.aggregate("parts", F.lit(float(base)), lambda sum_, part: sum_ + part["contribution"])
    rows = rows.select(*SITE, "date", F.explode("parts").alias("part"), total.alias("model_counts"))
    return rows.select(*SITE, "date", "part.feature", "part.contribution", F.lit(float(base)).alias("base_counts"), "model_counts")
