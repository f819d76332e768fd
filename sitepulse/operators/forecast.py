"""Washes of the coming months, each forecast from the months before it.

A site's wash counts are one array, a value per month. What the model looks at (the last
three months, how the same month of the year before compared with its own three, the season and the site's age) is
worked out from the array for any month in it. So past months train the model, and a forecast added to
the array leads to the next one. Everything is in logarithms, which lets sites of any size share one model.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.columns import date_month_index, seasonal_term

SITE = ("hub_id", "hub_site")
INPUTS = ("last_month", "year_before", "youth", *(f"{wave}_{n}" for n in (1, 2, 3) for wave in ("sin", "cos")))


def monthly_history(kpis: DataFrame, start: date, end: date) -> DataFrame:
    """Per site with a row for `end`, its wash counts of each month from `start` to `end` (NULL where unknown)."""
    first, last = start.year * 12 + start.month - 1, end.year * 12 + end.month - 1
    month = date_month_index("date")
    by_month = F.map_from_entries(F.collect_list(F.struct(month, F.col("total_wash_counts").cast("double"))))
    sites = kpis.where(month.between(first, last)).groupBy(*SITE).agg(by_month.alias("known"), F.max(month).alias("latest"))
    months = F.sequence(F.lit(first), F.lit(last))
    return sites.where(F.col("latest") == last).select(*SITE, F.transform(months, lambda m: F.try_element_at("known", m)).alias("history"))


def _mean_log(history: Column, place: Column, months: range) -> Column:
    """Mean logarithm of the known counts that many months before the one at `place` (from 0)."""
    logs = [F.log1p(F.get(history, place - back)) for back in months]
    known = sum((x.isNotNull().cast("int") for x in logs), F.lit(0))
    return F.try_divide(sum((F.coalesce(x, F.lit(0.0)) for x in logs), F.lit(0.0)), known)


def with_inputs(rows: DataFrame, start: date) -> DataFrame:
    """Add the level of the last three months and the model's inputs for the month at `place` of each `history`."""
    history, place = F.col("history"), F.col("place")
    before = lambda months: _mean_log(history, place, months)
    first = F.array_position(F.transform(history, lambda n: n.isNotNull()), True) - 1
    rows = rows.withColumn("level", before(range(1, 4))).withColumn("month", (place + start.month - 1) % 12 + 1)
    inputs = {
        "last_month": before(range(1, 2)) - F.col("level"),
        "year_before": before(range(12, 13)) - before(range(13, 16)),
        "youth": F.lit(1.0) / F.greatest(place - first, F.lit(1)),
        **{f"{wave}_{n}": seasonal_term("month", n, wave) for n in (1, 2, 3) for wave in ("sin", "cos")},
    }
    return rows.withColumns({name: F.coalesce(value, F.lit(0.0)) for name, value in inputs.items()})


class Growth(NamedTuple):
    """How far a month's logarithm is above the level: a linear model, and the least and most that any past month grew."""

    intercept: float
    weights: dict[str, float]
    least: float
    most: float

    def expected(self) -> Column:
        growth = sum((F.lit(w) * F.col(name) for name, w in self.weights.items()), F.lit(self.intercept))
        return F.greatest(F.least(growth, F.lit(self.most)), F.lit(self.least))


def fit_growth(histories: DataFrame, start: date, reg_param: float = 0.01) -> Growth:
    """Learn from all known months that follow a known one; without any, no site grows."""
    months = histories.select("history", F.posexplode("history").alias("place", "count")).where("count IS NOT NULL")
    months = with_inputs(months, start).where("level IS NOT NULL").withColumn("label", F.log1p("count") - F.col("level"))
    # Counts of small sites vary more around their mean, by its square root.
    months = months.withColumn("weight", F.expm1("level") + 1).select("label", "weight", *INPUTS).checkpoint()
    least, most = months.agg(F.min("label"), F.max("label")).first()
    if least is None:
        return Growth(0.0, dict.fromkeys(INPUTS, 0.0), 0.0, 0.0)
    rows = VectorAssembler(inputCols=list(INPUTS), outputCol="features").transform(months)
    model = LinearRegression(weightCol="weight", regParam=reg_param, elasticNetParam=0.0, solver="normal").fit(rows)
    return Growth(model.intercept, dict(zip(INPUTS, model.coefficients.toArray().tolist())), least, most)


def forecast_volume(kpis: DataFrame, start: date, end: date, months: int = 3) -> DataFrame:
    """Expected washes of each site in the `months` after `end`, learned from the months up to `end`.

    A young site has no year before and starts from what it has; a site whose counts are all unknown is expected to wash none.
    """
    sites = monthly_history(kpis, start, end).checkpoint()
    growth = fit_growth(sites, start)
    known = sites.select(F.size("history")).first()
    for _ in range(months if known else 0):
        rows = with_inputs(sites.withColumn("place", F.size("history")), start)
        count = F.when(F.col("level").isNotNull(), F.greatest(F.expm1(F.col("level") + growth.expected()), F.lit(0.0)))
        sites = rows.select(*SITE, F.array_append("history", count).alias("history"))
    found = F.slice("history", -months, months) if known else F.array().cast("array<double>")
    rows = sites.select(*SITE, F.posexplode(found).alias("ahead", "count"))
    return rows.select(*SITE, F.add_months(F.lit(end), F.col("ahead") + 1).alias("date"), F.coalesce("count", F.lit(0.0)).alias("forecast_counts"))
