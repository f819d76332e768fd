"""Document operators: the document in force per site-month and the long
tables unnested from it (series, package series, categories, site beside peers).

Unnesting works inside each row (explode, transform, array_sort over the
document's own maps), so it needs no join or shuffle beyond picking the
document in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DOCUMENT_ZERO_IS_NULL
from sitepulse.functions.columns import parse_month_key
from sitepulse.sources.documents import (
    ORDERED_SECTIONS,
    PACKAGE_SERIES_SECTIONS,
    PAIR_SECTIONS,
    SHAP_GROUPS,
)

DOC_KEY = ("hub_id", "site_number", "year", "month")


def latest_report_documents(summary: DataFrame) -> DataFrame:
    """The newest valid delivery per site and report month; ties go to the path last by code point."""
    return summary.groupBy(*DOC_KEY).agg(
        F.max(F.struct("arrived", "path")).alias("_w"),
        F.count_distinct("path").alias("n_versions"),
    ).select(*DOC_KEY, "_w.path", "_w.arrived", "n_versions")


def documents_in_force(valid: DataFrame) -> DataFrame:
    """Valid parsed deliveries reduced to the one in force per site-month (keeps `doc`)."""
    keyed = valid.select(
        F.col("doc.hub_id").alias("hub_id"),
        F.col("doc.site_number").alias("site_number"),
        "year", "month", "path", "arrived", "doc", "body",
    )
    w = Window.partitionBy(*DOC_KEY).orderBy(F.col("arrived").desc(), F.col("path").desc())
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _month_keyed(entries: Column) -> Column:
    return F.filter(entries, lambda e: parse_month_key(e["key"]).isNotNull())


def document_series(docs: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per month-keyed numeric series (all, or the given fields), per key; listed unpublished-zero metrics become NULL."""
    every = docs.select(*DOC_KEY, F.explode(F.from_json("body", "map<string,string>")).alias("metric", "raw"))
    if fields is not None:
        every = every.where(F.col("metric").isin(list(fields)))
    numeric = F.col("raw").startswith("{") & ~F.col("raw").rlike(r':\s*["{\[]')
    fields_rows = every.where(numeric).select(
        *DOC_KEY, F.struct("metric", F.from_json("raw", "map<string,double>").alias("m")).alias("_f")
    )
    entries = fields_rows.select(
        *DOC_KEY, F.col("_f.metric").alias("metric"), F.explode(_month_keyed(F.map_entries("_f.m"))).alias("_e")
    )
    value = F.col("_e.value")
    zero_null = F.col("metric").isin(list(DOCUMENT_ZERO_IS_NULL)) & (value == 0)
    return entries.select(
        *DOC_KEY, "metric",
        parse_month_key(F.col("_e.key")).alias("date"),
        F.when(zero_null, F.lit(None).cast("double")).otherwise(value).alias("value"),
    )


def document_package_series(docs: DataFrame) -> DataFrame:
    """Monthly package shares per channel, package name (kept exactly) and month."""
    parts = F.array(
        *[
            F.struct(F.lit(ch).alias("channel"), F.col(f"doc.{f}").alias("m"))
            for ch, f in PACKAGE_SERIES_SECTIONS.items()
        ]
    )
    by_channel = docs.select(*DOC_KEY, F.explode(parts).alias("_c")).where(F.col("_c.m").isNotNull())
    by_name = by_channel.select(*DOC_KEY, F.col("_c.channel").alias("channel"), F.explode("_c.m").alias("name", "series"))
    rows = by_name.select(
        *DOC_KEY, "channel", "name", F.explode(_month_keyed(F.map_entries("series"))).alias("_e")
    )
    return rows.select(
        *DOC_KEY, "channel", "name", parse_month_key(F.col("_e.key")).alias("date"), F.col("_e.value").alias("share")
    )


def _entry(section: str, ordinal: Column, label: Column, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        ordinal.cast("int").alias("ordinal"),
        label.alias("label"),
        value.cast("double").alias("value"),
    )


def _ordered_section(s: str) -> Column:
    return F.transform(F.map_entries(f"doc.{s}"), lambda e, i: _entry(s, i + 1, e["key"], e["value"]))


def _pair_section(s: str) -> Column:
    ranked = F.array_sort(
        F.transform(
            F.map_entries(f"doc.{s}"),
            lambda e, i: F.struct(
                (-e["value"]).alias("k"), i.alias("pos"), e["key"].alias("key"), e["value"].alias("value")
            ),
        )
    )
    return F.transform(ranked, lambda e, i: _entry(s, i + 1, e["key"], e["value"]))


def _shap_section(g: str) -> Column:
    c = F.col(f"doc.{g}_shap")
    rows = [F.when(c.isNotNull(), _entry(f"{g}_shap", F.lit(0), F.lit("total_frac"), c["total_frac"]))]
    for i, feat in ((1, "feat1"), (2, "feat2")):
        f = c[feat]
        rows.append(
            F.when(f.isNotNull(), _entry(f"{g}_shap", F.lit(i), f.getItem(0), f.getItem(1).try_cast("double")))
        )
    return F.filter(F.array(*rows), lambda x: x.isNotNull())


def document_categories(docs: DataFrame) -> DataFrame:
    """Ordered sections by document position, pair sections ordered by value (larger first,
    ties in document order), and each factor group's share and top two features."""
    parts = [_ordered_section(s) for s in ORDERED_SECTIONS]
    parts += [_pair_section(s) for s in PAIR_SECTIONS]
    parts += [_shap_section(g) for g in SHAP_GROUPS]
    allrows = F.flatten(F.filter(F.array(*parts), lambda a: a.isNotNull()))
    return docs.select(*DOC_KEY, F.explode(allrows).alias("_r")).select(
        *DOC_KEY, "_r.section", "_r.ordinal", "_r.label", "_r.value"
    )


PEER_METRICS = ("total_wash_count", "revenue_per_car", "membership_rpc", "retail_rpc", "churn_rate", "capture_rate")


def site_vs_peers(docs: DataFrame, metrics: tuple[str, ...] = PEER_METRICS) -> DataFrame:
    """A site's own series beside the hub_avg_<metric> series of the same document and month."""
    per = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"doc.{m}").alias("own"), F.col(f"doc.hub_avg_{m}").alias("peer"))
            for m in metrics
        ]
    )
    rows = docs.select(*DOC_KEY, F.explode(per).alias("_m")).where(F.col("_m.own").isNotNull())
    entries = rows.select(
        *DOC_KEY,
        F.col("_m.metric").alias("metric"),
        F.col("_m.peer").alias("peer"),
        F.explode(_month_keyed(F.map_entries("_m.own"))).alias("_e"),
    )
    return entries.select(
        *DOC_KEY, "metric",
        parse_month_key(F.col("_e.key")).alias("date"),
        F.col("_e.value").alias("site_value"),
        F.try_element_at(F.col("peer"), F.col("_e.key")).alias("peer_value"),
    )
