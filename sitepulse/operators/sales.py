"""Point-of-sale operators: enriched sale lines, category totals and the category pivot.

Facts always join on (hub_id, site, sale id) together: sale ids are numbered per
site, so a join on the id alone would mix sales of different sites and hubs, and
the three-part key also spreads a large hub or site over many shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import REPORT_CATEGORIES
from sitepulse.functions.columns import normalize_name


def dated_sales(sale: DataFrame, since: date | None) -> DataFrame:
    """Sales with a business day, from `since` on.

    The range is on the raw `logdate` column so that it reaches the parquet scan
    as a pushed filter (a filter on year(logdate) would not).
    """
    out = sale.where(F.col("logdate").isNotNull())
    if since is not None:
        out = out.where(F.col("logdate") >= F.lit(since).cast("timestamp_ntz"))
    return out


def sale_lines(
    sale: DataFrame,
    saleitems: DataFrame,
    item: DataFrame,
    itemrptcategory: DataFrame,
    since: date | None = date(2021, 1, 1),
) -> DataFrame:
    """Every sale with its lines, item and report category.

    Left joins keep sales without lines (one row with NULL line fields) and lines
    whose item or category is unknown. Repeated sale and line rows are kept.
    """
    s = dated_sales(sale, since).select(
        "hub_id",
        "site",
        F.col("objid").alias("sale_id"),
        "logdate",
        "created",
        "customercode",
    )
    li = saleitems.select(
        "hub_id", "site", F.col("saleid").alias("sale_id"), "item", "amt"
    )
    it = (
        item.select(
            "hub_id",
            F.col("objid").alias("item"),
            F.col("name").alias("item_name"),
            F.col("reportcategory"),
        )
    )
    cat = (
        itemrptcategory.select(
            "hub_id",
            F.col("objid").alias("report_id"),
            F.col("name").alias("category_name"),
        )
    )
    lines = s.join(li, ["hub_id", "site", "sale_id"], "left")
    lines = lines.join(it, ["hub_id", "item"], "left")
    lines = lines.join(
        cat,
        (lines["hub_id"] == cat["hub_id"]) & (lines["reportcategory"] == cat["report_id"]),
        "left",
    ).drop(cat["hub_id"])
    return lines.select(
        "hub_id",
        "site",
        "sale_id",
        "logdate",
        "created",
        "customercode",
        F.year("logdate").alias("year"),
        F.month("logdate").alias("month"),
        "item",
        "item_name",
        "report_id",
        "category_name",
        "amt",
    )


def category_totals(lines: DataFrame) -> DataFrame:
    """Amount and line count per site, month and report category (counts lines, not sales)."""
    return lines.groupBy("hub_id", "site", "year", "month", "report_id", "category_name").agg(
        F.sum("amt").alias("total_amount"),
        F.count(F.lit(1)).alias("total_count"),
    )


def category_pivot(totals: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES, fill_missing: bool = False) -> DataFrame:
    """One row per site-month with <category>_amount and <category>_count columns.

    Works on the per-category totals, so the lines are grouped once by a cheap
    two-aggregate hash aggregation and only those few rows are pivoted (faster
    than one wide conditional aggregation over every line). The category list
    is passed to the pivot, so no job is needed to discover the values and
    every column exists even when no hub has that category. Ids that share a
    name are summed. A category without rows in a month is NULL, and so are the KPIs
    that need it, unless `fill_missing` makes it 0.
    """
    kept = totals.where(F.col("category_name").isin(list(categories)))
    wide = (
        kept.groupBy("hub_id", "site", "year", "month")
        .pivot("category_name", list(categories))
        .agg(F.sum("total_amount").alias("amount"), F.sum("total_count").alias("count"))
    )
    cols = [F.col("hub_id"), F.col("site"), F.col("year"), F.col("month")]
    for c in categories:
        n = normalize_name(c)
        for measure, kind in (("amount", "decimal(28,2)"), ("count", "bigint")):
            value = F.col(f"`{c}_{measure}`").cast(kind)
            cols.append((F.coalesce(value, F.lit(0).cast(kind)) if fill_missing else value).alias(f"{n}_{measure}"))
    return wide.select(*cols)


def joined_wash_lines(
    sale: DataFrame,
    saleitems: DataFrame,
    item: DataFrame,
    sites: DataFrame,
    hubs: DataFrame,
    since: date | None = date(2021, 1, 1),
) -> DataFrame:
    """Inner join of sale, line, item, site and hub configuration, before any category filter."""
    s = dated_sales(sale, since).select(
        "hub_id", "site", F.col("objid").alias("sale_id"), "logdate", "created"
    )
    li = saleitems.select("hub_id", "site", F.col("saleid").alias("sale_id"), "item")
    it = (
        item.select("hub_id", F.col("objid").alias("item"), "name", "reportcategory")
    )
    st = (
        sites.select("hub_id", F.col("hub_site").alias("site"), "site_id")
    )
    hb = (
        hubs.select(
            "hub_id", "wash_category", "package_categories", "redemption_category", "excluded_items"
        )
    )
    return (
        s.join(li, ["hub_id", "site", "sale_id"])
        .join(it, ["hub_id", "item"])
        .join(st, ["hub_id", "site"])
        .join(hb, ["hub_id"])
        .withColumnRenamed("site", "hub_site")
        .withColumn("year", F.year("logdate"))
        .withColumn("month", F.month("logdate"))
    )


WASH_LINE_COLUMNS = ("hub_id", "hub_site", "sale_id", "item", "name", "reportcategory", "year", "month")


def wash_lines(joined: DataFrame) -> DataFrame:
    """Lines whose item category is one of the hub's wash and package categories."""
    return joined.where(F.array_contains("package_categories", F.col("reportcategory"))).select(
        *WASH_LINE_COLUMNS
    )


def retail_package_lines(joined: DataFrame, columns: Sequence[str] = WASH_LINE_COLUMNS) -> DataFrame:
    """Wash and package lines of retail sales only.

    A sale that carries any membership redemption line is removed as a whole, and
    items the hub excludes by name never count. The redemption lines are found by a
    window over each sale (hub, site and sale id together), which reuses the
    partitioning of the join, so the facts are read once.
    """
    redeems = F.coalesce(F.col("reportcategory") == F.col("redemption_category"), F.lit(False))
    package = F.array_contains("package_categories", F.col("reportcategory"))
    sale = Window.partitionBy("hub_id", "hub_site", "sale_id")
    return (
        joined.where(redeems | package)  # other lines decide nothing, so they need no sorting
        .withColumn("member_sale", F.max(redeems).over(sale))
        .where(~F.col("member_sale") & package)
        .where(~F.coalesce(F.array_contains("excluded_items", F.col("name")), F.lit(False)))
        .select(*columns)
    )
