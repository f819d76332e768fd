"""Daily washes of every site, kept current while sales and their lines arrive as two streams.

A line can arrive long before or after its sale, so both sides are stored without a limit on lateness. Each
batch joins its new sales with all lines so far, and its new lines with all earlier sales. What these
joins find is counted per site, day and item and added to the counts of the batches before;
so a late row corrects the day it belongs to, and no day is ever counted anew.

The sides are stored by hub and range of sale ids. Ids rise with time at each site, so rows of a batch mostly meet in few of these.
Item categories are looked up when the result is read, on counts and not on lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.operators.sales import dated_sales
from sitepulse.plans.common import work_dir
from sitepulse.sources.tables import SCHEMAS, Tables, table_path
from sitepulse.streaming.store import BatchStore, StoredTable

SALE = ("hub_id", "site", "sale_id")
IDS_PER_RANGE = 1 << 20


def _total(counts: DataFrame) -> DataFrame:
    sums = counts.groupBy("hub_id", "site", "date", "item").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    return sums.withColumn("amount", F.col("amount").cast("decimal(28,2)"))


TABLES = {
    "sales": StoredTable("site int, sale_id bigint, date date, hub_id bigint, ids bigint", ("hub_id", "ids")),
    "lines": StoredTable("site int, sale_id bigint, item bigint, amt decimal(18,2), hub_id bigint, ids bigint", ("hub_id", "ids")),
    "counts": StoredTable("hub_id bigint, site int, date date, item bigint, lines bigint, amount decimal(28,2)", (), _total),
}


def add_sales(store: BatchStore, sale: DataFrame, saleitems: DataFrame, batch: int, since: date = date(2021, 1, 1)) -> None:
    """Add the sales and lines of one batch. Repeated rows count each time, like in a join of the whole tables."""
    ids = F.floor(F.col("sale_id") / IDS_PER_RANGE).alias("ids")
    sale = dated_sales(sale, since).select("hub_id", "site", F.col("objid").alias("sale_id"), F.to_date("logdate").alias("date"))
    lines = saleitems.where("item is not null").select("hub_id", "site", F.col("saleid").alias("sale_id"), "item", "amt")

    def write(entry: str) -> None:
        old_sales, old_lines = store.read("sales"), store.read("lines")
        new_sales = store.write("sales", entry, sale.select("*", ids))
        new_lines = store.write("lines", entry, lines.select("*", ids))
        key = [*SALE, "ids"]
        met = new_sales.join(old_lines.union(new_lines), key).unionByName(old_sales.join(new_lines, key))
        counts = met.groupBy("hub_id", "site", "date", "item").agg(F.count("*").alias("lines"), F.sum("amt").alias("amount"))
        store.write("counts", entry, counts)

    store.add(batch, write)


def start_volume_stream(
    spark: SparkSession, sales: str, lines: str, out: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Add all files of sales and sale lines that have arrived in two folders since the last run, then stop."""
    store = BatchStore(spark, out, TABLES)

    def arriving(name: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).select(F.struct("*").alias(name))

    def add(batch: DataFrame, number: int) -> None:
        add_sales(store, *(batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in ("sale", "saleitems")), number)

    both = arriving("sale", sales).unionByName(arriving("saleitems", lines), allowMissingColumns=True)
    return both.writeStream.foreachBatch(add).option("checkpointLocation", store.progress).trigger(availableNow=True).start()


def daily_volume(spark: SparkSession, out: str, item: DataFrame, sites: DataFrame, hubs: DataFrame) -> DataFrame:
    """Washes, member washes and revenue per site and day, from everything that has arrived."""
    counts = _total(BatchStore(spark, out, TABLES).read("counts"))
    rows = (
        counts.join(item.select("hub_id", F.col("objid").alias("item"), "reportcategory"), ["hub_id", "item"])
        .join(sites.select("hub_id", F.col("hub_site").alias("site")), ["hub_id", "site"])
        .join(hubs.select("hub_id", "wash_category", "redemption_category", "package_categories"), "hub_id")
    )
    is_wash = F.coalesce(F.col("reportcategory") == F.col("wash_category"), F.lit(False))
    is_member = F.coalesce(F.col("reportcategory") == F.col("redemption_category"), F.lit(False))
    is_package = F.coalesce(F.array_contains("package_categories", F.col("reportcategory")), F.lit(False))
    lines = lambda kind: F.sum(F.when(kind, F.col("lines")).otherwise(0))
    return rows.where(is_wash | is_member | is_package).groupBy("hub_id", F.col("site").alias("hub_site"), "date").agg(
        lines(is_wash).alias("washes"), lines(is_member).alias("member_washes"), F.sum("amount").cast("decimal(28,2)").alias("retail_revenue")
    )


def stream_daily_volume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each site's daily washes, member washes and revenue, kept current as sales arrive, late entries included."""
    dest, t = f"{work_dir(spark, root, out)}/daily_volume", Tables(spark, root)
    # As a pattern, a stream's path may also be a single file.
    start_volume_stream(spark, *(f"{table_path(root, name)}*" for name in ("sale", "saleitems")), dest).awaitTermination()
    return daily_volume(spark, dest, t.item, t.sites, t.hubs)


# Reference SQL (DuckDB).
STREAM_DAILY_VOLUME_SQL = """
SELECT s.hub_id, s.site AS hub_site, CAST(s.logdate AS DATE) AS date,
       COUNT(*) FILTER (WHERE i.reportcategory = h.wash_category) AS washes,
       COUNT(*) FILTER (WHERE i.reportcategory = h.redemption_category) AS member_washes,
       SUM(l.amt) AS retail_revenue
FROM sale s
JOIN saleitems l ON l.hub_id = s.hub_id AND l.site = s.site AND l.saleid = s.objid
JOIN item i ON i.hub_id = s.hub_id AND i.objid = l.item
JOIN sites st ON st.hub_id = s.hub_id AND st.hub_site = s.site
JOIN hubs h ON h.hub_id = s.hub_id
WHERE s.logdate >= DATE '2021-01-01'
  AND (i.reportcategory = h.wash_category OR i.reportcategory = h.redemption_category
       OR list_contains(h.package_categories, i.reportcategory))
GROUP BY ALL"""
