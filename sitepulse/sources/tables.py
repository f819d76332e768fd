"""Declared schemas and readers for the raw input tables.

Every table is read with its declared schema, never inferred, so a drifting
file fails loudly instead of silently changing a column type. Each table lives
at ``<root>/<name>.parquet`` (a file or a folder of part files, optionally
partitioned by ``hub_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "hubs": T.StructType(
        [
            T.StructField("hub_id", T.LongType()),
            T.StructField("hub_name", T.StringType()),
            T.StructField("wash_category", T.LongType()),
            T.StructField("package_categories", T.ArrayType(T.LongType())),
            T.StructField("redemption_category", T.LongType()),
            T.StructField("excluded_items", T.ArrayType(T.StringType())),
        ]
    ),
    "sites": T.StructType(
        [
            T.StructField("site_id", T.LongType()),
            T.StructField("hub_id", T.LongType()),
            T.StructField("hub_site", T.IntegerType()),
            T.StructField("address", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("zip", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
    "geography": T.StructType(
        [
            T.StructField("state", T.StringType()),
            T.StructField("state_name", T.StringType()),
            T.StructField("division", T.StringType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    "itemrptcategory": T.StructType(
        [
            T.StructField("hub_id", T.LongType()),
            T.StructField("objid", T.LongType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "item": T.StructType(
        [
            T.StructField("hub_id", T.LongType()),
            T.StructField("objid", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("reportcategory", T.LongType()),
        ]
    ),
    "plantype": T.StructType(
        [
            T.StructField("hub_id", T.LongType()),
            T.StructField("objid", T.LongType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "sale": T.StructType(
        [
            T.StructField("hub_id", T.LongType()),
            T.StructField("site", T.IntegerType()),
            T.StructField("objid", T.LongType()),
            T.StructField("logdate", T.TimestampNTZType()),
            T.StructField("created", T.TimestampNTZType()),
            T.StructField("customercode", T.StringType()),
        ]
    ),
    "saleitems": T.StructType(
        [
            T.StructField("hub_id", T.LongType()),
            T.StructField("site", T.IntegerType()),
            T.StructField("saleid", T.LongType()),
            T.StructField("item", T.LongType()),
            T.StructField("amt", MONEY),
        ]
    ),
    "salepasses": T.StructType(
        [
            T.StructField("hub_id", T.LongType()),
            T.StructField("site", T.IntegerType()),
            T.StructField("saleid", T.LongType()),
            T.StructField("plantype", T.LongType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("amount", MONEY),
        ]
    ),
    "salevehicles": T.StructType(
        [
            T.StructField("hub_id", T.LongType()),
            T.StructField("site", T.IntegerType()),
            T.StructField("saleid", T.LongType()),
            T.StructField("vehicle", T.LongType()),
        ]
    ),
    "weather_daily": T.StructType(
        [
            T.StructField("site_id", T.LongType()),
            T.StructField("station", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("prcp", T.DoubleType()),
            T.StructField("snow", T.DoubleType()),
            T.StructField("snwd", T.DoubleType()),
            T.StructField("tmax", T.DoubleType()),
            T.StructField("tmin", T.DoubleType()),
        ]
    ),
    "indicators": T.StructType(
        [
            T.StructField("indicator", T.StringType()),
            T.StructField("level", T.StringType()),
            T.StructField("area", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "report_documents": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("arrived", T.TimestampNTZType()),
            T.StructField("body", T.StringType()),
        ]
    ),
}

# Point-of-sale fact tables; they are stored partitioned by hub_id.
FACT_TABLES: tuple[str, ...] = ("sale", "saleitems", "salepasses")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables of one data root, restricted to `hubs` if any are given."""

    def __init__(self, spark: SparkSession, root: str, hubs: Sequence[int] = ()):
        self.spark = spark
        self.root = root
        self.hubs_read = list(hubs)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            table = read_table(self.spark, self.root, name)
            return table.where(F.col("hub_id").isin(self.hubs_read)) if self.hubs_read and "hub_id" in table.columns else table
        raise AttributeError(name)
