"""Spark SQL over registered views, with bound parameters.

Intermediate results are registered as temporary views and queried with
`spark.sql(text, args=...)`: values are bound as parameters, never pasted
into the statement text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query_views(
    spark: SparkSession, sql: str, views: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register each DataFrame under its name and run the parameterised statement."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
