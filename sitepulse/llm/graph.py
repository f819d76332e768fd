"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (smallest node reachable) for every node of the links (a, b).

    Each round hangs a node's larger neighbours, then its smaller ones, below
    the smallest of them. Trees become stars after a number of rounds that grows with
    the logarithm of the longest path. A node's neighbours are only ever
    reduced to their minimum, never gathered.
    """
    edges = saved(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.groupBy("node").agg(F.min("up").alias("component")).union(
                edges.select("up", F.col("up").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select("up", "node"))
        lowest = both.groupBy("node").agg(F.min("up").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = both.where("up > node").join(lowest, "node").select(F.col("up").alias("node"), F.col("low").alias("up"))
        large = saved(large.distinct())
        lowest = large.groupBy("node").agg(F.min("up").alias("low"))
        small = large.join(lowest, "node").select(F.col("up").alias("node"), F.col("low").alias("up")).where("node <> up")
        edges = saved(small.union(lowest.select("node", "low")).distinct())
