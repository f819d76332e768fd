"""Exact search for the vectors with the highest inner product, by vector approximations.

In a block of vectors each dimension's range is cut into 256 cells, so a vector is approximated
by one byte a dimension. A query scans these bytes first; they bound every
inner product from above and below. It then reads exact vectors in the order of their upper bounds,
and stops once none of the unread can reach the k-th best score.

Queries and vectors are dealt into blocks, and every pair of blocks is one task, which returns
no more than the best few of each query. Equal vectors are one: only the k + 1
smallest of their ids can be in an answer, and equal queries are answered together. So groups of
copies of any size cost no more than one vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.storage import saved
from sitepulse.llm.vectors import rectangular, whole_numbers

BLOCK_ROWS = 1 << 16
_STRIPE = 128


class Approximation:
    """Vectors with one byte per dimension that names a cell of the dimension's range."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.low = x.min(0)
        self.width = (x.max(0) - self.low) // 256 + 1
        self.cells = ((x - self.low) // self.width).astype(np.float32).T.copy()

    def scan(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query, a number for each vector and what to add to all of them to have upper bounds of the scores."""
        factor = queries * self.width
        # What 32-bit floats can be off by at most, after rounding each factor and summing up.
        rounding = (queries.shape[1] + 3) * 2.0**-23 * 255 * np.abs(factor).sum(1)
        top = queries @ self.low + np.maximum(queries, 0) @ (self.width - 1)
        return factor.astype(np.float32) @ self.cells, top + rounding + 1

    def best(self, query: np.ndarray, near: np.ndarray, above: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all vectors that score no less than the k-th best."""
        reach = 2 * k
        while True:
            read = np.argpartition(near, -reach)[-reach:] if reach < len(near) else np.arange(len(near))
            score = self.x[read] @ query
            least = np.partition(score, -k)[-k] if k < len(read) else score.min()
            if len(read) == len(near) or float(near[read].min()) + above < least:
                return read[score >= least], score[score >= least]
            reach *= 4


def _answers(asked: pa.Table, known: pa.Table, k: int) -> pa.Table:
    """The k best ids of one block for each query: higher scores first, then smaller ids."""
    out: list[tuple] = []
    by_length = {x.shape[1]: (of, x) for of, x in rectangular(known["v"].combine_chunks())} if known.num_rows else {}
    ids, query_ids = known["ids"].to_pylist(), asked["query"].to_pylist()
    for rows, queries in rectangular(asked["v"].combine_chunks()) if asked.num_rows else ():
        if queries.shape[1] not in by_length:
            continue
        of, x = by_length[queries.shape[1]]
        block, queries = Approximation(x.astype(np.int64)), queries.astype(np.int64)
        for start in range(0, len(rows), _STRIPE):
            stripe = queries[start : start + _STRIPE]
            near, above = block.scan(stripe)
            for i, query in enumerate(stripe):
                places, scores = block.best(query, near[i], above[i], k)
                found = sorted((-s, vec) for p, s in zip(of[places].tolist(), scores.tolist()) for vec in ids[p])
                out += [(query_ids[rows[start + i]], vec, -s) for s, vec in found[:k]]
    kind = asked.schema.field("query").type
    columns = zip(*out) if out else ([], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (kind, kind, pa.int64()))], ["query", "vec", "score"])


def closest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Per query (rows of `vectors` where `is_query` holds): query_id, rank from 1, vec_id and score of the k best others.

    A component x counts as floor(scale * x). Vectors of different lengths aren't compared, and those that `whole_numbers` drops take no
    part. Of several rows with one id, the one with the greatest vector counts. Ties go to the smaller id. An empty
    table, and one whose only vector is the query, give no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = saved(whole_numbers(rows, "v", scale).groupBy("id").agg(F.max("v").alias("v"), F.bool_or("asked").alias("asked")))
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    known = rows.select("id", "v", place.alias("place")).where(F.col("place") <= k + 1)
    known = saved(known.groupBy("v").agg(F.collect_list("id").alias("ids")))
    queries = rows.where("asked").select("id", "v")
    asked = saved(queries.groupBy("v").agg(F.min("id").alias("query")))

    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    n, n_asked = known.count(), asked.count()
    blocks = max(math.ceil(n / block_rows), min(2 * tasks, math.ceil(n / 1024)), 1)
    query_blocks = max(math.ceil(n_asked / block_rows), 1)
    dealt = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    left = asked.select("query", "v", dealt("v", query_blocks).alias("a"), every(blocks).alias("b"))
    right = known.select("ids", "v", every(query_blocks).alias("a"), dealt("v", blocks).alias("b"))
    kind = rows.schema["id"].dataType.simpleString()
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        lambda x, y: _answers(x, y, k + 1), f"query {kind}, vec {kind}, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec", "score"))).alias("best")
    )
    # A query is among its own best, so one more than k were kept.
    answers = queries.join(asked.join(best, "query").select("v", "best"), "v")
    others = F.slice(F.filter("best", lambda b: b["vec"] != F.col("id")), 1, k)
    answers = answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "found"))
    return answers.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("found.vec").alias("vec_id"), "found.score")
