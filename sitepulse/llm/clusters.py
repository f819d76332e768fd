"""Clusters of vectors around centroids, with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first. A vector starts at one centroid and
walks down its list. As soon as another centroid is closer, the walk goes on in that one's
list; centroids already compared are skipped. By the triangle inequality no centroid
further from the current one than twice the vector's distance can be closer or
as close, so there the walk ends. All numbers are whole, which makes every
distance, tie and mean exact, however Spark deals out the rows.

A round sends each task's sums per centroid through the shuffle, never the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.storage import saved
from sitepulse.llm.vectors import rectangular, whole_numbers


class Neighbours:
    """Centroids, their squared distances, and for each the list of the others, nearest first."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64)
        self.apart = np.stack([np.square(self.centroids - c).sum(1) for c in self.centroids])
        order = np.argsort(self.apart, axis=1, kind="stable")
        self.lists = np.stack([row[row != i] for i, row in enumerate(order)])
        self.first = int(self.apart.astype(float).sum(1).argmin())  # the most central one

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of x its nearest centroid (ties: the smaller number) and their squared distance."""
        rows = np.arange(len(x))
        now, place = np.full(len(x), self.first), np.zeros(len(x), np.int64)
        best = np.square(x - self.centroids[self.first]).sum(1)
        visited = np.zeros((len(x), len(self.centroids)), bool)
        visited[:, self.first] = True
        while True:
            rows = rows[place[rows] < self.lists.shape[1]]
            other = self.lists[now[rows], place[rows]] if len(rows) else rows
            near = self.apart[now[rows], other] <= 4 * best[rows]
            rows, other = rows[near], other[near]
            if not len(rows):
                return now, best
            place[rows] += 1
            new = ~visited[rows, other]
            row, other = rows[new], other[new]
            visited[row, other] = True
            distance = np.square(x[row] - self.centroids[other]).sum(1)
            closer = (distance < best[row]) | ((distance == best[row]) & (other < now[row]))
            row = row[closer]
            now[row], best[row], place[row] = other[closer], distance[closer], 0


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    return [list(r.v) for r in vectors.select("v", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "v").limit(k).collect()]


def _sums(vectors: DataFrame, centroids: list[list[int]]) -> dict[int, list[int]]:
    """Per non-empty cluster the sum of each component and, last, the number of vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(Neighbours(centroids))
    shape = len(centroids), len(centroids[0]) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for _, x in rectangular(batch.column(0)):
                cluster, _ = shared.value.nearest(x.astype(np.int64))
                for c in np.unique(cluster):
                    mine = x[cluster == c]
                    total[c] += [*mine.sum(0, dtype=np.int64), len(mine)]
        found = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(list(total[found]), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = vectors.select("v").mapInArrow(add, "cluster bigint, sums array<bigint>")
    parts = parts.select("cluster", F.posexplode("sums").alias("place", "part"))
    sums: dict[int, list[int]] = {}
    for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).orderBy("place").collect():
        sums.setdefault(r.cluster, []).append(int(r.total))
    return sums


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, dimensions: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Each vector's id, cluster and squared distance to its centroid, and the final centroids.

    A component x counts as floor(scale * x). The first centroids are the k vectors whose ids come first
    by a hash; with fewer vectors there are fewer clusters, and none for an empty table. Each
    round assigns all vectors and moves every centroid to the rounded down mean of its
    vectors; a centroid without vectors stays. Left out are vectors of another length than `dimensions`, and those
    that `whole_numbers` drops. Repeated rows count each time and give a row each.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(F.size("v") == dimensions)
    rows = saved(whole_numbers(rows, "v", scale))
    centroids = _first_centroids(rows, k, seed)
    kind = rows.schema["id"].dataType.simpleString()
    if not centroids:
        return rows.sparkSession.createDataFrame([], f"`{id_col}` {kind}, cluster int, distance bigint"), []
    for _ in range(rounds):
        for cluster, (*sums, n) in _sums(rows, centroids).items():
            centroids[cluster] = [s // n for s in sums]
    shared = rows.sparkSession.sparkContext.broadcast(Neighbours(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of, x in rectangular(batch.column(1)):
                cluster, distance = shared.value.nearest(x.astype(np.int64))
                columns = [batch.column(0).take(pa.array(of)), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "cluster", "distance"])

    return rows.mapInArrow(assign, f"`{id_col}` {kind}, cluster int, distance bigint"), centroids
