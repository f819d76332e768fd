"""Vector clusters and exact search against brute force, on vectors made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from sitepulse.llm.clusters import Neighbours, cluster_vectors
from sitepulse.llm.search import Approximation, closest_vectors

ODD = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] + [0.0] * 7), (905, [0.5, 0.5])]


def _table(spark, rows):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<double>, v string, id int")


def _assigned(x, centroids):
    distance = np.square(x[:, None] - centroids[None]).sum(2)
    return distance.argmin(1), distance.min(1)


def test_walk_along_neighbour_lists_finds_the_nearest_centroid():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-3, 4, (40, 3))  # a small grid: many ties and some equal centroids
    x = rng.integers(-5, 6, (3000, 3))
    cluster, distance = Neighbours(centroids.tolist()).nearest(x)
    want = _assigned(x, centroids)
    assert (cluster == want[0]).all() and (distance == want[1]).all()
    assert (Neighbours([[1, 2, 3]]).nearest(x)[0] == 0).all()


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(150, 8)), np.tile(rng.normal(size=(1, 8)), (70, 1)), np.zeros((5, 8))])
    ids = [*range(200), *range(175, 200)]  # the last rows repeat earlier ids
    found, centroids = cluster_vectors(_table(spark, [*zip(ids, x.tolist()), *ODD]).repartition(7), k=6, scale=16, dimensions=8)
    whole = np.floor(16 * x).astype(int)
    want = whole[sorted(range(len(ids)), key=lambda i: (sha256(f"1:{ids[i]}".encode()).hexdigest(), whole[i].tolist()))[:6]]
    for _ in range(3):
        cluster, _ = _assigned(whole, want)
        want = np.array([whole[cluster == c].sum(0) // max((cluster == c).sum(), 1) if (cluster == c).any() else want[c] for c in range(6)])
    assert centroids == want.tolist()
    assert sorted(map(tuple, found.collect())) == sorted(zip(ids, *(a.tolist() for a in _assigned(whole, want))))


def test_clusters_of_few_or_no_vectors(spark):
    found, centroids = cluster_vectors(_table(spark, [(1, [1.0] * 8), (2, [2.0] * 8)]), dimensions=8)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    found, centroids = cluster_vectors(_table(spark, ODD[:5]), dimensions=8)
    assert (found.collect(), centroids) == ([], [])


def test_reading_in_order_of_bounds_finds_all_best():
    rng = np.random.default_rng(5)
    for spread in (3, 300, 1 << 23):
        x = rng.integers(-spread, spread, (2000, 16))
        near, above = Approximation(x).scan(x[:20])
        for i in range(20):
            places, scores = Approximation(x).best(x[i], near[i], above[i], 4)
            exact = x @ x[i]
            assert set(places) == set(np.flatnonzero(exact >= np.sort(exact)[-4])) and (scores == exact[places]).all()


def test_closest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(size=(120, 8)), np.tile(rng.normal(size=(1, 8)), (80, 1)), np.zeros((4, 8))])
    rows = [*zip(range(len(x)), x.tolist())]
    table = _table(spark, [*rows, *rows[:30], *ODD])  # some rows twice
    got = closest_vectors(table.repartition(7), F.col("vec_id") % 5 == 0, k=3, block_rows=50)
    score = np.floor(256 * x).astype(int) @ np.floor(256 * x).astype(int).T
    want = []
    for q in range(0, len(x), 5):
        best = [i for i in np.lexsort((np.arange(len(x)), -score[q])) if i != q][:3]
        want += [(q, rank, int(i), int(score[q, i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_closest_vectors_of_few_or_no_vectors(spark):
    one = _table(spark, [(5, [1.0] * 8), *ODD])
    assert closest_vectors(one, F.col("vec_id") > 0).collect() == []
    assert closest_vectors(one.limit(0), F.col("vec_id") > 0).collect() == []
