"""The Merkle manifest against a tree built in plain Python, on rows made up for the test."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sitepulse.llm.manifest import build_manifest, digest, field, fold, proof_digest


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, i):
    for level in levels[:-1]:
        start = i // 3 * 3
        yield level[start:i], level[i + 1 : start + 3]
        i //= 3


def _manifest(spark, rows):
    table = spark.createDataFrame(rows, "k bigint, source string, text string").repartition(5)
    leaf = digest(field(F.col("k")), field(F.col("source")), field(F.col("text")))
    changed = digest(field(F.col("k")), field(F.col("source")), field(F.concat("text", F.lit("!"))))
    row = F.struct("k", changed.alias("changed"))
    return build_manifest(table.select(F.col("source").alias("group"), F.col("k").alias("key"), leaf.alias("digest"), row.alias("row")))


@pytest.fixture(scope="module")
def rows():
    rows = [(i, "big", f"text {i}") for i in range(7000)]  # more than one block of the tree
    rows += [(i, s, "é" * i) for s, n in (("", 1), ("a", 3), ("b", 4), (None, 10), ("é", 28)) for i in range(n)]
    return rows + [(3, "a", None), (None, "b", ""), (None, None, None), *[(7, "copies", "same")] * 5]


def test_proofs_equal_a_tree_in_plain_python(spark, rows):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for k, source, text in rows:
        groups[source].append(((k is not None, k), _hash(map(part, (k, source, text)))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in sorted(groups[s])]) for s in names}
    top = _tree([trees[s][-1][0] for s in names])
    want = []
    for place, s in enumerate(names):
        for i, leaf in enumerate(trees[s][0]):
            path = [*_siblings(trees[s], i), *_siblings(top, place)]
            want.append((s or "-", i, leaf, trees[s][-1][0], _hash(d for a, b in path for d in (*a, *b))))

    found = _manifest(spark, rows)
    assert found.root == top[-1][0]
    root, changed = fold(F.col("digest"), F.col("path")), fold(F.col("row.changed"), F.col("path"))
    got = found.proofs.select("group", "rank", "digest", "group_top", proof_digest(F.col("path")), root.alias("root"), changed.alias("other"), "row.k")
    got = got.collect()
    assert sorted((r[0] or "-", *r[1:5]) for r in got) == sorted(want)
    assert {r.root for r in got} == {found.root}
    assert sum(r.other == found.root for r in got) == 2  # the two rows without a text can't change
    stored = {r.digest: r.children for r in found.records.collect()}
    assert stored[found.root] == top[-2] and all(_hash(c) == d for d, c in stored.items())


def test_manifest_of_one_row_and_of_none(spark):
    one = _manifest(spark, [(1, "s", "t")])
    row = one.proofs.first()
    assert (row.digest, row.path) == (one.root, []) and one.records.isEmpty()
    none = _manifest(spark, [])
    assert none.root is None and none.proofs.isEmpty()
