"""Similarity join on word shingles, against all pairs compared by brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from sitepulse.llm import jaccard
from sitepulse.llm.jaccard import jaccard_components


def expected(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"W{i}é" for i in range(400)]
    rows = [None, "", " \t\n", "one", "ONE", "one two", "a b c d", "A b\nc d", "a b c d e f g h", "a b c d e f g h i"]
    passage = rng.choices(vocabulary, k=60)
    for size in (8, 9, 10, 13, 20, 40, 66, 90, 150, 400, 2000):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            rows.append(" ".join(base))
            for edits in (1, 1, 2, 4):
                other = list(base)
                for _ in range(max(1, size * edits // 80)):
                    other[rng.randrange(len(other))] = rng.choice(vocabulary)
                rows.append("  ".join(other[: len(other) - rng.randrange(3)]))
            rows.append(" ".join(base[: size // 2] + passage))
    rows += ["same text of more than five words here"] * 50
    rng.shuffle(rows)
    rows = [(i - 7, text) for i, text in enumerate(rows)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, size int, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs.repartition(5)).collect()}
    assert got == expected(rows)


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_very_long_near_copies_share_enough_segments():
    rng = np.random.default_rng(1)
    one = np.unique(rng.integers(0, 1 << 63, 7_000_000, dtype=np.uint64) * np.uint64(2))
    other = np.unique(np.concatenate([one[len(one) // 9 :], one[: len(one) // 99] + np.uint64(1)]))
    assert 10 * len(np.intersect1d(one, other)) > 8 * len(np.union1d(one, other))
    band = int(np.searchsorted(jaccard.TOP, len(one)))
    segments = int(jaccard.SEGMENTS[band])
    keys = [jaccard._keys(x) for x in (one, other)]
    keys = [k[k & np.uint64(63) == band] for k in keys]
    assert segments > 1 << 20 and len(np.unique(keys[0])) == segments
    assert len(np.intersect1d(*keys)) >= segments - (len(one) + len(other)) // 9


def test_sets_that_are_almost_similar_enough_do_not_meet_in_every_segment(spark, monkeypatch):
    base, rows = [f"w{i}" for i in range(400)], []
    for i in range(16):  # any two have 348 of 444 word runs in common
        words = list(base)
        for k in range(8 + 24 * i, 32 + 24 * i, 8):
            words[k : k + 4] = [f"x{k}_{j}" for j in range(4)]
        rows.append((i, " ".join(words)))
    rows += [(100 + i, text + " end") for i, text in rows]
    met, meetings = [], jaccard._meetings

    def counted(segments):
        found = meetings(segments)
        met.append((found.count(), found.distinct().count()))
        return found

    monkeypatch.setattr(jaccard, "_meetings", counted)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()} == expected(rows)
    (times, pairs), = met
    assert pairs > 50 and times < 8 * pairs
