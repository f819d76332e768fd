"""Toxicity of documents by two Kneser-Ney models, of toxic and of ordinary text.

Each word is predicted from the word before it: a pair's probability in a class is its discounted
count there plus a share of the word's own probability in that class. The word's own probability
goes in steps, from its first bytes to longer beginnings to the whole word, so an insult is known in
inflected and rare forms too. What counts in these steps is after how many different words a
beginning occurs, and each step falls back to such counts of both classes together.

A text's log likelihood ratio is thus a sum of terms of its pairs, words and beginnings. They stand by 64-bit hash
in a Spark table that grows with the vocabulary, and texts are joined with it. Only the most frequent terms, a
limited number, are broadcast too and added up where the text is read, so no frequent word burdens the join. A
logistic curve fitted on documents that were not counted turns the sums into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.idfilter import BITS, bit_of, table_of, wanted
from sitepulse.llm.storage import saved
from sitepulse.llm.words import ALPHANUMERIC, LOWER, find_words, mix, texts

#: Bytes of a word that each step knows; a last step knows the whole word.
STEPS = (4, 6, 8)
DISCOUNT = 0.75
#: Log likelihood ratio above which a word counts as strong.
STRONG = 2.0
#: Terms that are broadcast at most; the others are joined.
FREQUENT = 1 << 21
#: Parts into which ids are hashed to choose the rows for the curve.
_FINE = 1 << 40
#: Pairs that a task gathers before it passes their counts on.
_GATHER = 1 << 20
#: Stands for a text's edge, before its first and after its last word.
_EDGE = np.uint64(0x5851F42D4C957F2D)
_BEGINS = [f"begin{k}" for k in STEPS]
_TERMS = ["word", "pair", "strong"]


def _pairs(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per run of texts: each pair's text number, first word, second word and the beginnings of the second.

    With the edges, every word is once the first and once the second of a pair.
    """
    for part in texts(column):
        words = find_words(part, ALPHANUMERIC)
        count = np.diff(words.first)
        text = np.arange(len(count))
        owner, at = np.repeat(text, count + 1), np.arange(len(words.key)) + np.repeat(text, count)
        first, second = np.full((2, len(owner)), _EDGE)
        first[at + 1], second[at] = words.key, words.key
        begin = np.repeat(_EDGE + np.arange(1, len(STEPS) + 1, dtype=np.uint64)[:, None], len(owner), 1)
        data = np.concatenate([LOWER[part.data], np.zeros(max(STEPS), np.uint8)])
        value = np.zeros(len(at), np.uint64)
        for k in range(max(STEPS)):
            value = value << np.uint64(8) | np.where(words.start + k < words.end, data[words.start + k], 0).astype(np.uint64)
            if k + 1 in STEPS:
                begin[STEPS.index(k + 1), at] = mix(mix(value) + np.uint64(k + 1))
        yield owner + part.first, first.view(np.int64), second.view(np.int64), begin.view(np.int64)


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of a pair; `_PAIR_KEY` is the same in SQL."""
    first = first.view(np.uint64)
    return (first << np.uint64(1) | first >> np.uint64(63)).view(np.int64) ^ second


_PAIR_KEY = "(shiftleft(first, 1) | shiftrightunsigned(first, 63)) ^ second"


def _count(rows: DataFrame) -> DataFrame:
    """How often each pair of words occurs in ordinary (n0) and toxic texts (n1); some rows of a word hold its beginnings."""
    names = ["first", "second", "n0", "n1", *_BEGINS]

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        first, second, label, *begin = np.concatenate(held, 1)
        _, one, at = np.unique(_pair_key(first, second), return_index=True, return_inverse=True)
        n1 = np.bincount(at, label).astype(np.int64)
        known = np.ones(len(one), bool)
        known[np.unique(second[one], return_index=True)[1]] = False
        columns = [first[one], second[one], np.bincount(at) - n1, n1]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *[pa.array(b[one], mask=known) for b in begin]], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for owner, first, second, begin in _pairs(batch.column(0)):
                held.append(np.stack([first, second, label[owner], *begin]))
                if sum(x.shape[1] for x in held) > _GATHER:
                    yield summed(held)
                    held = []
        if held:
            yield summed(held)

    counts = rows.select("text", "label").mapInArrow(count, ", ".join(f"{c} bigint" for c in names))
    return counts.groupBy("first", "second").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), *[F.max(b).alias(b) for b in _BEGINS])


def _mixed(c: int, own: str, kinds: str, total: str, below: Column) -> Column:
    """Probability in class c: the discounted share of a count in its total, and what the discount leaves times `below`."""
    n, k, all_ = F.col(f"{own}{c}"), F.col(f"{kinds}{c}"), F.col(f"{total}{c}")
    return F.when(all_ > 0, (F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * k * below) / all_).otherwise(below)


def _strong(ratio: Column) -> Column:
    return F.greatest(ratio - STRONG, F.lit(0.0))


def _terms(pairs: DataFrame) -> DataFrame:
    """Per pair, word and beginning: hash, count, and what it adds to the sums of a text for each time it occurs there."""
    kinds = [F.count_if(F.col(f"n{c}") > 0).alias(f"k{c}") for c in (0, 1)]
    sums = [F.sum(c).alias(c) for c in ("n0", "n1", "n")]
    different = [F.count_if(F.col(f"n{c}") > 0).alias(f"n{c}") for c in (0, 1)]
    begins = [F.max(b).alias(b) for b in _BEGINS]
    levels = [saved(pairs.groupBy(F.col("second").alias("key")).agg(*different, F.sum(F.col("n0") + F.col("n1")).alias("n"), *begins))]
    for i in reversed(range(len(STEPS))):
        levels.append(saved(levels[-1].groupBy(F.col(_BEGINS[i]).alias("key")).agg(*sums, *kinds, *begins[:i])))
    up = levels[-1].agg(*sums, *kinds).select(F.lit(0).cast("bigint").alias("key"), "n0", "n1", "k0", "k1", F.lit(1.0).alias("p0"), F.lit(1.0).alias("p1"))
    ratio, before, terms = F.log(F.col("p1") / F.col("p0")), F.log(F.col("up_p1") / F.col("up_p0")), []
    for i, level in enumerate(reversed(levels)):
        up = up.select(*[F.col(c).alias(f"up_{c}") for c in ("key", "n0", "n1", "k0", "k1", "p0", "p1")])
        level = level.join(up, F.col("up_key") == (F.col(_BEGINS[i - 1]) if i else F.lit(0)))
        both = (F.col("n0") + F.col("n1")) / (F.col("up_n0") + F.col("up_n1"))
        up = level.withColumns({f"p{c}": F.col(f"up_p{c}") * _mixed(c, "n", "up_k", "up_n", both) for c in (0, 1)})
        up = saved(up.withColumns({"word": ratio - before, "pair": F.lit(0.0), "strong": _strong(ratio) - _strong(before)}))
        terms.append(up.select("key", "n", *_TERMS))
    words = up.select(F.col("key").alias("second"), "p0", "p1")
    after = pairs.groupBy("first").agg(F.sum("n0").alias("t0"), F.sum("n1").alias("t1"), *kinds)
    left = [F.when(F.col(f"t{c}") > 0, DISCOUNT * F.col(f"k{c}") / F.col(f"t{c}")).otherwise(1.0) for c in (0, 1)]
    after = saved(after.withColumn("rest", F.log(left[1] / left[0])))
    # What a word leaves to pairs that were not seen counts for each pair that it begins, so it is a term of the word.
    terms.append(after.select(F.col("first").alias("key"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("word"), F.col("rest").alias("pair"), F.lit(0.0).alias("strong")))
    single = reduce(DataFrame.unionByName, terms).groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", *_TERMS)])
    known = pairs.select("first", "second", "n0", "n1").join(words, "second").join(after, "first")
    gain = F.log(_mixed(1, "n", "k", "t", F.col("p1")) / _mixed(0, "n", "k", "t", F.col("p0"))) - F.col("rest")
    known = known.select(
        F.expr(_PAIR_KEY).alias("key"), (F.col("n0") + F.col("n1")).alias("n"),
        F.lit(0.0).alias("word"), (gain - ratio).alias("pair"), F.lit(0.0).alias("strong"),
    )
    return saved(single.unionByName(known).select("key", "n", *[F.col(c).cast("float").alias(c) for c in _TERMS]))


@dataclass
class Toxicity:
    """Broadcast terms (hashes in order, and values), the table of the others with a filter on their hashes, and the curve."""

    frequent: Broadcast
    rare: DataFrame
    filter: Broadcast
    curve: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> Toxicity:
        size = F.floor(F.log2(F.greatest("n", F.lit(1))))
        least, total = 64, 0
        for at, n in sorted(map(tuple, terms.groupBy(size).count().collect()), reverse=True):
            total += n
            if total > FREQUENT:
                break
            least = at
        often, rare = terms.where(size >= least).drop("n").toArrow().sort_by("key"), terms.where(size < least).drop("n")
        last = np.iinfo(np.int64).max
        frequent = np.append(often["key"].to_numpy(), last), np.stack([np.append(often[c].to_numpy(), np.float32(0)) for c in _TERMS])
        context = terms.sparkSession.sparkContext
        table = table_of(rare.select(F.col("key").bitwiseAND((1 << BITS) - 1).alias("bit")))
        return cls(context.broadcast(frequent), rare, context.broadcast(table), np.zeros(7))

    def summary(self, docs: DataFrame, keep: str, text_col: str) -> DataFrame:
        """Per row: column `keep` and x, the sums of the terms of words, pairs and strong words in relation to the number of words."""
        frequent, table = self.frequent, self.filter
        own = ["n", *[f"own_{c}" for c in _TERMS]]
        names = ["row", "keep", "key", "times", *own]

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, values = frequent.value
            for batch in batches:
                row, kept, column = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
                sums = np.zeros((len(own), len(row)))
                for owner, first, second, begin in _pairs(column):
                    sums[0] += np.bincount(owner, minlength=len(row))
                    key, at = np.unique(np.concatenate([_pair_key(first, second), second, *begin]), return_inverse=True)
                    owner, place = np.tile(owner, 2 + len(begin)), np.searchsorted(keys, key)
                    found = keys[place] == key
                    for k, value in enumerate(values):
                        sums[k + 1] += np.bincount(owner, np.where(found, value[place], 0)[at], len(row))
                    left = (~found & wanted(key & ((1 << BITS) - 1), table.value).to_numpy(zero_copy_only=False))[at]
                    one, times = np.unique(owner[left] * len(key) + at[left], return_counts=True)
                    none = [pa.array(np.zeros(len(one)))] * len(own)
                    columns = [pa.array(row[one // len(key)]), pa.nulls(len(one), kept.type), pa.array(key[one % len(key)]), pa.array(times)]
                    yield pa.RecordBatch.from_arrays([*columns, *none], names)
                # These rows look for no term; their keys only spread them evenly.
                spread = mix(row.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(row), kept, pa.array(spread), pa.array(np.zeros(len(row), np.int64)), *map(pa.array, sums)], names)

        schema = f"row bigint, keep {docs.schema[keep].dataType.simpleString()}, key bigint, times bigint, " + ", ".join(f"{c} double" for c in own)
        found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(keep), F.col(text_col)).mapInArrow(look_up, schema)
        terms = [F.sum(F.col(f"own_{c}") + F.coalesce(F.col("times") * F.col(c), F.lit(0.0))).alias(c) for c in _TERMS]
        found = found.join(self.rare, "key", "left").groupBy("row").agg(F.first("keep", ignorenulls=True).alias(keep), F.sum("n").alias("n"), *terms)
        n, word, pair, strong = F.col("n"), F.col("word"), F.col("pair"), F.greatest("strong", F.lit(0.0))
        x = [F.lit(1.0), word / n, word / F.sqrt(n), strong / F.sqrt(n), F.sqrt(strong / n), pair / n, pair / F.sqrt(n)]
        return found.select(keep, F.array(*x).alias("x"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text", curve_rows: int = 20_000
) -> Toxicity:
    """Count all rows of `docs` with a label 0 or 1, but for a fifth of each label's rows, on which the curve is fitted.

    Of each label about half of `curve_rows` rows are kept for the curve at most. They count there for all rows of
    their label, so the scores follow how frequent toxic texts are.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("bigint").alias("label"))
    share = {r["label"]: min(0.2, curve_rows / 2 / r["count"]) for r in known.groupBy("label").count().collect()}
    limit = F.when(F.col("label") == 1, int(share.get(1, 0) * _FINE)).otherwise(int(share.get(0, 0) * _FINE))
    curve = F.pmod(F.xxhash64("id"), F.lit(_FINE)) < limit

    def labelled(ids: DataFrame) -> DataFrame:
        table = docs.sparkSession.sparkContext.broadcast(table_of(ids.select(bit_of("id").alias("bit"))))

        @F.arrow_udf("boolean")
        def maybe(bit: pa.Array) -> pa.Array:
            return wanted(bit.to_numpy(zero_copy_only=False), table.value)

        rows = docs.where(maybe(bit_of(id_col))).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        return rows.join(ids.hint("merge"), "id")

    model = Toxicity.of(_terms(saved(_count(labelled(known.where(~curve))))))
    held = model.summary(labelled(known.where(curve)), "label", "text").toPandas()
    if held["label"].nunique() == 2:
        x, y = np.stack(held["x"].to_numpy()), held["label"].to_numpy()
        weight = np.where(y == 1, 1 / share[1], 1 / share[0])
        weight /= weight.mean()
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ model.curve, -30, 30)))
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
            model.curve = model.curve + np.linalg.solve(bend, x.T @ (weight * (y - p)) - 0.01 * model.curve)
    else:
        model.curve = np.array([-2.0, 1, 0.5, 0.5, 0.5, 0, 0])
    return model


def toxicity_scores(docs: DataFrame, model: Toxicity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id and the probability that its text is toxic; a null is scored as an empty text."""
    total = reduce(Column.__add__, [F.col("x")[i] * float(w) for i, w in enumerate(model.curve)])
    return model.summary(docs, id_col, text_col).select(id_col, (1 / (1 + F.exp(-total))).alias("score"))
