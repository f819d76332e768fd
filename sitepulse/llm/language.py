"""Language of words and documents by a linear-chain conditional random field.

Each word is a token with its letter trigrams, its first and last letters and itself (the
lexicon) as hashed features. The chain's learned transitions say how rarely writers switch, so a
word that could be from several languages follows its neighbours. Forward-backward gives each
word's probabilities; a document gets the language with most of them.

Training text is switched on purpose: passages of labelled documents in different
languages are put one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.chain import Chain
from sitepulse.llm.words import LOWER, Texts, Words, find_words, mix, texts

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_BITS = 16
N_ROWS = 5 << _BITS
_PIECE, _PASSAGE = 64, 16
#: Parts into which ids are hashed to choose documents.
_FINE = 1 << 40


def _features(part: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and the word each belongs to."""
    data = np.concatenate([LOWER[part.data], np.zeros(3, np.uint8)]).astype(np.uint64)
    three = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    slot = lambda x, k: (mix(x + np.uint64(k << 40)) >> np.uint64(64 - _BITS)).astype(np.int64) + (k << _BITS)
    size = words.end - words.start
    n = np.maximum(size - 2, 0)
    ends = np.cumsum(n)
    inner = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start - ends + n, n)
    tail = three[np.maximum(words.end - 2, 0)] >> np.uint64(8)
    every = np.arange(len(size))
    return (
        np.concatenate([slot(three[inner], 0), slot(three[words.start], 1), slot(tail, 2), slot(three[np.maximum(words.end - 3, 0)], 3), slot(words.key, 4)]),
        np.concatenate([np.repeat(every, n), every, every, every, every]),
    )


@dataclass
class Languages:
    """The fitted chain and the names of its labels."""

    chain: Chain
    names: list[str]

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text: number of the language, or -1 without any letter, and the mean probability of its words."""
        label, score = np.full(len(column), -1), np.zeros(len(column))
        for part in texts(column):
            words = find_words(part, _LETTER)
            count = np.diff(words.first)
            if not len(words.key):
                continue
            emission = self.chain.emissions(*_features(part, words), len(words.key))
            pieces = -(-count // _PIECE)
            length = np.full(pieces.sum(), _PIECE)
            length[np.cumsum(pieces)[count > 0] - 1] = (count[count > 0] - 1) % _PIECE + 1
            each = self.chain.marginals(emission, length)
            total = np.add.reduceat(each, words.first[:-1][count > 0])
            at = np.flatnonzero(count) + part.first
            label[at], score[at] = total.argmax(1), total.max(1) / count[count > 0]
            foreign = np.add.reduceat((part.data < 0x80) & _LETTER[part.data], part.offsets[:-1][count > 0]) == 0
            for i in at[foreign]:
                if not any(c.isalpha() for c in column[int(i)].as_py()):
                    label[i], score[i] = -1, 0.0
        return label, np.clip(score, 0, 1)


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 20_000, passages: int = 6_000
) -> Languages:
    """Learn from about `sample` labelled documents, chosen by the hash of their id, and at most `passages` different passages from all over them.

    Every language gives the same share of both, or all it has. Passages of rare languages are repeated, so that none is
    taken for a frequent one, and copies of a text count once.
    """
    docs = docs.where(F.col(lang_col).isNotNull()).withColumn(lang_col, F.col(lang_col).cast("string"))
    counts = dict(sorted(map(tuple, docs.groupBy(lang_col).count().collect())))
    names, each = list(counts), passages // max(len(counts), 1) + 1
    limits = [F.lit(x) for name, n in counts.items() for x in (name, int(min(1.0, sample / len(counts) / n) * _FINE) + 1)]
    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(_FINE)) < F.create_map(*limits)[F.col(lang_col)]) if counts else docs

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part in texts(batch.column(0)):
                words = find_words(part, _LETTER)
                rows, owner = _features(part, words)
                order = np.argsort(owner, kind="stable")
                rows, begin = rows[order], np.searchsorted(owner[order], np.arange(len(words.key) + 1))
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    step = max(_PASSAGE, (b - a) // 2)
                    for x in range(a, b, step):
                        y = min(x + _PASSAGE, b)
                        out.append((rows[begin[x] : begin[y]].tolist(), np.diff(begin[x : y + 1]).tolist(), batch.column(1)[part.first + i].as_py()))
            kinds = (pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], ["rows", "sizes", "lang"])

    found = chosen.select(text_col, lang_col).mapInArrow(cut, "rows array<int>, sizes array<int>, lang string")
    order = F.xxhash64("rows").alias("order")
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "rows"))
    found = found.select("*", order).dropDuplicates(["lang", "rows"]).withColumn("place", first).where(F.col("place") <= each)
    found = found.orderBy("order", "lang", "rows").toPandas()
    if found.empty:
        return Languages(Chain(np.zeros((N_ROWS, max(len(names), 1)), np.float32), np.zeros((max(len(names), 1),) * 2)), names or ["und"])
    number = found["lang"].map(found["lang"].value_counts()).to_numpy()
    found = found.loc[np.random.default_rng(0).permutation(np.repeat(found.index, number.max() // number))]
    length = found["sizes"].map(len).to_numpy()
    labels = np.repeat([names.index(x) for x in found["lang"]], length)
    rows, sizes = np.concatenate(found["rows"].to_numpy()).astype(np.int64), np.concatenate(found["sizes"].to_numpy())
    joined = np.add.reduceat(length, np.arange(0, len(length), _PIECE // _PASSAGE))
    return Languages(Chain.fit(rows, np.repeat(np.arange(len(sizes)), sizes), labels, joined, N_ROWS, len(names), steps=30), names)


def language(text: Column, model: Languages) -> Column:
    """Struct of lang (`und` for a null or a text without letters) and score from 0 to 1."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        label, score = model.predict(column)
        names = pa.array([*model.names, "und"]).take(pa.array(np.where(label < 0, len(model.names), label)))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    return predict(text)
