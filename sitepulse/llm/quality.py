"""Quality of documents by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics: lengths on a logarithmic
scale, shares as angles. Each class is a normal distribution over them; its covariance is
shrunk towards that of all labelled rows. The score compares the two
densities, whose distances use the Cholesky factors computed once when fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.words import NOT_SPACE, find_words, texts

_CLASS = np.full(256, 0)
_CLASS[[*range(0x41, 0x5B)]] = 1
_CLASS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = 2
_CLASS[[*range(0x30, 0x3A)]] = 3
_CLASS[[0x20, *range(0x09, 0x0E)]] = 4
_CLASS[[*b".,;:'\"?()-"]] = 5
N_FEATURES = 12
FEW_WORDS = 50


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; a null counts as an empty text."""
    out = []
    for part in texts(column):
        n = len(part.offsets) - 1
        words = find_words(part, NOT_SPACE)
        size = np.diff(part.offsets)
        text = np.repeat(np.arange(n), size)
        kinds = _CLASS[part.data]
        count = np.bincount(text * 6 + kinds, minlength=6 * n).reshape(n, 6)
        lines = np.bincount(text[part.data == 0x0A], minlength=n) + 1
        n_words = np.diff(words.first)
        owner = np.repeat(np.arange(n), n_words)
        length = words.end - words.start
        same = np.zeros(len(words.key), bool)
        same[1:] = (words.key[1:] == words.key[:-1]) & (owner[1:] == owner[:-1])
        last = part.data[words.end - 1] if len(words.end) else np.empty(0, np.uint8)
        odd_end = _CLASS[last] == 0
        short = length <= 4
        per_word = lambda flag: np.bincount(owner, flag, n) / np.maximum(n_words, 1)
        distinct = np.array([len(np.unique(words.key[a:b])) for a, b in zip(words.first[:-1], words.first[1:])])
        share = lambda x: np.arcsin(np.sqrt(np.clip(x, 0, 1)))
        visible = np.maximum(size - count[:, 4], 1)
        mean = per_word(length)
        out.append(np.column_stack([
            np.log1p(n_words),
            np.log1p(mean),
            np.log1p(np.sqrt(np.maximum(per_word(length.astype(float) ** 2) - mean**2, 0))),
            np.log1p(n_words / lines),
            share(count[:, 0] / visible),
            share(count[:, 1] / visible),
            share(count[:, 3] / visible),
            share(count[:, 5] / visible),
            share(per_word(same)),
            share(per_word(odd_end)),
            share(per_word(short)),
            np.log1p(distinct) / np.maximum(np.log1p(n_words), 0.1),
        ]))
    return np.concatenate(out) if out else np.empty((0, N_FEATURES))


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance and constant term of the log density; log odds of class 1."""

    mean: np.ndarray
    factor: np.ndarray
    constant: np.ndarray
    odds: float

    @classmethod
    def of_moments(cls, count: np.ndarray, total: np.ndarray, square: np.ndarray, shrink: float) -> Discriminant:
        if count.min() == 0:  # nothing to tell apart
            return cls(np.empty((0, N_FEATURES)), np.empty(0), np.empty(0), 500.0 * float(np.sign(count[1] - count[0])))
        mean = total / count[:, None]
        spread = square / count[:, None, None] - mean[:, :, None] * mean[:, None, :]
        pooled = (spread * count[:, None, None]).sum(0) / count.sum()
        floor = np.diag(np.maximum(np.diag(pooled), 1e-4))
        factor, constant = [], []
        for own in spread:
            root = np.linalg.cholesky((1 - shrink) * own + shrink * floor)
            factor.append(np.linalg.inv(root))
            constant.append(-np.log(np.diag(root)).sum())
        return cls(mean, np.array(factor), np.array(constant), float(np.log(count[1] / count[0])))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1. The statistics of a text of few words say little, so they count for less."""
        if not len(self.mean):
            return np.full(len(x), 1 / (1 + np.exp(np.clip(-self.odds, -500, 500))))
        log = [c - np.square((x - m) @ f.T).sum(1) / 2 for m, f, c in zip(self.mean, self.factor, self.constant)]
        n_words = np.expm1(x[:, 0])
        odds = self.odds + (log[1] - log[0]) * n_words / (n_words + FEW_WORDS)
        return 1 / (1 + np.exp(np.clip(-odds, -500, 500)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text", shrink: float = 0.02
) -> Discriminant:
    """Fit on all rows of `docs` with a label 0 or 1; only sums per class reach the driver.

    If all labels are the same, every text gets that label with certainty; without labels, every score is 0.5.
    """

    @F.arrow_udf("array<double>")
    def vector(text: pa.Array) -> pa.Array:
        x = statistics(text)
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * N_FEATURES)
        return pa.ListArray.from_arrays(ends, pa.array(x.ravel()))

    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).alias("label"))
    # The merge join splits the two Python steps into stages, so that a task needs one Python worker only.
    rows = docs.select(F.col(id_col).alias("id"), vector(F.col(text_col)).alias("x")).join(known.hint("merge"), "id")

    def moments(batches):
        total = np.zeros((2, 1 + N_FEATURES + N_FEATURES**2))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, N_FEATURES)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "value"])

    sums = rows.select("x", "label").mapInArrow(moments, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.orderBy("at").toPandas()["value"].to_numpy()
    found = (found if len(found) else np.zeros(2 * (1 + N_FEATURES + N_FEATURES**2))).reshape(2, -1)
    square = found[:, 1 + N_FEATURES :].reshape(2, N_FEATURES, N_FEATURES)
    return Discriminant.of_moments(found[:, 0], found[:, 1 : 1 + N_FEATURES], square, shrink)


def quality_score(text: Column, model: Discriminant) -> Column:
    """Probability that a text is of good quality; a null is scored as an empty text."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(column)))

    return score(text)
