"""Credentials in text: fixed patterns, and a linear-chain random field that finds more.

The field labels each token as the beginning or inside of a secret, or outside of one.
It sees the token's shape, the words and signs beside it and how many tokens with digits the text
has, but not the patterns. It learns from the values that the patterns find in a
bounded sample, and from the same places with random values of other alphabets and lengths. In half of all places the words are hidden, so the field must tell a secret by its shape and the
signs around it, and recognises secrets behind names that no pattern lists. Words that it never learned count as hidden ones.
Tokens that are outside whatever their neighbours are need no decoding; Viterbi runs over what is left. A
learned secret has 12 characters at least, a digit and a letter among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.chain import Chain
from sitepulse.llm.words import Texts, Words, find_words, texts

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_NAMES = (b"passw", b"secret", b"token", b"api")

_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100), *b"+/_-"]] = True
_HEX = np.zeros(256, bool)
_HEX[[*b"0123456789abcdef"]] = True
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(0x30, 0x3A)]] = 1
_KIND[[*range(0x41, 0x5B)]] = 2
_KIND[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = 4
_KIND[[*b"+/_-"]] = 8

#: Alphabets of the values that are made up for training, and what stands between a name and its value.
_ALPHABETS = [
    np.frombuffer(x, np.uint8)
    for x in (
        b"0123456789abcdef",
        b"0123456789abcdefghijklmnopqrstuvwxyz",
        b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-",
    )
]

_SIGNS = (b": ", b"=", b" = ", b" => ", b"='", b': "', b" ")

_WORD_ROWS = 1 << 14
N_ROWS = 1024 + 3 * _WORD_ROWS
#: The rows of hidden words, for the columns from the fifth on.
_HIDDEN = 1024 + _WORD_ROWS * np.arange(3)
_REACH = 8


def pattern_spans(part: Texts) -> Iterator[tuple[int, int, int, int]]:
    """Text number, kind, begin and end (bytes within the text) of what the patterns find."""
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = _HEX[part.data]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(part.data))]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    begins[edges], ends[edges] = inside[edges + 1], inside[edges]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    long = end - begin >= 32
    for a, b in zip(begin[long].tolist(), end[long].tolist()):
        i = int(np.searchsorted(part.offsets, a, "right")) - 1
        yield i, 2, a - int(part.offsets[i]), b - int(part.offsets[i])
    data = part.data.tobytes()
    lower = data.lower()
    named = any(x in lower for x in _NAMES)
    for i, (a, b) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())):
        if named and any(lower.find(x, a, b) >= 0 for x in _NAMES):
            for m in ASSIGN.finditer(data[a:b]):
                if len(m[2]) >= 8:
                    yield i, 0, m.start(), m.end()
        if data.find(b"AKIA", a, b) >= 0:
            for m in ACCESS.finditer(data[a:b]):
                if len(m[0]) >= 16:
                    yield i, 1, m.start(), m.end()


def _features(part: Texts, words: Words) -> np.ndarray:
    """Rows of the weight table for each token, one column per feature."""
    n = len(words.key)
    size = np.minimum(np.log2(words.end - words.start + 1) * 2, 15).astype(np.int64)
    kinds = _KIND[part.data]
    sums = [np.concatenate([[0], np.cumsum(kinds == k)]) for k in (1, 2, 4, 8)]
    digits, upper, lower, sign = (s[words.end] - s[words.start] for s in sums)
    shape = size * 16 + (digits > 0) + 2 * (upper > 1) + 4 * (lower > 0) + 8 * (sign > 0)
    change = np.concatenate([[0], np.cumsum(kinds[1:] != kinds[:-1]), [0]])
    changes = np.minimum(change[np.maximum(words.end - 1, 0)] - change[words.start], 15)
    share = (8 * digits) // np.maximum(words.end - words.start, 1)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(len(count)), count)
    busy = np.bincount(owner, digits > 0, len(count)) / np.maximum(count, 1)
    before = np.full(n, 255, np.uint8)
    before[words.start > 0] = part.data[words.start[words.start > 0] - 1]
    beside = (words.key >> np.uint64(50)).astype(np.int64)
    last, following = np.roll(beside, 1), np.roll(beside, -1)
    last[words.first[:-1][count > 0]] = 0
    following[words.first[1:][count > 0] - 1] = 0
    return np.column_stack([
        shape, 256 + share * 16 + changes, 512 + before.astype(np.int64), 768 + np.minimum(busy[owner] * 16, 15).astype(np.int64),
        1024 + last, 1024 + _WORD_ROWS + following, 1024 + 2 * _WORD_ROWS + beside,
    ]) if n else np.empty((0, 7), np.int64)


def _values(part: Texts) -> list[tuple[int, int]]:
    """Begin and end of every secret that the patterns find; of an assignment only the value."""
    found = []
    for i, kind, a, b in pattern_spans(part):
        a, b = a + int(part.offsets[i]), b + int(part.offsets[i])
        found.append((b - len(ASSIGN.match(part.data[a:b].tobytes())[2]) if kind == 0 else a, b))
    return sorted(found)


def _with_other_values(part: Texts, values: list[tuple[int, int]]) -> Iterator[tuple[Texts, list[tuple[int, int]]]]:
    """Each text that holds any of the values, with random ones of other alphabets and lengths in their place, and other signs before them."""
    owner = np.searchsorted(part.offsets, [a for a, _ in values], "right") - 1
    for i in np.unique(owner):
        at, end = part.offsets[i : i + 2].tolist()
        draw = np.random.default_rng(int(part.data[at:end].sum()))
        pieces, new, size = [], [], 0
        for a, b in (values[k] for k in np.flatnonzero(owner == i)):
            if a < at:
                continue
            signs = next((a - k for k in range(a, at, -1) if part.data[k - 1] not in b" =:\"'"), 0)
            sign = np.frombuffer(_SIGNS[draw.integers(len(_SIGNS))], np.uint8)
            value = draw.choice(_ALPHABETS[draw.integers(len(_ALPHABETS))], draw.integers(12, 48))
            pieces += [part.data[at : a - signs], sign, value]
            size += a - signs - at + len(sign) + len(value)
            new.append((size - len(value), size))
            at = b
        data = np.concatenate([*pieces, part.data[at:end]])
        yield Texts(0, data, np.array([0, len(data)])), new


def _labels(words: Words, values: list[tuple[int, int]]) -> np.ndarray:
    """0 outside, 1 begin, 2 inside."""
    out = np.zeros(len(words.key), np.int64)
    for a, b in values:
        x, y = np.searchsorted(words.end, a, "right"), np.searchsorted(words.start, b)
        out[x:y] = np.where(out[x:y] == 0, 2, out[x:y])
        if x < y and (x == 0 or out[x - 1] == 0 or out[x] != 2):
            out[x] = 1
    return out


def fit_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000, windows: int = 10_000) -> Chain:
    """Learn from about `sample` documents, chosen by the hash of their id, and at most `windows` places in them.

    The places are chosen by the hash of their words, so every run learns the same. They hold secrets, other tokens with
    digits and ordinary text.
    """
    part_of = min(1.0, sample / max(docs.count(), 1))
    kinds = pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ((part, _values(part)) for part in texts(batch.column(0)))
            for part, values in (x for one in found for x in (one, *_with_other_values(*one))):
                words = find_words(part, _TOKEN)
                rows, labels = _features(part, words).astype(np.int32), _labels(words, values).astype(np.int32)
                ends = np.searchsorted(words.first, np.arange(len(labels)), "right")
                digits = np.concatenate([[0], np.cumsum(_KIND[part.data] == 1)])
                numbered = (digits[words.end] > digits[words.start]) & (labels == 0) & (words.key % np.uint64(8) == 0)
                out = []
                for c in np.flatnonzero((labels == 1) | numbered | (words.key % np.uint64(997) == 0)).tolist():
                    a, b = max(c - _REACH, words.first[ends[c] - 1]), min(c + _REACH, words.first[ends[c]])
                    draw = int(words.key[a:b].sum(dtype=np.uint64) >> np.uint64(1))
                    place = rows[a:b].copy()
                    if draw % 2:
                        place[:, 4:] = _HIDDEN
                    out.append((draw, place.ravel(), labels[a:b]))
                if out:  # part by part, so that a task never holds many places
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["draw", "rows", "labels"])

    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < int(part_of * (1 << 20)) + 1)
    found = chosen.select(text_col).mapInArrow(places, "draw bigint, rows array<int>, labels array<int>")
    found = found.dropDuplicates(["draw"]).orderBy("draw").limit(windows).toPandas()
    if not len(found):
        return Chain(np.zeros((N_ROWS, 3), np.float32), np.zeros((3, 3)))
    length = found["labels"].map(len).to_numpy()
    rows, labels = np.concatenate(found["rows"].to_numpy()).astype(np.int64), np.concatenate(found["labels"].to_numpy())
    owner = np.repeat(np.arange(len(labels)), len(rows) // max(len(labels), 1))
    return Chain.fit(rows, owner, labels.astype(np.int64), length, N_ROWS, 3, steps=200)


def _learned_spans(part: Texts, model: Chain) -> Iterator[tuple[int, int, int, int]]:
    words = find_words(part, _TOKEN)
    rows = _features(part, words)
    if not len(rows):
        return
    unknown = ~model.weights[rows[:, 4:]].any(2)
    rows[:, 4:][unknown] = np.broadcast_to(_HIDDEN, unknown.shape)[unknown]
    score = model.weights[rows].sum(1)
    sway = 2 * (model.moves.max() - model.moves.min())
    open_ = score[:, 0] - score[:, 1:].max(1) <= sway
    near = open_.copy()
    near[1:] |= open_[:-1]
    near[:-1] |= open_[1:]
    at = np.flatnonzero(near)
    if not len(at):
        return
    owner = np.searchsorted(words.first, at, "right") - 1
    cut = np.concatenate([[0], np.flatnonzero((np.diff(at) > 1) | (np.diff(owner) > 0)) + 1, [len(at)]])
    label = model.best(score[at].astype(float), np.diff(cut))
    marked = np.flatnonzero(label)
    new = (label[marked] == 1) | ~np.isin(marked - 1, marked) | np.isin(marked, cut)
    for group in np.split(marked, np.flatnonzero(new)[1:]) if len(marked) else []:
        kinds = _KIND[part.data[words.start[at[group[0]]] : words.end[at[group[-1]]]]]
        if len(kinds) < 12 or not (kinds == 1).any() or not (kinds & 6).any():
            continue
        i, base = int(owner[group[0]]), int(part.offsets[owner[group[0]]])
        yield i, 3, int(words.start[at[group[0]]]) - base, int(words.end[at[group[-1]]]) - base


def spans(part: Texts, model: Chain) -> dict[int, list[tuple[int, int, int]]]:
    """Per text with any: (begin, kind, end) in bytes by begin and kind; learned ones only where no pattern matches."""
    found: dict[int, list] = {}
    for i, kind, a, b in pattern_spans(part):
        found.setdefault(i, []).append((a, kind, b))
    for i, kind, a, b in _learned_spans(part, model):
        if all(b <= x or a >= y for x, k, y in found.get(i, ()) if k < 3):
            found.setdefault(i, []).append((a, kind, b))
    return {i: sorted(x) for i, x in found.items()}


def find_credentials(text: Column, model: Chain) -> Column:
    """Array of (kind, start, end) in code points, end exclusive, by start and kind; empty for a null."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(column: pa.Array) -> pa.Array:
        out: list[list] = [[] for _ in range(len(column))]
        for part in texts(column):
            for i, rows in spans(part, model).items():
                data = part.data[part.offsets[i] : part.offsets[i + 1]]
                place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                out[part.first + i] = [{"kind": KINDS[k], "start": int(place[a]), "end": int(place[b])} for a, k, b in rows]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def mask_credentials(text: Column, model: Chain, mask: str = "[secret]") -> Column:
    """The text with every found span replaced by `mask`; a null stays null."""

    @F.arrow_udf("string")
    def masked(column: pa.Array) -> pa.Array:
        out = column.to_pylist()
        for part in texts(column):
            for i, rows in spans(part, model).items():
                data, at, new = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes(), 0, []
                for a, _, b in rows:
                    if a >= at:
                        new += [data[at:a], mask.encode()]
                    at = max(at, b)
                out[part.first + i] = b"".join([*new, data[at:]]).decode()
        return pa.array(out, pa.string())

    return masked(text)
