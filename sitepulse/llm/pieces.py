"""Encode texts as pieces of a SentencePiece vocabulary, and decode them.

A text's spaces become the marker U+2581, with one more in front. Of all ways to
cut it into pieces, Viterbi finds the one with the highest sum of log scores. Pieces are
looked up in a double-array trie over bytes, from all positions of many words at once.
A character that no piece covers is written as its bytes.

No piece holds a marker after another sign, so words are encoded apart. A worker keeps the pieces
of words that it has met, up to a fixed number.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.llm.words import _BASE, _INVERSE, _power, mix, texts

MARKER = "▁"
_MARK = np.frombuffer(MARKER.encode(), np.uint8)
_RAW = mix(np.arange(1, 257, dtype=np.uint64))
MOST_WORDS = 300_000
BLOCK = 1 << 18


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Scores as log probabilities. Whole numbers are merge ranks, whose frequencies are taken to follow Zipf's law."""
    if (scores == np.round(scores)).all():
        weight = 1 / (1 - scores)
        return np.log(weight / weight.sum())
    return scores


@dataclass
class Vocabulary:
    """Double-array trie (`base`, `check`, `piece` by state), log scores, and the bytes of each piece."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    unknown: float
    byte: np.ndarray
    data: np.ndarray
    start: np.ndarray
    longest: int
    stamp: int

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        if any(MARKER in x.lstrip(MARKER) for x in names.values()):
            raise ValueError("A piece spans two words")
        score = np.zeros(n)
        score[plain] = log_scores(np.array([model.get_score(i) for i in plain]))
        byte = np.full(256, model.unk_id())
        for i in range(n):
            if model.is_byte(i):
                byte[int(model.id_to_piece(i)[3:-1], 16)] = i
        if (byte == model.unk_id()).any():
            raise ValueError("The vocabulary has no pieces for single bytes")
        text = {i: names[i].replace(MARKER, " ").encode() for i in plain}
        text |= {int(i): bytes([b]) for b, i in enumerate(byte)}
        data = [text.get(i, b"") for i in range(n)]
        return cls(*_trie({names[i].encode(): i for i in plain}), score, score[plain].min() - 10, byte,
                   np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), max(len(names[i].encode()) for i in plain),
                   hash((path, os.path.getsize(path))))


def _trie(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State 0 is the root; byte b leads from state s to t = base[s] + b + 1 if check[t] = s."""
    children: dict[bytes, list[int]] = {b"": []}
    for word in words:
        for k in range(len(word)):
            if word[: k + 1] not in children:
                children[word[: k + 1]] = []
                children[word[:k]].append(word[k])
    size = 257 * sum(len(x) > 1 for x in children.values()) + len(children) + 1024
    base, check, piece = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
    free = np.ones(size, bool)
    free[0] = False
    state, low, high = {b"": 0}, 1, 1  # only children fill gaps; others go near the end
    for prefix in children:
        s, follow = state[prefix], np.array(children[prefix], np.int64) + 1
        piece[s] = words.get(prefix, -1)
        if not len(follow):
            continue
        if len(follow) == 1:
            low = max(low, int(follow[0]))
            while not free[low]:
                low += 1
            at = low - int(follow[0])
        else:
            at = max(high - 256, 0)
            while not free[at + follow].all():
                at += 1
            high = max(high, at + int(follow.max()))
        base[s], check[at + follow], free[at + follow] = at, s, False
        for b in children[prefix]:
            state[prefix + bytes([b])] = at + b + 1
    used = max(state.values()) + 258
    return base[:used], check[:used], piece[:used]


def _take(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start[i] .. start[i] + length[i] - 1 for all i in turn."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _best_cuts(v: Vocabulary, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the words data[first[i]:first[i + 1]] and how many each word has."""
    n = len(data)
    size = np.diff(first)
    place = np.arange(n) - np.repeat(first[:-1], size)
    left = np.repeat(size, size) - place
    lead = (data & 0xC0) != 0x80
    width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
    edges = []
    at, state = np.flatnonzero(lead), np.zeros(int(lead.sum()), np.int64)
    single = np.zeros(n, bool)
    for k in range(v.longest):
        inside = left[at] > k
        at, state = at[inside], state[inside]
        to = v.base[state] + data[at + k] + 1
        good = v.check[to] == state
        at, state = at[good], to[good]
        end = v.piece[state] >= 0
        edges.append((at[end], np.full(int(end.sum()), k + 1), v.piece[state[end]]))
        single[at[end][width[at[end]] == k + 1]] = True
        if not len(at):
            break
    lone = np.flatnonzero(lead & ~single)
    edges.append((lone, width[lone], np.full(len(lone), -1)))
    begin, length, piece = (np.concatenate(x) for x in zip(*edges))
    step = place[begin] * (v.longest + 5) + length
    order = np.argsort(step.astype(np.uint16) if len(step) and step.max() < 1 << 16 else step, kind="stable")
    begin, length, piece = begin[order], length[order], piece[order]
    gain = np.where(piece >= 0, v.score[piece], v.unknown)
    best, source = np.full(n + len(first), -np.inf), np.full(n + len(first), -1)
    shift = np.repeat(np.arange(len(size)), size)
    best[first[:-1] + np.arange(len(size))] = 0
    group = np.flatnonzero(np.concatenate([[True], (np.diff(place[begin]) > 0) | (np.diff(length) > 0), [True]])) if len(begin) else []
    for a, b in zip(group[:-1], group[1:]):
        x = begin[a:b] + shift[begin[a:b]]
        value, y = best[x] + gain[a:b], x + length[a]
        better = value > best[y]
        best[y[better]], source[y[better]] = value[better], np.arange(a, b)[better]
    word = np.flatnonzero(size)
    here = first[1:][word] + word
    found_word, found_edge = [], []
    while len(word):
        edge = source[here]
        found_word.append(word)
        found_edge.append(edge)
        here = here - length[edge]
        more = here > first[word] + word
        word, here = word[more], here[more]
    if not found_word:
        return np.empty(0, np.int64), np.zeros(len(size), np.int64)
    word, edge = np.concatenate(found_word[::-1]), np.concatenate(found_edge[::-1])
    order = np.argsort(word, kind="stable")
    word, edge = word[order], edge[order]
    raw = piece[edge] < 0
    times = np.where(raw, length[edge], 1)
    out = np.repeat(piece[edge], times)
    out[np.repeat(raw, times)] = v.byte[data[_take(begin[edge[raw]], length[edge[raw]])]]
    return out, np.bincount(np.repeat(word, times), minlength=len(size))


def _encode_words(v: Vocabulary, data: np.ndarray, a: np.ndarray, b: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the words data[a[i]:b[i]], with a marker in front of those that open a text."""
    raw = data[_take(a, b - a)]
    space = raw == 0x20
    times = np.where(space, 3, 1)
    first = np.concatenate([[0], np.cumsum(times)])[np.concatenate([[0], np.cumsum(b - a)])]
    marked = np.repeat(raw, times)
    marked[np.repeat(space, times)] = np.tile(_MARK, int(space.sum()))
    marked = np.insert(marked, np.repeat(first[:-1][opening], 3), np.tile(_MARK, int(opening.sum())))
    return _best_cuts(v, marked, first + 3 * np.concatenate([[0], np.cumsum(opening)]))


class _Known:
    """Pieces of words met so far: those of the word with key keys[i] are ids[start[i]:start[i] + count[i]]."""

    def __init__(self) -> None:
        self.keys, self.ids = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.start = self.count = np.empty(0, np.int64)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.append(self.keys, np.uint64(0))[at] != keys if len(self.keys) else np.ones(len(keys), bool)

    def add(self, keys: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        start = np.cumsum(count) - count + len(self.ids)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.start, self.count = np.insert(self.start, at, start), np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])


_known: dict[int, _Known] = {}


def encode_texts(v: Vocabulary, column: pa.Array) -> pa.Array:
    """A list of piece ids per text; null for a null, empty for an empty text."""
    lists, counts = [], []
    for part in texts(column, BLOCK):
        data, offsets = part.data, part.offsets
        n = len(data)
        space, line = data == 0x20, data == 0x0A
        cut = np.zeros(n + 1, bool)
        cut[1:n] = (space[1:] & ~space[:-1]) | (line[1:] != line[:-1])
        full = np.diff(offsets) > 0
        cut[offsets[:-1][full]] = True
        start = np.flatnonzero(cut[:n])
        end = np.append(start[1:], n)[: len(start)]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_RAW[data] * _power(_BASE, n))])
        opening = np.zeros(n + 1, bool)
        opening[offsets[:-1][full]] = True
        key = mix((total[end] - total[start]) * _power(_INVERSE, n + 1)[start] + opening[start].astype(np.uint64))
        if v.stamp not in _known or len(_known[v.stamp].keys) > MOST_WORDS:
            _known[v.stamp] = _Known()
        known = _known[v.stamp]
        new = np.flatnonzero(known.missing(key))
        distinct, one = np.unique(key[new], return_index=True)
        if len(one):
            one = new[one]
            known.add(distinct, *_encode_words(v, data, start[one], end[one], opening[start[one]]))
        which = np.searchsorted(known.keys, key)
        count = known.count[which]
        lists.append(known.ids[_take(known.start[which], count)])
        sums = np.concatenate([[0], np.cumsum(count)])
        counts.append(np.diff(sums[np.searchsorted(start, offsets)]))
    ends = np.cumsum([0, *(np.concatenate(counts) if counts else [])]).astype(np.int32)
    flat = np.concatenate(lists) if lists else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pc.is_null(column))


def decode_lists(v: Vocabulary, column: pa.Array) -> pa.Array:
    """The text of each list of piece ids; bytes that form no character become U+FFFD."""
    count = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ends, out, first = np.cumsum(count), [], 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - count[first] + BLOCK, "right")))
        ids = column.slice(first, last - first).flatten().to_numpy(zero_copy_only=False)
        size = v.start[ids + 1] - v.start[ids]
        data = v.data[_take(v.start[ids], size)].tobytes()
        at = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(count[first:last])])].tolist()
        out.append(pa.array([data[a + (data[a : a + 1] == b" ") : b].decode(errors="replace") for a, b in zip(at[:-1], at[1:])], pa.string()))
        first = last
    return pc.if_else(column.is_valid(), pa.concat_arrays(out), None) if out else pa.array([], pa.string())


@cache
def _vocabulary(path: str | None) -> Vocabulary:
    return Vocabulary.load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode(text: Column, path: str | None = None) -> Column:
    """Piece ids of each text. The vocabulary is read from `path`, by default a file in the folder TOKENIZER_DIR.

    Decoding gives the text back, but for a marker U+2581 in the text itself, which becomes a space.
    """
    v = _vocabulary(path)
    return F.arrow_udf(lambda column: encode_texts(v, column), "array<int>")(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The texts that lists of piece ids stand for."""
    v = _vocabulary(path)
    return F.arrow_udf(lambda column: decode_lists(v, column), "string")(ids)
