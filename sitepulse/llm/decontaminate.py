"""Find and remove passages of benchmark items in documents.

The items' words go into a generalised suffix automaton. A document's words
are streamed through it, which gives the length of the longest item passage that ends
at each word. Wherever it reaches the window length, the window's words are marked.

The items are taken in blocks of bounded size, one automaton each, so neither the
driver nor a task ever holds more than one block's automaton at a time per step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.words import ALPHANUMERIC, Texts, Words, find_words, mix, texts

BLOCK_WORDS = 100_000
_STEP = np.uint64(0x9FB21C651E98DF25)
_TABLE_BITS = 20


class Passages:
    """Generalised suffix automaton over the words of some items.

    `next`, `link` and `length` are the automaton's states. `windows` names, for the
    state of each window, the items that hold it; `whole` does so for items shorter than
    a window, with their length. `above` is the nearest state with such an item on the way to the root.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[tuple[str, list[int]]] = []

    def _clone(self, state: int, word: int) -> int:
        """Part the shorter strings off the state that `word` leads to, so that they end right after `state`."""
        old, new = self.next[state][word], len(self.next)
        self.next.append(dict(self.next[old]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[old])
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            there = self.next[last][word]
            return there if self.length[there] == self.length[last] + 1 else self._clone(last, word)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.next[last][word]
            self.link[new] = there if self.length[there] == self.length[last] + 1 else self._clone(last, word)
        return new

    def add(self, item: str, words: list[int]) -> None:
        state = 0
        for word in words:
            state = self._extend(state, word)
        self.items.append((item, words))

    def close(self) -> None:
        """Attach the items to their windows and prepare the filter on short word runs."""
        self.windows: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for item, words in self.items:
            short = len(words) < self.window
            for at, state, length in self.follow(words):
                if length >= self.window:
                    self.windows.setdefault(self._suffix(state, self.window), set()).add(item)
                elif short and at == len(words) - 1:
                    self.whole.setdefault(state, []).append((length, item))
        self.above = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.above[state] = state if state in self.whole else self.above[self.link[state]]
        self.shortest = min((min(len(words), self.window) for _, words in self.items), default=self.window)
        self.run = min(self.shortest, 3)
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        for _, words in self.items:
            self.known[self.slots(np.array(words, np.uint64))] = True
        self.items = []

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Places in `known` of all runs of `run` words."""
        n = max(len(keys) - self.run + 1, 0)
        out = keys[:n].copy()
        for i in range(1, self.run):
            out = out * _STEP + keys[i : i + n]
        return (mix(out) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _suffix(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word, the state and length of the longest passage that ends there."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield at, state, length

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Marked word ranges with the items that hold them."""
        for at, state, length in self.follow(words):
            if length >= self.window:
                yield at + 1 - self.window, at + 1, self.windows[self._suffix(state, self.window)]
            above = self.above[state]
            while above:
                for size, item in self.whole[above]:
                    if size <= length:
                        yield at + 1 - size, at + 1, {item}
                above = self.above[self.link[above]]

    def search(self, words: Words) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Texts with a hit: number, marked ranges of word numbers within the text, items."""
        count = np.diff(words.first)
        text = np.repeat(np.arange(len(count)), count)
        at = np.flatnonzero(self.known[self.slots(words.key)])
        at = at[text[at] == text[at + self.run - 1]]
        if not len(at):
            return
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
        first, last = at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [len(at) - 1]])] + self.run
        long = last - first >= self.shortest
        found: dict[int, tuple[list, set]] = {}
        for a, b in zip(first[long].tolist(), last[long].tolist()):
            begin = a - int(words.first[text[a]])
            for x, y, items in self.hits(words.key[a:b].tolist()):
                ranges, names = found.setdefault(int(text[a]), ([], set()))
                ranges.append((begin + x, begin + y))
                names |= items
        for i, (ranges, names) in found.items():
            yield i, ranges, names


def _blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Passages]:
    """Automata that together hold all items."""
    block, n = Passages(window), 0
    for item, text in items.select(F.col(id_col).cast("string"), text_col).dropna().toLocalIterator():
        words = find_words(next(texts(pa.array([text]))), ALPHANUMERIC).key.tolist()
        if not words:
            continue
        if n and n + len(words) > BLOCK_WORDS:
            block.close()
            yield block
            block, n = Passages(window), 0
        block.add(item, words)
        n += len(words)
    block.close()
    yield block


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _without(part: Texts, words: Words, i: int, ranges: list[list[int]]) -> str:
    """Text i without the marked words and what stands between them."""
    at, out = int(part.offsets[i]), []
    for a, b in ranges:
        out.append(part.data[at : words.start[words.first[i] + a]].tobytes())
        at = int(words.end[words.first[i] + b - 1])
    return b"".join([*out, part.data[at : part.offsets[i + 1]].tobytes()]).decode()


def passages(
    docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", item_id: str = "item_id",
    item_text: str = "text", clean: bool = True,
) -> DataFrame:
    """All rows of `docs` as columns row (the other columns), text, n_words, n_hit, items and ranges.

    A window is `window` consecutive words of an item, or a whole shorter item. Words
    are runs of letters and digits (everything outside ASCII counts as a letter), with A-Z as
    a-z. `ranges` holds the marked word numbers as [begin, end) pairs; with `clean`, `text` comes back
    without them. A null text has no words and stays null. Items without words match nothing.
    """
    context = docs.sparkSession.sparkContext
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    df = docs.select(
        F.struct(*rest, F.lit(0).alias("_")).alias("row"), F.col(text_col).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"),
        F.array().cast("array<array<int>>").alias("ranges"),
    )
    automata = [context.broadcast(block) for block in _blocks(items, item_id, item_text, window)]
    for k, automaton in enumerate(automata):

        def mark(batches: Iterator[pa.RecordBatch], automaton=automaton, last=k == len(automata) - 1) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column("text")
                n_words, found, new = [], {}, {}
                if k:
                    earlier = pc.list_value_length(batch.column("ranges")).to_numpy(zero_copy_only=False)
                    for i in np.flatnonzero(earlier):
                        found[int(i)] = (batch.column("ranges")[i].as_py(), set(batch.column("items")[i].as_py()))
                for part in texts(column):
                    words = find_words(part, ALPHANUMERIC)
                    n_words.append(np.diff(words.first))
                    for i, ranges, names in automaton.value.search(words):
                        old, had = found.get(part.first + i, ([], set()))
                        found[part.first + i] = (_merged([*map(tuple, old), *ranges]), had | names)
                    if last and clean:
                        for i in range(len(part.offsets) - 1):
                            if part.first + i in found:
                                new[part.first + i] = _without(part, words, i, found[part.first + i][0])
                if new:
                    mask = np.zeros(len(column), bool)
                    mask[list(new)] = True
                    column = pc.replace_with_mask(column, pa.array(mask), pa.array([new[i] for i in sorted(new)], column.type))
                hit = np.zeros(len(column), np.int64)
                for i, (ranges, _) in found.items():
                    hit[i] = sum(b - a for a, b in ranges)
                none = ([], ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"), column, pa.array(np.concatenate([[], *n_words]).astype(np.int64)), pa.array(hit),
                        pa.array([sorted(found.get(i, none)[1]) for i in range(len(column))], pa.list_(pa.string())),
                        pa.array([found.get(i, none)[0] for i in range(len(column))], pa.list_(pa.list_(pa.int32()))),
                    ],
                    ["row", "text", "n_words", "n_hit", "items", "ranges"],
                )

        df = df.mapInArrow(mark, df.schema)
    return df


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5, text_col: str = "text") -> DataFrame:
    """`docs` without the passages of `items`, and without documents of which they make up more than the share `most`."""
    found = passages(docs, items, window, text_col).where(F.col("n_hit") <= most * F.col("n_words"))
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
