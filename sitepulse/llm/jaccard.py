"""Exact similarity join of documents on their sets of word n-grams.

Two sets link when their Jaccard similarity is at least 0.8. Such sets of sizes
n >= s differ in at most (n + s) / 9 elements. The universe of elements is cut by
hash into segments, so that difference is spread over the segments and, by the
pigeonhole principle, many segments must agree:

1. Sets fall into size bands, each with its own number of segments. A set is
   indexed under its own band and looks for partners there and, if it is near
   the band's lower edge, in the band below.
2. In large bands a segment's key is the subset of elements in it. In small bands
   the subsets with one element left out are keys as well, so that segments
   that differ in one element meet too and half as many segments suffice.
3. A set must share at least `need` segments with a partner. It therefore leaves
   out its `need - 1` most crowded shared segments: any partner that is not larger is
   still met in another one. What is left costs least, and a set that shares fewer segments
   has no partner at all.
4. Sets that meet are compared by a parity sketch: for each of 512 places, whether an odd number
   of elements falls there. Two sketches never differ in more places than the sets
   in elements, so a pair whose sketches are too far apart has no link.
5. The remaining pairs are compared exactly.

Equal sets are one class from the start. In a crowded segment the members are
first compared with one of them only, drawn anew for each segment, so that a group of
near copies grows together over its many segments. Then just members of different
components are compared with each other. For these, step 3 is done again with only the segments that
a set shares with other components: as it leaves out as many as before, few or none are left. Only the larger
of two sets looks for the other, and they pass over a segment if they have just met in a less crowded one, so
sets that are almost similar enough do not meet in each of their many common segments. So a group of thousands of near copies costs a
number of comparisons that follows its size, while no link that joins two
components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.graph import components
from sitepulse.llm.idfilter import bit_of, table_of, wanted
from sitepulse.llm.storage import saved
from sitepulse.llm.words import NOT_SPACE, find_words, mix, shingles, texts

#: Sets up to this size also use keys with one element left out.
DELETION_SIZE = 64
_BAND_BITS = 6
#: A set remembers so many of its less crowded segments, in which it may have met a partner already.
_REMEMBERED = 3
#: Columns of 64 places each of a set's parity sketch.
PARITY = [f"parity{i}" for i in range(8)]


def _bands() -> tuple[np.ndarray, np.ndarray]:
    """Largest size and number of segments of each band; the smallest sets that can link to another have 4 elements."""
    top, size = [3], 4
    while len(top) < 1 << _BAND_BITS:
        size = max(size + 2, size * 3 // 2)
        top.append(size - 1)
    top = np.array(top)
    differ = top // 4  # the most by which a set can differ from a partner of this band
    return top, np.where(top <= DELETION_SIZE, differ // 2 + 2, np.maximum(differ + 2, top * 9 // 25))


TOP, SEGMENTS = _bands()
#: Bits that a key needs for its segment's number, above those for the band; the rest is a hash.
_SEGMENT_BITS = np.array([int(m).bit_length() for m in SEGMENTS])


def _keys(values: np.ndarray) -> np.ndarray:
    """Segment keys of one set: under its own band, and under the band below if a partner can be there."""
    size = len(values)
    own = int(np.searchsorted(TOP, size))
    out = []
    for band in (own, own - 1):
        if band < 1 or band < own and 5 * TOP[band] < 4 * size:
            continue
        m = int(SEGMENTS[band])
        segment = ((values >> np.uint64(32)) % np.uint64(m)).astype(np.int64)
        low = np.bincount(segment, (values & np.uint64(0xFFFFFFFF)).astype(float), m).astype(np.uint64)
        high = np.bincount(segment, (values >> np.uint64(32)).astype(float), m).astype(np.uint64)
        total, at = low + (high << np.uint64(32)), np.arange(m)
        if TOP[band] <= DELETION_SIZE:
            total, at = np.concatenate([total, total[segment] - values]), np.concatenate([at, segment])
        place = (at.astype(np.uint64) << np.uint64(_BAND_BITS)) + np.uint64(band)
        key = mix(total + place * np.uint64(0xD6E8FEB86659FD93))
        out.append((key << np.uint64(_SEGMENT_BITS[band] + _BAND_BITS)) + place)
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _sets(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's row number and its distinct n-grams as sorted hashes."""
    for part in texts(column):
        grams, first = shingles(find_words(part, NOT_SPACE), length)
        for i in range(len(first) - 1):
            yield part.first + i, np.unique(grams[first[i] : first[i + 1]])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _batches(rows: Iterator[tuple], most: int = 1 << 18) -> Iterator[list]:
    """Lists of rows (..., array) with a bounded number of array elements."""
    some, n = [], 0
    for row in rows:
        some.append(row)
        n += len(row[-1]) + 8
        if n >= most:
            yield some
            some, n = [], 0
    if some:
        yield some


def _node(sets: list[np.ndarray]) -> pa.Array:
    """64-bit hashes of whole sets."""
    total = np.array([x.sum(dtype=np.uint64) + np.uint64(len(x)) for x in sets], np.uint64)
    return pa.array(mix(total).view(np.int64))


def _digests(docs: DataFrame, length: int) -> DataFrame:
    """Per document (id, text, bit): id, bit, size of its set and the set's hash `node`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _batches(_sets(batch.column(1), length)):
                at, sets = pa.array([i for i, _ in some]), [x for _, x in some]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(2).take(at), pa.array([len(x) for x in sets], pa.int64()), _node(sets)],
                    ["id", "bit", "size", "node"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(digest, f"id {kind}, bit bigint, size bigint, node bigint")


def _arrays(docs: DataFrame, length: int, table: np.ndarray, inside: bool, make: Callable | None = None) -> DataFrame:
    """Columns node, size and `values` (what `make` gives for the set, or the set) of documents in, or not in, the table of bits."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = wanted(batch.column(1).to_numpy(zero_copy_only=False), shared.value)
            for some in _batches(_sets(batch.column(0).filter(hit if inside else pc.invert(hit)), length)):
                sets = [x for _, x in some]
                yield pa.RecordBatch.from_arrays(
                    [_node(sets), pa.array([len(x) for x in sets], pa.int64()), _lists([make(x) for x in sets] if make else sets)],
                    ["node", "size", "values"],
                )

    return docs.select("text", "bit").mapInArrow(arrays, "node bigint, size bigint, values array<bigint>")


def _band_value(values: np.ndarray, band: Column) -> Column:
    return F.element_at(F.array(*[F.lit(int(v)) for v in values]), band.cast("int") + 1)


def _shared_segments(rows: DataFrame, remember: bool = False) -> DataFrame:
    """Keys that at least two of the given sets have, with `kept` where a set must look for partners.

    With `remember`, `before` lists the set's keys that come just before this one from the least crowded on. Where a set
    keeps a key, it keeps these too. It is null in small bands, where a segment has several keys.
    """
    crowd = Window.partitionBy("key")
    rows = rows.withColumn("crowd", F.count("*").over(crowd)).where("crowd > 1")
    band = F.col("key").bitwiseAND((1 << _BAND_BITS) - 1)
    segment = F.shiftrightunsigned("key", _BAND_BITS).bitwiseAND(_band_value((1 << _SEGMENT_BITS) - 1, band))
    rows = saved(rows.withColumns({"band": band, "segment": segment}))
    top = _band_value(TOP, F.col("band"))
    differ = F.floor((F.col("size") + F.least("size", top)) / 9)
    need = _band_value(SEGMENTS, F.col("band")) - F.when(top <= DELETION_SIZE, F.floor(differ / 2)).otherwise(differ)
    of_set = Window.partitionBy("node", "band")
    cost = F.sum("crowd").over(Window.partitionBy("node", "band", "segment"))
    rank = F.dense_rank().over(of_set.orderBy(F.desc("cost"), "segment"))
    rows = rows.repartition("node", "band").withColumn("cost", cost).withColumn("kept", rank >= need)
    if remember:
        last = of_set.orderBy("crowd", F.desc("segment")).rowsBetween(-_REMEMBERED, -1)
        rows = rows.withColumn("before", F.when(top > DELETION_SIZE, F.collect_list("key").over(last)))
    return rows.drop("crowd", "band", "segment", "cost")


def _mixed(rows: DataFrame) -> DataFrame:
    """Rows of the keys that sets of several components have, with the component `main` that most of them are in."""
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    return rows.join(main.where("parts > 1").drop("parts"), "key")


def _too_singular(sets: DataFrame) -> DataFrame:
    """Sets of which over a fifth of the elements are in no other of the given sets: they can link to none of them."""
    alone = sets.select("node", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.first("node").alias("node"), F.count("*").alias("n")
    )
    alone = alone.where("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    return alone.join(sets, "node").where(5 * F.col("alone") > F.size("grams")).select("node")


def _parities(sets: DataFrame) -> DataFrame:
    """Per set (node, grams), its parity sketch."""
    places = 64 * len(PARITY)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            row = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            place = lists.flatten().to_numpy(zero_copy_only=False) & (places - 1)
            odd = np.bincount(row * places + place, minlength=len(lists) * places).astype(np.uint8) & 1
            words = np.packbits(odd).view(np.int64).reshape(-1, len(PARITY))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(w) for w in words.T.copy())], ["node", *PARITY])

    return sets.select("node", "grams").mapInArrow(sketch, "node bigint, " + ", ".join(f"{p} bigint" for p in PARITY))


def _may_link() -> Column:
    """Whether a set and an `other` one can have a similarity of at least 0.8, by their sizes and sketches."""
    apart = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in PARITY), F.lit(0))
    near = 5 * F.least("size", "other_size") >= 4 * F.greatest("size", "other_size")
    return near & (9 * apart <= F.col("size") + F.col("other_size"))


def _meetings(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets of different components that meet in a segment and may link; a pair can come several times."""
    other = rows.select("key", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "component", "main", "before", *PARITY)))
    larger = F.struct("size", "node") > F.struct("other_size", "other_node")
    met = F.coalesce(F.arrays_overlap("before", "other_before"), F.lit(False))
    return (
        rows.where("kept and component <> main").join(other, "key")
        .unionByName(rows.where("kept and component = main").join(other.where("other_component <> other_main"), "key"))
        .where("component <> other_component").where(larger & _may_link() & ~met)
        .select(*_pair("node", "other_node"))
    )


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of at least 0.8."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= 80 * (F.size("left") + F.size("right") - common)).select("a", "b")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5) -> DataFrame:
    """Per document: id, n_shingles and component_id, the smallest id reachable by links.

    A document's set holds its distinct runs of `length` words (words end at ASCII white
    space, A-Z counts as a-z); with fewer words, the whole text is one run. A null text or one
    without words has an empty set, links with nothing and is its own component. Documents with equal
    sets link. Other columns of `docs` are ignored, whatever their names. Repeated ids give
    one row each.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), bit_of(id_col).alias("bit"))
    found = saved(_digests(docs, length))
    same = saved(
        found.where("size > 0").groupBy("node").agg(F.min("id").alias("own"), F.count("*").alias("copies")).where("copies > 1")
    )
    copied = table_of(found.join(same, "node", "left_semi"))
    classes = _arrays(docs, length, copied, False, _keys).union(
        _arrays(docs, length, copied, True, _keys).groupBy("node").agg(F.first("size"), F.first("values"))
    )
    shared = saved(_shared_segments(classes.select(F.explode("values").alias("key"), "node", "size")))
    kept_keys = shared.where("kept").select("key").distinct()
    hub = F.min(F.struct(F.xxhash64("node", "key").alias("draw"), "node")).over(Window.partitionBy("key"))
    rows = saved(shared.join(kept_keys, "key", "left_semi").withColumn("hub", hub["node"]))
    members = saved(rows.select("node").distinct())
    involved = table_of(found.join(members, "node", "left_semi").groupBy("node").agg(F.min_by("bit", "id").alias("bit")))
    sets = _arrays(docs, length, involved, True).join(members, "node", "left_semi")
    sets = saved(sets.groupBy("node").agg(F.first("values").alias("grams")))

    first = saved(_links(rows.where("kept and node <> hub").select(*_pair("node", "hub")).distinct(), sets))
    part = components(first)
    rows = _mixed(rows.join(part, "node", "left").withColumn("component", F.coalesce("component", "node")))
    open_ = saved(rows.select("node", "component").distinct())
    open_ = saved(open_.join(_too_singular(sets.join(open_, "node", "left_semi")), "node", "left_anti"))
    rows = _shared_segments(_mixed(shared.drop("kept").join(open_, "node")), remember=True)
    rows = saved(rows.join(_parities(sets.join(rows, "node", "left_semi")), "node"))
    part = components(first.union(_links(_meetings(rows).distinct(), sets)))
    named = part.join(found.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("component_id"))
    part = part.join(named, "component").select("node", "component_id")
    labels = saved(same.join(part, "node", "full").select("node", F.coalesce("component_id", "own").alias("component_id")))
    return found.select("id", "size", "node").join(labels, "node", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id"),
    )
