"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

The rows of each group, in order, are the leaves of a tree in which every `FAN_OUT` consecutive
nodes have one parent, whose digest is that of its children's digests. The groups' top
nodes are the leaves of a last tree of the same kind, with the root on top.

The tree is stored as records that lead from a digest to its children's digests. A proof is found by
descent: from the root, the digits of the leaf's rank choose the child to go to at every level,
and the children not chosen are collected. Reversed, they are the path from the leaf to the root.

A block of `LEVELS` levels is built and descended in one step, so a group of any size is spread over
many tasks and needs few rounds, and a row's way through the shuffle doesn't depend on the tree's height.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.storage import saved

FAN_OUT, LEVELS = 3, 7
WIDTH = FAN_OUT**LEVELS
_RECORDS = "array<struct<digest:string,children:array<string>>>"
_PATH = "array<struct<place:int,siblings:array<string>>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' UTF-8 bytes one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value so that no two lists of values look alike: `-` for null, else its number of bytes, a colon and the value."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def _levels(nodes: int) -> int:
    """Levels above that many nodes until one is left."""
    n = 0
    while FAN_OUT**n < nodes:
        n += 1
    return n


def _ranked(nodes: DataFrame) -> DataFrame:
    """Columns group, rank (from 0, by key), total (of the group), digest and row, for nodes (group, key, digest, row).

    Ranks come from a sort by ranges and the number of rows in each range, so no task holds a whole group.
    """
    nodes = saved(nodes.withColumn("copy", F.monotonically_increasing_id()))
    order = ["group", "key", "digest", "copy"]
    placed = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(placed.select("group", "digest", "row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    parts = placed.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    start = F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("first")
    parts = parts.select("group", "part", start.alias("start"), F.sum("n").over(group).alias("total"))
    return placed.join(parts, ["group", "part"]).select("group", (F.col("start") + F.col("at")).alias("rank"), "total", "digest", "row")


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose lists in `column` hold few values together, so that results stay small."""
    for batch in batches:
        part = np.cumsum(batch.column(column).value_lengths().to_numpy(zero_copy_only=False)) // (4 * WIDTH)
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if a < b)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each block (its digests in column 0, its group's number of nodes in column 1) its top and its records."""
    for batch in _parts(batches, "digest"):
        tops, records = [], []
        for digests, total in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            made = {}
            for _ in range(min(_levels(total), LEVELS)):
                runs = [digests[i : i + FAN_OUT] for i in range(0, len(digests), FAN_OUT)]
                digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
                made |= zip(digests, runs)
            tops += digests
            records.append([{"digest": d, "children": c} for d, c in made.items()])
        kind = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string()), pa.array(records, kind)], [*batch.schema.names, "top", "records"])


def _forest(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks of a tree per group, from the leaves up: group, block, total, digests, rows, top and records."""
    layers = []
    while True:
        members = F.sort_array(F.collect_list(F.struct("rank", "digest", "row")))
        blocks = nodes.groupBy("group", "total", F.floor(F.col("rank") / WIDTH).alias("block")).agg(members.alias("members"))
        blocks = blocks.select("members.digest", "total", "group", "block", F.col("members.row").alias("rows"))
        names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
        layers.append(saved(blocks.mapInArrow(_build, f"{names}, top string, records {_RECORDS}")))
        nodes = layers[-1].where(F.col("total") > WIDTH).select(
            "group", F.col("block").alias("rank"), F.ceil(F.col("total") / WIDTH).alias("total"), F.col("top").alias("digest"), F.lit(0).alias("row")
        )
        if nodes.isEmpty():
            return layers


def _tops(layers: list[DataFrame]) -> DataFrame:
    """Each group's top node."""
    tops = [layer.where(F.col("total") <= WIDTH).select("group", "top") for layer in layers]
    return tops[0] if len(tops) == 1 else tops[0].union(_tops(layers[1:]))


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every member of each block (top, digests, total, records, path from the top to the root), its path to the root."""
    for batch in _parts(batches, "digest"):
        rows, places, paths = [], [], []
        for i, (top, digests, total, records, above) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:5]))):
            children = {r["digest"]: r["children"] for r in records}
            for rank in range(len(digests)):
                node, path = top, []
                for level in reversed(range(min(_levels(total), LEVELS))):
                    place, run = rank // FAN_OUT**level % FAN_OUT, children[node]
                    path.append({"place": place, "siblings": run[:place] + run[place + 1 :]})
                    node = run[place]
                paths.append(path[::-1] + above)
                rows.append(i)
                places.append(rank)
        kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))
        take = lambda name: batch.column(name).take(pa.array(rows, pa.int64()))
        flat = lambda name: batch.column(name).flatten()
        rank = pa.array([b * WIDTH + p for b, p in zip(take("block").to_pylist(), places)], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [take("group"), rank, flat("digest"), flat("rows"), take("group_top"), pa.array(paths, kind)],
            ["group", "rank", "digest", "row", "group_top", "path"],
        )


def _paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's path to the root, given that of each group's top (group, group_top, path)."""
    below = None
    for layer in reversed(layers):
        start = layer.where(F.col("total") <= WIDTH).join(above, "group")
        if below is not None:
            more = below.select("group", F.col("rank").alias("block"), "group_top", "path")
            start = start.unionByName(layer.where(F.col("total") > WIDTH).join(more, ["group", "block"]))
        start = start.select("top", "digest", "total", "records", "path", "group", "block", "rows", "group_top")
        row = layer.schema["rows"].dataType.elementType.simpleString()
        below = start.mapInArrow(_descend, f"group string, rank bigint, digest string, row {row}, group_top string, path {_PATH}")
    return below


class Manifest(NamedTuple):
    """`records` leads from every digest to its children's; `proofs` has a row per leaf."""

    root: str | None
    records: DataFrame
    proofs: DataFrame


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of `leaves`: group (string), key (orders the leaves of a group), digest and row (a struct of other columns).

    Groups are ordered by name, null first. A group of one leaf has that leaf on top. Leaves with equal keys are ordered by
    digest, and repeated ones count each time. Without leaves there is no root. `proofs` has group, rank in the group, digest, row, group_top,
    and path: per level from the leaf up, the node's place among its parent's children and the digests of the others.
    """
    named = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))  # null is a group of its own, before all others
    groups = _forest(_ranked(leaves.select(named.alias("group"), "key", "digest", "row")))
    tops = _tops(groups).select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("top").alias("digest"), F.struct("group").alias("row"))
    last = _forest(_ranked(tops))
    root = _tops(last).select(F.col("group"), F.col("top").alias("group_top"), F.array().cast(_PATH).alias("path"))
    above = _paths(last, root).select("row.group", F.col("digest").alias("group_top"), "path")
    proofs = _paths(groups, saved(above)).withColumn("group", F.expr("if(group = '', null, substr(group, 2))"))
    records = [layer.select(F.inline("records")) for layer in [*groups, *last]]
    top = root.first()
    return Manifest(top and top.group_top, _union(records).distinct(), proofs)


def _union(tables: list[DataFrame]) -> DataFrame:
    return tables[0] if len(tables) == 1 else tables[0].union(_union(tables[1:]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda p: p["siblings"])), "").cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""

    def parent(node: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["place"])
        after = F.slice(step["siblings"], step["place"] + 1, F.lit(FAN_OUT))
        return digest(F.array_join(before, ""), node, F.array_join(after, ""))

    return F.aggregate(path, leaf, parent)
