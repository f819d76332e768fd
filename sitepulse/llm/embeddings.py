"""Near duplicates among vectors, by cosine similarity of all pairs.

Equal vectors are one class. The classes are dealt into blocks, and each pair of
blocks is one task that multiplies two tiles of vectors quantised to 8 bits. The length
of each vector's quantisation error is known, which bounds how far a product can be off.
Only pairs whose bounds leave the answer open are computed again in double precision. A
task returns link counts and a spanning forest of its links, so its result grows with its
rows and not with their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.graph import components
from sitepulse.llm.storage import saved

BLOCK_ROWS = 4096
_STRIPE = 1024


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scale, and the length of what they leave out."""
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(np.square(x - codes * scale[:, None]).sum(1))


def tile_links(x: np.ndarray, y: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of x and y with a cosine of at least `threshold`; with `same`, each pair within x once."""
    x = x / np.sqrt(np.square(x).sum(1))[:, None]
    y = x if same else y / np.sqrt(np.square(y).sum(1))[:, None]
    a, sa, ea = _quantised(x)
    b, sb, eb = (a, sa, ea) if same else _quantised(y)
    # Products of 8-bit codes are whole numbers that 32-bit floats hold exactly up to 1,000 dimensions.
    kind = np.float32 if x.shape[1] <= 1000 else np.float64
    right = b.astype(kind).T
    left_out, right_out = [], []
    for k in range(0, len(a), _STRIPE):
        near = (a[k : k + _STRIPE].astype(kind) @ right) * sa[k : k + _STRIPE, None].astype(kind) * sb.astype(kind)
        most = ea[k : k + _STRIPE].max() + eb.max()
        i, j = np.nonzero(near >= threshold - most - 3 * ea.max() * eb.max() - 1e-5)
        value = near[i, j].astype(float)
        i += k
        if same:
            i, j, value = i[i < j], j[i < j], value[i < j]
        off = ea[i] + eb[j] + 3 * ea[i] * eb[j] + 1e-5
        sure = value - off >= threshold
        open_ = np.flatnonzero(~sure & (value + off >= threshold))
        for part in np.array_split(open_, len(open_) // 100_000 + 1):
            sure[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= threshold
        left_out.append(i[sure])
        right_out.append(j[sure])
    return np.concatenate(left_out), np.concatenate(right_out)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that the links i-j connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vectors(
    vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Per vector: id, n_links (other vectors linked directly), component_id (smallest id reachable) and kept.

    Vectors that are null, empty or zero or hold a null or a number that isn't finite link with
    nothing, as do vectors of different lengths.
    """
    v = F.col("v")
    good = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = saved(rows.select("id", F.when(F.coalesce(good, F.lit(False)), F.xxhash64("v")).alias("node"), "v"))
    classes = saved(
        rows.where("node is not null").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("copies"), F.min("id").alias("own"))
    )
    blocks = max(1, math.ceil(classes.count() / block_rows))
    block = F.pmod(F.hash("node"), F.lit(blocks))
    tiles = classes.select("node", "v", "copies", block.alias("block")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = tiles.select("node", "v", "copies", "block", (F.least("block", "other") * blocks + F.greatest("block", "other")).alias("tile"))

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = table["node"].to_numpy()
        copies, block, out = table["copies"].to_numpy(), table["block"].to_numpy(), []
        size = table["v"].combine_chunks().value_lengths().to_numpy()
        for d in np.unique(size):
            of = np.flatnonzero(size == d)
            x = table["v"].combine_chunks().take(pa.array(of)).flatten().to_numpy().reshape(-1, d)
            first = block[of] == block[of].min()
            a, b = of[first], of[~first]
            if len(b) == 0 and table["tile"][0].as_py() % (blocks + 1):
                continue
            i, j = tile_links(x[first], x[~first], threshold, len(b) == 0)
            i, j = a[i], (a if len(b) == 0 else b)[j]
            n = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
            root, linked = _roots(len(node), i, j), np.flatnonzero(n)
            out.append(pa.table({"node": node[linked], "up": node[root[linked]], "n": n[linked].astype(np.int64)}))
        empty = pa.table({"node": pa.array([], pa.int64()), "up": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        return pa.concat_tables([empty, *out])

    found = saved(tiles.groupBy("tile").applyInArrow(links, "node bigint, up bigint, n bigint"))
    part = components(found.select(F.col("node").alias("a"), F.col("up").alias("b")))
    part = classes.drop("v").join(part, "node", "left").join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
    part = saved(part.withColumn("component", F.coalesce("component", "node")))
    named = part.groupBy("component").agg(F.min("own").alias("component_id"))
    part = part.join(named, "component").select("node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.drop("v").join(part, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
