"""Shards of near equal size through a fixed number of virtual slots.

Every record hashes into one of thousands of slots for good. A small versioned table says
which shard holds which slot. Rebalancing edits that table: it moves or swaps as few
slots as it can, and all other records stay where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.storage import saved

N_SLOTS = 4096


def rebalanced(slots: pd.DataFrame, n_shards: int, tolerance: float = 0.001) -> pd.DataFrame:
    """The next version of a slot map (virtual_slot, bytes, shard) whose shards differ by little in bytes.

    Slots of shards that no longer exist move first. Then the fullest and the emptiest shard
    exchange what brings them closest, until they differ by less than
    `tolerance` of the mean or nothing helps.
    """
    size, shard = slots["bytes"].to_numpy(np.int64), slots["shard"].to_numpy(np.int64).copy()
    load = np.bincount(shard[shard < n_shards], size[shard < n_shards], n_shards).astype(np.int64)
    for i in sorted(np.flatnonzero(shard >= n_shards), key=lambda i: -size[i]):
        shard[i] = load.argmin()
        load[shard[i]] += size[i]
    for _ in range(4 * len(size)):
        full, empty = int(load.argmax()), int(load.argmin())
        gap = load[full] - load[empty]
        if gap <= tolerance * load.mean():
            break
        here, there = np.flatnonzero(shard == full), np.flatnonzero(shard == empty)
        there = there[np.argsort(size[there], kind="stable")]
        back = np.concatenate([[0], size[there]])
        at = np.clip(np.searchsorted(back, size[here] - gap / 2), 0, len(back) - 1)
        left = np.abs(gap - 2 * (size[here] - back[at]))
        best = int(left.argmin())
        if left[best] >= gap:
            break
        shard[here[best]] = empty
        if at[best]:
            shard[there[at[best] - 1]] = full
        change = size[here[best]] - back[at[best]]
        load[full] -= change
        load[empty] += change
    return slots.assign(shard=shard, version=slots["version"] + 1)


def shard_documents(
    docs: DataFrame, n_shards: int = 16, n_slots: int = N_SLOTS, id_col: str = "doc_id", text_col: str = "text",
    before: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rows with their shard, and the slot map used (version, virtual_slot, shard, bytes, n).

    size: UTF-8 bytes of the text (null: none) plus 1. slot: the row's place in its shard,
    without gaps from 0. `before` is an earlier map to edit; without one, slots are dealt in turn.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    rows = saved(rows.withColumn("virtual_slot", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(n_slots)).cast("int")))
    found = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).toPandas()
    slots = pd.DataFrame({"virtual_slot": np.arange(n_slots)}).merge(found, how="left", on="virtual_slot").fillna(0)
    if before is None:
        slots = slots.assign(shard=slots["virtual_slot"] % n_shards, version=0)
    else:
        last = before.where(F.col("version") == before.agg(F.max("version")).first()[0])
        slots = slots.merge(last.select("virtual_slot", "shard", "version").toPandas(), on="virtual_slot")
    slots = rebalanced(slots, n_shards)
    slots["first"] = slots.groupby("shard")["n"].cumsum() - slots["n"]
    slots = saved(docs.sparkSession.createDataFrame(slots.astype("int64")))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32"))
    placed = rows.withColumn("place", place).join(F.broadcast(slots.select("virtual_slot", "shard", "first")), "virtual_slot")
    return placed.select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("first") + F.col("place") - 1).alias("slot"), "virtual_slot",
    ), slots.drop("first")
