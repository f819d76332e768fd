"""A filter on ids: one bit for the hash of each wanted id, in a table of fixed size.

It lets through all wanted rows and some others, which a join then removes. So a scan
drops most rows before they are shuffled, and what is broadcast never grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def bit_of(id_col: str) -> Column:
    """An id's place in the table."""
    return F.xxhash64(F.col(id_col)).bitwiseAND((1 << BITS) - 1)


def table_of(rows: DataFrame) -> np.ndarray:
    """A table in which the places in column `bit` are set; the driver gets no more than the table."""
    words = (
        rows.groupBy(F.shiftright("bit", 5).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 AS int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (BITS - 5), np.uint32)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return table


def wanted(bit: np.ndarray, table: np.ndarray) -> pa.Array:
    """Whether each place is set."""
    return pa.array((table[bit >> 5] >> (bit & 31).astype(np.uint32) & 1).astype(bool))


def may_be_in(ids: DataFrame, id_col: str) -> Column:
    """Whether a row's `id_col` is among `ids`; true for some others too."""
    table = ids.sparkSession.sparkContext.broadcast(table_of(ids.select(bit_of(id_col).alias("bit"))))

    @F.arrow_udf("boolean")
    def found(bit: pa.Array) -> pa.Array:
        return wanted(bit.to_numpy(zero_copy_only=False), table.value)

    return found(bit_of(id_col))
