"""Vectors as whole numbers, so that sums and products are exact and equal on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Numbers stay below this, so that squared distances and products of up to 8,192 components fit 64 bits.
LIMIT = 1 << 24


def rectangular(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column by length: their places, and their values as a matrix."""
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(size):
        of = np.flatnonzero(size == n)
        yield of, lists.take(pa.array(of)).flatten().to_numpy(zero_copy_only=False).reshape(len(of), n)


def whole_numbers(rows: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """`rows` with floor(scale * x) in place of each component x of the vectors.

    Rows go whose vector is null or empty, holds a null or a number that isn't finite, or exceeds
    `LIMIT` after scaling.
    """
    place = rows.columns.index(vector_col)
    schema = ", ".join(f"`{f.name}` {'array<int>' if f.name == vector_col else f.dataType.simpleString()}" for f in rows.schema)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(place)
            size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            x = np.floor(scale * lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
            row = np.repeat(np.arange(len(size)), size)
            good = size > 0
            good[row[~(np.abs(x) < LIMIT)]] = False
            ends = np.concatenate([[0], np.cumsum(size[good])]).astype(np.int32)
            columns = [c.filter(pa.array(good)) for c in batch.columns]
            columns[place] = pa.ListArray.from_arrays(pa.array(ends), pa.array(x[good[row]].astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.mapInArrow(scaled, schema)
