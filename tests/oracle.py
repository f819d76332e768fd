"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "hubs sites geography itemrptcategory item plantype sale saleitems salepasses salevehicles "
    "weather_daily indicators report_documents"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    exact = []
    approx = []
    for v in row:
        out = approx if isinstance(v, float) else exact
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6g}"))
        elif isinstance(v, (date, datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return tuple(exact) + tuple(approx)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of_spark(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df: DataFrame, root: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_sql(root, sql)
    assert scols == dcols, f"columns differ:\n{scols}\n{dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} sql {len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        for c, x, y in zip(scols, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: spark {x!r} sql {y!r}\n{a}\n{b}"
    return len(srows)
