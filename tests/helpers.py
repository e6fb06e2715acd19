"""Comparing a Spark result with the rows DuckDB returns for a query's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_lines", "order_lines_delta", "order_lines_delta_2", "order_feed", "field_dictionary"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck, rel: float = 1e-9, columns: list[str] | None = None):
    """Equal as multisets: same length, and row by row after sorting, values equal
    (floats within ``rel``)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"width {len(ra)} != {len(rb)}"
        for i, (x, y) in enumerate(zip(ra, rb)):
            col = columns[i] if columns else i
            assert _close(x, y, rel), f"column {col}: {x!r} != {y!r}\n spark {ra}\n duck  {rb}"


def compare_with_sql(df, folder: str, sql: str, rel: float = 1e-9):
    cols, duck = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], f"{df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], duck, rel, df.columns)


def sorted_rows(df) -> list[tuple]:
    """A DataFrame's rows in a stable order that tolerates NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=_key)
