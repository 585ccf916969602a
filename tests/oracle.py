"""Compare a Spark report with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("pos_lines", "branches", "products", "members", "sales_targets", "markets", "promotions")


def duck_rows(sql: str, folder: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_matches(df, sql: str, folder: Path, key: list[str] | None = None) -> int:
    """Rows of ``df`` equal the rows of ``sql`` (order-insensitive, floats to 1e-9)."""
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    if key:
        idx = [cols.index(k) for k in key]
        keys_got = [tuple(r[i] for i in idx) for r in got]
        assert len(set(keys_got)) == len(keys_got), "key is not unique in the Spark result"

        def order(r):
            return _sort_key([r[i] for i in idx])
    else:
        order = _sort_key
    got.sort(key=order)
    expected.sort(key=order)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark  {g}\n duckdb {e}"
    return len(got)
