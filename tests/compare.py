"""Compare a Spark DataFrame with rows computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["report_lines", "stock_counts", "purchase_lines", "stock_policy", "category_keywords"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, Decimal)):
        return (2, Decimal(v).normalize() if isinstance(v, Decimal) else Decimal(v))
    if isinstance(v, float):
        return (3, v)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def _key(row):
    return tuple((k[0], str(k[1]) if k[0] != 3 else f"{k[1]:.6g}") for k in map(_norm, row))


def _close(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == 3 or nb[0] == 3:
        if a is None or b is None:
            return a is None and b is None
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(fa) and math.isnan(fb))
    return na == nb


def assert_same_rows(df, folder: str, sql: str, columns=None):
    """Spark result equals the DuckDB result as a multiset of rows."""
    cols, expected = duck(folder, sql)
    columns = columns or df.columns
    assert [c for c in cols] == list(columns), f"columns differ: {cols} vs {columns}"
    actual = [tuple(r) for r in df.select(*columns).collect()]
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} duckdb {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y), f"column {c}: spark {x!r} vs duckdb {y!r}\nspark row {ra}\nduckdb row {re_}"
