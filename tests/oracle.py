"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, rel_tol: float = 0.0) -> int:
    """Rows of ``df`` equal the rows of ``sql`` as multisets; returns the row count."""
    names, rows = duckdb_rows(sql, data_dir)
    assert names == df.columns, (names, df.columns)
    exp = normalized(rows)
    got = normalized(spark_rows(df))
    assert len(exp) == len(got), (len(exp), len(got))
    for i, (e, g) in enumerate(zip(exp, got)):
        if rel_tol:
            ok = all((isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9))
                     or a == b for a, b in zip(e, g))
        else:
            ok = e == g
        assert ok, f"row {i}: expected {e} got {g}"
    return len(got)
