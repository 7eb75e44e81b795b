"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df, folder: str, sql: str, rel_tol: float = 1e-9):
    """Return a list of differences between a Spark DataFrame and an SQL result (empty when equal)."""
    cols, expected = duckdb_rows(folder, sql)
    got_rows = [tuple(r) for r in df.collect()]
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: {df.columns} vs {cols}")
    a, b = normalise(got_rows), normalise(expected)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if x != y:
            same = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float)
                             and math.isclose(p, q, rel_tol=rel_tol, abs_tol=1e-9))
                for p, q in zip(x, y))
            if not same:
                problems.append(f"row {x} vs {y}")
                if len(problems) > 5:
                    break
    return problems
