"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(df, tables_dir: str, sql: str, rel_tol: float = 1e-9) -> int:
    cols, expected = duckdb_rows(tables_dir, sql)
    actual_rows = [tuple(r[c] for c in cols) for r in df.collect()]
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    act = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    for a, e in zip(act, exp):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
    return len(act)
