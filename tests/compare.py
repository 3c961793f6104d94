"""Helpers comparing Spark results with reference answers."""

from __future__ import annotations

import math
import os

import duckdb


def duck(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def same_rows(got, want) -> tuple[bool, str]:
    """Multiset equality with floats compared to 6 decimals."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            ok = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 1e-6 * max(1, abs(q))) or p == q
                for p, q in zip(x, y))
            if not ok:
                return False, f"first difference: {x} vs {y}"
    return True, ""
