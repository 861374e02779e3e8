"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from haulstar.sources.schemas import SOURCE_SCHEMAS


def duckdb_with_sources(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else
                  (str(v) if v is not None else "")) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff_rows(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when they match)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs reference {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n      reference {b}")
            if len(problems) >= limit:
                break
    return problems
