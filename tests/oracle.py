"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)) and not hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def assert_same_rows(df, tables_dir: str, sql: str, digits: int = 6) -> int:
    """Spark rows equal DuckDB rows as multisets (floats rounded to ``digits``); returns the count."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(_norm(tuple(r), digits) for r in df.collect())
    want = Counter(_norm(tuple(r), digits) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}")
    return sum(want.values())
