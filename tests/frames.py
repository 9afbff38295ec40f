"""Comparing Spark results with DuckDB reference rows."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "ratings", "item_catalog", "api_requests", "routed_requests",
    "user_factors", "item_factors", "model_versions",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True), places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return rel.fetchall()


def diff(left, right, places: int = 6, limit: int = 5):
    """Rows only in ``left`` and only in ``right`` after rounding floats (multiset)."""
    from collections import Counter

    a = Counter(_norm(r, places) for r in left)
    b = Counter(_norm(r, places) for r in right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
