"""Compares a DataFrame with a reference SQL query run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["budgets", "expenses", "budget_import", "budget_requests", "rate_documents"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in [*TABLES, "threshold_units"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(map(_norm, v))
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    got = as_multiset(df.collect())
    expected = as_multiset(duck(data_dir).execute(sql).fetchall())
    extra, missing = got - expected, expected - got
    assert not extra and not missing, (
        f"rows only in Spark: {list(extra.elements())[:3]}; rows only in SQL: {list(missing.elements())[:3]}"
    )
