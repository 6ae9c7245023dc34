"""Compare a job's rows with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "customer_snaps",
    "product_snaps",
    "store_snaps",
    "calendar_snaps",
    "rate_snaps",
    "order_snaps",
    "orderline_snaps",
]


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def diff(spark_rows, duck: list[tuple]) -> tuple[Counter, Counter]:
    """(rows only in the job, rows only in the reference) as multisets."""
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in duck)
    return a - b, b - a
