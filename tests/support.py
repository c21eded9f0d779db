"""Helpers for comparing job results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

PROJECT_TABLES = [
    "booking_events",
    "booking_changes",
    "bookings_prev",
    "bookings_next",
    "rentals_fact",
    "task_runs",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def compare(df, folder: str, sql: str, ordered: bool = False) -> str | None:
    """None when the DataFrame equals the SQL result as a bag (or a list); else a message."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = norm_rows(s_rows), norm_rows(d_rows)
    if ordered:
        if a != b:
            for i, (x, y) in enumerate(zip(a, b)):
                if x != y:
                    return f"row {i} differs: {x} vs {y}"
            return f"row counts differ: {len(a)} vs {len(b)}"
        return None
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:3]
        only_b = list((cb - ca).elements())[:3]
        return f"{len(a)} vs {len(b)} rows; only in job: {only_a}; only in SQL: {only_b}"
    return None
