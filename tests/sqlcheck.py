"""Compare a Spark job with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "countries", "series_catalog", "fetch_log", "payloads", "daily_obs", "panel_obs",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Multiset equality, with doubles equal within 1e-7 relative or 1e-9 absolute."""
    if len(a) != len(b):
        return False
    if Counter(a) == Counter(b):
        return True
    return all(
        all(_close(x, y) for x, y in zip(r, s))
        for r, s in zip(sorted(a, key=_sort_key), sorted(b, key=_sort_key))
    )


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows and the same column names."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if same_rows(s_rows, d_rows):
        return None
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_s = list((cs - cd).elements())
    only_d = list((cd - cs).elements())
    return (
        f"rows: spark {len(s_rows)} sql {len(d_rows)}; only spark {len(only_s)}: "
        f"{sorted(only_s, key=str)[:limit]}; only sql {len(only_d)}: {sorted(only_d, key=str)[:limit]}"
    )
