"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import decimal

import duckdb
import pandas as pd

TABLES = (
    "tenants", "ola", "routines", "datasets", "dataset_details", "maps",
    "inventory", "step_log", "job_log", "load_log", "relay_log", "export_files",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def normalize(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (columns matched by name); else a message."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        idx = [d_cols.index(c) for c in s_cols] if set(s_cols) == set(d_cols) else None
        if idx is None:
            return f"columns differ: spark {s_cols} duckdb {d_cols}"
        d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    a, b = normalize(s_rows), normalize(d_rows)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:limit]
    only_d = list((cb - ca).elements())[:limit]
    return f"rows spark={len(a)} duckdb={len(b)}; only spark {only_s}; only duckdb {only_d}"
