"""Comparison of Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(sql: str, tables_dir: str, tables=("retail_sales", "dashboard_slices", "sales_csv_lines")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(normalise(v) for v in r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(normalise(v) for v in r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty when both hold the same columns and rows; otherwise a short description."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s == d:
        return ""
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only spark {only_s}; only duckdb {only_d}"
