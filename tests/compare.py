"""Compare a Spark job's result with its reference DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "cells", "templates", "seasons", "field_map", "brands", "style_colours", "reporting",
    "adoptions", "run_log", "articles", "article_chars", "char_texts",
    "article_codes", "style_texts", "article_details", "safety_texts",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def normalise(rows, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_counter(df, columns: list[str]) -> Counter:
    return normalise([r.asDict() for r in df.collect()], columns)


def sql_counter(cols: list[str], rows: list[tuple], columns: list[str]) -> Counter:
    return normalise([dict(zip(cols, r)) for r in rows], columns)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).items())[:limit]
    only_r = list((right - left).items())[:limit]
    return f"only in job: {only_l}\nonly in reference: {only_r}"
