"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

import martlet.plans

TABLES = ("purchases", "members", "articles", "text_files", "mart_store")
SQL_DIR = Path(martlet.plans.__file__).parent


def duckdb_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value):
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def normalized(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def same_rows(a, b) -> bool:
    return sorted(normalized(a), key=sort_key) == sorted(normalized(b), key=sort_key)


def first_difference(a, b):
    sa, sb = set(normalized(a)), set(normalized(b))
    return sorted(sa - sb, key=sort_key)[:3], sorted(sb - sa, key=sort_key)[:3]
