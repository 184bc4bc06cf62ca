"""Helpers that compare Spark results with DuckDB statements and plain-Python models."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "students",
    "foods",
    "reservations",
    "transfers",
    "student_signups",
    "food_offers",
    "reservation_requests",
    "transfer_requests",
)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted(normalise(rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered: bool = False):
    a = normalise(actual) if ordered else as_multiset(actual)
    e = normalise(expected) if ordered else as_multiset(expected)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; first missing {missing}; first extra {extra}"
        )
