"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime
import decimal


def norm(value, digits: int = 6):
    if isinstance(value, float):
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if hasattr(value, "asDict"):
        return norm(value.asDict(), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str):
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str):
    got, want = rows_of(df), sql_rows(con, sql)
    extra = [r for r in got if r not in set(want)][:3]
    missing = [r for r in want if r not in set(got)][:3]
    assert got == want, f"{len(got)} rows vs {len(want)}; only in Spark {extra}; only in SQL {missing}"
