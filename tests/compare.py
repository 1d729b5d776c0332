"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def normal(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in df.collect()), key=sort_key)


def duckdb_rows(sql: str, tables_dir: str, tables=("invoice_lines",)) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')"
        )
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted((tuple(normal(v) for v in r) for r in cur.fetchall()), key=sort_key)
    return names, rows


def assert_same(df: DataFrame, sql: str, tables_dir: str, tables=("invoice_lines",)) -> None:
    names, expected = duckdb_rows(sql, tables_dir, tables)
    assert df.columns == names
    got = spark_rows(df)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == b, (a, b)
