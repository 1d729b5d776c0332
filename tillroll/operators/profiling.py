"""Profiling of a loaded table: row count, null counts and a deterministic preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: every row counted, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row with, per column, the number of rows where it is null, in one pass.

    NaN is not null, and neither is an empty or blank string.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by all columns in table order, ascending, nulls first.

    Runs as a top-k (each task keeps its n smallest rows), so it never sorts the table.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
