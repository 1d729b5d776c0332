"""Parquet tables: reading the shop's tables and storing results with a checked read-back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import RAW_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines from Parquet, cast to the declared raw schema."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ``df`` as one Parquet folder without partition columns."""
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet folder."""
    return spark.read.parquet(path)


class ReadBackMismatch(RuntimeError):
    """The stored table does not hold the number of rows that was written."""


def store_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to ``path`` (replacing earlier output); return the read-back and its count.

    The written rows are counted while they are written, with ``DataFrame.observe``, so
    the table is computed once; the read-back count comes from the stored Parquet.
    Raises ``ReadBackMismatch`` if the two differ.
    """
    from pyspark.sql import Observation

    written = Observation("written")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    n_written = written.get["rows"]
    stored = df.sparkSession.read.parquet(path)
    n_stored = stored.count()
    if n_stored != n_written:
        raise ReadBackMismatch(f"{path}: wrote {n_written} rows, read back {n_stored}")
    return stored, n_stored


def store_and_verify(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back, checking its row count."""
    return store_and_count(df, path)[0]


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored Parquet table; a table never written reads as empty with ``schema``.

    Streaming reports create their table with the first micro-batch that has data.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
