"""Intermediate tables of the text operators, kept in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillroll.plans.workspace import checkpoint_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the written table.

    This cuts the lineage: a lost executor costs a reread of the files, not a rerun of the
    steps before them.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/tillroll/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def documents(spark, tables_dir: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
