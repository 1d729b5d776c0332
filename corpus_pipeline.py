"""From raw documents to token ids: filtering, deduplication, mixing and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, line_dedup, mixing, quality_rules, simhash_dedup
from tillroll.llm.staging import documents, stored


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop repeated lines, and documents that consist of nothing else."""
    return _measured(line_dedup.without_repeated_lines(docs).where("n_dropped_lines = 0 or trim(text) != ''").drop("n_dropped_lines"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every source at its target weight; a document can appear twice."""
    return _measured(mixing.mixed_documents(docs))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts, and decode the ids to readable text beside them."""
    return bpe.encoded(docs, readable=True)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicate removal", near_duplicates),
    ("source mixing", mixture),
    ("encoding and decoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one reads what the last one wrote."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
