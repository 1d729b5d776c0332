"""Exact deduplication with a two-pass Bloom filter.

The first pass builds one bit filter that remembers which hashes may occur twice. In the
second pass only rows whose hash passes that filter are shuffled and grouped; all others
are known to be unique and go straight to the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillroll.llm.staging import documents, stored
from tillroll.runtime import ship_library

PROBES = 3
CHUNK_BITS = 1 << 19
MAX_FILTER_BITS = 1 << 28


def filter_bits(rows: int, max_bits: int = MAX_FILTER_BITS) -> int:
    """Size of the filter: about 16 bits a row as a power of two, up to ``max_bits``.

    At the bound (32 MiB by default) more unique rows pass the filter and are shuffled;
    the result stays the same.
    """
    return min(max_bits, max(CHUNK_BITS, 1 << (16 * max(rows, 1) - 1).bit_length()))


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """PROBES bit positions for each 64-bit hash, shape (rows, PROBES)."""
    h = hashes.view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return (h[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) & np.uint64(bits - 1)


def _seen_bits(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Bits set once and bits set by two different rows, as non-empty filter chunks."""
    once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
    for batch in batches:
        hashes = batch.column(0).to_numpy(zero_copy_only=False)
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            hit, n = np.unique(_positions(part, bits), return_counts=True)
            twice[hit[(n > 1) | once[hit]]] = True
            once[hit] = True
    for chunk in np.unique(np.flatnonzero(once) // CHUNK_BITS):
        cut = slice(chunk * CHUNK_BITS, (chunk + 1) * CHUNK_BITS)
        packed = [np.packbits(x[cut]).tobytes() for x in (once, twice)]
        yield pa.RecordBatch.from_arrays([pa.array([int(chunk)]), *(pa.array([p]) for p in packed)], ["chunk", "once", "twice"])


def _merged_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the chunks of all tasks, which arrive sorted by chunk, one chunk at a time."""
    at, once, twice = None, None, None
    for batch in batches:
        for chunk, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            if chunk != at:
                if at is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([twice.tobytes()])], ["chunk", "twice"])
                at, once, twice = chunk, a, b
            else:
                twice, once = twice | b | (once & a), once | a
    if at is not None:
        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([twice.tobytes()])], ["chunk", "twice"])


def with_maybe_repeated(df: DataFrame, hash_col: str, max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Add ``maybe_repeated``: false only if no other row has the same 64-bit ``hash_col``.

    Reads ``df`` three times (count, filter, test), so pass a stored table. The filter is
    merged in pieces by the executors; the driver and each task hold it once, at most
    ``max_bits`` / 8 bytes packed.
    """
    spark = df.sparkSession
    ship_library(spark)
    bits = filter_bits(df.count(), max_bits)
    chunks = df.select(hash_col).mapInArrow(
        lambda batches: _seen_bits(batches, bits), "chunk long, once binary, twice binary"
    )
    merged = chunks.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_merged_chunks, "chunk long, twice binary")
    packed = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        packed[row.chunk * CHUNK_BITS // 8 :][: CHUNK_BITS // 8] = np.frombuffer(row.twice, np.uint8)
    shared = spark.sparkContext.broadcast(packed)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _positions(batch.column(hash_col).to_numpy(zero_copy_only=False), bits)
            found = (shared.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1
            yield batch.append_column("maybe_repeated", pa.array(found.all(axis=1)))

    return df.mapInArrow(test, StructType([*df.schema, StructField("maybe_repeated", BooleanType())]))


def exact_duplicates(docs: DataFrame, max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Group documents with identical text; the largest ``doc_id`` of a group stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256. A null
    text counts as empty, and equal empty texts are duplicates of each other. Rows that
    repeat the largest doc_id of a group are all marked kept, as they cannot be told apart.
    An empty table gives an empty result; other columns are ignored.
    """
    hashed = stored(
        docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("sha")).withColumn(
            "h", F.xxhash64("sha")
        ),
        "text-hashes",
    )
    tested = stored(with_maybe_repeated(hashed, "h", max_bits), "tested-hashes")
    groups = (
        tested.where("maybe_repeated")
        .groupBy("sha")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    repeated = tested.where("maybe_repeated").join(groups, "sha", "left")
    unique = tested.where("not maybe_repeated").select(
        "*", F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return repeated.unionByName(unique).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def exact_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of the whole documents table."""
    return exact_duplicates(documents(spark, tables_dir))
