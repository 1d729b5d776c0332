"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints are dealt out by blocks: two that differ in at most k bits agree in at least
one of k + 1 blocks. Within a block value they are sorted by Gray rank, so neighbours share
bit patterns. Upper nodes of the index hold the bits that all fingerprints below them
share, and a pair of nodes is dropped with everything below it as soon as the shared bits
differ in more than k places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.staging import documents, stored
from tillroll.runtime import ship_library

SHINGLE_WORDS = 4
MAX_BITS = 4
FANOUT = 16
BUCKET_ROWS = 50_000
# Codes of a bucket up to which all pairs are compared, many buckets at a time.
SMALL_BUCKET = 256
_SLAB = 1 << 16
_FRONTIER = 1 << 14


def simhash(words: list[bytes], shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit-wise majority of the XXH64 hashes of all word shingles, as a signed 64-bit value."""
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SLAB):
        part = words[start : min(start + _SLAB, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
        digests = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
        bits = np.unpackbits(np.array(digests, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document; null and wordless texts have fingerprint 0."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            fps = [simhash((t.as_py() or b"").lower().split(), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, docs.select("doc_id").schema.add("fp", "long"))


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index levels from the codes up to one root, as (AND, OR) of the codes below a node."""
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        low, high = levels[-1]
        at = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_and.reduceat(low, at), np.bitwise_or.reduceat(high, at)))
    return levels


def _uniform(labels: np.ndarray, levels: int) -> list[np.ndarray]:
    """For every level, the component that all codes below a node belong to, else -1."""
    out = [labels]
    for _ in range(levels - 1):
        at = np.arange(0, len(out[-1]), FANOUT)
        low, high = np.minimum.reduceat(out[-1], at), np.maximum.reduceat(out[-1], at)
        out.append(np.where(low == high, low, -1))
    return out


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link, and all that is linked to them, one label."""
    while (differ := labels[a] != labels[b]).any():
        a, b = a[differ], b[differ]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        root = np.arange(len(labels))
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        labels[:] = root[labels]


def joined_rows(groups: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label rows, sorted by group, so that those of a group that ``near`` links share a label.

    Compares all pairs that do not share a label yet, for all groups at once: each row with
    the next one, then with the one after that. A label is the position of the first row.
    """
    labels = np.arange(len(groups))
    a, step = labels[:-1], 1
    while len(a := a[groups[a] == groups[a + step]]):
        open_pairs = a[labels[a] != labels[a + step]]
        found = open_pairs[near(open_pairs, open_pairs + step)]
        _merge(labels, found, found + step)
        step += 1
        a = a[: np.searchsorted(a, len(groups) - step)]
    return labels


def near_groups(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Label distinct codes, sorted by Gray rank, so that linked ones share a label.

    A label is the position of the group's first code. Pairs of nodes whose codes are all
    in one group already are skipped, so a dense group costs about one comparison with its
    centre for each member, and memory follows the number of codes, not of pairs.
    """
    labels = np.arange(len(codes))
    if len(codes) > 4 * FANOUT:  # dense groups first: everything near the bit-wise majority
        free = np.ones(len(codes), bool)
        while free.any():
            ones = np.unpackbits(codes[free].view(np.uint8)).reshape(-1, 64).mean(axis=0) > 0.5
            centre = np.packbits(ones).view(np.uint64)[0]
            hub = np.flatnonzero(free)[np.argmin(np.bitwise_count(codes[free] ^ centre))]
            near = np.flatnonzero(np.bitwise_count(codes ^ codes[hub]) <= max_bits)
            _merge(labels, near, np.full(len(near), hub))
            gained = int(free[near].sum())
            free[near] = False
            if gained < max(4, len(codes) // 50):
                break
    levels = _levels(codes)
    top = len(levels) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    groups = _uniform(labels, len(levels))
    while stack:
        level, a, b = stack.pop()
        low, high = levels[level]
        shared = ~(low[a] ^ high[a]) & ~(low[b] ^ high[b])
        keep = np.bitwise_count((low[a] ^ low[b]) & shared) <= max_bits
        keep &= (groups[level][a] != groups[level][b]) | (groups[level][a] < 0)
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if level == 0:
            _merge(labels, a, b)
            groups = _uniform(labels, len(levels))
            continue
        child = np.arange(FANOUT)
        n = len(levels[level - 1][0])
        x = np.broadcast_to((a[:, None] * FANOUT + child)[:, :, None], (len(a), FANOUT, FANOUT)).ravel()
        y = np.broadcast_to((b[:, None] * FANOUT + child)[:, None, :], (len(b), FANOUT, FANOUT)).ravel()
        valid = (x < n) & (y < n) & ((x < y) if level == 1 else (x <= y))
        x, y = x[valid], y[valid]
        for i in range(0, len(x), _FRONTIER):
            stack.append((level - 1, x[i : i + _FRONTIER], y[i : i + _FRONTIER]))
    return labels


def _gray_rank(code: Column) -> Column:
    """Position of a code in Gray order: the running XOR of its bits from the top."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _link_buckets(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link the codes of each bucket; rows (bucket, code, node) arrive sorted by bucket."""

    def linked(codes: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels = near_groups(codes, max_bits)
        moved = labels != np.arange(len(codes))
        return nodes[moved], nodes[labels[moved]]

    held: list[tuple[np.ndarray, ...]] = []

    def flush(end: bool) -> Iterator[pa.RecordBatch]:
        bucket, codes, nodes = (np.concatenate(c) for c in zip(*held, strict=True))
        held.clear()
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        bounds = [0, *cuts.tolist(), len(bucket)]
        if not end:
            start = bounds[-2]
            held.append((bucket[start:], codes[start:], nodes[start:]))
            bounds.pop()
        sizes = np.diff(bounds)
        small = np.flatnonzero(np.repeat(sizes <= SMALL_BUCKET, sizes))
        labels = joined_rows(bucket[small], lambda a, b: np.bitwise_count(codes[small[a]] ^ codes[small[b]]) <= max_bits)
        moved = labels != np.arange(len(small))
        found = [(nodes[small[moved]], nodes[small[labels[moved]]])]
        found += [linked(codes[i:j], nodes[i:j]) for i, j in zip(bounds, bounds[1:], strict=False) if j - i > SMALL_BUCKET]
        a, b = (np.concatenate(c) for c in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            bucket, code, node = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append((bucket, code.view(np.uint64), node))
            if bucket[0] != bucket[-1]:
                yield from flush(end=False)
    if held:
        yield from flush(end=True)


def in_pieces(rows: DataFrame, key: str, by: str, limit: int) -> DataFrame:
    """Replace ``key`` so that no group is much larger than ``2 * limit`` rows.

    Larger groups are cut into pieces by a hash of ``by``, and every two pieces, and each
    piece with itself, form a new group: rows that shared a key still meet in a group.
    """
    large = rows.groupBy(key).count().where(F.col("count") > limit)
    pieces = F.coalesce(F.ceil(F.col("count") / limit), F.lit(1))
    dealt = (
        rows.join(F.broadcast(large), key, "left")
        .withColumn("pieces", pieces)
        .withColumn("piece", F.pmod(F.xxhash64(by), F.col("pieces")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    )
    return dealt.withColumn(key, F.xxhash64(key, F.least("piece", "other"), F.greatest("piece", "other"))).select(
        *rows.columns
    )


def near_links(
    codes: DataFrame, max_bits: int = MAX_BITS, blocks: int | None = None, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other.

    ``codes`` has (fp, node). The result (a, b) holds node pairs that span every group of
    linked fingerprints: a group of n gives about n rows for each block, not all its pairs.
    With ``max_bits`` + 1 blocks, the default, no link is lost; fewer blocks give fewer and
    smaller buckets and find the links that agree in a whole block. A bucket above
    ``bucket_rows`` is cut into pieces, compared in tasks of their own.
    """
    ship_library(codes.sparkSession)
    blocks = blocks or max_bits + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    dealt = []
    for i, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
        code = F.shiftleft("fp", start).bitwiseOR(F.shiftrightunsigned("fp", 64 - start)) if start else F.col("fp")
        value = F.shiftrightunsigned(code, 64 - (end - start))
        dealt.append(F.struct((value * blocks + i).alias("bucket"), code.alias("code")))
    rows = codes.select("node", F.explode(F.array(*dealt)).alias("x")).select("x.bucket", "x.code", "node")
    ordered = (
        in_pieces(rows, "bucket", "code", bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket", _gray_rank(F.col("code")))
    )
    return ordered.mapInArrow(lambda batches: _link_buckets(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document, linked at ``max_bits`` or fewer differing bits.

    Returns (doc_id, fp, component_id), one row per input row; component_id is the smallest
    doc_id reachable over links, the document's own included. Null and wordless texts have
    fingerprint 0 and are linked like any other. Rows with a null doc_id are linked through
    their fingerprint too. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    codes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = connected_components(near_links(codes.where("node is not null"), max_bits))
    groups = codes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")


def near_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, fingerprints as hex text."""
    return near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group.

    Every column of ``docs`` is kept. Rows repeating that doc_id all stay, and so do rows
    without a doc_id.
    """
    kept = near_duplicates(docs, **options).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
