"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source gets a target in words. The whole mix is a number of equal blocks, which the
highest quotients hand out, first to the sources by target and then to each source's shards
by size. Every shard takes its blocks from its documents in a seeded order. All of it is SQL
over one small row per document; texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
SHARD_DOCUMENTS = 2_000
SEED = 17


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give, from (source, size) rows of documents.

    Sources in code point order, null last, take the weights in turn and share ``share``
    times all words by weight. No target exceeds ``max_repeats`` times its source's size;
    what is over is shared again among the others by weight. The repeated sharing has one
    closed form: sources are filled in order of size per weight, and each gets the smaller
    of its limit and its weighted part of what is left. Works on one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*(F.lit(float(w)) for w in weights))[turn % len(weights)]
    limit = F.col("source_size") * float(max_repeats)
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * float(share)
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        per_source.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", left / rest_weight)
        # Once a source stays below its limit, all later ones share at the same level.
        .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
        .withColumn("first_open", F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(fill))
        .select(
            "source",
            "source_size",
            "n_docs",
            F.coalesce(F.least(F.col("limit"), F.col("first_open") * F.col("weight")), "limit").alias("target"),
        )
    )


def apportioned(parties: DataFrame, votes: str, seats: str, within: tuple[str, ...] = (), name: str = "won") -> DataFrame:
    """Add the whole number of ``seats`` that each row wins by its ``votes`` (Sainte-Laguë).

    The seats go to the highest quotients votes / (2 s + 1), s = 0, 1, ...; equal quotients
    are taken in the order of the columns. ``within`` names the columns of groups that each
    share out their own number of seats. Rows must differ.

    A party wins about its share of the seats, so only quotients near that place are in
    question: about four for each row of a group, however many seats there are. The seats
    before them are certain.
    """
    group = Window.partitionBy(*within)
    share = F.try_divide(votes, F.sum(votes).over(group))
    spare = F.count("*").over(group) / 2

    def places(n_seats: Column) -> Column:
        return F.floor(F.coalesce(share * n_seats, F.lit(0.0)) + 0.5)

    columns = parties.columns
    asked = (
        parties.withColumn("_sure", F.greatest(places(F.greatest(F.col(seats) - spare, F.lit(0))) - 1, F.lit(0)))
        .withColumn("_last", places(F.col(seats) + spare))
        .withColumn("_place", F.explode(F.sequence("_sure", "_last")))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_place") + 1))
    )
    first = F.col("_place") == F.col("_sure")
    open_seats = F.col(seats) - F.sum(F.when(first, F.col("_sure")).otherwise(0)).over(group)
    order = [F.desc("_quotient"), *(F.col(c).asc_nulls_last() for c in columns), F.col("_place")]
    wins = (F.row_number().over(group.orderBy(*order)) <= F.col("_open")) & (F.col("_quotient") > 0)
    return (
        asked.withColumn("_open", open_seats)
        .withColumn("_wins", wins)
        .groupBy(*columns)
        .agg((F.min("_sure") + F.count_if("_wins")).cast("long").alias(name))
    )


def with_mix(sized: DataFrame, block_words: int = BLOCK_WORDS, shard_documents: int = SHARD_DOCUMENTS, seed: int = SEED, max_repeats: int = MAX_REPEATS, **weighting) -> DataFrame:
    """Add source_size, target and taken (words the mix takes) to (doc_id, source, size) rows.

    The mix has as many blocks of ``block_words`` as the targets fill together. Sources win
    them by target and a source's shards win its blocks by size, so the mix is off by less
    than a block, but for blocks that a shard cannot fill even with ``max_repeats``. A quota above the shard's size takes every document once per full pass, and
    the remaining blocks are the first ones when the shard's documents are dealt into
    blocks in seeded order, so at most one document of a shard is cut. The shard count of
    a source follows its number of documents, which keeps every shard small.

    Read several times, so pass a stored table. A null source is a source of its own;
    documents without words are never taken. Reruns give the same mix.
    """
    total = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    targets = source_targets(sized, max_repeats=max_repeats, **weighting).withColumn("all_blocks", total)
    sources = apportioned(targets, "target", "all_blocks", name="source_blocks")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = stored(sources.withColumn("source_no", number).withColumnRenamed("source", "of_source"), "mix-sources")
    shard_no = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.ceil(F.col("n_docs") / shard_documents))
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("shard", shard_no)
    shards = rows.groupBy("source_no", "source_blocks", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportioned(shards, "shard_size", "source_blocks", within=("source_no",), name="blocks")
    quotas = stored(quotas.drop("source_blocks"), "mix-quotas")

    order = F.xxhash64("doc_id", F.lit(seed))
    running = Window.partitionBy("source_no", "shard").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passes = F.floor(F.try_divide("quota", "shard_size"))
    rest = F.col("quota") - passes * F.col("shard_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("end") - F.col("size"))))
    return (
        rows.join(quotas, ["source_no", "shard"])
        .withColumn("end", F.sum("size").over(running))
        .withColumn("quota", F.least(F.col("blocks") * block_words, F.col("shard_size") * max_repeats).cast("long"))
        .withColumn("taken", F.when(F.col("size") > 0, passes * F.col("size") + last).otherwise(0).cast("long"))
        .select(*sized.columns, "source_size", "target", "taken")
    )


def word_count(text) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    docs = documents(spark, tables_dir)
    return with_mix(stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``.

    A document taken twice appears twice. The one document at the end of a shard's last
    block is cut after its last taken word. Documents that share a doc_id are mixed as one
    and each row is taken alike; documents without words are left out.
    """
    sized = stored(
        docs.groupBy("doc_id", "source").agg(F.max(word_count("text")).alias("size")), "document-sizes"
    )
    mix = with_mix(sized, **options).where("taken > 0").select(
        *(F.col(c).alias(f"_mix_{c}") for c in ("doc_id", "source", "size", "taken"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_mix_doc_id")) & F.col("source").eqNullSafe(F.col("_mix_source"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("_mix_taken") / F.col("_mix_size")))
    words = F.col("_mix_taken") - (F.col("_mix_copy") - 1) * F.col("_mix_size")
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")
    return (
        docs.join(mix, same)
        .withColumn("_mix_copy", F.explode(copies))
        .withColumn("text", F.when(words < F.col("_mix_size"), cut).otherwise(F.col("text")))
        .select(*docs.columns)
    )
