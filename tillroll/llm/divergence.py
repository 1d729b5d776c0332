"""How far the sources of each language differ in the words they use.

Every source gets a smoothed share of each common word of its language. Comparing these
shares tells which sources resemble each other, and which words set a source apart. All
shares are whole numbers in billionths, so results are exact and do not depend on how the
rows are distributed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import documents, stored
from tillroll.runtime import ship_library

MIN_DOCUMENTS = 10
TOP_TERMS = 10
COUNTED_TERMS = 1_000_000
# Term counts that one task compares between all sources at a time.
BLOCK_SHARES = 200_000
# Term counts in one slice of a language, about, and rows that a task ranks at a time.
SLICE_ROWS = 1_000_000
HELD_ROWS = 100_000
# Terms that are compared with all that stayed so far at a time.
SKYBAND_ROWS = 512

# UTF-8 bytes to terms: A-Z in lower case, a-z and all beyond ASCII kept, spaces for the rest.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))

DIVERGENCE_SQL = r"""
with docs as (
  select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
    regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
  from documents
),
groups as (select distinct lang, source from docs),
words as (select id, lang, source, unnest(terms) as term from docs),
kept as (
  select lang, term, count(*) as n from words group by lang, term having count(distinct id) >= 10
),
counted as (select lang, source, term, count(*) as n from words group by lang, source, term),
grid as (
  select g.lang, g.source, k.term, k.n as lang_n, coalesce(c.n, 0) as n
  from groups g join kept k on g.lang = k.lang
  left join counted c on c.lang = g.lang and c.source = g.source and c.term = k.term
),
sized as (
  select *, sum(n) over (partition by lang, source) as total, sum(lang_n) over (partition by lang, source) as lang_total,
    count(*) over (partition by lang, source) as v
  from grid
),
shares as (
  select lang, source, term, n,
    1 + (1000000000::hugeint * (n + 2)) // (total + 2 * v)::hugeint as p,
    1 + (1000000000::hugeint * (lang_n + 2)) // (lang_total + 2 * v)::hugeint as q
  from sized
),
pairs as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(s.value, 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source
  left join (
    select x.lang, x.source, y.source as other, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) as value
    from shares x join shares y on x.lang = y.lang and x.term = y.term and x.source <> y.source
    group by all
  ) s on s.lang = a.lang and s.source = a.source and s.other = b.source
),
items as (
  select * from pairs
  union all
  select lang, source, 'term', term, (p - q) * (p - q) // (p + q) from shares where n > 0 and p > q
),
ranked as (
  select *, row_number() over (partition by lang, source, part order by value desc, item) as rank from items
)
select lang, source, part, item, value::bigint as value, rank::int as rank from ranked where part = 'pair' or rank <= 10
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of every term of each source.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in lower case. An
    empty term stands for the source itself, so that sources without terms are not lost.
    """
    ship_library(docs.sparkSession)
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in found.items():
                terms = pa.array([t.decode() for t in n], pa.string())
                same = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
                counts = [pa.array(c, pa.int64()) for c in (n.values(), [in_docs[t] for t in n])]
                yield pa.RecordBatch.from_arrays([*same, terms, *counts], names)
            found.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns, strict=True):
                n, in_docs = found[lang.as_py(), source.as_py()]
                held -= len(n)
                terms = text.as_py().encode("utf-8", "replace").translate(TERM_BYTES).split()
                n.update(terms)
                in_docs.update(set(terms))
                n[b""] += 0
                held += len(n)
                if held >= COUNTED_TERMS:
                    yield from flush()
                    held = 0
        yield from flush()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, at least 1; exact for any size of corpus."""
    return F.expr(f"1 + (1000000000BD * ({n} + 2)) div cast({total} + 2 * {terms} as decimal(20, 0))")


def skyband(rows: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Per partition, the terms of each source with fewer than ``k`` terms ahead in everything.

    A term is ahead of another if it has at least its count in the source and at most its
    count in the language, and comes earlier in UTF-8 order. Such a term ranks higher in any
    order that rewards these three. So the first ``k`` of all terms are among the rows
    that stay, and applying this again to the union of several results loses none of them.
    ``rows`` has whole numbers (source_no, term_no, n, lang_n) and more; ``term_no`` follows
    the order of terms. A partition is read as a stream.
    """
    ship_library(rows.sparkSession)

    def reduced(table: pa.Table) -> pa.Table:
        source, term, count, in_lang = (table.column(c).to_numpy() for c in ("source_no", "term_no", "n", "lang_n"))
        # All terms that can be ahead of one come before it; k of those that stayed suffice.
        order = np.lexsort((term, in_lang, -count, source))
        stay = [order[:0]]
        for of_source in np.split(order, np.flatnonzero(np.diff(source[order])) + 1):
            kept = order[:0]

            def free(some: np.ndarray) -> np.ndarray:
                ahead = (in_lang[kept] <= in_lang[some, None]) & (term[kept] < term[some, None])
                return some[np.count_nonzero(ahead, axis=1) < k]

            for start in range(0, len(of_source), SKYBAND_ROWS):
                for i in free(of_source[start : start + SKYBAND_ROWS]):
                    kept = np.append(kept, free(np.array([i])))
            stay.append(kept)
        return table.take(pa.array(np.concatenate(stay)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, n = [], [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= HELD_ROWS:
                best, held, n = reduced(pa.Table.from_batches(best + held)).to_batches(), [], 0
        if best or held:
            yield from reduced(pa.Table.from_batches(best + held)).to_batches()

    return rows.mapInArrow(run, rows.schema)


def distinctive_terms(shares: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """(source_no, term_no, value, rank): the ``k`` terms that exceed their share in the language most."""
    over = shares.where("n > 0 and p > q").select("source_no", "term_no", "n", "lang_n", "p", "q")
    merged = skyband(skyband(over, k).repartition("source_no"), k)
    best = Window.partitionBy("source_no").orderBy(F.desc("value"), "term_no")
    valued = merged.select("source_no", "term_no", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return valued.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def source_distances(shares: DataFrame, sources: DataFrame, slices: int) -> DataFrame:
    """(source_no, other_no, value): the summed difference of every two sources of a language.

    The terms of a language are dealt into ``slices``. Each slice also gets one row for
    every source with its share of a term that it lacks, so a task can compare all sources
    over a block of terms at a time. Besides a slice it holds one sum for each pair of
    sources, which is no more than the result has.
    """
    ship_library(shares.sparkSession)
    every = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    lacking = sources.select("lang_no", every, F.lit(-1).cast("long").alias("term_no"), "source_no", F.col("p0").alias("p"))
    listed = shares.select("lang_no", F.pmod(F.xxhash64("term_no"), F.lit(slices)).cast("int").alias("slice"), "term_no", "source_no", "p")

    def compared(table: pa.Table) -> pa.Table:
        term, source, p = (table.column(c).to_numpy() for c in ("term_no", "source_no", "p"))
        first = np.flatnonzero(term < 0)
        first = first[np.argsort(source[first])]
        numbers, without = source[first], p[first]
        rest = np.flatnonzero(term >= 0)
        rest = rest[np.argsort(term[rest], kind="stable")]
        row = np.cumsum(np.diff(term[rest], prepend=-1) != 0) - 1
        sums = np.zeros((len(numbers), len(numbers)), np.int64)
        step = max(1, BLOCK_SHARES // len(numbers))
        for start in range(0, row[-1] + 1 if len(row) else 0, step):
            low, high = np.searchsorted(row, (start, start + step))
            block = np.tile(without, (row[high - 1] + 1 - start, 1))
            block[row[low:high] - start, np.searchsorted(numbers, source[rest[low:high]])] = p[rest[low:high]]
            for i in range(len(numbers) - 1):
                one, others = block[:, i : i + 1], block[:, i + 1 :]
                sums[i, i + 1 :] += ((others - one) ** 2 // (others + one)).sum(axis=0)
        a, b = np.nonzero(~np.eye(len(numbers), dtype=bool))
        return pa.table({"source_no": numbers[a], "other_no": numbers[b], "value": (sums + sums.T)[a, b]})

    dealt = lacking.unionByName(listed).groupBy("lang_no", "slice")
    found = dealt.applyInArrow(compared, "source_no long, other_no long, value long")
    return found.groupBy("source_no", "other_no").agg(F.sum("value").alias("value"))


def _numbered_sources(counts: DataFrame, used: DataFrame, kept: DataFrame) -> DataFrame:
    """Every source with a number, its totals, and ``p0``, the share of a term that it lacks.

    A language without terms has no shares; its sources are 0 apart.
    """
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        counts.where("term = ''")
        .select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("p0", F.when(F.col("terms") > 0, _share("0L", "total", "terms")).otherwise(1))
    )
    numbered = stored(sources.withColumn("source_no", F.monotonically_increasing_id()), "sources")
    return numbered.withColumn("lang_no", F.min("source_no").over(Window.partitionBy("lang")))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, k: int = TOP_TERMS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each apart.

    Terms count if at least ``min_documents`` documents of the language hold them. Returns
    (lang, source, part, item, value, rank): part ``pair`` has every other source of the
    language, the most different first; part ``term`` has the ``k`` terms of the source that
    exceed their share in the language most. Equal values rank by the item's UTF-8 order.

    Null texts, languages and sources count as empty text, and every row counts, repeated
    ones too. Sources without terms are compared like any other. An empty table gives an
    empty result. Only lang, source and text are read.
    """
    counts = stored(term_counts(docs), "term-counts")
    in_lang = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    # Numbers given after a sort follow the UTF-8 order of the terms, so they stand for them below.
    ordered = in_lang.where(F.col("docs") >= min_documents).drop("docs").orderBy("term", "lang")
    kept = stored(ordered.withColumn("term_no", F.monotonically_increasing_id()), "kept-terms")
    used = stored(counts.drop("docs").join(kept, ["lang", "term"]).drop("term"), "used-terms")
    sources = stored(_numbered_sources(counts, used, kept), "numbered-sources")
    shares = stored(
        used.join(sources, ["lang", "source"]).select(
            "lang_no", "source_no", "term_no", "n", "lang_n", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q")
        ),
        "term-shares",
    )

    names = sources.select("source_no", "lang", "source")
    others = sources.select(F.col("source_no").alias("other_no"), F.col("source").alias("item"))
    by_distance = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    distances = source_distances(shares, sources, 1 + shares.count() // slice_rows)
    pairs = distances.join(names, "source_no").join(others, "other_no").withColumn("rank", F.row_number().over(by_distance))
    terms = distinctive_terms(shares, k).join(names, "source_no").join(kept.select("term_no", F.col("term").alias("item")), "term_no")
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (
        pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))
    )


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source distances and distinctive terms of the whole documents table."""
    return source_divergence(documents(spark, tables_dir))
