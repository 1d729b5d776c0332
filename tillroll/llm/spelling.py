"""Grouping the spelling variants of a corpus's words under their usual form.

Words one edit apart are found through an index of grams of different lengths. A gram that
many words hold is extended by the next character, so that long and short grams all lead to
short lists of words. One edit only changes the grams that cover its place. Each word knows
how many that can be at most, and is looked up under one gram more than that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.simhash_dedup import in_pieces
from tillroll.llm.staging import stored
from tillroll.runtime import ship_library

MIN_LETTERS = 6
MIN_COUNT = 5
# A word's usual form occurs at least this many times as often.
FORM_FACTOR = 5
MAX_GRAM = 6
# Grams in more words than this are extended; the limit rises with the vocabulary, so that at
# most MAX_FREQUENT grams of each length are above it.
LIST_WORDS = 32
MAX_FREQUENT = 100_000
GROUP_ROWS = 20_000
COUNTED_WORDS = 500_000

# Latin-1 text to words: A-Z in lower case, a-z and U+00C0 to U+00FF kept, spaces for the rest.
WORD_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of words that occur ``min_count`` times or more in the whole texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of
    at least ``min_letters``. Null texts have none. Tasks add up their own counts first.
    """
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                words = text.as_py().encode("latin-1", "replace").translate(WORD_LETTERS).split()
                counts.update(w for w in words if len(w) >= min_letters)
                if len(counts) >= COUNTED_WORDS:
                    yield flush()
        if counts:
            yield flush()

    found = docs.select("text").where("text is not null").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def ring_grams(word: str, size: int) -> list[str]:
    """The grams of one size at every place of a word, read as a ring with a mark at its end.

    Grams at the end go on at the beginning, which tells words with a common ending apart.
    """
    ring = f"{word}|"
    ring += ring[: size - 1]
    return [ring[i : i + size] for i in range(len(word) + 1)]


def frequent_grams(words: DataFrame, max_gram: int = MAX_GRAM, list_words: int = LIST_WORDS) -> dict[str, int]:
    """Frequencies of the grams that lead to long lists of words.

    There are at most MAX_FREQUENT of each length, whatever the size of the vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for word in batch.column(0).to_pylist():
                for size in range(2, max_gram + 1):
                    counts.update(ring_grams(word, size))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["gram", "n"])

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    limit = max(list_words, -(-places // MAX_FREQUENT))
    grams = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row.gram: row.n for row in grams.where(F.col("n") > limit).collect()}


def grams_of(word: str, frequent: dict[str, int], max_gram: int = MAX_GRAM) -> list[str]:
    """For every place of a word, the shortest gram there that is not frequent.

    A gram also ends at ``max_gram`` characters. So it depends on the characters it covers
    alone, and an edit elsewhere leaves it as it is.
    """
    found = ring_grams(word, 2)
    for size in range(3, max_gram + 1):
        longer = ring_grams(word, size)
        found = [more if len(gram) == size - 1 and gram in frequent else gram for gram, more in zip(found, longer, strict=True)]
    return found


def lookup_grams(word: str, frequent: dict[str, int], max_gram: int = MAX_GRAM) -> list[tuple[str, int]]:
    """(gram, place) for the grams of which a word one edit apart must share one.

    ``covering`` counts the grams over each letter, so its maximum is the number of grams
    that one edit can change. With one gram more no pair is missed, if all words take
    their grams in the same order; here the ones with the shortest lists come first.
    """
    grams = grams_of(word, frequent, max_gram)
    covering = [0] * len(grams)
    for place, gram in enumerate(grams):
        for i in range(place, place + len(gram)):
            covering[i % len(grams)] += 1
    places = sorted(range(len(grams)), key=lambda i: (frequent.get(grams[i], 0), grams[i], i))
    return [(grams[i], i) for i in places[: max(covering[:-1]) + 1]]


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS, list_words: int = LIST_WORDS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Every two words exactly one inserted, deleted or replaced character apart.

    ``words`` has (word, n), each word once, with at least ``min_letters`` (2 or more)
    characters. Returns (word, n, near, near_n), every pair in both directions.
    """
    if min_letters < 2:
        raise ValueError("words of one letter share no gram")
    ship_library(words.sparkSession)
    max_gram = min(MAX_GRAM, min_letters)
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, max_gram, list_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (gram, place, word, n)
                for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for gram, place in lookup_grams(word, frequent.value, max_gram)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.string(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["gram", "place", "word", "n"])

    listed = words.select("word", "n").mapInArrow(run, "gram string, place int, word string, n long")
    keyed = stored(listed.select(F.xxhash64("gram").alias("gram"), "place", "word", "n"), "word-grams")
    a = stored(in_pieces(keyed, "gram", "word", group_rows), "gram-lists")
    b = a.select("gram", *(F.col(c).alias(f"near_{c}") for c in ("place", "word", "n")))
    close = (
        (F.col("word") < F.col("near_word"))
        & (F.abs(F.col("place") - F.col("near_place")) <= 1)
        & (F.abs(F.length("word") - F.length("near_word")) <= 1)
        & (F.levenshtein("word", "near_word", 1) == 1)
    )
    pairs = stored(a.join(b, (a["gram"] == b["gram"]) & close).select("word", "n", F.col("near_word").alias("near"), "near_n").distinct(), "near-words")
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word reached by following forms.

    Every round doubles the steps taken. A form is several times as frequent as its word, so
    a chain is short and never returns to a word.
    """
    current = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(current.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        current = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return current


def spelling_variants(
    docs: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    form_factor: int = FORM_FACTOR,
    **options,
) -> DataFrame:
    """The usual form of every word of the whole texts of ``docs``.

    Returns (word, form, root, n, n_near, form_n). ``form`` is the most frequent word one
    edit away, the first in code-point order among equals, if it occurs at least
    ``form_factor`` (2 or more) times as often, else null. ``root`` follows forms to the last
    one and is the word itself if it has none. Null and empty texts have no words; repeated
    rows count as often as they occur; an empty table gives an empty result. Only the
    column ``text`` is read.
    """
    if form_factor < 2:
        raise ValueError("forms could lead back to their words")
    words = stored(word_counts(docs, min_letters, min_count), "words")
    best = (
        near_words(words, min_letters, **options)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    )
    joined = words.join(best, "word", "left").withColumn("best_n", -F.col("best.order"))
    has_form = F.col("best_n") >= form_factor * F.col("n")
    formed = stored(
        joined.select(
            "word",
            F.when(has_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
