"""Spelling variants, source divergence and quality scores against plain versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, spark_rows
from tillroll.llm import divergence, quality_model, spelling

DOCUMENT = "doc_id long, text string, lang string, source string"


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None], min_letters: int, min_count: int, factor: int) -> set[tuple]:
    """All pairs of words, compared one by one."""
    lowered = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lowered)))
    n = {w: c for w, c in counts.items() if len(w) >= min_letters and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= factor * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("list_words", [1, 4, 1000])
def test_variants_equal_all_pairs(spark, list_words):
    rng = random.Random(list_words)
    stems = ["".join(rng.choices("abcé", k=rng.randint(3, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 5, 30])
        for _ in range(6):
            i = rng.randrange(len(stem) + 1)
            words += [stem[:i] + rng.choice(["", "a", "b", "Z"]) + stem[i + rng.randint(0, 1) :]] * rng.choice([1, 2, 6])
    rng.shuffle(words)
    repeated = "abcabc " * 40
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "12 + 3", "ŁÓDŹ x×y", repeated, repeated]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCUMENT)
    got = spelling.spelling_variants(docs, 3, 2, 2, list_words=list_words, group_rows=20)
    assert {tuple(r) for r in got.collect()} == plain_variants(texts, 3, 2, 2)


def test_lookup_grams_meet_for_every_edit():
    rng = random.Random(5)
    frequent = {g: rng.randint(1, 9) for g in ("ab", "ba", "aba", "bab", "abab", "a|", "b|", "ab|", "b|a", "ababab")}
    for _ in range(2000):
        word = "".join(rng.choices("ab", k=rng.randint(7, 12)))
        i = rng.randrange(len(word))
        for other in (word[:i] + word[i + 1 :], word[:i] + "c" + word[i + 1 :], word[:i] + "b" + word[i:]):
            a, b = (spelling.lookup_grams(w, frequent) for w in (word, other))
            assert any(g == h and abs(p - q) <= 1 for g, p in a for h, q in b), (word, other)


def test_variants_of_nothing(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.withColumn("word", F.lit(1)).withColumn("n", F.lit(2))).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, form_factor=1)


def test_divergence_equals_sql(spark, sf_small, odd_tables):
    for tables in (sf_small, odd_tables):
        names, expected = duckdb_rows(divergence.DIVERGENCE_SQL, tables, ("documents",))
        got = divergence.divergence_report(spark, tables)
        assert got.columns == names
        assert spark_rows(got) == expected


def test_divergence_of_sources_without_terms(spark):
    rows = [(1, None, "en", "a"), (2, "12 34", "en", "b"), (3, "", None, None), (3, "x", "", "c")] + [(4, "é e", "fr", s) for s in "ab" * 6]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumns({"term": F.lit(1), "p": F.lit(2)})
    got = {tuple(r) for r in divergence.source_divergence(docs, slice_rows=1).collect()}
    pairs = {("en", "a", "b"), ("en", "b", "a"), ("", "", "c"), ("", "c", ""), ("fr", "a", "b"), ("fr", "b", "a")}
    assert got == {(lang, a, "pair", b, 0, 1) for lang, a, b in pairs}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_the_best_of_any_split(spark):
    rng = random.Random(8)
    rows = [(i % 2, i, rng.randint(1, 30), rng.randint(30, 60)) for i in range(1800)]
    table = spark.createDataFrame(rows, "source_no long, term_no long, n long, lang_n long")
    expected = {
        r for r in rows if sum(q[0] == r[0] and q[1] < r[1] and q[2] >= r[2] and q[3] <= r[3] for q in rows) < 3
    }
    once = divergence.skyband(table.repartition(5), 3)
    assert once.count() >= len(expected)
    assert {tuple(r) for r in divergence.skyband(once.coalesce(1), 3).collect()} == expected


def test_quality_scores_separate_held_out_labels(spark, sf_medium):
    """Labelled documents outside training: good texts stay and most bad ones go."""
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet").select("doc_id", "quality")
    found = quality_model.quality_score_report(spark, sf_medium)
    assert found.count() == spark.read.parquet(f"{sf_medium}/documents.parquet").count()
    assert found.where("score is null or score < 0 or score > 1").isEmpty()
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert min(sum(r.quality == q for r in rows) for q in (0, 1)) >= 5
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) >= 0.97


def test_summed_equations_equal_one_fit(spark):
    """Sums over folds and partitions give the weights of a plain ridge fit on all rows."""
    rng = np.random.default_rng(3)
    stats = rng.normal(size=(200, 11))
    label = (np.abs(stats[:, 0]) < 0.7).astype(float)
    rows = [(i, s.tolist(), y) for i, (s, y) in enumerate(zip(stats, label.tolist(), strict=True))]
    labelled = spark.createDataFrame(rows, "doc_id long, stats array<double>, label double").repartition(6)
    model = quality_model.fit_quality_model(labelled, features=40, penalty=0.5)
    x = model.mapped(stats)
    penalty = np.diag([0.5] * 40 + [1e-9])
    assert np.allclose(model.weights, np.linalg.solve(x.T @ x + penalty, x.T @ label), atol=1e-6)


def test_isotonic_curve_pools_falling_steps():
    values, shares = quality_model.isotonic_curve(np.arange(5.0), np.array([0, 2, 1, 0, 4.0]), np.array([2, 2, 2, 2, 4.0]))
    assert values.tolist() == [0, 2, 4]
    assert shares.tolist() == [0, 0.5, 1]


def test_quality_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, "", "en", "a"), (None, "x " * 50_000, "en", "a")], DOCUMENT)
    labels = spark.createDataFrame([(1, 1), (None, 0), (7, 0), (1, None)], "doc_id long, quality int")
    docs = docs.withColumns({"score": F.lit("a"), "stats": F.lit(1), "label": F.lit(2)})
    scores = [tuple(r) for r in quality_model.quality_scores(docs, labels.limit(0)).collect()]
    assert sorted(scores, key=repr) == [(1, 0.5, 1), (1, 0.5, 1), (None, 0.5, 1)]
    assert {r.score for r in quality_model.quality_scores(docs, labels).collect()} == {1.0}
    assert quality_model.quality_scores(docs.limit(0), labels).count() == 0
