"""The corpus pipeline from end to end, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages_on_odd_rows_and_an_empty_table(spark, scratch):
    rng = random.Random(21)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    texts = {i: "\n".join(" ".join(rng.choices(vocabulary, k=40)) for _ in range(3)) for i in range(40)}
    shared = texts[0].split("\n")[0]
    texts |= {40: texts[1], 41: f"{shared}\n{texts[2]} more", 42: None, 43: "", 44: "too short", 45: "x " * 200}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    rows += [rows[3], (None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/odd/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")

    out = corpus_pipeline.run(spark, f"{scratch}/odd")
    got = out.select("doc_id", "text").collect()
    assert {r.doc_id for r in got} <= set(range(40)) and len({r.doc_id for r in got}) > 30
    assert sum(shared in r.text for r in got if r.doc_id != 0) == 0
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
