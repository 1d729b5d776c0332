"""Text corpus operators against plain Python versions, on small and odd rows.

All texts, pages, URLs and dialogues here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import (
    bpe,
    chat_format,
    exact_dedup,
    html_text,
    mixing,
    quality_rules,
    simhash_dedup,
    url_filters,
)
from tillroll.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, size string, h string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def words(rng: random.Random, n: int) -> str:
    """Text of ``n`` invented words."""
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "ta"], k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [words(rng, rng.randint(60, 200)) for _ in range(60)]
    texts += [t.replace(" ", "\n", 3) for t in texts[:4]] + texts[:10] + [texts[0]] * 8
    texts += [t + " Extra" for t in texts[10:14]]
    texts += [None, "", "", " \n\t ", "one", "x " * 400, "é\x00<|endoftext|> Σ", words(rng, 30_000), "### %%% " * 60]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, "c", "s", "h") for i, t in enumerate(texts)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_reach_the_smallest_node(spark):
    links = [(5, 4), (4, 3), (9, 8), (3, 3), (None, 1), (8, 9), (20, 3), *((i, i + 1) for i in range(100, 160))]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 20: 3, 8: 8, 9: 8} | {i: 100 for i in range(100, 161)}


@pytest.mark.parametrize("max_bits", [exact_dedup.MAX_FILTER_BITS, exact_dedup.CHUNK_BITS])
def test_exact_duplicates(docs, rows, max_bits):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, max_bits).collect()}
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_no_repeated_hash_passes_the_filter_as_unique(spark):
    rng = np.random.default_rng(1)
    hashes = rng.integers(-(2**62), 2**62, 5000).tolist()
    df = spark.createDataFrame([(h,) for h in hashes + hashes[:500]], "h long").repartition(4)
    flagged = exact_dedup.with_maybe_repeated(df, "h").where("maybe_repeated").collect()
    assert collections.Counter(r.h for r in flagged if r.h in set(hashes[:500])) == {h: 2 for h in hashes[:500]}
    assert len(flagged) < 1100


@pytest.mark.parametrize("bucket_rows", [50_000, 7])
def test_near_links_lose_no_link(spark, bucket_rows):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(1, 7), replace=False))) for b in base for _ in range(9)]
    codes = np.unique(np.concatenate([base, np.array(near, np.uint64), [np.uint64(0)]]))
    want = np.arange(len(codes))
    for i in range(len(codes)):
        close = np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 4)
        simhash_dedup._merge(want, close, np.full(len(close), i))
    df = spark.createDataFrame([(int(c.view(np.int64)), i) for i, c in enumerate(codes)], "fp long, node long")
    got = {r.node: r.component for r in connected_components(simhash_dedup.near_links(df, 4, None, bucket_rows)).collect()}
    assert [got.get(i, i) for i in range(len(codes))] == want.tolist()


def test_near_duplicates_keep_one_row_each(docs, rows):
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert len(found) == len(rows) and found[0].component_id == 0
    assert {found[r[0]].component_id for r in rows if r[1] == rows[0][1]} == {0}
    assert {found[r[0]].fp for r in rows if not (r[1] or "").split()} == {0}
    kept = simhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})


def test_counts_and_rules(docs, rows):
    got = {r.doc_id: r for r in quality_rules.judged_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(w, w[1:], w[2:], strict=False))
        n = collections.Counter(windows)
        repeated = len({k for j, x in enumerate(windows) if n[x] > 1 for k in (j, j + 1, j + 2)})
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 50 or 100 * repeated > 50 * len(w)) and not (r.base_failed and r.kept)


def test_only_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(4)
    good = [(i, words(rng, 120), "en", "a") for i in range(80)]
    bad = [(i, "!# ".join(words(rng, 120).upper().split()), "en", "a") for i in range(80, 90)]
    kept = quality_rules.good_documents(spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))


def test_spread_of_a_group_is_factored_once(docs):
    """Documents are joined with a finished factor, which keeps the plans of their distances small."""
    plan = quality_rules.good_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "l_3_3" in plan and "cov_" not in plan


def test_small_groups_are_judged_by_their_language_or_all(spark):
    rng = random.Random(14)
    good = [(i, words(rng, 120), "en" if i < 60 else "fr", f"s{i // 3}") for i in range(66)]
    bad = [(i, "!# ".join(words(rng, 120).upper().split()), "en" if i % 2 else "fr", f"s{i}") for i in range(100, 106)]
    got = quality_rules.judged_documents(spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.distance is not None for r in got)
    assert sorted(r.doc_id for r in got if r.kept) == list(range(66))


def test_mix_meets_its_targets(docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size")).cache()
    got = mixing.with_mix(sized, block_words=8, shard_documents=5).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    by_source = collections.defaultdict(list)
    for r in got:
        by_source[r.source].append(r)
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    for of in by_source.values():
        assert of[0].source_size == sum(r.size for r in of) and of[0].target <= 2 * of[0].source_size
        assert abs(sum(r.taken for r in of) - of[0].target) <= 8 * (len(of) / 5 + 10)
    out = mixing.mixed_documents(docs, block_words=8)
    assert out.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in out.collect()) == pytest.approx(sum(r.taken for r in got), rel=0.01)


def test_ids_equal_the_tokenizers_library(docs, rows):
    library = Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: r for r in bpe.encoded(docs, VOCABULARY).select("doc_id", "ids", "decoded").collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == ids and got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_ids_next_to_rare_characters():
    """Unassigned characters, new letters and other scripts beside a letter and a digit."""
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    library = Tokenizer.from_file(VOCABULARY)
    for c in "\u0558\u209f\u088f\u1c8a\u0378\u03a9\u0e01\u0660\U00010d70\U00013460\U000323b0":
        text = f"a{c}b 1{c}! {c}{c}"
        ids = encoder.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids, hex(ord(c))
    assert "".join(encoder.plain_text(encoder.encode("Größe 12, naïve!"))) == "größe 1 2 , naïve ! "


def test_long_words_stream_through_a_short_buffer():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    rng, library = random.Random(6), Tokenizer.from_file(VOCABULARY)
    for _ in range(20):
        word = "".join(rng.choices(["th", "ing", "er", "a", "ation", "s", "ß"], k=900))
        ids = encoder.encode(word)
        assert ids == library.encode(word, add_special_tokens=False).ids
        assert "".join(encoder.plain_text(ids)) == word + " "


def test_main_text(spark):
    rng = random.Random(9)
    page = "<html><head><title>t</title><script>'</p>'</script></head><body><nav><a href=x>menu</a></nav><div class='ad'>buy</div><article><h1>{}</h1><p>{} &amp;\n more<br><p><b>{}</article><footer>end</footer>"
    parts = [[words(rng, rng.randint(5, 40)) for _ in range(3)] for _ in range(40)]
    pages = [(i, "u", page.format(*p)) for i, p in enumerate(parts)] + [(90, None, None), (91, "u", ""), (92, "u", "<p")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.with_main_text(df, html_text.trained_trees(df)).collect()}
    assert len(got) == 43 and got[90] == got[91] == ""
    assert all(got[i] == f"{a}\n\n{b} & more\n\n{c}" for i, (a, b, c) in enumerate(parts))


def test_dropped_elements_keep_nothing_below_them():
    nodes = html_text.page_nodes("<div><p>in</p></div><p>out</p>")
    margins = np.array([5.0, -5, 1, 1, 5, 5])
    assert [n.tag for n in nodes] == ["#page", "div", "p", "#text", "p", "#text"]
    assert html_text.decoded_text(nodes, margins) == "out"


def test_url_rules_and_classifier(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdeghiklmnoprstu", k=8)) for _ in range(300)]
    seen = [(f"https://{n}.org/x", 0) for n in names] + [(f"https://casino-{n}.org/x", 1) for n in names]
    labelled = spark.createDataFrame(seen, "url string, blocked int")
    urls = {
        "http://WWW.Example.com/en/a?b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/#x": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "x://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"),
        "https://casino-newname.org/x": ("casino-newname.org", "/x", None, "block"),
        "nothing": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filters.judged_urls(pages, labelled).collect():
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])


def highest_quotients(votes: dict, seats: int) -> dict:
    """Seats handed out one by one."""
    won = dict.fromkeys(votes, 0)
    for _ in range(seats if any(votes.values()) else 0):
        won[min(votes, key=lambda k: (-votes[k] / (2 * won[k] + 1), -votes[k], k))] += 1
    return won


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(8)
    groups = [[31] * 60, [0, 0], [5], [1000, *[3] * 40], *([rng.choice([0, 1, 7, rng.randrange(900)]) for _ in range(rng.randrange(1, 30))] for _ in range(30))]
    seats = [44, 5, 7, 25, *(rng.randrange(200) for _ in groups[4:])]
    rows = [(g, seats[g], -v, i, v) for g, votes in enumerate(groups) for i, v in enumerate(votes)]
    parties = spark.createDataFrame(rows, "g int, seats int, place int, i int, votes long")
    won = collections.defaultdict(dict)
    for r in mixing.apportioned(parties, "votes", "seats", within=("g",)).collect():
        won[r.g][r.i] = r.won
    assert won == {g: highest_quotients(dict(enumerate(votes)), seats[g]) for g, votes in enumerate(groups)}


def test_many_small_sources_fill_the_mix(spark):
    """Sources below half a block still add up to the whole mix, exact to one block."""
    sized = spark.createDataFrame([(i, f"s{i:02}", 31) for i in range(60)], "doc_id long, source string, size long").cache()
    assert abs(sum(r.taken for r in mixing.with_mix(sized).collect()) - 1.5 * 60 * 31) <= mixing.BLOCK_WORDS


def test_each_speaker_gets_a_view(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 300, "cy", "bye"), (None, 0, "x", "y"), (2, None, None, "?")]
    got = chat_format.rotated_dialogues(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.part or 0, r.speaker) for r in got) == [(1, 0, "ann"), (1, 0, "bob"), (1, 1, "cy"), (2, 0, "unknown")]
    first = next(r for r in got if r.speaker == "bob" and r.part == 0)
    assert first.text == "<|system|>\nbe kind<|end|>\n<|user|>\nann: hi<|end|>\n<|assistant|>\n<|end|>\n"
    assert [first.text[s.start : s.start + s.length] for s in first.trained] == ["<|end|>\n"]


def test_later_parts_keep_the_system_turns(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 5, "bob", "yes"), (1, 6, "system", "be brief"), (1, 9, "system", "be kind"), (1, None, "ann", "bye")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.part: r for r in chat_format.rotated_dialogues(df, part_turns=4).collect()}
    kind, brief = "<|system|>\nbe kind<|end|>\n", "<|system|>\nbe brief<|end|>\n"
    assert {part: r.text for part, r in got.items()} == {
        0: kind + "<|assistant|>\nhi<|end|>\n",
        1: kind + "<|assistant|>\nyes<|end|>\n" + brief,
        None: kind + brief + "<|assistant|>\nbye<|end|>\n",
    }
    last = got[None]
    assert [last.text[s.start : s.start + s.length] for s in last.trained] == ["bye<|end|>\n"] and last.n_turns == 1


def test_page_that_ends_inside_a_tag():
    """A cut-off tag is no text, and its many attributes are read once."""
    broken = "<div " + " ".join(f'a{i}="1"' for i in range(2000))
    for page in (f"<p>in</p>{broken}", f"<p>in</p>{broken} b='"):
        assert [n.text for n in html_text.page_nodes(page) if n.text] == ["in"]
    assert [n.text for n in html_text.page_nodes("a < b") if n.text] == ["a < b"]


def test_url_filter_without_pages_or_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x"), (2, None)], "page_id long, url string")
    labelled = spark.createDataFrame([("http://a.example", None)], "url string, blocked int")
    assert [r.verdict for r in url_filters.judged_urls(pages, labelled).collect()] == ["allow", "allow"]
    assert url_filters.judged_urls(pages.limit(0), labelled).count() == 0
