"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

Reads the vocabulary files of the ``tokenizers`` library whose words end in ``</w>`` and
gives the same ids. How far a merge can depend on the text to its right follows from the
merge list alone. A token is final, and is emitted, once that many characters after it are
known, so a word of any length needs only a short buffer.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tillroll.llm.staging import documents
from tillroll.runtime import ship_library

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
PIECE = r"[\p{L}%s]+|[\p{N}%s]|'(?:[stmd]|re|ve|ll)|[[^\p{White_Space}\p{L}\p{N}]%s]+"
CACHED_WORDS = 500_000
# First and last code points of the letters and digits that Unicode 16 added.
UNICODE_16 = """
1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B 1138E-1138E
11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D
16130-16139 16D40-16D6C 16D70-16D79 18CFF-18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA
"""


def byte_letters() -> list[str]:
    """One printable character for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@functools.cache
def _newer_characters() -> frozenset[str]:
    """Letters and digits later than Unicode 16, which the vocabularies' library takes for symbols."""
    ranges = (part.split("-") for part in UNICODE_16.split())
    added = {chr(c) for first, last in ranges for c in range(int(first, 16), int(last, 16) + 1)}
    known = regex.findall(r"[\p{L}\p{N}]", "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000))
    return frozenset(c for c in known if unicodedata.category(c) == "Cn" and c not in added)


@functools.cache
def _pieces(with_newer: bool) -> regex.Pattern:
    """Splits text into words, digits and runs of symbols; newer characters need slower classes."""
    newer = "".join(sorted(_newer_characters())) if with_newer else ""
    without, also = (f"--[{newer}]", f"||[{newer}]") if newer else ("", "")
    return regex.compile(PIECE % (without, without, also), regex.V1)


def _size(token: str) -> int:
    return len(token.removesuffix(WORD_END))


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Characters after a token that can still change whether it stands.

    A pair merges unless one of its sides was taken by an earlier merge with a neighbour,
    and that merge needs the text that its own parts need. In merge order every token's
    reach therefore follows from the reaches of earlier ones.
    """
    reach: dict[str, int] = {}
    as_left: dict[str, int] = {}  # farthest look past a token's end of merges that start with it
    as_right: dict[str, int] = {}  # the same for merges that end with it
    for a, b in merges:
        need = max(
            0,
            reach.get(b, 0),
            as_left.get(b, 0),
            max(reach.get(a, 0), as_right.get(a, 0)) - _size(b),
        )
        reach[a + b] = need
        as_left[a] = max(as_left.get(a, 0), _size(b) + need)
        as_right[b] = max(as_right.get(b, 0), need)
    return max([0, *reach.values(), *as_left.values(), *as_right.values()])


class Encoder:
    """Streaming encoder and decoder for one vocabulary file's content."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        self.ids: dict[str, int] = content["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.marks = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.marks).items()}
        self.letters = byte_letters()
        values = {letter: b for b, letter in enumerate(self.letters)}
        self.spelled = {i: bytes(values[c] for c in t.removesuffix(WORD_END)) for t, i in self.ids.items() if t not in self.marks}
        self.word_ends = {i for i, t in self.tokens.items() if t.endswith(WORD_END)}
        self._split = re.compile("|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))) or r"(?!)")
        self._known: dict[str, list[int]] = {}

    def _merged(self, parts: list[str]) -> list[str]:
        """Apply the merges to a short run of symbols, lowest rank first, from the left."""
        none, rank = len(self.ranks), self.ranks.get
        parts = list(parts)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), none)
        return parts

    def word_tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word from its symbols, each emitted as soon as it is final."""
        held: list[str] = []
        room = 2 * self.lookahead + 2
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= room:
                done = 0
                for token in self._merged(held):
                    if done + _size(token) + self.lookahead > len(held):
                        break
                    yield token
                    done += _size(token)
                held = held[done:]
        yield from self._merged(held)

    def _word(self, word: str) -> list[int]:
        data = word.encode()
        symbols = [self.letters[b] for b in data]
        symbols[-1] += WORD_END
        short = len(symbols) <= 2 * self.lookahead
        found = [self.ids[t] for t in (self._merged(symbols) if short else self.word_tokens(symbols))]
        if len(word) <= 64:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text, in order; a special token's own text gives its id."""
        ids: list[int] = []
        at = 0
        while at <= len(text):
            mark = self._split.search(text, at)
            plain = unicodedata.normalize("NFC", text[at : mark.start() if mark else len(text)])
            known = self._known.get
            # Letters are lowered one by one, so a final sigma is not treated specially.
            newer = not plain.isascii() and not _newer_characters().isdisjoint(plain)
            for word in _pieces(newer).findall(plain.replace("Σ", "σ").lower()):
                ids += known(word) or self._word(word)
            if not mark:
                return ids
            ids.append(self.marks[mark.group()])
            at = mark.end()
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """Token strings joined by spaces, as the library decodes a file without decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def plain_text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, piece by piece: bytes become text once a character is complete.

        Words are separated by a space. Holds at most one incomplete character.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            if i not in self.spelled:
                yield state.decode(b"", True) + self.tokens[i] + " "
                continue
            yield state.decode(self.spelled[i])
            if i in self.word_ends:
                yield state.decode(b"", True) + " "


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a vocabulary file's content, built once in each process."""
    return Encoder(definition)


def encoded(docs: DataFrame, vocabulary: str | None = None, readable: bool = False) -> DataFrame:
    """Add ``ids`` (token ids of the whole text) and ``decoded`` (their decoding).

    ``decoded`` holds the token strings as the ``tokenizers`` library returns them, or with
    ``readable`` the text itself: lower-cased, its words and symbols separated by one space.
    ``vocabulary`` is the path of a vocabulary file, by default the 49k word vocabulary in
    the folder that TOKENIZER_DIR names. The driver reads it and broadcasts its content, a
    few megabytes. A null text counts as empty and gives no ids. Columns of ``docs`` named
    ids or decoded are replaced; all others are kept.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    docs = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition.value)
        for whole in batches:
            for i in range(0, whole.num_rows, 64):
                batch = whole.slice(i, 64)
                ids, ends, texts = [], [0], []
                for text in batch.column("text").to_pylist():
                    ids += bpe.encode(text or "")
                    new = ids[ends[-1] :]
                    texts.append("".join(bpe.plain_text(new)).rstrip() if readable else bpe.decode(new))
                    ends.append(len(ids))
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, tokens, pa.array(texts, pa.string())], names)

    names = [*docs.columns, "ids", "decoded"]
    added = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return encoded(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
