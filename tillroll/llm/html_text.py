"""Main text of web pages by boosted trees over DOM nodes and hierarchical decoding.

Every block element and every run of text in a page is a node. Gradient-boosted trees score
each node from its subtree, attributes, depth and siblings. The best consistent choice for
the whole tree is then decoded: nothing below a dropped element is kept.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime import ship_library

TRAINING_PAGES = 400
TREES, DEPTH = 8, 3
HASHED_TOKENS = 128

# A tag's attributes; possessive, so that a page that ends inside a tag is read only once.
ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>|</?[a-zA-Z]{ATTRIBUTES}\Z|[^<]+|<", re.S
)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that stay part of the text around them.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements whose content is not markup, and those without content.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# Elements that end an open element of the same kind.
LIST_ITEMS = frozenset("li dt dd tr td th option".split())
# Marks of main text and of what surrounds it, from which the training labels are taken.
MAIN_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("nav footer aside form button select dialog menu figcaption".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments cookie disclaimer footer menu nav newsletter "
    "notice popup promo related share sidebar social sponsored subscribe widget".split()
)


class Node(NamedTuple):
    """An element, or a run of text inside one (tag ``#text``)."""

    tag: str
    words: tuple[str, ...]
    parent: int
    depth: int
    text: str
    linked: int


def page_nodes(page: str) -> list[Node]:
    """Nodes of a page in page order, parents first; the first one is the page itself."""
    nodes = [Node("#page", (), -1, 0, "", 0)]
    open_at, run, linked, in_link = [0], [], 0, False

    def end_run() -> None:
        nonlocal run, linked, in_link
        if text := " ".join(html.unescape("".join(run)).split()):
            nodes.append(Node("#text", (), open_at[-1], len(open_at), text, min(linked, len(text))))
        run, linked, in_link = [], 0, False

    def close(tag: str) -> None:
        for i in range(len(open_at) - 1, 0, -1):
            if nodes[open_at[i]].tag == tag:
                del open_at[i:]
                return

    at = 0
    while token := TOKEN.match(page, at):
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            # Comments, declarations and a tag that the end of the page cuts off are no text.
            if token[0] == "<" or not token[0].startswith("<"):
                run.append(token[0])
                linked += in_link * len(token[0])
        elif tag in INLINE:
            in_link = not token[1] if tag == "a" else in_link
            if tag in ("br", "img"):
                run.append(" ")
        elif token[1]:
            end_run()
            close(tag)
        else:
            end_run()
            if tag in LIST_ITEMS or tag == "p":
                close(tag)
            elif nodes[open_at[-1]].tag == "p":
                open_at.pop()
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag not in VOID:
                named = " ".join(next(filter(None, m), "") for m in ATTRIBUTE.findall(token[3]))
                words = tuple(re.findall(r"[a-z]+", named.lower()))
                nodes.append(Node(tag, words, open_at[-1], len(open_at), "", 0))
                open_at.append(len(nodes) - 1)
    end_run()
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node: subtree size and density, links, depth, siblings, tag and attributes."""
    n = len(nodes)
    chars, links, marks, inner = [0] * n, [0] * n, [0] * n, [1] * n
    children: list[int] = [0] * n
    places = [0] * n
    for i, node in enumerate(nodes):
        if i:
            places[i] = children[node.parent]
            children[node.parent] += 1
    for i in range(n - 1, -1, -1):
        node = nodes[i]
        if node.text:
            chars[i], links[i] = len(node.text), node.linked
            marks[i] = node.text.count(".") + node.text.count(",")
        if i:
            for total in (chars, links, marks, inner):
                total[node.parent] += total[i]
    out = np.zeros((n, 9 + 2 * HASHED_TOKENS), np.float32)
    for i, node in enumerate(nodes):
        above, siblings, size = max(node.parent, 0), children[max(node.parent, 0)], chars[i] + 1
        out[i, :9] = (
            *(node.depth, math.log(size), chars[i] / inner[i], links[i] / size, marks[i] / size),
            *(size / (chars[above] + 1), siblings, places[i] / (siblings + 1), node.tag == "#text"),
        )
        for owner, start in ((node, 9), (nodes[above], 9 + HASHED_TOKENS)):
            for word in (owner.tag + ">", *owner.words):
                out[i, start + zlib.crc32(word.encode()) % HASHED_TOKENS] = 1
    return out


def markup_labels(nodes: list[Node]) -> list[int] | None:
    """Labels from pages that mark their main text: 1 if a node holds any of it, else 0.

    None for pages without such marks.
    """
    main, other, labels = [False] * len(nodes), [False] * len(nodes), [0] * len(nodes)
    for i, node in enumerate(nodes):
        main[i] = node.tag in MAIN_TAGS or (i > 0 and main[node.parent])
        other[i] = node.tag in OTHER_TAGS or not OTHER_WORDS.isdisjoint(node.words) or (i > 0 and other[node.parent])
    for i in range(len(nodes) - 1, 0, -1):
        labels[i] |= bool(nodes[i].text) and main[i] and not other[i]
        labels[nodes[i].parent] |= labels[i]
    return labels if any(main) else None


def _flat_tree(tree) -> list[tuple[int, float, int, int, float]]:
    """Nodes of a fitted tree as (feature, threshold, left, right, value); feature -1 is a leaf."""
    out: list = []

    def add(node) -> int:
        at = len(out)
        out.append(None)
        if node.subtreeDepth() == 0:
            out[at] = (-1, 0.0, at, at, node.prediction())
        else:
            split = node.split()
            out[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        return at

    add(tree._call_java("rootNode"))
    return out


def trained_trees(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> list[tuple[float, list]]:
    """Fit boosted trees on the nodes of at most ``max_pages`` pages that mark their text.

    The pages are chosen by a hash of their content. Returns (weight, tree) pairs, a few
    kilobytes; none if no page has marks, and then all text is kept.
    """
    ship_library(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0).to_pylist():
                nodes = page_nodes(page)
                if (labels := markup_labels(nodes)) is not None:
                    features = pa.array(node_features(nodes).tolist(), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([pa.array(labels, pa.float64()), features], ["label", "x"])

    marked = pages.select("html").where(F.lower("html").rlike("<(article|main)[ >]"))
    sample = marked.orderBy(F.xxhash64("html")).limit(max_pages)
    rows = sample.mapInArrow(run, "label double, x array<double>").select("label", array_to_vector("x").alias("features")).cache()
    try:
        if not rows.head(1):
            return []
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.5, seed=7).fit(rows)
        return [(w, _flat_tree(t)) for w, t in zip(model.treeWeights, model.trees, strict=True)]
    finally:
        rows.unpersist()


def node_margins(features: np.ndarray, trees: list[tuple[float, list]]) -> np.ndarray:
    """Half the log odds of each node being main text."""
    total = np.zeros(len(features)) if trees else np.ones(len(features))
    rows = np.arange(len(features))
    for weight, tree in trees:
        feature, threshold, left, right, value = (np.array(c) for c in zip(*tree, strict=True))
        at = np.zeros(len(features), np.int64)
        for _ in range(DEPTH):
            at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
        total += weight * value[at]
    return total


def decoded_text(nodes: list[Node], margins: np.ndarray) -> str:
    """Text blocks of the most likely set of nodes in which no kept node has a dropped parent."""
    keep, drop = (-np.logaddexp(0, -2 * margins)).tolist(), (-np.logaddexp(0, 2 * margins)).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept, blocks = [True] * len(nodes), []
    for i, node in enumerate(nodes[1:], 1):
        kept[i] = kept[node.parent] and keep[i] > drop[i]
        if kept[i] and node.text:
            blocks.append(node.text)
    return "\n\n".join(blocks)


def with_main_text(pages: DataFrame, trees: list[tuple[float, list]]) -> DataFrame:
    """page_id, url and the main text of every page, empty if it has none.

    Blocks are joined by an empty line; white space within a block becomes one space. A null
    page counts as empty. Broken and unclosed markup is read as browsers do, roughly.
    """
    ship_library(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                batch = whole.slice(start, 64)
                parsed = [page_nodes(page or "") for page in batch.column(2).to_pylist()]
                margins = node_margins(np.concatenate([node_features(nodes) for nodes in parsed]), trees)
                parts = np.split(margins, np.cumsum([len(nodes) for nodes in parsed])[:-1])
                texts = [decoded_text(nodes, part) for nodes, part in zip(parsed, parts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    schema = pages.select("page_id", "url").schema.add("text", "string")
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return with_main_text(pages, trained_trees(pages)).withColumn("n_chars", F.length("text").cast("long"))
