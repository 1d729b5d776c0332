"""URL filters: explicit host and path rules, then a classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpoint_root

# Host and path of each rule, and what it decides.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
GRAM_SIZES = (3, 4)
HASHED_FEATURES = 1 << 14
MAX_LABELLED = 20_000


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path of ``url``; both empty if it has no ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": host, "path": path})


def matching_rule(rules=RULES) -> tuple[Column, Column]:
    """Text and decision of the longest rule that fits ``host`` and ``path``, else nulls.

    A rule fits its host, all subdomains of it, and the paths that start with its own. Meant
    for a short list; it becomes one CASE expression.
    """
    text, decision = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda rule: (len(rule[0] + rule[1]), rule)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        text, decision = F.when(fits, host + path).otherwise(text), F.when(fits, verdict).otherwise(decision)
    return text, decision


def _grams_of(part: str, mark: str, size: int) -> Column:
    """All ``size``-character pieces of a column, its ends marked by ^ and $."""
    framed = F.concat(F.lit("^"), part, F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(framed) - size + 1, F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(mark), framed.substr(i, F.lit(size))))


def _grams() -> Column:
    """Character n-grams of host and path, marked by which of the two they come from."""
    return F.concat(*(_grams_of(part, mark, n) for part, mark in (("host", "h:"), ("path", "p:")) for n in GRAM_SIZES))


def trained_filter(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """Fit the classifier on (url, blocked) rows, ``blocked`` being 0 or 1.

    Uses at most ``max_labelled`` rows, chosen by a hash of the URL. Rows without a label
    are left out. With one label only, the model always gives that label; without any row
    there is no model.
    """
    rows = labelled.where("blocked is not null").orderBy(F.xxhash64("url")).limit(max_labelled)
    rows = with_host_and_path(rows).select(_grams().alias("grams"), F.col("blocked").cast("double").alias("label"))
    if rows.isEmpty():
        return None
    counts = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True)
    model = Pipeline(stages=[counts, LogisticRegression(maxIter=50, regParam=0.002)]).fit(rows)
    # A fitted model keeps its session, which can't be sent to tasks once it has observed metrics.
    folder = f"{checkpoint_root(labelled.sparkSession).rstrip('/')}/tillroll/llm/url-filter-{uuid.uuid4().hex}"
    model.save(folder)
    return PipelineModel.load(folder)


def judged_urls(pages: DataFrame, labelled: DataFrame, rules=RULES) -> DataFrame:
    """Judge every URL: page_id, host, path, rule, verdict and the classifier's own decision.

    verdict is ``allow`` or ``block``: the rule's where one fits, else the classifier's. A
    null URL or one without ``://`` has an empty host and path and goes to the classifier.
    Without labelled URLs the classifier allows everything. No pages give an empty result.
    """
    rule, decision = matching_rule(rules)
    rows = with_host_and_path(pages.select("page_id", "url")).withColumn("grams", _grams())
    model = trained_filter(labelled)
    judged = model.transform(rows) if model else rows.withColumn("prediction", F.lit(0.0))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(decision, learned).alias("verdict"), learned.alias("learned")
    )
