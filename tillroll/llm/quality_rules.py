"""Quality rules for documents: fixed limits and robust multivariate outliers.

Every text is reduced to a few counts. For each language and source, the minimum
covariance determinant method finds the centre and spread of the bulk of its documents, and
a document far from that centre in Mahalanobis distance is rejected. Small groups are judged
by their whole language, or by all documents. All steps are SQL functions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.staging import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a group's documents that its centre and spread are estimated from.
BULK = 0.75
STEPS = 3
MIN_GROUP = 30
EVERYTHING = "all"
# Squared distance, in units of the bulk's spread, above which a document is an outlier.
MAX_DISTANCE = 110.0
# Median of the chi-squared distribution with as many degrees of freedom as FEATURES.
CHI2_MEDIAN = 3.357
# Spread added to every feature, so that a feature that is constant in the bulk does not
# reject documents for tiny deviations.
FLOOR = 0.03
FEATURES = ("f_length", "f_symbols", "f_capitals", "f_marks")


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with the counts of every whole text; null counts as empty.

    n_words and word_chars count words and their code points, n_symbols markup-like
    characters, n_dup_lines lines equal to an earlier line, and n_repeat_words words inside
    a three-word window that occurs more than once. n_capitals and n_marks count upper-case
    letters and characters that are neither letters, marks nor white space.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))

    def rest(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, ""))

    counted = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id",
        "lang",
        "source",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        lines.alias("lines"),
        rest(SYMBOLS).alias("n_symbols"),
        rest(r"[^\p{Lu}]+").alias("n_capitals"),
        rest(r"[\p{L}\p{M}\s]+").alias("n_marks"),
    )
    # A window's hash carries its position in the low bits, so sorting brings equal windows
    # together and keeps their places.
    n = F.size("words")

    def window(i: Column) -> Column:
        return F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))

    windows = F.when(n > 3, F.transform(F.sequence(F.lit(0), n - 3), window)).otherwise(F.array().cast("array<long>"))
    hashed = counted.select(
        "*",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
        (F.expr("shiftleft(1L, cast(ceil(log2(size(words) + 1)) as int))") - 1).alias("places"),
    ).drop("words", "lines")
    keyed = F.sort_array(F.transform("windows", lambda h, i: h.bitwiseAND(F.bitwise_not("places")).bitwiseOR(i.cast("long"))))
    ordered = hashed.withColumn("ordered", keyed)

    def at(key: Column) -> Column:
        return F.get("windows", key.bitwiseAND(F.col("places")).cast("int"))

    def same(key: Column, other: Column) -> Column:
        return key.bitwiseXOR(other).between(0, F.col("places")) & (at(key) == at(other))

    repeated = F.filter(
        "ordered",
        lambda key, i: F.coalesce(same(key, F.get("ordered", i + 1)), F.lit(False))
        | F.coalesce(same(key, F.get("ordered", i - 1)), F.lit(False)),
    )
    found = ordered.withColumn(
        "repeated", F.sort_array(F.transform(repeated, lambda key: key.bitwiseAND(F.col("places"))))
    )
    # Each repeated window covers three words, less what the window before it covers.
    covered = F.aggregate(
        F.transform("repeated", lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get("repeated", i - 1), F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return found.withColumn("n_repeat_words", covered).drop("windows", "ordered", "repeated", "places")


def _features() -> dict[str, Column]:
    """Transformed statistics: square roots of shares and the log of the mean word length."""
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "f_length": F.log(chars / F.greatest(F.col("n_words"), F.lit(1))),
        "f_symbols": F.sqrt(F.col("n_symbols") / chars),
        "f_capitals": F.sqrt(F.col("n_capitals") / chars),
        "f_marks": F.sqrt(F.col("n_marks") / chars),
    }


def _moments() -> list[Column]:
    """Means and (co)variances of the features, the variances with FLOOR added."""
    means = [F.avg(f).alias(f"mean_{f}") for f in FEATURES]
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[: i + 1]]
    return means + [(F.covar_pop(a, b) + (FLOOR**2 if a == b else 0.0)).alias(f"cov_{a}_{b}") for a, b in pairs]


def _factored(moments: DataFrame) -> DataFrame:
    """Replace the covariance by its Cholesky factor, and add its log determinant as ``volume``.

    Done once for each group, so that documents only need the finished factor.
    """
    places = range(len(FEATURES))

    def rest(i: int, j: int) -> Column:
        entry = F.col(f"cov_{FEATURES[i]}_{FEATURES[j]}")
        for k in range(j):
            entry = entry - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        return entry

    for j in places:
        moments = moments.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(rest(j, j), F.lit(FLOOR**2 / 100))))
        moments = moments.withColumns({f"l_{i}_{j}": rest(i, j) / F.col(f"l_{j}_{j}") for i in places[j + 1 :]})
    volume = sum((F.log(f"l_{i}_{i}") for i in places), F.lit(0.0))
    return moments.withColumn("volume", volume).drop(*(c for c in moments.columns if c.startswith("cov_")))


def _with_distance(rows: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from the joined means and Cholesky factor."""
    for i, a in enumerate(FEATURES):
        rest = F.col(a) - F.col(f"mean_{a}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    places = range(len(FEATURES))
    return rows.withColumn("distance", sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in places), F.lit(0.0)))


def robust_estimates(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Centre and spread of the bulk of each group (column ``grp``) of feature rows.

    Concentration steps: estimate from a subset, keep the BULK nearest documents, estimate
    again. There are two starts, all documents and those near the medians; each group keeps
    the result with the smaller determinant. ``scale`` fits the distances to a normal bulk.
    Groups below MIN_GROUP rows have no estimate, save for the group EVERYTHING.
    """
    quartiles = rows.groupBy("grp").agg(
        *(F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"q_{f}") for f in FEATURES), F.count("*").alias("n")
    )
    from_median = sum(
        (F.pow((F.col(f) - F.col(f"q_{f}")[1]) / (F.col(f"q_{f}")[2] - F.col(f"q_{f}")[0] + FLOOR), 2) for f in FEATURES),
        F.lit(0.0),
    )
    started = rows.join(quartiles.where((F.col("n") >= MIN_GROUP) | (F.col("grp") == EVERYTHING)), "grp").withColumn("distance", from_median)
    started = started.select("grp", *FEATURES, F.explode(F.array(F.lit(0), F.lit(1))).alias("start"), "distance")
    near = started.withColumn("distance", F.when(F.col("start") == 1, F.col("distance")).otherwise(0.0))
    keys = ["grp", "start"]
    for _ in range(steps + 1):
        limits = near.groupBy(*keys).agg(F.percentile_approx("distance", BULK, 1000).alias("limit"))
        bulk = near.join(limits, keys).where("distance <= limit")
        estimate = stored(_factored(bulk.groupBy(*keys).agg(*_moments())), "bulk-estimates")
        near = _with_distance(rows.join(estimate, "grp")).select(*keys, *FEATURES, "distance", "volume")
    scales = near.groupBy(*keys).agg(
        (F.percentile_approx("distance", 0.5, 1000) / CHI2_MEDIAN).alias("scale"), F.first("volume").alias("volume")
    )
    best = scales.groupBy("grp").agg(F.min(F.struct("volume", "start", "scale")).alias("best"))
    return estimate.join(best.select("grp", "best.start", "best.scale"), keys).drop("start", "volume")


def _nearest_estimates(rows: DataFrame) -> DataFrame:
    """An estimate for each group: its own, else that of its language, else that of all rows."""
    levels = F.array("grp", F.to_json(F.struct("lang")), F.lit(EVERYTHING))
    passed = rows.where("not base_failed").select(F.explode(levels).alias("grp"), *FEATURES)
    estimates = robust_estimates(passed).withColumnRenamed("grp", "of")
    groups = rows.select("grp", "lang").distinct().select("grp", F.posexplode(levels).alias("level", "of"))
    values = F.struct(*(c for c in estimates.columns if c != "of"))
    return groups.join(estimates, "of").groupBy("grp").agg(F.min_by(values, "level").alias("e")).select("grp", "e.*")


def judged_documents(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts, base_failed, distance and kept for every document.

    base_failed: fewer than MIN_WORDS words, or over MAX_REPEATED_PERCENT percent of the
    words in repeated three-word windows. The others are kept unless they are outliers of
    their language and source. Groups with fewer than MIN_GROUP such documents are too
    small to estimate and are judged by their language, or by all documents if that is too
    small as well. A null language or source is a value of its own. One row per input row;
    an empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    group = F.to_json(F.struct("lang", "source", F.lit(True).alias("own")))
    rows = stored(
        text_counts(docs).withColumn("base_failed", failed).withColumn("grp", group).withColumns(_features()), "text-counts"
    )
    measured = _with_distance(rows.join(_nearest_estimates(rows), "grp", "left"))
    distance = F.col("distance") / F.greatest(F.col("scale"), F.lit(1.0))
    return measured.select(
        *("doc_id", "lang", "source", "n_words", "word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        *("n_dup_lines", "n_repeat_words", "base_failed"),
        distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= max_distance, F.lit(True))).alias("kept"),
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document of the documents table."""
    return judged_documents(documents(spark, tables_dir))


def good_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass all quality rules, with the columns of ``docs``.

    Rows that share a doc_id stay if any of them passes; rows without a doc_id go.
    """
    return docs.join(judged_documents(docs, **options).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
