"""Scoring the quality of texts with a kernel model learned from labelled documents.

Each text is described by a few statistics. Random Fourier features turn these into a
Gaussian kernel, so that a linear ridge fit separates shapes that no straight line does. An
isotonic curve then maps the fitted values to the share of good documents at that value.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.staging import documents, stored
from tillroll.runtime import ship_library

FEATURES = 384
WIDTH = 2.5
PENALTY = 1.0
FOLDS = 5
SEED = 20
THRESHOLD = 0.3
# Steps of the calibration curve, over fitted values from -0.5 to 1.5.
STEPS = 2000
FITTED_PART = 0.01

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:!?"
_SYMBOLS = bytes(c for c in range(33, 127) if c not in _UPPER + _LOWER + _DIGITS + _STOPS + b"'\"()-")


def text_statistics(text: str | None) -> list[float]:
    """Describe a whole text, none of it by its language: shape of words and lines, repeats.

    Null counts as empty. Shares are of bytes, words or lines and are between 0 and 1.
    """
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    size, n_words, n_lines = max(len(data), 1), max(len(words), 1), max(len(lines), 1)

    def share(of: bytes) -> float:
        return (len(data) - len(data.translate(None, of))) / size

    counts = Counter(words)
    return [
        np.log1p(len(words)),
        np.log1p(len(data) / n_words),
        np.log1p(len(words) / n_lines),
        share(_UPPER) ** 0.5,
        share(_DIGITS) ** 0.5,
        share(_STOPS) ** 0.5,
        share(_SYMBOLS) ** 0.5,
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        len(set(lines)) / n_lines,
        len(zlib.compress(data, 1)) / (size + 20),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every row."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([text_statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def isotonic_curve(values: np.ndarray, ones: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing share of ones closest to the given ones, as points (value, share).

    Neighbouring steps whose shares fall are pooled. A pool is placed at its mean value.
    """
    pools: list[list[float]] = []
    for value, one, count in zip(values, ones, counts, strict=True):
        pools.append([value * count, one, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] > pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    total, one, count = np.array(pools).T
    return total / count, one / count


class QualityModel:
    """A fitted model: scaling, random features, ridge weights and calibration curve."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, features: int, width: float, seed: int):
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.waves = random.normal(0, 1 / width, (len(mean), features))
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.curve = (np.array([0.0]), np.array([0.5]))

    def mapped(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        # Beyond 6 deviations texts are odd in the same way, however far they are.
        scaled = np.clip((stats - self.mean) / self.deviation, -6, 6)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1, higher for better texts.

        A small part is the fitted value itself, which keeps texts in order where the curve
        is flat.
        """
        fitted = self.mapped(stats) @ self.weights
        calibrated = np.interp(fitted, *self.curve)
        return calibrated + FITTED_PART * (np.clip(fitted, 0, 1) - calibrated) if self.weights.any() else calibrated


def _solved(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Ridge weights from the summed products of (features, label); the constant is not penalised."""
    left = equations[:-1, :-1] + np.diag([penalty] * (len(equations) - 2) + [1e-9])
    return np.linalg.solve(left, equations[:-1, -1])


def _summed_equations(training: DataFrame, model: QualityModel, folds: int) -> dict[int, np.ndarray]:
    """Normal equations of each fold: tasks add up their own rows, then one task adds up a fold.

    The size of what moves depends on the number of features and tasks, not of documents.
    """
    size = len(model.weights) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            fold, label = (batch.column(i).to_numpy() for i in (0, 1))
            rows = np.hstack([model.mapped(_matrix(batch.column(2))), label[:, None]])
            for f in np.unique(fold).tolist():
                sums[f] = sums.get(f, 0) + rows[fold == f].T @ rows[fold == f]
        yield from packed(sums)

    def packed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for f, s in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([f], pa.int32()), pa.array([s.tobytes()], pa.binary())], ["fold", "sums"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for f, s in zip(*batch.columns, strict=True):
                sums[f.as_py()] = sums.get(f.as_py(), 0) + np.frombuffer(s.as_py()).reshape(size, size)
        yield from packed(sums)

    schema = "fold int, sums binary"
    found = training.select("fold", "label", "stats").mapInArrow(partial, schema).repartition(folds, "fold").mapInArrow(merged, schema)
    return {r.fold: np.frombuffer(r.sums).reshape(size, size) for r in found.collect()}


def fit_quality_model(
    labelled: DataFrame,
    features: int = FEATURES,
    width: float = WIDTH,
    penalty: float = PENALTY,
    folds: int = FOLDS,
    seed: int = SEED,
) -> QualityModel:
    """Fit a model to rows of (doc_id, stats, label), labels being 0 or 1.

    Every row is used. The calibration curve is fitted on values that each fold gets from
    the equations of all others. Without rows of both labels every text scores the share of
    label 1, or 0.5 without any row.
    """
    ship_library(labelled.sparkSession)
    training = stored(
        labelled.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(folds)).cast("int").alias("fold"), F.col("label").cast("double").alias("label"), "stats"
        ),
        "labelled-statistics",
    )
    n_stats = len(text_statistics(""))
    moments = training.agg(
        F.count("*"),
        F.avg("label"),
        *(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(n_stats)),
    ).first()
    n, mean_label = moments[:2]
    scale = np.array([x or 0.0 for x in moments[2:]])
    model = QualityModel(scale[:n_stats], scale[n_stats:], features, width, seed)
    if not n or mean_label in (0.0, 1.0):
        model.curve = (np.array([0.0]), np.array([mean_label if n else 0.5]))
        return model

    equations = _summed_equations(training, model, folds)
    total = sum(equations[f] for f in sorted(equations))
    model.weights = _solved(total, penalty)
    without = {f: _solved(total - equations[f], penalty) for f in equations}

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold, label = (batch.column(i).to_numpy() for i in (0, 1))
            weights = np.array([without[f] for f in fold.tolist()]).reshape(len(fold), -1)
            fitted = (model.mapped(_matrix(batch.column(2))) * weights).sum(axis=1)
            step = np.floor((np.clip(fitted, -0.5, 1.5) + 0.5) / 2 * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(label)], ["step", "label"])

    fitted = training.select("fold", "label", "stats").mapInArrow(steps, "step int, label double")
    counted = fitted.groupBy("step").agg(F.sum("label").alias("ones"), F.count("*").alias("n")).orderBy("step").collect()
    step, ones, counts = np.array([tuple(r) for r in counted], float).T
    model.curve = isotonic_curve((step + 0.5) / STEPS * 2 - 0.5, ones, counts)
    return model


def scored(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row of (doc_id, stats)."""
    ship_library(stats.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_matrix(batch.column(1))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **options) -> DataFrame:
    """Score every whole text of ``docs``, having learned from the documents in ``labels``.

    ``labels`` has (doc_id, quality); rows with a null doc_id or a quality other than 0 or 1 are
    ignored. Returns (doc_id, score, predicted), one row for each row of ``docs``. Null texts
    score like empty ones. An empty table of documents gives an empty result.
    """
    stats = stored(document_statistics(docs), "statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_model(stats.join(known, "doc_id"), **options)
    return scored(stats, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole documents table; a fifth of the labels is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scores = quality_scores(documents(spark, tables_dir), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
