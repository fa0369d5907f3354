"""Quality classifier: a linear support vector machine on n-gram indicators scaled by Naive Bayes log-count ratios.

Method: a text is the set of its byte trigrams, plus marks for words that repeat at once. Each indicator is scaled by the
log ratio of its frequency in good and in bad texts; dual coordinate descent then fits a hinge-loss model. A logistic
curve fitted on texts left out of the fit turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.llm.common import by_bytes, held_out, read_table, texts_of

#: Indicators; the last ones are kept for repeated words.
SIZE, REPEATS = 1 << 16, 8
#: Labelled texts, at most, that the model is fitted on.
SAMPLE_ROWS = 8000
#: Score from which a text counts as good.
THRESHOLD = 0.3
EPOCHS, COST, SEED = 12, 0.1, 3


def indicators(text: bytes) -> np.ndarray:
    """The sorted numbers of a text's indicators. Long texts are hashed whole."""
    seen = np.zeros(SIZE, bool)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) > 2:
        grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        seen[((grams * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(SIZE - REPEATS)] = True
    words = text.split()
    repeated = sum(map(eq, words, words[1:]))
    # One mark each for a share of 1/128, 1/64, ... of all words.
    seen[[SIZE - 1 - i for i in range(REPEATS) if repeated << i >= max(len(words), 1)]] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) + self.bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def _fit_margins(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    counts = np.ones((2, SIZE))
    for features, label in zip(texts, good):
        counts[int(label)][features] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs, random = np.where(good, 1.0, -1.0), np.random.default_rng(SEED)
    # Both classes weigh the same in total; rows have unit length.
    costs = COST * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    values = [ratios[f] / max(np.linalg.norm(ratios[f]), 1e-9) for f in texts]
    weights, bias, dual = np.zeros(SIZE), 0.0, np.zeros(len(texts))
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            f, x, y = texts[i], values[i], signs[i]
            gradient = y * (weights[f] @ x + bias) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), 10 * costs[i])
            if new != dual[i]:
                step = (new - dual[i]) * y
                weights[f] += step * x
                bias += step
                dual[i] = new
    return QualityModel(weights * ratios, bias)


def fit_quality(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fits on four fifths of the texts and calibrates on the rest. With one class only, every score is that class."""
    if not len(good) or good.all() or not good.any():
        return QualityModel(np.zeros(SIZE), 0.0, 0.0, 30.0 if good.all() else -30.0)
    rest = np.arange(len(good)) % 5 == 0
    model = _fit_margins([t for t, r in zip(texts, rest) if not r], good[~rest]) if len(set(good[~rest])) == 2 else _fit_margins(texts, good)
    margins = np.array([model.margin(t) for t, r in zip(texts, rest) if r])
    scale = margins.std() or 1.0
    x, y = np.stack([margins / scale, np.ones(len(margins))]), good[rest].astype(float)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        # A weak prior keeps the curve finite where the classes separate fully.
        at = at - np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2), x @ (p - y) + 0.01 * (at - [1.0, 0.0]))
    return QualityModel(model.weights, model.bias, float(at[0] / scale), float(at[1]))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learns from ``labels`` (doc_id, quality) of documents that aren't held out: the ``rows`` with the lowest hashes.

    A document with several labels counts with the lowest.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            features = pa.array([indicators(t) for t in texts_of(batch.column("text"))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), features], names=["doc_id", "quality", "features"])

    # The sample has a fixed number of rows, so it may be broadcast. Only features leave the tasks, SIZE for a text at most.
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    found = sample.mapInArrow(run, "doc_id long, quality int, features array<int>").limit(2 * rows).toArrow().sort_by("doc_id")
    texts = found["features"].combine_chunks() if len(found) else []
    return fit_quality([t.values.to_numpy() for t in texts], found["quality"].to_numpy() == 1)


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with score (0 to 1, higher for good texts) and predicted (1 if the score reaches ``threshold``).

    Only ``text`` is read; null texts are scored like empty ones. Columns of ``docs`` named score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(indicators(t)) for t in texts_of(texts)], pa.float64())

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality_scores(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
