"""Language identification by a bidirectional gated recurrent network over bytes.

Method: two networks read the text's bytes, one in each direction; together they give every position a probability for
each language, and a document's probabilities are the mean over all its positions. Training is backpropagation through
time in numpy. Texts are read whole, in stretches of fixed length that are processed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.llm.common import by_bytes, checkpointed, flat_bytes, held_out, read_table
from evpulse.llm.linking import BROADCAST_ROWS

#: Units of each direction, bytes of a stretch, stretches processed at once.
UNITS, STRETCH, SIDE_BY_SIDE = 8, 64, 2048
#: Documents per language, at most, that the network learns from, and the size and number of training steps.
SAMPLE_ROWS, BATCH, STEPS, RATE, SEED = 500, 256, 300, 0.02, 11
#: Bytes of one document, at most, that the network learns from. Predictions read whole texts.
SAMPLE_BYTES = 1 << 14
#: Stands after a text's end; its gate is shut, so the state stays as it is.
PAD = 256
UNKNOWN = "und"


@dataclass
class Direction:
    """One network with a single gate: state += gate * (new - state). Rows 0 to UNITS are the gate's, the others new's."""

    bytes: np.ndarray
    state: np.ndarray

    def run(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after each step (steps, units, texts), and the gates and new values that led to them."""
        steps, n = codes.shape
        units = self.state.shape[1]
        states, values = np.zeros((steps + 1, units, n), np.float32), np.empty((steps, 2 * units, n), np.float32)
        for t in range(steps):
            z = values[t]
            np.matmul(self.state, states[t], out=z)
            z += self.bytes.take(codes[t], axis=1)
            np.tanh(z, out=z)
            gate = z[:units]
            gate += 1
            gate *= 0.5
            np.subtract(z[units:], states[t], out=states[t + 1])
            states[t + 1] *= gate
            states[t + 1] += states[t]
        return states, values

    def learn(self, codes: np.ndarray, states: np.ndarray, values: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight tables, given those of the states (backpropagation through time)."""
        units, inner = self.state.shape[1], np.empty_like(values)
        back, own = np.zeros_like(states[0]), np.zeros_like(self.state)
        for t in range(len(codes) - 1, -1, -1):
            gate, new, old = values[t, :units], values[t, units:], states[t]
            back += errors[t]
            inner[t, :units] = back * (new - old) * 2 * gate * (1 - gate)
            inner[t, units:] = back * gate * (1 - new**2)
            own += inner[t] @ old.T
            back = back * (1 - gate) + self.state.T @ inner[t]
        table = np.stack([np.bincount(codes.ravel(), inner[:, i].ravel(), PAD + 1) for i in range(2 * units)])
        table[:, PAD] = 0
        return table.astype(np.float32), own


@dataclass
class LanguageModel:
    languages: list[str]
    ways: list[Direction] = field(default_factory=list)
    out: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros((0, 1), np.float32))

    @staticmethod
    def fresh(languages: list[str], units: int = UNITS) -> LanguageModel:
        random = np.random.default_rng(SEED)
        normal = lambda *size: random.standard_normal(size).astype(np.float32)
        ways = [Direction(0.5 * normal(2 * units, PAD + 1), normal(2 * units, units) / np.float32(units**0.5)) for _ in range(2)]
        for way in ways:
            way.bytes[:units, PAD], way.bytes[units:, PAD] = -20, 0
        return LanguageModel(languages, ways, 0.3 * normal(len(languages), 2 * units), np.zeros((len(languages), 1), np.float32))

    def read(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Probabilities of every position (steps, languages, texts), and what both directions made on the way."""
        units = self.ways[0].state.shape[1]
        runs = [self.ways[0].run(codes), self.ways[1].run(codes[::-1])]
        scores = self.out[:, :units] @ runs[0][0][1:] + self.out[:, units:] @ runs[1][0][:0:-1] + self.bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores, runs

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions, and its gradients in the order of ``weights``."""
        p, runs = self.read(codes)
        real = (codes != PAD).astype(np.float32)
        picked = p[:, truth, np.arange(len(truth))]
        loss = float(-(np.log(picked + 1e-9) * real).sum() / real.sum())
        p[:, truth, np.arange(len(truth))] -= 1
        p *= (real / real.sum())[:, None]
        units = self.ways[0].state.shape[1]
        states = [runs[0][0][1:], runs[1][0][:0:-1]]
        out = np.concatenate([np.einsum("tkn,tun->ku", p, s, optimize=True) for s in states], axis=1)
        errors = [self.out[:, :units].T @ p, (self.out[:, units:].T @ p)[::-1]]
        found = [g for way, c, (s, v), e in zip(self.ways, (codes, codes[::-1]), runs, errors) for g in way.learn(c, s, v, e)]
        return loss, [*found, out, p.sum((0, 2))[:, None]]

    def weights(self) -> list[np.ndarray]:
        return [w for way in self.ways for w in (way.bytes, way.state)] + [self.out, self.bias]

    def pooled(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Mean probabilities (texts, languages) over all bytes of each text; texts start at ``at``, the last one ends there."""
        sizes = np.diff(at)
        parts = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), parts)
        start = at[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        total = np.zeros((len(sizes), len(self.languages)))
        for i in range(0, len(text), SIDE_BY_SIDE):
            codes = stretches(data, start[i : i + SIDE_BY_SIDE], at[text[i : i + SIDE_BY_SIDE] + 1])
            p, _ = self.read(codes)
            np.add.at(total, text[i : i + SIDE_BY_SIDE], np.einsum("tkn,tn->nk", p, (codes != PAD).astype(np.float32)))
        return total / np.maximum(sizes, 1)[:, None]


def stretches(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Codes (STRETCH, texts) of the bytes from ``start``, with PAD from ``stop`` on."""
    at = start + np.arange(STRETCH)[:, None]
    return np.where(at < stop, data[np.minimum(at, len(data) - 1)], PAD).astype(np.intp)


def fit_language(texts: pa.Array, languages: list[str], steps: int = STEPS) -> LanguageModel:
    """Learns from random stretches; every language gives equally many."""
    names = sorted(set(languages))
    model, random = LanguageModel.fresh(names), np.random.default_rng(SEED)
    data, at = flat_bytes(texts)
    label = np.searchsorted(names, languages)
    rows = [np.flatnonzero((label == i) & (np.diff(at) > 0)) for i in range(len(names))]
    rows = [r for r in rows if len(r)]
    if len(rows) < 2:
        return model
    weights = model.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.array([random.choice(rows[i % len(rows)]) for i in range(BATCH)])
        start = at[chosen] + (random.random(BATCH) * np.maximum(1, at[chosen + 1] - at[chosen] - STRETCH // 2)).astype(np.int64)
        _, gradients = model.gradients(stretches(data, start, at[chosen + 1]), label[chosen])
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def train_language(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learns from ``docs`` (doc_id, text, lang) that aren't held out: about ``rows`` of each language, chosen by a hash.

    Of a long text, SAMPLE_BYTES from a place chosen by the hash are brought to the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "text", "lang")
    counts = checkpointed(known.groupBy("lang").agg(F.count("*").alias("n")))
    # One row per language: sent to the texts, which would otherwise meet language by language in a few tasks.
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_ROWS else counts
    share = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 << 20)) / (1 << 20)
    room = F.greatest(F.octet_length("text") - SAMPLE_BYTES, F.lit(0))
    part = F.substring(F.col("text").cast("binary"), F.pmod(F.xxhash64("doc_id", "lang"), room + 1).cast("int") + 1, F.lit(SAMPLE_BYTES))
    sample = known.join(counts, "lang").where(share < rows / F.col("n")).select("lang", "doc_id", part.alias("text")).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    return fit_language(sample["text"].combine_chunks() if len(sample) else pa.array([], pa.binary()), sample["lang"].to_pylist())


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, its probability.

    Only ``text`` is read. A text that is null or has no letter, and every text if no language was learned, is ``und``
    with score 0. Columns of ``docs`` named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, out = np.array(shared.value.languages, object), []
        for part in by_bytes([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", 4 << 20):
            p = shared.value.pooled(*flat_bytes(part.column("text")))
            out.append(pa.StructArray.from_arrays([pa.array(names[p.argmax(1)], pa.string()), pa.array(p.max(1))], names=["lang", "score"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    found = docs.withColumn("score", predict("text") if model.languages else F.lit(None).cast("struct<lang:string,score:double>"))
    found = found.withColumn("lang_pred", F.when(letters, F.col("score.lang")).otherwise(UNKNOWN))
    return found.withColumn("score", F.when(letters, F.least(F.col("score.score"), F.lit(1.0))).otherwise(0.0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those whose language is known."""
    docs = read_table(spark, tables_dir, "documents")
    found = languages(docs.select("doc_id", "text"), train_language(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
