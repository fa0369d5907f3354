"""Benchmark decontamination: which words of which documents repeat a passage of a benchmark.

Method: a prefix-filtered set join. Every benchmark window (ten words, or a whole shorter item) is a set of short
shingles. A document that holds the window holds all of them, so it is enough to look up one: the one that is rarest in
the documents. Candidates must leave room for the window on both sides, and are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evpulse.llm.common import WORD_BYTES, by_bytes, checkpointed, flat_bytes, read_table

WINDOW_WORDS, SHINGLE = 10, 3
#: Size of the filter that documents are tested with; a benchmark of any size fits, a larger one passes more candidates.
FILTER_BITS = 1 << 24
BATCH_BYTES = 1 << 19
LOOKUP = np.frombuffer(WORD_BYTES, np.uint8)
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    if len(kept.get(base, ())) < n:
        kept[base] = np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n + n // 2, base, np.uint64))])
    return kept[base][:n]


class Words:
    """The words of all texts of a column, found with array operations: borders, texts' first words, and hashes."""

    def __init__(self, column: pa.Array):
        data, at = flat_bytes(column)
        self.data = LOOKUP[data]
        inside = self.data != 0x20
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        borders = at[(at > 0) & (at < len(data))]
        starts[borders], ends[borders - 1] = inside[borders], inside[borders - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, at)  # of each text, and the number of all words
        # Sums of byte * BASE^position give every word's polynomial hash by one subtraction.
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=sums[1:])
        self.hashes = (sums[self.ends] - sums[self.starts]) * _powers(pow(BASE, -1, 1 << 64), len(data) + 1)[self.starts]
        self.left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))  # words up to the text's end

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where shingles of ``size`` words start, and their keys."""
        at = np.flatnonzero(self.left >= size)
        key = np.full(len(at), size, np.uint64)
        for i in range(size):
            key = (key ^ self.hashes[at + i]) * MIX
            key ^= key >> np.uint64(32)
        return at, key.view(np.int64)

    def texts(self, start: int, stop: int) -> list[str]:
        return [self.data[a:b].tobytes().decode() for a, b in zip(self.starts[start:stop], self.ends[start:stop])]


def benchmark_windows(benchmark: DataFrame, words: int) -> DataFrame:
    """(item_id, window, size, keys) of ``benchmark`` (item_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES // 8):
            found, items, rows = Words(batch.column("text")), batch.column("item_id").to_pylist(), []
            keys = {n: np.zeros(len(found.starts), np.int64) for n in range(1, SHINGLE + 1)}
            for n, k in keys.items():
                at, values = found.keys(n)
                k[at] = values
            for item, a, b in zip(items, found.first[:-1], found.first[1:]):
                for i in range(a, max(a + 1, b - words + 1) if b > a else a):
                    j = min(b, i + words)
                    n = min(SHINGLE, j - i)
                    rows.append((item, " ".join(found.texts(i, j)), j - i, keys[n][i : j - n + 1]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64())))], names=["item_id", "window", "size", "keys"])

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "item_id string, window string, size int, keys array<long>")


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for every value that a ``key`` leaves modulo FILTER_BITS, combined by Spark into a table of fixed size."""
    bit = F.pmod("key", F.lit(FILTER_BITS))
    parts = keys.select((bit / 64).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast(pmod(key, {FILTER_BITS}) % 64 as int))").alias("bits"))
    found = parts.groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(table.astype("<i8").view(np.uint8), bitorder="little").view(bool)


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS, longest: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items, contaminated) for every row of ``docs`` (doc_id, text).

    A word is hit if it lies inside an occurrence of a window of ``benchmark`` (item_id, text). items holds the ids, as
    sorted strings, of the items with occurring windows; an item without an id hits words but isn't listed. Null and empty
    texts have no words; items without words have no windows; repeated rows are judged one by one. ``longest`` names one
    more column, for the number of words of the longest occurring window (0 if there is none).
    """
    context = docs.sparkSession.sparkContext
    windows = checkpointed(benchmark_windows(benchmark, words))
    distinct = windows.select("window", "size", "keys").dropDuplicates(["window"])
    shingles = distinct.select("window", "size", F.posexplode("keys").alias("offset", "key"))
    sizes = [r.n for r in windows.select(F.least("size", F.lit(SHINGLE)).alias("n")).distinct().collect()]
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")

    wanted = context.broadcast(np.packbits(key_filter(shingles)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(wanted.value).view(bool)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            found = Words(batch.column("text"))
            keys = np.concatenate([k[table[k & (FILTER_BITS - 1)]] for _, k in map(found.keys, sizes)] or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(keys, return_counts=True)], names=["key", "n"])

    counts = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("rarest")
    prefixes = checkpointed(shingles.join(counts, "key", "left").groupBy("window", "size").agg(rarest).select("window", "size", "rarest.key", "rarest.offset"))

    chosen = context.broadcast(np.packbits(key_filter(prefixes)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the number of words for each text, then one for each place that may belong to a window."""
        table = np.unpackbits(chosen.value).view(bool)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            found = Words(batch.column("text"))
            row, n_words = batch.column("row").to_numpy(), np.diff(found.first)
            none = pa.nulls(len(row))
            yield pa.RecordBatch.from_arrays([pa.array(row), batch.column("doc_id"), pa.array(n_words), none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.list_(pa.string()))], names=names)
            at, keys = map(np.concatenate, zip(*((a[t := table[k & (FILTER_BITS - 1)]], k[t]) for a, k in map(found.keys, sizes)))) if sizes else (np.zeros(0, np.int64),) * 2
            text = np.searchsorted(found.first, at, side="right") - 1
            start = np.maximum(found.first[text], at - words + 1)
            around = [found.texts(a, b) for a, b in zip(start, np.minimum(found.first[text + 1], at + words))]
            yield pa.RecordBatch.from_arrays([pa.array(row[text]), pa.nulls(len(at), pa.int64()), pa.array(n_words[text]), pa.array(at - found.first[text]), pa.array(start - found.first[text]), pa.array(keys), pa.array(around, pa.list_(pa.string()))], names=names)

    names = ["row", "doc_id", "n_words", "at", "from", "key", "around"]
    marks = checkpointed(texts.mapInArrow(mark, "row long, doc_id long, n_words long, at long, from long, key long, around array<string>"))
    start = F.col("at") - F.col("offset")
    hits = marks.where("key is not null").join(prefixes, "key").where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
    same = F.array_join(F.slice("around", (start - F.col("from") + 1).cast("int"), F.col("size")), " ") == F.col("window")
    hits = checkpointed(hits.where(same).select("row", start.alias("start"), (start + F.col("size")).alias("stop"), "window"))

    before = F.max("stop").over(Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("stop") - F.greatest("start", F.coalesce("before", F.lit(0)))
    covered = hits.select("row", "start", "stop").distinct().withColumn("before", before).groupBy("row").agg(F.sum(F.greatest(new, F.lit(0))).alias("n_hit"), F.max(F.col("stop") - F.col("start")).alias("longest"))
    items = hits.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
    items = items.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    found = covered.join(items, "row").withColumnRenamed("row", "hit_row")
    out = marks.where("key is null").join(found, F.col("row") == F.col("hit_row"), "left")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    more = [F.coalesce("longest", F.lit(0)).cast("long").alias(longest)] if longest else []
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"), listed.alias("items"), (n_hit > 0).alias("contaminated"), *more)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and a hash of the items concerned."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
