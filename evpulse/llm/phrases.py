"""Finds phrases of two and three words that occur together far more often than their parts would by chance.

Method: stripes. Every prefix of up to two words keys a counter of the words that follow it. Stripes of one prefix from many
tasks are merged by adding them up element by element. A phrase's count is an entry of its prefix's stripe, the count of the
prefix is an entry one level above, and a stripe's largest entry tells whether a longer phrase absorbs the prefix.

Words are numbers in the stripes: a hash of language and word, which the table of words checks for uniqueness.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evpulse.llm.common import LOWERED, by_bytes, checkpointed, read_table, texts_of

MIN_COUNT, ABSORBED, TOP = 10, 0.5, 2000
UNKNOWN = "und"
#: Bytes of text whose stripes are made together; one longer text is still read in chunks.
BATCH, CHUNK = 8 << 20, 1 << 20
#: Stripes of words that make up more than a thousandth of the corpus, of which there can't be more than a thousand, are dealt
#: into this many parts by the next word.
WIDE, PARTS = 0.001, 64
#: Bits of the filter that leaves out phrases with a rare part. Its size is fixed; a crowded filter only leaves out fewer.
FILTER_BITS = 1 << 27
INSIDE, SPACE, BORDER = range(3)
KINDS = np.full(256, INSIDE, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = BORDER
STRIPE = "first long, second long, part int, next array<long>, n array<long>"


class Words:
    """Splits texts into words and numbers them by a rolling hash, which takes words of any length."""

    def __init__(self, seed: int, chunk: int = CHUNK):
        self.chunk = chunk
        self.seed, self.base = seed, xxhash.xxh64_intdigest(b"base", seed) | 5
        self.up = self.powers(self.base)
        self.down = self.powers(pow(self.base, -1, 1 << 64))

    def powers(self, base: int) -> np.ndarray:
        return np.multiply.accumulate(np.append(np.uint64(1), np.full(self.chunk, base, np.uint64)))

    def split(self, texts: list[bytes], langs: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The joined texts, and for each word its start, end, number and piece; phrases lie within one piece."""
        joined = b"\n".join(texts).translate(LOWERED) + b"\n"
        data, starts, ends, pieces = np.frombuffer(joined, np.uint8), [], [], []
        total, inside, borders, scale, back = np.uint64(0), False, 0, 1, 1
        sums, unscaled = [[], []], []
        for at in range(0, len(data), self.chunk):
            part = data[at : at + self.chunk]
            kinds = KINDS[part]
            edges = np.diff(np.append(inside, kinds == INSIDE).astype(np.int8))
            first, past = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
            running = np.append(np.uint64(0), np.cumsum((part + np.uint64(1)) * self.up[: len(part)])) * np.uint64(scale) + total
            found = np.cumsum(kinds == BORDER, dtype=np.int64) + borders
            sums[0].append(running[first])
            sums[1].append(running[past])
            unscaled.append(self.down[first] * np.uint64(back))
            starts.append(first + at)
            ends.append(past + at)
            pieces.append(found[first])
            total, inside, borders = running[-1], kinds[-1] == INSIDE, found[-1]
            scale, back = (int(p[-1]) * s & (1 << 64) - 1 for p, s in ((self.up, scale), (self.down, back)))
        del data, kinds, edges, running, found
        starts, ends, pieces = map(np.concatenate, (starts, ends, pieces))
        numbers = np.concatenate(sums.pop())
        numbers -= np.concatenate(sums.pop())
        numbers *= np.concatenate(unscaled)
        del unscaled
        known = {lang: xxhash.xxh64_intdigest(lang, self.seed) for lang in set(langs)}
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        numbers ^= np.array([known[lang] for lang in langs], np.uint64)[text]
        del text
        numbers ^= numbers >> np.uint64(32)
        numbers *= np.uint64(0x9E3779B97F4A7C15)
        numbers ^= numbers >> np.uint64(29)
        return joined, starts, ends, numbers.view(np.int64), pieces


def batches_of_words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The number and piece of every word, for one batch of texts after another."""
    words = Words(seed)
    for batch in by_bytes(batches, "text", BATCH):
        if batch.num_rows:
            langs = batch.column("lang").to_pylist()
            yield words.split(list(texts_of(batch.column("text"))), langs)[3:]


def word_table(docs: DataFrame, seed: int) -> DataFrame:
    """(id, lang, word, n): the stripe of the empty prefix, with each word's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(seed)
        for batch in by_bytes(batches, "text", BATCH):
            langs = batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                texts = [t for t, x in zip(texts_of(batch.column("text")), langs) if x == lang]
                joined, starts, ends, ids, _ = words.split(texts, [lang] * len(texts))
                ids, at, n = np.unique(ids, return_index=True, return_counts=True)
                found = list(map(joined.__getitem__, map(slice, starts[at].tolist(), ends[at].tolist())))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([lang] * len(ids), pa.string()), pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)], names=["id", "lang", "word", "n"])

    return docs.mapInArrow(run, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def pair_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + second.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(FILTER_BITS)).view(np.int64)


def stripes(docs: DataFrame, seed: int, wide: np.ndarray, frequent: np.ndarray | None) -> DataFrame:
    """Stripes of all prefixes of one word, or, given the filter of ``frequent`` pairs, of two words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent) if frequent is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, pieces in batches_of_words(batches, seed):
            known, at = np.unique(ids, return_inverse=True)
            follows = pieces[1:] == pieces[:-1]
            prefix, after = at[:-1], at[1:]
            if shared:
                bits = pair_bits(ids[:-1], ids[1:])
                follows &= (shared.value[bits >> 3] >> (bits & 7)) & 1 == 1
                pairs, prefix = np.unique(at[:-1] * len(known) + at[1:], return_inverse=True)
                prefix, after, follows = prefix[:-1], at[2:], follows[1:] & follows[:-1]
                first, second = known[pairs // len(known)], known[pairs % len(known)]
            else:
                first, second = known, np.zeros(len(known), np.int64)
            del ids, pieces, at
            prefix, after = prefix[follows], after[follows]
            codes = prefix * PARTS
            codes += np.where(np.isin(first, wide)[prefix], known[after] % PARTS, 0)
            codes *= len(known)
            codes += after
            del prefix, after, follows
            codes, n = np.unique(codes, return_counts=True)
            stripe, after = np.divmod(codes, max(len(known), 1))
            starts = np.flatnonzero(np.diff(stripe, prepend=-1))
            borders = pa.array(np.append(starts, len(codes)).astype(np.int32))
            prefix, part = np.divmod(stripe[starts], PARTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[prefix]), pa.array(second[prefix]), pa.array(part.astype(np.int32)), pa.ListArray.from_arrays(borders, pa.array(known[after])), pa.ListArray.from_arrays(borders, pa.array(n))],
                names=["first", "second", "part", "next", "n"])

    return docs.mapInArrow(run, STRIPE)


def merged(found: DataFrame, min_count: int) -> DataFrame:
    """(first, second, next, n) of all entries that reach ``min_count`` once the stripes of each prefix are added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((5, 0), np.int64)
        for batch in batches:
            sizes = batch.column("next").value_lengths().to_numpy()
            keys = [np.repeat(batch.column(c).to_numpy().astype(np.int64), sizes) for c in ("first", "second", "part")]
            rows = np.concatenate([rest, [*keys, batch.column("next").flatten().to_numpy(), batch.column("n").flatten().to_numpy()]], axis=1)
            if not rows.shape[1]:
                continue
            last = rows[:3, -1:]
            rows = rows[:, np.lexsort(rows[[3, 1, 0]])]
            new = np.flatnonzero(np.append(True, (rows[:4, 1:] != rows[:4, :-1]).any(0)))
            n, rows = np.add.reduceat(rows[4], new), rows[:, new]
            rows[4] = n
            open_ = (rows[:3] == last).all(0)  # the stripe may go on in the next batch
            rest = rows[:, open_]
            yield entries(rows[:, ~open_])
        yield entries(rest)

    def entries(rows: np.ndarray) -> pa.RecordBatch:
        rows = rows[:, rows[4] >= min_count]
        return pa.RecordBatch.from_arrays([pa.array(rows[i]) for i in (0, 1, 3, 4)], names=["first", "second", "next", "n"])

    keys = ["first", "second", "part"]
    return found.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "first long, second long, next long, n long")


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """The bits of all frequent pairs, as FILTER_BITS / 8 bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pair_bits(batch.column("first").to_numpy(), batch.column("next").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 3), pa.array(1 << (bits & 7))], names=["at", "bits"])

    found = pairs.mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def score(a: str, left: str, right: str) -> Column:
    exact = lambda c: f"cast({c} as decimal(18,0))"
    return F.expr(f"(1000000 * ({exact(a)} * {exact(a)})) div ({exact(left)} * {exact(right)})")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, absorbed: float = ABSORBED, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of every language of ``docs`` (lang, text).

    A phrase of two or three words that occurs a >= ``min_count`` times is cut where its parts, with counts l and r, explain it
    best; its score is a * a / (l * r) in millionths. A phrase is left out if a longer one that contains it has at least the
    share ``absorbed`` of its occurrences. n counts the words of the language. Rows of a null language belong to ``und``;
    null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    for seed in count():
        words = checkpointed(word_table(docs, seed))
        if words.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            break
    total = words.agg(F.sum("n")).first()[0] or 0
    wide = np.array([r.id for r in words.where(F.col("n") > total * WIDE).select("id").collect()], np.int64)
    pairs = checkpointed(merged(stripes(docs, seed, wide, None), min_count).select("first", "next", "n"))
    triples = checkpointed(merged(stripes(docs, seed, wide, pair_filter(pairs)), min_count))

    known = lambda name, n: words.select(F.col("id").alias(name), F.col("n").alias(n))
    pair = lambda a, b, n: pairs.select(F.col("first").alias(a), F.col("next").alias(b), F.col("n").alias(n))
    longer = triples.select(F.inline(F.array(F.struct("first", F.col("second").alias("next"), F.col("n").alias("most")), F.struct(F.col("second").alias("first"), "next", F.col("n").alias("most")))))
    longer = longer.groupBy("first", "next").agg(F.max("most").alias("most"))
    two = pairs.join(longer, ["first", "next"], "left").where(F.coalesce(F.col("most") < F.col("n") * absorbed, F.lit(True)))
    two = two.join(known("first", "l"), "first").join(known("next", "r"), "next")
    two = two.select("first", F.lit(None).cast("long").alias("second"), "next", F.col("n").alias("a"), "l", "r", score("n", "l", "r").alias("score"))
    three = triples.withColumnRenamed("n", "a").join(known("first", "l1"), "first").join(pair("second", "next", "r1"), ["second", "next"])
    three = three.join(pair("first", "second", "l2"), ["first", "second"]).join(known("next", "r2"), "next")
    cuts = [F.struct(score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    three = three.withColumn("cut", F.least(*cuts)).select("first", "second", "next", "a", "cut.l", "cut.r", "cut.score")

    text = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    found = two.union(three).join(words.select(F.col("id").alias("first"), "lang", F.col("word").alias("first_word")), "first")
    found = found.join(text("second"), "second", "left").join(text("next"), "next")
    found = found.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "next_word"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of many parts of a language come first, so that no task orders all its phrases.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return found.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language among all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
