"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Method: a fingerprint is embedded as the vector of set-bit counts of its 32 two-bit segments. The Manhattan distance of
two such vectors never exceeds the number of differing bits, so a join on a grid over the vectors finds every pair, and
a bit comparison settles each candidate exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.llm.common import LOWERED, by_bytes, checkpointed, read_table, texts_of, whole_groups
from evpulse.llm.linking import components, forest, split_groups

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
#: Shingles hashed at once, which bounds memory for very long texts.
CHUNK = 1 << 16
#: Fingerprints of one grid cell that one task compares.
CELL_ROWS = 4096
ONES = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; a text without words has fingerprint 0."""
    tokens = text.translate(LOWERED).split()
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), list(accumulate(map((1).__add__, map(len, tokens)), initial=0))
    last = max(1, len(tokens) - words + 1)
    stops = [e - 1 for e in ends[min(words, len(tokens)) :]]
    counts = np.zeros(64, np.int64)
    for i in range(0, last, CHUNK):
        j = min(last, i + CHUNK)
        shingles = map(joined.__getitem__, map(slice, ends[i:j], stops[i:j]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, j - i)
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every row; bits is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            bits = np.fromiter((fingerprint(t, words) for t in texts_of(batch.column("text"))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def grid_cells(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid cells (half of the vector, counts) in which fingerprints meet if they differ in 4 bits or fewer.

    Of 4 differing bits, either the first half of the vector differs by 2 at most or the second by 1. Two vectors at
    distance 2 share a neighbour at distance 1 from both, so each enters the first grid's own cell and all cells next to
    it; for distance 1 it is enough to enter the own cell and those one count higher. Returns row numbers and cells.
    """
    counts = (bits & ONES) + ((bits >> np.uint64(1)) & ONES)
    rows, cells = [], []
    for half, steps in ((0, (1, -1)), (1, (1,))):
        own = ((counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rows.append(np.arange(len(bits)))
        cells.append(own * 2 + half)
        for at in range(0, 32, 2):
            count = (own >> at) & 3
            for step in steps:
                fits = np.flatnonzero(count < 2 if step > 0 else count > 0)
                rows.append(fits)
                cells.append((own[fits] + step * (1 << at)) * 2 + half)
    return np.concatenate(rows), np.concatenate(cells)


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the fingerprints ``bits`` exactly as all pairs within ``max_bits`` would.

    Each task returns a spanning forest of the pairs that it has verified, so dense groups give few rows.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the grid finds all pairs up to 4 differing bits")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            rows, cells = grid_cells(bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(bits[rows])], names=["cell", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell", "part"]):
            cell, part, bits = (table.column(c).to_numpy() for c in ("cell", "part", "bits"))
            found, at, step = [], np.arange(len(bits)), 0
            while len(at):
                step += 1
                at = at[at + step < len(bits)]
                at = at[(cell[at] == cell[at + step]) & (part[at] == part[at + step])]
                near = at[np.bitwise_count(bits[at].view(np.uint64) ^ bits[at + step].view(np.uint64)) <= max_bits]
                if len(near):
                    found.append((bits[near], bits[near + step]))
                if sum(len(a) for a, _ in found) > 1 << 20:
                    found = [forest(*map(np.concatenate, zip(*found)))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(*map(np.concatenate, zip(*found)))], names=["a", "b"])

    cells = split_groups(distinct.mapInArrow(place, "cell long, bits long"), ["cell"], "bits", CELL_ROWS)
    cells = cells.select("cell", "part", "bits").repartition("cell", "part").sortWithinPartitions("cell", "part")
    return cells.mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id reachable by links of ``max_bits`` or fewer differing bits. Null and empty texts
    have fingerprint 0 and are linked like any other; repeated rows stay; a null doc_id never names a component unless
    the whole component has none. An empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(docs, words))
    classes = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    linked = checkpointed(components(links(classes.select("bits"), max_bits)))
    rooted = classes.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    # Written first: Spark splits the rows of a very large component only if both sides of the join come as plain rows.
    lowest = checkpointed(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    named = rooted.join(lowest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by SimHash over four-word shingles."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
