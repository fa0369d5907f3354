"""Removes passages that occur more than once in a corpus, byte for byte.

Method: suffix arrays of shards of the text, built by induced sorting (``suffixes``). Places that the arrays put side by side
and that share ``width`` bytes start a repeated string.

The shards are made so that equal strings meet in one of them. A string's *anchor* is the least hash of the short grams
inside it, so equal strings have equal anchors. Successive strings of a text mostly share theirs and form one segment; a
segment whose anchor occurs nowhere else holds no repeated string and is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.llm.common import by_bytes, checkpointed, flat_bytes, read_table, whole_groups
from evpulse.llm.linking import BROADCAST_ROWS
from evpulse.llm.suffixes import common_prefixes, suffix_array

WIDTH = 200
#: Bytes of a gram. Shorter grams make longer segments, but more of them share an anchor by chance.
GRAM = 48
#: Strings that start in one segment at most; only texts that repeat themselves reach it.
SEGMENT = 400
#: Different segments of one anchor that one task may sort. Those of a more frequent anchor are dealt out string by string.
GROUP_ROWS = 4096
#: Bytes hashed at once, which bounds memory for very long texts.
CHUNK = 1 << 20
#: A byte that UTF-8 never uses, put between segments.
BORDER = b"\xff"
BASE = 0xD6E8FEB86659FD93
#: Bits that hold a place in a chunk.
PLACE_BITS = np.uint64((1 << 21) - 1)
SEGMENT_COLUMNS = "doc long, mark long, key long, content long, start int, strings int, anchors int"


def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Anchors:
    """Finds segments by rolling hashes; one object serves many texts."""

    def __init__(self, width: int, gram: int):
        self.width, self.gram = width, gram
        self.up, self.down = powers(BASE, CHUNK + width), powers(pow(BASE, -1, 1 << 64), CHUNK + width)

    def segments(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(text, anchor, hash of the content, start in ``data``, strings, anchors) of all segments of texts that end at ``ends``.

        anchors is 2 if the anchor occurs more than once in the segment.
        """
        for at in range(0, len(data) - self.width + 1, CHUNK):
            part = data[at : at + CHUNK + self.width - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part + np.uint64(1)) * self.up[: len(part)], out=sums[1:])
            hashes = mixed((sums[self.gram :] - sums[: -self.gram]) * self.down[: len(part) - self.gram + 1])
            # Of equal hashes the leftmost counts, so equal strings have their anchor at the same place.
            least = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
            grams, seen = self.width - self.gram + 1, 1
            while seen < grams:
                step = min(seen, grams - seen)
                least, seen = np.minimum(least[:-step], least[step:]), seen + step
            place = (least & PLACE_BITS).view(np.int64)
            key = hashes[place]
            texts = np.searchsorted(ends, np.arange(at, at + len(least)), side="right")
            new = np.flatnonzero((key[1:] != key[:-1]) | (texts[1:] != texts[:-1])) + 1
            starts = np.append(0, new)
            sizes = np.diff(np.append(starts, len(least)))
            long = np.flatnonzero(sizes > SEGMENT)
            starts = np.sort(np.concatenate([starts, *(np.arange(SEGMENT, sizes[i], SEGMENT) + starts[i] for i in long)]))
            text = texts[starts]
            strings = np.minimum(np.append(starts[1:], len(least)), ends[text] - self.width + 1 - at) - starts
            whole = strings > 0
            starts, strings, text = starts[whole], strings[whole], text[whole]
            content = mixed((sums[starts + strings + self.width - 1] - sums[starts]) * self.down[starts])
            anchors = 1 + (place[starts] != place[starts + strings - 1])
            yield text, key[starts].view(np.int64), content.view(np.int64), starts + at, strings, anchors


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with doc and mark, which only repeated rows share."""
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit(1), "text")), "mark": F.xxhash64("text")})


def segments(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """The segments of all ``texts`` (doc, mark, start, text), where start is the place of the text in its document."""

    names = [c.split()[0] for c in SEGMENT_COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(width, gram)
        for batch in by_bytes(batches, "text", CHUNK):
            data, offsets = flat_bytes(batch.column("text"))
            doc, mark, start = (batch.column(c).to_numpy() for c in ("doc", "mark", "start"))
            for text, key, content, at, *counts in anchors.segments(data, offsets[1:]):
                small = [x.astype(np.int32) for x in (at - offsets[text] + start[text], *counts)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[text], mark[text], key, content, *small)], names=names)

    return texts.select("doc", "mark", "start", "text").mapInArrow(run, SEGMENT_COLUMNS)


def sharing_anchors(found: DataFrame) -> DataFrame:
    """The segments whose anchor occurs more than once."""
    return checkpointed(found.join(found.groupBy("key").agg(F.sum("anchors").alias("n")).where("n > 1").select("key"), "key"))


def with_text(docs: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """``places`` (doc, mark, start, strings and others) with doc_id and the bytes of each segment."""
    others = [F.col(c) for c in places.columns if c not in ("doc", "mark")]
    wanted = places.groupBy("doc", "mark").agg(F.collect_list(F.struct(*others)).alias("places"))
    cut = lambda x: F.struct(x.alias("place"), F.substring(F.col("text").cast("binary"), x["start"] + 1, x["strings"] + width - 1).alias("text"))
    found = docs.join(wanted, ["doc", "mark"])
    return found.select("doc_id", "doc", "mark", F.inline(F.transform("places", cut))).select("doc_id", "doc", "mark", "place.*", "text")


def repeated_strings(texts: list[bytes], copies: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (text, first place, place after the last) at which strings start that occur elsewhere in ``texts`` too.

    A text that stands for several copies repeats as a whole.
    """
    data = np.frombuffer(BORDER.join(texts) + BORDER, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + 1) - sizes - 1
    before, shared = common_prefixes(data, suffix_array(data), width)
    rows = np.flatnonzero(shared >= width)
    rows = rows[rows + width <= (starts + sizes)[np.searchsorted(starts, rows, side="right") - 1]]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[copies > 1]] = 1
    edges[(starts + sizes - width + 1)[copies > 1]] -= 1
    found = np.cumsum(edges[:-1], dtype=np.int8) > 0
    found[rows] = found[before[rows]] = True
    change = np.flatnonzero(np.diff(found, prepend=False, append=False))
    first, last = change[::2], change[1::2]
    text = np.searchsorted(starts, first, side="right") - 1
    return text, first - starts[text], last - starts[text]


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc, mark, spans) of the texts of ``docs`` (with ``with_keys``) that hold repeated strings of ``width`` bytes.

    spans lists bytes as (first, past): a run of repeated strings, from its first byte to the byte after its last.
    """
    whole = docs.select("doc", "mark", F.lit(0).alias("start"), "text")
    places = sharing_anchors(segments(whole, width, min(GRAM, width)))
    groups = places.groupBy("key", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc", "mark", "start", "strings")).alias("place"))
    crowded = checkpointed(groups.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS).select("key"))
    if not crowded.isEmpty():
        dense = checkpointed(places.join(crowded, "key", "left_semi").select("doc", "mark", "start", "strings"))
        texts = docs.join(F.broadcast(dense.select("doc", "mark").distinct()), ["doc", "mark"], "left_semi") if dense.count() <= BROADCAST_ROWS else docs
        single = checkpointed(with_text(texts, dense, width).drop("doc_id"))
        single = sharing_anchors(segments(single, width, width))
        places = places.join(crowded, "key", "left_anti").unionByName(single)
        groups = places.groupBy("key", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc", "mark", "start", "strings")).alias("place"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"]):
            text, first, last = repeated_strings(table["text"].to_pylist(), table["n"].to_numpy(), width)
            key, content = (table[c].to_numpy()[text] for c in ("key", "content"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, content, first, last)], names=["key", "content", "first", "last"])

    # With doc_id, which isn't needed here, the texts are shuffled just as remove_repeats() does, so Spark does it once for both.
    shards = with_text(docs, groups.select("key", "content", "n", "place.*"), width).select("doc_id", "key", "content", "n", "text")
    runs = shards.repartition("key").sortWithinPartitions("key").mapInArrow(find, "key long, content long, first long, last long")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + width - 1).alias("past"))
    return places.join(runs, ["key", "content"]).groupBy("doc", "mark").agg(F.collect_list(span).alias("spans"))


def without_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the bytes in ``spans`` (first, past), and the number of stretches removed."""
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 1], -1)
    keep = np.cumsum(edges[:-1]) == 0
    return np.frombuffer(text, np.uint8)[keep].tobytes(), int(np.count_nonzero(np.diff(keep.astype(np.int8), prepend=1) < 0))


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text; other columns are ignored).

    Every byte that lies in a string of ``width`` bytes which also starts elsewhere, in the same text or another, is removed.
    kept holds the other bytes; cuts may fall inside a character. All copies of a passage go, the first one too, and repeated
    rows count as copies. Null and short texts are kept as they are; a null doc_id stays null.
    """
    docs = with_keys(docs.select("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            out, lists = [], batch.column("spans")
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                text = text.as_py() or b""
                spans = lists[i].values
                kept, n = (text, 0) if spans is None else without_spans(text, np.column_stack([spans.field("first"), spans.field("past")]))
                out.append((len(text), len(text) - len(kept), n, kept))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = docs.join(repeated_spans(docs, width), ["doc", "mark"], "left").select("doc_id", "text", "spans", "doc", "mark")
    return marked.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur twice are gone."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
