"""License scan: exact license phrases, and longer notices that may have been altered slightly.

Method: a notice with up to k edits, cut into k + 1 pieces, keeps one piece unchanged. Finding the pieces is a plain
substring search; only their surroundings are then matched with a bounded number of edits.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.llm.common import WORD_BYTES, by_bytes, read_table, texts_of


@dataclass(frozen=True)
class Notice:
    """Words, in lower case and with single spaces, that name a license; ``edits`` characters may differ."""

    label: str
    text: str
    edits: int = 0


PHRASES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))
NOTICES = (
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("gpl", "this program is free software you can redistribute it and or modify it", 6),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 2),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", 1),
)
SPANS = "array<struct<label:string,first_word:int,last_word:int,edits:int,exact:boolean>>"


def pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """``edits + 1`` pieces of about equal length, with their places in the notice."""
    cuts = [len(notice.text) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
    return [(a, notice.text[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


def places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def near(starts: list[int], width: int) -> Iterator[tuple[int, int]]:
    """First and last of each group of ``starts`` (sorted) that lie within ``width``."""
    at = 0
    while at < len(starts):
        first, stop = starts[at], bisect_right(starts, starts[at] + width)
        yield first, starts[stop - 1]
        at = stop


class NoticeSearch:
    def __init__(self, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES):
        self.phrases = [(p, f" {p.text} ".encode()) for p in phrases]
        self.notices = [(n, pieces(n), regex.compile(rb"(?be)\b(?:%s){e<=%d}\b" % (regex.escape(n.text.encode(), literal_spaces=True), n.edits))) for n in notices]

    def spans(self, words: list[bytes]) -> list[tuple[str, int, int, int, bool]]:
        """(label, first word, last word, edits, whether it is a phrase) of everything found, in order of place."""
        text = b" " + b" ".join(words) + b" "
        found = [(p.label, at, at + len(part) - 1, 0, True) for p, part in self.phrases for at in places(text, part)]
        for notice, parts, pattern in self.notices:
            seen, slack = 0, 2 * notice.edits
            for first, last in near(sorted({at - offset for offset, part in parts for at in places(text, part)}), slack):
                if last + slack < seen:
                    continue
                # The surroundings have room for one notice. Whole words at both ends, so that a cut never looks like a border of a word.
                a, size = text.rfind(b" ", 0, max(0, first - slack, seen) + 1) + 1, len(notice.text) + slack + 1
                if m := pattern.search(text, a, text.find(b" ", min(last + size, len(text) - 1))):
                    # A piece may also occur shortly before the notice; then its last words were out of reach.
                    if any(m.fuzzy_counts) and m.start() > last:
                        m = pattern.search(text, a, text.find(b" ", min(m.start() + size, len(text) - 1)))
                    seen = m.end()
                    found.append((notice.label, m.start() - 1, m.end(), sum(m.fuzzy_counts), False))
        out, word, at = [], 0, 1
        for label, start, stop, edits, exact in sorted(found, key=lambda x: x[1]):
            word, at = word + text.count(b" ", at, max(at, start + 1)), max(at, start + 1)
            out.append((label, word, word + text.count(b" ", start + 1, stop), edits, exact))
        return out


def license_notices(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(doc_id, n_words, spans) for every row of ``docs`` (doc_id, text).

    spans lists phrases (exact) and notices (with their number of edits) by their first word, counted from 0. Null and
    empty texts have no words and no spans; repeated rows are searched one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(phrases, notices)
        for batch in by_bytes(batches, "text"):
            counts, spans = [], []
            for text in texts_of(batch.column("text")):
                words = text.translate(WORD_BYTES).split()
                counts.append(len(words))
                spans.append([dict(zip(("label", "first_word", "last_word", "edits", "exact"), s)) for s in search.spans(words)])
            kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("edits", pa.int32()), ("exact", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, kind)], names=["doc_id", "n_words", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, n_words long, spans {SPANS}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document; the score is 1 for an exact phrase and falls with each edit."""
    found = license_notices(read_table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["first_word"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    score = F.coalesce(F.array_max(F.transform("spans", lambda s: 1 / (1 + 0.1 * s["edits"]))), F.lit(0.0)).cast("double")
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"), score.alias("score"))
