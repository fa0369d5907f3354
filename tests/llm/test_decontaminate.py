"""Hit words and items against a search for every window in every text."""

import re

import pytest
from evpulse.llm import decontaminate
from evpulse.llm.decontaminate import contamination


def words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, size=10):
    out = []
    windows = [(i, w[k : k + size]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - size + 1))]
    for doc, text in texts:
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in (k for k, x in enumerate(w) if x == window[0] and w[k : k + len(window)] == window):
                hit.update(range(k, k + len(window)))
                found |= {str(item)} - {"None"}
        out.append((doc, len(w), len(hit), len(found), sorted(found), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("filter_bits", [1 << 24, 64])
def test_hits_equal_those_of_a_full_search(spark, docs, texts, monkeypatch, filter_bits):
    monkeypatch.setattr(decontaminate, "FILTER_BITS", filter_bits)
    long = words(texts[0][1])
    items = [(1, " ".join(long[:40]).upper()), (10, " ".join(long[30:44])), (2, "two words"), (3, "WORD"), (4, None), (5, "..."), (None, " ".join(long[100:111])), (6, "never seen at all"), (7, texts[30][1]), (7, texts[31][1]), (8, texts[30][1])]
    few = [t for t in texts if len(t[1] or "") < 10_000]
    got = contamination(docs.where("text is null or length(text) < 10000"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain(few, items)


def test_empty_tables(spark, docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination(no_docs, nothing).count() == 0
    assert not contamination(docs, nothing).where("contaminated or n_hit <> 0 or n_items <> 0").count()
