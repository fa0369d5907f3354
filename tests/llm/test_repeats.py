"""Suffix arrays against plain sorting, and removed passages against a count of all strings."""

import random
from collections import Counter

import numpy as np
import pytest
from evpulse.llm import repeats
from evpulse.llm.suffixes import common_prefixes, suffix_array


def odd_texts() -> list[bytes]:
    pick = random.Random(3)
    texts = [b"", b"a", b"ab", b"ba", b"mississippi", b"aaaa", b"banana", b"\x00\x00\xff\x00", b"ab" * 60]
    texts += [bytes(pick.choices(range(97, 97 + k), k=n)) for k in (1, 2, 3, 20) for n in (5, 50, 700)]
    part = bytes(pick.choices(range(97, 101), k=150))
    return [*texts, part + b"x" + part + b"y" + part + part]


@pytest.mark.parametrize("text", odd_texts())
def test_suffixes_are_in_order_and_share_what_they_share(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    if len(text) > 1:
        before, shared = common_prefixes(data, order)
        for a, b in zip(order, order[1:]):
            same = next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or b + k >= len(text)), len(text))
            assert (before[b], shared[b]) == (a, min(same, len(text) - max(a, b)))
        assert ((common_prefixes(data, order, 20)[1] >= 20) == (shared >= 20)).all()


def plain(texts: list[str | None], width: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - width + 1):
            if counts[d[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), len(d) - len(kept), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return out


def check(df, rows, width):
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df, width).collect()), key=str)
    assert got == sorted(((i, *x) for (i, _), x in zip(rows, plain([t for _, t in rows], width))), key=str)


def test_removed_bytes_equal_a_count_of_all_strings(docs, texts):
    check(docs, texts, repeats.WIDTH)


@pytest.mark.parametrize("group_rows", [3, 4096])
def test_passages_shared_by_many_texts(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(repeats, "CHUNK", 512)
    pick = random.Random(5)
    letters = lambda n: "".join(pick.choices("abcdefgh é", k=n))
    passages = [letters(n) for n in (40, 50, 60, 61, 130, 400)]
    rows = [(i, letters(pick.randint(0, 90)) + pick.choice(passages) + letters(pick.randint(0, 90)) + pick.choice(passages)) for i in range(60)]
    rows += [(100, "ab" * 700), (101, "ba" * 300), (102, None), (103, ""), (None, passages[5]), (None, None), (100, "ab" * 700)]
    check(spark.createDataFrame(rows, "doc_id long, text string"), rows, 60)


def test_no_documents(no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0
