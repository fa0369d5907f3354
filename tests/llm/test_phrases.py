"""Collocations against counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from evpulse.llm.phrases import Words, collocations


def plain(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent, found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        most: Counter = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                most[p[:2]], most[p[1:]] = max(most[p[:2]], a), max(most[p[1:]], a)
        for p, a in frequent.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * most[p] < 50 * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    pick = random.Random(11)
    words = ["the", "The", "a", "of", "é", "x" * 3000, "No", "ab", "ba", "ß\x00", "😀"] + [f"w{i}" for i in range(20)]
    said = lambda n: "".join(w + pick.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "!"]) for w in pick.choices(words, weights=[9, 3, 5, 5, *[1] * (len(words) - 4)], k=n))
    return [(None, None), ("en", ""), ("en", " .. \n"), (None, said(400))] + [(pick.choice(["en", "de"]), said(pick.randint(1, 300))) for _ in range(60)] + [("en", "new york city " * 50)] * 3


def test_phrases_equal_counts_of_all(spark, rows):
    df = spark.createDataFrame([(lang, t, "1", "2") for lang, t in rows], "lang string, text string, n string, id string").repartition(5)
    got = sorted(map(tuple, collocations(df, 4, 0.5, 40).collect()))
    assert got == plain(rows, 4, 40)


def test_chunks_do_not_change_words(rows):
    texts, langs = [(t or "").encode() for _, t in rows], [lang or "und" for lang, _ in rows]
    for whole, parts in zip(Words(3).split(texts, langs)[1:], Words(3, 7).split(texts, langs)[1:]):
        assert np.array_equal(whole, parts)


def test_no_documents(no_docs):
    assert collocations(no_docs).count() == 0
