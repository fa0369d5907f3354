"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash
from evpulse.llm import linking, simhash
from evpulse.llm.simhash import fingerprint, links, simhash_groups


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list, marks: list[int], bits: int = 4) -> list:
    found = [i if i is not None else float("inf") for i in ids]
    near = [[j for j, b in enumerate(marks) if (a ^ b).bit_count() <= bits] for a in marks]
    while (new := [min(found[j] for j in js) for js in near]) != found:
        found = new
    return [None if f == float("inf") else f for f in found]


def test_groups_equal_those_of_all_pairs(docs, texts):
    got = sorted(map(tuple, simhash_groups(docs).collect()), key=str)
    marks = [plain_fingerprint(t) for _, t in texts]
    components = plain_components([i for i, _ in texts], marks)
    assert got == sorted([(i, f"{m:016x}", c) for (i, _), m, c in zip(texts, marks, components)], key=str)


def test_chunks_do_not_change_a_fingerprint(texts, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert fingerprint(texts[0][1].encode()) == plain_fingerprint(texts[0][1])


def test_dense_fingerprints_split_over_tasks_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 5)
    pick = random.Random(4)
    marks = {pick.getrandbits(64) for _ in range(40)}
    for m in list(marks)[:8]:
        for _ in range(40):
            m ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5)))
            marks.add(m)
    signed = [int(np.uint64(m).view(np.int64)) for m in sorted(marks)]
    found = linking.components(links(spark.createDataFrame([(m,) for m in signed], "bits long")))
    roots = {r.node: r.root for r in found.collect()}
    assert [roots.get(m, m) for m in signed] == plain_components(signed, [m & (1 << 64) - 1 for m in signed])


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100)] + [(1000, 1000 + i) for i in range(300)] + [(5000, 5000)]
    roots = {r.node: r.root for r in linking.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(101)}, **{1000 + i: 1000 for i in range(300)}}


def test_no_documents(no_docs):
    assert simhash_groups(no_docs).count() == 0
