"""Embedding groups against all pairs, and the laws of shuffled shards."""

import math

import numpy as np
import pytest
from evpulse.llm import embeddings, sharding
from evpulse.llm.embeddings import near_duplicates
from evpulse.llm.sharding import read_shards, write_shards, write_shuffled
from pyspark.sql import functions as F


@pytest.mark.parametrize("group_rows", [2048, 30])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(embeddings, "GROUP_ROWS", group_rows)
    random = np.random.default_rng(3)
    centres = random.standard_normal((40, 24))
    data = np.concatenate([centres, np.repeat(centres[:3], 60, axis=0) + 0.18 * random.standard_normal((180, 24)), centres[:2], centres[:1] * 2])
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 2)) for i, v in enumerate(data)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [math.nan] * 24, 1), (903, [None, *[1.0] * 23], 1), (904, rows[0][1], None), (905, [math.inf] * 24, 0), (906, [1.0, 2.0], 0), (907, [1.0, 2.0], 0), (908, [], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, cap string")
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows + odd[6:8]}
    near = {i: [j for j in units if len(units[i]) == len(units[j]) and (i + j) % 2 * (i < 900) == 0 and units[i] @ units[j] >= 0.93] for i in units}
    low = {i: i for i in units}
    while (new := {i: min(low[j] for j in js) for i, js in near.items()}) != low:
        low = new
    expected = [(i, len(near[i]) - 1, low[i], i == low[i]) if i in units else (i, 0, i, True) for i, *_ in rows + odd]
    assert sorted(map(tuple, near_duplicates(table).collect())) == expected
    assert near_duplicates(table.where("vec_id < 0")).count() == 0


def test_shards_hold_every_row_once_in_random_order(docs, spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_BUCKETS", 5)
    for name in ("a", "b"):
        write_shuffled(docs, str(tmp_path / name))
    got = read_shards(spark, str(tmp_path / "a"), 4).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(texts, key=str)
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    order = lambda rows: [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert order(got) == order(read_shards(spark, str(tmp_path / "b"), 4).collect()) != [i for i, _ in texts]


def test_more_shards_than_rows_and_no_rows(docs, no_docs, spark, tmp_path):
    write_shuffled(docs.limit(3), str(tmp_path / "few"))
    assert sorted((r.shard, r.slot) for r in read_shards(spark, str(tmp_path / "few"), 5).collect()) == [(0, 0), (1, 0), (2, 0)]
    write_shuffled(no_docs, str(tmp_path / "none"))
    assert read_shards(spark, str(tmp_path / "none"), 5).count() == 0


def test_stored_shards_keep_columns_with_any_name(docs, spark, texts, tmp_path):
    names = ["before", "place", "bucket", "row", "shard", "slot"]
    rows = docs.select("doc_id", "text", *(F.col("n").alias(c) for c in names))
    write_shards(rows, str(tmp_path / "work"), str(tmp_path / "shards"), 4)
    got = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(p.name for p in (tmp_path / "shards").glob("shard=*")) == [f"shard={i}" for i in range(4)]
    assert sorted((str(r.doc_id), r.before, r.place, r.bucket, r.row) for r in got.collect()) == sorted((str(i),) * 5 for i, _ in texts)
    assert got.select("shard", "slot").distinct().count() == len(texts)
