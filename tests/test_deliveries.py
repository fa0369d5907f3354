"""Ingestion of deliveries: any split over runs gives the same tables, and nothing is stored or counted twice."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from evpulse.plans import deliveries
from tests.rows import frame, sample


def batch(spark, delivery_id: int, rows: list[dict]):
    return frame(spark, rows).select(F.lit(delivery_id).cast("long").alias("delivery_id"), "*")


def tables(spark, root: str) -> tuple[Counter, Counter]:
    return (Counter(map(tuple, deliveries.stored_samples(spark, root).collect())),
            Counter(map(tuple, deliveries.daily_health_inputs(spark, root).collect())))


def test_runs_add_up_and_repeats_change_nothing(spark, scratch):
    # Made-up deliveries: the second repeats samples of the first, one of them with NaN, and has a bad time.
    hot = sample("EV-1", 3, speed=float("nan"))
    first = batch(spark, 1, [sample("EV-1", i) for i in range(3)] + [hot, hot])
    second = batch(spark, 2, [sample("EV-1", 2), hot, sample("EV-1", 2, speed=51.0), sample("EV-2", 0), sample("EV-2", 1, timestamp="N/A")])
    again = batch(spark, 3, [sample("EV-1", i) for i in range(3)])
    for part in (first, second, second, again):
        deliveries.ingest_deliveries(part, f"{scratch}/steps")
    deliveries.ingest_deliveries(first.union(second).union(again), f"{scratch}/once")
    stored, days = tables(spark, f"{scratch}/steps")
    assert (stored, days) == tables(spark, f"{scratch}/once")
    assert Counter(r[0] for r in stored.elements()) == {1: 4, 2: 2}
    assert {r[0]: r[2] for r in days} == {"EV-1": 5, "EV-2": 1}
    log = {r["delivery_id"]: (r["received"], r["stored"], r["repeated"], r["quarantined"])
           for r in deliveries.delivery_log(spark, f"{scratch}/steps").collect()}
    assert log == {1: (5, 4, 1, 0), 2: (5, 2, 2, 1), 3: (3, 0, 3, 0)}
    assert [(r["delivery_id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/steps/quarantine").collect()] == [(2, "bad_timestamp")]


@pytest.mark.parametrize("stop_at", ["quarantine", "days", "deliveries"])
def test_stopped_run_is_redone_without_repeats(spark, scratch, monkeypatch, stop_at):
    first, second = batch(spark, 1, [sample("EV-1", i) for i in range(3)]), batch(spark, 2, [sample("EV-1", i) for i in range(1, 6)])
    deliveries.ingest_deliveries(first, scratch)
    before = tables(spark, scratch)
    write = type(first.write).parquet

    def stopping(self, path, *args, **kwargs):
        if f"/{stop_at}" in path:
            raise KeyboardInterrupt
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(type(first.write), "parquet", stopping)
    with pytest.raises(KeyboardInterrupt):
        deliveries.ingest_deliveries(second, scratch)
    monkeypatch.undo()
    assert tables(spark, scratch) == before
    deliveries.ingest_deliveries(second, scratch)
    stored, days = tables(spark, scratch)
    assert sum(stored.values()) == 6 and [r[2] for r in days] == [6]


def test_split_of_given_deliveries_does_not_matter(spark, data_dir, scratch):
    tables_dir = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(f"{tables_dir}/telemetry_deliveries.parquet")
    middle = raw.agg(F.floor(F.avg("delivery_id"))).first()[0]
    deliveries.ingest_deliveries(raw.where(F.col("delivery_id") <= middle), scratch)
    got = Counter(map(tuple, deliveries.telemetry_delivery_ingest(spark, tables_dir, scratch).collect()))
    assert got == Counter(map(tuple, deliveries.telemetry_delivery_ingest(spark, tables_dir, f"{scratch}/once").collect()))
