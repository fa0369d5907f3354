"""Condition texts, places, load cycles, daily summaries, stored results and snapshot differences against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from evpulse.functions.conditions import ConditionError, condition
from evpulse.operators import patterns, places, samples, snapshots
from evpulse.plans import jobs, monitor, periods, sessions, tables
from evpulse.schema import SIGNAL_COLUMNS, TELEMETRY_COLUMNS
from tests.rows import frame, sample


@pytest.mark.parametrize("text, want", [
    ("a > 1", {2, 4}), ("A>1 AND b <= 2", {2}), ("a < 3 or b > 3 and a > 9", {1, 2}), ("(a < 3 or b > 3) and a > 1.5", {2, 4}),
    (" ( a >= -1e0\nand (b<3) ) ", {1, 2}), ("b > 0 or a > 0", {1, 2, 3, 4}), ("a < .5", set())])
def test_conditions(spark, text, want):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 2.0), (3, None, 3.0), (4, 4.0, 4.0)], "id int, a double, b double")
    assert {r.id for r in df.where(condition("r", text, ["a", "b"])).collect()} == want


@pytest.mark.parametrize("text, position", [
    ("", 0), ("a >", 0), ("a > 1 b < 2", 6), ("a > 1 and", 9), ("(a > 1", 6), ("a > 1)", 5), ("c > 1", 0), ("a > b", 0), ("a = 1", 0),
    ("a > 1 and or b > 1", 10), ("() a > 1", 1), ("a > 1; drop table x", 5), ("a > 1 and not b > 1", 10), ("a > 1.2.3", 0), ("sleep(9) > 1", 0)])
def test_other_texts_are_refused_with_their_position(text, position):
    with pytest.raises(ConditionError, match="rule 'my rule'") as error:
        condition("my rule", text, ["a", "b"])
    assert error.value.position == position


def test_a_rule_as_text_finds_what_the_rules_table_finds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rules = spark.read.parquet(f"{folder}/alert_rules.parquet").where(F.col("enabled") & F.col("signal").isin(*TELEMETRY_COLUMNS)).collect()
    found = monitor.condition_alerts(spark, folder, {r.alert_type: f"{r.signal} {r.comparison} {r.threshold}" for r in rules})
    want = monitor.threshold_alerts(spark, folder).groupBy("alert_type").count().collect()
    assert {tuple(r) for r in found.groupBy("rule").count().collect()} == {tuple(r) for r in want} != set()
    assert monitor.condition_alerts(spark, folder, {}).count() == 0


def plain_places(rows: list[tuple], radius: float) -> list[tuple]:
    def apart(a, b):
        (p, q), (r, s) = (map(math.radians, x[3:]) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))

    rows, group = [r for r in rows if None not in r[3:]], {}
    for i in range(len(rows)):
        group.setdefault(i, i)
        todo = [i]
        while todo:
            a = todo.pop()
            for b in range(len(rows)):
                if b not in group and apart(rows[a], rows[b]) <= radius:
                    group[b] = group[i]
                    todo.append(b)
    members = defaultdict(list)
    for i, g in group.items():
        members[g].append(rows[i])
    out = []
    for rs in members.values():
        first = min(rs, key=lambda r: (r[1], r[0]))
        energies = [r[2] for r in rs if r[2] is not None]
        out.append((first[1], first[0], *first[3:], len(rs), len({r[0] for r in rs}), round(sum(energies), 6) if energies else None))
    return sorted(out)


def test_charging_places_equal_plain_clustering(spark):
    pick, start = random.Random(2), dt.datetime(2024, 3, 1)
    centers = [(30.0, 120.0), (30.001, 120.0), (-89.999, 10.0), (10.0, 179.9999), (60.0, 5.0)]
    rows = []
    for i in range(300):
        lat, lon = pick.choice(centers)
        lat, lon = max(-90.0, lat + pick.gauss(0, 0.004)), lon + pick.gauss(0, 0.004)
        rows.append((f"EV-{pick.randint(1, 40)}", start + dt.timedelta(minutes=i), pick.choice([None, 1.5, 7.25]), lat, lon - 360 * (lon > 180)))
    rows += [("EV-X", start, 1.0, None, 1.0), ("EV-Y", start, 1.0, *rows[0][3:])]
    df = spark.createDataFrame(rows, "vehicle_id string, start_time timestamp, energy_kwh double, latitude double, longitude double")
    got = sorted((*tuple(r)[:-1], None if r.energy_kwh is None else round(r.energy_kwh, 6)) for r in places.charging_places(df).collect())
    want = plain_places(rows, 200)
    assert got == want and 5 < len(want) < 200


def test_places_of_a_table_hold_every_located_session(spark, data_dir):
    found = sessions.charging_places(spark, f"{data_dir}/sf0.01")
    assert 0 < found.agg(F.sum("sessions")).first()[0] <= sessions.charging_sessions(spark, f"{data_dir}/sf0.01").count()


def plain_cycles(values: list[float]) -> Counter:
    points = [v for i, v in enumerate(values) if not i or v != values[i - 1]]
    points = [v for i, v in enumerate(points) if i in (0, len(points) - 1) or (v > points[i - 1]) != (points[i + 1] > v)]
    size = lambda i: round(abs(points[i + 1] - points[i]), 2)
    counts, total = Counter(), max(0, len(points) - 1) / 2
    while inner := next((i for i in range(1, len(points) - 2) if size(i) <= min(size(i - 1), size(i + 1))), None):
        counts[size(inner) // 50 * 50] += 1
        del points[inner : inner + 2]
    counts.update({k: n / 2 for k, n in Counter(size(i) // 50 * 50 for i in range(len(points) - 1)).items()})
    assert sum(counts.values()) == total
    return counts


def test_load_cycles_don_t_depend_on_blocks(spark):
    pick, torque = random.Random(3), {"a": [], "b": [5.0], "c": [], "d": [1.0, 1.0, 1.0]}
    torque["a"] = [round(pick.gauss(0, 150), 2) for _ in range(500)]
    torque["c"] = [pick.choice([0.0, 50.0, 100.0, -100.0, None]) for _ in range(400)]
    rows = [(v, i, t) for v, ts in torque.items() for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "vehicle_id string, seq long, motor_torque double").repartition(3)
    want = {(v, k): n for v, ts in torque.items() for k, n in plain_cycles([t for t in ts if t is not None]).items()}
    for block in (7, 1 << 17):
        got = patterns.load_cycles(df, block_rows=block).collect()
        assert {(r.vehicle_id, r.range_from): r.cycles for r in got} == want


def test_figures_of_any_days_come_from_daily_summaries(spark, data_dir, scratch):
    valid = tables.valid_samples(spark, f"{data_dir}/sf0.01").withColumn("day", F.to_date("ts")).cache()
    days = sorted(r.day for r in valid.select("day").distinct().collect())
    periods.summarise_days(valid.where(F.col("day") < days[-1]), scratch)
    periods.summarise_days(valid.where(F.col("day") >= days[-2]), scratch)  # one day anew, one day more
    for found in (periods.period_figures(spark, scratch), periods.period_figures(spark, scratch, [(days[1], days[-1])])):
        for r in found.where(F.col("signal").isin("speed", "battery_soc")).collect():
            rows = valid.where(F.col("day").between(r.first_date, r.last_date)).select("vehicle_id", r.signal).toPandas()
            values = np.sort(rows[r.signal].dropna())
            assert (r["count"], r.min_value, r.max_value) == (len(values), values[0], values[-1])
            assert abs(r.vehicles - rows.vehicle_id.nunique()) <= 0.05 * r.vehicles
            for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
                assert (values < value).sum() <= (q + 0.01) * len(values) and (values > value).sum() <= (1.01 - q) * len(values)
    weeks = periods.period_figures(spark, scratch)
    assert weeks.count() == 13 * len({d - dt.timedelta(days=d.weekday()) for d in days}) and len(SIGNAL_COLUMNS) == 13


def test_stored_results_come_back_typed(spark, data_dir, scratch):
    counts = {r.table: r.row_count for r in jobs.fleet_batch_job(spark, f"{data_dir}/sf0.001", scratch).collect()}
    stored, found = jobs.read_result_tables(spark, scratch), jobs.fleet_result_tables_read(spark, "", scratch)
    assert {r.result_table: r["count"] for r in found.groupBy("result_table").count().collect()} == counts
    for name, table in stored.items():
        own = found.where(F.col("result_table") == name).select(*(F.col(c) for c in table.columns if c in found.columns))
        assert len(own.columns) == len(table.columns)
        assert own.exceptAll(table.select(*own.columns)).count() == 0
    assert jobs.all_result_rows(spark, f"{scratch}/nothing").count() == 0


def test_snapshot_differences(spark):
    nan = float("nan")
    same = [sample("a", i, speed=nan if i % 2 else None) for i in range(50)]
    before = frame(spark, [*same, sample("a", 60, speed=0.0), sample("a", 61), sample("b", 1, speed=None, brake=1.0), sample("c", 1), sample("d", 1, speed=nan)])
    after = frame(spark, [*same, sample("a", 60, speed=-0.0), sample("a", 61), sample("a", 61), sample("b", 1, speed=1.0, brake=None), sample("d", 1, speed=None)])
    got = Counter((r.vehicle_id, r.copies_before, r.copies_after, r.change) for r in snapshots.snapshot_diff(before, after).collect())
    assert got == Counter([("a", 1, 2, "recounted"), ("b", 1, 0, "removed"), ("b", 0, 1, "added"), ("c", 1, 0, "removed"), ("d", 1, 0, "removed"), ("d", 0, 1, "added")])
    assert snapshots.snapshot_diff(after, after).count() == 0


def test_hours_don_t_cut_the_past(spark):
    """A sensor that jumps at the turn of an hour, after a minute of steady readings."""
    rows = [sample("a", i, timestamp=f"2024-03-01 09:59:{i:02d}.000", battery_soc=50.0) for i in range(60)]
    rows.append(sample("a", 0, timestamp="2024-03-01 10:00:00.000", battery_soc=90.0))
    got = patterns.sensor_outliers(samples.valid_samples(frame(spark, rows))).collect()
    assert [(r.signal, r.value, r.past_mean) for r in got] == [("battery_soc", 90.0, 50.0)]
