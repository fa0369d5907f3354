"""Sources and restartable jobs: decoding, snapshot choice, ingestion, merges and harvests."""

from __future__ import annotations

import json
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from evpulse.plans import health as health_plans
from evpulse.plans import jobs
from evpulse.schema import CATALOG_RESPONSE_SCHEMA, HEALTH_LOG_SCHEMA
from evpulse.sources import catalog, health_log, store
from evpulse.sources.telemetry import latest_snapshot
from tests.rows import frame, sample


def test_decode_scores_and_alerts(spark):
    # Made-up saved report texts, including a cut-off dict and a bare message.
    rows = [
        ("{'motor': np.float64(90.44), 'battery': 83.2, 'operation': np.float64(86.29)}", "[]"),
        ("{'motor': 74.15, 'battery': 68.64}", "['Hard acceleration: max 86.2 %', \"it's hot\"]"),
        ("", "Heavy braking: mean brake 142.4 %, anticipate traffic"),
        ("{'motor': np.float64(74.15), 'batt", "['a', 'b']"),
    ]
    df = spark.createDataFrame(rows, "s string, a string")
    got = df.select(health_log.decode_scores("s").alias("m"), health_log.decode_alerts("a").alias("l")).collect()
    assert got[0]["m"] == {"motor": 90.44, "battery": 83.2, "operation": 86.29}
    assert got[0]["l"] == []
    assert got[1]["m"] == {"motor": 74.15, "battery": 68.64}
    assert got[1]["l"] == ["Hard acceleration: max 86.2 %", "it's hot"]
    assert got[2]["m"] is None
    assert got[2]["l"] == ["Heavy braking: mean brake 142.4 %, anticipate traffic"]
    assert got[3]["m"] is None and got[3]["l"] == ["a", "b"]


def test_latest_snapshot_by_name_only(spark):
    t = datetime(2024, 3, 1)
    rows = [("data/raw/ev_can_data_20240301_000000.csv", 1, datetime(2024, 3, 30)),
            ("data/raw/ev_can_data_20240302_000000.csv", 2, t),
            ("data/raw/EV_CAN_DATA_20240401_000000.csv", 3, t),
            ("data/raw/ev_can_data_20240331_235959.csv.tmp", 4, t),
            ("data/raw/ev_can_data_20240315_120000", 5, t),
            ("data/raw/notes.txt", 6, t)]
    df = spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp")
    got = latest_snapshot(df).collect()
    assert [r["path"] for r in got] == ["data/raw/ev_can_data_20240302_000000.csv"]
    assert latest_snapshot(df.where(F.col("size_bytes") > 2)).count() == 0


def bodies():
    """Made-up stored search responses in the three layouts, with repeats and bad bodies."""
    fig = {"items": [{"id": 2, "title": " fleet  data ", "doi": "10.1/a", "url": "u2", "published_date": "2020-01-01",
                      "files": [{"key": "a.csv", "size": 10, "type": "csv", "checksum": "md5:x"}]},
                     {"id": "3", "title": "batéria", "url": "u3", "published_date": "2021-01-01"}]}
    zen = {"hits": {"hits": [{"id": 2, "doi": "10.2/b", "links": {"self": "z2"},
                              "metadata": {"title": "z", "publication_date": "2019-01-01"},
                              "files": [{"key": "b.csv", "size": 5, "type": "csv", "checksum": "md5:y"}]}]}}
    men = {"data": [{"id": 9, "name": "m", "href": "h9", "created": "2018-01-01T00:00:00Z"}]}
    t = datetime(2024, 3, 1)
    return [(1, "figshare", json.dumps(fig), t), (2, "zenodo", json.dumps(zen, ensure_ascii=False), t),
            (3, "mendeley", json.dumps(men), t), (4, "figshare", json.dumps(fig), t),
            (5, "figshare", '{"items": [{"id": 2, "ti', t), (6, "dryad", json.dumps(fig), t),
            (7, "zenodo", "<html>down</html>", t), (8, "mendeley", None, t)]


def test_catalog_normalize_and_dedup(spark):
    responses = spark.createDataFrame(bodies(), CATALOG_RESPONSE_SCHEMA)
    listings = catalog.catalog_normalize(responses)
    rows = {(r["response_id"], r["pos"]): r for r in listings.collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0), (3, 0), (4, 0), (4, 1)}
    assert rows[(1, 0)]["title"] == " fleet  data " and rows[(1, 1)]["title"] == "batéria"
    assert rows[(1, 1)]["files"] == "[]" and rows[(1, 1)]["doi"] is None
    assert json.loads(rows[(2, 0)]["files"]) == [{"key": "b.csv", "size": 5, "type": "csv"}]
    assert json.loads(rows[(1, 0)]["files"])[0]["checksum"] == "md5:x"
    assert rows[(3, 0)]["doi"] is None and rows[(3, 0)]["url"] == "h9"
    dedup = {(r["source"], r["id"]): r for r in catalog.catalog_dedup(listings).collect()}
    assert dedup[("figshare", "2")]["response_id"] == 1 and dedup[("figshare", "2")]["copies"] == 2
    assert ("zenodo", "2") in dedup


def test_harvest_restart_adds_nothing_twice(spark, scratch):
    responses = spark.createDataFrame(bodies(), CATALOG_RESPONSE_SCHEMA)
    state = os.path.join(scratch, "harvest")
    jobs.harvest_batch(spark, responses.where("response_id >= 3"), state)
    jobs.harvest_batch(spark, responses.where("response_id < 5"), state)
    jobs.harvest_batch(spark, responses, state)
    got = {tuple(r) for r in jobs.catalog_listing(spark, state).collect()}
    want = {tuple(r) for r in catalog.catalog_dedup(catalog.catalog_normalize(responses), with_copies=False).collect()}
    assert got == want
    assert store.read_all_versions(spark, state, "rejected").count() == 4
    assert store.read_all_versions(spark, state, "processed").count() == 8


def test_a_batch_rewrites_only_its_own_buckets(spark, scratch):
    table = lambda rows: spark.createDataFrame(rows, "k long, x long")
    store.commit(spark, scratch, {}, {"t": (table([(i, 0) for i in range(500)]), ("k",))})
    few = table([(3, 1), (4, 1)])
    touched = store.touched_buckets(few, "k")
    old = store.read_buckets(spark, scratch, "t", touched)
    assert 2 <= old.count() < 100
    store.commit(spark, scratch, {}, {"t": (old.where("k not in (3, 4)").union(few), ("k",))})
    assert sorted(os.listdir(f"{scratch}/v=2/t/rows"))[-len(touched):] == sorted(f"bucket={b}" for b in touched)
    assert {tuple(r) for r in store.read_buckets(spark, scratch, "t").collect()} == {(i, int(i in (3, 4))) for i in range(500)}
    # A step that stops before its commit changes nothing.
    few.write.parquet(f"{scratch}/v=3/t/rows/bucket=0")
    assert store.read_buckets(spark, scratch, "t").count() == 500


def log_rows():
    """Made-up saved reports, with re-runs at the same time and a repeated row."""
    t1, t2 = datetime(2024, 3, 1, 8), datetime(2024, 3, 2, 8)
    return [("EV-1", 80.0, "good", "{'motor': 80.0}", t1, "[]", "Overall health 80 (good)."),
            ("EV-1", 70.0, "normal", "{'motor': 70.0}", t2, "[]", "Overall health 70 (normal)."),
            ("EV-1", 75.0, "normal", "{'motor': 75.0}", t2, "[]", "Overall health 75 (normal)."),
            ("EV-1", None, "critical", "{}", t2, "[]", "Overall health 0 (critical)."),
            ("EV-2", 90.0, "excellent", "{'motor': 90.0}", t1, "[]", "Overall health 90 (excellent)."),
            ("EV-2", 90.0, "excellent", "{'motor': 90.0}", t1, "[]", "Overall health 90 (excellent).")]


def test_health_history_merge_is_order_and_replay_independent(spark, scratch):
    log = spark.createDataFrame(log_rows(), HEALTH_LOG_SCHEMA)
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    health_plans.upsert_health_history(spark, log, a)
    health_plans.upsert_health_history(spark, log.where("overall_score < 75 or overall_score is null"), b)
    health_plans.upsert_health_history(spark, log, b)
    health_plans.upsert_health_history(spark, log.where("vehicle_id = 'EV-2'"), b)
    ga = {r["vehicle_id"]: r for r in health_plans.current_health(spark, a).collect()}
    gb = {r["vehicle_id"]: r for r in health_plans.current_health(spark, b).collect()}
    for got in (ga, gb):
        assert got["EV-1"]["overall_score"] == 75.0 and got["EV-1"]["report_count"] == 4
        assert got["EV-2"]["report_count"] == 1
        assert got["EV-1"]["component_scores"] == {"motor": 75.0}


def test_ingest_is_idempotent(spark, scratch):
    rows = [sample("EV-1", i) for i in range(30)] + [sample("EV-1", 3)] + [
        sample("EV-2", 1, timestamp="2024-13-45 25:61:00.000"), sample("EV-2", 2, timestamp=None),
        sample("EV-2", 4, speed=float("nan"))]
    raw = frame(spark, rows)
    out = os.path.join(scratch, "ingest")
    jobs.ingest_telemetry(raw, out)
    first = sorted(tuple(r) for r in jobs.read_clean_samples(spark, f"{out}/samples").collect())
    jobs.ingest_telemetry(raw, out)
    second = jobs.read_clean_samples(spark, f"{out}/samples")
    assert len(first) == second.count() == 31
    assert second.where(F.col("speed").isNull()).count() == 1
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == 2 and {r["reason"] for r in q.collect()} == {"bad_timestamp"}
    assert sorted(tuple(r) for r in second.collect()) == first


def test_quality_report_against_brute_force(spark, scratch):
    rows = [sample("EV-1", i) for i in range(50)]
    rows.insert(20, sample("EV-1", 5))
    rows.insert(30, dict(rows[29]))
    rows.insert(40, sample("EV-1", 7, speed=99.0))
    # Made-up bad rows: an unreadable time and out-of-range readings.
    rows.append(sample("EV-1", 3, timestamp="N/A"))
    rows.append(sample("EV-1", 60, speed=-1.0, battery_voltage=0.0))
    rows.append(sample("EV-2", 1, motor_temperature=None))
    tables_dir = os.path.join(scratch, "tables")
    frame(spark, rows).coalesce(1).write.parquet(os.path.join(tables_dir, "telemetry.parquet"))
    got = {r["vehicle_id"]: r.asDict() for r in jobs.telemetry_quality(spark, tables_dir, block_rows=8).collect()}
    pdf = pd.DataFrame(rows)
    want_rows = pdf.groupby("vehicle_id").size().to_dict()
    assert {v: got[v]["rows"] for v in got} == want_rows
    assert got["EV-1"]["bad_timestamp"] == 1 and got["EV-1"]["repeated_rows"] == 2
    assert got["EV-1"]["late_rows"] == 1
    assert got["EV-1"]["out_of_range"] == 1 and got["EV-2"]["null_signals"] == 1
    assert got["EV-2"]["late_rows"] == 0


@pytest.mark.parametrize("batches", [1, 3])
def test_harvest_job_over_table(spark, scratch, batches):
    responses = spark.createDataFrame(bodies(), CATALOG_RESPONSE_SCHEMA)
    tables_dir = os.path.join(scratch, f"t{batches}")
    responses.write.parquet(os.path.join(tables_dir, "catalog_responses.parquet"))
    got = jobs.catalog_harvest_job(spark, tables_dir, os.path.join(scratch, f"s{batches}"), batches=batches)
    assert got.count() == catalog.catalog_dedup(catalog.catalog_normalize(responses)).count()


def _late_rows_by_brute_force(rows_in_file_order: list[dict]) -> dict[str, int]:
    """Late distinct rows per vehicle, walking rows in file order."""
    seen, latest, late = set(), {}, {}
    for r in rows_in_file_order:
        key = tuple(r.get(c) for c in sorted(r))
        v = r["vehicle_id"]
        late.setdefault(v, 0)
        if key in seen:
            continue
        seen.add(key)
        try:
            ts = datetime.strptime(r["timestamp"], "%Y-%m-%d %H:%M:%S.%f")
        except (TypeError, ValueError):
            continue
        if v in latest and ts < latest[v]:
            late[v] += 1
        latest[v] = max(latest.get(v, ts), ts)
    return late


def test_quality_late_rows_across_files(spark, scratch):
    first = [sample("EV-1", i) for i in range(0, 40, 2)] + [sample("EV-2", i) for i in range(12)]
    second = [sample("EV-1", i) for i in range(1, 40, 2)] + [sample("EV-1", 45), sample("EV-2", 3),
                                                            sample("EV-2", 30, timestamp="N/A")]
    path = os.path.join(scratch, "tables", "telemetry.parquet")
    frame(spark, first).coalesce(1).write.parquet(path)
    frame(spark, second).coalesce(1).write.mode("append").parquet(path)
    # File order is name order; read each file back in row order for the brute force.
    names = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    ordered = []
    for name in names:
        part = spark.read.parquet(os.path.join(path, name)).select("*", F.col("_metadata.row_index").alias("_i"))
        ordered += [{k: v for k, v in r.asDict().items() if k != "_i"} for r in part.orderBy("_i").collect()]
    want = _late_rows_by_brute_force(ordered)
    got = {r["vehicle_id"]: r["late_rows"]
           for r in jobs.telemetry_quality(spark, os.path.join(scratch, "tables"), block_rows=4).collect()}
    assert got == want
    assert sum(want.values()) > 0


def _literal_scores(text):
    """Scores decoded by Python's literal parser, numbers unwrapped from ``np.float64(...)``."""
    import ast
    import re

    if text is None or not text.strip():
        return None
    try:
        value = ast.literal_eval(re.sub(r"np\.float64\(([^()]*)\)", r"\1", text.strip()))
    except (ValueError, SyntaxError):
        return None
    if not isinstance(value, dict) or not all(isinstance(v, (int, float)) for v in value.values()):
        return None
    return {k: float(v) for k, v in value.items()}


def _literal_alerts(text):
    import ast

    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError):
        return [text]
    if isinstance(value, list) and all(isinstance(v, str) for v in value):
        return value
    return [text]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_health_log_decoding_matches_python_literals(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    raw = spark.read.parquet(os.path.join(tables_dir, "health_log.parquet")).select(
        "component_scores", "critical_alerts").collect()
    got = health_plans.health_log_load(spark, tables_dir).select("component_scores", "critical_alerts").collect()
    assert len(got) == len(raw)
    want = sorted((repr(_literal_scores(r[0]) and sorted(_literal_scores(r[0]).items())), repr(_literal_alerts(r[1])))
                  for r in raw)
    have = sorted((repr(r[0] and sorted(r[0].items())), repr(list(r[1]))) for r in got)
    assert have == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_reports_match_brute_force(spark, data_dir, scratch, folder):
    tables_dir = os.path.join(data_dir, folder)
    log = pd.read_parquet(os.path.join(tables_dir, "health_log.parquet"))
    cols = ["vehicle_id", "overall_score", "overall_level", "component_scores", "report_time", "critical_alerts",
            "summary"]
    distinct = log[cols].drop_duplicates()
    want = {}
    for vid, g in distinct.groupby("vehicle_id"):
        # Latest time, then the larger score (null lowest), then the summary that sorts last.
        g = g.assign(_score=g["overall_score"].fillna(-np.inf)).sort_values(["report_time", "_score", "summary"])
        last = g.iloc[-1]
        score = None if pd.isna(last["overall_score"]) else float(last["overall_score"])
        want[vid] = (pd.Timestamp(last["report_time"]).to_pydatetime().replace(tzinfo=None), score,
                     last["summary"], len(g))
    got = health_plans.health_history_upsert(spark, tables_dir, os.path.join(scratch, folder)).collect()
    have = {r["vehicle_id"]: (r["report_time"].replace(tzinfo=None), r["overall_score"], r["summary"],
                              r["report_count"]) for r in got}
    assert have == want


def test_csv_snapshot_round_trip_picks_latest_name(spark, data_dir, scratch):
    from evpulse.sources.telemetry import read_latest_snapshot, read_telemetry, write_snapshot

    table = read_telemetry(spark, os.path.join(data_dir, "odd", "telemetry.parquet"))
    folder = os.path.join(scratch, "snapshots")
    write_snapshot(table.limit(5), folder, "20240301_080000")
    write_snapshot(table, folder, "20240302_080000")
    got = read_latest_snapshot(spark, folder, fmt="csv")

    def rows(df):
        out = []
        for r in df.collect():
            out.append(tuple("nan" if isinstance(v, float) and v != v else v for v in r))
        return sorted(out, key=repr)

    assert got.columns == table.columns
    assert rows(got) == rows(table)


def _valid_time(text):
    """The accepted time text: date, space or T, time, optional 1-3 digit fraction; a real time."""
    import re
    from datetime import datetime as dt_

    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,3})?", s)
    if not m:
        return None
    try:
        return dt_.strptime(f"{m.group(1)} {m.group(2)}{m.group(3) or '.0'}", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_on_tables_against_brute_force(spark, data_dir, folder):
    from evpulse.schema import SIGNAL_COLUMNS, TELEMETRY_COLUMNS

    tables_dir = os.path.join(data_dir, folder)
    pdf = pd.read_parquet(os.path.join(tables_dir, "telemetry.parquet"))[list(TELEMETRY_COLUMNS)]
    want = {}
    seen, latest = set(), {}
    for row in pdf.itertuples(index=False):
        r = row._asdict()
        v = r["vehicle_id"]
        w = want.setdefault(v, {"rows": 0, "bad_timestamp": 0, "repeated_rows": 0, "late_rows": 0,
                                "null_signals": 0, "out_of_range": 0})
        w["rows"] += 1
        ts = _valid_time(r["timestamp"])
        if ts is None:
            w["bad_timestamp"] += 1
        key = tuple(None if (isinstance(x, float) and np.isnan(x)) else x for x in r.values())
        if key in seen:
            w["repeated_rows"] += 1
            continue
        seen.add(key)
        if ts is None:
            continue
        if v in latest and ts < latest[v]:
            w["late_rows"] += 1
        latest[v] = max(latest.get(v, ts), ts)
        sig = [r[c] for c in SIGNAL_COLUMNS]
        if any(x is None or (isinstance(x, float) and np.isnan(x)) for x in sig):
            w["null_signals"] += 1

        def lt(x, y):
            return x is not None and not np.isnan(x) and x < y

        def gt(x, y):
            return x is not None and not np.isnan(x) and x > y

        if (lt(r["speed"], 0) or lt(r["battery_soc"], 0) or gt(r["battery_soc"], 100)
                or lt(r["battery_voltage"], 200) or gt(r["battery_voltage"], 500) or gt(r["motor_temperature"], 250)):
            w["out_of_range"] += 1
    got = {r["vehicle_id"]: {k: r[k] for k in want[next(iter(want))]}
           for r in jobs.telemetry_quality(spark, tables_dir).collect()}
    assert got == want


def test_long_texts_of_saved_reports(spark):
    """A megabyte of quotes and escapes, and a list of many items, all made up."""
    texts = ["it\\'s \\\\ \"hot\" " * 70_000, "x" * 1_000_000]
    rows = [(f"['{texts[0]}', '{texts[1]}']",), ("[" + "'a', " * 100_000 + "]",), (f"['{texts[0]}",)]
    got = [r.a for r in spark.createDataFrame(rows, "a string").select(health_log.decode_alerts("a").alias("a")).collect()]
    assert got[0] == [texts[0].replace("\\'", "'").replace("\\\\", "\\"), texts[1]]
    assert got[1] == ["a"] * 100_000 and got[2] == [rows[2][0]]


def test_odd_but_valid_responses_give_listings(spark):
    bodies = ['{"hits": {"hits": [{"id": 1, "files": [{"key": "a", "size": "12 kB"}, {"key": "b", "size": 7, "x": 1}]}]}}',
              '{"hits": {"hits": [{"id": 2, "doi": "x", "doi": "y"}]}, "took": 1, "took": 2}']
    rows = [(i, "zenodo", b, datetime(2024, 3, 1)) for i, b in enumerate(bodies)]
    got = catalog.catalog_normalize(spark.createDataFrame(rows, CATALOG_RESPONSE_SCHEMA)).orderBy("response_id").collect()
    assert json.loads(got[0]["files"]) == [{"key": "a", "size": "12 kB"}, {"key": "b", "size": 7}]
    assert got[1]["id"] == "2" and got[1]["files"] == "[]"


def test_empty_tables_give_empty_results(spark, scratch):
    from evpulse.plans import deliveries
    from evpulse.schema import TELEMETRY_SCHEMA

    spark.createDataFrame([], CATALOG_RESPONSE_SCHEMA).write.parquet(f"{scratch}/catalog_responses.parquet")
    assert jobs.catalog_harvest_job(spark, scratch, f"{scratch}/harvest").count() == 0
    empty = spark.createDataFrame([], TELEMETRY_SCHEMA).selectExpr("cast(null as bigint) as delivery_id", "*")
    deliveries.ingest_deliveries(empty, f"{scratch}/root")
    assert deliveries.stored_samples(spark, f"{scratch}/root").count() == 0
    assert deliveries.daily_health_inputs(spark, f"{scratch}/root").count() == 0
