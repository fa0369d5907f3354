"""Fleet, approximate and report queries checked against their definitions on the sample tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from evpulse.plans import fleet, health, monitor, profiles, tables
from evpulse.schema import SIGNAL_COLUMNS


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approximate_quantiles_within_rank_error(spark, tables_dir):
    valid = tables.valid_samples(spark, tables_dir).select(*SIGNAL_COLUMNS).toPandas()
    got = fleet.signal_quantiles_approx(spark, tables_dir).collect()
    assert len(got) == len(SIGNAL_COLUMNS) * 7
    for r in got:
        v = valid[r["signal"]].dropna().to_numpy()
        assert r["count"] == v.size
        assert r["value"] in set(v.tolist())
        below = np.count_nonzero(v < r["value"]) / v.size
        above = np.count_nonzero(v > r["value"]) / v.size
        assert below <= r["q"] + 0.001 and above <= 1 - r["q"] + 0.001, (r["signal"], r["q"])


def test_daily_vehicle_estimate_within_five_percent(spark, tables_dir):
    exact = tables.valid_samples(spark, tables_dir).groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count_distinct("vehicle_id").alias("exact"), F.count("*").alias("n"))
    got = fleet.vehicle_count_approx(spark, tables_dir).join(exact, "event_date", "full").collect()
    assert got
    for r in got:
        assert r["records"] == r["n"]
        assert abs(r["vehicles"] - r["exact"]) <= 0.05 * r["exact"]


def test_lookup_returns_known_ids_once(spark, tables_dir):
    prof = profiles.user_profiles(spark, tables_dir).orderBy("vehicle_id").collect()
    known = [prof[0]["vehicle_id"], prof[-1]["vehicle_id"]]
    # An id listed twice, an unknown id and a known id in the wrong case.
    ids = [known[0], known[1], known[0], "EV-999999", known[0].lower()]
    got = {r["vehicle_id"]: r for r in fleet.vehicle_lookup(spark, tables_dir, ids).collect()}
    assert sorted(got) == sorted(set(known))
    scores = {r["vehicle_id"]: r for r in health.health_scores(spark, tables_dir).collect()}
    by_id = {r["vehicle_id"]: r for r in prof}
    for vid, r in got.items():
        for c in ("driving_aggression_index", "energy_consumption_level", "range_anxiety", "primary_scenario",
                  "profile_type"):
            assert r[c] == by_id[vid][c]
        assert (r["overall_score"], r["overall_level"]) == (scores[vid]["overall_score"], scores[vid]["overall_level"])


def test_components_and_reports_agree_with_scores_and_findings(spark, tables_dir):
    scores = {r["vehicle_id"]: r for r in health.health_scores(spark, tables_dir).collect()}
    findings = {}
    for r in health.health_findings(spark, tables_dir).orderBy("vehicle_id", "rule_no").collect():
        findings.setdefault(r["vehicle_id"], []).append(r)
    comps = health.component_health(spark, tables_dir).collect()
    assert len(comps) == 3 * len(scores)
    for c in comps:
        s = scores[c["vehicle_id"]]
        assert c["score"] == s[f"{c['component']}_score"] and c["level"] == s[f"{c['component']}_level"]
        fired = [f for f in findings.get(c["vehicle_id"], []) if f["component"] == c["component"]]
        assert list(c["warnings"]) == [f["warning"] for f in fired]
        assert list(c["recommendations"]) == [f["recommendation"] for f in fired]
    reports = health.health_reports(spark, tables_dir, "2024-03-31 00:00:00").collect()
    assert len(reports) == len(scores)
    for r in reports:
        s = scores[r["vehicle_id"]]
        assert (r["overall_score"], r["overall_level"]) == (s["overall_score"], s["overall_level"])
        assert list(r["critical_alerts"]) == [f["code"] for f in findings.get(r["vehicle_id"], [])]
        assert r["summary_score"] == int(np.rint(s["overall_score"]))
        comp = (s["motor_score"], s["battery_score"], s["operation_score"])
        assert tuple(r["component_scores"]) == comp
        weak = [n for n, v in zip(("motor", "battery", "operation"), comp) if v < 70]
        assert list(r["weak_components"]) == weak
        assert str(r["summary_score"]) in r["summary"]


def test_report_rows_equal_their_sources(spark, tables_dir):
    rep = fleet.fleet_report(spark, tables_dir).collect()
    table = {(r["section"], r["key"], r["metric"]): r["value"] for r in rep}
    assert len(table) == len(rep)
    ov = fleet.data_overview(spark, tables_dir).first().asDict()
    for k, v in ov.items():
        if k not in ("start_time", "end_time"):
            assert table[("overview", "all", k)] == pytest.approx(float(v))
    for r in health.health_scores(spark, tables_dir).collect():
        assert table[("health", r["vehicle_id"], "overall_score")] == r["overall_score"]
    counts = monitor.monitor_counts(spark, tables_dir).first()
    assert table[("monitoring", "all", "records_processed")] == counts["records_processed"]
    assert table[("monitoring", "all", "windows_emitted")] == counts["windows_emitted"]
    for r in monitor.alert_statistics(spark, tables_dir).collect():
        key = "all" if r["dimension"] == "total" else r["value"]
        assert table[("monitoring", key, "alerts")] == r["n"]
    for r in profiles.tag_statistics(spark, tables_dir).collect():
        for m in ("mean", "std", "min", "max"):
            if r[m] is not None:
                assert table[("tags", r["tag"], m)] == pytest.approx(r[m])
