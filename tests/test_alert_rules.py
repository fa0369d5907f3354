"""Alerts from a rules table of any size."""

from __future__ import annotations

from evpulse.operators import alerts, samples
from evpulse.schema import ALERT_RULE_SCHEMA
from tests.rows import frame, sample


def test_every_breached_rule_of_a_large_table_alerts(spark):
    rules = [(f"hot_{i}", "Hot", "motor_temperature", ">", i / 100, "warning", "C", i % 2 == 0, i) for i in range(12_000)]
    rules += [("cold", "Cold", "motor_temperature", "<", 60.0, "info", "C", True, 1), ("spread", "Spread", "voltage_std", ">", 0.0, "info", "V", True, 2)]
    rows = [sample("EV-1", 0, motor_temperature=100.0), sample("EV-1", 1, motor_temperature=50.0), sample("EV-1", 2, motor_temperature=None)]
    loaded = alerts.load_rules(spark.createDataFrame(rules, ALERT_RULE_SCHEMA))
    assert len(loaded.loosest) == 2
    got = alerts.threshold_alerts(samples.valid_samples(frame(spark, rows)), loaded).groupBy("value", "severity").count().collect()
    assert sorted(map(tuple, got)) == [(50.0, "info", 1), (50.0, "warning", 2500), (100.0, "warning", 5000)]


def test_no_rules_no_alerts(spark):
    loaded = alerts.load_rules(spark.createDataFrame([], ALERT_RULE_SCHEMA))
    assert alerts.threshold_alerts(samples.valid_samples(frame(spark, [sample("EV-1", 0)])), loaded).count() == 0
