"""Component scores without readings, and the report history."""

from __future__ import annotations
from evpulse.plans import health as plans
from tests.rows import frame, sample


def test_history_keeps_earlier_reports_and_adds_none_twice(spark, scratch):
    rows = [sample(v, i) for v in ("EV-1", "EV-2") for i in range(5)]
    frame(spark, rows).write.parquet(f"{scratch}/telemetry.parquet")
    history = f"{scratch}/history"
    for time in ("2024-03-02 10:00:00", "2024-03-03 10:00:00", "2024-03-02 10:00:00"):
        assert plans.health_reports(spark, scratch, time, history).count() == 2
    assert plans.read_report_history(spark, history).count() == 4
    for _ in range(2):
        assert plans.health_report_history(spark, scratch, f"{scratch}/daily").count() == 2
