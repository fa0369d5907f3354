"""Sessions: gaps at their limit, sessions over the edge of an hour, and vehicles without any."""

from __future__ import annotations

from datetime import datetime, timedelta

from evpulse.operators import sessions
from evpulse.operators.samples import valid_samples
from tests.rows import BASE, frame, sample


def at(seconds: float) -> str:
    return (BASE + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def test_charging_session_spans_hours_and_splits_after_the_gap(spark):
    times = [3570, 3600, 3630, 3660.1, 7300]
    rows = [sample("EV-1", 0, timestamp=at(t), charging_status=s) for t, s in zip(times, (1, 2, 3, 3, 1))]
    rows += [sample("EV-1", 0, timestamp=at(3645)), sample("EV-2", 0)]
    got = sessions.charging_sessions(valid_samples(frame(spark, rows))).orderBy("start_time").collect()
    assert [(r["charge_type"], r["reached_full"], r["time_period"]) for r in got] == [
        ("fast", True, "morning_peak"), ("full", True, "morning_peak"), ("slow", False, "daytime")]
    assert (got[0]["end_time"] - got[0]["start_time"]).total_seconds() == 60


def test_trip_without_readings(spark):
    nothing = {"speed": None, "battery_current": None, "throttle": None, "brake": None, "battery_soc": None}
    row = sessions.trip_log(valid_samples(frame(spark, [sample("EV-1", 0, **nothing)]))).first()
    assert (row["samples"], row["distance_km"], row["energy_kwh"], row["recovered_kwh"], row["kwh_per_100km"]) == (1, None, None, 0.0, None)
    assert (row["energy_consumption_level"], row["driving_scenario"]) == (4.0, "balanced")


def test_incident_peaks_on_the_breached_side(spark):
    day = datetime(2024, 3, 1)
    rows = [(day + timedelta(seconds=s), "EV-1", kind, "warning", v, limit)
            for kind, limit, values in (("hot", 50.0, (55.0, 70.0, 60.0)), ("low", 15.0, (9.0, 4.0, 12.0)))
            for s, v in zip((0, 10, 20.001), values)]
    alerts = spark.createDataFrame(rows, "timestamp timestamp, vehicle_id string, alert_type string, severity string, value double, threshold double")
    got = sessions.alert_incidents(alerts).orderBy("alert_type", "start_time").collect()
    assert [(r["alert_type"], r["alerts"], r["peak_value"]) for r in got] == [("hot", 2, 70.0), ("hot", 1, 60.0), ("low", 2, 4.0), ("low", 1, 12.0)]
