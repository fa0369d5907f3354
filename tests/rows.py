"""Builders of small telemetry tables for tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from evpulse.schema import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA

BASE = datetime(2024, 3, 1, 8, 0, 0)

DEFAULTS = {
    "speed": 50.0, "throttle": 20.0, "brake": 5.0, "steering_angle": 0.0, "battery_soc": 60.0,
    "battery_voltage": 380.0, "battery_current": 20.0, "battery_temperature": 30.0, "motor_temperature": 60.0,
    "motor_rpm": 3000.0, "motor_torque": 100.0, "cabin_temperature": 22.0, "ac_power": 1.0,
    "charging_status": 0, "latitude": 30.0, "longitude": 120.0, "driving_profile": "balanced",
}


def stamp(i: int, period_ms: int = 100, start: datetime = BASE) -> str:
    t = start + timedelta(milliseconds=i * period_ms)
    return t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"


def sample(vehicle: str, i: int, **signals) -> dict:
    row = {"timestamp": stamp(i), "vehicle_id": vehicle, **DEFAULTS}
    row.update(signals)
    return row


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [tuple(r.get(c) for c in TELEMETRY_COLUMNS) for r in rows]
    return spark.createDataFrame(data, TELEMETRY_SCHEMA)
