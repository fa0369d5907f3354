"""Explicit schemas of the tables the package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw telemetry, in file column order.
TELEMETRY_COLUMNS: tuple[str, ...] = (
    "timestamp",
    "vehicle_id",
    "speed",
    "throttle",
    "brake",
    "steering_angle",
    "battery_soc",
    "battery_voltage",
    "battery_current",
    "battery_temperature",
    "motor_temperature",
    "motor_rpm",
    "motor_torque",
    "cabin_temperature",
    "ac_power",
    "charging_status",
    "latitude",
    "longitude",
    "driving_profile",
)

# The thirteen measured signals (positions excluded).
SIGNAL_COLUMNS: tuple[str, ...] = (
    "speed",
    "throttle",
    "brake",
    "steering_angle",
    "battery_soc",
    "battery_voltage",
    "battery_current",
    "battery_temperature",
    "motor_temperature",
    "motor_rpm",
    "motor_torque",
    "cabin_temperature",
    "ac_power",
)

DOUBLE_COLUMNS: tuple[str, ...] = SIGNAL_COLUMNS + ("latitude", "longitude")

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.StringType()
            if name in ("timestamp", "vehicle_id", "driving_profile")
            else T.IntegerType()
            if name == "charging_status"
            else T.DoubleType(),
        )
        for name in TELEMETRY_COLUMNS
    ]
)

HEALTH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("overall_score", T.DoubleType()),
        T.StructField("overall_level", T.StringType()),
        T.StructField("component_scores", T.StringType()),
        T.StructField("report_time", T.TimestampType()),
        T.StructField("critical_alerts", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)

CATALOG_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ALERT_RULE_SCHEMA = T.StructType(
    [
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_name", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("comparison", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("rule_order", T.IntegerType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

WINDOW_MEASURES: tuple[str, ...] = (
    "avg_motor_temp",
    "max_motor_temp",
    "avg_battery_temp",
    "max_battery_temp",
    "avg_battery_voltage",
    "min_battery_voltage",
    "max_battery_voltage",
    "voltage_std",
    "avg_battery_current",
    "max_battery_current",
    "avg_speed",
    "avg_throttle",
    "avg_brake",
)

COUNT_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("window_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in WINDOW_MEASURES]
)
