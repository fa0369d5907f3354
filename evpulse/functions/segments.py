"""Stress-condition flags, segment typing and severity for accelerated tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evpulse.config import SEGMENTS, SegmentSettings
from evpulse.functions.numeric import cap, col, r2

CONDITIONS: tuple[str, ...] = ("high_load", "high_temp", "rapid_charge", "rapid_discharge")


def _true(c: Column) -> Column:
    """A comparison with a null is false, not null."""
    return F.coalesce(c, F.lit(False))


def high_load(s: SegmentSettings = SEGMENTS) -> Column:
    return _true(
        (F.col("throttle") >= s.high_load_throttle)
        | ((F.col("speed") >= s.high_load_speed) & (F.col("throttle") >= s.high_load_speed_throttle))
        | (F.col("motor_temperature") >= s.high_load_motor_temp)
    )


def high_temp(s: SegmentSettings = SEGMENTS) -> Column:
    return _true((F.col("motor_temperature") >= s.high_temp_motor) | (F.col("battery_temperature") >= s.high_temp_battery))


def rapid_charge(soc_rise: str | Column, s: SegmentSettings = SEGMENTS) -> Column:
    """Strong charging current, or state of charge up by at least 0.05 since the previous sample."""
    return _true((F.col("battery_current") <= s.rapid_charge_current) | (col(soc_rise) >= s.rapid_charge_soc_rise))


def rapid_discharge(s: SegmentSettings = SEGMENTS) -> Column:
    return _true((F.col("battery_current") >= s.rapid_discharge_current) & (F.col("throttle") >= s.rapid_discharge_throttle))


def condition_type(mean_throttle: Column, mean_motor: Column, mean_abs_current: Column, mean_current: Column,
                   s: SegmentSettings = SEGMENTS) -> Column:
    """Segment type from unrounded means; which flag fired plays no part."""
    return (
        F.when(mean_throttle >= s.type_throttle, "high_load")
        .when(mean_motor >= s.type_motor_temp, "high_temp")
        .when(mean_abs_current >= s.type_current, F.when(mean_current < 0, "rapid_charge").otherwise("rapid_discharge"))
        .otherwise("high_load")
    )


def _c(x: str | Column, d: float) -> Column:
    return cap(col(x) / d * 100)


def severity_score(kind: str | Column, full_scale: bool = False) -> Column:
    """Severity from the rounded segment statistics.

    By default the weighted sum is divided by its number of terms, which caps the
    score at 33.33 (high load) or 50; ``full_scale=True`` keeps the weighted sum.
    """
    k = col(kind)
    terms = {
        "high_load": (0.4 * _c("max_throttle", 80) + 0.3 * _c("max_speed", 150) + 0.3 * _c("max_motor_temp", 150), 3),
        "high_temp": (0.5 * _c("max_motor_temp", 150) + 0.5 * _c("max_battery_temp", 55), 2),
        "rapid_charge": (0.6 * _c("max_current", 150) + 0.4 * _c("avg_battery_temp", 45), 2),
        "rapid_discharge": (0.5 * _c("max_current", 150) + 0.5 * _c("max_throttle", 100), 2),
    }
    expr = None
    for name, (weighted, n) in terms.items():
        value = weighted if full_scale else weighted / n
        expr = F.when(k == name, value) if expr is None else expr.when(k == name, value)
    return r2(expr.otherwise(F.lit(0.0)))


def test_value(severity: str | Column, s: SegmentSettings = SEGMENTS) -> Column:
    x = col(severity)
    return F.when(x >= s.high_value, "high").when(x >= s.medium_value, "medium").otherwise("ordinary")
