"""Component health scores, levels and the overall score, as column expressions.

Branches follow the scoring rules in order. A component with a missing statistic has no
score and no level, and the overall score leaves it out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evpulse.config import HEALTH, HealthSettings
from evpulse.functions.numeric import clamp, col


def motor_raw(avg_temp: str | Column) -> Column:
    """Motor score from the mean motor temperature, clamped, not rounded."""
    t = col(avg_temp)
    score = (
        F.when(t <= 120, 100 - t / 120 * 20)
        .when(t <= 150, 80 - (t - 120) / 30 * 30)
        .otherwise(50 - F.least(F.lit(50.0), (t - 150) / 30 * 50))
    )
    return F.when(t.isNotNull(), clamp(score))


def battery_raw(avg_temp: str | Column, avg_v: str | Column, min_v: str | Column, max_v: str | Column) -> Column:
    """Battery score: 60 % temperature part, 40 % voltage part, clamped, not rounded."""
    t = col(avg_temp)
    temp = (
        F.when(t <= 45, 100 - t / 45 * 15)
        .when(t <= 55, 85 - (t - 45) / 10 * 35)
        .otherwise(50 - F.least(F.lit(50.0), (t - 55) / 5 * 50))
    )
    volt = (
        100
        - F.abs(col(avg_v) - 350) / 50 * 30
        - F.when(col(min_v) < 280, 20).otherwise(0)
        - F.when(col(max_v) > 420, 20).otherwise(0)
    )
    return F.when(t.isNotNull() & col(avg_v).isNotNull(), clamp(0.6 * temp + 0.4 * F.greatest(F.lit(0.0), volt)))


def operation_raw(max_throttle: str | Column, avg_brake: str | Column, avg_speed: str | Column) -> Column:
    """Operation score from pedal use and speed, clamped, not rounded."""
    pedal = 100 - (col(max_throttle) * 0.3 + col(avg_brake) * 0.2)
    speed = 100 - F.least(F.lit(30.0), col(avg_speed) / 5)
    known = pedal.isNotNull() & col(avg_speed).isNotNull()
    return F.when(known, clamp(0.5 * pedal + 0.5 * speed))


def health_level(score: str | Column, s: HealthSettings = HEALTH) -> Column:
    x = col(score)
    return (
        F.when(x >= s.excellent, "excellent")
        .when(x >= s.good, "good")
        .when(x >= s.normal, "normal")
        .when(x >= s.warning, "warning")
        .when(x.isNotNull(), "critical")
    )


def overall_raw(motor: str | Column, battery: str | Column, operation: str | Column, s: HealthSettings = HEALTH) -> Column:
    """Weighted mean of the (rounded) component scores present; none present gives 0."""
    parts = [(col(motor), s.motor_weight), (col(battery), s.battery_weight), (col(operation), s.operation_weight)]
    total = sum((F.coalesce(c * w, F.lit(0.0)) for c, w in parts), F.lit(0.0))
    weight = sum((F.when(c.isNotNull(), F.lit(w)).otherwise(0.0) for c, w in parts), F.lit(0.0))
    return F.when(weight > 0, total / weight).otherwise(F.lit(0.0))
