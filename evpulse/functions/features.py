"""Per-sample derived features. All are stateless and work unchanged on streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evpulse.functions.numeric import col


def acceleration_proxy(throttle: str | Column = "throttle", brake: str | Column = "brake") -> Column:
    """1 when throttle > 50, else -1 when brake > 30, else 0; a null fails its test."""
    return F.when(col(throttle) > 50, 1).when(col(brake) > 30, -1).otherwise(0)


def energy_rate_kw(current: str | Column = "battery_current", voltage: str | Column = "battery_voltage") -> Column:
    """Electrical power in kW; charging (negative current) counts as consumption."""
    return F.abs(col(current)) * col(voltage) / 1000.0


def motor_load_pct(torque: str | Column = "motor_torque") -> Column:
    """Torque mapped from [-300, 500] N·m to a percentage, not clamped."""
    return (col(torque) + 300.0) / 800.0 * 100.0


def soc_level(soc: str | Column = "battery_soc") -> Column:
    """Charge band; a null state of charge falls through to ``high``."""
    s = col(soc)
    return F.when(s < 15, "low").when(s < 30, "medium_low").when(s < 70, "medium").otherwise("high")
