"""Thresholds, weights and sizes used across the package.

Every number here is a default; operators take the dataclass as a parameter so a
caller can tune a rule without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SampleSettings:
    """How raw samples are read and ordered."""

    # Nominal sample period of the CAN logger.
    sample_period_ms: int = 100
    # Ordered per-vehicle work (flags, runs, segments) is split into blocks of this
    # many consecutive samples so that no task holds a whole vehicle.
    block_rows: int = 1 << 17


@dataclass(frozen=True)
class HealthSettings:
    """Component health scoring (motor, battery, operation)."""

    motor_weight: float = 0.30
    # The battery score already folds temperature and voltage together, so it
    # carries the two battery weights 0.30 + 0.25.
    battery_weight: float = 0.55
    operation_weight: float = 0.15
    # Levels, lowest bound of each level, applied to unrounded scores.
    excellent: float = 90.0
    good: float = 80.0
    normal: float = 60.0
    warning: float = 40.0
    # Findings.
    motor_temp_high: float = 150.0
    motor_temp_critical: float = 180.0
    voltage_low: float = 280.0
    voltage_high: float = 420.0
    battery_temp_high: float = 55.0
    battery_temp_critical: float = 60.0
    hard_acceleration_ratio: float = 0.8
    heavy_braking_ratio: float = 0.5
    sustained_speed: float = 120.0
    # A component is mentioned in the summary below this rounded score.
    weak_component: float = 70.0
    # Trend direction thresholds on the change of the overall score.
    trend_delta: float = 5.0


@dataclass(frozen=True)
class SegmentSettings:
    """Stress-segment extraction for accelerated durability tests."""

    min_run: int = 10
    high_load_throttle: float = 70.0
    high_load_speed: float = 80.0
    high_load_speed_throttle: float = 35.0
    high_load_motor_temp: float = 80.0
    high_temp_motor: float = 100.0
    high_temp_battery: float = 40.0
    rapid_charge_current: float = -100.0
    rapid_charge_soc_rise: float = 0.05
    rapid_discharge_current: float = 100.0
    rapid_discharge_throttle: float = 50.0
    # Segment typing on unrounded means.
    type_throttle: float = 49.0
    type_motor_temp: float = 80.0
    type_current: float = 80.0
    # Test value bands on the severity score.
    high_value: float = 80.0
    medium_value: float = 50.0
    # Per-segment duration limit of the test sequence.
    max_minutes: float = 60.0


@dataclass(frozen=True)
class WindowSettings:
    """Count and time windows of the monitor."""

    size_s: int = 10
    slide_s: int = 5
    sample_period_ms: int = 100

    @property
    def rows(self) -> int:
        return self.size_s * 1000 // self.sample_period_ms

    @property
    def slide_rows(self) -> int:
        return min(self.slide_s * 1000 // self.sample_period_ms, self.rows)


@dataclass(frozen=True)
class ClusterSettings:
    """Driving-pattern clustering."""

    k: int = 4
    seed: int = 42
    restarts: int = 10
    max_iter: int = 100
    features: tuple[str, ...] = (
        "avg_speed",
        "avg_throttle",
        "avg_brake",
        "throttle_std",
        "brake_std",
        "speed_std",
    )
    # Value used for a missing statistic before scaling.
    fill_value: float = 50.0
    # Names of the clusters, by cluster number.
    profile_types: dict[int, str] = field(
        default_factory=lambda: {0: "economy", 1: "sporty", 2: "traffic", 3: "high_temp"}
    )
    default_profile_type: str = "balanced"


SAMPLES = SampleSettings()
HEALTH = HealthSettings()
SEGMENTS = SegmentSettings()
WINDOWS = WindowSettings()
CLUSTERS = ClusterSettings()
