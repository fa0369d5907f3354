"""Driver-profile tags as functions of one vehicle-statistics row.

Each tag maps summary statistics to 0-100 (energy level: 1-5). ``least`` and
``greatest`` skip nulls, and a null statistic fails its test and falls to the
``otherwise`` branch, so a one-sample vehicle (null standard deviations) still
gets every tag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evpulse.functions.numeric import cap, clamp, col, r2


def driving_aggression_index(avg_thr="avg_throttle", max_thr="max_throttle", thr_std="throttle_std",
                             avg_brake="avg_brake", max_brake="max_brake") -> Column:
    throttle = 0.3 * col(avg_thr) + 0.4 * col(max_thr) + 0.3 * col(thr_std)
    braking = 0.3 * col(avg_brake) + 0.7 * col(max_brake)
    return r2(clamp(0.6 * throttle + 0.4 * braking))


def ac_dependency(avg_ac="avg_ac_power", total_ac="total_ac_power", records="total_records") -> Column:
    share = F.try_divide(col(total_ac), col(records).cast("double")) * 100
    return r2((cap(10 * col(avg_ac)) + cap(share)) / 2)


def charging_preference(min_soc="min_battery_soc", avg_soc="avg_battery_soc") -> Column:
    low = F.greatest(F.lit(0.0), (20 - col(min_soc)) / 20)
    return r2(clamp((1 - low) * 50 + (col(avg_soc) - 30) / 70 * 50))


def energy_consumption_level(avg_rate="avg_energy_rate", avg_speed="avg_speed") -> Column:
    """kWh per 100 km banded 1.0-5.0; 20 kWh/100 km unless the mean speed is positive."""
    per_100km = F.when(col(avg_speed) > 0, col(avg_rate) / col(avg_speed) * 100).otherwise(F.lit(20.0))
    return (
        F.when(per_100km < 12, 1.0)
        .when(per_100km < 15, 2.0)
        .when(per_100km < 18, 3.0)
        .when(per_100km < 22, 4.0)
        .otherwise(5.0)
    )


def high_temp_exposure(avg_bt="avg_battery_temp", max_bt="max_battery_temp",
                       avg_mt="avg_motor_temp", max_mt="max_motor_temp") -> Column:
    points = [col(avg_bt) > 40, col(max_bt) > 50, col(avg_mt) > 80, col(max_mt) > 120]
    return sum((F.when(p, 25.0).otherwise(0.0) for p in points), F.lit(0.0))


def rapid_accel_frequency(max_thr="max_throttle", thr_std="throttle_std") -> Column:
    return r2((cap(col(max_thr)) + cap(3 * col(thr_std))) / 2)


def braking_intensity(avg_brake="avg_brake", max_brake="max_brake", brake_std="brake_std") -> Column:
    return r2(0.4 * col(avg_brake) + 0.4 * cap(col(max_brake)) + 0.2 * cap(3 * col(brake_std)))


def range_anxiety(min_soc="min_battery_soc", avg_soc="avg_battery_soc") -> Column:
    lo, av = col(min_soc), col(avg_soc)
    low = (
        F.when(lo < 5, 100.0)
        .when(lo < 15, 80.0)
        .when(lo < 20, 50.0)
        .otherwise(F.greatest(F.lit(0.0), 30 - 3 * (lo - 20)))
    )
    mean = F.when(av < 30, 80.0).when(av < 50, 50.0).otherwise(F.greatest(F.lit(0.0), 30 - 0.6 * (av - 50)))
    return r2(0.6 * low + 0.4 * mean)


def driving_scenario(avg_speed="avg_speed", avg_brake="avg_brake", avg_thr="avg_throttle", thr_std="throttle_std") -> Column:
    """Rule-based scenario, first match wins; a null statistic fails its test."""
    s, b, t, sd = col(avg_speed), col(avg_brake), col(avg_thr), col(thr_std)
    return (
        F.when((s <= 30) & (b >= 30), "congested")
        .when(s.between(60, 120) & (sd <= 15), "cruising")
        .when((t >= 80) & (sd >= 25), "aggressive")
        .when((t <= 50) & (sd <= 20), "economical")
        .otherwise("balanced")
    )


def profile_type(cluster: str | Column, names: dict[int, str], default: str) -> Column:
    mapping = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, col(cluster)), F.lit(default))
