"""Profiles, scenarios and health scores of a published three-vehicle sample run.

The inputs are that run's per-vehicle statistics; the expected values are the
tags, scenarios and health scores it reported for them.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evpulse.operators import profiles
from evpulse.operators.vehicles import STAT_COLUMNS
from evpulse.functions import profiles as P

STATS = {
    "EV-0001": [60.55234, 72.7, 4.69, 7.26557423, 18.59683, 50.83, 4.429430043, 0.26072, 19.21, 1.748969576,
                97.54558, 93.55, 25.22601, 28.03, 57.37293, 70.93, 398.85244, 392.72, 406.13, 59.59446,
                2.51534, 2515.34, 1000, 23.76809076],
    "EV-0002": [90.0689, 111.28, 6.43, 11.90913327, 30.61021, 69.01, 5.270916108, 0.28882, 27.8, 2.358824041,
                95.58271, 90.3, 25.47122, 28.74, 62.27124, 88.19, 397.77532, 390.4, 407.0, 59.39259,
                2.4974, 2497.4, 1000, 23.62435322],
    "EV-0003": [131.83241, 165.08, 8.7, 18.01968896, 54.81142, 100.0, 9.291893535, 1.74738, 44.5, 6.85721005,
                94.35605, 88.15, 25.54485, 28.96, 71.99219, 98.86, 397.18993, 388.91, 404.44, 60.90949,
                2.53434, 2534.34, 1000, 24.19083775],
}

PROFILES = {
    "EV-0001": (21.75, 62.58, 98.25, 5.0, 0.0, 32.06, 8.84, 0.59, "cruising"),
    "EV-0002": (30.84, 62.49, 96.84, 5.0, 0.0, 42.41, 12.65, 1.06, "cruising"),
    "EV-0003": (48.21, 62.67, 95.97, 4.0, 0.0, 63.94, 22.61, 1.35, "balanced"),
}

HEALTH = {
    "EV-0001": (90.44, 83.23, 86.29, 85.85, "good", []),
    "EV-0002": (89.62, 83.44, 80.61, 84.87, "good", []),
    "EV-0003": (88.00, 83.57, 71.64, 83.11, "good", ["hard_acceleration", "sustained_high_speed"]),
}


@pytest.fixture()
def stats(spark):
    schema = "vehicle_id string, " + ", ".join(
        f"{c} {'bigint' if c == 'total_records' else 'double'}" for c in STAT_COLUMNS)
    rows = [(v, *[float(x) if c != "total_records" else int(x) for c, x in zip(STAT_COLUMNS, vals)])
            for v, vals in STATS.items()]
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("driving_scenario", P.driving_scenario())


def test_scenarios_and_tags(stats):
    got = {r["vehicle_id"]: r for r in profiles.user_profiles(stats).collect()}
    for v, expected in PROFILES.items():
        r = got[v]
        assert (r["driving_aggression_index"], r["ac_dependency"], r["charging_preference"],
                r["energy_consumption_level"], r["high_temp_exposure"], r["rapid_accel_frequency"],
                r["braking_intensity"], r["range_anxiety"], r["primary_scenario"]) == expected


def test_ranges(stats):
    r = stats.select(
        (F.col("max_speed") - F.col("min_speed")).alias("speed_range"),
        (F.col("max_throttle") - F.col("avg_throttle")).alias("throttle_range"),
    ).collect()
    assert [round(x["speed_range"], 2) for x in r] == [68.01, 104.85, 156.38]
    assert [round(x["throttle_range"], 5) for x in r] == [32.23317, 38.39979, 45.18858]
