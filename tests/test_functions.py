"""Column functions on both sides of every threshold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from evpulse.functions import features, health, numeric, profiles, segments, time


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round_half_even_matches_numpy(spark):
    values = [2.675, 1.005, 0.125, 2.665, -0.125, 10.0049999, 123.455]
    got = one(spark, numeric.r2("x"), "x double", [(v,) for v in values])
    assert got == [float(np.round(v, 2)) for v in values]


def test_exact_average_is_split_independent(spark):
    vals = [(0.1 * i,) for i in range(1, 200)]
    df = spark.createDataFrame(vals, "x double")
    a = df.repartition(7).agg(numeric.exact_avg("x")).first()[0]
    b = df.coalesce(1).agg(numeric.exact_avg("x")).first()[0]
    assert a == b


def test_timestamp_parsing(spark):
    # Made-up time texts: valid shapes, impossible dates and times, and junk.
    rows = [("2024-03-01 00:00:00.1",), ("2024-03-01T01:02:03.45",), (" 2024-03-01 01:02:03 ",),
            ("2024-13-45 25:61:00.000",), ("2024-02-30 00:00:00",), ("N/A",), ("",), (None,),
            ("1970-01-01 00:00:00.000",), ("2024-03-01 00:00:00.1234",), ("2024-03-01 10:00:60",),
            ("2024-02-29 23:59:59.999",), ("2023-02-29 00:00:00",), ("2024-03-01 10:00:00Z",)]
    got = one(spark, time.parse_timestamp("s").cast("string"), "s string", rows)
    assert got == ["2024-03-01 00:00:00.1", "2024-03-01 01:02:03.45", "2024-03-01 01:02:03",
                   None, None, None, None, None, "1970-01-01 00:00:00", None, None,
                   "2024-02-29 23:59:59.999", None, None]


def test_timestamp_parsing_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 07:30:00",)], "s string")
        micros = df.select(F.unix_micros(time.parse_timestamp("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == 1710055800 * 1_000_000


def test_time_period_bounds(spark):
    got = one(spark, time.time_period("h"), "h int", [(h,) for h in (6, 7, 9, 10, 19, 20, 22, None)])
    assert got == ["night", "morning_peak", "morning_peak", "daytime", "evening_peak", "daytime", "night",
                   "daytime"]


def test_weekday_monday_is_zero(spark):
    df = spark.createDataFrame([("2024-03-04 12:00:00",), ("2024-03-10 23:59:59",)], "s string")
    got = df.select(time.day_of_week(time.parse_timestamp("s")), time.is_weekend(time.parse_timestamp("s"))).collect()
    assert [tuple(r) for r in got] == [(0, 0), (6, 1)]


def test_acceleration_proxy_and_soc_level(spark):
    got = one(spark, features.acceleration_proxy("t", "b"), "t double, b double",
              [(51.0, 90.0), (50.0, 31.0), (50.0, 30.0), (None, None)])
    assert got == [1, -1, 0, 0]
    got = one(spark, features.soc_level("s"), "s double", [(14.99,), (15.0,), (29.9,), (69.9,), (70.0,), (None,)])
    assert got == ["low", "medium_low", "medium_low", "medium", "high", "high"]


def test_motor_health_branches(spark):
    got = one(spark, health.motor_raw("t"), "t double", [(120.0,), (150.0,), (180.0,), (0.0,)])
    assert got == [80.0, 50.0, 0.0, 100.0]


def test_health_level_uses_unrounded_score(spark):
    got = one(spark, F.struct(numeric.r2("x"), health.health_level("x")), "x double", [(89.996,)])
    assert tuple(got[0]) == (90.0, "good")


def test_energy_level_and_range_anxiety(spark):
    got = one(spark, profiles.energy_consumption_level("r", "s"), "r double, s double", [(5.0, 0.0)])
    assert got == [4.0]
    got = one(spark, profiles.range_anxiety("lo", "av"), "lo double, av double",
              [(4.0, 29.0), (20.0, 50.0), (30.0, 100.0)])
    assert got == [92.0, 30.0, 0.0]


def test_one_sample_vehicle_tags(spark):
    row = [(20.0, 20.0, None, 0.0, 0.0, 70.0, 0.0)]
    schema = "avg_throttle double, max_throttle double, throttle_std double, avg_brake double, max_brake double," \
             " avg_speed double, brake_std double"
    df = spark.createDataFrame(row, schema).withColumn("throttle_std", F.col("throttle_std").cast("double"))
    got = df.select(profiles.driving_scenario(), profiles.rapid_accel_frequency()).first()
    assert tuple(got) == ("balanced", 60.0)


def test_severity_and_test_value(spark):
    schema = "kind string, max_throttle double, max_speed double, max_motor_temp double"
    df = spark.createDataFrame([("high_load", 100.0, 165.08, 98.86)], schema)
    df = df.withColumn("max_battery_temp", F.lit(0.0)).withColumn("max_current", F.lit(0.0)).withColumn(
        "avg_battery_temp", F.lit(0.0))
    got = df.select(segments.severity_score("kind"), segments.severity_score("kind", full_scale=True)).first()
    assert got[0] == 29.92
    assert got[1] == 89.77
    assert one(spark, segments.test_value("s"), "s double", [(80.0,), (79.99,), (50.0,), (49.9,)]) == [
        "high", "medium", "medium", "ordinary"]


def test_exact_quantiles_match_numpy(spark):
    from evpulse.operators.overview import exact_quantiles

    rng = np.random.default_rng(7)
    groups = {
        "ties": [1.0] * 5 + [2.0] * 3 + [7.5] * 4,
        "one": [3.25],
        "two": [-1.0, 4.0],
        "spread": list(np.round(rng.normal(50, 20, 501), 2)),
        "negative": [-5.5, -5.5, -0.01, 0.0, 0.0, 12.34, 99.99],
    }
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    qs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {r["k"]: [r[f"q{i}"] for i in range(len(qs))] for r in exact_quantiles(df, "k", "v", qs).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        want = np.quantile(np.array(vs), qs, method="linear")
        assert np.allclose(got[k], want, rtol=0, atol=1e-9), k


def test_an_infinite_reading_gives_an_infinite_mean(spark):
    rows = [("a", 10.0)] * 19 + [("a", float("inf")), ("b", 10.0), ("b", None), ("c", None)]
    got = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(numeric.exact_avg("x").alias("m")).collect()
    assert {r.k: r.m for r in got} == {"a": float("inf"), "b": 10.0, "c": None}
