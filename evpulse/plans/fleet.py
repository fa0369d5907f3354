"""Fleet overview queries and the analysis report table over a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.operators import alerts, health, overview, profiles, samples, segments, windows
from evpulse.plans import profiles as profile_plans
from evpulse.plans import tables
from evpulse.plans.sql import INDEXED_SAMPLES, SIGNALS, VALID_SAMPLES, mean, r2


def data_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.data_overview(tables.valid_samples(spark, tables_dir))


def signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.signal_summary(tables.valid_samples(spark, tables_dir))


def signal_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.signal_quantiles_approx(tables.valid_samples(spark, tables_dir))


def vehicle_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.vehicle_count_approx(tables.valid_samples(spark, tables_dir))


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.record_counts(tables.valid_samples(spark, tables_dir))


def telemetry_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return overview.telemetry_preview(tables.valid_samples(spark, tables_dir), n)


def vehicle_lookup(spark: SparkSession, tables_dir: str, ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Profiles and health of ``ids``; by default every vehicle id found in the raw table."""
    valid = tables.valid_samples(spark, tables_dir)
    if ids is None:
        wanted = tables.raw_telemetry(spark, tables_dir).select("vehicle_id").distinct()
    elif isinstance(ids, DataFrame):
        wanted = ids
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "vehicle_id string")
    return overview.vehicle_lookup(profile_plans.user_profiles_from(valid), health.health_scores(valid), wanted)


def fleet_union(spark: SparkSession, tables_dir: str, others: list[DataFrame] | None = None) -> DataFrame:
    """The telemetry table concatenated with ``others``; by default the table split by vehicle group."""
    raw = tables.raw_telemetry(spark, tables_dir)
    if others is None:
        # The fleet as two snapshots (odd and even vehicle hash), joined back together.
        part = F.pmod(F.xxhash64("vehicle_id"), F.lit(2))
        return samples.union_fleet(raw.where(part == 0), raw.where(part == 1))
    return samples.union_fleet(raw, *others)


def _long(df: DataFrame, section: str, key: Column, metrics: list[str]) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), key.cast("string").alias("key"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in metrics])),
    )


def fleet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis report's figures as ``(section, key, metric, value)`` rows."""
    # Every section reads the same indexed samples, so the raw table is validated once.
    indexed = tables.indexed_samples(spark, tables_dir, reused=True)
    valid = indexed.drop("seq")
    rules = tables.rules(spark, tables_dir)
    ov = overview.data_overview(valid)
    ov_metrics = [c for c in ov.columns if c not in ("start_time", "end_time")]
    prof = profile_plans.user_profiles_from(valid)
    scen = profiles.profile_distributions(prof).where(F.col("dimension") == "primary_scenario")
    tags = profiles.tag_statistics(prof)
    hs = health.health_scores(valid)
    kpis = health.fleet_health_kpis(hs)
    seq_kpis = segments.sequence_kpis(segments.test_sequence(segments.stress_segments(indexed)))
    cw = windows.count_windows(indexed)
    counts = windows.monitor_counts(valid, cw)
    stats = alerts.alert_statistics(alerts.threshold_alerts(valid, rules))
    parts = [
        _long(ov, "overview", F.lit("all"), ov_metrics),
        _long(scen, "scenarios", F.col("value"), ["n"]).withColumn("metric", F.lit("vehicles")),
        _long(tags, "tags", F.col("tag"), ["mean", "std", "min", "max"]),
        _long(hs, "health", F.col("vehicle_id"), ["overall_score"]),
        _long(kpis, "health", F.lit("fleet"), kpis.columns),
        _long(seq_kpis.where(F.col("condition_type").isNull()), "segments", F.lit("all"),
              ["segments", "total_minutes", "high_value", "avg_severity"]),
        _long(counts, "monitoring", F.lit("all"), ["records_processed", "windows_emitted"]),
        _long(stats, "monitoring", F.when(F.col("dimension") == "total", F.lit("all")).otherwise(F.col("value")),
              ["n"]).withColumn("metric", F.lit("alerts")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.

DATA_OVERVIEW_SQL = f"""
WITH {VALID_SAMPLES}
SELECT count(*) AS records, count(DISTINCT vehicle_id) AS vehicles, min(ts) AS start_time, max(ts) AS end_time,
""" + ",\n".join(
    f"{r2(mean(c))} AS {n}_avg, {r2(f'max({c})')} AS {n}_max, {r2(f'min({c})')} AS {n}_min"
    for n, c in (("speed", "speed"), ("soc", "battery_soc"), ("battery_temp", "battery_temperature"),
                 ("motor_temp", "motor_temperature"), ("throttle", "throttle"), ("brake", "brake"))
) + "\nFROM valid"


RECORD_COUNTS_SQL = f"""
WITH {VALID_SAMPLES}
SELECT 'vehicle_id' AS dimension, vehicle_id AS value, count(*) AS n FROM valid GROUP BY vehicle_id
UNION ALL
SELECT 'driving_profile', driving_profile, count(*) FROM valid GROUP BY driving_profile
"""


SIGNAL_SUMMARY_SQL = f"""
WITH {VALID_SAMPLES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS signal, count({c}) AS count, {r2(mean(c))} AS mean, {r2(f'stddev_samp({c})')} AS std, "
    f"{r2(f'min({c})')} AS min, {r2(f'quantile_cont({c}, 0.25)')} AS p25, {r2(f'quantile_cont({c}, 0.5)')} AS p50, "
    f"{r2(f'quantile_cont({c}, 0.75)')} AS p75, {r2(f'max({c})')} AS max FROM valid"
    for c in SIGNALS
)

TELEMETRY_PREVIEW_SQL = f"""
WITH {INDEXED_SAMPLES}
SELECT vehicle_id, seq, ts, speed, throttle, brake, battery_soc, battery_voltage, battery_current,
  battery_temperature, motor_temperature, driving_profile
FROM indexed ORDER BY vehicle_id, seq LIMIT 10
"""

# Every row of the table, repeats kept and unchanged, whatever the split into snapshots.
FLEET_UNION_SQL = "SELECT * FROM telemetry"
