"""Sensor faults, misuse, load spectra, fleet ranks and snapshot differences over a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.operators import patterns, snapshots
from evpulse.plans import tables
from evpulse.plans.sql import COLUMNS, INDEXED_SAMPLES, VALID_SAMPLES
from evpulse.sources.telemetry import read_telemetry


def sensor_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.sensor_outliers(tables.valid_samples(spark, tables_dir))


def event_sequences(spark: SparkSession, tables_dir: str, first: Column | None = None, second: Column | None = None,
                    third: Column | None = None, within_seconds: float = 60) -> DataFrame:
    """By default: full throttle, then high speed, then a hot motor."""
    first, second, third = (c if c is not None else F.expr(text) for c, text in (
        (first, "throttle > 80"), (second, "speed > 120"), (third, "motor_temperature >= 100")))
    return patterns.event_sequences(tables.valid_samples(spark, tables_dir), first, second, third, within_seconds)


def load_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.load_cycles(tables.indexed_samples(spark, tables_dir, ("motor_torque",)))


def power_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.power_percentiles(tables.valid_samples(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str, before: DataFrame | None = None, after: DataFrame | None = None) -> DataFrame:
    """By default: what the deliveries lack or have more of than the telemetry table."""
    before = before if before is not None else tables.raw_telemetry(spark, tables_dir)
    after = after if after is not None else read_telemetry(spark, tables.table_path(tables_dir, "telemetry_deliveries"))
    return snapshots.snapshot_diff(before, after)


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.

_PAST = "OVER (PARTITION BY vehicle_id, signal ORDER BY ts RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"
SENSOR_OUTLIERS_SQL = f"""
WITH {VALID_SAMPLES},
readings AS (
  SELECT vehicle_id, ts, s.signal, s.value FROM valid v,
    LATERAL (VALUES {", ".join(f"('{c}', v.{c})" for c in patterns.OUTLIER_SIGNALS)}) AS s(signal, value) WHERE s.value IS NOT NULL
),
compared AS (SELECT *, count(*) {_PAST} AS n, avg(value) {_PAST} AS past_mean, stddev_samp(value) {_PAST} AS spread FROM readings)
SELECT vehicle_id, ts, signal, value, past_mean FROM compared
WHERE n >= 10 AND abs(value - past_mean) > 5 * spread AND abs(value - past_mean) > 0.5
"""

EVENT_SEQUENCES_SQL = f"""
WITH {INDEXED_SAMPLES},
onsets AS (SELECT * FROM indexed c WHERE motor_temperature >= 100 AND NOT EXISTS (
  SELECT 1 FROM indexed p WHERE p.vehicle_id = c.vehicle_id AND p.seq = c.seq - 1 AND p.motor_temperature >= 100)),
triples AS (
  SELECT c.vehicle_id, a.ts AS first_time, b.ts AS second_time, c.ts AS third_time, c.seq
  FROM onsets c JOIN indexed b ON b.vehicle_id = c.vehicle_id AND b.speed > 120 AND b.ts < c.ts AND b.ts >= c.ts - INTERVAL 60 SECONDS
  JOIN indexed a ON a.vehicle_id = c.vehicle_id AND a.throttle > 80 AND a.ts < b.ts AND a.ts >= c.ts - INTERVAL 60 SECONDS
)
SELECT vehicle_id, first_time, second_time, third_time FROM triples
QUALIFY row_number() OVER (PARTITION BY vehicle_id, seq ORDER BY second_time DESC, first_time DESC) = 1
"""

POWER_PERCENTILES_SQL = f"""
WITH {VALID_SAMPLES},
powers AS (SELECT vehicle_id, ts, abs(battery_current) * battery_voltage / 1000 AS energy_rate_kw FROM valid),
known AS (SELECT * FROM powers WHERE energy_rate_kw IS NOT NULL)
SELECT *, 100 * (rank() OVER (ORDER BY round(energy_rate_kw, 7)) - 1) / count(*) OVER () AS percentile FROM known
"""

SNAPSHOT_DIFF_SQL = f"""
WITH both_tables AS (
  SELECT {", ".join(COLUMNS)}, 1 AS b, 0 AS a FROM telemetry UNION ALL SELECT {", ".join(COLUMNS)}, 0, 1 FROM telemetry_deliveries
)
SELECT {", ".join(COLUMNS)}, sum(b)::BIGINT AS copies_before, sum(a)::BIGINT AS copies_after,
  CASE WHEN sum(b) = 0 THEN 'added' WHEN sum(a) = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM both_tables GROUP BY {", ".join(COLUMNS)} HAVING sum(a) <> sum(b)
"""
