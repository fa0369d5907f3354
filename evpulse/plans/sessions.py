"""Charging sessions, trips and alert incidents over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.operators import charging, places, samples, sessions
from evpulse.plans import monitor, tables
from evpulse.plans.sql import ALERTS, VALID_SAMPLES, mean


def samples_with_status(spark: SparkSession, tables_dir: str, status: tuple[int, ...]) -> DataFrame:
    """Valid samples of some charging states by vehicle and hour; other rows are left out while reading."""
    return samples.valid_samples_by_hour(tables.raw_telemetry(spark, tables_dir).where(F.col("charging_status").isin(*status)))


def charging_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 30) -> DataFrame:
    return sessions.charging_sessions(samples_with_status(spark, tables_dir, sessions.CHARGING), gap_seconds)


def trip_log(spark: SparkSession, tables_dir: str, gap_seconds: float = 30) -> DataFrame:
    return sessions.trip_log(samples_with_status(spark, tables_dir, sessions.DRIVING), gap_seconds)


def alert_incidents(spark: SparkSession, tables_dir: str, quiet_seconds: float = 10) -> DataFrame:
    return sessions.alert_incidents(monitor.threshold_alerts(spark, tables_dir), quiet_seconds)


def incident_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the vehicle had been through before each alert incident: its last charge and its last saved health report."""
    return sessions.incident_context(alert_incidents(spark, tables_dir), charging_sessions(spark, tables_dir), tables.health_log(spark, tables_dir))


def charging_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vehicles charge at once, and how much energy they draw, in every quarter hour."""
    rows = samples_with_status(spark, tables_dir, sessions.CHARGING)
    return charging.charging_demand(rows, sessions.charging_sessions(rows))


def battery_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each battery's usable capacity, month by month."""
    return charging.battery_capacity(charging_sessions(spark, tables_dir))


def charging_places(spark: SparkSession, tables_dir: str, radius_m: float = places.RADIUS_M) -> DataFrame:
    """Where the fleet charges, how often and how much."""
    rows = samples_with_status(spark, tables_dir, sessions.CHARGING)
    return places.charging_places(sessions.charging_sessions(rows, position=True), radius_m)


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.


def numbered(source: str, keys: str, time: str, seconds: int) -> str:
    """``source`` with ``session``, which counts the gaps of over ``seconds`` before each row."""
    return f"""
marked AS (
  SELECT *, CASE WHEN epoch_us({time}) - epoch_us(lag({time}) OVER (PARTITION BY {keys} ORDER BY {time})) > {seconds} * 1000000
                 THEN 1 ELSE 0 END AS fresh FROM {source}
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY {keys} ORDER BY {time}) AS session FROM marked)"""


CHARGING_SESSIONS_SQL = f"""
WITH {VALID_SAMPLES},
charging AS (SELECT * FROM valid WHERE charging_status IN (1, 2, 3)),
{numbered('charging', 'vehicle_id', 'ts', 30)},
found AS (
  SELECT vehicle_id, min(ts) AS start_time, max(ts) AS end_time, hour(min(ts)) AS h,
    CASE WHEN bool_or(charging_status = 2) THEN 'fast' WHEN bool_or(charging_status = 1) THEN 'slow' ELSE 'full' END AS charge_type,
    bool_or(charging_status = 3) AS reached_full, min(battery_soc) AS min_soc, max(battery_soc) AS max_soc,
    sum(abs(battery_current) * battery_voltage / 1000 * 0.1::DOUBLE / 3600) AS energy_kwh, max(battery_temperature) AS max_battery_temp
  FROM numbered GROUP BY vehicle_id, session
)
SELECT vehicle_id, start_time, end_time,
  CASE WHEN h BETWEEN 7 AND 9 THEN 'morning_peak' WHEN h BETWEEN 17 AND 19 THEN 'evening_peak'
       WHEN h >= 22 OR h <= 6 THEN 'night' ELSE 'daytime' END AS time_period,
  charge_type, reached_full, min_soc, max_soc, energy_kwh, max_battery_temp
FROM found
"""

TRIP_LOG_SQL = f"""
WITH {VALID_SAMPLES},
driving AS (SELECT *, abs(battery_current) * battery_voltage / 1000 AS kw FROM valid WHERE charging_status = 0),
{numbered('driving', 'vehicle_id', 'ts', 30)},
trips AS (
  SELECT vehicle_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS samples,
    sum(speed * 0.1::DOUBLE / 3600) AS distance_km, sum(kw * 0.1::DOUBLE / 3600) AS energy_kwh,
    coalesce(sum(kw * 0.1::DOUBLE / 3600) FILTER (battery_current < 0), 0) AS recovered_kwh,
    CASE WHEN {mean('speed')} > 0 THEN avg(kw) / {mean('speed')} * 100 END AS kwh_per_100km, min(battery_soc) AS min_battery_soc,
    {mean('speed')} AS s, {mean('brake')} AS b, {mean('throttle')} AS t, stddev_samp(throttle) AS spread, avg(kw) AS kw
  FROM numbered GROUP BY vehicle_id, session
)
SELECT vehicle_id, start_time, end_time, samples, distance_km, energy_kwh, recovered_kwh, kwh_per_100km, min_battery_soc,
  CASE WHEN s > 0 IS NOT TRUE THEN 4.0 WHEN kwh_per_100km < 12 THEN 1.0 WHEN kwh_per_100km < 15 THEN 2.0
       WHEN kwh_per_100km < 18 THEN 3.0 WHEN kwh_per_100km < 22 THEN 4.0 ELSE 5.0 END::DOUBLE AS energy_consumption_level,
  CASE WHEN s <= 30 AND b >= 30 THEN 'congested' WHEN s BETWEEN 60 AND 120 AND spread <= 15 THEN 'cruising'
       WHEN t >= 80 AND spread >= 25 THEN 'aggressive' WHEN t <= 50 AND spread <= 20 THEN 'economical'
       ELSE 'balanced' END AS driving_scenario
FROM trips
"""

ALERT_INCIDENTS_SQL = f"""
WITH {VALID_SAMPLES},
{ALERTS},
{numbered('alerts', 'vehicle_id, alert_type', 'timestamp', 10)}
SELECT n.vehicle_id, n.alert_type, min(n.timestamp) AS start_time, max(n.timestamp) AS end_time, any_value(n.severity) AS severity,
  any_value(n.threshold) AS threshold, count(*) AS alerts,
  CASE WHEN any_value(r.comparison) = '>' THEN max(n.value) ELSE min(n.value) END AS peak_value
FROM numbered n JOIN rules r USING (alert_type)
GROUP BY n.vehicle_id, n.alert_type, n.session
"""

INCIDENT_CONTEXT_SQL = f"""
WITH incidents AS ({ALERT_INCIDENTS_SQL}), charges AS ({CHARGING_SESSIONS_SQL})
SELECT i.vehicle_id, i.alert_type, i.start_time, c.end_time AS charge_end_time, c.charge_type,
  c.max_battery_temp AS charge_max_battery_temp, h.report_time, h.overall_score AS health_score
FROM incidents i
LEFT JOIN LATERAL (SELECT * FROM charges c WHERE c.vehicle_id = i.vehicle_id AND c.end_time < i.start_time
                   ORDER BY end_time DESC LIMIT 1) c ON true
LEFT JOIN LATERAL (SELECT * FROM health_log h WHERE h.vehicle_id = i.vehicle_id AND h.report_time < i.start_time
                   ORDER BY report_time DESC, overall_score DESC NULLS LAST LIMIT 1) h ON true
"""

CHARGING_DEMAND_SQL = f"""
WITH charges AS ({CHARGING_SESSIONS_SQL}),
samples AS (WITH {VALID_SAMPLES} SELECT * FROM valid WHERE charging_status IN (1, 2, 3)),
slots AS (
  SELECT c.*, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, start_time), end_time, INTERVAL 15 MINUTE)) AS slot_start FROM charges c
),
peaks AS (
  SELECT a.slot_start, a.vehicle_id, a.start_time, count(*) AS n FROM slots a JOIN slots b ON a.slot_start = b.slot_start
    AND greatest(a.start_time, a.slot_start) BETWEEN greatest(b.start_time, b.slot_start) AND b.end_time
  GROUP BY ALL
),
energy AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start,
    sum(abs(battery_current) * battery_voltage / 1000 * 0.1::DOUBLE / 3600) AS energy_kwh FROM samples GROUP BY 1
)
SELECT slot_start, count(*) AS sessions, max(n) AS peak_sessions, any_value(energy_kwh) AS energy_kwh
FROM peaks LEFT JOIN energy USING (slot_start) GROUP BY slot_start
"""

BATTERY_CAPACITY_SQL = f"""
WITH months AS (
  SELECT vehicle_id, date_trunc('month', start_time)::DATE AS month, count(*) AS sessions, sum(max_soc - min_soc) AS soc_gained,
    100 * sum(energy_kwh) / sum(max_soc - min_soc) AS capacity_kwh
  FROM ({CHARGING_SESSIONS_SQL}) WHERE energy_kwh IS NOT NULL AND max_soc > min_soc GROUP BY 1, 2
)
SELECT *, capacity_kwh / first_value(capacity_kwh) OVER (PARTITION BY vehicle_id ORDER BY month) AS capacity_ratio FROM months
"""
