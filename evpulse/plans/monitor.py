"""Batch monitoring queries over a tables folder: alerts, windows and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evpulse.operators import alerts, windows
from evpulse.plans import tables
from evpulse.plans.sql import ALERTS, SAMPLE_ORDER, VALID_SAMPLES, mean, r2, window_measures


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.threshold_alerts(tables.valid_samples(spark, tables_dir), tables.rules(spark, tables_dir))


#: Example rules: a hot motor at a standstill, a drained battery at speed, an unstable voltage.
CONDITION_RULES = {
    "hot_standstill": "motor_temperature > 100 and speed < 5",
    "drained_at_speed": "battery_soc < 15 and (speed > 100 or throttle >= 80)",
    "voltage_fluctuation": "voltage_std > 5 over window",
}


def condition_alerts(spark: SparkSession, tables_dir: str, rules: dict[str, str] | None = None) -> DataFrame:
    """Every sample or window that meets one of ``rules``, which are given as text by name."""
    rules = CONDITION_RULES if rules is None else rules
    windowed = any(alerts.WINDOW_SUFFIX.search(text) for text in rules.values())
    return alerts.condition_alerts(tables.valid_samples(spark, tables_dir), count_windows(spark, tables_dir) if windowed else None, rules)


def count_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.count_windows(tables.indexed_samples(spark, tables_dir, windows.WINDOW_INPUTS))


def time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.time_windows(tables.valid_samples(spark, tables_dir))


def voltage_fluctuation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.voltage_fluctuation_alerts(count_windows(spark, tables_dir), tables.rules(spark, tables_dir))


def monitor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows and alerts from one set of indexed samples, so the raw table is validated once."""
    indexed = tables.indexed_samples(spark, tables_dir, reused=True)
    found = alerts.threshold_alerts(indexed.drop("seq"), tables.rules(spark, tables_dir))
    return windows.monitor_summary(windows.count_windows(indexed), found)


def alert_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_statistics(threshold_alerts(spark, tables_dir))


def monitor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    indexed = tables.indexed_samples(spark, tables_dir, reused=True)
    return windows.monitor_counts(indexed, windows.count_windows(indexed))


def recent_alerts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return alerts.recent_alerts(threshold_alerts(spark, tables_dir), n)


def recent_windows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return windows.recent_windows(count_windows(spark, tables_dir), n)


def alert_search(spark: SparkSession, tables_dir: str, vehicle_id: str | None = None,
                 severity: str | None = None, limit: int = 100) -> DataFrame:
    return alerts.alert_search(threshold_alerts(spark, tables_dir), vehicle_id, severity, limit)


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.

THRESHOLD_ALERTS_SQL = f"""
WITH {VALID_SAMPLES},
{ALERTS}
SELECT * FROM alerts
"""


ALERT_STATISTICS_SQL = f"""
WITH {VALID_SAMPLES},
{ALERTS}
SELECT 'total' AS dimension, 'all' AS value, count(*) AS n FROM alerts
UNION ALL SELECT 'severity', severity, count(*) FROM alerts GROUP BY severity
UNION ALL SELECT 'alert_type', alert_type, count(*) FROM alerts GROUP BY alert_type
"""


COUNT_WINDOWS_SQL = f"""
WITH {VALID_SAMPLES},
indexed AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY {SAMPLE_ORDER}) - 1 AS seq FROM valid),
counts AS (SELECT vehicle_id, count(*) AS n FROM indexed GROUP BY vehicle_id),
windows AS (
  SELECT c.vehicle_id, w.k AS window_id FROM counts c, range(0, greatest(0, (c.n - 100) // 50 + 1)) AS w(k)
)
SELECT w.vehicle_id, w.window_id, min(i.ts) AS window_start, max(i.ts) AS window_end, count(*) AS record_count,
  {r2(mean('i.motor_temperature'))} AS avg_motor_temp, {r2('max(i.motor_temperature)')} AS max_motor_temp,
  {r2(mean('i.battery_temperature'))} AS avg_battery_temp, {r2('max(i.battery_temperature)')} AS max_battery_temp,
  {r2(mean('i.battery_voltage'))} AS avg_battery_voltage, {r2('min(i.battery_voltage)')} AS min_battery_voltage,
  {r2('max(i.battery_voltage)')} AS max_battery_voltage, {r2('stddev_pop(i.battery_voltage)')} AS voltage_std,
  {r2(mean('i.battery_current'))} AS avg_battery_current, {r2('max(i.battery_current)')} AS max_battery_current,
  {r2(mean('i.speed'))} AS avg_speed, {r2(mean('i.throttle'))} AS avg_throttle, {r2(mean('i.brake'))} AS avg_brake
FROM windows w JOIN indexed i ON i.vehicle_id = w.vehicle_id AND i.seq >= w.window_id * 50
  AND i.seq < w.window_id * 50 + 100
GROUP BY w.vehicle_id, w.window_id
"""


TIME_WINDOWS_SQL = f"""
WITH {VALID_SAMPLES},
placed AS (
  SELECT v.*, make_timestamp((epoch_us(ts) // 5000000 - k) * 5000000) AS window_start
  FROM valid v, range(0, 2) AS r(k)
)
SELECT vehicle_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS record_count,
  {window_measures()}
FROM placed GROUP BY vehicle_id, window_start
"""

MONITOR_SUMMARY_SQL = f"""
WITH cw AS ({COUNT_WINDOWS_SQL}),
al AS ({THRESHOLD_ALERTS_SQL}),
w AS (
  SELECT vehicle_id, {r2(mean('avg_motor_temp'))} AS avg_motor_temp, {r2(mean('avg_battery_temp'))} AS avg_battery_temp,
    {r2(mean('avg_battery_voltage'))} AS avg_voltage
  FROM cw GROUP BY vehicle_id
),
per_type AS (SELECT vehicle_id, alert_type, count(*) AS n FROM al GROUP BY vehicle_id, alert_type),
by_type AS (
  SELECT vehicle_id, map_from_entries(list(struct_pack(k := alert_type, v := n))) AS alerts_by_type
  FROM per_type GROUP BY vehicle_id
),
totals AS (
  SELECT vehicle_id, count(*) AS total_alerts, count(*) FILTER (WHERE severity = 'critical') AS critical_alerts,
    count(*) FILTER (WHERE severity = 'warning') AS warning_alerts
  FROM al GROUP BY vehicle_id
)
SELECT w.vehicle_id, w.avg_motor_temp, w.avg_battery_temp, w.avg_voltage,
  coalesce(t.total_alerts, 0) AS total_alerts, coalesce(t.critical_alerts, 0) AS critical_alerts,
  coalesce(t.warning_alerts, 0) AS warning_alerts, coalesce(b.alerts_by_type, MAP {{}}) AS alerts_by_type
FROM w LEFT JOIN totals t ON t.vehicle_id = w.vehicle_id LEFT JOIN by_type b ON b.vehicle_id = w.vehicle_id
"""

MONITOR_COUNTS_SQL = f"""
WITH cw AS ({COUNT_WINDOWS_SQL}),
samples AS (WITH {VALID_SAMPLES} SELECT count(*) AS n FROM valid)
SELECT (SELECT n FROM samples) AS records_processed, (SELECT count(*) FROM cw) AS windows_emitted,
  10 AS window_size_s, 5 AS window_slide_s
"""

VOLTAGE_FLUCTUATION_ALERTS_SQL = f"""
WITH cw AS ({COUNT_WINDOWS_SQL}),
rule AS (SELECT * FROM alert_rules WHERE alert_type = 'voltage_fluctuation')
SELECT cw.window_end AS timestamp, cw.vehicle_id, cw.window_id, r.alert_type, r.alert_name, r.severity,
  cw.voltage_std AS value, r.threshold
FROM cw JOIN rule r ON cw.voltage_std > r.threshold
"""

RECENT_WINDOWS_SQL = f"""
WITH cw AS ({COUNT_WINDOWS_SQL}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY window_end DESC, vehicle_id DESC, window_id DESC) AS INTEGER) AS rank, *
  FROM cw
)
SELECT rank, vehicle_id, window_id, window_end, avg_motor_temp, avg_battery_temp, avg_battery_voltage, voltage_std
FROM ranked WHERE rank <= 10
"""

RECENT_ALERTS_SQL = f"""
WITH al AS ({THRESHOLD_ALERTS_SQL}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, vehicle_id DESC, rule_order DESC, alert_type DESC,
                                          value DESC) AS INTEGER) AS rank, *
  FROM al
)
SELECT rank, timestamp, vehicle_id, alert_type, severity, value FROM ranked WHERE rank <= 20
"""

ALERT_SEARCH_SQL = f"""
WITH al AS ({THRESHOLD_ALERTS_SQL}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY timestamp, vehicle_id, rule_order, alert_type, value) AS INTEGER) AS rank, *
  FROM al
),
top AS (SELECT * FROM ranked WHERE rank <= 100),
by_severity AS (
  SELECT map_from_entries(list(struct_pack(k := severity, v := n))) AS by_severity
  FROM (SELECT severity, count(*) AS n FROM top GROUP BY severity)
),
by_type AS (
  SELECT map_from_entries(list(struct_pack(k := alert_type, v := n))) AS by_type
  FROM (SELECT alert_type, count(*) AS n FROM top GROUP BY alert_type)
)
SELECT rank, timestamp, vehicle_id, alert_type, severity, value, message, by_severity, by_type
FROM top, by_severity, by_type
"""

CONDITION_ALERTS_SQL = f"""
WITH samples AS (WITH {VALID_SAMPLES} SELECT * FROM valid), windows AS ({COUNT_WINDOWS_SQL})
SELECT 'hot_standstill' AS rule, vehicle_id, ts AS timestamp FROM samples WHERE motor_temperature > 100 AND speed < 5
UNION ALL SELECT 'drained_at_speed', vehicle_id, ts FROM samples WHERE battery_soc < 15 AND (speed > 100 OR throttle >= 80)
UNION ALL SELECT 'voltage_fluctuation', vehicle_id, window_end FROM windows WHERE voltage_std > 5
"""
