"""Stress-segment and accelerated-test queries over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evpulse.operators import segments
from evpulse.plans import tables
from evpulse.plans.sql import INDEXED_SAMPLES, SAMPLE_ORDER, VALID_SAMPLES, exact_sum, mean, r2
from evpulse.session import run_dir
from evpulse.sources import store


def _indexed(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Indexed samples with only the columns the condition flags and segment statistics read."""
    return tables.indexed_samples(spark, tables_dir, segments.FLAG_INPUTS, reused)


def sample_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.indexed_samples(spark, tables_dir, ("ts",)).select("vehicle_id", "seq", "ts")


def condition_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.condition_flags(_indexed(spark, tables_dir))


def condition_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.condition_runs(condition_flags(spark, tables_dir))


def merged_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.merged_periods(_indexed(spark, tables_dir))


def stress_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.stress_segments(_indexed(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    indexed = _indexed(spark, tables_dir, reused=True)
    vehicles = indexed.select("vehicle_id").distinct()
    return segments.segment_summary(segments.stress_segments(indexed), vehicles)


def segment_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_type_summary(stress_segments(spark, tables_dir))


def test_sequence(spark: SparkSession, tables_dir: str, max_minutes: float = 60.0) -> DataFrame:
    return segments.test_sequence(stress_segments(spark, tables_dir), max_minutes)


def sequence_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.sequence_kpis(test_sequence(spark, tables_dir))


def severity_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return segments.severity_histogram(test_sequence(spark, tables_dir), bins)


def high_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.high_value_segments(_indexed(spark, tables_dir))


def vehicle_test_plan(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return segments.vehicle_test_plan(test_sequence(spark, tables_dir), n)


def test_replay_traces(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the signal traces that a test bench replays, in replay order, and read them back.

    Readers see the last finished run's traces until the new ones are complete.
    """
    out, order = out_dir or run_dir(spark, "replay_traces"), ("vehicle_id", "segment_id", "step")
    columns = tuple(dict.fromkeys((*segments.FLAG_INPUTS, *segments.TRACE_SIGNALS)))
    indexed = tables.indexed_samples(spark, tables_dir, columns, reused=True)
    traces = segments.replay_traces(indexed, segments.stress_segments(indexed))
    store.commit(spark, out, {"traces": traces.repartitionByRange(*order).sortWithinPartitions(*order)})
    return store.read_version(spark, out, "traces")


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.

SAMPLE_INDEX_SQL = f"""
WITH {VALID_SAMPLES}
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY {SAMPLE_ORDER}) - 1 AS seq, ts FROM valid
"""


# The four condition flags of every indexed sample, as a CTE named ``flags``.
_FLAGS = """
flags AS (
  SELECT *,
    coalesce(throttle >= 70 OR (speed >= 80 AND throttle >= 35) OR motor_temperature >= 80, false) AS high_load,
    coalesce(motor_temperature >= 100 OR battery_temperature >= 40, false) AS high_temp,
    coalesce(battery_current <= -100
             OR battery_soc - lag(battery_soc) OVER (PARTITION BY vehicle_id ORDER BY seq) >= 0.05, false)
      AS rapid_charge,
    coalesce(battery_current >= 100 AND throttle >= 50, false) AS rapid_discharge
  FROM indexed
)"""

# Runs of at least ten consecutive flagged samples (``runs``), and their union into periods (``periods``).
_RUNS = """
fired AS (
  SELECT f.vehicle_id, f.seq, c.condition FROM flags f, LATERAL (VALUES
    ('high_load', f.high_load), ('high_temp', f.high_temp), ('rapid_charge', f.rapid_charge),
    ('rapid_discharge', f.rapid_discharge)) AS c(condition, flag)
  WHERE c.flag
),
islands AS (
  SELECT *, seq - row_number() OVER (PARTITION BY vehicle_id, condition ORDER BY seq) AS island FROM fired
),
runs AS (
  SELECT vehicle_id, condition, min(seq) AS start_index, max(seq) + 1 AS end_index
  FROM islands GROUP BY vehicle_id, condition, island HAVING count(*) >= 10
)"""

_PERIODS = """
reach AS (
  SELECT *, max(end_index) OVER (PARTITION BY vehicle_id ORDER BY start_index, end_index
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach_before
  FROM runs
),
numbered AS (
  SELECT *, sum(CASE WHEN reach_before IS NULL OR start_index > reach_before THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY start_index, end_index ROWS UNBOUNDED PRECEDING) AS period
  FROM reach
),
periods AS (
  SELECT vehicle_id, min(start_index) AS start_index, max(end_index) AS end_index FROM numbered
  GROUP BY vehicle_id, period
)"""

CONDITION_FLAGS_SQL = f"""
WITH {INDEXED_SAMPLES},
{_FLAGS}
SELECT vehicle_id, seq, high_load, high_temp, rapid_charge, rapid_discharge FROM flags
"""

CONDITION_RUNS_SQL = f"""
WITH {INDEXED_SAMPLES},
{_FLAGS},
{_RUNS}
SELECT * FROM runs
"""

MERGED_PERIODS_SQL = f"""
WITH {INDEXED_SAMPLES},
{_FLAGS},
{_RUNS},
{_PERIODS}
SELECT * FROM periods
"""


def _c(x: str, d: int) -> str:
    return f"least(100.0, {x} / {d} * 100)"


def _stress_segments_sql(full_scale: bool = False) -> str:
    """Stress segments; ``full_scale`` keeps the weighted severity sum undivided."""
    d3, d2 = ("", "") if full_scale else (" / 3", " / 2")
    return f"""
WITH {INDEXED_SAMPLES},
{_FLAGS},
{_RUNS},
{_PERIODS},
stats AS (
  SELECT p.vehicle_id, p.start_index, p.end_index, min(i.ts) AS start_time, max(i.ts) AS end_time,
    count(*) * 0.1::DOUBLE AS duration_seconds,
    {mean('i.throttle')} AS m_thr, {mean('i.motor_temperature')} AS m_motor,
    {mean('abs(i.battery_current)')} AS m_abs_cur, {mean('i.battery_current')} AS m_cur,
    {r2(mean('i.motor_temperature'))} AS avg_motor_temp, {r2('max(i.motor_temperature)')} AS max_motor_temp,
    {r2(mean('i.battery_temperature'))} AS avg_battery_temp, {r2('max(i.battery_temperature)')} AS max_battery_temp,
    {r2(mean('i.throttle'))} AS avg_throttle, {r2('max(i.throttle)')} AS max_throttle,
    {r2(mean('i.speed'))} AS avg_speed, {r2('max(i.speed)')} AS max_speed,
    {r2(mean('i.battery_current'))} AS avg_current, {r2('max(abs(i.battery_current))')} AS max_current
  FROM periods p JOIN indexed i ON i.vehicle_id = p.vehicle_id AND i.seq >= p.start_index AND i.seq < p.end_index
  GROUP BY p.vehicle_id, p.start_index, p.end_index
),
typed AS (
  SELECT *, CASE WHEN m_thr >= 49 THEN 'high_load' WHEN m_motor >= 80 THEN 'high_temp'
                 WHEN m_abs_cur >= 80 THEN CASE WHEN m_cur < 0 THEN 'rapid_charge' ELSE 'rapid_discharge' END
                 ELSE 'high_load' END AS condition_type
  FROM stats
),
scored AS (
  SELECT *, {r2(f"""CASE condition_type
      WHEN 'high_load' THEN (0.4 * {_c('max_throttle', 80)} + 0.3 * {_c('max_speed', 150)}
                             + 0.3 * {_c('max_motor_temp', 150)}){d3}
      WHEN 'high_temp' THEN (0.5 * {_c('max_motor_temp', 150)} + 0.5 * {_c('max_battery_temp', 55)}){d2}
      WHEN 'rapid_charge' THEN (0.6 * {_c('max_current', 150)} + 0.4 * {_c('avg_battery_temp', 45)}){d2}
      ELSE (0.5 * {_c('max_current', 150)} + 0.5 * {_c('max_throttle', 100)}){d2} END""")} AS severity_score
  FROM typed
)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY start_index) - 1 AS segment_id,
  start_index, end_index, start_time, end_time, duration_seconds, condition_type, avg_motor_temp, max_motor_temp,
  avg_battery_temp, max_battery_temp, avg_throttle, max_throttle, avg_speed, max_speed, avg_current, max_current,
  severity_score,
  CASE WHEN severity_score >= 80 THEN 'high' WHEN severity_score >= 50 THEN 'medium' ELSE 'ordinary' END AS test_value
FROM scored
"""


STRESS_SEGMENTS_SQL = _stress_segments_sql()

# The test sequence (segments of at most 60 minutes each) as a CTE named ``sq``.
_SEQUENCE = f"""seg AS ({STRESS_SEGMENTS_SQL}),
sq AS (
  SELECT vehicle_id, segment_id, condition_type, start_time, end_time, duration_seconds, max_motor_temp,
    max_battery_temp, max_throttle, max_speed, severity_score, test_value
  FROM seg WHERE duration_seconds <= 3600
)"""

SEGMENT_SUMMARY_SQL = f"""
WITH seg AS ({STRESS_SEGMENTS_SQL}),
vehicles AS (WITH {VALID_SAMPLES} SELECT DISTINCT vehicle_id FROM valid),
agg AS (
  SELECT vehicle_id, count(*) AS segments, {exact_sum('duration_seconds')} AS total_seconds,
    {mean('severity_score')} AS mean_severity, max(severity_score) AS max_severity,
    count(*) FILTER (WHERE test_value = 'high') AS high_value
  FROM seg GROUP BY vehicle_id
)
SELECT v.vehicle_id, 'accelerated test ' || v.vehicle_id AS test_name, coalesce(a.segments, 0) AS segments,
  coalesce(a.total_seconds, 0.0::DOUBLE) AS total_seconds,
  coalesce({r2('a.total_seconds / 60')}, 0.0::DOUBLE) AS total_minutes,
  coalesce({r2('a.mean_severity')}, 0.0::DOUBLE) AS avg_severity,
  coalesce(a.max_severity, 0.0::DOUBLE) AS max_severity, coalesce(a.high_value, 0) AS high_value
FROM vehicles v LEFT JOIN agg a ON a.vehicle_id = v.vehicle_id
"""

SEGMENT_TYPE_SUMMARY_SQL = f"""
WITH seg AS ({STRESS_SEGMENTS_SQL})
SELECT vehicle_id, condition_type, count(*) AS segments, {exact_sum('duration_seconds')} AS total_seconds,
  {r2(mean('severity_score'))} AS avg_severity
FROM seg GROUP BY vehicle_id, condition_type
"""

TEST_SEQUENCE_SQL = f"""
WITH {_SEQUENCE}
SELECT * FROM sq
"""

SEQUENCE_KPIS_SQL = f"""
WITH {_SEQUENCE}
SELECT NULL::VARCHAR AS condition_type, count(*) AS segments,
  coalesce({r2(exact_sum('duration_seconds') + ' / 60')}, 0.0::DOUBLE) AS total_minutes,
  count(*) FILTER (WHERE test_value = 'high') AS high_value, {r2(mean('severity_score'))} AS avg_severity
FROM sq
UNION ALL
SELECT condition_type, count(*), coalesce({r2(exact_sum('duration_seconds') + ' / 60')}, 0.0::DOUBLE),
  count(*) FILTER (WHERE test_value = 'high'), {r2(mean('severity_score'))}
FROM sq GROUP BY condition_type
"""

SEVERITY_HISTOGRAM_SQL = f"""
WITH {_SEQUENCE},
banded AS (
  SELECT condition_type, CAST(least(floor(severity_score / 5.0), 19) AS INTEGER) AS bin FROM sq
  WHERE severity_score BETWEEN 0 AND 100
)
SELECT condition_type, bin, bin * 5.0::DOUBLE AS lo, (bin + 1) * 5.0::DOUBLE AS hi, count(*) AS n
FROM banded GROUP BY condition_type, bin
"""

VEHICLE_TEST_PLAN_SQL = f"""
WITH {_SEQUENCE},
totals AS (
  SELECT vehicle_id, count(*) AS total_segments, {r2(exact_sum('duration_seconds') + ' / 60')} AS total_minutes,
    {r2(mean('severity_score'))} AS avg_severity, count(*) FILTER (WHERE test_value = 'high') AS high_value
  FROM sq GROUP BY vehicle_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY segment_id) AS pos FROM sq)
SELECT r.vehicle_id, r.segment_id, r.condition_type, r.duration_seconds, r.severity_score, t.total_segments,
  t.total_minutes, t.avg_severity, t.high_value
FROM ranked r JOIN totals t ON t.vehicle_id = r.vehicle_id WHERE r.pos <= 20
"""

HIGH_VALUE_SEGMENTS_SQL = f"""
WITH seg AS ({_stress_segments_sql(full_scale=True)})
SELECT vehicle_id, segment_id, condition_type, duration_seconds, severity_score, start_time FROM seg
WHERE duration_seconds <= 3600 AND test_value = 'high'
"""

TEST_REPLAY_TRACES_SQL = f"""
WITH {INDEXED_SAMPLES},
seg AS ({STRESS_SEGMENTS_SQL})
SELECT i.vehicle_id, g.segment_id, i.seq - g.start_index AS step, (i.seq - g.start_index) * 0.1::DOUBLE AS offset_seconds,
  i.ts, g.condition_type, i.speed, i.throttle, i.brake, i.motor_rpm, i.motor_torque, i.battery_current, i.battery_voltage,
  i.motor_temperature, i.battery_temperature
FROM seg g JOIN indexed i ON i.vehicle_id = g.vehicle_id AND i.seq >= g.start_index AND i.seq < g.end_index
WHERE g.duration_seconds <= 3600
"""
