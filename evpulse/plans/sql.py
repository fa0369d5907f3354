"""Pieces of reference SQL (DuckDB dialect) shared by the queries' own statements.

Each query that has one keeps its reference SQL as a top-level constant beside its
code; the tests run it with DuckDB over the same tables, registered as views named
after them, and compare results. The pieces restate the common definitions:
valid samples (time text of the accepted shape and a real calendar time, NaN read
as null, exact repeats once), rounding half to even at two decimals on ``x * 100``,
and means of exact decimal sums.
"""

from __future__ import annotations

SIGNALS = (
    "speed", "throttle", "brake", "steering_angle", "battery_soc", "battery_voltage", "battery_current",
    "battery_temperature", "motor_temperature", "motor_rpm", "motor_torque", "cabin_temperature", "ac_power",
)
DOUBLES = SIGNALS + ("latitude", "longitude")
COLUMNS = ("timestamp", "vehicle_id") + SIGNALS + ("charging_status", "latitude", "longitude", "driving_profile")


def nan_free() -> str:
    return ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLES else c for c in COLUMNS)


# Valid samples as a CTE named ``valid`` with the parsed time ``ts``.
VALID_SAMPLES = f"""
clean AS (SELECT DISTINCT {nan_free()} FROM telemetry),
parsed AS (
  SELECT *, trim(timestamp) AS _s FROM clean
),
timed AS (
  SELECT * EXCLUDE (_s),
    CASE WHEN regexp_full_match(_s, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,3}})?')
         THEN try_strptime(substr(_s, 1, 10) || ' ' || substr(_s, 12, 8) || '.' || rpad(substr(_s, 21), 3, '0'),
                           '%Y-%m-%d %H:%M:%S.%g')
    END AS ts
  FROM parsed
),
valid AS (SELECT * FROM timed WHERE ts IS NOT NULL)"""


def r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def exact_sum(x: str) -> str:
    return f"sum(CAST({x} AS DECIMAL(30,6)))::DOUBLE"


def mean(x: str) -> str:
    return f"(sum(CAST({x} AS DECIMAL(30,6)))::DOUBLE / count({x}))"


def clamp(x: str) -> str:
    return f"least(100.0, greatest(0.0, {x}))"


def health_inputs(source: str = "valid", keys: str = "vehicle_id") -> str:
    """Health statistics and scores per ``keys`` of ``source`` as CTEs ending in ``overall``."""
    return f"""
inputs AS (
  SELECT {keys},
    {mean('motor_temperature')} AS avg_motor_temp, max(motor_temperature) AS max_motor_temp,
    {mean('battery_temperature')} AS avg_battery_temp, max(battery_temperature) AS max_battery_temp,
    {mean('battery_voltage')} AS avg_voltage, min(battery_voltage) AS min_voltage, max(battery_voltage) AS max_voltage,
    {mean('throttle')} AS avg_throttle, max(throttle) AS max_throttle, {mean('brake')} AS avg_brake,
    {mean('speed')} AS avg_speed
  FROM {source} GROUP BY {keys}
),
raw_scores AS (
  SELECT *,
    CASE WHEN avg_motor_temp IS NOT NULL THEN {clamp('''CASE WHEN avg_motor_temp <= 120 THEN 100 - avg_motor_temp / 120 * 20
         WHEN avg_motor_temp <= 150 THEN 80 - (avg_motor_temp - 120) / 30 * 30
         ELSE 50 - least(50.0, (avg_motor_temp - 150) / 30 * 50) END''')} END AS motor_raw,
    CASE WHEN avg_battery_temp IS NOT NULL AND avg_voltage IS NOT NULL THEN {clamp('''0.6 * (CASE WHEN avg_battery_temp <= 45 THEN 100 - avg_battery_temp / 45 * 15
               WHEN avg_battery_temp <= 55 THEN 85 - (avg_battery_temp - 45) / 10 * 35
               ELSE 50 - least(50.0, (avg_battery_temp - 55) / 5 * 50) END)
      + 0.4 * greatest(0.0, 100 - abs(avg_voltage - 350) / 50 * 30
               - CASE WHEN min_voltage < 280 THEN 20 ELSE 0 END - CASE WHEN max_voltage > 420 THEN 20 ELSE 0 END)''')} END
      AS battery_raw,
    CASE WHEN max_throttle + avg_brake + avg_speed IS NOT NULL THEN {clamp('0.5 * (100 - (max_throttle * 0.3 + avg_brake * 0.2)) + 0.5 * (100 - least(30.0, avg_speed / 5))')} END
      AS operation_raw
  FROM inputs
),
rounded AS (
  SELECT *, {r2('motor_raw')} AS motor_score, {r2('battery_raw')} AS battery_score,
    {r2('operation_raw')} AS operation_score
  FROM raw_scores
),
overall AS (
  SELECT *, coalesce((coalesce(0.30 * motor_score, 0) + coalesce(0.55 * battery_score, 0) + coalesce(0.15 * operation_score, 0))
      / nullif(CASE WHEN motor_score IS NULL THEN 0 ELSE 0.30 END + CASE WHEN battery_score IS NULL THEN 0 ELSE 0.55 END
               + CASE WHEN operation_score IS NULL THEN 0 ELSE 0.15 END, 0), 0) AS overall_raw FROM rounded
)"""


HEALTH_INPUTS = health_inputs()


def level(x: str) -> str:
    return (f"CASE WHEN {x} >= 90 THEN 'excellent' WHEN {x} >= 80 THEN 'good' WHEN {x} >= 60 THEN 'normal' "
            f"WHEN {x} >= 40 THEN 'warning' WHEN {x} IS NOT NULL THEN 'critical' END")


ALERTS = f"""
rules AS (
  SELECT * FROM alert_rules
  WHERE enabled AND signal IN ({", ".join(f"'{c}'" for c in COLUMNS)}) AND comparison IN ('>', '<')
),
signal_values AS (
  SELECT v.ts, v.vehicle_id, s.signal, s.value
  FROM valid v, LATERAL (VALUES {", ".join(f"('{c}', v.{c})" for c in SIGNALS)}) AS s(signal, value)
),
alerts AS (
  SELECT sv.ts AS timestamp, sv.vehicle_id, r.alert_type, r.alert_name, r.severity, sv.value, r.threshold, r.unit,
    r.rule_order,
    r.alert_name || ': ' || printf('%.1f', round_even(sv.value * 10, 0) / 10) || ' ' || r.unit
      || ' (limit ' || printf('%.1f', r.threshold) || ' ' || r.unit || ')' AS message
  FROM signal_values sv JOIN rules r ON r.signal = sv.signal
  WHERE (r.comparison = '>' AND sv.value > r.threshold) OR (r.comparison = '<' AND sv.value < r.threshold)
)"""

SAMPLE_ORDER = ", ".join(["ts"] + [f"{c} ASC NULLS FIRST" for c in COLUMNS if c != "vehicle_id"])


# Valid samples with ``seq``, their 0-based position within the vehicle, as a CTE named ``indexed``.
INDEXED_SAMPLES = f"""{VALID_SAMPLES},
indexed AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY {SAMPLE_ORDER}) - 1 AS seq FROM valid)"""


def window_measures(p: str = "") -> str:
    """The monitoring window measures over rows aliased ``p`` (for example ``"i."``)."""
    return f"""{r2(mean(f'{p}motor_temperature'))} AS avg_motor_temp, {r2(f'max({p}motor_temperature)')} AS max_motor_temp,
  {r2(mean(f'{p}battery_temperature'))} AS avg_battery_temp, {r2(f'max({p}battery_temperature)')} AS max_battery_temp,
  {r2(mean(f'{p}battery_voltage'))} AS avg_battery_voltage, {r2(f'min({p}battery_voltage)')} AS min_battery_voltage,
  {r2(f'max({p}battery_voltage)')} AS max_battery_voltage, {r2(f'stddev_pop({p}battery_voltage)')} AS voltage_std,
  {r2(mean(f'{p}battery_current'))} AS avg_battery_current, {r2(f'max({p}battery_current)')} AS max_battery_current,
  {r2(mean(f'{p}speed'))} AS avg_speed, {r2(mean(f'{p}throttle'))} AS avg_throttle, {r2(mean(f'{p}brake'))} AS avg_brake"""
