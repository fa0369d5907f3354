"""Feature, statistics, clustering and driver-profile queries over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evpulse.operators import clustering, profiles, samples, vehicles
from evpulse.plans import tables
from evpulse.plans.sql import VALID_SAMPLES, exact_sum, mean, r2


def sample_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.time_features(tables.valid_samples(spark, tables_dir))


def sample_derived_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.derived_features(tables.valid_samples(spark, tables_dir))


def vehicle_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicles.vehicle_stats(tables.valid_samples(spark, tables_dir))


def scenario_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicles.scenario_mix(tables.valid_samples(spark, tables_dir))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicles.scaled_features(vehicle_stats(spark, tables_dir))


def vehicle_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.vehicle_clusters(scaled_features(spark, tables_dir))


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = scaled_features(spark, tables_dir)
    return clustering.cluster_centers(scaled, clustering.vehicle_clusters(scaled))


def user_profiles_from(samples_df: DataFrame) -> DataFrame:
    """Profiles of the given valid samples: statistics, clusters, tags and types.

    The per-vehicle statistics (one row per vehicle) feed both the clustering and
    the tags, so they are checkpointed rather than aggregated from the samples twice.
    """
    stats = vehicles.vehicle_stats(samples_df).checkpoint()
    clusters = clustering.vehicle_clusters(vehicles.scaled_features(stats))
    return profiles.user_profiles(stats, clusters)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_profiles_from(tables.valid_samples(spark, tables_dir))


def tag_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.tag_statistics(user_profiles(spark, tables_dir))


def profile_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_distributions(user_profiles(spark, tables_dir))


def profile_tag_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_tag_vector(user_profiles(spark, tables_dir))


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.

# Per-vehicle statistics as a CTE named ``stats``.
_VEHICLE_STATS = f"""stats AS (
  SELECT vehicle_id,
    {mean('speed')} AS avg_speed, max(speed) AS max_speed, min(speed) AS min_speed, stddev_samp(speed) AS speed_std,
    {mean('throttle')} AS avg_throttle, max(throttle) AS max_throttle, stddev_samp(throttle) AS throttle_std,
    {mean('brake')} AS avg_brake, max(brake) AS max_brake, stddev_samp(brake) AS brake_std,
    {mean('battery_soc')} AS avg_battery_soc, min(battery_soc) AS min_battery_soc,
    {mean('battery_temperature')} AS avg_battery_temp, max(battery_temperature) AS max_battery_temp,
    {mean('motor_temperature')} AS avg_motor_temp, max(motor_temperature) AS max_motor_temp,
    {mean('battery_voltage')} AS avg_battery_voltage, min(battery_voltage) AS min_battery_voltage,
    max(battery_voltage) AS max_battery_voltage, {mean('battery_current')} AS avg_battery_current,
    {mean('ac_power')} AS avg_ac_power, {exact_sum('ac_power')} AS total_ac_power, count(*) AS total_records,
    avg(abs(battery_current) * battery_voltage / 1000) AS avg_energy_rate
  FROM valid GROUP BY vehicle_id
)"""

VEHICLE_STATS_SQL = f"""
WITH {VALID_SAMPLES},
{_VEHICLE_STATS}
SELECT *, max_speed - min_speed AS speed_range, max_throttle - avg_throttle AS throttle_range,
  max_throttle / 100 AS high_throttle_ratio, max_brake / 100 AS high_brake_ratio,
  CASE WHEN avg_speed <= 30 AND avg_brake >= 30 THEN 'congested'
       WHEN avg_speed BETWEEN 60 AND 120 AND throttle_std <= 15 THEN 'cruising'
       WHEN avg_throttle >= 80 AND throttle_std >= 25 THEN 'aggressive'
       WHEN avg_throttle <= 50 AND throttle_std <= 20 THEN 'economical'
       ELSE 'balanced' END AS driving_scenario
FROM stats
"""

SCENARIO_MIX_SQL = f"""
WITH {VALID_SAMPLES},
v AS (
  SELECT vehicle_id, {mean('speed')} AS s, {mean('throttle')} AS t, {mean('brake')} AS b, max(speed) AS max_speed
  FROM valid GROUP BY vehicle_id
),
shares AS (
  SELECT v.*, x.scenario, x.ratio FROM v, LATERAL (VALUES
    ('congested', CASE WHEN s <= 30 AND b >= 30 THEN 0.6::DOUBLE ELSE 0.0::DOUBLE END),
    ('cruising', CASE WHEN s <= 30 AND b >= 30 THEN 0.0::DOUBLE WHEN s BETWEEN 60 AND 120 THEN 0.5::DOUBLE
                      ELSE 0.0::DOUBLE END),
    ('aggressive', CASE WHEN t >= 70 THEN t / 100 ELSE 0.0::DOUBLE END),
    ('economical', CASE WHEN t <= 50 AND s >= 30 THEN 0.4::DOUBLE ELSE 0.0::DOUBLE END),
    ('balanced', 0.3::DOUBLE)) AS x(scenario, ratio)
)
SELECT vehicle_id, scenario, ratio, CAST(floor(ratio * 100) AS INTEGER) AS percent, {r2('s')} AS avg_speed,
  {r2('t')} AS avg_throttle, {r2('b')} AS avg_brake, {r2('max_speed')} AS max_speed
FROM shares
"""

SAMPLE_TIME_FEATURES_SQL = f"""
WITH {VALID_SAMPLES},
clock AS (
  SELECT vehicle_id, ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week FROM valid
)
SELECT vehicle_id, ts, hour, day_of_week, CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour BETWEEN 7 AND 9 THEN 'morning_peak' WHEN hour BETWEEN 17 AND 19 THEN 'evening_peak'
       WHEN hour >= 22 OR hour <= 6 THEN 'night' ELSE 'daytime' END AS time_period
FROM clock
"""

SAMPLE_DERIVED_FEATURES_SQL = f"""
WITH {VALID_SAMPLES}
SELECT vehicle_id, ts,
  CASE WHEN throttle > 50 THEN 1 WHEN brake > 30 THEN -1 ELSE 0 END AS acceleration_proxy,
  abs(battery_current) * battery_voltage / 1000 AS energy_rate_kw,
  (motor_torque + 300) / 800 * 100 AS motor_load_pct,
  CASE WHEN battery_soc < 15 THEN 'low' WHEN battery_soc < 30 THEN 'medium_low' WHEN battery_soc < 70 THEN 'medium'
       ELSE 'high' END AS soc_level
FROM valid
"""

_FEATURES = ("avg_speed", "avg_throttle", "avg_brake", "throttle_std", "brake_std", "speed_std")

SCALED_FEATURES_SQL = f"""
WITH {VALID_SAMPLES},
{_VEHICLE_STATS},
filled AS (SELECT vehicle_id, {", ".join(f"coalesce({c}, 50.0) AS {c}" for c in _FEATURES)} FROM stats),
bounds AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _FEATURES)} FROM filled)
SELECT vehicle_id, {", ".join(
    f"CASE WHEN hi_{c} > lo_{c} THEN ({c} - lo_{c}) / (hi_{c} - lo_{c}) ELSE 0.0::DOUBLE END AS {c}"
    for c in _FEATURES)}
FROM filled, bounds
"""

_RANGE_ANXIETY = """0.6 * CASE WHEN min_battery_soc < 5 THEN 100.0 WHEN min_battery_soc < 15 THEN 80.0
                      WHEN min_battery_soc < 20 THEN 50.0 ELSE greatest(0.0, 30 - 3 * (min_battery_soc - 20)) END
         + 0.4 * CASE WHEN avg_battery_soc < 30 THEN 80.0 WHEN avg_battery_soc < 50 THEN 50.0
                      ELSE greatest(0.0, 30 - 0.6 * (avg_battery_soc - 50)) END"""

# The seven 0-100 driver tags per vehicle as a CTE named ``tags``, and in long form as
# ``tag_long``; least and greatest skip nulls.
_TAGS = f"""tags AS (
  SELECT vehicle_id,
    {r2("least(100.0, greatest(0.0, 0.6 * (0.3 * avg_throttle + 0.4 * max_throttle + 0.3 * throttle_std)"
        " + 0.4 * (0.3 * avg_brake + 0.7 * max_brake)))")} AS driving_aggression_index,
    {r2("(least(100.0, 10 * avg_ac_power) + least(100.0, total_ac_power / total_records * 100)) / 2")}
      AS ac_dependency,
    {r2("least(100.0, greatest(0.0, (1 - greatest(0.0, (20 - min_battery_soc) / 20)) * 50"
        " + (avg_battery_soc - 30) / 70 * 50))")} AS charging_preference,
    (CASE WHEN avg_battery_temp > 40 THEN 25.0 ELSE 0.0 END + CASE WHEN max_battery_temp > 50 THEN 25.0 ELSE 0.0 END
     + CASE WHEN avg_motor_temp > 80 THEN 25.0 ELSE 0.0 END + CASE WHEN max_motor_temp > 120 THEN 25.0 ELSE 0.0 END
    )::DOUBLE AS high_temp_exposure,
    {r2("(least(100.0, max_throttle) + least(100.0, 3 * throttle_std)) / 2")} AS rapid_accel_frequency,
    {r2("0.4 * avg_brake + 0.4 * least(100.0, max_brake) + 0.2 * least(100.0, 3 * brake_std)")}
      AS braking_intensity,
    {r2(_RANGE_ANXIETY)} AS range_anxiety
  FROM stats
),
tag_long AS (
  SELECT t.vehicle_id, x.tag, x.value FROM tags t, LATERAL (VALUES
    ('driving_aggression_index', t.driving_aggression_index), ('ac_dependency', t.ac_dependency),
    ('charging_preference', t.charging_preference), ('high_temp_exposure', t.high_temp_exposure),
    ('rapid_accel_frequency', t.rapid_accel_frequency), ('braking_intensity', t.braking_intensity),
    ('range_anxiety', t.range_anxiety)) AS x(tag, value)
)"""

PROFILE_TAG_VECTOR_SQL = f"""
WITH {VALID_SAMPLES},
{_VEHICLE_STATS},
{_TAGS}
SELECT vehicle_id, tag, value FROM tag_long
"""

TAG_STATISTICS_SQL = f"""
WITH {VALID_SAMPLES},
{_VEHICLE_STATS},
{_TAGS}
SELECT tag, {r2(mean('value'))} AS mean, {r2('stddev_samp(value)')} AS std, {r2('min(value)')} AS min,
  {r2('max(value)')} AS max, (SELECT count(*) FROM tags) AS total_users
FROM tag_long GROUP BY tag
"""
