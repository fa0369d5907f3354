"""Spark queries against the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from evpulse.plans import deliveries, fleet, health, jobs, monitor, patterns, profiles, segments, sessions
from evpulse.streaming import monitor as streaming

# Each query with the reference SQL kept beside its code.
CASES = {
    "data_overview": (fleet.data_overview, fleet.DATA_OVERVIEW_SQL),
    "record_counts": (fleet.record_counts, fleet.RECORD_COUNTS_SQL),
    "health_scores": (health.health_scores, health.HEALTH_SCORES_SQL),
    "fleet_health_kpis": (health.fleet_health_kpis, health.FLEET_HEALTH_KPIS_SQL),
    "health_trend": (health.health_trend, health.HEALTH_TREND_SQL),
    "threshold_alerts": (monitor.threshold_alerts, monitor.THRESHOLD_ALERTS_SQL),
    "alert_statistics": (monitor.alert_statistics, monitor.ALERT_STATISTICS_SQL),
    "count_windows": (monitor.count_windows, monitor.COUNT_WINDOWS_SQL),
    "sample_index": (segments.sample_index, segments.SAMPLE_INDEX_SQL),
    "latest_snapshot_read": (jobs.latest_snapshot_read, jobs.LATEST_SNAPSHOT_READ_SQL),
    "signal_summary": (fleet.signal_summary, fleet.SIGNAL_SUMMARY_SQL),
    "vehicle_stats": (profiles.vehicle_stats, profiles.VEHICLE_STATS_SQL),
    "scenario_mix": (profiles.scenario_mix, profiles.SCENARIO_MIX_SQL),
    "time_windows": (monitor.time_windows, monitor.TIME_WINDOWS_SQL),
    "monitor_summary": (monitor.monitor_summary, monitor.MONITOR_SUMMARY_SQL),
    "condition_flags": (segments.condition_flags, segments.CONDITION_FLAGS_SQL),
    "condition_runs": (segments.condition_runs, segments.CONDITION_RUNS_SQL),
    "merged_periods": (segments.merged_periods, segments.MERGED_PERIODS_SQL),
    "stress_segments": (segments.stress_segments, segments.STRESS_SEGMENTS_SQL),
    "sample_time_features": (profiles.sample_time_features, profiles.SAMPLE_TIME_FEATURES_SQL),
    "sample_derived_features": (profiles.sample_derived_features, profiles.SAMPLE_DERIVED_FEATURES_SQL),
    "telemetry_preview": (fleet.telemetry_preview, fleet.TELEMETRY_PREVIEW_SQL),
    "monitor_counts": (monitor.monitor_counts, monitor.MONITOR_COUNTS_SQL),
    "voltage_fluctuation_alerts": (monitor.voltage_fluctuation_alerts, monitor.VOLTAGE_FLUCTUATION_ALERTS_SQL),
    "recent_windows": (monitor.recent_windows, monitor.RECENT_WINDOWS_SQL),
    "recent_alerts": (monitor.recent_alerts, monitor.RECENT_ALERTS_SQL),
    "least_healthy_vehicles": (health.least_healthy_vehicles, health.LEAST_HEALTHY_VEHICLES_SQL),
    "health_trend_by_day": (health.health_trend_by_day, health.HEALTH_TREND_BY_DAY_SQL),
    "segment_summary": (segments.segment_summary, segments.SEGMENT_SUMMARY_SQL),
    "segment_type_summary": (segments.segment_type_summary, segments.SEGMENT_TYPE_SUMMARY_SQL),
    "test_sequence": (segments.test_sequence, segments.TEST_SEQUENCE_SQL),
    "test_replay_traces": (segments.test_replay_traces, segments.TEST_REPLAY_TRACES_SQL),
    "sequence_kpis": (segments.sequence_kpis, segments.SEQUENCE_KPIS_SQL),
    "severity_histogram": (segments.severity_histogram, segments.SEVERITY_HISTOGRAM_SQL),
    "vehicle_test_plan": (segments.vehicle_test_plan, segments.VEHICLE_TEST_PLAN_SQL),
    "fleet_union": (fleet.fleet_union, fleet.FLEET_UNION_SQL),
    "scaled_features": (profiles.scaled_features, profiles.SCALED_FEATURES_SQL),
    "profile_tag_vector": (profiles.profile_tag_vector, profiles.PROFILE_TAG_VECTOR_SQL),
    "tag_statistics": (profiles.tag_statistics, profiles.TAG_STATISTICS_SQL),
    "alert_search": (monitor.alert_search, monitor.ALERT_SEARCH_SQL),
    "threshold_alerts_stream": (streaming.threshold_alerts_stream, streaming.THRESHOLD_ALERTS_STREAM_SQL),
    "count_windows_stream": (streaming.count_windows_stream, streaming.COUNT_WINDOWS_STREAM_SQL),
    "alert_counts_stream": (streaming.alert_counts_stream, streaming.ALERT_COUNTS_STREAM_SQL),
    "monitor_job": (streaming.monitor_job, streaming.MONITOR_JOB_SQL),
    "telemetry_ingest": (jobs.telemetry_ingest, jobs.TELEMETRY_INGEST_SQL),
    "fleet_batch_job": (jobs.fleet_batch_job, jobs.FLEET_BATCH_JOB_SQL),
    "catalog_dedup": (jobs.catalog_dedup, jobs.CATALOG_DEDUP_SQL),
    "catalog_normalize": (jobs.catalog_normalize, jobs.CATALOG_NORMALIZE_SQL),
    "catalog_harvest_job": (jobs.catalog_harvest_job, jobs.CATALOG_HARVEST_JOB_SQL),
    "charging_sessions": (sessions.charging_sessions, sessions.CHARGING_SESSIONS_SQL),
    "trip_log": (sessions.trip_log, sessions.TRIP_LOG_SQL),
    "alert_incidents": (sessions.alert_incidents, sessions.ALERT_INCIDENTS_SQL),
    "condition_alerts": (monitor.condition_alerts, monitor.CONDITION_ALERTS_SQL),
    "incident_context": (sessions.incident_context, sessions.INCIDENT_CONTEXT_SQL),
    "charging_demand": (sessions.charging_demand, sessions.CHARGING_DEMAND_SQL),
    "battery_capacity": (sessions.battery_capacity, sessions.BATTERY_CAPACITY_SQL),
    "sensor_outliers": (patterns.sensor_outliers, patterns.SENSOR_OUTLIERS_SQL),
    "event_sequences": (patterns.event_sequences, patterns.EVENT_SEQUENCES_SQL),
    "power_percentiles": (patterns.power_percentiles, patterns.POWER_PERCENTILES_SQL),
    "snapshot_diff": (patterns.snapshot_diff, patterns.SNAPSHOT_DIFF_SQL),
    "telemetry_delivery_ingest": (deliveries.telemetry_delivery_ingest, deliveries.TELEMETRY_DELIVERY_INGEST_SQL),
    "daily_health_inputs_job": (deliveries.daily_health_inputs_job, deliveries.DAILY_HEALTH_INPUTS_SQL),
    "high_value_segments": (segments.high_value_segments, segments.HIGH_VALUE_SEGMENTS_SQL),
}

TABLES = ("telemetry", "telemetry_deliveries", "alert_rules", "snapshot_files", "health_log", "catalog_responses")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    query, sql = CASES[name]
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    df = query(spark, tables)
    assert df.columns == want_cols
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    assert sum(got.values()) == sum(want.values())
    assert got == want
