"""Health queries over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.functions.time import utc_date
from evpulse.operators import health
from evpulse.operators.samples import normalise
from evpulse.plans import tables
from evpulse.sources import health_log as log_source
from evpulse.sources import store
from evpulse.plans.sql import HEALTH_INPUTS, VALID_SAMPLES, health_inputs, level, mean, r2
from evpulse.session import run_dir


def health_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.health_scores(tables.valid_samples(spark, tables_dir))


def health_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.health_findings(tables.valid_samples(spark, tables_dir))


def component_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.component_health(tables.valid_samples(spark, tables_dir))


def health_reports(spark: SparkSession, tables_dir: str, report_time: str | None = None,
                   history_path: str | None = None) -> DataFrame:
    """Reports stamped with ``report_time`` (default: the time of the latest valid sample), appended to the history."""
    if report_time is None:
        report_time = normalise(tables.raw_telemetry(spark, tables_dir)).agg(F.max("ts")).first()[0]
    history = history_path or f"{run_dir(spark, 'health_reports')}/history"
    reports = health.health_reports(tables.valid_samples(spark, tables_dir), F.lit(report_time).cast("timestamp"))
    append_reports(spark, reports, history)
    stored = read_report_history(spark, history).where(F.col("report_time") == F.lit(report_time).cast("timestamp"))
    return stored.select(*reports.columns)


def append_reports(spark: SparkSession, reports: DataFrame, history_path: str) -> None:
    """Append reports to a history table partitioned by report date.

    A report that the history already has (same vehicle and time) is left out, so running a
    date again adds nothing and changes nothing.
    """
    reports = reports.withColumn("report_date", F.to_date("report_time"))
    if store.exists(spark, history_path):
        stored = read_report_history(spark, history_path).select("vehicle_id", "report_time")
        reports = reports.join(stored, ["vehicle_id", "report_time"], "left_anti").select(*reports.columns)
    reports.write.mode("append").partitionBy("report_date").parquet(history_path)


def read_report_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).withColumn("report_date", F.col("report_date").cast("date"))


def health_report_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """One report per vehicle and UTC day of driving, appended to the history and read back from it.

    All days are scored in one pass; each is stamped with its last second.
    """
    history = history_path or f"{run_dir(spark, 'health_report_history')}/history"
    daily = tables.valid_samples(spark, tables_dir).withColumn("_day", utc_date("ts"))
    end_of_day = F.col("_day").cast("timestamp") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    append_reports(spark, health.health_reports(daily, end_of_day, keys=("vehicle_id", "_day")), history)
    return read_report_history(spark, history).select(
        "vehicle_id", "report_date", "overall_score", "overall_level", "component_scores", "report_time",
        "critical_alerts", "summary_score", "weak_components", "summary")


def health_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.health_trend(tables.health_log(spark, tables_dir))


def health_trend_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.health_trend_by_day(tables.valid_samples(spark, tables_dir))


def fleet_health_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.fleet_health_kpis(health_scores(spark, tables_dir))


def least_healthy_vehicles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return health.least_healthy_vehicles(health_scores(spark, tables_dir), k)


def health_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_source.decode_health_log(tables.health_log(spark, tables_dir))


# Order of reports of one vehicle: latest time, then larger score (null lowest), then the
# text columns, so that the merge result does not depend on batch order.
_REPORT_ORDER = ("report_time", "_score_key", "summary", "overall_level", "component_scores", "critical_alerts")
_RAW_COLUMNS = ("vehicle_id", "overall_score", "overall_level", "component_scores", "report_time",
                "critical_alerts", "summary")


def upsert_health_history(spark: SparkSession, batch: DataFrame, state_dir: str) -> int:
    """Merge a batch of saved (text) reports into the current-report table under ``state_dir``.

    Each version adds to ``seen`` the log rows that are new, once each and as saved, and changes ``current``, which has
    one latest row per vehicle, in the buckets of the batch's vehicles only. The latest row is the greatest by a total order, so replaying a batch or merging in
    another order gives the same table. Returns the committed version.
    """
    new = batch.select(*_RAW_COLUMNS).distinct()
    seen = store.read_all_versions(spark, state_dir, "seen")
    if seen is not None:
        # Only the history of the batch's vehicles is compared.
        new = new.subtract(seen.join(new.select("vehicle_id").distinct(), "vehicle_id", "left_semi").select(*_RAW_COLUMNS))
    candidates = new.withColumn("report_count", F.lit(1).cast("long"))
    old = store.read_buckets(spark, state_dir, "current", store.touched_buckets(new, "vehicle_id"))
    if old is not None:
        candidates = candidates.unionByName(old)
    keyed = candidates.withColumn("_score_key", F.coalesce(F.col("overall_score"), F.lit(float("-inf"))))
    current = keyed.groupBy("vehicle_id").agg(
        F.max_by(F.struct(*_RAW_COLUMNS), F.struct(*_REPORT_ORDER)).alias("_w"), F.sum("report_count").alias("report_count"))
    return store.commit(spark, state_dir, {"seen": new}, {"current": (current.select("_w.*", "report_count"), ("vehicle_id",))})


def current_health(spark: SparkSession, state_dir: str) -> DataFrame:
    """The merged current-report table, decoded (scores as a map, alerts as an array)."""
    cur = store.read_buckets(spark, state_dir, "current")
    if cur is None:
        raise ValueError(f"no committed health history under {state_dir}")
    decoded = cur.select(
        "vehicle_id", "overall_score", "overall_level",
        log_source.decode_scores("component_scores").alias("component_scores"),
        "report_time", log_source.decode_alerts("critical_alerts").alias("critical_alerts"), "summary",
        "report_count")
    return decoded


def health_history_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the whole health log into a fresh current-report table and return it."""
    state = state_dir or run_dir(spark, "health_history")
    upsert_health_history(spark, tables.health_log(spark, tables_dir), state)
    return current_health(spark, state)


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.

HEALTH_SCORES_SQL = f"""
WITH {VALID_SAMPLES},
{HEALTH_INPUTS}
SELECT vehicle_id, motor_score, battery_score, operation_score, {r2('overall_raw')} AS overall_score,
  {level('motor_raw')} AS motor_level, {level('battery_raw')} AS battery_level,
  {level('operation_raw')} AS operation_level, {level('overall_raw')} AS overall_level
FROM overall
"""


FLEET_HEALTH_KPIS_SQL = f"""
WITH {VALID_SAMPLES},
{HEALTH_INPUTS},
scores AS (SELECT {r2('overall_raw')} AS overall_score FROM overall)
SELECT count(*) AS vehicles, {r2(mean('overall_score'))} AS mean_score, min(overall_score) AS min_score,
  max(overall_score) AS max_score, count(*) FILTER (WHERE overall_score >= 80) AS good_or_better,
  count(*) FILTER (WHERE overall_score < 60) AS below_normal
FROM scores
"""


HEALTH_TREND_SQL = """
WITH reports AS (SELECT DISTINCT * FROM health_log WHERE overall_score IS NOT NULL),
agg AS (
  SELECT vehicle_id, count(*) AS report_count,
    arg_min(overall_score, (report_time, overall_score)) AS first_score,
    arg_max(overall_score, (report_time, overall_score)) AS last_score,
    sum(CAST(overall_score AS DECIMAL(30,6)))::DOUBLE / count(*) AS mean_score
  FROM reports GROUP BY vehicle_id HAVING count(*) >= 2
)
SELECT vehicle_id, report_count, first_score, last_score,
  round_even((last_score - first_score) * 100, 0) / 100 AS score_change,
  CASE WHEN round_even((last_score - first_score) * 100, 0) / 100 > 5 THEN 'improving'
       WHEN round_even((last_score - first_score) * 100, 0) / 100 < -5 THEN 'declining' ELSE 'stable' END AS trend,
  round_even(mean_score * 100, 0) / 100 AS average_score
FROM agg
"""

LEAST_HEALTHY_VEHICLES_SQL = f"""
WITH hs AS ({HEALTH_SCORES_SQL}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY overall_score ASC NULLS LAST, vehicle_id) AS INTEGER) AS rank, * FROM hs
)
SELECT rank, vehicle_id, overall_score, overall_level, motor_score, battery_score, operation_score
FROM ranked WHERE rank <= 10
"""

HEALTH_TREND_BY_DAY_SQL = f"""
WITH {VALID_SAMPLES},
valid_days AS (SELECT *, CAST(ts AS DATE) AS day FROM valid),
{health_inputs('valid_days', 'vehicle_id, day')},
daily AS (SELECT vehicle_id, day, {r2('overall_raw')} AS score FROM overall),
agg AS (
  SELECT vehicle_id, count(*) AS report_count, arg_min(score, day) AS first_score, arg_max(score, day) AS last_score,
    {mean('score')} AS mean_score
  FROM daily GROUP BY vehicle_id HAVING count(*) >= 2
)
SELECT vehicle_id, report_count, first_score, last_score, {r2('last_score - first_score')} AS score_change,
  CASE WHEN {r2('last_score - first_score')} > 5 THEN 'improving'
       WHEN {r2('last_score - first_score')} < -5 THEN 'declining' ELSE 'stable' END AS trend,
  {r2('mean_score')} AS average_score
FROM agg
"""
