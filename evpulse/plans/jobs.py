"""Batch jobs: telemetry ingestion and its quality report, snapshot choice, the nightly
result tables, and catalogue listing jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evpulse.config import SAMPLES
from evpulse.functions.numeric import nan_to_null
from evpulse.functions.time import parse_timestamp, utc_date
from evpulse.operators import health, samples, segments
from evpulse.plans import profiles as profile_plans
from evpulse.plans import tables
from evpulse.plans.segments import TEST_SEQUENCE_SQL
from evpulse.plans.sql import VALID_SAMPLES
from evpulse.schema import DOUBLE_COLUMNS, SIGNAL_COLUMNS, TELEMETRY_COLUMNS
from evpulse.session import run_dir
from evpulse.sources import catalog, store
from evpulse.sources.telemetry import latest_snapshot, read_telemetry_in_file_order

CLEAN_COLUMNS: tuple[str, ...] = ("vehicle_id", "ts", "event_date", *[c for c in TELEMETRY_COLUMNS if c != "vehicle_id"])


# ---------------------------------------------------------------- telemetry ingest


def ingest_telemetry(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Validate raw telemetry and write the clean sample table and the quarantine.

    Clean rows (valid time, NaN as null, exact repeats once) go to ``<out>/samples``
    partitioned by ``event_date``; rows with a bad timestamp go to
    ``<out>/quarantine`` with ``reason``. Both are overwritten, so a rerun on the
    same input, or after a stop, gives the same tables.
    """
    norm = samples.normalise(raw)
    good = norm.where(F.col("ts").isNotNull()).dropDuplicates(list(TELEMETRY_COLUMNS))
    clean = good.withColumn("event_date", utc_date("ts")).select(*CLEAN_COLUMNS)
    bad = norm.where(F.col("ts").isNull()).select(*TELEMETRY_COLUMNS, F.lit("bad_timestamp").alias("reason"))
    paths = {"samples": f"{out_dir}/samples", "quarantine": f"{out_dir}/quarantine"}
    # Range partitioning splits a busy day or a hot vehicle over many tasks (hashing by day would
    # put a whole day in one task); sorting within partitions clusters each file by vehicle and time,
    # so Parquet statistics let later reads skip row groups.
    layout = ("event_date", "vehicle_id", "ts")
    (clean.repartitionByRange(*layout).sortWithinPartitions(*layout)
     .write.mode("overwrite").partitionBy("event_date").parquet(paths["samples"]))
    bad.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def read_clean_samples(spark: SparkSession, samples_path: str) -> DataFrame:
    """The clean sample table written by ``ingest_telemetry`` (columns in output order)."""
    return spark.read.parquet(samples_path).select(*CLEAN_COLUMNS)


def telemetry_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "telemetry_ingest")
    paths = ingest_telemetry(tables.raw_telemetry(spark, tables_dir), out)
    return read_clean_samples(spark, paths["samples"])


# ---------------------------------------------------------------- telemetry quality


def telemetry_quality(spark: SparkSession, tables_dir: str, block_rows: int = SAMPLES.block_rows) -> DataFrame:
    """Per vehicle: raw rows, bad timestamps, repeats, late rows, rows with null signals, out of range.

    A row is late when its time is earlier than the latest time of the vehicle's
    earlier rows in file order. That running maximum is taken in blocks of file
    positions: inside a block with a window, across blocks from a per-block summary,
    so no task holds a whole vehicle.
    """
    raw = read_telemetry_in_file_order(spark, tables.table_path(tables_dir, "telemetry"))
    cols = [nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in TELEMETRY_COLUMNS]
    norm = raw.select(*cols, parse_timestamp("timestamp").alias("ts"),
                      F.struct("_file", "_row").alias("_pos"))

    per_vehicle = norm.groupBy("vehicle_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("ts").isNull()).alias("bad_timestamp"))
    distinct_rows = norm.groupBy(*TELEMETRY_COLUMNS).agg(F.min("_pos").alias("_pos"), F.first("ts").alias("ts"))
    distinct_counts = distinct_rows.groupBy("vehicle_id").agg(F.count("*").alias("_distinct"))

    # A block is a run of block_rows positions within one file; files follow in name order.
    valid = distinct_rows.where(F.col("ts").isNotNull()).select(
        "*", F.col("_pos._file").alias("_file"), F.floor(F.col("_pos._row") / block_rows).alias("_blk"))
    block_max = valid.groupBy("vehicle_id", "_file", "_blk").agg(F.max("ts").alias("_bmax"))
    earlier = Window.partitionBy("vehicle_id").orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.select("vehicle_id", "_file", "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("vehicle_id", "_file", "_blk").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = valid.withColumn("_prev", F.max("ts").over(inside)).join(block_max, ["vehicle_id", "_file", "_blk"])
    prev_max = F.greatest("_prev", "_carry")
    null_signal = F.greatest(*[F.col(c).isNull() for c in SIGNAL_COLUMNS])
    out_of_range = (
        (F.col("speed") < 0) | (F.col("battery_soc") < 0) | (F.col("battery_soc") > 100)
        | (F.col("battery_voltage") < 200) | (F.col("battery_voltage") > 500) | (F.col("motor_temperature") > 250)
    )
    quality = flagged.groupBy("vehicle_id").agg(
        F.count_if(F.coalesce(F.col("ts") < prev_max, F.lit(False))).alias("late_rows"),
        F.count_if(null_signal).alias("null_signals"),
        F.count_if(F.coalesce(out_of_range, F.lit(False))).alias("out_of_range"),
    )
    return (
        per_vehicle.join(distinct_counts, "vehicle_id").join(quality, "vehicle_id", "left")
        .select(
            "vehicle_id", "rows", "bad_timestamp",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
            F.coalesce("null_signals", F.lit(0)).cast("long").alias("null_signals"),
            F.coalesce("out_of_range", F.lit(0)).cast("long").alias("out_of_range"),
        )
    )


# ---------------------------------------------------------------- snapshots


def latest_snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(tables.snapshot_files(spark, tables_dir))


# ---------------------------------------------------------------- nightly batch


RESULT_TABLES = ("vehicle_stats", "user_profiles", "health_reports", "test_sequence")
#: All columns of the four tables. Those that several tables have are one column.
RESULT_ROW_SCHEMA = """
    result_table string, vehicle_id string, avg_speed double, max_speed double, min_speed double, speed_std double,
    avg_throttle double, max_throttle double, throttle_std double, avg_brake double, max_brake double, brake_std double,
    avg_battery_soc double, min_battery_soc double, avg_battery_temp double, max_battery_temp double, avg_motor_temp double,
    max_motor_temp double, avg_battery_voltage double, min_battery_voltage double, max_battery_voltage double,
    avg_battery_current double, avg_ac_power double, total_ac_power double, total_records bigint, avg_energy_rate double,
    speed_range double, throttle_range double, high_throttle_ratio double, high_brake_ratio double, driving_scenario string,
    driving_aggression_index double, ac_dependency double, charging_preference double, energy_consumption_level double,
    high_temp_exposure double, rapid_accel_frequency double, braking_intensity double, range_anxiety double,
    primary_scenario string, cluster int, profile_type string, overall_score double, overall_level string,
    component_scores struct<motor:double,battery:double,operation:double>, report_time timestamp, critical_alerts array<string>,
    summary_score int, weak_components array<string>, summary string, segment_id bigint, condition_type string,
    start_time timestamp, end_time timestamp, duration_seconds double, severity_score double, test_value string"""


def write_result_tables(valid: DataFrame, out_dir: str) -> int:
    """Compute the four result tables from valid samples and replace the stored ones together; returns their version.

    Readers see the tables of one run only: those of the last run until all four new ones are written.
    """
    from evpulse.operators import vehicles

    stats = vehicles.vehicle_stats(valid)
    profiles = profile_plans.user_profiles_from(valid)
    report_time = valid.agg(F.max("ts").alias("t")).first()["t"]
    reports = health.health_reports(valid, F.lit(report_time).cast("timestamp"))
    sequence = segments.test_sequence(segments.stress_segments(samples.with_seq(valid)))
    return store.commit(valid.sparkSession, out_dir, dict(zip(RESULT_TABLES, (stats, profiles, reports, sequence))))


def read_result_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Those of the four result tables that the last finished run wrote."""
    version = store.committed_version(spark, out_dir)
    found = {n: store.try_read(spark, f"{out_dir}/v={version}/{n}") for n in RESULT_TABLES} if version else {}
    return {n: table for n, table in found.items() if table is not None}


def all_result_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all stored result tables in one table; result_table names each row's own, columns that it lacks are null."""
    empty = spark.createDataFrame([], RESULT_ROW_SCHEMA)
    found = [df.withColumn("result_table", F.lit(name)) for name, df in read_result_tables(spark, out_dir).items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found, empty)
    return every.select(*(F.col(f.name).cast(f.dataType) for f in empty.schema))


def fleet_result_tables_read(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the nightly batch stored, as the serving side loads it. Without ``out_dir``, the batch runs first."""
    if out_dir is None:
        out_dir = run_dir(spark, "fleet_batch")
        fleet_batch_job(spark, tables_dir, out_dir)
    return all_result_rows(spark, out_dir)


def fleet_batch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the nightly batch and return one row per written table with its row count."""
    out = out_dir or run_dir(spark, "fleet_batch")
    # Written once to the shared checkpoint folder, so that a lost executor doesn't repeat the validation.
    write_result_tables(tables.valid_samples(spark, tables_dir).checkpoint(), out)
    written = read_result_tables(spark, out)
    counts = None
    for name, df in written.items():
        row = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


# ---------------------------------------------------------------- catalogue


def catalog_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_normalize(tables.catalog_responses(spark, tables_dir))


def catalog_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_dedup(catalog_normalize(spark, tables_dir))


def harvest_batch(spark: SparkSession, responses: DataFrame, state_dir: str) -> int:
    """Add one batch of stored responses to the listing table under ``state_dir``.

    Responses already processed are skipped (their ids are kept in ``processed``),
    the batch's listings are merged with the stored listing by ``(source, id)``
    keeping the earliest, and malformed or unknown-source responses are listed in
    ``rejected``. All three tables are committed together, so a stop before the
    commit leaves the previous version in force and a rerun redoes the batch. A
    version holds the buckets of the listing that the batch changed, and its own
    processed and rejected ids.
    """
    processed = store.read_all_versions(spark, state_dir, "processed")
    batch = responses.select("response_id", "source", "body").dropDuplicates(["response_id"])
    if processed is not None:
        batch = batch.join(processed, "response_id", "left_anti")
    batch = batch.persist()
    try:
        new_listings = catalog.catalog_normalize(batch)
        merged = new_listings.select(
            "source", "id", "response_id", "pos", "title", "doi", "url", "published_date")
        listing = store.read_buckets(spark, state_dir, "listing", store.touched_buckets(merged, "source", "id"))
        if listing is not None:
            merged = listing.unionByName(merged)
        kept = catalog.catalog_dedup(merged, with_copies=False)
        bad = batch.where(~catalog.is_listable()).select("response_id", "source")
        return store.commit(spark, state_dir, {"processed": batch.select("response_id"), "rejected": bad}, {"listing": (kept, ("source", "id"))})
    finally:
        batch.unpersist()


def catalog_listing(spark: SparkSession, state_dir: str) -> DataFrame:
    listing = store.read_buckets(spark, state_dir, "listing")
    if listing is None:
        raise ValueError(f"no committed listing under {state_dir}")
    return listing


def catalog_harvest_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        batches: int = 4) -> DataFrame:
    """Harvest all stored responses in ``batches`` runs by ``response_id`` range."""
    state = state_dir or run_dir(spark, "catalog_harvest")
    responses = tables.catalog_responses(spark, tables_dir)
    bounds = responses.agg(F.min("response_id").alias("lo"), F.max("response_id").alias("hi")).first()
    if bounds["lo"] is None:
        harvest_batch(spark, responses, state)
        return catalog_listing(spark, state)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = max(1, (hi - lo + batches) // batches)
    for start in range(lo, hi + 1, step):
        part = responses.where((F.col("response_id") >= start) & (F.col("response_id") < start + step))
        harvest_batch(spark, part, state)
    return catalog_listing(spark, state)


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.

LATEST_SNAPSHOT_READ_SQL = """
SELECT path, size_bytes, modified_at FROM snapshot_files
WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'ev_can_data_.*\\.csv')
ORDER BY path DESC LIMIT 1
"""


TELEMETRY_INGEST_SQL = f"""
WITH {VALID_SAMPLES}
SELECT vehicle_id, ts, CAST(ts AS DATE) AS event_date, timestamp, speed, throttle, brake, steering_angle, battery_soc,
  battery_voltage, battery_current, battery_temperature, motor_temperature, motor_rpm, motor_torque,
  cabin_temperature, ac_power, charging_status, latitude, longitude, driving_profile
FROM valid
"""

FLEET_BATCH_JOB_SQL = f"""
WITH vehicles AS (WITH {VALID_SAMPLES} SELECT count(DISTINCT vehicle_id) AS n FROM valid),
sequence AS (SELECT count(*) AS n FROM ({TEST_SEQUENCE_SQL}))
SELECT 'vehicle_stats' AS "table", n AS row_count FROM vehicles
UNION ALL SELECT 'user_profiles', n FROM vehicles
UNION ALL SELECT 'health_reports', n FROM vehicles
UNION ALL SELECT 'test_sequence', n FROM sequence
"""


# Listings of all stored responses (without the file lists) as a CTE named ``listings``.
_LISTINGS = """
ok AS (
  SELECT response_id, source, body FROM catalog_responses
  WHERE source IN ('figshare', 'zenodo', 'mendeley') AND json_valid(body)
),
arrays AS (
  SELECT response_id, source,
    CASE source WHEN 'figshare' THEN json_extract(body, '$.items') WHEN 'zenodo' THEN json_extract(body, '$.hits.hits')
         ELSE json_extract(body, '$.data') END AS arr
  FROM ok
),
items AS (
  SELECT a.response_id, a.source, CAST(e.key AS INTEGER) AS pos, e.value AS item
  FROM arrays a, json_each(a.arr) e WHERE json_type(a.arr) = 'ARRAY'
),
listings AS (
  SELECT response_id, pos, source, item, json_extract_string(item, '$.id') AS id,
    CASE source WHEN 'figshare' THEN json_extract_string(item, '$.title')
                WHEN 'zenodo' THEN json_extract_string(item, '$.metadata.title')
                ELSE json_extract_string(item, '$.name') END AS title,
    CASE WHEN source = 'mendeley' THEN NULL ELSE json_extract_string(item, '$.doi') END AS doi,
    CASE source WHEN 'figshare' THEN json_extract_string(item, '$.url')
                WHEN 'zenodo' THEN json_extract_string(item, '$.links.self')
                ELSE json_extract_string(item, '$.href') END AS url,
    CASE source WHEN 'figshare' THEN json_extract_string(item, '$.published_date')
                WHEN 'zenodo' THEN json_extract_string(item, '$.metadata.publication_date')
                ELSE json_extract_string(item, '$.created') END AS published_date
  FROM items
)"""

# The item's file list as JSON text: as stored for figshare and mendeley, only key, size
# and type of each file for zenodo (absent fields left out), [] when there is none.
_FILES = """CASE WHEN source = 'zenodo' THEN
    CASE WHEN json_type(item, '$.files') = 'ARRAY' THEN
      '[' || coalesce((
        SELECT string_agg('{' || concat_ws(',',
            CASE WHEN coalesce(json_type(f.value, '$.key'), 'NULL') <> 'NULL'
                 THEN '"key":' || to_json(json_extract_string(f.value, '$.key')) END,
            CASE WHEN json_type(f.value, '$.size') IN ('UBIGINT', 'BIGINT')
                 THEN '"size":' || json_extract_string(f.value, '$.size') END,
            CASE WHEN coalesce(json_type(f.value, '$.type'), 'NULL') <> 'NULL'
                 THEN '"type":' || to_json(json_extract_string(f.value, '$.type')) END) || '}',
          ',' ORDER BY CAST(f.key AS INTEGER))
        FROM json_each(json_extract(item, '$.files')) f), '') || ']'
    ELSE '[]' END
  ELSE CASE WHEN coalesce(json_type(item, '$.files'), 'NULL') = 'NULL' THEN '[]'
            ELSE json_extract(item, '$.files')::VARCHAR END END"""

CATALOG_NORMALIZE_SQL = f"""
WITH {_LISTINGS}
SELECT response_id, pos, source, id, title, doi, url, {_FILES} AS files, published_date FROM listings
"""

CATALOG_DEDUP_SQL = f"""
WITH {_LISTINGS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY response_id, pos) AS nth,
    count(*) OVER (PARTITION BY source, id) AS copies
  FROM listings
)
SELECT source, id, response_id, pos, title, doi, url, published_date, copies FROM ranked WHERE nth = 1
"""

# The listing table after every stored response has been harvested.
CATALOG_HARVEST_JOB_SQL = f"""
SELECT source, id, response_id, pos, title, doi, url, published_date FROM ({CATALOG_DEDUP_SQL})
"""
