"""Telemetry as it is uploaded: deliveries are added to one clean sample table, and daily health statistics follow.

Every run writes its new samples, their daily statistics and its rejected rows into folders of its own. It then appends
one file to the delivery log, which makes them all visible at once. A run that stopped before has no entry there, so its
folders are never read and its deliveries are taken in again by the next run.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evpulse.functions.numeric import exact_sum
from evpulse.functions.time import utc_date
from evpulse.operators.samples import normalise
from evpulse.plans import tables
from evpulse.plans.sql import COLUMNS, VALID_SAMPLES, mean, nan_free
from evpulse.schema import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA
from evpulse.session import run_dir
from evpulse.sources import store

SAMPLE_COLUMNS = ("delivery_id", "vehicle_id", "ts", "event_date", *(c for c in TELEMETRY_COLUMNS if c != "vehicle_id"))
STORED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), *TELEMETRY_SCHEMA.fields, T.StructField("ts", T.TimestampType()),
    T.StructField("run", T.StringType()), T.StructField("event_date", T.DateType())])
#: Signals of the daily statistics with their short names, and the measures reported of each.
DAILY = {
    "motor_temp": ("motor_temperature", ("avg", "max")), "battery_temp": ("battery_temperature", ("avg", "max")),
    "battery_voltage": ("battery_voltage", ("avg", "min", "max")), "throttle": ("throttle", ("avg", "max")),
    "brake": ("brake", ("avg",)), "speed": ("speed", ("avg",)),
}


def delivery_log(spark: SparkSession, root: str) -> DataFrame | None:
    """(delivery_id, run, received, stored, repeated, quarantined) of every delivery taken in; None before the first."""
    return store.try_read(spark, f"{root}/deliveries")


def visible(table: DataFrame, log: DataFrame) -> DataFrame:
    """The rows of ``table`` that finished runs wrote. The log's list of runs is short, one name for each call."""
    return table.join(F.broadcast(log.select("run").distinct()), "run", "left_semi")


def stored_samples(spark: SparkSession, root: str) -> DataFrame:
    """The clean sample table: every distinct valid sample of all deliveries once, with the delivery that brought it."""
    log = delivery_log(spark, root)
    if log is None:
        return spark.createDataFrame([], STORED_SCHEMA).select(*SAMPLE_COLUMNS)
    return visible(spark.read.schema(STORED_SCHEMA).parquet(f"{root}/samples"), log).select(*SAMPLE_COLUMNS)


def daily_parts(samples: DataFrame) -> DataFrame:
    """Counts, sums and extremes by vehicle and day, which can be combined with those of other runs."""
    measures = [m for name, (c, _) in DAILY.items() for m in (
        exact_sum(c).alias(f"sum_{name}"), F.count(c).alias(f"n_{name}"), F.min(c).alias(f"min_{name}"), F.max(c).alias(f"max_{name}"))]
    return samples.groupBy("vehicle_id", "event_date").agg(F.count("*").alias("samples"), *measures)


def daily_health_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The statistics that health scores need, by vehicle and UTC date, without reading any sample."""
    def measure(kind: str, name: str) -> Column:
        if kind == "avg":
            return F.try_divide(F.sum(f"sum_{name}").cast("double"), F.sum(f"n_{name}").cast("double"))
        return {"min": F.min, "max": F.max}[kind](f"{kind}_{name}")

    log = delivery_log(spark, root)
    parts = daily_parts(stored_samples(spark, root)) if log is None else visible(spark.read.parquet(f"{root}/days"), log)
    columns = [measure(kind, name).alias(f"{kind}_{name}") for name, (_, kinds) in DAILY.items() for kind in kinds]
    return parts.groupBy("vehicle_id", "event_date").agg(F.sum("samples").alias("samples"), *columns)


def ingest_deliveries(deliveries: DataFrame, root: str) -> None:
    """Adds the deliveries in ``deliveries`` (delivery_id and the telemetry columns) that ``root`` doesn't hold yet.

    Earlier deliveries stay as they are. A sample equal to a stored one in all telemetry columns isn't stored again; of
    several deliveries in one call, the lowest id keeps it. Call with ascending ids, one caller at a time. Rows with a bad
    timestamp go to ``<root>/quarantine`` with their delivery and the reason.
    """
    spark, log, run = deliveries.sparkSession, delivery_log(deliveries.sparkSession, root), f"run-{uuid.uuid4().hex}"
    if log is not None:
        done = log.select(F.col("delivery_id").alias("_done"))
        deliveries = deliveries.join(done, F.col("delivery_id").eqNullSafe(F.col("_done")), "left_anti")
    if deliveries.isEmpty():
        return
    rows = normalise(deliveries, "delivery_id").withColumn("event_date", utc_date("ts"))
    new = rows.where("ts is not null").groupBy(*TELEMETRY_COLUMNS, "ts", "event_date").agg(F.min("delivery_id").alias("delivery_id"))
    if log is not None:
        # Equal samples fall on the same day, so only those days are read. Calendar days are few enough to broadcast.
        days = rows.where("ts is not null").select("event_date").distinct()
        known = stored_samples(spark, root).join(F.broadcast(days), "event_date", "left_semi")
        known = known.select(*(F.col(c).alias(f"_{c}") for c in TELEMETRY_COLUMNS))
        new = new.join(known, reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TELEMETRY_COLUMNS)), "left_anti")
    layout = ("event_date", "vehicle_id", "ts")
    new.repartitionByRange(*layout).sortWithinPartitions(*layout).write.partitionBy("event_date").parquet(f"{root}/samples/run={run}")
    bad = rows.where("ts is null").select("delivery_id", *TELEMETRY_COLUMNS, F.lit("bad_timestamp").alias("reason"))
    bad.write.parquet(f"{root}/quarantine/run={run}")

    added = spark.read.schema(STORED_SCHEMA).parquet(f"{root}/samples").where(F.col("run") == run)
    daily_parts(added).write.parquet(f"{root}/days/run={run}")
    received = rows.groupBy("delivery_id").agg(F.count("*").alias("received"), F.count_if(F.col("ts").isNull()).alias("quarantined"))
    kept = added.groupBy(F.col("delivery_id").alias("_id")).agg(F.count("*").alias("stored"))
    counts = received.join(kept, F.col("delivery_id").eqNullSafe(F.col("_id")), "left").withColumn("stored", F.coalesce("stored", F.lit(0)))
    repeated = (F.col("received") - F.col("stored") - F.col("quarantined")).alias("repeated")
    entry = counts.select("delivery_id", F.lit(run).alias("run"), "received", "stored", repeated, "quarantined")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/deliveries")


def telemetry_delivery_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The clean sample table after all deliveries; with ``state_dir``, only those not yet held there are taken in."""
    root = state_dir or run_dir(spark, "deliveries")
    ingest_deliveries(spark.read.parquet(tables.table_path(tables_dir, "telemetry_deliveries")), root)
    return stored_samples(spark, root)


def daily_health_inputs_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily health statistics after all deliveries; new deliveries change only the days that they bring samples for."""
    root = state_dir or run_dir(spark, "deliveries")
    ingest_deliveries(spark.read.parquet(tables.table_path(tables_dir, "telemetry_deliveries")), root)
    return daily_health_inputs(spark, root)


# Reference SQL (DuckDB) of the queries above, compared with them by the tests.

TELEMETRY_DELIVERY_INGEST_SQL = f"""
WITH telemetry AS (SELECT * EXCLUDE (delivery_id) FROM telemetry_deliveries),
{VALID_SAMPLES},
cleaned AS (SELECT delivery_id, {nan_free()} FROM telemetry_deliveries),
firsts AS (SELECT min(delivery_id) AS delivery_id, {", ".join(COLUMNS)} FROM cleaned GROUP BY {", ".join(COLUMNS)})
SELECT f.delivery_id, v.vehicle_id, v.ts, CAST(v.ts AS DATE) AS event_date, {", ".join(f"v.{c}" for c in COLUMNS if c != "vehicle_id")}
FROM valid v JOIN firsts f ON {" AND ".join(f"v.{c} IS NOT DISTINCT FROM f.{c}" for c in COLUMNS)}
"""

DAILY_HEALTH_INPUTS_SQL = f"""
WITH telemetry AS (SELECT * EXCLUDE (delivery_id) FROM telemetry_deliveries),
{VALID_SAMPLES}
SELECT vehicle_id, CAST(ts AS DATE) AS event_date, count(*) AS samples,
  {mean('motor_temperature')} AS avg_motor_temp, max(motor_temperature) AS max_motor_temp,
  {mean('battery_temperature')} AS avg_battery_temp, max(battery_temperature) AS max_battery_temp,
  {mean('battery_voltage')} AS avg_battery_voltage, min(battery_voltage) AS min_battery_voltage,
  max(battery_voltage) AS max_battery_voltage, {mean('throttle')} AS avg_throttle, max(throttle) AS max_throttle,
  {mean('brake')} AS avg_brake, {mean('speed')} AS avg_speed
FROM valid GROUP BY vehicle_id, CAST(ts AS DATE)
"""
