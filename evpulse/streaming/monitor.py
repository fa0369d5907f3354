"""Streaming monitor: alerts, count windows, time windows and running alert counts.

Each output is its own checkpointed query, and every micro-batch lands exactly once,
also after a stop and restart from the checkpoint. Vehicles upload at different
times, so no output drops a sample for being behind other vehicles, except event-time
windows that are asked for once and final (``start_time_windows``). Running time windows
take every sample, however late, and write a window anew whenever it changes. Running
counts are a stateful aggregate written whole, in a new version, at every trigger.

Count windows number each vehicle's samples across micro-batches. A sample older than
the last accepted one of its vehicle, or a repeat of it, is dropped; the others are
numbered by vehicle and hour, so no task holds all samples of a vehicle. Between
micro-batches only the samples of unfinished windows and those at the last accepted
time are kept, in a table beside the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from evpulse.config import WINDOWS, WindowSettings
from evpulse.operators import alerts, samples as ordered, windows
from evpulse.plans.monitor import COUNT_WINDOWS_SQL, MONITOR_SUMMARY_SQL, THRESHOLD_ALERTS_SQL
from evpulse.schema import COUNT_WINDOW_SCHEMA, TELEMETRY_COLUMNS, TELEMETRY_SCHEMA
from evpulse.session import run_dir
from evpulse.streaming.source import stream_samples, telemetry_stream

_SAMPLE = [*TELEMETRY_COLUMNS, "ts"]
# Samples kept between micro-batches; ``open`` marks those of unfinished windows.
_HELD_SCHEMA = T.StructType([*TELEMETRY_SCHEMA.fields, T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
                             T.StructField("open", T.BooleanType())])
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def number_new_samples(held: DataFrame, batch: DataFrame) -> DataFrame:
    """The samples of ``batch`` that are accepted, with ``seq`` going on from the samples ``held`` of each vehicle."""
    last = held.groupBy("vehicle_id").agg(F.max("ts").alias("_last"), (F.max("seq") + 1).alias("_count"))
    timely = ordered.with_vehicle_values(batch.select(*_SAMPLE), last).where("_last is null or ts >= _last")
    both = timely.drop("_last").unionByName(held.select(*_SAMPLE, F.col("seq").alias("_known")), allowMissingColumns=True)
    placed = both.withColumn("_hour", ordered.hour_of("ts")).repartition("vehicle_id", "_hour")
    distinct = placed.groupBy(*_SAMPLE, "_hour").agg(F.max("_known").alias("_known"), F.max("_count").alias("_count"))
    new = ordered.with_seq(distinct.where("_known is null"))
    return new.select(*_SAMPLE, (F.col("seq") + F.coalesce("_count", F.lit(0))).alias("seq"))


def samples_to_hold(rows: DataFrame, s: WindowSettings = WINDOWS) -> DataFrame:
    """Of numbered ``rows``, those that later windows need, and those at each vehicle's last time, to recognise repeats."""
    ends = rows.groupBy("vehicle_id").agg(F.max("ts").alias("_last"), (F.max("seq") + 1).alias("_count"))
    next_start = F.greatest(F.lit(0), F.floor((F.col("_count") - s.rows) / s.slide_rows) + 1) * s.slide_rows
    marked = ordered.with_vehicle_values(rows, ends).withColumn("open", F.col("seq") >= next_start)
    return marked.where(F.col("open") | (F.col("ts") == F.col("_last"))).select(*_HELD_SCHEMA.fieldNames())


def _write_batches(stream: DataFrame, sink: str, checkpoint: str, mode: str, prepare, available_now: bool) -> StreamingQuery:
    """Writes every micro-batch to its own ``batch=<n>`` folder; a repeated batch replaces itself, so none counts twice."""
    def write(batch: DataFrame, number: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{sink}/batch={number}")

    w = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_alerts(samples: DataFrame, rules: alerts.AlertRules, sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Alerts of all samples, however late; samples repeated within a micro-batch alert once."""
    def found(batch: DataFrame) -> DataFrame:
        breaching = batch.where(F.size(alerts.breaches(rules)) > 0)
        return alerts.threshold_alerts(breaching.dropDuplicates(), rules)

    return _write_batches(samples, sink, checkpoint, "append", found, available_now)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch")


def start_count_windows(samples: DataFrame, sink: str, checkpoint: str, s: WindowSettings = WINDOWS,
                        available_now: bool = True) -> StreamingQuery:
    """Appends each count window to ``sink`` once, when it is full."""
    ids, may_repeat = ["vehicle_id", "window_id"], True
    samples.sparkSession.createDataFrame([], COUNT_WINDOW_SCHEMA).write.mode("append").parquet(sink)

    def write(batch: DataFrame, number: int) -> None:
        nonlocal may_repeat
        spark, state = batch.sparkSession, f"{checkpoint}/held"
        held = spark.read.schema(_HELD_SCHEMA).parquet(f"{state}/{number - 1}") if number else spark.createDataFrame([], _HELD_SCHEMA)
        new = number_new_samples(held, batch).persist()
        full = windows.count_windows(held.where("open").drop("open").unionByName(new), s).select(*COUNT_WINDOW_SCHEMA.fieldNames())
        if may_repeat:  # The first micro-batch after a stop may have written windows before.
            full = full.join(spark.read.schema(COUNT_WINDOW_SCHEMA).parquet(sink).select(*ids), ids, "left_anti")
        full.select(*COUNT_WINDOW_SCHEMA.fieldNames()).write.mode("append").parquet(sink)
        samples_to_hold(held.drop("open").unionByName(new), s).write.mode("overwrite").parquet(f"{state}/{number}")
        new.unpersist()
        may_repeat = False

    w = samples.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_time_windows(samples: DataFrame, sink: str, checkpoint: str, s: WindowSettings = WINDOWS,
                       available_now: bool = True) -> StreamingQuery:
    """Event-time windows of a sample stream that already carries its watermark (the lateness bound)."""
    out = windows.time_windows(samples, s.size_s, s.slide_s)
    w = out.writeStream.format("parquet").outputMode("append").option("path", sink)
    w = w.option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, so it may outgrow an executor's memory."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def start_running_time_windows(samples: DataFrame, sink: str, checkpoint: str, s: WindowSettings = WINDOWS,
                               available_now: bool = True) -> StreamingQuery:
    """Event-time windows over all samples, however late; every micro-batch writes the windows that it changed.

    A repeated sample counts once, in whichever micro-batch it comes; the state that recognises repeats holds every sample.
    """
    distinct = samples.dropDuplicates([*TELEMETRY_COLUMNS, "ts"])
    with _state_on_disk(samples.sparkSession):
        return _write_batches(windows.time_windows(distinct, s.size_s, s.slide_s), sink, checkpoint, "update",
                              lambda batch: batch, available_now)


def read_time_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Every running time window as the latest micro-batch that changed it left it."""
    found = spark.read.parquet(sink)
    values = [c for c in found.columns if c not in ("vehicle_id", "window_start", "batch")]
    latest = found.groupBy("vehicle_id", "window_start").agg(F.max_by(F.struct(*values), "batch").alias("_w"))
    return latest.select("vehicle_id", "window_start", "_w.*")


def start_alert_counts(samples: DataFrame, rules: alerts.AlertRules, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running counts over all samples; a repeated sample counts once, in whichever micro-batch it comes.

    The state that recognises repeats holds the breaching samples only.
    """
    breaching = samples.where(F.size(alerts.breaches(rules)) > 0).dropDuplicates([*TELEMETRY_COLUMNS, "ts"])
    counts = alerts.threshold_alerts(breaching, rules).groupBy("severity", "alert_type").agg(F.count("*").alias("n"))
    return _write_batches(counts, sink, checkpoint, "complete", lambda batch: batch, available_now)


def read_alert_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts after the latest micro-batch."""
    counts = spark.read.parquet(sink)
    latest = counts.agg(F.max("batch")).first()[0]
    return counts.where(F.col("batch") == F.lit(latest)).drop("batch")


def await_all(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _stream_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The telemetry table as a stream, stored as one file or as a folder of files.

    The path is a pattern that matches the table only, since a stream takes a single file by pattern alone.
    """
    return stream_samples(telemetry_stream(spark, f"{tables_dir.rstrip('/')}/telemetry.parque[t]"))


def threshold_alerts_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    from evpulse.plans import tables

    state = state_dir or run_dir(spark, "alerts_stream")
    await_all(start_alerts(_stream_of_table(spark, tables_dir), tables.rules(spark, tables_dir),
                        f"{state}/alerts", f"{state}/checkpoints/alerts"))
    return read_alerts(spark, f"{state}/alerts")


def count_windows_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or run_dir(spark, "windows_stream")
    await_all(start_count_windows(_stream_of_table(spark, tables_dir), f"{state}/windows",
                               f"{state}/checkpoints/windows"))
    return spark.read.schema(COUNT_WINDOW_SCHEMA).parquet(f"{state}/windows")


def time_windows_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or run_dir(spark, "time_windows_stream")
    await_all(start_running_time_windows(_stream_of_table(spark, tables_dir), f"{state}/time_windows",
                                         f"{state}/checkpoints/time_windows"))
    return read_time_windows(spark, f"{state}/time_windows")


def alert_counts_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    from evpulse.plans import tables

    state = state_dir or run_dir(spark, "alert_counts_stream")
    await_all(start_alert_counts(_stream_of_table(spark, tables_dir), tables.rules(spark, tables_dir),
                              f"{state}/counts", f"{state}/checkpoints/counts"))
    return read_alert_counts(spark, f"{state}/counts")


def monitor_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream telemetry into alert and window sinks, then summarise the two sinks per vehicle."""
    from evpulse.plans import tables

    state = state_dir or run_dir(spark, "monitor_job")
    rules = tables.rules(spark, tables_dir)
    qa = start_alerts(_stream_of_table(spark, tables_dir), rules, f"{state}/alerts", f"{state}/checkpoints/alerts")
    qw = start_count_windows(_stream_of_table(spark, tables_dir), f"{state}/windows", f"{state}/checkpoints/windows")
    await_all(qa, qw)
    a = read_alerts(spark, f"{state}/alerts")
    w = spark.read.schema(COUNT_WINDOW_SCHEMA).parquet(f"{state}/windows")
    return windows.monitor_summary(w, a)


# Reference SQL (DuckDB) of the stream queries above, compared with them by the tests. Once
# the whole table has been delivered, the streams give what the batch queries give: alerts
# (as distinct rows), windows over the accepted samples, counts of the alerts, and the summary.
THRESHOLD_ALERTS_STREAM_SQL = THRESHOLD_ALERTS_SQL
COUNT_WINDOWS_STREAM_SQL = COUNT_WINDOWS_SQL
MONITOR_JOB_SQL = MONITOR_SUMMARY_SQL
ALERT_COUNTS_STREAM_SQL = f"""
WITH al AS ({THRESHOLD_ALERTS_SQL})
SELECT severity, alert_type, count(*) AS n FROM al GROUP BY severity, alert_type
"""
