"""Event-time windows on a stream, each written once, when it is final for its own vehicle.

Vehicles upload at different times, so every vehicle has a clock of its own: its newest sample. A window is final once the
vehicle has passed its end by the lateness bound. Samples that come later than that bound, compared with the clock before
their micro-batch, go to a table of late samples instead of a window.

Between micro-batches only the samples of open windows are kept, beside the checkpoint: those of the last few seconds of each
vehicle. Two folders take turns, so the kept samples never pile up. A repeated micro-batch writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from evpulse.config import WINDOWS, WindowSettings
from evpulse.operators import windows
from evpulse.operators.samples import with_vehicle_values
from evpulse.schema import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA
from evpulse.session import run_dir
from evpulse.sources import store
from evpulse.streaming.monitor import _stream_of_table, await_all

SAMPLE = [*TELEMETRY_COLUMNS, "ts"]
OPEN_SCHEMA = T.StructType([*TELEMETRY_SCHEMA.fields, T.StructField("ts", T.TimestampType()), T.StructField("number", T.LongType())])
LATE_S = 10


def clocks(held: DataFrame, late_s: int) -> DataFrame:
    """(vehicle_id, closed): windows of the vehicle that end at ``closed`` or before are final."""
    return held.groupBy("vehicle_id").agg((F.max("ts") - F.make_dt_interval(secs=F.lit(late_s))).alias("closed"))


def last_end(ts: str, s: WindowSettings) -> Column:
    """The end of the last window that holds a sample."""
    step = s.slide_s * 1_000_000
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(step)) + s.size_s * 1_000_000)


def final_windows(rows: DataFrame, before: DataFrame, now: DataFrame | None, s: WindowSettings) -> DataFrame:
    """The windows over ``rows`` that became final between two states of the clocks; without ``now``, all that were open."""
    found = with_vehicle_values(windows.time_windows(rows, s.size_s, s.slide_s), before.withColumnRenamed("closed", "before"), "window_start")
    found = found.where("before is null or window_end > before").drop("before")
    if now is not None:
        found = with_vehicle_values(found, now, "window_start").where("window_end <= closed").drop("closed")
    return found


def open_samples(spark: SparkSession, checkpoint: str, number: int) -> DataFrame:
    """The samples that windows were made of in micro-batch ``number``; none before the first."""
    if number < 0:
        return spark.createDataFrame([], OPEN_SCHEMA).select(*SAMPLE)
    return spark.read.schema(OPEN_SCHEMA).parquet(f"{checkpoint}/open/slot={number % 2}").select(*SAMPLE)


def start_final_windows(samples: DataFrame, sink: str, checkpoint: str, late_s: int = LATE_S, s: WindowSettings = WINDOWS,
                        available_now: bool = True) -> StreamingQuery:
    """Writes each window once to ``<sink>/windows`` and late samples to ``<sink>/late``.

    A sample that is sent again while its windows are open counts once; one that comes again later is a late sample.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        held = open_samples(spark, checkpoint, number - 1)
        before = clocks(held, late_s)
        still_open = with_vehicle_values(held, before).where(last_end("ts", s) > F.col("closed")).select(*SAMPLE)
        timed = with_vehicle_values(batch.select(*SAMPLE), before)
        timed.where("ts < closed").select(*SAMPLE).write.mode("overwrite").parquet(f"{sink}/late/batch={number}")
        rows = still_open.union(timed.where("closed is null or ts >= closed").select(*SAMPLE)).dropDuplicates()
        rows.withColumn("number", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{checkpoint}/open/slot={number % 2}")
        rows = open_samples(spark, checkpoint, number)
        final_windows(rows, before, clocks(rows, late_s), s).write.mode("overwrite").parquet(f"{sink}/windows/batch={number}")

    w = samples.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def close_windows(spark: SparkSession, sink: str, checkpoint: str, late_s: int = LATE_S, s: WindowSettings = WINDOWS) -> None:
    """Writes the windows that are still open. Call it when no more samples will come."""
    state = store.try_read(spark, f"{checkpoint}/open")
    number = state.agg(F.max("number")).first()[0] if state else None
    if number is not None:
        rows = open_samples(spark, checkpoint, number)
        final_windows(rows, clocks(rows, late_s), None, s).write.mode("overwrite").parquet(f"{sink}/windows/batch={number + 1}")


def read_final_windows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/windows").drop("batch")


def read_late_samples(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/late").drop("batch")


def final_time_windows_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The telemetry table streamed to its end, and every window of every vehicle once."""
    state = state_dir or run_dir(spark, "final_windows_stream")
    sink, checkpoint = f"{state}/final_windows", f"{state}/checkpoints/final_windows"
    await_all(start_final_windows(_stream_of_table(spark, tables_dir), sink, checkpoint))
    close_windows(spark, sink, checkpoint)
    return read_final_windows(spark, sink)
