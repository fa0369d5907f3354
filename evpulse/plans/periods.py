"""Fleet figures for any range of days from small daily summaries.

Each UTC day has one folder with a row per signal: exact count, minimum and maximum, a quantile sketch, and a sketch of the
vehicles seen. Ranges merge those rows and read no samples. Running a day again replaces its folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.functions.time import utc_date
from evpulse.plans import tables
from evpulse.schema import SIGNAL_COLUMNS
from evpulse.session import run_dir

#: Size of a quantile sketch: ranks are off by about 0.1 % with it, also after merging. Vehicles are counted within 2 %.
SKETCH_SIZE, VEHICLE_BITS = 4096, 14
#: Tasks that sketch a day's samples side by side, so that no task merges the sketches of all others.
PARTS = 64
SUMMARY = "signal string, count bigint, min_value double, max_value double, values_sketch binary, vehicles_sketch binary, event_date date"
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarise_days(samples: DataFrame, root: str) -> None:
    """Writes the summary of every day in ``samples``, which must hold all valid samples of those days."""
    sketch = lambda c: F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE))
    figures = F.array(*(F.struct(F.lit(c).alias("signal"), F.count(c).alias("count"), F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                                 sketch(F.col(c)).alias("values_sketch")) for c in SIGNAL_COLUMNS))
    days = samples.withColumn("event_date", utc_date("ts")).groupBy("event_date", (F.spark_partition_id() % PARTS).alias("part"))
    parts = days.agg(F.hll_sketch_agg("vehicle_id", F.lit(VEHICLE_BITS)).alias("vehicles_sketch"), figures.alias("figures"))
    rows = merged(parts.select("event_date", "vehicles_sketch", F.inline("figures")), ["event_date", "signal"])
    # Only the days written are replaced.
    rows.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(root)


def merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("values_sketch", F.lit(SKETCH_SIZE)).alias("values_sketch"), F.hll_union_agg("vehicles_sketch").alias("vehicles_sketch"))


def period_figures(spark: SparkSession, root: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Count, extremes and percentiles of each signal, and the number of vehicles, for each range of days (both included).

    Without ``ranges``: every week, Monday to Sunday, that has samples. Ranges without samples have no rows.
    """
    days = spark.read.schema(SUMMARY).parquet(root)
    if ranges is None:
        monday = F.trunc("event_date", "week")
        days = days.withColumns({"first_date": monday, "last_date": F.date_add(monday, 6)})
    else:
        wanted = spark.createDataFrame(ranges, "first_date date, last_date date").distinct()
        each = wanted.select("*", F.explode(F.sequence("first_date", "last_date")).alias("event_date"))
        days = days.join(each, "event_date")
    found = merged(days, ["first_date", "last_date", "signal"])
    quantiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("values_sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return found.select("first_date", "last_date", "signal", "count", "min_value", "max_value", *quantiles, F.hll_sketch_estimate("vehicles_sketch").alias("vehicles"))


def period_signal_figures(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Summarises every day of the telemetry table, then gives the figures of every week."""
    root = root or run_dir(spark, "daily_summaries")
    summarise_days(tables.valid_samples(spark, tables_dir), root)
    return period_figures(spark, root)
