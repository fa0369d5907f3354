"""The latest of other events before each row: an as-of join in which no task holds a whole vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evpulse.functions.time import utc_date


def latest_before(rows: DataFrame, time: str, events: DataFrame, event_time: str, name: str, tie: str | None = None) -> DataFrame:
    """``rows`` with ``name``: all columns of the vehicle's last event before ``time`` as a struct, or null.

    An event at ``time`` itself doesn't count. Of several events at one time, the one with the largest ``tie`` counts; null is
    the smallest. Events of the same day are looked up within that day, earlier ones in a summary with one row for each
    vehicle and day.
    """
    event = F.struct(*(c for c in events.columns if c != "vehicle_id"))
    order = F.struct(F.col(event_time).alias("at"), (F.col(tie) if tie else F.lit(0)).alias("tie"))
    both = rows.select("vehicle_id", F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row")).unionByName(
        events.select("vehicle_id", F.col(event_time).alias("_time"), order.alias("_order"), event.alias("_event")), allowMissingColumns=True)
    both = both.withColumn("_day", utc_date("_time"))

    days = both.groupBy("vehicle_id", "_day").agg(F.max_by("_event", "_order").alias("_event"))
    earlier = Window.partitionBy("vehicle_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("vehicle_id", "_day", F.last("_event", ignorenulls=True).over(earlier).alias("_earlier"))
    # At equal times rows come first, so that they don't see the event.
    today = Window.partitionBy("vehicle_id", "_day").orderBy("_time", F.col("_row").isNull(), "_order").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_last", F.last("_event", ignorenulls=True).over(today)).where("_row is not null").join(days, ["vehicle_id", "_day"])
    return found.select("_row.*", F.coalesce("_last", "_earlier").alias(name))
