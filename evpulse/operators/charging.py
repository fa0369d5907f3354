"""What charging sessions say about chargers and batteries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evpulse.functions import features
from evpulse.operators.sessions import CHARGING, SAMPLE_HOURS

SLOT_MINUTES = 15


def charging_demand(samples: DataFrame, sessions: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per slot of ``minutes``: sessions active in it, the most at any one moment, and the energy drawn.

    A session lasts from its first to its last sample, both included. Starts and ends are counted by moment before they are put
    in order, so a slot holds one row for each moment at most, however large the fleet.
    """
    width = minutes * 60 * 1_000_000
    slot_of = lambda c: F.floor(F.unix_micros(c) / width)
    slots = F.explode(F.sequence(slot_of("start_time"), slot_of("end_time"))).alias("slot")
    active = sessions.select(slots, F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end"))
    active = active.withColumn("start", F.greatest("start", F.col("slot") * width))
    moments = active.select("slot", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
    moments = moments.groupBy("slot", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    order = Window.partitionBy("slot").orderBy("at")
    ended = F.coalesce(F.sum("ends").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = moments.withColumn("active", F.sum("starts").over(order) - ended).groupBy("slot").agg(
        F.sum("starts").alias("sessions"), F.max("active").alias("peak_sessions"))
    charging = samples.where(F.col("charging_status").isin(*CHARGING))
    energy = charging.groupBy(slot_of("ts").alias("slot")).agg(F.sum(features.energy_rate_kw() * SAMPLE_HOURS).alias("energy_kwh"))
    return counts.join(energy, "slot", "left").select(
        F.timestamp_micros(F.col("slot") * width).alias("slot_start"), "sessions", "peak_sessions", "energy_kwh")


def battery_capacity(sessions: DataFrame) -> DataFrame:
    """Usable capacity per vehicle and month: energy charged for the charge gained, over all sessions of the month."""
    useful = sessions.where("energy_kwh is not null and max_soc > min_soc")
    months = useful.groupBy("vehicle_id", F.trunc("start_time", "month").alias("month")).agg(
        F.count("*").alias("sessions"), F.sum(F.col("max_soc") - F.col("min_soc")).alias("soc_gained"), F.sum("energy_kwh").alias("energy"))
    months = months.withColumn("capacity_kwh", 100 * F.col("energy") / F.col("soc_gained")).drop("energy")
    first = F.first("capacity_kwh").over(Window.partitionBy("vehicle_id").orderBy("month"))
    return months.withColumn("capacity_ratio", F.try_divide("capacity_kwh", first))
