"""Sessions: rows of one key that follow each other without a long gap.

A vehicle may hold a large share of all rows, so gaps are first looked for inside each hour, where rows are also
aggregated. What is left, a few pieces per vehicle and hour, is then joined up across the hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpulse.functions import features, profiles
from evpulse.functions.numeric import exact_sum
from evpulse.functions.time import time_period, utc_hour
from evpulse.operators.latest import latest_before
from evpulse.operators.samples import TIE_BREAK, hour_of

SAMPLE_HOURS = 0.1 / 3600
CHARGING, DRIVING = (1, 2, 3), (0,)


def sessions(rows: DataFrame, keys: tuple[str, ...], gap_seconds: float, parts: list[Column], whole: list[Column]) -> DataFrame:
    """(keys, start_time, end_time, whole) of every session of ``rows``, which have a time ``ts``.

    A session ends where more than ``gap_seconds`` lie between two rows. ``parts`` aggregates the rows of a piece of a
    session, ``whole`` those results. Rows placed by vehicle and ``_hour`` aren't shuffled again.
    """
    if "_hour" not in rows.columns:
        rows = rows.withColumn("_hour", hour_of("ts"))

    def numbered(df: DataFrame, within: list[str], begin: str, end: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(begin)
        gap = F.unix_micros(begin) - F.unix_micros(F.lag(end).over(order))
        new = df.withColumn("_new", F.when(gap > gap_seconds * 1e6, 1).otherwise(0))
        return new.withColumn("_session", F.sum("_new").over(order))

    span = [F.min("ts").alias("start_time"), F.max("ts").alias("end_time")]
    pieces = numbered(rows, [*keys, "_hour"], "ts", "ts").groupBy(*keys, "_hour", "_session").agg(*span, *parts)
    joined = numbered(pieces.drop("_session"), [*keys], "start_time", "end_time").groupBy(*keys, "_session")
    return joined.agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), *whole).drop("_session")


def charging_sessions(samples: DataFrame, gap_seconds: float = 30, position: bool = False) -> DataFrame:
    """When, how and how far each vehicle charged, one row per charging session.

    With ``position``, also latitude and longitude of the session's first sample that has both.
    """
    located = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("ts", *TIE_BREAK))
    at = [[F.min(c).alias("located")] for c in (located, "located")] if position else [[], []]
    status, energy = F.col("charging_status"), features.energy_rate_kw() * SAMPLE_HOURS
    found = sessions(
        samples.where(status.isin(*CHARGING)), ("vehicle_id",), gap_seconds,
        [F.max(status == 2).alias("fast"), F.max(status == 1).alias("slow"), F.max(status == 3).alias("full"),
         F.min("battery_soc").alias("lo"), F.max("battery_soc").alias("hi"), F.sum(energy).alias("kwh"),
         F.max("battery_temperature").alias("heat"), *at[0]],
        [F.max("fast").alias("fast"), F.max("slow").alias("slow"), F.max("full").alias("reached_full"),
         F.min("lo").alias("min_soc"), F.max("hi").alias("max_soc"), F.sum("kwh").alias("energy_kwh"),
         F.max("heat").alias("max_battery_temp"), *at[1]])
    kind = F.when(F.col("fast"), "fast").when(F.col("slow"), "slow").otherwise("full")
    return found.select("vehicle_id", "start_time", "end_time", time_period(utc_hour("start_time")).alias("time_period"),
                        kind.alias("charge_type"), "reached_full", "min_soc", "max_soc", "energy_kwh", "max_battery_temp",
                        *(["located.latitude", "located.longitude"] if position else []))


def trip_log(samples: DataFrame, gap_seconds: float = 30) -> DataFrame:
    """Distance, energy and driving style of every trip; a trip is a session of samples that don't charge."""
    power, throttle = features.energy_rate_kw(), F.col("throttle").cast("decimal(18,6)")
    sums = {"speed": exact_sum("speed"), "brake": exact_sum("brake"), "throttle": exact_sum("throttle"),
            "squares": exact_sum(throttle * throttle), "power": F.sum(power),
            "recovered": F.sum(F.when(F.col("battery_current") < 0, power)), "n": F.count("*"),
            "n_speed": F.count("speed"), "n_brake": F.count("brake"), "n_throttle": F.count("throttle"), "n_power": F.count(power)}
    found = sessions(
        samples.where(F.col("charging_status").isin(*DRIVING)), ("vehicle_id",), gap_seconds,
        [*(total.alias(name) for name, total in sums.items()), F.min("battery_soc").alias("soc")],
        [*(F.sum(name).alias(name) for name in sums), F.min("soc").alias("min_battery_soc")])
    total = lambda name: F.col(name).cast("double")
    mean = lambda name: F.try_divide(total(name), total(f"n_{name}"))
    spread = F.try_divide(total("squares") - total("throttle") * mean("throttle"), total("n_throttle") - 1)
    trips = found.withColumns({
        "avg_speed": mean("speed"), "avg_brake": mean("brake"), "avg_throttle": mean("throttle"),
        "throttle_std": F.sqrt(F.when(spread < 0, 0.0).otherwise(spread)), "avg_energy_rate": mean("power")})
    return trips.select(
        "vehicle_id", "start_time", "end_time", F.col("n").alias("samples"),
        (total("speed") * SAMPLE_HOURS).alias("distance_km"), (F.col("power") * SAMPLE_HOURS).alias("energy_kwh"),
        (F.coalesce("recovered", F.lit(0.0)) * SAMPLE_HOURS).alias("recovered_kwh"),
        F.when(F.col("avg_speed") > 0, F.col("avg_energy_rate") / F.col("avg_speed") * 100).alias("kwh_per_100km"),
        "min_battery_soc", profiles.energy_consumption_level().alias("energy_consumption_level"),
        profiles.driving_scenario().alias("driving_scenario"))


def alert_incidents(alerts: DataFrame, quiet_seconds: float = 10) -> DataFrame:
    """Lasting breaches as one row each, with the value furthest from the threshold."""
    both = [F.max("value").alias("most"), F.min("value").alias("least")]
    found = sessions(alerts.withColumnRenamed("timestamp", "ts"), ("vehicle_id", "alert_type", "severity", "threshold"), quiet_seconds,
                     [*both, F.count("*").alias("n")], [F.max("most").alias("most"), F.min("least").alias("least"), F.sum("n").alias("alerts")])
    peak = F.when(F.col("most") > F.col("threshold"), F.col("most")).otherwise(F.col("least"))
    return found.select("vehicle_id", "alert_type", "start_time", "end_time", "severity", "threshold", "alerts", peak.alias("peak_value"))


def incident_context(incidents: DataFrame, sessions: DataFrame, reports: DataFrame) -> DataFrame:
    """Each incident with the vehicle's last charging session and last saved health report before it."""
    charges = sessions.select("vehicle_id", "end_time", "charge_type", "max_battery_temp")
    found = latest_before(incidents.select("vehicle_id", "alert_type", "start_time"), "start_time", charges, "end_time", "charge")
    found = latest_before(found, "start_time", reports.select("vehicle_id", "report_time", "overall_score"), "report_time", "report", "overall_score")
    return found.select(
        "vehicle_id", "alert_type", "start_time", F.col("charge.end_time").alias("charge_end_time"), "charge.charge_type",
        F.col("charge.max_battery_temp").alias("charge_max_battery_temp"), "report.report_time", F.col("report.overall_score").alias("health_score"))
