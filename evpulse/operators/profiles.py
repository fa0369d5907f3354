"""Driver profiles: eight behaviour tags per vehicle and their fleet summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpulse.config import CLUSTERS, ClusterSettings
from evpulse.functions import profiles as P
from evpulse.functions.numeric import exact_avg, r2

# The seven 0-100 tags (the 1-5 energy level is not on that scale).
TAGS: tuple[str, ...] = (
    "driving_aggression_index",
    "ac_dependency",
    "charging_preference",
    "high_temp_exposure",
    "rapid_accel_frequency",
    "braking_intensity",
    "range_anxiety",
)

# Values a tag uses when its input statistic is missing from the table.
MISSING_STAT_DEFAULTS: dict[str, float] = {
    "avg_throttle": 50.0,
    "throttle_std": 15.0,
    "avg_brake": 20.0,
    "max_brake": 50.0,
    "brake_std": 10.0,
    "avg_ac_power": 2.0,
    "total_ac_power": 2000.0,
    "total_records": 1000.0,
    "min_battery_soc": 30.0,
    "avg_battery_soc": 70.0,
    "avg_energy_rate": 5.0,
    "avg_speed": 60.0,
    "avg_battery_temp": 30.0,
    "max_battery_temp": 40.0,
    "avg_motor_temp": 60.0,
    "max_motor_temp": 90.0,
}
# The maximum throttle default differs between the aggression and acceleration tags.
MAX_THROTTLE_DEFAULT_AGGRESSION = 80.0
MAX_THROTTLE_DEFAULT_ACCEL = 70.0


def user_profiles(stats: DataFrame, clusters: DataFrame | None = None, s: ClusterSettings = CLUSTERS) -> DataFrame:
    """Tags, scenario, cluster and profile type per vehicle.

    ``stats`` is ``vehicle_stats``; a statistic column it lacks takes its default.
    ``clusters`` (``vehicle_id, cluster``) is joined per vehicle when given.
    """
    present = set(stats.columns)
    for name, value in MISSING_STAT_DEFAULTS.items():
        if name not in present:
            stats = stats.withColumn(name, F.lit(value))
    aggr_max = "max_throttle" if "max_throttle" in present else F.lit(MAX_THROTTLE_DEFAULT_AGGRESSION)
    accel_max = "max_throttle" if "max_throttle" in present else F.lit(MAX_THROTTLE_DEFAULT_ACCEL)
    scenario = F.col("driving_scenario") if "driving_scenario" in present else P.driving_scenario()
    base = stats.select(
        "vehicle_id",
        P.driving_aggression_index(max_thr=aggr_max).alias("driving_aggression_index"),
        P.ac_dependency().alias("ac_dependency"),
        P.charging_preference().alias("charging_preference"),
        P.energy_consumption_level().alias("energy_consumption_level"),
        P.high_temp_exposure().alias("high_temp_exposure"),
        P.rapid_accel_frequency(max_thr=accel_max).alias("rapid_accel_frequency"),
        P.braking_intensity().alias("braking_intensity"),
        P.range_anxiety().alias("range_anxiety"),
        scenario.alias("primary_scenario"),
    )
    if clusters is None:
        return base.withColumn("cluster", F.lit(None).cast("int")).withColumn(
            "profile_type", F.lit(None).cast("string"))
    out = base.join(clusters.select("vehicle_id", "cluster"), "vehicle_id", "left")
    return out.withColumn("profile_type", P.profile_type("cluster", s.profile_types, s.default_profile_type))


def tag_statistics(profiles: DataFrame) -> DataFrame:
    """Mean, sample std, min and max of each 0-100 tag over the fleet (rounded)."""
    long = profiles.unpivot("vehicle_id", list(TAGS), "tag", "value")
    stats = long.groupBy("tag").agg(
        r2(exact_avg("value")).alias("mean"),
        r2(F.stddev_samp("value")).alias("std"),
        r2(F.min("value")).alias("min"),
        r2(F.max("value")).alias("max"),
        F.count("*").alias("total_users"),
    )
    return stats


def profile_distributions(profiles: DataFrame) -> DataFrame:
    """Vehicle counts by energy level, by scenario and by cluster."""
    dims = F.array(
        F.struct(F.lit("energy_consumption_level").alias("dimension"),
                 F.col("energy_consumption_level").cast("string").alias("value")),
        F.struct(F.lit("primary_scenario").alias("dimension"), F.col("primary_scenario").alias("value")),
        F.struct(F.lit("cluster").alias("dimension"), F.col("cluster").cast("string").alias("value")),
    )
    return profiles.select(F.inline(dims)).groupBy("dimension", "value").agg(F.count("*").alias("n"))


def profile_tag_vector(profiles: DataFrame) -> DataFrame:
    """The seven 0-100 tags of each vehicle in long form."""
    return profiles.unpivot("vehicle_id", list(TAGS), "tag", "value").select(
        "vehicle_id", "tag", F.col("value").cast("double").alias("value"))
