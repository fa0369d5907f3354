"""Per-vehicle driving statistics, scenarios and scaled clustering features.

All per-vehicle statistics are one ``groupBy('vehicle_id')`` with partial
aggregation, so a vehicle holding a large share of the rows is reduced on the map
side; means are summed exactly so they do not depend on the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpulse.config import CLUSTERS, ClusterSettings
from evpulse.functions import features, profiles
from evpulse.functions.numeric import exact_avg, exact_sum, r2

STAT_COLUMNS: tuple[str, ...] = (
    "avg_speed", "max_speed", "min_speed", "speed_std",
    "avg_throttle", "max_throttle", "throttle_std",
    "avg_brake", "max_brake", "brake_std",
    "avg_battery_soc", "min_battery_soc",
    "avg_battery_temp", "max_battery_temp",
    "avg_motor_temp", "max_motor_temp",
    "avg_battery_voltage", "min_battery_voltage", "max_battery_voltage",
    "avg_battery_current",
    "avg_ac_power", "total_ac_power",
    "total_records", "avg_energy_rate",
)


def vehicle_aggregates(samples: DataFrame, keys: tuple[str, ...] = ("vehicle_id",)) -> DataFrame:
    """The 24 driving statistics per vehicle (or per ``keys``), unrounded."""
    energy = features.energy_rate_kw()
    return samples.groupBy(*keys).agg(
        exact_avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
        F.stddev_samp("speed").alias("speed_std"),
        exact_avg("throttle").alias("avg_throttle"),
        F.max("throttle").alias("max_throttle"),
        F.stddev_samp("throttle").alias("throttle_std"),
        exact_avg("brake").alias("avg_brake"),
        F.max("brake").alias("max_brake"),
        F.stddev_samp("brake").alias("brake_std"),
        exact_avg("battery_soc").alias("avg_battery_soc"),
        F.min("battery_soc").alias("min_battery_soc"),
        exact_avg("battery_temperature").alias("avg_battery_temp"),
        F.max("battery_temperature").alias("max_battery_temp"),
        exact_avg("motor_temperature").alias("avg_motor_temp"),
        F.max("motor_temperature").alias("max_motor_temp"),
        exact_avg("battery_voltage").alias("avg_battery_voltage"),
        F.min("battery_voltage").alias("min_battery_voltage"),
        F.max("battery_voltage").alias("max_battery_voltage"),
        exact_avg("battery_current").alias("avg_battery_current"),
        exact_avg("ac_power").alias("avg_ac_power"),
        exact_sum("ac_power").cast("double").alias("total_ac_power"),
        F.count("*").alias("total_records"),
        F.avg(energy).alias("avg_energy_rate"),
    )


def vehicle_stats(samples: DataFrame) -> DataFrame:
    """Statistics plus ranges and the rule-based driving scenario."""
    v = vehicle_aggregates(samples)
    return v.select(
        "vehicle_id",
        *STAT_COLUMNS,
        (F.col("max_speed") - F.col("min_speed")).alias("speed_range"),
        (F.col("max_throttle") - F.col("avg_throttle")).alias("throttle_range"),
        (F.col("max_throttle") / 100).alias("high_throttle_ratio"),
        (F.col("max_brake") / 100).alias("high_brake_ratio"),
        profiles.driving_scenario().alias("driving_scenario"),
    )


def scenario_mix(samples: DataFrame) -> DataFrame:
    """Five scenario shares per vehicle from mean speed, throttle and brake.

    Shares are independent labels and are not normalised: congested or cruising,
    aggressive, economical, and always balanced.
    """
    v = samples.groupBy("vehicle_id").agg(
        exact_avg("speed").alias("s"),
        exact_avg("throttle").alias("t"),
        exact_avg("brake").alias("b"),
        F.max("speed").alias("max_speed"),
    )
    s, t, b = F.col("s"), F.col("t"), F.col("b")
    congested = (s <= 30) & (b >= 30)
    shares = F.array(
        F.struct(F.lit("congested").alias("scenario"), F.when(congested, 0.6).otherwise(0.0).alias("ratio")),
        F.struct(F.lit("cruising").alias("scenario"),
                 F.when(~F.coalesce(congested, F.lit(False)) & s.between(60, 120), 0.5).otherwise(0.0).alias("ratio")),
        F.struct(F.lit("aggressive").alias("scenario"), F.when(t >= 70, t / 100).otherwise(0.0).alias("ratio")),
        F.struct(F.lit("economical").alias("scenario"), F.when((t <= 50) & (s >= 30), 0.4).otherwise(0.0).alias("ratio")),
        F.struct(F.lit("balanced").alias("scenario"), F.lit(0.3).alias("ratio")),
    )
    return v.select(
        "vehicle_id",
        F.inline(shares),
        r2("s").alias("avg_speed"),
        r2("t").alias("avg_throttle"),
        r2("b").alias("avg_brake"),
        r2("max_speed").alias("max_speed"),
    ).select(
        "vehicle_id", "scenario", "ratio", F.floor(F.col("ratio") * 100).cast("int").alias("percent"),
        "avg_speed", "avg_throttle", "avg_brake", "max_speed",
    )


def scaled_features(stats: DataFrame, s: ClusterSettings = CLUSTERS) -> DataFrame:
    """Min-max scale the clustering features over the fleet; a constant feature gives 0.

    The fleet minimum and maximum are one global aggregate (exactly one row),
    broadcast and joined back to every vehicle on a constant key.
    """
    filled = stats.select("vehicle_id", *[F.coalesce(F.col(c), F.lit(s.fill_value)).alias(c) for c in s.features])
    bounds = filled.agg(*[x for c in s.features for x in (F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"))])
    joined = filled.withColumn("_k", F.lit(0)).join(F.broadcast(bounds.withColumn("_k", F.lit(0))), "_k")
    scaled = [
        F.when(F.col(f"_hi_{c}") > F.col(f"_lo_{c}"),
               (F.col(c) - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}"))).otherwise(0.0).alias(c)
        for c in s.features
    ]
    return joined.select("vehicle_id", *scaled)
