"""Groups charging sessions into places by density: sessions are of one place if a chain of short distances links them.

Positions are points in space on a sphere, so neither poles nor the date line need care. Space is cut into cubes whose
diagonal is the linking distance, so all positions of a cube belong together. Only whether two nearby cubes hold a close pair
is left to find out; each position looks for one partner there and stops at the first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpulse.operators.components import components

EARTH_M, RADIUS_M = 6_371_000.0, 200.0
#: Bits of a cube's number along each of three axes.
AXIS_BITS = 21
AXES = ("x", "y", "z")


def cube_number(*at: Column) -> Column:
    x, y, z = (a + (1 << AXIS_BITS - 1) for a in at)
    return F.shiftleft(x, 2 * AXIS_BITS) + F.shiftleft(y, AXIS_BITS) + z


def charging_places(sessions: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """One row per place with its earliest session, its use and the energy charged there.

    ``sessions`` has vehicle_id, start_time, energy_kwh, latitude and longitude; those without a position are left out.
    """
    reach = 2 * EARTH_M * math.sin(radius_m / 2 / EARTH_M)
    side = reach / math.sqrt(3) * (1 - 1e-9)
    if EARTH_M / side >= 1 << AXIS_BITS - 1:
        raise ValueError("radius_m is too small for the numbering of cubes")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    located = sessions.where("latitude is not null and longitude is not null").withColumns({a: p * EARTH_M for a, p in space.items()})
    located = located.withColumns({f"i{a}": F.floor(F.col(a) / side).cast("long") for a in AXES})
    located = located.withColumn("cube", cube_number(*(F.col(f"i{a}") for a in AXES))).checkpoint()

    points = located.select("cube", "ix", "iy", "iz", *AXES).distinct()
    cubes = points.select("cube", "ix", "iy", "iz").distinct()
    steps = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    near = F.explode(F.array(*(cube_number(F.col("ix") + i, F.col("iy") + j, F.col("iz") + k) for i, j, k in steps)))
    pairs = cubes.select("cube", near.alias("other")).join(cubes.select(F.col("cube").alias("other")), "other")
    others = points.select(F.col("cube").alias("other"), *(F.col(a).alias(f"o{a}") for a in AXES))
    distance = sum(((F.col(a) - F.col(f"o{a}")) ** 2 for a in AXES), F.lit(0.0))
    links = points.join(pairs, "cube").alias("p").join(others.alias("o"), (F.col("p.other") == F.col("o.other")) & (distance <= reach**2), "left_semi")
    roots = components(links.select(F.col("cube").alias("a"), F.col("other").alias("b")).distinct())

    placed = located.join(roots.withColumnRenamed("node", "cube"), "cube", "left").withColumn("place", F.coalesce("root", "cube"))
    first = F.min(F.struct("start_time", "vehicle_id", "latitude", "longitude")).alias("first")
    found = placed.groupBy("place", "vehicle_id").agg(first, F.count("*").alias("n"), F.sum("energy_kwh").alias("energy")).groupBy("place").agg(
        F.min("first").alias("first"), F.sum("n").alias("sessions"), F.count("*").alias("vehicles"), F.sum("energy").alias("energy_kwh"))
    return found.select(F.col("first.start_time").alias("first_start_time"), F.col("first.vehicle_id").alias("first_vehicle_id"),
                        "first.latitude", "first.longitude", "sessions", "vehicles", "energy_kwh")
