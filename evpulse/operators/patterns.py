"""Patterns over time within a vehicle: readings unlike the minute before, sequences of conditions, load cycles, fleet ranks.

A vehicle's samples are handled hour by hour or in blocks. What a block needs from the time before it is copied into it or
carried over in a small summary, so no task holds a whole vehicle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpulse.config import SAMPLES
from evpulse.functions import features
from evpulse.operators.samples import TIE_BREAK, hour_of

OUTLIER_SIGNALS = ("motor_temperature", "battery_temperature", "battery_voltage", "battery_soc", "speed")
HOUR = 3_600_000_000
SECOND = 1_000_000


def with_past(samples: DataFrame, seconds: float) -> DataFrame:
    """``samples`` by ``_hour``, with copies (``_past``) of those in the last ``seconds`` before each hour."""
    if not 0 <= seconds <= 3600:
        raise ValueError("the past may reach back an hour at most")
    hour = hour_of("ts")
    late = F.unix_micros("ts") - hour * HOUR >= HOUR - seconds * SECOND
    copies = F.array_compact(F.array(F.struct(hour.alias("_hour"), F.lit(False).alias("_past")), F.when(late, F.struct((hour + 1).alias("_hour"), F.lit(True).alias("_past")))))
    return samples.drop("_hour").select("*", F.inline(copies))


def sensor_outliers(samples: DataFrame, signals: tuple[str, ...] = OUTLIER_SIGNALS, past_s: float = 60, min_readings: int = 10,
                    deviations: float = 5, min_difference: float = 0.5) -> DataFrame:
    """Readings that differ from the mean of the vehicle's last ``past_s`` seconds by many standard deviations.

    Sums over the past come from running sums, so the work doesn't grow with the length of the past.
    """
    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        times = table["ts"].cast(pa.int64()).to_numpy()
        own, vehicle, out = ~table["_past"].to_numpy(), table["vehicle_id"][0], []
        for signal in signals:
            values = table[signal].to_numpy()
            known = np.flatnonzero(~np.isnan(values))
            x, t = values[known], times[known]
            start, stop = np.searchsorted(t, t - int(past_s * SECOND)), np.searchsorted(t, t)
            finite = np.isfinite(x)
            center = np.median(x[finite]) if finite.any() else 0.0
            shifted = np.where(finite, x - center, 0.0)
            total, squares, infinite = (np.append(0, np.cumsum(c))[stop] - np.append(0, np.cumsum(c))[start] for c in (shifted, shifted**2, ~finite))
            n = np.maximum(stop - start, 1)
            mean = total / n
            spread = np.sqrt(np.maximum(squares - total * mean, 0) / np.maximum(n - 1, 1))
            far = np.abs(x - center - mean)
            hit = np.flatnonzero((stop - start >= min_readings) & (infinite == 0) & (far > deviations * spread) & (far > min_difference) & own[known])
            out.append(pa.table({"vehicle_id": pa.array([vehicle.as_py()] * len(hit), pa.string()), "ts": table["ts"].take(pa.array(known[hit])),
                                 "signal": pa.array([signal] * len(hit), pa.string()), "value": x[hit], "past_mean": mean[hit] + center}))
        return pa.concat_tables(out)

    placed = with_past(samples.select("vehicle_id", "ts", *signals), past_s)
    return placed.groupBy("vehicle_id", "_hour").applyInArrow(find, "vehicle_id string, ts timestamp, signal string, value double, past_mean double")


def event_sequences(samples: DataFrame, first: Column, second: Column, third: Column, within_seconds: float = 60) -> DataFrame:
    """Where ``third`` sets in after a sample that meets ``second`` and, before that, one that meets ``first``."""
    met = {name: F.coalesce(c, F.lit(False)) for name, c in (("_a", first), ("_b", second), ("_c", third))}
    rows = samples.withColumns(met)
    order = ["ts", *TIE_BREAK]
    hours = rows.groupBy("vehicle_id", hour_of("ts").alias("_hour")).agg(F.max_by("_c", F.struct(*order)).alias("_c"))
    hours = hours.select("vehicle_id", "_hour", F.lag("_c").over(Window.partitionBy("vehicle_id").orderBy("_hour")).alias("_carried"))
    hour = Window.partitionBy("vehicle_id", "_hour")
    before = hour.orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    placed = with_past(rows, within_seconds).withColumns({
        "_first": F.max(F.when(F.col("_a"), F.col("ts"))).over(before),
        "_previous": F.lag("_c").over(hour.orderBy(*order))})
    placed = placed.withColumn("_pair", F.max(F.when(F.col("_b"), F.struct("ts", "_first"))).over(before))
    found = placed.where("_c and not _past").join(hours, ["vehicle_id", "_hour"]).where("not coalesce(_previous, _carried, false)")
    gap = F.unix_micros("ts") - F.unix_micros("_pair._first")
    return found.where(gap <= within_seconds * SECOND).select(
        "vehicle_id", F.col("_pair._first").alias("first_time"), F.col("_pair.ts").alias("second_time"), F.col("ts").alias("third_time"))


def turning_points(values: np.ndarray) -> np.ndarray:
    """The first and last value and those where the direction changes."""
    values = values[np.append(True, values[1:] != values[:-1])] if len(values) else values
    rising = np.diff(values) > 0
    return values[np.concatenate([[True], rising[1:] != rising[:-1], [True]])] if len(values) > 2 else values


def closed_cycles(values: np.ndarray) -> tuple[list[float], list[float]]:
    """Ranges of all closed cycles, and the turning points that are left."""
    cycles: list[float] = []
    left: list[float] = []
    for point in turning_points(values).tolist():
        left.append(point)
        while len(left) > 3:
            outer, inner, last = (round(abs(a - b), 2) for a, b in zip(left[-4:], left[-3:]))
            if inner > outer or inner > last:
                break
            cycles.append(inner)
            del left[-3:-1]
    return cycles, left


def load_cycles(indexed: DataFrame, signal: str = "motor_torque", width: int = 50, block_rows: int = SAMPLES.block_rows) -> DataFrame:
    """(vehicle_id, range_from, cycles): a load spectrum by rainflow counting of ``signal`` over samples with ``seq``.

    Cycles that close inside a block are counted there. The few turning points that each block leaves open are joined up.
    """
    def counted(vehicle: pa.Scalar, block: int, ranges: list[float], each: float, left: list[float]) -> pa.Table:
        classes, n = np.unique((np.asarray(ranges) // width * width).astype(np.int32), return_counts=True)
        return pa.table({"vehicle_id": pa.array([vehicle.as_py()], pa.string()), "block": pa.array([block], pa.int64()), "range_from": pa.array([classes], pa.list_(pa.int32())),
                         "cycles": pa.array([n * each], pa.list_(pa.float64())), "open": pa.array([left], pa.list_(pa.float64()))})

    def in_block(rows: pa.Table) -> pa.Table:
        cycles, left = closed_cycles(rows.sort_by("seq")[signal].to_numpy())
        return counted(rows["vehicle_id"][0], rows["block"][0].as_py(), cycles, 1.0, left)

    def joined(rows: pa.Table) -> pa.Table:
        cycles, left = closed_cycles(rows.sort_by("block")["open"].combine_chunks().flatten().to_numpy())
        halves = [round(abs(a - b), 2) for a, b in zip(left, left[1:])]
        return pa.concat_tables([counted(rows["vehicle_id"][0], -1, cycles, 1.0, []), counted(rows["vehicle_id"][0], -2, halves, 0.5, [])])

    schema = "vehicle_id string, block long, range_from array<int>, cycles array<double>, open array<double>"
    rows = indexed.where(F.col(signal).isNotNull()).select("vehicle_id", "seq", signal, F.floor(F.col("seq") / block_rows).alias("block"))
    blocks = rows.groupBy("vehicle_id", "block").applyInArrow(in_block, schema).checkpoint()
    every = blocks.union(blocks.groupBy("vehicle_id").applyInArrow(joined, schema))
    each = every.select("vehicle_id", F.inline(F.arrays_zip("range_from", "cycles")))
    return each.groupBy("vehicle_id", "range_from").agg(F.sum("cycles").alias("cycles"))


def power_percentiles(samples: DataFrame) -> DataFrame:
    """Every sample's power draw with the share of the fleet's samples that draw less.

    Samples are counted by power. The counts are added up in order of power, in many ranges side by side, each of which starts
    from the total of the ranges before it.
    """
    rows = samples.select("vehicle_id", "ts", features.energy_rate_kw().alias("energy_rate_kw")).where("energy_rate_kw is not null")
    rows = rows.withColumn("_power", F.round("energy_rate_kw", 7))
    counts = rows.groupBy("_power").agg(F.count("*").alias("n")).repartitionByRange("_power").withColumn("_range", F.spark_partition_id()).checkpoint()
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counts.groupBy("_range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("_range", before(Window.orderBy("_range")).alias("_earlier"), F.sum("n").over(Window.partitionBy()).alias("_all"))
    smaller = counts.withColumn("_smaller", before(Window.partitionBy("_range").orderBy("_power"))).join(F.broadcast(ranges), "_range")
    shares = smaller.select("_power", (100 * (F.col("_smaller") + F.col("_earlier")) / F.col("_all")).alias("percentile"))
    return rows.join(shares, "_power").select("vehicle_id", "ts", "energy_rate_kw", "percentile")
