"""Valid samples, their per-vehicle order, and per-sample features.

Every analysis starts from *valid samples*: raw rows whose timestamp parses,
with NaN read as null and rows equal in all 19 columns kept once.

Ordering a vehicle's samples is the one step that cannot be split by vehicle: a
single vehicle may hold a large share of the fleet's rows. Samples are therefore
placed by vehicle and hour. Repeats are removed and rows numbered within an hour
(about 36,000 samples at 10 Hz), and each hour adds the number of samples in the
vehicle's earlier hours, taken from a summary with one row per vehicle and hour.
A vehicle whose clock stands still puts all its samples into one hour; that task
sorts them on disk, so it is slow but does not fail. Later ordered operators work
on blocks of consecutive ``seq`` values (``block_rows``), so no task ever holds a
whole vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpulse.config import SAMPLES
from evpulse.functions import features, time
from evpulse.functions.numeric import nan_to_null
from evpulse.schema import DOUBLE_COLUMNS, TELEMETRY_COLUMNS

# Order of samples with equal time: the raw columns in table order.
TIE_BREAK: tuple[str, ...] = tuple(c for c in TELEMETRY_COLUMNS if c != "vehicle_id")


def normalise(raw: DataFrame, *more: str) -> DataFrame:
    """Read NaN as null in every double column and add the parsed time ``ts``; ``more`` names further columns to keep."""
    cols = [nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in TELEMETRY_COLUMNS]
    return raw.select(*more, *cols, time.parse_timestamp("timestamp").alias("ts"))


def valid_samples(raw: DataFrame) -> DataFrame:
    """Rows with a valid timestamp, NaN as null, exact repeats once.

    The repeat removal is a hash aggregate with a map-side partial step, so even a
    frame re-sent millions of times is reduced on the map side before the shuffle.
    Invalid times are dropped after it, which keeps the time parsed once per row
    (a filter below the projection would evaluate the parse twice).
    """
    return normalise(raw).dropDuplicates(list(TELEMETRY_COLUMNS)).where(F.col("ts").isNotNull())


def hour_of(ts: str) -> Column:
    """Hours since 1970 of a time."""
    return F.floor(F.unix_micros(ts) / 3_600_000_000)


def valid_samples_by_hour(raw: DataFrame) -> DataFrame:
    """The rows of ``valid_samples``, placed by vehicle and ``_hour`` in the one shuffle that ordering them needs.

    Rows without a vehicle are left out before it. Joins on the two columns would otherwise filter one side only, and Spark
    would read and shuffle the samples once for each side.
    """
    timed = normalise(raw).where(F.col("ts").isNotNull()).withColumn("_hour", hour_of("ts"))
    placed = timed.where("vehicle_id is not null and _hour is not null").repartition("vehicle_id", "_hour")
    return placed.dropDuplicates([*TELEMETRY_COLUMNS, "ts", "_hour"])


def with_seq(samples: DataFrame, keys: tuple[str, ...] = ("vehicle_id",),
             keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``seq``: 0-based position of each sample within its vehicle by time.

    Samples with equal ``ts`` are ordered by the raw columns in table order
    (ascending, nulls first). ``samples`` must hold each row once. ``keep`` names
    the columns to return besides the keys and ``seq`` (default: all).
    """
    if "_hour" not in samples.columns:
        samples = samples.withColumn("_hour", hour_of("ts"))
    within = Window.partitionBy(*keys, "_hour").orderBy("ts", *TIE_BREAK)
    numbered = samples.withColumn("_at", F.row_number().over(within))
    if keep is not None:
        numbered = numbered.select(*keys, *[c for c in keep if c not in (*keys, "seq")], "_hour", "_at")
    hours = samples.groupBy(*keys, "_hour").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = numbered.join(hours, [*keys, "_hour"])
    return out.withColumn("seq", (F.col("_before") + F.col("_at") - 1).cast("long")).drop("_hour", "_at", "_before")


def with_vehicle_values(rows: DataFrame, values: DataFrame, time: str = "ts") -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per vehicle; null for vehicles that it lacks.

    The join is by vehicle and hour, so the rows of a busy vehicle spread over many tasks.
    """
    rows = rows.withColumn("_hour", hour_of(time))
    hours = rows.select("vehicle_id", "_hour").distinct().join(values, "vehicle_id")
    return rows.join(hours, ["vehicle_id", "_hour"], "left").drop("_hour")


def with_halo(df: DataFrame, before: int, after: int, block_rows: int = SAMPLES.block_rows) -> DataFrame:
    """Key rows by block of ``seq`` and copy edge rows into neighbouring blocks.

    Each row keeps its own block (``_halo`` false); the last ``before`` rows of a
    block are copied into the next block and the first ``after`` rows into the
    previous one (``_halo`` true), so row frames reaching that far across a block
    edge see the same rows as over the whole vehicle.
    """
    if before > block_rows or after > block_rows:
        raise ValueError("block_rows must be at least the halo width")
    blk = F.floor(F.col("seq") / block_rows)
    offset = F.col("seq") - blk * block_rows
    targets = F.array_compact(
        F.array(
            F.struct(blk.alias("b"), F.lit(False).alias("h")),
            F.when(offset >= block_rows - before, F.struct((blk + 1).alias("b"), F.lit(True).alias("h"))),
            F.when(offset < after, F.struct((blk - 1).alias("b"), F.lit(True).alias("h"))),
        )
    )
    return df.withColumn("_t", F.explode(targets)).withColumn("_blk", F.col("_t.b")).withColumn(
        "_halo", F.col("_t.h")
    ).drop("_t").where(F.col("_blk") >= 0)


def time_features(samples: DataFrame) -> DataFrame:
    """Parsed time, hour, weekday (0 = Monday), weekend flag and time of day."""
    hour = time.utc_hour("ts")
    return samples.select(
        "vehicle_id",
        "ts",
        hour.alias("hour"),
        time.day_of_week("ts").alias("day_of_week"),
        time.is_weekend("ts").alias("is_weekend"),
        time.time_period(hour).alias("time_period"),
    )


def derived_features(samples: DataFrame) -> DataFrame:
    """Acceleration proxy, power draw, motor load and charge band per sample."""
    return samples.select(
        "vehicle_id",
        "ts",
        features.acceleration_proxy().alias("acceleration_proxy"),
        features.energy_rate_kw().alias("energy_rate_kw"),
        features.motor_load_pct().alias("motor_load_pct"),
        features.soc_level().alias("soc_level"),
    )


def sample_index(samples: DataFrame) -> DataFrame:
    return with_seq(samples).select("vehicle_id", "seq", "ts")


def union_fleet(*frames: DataFrame) -> DataFrame:
    """Concatenate telemetry tables by column name, keeping every row."""
    if not frames:
        raise ValueError("at least one table is needed")
    out = frames[0].select(*TELEMETRY_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*TELEMETRY_COLUMNS))
    return out

