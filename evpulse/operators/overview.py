"""Fleet overview queries: headline figures, signal statistics, counts and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpulse.functions.numeric import exact_avg, r2
from evpulse.functions.time import utc_date
from evpulse.operators.samples import TIE_BREAK
from evpulse.schema import SIGNAL_COLUMNS

OVERVIEW_SIGNALS: dict[str, str] = {
    "speed": "speed",
    "soc": "battery_soc",
    "battery_temp": "battery_temperature",
    "motor_temp": "motor_temperature",
    "throttle": "throttle",
    "brake": "brake",
}

APPROX_QUANTILES: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def data_overview(samples: DataFrame) -> DataFrame:
    aggs = [
        F.count("*").alias("records"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
    ]
    for name, c in OVERVIEW_SIGNALS.items():
        aggs += [r2(exact_avg(c)).alias(f"{name}_avg"), r2(F.max(c)).alias(f"{name}_max"),
                 r2(F.min(c)).alias(f"{name}_min")]
    return samples.agg(*aggs)


SUMMARY_QUANTILES: tuple[float, ...] = (0.25, 0.5, 0.75)


def signal_values(samples: DataFrame, signals: tuple[str, ...] = SIGNAL_COLUMNS) -> DataFrame:
    """Long form ``(signal, value)`` of the non-null readings of ``signals``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("signal"), F.col(c).cast("double").alias("value")) for c in signals])
    return samples.select(F.inline(pairs)).where(F.col("value").isNotNull())


def exact_quantiles(values: DataFrame, key: str, value: str, quantiles: tuple[float, ...]) -> DataFrame:
    """Exact quantiles of ``value`` per ``key``, one column ``q0, q1, ...`` per quantile.

    Quantile ``q`` interpolates linearly between the order statistics around
    position ``q * (n - 1)`` (0-based). Values are first counted per
    ``(key, value)`` with map-side combining, so the shuffle carries one row per
    distinct value and task; a window per key then accumulates the counts in value
    order and each order statistic is the value whose count range holds its rank.
    A key holds one row per distinct value, which sensor readings with two
    decimals bound by their physical range, however many samples there are.
    """
    counts = values.groupBy(key, value).agg(F.count("*").alias("_c"))
    upto = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(key, value, "_c", F.sum("_c").over(upto).alias("_end"),
                           F.sum("_c").over(Window.partitionBy(key)).alias("_n"))
    first, end = F.col("_end") - F.col("_c"), F.col("_end")

    def at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank < end), F.col(value)))

    aggs = [F.max("_n").alias("_n")]
    for i, q in enumerate(quantiles):
        pos = (F.col("_n") - 1) * q
        aggs += [at(F.floor(pos)).alias(f"_lo{i}"), at(F.ceil(pos)).alias(f"_hi{i}")]
    picked = ranked.groupBy(key).agg(*aggs)
    out = [F.col(key)]
    for i, q in enumerate(quantiles):
        pos = (F.col("_n") - 1) * q
        lo_rank, hi_rank, lo, hi = F.floor(pos), F.ceil(pos), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(
            F.when((lo_rank == hi_rank) | (lo == hi), lo)
            .otherwise((hi_rank - pos) * lo + (pos - lo_rank) * hi)
            .alias(f"q{i}"))
    return picked.select(*out)


def signal_summary(samples: DataFrame, signals: tuple[str, ...] = SIGNAL_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per signal.

    Moments and extremes are one global aggregate, which always yields a row for
    every signal (statistics of no values are null). Quartiles are exact and
    distributed (``exact_quantiles``); their table has one row per signal and is
    joined to the moments by broadcast.
    """
    aggs = []
    for c in signals:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            r2(exact_avg(c)).alias(f"{c}__mean"),
            r2(F.stddev_samp(c)).alias(f"{c}__std"),
            r2(F.min(c)).alias(f"{c}__min"),
            r2(F.max(c)).alias(f"{c}__max"),
        ]
    wide = samples.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("signal"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in signals
    ])
    moments = wide.select(F.inline(rows))
    quartiles = exact_quantiles(signal_values(samples, signals), "signal", "value", SUMMARY_QUANTILES)
    return moments.join(F.broadcast(quartiles), "signal", "left").select(
        "signal", "count", "mean", "std", "min",
        r2("q0").alias("p25"), r2("q1").alias("p50"), r2("q2").alias("p75"), "max")


def signal_quantiles_approx(samples: DataFrame, quantiles: tuple[float, ...] = APPROX_QUANTILES,
                            sketch_size: int = 8192, parts: int = 64, signals: tuple[str, ...] = SIGNAL_COLUMNS) -> DataFrame:
    """Approximate quantiles (rank error well below 0.001 with the default size) with exact counts, per signal.

    Every task sketches its samples. The sketches are merged in ``parts`` groups first, so no task merges those of all others.
    """
    sketches = F.array(*[
        F.struct(F.lit(c).alias("signal"), F.count(c).alias("n"), F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(sketch_size)).alias("sketch"))
        for c in signals
    ])
    partial = samples.withColumn("_part", F.spark_partition_id() % parts).groupBy("_part").agg(sketches.alias("s"))
    merged = partial.select(F.inline("s")).where("n > 0").groupBy("signal").agg(
        F.sum("n").alias("count"), F.kll_merge_agg_double("sketch", F.lit(sketch_size)).alias("sketch"))
    found = merged.select("signal", "count", F.explode(F.array(*[
        F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("value")) for q in quantiles])).alias("x"))
    return found.select("signal", "x.q", "x.value", "count")


def vehicle_count_approx(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles (HyperLogLog++) and exact sample count per UTC day."""
    return samples.groupBy(utc_date("ts").alias("event_date")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"),
        F.count("*").alias("records"),
    )


def record_counts(samples: DataFrame) -> DataFrame:
    dims = F.array(
        F.struct(F.lit("vehicle_id").alias("dimension"), F.col("vehicle_id").alias("value")),
        F.struct(F.lit("driving_profile").alias("dimension"), F.col("driving_profile").alias("value")),
    )
    return samples.select(F.inline(dims)).groupBy("dimension", "value").agg(F.count("*").alias("n"))


PREVIEW_COLUMNS: tuple[str, ...] = (
    "vehicle_id", "seq", "ts", "speed", "throttle", "brake", "battery_soc", "battery_voltage",
    "battery_current", "battery_temperature", "motor_temperature", "driving_profile",
)


def telemetry_preview(samples: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` samples in vehicle and time order, with their ``seq``.

    The first ``n`` rows of the ordered table hold every earlier sample of their
    vehicles, so numbering inside the top ``n`` gives the same ``seq`` as over the
    whole vehicle, without sorting the table.
    """
    order = ["vehicle_id", "ts", *TIE_BREAK]
    top = samples.orderBy(*order).limit(n)
    w = Window.partitionBy("vehicle_id").orderBy(*[c for c in order if c != "vehicle_id"])
    return top.withColumn("seq", (F.row_number().over(w) - 1).cast("long")).select(*PREVIEW_COLUMNS)


def vehicle_lookup(profiles: DataFrame, health: DataFrame, ids: DataFrame) -> DataFrame:
    """Profile and health of the listed ids (a one-column frame ``vehicle_id``)."""
    wanted = ids.select("vehicle_id").where(F.col("vehicle_id").isNotNull())
    p = profiles.join(wanted, "vehicle_id", "left_semi")
    return p.join(health.select("vehicle_id", "overall_score", "overall_level"), "vehicle_id", "left").select(
        "vehicle_id", "driving_aggression_index", "energy_consumption_level", "range_anxiety",
        "primary_scenario", "profile_type", "overall_score", "overall_level")
