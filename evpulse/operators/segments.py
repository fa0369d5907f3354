"""Stress segments for accelerated durability tests.

A *run* is a maximal stretch of consecutive samples (by ``seq``) where one
condition flag holds, kept when it has at least ``min_run`` samples. Runs of all
four conditions that overlap or touch merge into *periods*; a period with its
statistics, type and severity is a *segment*.

Plan shape (one shuffle of the samples):

1. Samples are keyed by block of ``seq`` with ``min_run`` halo rows from the
   neighbouring blocks (``samples.with_halo``), so bounded row frames see the same
   rows as over the whole vehicle while a block stays a bounded task.
2. Flags need the previous sample (``lag``). A sample lies in a long run when some
   frame of ``min_run`` consecutive flagged samples contains it: ``sum`` over
   ``rowsBetween(-(L-1), 0)`` then ``max`` over ``rowsBetween(0, L-1)``. Covered
   samples are exactly the samples of merged periods, since touching runs merge.
3. Consecutive covered samples of a block are aggregated in that block. Pieces that touch across a block's edge are
   then joined up per vehicle, in a result with a few rows per block (``stretches``). That also numbers the segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpulse.config import SAMPLES, SEGMENTS, SegmentSettings
from evpulse.functions import segments as G
from evpulse.functions.numeric import exact_avg, exact_sum, r2
from evpulse.operators.samples import with_halo

FLAG_INPUTS: tuple[str, ...] = (
    "vehicle_id", "seq", "ts", "speed", "throttle", "motor_temperature", "battery_temperature",
    "battery_current", "battery_soc",
)

SEQUENCE_COLUMNS: tuple[str, ...] = (
    "vehicle_id", "segment_id", "condition_type", "start_time", "end_time", "duration_seconds",
    "max_motor_temp", "max_battery_temp", "max_throttle", "max_speed", "severity_score", "test_value",
)

# What a test bench replays of every sample.
TRACE_SIGNALS: tuple[str, ...] = (
    "speed", "throttle", "brake", "motor_rpm", "motor_torque", "battery_current", "battery_voltage",
    "motor_temperature", "battery_temperature",
)


def _flag_columns(w: Window, s: SegmentSettings) -> list[Column]:
    prev_soc = F.when(F.lag("seq").over(w) == F.col("seq") - 1, F.lag("battery_soc").over(w))
    rise = F.col("battery_soc") - prev_soc
    return [
        G.high_load(s).alias("high_load"),
        G.high_temp(s).alias("high_temp"),
        G.rapid_charge(rise, s).alias("rapid_charge"),
        G.rapid_discharge(s).alias("rapid_discharge"),
    ]


def stretches(rows: DataFrame, keys: tuple[str, ...], block_rows: int, parts: tuple[Column, ...] = (),
              whole: tuple[Column, ...] = ()) -> DataFrame:
    """(keys, number, start_index, end_index, whole) of every stretch of consecutive ``seq`` in ``rows``.

    ``number`` counts a key's stretches from 0. ``parts`` aggregates the rows of a block, ``whole`` those results.
    """
    if "_blk" not in rows.columns:
        rows = rows.withColumn("_blk", F.floor(F.col("seq") / block_rows))
    within = Window.partitionBy(*keys, "_blk").orderBy("seq")
    pieces = rows.withColumn("_piece", F.col("seq") - F.row_number().over(within)).groupBy(*keys, "_blk", "_piece").agg(
        F.min("seq").alias("start_index"), (F.max("seq") + 1).alias("end_index"), *parts)
    across = Window.partitionBy(*keys).orderBy("start_index")
    starts = F.when(F.lag("end_index").over(across) == F.col("start_index"), 0).otherwise(1)
    numbered = pieces.withColumn("_starts", starts).withColumn("number", F.sum("_starts").over(across) - 1)
    return numbered.groupBy(*keys, "number").agg(
        F.min("start_index").alias("start_index"), F.max("end_index").alias("end_index"), *whole)


def condition_flags(indexed: DataFrame, s: SegmentSettings = SEGMENTS, block_rows: int = SAMPLES.block_rows) -> DataFrame:
    """The four condition flags of every sample (``indexed`` carries ``seq``)."""
    h = with_halo(indexed.select(*FLAG_INPUTS), before=1, after=0, block_rows=block_rows)
    w = Window.partitionBy("vehicle_id", "_blk").orderBy("seq")
    return h.select("vehicle_id", "seq", "_halo", *_flag_columns(w, s)).where(~F.col("_halo")).drop("_halo")


def condition_runs(flags: DataFrame, s: SegmentSettings = SEGMENTS, block_rows: int = SAMPLES.block_rows) -> DataFrame:
    """Maximal runs of each flag with at least ``min_run`` samples, as ``[start, end)``."""
    fired = flags.select(
        "vehicle_id", "seq",
        F.explode(F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in G.CONDITIONS]))).alias("condition"),
    )
    runs = stretches(fired, ("vehicle_id", "condition"), block_rows)
    return runs.where(F.col("end_index") - F.col("start_index") >= s.min_run).drop("number")


def covered_samples(indexed: DataFrame, s: SegmentSettings = SEGMENTS, block_rows: int = SAMPLES.block_rows) -> DataFrame:
    """Samples that lie in a long run of some flag, keyed by ``(vehicle_id, _blk)``."""
    L = s.min_run
    h = with_halo(indexed.select(*FLAG_INPUTS), before=L, after=L - 1, block_rows=block_rows)
    w = Window.partitionBy("vehicle_id", "_blk").orderBy("seq")
    flagged = h.select("*", *_flag_columns(w, s))
    back = w.rowsBetween(-(L - 1), 0)
    ahead = w.rowsBetween(0, L - 1)
    ends = F.greatest(*[F.sum(F.col(c).cast("int")).over(back) == L for c in G.CONDITIONS])
    with_end = flagged.withColumn("_run_end", ends.cast("int"))
    covered = with_end.withColumn("_covered", F.max("_run_end").over(ahead) == 1)
    return covered.where(~F.col("_halo") & F.col("_covered")).drop("_halo", "_covered", "_run_end",
                                                                   *G.CONDITIONS)


def merged_periods(indexed: DataFrame, s: SegmentSettings = SEGMENTS, block_rows: int = SAMPLES.block_rows) -> DataFrame:
    """Non-overlapping, non-touching periods covered by long runs of any condition."""
    return stretches(covered_samples(indexed, s, block_rows), ("vehicle_id",), block_rows).drop("number")


def stress_segments(indexed: DataFrame, s: SegmentSettings = SEGMENTS, block_rows: int = SAMPLES.block_rows,
                    sample_period_ms: int = SAMPLES.sample_period_ms, full_scale: bool = False) -> DataFrame:
    """One row per merged period with statistics, type, severity and test value."""
    current = F.col("battery_current")
    signals = {"motor": F.col("motor_temperature"), "batt": F.col("battery_temperature"), "thr": F.col("throttle"),
               "speed": F.col("speed"), "cur": current, "abs_cur": F.abs(current)}
    parts = [m for name, c in signals.items() for m in (
        exact_sum(c).alias(f"_sum_{name}"), F.count(c).alias(f"_n_{name}"), F.max(c).alias(f"_max_{name}"))]
    whole = [m for name in signals for m in (
        F.try_divide(F.sum(f"_sum_{name}").cast("double"), F.sum(f"_n_{name}").cast("double")).alias(f"_avg_{name}"),
        F.max(f"_max_{name}").alias(f"_max_{name}"))]
    stats = stretches(
        covered_samples(indexed, s, block_rows), ("vehicle_id",), block_rows,
        (F.min("ts").alias("start_time"), F.max("ts").alias("end_time"), *parts),
        (F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), *whole))
    typed = stats.select(
        "vehicle_id", F.col("number").alias("segment_id"), "start_index", "end_index", "start_time", "end_time",
        ((F.col("end_index") - F.col("start_index")) * (sample_period_ms / 1000.0)).alias("duration_seconds"),
        G.condition_type(F.col("_avg_thr"), F.col("_avg_motor"), F.col("_avg_abs_cur"), F.col("_avg_cur"), s)
        .alias("condition_type"),
        r2("_avg_motor").alias("avg_motor_temp"), r2("_max_motor").alias("max_motor_temp"),
        r2("_avg_batt").alias("avg_battery_temp"), r2("_max_batt").alias("max_battery_temp"),
        r2("_avg_thr").alias("avg_throttle"), r2("_max_thr").alias("max_throttle"),
        r2("_avg_speed").alias("avg_speed"), r2("_max_speed").alias("max_speed"),
        r2("_avg_cur").alias("avg_current"), r2("_max_abs_cur").alias("max_current"),
    )
    scored = typed.withColumn("severity_score", G.severity_score("condition_type", full_scale))
    scored = scored.withColumn("test_value", G.test_value("severity_score", s))
    return scored.select(
        "vehicle_id", "segment_id", "start_index", "end_index", "start_time", "end_time", "duration_seconds",
        "condition_type", "avg_motor_temp", "max_motor_temp", "avg_battery_temp", "max_battery_temp",
        "avg_throttle", "max_throttle", "avg_speed", "max_speed", "avg_current", "max_current",
        "severity_score", "test_value",
    )


def segment_summary(segments: DataFrame, vehicles: DataFrame, s: SegmentSettings = SEGMENTS) -> DataFrame:
    """Per-vehicle totals; a vehicle without segments gets zeros."""
    agg = segments.groupBy("vehicle_id").agg(
        F.count("*").alias("segments"),
        exact_sum("duration_seconds").cast("double").alias("total_seconds"),
        exact_avg("severity_score").alias("_avg"),
        F.max("severity_score").alias("max_severity"),
        F.count_if(F.col("test_value") == "high").alias("high_value"),
    )
    out = vehicles.select("vehicle_id").join(agg, "vehicle_id", "left")
    return out.select(
        "vehicle_id",
        F.concat(F.lit("accelerated test "), F.col("vehicle_id")).alias("test_name"),
        F.coalesce("segments", F.lit(0)).cast("long").alias("segments"),
        F.coalesce("total_seconds", F.lit(0.0)).alias("total_seconds"),
        F.coalesce(r2(F.col("total_seconds") / 60), F.lit(0.0)).alias("total_minutes"),
        F.coalesce(r2("_avg"), F.lit(0.0)).alias("avg_severity"),
        F.coalesce("max_severity", F.lit(0.0)).alias("max_severity"),
        F.coalesce("high_value", F.lit(0)).cast("long").alias("high_value"),
    )


def segment_type_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("vehicle_id", "condition_type").agg(
        F.count("*").alias("segments"),
        exact_sum("duration_seconds").cast("double").alias("total_seconds"),
        r2(exact_avg("severity_score")).alias("avg_severity"),
    )


def test_sequence(segments: DataFrame, max_minutes: float = SEGMENTS.max_minutes) -> DataFrame:
    """Segments whose own duration is within the limit (a per-segment limit, not a budget)."""
    return segments.where(F.col("duration_seconds") <= max_minutes * 60).select(*SEQUENCE_COLUMNS)


def replay_traces(indexed: DataFrame, segments: DataFrame, max_minutes: float = SEGMENTS.max_minutes,
                  sample_period_ms: int = SAMPLES.sample_period_ms, block_rows: int = 1024) -> DataFrame:
    """Every sample of the test sequence's segments, numbered by ``step`` from the segment's start.

    A bench plays one sample per sample period, so gaps in the recorded time are closed. Samples meet segments by block
    of ``seq``: a block touches few segments, and a busy vehicle is spread over many blocks.
    """
    first, last = F.floor(F.col("start_index") / block_rows), F.floor((F.col("end_index") - 1) / block_rows)
    wanted = segments.where(F.col("duration_seconds") <= max_minutes * 60).select(
        "vehicle_id", "segment_id", "condition_type", "start_index", "end_index", F.explode(F.sequence(first, last)).alias("_blk"))
    found = indexed.withColumn("_blk", F.floor(F.col("seq") / block_rows)).join(wanted, ["vehicle_id", "_blk"]).where(
        (F.col("seq") >= F.col("start_index")) & (F.col("seq") < F.col("end_index")))
    step = F.col("seq") - F.col("start_index")
    return found.select("vehicle_id", "segment_id", step.alias("step"), (step * (sample_period_ms / 1000.0)).alias("offset_seconds"),
                        "ts", "condition_type", *TRACE_SIGNALS)


def _sequence_totals(df: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("segments"),
        F.coalesce(r2(exact_sum("duration_seconds").cast("double") / 60), F.lit(0.0)).alias("total_minutes"),
        F.count_if(F.col("test_value") == "high").alias("high_value"),
        r2(exact_avg("severity_score")).alias("avg_severity"),
    ]


def sequence_kpis(sequence: DataFrame) -> DataFrame:
    """A total row (``condition_type`` null) and one row per condition type."""
    total = sequence.agg(*_sequence_totals(sequence)).select(F.lit(None).cast("string").alias("condition_type"), "*")
    per_type = sequence.groupBy("condition_type").agg(*_sequence_totals(sequence))
    return total.unionByName(per_type)


def severity_histogram(sequence: DataFrame, bins: int = 20) -> DataFrame:
    """Segment counts by condition type and equal severity band on [0, 100]."""
    width = 100.0 / bins
    band = F.least(F.floor(F.col("severity_score") / width), F.lit(bins - 1)).cast("int")
    return sequence.where(F.col("severity_score").between(0, 100)).groupBy(
        "condition_type", band.alias("bin")).agg(F.count("*").alias("n")).select(
        "condition_type", "bin", (F.col("bin") * width).alias("lo"), ((F.col("bin") + 1) * width).alias("hi"), "n")


def high_value_segments(indexed: DataFrame, s: SegmentSettings = SEGMENTS, block_rows: int = SAMPLES.block_rows,
                        max_minutes: float = SEGMENTS.max_minutes) -> DataFrame:
    """Sequence segments of high test value with severity at full scale."""
    seg = stress_segments(indexed, s, block_rows, full_scale=True)
    seq = test_sequence(seg, max_minutes)
    return seq.where(F.col("test_value") == "high").select(
        "vehicle_id", "segment_id", "condition_type", "duration_seconds", "severity_score", "start_time")


def vehicle_test_plan(sequence: DataFrame, n: int = 20) -> DataFrame:
    """Each vehicle's first ``n`` sequence segments, with totals over all of them."""
    every = Window.partitionBy("vehicle_id")
    minutes = exact_sum("duration_seconds").over(every).cast("double") / 60
    severity = exact_sum("severity_score").over(every).cast("double") / F.count("severity_score").over(every)
    ranked = sequence.select(
        "vehicle_id", "segment_id", "condition_type", "duration_seconds", "severity_score",
        F.count("*").over(every).alias("total_segments"), r2(minutes).alias("total_minutes"), r2(severity).alias("avg_severity"),
        F.count(F.when(F.col("test_value") == "high", 1)).over(every).alias("high_value"),
        F.row_number().over(every.orderBy("segment_id")).alias("_at"))
    return ranked.where(F.col("_at") <= n).drop("_at")
