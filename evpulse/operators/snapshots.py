"""Differences between two telemetry tables, found without comparing what is equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpulse.schema import TELEMETRY_COLUMNS

#: Groups of rows whose checksums are compared first. Their number is fixed, so a list of them may be broadcast.
BUCKETS = 1 << 16


def snapshot_diff(before: DataFrame, after: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Every distinct row that doesn't occur equally often in both tables, with its copies in each.

    Rows are dealt into buckets by a hash of all columns. Buckets with equal counts and equal sums of two 64-bit hashes hold the
    same rows; only rows of the others are compared. Null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in TELEMETRY_COLUMNS))
    side = lambda df, is_after: df.select(*TELEMETRY_COLUMNS, F.lit(is_after).alias("_after")).withColumn("_hash", F.xxhash64(*TELEMETRY_COLUMNS, nulls))
    rows = side(before, 0).unionByName(side(after, 1)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    sign = F.when(F.col("_after") == 1, 1).otherwise(-1)
    signed = lambda c: F.sum(sign * c.cast("decimal(20,0)"))
    sums = rows.groupBy("_bucket").agg(F.sum(sign).alias("n"), signed(F.col("_hash")).alias("a"), signed(F.xxhash64("_hash", nulls, "timestamp")).alias("b"))
    different = sums.where("n <> 0 or a <> 0 or b <> 0").select("_bucket")
    counted = rows.join(F.broadcast(different), "_bucket", "left_semi").groupBy(*TELEMETRY_COLUMNS).agg(
        F.sum(1 - F.col("_after")).cast("long").alias("copies_before"), F.sum("_after").cast("long").alias("copies_after"))
    change = F.when(F.col("copies_before") == 0, "added").when(F.col("copies_after") == 0, "removed").otherwise("recounted")
    return counted.where("copies_before <> copies_after").withColumn("change", change)
