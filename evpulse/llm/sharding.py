"""Sharding by a two-pass external shuffle: training shards in random order, of equal row counts.

Method: the first pass deals the rows into buckets by a seeded hash, each small enough for one task's memory. The second
shuffles every bucket by Fisher-Yates and writes it. The buckets one after another are the shuffled corpus; equal
stretches of it are the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evpulse.llm.common import read_table
from evpulse.session import run_dir

SHARDS, SEED = 24, 17
#: Text in one bucket; small corpora are still dealt into MIN_BUCKETS, so that every core has work.
BUCKET_BYTES, MIN_BUCKETS = 64 << 20, 96
#: Bytes that a row counts besides its text.
ROW_BYTES = 8
#: Buckets whose sizes may be broadcast; more are joined by shuffle.
BROADCAST_ROWS = 100_000


def row_bytes() -> F.Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def write_shuffled(docs: DataFrame, path: str, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Writes all rows of ``docs`` (with a ``text``) to ``path`` as shuffled buckets.

    Stores the columns of ``docs`` as row, with bucket and place, the row's place in its bucket. Rows are dealt by their
    position in the input, so neither repeated rows nor null ids crowd a bucket.
    """
    total = docs.agg(F.sum(row_bytes())).first()[0] or 0
    buckets = max(MIN_BUCKETS, -(-total // bucket_bytes))
    dealt = docs.select(F.struct("*").alias("row")).withColumn("place", F.monotonically_increasing_id())
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).cast("long"))

    def shuffle(rows: pa.Table) -> pa.Table:
        # Rows arrive in any order; from a fixed one, a repeated task shuffles alike. permutation() is Fisher-Yates.
        rows = rows.sort_by("place")
        order = np.random.default_rng([seed, rows["bucket"][0].as_py()]).permutation(len(rows))
        return rows.take(pa.array(order)).set_column(rows.column_names.index("place"), "place", pa.array(np.arange(len(rows))))

    dealt.groupBy("bucket").applyInArrow(shuffle, dealt.schema).write.parquet(path)


def read_shards(spark: SparkSession, path: str, shards: int = SHARDS) -> DataFrame:
    """The rows that ``write_shuffled`` wrote, with shard (from 0) and slot, the row's place in its shard.

    Row counts of shards differ by one at most. With fewer rows than shards the last shards are empty. Columns of the rows
    named shard or slot are replaced.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("bucket", F.coalesce(before, F.lit(0)).alias("before"))
    total, buckets = rows.agg(F.count("*"), F.coalesce(F.max("bucket"), F.lit(0))).first()
    size, larger = divmod(total, shards)
    at = F.col("before") + F.col("place")
    border = larger * (size + 1)
    after = (at - border).cast("long")
    shard = F.when(at < border, F.floor(at / (size + 1))).otherwise(larger + F.floor(after / max(size, 1)))
    slot = F.when(at < border, at % (size + 1)).otherwise(after % max(size, 1))
    placed = rows.join(F.broadcast(sizes) if buckets < BROADCAST_ROWS else sizes, "bucket")
    return placed.select("row.*", shard.cast("int").alias("_shard"), slot.cast("long").alias("_slot")).drop("shard", "slot").withColumnsRenamed({"_shard": "shard", "_slot": "slot"})


def write_shards(docs: DataFrame, work_path: str, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Shuffles ``docs`` and writes every shard to ``<path>/shard=<n>``; slot is a row's place in its shard.

    Each bucket lies in one shard or at the border of two, so no further shuffle is needed. ``work_path`` holds the buckets.
    """
    write_shuffled(docs, work_path, seed)
    read_shards(docs.sparkSession, work_path, shards).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shuffled shards, with their sizes and checksums."""
    path = run_dir(spark, "shards")
    write_shuffled(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return read_shards(spark, path).select("doc_id", row_bytes().alias("size"), checksum.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
