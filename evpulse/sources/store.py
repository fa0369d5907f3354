"""Versioned Parquet tables for jobs that must restart without duplicates.

A job writes every output of one step into ``<root>/v=<n>/<name>`` and then
appends ``n`` to the commit table ``<root>/_commits``. Readers take the highest
committed version, so a step stopped half-way is invisible and is redone on
restart. Old versions stay in place as the job's history.

A table that every step changes a little is stored in buckets of its key. A version
then holds the buckets that its step changed, and a list of which version holds
each of the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a table that is stored by key.
BUCKETS = 32


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def exists(spark: SparkSession, path: str) -> bool:
    return try_read(spark, path) is not None


def committed_version(spark: SparkSession, root: str) -> int:
    """Highest committed version under ``root``; 0 when there is none."""
    commits = try_read(spark, f"{root}/_commits")
    if commits is None:
        return 0
    return int(commits.agg(F.max("version")).first()[0] or 0)


def read_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame | None:
    v = committed_version(spark, root) if version is None else version
    if v == 0:
        return None
    return spark.read.parquet(f"{root}/v={v}/{name}")


def read_all_versions(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All rows of a table that each version adds to, or ``None`` before the first commit."""
    last = committed_version(spark, root)
    return spark.read.parquet(*[f"{root}/v={v}/{name}" for v in range(1, last + 1)]) if last else None


def bucket_of(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def touched_buckets(rows: DataFrame, *keys: str) -> list[int]:
    """The buckets, BUCKETS at most, that the keys in ``rows`` belong to."""
    return [r[0] for r in rows.select(bucket_of(*keys)).distinct().collect()]


def _layout(spark: SparkSession, root: str, name: str, version: int) -> dict[int, int]:
    return {r.bucket: r.version for r in spark.read.parquet(f"{root}/v={version}/{name}/layout").collect()} if version else {}


def read_buckets(spark: SparkSession, root: str, name: str, buckets: list[int] | None = None) -> DataFrame | None:
    """A table stored in buckets, or some of its ``buckets``; ``None`` before the first commit."""
    version = committed_version(spark, root)
    if not version:
        return None
    empty = spark.read.parquet(f"{root}/v={version}/{name}/empty")
    paths = [f"{root}/v={v}/{name}/rows/bucket={b}" for b, v in sorted(_layout(spark, root, name, version).items()) if buckets is None or b in buckets]
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty


def commit(spark: SparkSession, root: str, tables: dict[str, DataFrame], bucketed: dict[str, tuple[DataFrame, tuple[str, ...]]] | None = None) -> int:
    """Write ``tables`` as the next version and mark it committed; returns the version.

    ``bucketed`` names tables stored in buckets, each with its key columns and all rows of the buckets that change.
    """
    v = committed_version(spark, root) + 1
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/v={v}/{name}")
    for name, (df, keys) in (bucketed or {}).items():
        path = f"{root}/v={v}/{name}"
        df.withColumn("bucket", bucket_of(*keys)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/rows")
        df.limit(0).write.mode("overwrite").parquet(f"{path}/empty")
        changed = dict.fromkeys(touched_buckets(spark.read.schema(df.schema).parquet(f"{path}/rows"), *keys), v)
        layout = spark.createDataFrame(list((_layout(spark, root, name, v - 1) | changed).items()), "bucket int, version int")
        layout.coalesce(1).write.mode("overwrite").parquet(f"{path}/layout")
    marker = spark.createDataFrame([(v,)], "version long").coalesce(1)
    marker.write.mode("append").parquet(f"{root}/_commits")
    return v
