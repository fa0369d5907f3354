"""Reading and writing telemetry snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.schema import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA

# A snapshot file name: ev_can_data_<anything>.csv, case-sensitive, ending exactly in .csv.
SNAPSHOT_NAME_PATTERN = r"^ev_can_data_.*\.csv\z"


def read_telemetry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read telemetry with the declared 19-column schema (Parquet, or CSV with a header)."""
    reader = spark.read.schema(TELEMETRY_SCHEMA)
    if fmt == "csv":
        df = reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    elif fmt == "parquet":
        df = reader.parquet(path)
    else:
        raise ValueError(f"unsupported telemetry format {fmt!r}")
    return df.select(*TELEMETRY_COLUMNS)


def read_telemetry_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Telemetry with ``_file`` and ``_row``: each row's file and position within it (Parquet)."""
    df = spark.read.schema(TELEMETRY_SCHEMA).parquet(path)
    return df.select(*TELEMETRY_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def latest_snapshot(listing: DataFrame, pattern: str = SNAPSHOT_NAME_PATTERN) -> DataFrame:
    """The listed snapshot whose full path sorts last by code point; no row when none matches.

    ``listing`` has ``path, size_bytes, modified_at`` (a table, or ``list_files``).
    Modification time plays no part. Strings compare by UTF-8 bytes, which orders
    like code points.
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    matching = listing.where(name.rlike(pattern))
    best = matching.agg(F.max_by(F.struct("path", "size_bytes", "modified_at"), F.col("path")).alias("b"),
                        F.count("*").alias("n"))
    return best.where(F.col("n") > 0).select("b.path", "b.size_bytes", "b.modified_at")


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List files under ``folder`` and its subfolders (path, size, modification time) without reading
    their bytes; hidden files such as checksums and ``_SUCCESS`` markers are left out."""
    df = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
          .load(folder))
    return df.select(F.col("path"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at"))


def list_snapshots(spark: SparkSession, folder: str, pattern: str = SNAPSHOT_NAME_PATTERN) -> DataFrame:
    """Snapshots under ``folder``: single files, or folders of part files as Spark writes them.

    A part file whose folder name matches ``pattern`` counts toward that folder, listed
    with the total size and the latest modification time of its parts.
    """
    files = list_files(spark, folder)
    parent = F.regexp_extract(F.col("path"), r"([^/]*)/[^/]*$", 1)
    unit = F.when(parent.rlike(pattern), F.regexp_replace(F.col("path"), r"/[^/]*$", "")).otherwise(F.col("path"))
    return files.groupBy(unit.alias("path")).agg(
        F.sum("size_bytes").alias("size_bytes"), F.max("modified_at").alias("modified_at"))


def read_latest_snapshot(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame | None:
    """Read the snapshot named last under ``folder``; ``None`` when there is none."""
    rows = latest_snapshot(list_snapshots(spark, folder)).collect()
    if not rows:
        return None
    return read_telemetry(spark, rows[0]["path"], fmt)


def write_snapshot(df: DataFrame, folder: str, stamp: str | None = None) -> str:
    """Write telemetry as a CSV snapshot folder named ``ev_can_data[_stamp].csv``."""
    name = f"ev_can_data_{stamp}.csv" if stamp else "ev_can_data.csv"
    path = f"{folder.rstrip('/')}/{name}"
    df.select(*TELEMETRY_COLUMNS).write.mode("overwrite").option("header", True).csv(path)
    return path
