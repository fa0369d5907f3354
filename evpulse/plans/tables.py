"""Reading the tables of a folder: one Parquet file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evpulse.operators import alerts, samples
from evpulse.schema import ALERT_RULE_SCHEMA, CATALOG_RESPONSE_SCHEMA, HEALTH_LOG_SCHEMA
from evpulse.sources.telemetry import read_telemetry


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_telemetry(spark, table_path(tables_dir, "telemetry"))


def valid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.valid_samples(raw_telemetry(spark, tables_dir))


def indexed_samples(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None,
                    reused: bool = False) -> DataFrame:
    """Valid samples with their per-vehicle ``seq``; ``columns`` limits what else is kept.

    ``reused`` writes them once to the shared checkpoint folder, for queries that read them several times.
    """
    indexed = samples.with_seq(samples.valid_samples_by_hour(raw_telemetry(spark, tables_dir)), keep=columns)
    return indexed.checkpoint() if reused else indexed


def rules(spark: SparkSession, tables_dir: str) -> alerts.AlertRules:
    return alerts.load_rules(spark.read.schema(ALERT_RULE_SCHEMA).parquet(table_path(tables_dir, "alert_rules")))


def health_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(HEALTH_LOG_SCHEMA).parquet(table_path(tables_dir, "health_log"))


def catalog_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CATALOG_RESPONSE_SCHEMA).parquet(table_path(tables_dir, "catalog_responses"))


def snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "snapshot_files")).select("path", "size_bytes", "modified_at")
